"""Estimated and ranked summaries of the log: distinct devices, price quantiles, top keywords.

Quantiles use Spark's Greenwald-Khanna summary, a mergeable sketch that is
partially aggregated per task. Distinct devices are counted from the distinct
(app, device) pairs by default: HyperLogLog++ in Spark keeps dense registers
per group (about 12 KB per app per task at 1% error) and, on small groups, a
single register collision already moves the count by more than 5%; the
pair count is exact and shuffles only distinct pairs, spread by both keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.ids import primary_user_id
from bidscope.operators.tags import keyword_pieces, stopword_filter

# Quantile-summary accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_devices_by_app(log: DataFrame, rsd: float | None = None) -> DataFrame:
    """(appid, devices): distinct primary device ids per app.

    With ``rsd`` the count is a HyperLogLog++ estimate of that relative
    standard deviation; without it, the exact count of distinct pairs.
    """
    ids = log.select("appid", primary_user_id().alias("_uid")).where(F.col("_uid").isNotNull())
    if rsd is not None:
        return ids.groupBy("appid").agg(F.approx_count_distinct("_uid", rsd).cast("double").alias("devices"))
    pairs = ids.distinct()
    return pairs.groupBy("appid").agg(F.count(F.lit(1)).cast("double").alias("devices"))


def approx_winprice_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(provincename, n, p50, p90) of winning prices (winprice / 1000) over win rows."""
    wins = log.where((F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1)) \
        .select("provincename", (F.col("winprice") / F.lit(1000.0)).alias("_price"))
    q = F.percentile_approx("_price", [0.5, 0.9], accuracy)
    return wins.groupBy("provincename").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "provincename", "n", F.col("_q").getItem(0).alias("p50"), F.col("_q").getItem(1).alias("p90")
    )


def keyword_counts(log: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(keyword, ct): occurrences of every keyword piece of 3 to 8 characters that is not a stop word.

    Pieces are counted first and the counts meet the stop words, so the
    anti join sees one row per distinct piece.
    """
    pieces = log.select(F.explode(keyword_pieces()).alias("keyword"))
    counts = pieces.groupBy("keyword").agg(F.count(F.lit(1)).alias("ct"))
    return stopword_filter(counts, stop_words, "keyword")


def top_keywords(log: DataFrame, stop_words: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent keywords (ties by keyword), ranked 1..n."""
    top = keyword_counts(log, stop_words).orderBy(F.col("ct").desc(), F.col("keyword").asc()).limit(n)
    # At most n rows remain, so a single-partition window over them is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("ct").desc(), F.col("keyword").asc()))
    return top.select("keyword", "ct", rank.cast("int").alias("rank"))
