"""Click model: the click probability of an impression from app, slot, device, network and region.

Exposures are effective impression rows (requestmode 2) and click rows
(requestmode 3). Rows are first aggregated into segments, one per distinct
feature combination, with their impression and click counts; a logistic
regression is then trained on two weighted rows per segment (clicks as
positives, impressions as negatives), which has the same likelihood as
training on every row but touches one row per segment. Its odds p / (1 - p)
estimate clicks per impression. Features are hashed into a fixed-size vector,
so no vocabulary is gathered anywhere and the model size does not grow with
the number of apps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["appid", "adspacetype", "client", "devicetype", "networkmannerid", "ispid", "provincename"]
HASH_SIZE = 1 << 18


def segments(log: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Impressions and clicks per distinct feature combination of effective exposures."""
    exposed = log.where((F.col("iseffective") == 1) & F.col("requestmode").isin(2, 3))
    return exposed.groupBy(*[F.col(c).cast("string").alias(c) for c in features]).agg(
        F.sum(F.when(F.col("requestmode") == 2, 1).otherwise(0)).cast("long").alias("impressions"),
        F.sum(F.when(F.col("requestmode") == 3, 1).otherwise(0)).cast("long").alias("clicks"),
    )


def _weighted(segs: DataFrame) -> DataFrame:
    pos = segs.where(F.col("clicks") > 0).withColumn("label", F.lit(1.0)).withColumn("w", F.col("clicks").cast("double"))
    neg = segs.where(F.col("impressions") > 0).withColumn("label", F.lit(0.0)) \
        .withColumn("w", F.col("impressions").cast("double"))
    return pos.unionByName(neg)


def train(log: DataFrame, features: Sequence[str] = FEATURES, reg: float = 0.01, max_iter: int = 30) -> PipelineModel:
    """Fit the hashed-feature logistic model on the log's exposures."""
    hasher = FeatureHasher(inputCols=list(features), outputCol="features", numFeatures=HASH_SIZE,
                           categoricalCols=list(features))
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", regParam=reg,
                            elasticNetParam=0.0, maxIter=max_iter, standardization=False)
    return Pipeline(stages=[hasher, lr]).fit(_weighted(segments(log, features)))


def click_rates(model: PipelineModel, log: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per segment: observed impressions and clicks, and the model's clicks per impression (ctr)."""
    scored = model.transform(segments(log, features))
    p = vector_to_array("probability").getItem(1)
    return scored.select(*features, "impressions", "clicks", (p / (F.lit(1.0) - p)).alias("ctr"))


def log_loss(model: PipelineModel, log: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Mean log loss of the model and of the constant base rate over the log's exposures.

    The base rate r = clicks / exposures needs no second pass: its loss is
    -(P log r + N log(1 - r)) / (P + N) from the click and impression totals.
    """
    scored = model.transform(_weighted(segments(log, features)))
    p = F.least(F.greatest(vector_to_array("probability").getItem(1), F.lit(1e-12)), F.lit(1 - 1e-12))
    y, w = F.col("label"), F.col("w")
    sums = scored.agg(
        F.sum(-(y * F.log(p) + (1 - y) * F.log(1 - p)) * w).alias("_loss"),
        F.sum(w * y).alias("_pos"),
        F.sum(w * (1 - y)).alias("_neg"),
    )
    total = F.col("_pos") + F.col("_neg")
    rate = F.col("_pos") / total
    return sums.select(
        (F.col("_loss") / total).alias("model"),
        (-(F.col("_pos") * F.log(rate) + F.col("_neg") * F.log(1 - rate)) / total).alias("base_rate"),
    )
