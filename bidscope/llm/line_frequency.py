"""Boilerplate lines of a site: those that too large a part of the site's pages contain.

Each page counts once for each distinct line, and copies of a page count as
one page: they repeat a text, not the frame around different texts. Lines that
several pages of a site have, in more than ``ratio`` of its pages, are dropped
from the site's pages. A site has at most (mean distinct lines per page) / ratio such lines,
so they fit into one array per site, and pages only meet their own site's
array: the texts are not shuffled while those arrays are small together, and
not gathered by site or line in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.staging import stage

RATIO = 0.01
LEAST_PAGES = 5


def _lines(text: Column | str) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column) -> Column:
    """A hash of a line without the spaces around it; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r\x0b\x0c"))
    return F.when(bare != "", F.xxhash64(bare))


def frequent_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text", ratio: float = RATIO,
                   least_pages: int = LEAST_PAGES) -> DataFrame:
    """(site, line, pages, site_pages) for each boilerplate line; ``line`` is its hash.

    Pages of a site with the same lines are copies, whatever blank lines and
    spaces around lines they have.
    """
    keys = F.array_compact(F.array_distinct(F.transform(_lines(F.col(text_col)), _line_key)))
    pages = docs.select(F.col(site_col).alias("site"), keys.alias("lines")).distinct()
    totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    # An outer explode puts no filter below the distinct pages, so that both aggregates read one shuffle of them.
    counts = pages.select("site", F.explode_outer("lines").alias("line")).groupBy("site", "line").agg(
        F.count("*").alias("pages")).where(F.col("line").isNotNull() & (F.col("pages") >= least_pages))
    same = counts["site"].eqNullSafe(totals["site"])
    return counts.join(totals, same).where(F.col("pages") > ratio * F.col("site_pages")).select(
        counts["site"], "line", "pages", "site_pages")


def drop_frequent_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text", ratio: float = RATIO,
                        least_pages: int = LEAST_PAGES) -> DataFrame:
    """``docs`` with all its columns, boilerplate lines taken out of the text.

    Lines end at a line feed and compare without the spaces around them;
    blank lines stay. Rows without a site form a site of their own. A null
    text stays null, an empty one empty, and a text of boilerplate only
    becomes empty; no row is dropped.
    """
    listed = stage(frequent_lines(docs, site_col, text_col, ratio, least_pages).groupBy("site").agg(
        F.collect_list("line").alias("lines")), "frequent-lines").select(
        F.col("site").alias("__site"), F.col("lines").alias("__lines"))
    rows = docs.join(listed, docs[site_col].eqNullSafe(listed["__site"]), "left")
    kept = F.filter(_lines(F.col(text_col)), lambda line: ~F.coalesce(
        F.array_contains(F.col("__lines"), _line_key(line)), F.lit(False)))
    changed = F.when(F.col("__lines").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return rows.withColumn(text_col, changed).select(*docs.columns)
