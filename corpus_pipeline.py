"""A training corpus from raw documents: toxic texts out, boilerplate out, one of each near-duplicate, mixed, tokenised.

Each stage is a function (spark, docs, data_dir) -> DataFrame and works on what
the stage before it kept, which is written as Parquet in between. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm import pieces, shingle_join, toxicity
from bidscope.llm.line_frequency import drop_frequent_lines
from bidscope.llm.queries import labelled_texts, piece_model
from bidscope.llm.source_mixing import mix_sources
from bidscope.llm.staging import small_side, stage
from bidscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    model = toxicity.fit(labelled_texts(spark, data_dir, docs))
    return toxicity.score_texts(docs, model).where(F.col("toxic_score") < toxicity.THRESHOLD).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that recur over their source; ``n_chars`` follows the text."""
    return drop_frequent_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every near-duplicate component, that of the smallest id; rows without an id are no duplicates.

    Repeated rows with one id count as copies too.
    """
    others = stage(shingle_join.near_duplicates(docs).where("component_id != doc_id").select("doc_id").distinct(), "others")
    left = docs.join(small_side(others), "doc_id", "left_anti").select(*docs.columns)
    repeated = stage(left.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents sampled to evened-out shares of sources, languages and topics."""
    return mix_sources(docs).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids): the tokens of every document, with an end token."""
    return pieces.encode_texts(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("source mixing", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
