"""Writers of reports and tables, each with its matching reader.

Every writer leaves a dataset other jobs can read back with a declared
schema. Paths come from the caller; the only folders a writer removes are the
staging folders it made itself in the same call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.schema import FUNNEL_MEASURES
from bidscope.session import fresh_path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (a staging folder); never call it on caller paths."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back, so that several uses share its work."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parquet_sink(df: DataFrame, path: str) -> None:
    """Write Snappy Parquet; fails if ``path`` already exists."""
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)


def quarantine_sink(rejects: DataFrame, path: str) -> None:
    """Append rejected raw lines (value, n_fields) to a quarantine folder."""
    rejects.write.mode("append").parquet(path)


def report_text_lines(report: DataFrame, dims: tuple[str, str] = ("provincename", "cityname")) -> DataFrame:
    """One ``((province,city),List(m1, ..., m9))`` line per group, measures as decimals."""
    nums = [F.col(m).cast("double").cast("string") for m in FUNNEL_MEASURES]
    line = F.concat(
        F.lit("(("), F.col(dims[0]), F.lit(","), F.col(dims[1]), F.lit("),List("),
        F.concat_ws(", ", *nums), F.lit("))"),
    )
    return report.select(line.alias("value"))


def report_text_sink(report: DataFrame, path: str) -> None:
    report_text_lines(report).write.mode("errorifexists").text(path)


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse lines written by ``report_text_sink`` back into (provincename, cityname, values)."""
    lines = spark.read.text(path)
    pattern = r"^\(\((.*),(.*)\),List\((.*)\)\)$"
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias("provincename"),
        F.regexp_extract("value", pattern, 2).alias("cityname"),
        F.transform(F.split(F.regexp_extract("value", pattern, 3), ", "), lambda x: x.cast("double")).alias("values"),
    )


def report_json_sink(report: DataFrame, path: str, partition_cols: tuple[str, ...] = ("provincename", "cityname")) -> None:
    """JSON files in one folder per value of ``partition_cols``.

    Rows are hash-partitioned on those columns first, so each folder is
    written by one task instead of one file per task per folder.
    """
    report.repartition(*partition_cols).write.mode("errorifexists").partitionBy(*partition_cols).json(path)


def read_report_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned JSON report back; a blank partition value reads back as NULL."""
    return spark.read.schema(schema).json(path)


def report_jdbc_sink(report: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append the report to its own table; connection settings come from the caller's configuration."""
    report.write.jdbc(url, table, mode="append", properties=properties or {})


def jdbc_settings(spark: SparkSession) -> tuple[str, dict[str, str]] | None:
    """JDBC url and properties from ``spark.bidscope.jdbc.*`` settings, or None when not configured."""
    url = spark.conf.get("spark.bidscope.jdbc.url", None)
    if not url:
        return None
    props = {}
    for k in ("user", "password", "driver"):
        v = spark.conf.get(f"spark.bidscope.jdbc.{k}", None)
        if v:
            props[k] = v
    return url, props


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write a full snapshot as ``version=<n>`` under ``path``; rewriting a version is idempotent."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/version={version}")


def versions(spark: SparkSession, path: str) -> list[int]:
    """The versions completely written under ``path``."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version=*/_SUCCESS")
    done = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
    return [int(s.getPath().getParent().getName().removeprefix("version=")) for s in done or []]


def read_latest(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest snapshot written by ``write_version`` (the newest before version ``before`` if given).

    It is found by the folder names, and only its folder is read. Without
    such a snapshot the result is empty. Older versions are never removed here;
    all but the newest two may be deleted while no stream writes.
    """
    found = [v for v in versions(spark, path) if before is None or v < before]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/version={max(found)}")


def lookup_publish(df: DataFrame, path: str) -> None:
    """Overwrite a published lookup table."""
    df.write.mode("overwrite").parquet(path)
