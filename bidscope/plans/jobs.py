"""Command-line jobs: ingest, report, daily profiles and the identity job.

    python -m bidscope.plans.jobs ingest   INPUT_DIR OUTPUT_PATH
    python -m bidscope.plans.jobs report   INPUT_DIR OUTPUT_PATH NAME
    python -m bidscope.plans.jobs profiles INPUT_DIR STORE_PATH DAY
    python -m bidscope.plans.jobs identity INPUT_DIR OUTPUT_PATH DAY
    python -m bidscope.plans.jobs geocache INPUT_DIR CACHE_PATH DAY
    python -m bidscope.plans.jobs consume  INPUT_DIR OUTPUT_PATH [--drain]
    python -m bidscope.plans.jobs spend    INPUT_DIR OUTPUT_PATH [--drain]

The last two are streams. They run until they are stopped, or with --drain until
they have read what there is, and go on from there when started again
with the same OUTPUT_PATH.

INPUT_DIR is a folder of the platform's Parquet tables. Outputs are Parquet;
reports are also appended to their JDBC table when ``spark.bidscope.jdbc.url``
is set.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from bidscope.operators.identity import profile_preview
from bidscope.plans import common, places, profiling, reports, streams
from bidscope.plans import identity as identity_plan
from bidscope.session import build_session
from bidscope.sinks.files import parquet_sink, quarantine_sink
from bidscope.sources import log_text
from bidscope.sources.geo_responses import business_areas_extract
from bidscope.sources.tables import read_table
from bidscope.streaming.messages import run_to_end

REPORTS = {
    "region_counts": reports.region_counts,
    "region_funnel": reports.region_funnel,
    "region_funnel_core": reports.region_funnel_core,
    "daily_region_funnel": reports.daily_region_funnel,
    "carrier_funnel": reports.carrier_funnel,
    "network_funnel": reports.network_funnel,
    "device_type_funnel": reports.device_type_funnel,
    "os_funnel": reports.os_funnel,
    "media_funnel": reports.media_funnel,
    "media_funnel_core": reports.media_funnel_core,
    "app_dict_join": reports.app_dict_join,
    "business_area_funnel": reports.business_area_funnel,
}


def ingest(spark: SparkSession, input_dir: str, output_path: str) -> None:
    """Raw lines to the typed log at ``output_path``; short lines to ``output_path``_rejects."""
    lines = read_table(spark, input_dir, "bid_log_lines", ["value"])
    parquet_sink(log_text.lines_to_log(lines), output_path)
    quarantine_sink(log_text.log_rejects(lines), output_path.rstrip("/") + "_rejects")


def report(spark: SparkSession, input_dir: str, output_path: str, name: str) -> None:
    df = REPORTS[name](spark, input_dir)
    df.write.mode("overwrite").parquet(output_path)
    reports.publish(spark, spark.read.parquet(output_path), name)


def profiles(spark: SparkSession, input_dir: str, store_path: str, day: str) -> None:
    profiling.daily_profiles_job(spark, input_dir, store_path, day)


def identity(spark: SparkSession, input_dir: str, output_path: str, day: str) -> None:
    """Unified profiles of the input, stored for ``day``; prints a preview of 20 whole profiles."""
    unified = identity_plan.unified_profiles(spark, input_dir).withColumn("day", F.lit(day))
    unified.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(output_path)
    stored = spark.read.parquet(output_path).where(F.col("day") == day).drop("day")
    profile_preview(stored, 20).orderBy("user", "tag").show(200, truncate=False)


def geocache(spark: SparkSession, input_dir: str, cache_path: str, day: str) -> None:
    """Resolve the day's uncached cells into the lasting cache; the first run starts it from the input's cache."""
    places.start_cache(spark, common.geo_cache(spark, input_dir), cache_path)
    log = common.log(spark, input_dir, ["requestdate", "long", "lat"]).where(F.col("requestdate").startswith(day))
    answers = business_areas_extract(read_table(spark, input_dir, "geo_responses", ["geohash", "body"]))
    places.run_days(spark, log, cache_path, answers).show(truncate=False)


def stream(spark: SparkSession, job: str, input_dir: str, output_path: str, drain: bool) -> None:
    """Stored message records (``consume``) or the advertisers' hourly spend (``spend``), kept under ``output_path``."""
    start = {"consume": streams.consume, "spend": streams.track_spend}[job]
    run_to_end(start(spark, input_dir, output_path, available_now=drain))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bidscope.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("input_dir")
    p.add_argument("output_path")
    p = sub.add_parser("report")
    p.add_argument("input_dir")
    p.add_argument("output_path")
    p.add_argument("name", choices=sorted(REPORTS))
    for job in ("profiles", "identity", "geocache"):
        p = sub.add_parser(job)
        p.add_argument("input_dir")
        p.add_argument("output_path")
        p.add_argument("day")
    for job in ("consume", "spend"):
        p = sub.add_parser(job)
        p.add_argument("input_dir")
        p.add_argument("output_path")
        p.add_argument("--drain", action="store_true", help="end once all stored messages are read")
    args = parser.parse_args(argv)
    spark = build_session(f"bidscope-{args.job}")
    if args.job == "ingest":
        ingest(spark, args.input_dir, args.output_path)
    elif args.job == "report":
        report(spark, args.input_dir, args.output_path, args.name)
    elif args.job == "profiles":
        profiles(spark, args.input_dir, args.output_path, args.day)
    elif args.job == "geocache":
        geocache(spark, args.input_dir, args.output_path, args.day)
    elif args.job in ("consume", "spend"):
        stream(spark, args.job, args.input_dir, args.output_path, args.drain)
    else:
        identity(spark, args.input_dir, args.output_path, args.day)


if __name__ == "__main__":
    main()
