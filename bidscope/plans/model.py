"""Click-model job over a data folder: fit on the whole log, report each segment's click rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import click_model as CM
from bidscope.plans import common

MODEL_COLUMNS = [*CM.FEATURES, "iseffective", "requestmode"]


def click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and modelled clicks per impression for every app, slot, device, network and region segment."""
    log = common.log(spark, data_dir, MODEL_COLUMNS)
    return CM.click_rates(CM.train(log), log)
