"""Click model: held-out loss against the base rate, and recovery of a planted signal."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bidscope.operators import click_model as CM
from bidscope.plans import common
from bidscope.plans.model import MODEL_COLUMNS
from helpers import log_rows


def test_held_out_loss_not_worse_than_base_rate(spark, sf001):
    log = common.log(spark, sf001, [*MODEL_COLUMNS, "sessionid"])
    fold = F.abs(F.xxhash64("sessionid")) % 5
    model = CM.train(log.where(fold != 0))
    loss = CM.log_loss(model, log.where(fold == 0)).first()
    assert loss.model <= loss.base_rate + 0.01


def test_planted_signal_is_recovered(spark):
    # Made-up exposures: slot 1 is clicked once per impression pair, slot 2 once per ten.
    rnd = random.Random(5)
    rows = []
    for slot, ctr in ((1, 0.5), (2, 0.1)):
        for _ in range(3000):
            rows.append({"adspacetype": slot, "iseffective": 1, "requestmode": 2, "appid": f"a{rnd.randint(1, 3)}"})
        for _ in range(int(3000 * ctr)):
            rows.append({"adspacetype": slot, "iseffective": 1, "requestmode": 3, "appid": f"a{rnd.randint(1, 3)}"})
    log = log_rows(spark, rows)
    rates = CM.click_rates(CM.train(log, reg=0.0), log)
    by_slot = {r.adspacetype: r.ctr for r in rates.groupBy("adspacetype").agg(F.avg("ctr").alias("ctr")).collect()}
    assert abs(by_slot["1"] - 0.5) < 0.05 and abs(by_slot["2"] - 0.1) < 0.02
    loss = CM.log_loss(CM.train(log, reg=0.0), log).first()
    assert loss.model < loss.base_rate
