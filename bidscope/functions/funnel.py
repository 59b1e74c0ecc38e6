"""The nine ad-funnel measures as per-row columns and as aggregates.

Three rule sets exist and disagree on purpose:

* ``standard`` - the SQL reports per carrier, network, device type, OS and app.
* ``region`` - the province/city report: ad requests are processnode >= 3.
* ``core`` - the row-helper rules: any processnode counts as a raw request,
  valid requests are processnode 2 or 3, a row can count two bids (billing
  and bid flags), and prices are divided per row before summing.

Flags are true only when exactly 1. Prices are stored in thousandths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidscope.schema import FUNNEL_MEASURES

RULES = ("standard", "region", "core")

FUNNEL_INPUT_COLUMNS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "winprice", "adpayment",
]


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def row_measures(rules: str = "standard", divide: bool = True) -> dict[str, Column]:
    """Per-row measures: seven int counters plus spend and cost as doubles.

    With ``divide`` the prices are in currency units (value / 1000); without
    it they are the stored thousandths.
    """
    if rules not in RULES:
        raise ValueError(f"unknown funnel rules {rules!r}; expected one of {RULES}")
    mode, node = F.col("requestmode"), F.col("processnode")
    req = mode == 1
    eff = F.col("iseffective") == 1
    win = eff & (F.col("isbilling") == 1) & (F.col("iswin") == 1)
    price, payment = F.col("winprice"), F.col("adpayment")
    if divide:
        price, payment = price / F.lit(1000.0), payment / F.lit(1000.0)
    measures: dict[str, Column] = {}
    if rules == "core":
        measures["raw_requests"] = _flag(req)
        measures["valid_requests"] = _flag(req & node.isin(2, 3))
        measures["ad_requests"] = _flag(req & (node == 3))
        measures["bids"] = _flag(eff & (F.col("isbilling") == 1)) + _flag(eff & (F.col("isbid") == 1))
    else:
        measures["raw_requests"] = _flag(req & (node >= 1))
        measures["valid_requests"] = _flag(req & (node >= 2))
        measures["ad_requests"] = _flag(req & ((node >= 3) if rules == "region" else (node == 3)))
        measures["bids"] = _flag(eff)
    measures["wins"] = _flag(win)
    measures["impressions"] = _flag(eff & (mode == 2))
    measures["clicks"] = _flag(eff & (mode == 3))
    measures["spend"] = F.when(win, price).otherwise(F.lit(0.0))
    measures["cost"] = F.when(win, payment).otherwise(F.lit(0.0))
    return measures


def aggregate_measures(rules: str = "standard", divide: bool = True) -> list[Column]:
    """Aggregates of the nine measures, in report order.

    Counters are summed as bigint. Under ``standard`` and ``region`` the
    thousandths are summed first and divided once (``divide=False`` leaves
    them in thousandths, for totals that are merged further); under ``core``
    each row is divided and the quotients summed, as the row-helper rules do.
    """
    per_row = row_measures(rules, divide=(rules == "core"))
    out = []
    for name in FUNNEL_MEASURES:
        if name in ("spend", "cost"):
            total = F.sum(per_row[name])
            if rules != "core" and divide:
                total = total / F.lit(1000.0)
            out.append(total.cast("double").alias(name))
        else:
            out.append(F.sum(per_row[name]).cast("long").alias(name))
    return out


def merge_measures(divide: bool = False) -> list[Column]:
    """Re-aggregation of already aggregated measures (sums of sums).

    With ``divide`` the merged price totals are turned from thousandths into
    currency units.
    """
    out = []
    for m in FUNNEL_MEASURES:
        if m in ("spend", "cost"):
            total = F.sum(m) / F.lit(1000.0) if divide else F.sum(m)
            out.append(total.cast("double").alias(m))
        else:
            out.append(F.sum(m).cast("long").alias(m))
    return out
