"""The request, bid, win, impression, click and spend funnel.

Eleven metrics are computed in one ``groupBy().agg`` pass (one partial and one
final aggregation around a single shuffle on the grouping keys), never by
joining per-metric results. Two rule sets exist and disagree on five metrics:

``sql``
    The rules of the SQL report. A NULL in a condition is false. Money sums skip NULL
    prices, so a money column is NULL only when every row of the group
    qualifies with a NULL price, and 0.0 when none qualifies.
``row``
    The row-by-row rules: every NULL number counts as 0, valid and ad requests
    are always 0, wins also need ``isbid = 1`` and spend uses ``>=`` on the
    order and creative thresholds. No column is ever NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.layout import FUNNEL_METRICS

# Thresholds of a paid platform and of a demand-side order / creative id.
PLATFORM_THRESHOLD = 100000
DSP_ID_THRESHOLD = 200000

# Columns read by the funnel; everything else is pruned from the scan.
FUNNEL_INPUTS = [
    "requestmode", "processnode", "adplatformproviderid", "iseffective", "isbilling",
    "isbid", "iswin", "adorderid", "adcreativeid", "winprice", "adpayment",
]

RULE_SETS = ("sql", "row")


def _num(name: str, rules: str) -> Column:
    c = F.col(name)
    if rules == "row":
        return F.coalesce(c, F.lit(0.0) if name in ("winprice", "adpayment") else F.lit(0))
    return c


def metric_columns(rules: str = "sql") -> dict[str, Column]:
    """The eleven aggregate expressions of a rule set, keyed by metric name."""
    if rules not in RULE_SETS:
        raise ValueError(f"unknown funnel rules {rules!r}; use one of {RULE_SETS}")

    def n(name: str) -> Column:
        return _num(name, rules)

    request = n("requestmode") == 1
    paid = (n("adplatformproviderid") >= PLATFORM_THRESHOLD) & (n("iseffective") == 1) & (n("isbilling") == 1)
    impression = (n("requestmode") == 2) & (n("iseffective") == 1)
    click = (n("requestmode") == 3) & (n("iseffective") == 1)

    if rules == "sql":
        wins = paid & (n("iswin") == 1)
        dsp = paid & (n("iswin") == 1) & (n("adorderid") > DSP_ID_THRESHOLD) & (n("adcreativeid") > DSP_ID_THRESHOLD)
        valid = F.count_if(request & (n("processnode") >= 2))
        ad = F.count_if(request & (n("processnode") >= 3))
    else:
        wins = paid & (n("isbid") == 1) & (n("iswin") == 1)
        dsp = paid & (n("iswin") == 1) & (n("adorderid") >= DSP_ID_THRESHOLD) & (n("adcreativeid") >= DSP_ID_THRESHOLD)
        valid = F.lit(0).cast("long")
        ad = F.lit(0).cast("long")

    def money(price: str) -> Column:
        # The price is divided per row; a non-qualifying row adds 0.0.
        return F.sum(F.when(dsp, n(price) / 1000.0).otherwise(F.lit(0.0)))

    return {
        "raw_requests": F.count_if(request & (n("processnode") >= 1)),
        "valid_requests": valid,
        "ad_requests": ad,
        "bids": F.count_if(paid & (n("isbid") == 1) & (n("adorderid") != 0)),
        "wins": F.count_if(wins),
        "impressions": F.count_if(impression),
        "clicks": F.count_if(click),
        "billed_impressions": F.count_if(impression & (n("isbilling") == 1)),
        "billed_clicks": F.count_if(click & (n("isbilling") == 1)),
        "dsp_spend": money("winprice"),
        "dsp_cost": money("adpayment"),
    }


def funnel(log: DataFrame, keys: Sequence[str | Column], rules: str = "sql",
           metrics: Sequence[str] = FUNNEL_METRICS) -> DataFrame:
    """Funnel metrics per group of ``keys`` (NULL and '' keys are separate groups)."""
    exprs = metric_columns(rules)
    return log.groupBy(*keys).agg(*[exprs[m].alias(m) for m in metrics])


# Metric families, usable on their own for any grouping keys.
REQUEST_METRICS = ["raw_requests", "valid_requests", "ad_requests"]
BID_METRICS = ["bids"]
WIN_METRICS = ["wins"]
AD_EXPOSURE_METRICS = ["impressions", "clicks"]
MEDIA_EXPOSURE_METRICS = ["billed_impressions", "billed_clicks"]
SPEND_METRICS = ["dsp_spend", "dsp_cost"]


def region_funnel(log: DataFrame, rules: str = "sql") -> DataFrame:
    """Funnel per province and city."""
    return funnel(log, ["provincename", "cityname"], rules)


def funnel_rollup(log: DataFrame, rules: str = "sql") -> DataFrame:
    """City, province and total funnel rows in one result, labelled by ``level``.

    Events are counted per city first; the few city rows are then summed
    upwards. ``grouping_id`` tells rolled-up NULLs from stored NULL keys.
    """
    agg = region_funnel(log, rules).rollup("provincename", "cityname").agg(
        F.grouping_id().alias("_gid"), *[F.sum(m).alias(m) for m in FUNNEL_METRICS]
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("city"))
        .when(F.col("_gid") == 1, F.lit("province"))
        .otherwise(F.lit("total"))
    )
    return agg.select(level.alias("level"), "provincename", "cityname", *FUNNEL_METRICS)


def funnel_rates(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Win rate and click-through rate per group under the sql rules; NULL on a zero denominator."""
    base = funnel(log, keys, "sql", ["bids", "wins", "impressions", "clicks"])
    return base.select(
        *keys, "bids", "wins",
        F.when(F.col("bids") != 0, F.col("wins") / F.col("bids")).alias("win_rate"),
        "impressions", "clicks",
        F.when(F.col("impressions") != 0, F.col("clicks") / F.col("impressions")).alias("click_rate"),
    )
