"""How domains change from day to day and week to week: revenue drivers, breaks in traffic, and a spend forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adgrain import columns as C
from adgrain.plans.performance import day_filter, days_between
from adgrain.sources.tables import Tables

REVENUE, VOLUME = "CPRMarketPublisherRevenueInUSD", "CPRMarketImpressions"
WEEK = dt.timedelta(days=7)


def _sum_of(column: str, when=None):
    """The sum of a column, 0 where there is nothing to sum."""
    return F.coalesce(F.sum(F.col(column) if when is None else F.when(when, F.col(column))), F.lit(0))


def revenue_change_drivers(spark: SparkSession, tables_root: str, week: dt.date) -> DataFrame:
    """Why each domain's publisher revenue differs between the week from ``week`` on and the one before.

    The change is split into what the whole market's volume, the domain's
    share of it and its price per impression did. Domains without volume in
    one of the weeks entered or left, and their change is given as such. The
    four effects add up to the change.
    """
    cpr = Tables(spark, tables_root).cpr_daily.where(day_filter(week - WEEK, week + WEEK - dt.timedelta(days=1)))
    after = F.col(C.DAY) >= F.lit(week)
    weeks = cpr.groupBy(C.FACT_DOMAIN).agg(
        _sum_of(REVENUE, ~after).cast("decimal(28,2)").alias("revenue_before"),
        _sum_of(REVENUE, after).cast("decimal(28,2)").alias("revenue_after"),
        _sum_of(VOLUME, ~after).alias("i1"),
        _sum_of(VOLUME, after).alias("i2"),
    )
    market = weeks.agg(F.coalesce(F.sum("i1"), F.lit(0)).alias("t1"), F.coalesce(F.sum("i2"), F.lit(0)).alias("t2"))
    stays = "i1 > 0 AND i2 > 0 AND t1 > 0"
    effects = {
        "market_effect": (f"r1 * (t2 / t1 - 1)", "0"),
        "share_effect": ("r1 * (i2 / i1 - t2 / t1)", "0"),
        "price_effect": ("r2 - r1 * i2 / i1", "0"),
        "entry_exit_effect": ("0", "r2 - r1"),
    }
    # One row of totals, so this is no cross join of two tables.
    both = weeks.join(F.broadcast(market)).withColumns(
        {"r1": F.col("revenue_before").cast("double"), "r2": F.col("revenue_after").cast("double")}
    )
    split = [F.expr(f"CAST(CASE WHEN {stays} THEN {one} ELSE {other} END AS double)").alias(name) for name, (one, other) in effects.items()]
    return both.select(C.FACT_DOMAIN, "revenue_before", "revenue_after", *split)


def domain_traffic_breaks(spark: SparkSession, tables_root: str, first: dt.date, last: dt.date, least_score: int) -> DataFrame:
    """The day on which each domain's ad requests rose or fell for good, if there is one.

    For each possible day, every pair of an earlier and a later day is
    compared; the score is how often the later day has more traffic less how
    often it has less. It depends on the order of days' traffic only, so single
    peaks weigh little. ``is_break`` marks scores of at least ``least_score``.
    """
    days = days_between(first, last)
    cpr = Tables(spark, tables_root).cpr_daily.where(day_filter(first, last) & F.col(C.FACT_DOMAIN).isNotNull())
    series = F.array(*[_sum_of("CPRAllRequests", F.col(C.DAY) == F.lit(day)) for day in days]).alias("t")
    scored = f"""transform(sequence(1, {len(days) - 1}), b -> struct(
        aggregate(slice(t, 1, b), 0, (s, x) ->
            s + aggregate(slice(t, b + 1, {len(days)}), 0, (n, y) -> n + CAST(sign(y - x) AS int))) AS score, b AS b))"""
    best = f"reduce(scores, scores[0], (a, x) -> IF(abs(x.score) > abs(a.score), x, a))"
    found = cpr.groupBy(C.FACT_DOMAIN).agg(series).withColumn("scores", F.expr(scored)).withColumn("best", F.expr(best))
    mean = "aggregate(slice(t, {}, {}), 0D, (s, x) -> s + x) / {}"
    return found.select(
        C.FACT_DOMAIN,
        F.date_add(F.lit(first), F.col("best.b")).alias("break_day"),
        F.col("best.score").alias("score"),
        F.expr(mean.format(1, "best.b", "best.b")).alias("mean_before"),
        F.expr(mean.format("best.b + 1", len(days), f"({len(days)} - best.b)")).alias("mean_after"),
        (F.abs("best.score") >= least_score).alias("is_break"),
    )


def domain_spend_forecast(spark: SparkSession, tables_root: str, start: dt.date, horizon: int = 7, history: int = 28) -> DataFrame:
    """Each domain's daily bid spend for the ``horizon`` days from ``start`` on, beside what was then spent.

    A domain is expected to spend its daily mean over the last ``history``
    days (as far as the fact reaches back), times what the weekday usually
    adds to or takes from the whole exchange. Nothing from ``start`` on enters
    the forecast.
    """
    bid = Tables(spark, tables_root).bid_daily.where(F.col(C.FACT_DOMAIN).isNotNull())
    past = bid.where(F.col(C.DAY) < F.lit(start))
    recent = past.where(F.col(C.DAY) >= F.lit(start - dt.timedelta(days=history)))
    totals = [(r[0], float(r[1] or 0)) for r in recent.groupBy(C.DAY).agg(F.sum("SpendInUSD")).collect()]
    count, mean = max(len(totals), 1), sum(t for _, t in totals) / max(len(totals), 1)
    ahead = []
    for day in days_between(start, start + dt.timedelta(days=horizon - 1)):
        same = [t for d, t in totals if d.weekday() == day.weekday()]
        ahead.append(F.struct(F.lit(day).alias(C.DAY), F.lit(sum(same) / len(same) / mean if same and mean > 0 else 1.0).alias("factor")))
    is_recent = F.col(C.DAY) >= F.lit(start - dt.timedelta(days=history))
    level = (_sum_of("SpendInUSD", is_recent).cast("double") / count).alias("level")
    expected = past.groupBy(C.FACT_DOMAIN).agg(level).select(C.FACT_DOMAIN, "level", F.inline(F.array(*ahead)))
    later = bid.where(day_filter(start, start + dt.timedelta(days=horizon - 1)))
    actual = later.groupBy(C.FACT_DOMAIN, C.DAY).agg(F.sum("SpendInUSD").alias("actual"))
    both = expected.join(actual, [C.FACT_DOMAIN, C.DAY], "left")
    spent = F.coalesce("actual", F.lit(0)).cast("decimal(28,2)").alias("actual_usd")
    return both.select(C.FACT_DOMAIN, C.DAY, (F.col("level") * F.col("factor")).alias("forecast_usd"), spent)
