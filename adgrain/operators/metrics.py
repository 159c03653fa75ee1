"""The nine ratio metrics of the performance fact and its activity filter."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from adgrain.functions import percent, ratio

# name -> (numerator, denominator, percent?)
RATIOS = {
    "ClickThroughRate": ("Clicks", "ImpressionsWithClickMacro", False),
    "RevenuePerImpression": ("CPRMarketPublisherRevenueInUSD", "CPRMarketImpressions", False),
    "CostPerImpression": ("CPRMarketDemandPartnerSpendInUSD", "CPRMarketImpressions", False),
    "VTR": ("CompleteFirstOccurrence", "StartFirstOccurrence", True),
    "Viewability": ("Viewables", "ViewabilityMeasures", True),
    "ox_win_rate": ("Fills", "NonZeroBids", False),
    "pub_win_rate": ("Impressions", "Fills", False),
    # Mean non-zero bid value; not multiplied by 1000 despite the name.
    "bid_cpm": ("NonZeroBidsValueInUSD", "NonZeroBids", False),
    # Whole bid-group spend over one CPR slice's impressions; not additive over slices.
    "Bid_Guidance": ("BidSpendInUSD", "CPRMarketImpressions", False),
}
CPR_RATIOS = ["ClickThroughRate", "RevenuePerImpression", "CostPerImpression"]
BID_RATIOS = ["VTR", "Viewability", "ox_win_rate", "pub_win_rate", "bid_cpm"]

# Money that makes a performance row active by itself.
ACTIVITY_MONEY = ["CPRMarketDemandPartnerSpendInUSD", "CPRMarketPublisherRevenueInUSD"]


def ratio_metrics(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Add the named ratios (all nine by default), each NULL when a side is
    NULL or the denominator is zero."""
    chosen = names or list(RATIOS)
    exprs = {}
    for name in chosen:
        num, den, pct = RATIOS[name]
        exprs[name] = percent(num, den) if pct else ratio(num, den)
    return df.withColumns(exprs)


def is_active():
    """Whether some ratio, or the CPR spend or revenue, is non-NULL and non-zero.

    A ratio is non-zero exactly when both its sides are, so the sums decide.
    The condition names plain columns only and belongs below the ratios:
    stated on computed columns, the planner would restate it for every
    combination of them.
    """
    given = lambda column: f"coalesce(`{column}` != 0, false)"
    sides = [f"({given(numerator)} AND {given(denominator)})" for numerator, denominator, _ in RATIOS.values()]
    return F.expr(" OR ".join([*map(given, ACTIVITY_MONEY), *sides]))


def filter_any_nonzero(df: DataFrame) -> DataFrame:
    """Keep the active rows."""
    return df.where(is_active())
