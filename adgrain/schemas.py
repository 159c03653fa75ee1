"""Schemas of the input tables and of the two written tables."""

import re

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from adgrain import columns as C

INPUT_DDL = {
    "domain_source": (
        "DOMAIN_NAME string, METACATEGORY string, IAB2_TIER_1_NAME string, "
        "IAB2_TIER_2_NAME string, IAB2_TIER_3_NAME string, IAB2_TIER_4_NAME string"
    ),
    "category_dim": (
        "UID bigint, METACATEGORY_NAME string, METACATEGORY_DESCRIPTION string, "
        "METACATEGORY_CODE string"
    ),
    "domain_category_dim": (
        "DOMAIN_NAME string, METACATEGORY_ID string, METACATEGORY_NAME string, "
        "METACATEGORY_DESCRIPTION string, METACATEGORY_CODE string, IAB2_TIER_1_NAME string, "
        "IAB2_TIER_2_NAME string, IAB2_TIER_3_NAME string, IAB2_TIER_4_NAME string, "
        "created_at timestamp, last_modified_at timestamp, uid string"
    ),
    "domain_app_dim": "domain_name string, id bigint, APP_NAME string, SourceTable string",
    "device_type_dim": "id bigint, type_name string",
    "cpr_daily": (
        "RewrittenPageURLDomain string, ReportDay date, IABDistributionChannel string, "
        "IABMediaSubtype string, UserGeoCountry string, IABDeviceType bigint, "
        "PublisherAccountID bigint, VideoPlcmt bigint, IsDirect boolean, Clicks bigint, "
        "ImpressionsWithClickMacro bigint, CPRMarketDemandPartnerSpendInUSD decimal(18,2), "
        "CPRMarketPublisherRevenueInUSD decimal(18,2), CPRMarketImpressions bigint, "
        "CPRMarketRequests bigint, CPRAllRequests bigint, CPRExchangeFills bigint, "
        "CPRPrivateMarketImpressions bigint"
    ),
    "bid_daily": (
        "RewrittenPageURLDomain string, ReportDay date, IABDistributionChannel string, "
        "IABMediaSubtype string, UserGeoCountry string, IABDeviceType bigint, "
        "PublisherAccountID bigint, CompleteFirstOccurrence bigint, StartFirstOccurrence bigint, "
        "Viewables bigint, ViewabilityMeasures bigint, Fills bigint, NonZeroBids bigint, "
        "Impressions bigint, DealVolumeDealInfo bigint, NonZeroBidsValueInUSD decimal(18,2), "
        "SpendInUSD decimal(18,2)"
    ),
}

INPUT_TABLES = list(INPUT_DDL)

DIMENSION_DDL = INPUT_DDL["domain_category_dim"]

PERFORMANCE_DDL = (
    "RewrittenPageURLDomain string, domain_id string, app_name string, ReportDay date, "
    "IABDistributionChannel string, IABMediaSubtype string, UserGeoCountry string, "
    "VideoPlcmt bigint, IABDeviceType string, PublisherAccountID string, IsDirect boolean, "
    "CPRClicks bigint, ImpressionsWithClickMacro bigint, "
    "CPRMarketDemandPartnerSpendInUSD decimal(28,2), CPRMarketPublisherRevenueInUSD decimal(28,2), "
    "CPRMarketRequests bigint, CPRAllRequests bigint, CPRPrivateMarketImpressions bigint, "
    "CompleteFirstOccurrence bigint, StartFirstOccurrence bigint, Viewables bigint, "
    "ViewabilityMeasures bigint, Fills bigint, NonZeroBids bigint, Impressions bigint, "
    "DealVolumeDealInfo bigint, NonZeroBidsValueInUSD decimal(28,2), BidSpendInUSD decimal(28,2), "
    "ClickThroughRate double, RevenuePerImpression double, CostPerImpression double, VTR double, "
    "Viewability double, ox_win_rate double, pub_win_rate double, bid_cpm double, "
    "Bid_Guidance double, created_at timestamp, last_modified_at timestamp"
)


_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "double": DoubleType(),
}


def _type_of(name: str):
    match = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if match:
        return DecimalType(int(match.group(1)), int(match.group(2)))
    return _TYPES[name]


def columns_of(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a comma-separated ``name type`` list."""
    pairs = []
    for item in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, type_name = item.split()
        pairs.append((name, type_name))
    return pairs


def struct_of(ddl: str) -> StructType:
    """StructType of a ``name type`` list, every field nullable."""
    return StructType([StructField(n, _type_of(t), True) for n, t in columns_of(ddl)])


def input_schema(name: str) -> StructType:
    return struct_of(INPUT_DDL[name])


DIMENSION_SCHEMA = struct_of(DIMENSION_DDL)
PERFORMANCE_SCHEMA = struct_of(PERFORMANCE_DDL)

assert [f.name for f in DIMENSION_SCHEMA.fields] == C.DIMENSION_COLUMNS
assert [f.name for f in PERFORMANCE_SCHEMA.fields] == C.PERFORMANCE_COLUMNS
