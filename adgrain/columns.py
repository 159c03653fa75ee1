"""Column names shared by the operators, in the order the outputs use them."""

DOMAIN = "DOMAIN_NAME"
CATEGORY_LIST = "METACATEGORY"
CATEGORY_ID = "METACATEGORY_ID"

# The seven attributes whose change triggers a dimension update.
TRACKED = [
    "METACATEGORY_NAME",
    "METACATEGORY_DESCRIPTION",
    "METACATEGORY_CODE",
    "IAB2_TIER_1_NAME",
    "IAB2_TIER_2_NAME",
    "IAB2_TIER_3_NAME",
    "IAB2_TIER_4_NAME",
]
CATEGORY_ATTRS = TRACKED[:3]
TIERS = TRACKED[3:]
DIM_KEYS = [DOMAIN, CATEGORY_ID]

# Column order of the domain/category dimension snapshot.
DIMENSION_COLUMNS = [DOMAIN, CATEGORY_ID, *TRACKED, "created_at", "last_modified_at", "uid"]
# Column order of the staged merge source.
STAGED_COLUMNS = [DOMAIN, CATEGORY_ID, *TRACKED, "update_time", "UID"]

FACT_DOMAIN = "RewrittenPageURLDomain"
DAY = "ReportDay"
DEVICE = "IABDeviceType"

# Group keys of the bid rollup, which are also the keys shared with the CPR rollup.
BID_KEYS = [
    FACT_DOMAIN,
    DAY,
    "UserGeoCountry",
    "IABMediaSubtype",
    "IABDistributionChannel",
    DEVICE,
    "PublisherAccountID",
]
# Group keys of the CPR rollup.
CPR_KEYS = [
    FACT_DOMAIN,
    DAY,
    "IABDistributionChannel",
    "IABMediaSubtype",
    "UserGeoCountry",
    "VideoPlcmt",
    DEVICE,
    "PublisherAccountID",
    "IsDirect",
]
SLICE_KEYS = ["VideoPlcmt", "IsDirect"]

# (input measure, output name) pairs summed by each rollup.
CPR_MEASURES = [
    ("Clicks", "Clicks"),
    ("ImpressionsWithClickMacro", "ImpressionsWithClickMacro"),
    ("CPRMarketDemandPartnerSpendInUSD", "CPRMarketDemandPartnerSpendInUSD"),
    ("CPRMarketPublisherRevenueInUSD", "CPRMarketPublisherRevenueInUSD"),
    ("CPRMarketImpressions", "CPRMarketImpressions"),
    ("CPRMarketRequests", "CPRMarketRequests"),
    ("CPRAllRequests", "CPRAllRequests"),
    ("CPRExchangeFills", "CPRExchangeFills"),
    ("CPRPrivateMarketImpressions", "CPRPrivateMarketImpressions"),
]
BID_MEASURES = [
    ("CompleteFirstOccurrence", "CompleteFirstOccurrence"),
    ("StartFirstOccurrence", "StartFirstOccurrence"),
    ("Viewables", "Viewables"),
    ("ViewabilityMeasures", "ViewabilityMeasures"),
    ("Fills", "Fills"),
    ("NonZeroBids", "NonZeroBids"),
    ("Impressions", "Impressions"),
    ("DealVolumeDealInfo", "DealVolumeDealInfo"),
    ("NonZeroBidsValueInUSD", "NonZeroBidsValueInUSD"),
    ("SpendInUSD", "BidSpendInUSD"),
]
CPR_SUMS = [out for _, out in CPR_MEASURES]
BID_SUMS = [out for _, out in BID_MEASURES]

RATIO_COLUMNS = [
    "ClickThroughRate",
    "RevenuePerImpression",
    "CostPerImpression",
    "VTR",
    "Viewability",
    "ox_win_rate",
    "pub_win_rate",
    "bid_cpm",
    "Bid_Guidance",
]

# The eleven columns that identify a row of the performance fact.
PERFORMANCE_KEYS = [
    FACT_DOMAIN,
    "domain_id",
    "app_name",
    DAY,
    "IABDistributionChannel",
    "IABMediaSubtype",
    "UserGeoCountry",
    "VideoPlcmt",
    DEVICE,
    "PublisherAccountID",
    "IsDirect",
]
# Column order of the performance fact (39 columns).
PERFORMANCE_COLUMNS = [
    *PERFORMANCE_KEYS,
    "CPRClicks",
    "ImpressionsWithClickMacro",
    "CPRMarketDemandPartnerSpendInUSD",
    "CPRMarketPublisherRevenueInUSD",
    "CPRMarketRequests",
    "CPRAllRequests",
    "CPRPrivateMarketImpressions",
    *BID_SUMS,
    *RATIO_COLUMNS,
    "created_at",
    "last_modified_at",
]
