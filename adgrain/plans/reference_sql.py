"""Reference SQL: independent DuckDB statements of what the queries return.

The tests run these over the input tables registered as views under their own
names and compare the rows with the Spark plans. They are written the
straightforward way (join every row, form every pair, DISTINCT at the end),
which is what the Spark plans avoid at scale. ``{first}``, ``{last}``,
``{day}``, ``{run_ts}`` and ``{earlier_ts}`` stand for run parameters and are
filled in by ``bind``. New surrogate ids are written as
``md5(domain || '|' || token)`` so that results are reproducible.
"""

from __future__ import annotations

# Characters Python's str.isspace() accepts, as an RE2 character class.
WS = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

TRACKED = [
    "METACATEGORY_NAME",
    "METACATEGORY_DESCRIPTION",
    "METACATEGORY_CODE",
    "IAB2_TIER_1_NAME",
    "IAB2_TIER_2_NAME",
    "IAB2_TIER_3_NAME",
    "IAB2_TIER_4_NAME",
]
TIERS = TRACKED[3:]


def bind(sql: str, **params: str) -> str:
    """Fill in ``{name}`` placeholders; other braces are left alone."""
    for name, value in params.items():
        sql = sql.replace("{" + name + "}", str(value))
    return sql


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


# --- facts and their lookups -------------------------------------------------------------

DISTINCT_DOMAIN_META = "SELECT DISTINCT domain_name, id AS domain_id, APP_NAME, SourceTable FROM domain_app_dim"

# Fact traffic of domains that are not known domains.
UNKNOWN_FACT_DOMAINS = f"""WITH known AS (
    SELECT DISTINCT domain_name FROM domain_app_dim WHERE domain_name IS NOT NULL
),
unknown AS (
    SELECT 'cpr_daily' AS fact_table, RewrittenPageURLDomain, ReportDay FROM cpr_daily c
    WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.domain_name = c.RewrittenPageURLDomain)
    UNION ALL
    SELECT 'bid_daily', RewrittenPageURLDomain, ReportDay FROM bid_daily b
    WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.domain_name = b.RewrittenPageURLDomain)
),
grouped AS (
    SELECT fact_table, RewrittenPageURLDomain, ReportDay, COUNT(*) AS fact_rows FROM unknown GROUP BY ALL
)
SELECT g.*, COALESCE(regexp_replace(lower({_trim('g.RewrittenPageURLDomain')}), '^www[.]', '')
    IN (SELECT domain_name FROM known), FALSE) AS known_lowercase
FROM grouped g"""

# Device ids of the facts against the device lookup.
DEVICE_TYPE_ANOMALIES = """WITH d AS (
    SELECT DISTINCT id, type_name FROM device_type_dim WHERE id IS NOT NULL AND type_name IS NOT NULL
),
names AS (SELECT id, list_sort(list(type_name)) AS names FROM d GROUP BY id),
shared AS (SELECT type_name, COUNT(*) AS ids FROM d GROUP BY type_name),
cpr AS (SELECT IABDeviceType AS device_id, COUNT(*) AS n FROM cpr_daily GROUP BY 1),
bid AS (SELECT IABDeviceType AS device_id, COUNT(*) AS n FROM bid_daily GROUP BY 1),
ids AS (SELECT device_id FROM cpr UNION SELECT device_id FROM bid)
SELECT i.device_id, COALESCE(nm.names, CAST([] AS VARCHAR[])) AS names,
    COALESCE(c.n, 0) AS cpr_rows, COALESCE(b.n, 0) AS bid_rows,
    CASE WHEN nm.names IS NULL THEN 'unknown'
         WHEN len(nm.names) >= 2 THEN 'several_names'
         WHEN (SELECT s.ids FROM shared s WHERE s.type_name = nm.names[1]) >= 2 THEN 'shared_name'
         ELSE 'ok' END AS status
FROM ids i
LEFT JOIN names nm ON nm.id = i.device_id
LEFT JOIN cpr c ON c.device_id IS NOT DISTINCT FROM i.device_id
LEFT JOIN bid b ON b.device_id IS NOT DISTINCT FROM i.device_id"""


# --- dimension --------------------------------------------------------------------------

_TIER_COLS = ", ".join(f"d.{t}" for t in TIERS)

_TOKENS = f"""tokens AS (
    SELECT d.DOMAIN_NAME, d.METACATEGORY, {_TIER_COLS}, {_trim('t.tok')} AS METACATEGORY_ID
    FROM domain_source d, unnest(string_split(COALESCE(d.METACATEGORY, ''), ',')) AS t(tok)
)"""

_ENRICHED = """enriched AS (
    SELECT t.DOMAIN_NAME, t.METACATEGORY_ID, c.METACATEGORY_NAME, c.METACATEGORY_DESCRIPTION,
           c.METACATEGORY_CODE, t.IAB2_TIER_1_NAME, t.IAB2_TIER_2_NAME, t.IAB2_TIER_3_NAME, t.IAB2_TIER_4_NAME,
           t.METACATEGORY AS source_list
    FROM tokens t LEFT JOIN category_dim c ON t.METACATEGORY_ID = CAST(c.UID AS VARCHAR)
)"""

_VALUES9 = "DOMAIN_NAME, METACATEGORY_ID, " + ", ".join(TRACKED)


def _staged_cte(clean: bool = False, domain_uid: bool = False) -> str:
    """Staged rows; new ids are md5(domain | token), or md5(domain | list) per
    feed row when one id is kept per domain."""
    row_uid = "md5(COALESCE(DOMAIN_NAME, '') || '|' || COALESCE(source_list, ''))" if domain_uid else "NULL"
    rows = f"SELECT {_VALUES9}, {row_uid} AS row_uid FROM enriched"
    if clean:
        rows = f"SELECT {_VALUES9}, MIN(row_uid) AS row_uid FROM ({rows}) WHERE DOMAIN_NAME IS NOT NULL GROUP BY ALL"
    if domain_uid:
        known = "SELECT DOMAIN_NAME, MIN(uid) AS uid FROM domain_category_dim WHERE uid IS NOT NULL GROUP BY DOMAIN_NAME"
        fallback = "r.row_uid"
    else:
        known = "SELECT DISTINCT DOMAIN_NAME, uid FROM domain_category_dim WHERE uid IS NOT NULL"
        fallback = "md5(COALESCE(r.DOMAIN_NAME, '') || '|' || r.METACATEGORY_ID)"
    return f"""known_uids AS ({known}),
staged AS (
    SELECT r.DOMAIN_NAME, r.METACATEGORY_ID, {", ".join("r." + c for c in TRACKED)},
           COALESCE(k.uid, {fallback}) AS UID
    FROM ({rows}) r LEFT JOIN known_uids k ON r.DOMAIN_NAME = k.DOMAIN_NAME
)"""


_STAGED = _staged_cte()


def _pairs(null_safe: bool = False) -> str:
    sel = ", ".join(f"s.{c} AS s_{c}" for c in TRACKED)
    if null_safe:
        flags = ", ".join(f"(t.{c} IS DISTINCT FROM s.{c}) AS ch_{c}" for c in TRACKED)
    else:
        flags = ", ".join(f"COALESCE(t.{c} <> s.{c}, FALSE) AS ch_{c}" for c in TRACKED)
    per_col = ", ".join(f"bool_or(ch_{c}) AS any_{c}, bool_or(s_{c} IS NOT NULL) AS has_{c}" for c in TRACKED)
    any_change = " OR ".join(f"ch_{c}" for c in TRACKED)
    return f"""snap AS (SELECT *, row_number() OVER () AS rid FROM domain_category_dim),
pairs AS (
    SELECT t.rid, t.DOMAIN_NAME, t.METACATEGORY_ID, t.uid, {sel}, {flags}
    FROM snap t JOIN staged s ON t.DOMAIN_NAME = s.DOMAIN_NAME AND t.METACATEGORY_ID = s.METACATEGORY_ID
),
per_row AS (
    SELECT rid, COUNT(*) AS matches, bool_or({any_change}) AS changed, {per_col}
    FROM pairs GROUP BY rid
)"""


def _dimension_ctes(null_safe: bool = False, clean: bool = False, domain_uid: bool = False) -> str:
    return f"WITH {_TOKENS},\n{_ENRICHED},\n{_staged_cte(clean, domain_uid)},\n{_pairs(null_safe)}\n"


_DIM_CTES = _dimension_ctes()
_DIM12 = """DOMAIN_NAME, METACATEGORY_ID, METACATEGORY_NAME, METACATEGORY_DESCRIPTION, METACATEGORY_CODE,
    IAB2_TIER_1_NAME, IAB2_TIER_2_NAME, IAB2_TIER_3_NAME, IAB2_TIER_4_NAME, created_at, last_modified_at, uid"""

# One row per feed row and trimmed token.
EXPLODE_CATEGORIES = f"""WITH {_TOKENS}
SELECT DOMAIN_NAME, METACATEGORY, IAB2_TIER_1_NAME, IAB2_TIER_2_NAME, IAB2_TIER_3_NAME, IAB2_TIER_4_NAME,
    METACATEGORY_ID FROM tokens"""

# Tokens with the attributes of every category whose id text equals them.
CATEGORY_LOOKUP = f"""WITH {_TOKENS}, {_ENRICHED}
SELECT DOMAIN_NAME, METACATEGORY_ID, METACATEGORY_NAME, METACATEGORY_DESCRIPTION, METACATEGORY_CODE
FROM enriched"""

# Staged merge source with new ids written as md5(domain | token), stamped run_ts.
STAGED_ROWS_MD5_IDS = f"""WITH {_TOKENS}, {_ENRICHED}, {_STAGED}
SELECT DOMAIN_NAME, METACATEGORY_ID, METACATEGORY_NAME, METACATEGORY_DESCRIPTION, METACATEGORY_CODE,
    IAB2_TIER_1_NAME, IAB2_TIER_2_NAME, IAB2_TIER_3_NAME, IAB2_TIER_4_NAME,
    TIMESTAMP '{{run_ts}}' AS update_time, UID
FROM staged"""

DISTINCT_DOMAIN_UIDS = "SELECT DISTINCT DOMAIN_NAME, uid FROM domain_category_dim WHERE uid IS NOT NULL"

DOMAIN_UID_MULTIPLICITY = """SELECT DOMAIN_NAME, COUNT(DISTINCT uid) AS uid_count, COUNT(*) AS row_count,
    MIN(uid) AS smallest_uid
FROM domain_category_dim WHERE DOMAIN_NAME IS NOT NULL
GROUP BY DOMAIN_NAME HAVING COUNT(DISTINCT uid) >= 2"""

DUPLICATE_DIMENSION_KEYS = """WITH g AS (
    SELECT DOMAIN_NAME, METACATEGORY_ID, COUNT(*) AS row_count, COUNT(DISTINCT uid) AS uid_count
    FROM domain_category_dim GROUP BY ALL HAVING COUNT(*) >= 2
),
v AS (
    SELECT DOMAIN_NAME, METACATEGORY_ID, COUNT(*) AS variants
    FROM (SELECT DISTINCT * FROM domain_category_dim) GROUP BY ALL
)
SELECT g.DOMAIN_NAME, g.METACATEGORY_ID, g.row_count, g.uid_count, v.variants = 1 AS identical_rows
FROM g JOIN v ON g.DOMAIN_NAME IS NOT DISTINCT FROM v.DOMAIN_NAME
    AND g.METACATEGORY_ID IS NOT DISTINCT FROM v.METACATEGORY_ID"""

STALE_DIMENSION_ROWS = f"""WITH {_TOKENS}
SELECT t.DOMAIN_NAME, t.METACATEGORY_ID, t.uid, t.last_modified_at,
    EXISTS (SELECT 1 FROM domain_source d WHERE d.DOMAIN_NAME = t.DOMAIN_NAME) AS domain_in_feed
FROM domain_category_dim t
WHERE NOT EXISTS (
    SELECT 1 FROM tokens k WHERE k.DOMAIN_NAME = t.DOMAIN_NAME AND k.METACATEGORY_ID = t.METACATEGORY_ID)"""

UNMATCHED_CATEGORY_TOKENS = f"""WITH {_TOKENS},
ids AS (SELECT DISTINCT CAST(UID AS VARCHAR) AS t FROM category_dim WHERE UID IS NOT NULL),
unmatched AS (SELECT * FROM tokens WHERE METACATEGORY_ID NOT IN (SELECT t FROM ids))
SELECT METACATEGORY_ID, COUNT(*) AS token_rows, COUNT(DISTINCT DOMAIN_NAME) AS domains,
    CASE WHEN METACATEGORY_ID = '' THEN 'empty'
         WHEN regexp_full_match(METACATEGORY_ID, '0[0-9]*') AND ltrim(METACATEGORY_ID, '0') IN (SELECT t FROM ids)
         THEN 'leading_zero'
         ELSE 'unknown' END AS kind
FROM unmatched GROUP BY METACATEGORY_ID"""

# Every (snapshot row, staged row) pair with equal keys.
MERGE_MATCH_PAIRS = (
    _DIM_CTES
    + "SELECT DOMAIN_NAME, METACATEGORY_ID, uid AS snapshot_uid, ("
    + " OR ".join(f"ch_{c}" for c in TRACKED)
    + ") AS changed FROM pairs"
)

# Snapshot rows the refresh leaves untouched.
MERGE_KEEP_REST = _DIM_CTES + f"""SELECT {_DIM12} FROM snap
WHERE rid NOT IN (SELECT rid FROM per_row WHERE changed)"""

_UPDATED_VALUES = ", ".join(f"p.s_{c} AS {c}" for c in TRACKED)

# Snapshot rows the refresh updates, after the update.
MERGE_UPDATE_CHANGED = _DIM_CTES + f"""SELECT t.DOMAIN_NAME, t.METACATEGORY_ID, {_UPDATED_VALUES},
    t.created_at, TIMESTAMP '{{run_ts}}' AS last_modified_at, t.uid
FROM snap t JOIN per_row r ON t.rid = r.rid AND r.changed JOIN pairs p ON p.rid = t.rid"""


def _name_list(prefix_condition) -> str:
    items = ", ".join(f"CASE WHEN {prefix_condition(c)} THEN '{c}' END" for c in TRACKED)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


# Rows the refresh updates, with the tracked columns that change.
DIMENSION_CHANGE_PREVIEW = _DIM_CTES + f"""SELECT t.DOMAIN_NAME, t.METACATEGORY_ID, t.uid,
    {_name_list(lambda c: f"r.any_{c}")} AS changed_columns, r.matches AS staged_matches
FROM snap t JOIN per_row r ON t.rid = r.rid WHERE r.changed"""

# Rows left NULL although a partner has a value.
MISSED_NULL_FILLS = _DIM_CTES + f"""SELECT t.DOMAIN_NAME, t.METACATEGORY_ID, t.uid,
    {_name_list(lambda c: f"t.{c} IS NULL AND r.has_{c}")} AS missing_columns
FROM snap t JOIN per_row r ON t.rid = r.rid
WHERE NOT r.changed AND ({" OR ".join(f"(t.{c} IS NULL AND r.has_{c})" for c in TRACKED)})"""

# Keys matched by two or more staged rows.
MERGE_CONFLICT_CHECK = _DIM_CTES + """, staged_keys AS (
    SELECT DOMAIN_NAME, METACATEGORY_ID, COUNT(*) AS staged_rows FROM staged
    WHERE DOMAIN_NAME IS NOT NULL GROUP BY ALL
)
SELECT t.DOMAIN_NAME, t.METACATEGORY_ID, COUNT(*) AS snapshot_rows, MAX(k.staged_rows) AS staged_rows,
    bool_or(r.changed) AS would_update
FROM snap t JOIN staged_keys k ON t.DOMAIN_NAME = k.DOMAIN_NAME AND t.METACATEGORY_ID = k.METACATEGORY_ID
JOIN per_row r ON r.rid = t.rid
WHERE k.staged_rows >= 2
GROUP BY t.DOMAIN_NAME, t.METACATEGORY_ID"""

_INSERTED = """SELECT * FROM staged s WHERE NOT EXISTS (
    SELECT 1 FROM domain_category_dim t WHERE t.DOMAIN_NAME = s.DOMAIN_NAME AND t.METACATEGORY_ID = s.METACATEGORY_ID)"""

# One-row report of what a refresh does.
DOMAIN_DIM_CHANGE_SUMMARY = _DIM_CTES + f""", counts AS (
    SELECT (SELECT COUNT(*) FROM snap) AS snapshot_rows,
           (SELECT COUNT(*) FROM per_row WHERE changed) AS updated_rows,
           (SELECT COUNT(*) FROM ({_INSERTED})) AS inserted_rows,
           COALESCE((SELECT bool_or(changed AND matches > 1) FROM per_row), FALSE) AS would_fail
)
SELECT snapshot_rows, updated_rows, snapshot_rows - updated_rows AS unchanged_rows, inserted_rows,
    snapshot_rows + inserted_rows AS result_rows, would_fail
FROM counts"""

def _next_snapshot(null_safe: bool = False, clean: bool = False, domain_uid: bool = False) -> str:
    inserted = """SELECT * FROM staged s WHERE NOT EXISTS (
    SELECT 1 FROM domain_category_dim t WHERE t.DOMAIN_NAME = s.DOMAIN_NAME AND t.METACATEGORY_ID = s.METACATEGORY_ID)"""
    return _dimension_ctes(null_safe, clean, domain_uid) + f"""SELECT t.DOMAIN_NAME, t.METACATEGORY_ID,
    {", ".join(f"CASE WHEN r.changed THEN p.s_{c} ELSE t.{c} END AS {c}" for c in TRACKED)},
    t.created_at, CASE WHEN r.changed THEN TIMESTAMP '{{run_ts}}' ELSE t.last_modified_at END AS last_modified_at,
    t.uid
FROM snap t LEFT JOIN per_row r ON t.rid = r.rid LEFT JOIN pairs p ON p.rid = t.rid AND r.changed
UNION ALL
SELECT DOMAIN_NAME, METACATEGORY_ID, {", ".join(TRACKED)},
    TIMESTAMP '{{run_ts}}', TIMESTAMP '{{run_ts}}', UID
FROM ({inserted})"""


def _would_fail(null_safe: bool = False, clean: bool = False, domain_uid: bool = False) -> str:
    return _dimension_ctes(null_safe, clean, domain_uid) + (
        "SELECT COALESCE(bool_or(changed AND matches > 1), FALSE) AS would_fail FROM per_row"
    )


# The next snapshot of one refresh at run_ts, each variant; new ids as md5 (see _staged_cte).
NEXT_SNAPSHOT_MD5_IDS = _next_snapshot()
NEXT_SNAPSHOT_NULL_SAFE_MD5_IDS = _next_snapshot(null_safe=True)
NEXT_SNAPSHOT_CLEAN_SOURCE_MD5_IDS = _next_snapshot(clean=True)
NEXT_SNAPSHOT_DOMAIN_UID_MD5_IDS = _next_snapshot(domain_uid=True)
NEXT_SNAPSHOT_ALL_FIXES_MD5_IDS = _next_snapshot(null_safe=True, clean=True, domain_uid=True)
# Whether that refresh fails: a changed snapshot row with several staged partners.
WOULD_FAIL = _would_fail()
WOULD_FAIL_NULL_SAFE = _would_fail(null_safe=True)
WOULD_FAIL_CLEAN_SOURCE = _would_fail(clean=True)
WOULD_FAIL_DOMAIN_UID = _would_fail(domain_uid=True)
WOULD_FAIL_ALL_FIXES = _would_fail(null_safe=True, clean=True, domain_uid=True)

# --- reports ----------------------------------------------------------------------------

# Identical fact rows delivered more than once, per table and day.
DUPLICATE_FACT_DELIVERIES = """WITH cc AS (
    SELECT RewrittenPageURLDomain, ReportDay, IABDistributionChannel, IABMediaSubtype, UserGeoCountry,
           IABDeviceType, PublisherAccountID, VideoPlcmt, IsDirect, Clicks, ImpressionsWithClickMacro,
           CPRMarketDemandPartnerSpendInUSD, CPRMarketPublisherRevenueInUSD, CPRMarketImpressions,
           CPRMarketRequests, CPRAllRequests, CPRExchangeFills, CPRPrivateMarketImpressions, COUNT(*) AS copies
    FROM cpr_daily GROUP BY ALL HAVING COUNT(*) > 1
), bb AS (
    SELECT RewrittenPageURLDomain, ReportDay, IABDistributionChannel, IABMediaSubtype, UserGeoCountry,
           IABDeviceType, PublisherAccountID, CompleteFirstOccurrence, StartFirstOccurrence, Viewables,
           ViewabilityMeasures, Fills, NonZeroBids, Impressions, DealVolumeDealInfo, NonZeroBidsValueInUSD,
           SpendInUSD, COUNT(*) AS copies
    FROM bid_daily GROUP BY ALL HAVING COUNT(*) > 1
)
SELECT 'cpr_daily' AS fact_table, ReportDay, COUNT(*) AS repeated_rows, CAST(SUM(copies - 1) AS BIGINT) AS extra_copies
FROM cc GROUP BY ReportDay
UNION ALL
SELECT 'bid_daily', ReportDay, COUNT(*), CAST(SUM(copies - 1) AS BIGINT) FROM bb GROUP BY ReportDay"""

# Per known domain and day, every fact row counted once.
DOMAIN_DAILY_TOTALS = """WITH known AS (SELECT DISTINCT domain_name FROM domain_app_dim),
b AS (
    SELECT RewrittenPageURLDomain, ReportDay, CAST(SUM(Impressions) AS BIGINT) AS Impressions,
           CAST(SUM(Fills) AS BIGINT) AS Fills, CAST(SUM(NonZeroBids) AS BIGINT) AS NonZeroBids,
           CAST(SUM(NonZeroBidsValueInUSD) AS DECIMAL(28,2)) AS NonZeroBidsValueInUSD,
           CAST(SUM(SpendInUSD) AS DECIMAL(28,2)) AS BidSpendInUSD
    FROM bid_daily WHERE ReportDay IS NOT NULL AND RewrittenPageURLDomain IN (SELECT domain_name FROM known)
    GROUP BY ALL
),
c AS (
    SELECT RewrittenPageURLDomain, ReportDay, CAST(SUM(Clicks) AS BIGINT) AS Clicks,
           CAST(SUM(ImpressionsWithClickMacro) AS BIGINT) AS ImpressionsWithClickMacro,
           CAST(SUM(CPRMarketImpressions) AS BIGINT) AS CPRMarketImpressions,
           CAST(SUM(CPRMarketDemandPartnerSpendInUSD) AS DECIMAL(28,2)) AS CPRMarketDemandPartnerSpendInUSD,
           CAST(SUM(CPRMarketPublisherRevenueInUSD) AS DECIMAL(28,2)) AS CPRMarketPublisherRevenueInUSD
    FROM cpr_daily WHERE ReportDay IS NOT NULL AND RewrittenPageURLDomain IN (SELECT domain_name FROM known)
    GROUP BY ALL
)
SELECT COALESCE(b.RewrittenPageURLDomain, c.RewrittenPageURLDomain) AS RewrittenPageURLDomain,
    COALESCE(b.ReportDay, c.ReportDay) AS ReportDay,
    b.Impressions, b.Fills, b.NonZeroBids, b.NonZeroBidsValueInUSD, b.BidSpendInUSD,
    c.Clicks, c.ImpressionsWithClickMacro, c.CPRMarketImpressions, c.CPRMarketDemandPartnerSpendInUSD,
    c.CPRMarketPublisherRevenueInUSD,
    CAST(c.Clicks AS DOUBLE) / NULLIF(CAST(c.ImpressionsWithClickMacro AS DOUBLE), 0) AS ClickThroughRate,
    CAST(c.CPRMarketPublisherRevenueInUSD AS DOUBLE) / NULLIF(CAST(c.CPRMarketImpressions AS DOUBLE), 0) AS RevenuePerImpression,
    CAST(b.Fills AS DOUBLE) / NULLIF(CAST(b.NonZeroBids AS DOUBLE), 0) AS ox_win_rate,
    CAST(b.Impressions AS DOUBLE) / NULLIF(CAST(b.Fills AS DOUBLE), 0) AS pub_win_rate,
    CAST(b.NonZeroBidsValueInUSD AS DOUBLE) / NULLIF(CAST(b.NonZeroBids AS DOUBLE), 0) AS bid_cpm
FROM b FULL JOIN c ON b.RewrittenPageURLDomain = c.RewrittenPageURLDomain AND b.ReportDay = c.ReportDay"""


# Money by day: all fact rows, rows of known domains, and rows repeated per known-domain row and device name.
MONEY_BEFORE_THE_FACT = """WITH m AS (SELECT DISTINCT domain_name d, id, APP_NAME, SourceTable FROM domain_app_dim),
dev AS (SELECT DISTINCT id, type_name FROM device_type_dim),
f AS (
    SELECT ReportDay, RewrittenPageURLDomain d, IABDeviceType v, 'BidSpendInUSD' measure, SpendInUSD usd FROM bid_daily
    UNION ALL SELECT ReportDay, RewrittenPageURLDomain, IABDeviceType, 'CPRMarketDemandPartnerSpendInUSD',
        CPRMarketDemandPartnerSpendInUSD FROM cpr_daily
    UNION ALL SELECT ReportDay, RewrittenPageURLDomain, IABDeviceType, 'CPRMarketPublisherRevenueInUSD',
        CPRMarketPublisherRevenueInUSD FROM cpr_daily
),
counted AS (
    SELECT f.*, (SELECT count(*) FROM m WHERE m.d = f.d) n, greatest(1, (SELECT count(*) FROM dev WHERE dev.id = f.v)) k FROM f
),
names AS (SELECT UNNEST(['BidSpendInUSD', 'CPRMarketDemandPartnerSpendInUSD', 'CPRMarketPublisherRevenueInUSD']) measure),
days AS (SELECT DISTINCT ReportDay FROM f WHERE ReportDay IS NOT NULL)
SELECT days.ReportDay, names.measure, COALESCE(SUM(usd), 0), COALESCE(SUM(usd) FILTER (n > 0), 0), COALESCE(SUM(usd * n * k), 0)
FROM days CROSS JOIN names LEFT JOIN counted c ON c.ReportDay = days.ReportDay AND c.measure = names.measure GROUP BY ALL"""

# Sums and distinct domains at each level of day, channel and country, without the ratios.
TOTALS_BY_LEVEL = """WITH f AS (
    SELECT ReportDay d, IABDistributionChannel c, UserGeoCountry g, RewrittenPageURLDomain n, Clicks k, CPRAllRequests r,
        NULL i, NULL s FROM cpr_daily
    UNION ALL SELECT ReportDay, IABDistributionChannel, UserGeoCountry, RewrittenPageURLDomain, NULL, NULL, Impressions, SpendInUSD
    FROM bid_daily
)
SELECT GROUPING(d) = 0, GROUPING(c) = 0, GROUPING(g) = 0, d, c, g, COUNT(DISTINCT n), CAST(SUM(k) AS BIGINT), CAST(SUM(r) AS BIGINT),
    CAST(SUM(i) AS BIGINT), SUM(s)
FROM f WHERE d IS NOT NULL AND n IN (SELECT domain_name FROM domain_app_dim) GROUP BY CUBE (d, c, g)"""

# Every pair of an unknown and a known domain is compared.
LOOKALIKES = """WITH known AS (SELECT DISTINCT domain_name k FROM domain_app_dim WHERE k IS NOT NULL),
seen AS (
    SELECT RewrittenPageURLDomain u, 1 b, 0 c, SpendInUSD s, 0 p FROM bid_daily
    UNION ALL SELECT RewrittenPageURLDomain, 0, 1, 0, CPRMarketPublisherRevenueInUSD FROM cpr_daily
),
unknown AS (
    SELECT u, CAST(SUM(b) AS BIGINT) b, CAST(SUM(c) AS BIGINT) c, COALESCE(SUM(s), 0) s, COALESCE(SUM(p), 0) p
    FROM seen WHERE u IS NOT NULL AND u NOT IN (SELECT k FROM known) GROUP BY u
),
pairs AS (
    SELECT *, levenshtein(regexp_replace(regexp_replace(lower(u), '^[\\s\\x{a0}]+|[\\s\\x{a0}]+$', '', 'g'), '^www\\.', ''),
        regexp_replace(regexp_replace(lower(k), '^[\\s\\x{a0}]+|[\\s\\x{a0}]+$', '', 'g'), '^www\\.', '')) distance FROM unknown, known
)
SELECT u, k, distance, b, c, s, p FROM pairs WHERE distance <= 1"""

# The week from 7 April 2025 against the one before.
REVENUE_DRIVERS = """WITH w AS (
    SELECT RewrittenPageURLDomain d,
        COALESCE(SUM(CPRMarketPublisherRevenueInUSD) FILTER (ReportDay < '2025-04-07'), 0) r1,
        COALESCE(SUM(CPRMarketPublisherRevenueInUSD) FILTER (ReportDay >= '2025-04-07'), 0) r2,
        COALESCE(SUM(CPRMarketImpressions) FILTER (ReportDay < '2025-04-07'), 0) i1,
        COALESCE(SUM(CPRMarketImpressions) FILTER (ReportDay >= '2025-04-07'), 0) i2
    FROM cpr_daily WHERE ReportDay BETWEEN '2025-03-31' AND '2025-04-13' GROUP BY d
),
t AS (SELECT *, SUM(i2) OVER () / SUM(i1) OVER () market, i1 > 0 AND i2 > 0 AND SUM(i1) OVER () > 0 stays FROM w)
SELECT d, r1, r2, ROUND(IF(stays, r1 * (market - 1), 0) + 1e-9, 6), ROUND(IF(stays, r1 * (i2 / i1 - market), 0) + 1e-9, 6),
    ROUND(IF(stays, r2 - r1 * i2 / i1, 0) + 1e-9, 6), ROUND(CAST(IF(stays, 0, r2 - r1) AS DOUBLE) + 1e-9, 6) FROM t"""

# Scores of all 13 possible days, from the pairs of days before and after each.
TRAFFIC_BREAKS = """WITH days AS (SELECT CAST(UNNEST(range(DATE '2025-03-31', DATE '2025-04-14', INTERVAL 1 DAY)) AS DATE) AS day),
d AS (
    SELECT DISTINCT RewrittenPageURLDomain n FROM cpr_daily
    WHERE n IS NOT NULL AND ReportDay BETWEEN '2025-03-31' AND '2025-04-13'
),
sums AS (SELECT RewrittenPageURLDomain n, ReportDay AS day, SUM(CPRAllRequests) x FROM cpr_daily GROUP BY ALL),
t AS (SELECT d.n, days.day, CAST(COALESCE(x, 0) AS DOUBLE) x FROM d CROSS JOIN days LEFT JOIN sums s ON s.n = d.n AND s.day = days.day),
scores AS (
    SELECT a.n, b.day, CAST(SUM(SIGN(z.x - a.x)) AS INT) score FROM t a JOIN t z ON a.n = z.n AND a.day < z.day
    JOIN days b ON a.day < b.day AND z.day >= b.day GROUP BY ALL
),
best AS (SELECT n, day, score FROM scores QUALIFY ROW_NUMBER() OVER (PARTITION BY n ORDER BY ABS(score) DESC, day) = 1)
SELECT best.n, best.day, score, AVG(x) FILTER (t.day < best.day), AVG(x) FILTER (t.day >= best.day), ABS(score) >= 43
FROM best JOIN t ON t.n = best.n GROUP BY best.n, best.day, score"""

# One row per key and one id per domain; stamps and ids alone, since equally late rows may differ in the rest.
REPAIRED_KEYS = """SELECT DOMAIN_NAME, METACATEGORY_ID, MAX(last_modified_at),
    (SELECT MIN(uid) FROM domain_category_dim o WHERE o.DOMAIN_NAME = d.DOMAIN_NAME)
FROM domain_category_dim d WHERE DOMAIN_NAME IS NOT NULL AND METACATEGORY_ID IS NOT NULL GROUP BY ALL"""
