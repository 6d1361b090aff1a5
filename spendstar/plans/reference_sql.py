"""Reference SQL (DuckDB dialect) stating what the staging, mart and dashboard jobs return.

The raw tables are expected as views named ``raw_google_ads``, ``raw_facebook_ads`` and
``raw_tiktok_ads`` with the payload as JSON text. Builds are stamped 2026-01-02 00:00:00
UTC. Tests run each statement in DuckDB and compare it with the Spark job of the same name.
"""

from __future__ import annotations

from spendstar.functions.keys import NULL_KEY_PART
from spendstar.functions.payload import DATE_PATTERN
from spendstar.platforms import PLATFORMS, PlatformSpec

AS_OF_SQL = "TIMESTAMP '2026-01-02 00:00:00'"


def _valid_object(col: str) -> str:
    return (
        f"CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' "
        f"AND len(json_keys({col})) = len(list_distinct(json_keys({col}))) THEN {col} END"
    )


def _staging_cte(spec: PlatformSpec, name: str | None = None, further: str = "") -> str:
    def text(field: str) -> str:
        return f"json_extract_string(p, '$.\"{field}\"')"

    if spec.numeric_id:
        campaign_id = f"TRY_CAST({text(spec.id_field)} AS DECIMAL(38,0))"
    else:
        campaign_id = (
            f"CASE WHEN json_type(p, '$.\"{spec.id_field}\"') IN ('OBJECT', 'ARRAY') THEN NULL "
            f"ELSE {text(spec.id_field)} END"
        )
    date_text = text(spec.date_field)
    return f"""{name or spec.staging_view} AS (
    SELECT id AS raw_id, synced_timestamp,
        {campaign_id} AS campaign_id,
        {text(spec.name_field)} AS campaign_name,
        TRY_CAST({text(spec.cost_field)} AS DECIMAL(10,2)) AS ad_cost,
        CASE WHEN regexp_full_match({date_text}, '{DATE_PATTERN}')
             THEN CAST(TRY_STRPTIME(substr({date_text}, 1, 10), '%Y-%m-%d') AS DATE) END AS ad_date,
        '{spec.name}' AS platform{further}
    FROM (SELECT id, synced_timestamp, {_valid_object("raw_payload")} AS p FROM {spec.raw_table})
)"""


# CTEs for the three staging views and int_all_ads_campaigns (``ads``).
STAGING_CTES = ",\n".join(_staging_cte(s) for s in PLATFORMS) + f""",
ads AS (
    SELECT md5(coalesce(campaign_id, '{NULL_KEY_PART}') || '-' || platform) AS campaign_sk, *
    FROM (
        {" UNION ALL ".join(
            f"SELECT raw_id, synced_timestamp, CAST(campaign_id AS VARCHAR) AS campaign_id, campaign_name, ad_cost, ad_date, platform FROM {s.staging_view}"
            for s in PLATFORMS)}
    )
)"""

# CTEs for the four marts on top of STAGING_CTES.
MART_CTES = STAGING_CTES + f""",
dim_platforms AS (
    SELECT md5(platform_name) AS platform_sk, platform_name, platform_description,
        {AS_OF_SQL} AS dbt_created_at, {AS_OF_SQL} AS dbt_updated_at
    FROM (VALUES {", ".join(f"('{s.name}', '{s.description}')" for s in PLATFORMS)}) AS t(platform_name, platform_description)
),
dim_dates AS (
    SELECT md5(CAST(full_date AS VARCHAR)) AS date_sk, full_date,
        CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
        CAST(weekofyear(full_date) AS INTEGER) AS week, CAST(isodow(full_date) AS INTEGER) AS day_of_week,
        dayname(full_date) AS day_name, isodow(full_date) >= 6 AS is_weekend, false AS is_holiday,
        {AS_OF_SQL} AS dbt_created_at, {AS_OF_SQL} AS dbt_updated_at
    FROM (SELECT CAST(m + CAST(i AS INTEGER) AS DATE) AS full_date
          FROM (SELECT min(ad_date) AS m FROM ads) b, range(730) t(i) WHERE m IS NOT NULL)
),
dim_campaigns AS (
    SELECT campaign_sk, campaign_id, campaign_name, platform,
        {AS_OF_SQL} AS dbt_created_at, {AS_OF_SQL} AS dbt_updated_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY campaign_sk
            ORDER BY synced_timestamp DESC, raw_id DESC, campaign_name DESC NULLS LAST) AS rn
        FROM ads
    ) WHERE rn = 1
),
fct_campaign_performance AS (
    SELECT a.campaign_sk, d.date_sk, p.platform_sk,
        CAST(sum(a.ad_cost) AS DECIMAL(20,2)) AS total_ad_cost, count(*) AS number_of_records,
        {AS_OF_SQL} AS dbt_created_at, {AS_OF_SQL} AS dbt_updated_at
    FROM ads a JOIN dim_dates d ON a.ad_date = d.full_date
    LEFT JOIN dim_platforms p ON a.platform = p.platform_name
    GROUP BY 1, 2, 3
)"""


def _select(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


STG_GOOGLE_ADS_SQL = _select(STAGING_CTES, "SELECT * FROM stg_google_ads")
STG_FACEBOOK_ADS_SQL = _select(STAGING_CTES, "SELECT * FROM stg_facebook_ads")
STG_TIKTOK_ADS_SQL = _select(STAGING_CTES, "SELECT * FROM stg_tiktok_ads")
INT_ALL_ADS_CAMPAIGNS_SQL = _select(STAGING_CTES, "SELECT * FROM ads")
INT_ALL_CAMPAIGN_COSTS_SQL = _select(
    STAGING_CTES,
    "SELECT md5(platform || '-' || campaign_id) AS campaign_sk, raw_id, synced_timestamp, campaign_id, "
    "campaign_name, ad_cost, ad_date, platform FROM ads",
)
DIM_CAMPAIGNS_SQL = _select(MART_CTES, "SELECT * FROM dim_campaigns")
DIM_PLATFORMS_SQL = _select(MART_CTES, "SELECT * FROM dim_platforms")
DIM_DATES_SQL = _select(MART_CTES, "SELECT * FROM dim_dates")
DIM_DATES_SUNDAY0_SQL = _select(
    MART_CTES,
    "SELECT date_sk, full_date, year, month, week, CAST(dayofweek(full_date) AS INTEGER) AS day_of_week, "
    "strftime(full_date, '%a') AS day_name, dayofweek(full_date) >= 6 AS is_weekend, is_holiday, "
    "dbt_created_at, dbt_updated_at FROM dim_dates",
)
FCT_CAMPAIGN_PERFORMANCE_SQL = _select(MART_CTES, "SELECT * FROM fct_campaign_performance")

_FACT_WITH_DIMS = """fct_campaign_performance f
    JOIN dim_dates d USING (date_sk)
    JOIN dim_platforms p USING (platform_sk)"""

SPEND_BY_PLATFORM_DAY_SQL = _select(
    MART_CTES,
    f"""SELECT p.platform_name, d.full_date, CAST(sum(f.total_ad_cost) AS DECIMAL(30,2)) AS total_ad_cost,
    CAST(sum(f.number_of_records) AS BIGINT) AS number_of_records
FROM {_FACT_WITH_DIMS} GROUP BY 1, 2""",
)
SPEND_BY_PLATFORM_SQL = _select(
    MART_CTES,
    """SELECT p.platform_name, CAST(sum(f.total_ad_cost) AS DECIMAL(30,2)) AS total_ad_cost,
    count(DISTINCT f.campaign_sk) AS campaigns, count(DISTINCT f.date_sk) AS active_days,
    CAST(sum(f.number_of_records) AS BIGINT) AS number_of_records
FROM fct_campaign_performance f JOIN dim_platforms p USING (platform_sk) GROUP BY 1""",
)
SPEND_BY_CAMPAIGN_SQL = _select(
    MART_CTES,
    """SELECT f.campaign_sk, c.campaign_id, c.campaign_name, c.platform,
    CAST(sum(f.total_ad_cost) AS DECIMAL(30,2)) AS total_ad_cost, count(*) AS active_days,
    min(d.full_date) AS first_date, max(d.full_date) AS last_date,
    CAST(sum(f.number_of_records) AS BIGINT) AS number_of_records
FROM fct_campaign_performance f JOIN dim_dates d USING (date_sk)
LEFT JOIN dim_campaigns c USING (campaign_sk)
GROUP BY 1, 2, 3, 4""",
)
SPEND_BY_MONTH_SQL = _select(
    MART_CTES,
    f"""SELECT d.year, d.month, p.platform_name, CAST(sum(f.total_ad_cost) AS DECIMAL(30,2)) AS total_ad_cost,
    count(DISTINCT f.campaign_sk) AS campaigns, CAST(sum(f.number_of_records) AS BIGINT) AS number_of_records
FROM {_FACT_WITH_DIMS} GROUP BY 1, 2, 3""",
)
SPEND_BY_WEEK_SQL = _select(
    MART_CTES,
    f"""SELECT d.year, d.week, p.platform_name, CAST(sum(f.total_ad_cost) AS DECIMAL(30,2)) AS total_ad_cost,
    count(DISTINCT d.full_date) AS days, CAST(sum(f.number_of_records) AS BIGINT) AS number_of_records
FROM {_FACT_WITH_DIMS} GROUP BY 1, 2, 3""",
)
SPEND_BY_DAY_OF_WEEK_SQL = _select(
    MART_CTES,
    f"""SELECT day_of_week, day_name, platform_name, total_ad_cost, days,
    CAST(total_ad_cost AS DOUBLE) / days AS avg_daily_cost
FROM (
    SELECT d.day_of_week, d.day_name, p.platform_name, CAST(sum(f.total_ad_cost) AS DECIMAL(30,2)) AS total_ad_cost,
        count(DISTINCT d.full_date) AS days
    FROM {_FACT_WITH_DIMS} GROUP BY 1, 2, 3
)""",
)
SPEND_WEEKEND_VS_WEEKDAY_SQL = _select(
    MART_CTES,
    f"""SELECT platform_name, is_weekend, total_ad_cost, days, CAST(total_ad_cost AS DOUBLE) / days AS avg_daily_cost
FROM (
    SELECT p.platform_name, d.is_weekend, CAST(sum(f.total_ad_cost) AS DECIMAL(30,2)) AS total_ad_cost,
        count(DISTINCT d.full_date) AS days
    FROM {_FACT_WITH_DIMS} GROUP BY 1, 2
)""",
)
_BY_CAMPAIGN_CTE = (
    MART_CTES
    + """,
by_campaign AS (
    SELECT f.campaign_sk, c.campaign_id, c.campaign_name, c.platform,
        CAST(sum(f.total_ad_cost) AS DECIMAL(30,2)) AS total_ad_cost
    FROM fct_campaign_performance f LEFT JOIN dim_campaigns c USING (campaign_sk)
    GROUP BY 1, 2, 3, 4
)"""
)
TOP_CAMPAIGNS_BY_PLATFORM_SQL = _select(
    _BY_CAMPAIGN_CTE,
    """SELECT platform, CAST(spend_rank AS INTEGER) AS spend_rank, campaign_sk, campaign_id, campaign_name, total_ad_cost
FROM (
    SELECT *, row_number() OVER (PARTITION BY platform ORDER BY total_ad_cost DESC, campaign_sk ASC) AS spend_rank
    FROM by_campaign WHERE total_ad_cost IS NOT NULL
) WHERE spend_rank <= 10""",
)
SPEND_BY_CAMPAIGN_MONTH_SQL = _select(
    MART_CTES,
    """SELECT f.campaign_sk, d.year, d.month, CAST(sum(f.total_ad_cost) AS DECIMAL(30,2)) AS total_ad_cost,
    count(*) AS active_days, CAST(sum(f.number_of_records) AS BIGINT) AS number_of_records
FROM fct_campaign_performance f JOIN dim_dates d USING (date_sk) GROUP BY 1, 2, 3""",
)
CAMPAIGN_SPEND_IN_PERIOD_SQL = _select(
    MART_CTES,
    """SELECT f.campaign_sk, c.campaign_name, CAST(sum(f.total_ad_cost) AS DECIMAL(30,2)) AS total_ad_cost,
    count(*) AS active_days
FROM fct_campaign_performance f JOIN dim_dates d USING (date_sk) JOIN dim_platforms p USING (platform_sk)
LEFT JOIN dim_campaigns c USING (campaign_sk)
WHERE p.platform_name = 'Facebook Ads' AND d.full_date BETWEEN DATE '2024-11-01' AND DATE '2024-12-31'
GROUP BY 1, 2""",
)
CAMPAIGN_RUNNING_SPEND_SQL = _select(
    MART_CTES,
    """SELECT campaign_sk, full_date, day_cost,
    CAST(sum(day_cost) OVER w AS DECIMAL(30,2)) AS cumulative_cost,
    CAST(row_number() OVER w AS INTEGER) AS day_number
FROM (
    SELECT f.campaign_sk, d.full_date, CAST(coalesce(f.total_ad_cost, 0) AS DECIMAL(20,2)) AS day_cost
    FROM fct_campaign_performance f JOIN dim_dates d USING (date_sk)
)
WINDOW w AS (PARTITION BY campaign_sk ORDER BY full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
)
NEW_CAMPAIGNS_BY_MONTH_SQL = _select(
    MART_CTES,
    f"""SELECT year, month, platform_name, count(*) AS new_campaigns,
    CAST(coalesce(sum(month_cost), 0) AS DECIMAL(30,2)) AS first_month_cost
FROM (
    SELECT f.campaign_sk, p.platform_name, d.year, d.month, sum(f.total_ad_cost) AS month_cost,
        min(d.full_date) AS first_day,
        min(min(d.full_date)) OVER (PARTITION BY f.campaign_sk, p.platform_name) AS start_day
    FROM {_FACT_WITH_DIMS} GROUP BY 1, 2, 3, 4
) WHERE first_day = start_day
GROUP BY 1, 2, 3""",
)

_BY_DAY = f"""SELECT p.platform_name, d.full_date, CAST(sum(f.total_ad_cost) AS DECIMAL(30,2)) AS total_ad_cost
    FROM {_FACT_WITH_DIMS} GROUP BY 1, 2"""

PLATFORM_SPEND_SHARE_BY_MONTH_SQL = _select(
    MART_CTES,
    f"""SELECT year, month, platform_name, platform_cost,
    CAST(sum(platform_cost) OVER (PARTITION BY year, month) AS DECIMAL(30,2)) AS month_cost,
    CASE WHEN sum(platform_cost) OVER (PARTITION BY year, month) <> 0
         THEN CAST(platform_cost AS DOUBLE) / CAST(sum(platform_cost) OVER (PARTITION BY year, month) AS DOUBLE) END AS share
FROM (
    SELECT d.year, d.month, p.platform_name, CAST(coalesce(sum(f.total_ad_cost), 0) AS DECIMAL(30,2)) AS platform_cost
    FROM {_FACT_WITH_DIMS} GROUP BY 1, 2, 3
)""",
)
PLATFORM_DAY_OVER_DAY_CHANGE_SQL = _select(
    MART_CTES,
    f"""SELECT t.platform_name, t.full_date, t.day_cost, y.day_cost AS prev_day_cost,
    CAST(t.day_cost - y.day_cost AS DECIMAL(31,2)) AS change,
    CASE WHEN y.day_cost <> 0 THEN CAST(t.day_cost - y.day_cost AS DOUBLE) / CAST(y.day_cost AS DOUBLE) END AS change_ratio
FROM (SELECT platform_name, full_date, CAST(coalesce(total_ad_cost, 0) AS DECIMAL(30,2)) AS day_cost FROM ({_BY_DAY})) t
LEFT JOIN (SELECT platform_name, full_date, CAST(coalesce(total_ad_cost, 0) AS DECIMAL(30,2)) AS day_cost FROM ({_BY_DAY})) y
    ON t.platform_name = y.platform_name AND y.full_date = t.full_date - 1""",
)
PLATFORM_ROLLING_7DAY_SPEND_SQL = _select(
    MART_CTES,
    f"""SELECT platform_name, full_date, day_cost,
    CAST(sum(day_cost) OVER w AS DECIMAL(38,2)) AS rolling_7d_cost,
    CAST(sum(day_cost) OVER w AS DOUBLE) / count(*) OVER w AS rolling_7d_avg
FROM (
    SELECT p.platform_name, d.full_date, CAST(coalesce(s.total_ad_cost, 0) AS DECIMAL(30,2)) AS day_cost
    FROM dim_dates d CROSS JOIN (SELECT platform_name FROM dim_platforms) p
    LEFT JOIN ({_BY_DAY}) s ON s.platform_name = p.platform_name AND s.full_date = d.full_date
)
WINDOW w AS (PARTITION BY platform_name ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)""",
)
CAMPAIGN_SPEND_SHARE_WITHIN_PLATFORM_SQL = _select(
    _BY_CAMPAIGN_CTE,
    """SELECT campaign_sk, platform, campaign_cost, platform_cost, share,
    sum(share) OVER (PARTITION BY platform ORDER BY campaign_cost DESC, campaign_sk ASC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM (
    SELECT campaign_sk, platform, campaign_cost,
        CAST(sum(campaign_cost) OVER (PARTITION BY platform) AS DECIMAL(38,2)) AS platform_cost,
        CASE WHEN sum(campaign_cost) OVER (PARTITION BY platform) <> 0
             THEN CAST(campaign_cost AS DOUBLE) / CAST(sum(campaign_cost) OVER (PARTITION BY platform) AS DOUBLE) END AS share
    FROM (SELECT campaign_sk, platform, CAST(coalesce(total_ad_cost, 0) AS DECIMAL(30,2)) AS campaign_cost FROM by_campaign)
)""",
)
SPEND_RECONCILIATION_SQL = _select(
    MART_CTES,
    """SELECT platform, count(*) AS staged_rows, CAST(coalesce(sum(ad_cost), 0) AS DECIMAL(30,2)) AS staged_cost,
    count(*) FILTER (WHERE kept) AS kept_rows, CAST(coalesce(sum(ad_cost) FILTER (WHERE kept), 0) AS DECIMAL(30,2)) AS kept_cost,
    count(*) FILTER (WHERE NOT kept) AS dropped_rows,
    CAST(coalesce(sum(ad_cost) FILTER (WHERE NOT kept), 0) AS DECIMAL(30,2)) AS dropped_cost,
    count(*) FILTER (WHERE ad_cost IS NULL) AS null_cost_rows
FROM (SELECT a.*, d.full_date IS NOT NULL AS kept FROM ads a LEFT JOIN dim_dates d ON a.ad_date = d.full_date)
GROUP BY 1""",
)
CALENDAR_DROPPED_ROWS_SQL = _select(
    MART_CTES,
    """SELECT platform, raw_id, synced_timestamp, campaign_sk, campaign_id, ad_cost, ad_date,
    CASE WHEN ad_date IS NULL THEN 'null_date'
         WHEN ad_date < (SELECT min(full_date) FROM dim_dates) THEN 'before_calendar'
         ELSE 'after_calendar' END AS reason
FROM ads WHERE ad_date IS NULL OR ad_date NOT IN (SELECT full_date FROM dim_dates)""",
)
CAMPAIGNS_WITHOUT_FACT_SPEND_SQL = _select(
    MART_CTES,
    """SELECT c.campaign_sk, c.campaign_id, c.campaign_name, c.platform, count(*) AS staged_rows,
    CAST(coalesce(sum(a.ad_cost), 0) AS DECIMAL(30,2)) AS staged_cost,
    count(*) FILTER (WHERE a.ad_date IS NULL) AS null_date_rows
FROM dim_campaigns c JOIN ads a USING (campaign_sk)
WHERE c.campaign_sk NOT IN (SELECT campaign_sk FROM fct_campaign_performance)
GROUP BY 1, 2, 3, 4""",
)
SYNC_LATENCY_BY_PLATFORM_SQL = _select(
    STAGING_CTES,
    """SELECT platform, count(*) AS rows, count(*) FILTER (WHERE lag > 7) AS late_rows,
    CAST(max(lag) AS INTEGER) AS max_lag_days, CAST(avg(lag) AS DOUBLE) AS avg_lag_days
FROM (SELECT platform, date_diff('day', ad_date, CAST(synced_timestamp AS DATE)) AS lag FROM ads
      WHERE ad_date IS NOT NULL AND ad_date <= CAST(synced_timestamp AS DATE))
GROUP BY 1""",
)
CAMPAIGN_RENAMES_SQL = _select(
    STAGING_CTES,
    """SELECT campaign_sk, any_value(campaign_id) AS campaign_id, any_value(platform) AS platform,
    count(DISTINCT campaign_name) AS name_count,
    arg_min(campaign_name, (synced_timestamp, raw_id, campaign_name)) AS first_name,
    arg_max(campaign_name, (synced_timestamp, raw_id, campaign_name)) AS latest_name
FROM ads WHERE campaign_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT campaign_name) >= 2""",
)
CAMPAIGN_NAME_HISTORY_SQL = _select(
    STAGING_CTES,
    """SELECT campaign_sk, CAST(row_number() OVER w AS INTEGER) AS version_no, campaign_name,
    synced_timestamp AS valid_from, lead(synced_timestamp) OVER w AS valid_to,
    lead(synced_timestamp) OVER w IS NULL AS is_current
FROM (
    SELECT *, lag(campaign_name) OVER (PARTITION BY campaign_sk ORDER BY synced_timestamp, raw_id, campaign_name) AS prev
    FROM ads WHERE campaign_name IS NOT NULL
) WHERE prev IS NULL OR prev <> campaign_name
WINDOW w AS (PARTITION BY campaign_sk ORDER BY synced_timestamp, raw_id, campaign_name)""",
)
CHECK_CROSS_PLATFORM_ID_COLLISIONS_SQL = _select(
    STAGING_CTES,
    """SELECT campaign_id, CAST(count(DISTINCT platform) AS INTEGER) AS platform_count,
    list_sort(list(DISTINCT platform)) AS platforms, count(DISTINCT campaign_sk) AS campaign_keys
FROM ads WHERE campaign_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT platform) >= 2""",
)
CHECK_NEGATIVE_COSTS_SQL = _select(
    STAGING_CTES,
    " UNION ALL ".join(
        f"SELECT '{s.staging_view}' AS tbl, count(*) AS count_negative FROM {s.staging_view} WHERE ad_cost < 0 HAVING count(*) > 0"
        for s in PLATFORMS
    ),
)
CHECK_FUTURE_DATES_SQL = _select(
    STAGING_CTES,
    " UNION ALL ".join(
        f"SELECT '{s.staging_view}' AS tbl, max(ad_date) AS max_future_date, count(*) AS count_future_records "
        f"FROM {s.staging_view} WHERE ad_date > DATE '2026-01-02' HAVING count(*) > 0"
        for s in PLATFORMS
    ),
)
CHECK_RAW_UNIQUE_ID_SQL = " UNION ALL ".join(
    f"SELECT '{s.raw_table}' AS relation, id AS unique_field, count(*) AS n_records FROM {s.raw_table} "
    "WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
    for s in PLATFORMS
)
CHECK_RAW_REDELIVERIES_SQL = " UNION ALL ".join(
    f"SELECT '{s.raw_table}' AS source_table, id, count(*) AS copies, "
    "count(DISTINCT (synced_timestamp, raw_payload IS NULL, coalesce(raw_payload, ''))) AS distinct_versions, "
    f"min(synced_timestamp) AS first_synced, max(synced_timestamp) AS last_synced FROM {s.raw_table} "
    "GROUP BY id HAVING count(*) > 1"
    for s in PLATFORMS
)
LANDING_VOLUME_BY_DAY_SQL = " UNION ALL ".join(
    f"SELECT '{s.raw_table}' AS source_table, CAST(synced_timestamp AS DATE) AS landed_on, count(*) AS rows, "
    "count(*) FILTER (WHERE raw_payload IS NULL) AS null_payloads, "
    f"count(*) FILTER (WHERE raw_payload IS NOT NULL AND ({_valid_object('raw_payload')}) IS NULL) AS invalid_payloads, "
    f"count(DISTINCT id) AS distinct_ids FROM {s.raw_table} GROUP BY 2"
    for s in PLATFORMS
)

CHECK_NON_USD_CURRENCY_SQL = " UNION ALL ".join(
    f"""SELECT '{s.raw_table}' AS source_table, currency, count(*) AS rows,
    CAST(sum(TRY_CAST(json_extract_string(p, '$."{s.cost_field}"') AS DECIMAL(10,2))) AS DECIMAL(30,2)) AS total_cost
FROM (SELECT json_extract_string(p, '$.currency') AS currency, p
      FROM (SELECT {_valid_object("raw_payload")} AS p FROM {s.raw_table}))
WHERE currency IS NOT NULL AND currency <> 'USD' GROUP BY currency"""
    for s in PLATFORMS
)


def _null_rows(relation: str, columns) -> str:
    return " UNION ALL ".join(
        f"SELECT '{relation}' AS relation, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {relation}"
        for c in columns
    )


_RAW_COLUMNS = ("id", "synced_timestamp", "raw_payload")
_STAGING_COLUMNS = ("raw_id", "synced_timestamp", "campaign_id", "campaign_name", "ad_cost", "ad_date", "platform")
_MART_NOT_NULL = {
    "dim_campaigns": ("campaign_sk", "campaign_id", "campaign_name", "platform"),
    "dim_platforms": ("platform_sk", "platform_name", "platform_description"),
    "dim_dates": ("date_sk", "full_date", "year", "month", "week", "day_of_week", "day_name", "is_weekend", "is_holiday"),
    "fct_campaign_performance": ("campaign_sk", "date_sk", "platform_sk", "total_ad_cost", "number_of_records"),
}
_KNOWN = ", ".join(f"'{s.name}'" for s in PLATFORMS)

CHECK_RAW_NOT_NULL_SQL = (
    "SELECT * FROM (" + " UNION ALL ".join(_null_rows(s.raw_table, _RAW_COLUMNS) for s in PLATFORMS) + ") WHERE null_rows > 0"
)
CHECK_STAGING_NOT_NULL_SQL = _select(
    STAGING_CTES,
    "SELECT * FROM (" + " UNION ALL ".join(_null_rows(s.staging_view, _STAGING_COLUMNS) for s in PLATFORMS) + ") WHERE null_rows > 0",
)
CHECK_STAGING_UNIQUE_RAW_ID_SQL = _select(
    STAGING_CTES,
    " UNION ALL ".join(
        f"SELECT '{s.staging_view}' AS relation, raw_id AS unique_field, count(*) AS n_records FROM {s.staging_view} "
        "WHERE raw_id IS NOT NULL GROUP BY raw_id HAVING count(*) > 1"
        for s in PLATFORMS
    ),
)
CHECK_STAGING_ACCEPTED_PLATFORM_SQL = _select(
    STAGING_CTES,
    " UNION ALL ".join(
        f"SELECT '{s.staging_view}' AS relation, platform AS value_field, count(*) AS n_records FROM {s.staging_view} "
        f"WHERE platform <> '{s.name}' GROUP BY platform"
        for s in PLATFORMS
    ),
)
CHECK_MARTS_NOT_NULL_SQL = _select(
    MART_CTES,
    "SELECT * FROM (" + " UNION ALL ".join(_null_rows(r, c) for r, c in _MART_NOT_NULL.items()) + ") WHERE null_rows > 0",
)
CHECK_MARTS_UNIQUE_SQL = _select(
    MART_CTES,
    " UNION ALL ".join(
        f"SELECT '{r}' AS relation, '{c}' AS column_name, CAST({c} AS VARCHAR) AS unique_field, count(*) AS n_records "
        f"FROM {r} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
        for r, c in (
            ("dim_campaigns", "campaign_sk"),
            ("dim_platforms", "platform_sk"),
            ("dim_platforms", "platform_name"),
            ("dim_dates", "date_sk"),
            ("dim_dates", "full_date"),
        )
    ),
)
CHECK_MARTS_ACCEPTED_PLATFORMS_SQL = _select(
    MART_CTES,
    " UNION ALL ".join(
        f"SELECT '{r}' AS relation, '{c}' AS column_name, {c} AS value_field, count(*) AS n_records "
        f"FROM {r} WHERE {c} NOT IN ({_KNOWN}) GROUP BY {c}"
        for r, c in (("dim_campaigns", "platform"), ("dim_platforms", "platform_name"))
    ),
)
CHECK_FACT_RELATIONSHIPS_SQL = _select(
    MART_CTES,
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, f.{c} AS from_field FROM fct_campaign_performance f "
        f"WHERE f.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} p WHERE p.{c} = f.{c})"
        for c, d in (("campaign_sk", "dim_campaigns"), ("date_sk", "dim_dates"), ("platform_sk", "dim_platforms"))
    ),
)
CHECK_FACT_COST_NOT_NULL_PROPORTION_SQL = _select(
    MART_CTES,
    """SELECT not_null_proportion FROM (
    SELECT CASE WHEN count(*) > 0 THEN CAST(count(total_ad_cost) AS DOUBLE) / count(*) END AS not_null_proportion
    FROM fct_campaign_performance
) WHERE not_null_proportion < 0.99""",
)
CHECK_FACT_RECENCY_SQL = _select(
    MART_CTES,
    """SELECT most_recent, threshold FROM (
    SELECT max(dbt_updated_at) AS most_recent, TIMESTAMP '2026-01-10 00:00:00' - INTERVAL 7 DAY AS threshold
    FROM fct_campaign_performance
) WHERE most_recent < threshold""",
)
CHECK_FCT_NO_DUPLICATES_SQL = _select(
    MART_CTES,
    """SELECT campaign_sk, date_sk, platform_sk, count(*) AS num_records FROM fct_campaign_performance
GROUP BY 1, 2, 3 HAVING count(*) > 1""",
)
CHECK_FCT_FOREIGN_KEYS_INTEGRITY_SQL = _select(
    MART_CTES,
    """SELECT invalid_foreign_keys FROM (
    SELECT count(*) AS invalid_foreign_keys FROM fct_campaign_performance
    WHERE campaign_sk NOT IN (SELECT campaign_sk FROM dim_campaigns)
       OR date_sk NOT IN (SELECT date_sk FROM dim_dates)
       OR platform_sk NOT IN (SELECT platform_sk FROM dim_platforms)
) WHERE invalid_foreign_keys > 0""",
)
CHECK_EXPECTED_PLATFORMS_SQL = _select(
    MART_CTES,
    f"""SELECT 'missing' AS validation_type, platform_name
FROM (VALUES {", ".join(f"('{s.name}')" for s in PLATFORMS)}) AS e(platform_name)
WHERE platform_name NOT IN (SELECT DISTINCT platform_name FROM dim_platforms)
UNION ALL
SELECT 'extra' AS validation_type, platform_name FROM (SELECT DISTINCT platform_name FROM dim_platforms)
WHERE platform_name NOT IN ({_KNOWN})""",
)


def _faults_sql(spec: PlatformSpec) -> str:
    def text(field: str) -> str:
        return f"json_extract_string(p, '$.\"{field}\"')"

    if spec.numeric_id:
        bad_id = f"{text(spec.id_field)} IS NOT NULL AND TRY_CAST({text(spec.id_field)} AS DECIMAL(38,0)) IS NULL"
    else:
        bad_id = f"json_type(p, '$.\"{spec.id_field}\"') IN ('OBJECT', 'ARRAY')"
    cost = text(spec.cost_field)
    day = text(spec.date_field)
    bad_cost = f"{cost} IS NOT NULL AND TRY_CAST({cost} AS DECIMAL(10,2)) IS NULL"
    bad_date = (
        f"{day} IS NOT NULL AND NOT coalesce(regexp_full_match({day}, '{DATE_PATTERN}') "
        f"AND TRY_STRPTIME(substr({day}, 1, 10), '%Y-%m-%d') IS NOT NULL, false)"
    )
    base = f"(SELECT id, synced_timestamp, raw_payload, {_valid_object('raw_payload')} AS p FROM {spec.raw_table})"
    cases = [
        ("null_payload", "raw_payload IS NULL"),
        ("invalid_json", "raw_payload IS NOT NULL AND p IS NULL"),
        ("bad_campaign_id", f"p IS NOT NULL AND {bad_id}"),
        ("bad_cost", f"p IS NOT NULL AND {bad_cost}"),
        ("bad_date", f"p IS NOT NULL AND {bad_date}"),
    ]
    return " UNION ALL ".join(
        f"SELECT '{spec.raw_table}' AS source_table, id, synced_timestamp, '{reason}' AS reason FROM {base} WHERE {cond}"
        for reason, cond in cases
    )


VALIDATE_RAW_PAYLOADS_SQL = " UNION ALL ".join(_faults_sql(s) for s in PLATFORMS)


def _drift_sql(spec: PlatformSpec) -> str:
    parsed = f"(SELECT p FROM (SELECT {_valid_object('raw_payload')} AS p FROM {spec.raw_table}) WHERE p IS NOT NULL)"
    expected = ", ".join(f"'{f}'" for f in spec.fields)
    return f"""SELECT '{spec.raw_table}' AS source_table, field_name, CAST(sum(n) AS BIGINT) AS rows,
    (SELECT count(*) FROM {parsed}) AS parsed_rows, field_name IN ({expected}) AS expected
FROM (
    SELECT unnest(json_keys(p)) AS field_name, 1 AS n FROM {parsed}
    UNION ALL SELECT f, 0 FROM (VALUES {", ".join(f"('{f}')" for f in spec.fields)}) AS e(f)
) GROUP BY field_name"""


CHECK_PAYLOAD_SCHEMA_DRIFT_SQL = " UNION ALL ".join(_drift_sql(s) for s in PLATFORMS)
CHECK_SOURCE_FRESHNESS_SQL = _select(
    STAGING_CTES,
    " UNION ALL ".join(
        f"""SELECT '{s.raw_table}' AS source_table, last_synced, last_ad_date, lag_hours,
    last_synced IS NULL OR lag_hours >= 24 AS is_stale
FROM (SELECT max(synced_timestamp) AS last_synced, max(ad_date) FILTER (WHERE ad_date <= DATE '2026-01-02') AS last_ad_date,
        CAST(floor(date_diff('microsecond', max(synced_timestamp), TIMESTAMP '2026-01-02 00:00:00') / 3600000000) AS BIGINT) AS lag_hours
      FROM {s.staging_view})"""
        for s in PLATFORMS
    ),
)
STREAMING_PLATFORM_DAILY_SPEND_SQL = _select(
    STAGING_CTES,
    """SELECT platform, ad_date, CAST(sum(ad_cost) AS DECIMAL(20,2)) AS total_ad_cost, count(*) AS number_of_records
FROM ads WHERE ad_date IS NOT NULL GROUP BY 1, 2""",
)
STREAMING_RAW_QUARANTINE_SQL = VALIDATE_RAW_PAYLOADS_SQL
BUILD_MARTS_SQL = _select(
    MART_CTES,
    " UNION ALL ".join(
        [f"SELECT '{s.staging_view}' AS relation, 'view' AS kind, count(*) AS row_count FROM {s.staging_view}" for s in PLATFORMS]
        + [
            f"SELECT '{t}' AS relation, 'table' AS kind, count(*) AS row_count FROM {t}"
            for t in ("dim_campaigns", "dim_platforms", "dim_dates", "fct_campaign_performance")
        ]
    ),
)


def _quality_rows() -> list[str]:
    rows = []

    def add(name: str, relation: str, failures_sql: str, severity: str = "error") -> None:
        rows.append(f"SELECT '{name}' AS check_name, '{relation}' AS relation, '{severity}' AS severity, "
                    f"CAST(({failures_sql}) AS BIGINT) AS failures")

    def unique(rel: str, col: str) -> str:
        return f"SELECT count(*) FROM (SELECT {col} FROM {rel} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)"

    for s in PLATFORMS:
        for c in _RAW_COLUMNS:
            add(f"not_null_{s.raw_table}_{c}", s.raw_table, f"SELECT count(*) FROM {s.raw_table} WHERE {c} IS NULL")
        add(f"unique_{s.raw_table}_id", s.raw_table, unique(s.raw_table, "id"))
    for s in PLATFORMS:
        for c in _STAGING_COLUMNS:
            add(f"not_null_{s.staging_view}_{c}", s.staging_view, f"SELECT count(*) FROM {s.staging_view} WHERE {c} IS NULL")
        add(f"unique_{s.staging_view}_raw_id", s.staging_view, unique(s.staging_view, "raw_id"))
        add(
            f"accepted_values_{s.staging_view}_platform",
            s.staging_view,
            f"SELECT count(DISTINCT platform) FROM {s.staging_view} WHERE platform <> '{s.name}'",
        )
    views = ",".join(s.staging_view for s in PLATFORMS)
    add("test_negative_costs", views, "SELECT count(*) FROM ("
        + " UNION ALL ".join(f"SELECT 1 FROM {s.staging_view} WHERE ad_cost < 0 HAVING count(*) > 0" for s in PLATFORMS) + ")")
    add("test_future_dates", views, "SELECT count(*) FROM ("
        + " UNION ALL ".join(f"SELECT 1 FROM {s.staging_view} WHERE ad_date > DATE '2026-01-02' HAVING count(*) > 0" for s in PLATFORMS) + ")")
    for rel, cols in _MART_NOT_NULL.items():
        for c in cols:
            add(f"not_null_{rel}_{c}", rel, f"SELECT count(*) FROM {rel} WHERE {c} IS NULL")
    for rel, col in (("dim_campaigns", "campaign_sk"), ("dim_platforms", "platform_sk"), ("dim_platforms", "platform_name"),
                     ("dim_dates", "date_sk"), ("dim_dates", "full_date")):
        add(f"unique_{rel}_{col}", rel, unique(rel, col))
    for rel, col in (("dim_campaigns", "platform"), ("dim_platforms", "platform_name")):
        add(f"accepted_values_{rel}_{col}", rel, f"SELECT count(DISTINCT {col}) FROM {rel} WHERE {col} NOT IN ({_KNOWN})")
    fct = "fct_campaign_performance"
    for c, d in (("campaign_sk", "dim_campaigns"), ("date_sk", "dim_dates"), ("platform_sk", "dim_platforms")):
        add(f"relationships_{fct}_{c}", fct,
            f"SELECT count(*) FROM {fct} f WHERE f.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} p WHERE p.{c} = f.{c})")
    add(f"not_null_proportion_{fct}_total_ad_cost", fct,
        f"SELECT count(*) FROM (SELECT count(total_ad_cost) AS n, count(*) AS t FROM {fct}) WHERE t > 0 AND CAST(n AS DOUBLE) / t < 0.99")
    add(f"recency_{fct}", fct,
        f"SELECT count(*) FROM (SELECT max(dbt_updated_at) AS m FROM {fct}) WHERE m < TIMESTAMP '2026-01-03 00:00:00'", "warn")
    add("test_fct_no_duplicates", fct,
        f"SELECT count(*) FROM (SELECT 1 FROM {fct} GROUP BY campaign_sk, date_sk, platform_sk HAVING count(*) > 1)")
    add("test_fct_foreign_keys_integrity", fct,
        f"""SELECT count(*) FROM (SELECT count(*) AS n FROM {fct}
            WHERE campaign_sk NOT IN (SELECT campaign_sk FROM dim_campaigns)
               OR date_sk NOT IN (SELECT date_sk FROM dim_dates)
               OR platform_sk NOT IN (SELECT platform_sk FROM dim_platforms)) WHERE n > 0""", "warn")
    add("test_expected_platforms", "dim_platforms",
        f"""SELECT count(*) FROM (
            SELECT platform_name FROM (VALUES {", ".join(f"('{s.name}')" for s in PLATFORMS)}) AS e(platform_name)
            WHERE platform_name NOT IN (SELECT DISTINCT platform_name FROM dim_platforms)
            UNION ALL SELECT platform_name FROM (SELECT DISTINCT platform_name FROM dim_platforms)
            WHERE platform_name NOT IN ({_KNOWN}))""")
    return rows


QUALITY_REPORT_SQL = _select(
    MART_CTES,
    "SELECT check_name, relation, severity, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM ("
    + "\nUNION ALL\n".join(_quality_rows())
    + ")",
)

FCT_CAMPAIGN_PERFORMANCE_USD_SQL = _select(
    MART_CTES
    + ",\n"
    + ",\n".join(
        _staging_cte(s, f"{s.staging_view}_declared", ", coalesce(json_extract_string(p, '$.currency'), 'USD') AS currency") for s in PLATFORMS
    )
    + f""",
declared AS (
    {" UNION ALL ".join(f"SELECT CAST(campaign_id AS VARCHAR) AS campaign_id, platform, ad_date, ad_cost, currency FROM {s.staging_view}_declared" for s in PLATFORMS)}
),
rates AS (
    SELECT currency, rate_date, arg_max(usd_rate, (published_at, rate_id)) AS usd_rate
    FROM exchange_rates WHERE usd_rate > 0 GROUP BY 1, 2
),
priced AS (
    SELECT a.*, CASE WHEN a.currency = 'USD' THEN a.ad_cost ELSE round(a.ad_cost * r.usd_rate, 2) END AS usd_cost
    FROM declared a ASOF LEFT JOIN rates r ON a.currency = r.currency AND a.ad_date >= r.rate_date
)""",
    f"""SELECT md5(coalesce(campaign_id, '{NULL_KEY_PART}') || '-' || platform) AS campaign_sk, date_sk, platform_sk,
    CAST(sum(usd_cost) AS DECIMAL(30,2)) AS total_ad_cost_usd, count(*) AS number_of_records,
    count(*) FILTER (ad_cost IS NOT NULL AND usd_cost IS NULL) AS unconverted_records
FROM priced JOIN dim_dates ON ad_date = full_date LEFT JOIN dim_platforms ON platform = platform_name
GROUP BY 1, 2, 3""",
)

DEDUPLICATE_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s.raw_table}' AS source_table, id, synced_timestamp, raw_payload, count(*) OVER (PARTITION BY id) AS deliveries
FROM {s.raw_table}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_timestamp DESC, raw_payload DESC NULLS LAST) = 1"""
    for s in PLATFORMS
)

CAMPAIGN_SPEND_SPIKES_SQL = _select(
    MART_CTES,
    """SELECT campaign_sk, full_date, campaign_name, platform, day_cost, baseline_days, baseline_cost
FROM (
    SELECT campaign_sk, full_date, CAST(coalesce(total_ad_cost, 0) AS DECIMAL(20,2)) AS day_cost,
        count(*) OVER recent AS baseline_days, CAST(sum(coalesce(total_ad_cost, 0)) OVER recent AS DECIMAL(30,2)) AS baseline_cost
    FROM fct_campaign_performance JOIN dim_dates USING (date_sk)
    WINDOW recent AS (PARTITION BY campaign_sk ORDER BY full_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
) LEFT JOIN dim_campaigns USING (campaign_sk)
WHERE baseline_days >= 7 AND day_cost > 0 AND day_cost * baseline_days > 3 * baseline_cost""",
)

CAMPAIGN_FLIGHTS_SQL = _select(
    MART_CTES,
    """SELECT campaign_sk, CAST(flight_no AS INTEGER) AS flight_no, campaign_name, platform, min(full_date) AS first_date,
    max(full_date) AS last_date, count(*) AS spend_days, CAST(sum(total_ad_cost) AS DECIMAL(30,2)) AS total_ad_cost,
    CAST(max(gap) FILTER (WHERE gap > 7) AS INTEGER) AS pause_days
FROM (
    SELECT *, 1 + count(*) FILTER (WHERE gap > 7) OVER (PARTITION BY campaign_sk ORDER BY full_date) AS flight_no
    FROM (
        SELECT campaign_sk, full_date, total_ad_cost, full_date - lag(full_date) OVER (PARTITION BY campaign_sk ORDER BY full_date) AS gap
        FROM fct_campaign_performance JOIN dim_dates USING (date_sk) WHERE total_ad_cost > 0
    )
) LEFT JOIN dim_campaigns USING (campaign_sk) GROUP BY campaign_sk, flight_no, campaign_name, platform""",
)

SPEND_BY_PLATFORM_MONTH_RECONCILED_SQL = _select(
    MART_CTES,
    """SELECT platform, CAST(year(ad_date) AS INTEGER) AS year, CAST(month(ad_date) AS INTEGER) AS month,
    count(full_date) AS kept_rows, CAST(coalesce(sum(ad_cost) FILTER (WHERE full_date IS NOT NULL), 0) AS DECIMAL(30,2)) AS kept_cost,
    count(*) FILTER (WHERE full_date IS NULL) AS dropped_rows,
    CAST(coalesce(sum(ad_cost) FILTER (WHERE full_date IS NULL), 0) AS DECIMAL(30,2)) AS dropped_cost
FROM ads LEFT JOIN dim_dates ON ad_date = full_date GROUP BY 1, 2, 3""",
)

SPEND_RESTATEMENT_BY_MONTH_SQL = _select(
    MART_CTES,
    """SELECT *, CAST(sum(landed_cost) OVER (so_far) AS DECIMAL(38,2)) AS known_cost,
    CAST(sum(landed_cost) OVER (so_far) AS DOUBLE) / nullif(CAST(sum(landed_cost) OVER (PARTITION BY platform, spend_month) AS DOUBLE), 0) AS known_share
FROM (
    SELECT platform, CAST(date_trunc('month', ad_date) AS DATE) AS spend_month, CAST(date_trunc('month', synced_timestamp) AS DATE) AS landed_month,
        count(*) AS landed_rows, CAST(coalesce(sum(ad_cost), 0) AS DECIMAL(30,2)) AS landed_cost
    FROM ads JOIN dim_dates ON ad_date = full_date GROUP BY 1, 2, 3
) WINDOW so_far AS (PARTITION BY platform, spend_month ORDER BY landed_month)""",
)

SPEND_BY_SQL = _select(
    MART_CTES,
    """SELECT campaign_name, is_weekend, CAST(sum(total_ad_cost) AS DECIMAL(30,2)) AS total_ad_cost,
    CAST(sum(number_of_records) AS BIGINT) AS number_of_records
FROM fct_campaign_performance JOIN dim_dates USING (date_sk) LEFT JOIN dim_campaigns USING (campaign_sk) GROUP BY 1, 2""",
)


def _fact_landed_before(moment: str) -> str:
    """The fact of a build from the raw rows that landed before ``moment``, as a subquery."""
    ctes = MART_CTES
    for spec in PLATFORMS:
        ctes = ctes.replace(f"FROM {spec.raw_table})", f"FROM {spec.raw_table} WHERE synced_timestamp < TIMESTAMP '{moment}')")
    return f"(WITH {ctes} SELECT f.*, strftime(full_date, '%Y-%m') AS month FROM fct_campaign_performance f JOIN dim_dates USING (date_sk))"


PUBLISH_MARTS_VERSION_SQL = f"""SELECT campaign_sk, date_sk, platform_sk,
    CASE WHEN o.number_of_records IS NULL THEN 'added' WHEN n.number_of_records IS NULL THEN 'removed' ELSE 'restated' END AS change,
    o.total_ad_cost AS old_cost, n.total_ad_cost AS new_cost,
    CAST(coalesce(n.total_ad_cost, 0) - coalesce(o.total_ad_cost, 0) AS DECIMAL(30,2)) AS cost_change,
    o.number_of_records AS old_records, n.number_of_records AS new_records
FROM {_fact_landed_before("2026-01-01")} o FULL JOIN {_fact_landed_before("2026-01-02")} n USING (campaign_sk, date_sk, platform_sk)
WHERE o.total_ad_cost IS DISTINCT FROM n.total_ad_cost OR o.number_of_records IS DISTINCT FROM n.number_of_records"""

BACKFILL_FACT_MONTHS_SQL = f"""SELECT campaign_sk, date_sk, platform_sk, total_ad_cost, number_of_records
FROM {_fact_landed_before("2025-07-01")} WHERE month NOT IN ('2024-11', '2025-03')
UNION ALL
SELECT campaign_sk, date_sk, platform_sk, total_ad_cost, number_of_records
FROM {_fact_landed_before("9999-01-01")} WHERE month IN ('2024-11', '2025-03')"""
