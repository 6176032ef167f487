"""The household modelling table: one feature row per household head.

Built from the extract's branches rather than from the finished extract, so
that each household keeps one address (smallest address id) and one
household summary (latest refresh, ties to the larger total) without the
rating fan-out.  The label marks heads with a bequest; the death flag splits
training (deceased) from scoring (living) households.

Only household-level summaries that predate the bequest should feed the
features in production: the CRM refreshes summaries after a bequest is
booked, which can leak the outcome into the largest and latest gift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.plans import attrition, extract

AS_OF_YEAR = 2024

MODELLING_COLUMNS = (
    "family_id",
    "total_transactions",
    "total_amount",
    "first_gift_amount",
    "mrc_amount",
    "hpc_amount",
    "years_since_first_gift",
    "years_since_mrc_gift",
    "years_since_hpc_gift",
    "birth_year",
    "region_code",
    "death_flag",
    "bequest_received",
)
NUMERIC_FEATURES = (
    "total_transactions",
    "total_amount",
    "first_gift_amount",
    "mrc_amount",
    "hpc_amount",
    "years_since_first_gift",
    "years_since_mrc_gift",
    "years_since_hpc_gift",
    "birth_year",
)


#: Which of several equally fresh household summaries counts: the one with the greater first difference.
SUMMARY_ORDER = (
    "total_transactions", "first_gift_amount", "first_gift_date", "mrc_amount", "mrc_date", "hpc_amount", "hpc_date",
)


def latest_household_summary(summaries: DataFrame) -> DataFrame:
    """Per family, the household summary with the latest refresh (ties: larger total).

    Rows that still tie prefer a complete summary, then the greater values in
    SUMMARY_ORDER, so the choice never depends on row order.
    """
    household = summaries.where(F.col("summary_type") == extract.HOUSEHOLD_SUMMARY_TYPE)
    complete = F.lit(True)
    for c in extract.GIFT_SUMMARY_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    chosen = household.groupBy("family_id").agg(
        F.max_by(
            F.struct(*extract.GIFT_SUMMARY_COLUMNS),
            F.struct("refreshed_ts", "total_amount", complete.alias("complete"), *SUMMARY_ORDER),
        ).alias("s")
    )
    return chosen.select("family_id", *[F.col(f"s.{c}").alias(c) for c in extract.GIFT_SUMMARY_COLUMNS])


def modelling_table(
    profiles: DataFrame,
    addresses: DataFrame,
    regions: DataFrame,
    summaries: DataFrame,
    receipts: DataFrame,
    batches: DataFrame,
    sources: DataFrame,
    flags: DataFrame,
    published: DataFrame | None = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """One row per mailable individual household head with a complete gift summary."""
    mailable = extract.mailable_addresses(addresses, regions)
    heads = profiles.where(
        (F.col("account_id") == F.col("family_id")) & (F.col("account_class_code") == extract.INDIVIDUAL_CLASS)
    ).select("family_id", F.col("birth_date").alias("hoh_birth_date"))
    first_address = mailable.groupBy(F.col("account_id").alias("family_id")).agg(
        F.min_by("region_code", "address_id").alias("region_code")
    )
    summary = latest_household_summary(summaries)
    complete = F.lit(True)
    for c in extract.GIFT_SUMMARY_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    summary = summary.where(complete)
    bequestors = (
        extract.bequest_rows(receipts, batches, sources)
        .select(F.col("account_id").alias("family_id"))
        .where(F.col("family_id").isNotNull())
        .distinct()
        .withColumn("_bequest", F.lit(1))
    )
    deaths = attrition.household_death_marks(profiles, flags)
    # Files are compressed, so Spark takes households for few enough to broadcast: the hints keep them off the driver.
    rows = (
        heads.join(first_address.hint("merge"), "family_id", "inner")
        .join(summary.hint("merge"), "family_id", "inner")
        .join(deaths.hint("merge"), "family_id", "inner")
        .join(bequestors.hint("merge"), "family_id", "left")
    )

    def since(date_col: str) -> F.Column:
        return (F.lit(as_of_year) - F.year(date_col)).cast("double")

    return rows.select(
        "family_id",
        F.col("total_transactions").cast("long"),
        F.col("total_amount").cast("double"),
        F.col("first_gift_amount").cast("double"),
        F.col("mrc_amount").cast("double"),
        F.col("hpc_amount").cast("double"),
        since("first_gift_date").alias("years_since_first_gift"),
        since("mrc_date").alias("years_since_mrc_gift"),
        since("hpc_date").alias("years_since_hpc_gift"),
        F.year("hoh_birth_date").cast("double").alias("birth_year"),
        "region_code",
        F.col("death_flag").cast("int"),
        F.coalesce("_bequest", F.lit(0)).cast("int").alias("bequest_received"),
    )


def cohort_counts(table: DataFrame) -> DataFrame:
    """Sizes of the deceased (training) and living (scoring) cohorts and their bequestors."""
    dead = F.col("death_flag") == 1
    alive = F.col("death_flag") == 0
    beq = F.col("bequest_received") == 1
    return table.agg(
        F.count(F.lit(1)).alias("households"),
        F.count(F.when(dead, 1)).alias("deceased"),
        F.count(F.when(alive, 1)).alias("living"),
        F.count(F.when(dead & beq, 1)).alias("deceased_bequestors"),
        F.count(F.when(alive & beq, 1)).alias("living_bequestors"),
        F.count(F.when(F.col("birth_year").isNull(), 1)).alias("unknown_birth_year"),
    )


def split_cohorts(table: DataFrame, flag: str = "death_flag") -> tuple[DataFrame, DataFrame]:
    """(training, scoring): flag 1 trains, flag 0 is scored, anything else is in neither."""
    return table.where(F.col(flag) == 1), table.where(F.col(flag) == 0)


def household_sizes(profiles: DataFrame) -> DataFrame:
    """Members per household and whether the head's own profile exists."""
    members = profiles.groupBy("family_id").agg(F.count(F.lit(1)).alias("members"))
    heads = profiles.select(F.col("account_id").alias("family_id")).withColumn("_head", F.lit(True))
    return members.join(heads, "family_id", "left").select(
        "family_id", "members", F.coalesce("_head", F.lit(False)).alias("head_present")
    )


MODELLING_TABLE_SQL = """
WITH mailable AS (
  SELECT a.address_id, a.account_id, r.region_code
  FROM postal_addresses a JOIN region_lookup r ON a.state_code = r.state_code
  WHERE a.address_status_code = 'MAILABLE'
),
addr AS (SELECT account_id, arg_min(region_code, address_id) AS region_code FROM mailable GROUP BY account_id),
s AS (
  SELECT family_id,
         arg_max((total_transactions, total_amount, first_gift_amount, first_gift_date, mrc_date, mrc_amount,
                  hpc_date, hpc_amount),
                 (refreshed_ts, total_amount,
                  total_transactions IS NOT NULL AND total_amount IS NOT NULL AND first_gift_amount IS NOT NULL
                  AND first_gift_date IS NOT NULL AND mrc_date IS NOT NULL AND mrc_amount IS NOT NULL
                  AND hpc_date IS NOT NULL AND hpc_amount IS NOT NULL,
                  total_transactions, first_gift_amount, first_gift_date, mrc_amount, mrc_date, hpc_amount,
                  hpc_date)) AS s
  FROM gift_summaries WHERE summary_type = 'DEV_OVERALL - HOUSEHOLD' GROUP BY family_id
),
beq AS (
  SELECT DISTINCT r.account_id
  FROM receipts r JOIN receipt_batches b ON b.batch_id = r.batch_id
  JOIN campaign_sources c ON c.source_id = r.source_id
  WHERE r.net_amount > 0 AND r.transaction_type_code IN ('PAYMENT', 'SOFT_PAYMENT')
    AND starts_with(c.general_ledger_account, '43600')
),
dead AS (SELECT DISTINCT family_id FROM account_flags WHERE flagstd_code = 'DECEASED')
SELECT p.family_id,
       CAST(s.s[1] AS BIGINT) AS total_transactions,
       CAST(s.s[2] AS DOUBLE) AS total_amount,
       CAST(s.s[3] AS DOUBLE) AS first_gift_amount,
       CAST(s.s[6] AS DOUBLE) AS mrc_amount,
       CAST(s.s[8] AS DOUBLE) AS hpc_amount,
       CAST(2024 - year(s.s[4]) AS DOUBLE) AS years_since_first_gift,
       CAST(2024 - year(s.s[5]) AS DOUBLE) AS years_since_mrc_gift,
       CAST(2024 - year(s.s[7]) AS DOUBLE) AS years_since_hpc_gift,
       CAST(year(p.birth_date) AS DOUBLE) AS birth_year,
       addr.region_code,
       CAST(CASE WHEN dead.family_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS death_flag,
       CAST(CASE WHEN beq.account_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS bequest_received
FROM profiles p
JOIN addr ON addr.account_id = p.account_id
JOIN s ON s.family_id = p.family_id
LEFT JOIN dead ON dead.family_id = p.family_id
LEFT JOIN beq ON beq.account_id = p.account_id
WHERE p.account_id = p.family_id AND p.account_class_code = 'INDIVIDUAL'
  AND s.s[1] IS NOT NULL AND s.s[2] IS NOT NULL AND s.s[3] IS NOT NULL AND s.s[4] IS NOT NULL
  AND s.s[5] IS NOT NULL AND s.s[6] IS NOT NULL AND s.s[7] IS NOT NULL AND s.s[8] IS NOT NULL
"""

COHORT_COUNTS_SQL = (
    "WITH m AS ("
    + MODELLING_TABLE_SQL
    + """)
SELECT count(*) AS households,
       count(*) FILTER (WHERE death_flag = 1) AS deceased,
       count(*) FILTER (WHERE death_flag = 0) AS living,
       count(*) FILTER (WHERE death_flag = 1 AND bequest_received = 1) AS deceased_bequestors,
       count(*) FILTER (WHERE death_flag = 0 AND bequest_received = 1) AS living_bequestors,
       count(*) FILTER (WHERE birth_year IS NULL) AS unknown_birth_year
FROM m
"""
)

HOUSEHOLD_SIZES_SQL = """
SELECT p.family_id, count(*) AS members,
       EXISTS (SELECT 1 FROM profiles h WHERE h.account_id = p.family_id) AS head_present
FROM profiles p GROUP BY p.family_id
"""

SPLIT_EXPORT_HALVES_SQL = (
    "WITH m AS ("
    + MODELLING_TABLE_SQL
    + """)
SELECT family_id,
       CAST(CASE WHEN row_number() OVER (ORDER BY family_id) <= (count(*) OVER ()) // 2 THEN 1 ELSE 2 END AS INTEGER)
         AS half
FROM m
"""
)

IMPUTE_BIRTH_YEAR_MEAN_SQL = (
    "WITH m AS ("
    + MODELLING_TABLE_SQL
    + ") SELECT family_id, coalesce(birth_year, (SELECT avg(birth_year) FROM m)) AS birth_year FROM m"
)

IMPUTE_BIRTH_YEAR_MEDIAN_SQL = (
    "WITH m AS ("
    + MODELLING_TABLE_SQL
    + ") SELECT family_id, coalesce(birth_year, (SELECT median(birth_year) FROM m)) AS birth_year FROM m"
)

# Region dummies: every lookup region but the first in binary order, which is dropped.
_DUMMY_REGIONS = (
    "GREAT_LAKES",
    "GULF_SOUTH",
    "HEARTLAND",
    "ISLANDS",
    "MID_ATLANTIC",
    "NORTHWEST",
    "NORTH_ATLANTIC",
    "PACIFIC",
    "ROCKIES",
    "SOUTHEAST",
)

ONE_HOT_REGIONS_SQL = (
    "WITH m AS ("
    + MODELLING_TABLE_SQL
    + ") SELECT family_id, "
    + ", ".join(
        f"CAST(coalesce(region_code = '{r}', false) AS INTEGER) AS REGION_CODE_{r}" for r in _DUMMY_REGIONS
    )
    + " FROM m"
)

FEATURE_VECTORS_SQL = (
    "WITH m AS ("
    + MODELLING_TABLE_SQL
    + "), f AS (SELECT *, coalesce(birth_year, (SELECT avg(birth_year) FROM m)) AS by_filled FROM m) "
    + "SELECT family_id, [CAST(total_transactions AS DOUBLE), total_amount, first_gift_amount, mrc_amount, hpc_amount, "
    + "years_since_first_gift, years_since_mrc_gift, years_since_hpc_gift, by_filled, "
    + ", ".join(f"CAST(coalesce(region_code = '{r}', false) AS DOUBLE)" for r in _DUMMY_REGIONS)
    + "] AS features, death_flag, bequest_received FROM f"
)
