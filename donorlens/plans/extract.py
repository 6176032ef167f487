"""The donor extract: mailable population, giving, screening ratings, names
and bequests per account, numbered into quartiles.

Each branch is cut to the mailable population with a left-semi join before
it is widened, aggregates run before joins, and the quartile comes from a
distributed global rank rather than a single-partition ``ntile``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.operators.ordering import ntile

MAILABLE_STATUS = "MAILABLE"
HOUSEHOLD_SUMMARY_TYPE = "DEV_OVERALL - HOUSEHOLD"
INDIVIDUAL_CLASS = "INDIVIDUAL"
GIFT_TYPES = ("PAYMENT", "SOFT_PAYMENT")
# Ledger accounts that book bequests start with this text (case and blanks count).
BEQUEST_LEDGER_PREFIX = "43600"
# Screening-vendor rating codes start with this text (case-sensitive).
SCREENING_CODE_PREFIX = "IWAVE"
# The rating whose value is held in rating_detail rather than rating_value_name.
CAPACITY_RATING_NAME = "iWave Giving Capacity (5yr)"
# The seven screening rating names, widened in this order, with their column names.
SCREENING_RATINGS = (
    ("iwave_external_giving_velocity", "iWave External Giving Velocity"),
    ("iwave_giving_capacity_5yr", "iWave Giving Capacity (5yr)"),
    ("iwave_giving_capacity_source", "iWave Giving Capacity (Source)"),
    ("iwave_planned_giving", "iWave Planned Giving"),
    ("iwave_prospect_classification", "iWave Prospect Classification"),
    ("iwave_suggested_cultivation", "iWave Suggested Cultivation"),
    ("iwave_suggested_engagement_lead", "iWave Suggested Engagement Lead"),
)
# Published-name kinds, each overriding one profile field when present.
PUBLISHER = "PUBLISHER"
NAME_KINDS = (
    ("household_salutation", "DEV_DEFAULT_SAL"),
    ("salutation_waterfall", "DEV_DEFAULT_EMAIL_SAL"),
    ("household_address_line", "DEV_HOUSEHOLD_DEFAULT"),
)
GIFT_SUMMARY_COLUMNS = (
    "total_transactions",
    "total_amount",
    "first_gift_amount",
    "first_gift_date",
    "mrc_date",
    "mrc_amount",
    "hpc_date",
    "hpc_amount",
)

PROFILE_OUTPUT = (
    "account_id",
    "family_id",
    "first_name",
    "middle_name",
    "last_name",
    "name_suffix",
    "hoh_birth_date",
    "organization",
    "account_class",
    "household_salutation",
    "salutation_waterfall",
    "household_address_line",
    "do_not_contact",
)
ADDRESS_OUTPUT = (
    "street",
    "city",
    "state",
    "zipcode",
    "address_type",
    "primary_address",
    "address_contact_status",
    "region_code",
)
BEQUEST_OUTPUT = (
    "first_bequest_date",
    "last_bequest_date",
    "first_bequest_fiscal_year",
    "last_bequest_fiscal_year",
    "first_bequest_net_amount",
    "last_bequest_net_amount",
)
EXTRACT_COLUMNS = (
    PROFILE_OUTPUT
    + ("quartile",)
    + ADDRESS_OUTPUT
    + GIFT_SUMMARY_COLUMNS
    + tuple(c for c, _ in SCREENING_RATINGS)
    + BEQUEST_OUTPUT
)


def mailable_addresses(addresses: DataFrame, regions: DataFrame) -> DataFrame:
    """Mailable primary addresses in a mapped state, with their region.

    State codes must equal a lookup code exactly; the lookup is a fixed-size
    dimension that Spark broadcasts on its own size estimate.
    """
    mailable = addresses.where(F.col("address_status_code") == MAILABLE_STATUS)
    return mailable.join(regions.select("state_code", "region_code"), "state_code", "inner").select(
        "address_id",
        "account_id",
        "street",
        "city",
        F.col("state_code").alias("state"),
        "zipcode",
        F.col("address_type_name").alias("address_type"),
        F.lit("Y").alias("primary_address"),
        "address_contact_status",
        "region_code",
    )


def household_giving(summaries: DataFrame, mailable: DataFrame) -> DataFrame:
    """Household-level giving summaries of families whose head is mailable (bag semantics)."""
    household = summaries.where(F.col("summary_type") == HOUSEHOLD_SUMMARY_TYPE)
    heads = mailable.select(F.col("account_id").alias("family_id"))
    return household.join(heads, "family_id", "left_semi").select(
        F.col("family_id").alias("account_id"), *GIFT_SUMMARY_COLUMNS
    )


def wealth_rating_pivot(ratings: DataFrame, mailable: DataFrame) -> DataFrame:
    """One row per rated mailable (account, family) with the seven screening ratings as columns.

    Each column is the string-greatest value of that rating type; repeated
    rows change nothing.
    """
    screening = ratings.where(F.col("rating_type_code").startswith(SCREENING_CODE_PREFIX))
    screening = screening.join(mailable.select("account_id"), "account_id", "left_semi")
    value = F.when(F.col("rating_type_name") == CAPACITY_RATING_NAME, F.col("rating_detail")).otherwise(
        F.col("rating_value_name")
    )
    return screening.groupBy("account_id", "family_id").agg(
        *[F.max(F.when(F.col("rating_type_name") == name, value)).alias(col) for col, name in SCREENING_RATINGS]
    )


def published_names_wide(published: DataFrame) -> DataFrame:
    """Per family, the published name of each kind by the main publisher ('' counts as missing)."""
    rows = published.where(F.col("publisher") == PUBLISHER).withColumn(
        "_name", F.nullif(F.col("published_name"), F.lit(""))
    )
    return rows.groupBy("family_id").agg(
        *[F.max(F.when(F.col("name_kind") == kind, F.col("_name"))).alias(f"published_{col}") for col, kind in NAME_KINDS]
    )


def published_name_fallback(profiles: DataFrame, published: DataFrame) -> DataFrame:
    """For every household head: its published salutations and address line, else the profile's own."""
    heads = profiles.where(F.col("account_id") == F.col("family_id"))
    names = published_names_wide(published)
    joined = heads.join(names, "family_id", "left")
    return joined.select(
        "family_id",
        F.coalesce("published_household_salutation", "household_salutation").alias("household_salutation"),
        F.coalesce("published_salutation_waterfall", "salutation").alias("salutation_waterfall"),
        F.coalesce("published_household_address_line", "household_address_line").alias("household_address_line"),
    )


def account_profiles(profiles: DataFrame, mailable: DataFrame, published: DataFrame) -> DataFrame:
    """Mailable accounts whose household head is an individual, with household names resolved.

    Deceased and inactive accounts stay.  Members whose head has no profile
    drop out with the inner join to the heads.
    """
    members = profiles.join(mailable.select("account_id"), "account_id", "left_semi")
    heads = profiles.where(F.col("account_class_code") == INDIVIDUAL_CLASS).select(
        F.col("account_id").alias("family_id"),
        F.col("organization").alias("head_organization"),
        F.col("account_class_code").alias("head_class"),
        F.col("household_salutation").alias("head_household_salutation"),
        F.col("household_address_line").alias("head_household_address_line"),
    )
    joined = members.join(heads, "family_id", "inner").join(published_names_wide(published), "family_id", "left")
    return joined.select(
        "account_id",
        "family_id",
        F.col("name_first").alias("first_name"),
        F.col("name_middle").alias("middle_name"),
        F.col("name_last").alias("last_name"),
        "name_suffix",
        F.col("birth_date").alias("hoh_birth_date"),
        F.col("head_organization").alias("organization"),
        F.col("head_class").alias("account_class"),
        F.coalesce("published_household_salutation", "head_household_salutation").alias("household_salutation"),
        F.coalesce("published_salutation_waterfall", "salutation").alias("salutation_waterfall"),
        F.coalesce("published_household_address_line", "head_household_address_line").alias(
            "household_address_line"
        ),
        "do_not_contact",
    )


def gift_rows(receipts: DataFrame) -> DataFrame:
    """Positive payment and soft-payment receipts."""
    return receipts.where((F.col("net_amount") > 0) & F.col("transaction_type_code").isin(*GIFT_TYPES))


def bequest_gifts(receipts: DataFrame, sources: DataFrame) -> DataFrame:
    """Gift receipts booked through a bequest-ledger source."""
    bequest_sources = sources.where(F.col("general_ledger_account").startswith(BEQUEST_LEDGER_PREFIX)).select(
        "source_id"
    )
    return gift_rows(receipts).join(bequest_sources, "source_id", "left_semi")


def bequest_rows(receipts: DataFrame, batches: DataFrame, sources: DataFrame) -> DataFrame:
    """Bequests with their batch date and fiscal year."""
    return bequest_gifts(receipts, sources).join(batches.select("batch_id", "batch_date", "fiscal_year"), "batch_id", "inner")


def _order_key(*value_cols: str) -> F.Column:
    """Ordering struct: undated last, then date, then txn id, carrying the values."""
    return F.struct(
        F.col("batch_date").isNull().alias("undated"),
        F.col("batch_date").alias("date"),
        F.col("txn_id").alias("txn_id"),
        *[F.col(v).alias(v) for v in value_cols],
    )


def bequest_state(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per-key bequest state: min/max dates and years, earliest and latest rows."""
    key = _order_key("net_amount")
    return rows.groupBy(*keys).agg(
        F.min("batch_date").alias("first_bequest_date"),
        F.max("batch_date").alias("last_bequest_date"),
        F.min("fiscal_year").alias("first_bequest_fiscal_year"),
        F.max("fiscal_year").alias("last_bequest_fiscal_year"),
        F.min(key).alias("first_row"),
        F.max(key).alias("last_row"),
    )


def finish_bequest_state(state: DataFrame, keys: list[str]) -> DataFrame:
    return state.select(
        *keys,
        "first_bequest_date",
        "last_bequest_date",
        "first_bequest_fiscal_year",
        "last_bequest_fiscal_year",
        F.col("first_row.net_amount").alias("first_bequest_net_amount"),
        F.col("last_row.net_amount").alias("last_bequest_net_amount"),
    )


def bequest_history(receipts: DataFrame, batches: DataFrame, sources: DataFrame) -> DataFrame:
    """First and last bequest date, fiscal year and amount per (account, family).

    NULL ids form their own group; an undated row counts as later than every
    date; repeated deliveries change nothing.
    """
    keys = ["account_id", "family_id"]
    return finish_bequest_state(bequest_state(bequest_rows(receipts, batches, sources), keys), keys)


def donor_extract_rows(
    profiles: DataFrame,
    addresses: DataFrame,
    regions: DataFrame,
    summaries: DataFrame,
    ratings: DataFrame,
    receipts: DataFrame,
    batches: DataFrame,
    sources: DataFrame,
    published: DataFrame,
) -> DataFrame:
    """The extract's rows before quartiles: profile x address, with giving, ratings and bequests."""
    mailable = mailable_addresses(addresses, regions)
    people = account_profiles(profiles, mailable, published)
    giving = household_giving(summaries, mailable)
    rated = wealth_rating_pivot(ratings, mailable).drop("account_id")
    bequests = bequest_history(receipts, batches, sources).drop("family_id")
    rows = (
        people.join(mailable.drop("address_id"), "account_id", "inner")
        .join(giving, "account_id", "left")
        .join(rated, "family_id", "left")
        .join(bequests, "account_id", "left")
    )
    return rows.select(*[c for c in EXTRACT_COLUMNS if c != "quartile"])


def number_quartiles(rows: DataFrame, buckets: int = 4) -> DataFrame:
    """Add ``quartile``: rows ordered by family, account, then every other column (NULL last)."""
    others = [c for c in rows.columns if c not in ("family_id", "account_id")]
    order = [F.col("family_id").asc_nulls_last(), F.col("account_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in others
    ]
    return ntile(rows, order, buckets, "quartile").select(*EXTRACT_COLUMNS)


def donor_extract(**tables: DataFrame) -> DataFrame:
    """The full 43-column extract with quartile numbers."""
    return number_quartiles(donor_extract_rows(**tables))


MAILABLE_ADDRESSES_SQL = """
SELECT a.address_id, a.account_id, a.street, a.city, a.state_code AS state, a.zipcode,
       a.address_type_name AS address_type, 'Y' AS primary_address, a.address_contact_status,
       r.region_code
FROM postal_addresses a JOIN region_lookup r ON a.state_code = r.state_code
WHERE a.address_status_code = 'MAILABLE'
"""

_MAILABLE_CTE = f"WITH mailable AS ({MAILABLE_ADDRESSES_SQL})"

HOUSEHOLD_GIVING_SQL = (
    _MAILABLE_CTE
    + """
SELECT g.family_id AS account_id, g.total_transactions, g.total_amount, g.first_gift_amount,
       g.first_gift_date, g.mrc_date, g.mrc_amount, g.hpc_date, g.hpc_amount
FROM gift_summaries g
WHERE g.summary_type = 'DEV_OVERALL - HOUSEHOLD'
  AND EXISTS (SELECT 1 FROM mailable m WHERE m.account_id = g.family_id)
"""
)

WEALTH_RATING_PIVOT_SQL = (
    _MAILABLE_CTE
    + """
, r AS (
  SELECT account_id, family_id, rating_type_name,
         CASE WHEN rating_type_name = 'iWave Giving Capacity (5yr)' THEN rating_detail
              ELSE rating_value_name END AS v
  FROM wealth_ratings w
  WHERE starts_with(rating_type_code, 'IWAVE')
    AND EXISTS (SELECT 1 FROM mailable m WHERE m.account_id = w.account_id)
)
SELECT account_id, family_id,
  max(CASE WHEN rating_type_name = 'iWave External Giving Velocity' THEN v END) AS iwave_external_giving_velocity,
  max(CASE WHEN rating_type_name = 'iWave Giving Capacity (5yr)' THEN v END) AS iwave_giving_capacity_5yr,
  max(CASE WHEN rating_type_name = 'iWave Giving Capacity (Source)' THEN v END) AS iwave_giving_capacity_source,
  max(CASE WHEN rating_type_name = 'iWave Planned Giving' THEN v END) AS iwave_planned_giving,
  max(CASE WHEN rating_type_name = 'iWave Prospect Classification' THEN v END) AS iwave_prospect_classification,
  max(CASE WHEN rating_type_name = 'iWave Suggested Cultivation' THEN v END) AS iwave_suggested_cultivation,
  max(CASE WHEN rating_type_name = 'iWave Suggested Engagement Lead' THEN v END) AS iwave_suggested_engagement_lead
FROM r GROUP BY account_id, family_id
"""
)

_PUBLISHED_CTE = """
pub AS (
  SELECT family_id,
    max(CASE WHEN name_kind = 'DEV_DEFAULT_SAL' THEN nullif(published_name, '') END) AS p_sal,
    max(CASE WHEN name_kind = 'DEV_DEFAULT_EMAIL_SAL' THEN nullif(published_name, '') END) AS p_email,
    max(CASE WHEN name_kind = 'DEV_HOUSEHOLD_DEFAULT' THEN nullif(published_name, '') END) AS p_addr
  FROM published_names WHERE publisher = 'PUBLISHER' GROUP BY family_id
)
"""

PUBLISHED_NAME_FALLBACK_SQL = (
    "WITH "
    + _PUBLISHED_CTE
    + """
SELECT p.family_id,
       coalesce(pub.p_sal, p.household_salutation) AS household_salutation,
       coalesce(pub.p_email, p.salutation) AS salutation_waterfall,
       coalesce(pub.p_addr, p.household_address_line) AS household_address_line
FROM profiles p LEFT JOIN pub ON pub.family_id = p.family_id
WHERE p.account_id = p.family_id
"""
)

ACCOUNT_PROFILES_SQL = (
    _MAILABLE_CTE
    + ", "
    + _PUBLISHED_CTE
    + """
SELECT m.account_id, m.family_id, m.name_first AS first_name, m.name_middle AS middle_name,
       m.name_last AS last_name, m.name_suffix, m.birth_date AS hoh_birth_date,
       h.organization, h.account_class_code AS account_class,
       coalesce(pub.p_sal, h.household_salutation) AS household_salutation,
       coalesce(pub.p_email, m.salutation) AS salutation_waterfall,
       coalesce(pub.p_addr, h.household_address_line) AS household_address_line,
       m.do_not_contact
FROM profiles m
JOIN profiles h ON h.account_id = m.family_id
                AND h.account_class_code = 'INDIVIDUAL'
LEFT JOIN pub ON pub.family_id = m.family_id
WHERE EXISTS (SELECT 1 FROM mailable a WHERE a.account_id = m.account_id)
"""
)

BEQUEST_HISTORY_SQL = """
WITH b AS (
  SELECT DISTINCT r.txn_id, r.account_id, r.family_id, r.net_amount, bt.batch_date, bt.fiscal_year
  FROM receipts r
  JOIN receipt_batches bt ON bt.batch_id = r.batch_id
  JOIN campaign_sources s ON s.source_id = r.source_id
  WHERE r.net_amount > 0 AND r.transaction_type_code IN ('PAYMENT', 'SOFT_PAYMENT')
    AND starts_with(s.general_ledger_account, '43600')
)
SELECT account_id, family_id,
       min(batch_date) AS first_bequest_date, max(batch_date) AS last_bequest_date,
       min(fiscal_year) AS first_bequest_fiscal_year, max(fiscal_year) AS last_bequest_fiscal_year,
       arg_min_null(net_amount, (batch_date IS NULL, batch_date, txn_id)) AS first_bequest_net_amount,
       arg_max_null(net_amount, (batch_date IS NULL, batch_date, txn_id)) AS last_bequest_net_amount
FROM b GROUP BY account_id, family_id
"""


def _donor_extract_sql() -> str:
    others = [c for c in EXTRACT_COLUMNS if c not in ("quartile", "family_id", "account_id")]
    order = ", ".join(["family_id ASC NULLS LAST", "account_id ASC NULLS LAST"] + [f"{c} ASC NULLS LAST" for c in others])
    select = ", ".join(c if c != "quartile" else f"CAST(ntile(4) OVER (ORDER BY {order}) AS INTEGER) AS quartile" for c in EXTRACT_COLUMNS)
    return f"""
WITH ap AS ({ACCOUNT_PROFILES_SQL}),
m AS ({MAILABLE_ADDRESSES_SQL}),
hg AS ({HOUSEHOLD_GIVING_SQL}),
wr AS ({WEALTH_RATING_PIVOT_SQL}),
bh AS ({BEQUEST_HISTORY_SQL}),
rows_ AS (
  SELECT ap.*, m.street, m.city, m.state, m.zipcode, m.address_type, m.primary_address, m.address_contact_status,
         m.region_code, hg.total_transactions, hg.total_amount, hg.first_gift_amount, hg.first_gift_date, hg.mrc_date,
         hg.mrc_amount, hg.hpc_date, hg.hpc_amount, wr.iwave_external_giving_velocity, wr.iwave_giving_capacity_5yr,
         wr.iwave_giving_capacity_source, wr.iwave_planned_giving, wr.iwave_prospect_classification,
         wr.iwave_suggested_cultivation, wr.iwave_suggested_engagement_lead, bh.first_bequest_date,
         bh.last_bequest_date, bh.first_bequest_fiscal_year, bh.last_bequest_fiscal_year,
         bh.first_bequest_net_amount, bh.last_bequest_net_amount
  FROM ap JOIN m ON m.account_id = ap.account_id
  LEFT JOIN hg ON hg.account_id = ap.account_id
  LEFT JOIN wr ON wr.family_id = ap.family_id
  LEFT JOIN bh ON bh.account_id = ap.account_id
)
SELECT {select} FROM rows_
"""


DONOR_EXTRACT_SQL = _donor_extract_sql()

EXTRACT_QUARTILE_SHARDS_SQL = (
    "WITH e AS ("
    + DONOR_EXTRACT_SQL
    + """)
SELECT quartile, count(*) AS row_count, min(family_id) AS min_family_id, max(family_id) AS max_family_id
FROM e GROUP BY quartile
"""
)
