"""Receipt pipelines: deduplication, validation, giving summaries computed from
receipts, incremental merges, and fiscal-year, region and ledger roll-ups.

Receipts are the largest table and one pooled anonymous account holds a
large share of them.  Every job therefore aggregates before it joins on an
account or family key (the partial aggregate collapses the hot key on the
map side), and deduplicates by ``txn_id`` first, a key that is never hot.

First, latest and largest gifts are kept as ordering structs
(``undated``, date, txn id, amount) reduced with ``min``/``max``.  Incremental
merges compute the touched households or accounts anew from all receipts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.columns import utc_date
from donorlens.plans.extract import (
    BEQUEST_LEDGER_PREFIX,
    bequest_gifts,
    bequest_rows,
    bequest_state,
    finish_bequest_state,
    gift_rows,
)

LATE_AFTER_DAYS = 30


def dedup_receipts(receipts: DataFrame) -> DataFrame:
    """One row per ``txn_id``; copies of a txn are identical, so any survives."""
    return receipts.dropDuplicates(["txn_id"])


def dated_gifts(receipts: DataFrame, batches: DataFrame) -> DataFrame:
    """Distinct gift receipts whose batch exists, with the batch's date and fiscal year."""
    gifts = dedup_receipts(gift_rows(receipts))
    return gifts.join(batches.select("batch_id", "batch_date", "fiscal_year"), "batch_id", "inner")


def _row_key() -> F.Column:
    return F.struct(
        F.col("batch_date").isNull().alias("undated"),
        F.col("batch_date").alias("date"),
        F.col("txn_id").alias("txn_id"),
        F.col("net_amount").alias("amount"),
    )


def _largest_key() -> F.Column:
    """Orders by amount, then earlier (date, txn) first: the greatest is the largest gift."""
    return F.struct(
        F.col("net_amount").alias("amount"),
        F.col("batch_date").isNotNull().alias("dated"),
        (-F.unix_date("batch_date")).alias("neg_date"),
        (-F.col("txn_id")).alias("neg_txn"),
        F.col("batch_date").alias("date"),
    )


def gift_state_of(counts: F.Column) -> list[F.Column]:
    """Aggregates over the gifts for which ``counts``: number, total, earliest, latest and largest."""
    of = lambda value: F.when(counts, value)
    return [
        F.count(of(F.lit(1))).alias("gifts"),
        F.sum(of(F.col("net_amount"))).cast("decimal(38,2)").alias("total"),
        F.min(of(_row_key())).alias("first_row"),
        F.max(of(_row_key())).alias("last_row"),
        F.max(of(_largest_key())).alias("largest_row"),
    ]


def gift_state(gifts: DataFrame, key: str) -> DataFrame:
    """Giving state per ``key``."""
    return gifts.groupBy(key).agg(*gift_state_of(F.lit(True)))


def finish_household_summary(state: DataFrame) -> DataFrame:
    return state.select(
        F.col("family_id"),
        F.col("gifts").cast("long").alias("total_transactions"),
        F.col("total").cast("decimal(38,2)").alias("total_amount"),
        F.col("first_row.amount").alias("first_gift_amount"),
        F.col("first_row.date").alias("first_gift_date"),
        F.col("last_row.amount").alias("mrc_amount"),
        F.col("last_row.date").alias("mrc_date"),
        F.col("largest_row.amount").alias("hpc_amount"),
        F.col("largest_row.date").alias("hpc_date"),
    )


def household_gifts(receipts: DataFrame, batches: DataFrame) -> DataFrame:
    return dated_gifts(receipts, batches).where(F.col("family_id").isNotNull())


def household_summary_from_receipts(receipts: DataFrame, batches: DataFrame) -> DataFrame:
    """Each household's giving summary computed directly from its members' receipts."""
    return finish_household_summary(gift_state(household_gifts(receipts, batches), "family_id"))


def first_last_gift_per_account(receipts: DataFrame, batches: DataFrame) -> DataFrame:
    """Count, first and latest gift of every account (the pooled account is one account)."""
    gifts = dated_gifts(receipts, batches).where(F.col("account_id").isNotNull())
    state = gift_state(gifts, "account_id")
    return state.select(
        "account_id",
        F.col("gifts").cast("long").alias("gifts"),
        F.col("first_row.date").alias("first_gift_date"),
        F.col("first_row.amount").alias("first_gift_amount"),
        F.col("last_row.date").alias("last_gift_date"),
        F.col("last_row.amount").alias("last_gift_amount"),
    )


BEQUEST_KEYS = ["account_id", "family_id"]


def finish_bequest(state: DataFrame) -> DataFrame:
    return finish_bequest_state(state, BEQUEST_KEYS)


def _recompute_touched(target, arrived: DataFrame, rows: DataFrame, keys: list[str], build_state) -> DataFrame:
    """Replace the stored rows of every key that has an arrival.

    They are computed anew from all ``rows``, so neither late nor repeated
    deliveries can be lost or counted twice, and merging the same rows again
    changes nothing.  ``arrived`` and ``rows`` hold only receipts that the stored
    rows are made from, ``rows`` each of them once.
    """
    stored = target.read()
    if stored is None:
        return target.commit(build_state(rows))
    touched = arrived.select(*[F.col(key).alias(f"_{key}") for key in keys]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    # Not a semi join: Spark would do that before any join in ``rows``, which would scatter
    # each key's rows again before they are added up.
    fresh = build_state(rows.join(touched, same))
    return target.commit(stored.join(touched, same, "left_anti").unionByName(fresh))


def household_summary_state(batches: DataFrame):
    return lambda rows: gift_state(household_gifts(rows, batches), "family_id")


def upsert_household_summary(target, arrived: DataFrame, receipts: DataFrame, batches: DataFrame) -> DataFrame:
    """Merge newly arrived receipts into a stored household summary (``receipts`` has them too)."""
    gifts = household_gifts(receipts.where(F.col("family_id").isNotNull()), batches)
    return _recompute_touched(target, gift_rows(arrived), gifts, ["family_id"], lambda rows: gift_state(rows, "family_id"))


def bequest_history_state(batches: DataFrame, sources: DataFrame):
    return lambda rows: bequest_state(bequest_rows(rows, batches, sources), BEQUEST_KEYS)


def upsert_bequest_history(
    target, arrived: DataFrame, receipts: DataFrame, batches: DataFrame, sources: DataFrame
) -> DataFrame:
    """Merge newly arrived receipts into a stored bequest history by (account, family), NULL matching NULL."""
    bequests = dedup_receipts(bequest_gifts(receipts, sources))
    return _recompute_touched(
        target, bequest_gifts(arrived, sources), bequests, BEQUEST_KEYS, bequest_history_state(batches, sources)
    )


def receipt_validation(
    receipts: DataFrame, profiles: DataFrame, batches: DataFrame, sources: DataFrame
) -> DataFrame:
    """Per distinct txn_id: its copies and the first failing check (NULL when valid).

    Checks in order: no_account, unknown_account, no_family, unknown_batch,
    unknown_source, no_gift_date.  Existence checks join the distinct txn
    rows to one-row-per-key parent sets.
    """
    checked = checked_receipts(receipts, profiles, batches, sources)
    return checked.select("txn_id", "copies", "reason")


def checked_receipts(
    receipts: DataFrame, profiles: DataFrame, batches: DataFrame, sources: DataFrame
) -> DataFrame:
    """Every receipt once, with its number of ``copies`` and the ``reason`` why it fails (NULL: valid)."""
    columns = [c for c in receipts.columns if c != "txn_id"]
    per_txn = receipts.groupBy("txn_id").agg(
        F.count(F.lit(1)).cast("long").alias("copies"), F.first(F.struct(*columns)).alias("row")
    ).select("txn_id", "copies", "row.*")
    known_accounts = profiles.select("account_id").distinct().withColumn("_acct", F.lit(True))
    known_batches = batches.select("batch_id").distinct().withColumn("_batch", F.lit(True))
    known_sources = sources.select("source_id").distinct().withColumn("_src", F.lit(True))
    checked = (
        per_txn.join(known_accounts, "account_id", "left")
        .join(known_batches, "batch_id", "left")
        .join(known_sources, "source_id", "left")
    )
    reason = (
        F.when(F.col("account_id").isNull(), "no_account")
        .when(F.col("_acct").isNull(), "unknown_account")
        .when(F.col("family_id").isNull(), "no_family")
        .when(F.col("_batch").isNull(), "unknown_batch")
        .when(F.col("_src").isNull(), "unknown_source")
        .when(F.col("gift_date").isNull(), "no_gift_date")
    )
    return checked.select(*receipts.columns, "copies", reason.alias("reason"))


def yearly_giving_by_region(
    receipts: DataFrame, batches: DataFrame, addresses: DataFrame, regions: DataFrame
) -> DataFrame:
    """Gifts, donors and amount per (fiscal year, region).

    Gifts are first reduced to one row per (account, fiscal year) so the join
    to the account's region never sees the pooled account's rows one by one.
    """
    gifts = dated_gifts(receipts, batches)
    per_account_year = gifts.groupBy("account_id", "fiscal_year").agg(
        F.count(F.lit(1)).alias("gifts"), F.sum("net_amount").alias("amount")
    )
    region = account_regions(addresses, regions)
    joined = per_account_year.join(region, "account_id", "left")
    return joined.groupBy("fiscal_year", "region_code").agg(
        F.sum("gifts").cast("long").alias("gifts"),
        F.count("account_id").cast("long").alias("donors"),
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
    )


def account_regions(addresses: DataFrame, regions: DataFrame) -> DataFrame:
    """Region of each account's mapped address with the smallest address id (any status)."""
    mapped = addresses.join(regions.select("state_code", "region_code"), "state_code", "inner")
    return mapped.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.min_by("region_code", "address_id").alias("region_code")
    )


def approx_distinct_donors_by_region(
    receipts: DataFrame, batches: DataFrame, addresses: DataFrame, regions: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog estimate of distinct donors per region (relative error about ``rsd``)."""
    donors = (
        dated_gifts(receipts, batches)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("_gifts"))
    )
    joined = donors.join(account_regions(addresses, regions), "account_id", "left")
    return joined.groupBy("region_code").agg(F.approx_count_distinct("account_id", rsd).cast("long").alias("approx_donors"))


def approx_gift_quantiles(receipts: DataFrame, batches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact gift counts and approximate quartiles and 90th percentile per fiscal year.

    ``percentile_approx`` returns gift amounts whose rank is within
    ``n / accuracy`` of the requested one, from a mergeable sketch.
    """
    gifts = dated_gifts(receipts, batches).where(F.col("fiscal_year").isNotNull())
    q = F.percentile_approx("net_amount", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = gifts.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("gifts"), q.alias("q"))
    return agg.select(
        "fiscal_year",
        F.col("gifts").cast("long"),
        *[F.col("q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def bequest_totals_by_fiscal_year(receipts: DataFrame, batches: DataFrame, sources: DataFrame) -> DataFrame:
    rows = dedup_receipts(bequest_rows(receipts, batches, sources))
    return rows.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("bequests"),
        F.count_distinct("family_id").alias("families"),
        F.sum("net_amount").cast("decimal(38,2)").alias("total_amount"),
    )


def ledger_rollup(receipts: DataFrame, sources: DataFrame) -> DataFrame:
    """Counts and totals per (ledger account, transaction type), summed per source first."""
    per_source = (
        dedup_receipts(receipts)
        .groupBy("source_id", "transaction_type_code")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("net_amount").alias("amount"))
    )
    joined = per_source.join(sources.select("source_id", "general_ledger_account"), "source_id", "inner")
    return joined.groupBy("general_ledger_account", "transaction_type_code").agg(
        F.sum("n").cast("long").alias("receipts"), F.sum("amount").cast("decimal(38,2)").alias("total_amount")
    )


def late_receipts(receipts: DataFrame, batches: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Receipts posted (UTC date) more than ``after_days`` after their batch date."""
    rows = dedup_receipts(receipts.select("txn_id", "batch_id", "posted_ts"))
    joined = rows.join(
        batches.where(F.col("batch_date").isNotNull()).select("batch_id", "batch_date"), "batch_id", "inner"
    )
    lateness = F.datediff(utc_date("posted_ts"), F.col("batch_date"))
    return joined.select("txn_id", "batch_date", "posted_ts", lateness.cast("int").alias("days_late")).where(
        F.col("days_late") > after_days
    )


# (reference name, table, column, parent table, parent column)
ORPHAN_CHECKS = (
    ("profiles.family_id", "profiles", "family_id", "profiles", "account_id"),
    ("postal_addresses.account_id", "postal_addresses", "account_id", "profiles", "account_id"),
    ("gift_summaries.family_id", "gift_summaries", "family_id", "profiles", "account_id"),
    ("wealth_ratings.account_id", "wealth_ratings", "account_id", "profiles", "account_id"),
    ("receipts.account_id", "receipts", "account_id", "profiles", "account_id"),
    ("receipts.family_id", "receipts", "family_id", "profiles", "account_id"),
    ("account_flags.account_id", "account_flags", "account_id", "profiles", "account_id"),
    ("published_names.family_id", "published_names", "family_id", "profiles", "account_id"),
    ("receipts.batch_id", "receipts", "batch_id", "receipt_batches", "batch_id"),
    ("receipts.source_id", "receipts", "source_id", "campaign_sources", "source_id"),
)


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` has no parent; values are counted before the anti join."""
    per_value = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    keys = parent.select(F.col(parent_column).alias("_k"))
    missing = per_value.join(keys, "_k", "left_anti")
    return missing.agg(F.lit(name).alias("reference"), F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"))


def bequest_yield_by_source(receipts: DataFrame, batches: DataFrame, sources: DataFrame) -> DataFrame:
    """Households first recruited by each source, and the bequests they left later.

    A bequest that is a household's first gift recruits it but doesn't count
    as a later one.  One aggregation per household finds both.
    """
    marked = sources.select("source_id", F.col("general_ledger_account").startswith(BEQUEST_LEDGER_PREFIX).alias("bequest"))
    gifts = household_gifts(receipts, batches).join(marked, "source_id", "left")
    bequest = F.when(F.col("bequest"), F.col("net_amount"))
    first = F.min(F.struct(F.col("batch_date").isNull(), "batch_date", "txn_id", "source_id", bequest.alias("amount")))
    households = gifts.groupBy("family_id").agg(first.alias("first"), F.count(bequest).alias("n"), F.sum(bequest).alias("total"))
    own = F.col("first.amount")
    later = households.select(
        "first.source_id",
        (F.col("n") - own.isNotNull().cast("int") > 0).alias("bequestor"),
        (F.coalesce("total", F.lit(0)) - F.coalesce(own, F.lit(0))).alias("amount"),
    )
    recruited = later.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("households"), F.count_if("bequestor").alias("bequestors"),
        F.sum("amount").cast("decimal(38,2)").alias("bequest_amount"),
    )
    return recruited.join(sources.select("source_id", "campaign_name", "channel"), "source_id", "left").select(
        "source_id", "campaign_name", "channel", "households", "bequestors", "bequest_amount"
    )


RECEIPT_DEDUP_SQL = "SELECT DISTINCT * FROM receipts"

_GIFTS_CTE = """
gifts AS (
  SELECT DISTINCT r.txn_id, r.account_id, r.family_id, r.net_amount, b.batch_date, b.fiscal_year
  FROM receipts r JOIN receipt_batches b ON b.batch_id = r.batch_id
  WHERE r.net_amount > 0 AND r.transaction_type_code IN ('PAYMENT', 'SOFT_PAYMENT')
)
"""

HOUSEHOLD_SUMMARY_FROM_RECEIPTS_SQL = (
    "WITH "
    + _GIFTS_CTE
    + """
SELECT family_id, count(*) AS total_transactions, CAST(sum(net_amount) AS DECIMAL(38,2)) AS total_amount,
  arg_min_null(net_amount, (batch_date IS NULL, batch_date, txn_id)) AS first_gift_amount,
  arg_min_null(batch_date, (batch_date IS NULL, batch_date, txn_id)) AS first_gift_date,
  arg_max_null(net_amount, (batch_date IS NULL, batch_date, txn_id)) AS mrc_amount,
  arg_max_null(batch_date, (batch_date IS NULL, batch_date, txn_id)) AS mrc_date,
  max(net_amount) AS hpc_amount,
  arg_min_null(batch_date, (-net_amount, batch_date IS NULL, batch_date, txn_id)) AS hpc_date
FROM gifts WHERE family_id IS NOT NULL GROUP BY family_id
"""
)

FIRST_LAST_GIFT_PER_ACCOUNT_SQL = (
    "WITH "
    + _GIFTS_CTE
    + """
SELECT account_id, count(*) AS gifts,
  arg_min_null(batch_date, (batch_date IS NULL, batch_date, txn_id)) AS first_gift_date,
  arg_min_null(net_amount, (batch_date IS NULL, batch_date, txn_id)) AS first_gift_amount,
  arg_max_null(batch_date, (batch_date IS NULL, batch_date, txn_id)) AS last_gift_date,
  arg_max_null(net_amount, (batch_date IS NULL, batch_date, txn_id)) AS last_gift_amount
FROM gifts WHERE account_id IS NOT NULL GROUP BY account_id
"""
)

RECEIPT_VALIDATION_SQL = """
WITH t AS (SELECT txn_id, count(*) AS copies, any_value(account_id) AS account_id, any_value(family_id) AS family_id,
                  any_value(batch_id) AS batch_id, any_value(source_id) AS source_id, any_value(gift_date) AS gift_date
           FROM receipts GROUP BY txn_id)
SELECT txn_id, copies,
  CASE WHEN account_id IS NULL THEN 'no_account'
       WHEN account_id NOT IN (SELECT account_id FROM profiles) THEN 'unknown_account'
       WHEN family_id IS NULL THEN 'no_family'
       WHEN batch_id NOT IN (SELECT batch_id FROM receipt_batches) THEN 'unknown_batch'
       WHEN source_id NOT IN (SELECT source_id FROM campaign_sources) THEN 'unknown_source'
       WHEN gift_date IS NULL THEN 'no_gift_date' END AS reason
FROM t
"""

_REGION_CTE = """
acct_region AS (
  SELECT a.account_id, arg_min(r.region_code, a.address_id) AS region_code
  FROM postal_addresses a JOIN region_lookup r ON r.state_code = a.state_code
  WHERE a.account_id IS NOT NULL GROUP BY a.account_id
)
"""

YEARLY_GIVING_BY_REGION_SQL = (
    "WITH "
    + _GIFTS_CTE
    + ", "
    + _REGION_CTE
    + """
SELECT g.fiscal_year, ar.region_code, count(*) AS gifts, count(DISTINCT g.account_id) AS donors,
       CAST(sum(g.net_amount) AS DECIMAL(38,2)) AS total_amount
FROM gifts g LEFT JOIN acct_region ar ON ar.account_id = g.account_id
GROUP BY g.fiscal_year, ar.region_code
"""
)

BEQUEST_TOTALS_BY_FISCAL_YEAR_SQL = """
WITH b AS (
  SELECT DISTINCT r.txn_id, r.family_id, r.net_amount, bt.fiscal_year
  FROM receipts r JOIN receipt_batches bt ON bt.batch_id = r.batch_id
  JOIN campaign_sources s ON s.source_id = r.source_id
  WHERE r.net_amount > 0 AND r.transaction_type_code IN ('PAYMENT', 'SOFT_PAYMENT')
    AND starts_with(s.general_ledger_account, '43600')
)
SELECT fiscal_year, count(*) AS bequests, count(DISTINCT family_id) AS families,
       CAST(sum(net_amount) AS DECIMAL(38,2)) AS total_amount
FROM b GROUP BY fiscal_year
"""

LEDGER_ROLLUP_SQL = """
WITH r AS (SELECT DISTINCT txn_id, source_id, transaction_type_code, net_amount FROM receipts)
SELECT s.general_ledger_account, r.transaction_type_code, count(*) AS receipts,
       CAST(sum(r.net_amount) AS DECIMAL(38,2)) AS total_amount
FROM r JOIN campaign_sources s ON s.source_id = r.source_id
GROUP BY s.general_ledger_account, r.transaction_type_code
"""

LATE_RECEIPTS_SQL = """
WITH r AS (SELECT DISTINCT txn_id, batch_id, posted_ts FROM receipts)
SELECT r.txn_id, b.batch_date, r.posted_ts,
       CAST(date_diff('day', b.batch_date, CAST(timezone('UTC', r.posted_ts) AS DATE)) AS INTEGER) AS days_late
FROM r JOIN receipt_batches b ON b.batch_id = r.batch_id
WHERE b.batch_date IS NOT NULL
  AND date_diff('day', b.batch_date, CAST(timezone('UTC', r.posted_ts) AS DATE)) > 30
"""


def _orphan_sql() -> str:
    parts = []
    for name, table, column, parent, parent_column in ORPHAN_CHECKS:
        parts.append(
            f"SELECT '{name}' AS reference, count(*) AS orphan_rows FROM {table} c "
            f"WHERE c.{column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column})"
        )
    return "\nUNION ALL\n".join(parts)


ORPHAN_REFERENCES_SQL = _orphan_sql()


def _table_shapes_sql() -> str:
    from donorlens.sources.tables import CRM_TABLES

    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
        f"CAST((SELECT count(*) FROM duckdb_columns() WHERE table_name = '{t}') AS INTEGER) AS column_count"
        for t in CRM_TABLES
    )


TABLE_SHAPES_SQL = _table_shapes_sql()

CSV_EXPORT_ROUNDTRIP_SQL = "SELECT * FROM postal_addresses"

BEQUEST_YIELD_BY_SOURCE_SQL = """
WITH gifts AS (
  SELECT DISTINCT r.txn_id, r.family_id, r.source_id, r.net_amount, b.batch_date
  FROM receipts r JOIN receipt_batches b ON b.batch_id = r.batch_id
  WHERE r.net_amount > 0 AND r.transaction_type_code IN ('PAYMENT', 'SOFT_PAYMENT') AND r.family_id IS NOT NULL
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY family_id ORDER BY batch_date NULLS LAST, txn_id) AS place FROM gifts
),
later AS (
  SELECT p.family_id, sum(p.net_amount) AS amount
  FROM placed p JOIN campaign_sources s ON s.source_id = p.source_id AND starts_with(s.general_ledger_account, '43600')
  WHERE p.place > 1 GROUP BY p.family_id
)
SELECT f.source_id, any_value(s.campaign_name) AS campaign_name, any_value(s.channel) AS channel,
       count(*) AS households, count(l.family_id) AS bequestors, coalesce(sum(l.amount), 0) AS bequest_amount
FROM placed f LEFT JOIN later l ON l.family_id = f.family_id LEFT JOIN campaign_sources s ON s.source_id = f.source_id
WHERE f.place = 1 GROUP BY f.source_id
"""
