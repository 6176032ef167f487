"""Giving features that cannot give away a later bequest, and a replay of the
model as of a past date.

The stored giving summaries include bequests booked as gifts, which tells the
model what it is meant to predict.  Here each household's gifts count only up
to its own first bequest.  Receipts are reduced to one row per household and
day first: a household's cutoff and its gifts are then found among those few
rows, however many receipts it has, without reading receipts twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.plans.attrition import DECEASED_CODE
from donorlens.plans.extract import BEQUEST_LEDGER_PREFIX
from donorlens.plans.modelling import AS_OF_YEAR, MODELLING_COLUMNS, MODELLING_TABLE_SQL
from donorlens.plans.receipts import dated_gifts, finish_household_summary, gift_state_of

#: Receipts of one household and day: giving state, and whether a bequest is among them.
_STATE = ("gifts", "total", "first_row", "last_row", "largest_row")


def giving_days(receipts: DataFrame, batches: DataFrame, sources: DataFrame) -> DataFrame:
    """Per household and batch date (NULL: undated), the state of its gifts and ``bequest``.

    A bequest also marks the household whose id is the receipt's account.
    Ledger accounts count without leading spaces.
    """
    ledger = F.ltrim("general_ledger_account").startswith(BEQUEST_LEDGER_PREFIX)
    bequest_sources = sources.where(ledger).select("source_id", F.lit(True).alias("bequest"))
    gifts = dated_gifts(receipts, batches).join(bequest_sources, "source_id", "left").withColumn("bequest", F.col("bequest").isNotNull())
    household = lambda key, gift: F.struct(F.col(key).alias("family_id"), F.lit(gift).alias("gift"))
    marks_account = F.col("bequest") & ~F.col("account_id").eqNullSafe(F.col("family_id"))
    own = F.array(household("family_id", True))
    rows = gifts.withColumn("h", F.explode(F.when(marks_account, F.array(household("family_id", True), household("account_id", False))).otherwise(own)))
    rows = rows.drop("family_id", "account_id").select("*", "h.*").where("family_id is not null")
    return rows.groupBy("family_id", "batch_date").agg(*gift_state_of(F.col("gift")), F.max("bequest").alias("bequest"))


def usable_days(days: DataFrame) -> DataFrame:
    """The ``giving_days`` with gifts before the household's first bequest.

    A household with an undated bequest has none, and undated gifts don't count.
    """
    household = Window.partitionBy("family_id")
    first = F.min(F.when(F.col("bequest"), F.col("batch_date"))).over(household)
    undated = F.max(F.col("bequest") & F.col("batch_date").isNull()).over(household)
    return days.select("*", first.alias("first_bequest"), undated.alias("undated")).where(
        ~F.col("undated") & F.col("batch_date").isNotNull() & (F.col("gifts") > 0)
        & F.coalesce(F.col("batch_date") < F.col("first_bequest"), F.lit(True))
    )


def usable_giving(days: DataFrame, before: dt.date | None = None) -> DataFrame:
    """Giving state of each household from its usable days (up to ``before``)."""
    usable = usable_days(days)
    if before:
        usable = usable.where(F.col("batch_date") < F.lit(before))
    merge = {"gifts": F.sum, "total": F.sum, "first_row": F.min, "last_row": F.max, "largest_row": F.max}
    return usable.groupBy("family_id").agg(*(merge[c](c).alias(c) for c in _STATE))


def leak_free_table(table: DataFrame, giving: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The modelling ``table`` with its eight giving columns taken from ``usable_giving``."""
    summary = finish_household_summary(giving)
    since = {f"years_since_{name}": f"{date}_date" for name, date in (("first_gift", "first_gift"), ("mrc_gift", "mrc"), ("hpc_gift", "hpc"))}
    features = summary.select(
        "family_id", "total_transactions",
        *(F.col(c).cast("double").alias(c) for c in ("total_amount", "first_gift_amount", "mrc_amount", "hpc_amount")),
        *((F.lit(as_of_year) - F.year(date)).cast("double").alias(name) for name, date in since.items()),
    )
    kept = table.select("family_id", "birth_year", "region_code", "death_flag", "bequest_received")
    return kept.join(features.hint("merge"), "family_id").select(*MODELLING_COLUMNS)


def giving_rhythm(table: DataFrame, days: DataFrame) -> DataFrame:
    """Time between the usable gifts of each household in ``table``.

    Gifts of one day are one occasion.  ``longest_streak_years`` is the most
    calendar years in a row that each hold one.
    """
    occasions = usable_days(days).join(table.select("family_id"), "family_id", "left_semi")
    before = F.lag("batch_date").over(Window.partitionBy("family_id").orderBy("batch_date"))
    per_household = occasions.select("family_id", "batch_date", F.date_diff("batch_date", before).alias("gap")).groupBy("family_id").agg(
        F.count(F.lit(1)).alias("occasions"),
        F.avg("gap").alias("mean_gap_days"),
        F.median("gap").alias("median_gap_days"),
        F.max("gap").alias("longest_gap_days"),
        F.array_sort(F.collect_set(F.year("batch_date"))).alias("years"),
    )
    # Years in a row have the same distance to their place in the list.
    runs = per_household.withColumn("runs", F.transform("years", lambda year, place: year - place))
    length = F.transform("runs", lambda run: F.size(F.filter("runs", lambda other: other == run)))
    return runs.withColumn("longest_streak_years", F.array_max(length)).drop("years", "runs")


def death_dates(profiles: DataFrame, flags: DataFrame) -> DataFrame:
    """``family_id`` and ``died`` of households with a deceased flag (NULL: unknown)."""
    flagged = flags.where(F.col("flagstd_code") == DECEASED_CODE).groupBy("family_id").agg(
        F.min("effective_date").alias("effective"), F.min("last_change_date").alias("changed")
    )
    heads = profiles.where("account_id = family_id").select("family_id", "deceased_date")
    return flagged.join(heads.hint("merge"), "family_id", "left").select("family_id", F.coalesce("deceased_date", "effective", "changed").alias("died"))


def backtest_cohorts(table: DataFrame, days: DataFrame, deaths: DataFrame, cutoff: dt.date) -> DataFrame:
    """Households as they stood at ``cutoff``, to train on and to score.

    Returns the modelling columns with features from gifts before the cutoff;
    ``death_flag`` 1 for households that had died by then (to train on), 0 for
    those that had neither died nor left a bequest (to score), NULL for others;
    ``bequest_received`` by then; and ``later_bequest``.  Households whose date of
    death is unknown are left out.
    """
    rows = leak_free_table(table, usable_giving(days, cutoff), cutoff.year)
    early = F.col("bequest") & (F.col("batch_date") < F.lit(cutoff))
    late = F.col("bequest") & (F.col("batch_date") >= F.lit(cutoff))
    bequests = days.where("bequest").groupBy("family_id").agg(F.max(early).alias("early"), F.max(late).alias("late"))
    joined = rows.drop("bequest_received").join(bequests.hint("merge"), "family_id", "left").join(deaths.hint("merge"), "family_id", "left")
    left = F.coalesce("early", F.lit(False))
    died = (F.col("death_flag") == 1) & (F.col("died") < F.lit(cutoff))
    return joined.where("death_flag = 0 or died is not null").select(
        *(c for c in MODELLING_COLUMNS if c not in ("death_flag", "bequest_received")),
        F.when(died, 1).when(~left, 0).alias("death_flag"), left.cast("int").alias("bequest_received"),
        F.coalesce("late", F.lit(False)).cast("int").alias("later_bequest"),
    )


_USABLE_GIFTS_CTE = """
WITH gifts AS (
  SELECT DISTINCT r.txn_id, r.account_id, r.family_id, r.net_amount, b.batch_date,
         coalesce(starts_with(ltrim(c.general_ledger_account), '43600'), false) AS bequest
  FROM receipts r JOIN receipt_batches b ON b.batch_id = r.batch_id
  LEFT JOIN campaign_sources c ON c.source_id = r.source_id
  WHERE r.net_amount > 0 AND r.transaction_type_code IN ('PAYMENT', 'SOFT_PAYMENT')
),
bequests AS (
  SELECT family_id, min(batch_date) AS first_date, bool_or(batch_date IS NULL) AS undated
  FROM (SELECT family_id, batch_date FROM gifts WHERE bequest
        UNION ALL SELECT account_id, batch_date FROM gifts WHERE bequest)
  GROUP BY family_id
),
usable AS (
  SELECT g.* FROM gifts g LEFT JOIN bequests q ON q.family_id = g.family_id
  WHERE g.batch_date IS NOT NULL AND NOT coalesce(q.undated, false)
    AND (q.first_date IS NULL OR g.batch_date < q.first_date)
)
"""

LEAK_FREE_MODELLING_TABLE_SQL = f"""{_USABLE_GIFTS_CTE},
s AS (
  SELECT family_id, count(*) AS total_transactions, sum(net_amount) AS total_amount,
         arg_min((net_amount, batch_date), (batch_date, txn_id)) AS first_gift,
         arg_max((net_amount, batch_date), (batch_date, txn_id)) AS latest,
         arg_max((net_amount, batch_date), (net_amount, -epoch(batch_date), -txn_id)) AS largest
  FROM usable GROUP BY family_id
)
SELECT m.family_id, CAST(s.total_transactions AS BIGINT) AS total_transactions,
       CAST(s.total_amount AS DOUBLE) AS total_amount,
       CAST(s.first_gift[1] AS DOUBLE) AS first_gift_amount,
       CAST(s.latest[1] AS DOUBLE) AS mrc_amount,
       CAST(s.largest[1] AS DOUBLE) AS hpc_amount,
       CAST(2024 - year(s.first_gift[2]) AS DOUBLE) AS years_since_first_gift,
       CAST(2024 - year(s.latest[2]) AS DOUBLE) AS years_since_mrc_gift,
       CAST(2024 - year(s.largest[2]) AS DOUBLE) AS years_since_hpc_gift,
       m.birth_year, m.region_code, m.death_flag, m.bequest_received
FROM ({MODELLING_TABLE_SQL}) m JOIN s ON s.family_id = m.family_id
"""

GIVING_RHYTHM_SQL = f"""{_USABLE_GIFTS_CTE},
occasions AS (
  SELECT DISTINCT family_id, batch_date FROM usable WHERE family_id IN (SELECT family_id FROM ({MODELLING_TABLE_SQL}))
),
gaps AS (
  SELECT *, batch_date - lag(batch_date) OVER (PARTITION BY family_id ORDER BY batch_date) AS gap FROM occasions
),
streaks AS (
  SELECT family_id, count(*) AS n FROM (
    SELECT family_id, y - row_number() OVER (PARTITION BY family_id ORDER BY y) AS run
    FROM (SELECT DISTINCT family_id, year(batch_date) AS y FROM occasions)
  ) GROUP BY family_id, run
)
SELECT family_id, count(*) AS occasions, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days,
       CAST(max(gap) AS INTEGER) AS longest_gap_days,
       (SELECT CAST(max(n) AS INTEGER) FROM streaks s WHERE s.family_id = gaps.family_id) AS longest_streak_years
FROM gaps GROUP BY family_id
"""
