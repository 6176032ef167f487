"""Mortality statistics: deaths per year, yearly attrition by account-creation
year, and a death mark per household head.

Deaths join every profile to every deceased flag of its family.  Rather than
materialising that many-to-many join (a large family with many flags would
be a hot key), both sides are first counted per (family, year) and the
counts are multiplied: the join then sees at most a few rows per family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.columns import fallback_year, rounded_percent

DECEASED_CODE = "DECEASED"


def deaths_by_year(profiles: DataFrame, flags: DataFrame) -> DataFrame:
    """Joined (profile, deceased flag) rows per year of death.

    The year is that of the profile's deceased date, else the flag's
    effective date, else its last change date; NULL when all are missing.
    Repeated flags and several members each count again.
    """
    flag_years = (
        flags.where(F.col("flagstd_code") == DECEASED_CODE)
        .groupBy("family_id", fallback_year("effective_date", "last_change_date").alias("flag_year"))
        .agg(F.count(F.lit(1)).alias("flags"))
    )
    flag_totals = flag_years.groupBy("family_id").agg(F.sum("flags").alias("all_flags"))
    members = profiles.groupBy("family_id", F.year("deceased_date").alias("profile_year")).agg(
        F.count(F.lit(1)).alias("members")
    )
    dated = (
        members.where(F.col("profile_year").isNotNull())
        .join(flag_totals, "family_id")
        .select(F.col("profile_year").alias("year_deceased"), (F.col("members") * F.col("all_flags")).alias("n"))
    )
    undated = (
        members.where(F.col("profile_year").isNull())
        .join(flag_years, "family_id")
        .select(F.col("flag_year").alias("year_deceased"), (F.col("members") * F.col("flags")).alias("n"))
    )
    return (
        dated.unionByName(undated)
        .groupBy("year_deceased")
        .agg(F.sum("n").cast("long").alias("deceased_count"))
        .select(F.col("year_deceased").cast("int"), "deceased_count")
    )


def annual_attrition(profiles: DataFrame, deaths: DataFrame) -> DataFrame:
    """Death rate per account-creation year.

    ``active = cumulative accounts - cumulative deaths + deaths that year``
    and ``percentage = 100 * deaths / active`` rounded half up to 2 places.
    Years without deaths (and the NULL year) carry NULL measures; deaths in
    years without new accounts only count in later cumulative totals.  The
    running totals run over one row per year, a table bounded by the
    calendar, not by the data.
    """
    created = profiles.groupBy(F.year("account_added_date").alias("year_created")).agg(
        F.count(F.lit(1)).alias("added")
    )
    dead = deaths.where(F.col("year_deceased").isNotNull()).select(
        F.col("year_deceased").alias("year"), "deceased_count"
    )
    years = (
        created.where(F.col("year_created").isNotNull())
        .select(F.col("year_created").alias("year"), "added")
        .join(dead, "year", "full")
    )
    upto = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = years.select(
        "year",
        "deceased_count",
        F.sum(F.coalesce("added", F.lit(0))).over(upto).alias("cum_added"),
        F.sum(F.coalesce("deceased_count", F.lit(0))).over(upto).alias("cum_dead"),
    )
    joined = created.select("year_created").join(
        running, F.col("year_created").eqNullSafe(F.col("year")) & F.col("year").isNotNull(), "left"
    )
    has = F.col("deceased_count").isNotNull()
    active = F.when(has, F.col("cum_added") - F.col("cum_dead") + F.col("deceased_count"))
    return joined.select(
        F.col("year_created").cast("int"),
        active.cast("long").alias("active_count"),
        F.when(has, F.col("deceased_count")).cast("long").alias("deceased_count"),
        F.when(has, F.col("cum_dead")).cast("long").alias("cumulative_deceased_count"),
        F.when(has, rounded_percent(F.col("deceased_count"), active)).cast("decimal(20,2)").alias("percentage"),
    )


def household_death_marks(profiles: DataFrame, flags: DataFrame) -> DataFrame:
    """``death_flag`` 1 for each head whose family has any deceased flag, else 0."""
    heads = profiles.where(F.col("account_id") == F.col("family_id")).select("family_id")
    dead = flags.where(F.col("flagstd_code") == DECEASED_CODE).select("family_id").distinct()
    return heads.join(dead.withColumn("_dead", F.lit(1)).hint("merge"), "family_id", "left").select(
        "family_id", F.coalesce("_dead", F.lit(0)).cast("int").alias("death_flag")
    )


DEATHS_BY_YEAR_SQL = """
SELECT CAST(year(coalesce(p.deceased_date, f.effective_date, f.last_change_date)) AS INTEGER) AS year_deceased,
       count(*) AS deceased_count
FROM profiles p JOIN account_flags f ON f.family_id = p.family_id AND f.flagstd_code = 'DECEASED'
GROUP BY 1
"""

ANNUAL_ATTRITION_SQL = (
    "WITH d AS ("
    + DEATHS_BY_YEAR_SQL
    + """),
created AS (SELECT CAST(year(account_added_date) AS INTEGER) AS y, count(*) AS n FROM profiles GROUP BY 1),
yrs AS (
  SELECT coalesce(c.y, d.year_deceased) AS y, coalesce(c.n, 0) AS n, d.deceased_count AS dc
  FROM (SELECT * FROM created WHERE y IS NOT NULL) c
  FULL JOIN (SELECT * FROM d WHERE year_deceased IS NOT NULL) d ON c.y = d.year_deceased
),
run AS (
  SELECT y, dc,
         sum(n) OVER (ORDER BY y ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_n,
         sum(coalesce(dc, 0)) OVER (ORDER BY y ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_d
  FROM yrs
)
SELECT c.y AS year_created,
       CAST(CASE WHEN r.dc IS NOT NULL THEN r.cum_n - r.cum_d + r.dc END AS BIGINT) AS active_count,
       CAST(r.dc AS BIGINT) AS deceased_count,
       CAST(CASE WHEN r.dc IS NOT NULL THEN r.cum_d END AS BIGINT) AS cumulative_deceased_count,
       CASE WHEN r.dc IS NOT NULL AND (r.cum_n - r.cum_d + r.dc) <> 0
            THEN round(CAST(r.dc AS DECIMAL(38,10)) * 100 / (r.cum_n - r.cum_d + r.dc), 2) END AS percentage
FROM created c LEFT JOIN run r ON r.y = c.y
"""
)

HOUSEHOLD_DEATH_MARKS_SQL = """
SELECT p.family_id,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM account_flags f WHERE f.family_id = p.family_id
                               AND f.flagstd_code = 'DECEASED') THEN 1 ELSE 0 END AS INTEGER) AS death_flag
FROM profiles p WHERE p.account_id = p.family_id
"""
