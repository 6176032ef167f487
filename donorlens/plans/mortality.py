"""Deaths of donors: yearly death rates by age, and households whose records
disagree about whether the head has died.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.columns import fallback_year
from donorlens.plans.attrition import DECEASED_CODE
from donorlens.plans.extract import BEQUEST_LEDGER_PREFIX, INDIVIDUAL_CLASS
from donorlens.plans.modelling import AS_OF_YEAR, MODELLING_TABLE_SQL
from donorlens.plans.receipts import household_gifts

#: Entered where the birth date is unknown.
PLACEHOLDER_BIRTH_DATE = dt.date(1900, 1, 1)


def mortality_by_age(profiles: DataFrame, flags: DataFrame, last_year: int = AS_OF_YEAR - 1) -> DataFrame:
    """Person-years, deaths and death rate at each age.

    An individual counts in each year after the account was added, through the
    year of death or ``last_year``.  People known to have died at an unknown
    date are left out.  People are counted by years of birth, start and death
    before they are spread over calendar years, so few rows multiply.
    """
    deaths = flags.where(F.col("flagstd_code") == DECEASED_CODE).groupBy("account_id").agg(
        F.min("effective_date").alias("effective"), F.min("last_change_date").alias("changed"), F.lit(True).alias("flagged")
    )
    people = profiles.where(
        (F.col("account_class_code") == INDIVIDUAL_CLASS)
        & F.col("account_added_date").isNotNull()
        & (F.col("birth_date") != F.lit(PLACEHOLDER_BIRTH_DATE))
    ).join(deaths, "account_id", "left")
    alike = people.groupBy(
        F.year("birth_date").alias("born"),
        F.year("account_added_date").alias("added"),
        fallback_year("deceased_date", "effective", "changed").alias("died"),
        "flagged",
    ).agg(F.count(F.lit(1)).alias("people"))
    span = alike.where("flagged is null or died is not null").select(
        "*", F.greatest(F.col("added") + 1, "born").alias("since"), F.least("died", F.lit(last_year)).alias("until")
    )
    years = span.where("since <= until").select("*", F.explode(F.sequence("since", "until")).alias("year"))
    died_now = F.when(F.col("year") == F.col("died"), F.col("people")).otherwise(0)
    return years.groupBy((F.col("year") - F.col("born")).alias("age")).agg(
        F.sum("people").alias("person_years"), F.sum(died_now).alias("deaths")
    ).withColumn("death_rate", F.col("deaths") / F.col("person_years"))


def death_mark_audit(
    table: DataFrame, profiles: DataFrame, flags: DataFrame, receipts: DataFrame, batches: DataFrame, sources: DataFrame
) -> DataFrame:
    """Households of the modelling ``table`` whose death mark conflicts with other records.

    ``member_died``: marked as deceased, but nothing says that the head died.
    ``missed_death``: the head died, but the household counts as living.
    ``still_giving``: gifts other than bequests in years after the death.
    """
    marks = flags.where(F.col("flagstd_code") == DECEASED_CODE).select(
        F.explode(F.array_distinct(F.array("family_id", "account_id"))).alias("household"), "account_id", "effective_date", "last_change_date"
    ).groupBy(F.col("household").alias("family_id")).agg(
        F.min("effective_date").alias("effective"),
        F.min("last_change_date").alias("changed"),
        F.bool_or(F.col("account_id") == F.col("household")).alias("own_flag"),
    )
    heads = profiles.where("account_id = family_id").select("family_id", "deceased_date")
    bequest_sources = sources.where(F.ltrim("general_ledger_account").startswith(BEQUEST_LEDGER_PREFIX))
    last_gifts = household_gifts(receipts, batches).join(bequest_sources, "source_id", "left_anti").groupBy("family_id").agg(
        F.year(F.max("batch_date")).alias("last_gift_year")
    )
    rows = (
        table.select("family_id", "death_flag").join(heads, "family_id", "left").join(marks, "family_id", "left")
        .join(last_gifts, "family_id", "left")
        .withColumn("death_year", fallback_year("deceased_date", "effective", "changed"))
    )
    marked = F.col("death_flag") == 1
    head_died = F.col("deceased_date").isNotNull() | F.coalesce("own_flag", F.lit(False))
    conflicts = F.array_compact(F.array(
        F.when(marked & ~head_died, "member_died"),
        F.when(~marked & head_died, "missed_death"),
        F.when(marked & (F.col("last_gift_year") > F.col("death_year")), "still_giving"),
    ))
    return rows.select("family_id", F.explode(conflicts).alias("conflict"), "death_year")


MORTALITY_BY_AGE_SQL = """
WITH flagged AS (
  SELECT account_id, min(effective_date) AS effective, min(last_change_date) AS changed
  FROM account_flags WHERE flagstd_code = 'DECEASED' GROUP BY account_id
),
people AS (
  SELECT year(p.birth_date) AS born, year(p.account_added_date) AS added, f.account_id AS flagged,
         year(coalesce(p.deceased_date, f.effective, f.changed)) AS died
  FROM profiles p LEFT JOIN flagged f ON f.account_id = p.account_id
  WHERE p.account_class_code = 'INDIVIDUAL' AND p.account_added_date IS NOT NULL AND p.birth_date <> DATE '1900-01-01'
)
SELECT CAST(y - born AS INTEGER) AS age, count(*) AS person_years, count(*) FILTER (WHERE y = died) AS deaths,
       count(*) FILTER (WHERE y = died) / count(*) AS death_rate
FROM people JOIN range(1900, 2024) years(y) ON y > added AND (died IS NULL OR y <= died) AND y >= born
WHERE flagged IS NULL OR died IS NOT NULL
GROUP BY 1
"""

DEATH_MARK_AUDIT_SQL = f"""
WITH households AS (
  SELECT m.family_id, m.death_flag,
         CAST(year(coalesce(p.deceased_date,
           (SELECT min(effective_date) FROM account_flags f
            WHERE flagstd_code = 'DECEASED' AND (f.family_id = m.family_id OR f.account_id = m.family_id)),
           (SELECT min(last_change_date) FROM account_flags f
            WHERE flagstd_code = 'DECEASED' AND (f.family_id = m.family_id OR f.account_id = m.family_id)))) AS INTEGER) AS death_year,
         p.deceased_date IS NOT NULL OR m.family_id IN (
           SELECT account_id FROM account_flags WHERE flagstd_code = 'DECEASED') AS head_died
  FROM ({MODELLING_TABLE_SQL}) m JOIN profiles p ON p.account_id = m.family_id
),
gifts AS (
  SELECT r.family_id, year(b.batch_date) AS y
  FROM receipts r JOIN receipt_batches b ON b.batch_id = r.batch_id
  LEFT JOIN campaign_sources s ON s.source_id = r.source_id
  WHERE r.net_amount > 0 AND r.transaction_type_code IN ('PAYMENT', 'SOFT_PAYMENT')
    AND NOT coalesce(starts_with(ltrim(s.general_ledger_account), '43600'), false)
)
SELECT family_id, 'member_died' AS conflict, death_year FROM households WHERE death_flag = 1 AND NOT head_died
UNION ALL
SELECT family_id, 'missed_death', death_year FROM households WHERE death_flag = 0 AND head_died
UNION ALL
SELECT family_id, 'still_giving', death_year FROM households h
WHERE death_flag = 1 AND EXISTS (SELECT 1 FROM gifts g WHERE g.family_id = h.family_id AND g.y > h.death_year)
"""
