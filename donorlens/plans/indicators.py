"""How predicted households differ from other living ones on what the model never saw."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.plans.extract import SCREENING_RATINGS, WEALTH_RATING_PIVOT_SQL
from donorlens.plans.flags import CONCURRENCE_COLUMNS, MISSING_LABEL, OPEN_FLAG_ROLLUP_SQL
from donorlens.plans.modelling import MODELLING_TABLE_SQL
from donorlens.plans.prospects import PARSE_PROSPECT_UPLOAD_SQL, mark_predicted

#: Flag columns that hold a label, not 'Y' or 'N'.
LABEL_COLUMNS = ("superfund", "superfund_plannedgift")
#: An amount, not a rating.
CAPACITY_COLUMN = "iwave_giving_capacity_5yr"
RATING_COLUMNS = tuple(c for c, _ in SCREENING_RATINGS if c != CAPACITY_COLUMN)


def indicator_lift(table: DataFrame, predicted: DataFrame, rollup: DataFrame, ratings: DataFrame) -> DataFrame:
    """Living households per indicator and value: predicted and others, their shares, and the lift.

    ``rollup`` holds flags per account and ``ratings`` one row per account and
    household; both are read for the household's head.
    """
    living = mark_predicted(table.where(F.col("death_flag") == 0).select("family_id"), predicted, "predicted")
    flags = rollup.select(F.col("account_id").alias("family_id"), *CONCURRENCE_COLUMNS)
    rated = ratings.where("account_id = family_id").select("family_id", *RATING_COLUMNS)
    joined = living.join(flags, "family_id", "left").join(rated, "family_id", "left")
    absent = lambda c: "N" if c in CONCURRENCE_COLUMNS and c not in LABEL_COLUMNS else MISSING_LABEL
    names = [*CONCURRENCE_COLUMNS, *RATING_COLUMNS]
    filled = joined.select("predicted", *(F.coalesce(c, F.lit(absent(c))).alias(c) for c in names))
    counts = filled.unpivot(["predicted"], names, "indicator", "value").groupBy("indicator", "value").agg(
        F.sum("predicted").alias("predicted"), F.sum(1 - F.col("predicted")).alias("others")
    )
    # Every household has one value of each indicator, so an indicator's counts add up to all of them.
    whole = Window.partitionBy("indicator")
    share = lambda c: F.try_divide(F.col(c).cast("double"), F.sum(c).over(whole).cast("double"))
    shares = counts.select("*", share("predicted").alias("predicted_share"), share("others").alias("others_share"))
    return shares.withColumn("lift", F.try_divide("predicted_share", "others_share"))


def _indicator_lift_sql() -> str:
    flags = ", ".join(
        f"coalesce(f.{c}, '{MISSING_LABEL if c in LABEL_COLUMNS else 'N'}') AS {c}" for c in CONCURRENCE_COLUMNS
    )
    rated = ", ".join(f"coalesce(w.{c}, '{MISSING_LABEL}') AS {c}" for c in RATING_COLUMNS)
    return f"""
WITH living AS (
  SELECT family_id, family_id IN (SELECT family_id FROM ({PARSE_PROSPECT_UPLOAD_SQL})) AS hit
  FROM ({MODELLING_TABLE_SQL}) WHERE death_flag = 0
),
filled AS (
  SELECT hit, {flags}, {rated}
  FROM living l LEFT JOIN ({OPEN_FLAG_ROLLUP_SQL}) f ON f.account_id = l.family_id
  LEFT JOIN ({WEALTH_RATING_PIVOT_SQL}) w ON w.account_id = l.family_id AND w.family_id = l.family_id
),
counts AS (
  SELECT indicator, value, count(*) FILTER (WHERE hit) AS predicted, count(*) FILTER (WHERE NOT hit) AS others
  FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE hit) INTO NAME indicator VALUE value) GROUP BY indicator, value
),
shares AS (
  SELECT *, predicted / nullif((SELECT count(*) FROM living WHERE hit), 0) AS predicted_share,
         others / nullif((SELECT count(*) FROM living WHERE NOT hit), 0) AS others_share
  FROM counts
)
SELECT *, predicted_share / nullif(others_share, 0) AS lift FROM shares
"""


INDICATOR_LIFT_SQL = _indicator_lift_sql()
