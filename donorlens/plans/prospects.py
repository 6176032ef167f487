"""Prospect reports: the uploaded prediction lists, known-bequestor recall,
the living prospect list and its profile (statistics, regions, ages).

The predicted set always travels as a one-column DataFrame of family ids and
is applied with semi or mark joins; it never becomes a driver-side list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.columns import strip_blanks
from donorlens.operators import stats
from donorlens.plans.modelling import AS_OF_YEAR, MODELLING_COLUMNS

# An uploaded id: digits, optionally followed by '.' and zeros (as spreadsheets export them).
UPLOADED_ID_PATTERN = r"^[0-9]+(\.0+)?$"
MAX_AGE = 85
PROFILE_STAT_COLUMNS = (
    "hpc_amount",
    "mrc_amount",
    "years_since_hpc_gift",
    "total_amount",
    "years_since_mrc_gift",
    "years_since_first_gift",
    "first_gift_amount",
    "total_transactions",
    "age",
)


def classify_upload_lines(uploads: DataFrame) -> DataFrame:
    """Every upload line with its parsed ``family_id`` (NULL when the line is not an id)."""
    text = strip_blanks("family_ref")
    digits = F.regexp_extract(text, r"^([0-9]+)", 1)
    parsed = F.when(text.rlike(UPLOADED_ID_PATTERN), digits.try_cast("long"))
    return uploads.withColumn("family_id", parsed.cast("long"))


def parse_prospect_upload(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct accepted family ids, quarantined lines with upload_id, line_no, raw text)."""
    lines = classify_upload_lines(uploads)
    accepted = lines.where(F.col("family_id").isNotNull()).select("family_id").distinct()
    rejected = lines.where(F.col("family_id").isNull()).select(
        "upload_id", "line_no", F.col("family_ref").alias("raw_text")
    )
    return accepted, rejected


def mark_predicted(table: DataFrame, predicted: DataFrame, out: str = "future_bequestor") -> DataFrame:
    """Add a 0/1 column for "family id is in the predicted set"; row count unchanged."""
    marks = predicted.select("family_id").distinct().withColumn("_hit", F.lit(1))
    return table.join(marks, "family_id", "left").withColumn(out, F.coalesce("_hit", F.lit(0)).cast("int")).drop(
        "_hit"
    )


def _known_living_bequestors(table: DataFrame) -> DataFrame:
    return (
        table.where((F.col("bequest_received") == 1) & (F.col("death_flag") == 0))
        .select("family_id")
        .distinct()
    )


def found_living_bequestors(table: DataFrame, predicted: DataFrame) -> DataFrame:
    """Living households already known as bequestors that the prediction found."""
    return _known_living_bequestors(table).join(predicted.select("family_id"), "family_id", "left_semi")


def observed_recall(table: DataFrame, predicted: DataFrame) -> DataFrame:
    """known, found and found / known over living known bequestors."""
    marked = mark_predicted(_known_living_bequestors(table), predicted, "_found")
    return marked.agg(
        F.count(F.lit(1)).alias("known"),
        F.coalesce(F.sum("_found"), F.lit(0)).cast("long").alias("found"),
    ).withColumn("observed_recall", F.try_divide(F.col("found").cast("double"), F.col("known").cast("double")))


def with_age(table: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """``age = as_of_year - birth_year`` from the unimputed birth year."""
    return table.withColumn("age", (F.lit(float(as_of_year)) - F.col("birth_year")).cast("double"))


def prospect_list(table: DataFrame, predicted: DataFrame, max_age: int = MAX_AGE) -> DataFrame:
    """Living predicted households aged at most ``max_age`` (unknown ages drop out)."""
    rows = table.join(predicted.select("family_id"), "family_id", "left_semi").where(F.col("death_flag") == 0)
    rows = with_age(rows).where(F.col("age") <= F.lit(float(max_age)))
    return rows.select(*MODELLING_COLUMNS, "age")


def prospect_summary_stats(prospects: DataFrame, columns=PROFILE_STAT_COLUMNS) -> DataFrame:
    """Mean, sample deviation, min, interpolated quartiles and max of each column."""
    return stats.describe_numeric(prospects, list(columns))


def prospect_region_counts(prospects: DataFrame) -> DataFrame:
    return (
        prospects.where(F.col("region_code").isNotNull())
        .groupBy("region_code")
        .agg(F.count(F.lit(1)).alias("prospects"))
    )


def predicted_null_rates(table: DataFrame, predicted: DataFrame) -> DataFrame:
    """Missing fraction of every modelling column among predicted households (before filters)."""
    rows = table.join(predicted.select("family_id"), "family_id", "left_semi")
    return stats.null_rates(rows.select(*MODELLING_COLUMNS))


def predicted_ages(table: DataFrame, predicted: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Each distinct predicted id with its age (NULL when unknown or not in the table)."""
    ids = predicted.select("family_id").distinct()
    years = table.select("family_id", "birth_year")
    return with_age(ids.join(years, "family_id", "left"), as_of_year).select("family_id", "age")


def age_audit(ages: DataFrame, min_age: int = MAX_AGE) -> DataFrame:
    return ages.agg(
        F.count(F.lit(1)).alias("predicted"),
        F.count("age").alias("with_age"),
        F.count(F.when(F.col("age") >= F.lit(float(min_age)), 1)).alias("aged_85_plus"),
    )


def age_groups(ages: DataFrame, edge: int = MAX_AGE) -> DataFrame:
    """Households aged up to ``edge`` and from it on; that age itself counts in both."""
    counted = ages.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("age") <= edge, 1)).alias(f"up_to_{edge}"),
        F.count(F.when(F.col("age") >= edge, 1)).alias(f"{edge}_or_more"),
    )
    return counted.unpivot(["n"], [f"up_to_{edge}", f"{edge}_or_more"], "age_group", "households").select(
        "age_group", "households", F.try_divide(F.col("households").cast("double"), F.col("n").cast("double")).alias("share")
    )


def distributions(
    prospect_rows: DataFrame, measures=("age", "years_since_first_gift", "years_since_mrc_gift")
) -> DataFrame:
    """Histogram and density of each measure in one table, told apart by ``series``."""
    parts = []
    for measure in measures:
        bins = stats.histogram(prospect_rows, measure).select(
            F.lit("histogram").alias("series"), F.col("bin").alias("point"), "lower", "upper", F.col("count").cast("double").alias("value")
        )
        curve = stats.density_curve(prospect_rows, measure).select(
            F.lit("density").alias("series"), "point", F.col("x").alias("lower"), F.col("x").alias("upper"), F.col("density").alias("value")
        )
        parts.append(bins.unionByName(curve).select(F.lit(measure).alias("measure"), "*"))
    return reduce(DataFrame.unionByName, parts)


def list_changes(uploads: DataFrame) -> DataFrame:
    """Each upload's ids against those of the upload before it: added, dropped or kept."""
    # One row per upload, however many lines they have.
    order = uploads.select("upload_id").distinct().withColumn("next_upload", F.lead("upload_id").over(Window.orderBy("upload_id")))
    accepted = classify_upload_lines(uploads).where(F.col("family_id").isNotNull()).select("upload_id", "family_id").distinct()
    now = accepted.select("upload_id", "family_id", F.lit(1).alias("now"), F.lit(0).alias("before"))
    before = accepted.join(order, "upload_id").where(F.col("next_upload").isNotNull()).select(
        F.col("next_upload").alias("upload_id"), "family_id", F.lit(0).alias("now"), F.lit(1).alias("before")
    )
    both = now.unionByName(before).groupBy("upload_id", "family_id").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    change = F.when(F.col("before") == 0, "added").when(F.col("now") == 0, "dropped").otherwise("kept")
    return both.select("upload_id", "family_id", change.alias("change"))


_PREDICTED_CTE = r"""
predicted AS (
  SELECT DISTINCT CAST(regexp_extract(regexp_replace(family_ref, '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1) AS BIGINT)
         AS family_id
  FROM prospect_uploads
  WHERE regexp_full_match(regexp_replace(family_ref, '^\s+|\s+$', '', 'g'), '[0-9]+(\.0+)?')
)
"""

PARSE_PROSPECT_UPLOAD_SQL = "WITH " + _PREDICTED_CTE + "SELECT family_id FROM predicted"


def _with_model(select_sql: str) -> str:
    from donorlens.plans.modelling import MODELLING_TABLE_SQL

    return "WITH m AS (" + MODELLING_TABLE_SQL + "), " + _PREDICTED_CTE + select_sql


OBSERVED_RECALL_SQL = _with_model(
    """
, known AS (SELECT DISTINCT family_id FROM m WHERE bequest_received = 1 AND death_flag = 0)
SELECT count(*) AS known,
       count(*) FILTER (WHERE family_id IN (SELECT family_id FROM predicted)) AS found,
       CASE WHEN count(*) > 0 THEN
         CAST(count(*) FILTER (WHERE family_id IN (SELECT family_id FROM predicted)) AS DOUBLE) / count(*) END
         AS observed_recall
FROM known
"""
)

FOUND_LIVING_BEQUESTORS_SQL = _with_model(
    """
SELECT DISTINCT family_id FROM m
WHERE bequest_received = 1 AND death_flag = 0 AND family_id IN (SELECT family_id FROM predicted)
"""
)

MARK_FUTURE_BEQUESTORS_SQL = _with_model(
    """
SELECT family_id, CAST(CASE WHEN family_id IN (SELECT family_id FROM predicted) THEN 1 ELSE 0 END AS INTEGER)
       AS future_bequestor
FROM m
"""
)

_PROSPECTS = """
, prospects AS (
  SELECT m.*, 2024 - birth_year AS age FROM m
  WHERE family_id IN (SELECT family_id FROM predicted) AND death_flag = 0 AND 2024 - birth_year <= 85
)
"""

PROSPECT_LIST_SQL = _with_model(_PROSPECTS + "SELECT * FROM prospects")

PROSPECT_REGION_COUNTS_SQL = _with_model(
    _PROSPECTS
    + "SELECT region_code, count(*) AS prospects FROM prospects WHERE region_code IS NOT NULL GROUP BY region_code"
)

PROSPECT_SUMMARY_STATS_SQL = _with_model(
    _PROSPECTS
    + """
, cols AS (
  SELECT * FROM (VALUES ('hpc_amount'), ('mrc_amount'), ('years_since_hpc_gift'), ('total_amount'),
    ('years_since_mrc_gift'), ('years_since_first_gift'), ('first_gift_amount'), ('total_transactions'), ('age'))
    t(column_name)
),
stats AS (SELECT * FROM (VALUES ('mean'), ('std'), ('min'), ('25%'), ('50%'), ('75%'), ('max')) s(statistic)),
longv AS (
  UNPIVOT (SELECT CAST(hpc_amount AS DOUBLE) hpc_amount, CAST(mrc_amount AS DOUBLE) mrc_amount,
                  CAST(years_since_hpc_gift AS DOUBLE) years_since_hpc_gift, CAST(total_amount AS DOUBLE) total_amount,
                  CAST(years_since_mrc_gift AS DOUBLE) years_since_mrc_gift,
                  CAST(years_since_first_gift AS DOUBLE) years_since_first_gift,
                  CAST(first_gift_amount AS DOUBLE) first_gift_amount,
                  CAST(total_transactions AS DOUBLE) total_transactions, CAST(age AS DOUBLE) age FROM prospects)
  ON COLUMNS(*) INTO NAME column_name VALUE v
),
agg AS (
  SELECT column_name, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS mn,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3, max(v) AS mx
  FROM longv WHERE v IS NOT NULL GROUP BY column_name
)
SELECT c.column_name, s.statistic,
  CASE s.statistic WHEN 'mean' THEN a.mean WHEN 'std' THEN a.std WHEN 'min' THEN a.mn WHEN '25%' THEN a.q1
    WHEN '50%' THEN a.q2 WHEN '75%' THEN a.q3 ELSE a.mx END AS value
FROM cols c CROSS JOIN stats s LEFT JOIN agg a ON a.column_name = c.column_name
"""
)

NULL_RATES_SQL = _with_model(
    """
, rows_ AS (SELECT * FROM m WHERE family_id IN (SELECT family_id FROM predicted)),
longv AS (
  UNPIVOT (SELECT CAST(family_id IS NULL AS INT) family_id, CAST(total_transactions IS NULL AS INT) total_transactions,
     CAST(total_amount IS NULL AS INT) total_amount, CAST(first_gift_amount IS NULL AS INT) first_gift_amount,
     CAST(mrc_amount IS NULL AS INT) mrc_amount, CAST(hpc_amount IS NULL AS INT) hpc_amount,
     CAST(years_since_first_gift IS NULL AS INT) years_since_first_gift,
     CAST(years_since_mrc_gift IS NULL AS INT) years_since_mrc_gift,
     CAST(years_since_hpc_gift IS NULL AS INT) years_since_hpc_gift, CAST(birth_year IS NULL AS INT) birth_year,
     CAST(region_code IS NULL AS INT) region_code, CAST(death_flag IS NULL AS INT) death_flag,
     CAST(bequest_received IS NULL AS INT) bequest_received FROM rows_)
  ON COLUMNS(*) INTO NAME column_name VALUE is_missing
)
SELECT column_name, avg(is_missing) AS null_fraction FROM longv GROUP BY column_name
"""
)

_AGES = """
, ages AS (
  SELECT p.family_id, 2024 - m.birth_year AS age
  FROM predicted p LEFT JOIN m ON m.family_id = p.family_id
)
"""

AGE_AUDIT_SQL = _with_model(
    _AGES
    + """
SELECT count(*) AS predicted, count(age) AS with_age, count(*) FILTER (WHERE age >= 85) AS aged_85_plus FROM ages
"""
)

AGE_HISTOGRAM_SQL = _with_model(
    _AGES
    + """
, b AS (
  SELECT CASE WHEN min(age) = max(age) THEN min(age) - 0.5 ELSE min(age) END AS lo,
         CASE WHEN min(age) = max(age) THEN max(age) + 0.5 ELSE max(age) END AS hi
  FROM ages WHERE age IS NOT NULL HAVING count(age) > 0
),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i))
SELECT bins.bin, b.lo + (bins.bin - 1) * (b.hi - b.lo) / 20 AS lower, b.lo + bins.bin * (b.hi - b.lo) / 20 AS upper,
       (SELECT count(*) FROM ages a WHERE a.age IS NOT NULL
          AND least(CAST(floor((a.age - b.lo) * 20 / (b.hi - b.lo)) AS INTEGER) + 1, 20) = bins.bin) AS count
FROM bins CROSS JOIN b
"""
)

DENSITY_CURVE_SQL = _with_model(
    _AGES
    + """
, v AS (SELECT age AS a FROM ages WHERE age IS NOT NULL),
s AS (SELECT count(*) AS n, min(a) AS lo, max(a) AS hi, stddev_samp(a) AS sd FROM v),
g AS (SELECT CAST(i AS INTEGER) AS point, s.lo + (i - 1) * (s.hi - s.lo) / 199 AS x FROM s, range(1, 201) t(i)
      WHERE s.n >= 2 AND s.sd > 0)
SELECT g.point, g.x,
       (s.hi - s.lo) / 20 * sum(exp(-0.5 * pow((g.x - v.a) / (s.sd * pow(s.n, -0.2)), 2)))
         / (sqrt(2 * pi()) * s.sd * pow(s.n, -0.2)) AS density
FROM g, v, s GROUP BY g.point, g.x, s.hi, s.lo, s.sd, s.n
"""
)
