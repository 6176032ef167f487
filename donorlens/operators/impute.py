"""Missing-value imputation: mean, exact median and chained equations.

Fill values are scalars computed by one aggregation (the only data that
reaches the driver); filling is a ``coalesce`` with a literal.  Chained
equations fit one MLlib ridge regression per incomplete column per round,
with the lineage cut by a reliable checkpoint between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IMPUTERS = ("mean", "median", "mice")


def column_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def column_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count).

    ``median`` buffers each distinct value once; for low-cardinality columns
    such as years that is a few hundred entries however large the table.
    For high-cardinality columns use ``stats.exact_quantiles``.
    """
    row = df.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: (float(row[c]) if row[c] is not None else None) for c in cols}


def fill_values(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace NULLs with the given value per column (a NULL value leaves the column as is)."""
    out = df
    for c, v in values.items():
        if v is not None:
            out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(float(v))))
        else:
            out = out.withColumn(c, F.col(c).cast("double"))
    return out


def impute_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    return fill_values(df, column_means(df, cols))


def impute_median(df: DataFrame, cols: list[str]) -> DataFrame:
    return fill_values(df, column_medians(df, cols))


def impute_iterative(
    df: DataFrame,
    cols: list[str],
    predictors: list[str] | None = None,
    max_iter: int = 10,
    tol: float = 1e-3,
    reg_param: float = 1.0,
) -> DataFrame:
    """Chained-equation imputation of ``cols``.

    Start from the mean; then, round by round, regress each incomplete column
    on all other columns (filled ``cols`` and complete ``predictors``) over
    its observed rows and replace its missing entries with the prediction.
    Stops after ``max_iter`` rounds or when the largest change is below
    ``tol`` times the column's observed range.  With one column and no
    predictors there is nothing to regress on and the result is the mean
    fill, exactly.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    predictors = [p for p in (predictors or []) if p not in cols]
    if len(cols) + len(predictors) < 2:
        return impute_mean(df, cols)
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols]).first()
    incomplete = [c for c in cols if counts[c] > 0]
    if not incomplete:
        return df
    spread = df.agg(*[(F.max(c) - F.min(c)).alias(c) for c in incomplete]).first()
    marked = df
    for c in incomplete:
        marked = marked.withColumn(f"_missing_{c}", F.col(c).isNull())
    current = impute_mean(marked, cols).checkpoint(eager=True)
    for _ in range(max_iter):
        largest = 0.0
        for c in incomplete:
            others = [o for o in cols + predictors if o != c]
            assembler = VectorAssembler(inputCols=others, outputCol="_x", handleInvalid="keep")
            assembled = assembler.transform(current)
            model = LinearRegression(
                featuresCol="_x", labelCol=c, predictionCol="_pred", regParam=reg_param, elasticNetParam=0.0
            ).fit(assembled.where(~F.col(f"_missing_{c}")))
            scored = model.transform(assembled)
            change = scored.agg(
                F.max(F.when(F.col(f"_missing_{c}"), F.abs(F.col("_pred") - F.col(c)))).alias("d")
            ).first()["d"]
            largest = max(largest, (change or 0.0) / (spread[c] or 1.0))
            current = (
                scored.withColumn(c, F.when(F.col(f"_missing_{c}"), F.col("_pred")).otherwise(F.col(c)))
                .drop("_x", "_pred")
                .checkpoint(eager=True)
            )
        if largest < tol:
            break
    return current.drop(*[f"_missing_{c}" for c in incomplete])


def impute(df: DataFrame, strategy: str, cols: list[str], predictors: list[str] | None = None) -> DataFrame:
    """Impute ``cols`` with 'mean', 'median' or 'mice' (chained equations)."""
    if strategy == "mean":
        return impute_mean(df, cols)
    if strategy == "median":
        return impute_median(df, cols)
    if strategy == "mice":
        return impute_iterative(df, cols, predictors)
    raise ValueError(f"unknown imputer {strategy!r}; expected one of {IMPUTERS}")
