"""Giving features before the first bequest, replays as of a date, and group comparisons."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, duck

from donorlens import jobs
from donorlens.operators.compare import compare_groups
from donorlens.operators.profile import column_profile
from donorlens.plans import leak_free
from donorlens.plans.model import ForestSettings
from donorlens.sources.tables import CRM_TABLES

RECEIPTS = "txn_id long, account_id long, family_id long, batch_id long, source_id long, transaction_type_code string, net_amount decimal(18,2)"
GIFT, BEQUEST, PADDED = 1, 2, 3


@pytest.fixture(scope="module")
def giving(spark):
    """Made-up receipts: batch b is dated the first of the b-th month of 2020, batch 0 has no date."""
    batches = spark.createDataFrame(
        [(b, dt.date(2020, b, 1) if b else None, 2020) for b in range(13)], "batch_id long, batch_date date, fiscal_year int"
    )
    sources = spark.createDataFrame([(GIFT, "40000-1"), (BEQUEST, "43600-1"), (PADDED, "  43600-2"), (4, None)], "source_id long, general_ledger_account string")
    rows = [
        (1, 10, 10, 1, GIFT, 5), (2, 11, 10, 2, GIFT, 50), (3, 10, 10, 3, BEQUEST, 900), (4, 10, 10, 4, GIFT, 7),  # gifts up to February
        (5, 20, 20, 5, GIFT, 1), (6, 20, 20, 0, GIFT, 9), (7, 20, 20, 6, 4, 3), (7, 20, 20, 6, 4, 3),  # no bequest, one undated, one twice
        (8, 30, 30, 1, GIFT, 1), (9, 30, 30, 0, BEQUEST, 9),  # an undated bequest
        (10, 40, 40, 1, GIFT, 2), (11, 40, 40, 4, GIFT, 2), (12, 40, 41, 3, PADDED, 80),  # a bequest by the head's account
        (13, None, 50, 2, BEQUEST, 80), (14, 50, 50, 2, GIFT, 8),  # gift and bequest on one day
        (15, 60, None, 2, GIFT, 8), (16, 60, 60, 99, GIFT, 8),  # no household, no batch
    ]
    receipts = spark.createDataFrame([(*r[:5], "PAYMENT", Decimal(r[5])) for r in rows], RECEIPTS)
    return leak_free.giving_days(receipts, batches, sources)


def test_gifts_count_up_to_the_first_bequest(giving):
    found = leak_free.finish_household_summary(leak_free.usable_giving(giving)).toPandas().set_index("family_id")
    expected = {10: (2, 55, 5, 50, 50), 20: (2, 4, 1, 3, 3), 40: (1, 2, 2, 2, 2)}
    columns = ["total_transactions", "total_amount", "first_gift_amount", "mrc_amount", "hpc_amount"]
    assert {i: tuple(map(int, row)) for i, row in zip(found.index, found[columns].to_numpy(), strict=True)} == expected
    early = leak_free.usable_giving(giving, dt.date(2020, 2, 1)).select("family_id", "gifts").collect()
    assert sorted(map(tuple, early)) == [(10, 1), (40, 1)]


def test_cohorts_as_of_a_date(spark, giving):
    keys = [10, 20, 30, 40]
    table = spark.createDataFrame(
        [(i, 1950.0, "NE", int(i == 20), 1) for i in keys], "family_id long, birth_year double, region_code string, death_flag int, bequest_received int"
    )
    cohorts = lambda died, cutoff: {
        r["family_id"]: (r["death_flag"], r["bequest_received"], r["later_bequest"])
        for r in leak_free.backtest_cohorts(table, giving, spark.createDataFrame([(20, died)], "family_id long, died date"), cutoff).collect()
    }
    assert cohorts(dt.date(2020, 5, 20), dt.date(2020, 6, 1)) == {10: (None, 1, 0), 20: (1, 0, 0), 40: (None, 1, 0)}
    assert cohorts(dt.date(2020, 5, 20), dt.date(2020, 2, 15)) == {10: (0, 0, 1), 40: (0, 0, 1)}
    assert 20 not in cohorts(None, dt.date(2020, 6, 1))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_leak_free_table_equals_sql(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(jobs.leak_free_modelling_table(spark, base), duck(base, leak_free.LEAK_FREE_MODELLING_TABLE_SQL), digits=5)


def test_later_receipts_do_not_change_the_backtest(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(ForestSettings, "trees", 5)
    monkeypatch.setattr(ForestSettings.__init__, "__defaults__", (5, *ForestSettings.__init__.__defaults__[1:]))
    for name in CRM_TABLES:
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "receipts":
            later = spark.read.parquet(f"{sf001}/receipt_batches.parquet").where(F.col("batch_date") >= F.lit(jobs.BACKTEST_CUTOFF))
            new = F.when(F.col("_later"), F.col("net_amount") * 3 + 1).otherwise(F.col("net_amount")).cast("decimal(18,2)")
            marks = later.select("batch_id", F.lit(True).alias("_later"))
            table = table.join(marks, "batch_id", "left").withColumn("net_amount", new).select(table.columns)
        table.write.parquet(f"file://{tmp_path}/{name}.parquet")
    before = {r["family_id"]: r["probability"] for r in jobs.bequest_backtest(spark, sf001).collect()}
    after = {r["family_id"]: r["probability"] for r in jobs.bequest_backtest(spark, f"file://{tmp_path}").collect()}
    assert before and before == after


def test_groups_that_differ_by_one(spark):
    rows = [(g, float(v), None, 1.0) for g, values in ((0, (1, 2, 3)), (1, (2, 3, 4)), (2, (99,))) for v in values]
    df = spark.createDataFrame(rows, "g int, a double, b double, c double")
    found = {r["feature"]: tuple(r)[1:] for r in compare_groups(df, ["a", "b", "c"], df.g == 0, df.g == 1, ("x", "y")).collect()}
    assert found["a"] == (2.0, 3.0, pytest.approx(1.0), pytest.approx(1 / 3))
    assert found["b"] == (None,) * 4
    assert found["c"] == (1.0, 1.0, None, 0.0)


def test_distances_equal_comparing_all_values(spark):
    df = spark.range(3000).select((F.col("id") % 2).alias("g"), F.pmod(F.hash("id"), F.lit(37)).cast("double").alias("a"), (F.col("id") * (1 + F.col("id") % 2)).alias("b"))
    rows = df.toPandas()
    for r in compare_groups(df, ["a", "b"], df.g == 0, df.g == 1, ("x", "y")).collect():
        one, two = (rows.loc[rows["g"] == g, r["feature"]] for g in (0, 1))
        assert r["ks"] == pytest.approx(max(abs((one <= v).mean() - (two <= v).mean()) for v in rows[r["feature"]].unique()))


def test_column_profile_equals_counting_each_column(spark, data_root):
    base = f"{data_root}/odd"
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in jobs.source_column_profile(spark, base).collect()}
    for name in CRM_TABLES:
        columns = spark.read.parquet(f"{base}/{name}.parquet").columns
        counts = [(c, *map(int, duck(base, f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) FROM {name}").iloc[0])) for c in columns]
        counts.sort(key=lambda c: (-c[2], c[0]))
        for position, (column, rows, nulls, distinct) in enumerate(counts, 1):
            assert found.pop((name, column)) == (position, rows, nulls, pytest.approx(nulls / rows), distinct)
    assert {name for name, _ in found} == {"predicted_households"} and len(found) == 13
    empty = column_profile({"t": spark.createDataFrame([], "b int, a string")}).collect()
    assert sorted(map(tuple, empty)) == [("t", "a", 1, 0, 0, None, 0), ("t", "b", 2, 0, 0, None, 0)]


def test_column_profile_of_odd_values(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # The first two times read 01:30 on New York's clocks, an hour apart.
        rows = [(1, 1636263000, "", float("nan")), (1, 1636266600, "A", 0.5), (1, 1636266600, "a ", 0.5), (None, None, None, None), (None, None, "a", None)]
        df = spark.createDataFrame(rows, "n int, s long, `a.b` string, x double").withColumn("t", F.timestamp_seconds("s"))
        profile = column_profile({"t": df, "u": df.select("n").limit(1)})
        found = {tuple(r)[:2]: tuple(r)[3:5] + (r["distinct_values"],) for r in profile.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {
        ("t", "n"): (5, 2, 1), ("t", "s"): (5, 2, 2), ("t", "a.b"): (5, 1, 4), ("t", "x"): (5, 2, 2), ("t", "t"): (5, 2, 2), ("u", "n"): (1, 0, 1)
    }


def test_column_profile_moves_no_names_with_the_values(spark):
    plan = column_profile({"t": spark.range(3)})._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "value#" in line]
    assert moved and not any("_name#" in line for line in moved)


def test_households_of_the_replay_are_never_broadcast(spark, giving):
    table = spark.range(3).select(
        F.col("id").alias("family_id"), F.lit(1950.0).alias("birth_year"), F.lit("R1").alias("region_code"), F.lit(1).alias("death_flag"), F.lit(0).alias("bequest_received")
    )
    died = dt.date(2019, 1, 1)
    profiles = spark.createDataFrame([(1, 1, died)], "account_id long, family_id long, deceased_date date")
    flags = spark.createDataFrame([(1, "DECEASED", died, died)], "family_id long, flagstd_code string, effective_date date, last_change_date date")
    rows = leak_free.backtest_cohorts(table, giving, leak_free.death_dates(profiles, flags), dt.date(2020, 1, 1))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin [family_id#") == 4 and "BroadcastHashJoin [family_id#" not in plan
