"""Mortality, death marks, the mailing list, indicators, recruiting sources and giving rhythm."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, duck

from donorlens import jobs
from donorlens.plans import indicators, leak_free, mailing, model, mortality, receipts
from donorlens.plans.model import ForestSettings

CASES = [
    ("mortality_by_age", jobs.mortality_by_age, mortality.MORTALITY_BY_AGE_SQL),
    ("death_mark_audit", jobs.death_mark_audit, mortality.DEATH_MARK_AUDIT_SQL),
    ("prospect_mailing_list", jobs.prospect_mailing_list, mailing.PROSPECT_MAILING_LIST_SQL),
    ("indicator_lift", jobs.indicator_lift, indicators.INDICATOR_LIFT_SQL),
    ("bequest_yield_by_source", jobs.bequest_yield_by_source, receipts.BEQUEST_YIELD_BY_SOURCE_SQL),
    ("giving_rhythm", jobs.giving_rhythm, leak_free.GIVING_RHYTHM_SQL),
]
DAY = dt.date


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(job(spark, base), duck(base, sql), digits=5)


def test_person_years_of_single_lives(spark):
    profiles = spark.createDataFrame(
        [
            (1, "INDIVIDUAL", DAY(2019, 5, 1), DAY(1950, 3, 1), DAY(2022, 1, 1)),
            (2, "INDIVIDUAL", DAY(2021, 5, 1), DAY(1950, 3, 1), None),  # lives on
            (3, "INDIVIDUAL", DAY(2001, 5, 1), DAY(1950, 3, 1), None),  # died, nobody knows when
            (4, "INDIVIDUAL", DAY(2001, 5, 1), DAY(1900, 1, 1), None),  # birth date unknown
            (5, "INDIVIDUAL", DAY(2020, 5, 1), DAY(1990, 3, 1), DAY(2020, 8, 1)),  # died in the year of entry
            (6, "ESTATE", DAY(2001, 5, 1), DAY(1950, 3, 1), None),
            (7, "INDIVIDUAL", DAY(2001, 5, 1), DAY(2022, 3, 1), None),  # not born before the account
        ],
        "account_id long, account_class_code string, account_added_date date, birth_date date, deceased_date date",
    )
    flags = spark.createDataFrame([(3, "DECEASED", None, None)] * 2, "account_id long, flagstd_code string, effective_date date, last_change_date date")
    found = {r["age"]: (r["person_years"], r["deaths"], r["death_rate"]) for r in mortality.mortality_by_age(profiles, flags).collect()}
    assert found == {70: (1, 0, 0.0), 71: (1, 0, 0.0), 72: (2, 1, 0.5), 73: (1, 0, 0.0), 0: (1, 0, 0.0), 1: (1, 0, 0.0)}


def test_gaps_and_streaks(spark):
    days = [(1, DAY(2020, 1, 1)), (1, DAY(2020, 1, 11)), (1, DAY(2022, 1, 11)), (2, DAY(2020, 1, 1)), (3, DAY(2020, 1, 1))]
    df = spark.createDataFrame([(*d, 1, False) for d in days], "family_id long, batch_date date, gifts long, bequest boolean")
    table = spark.createDataFrame([(1,), (2,), (4,)], "family_id long")
    found = sorted(map(tuple, leak_free.giving_rhythm(table, df).collect()))
    assert found == [(1, 3, 370.5, 370.5, 731, 1), (2, 1, None, None, None, 1)]


def test_first_bequest_recruits_but_is_not_a_later_one(spark):
    """Made-up receipts: source 9 takes bequests, batch 2 has no date."""
    batches = spark.createDataFrame([(0, DAY(2020, 1, 1)), (1, DAY(2021, 1, 1)), (2, None)], "batch_id long, batch_date date").withColumn("fiscal_year", F.lit(2020))
    sources = spark.createDataFrame([(1, "40000", "spring", "mail"), (9, "43600-1", "legacy", "visit")], "source_id long, general_ledger_account string, campaign_name string, channel string")
    rows = [
        (1, 10, 0, 1, 5), (2, 10, 1, 9, 100), (2, 10, 1, 9, 100), (3, 10, 2, 9, 11),  # two later bequests, one delivered twice
        (4, 20, 0, 9, 70),  # only a first one
        (5, 30, 2, 1, 5), (6, 30, 1, 9, 70), (7, 40, 0, 8, 3),  # the undated gift comes last; an unknown source
    ]
    gifts = spark.createDataFrame(
        [(t, f, b, s, "PAYMENT", Decimal(a)) for t, f, b, s, a in rows],
        "txn_id long, family_id long, batch_id long, source_id long, transaction_type_code string, net_amount decimal(18,2)",
    )
    found = sorted(map(tuple, receipts.bequest_yield_by_source(gifts, batches, sources).collect()))
    assert found == [(1, "spring", "mail", 1, 1, Decimal(111)), (8, None, None, 1, 0, Decimal(0)), (9, "legacy", "visit", 2, 0, Decimal(0))]


def test_areas_of_two_runs(spark):
    held = lambda scores: spark.createDataFrame(
        [("mean", i, int(i < 2), s) for i, s in enumerate(scores)], "imputer string, family_id long, y_true int, probability double"
    )
    found = model.compare_precision(held([0.9, 0.8, 0.2, 0.1]), held([0.5, 0.5, 0.5, 0.5]), ("a", "b")).collect()
    assert list(map(tuple, found)) == [("mean", 4, 2, 1.0, 0.75)]


def test_leak_is_the_difference_of_two_runs(spark, sf01, monkeypatch):
    monkeypatch.setattr(ForestSettings.__init__, "__defaults__", (5, *ForestSettings.__init__.__defaults__[1:]))
    table = jobs.leak_free_modelling_table(spark, sf01).where("death_flag = 1")
    sizes = (table.count(), table.where("bequest_received = 1").count())
    found = jobs.label_leak_check(spark, sf01).collect()
    assert [r["imputer"] for r in found] == ["mean", "median", "mice"]
    for r in found:
        assert (r["households"], r["bequestors"]) == sizes
        assert 0 <= r["auc_pr_leak_free"] <= 1 and 0 <= r["auc_pr_all_gifts"] <= 1
        assert r["leak"] == r["auc_pr_all_gifts"] - r["auc_pr_leak_free"]
