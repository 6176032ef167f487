"""Physical-plan checks: no single-partition exchange over rows, no Python in relational jobs."""

import pytest

from donorlens import jobs
from donorlens.plans import extract
from donorlens.sources.tables import CrmTables

LAZY_JOBS = [
    "mailable_addresses",
    "household_giving",
    "wealth_rating_pivot",
    "account_profiles",
    "bequest_history",
    "deaths_by_year",
    "household_death_marks",
    "cohort_counts",
    "observed_recall",
    "mark_future_bequestors",
    "null_rates",
    "age_audit",
    "open_flag_rollup",
    "engagement_flags",
    "flag_concurrence",
    "household_summary_from_receipts",
    "first_last_gift_per_account",
    "yearly_giving_by_region",
    "approx_distinct_donors_by_region",
    "approx_gift_quantiles",
    "bequest_totals_by_fiscal_year",
    "ledger_rollup",
    "late_receipts",
    "orphan_references",
    "receipt_validation",
    "feature_vectors",
    "one_hot_regions",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_exchanges_carry_rows(plan: str) -> bool:
    """True when some single-partition exchange moves rows rather than one partial aggregate per task."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("keys=[]" in child and "partial_" in child):
                return True
    return False


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_relational_jobs_stay_distributed_and_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not _single_partition_exchanges_carry_rows(plan)
    assert not any(node in plan for node in PYTHON_NODES)


def test_extract_quartiles_avoid_a_global_sort_into_one_task(spark, sf001):
    t = CrmTables(spark, sf001)
    inputs = dict(
        profiles=t.profiles,
        addresses=t.postal_addresses,
        regions=t.region_lookup,
        summaries=t.gift_summaries,
        ratings=t.wealth_ratings,
        receipts=t.receipts,
        batches=t.receipt_batches,
        sources=t.campaign_sources,
        published=t.published_names,
    )
    plan = _plan(extract.donor_extract(**inputs))
    assert not _single_partition_exchanges_carry_rows(plan) and "Window" not in plan


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = _plan(jobs.bequest_history(spark, sf001))
    receipts_scan = [line for line in plan.splitlines() if "receipts.parquet" in line][0]
    assert "receipt_note" not in receipts_scan and "payment_method" not in receipts_scan
    assert "GreaterThan(net_amount,0.00)" in plan and "StringStartsWith(general_ledger_account,43600)" in plan


def test_the_plan_check_flags_a_single_partition_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(100).withColumn("n", F.ntile(4).over(Window.orderBy("id")))
    assert _single_partition_exchanges_carry_rows(_plan(df))


def test_household_tables_are_never_broadcast(spark, sf001):
    """Spark may send small dimensions to all executors, but no table with a row for each household."""
    plan = jobs.build_modelling_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [family_id#" not in plan and "SortMergeJoin [family_id#" in plan
