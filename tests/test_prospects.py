import pytest
from support import assert_same_rows, duck

from donorlens import jobs
from donorlens.plans import modelling, prospects

CASES = [
    ("modelling_table", jobs.build_modelling_table, modelling.MODELLING_TABLE_SQL),
    ("cohort_counts", jobs.cohort_counts, modelling.COHORT_COUNTS_SQL),
    ("household_sizes", jobs.household_sizes, modelling.HOUSEHOLD_SIZES_SQL),
    ("parse_prospect_upload", jobs.parse_prospect_upload, prospects.PARSE_PROSPECT_UPLOAD_SQL),
    ("observed_recall", jobs.observed_recall, prospects.OBSERVED_RECALL_SQL),
    ("found_living_bequestors", jobs.found_living_bequestors, prospects.FOUND_LIVING_BEQUESTORS_SQL),
    ("mark_future_bequestors", jobs.mark_future_bequestors, prospects.MARK_FUTURE_BEQUESTORS_SQL),
    ("prospect_list", jobs.prospect_list, prospects.PROSPECT_LIST_SQL),
    ("prospect_region_counts", jobs.prospect_region_counts, prospects.PROSPECT_REGION_COUNTS_SQL),
    ("prospect_summary_stats", jobs.prospect_summary_stats, prospects.PROSPECT_SUMMARY_STATS_SQL),
    ("null_rates", jobs.null_rates, prospects.NULL_RATES_SQL),
    ("age_audit", jobs.age_audit, prospects.AGE_AUDIT_SQL),
    ("age_histogram", jobs.age_histogram, prospects.AGE_HISTOGRAM_SQL),
    ("density_curve", jobs.density_curve, prospects.DENSITY_CURVE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(job(spark, base), duck(base, sql), digits=5)
