import pytest
from support import assert_same_rows, duck

from donorlens import jobs
from donorlens.plans import extract, flags, receipts

CASES = [
    ("open_flag_rollup", jobs.open_flag_rollup, flags.OPEN_FLAG_ROLLUP_SQL),
    ("engagement_flags", jobs.engagement_flags, flags.ENGAGEMENT_FLAGS_SQL),
    ("engagement_flags_keep_unflagged", jobs.engagement_flags_keep_unflagged, flags.ENGAGEMENT_FLAGS_KEEP_UNFLAGGED_SQL),
    ("flag_concurrence", jobs.flag_concurrence, flags.FLAG_CONCURRENCE_SQL),
    ("receipt_dedup", jobs.receipt_dedup, receipts.RECEIPT_DEDUP_SQL),
    ("receipt_validation", jobs.receipt_validation, receipts.RECEIPT_VALIDATION_SQL),
    ("household_summary_from_receipts", jobs.household_summary_from_receipts, receipts.HOUSEHOLD_SUMMARY_FROM_RECEIPTS_SQL),
    ("gift_summary_upsert", jobs.gift_summary_upsert, receipts.HOUSEHOLD_SUMMARY_FROM_RECEIPTS_SQL),
    ("first_last_gift_per_account", jobs.first_last_gift_per_account, receipts.FIRST_LAST_GIFT_PER_ACCOUNT_SQL),
    ("bequest_history_upsert", jobs.bequest_history_upsert, extract.BEQUEST_HISTORY_SQL),
    ("yearly_giving_by_region", jobs.yearly_giving_by_region, receipts.YEARLY_GIVING_BY_REGION_SQL),
    ("bequest_totals_by_fiscal_year", jobs.bequest_totals_by_fiscal_year, receipts.BEQUEST_TOTALS_BY_FISCAL_YEAR_SQL),
    ("ledger_rollup", jobs.ledger_rollup, receipts.LEDGER_ROLLUP_SQL),
    ("late_receipts", jobs.late_receipts, receipts.LATE_RECEIPTS_SQL),
    ("orphan_references", jobs.orphan_references, receipts.ORPHAN_REFERENCES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(job(spark, base), duck(base, sql))
