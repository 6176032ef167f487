import pytest
from support import assert_same_rows, duck

from donorlens import jobs
from donorlens.plans import attrition, extract

CASES = [
    ("mailable_addresses", jobs.mailable_addresses, extract.MAILABLE_ADDRESSES_SQL),
    ("household_giving", jobs.household_giving, extract.HOUSEHOLD_GIVING_SQL),
    ("wealth_rating_pivot", jobs.wealth_rating_pivot, extract.WEALTH_RATING_PIVOT_SQL),
    ("published_name_fallback", jobs.published_name_fallback, extract.PUBLISHED_NAME_FALLBACK_SQL),
    ("account_profiles", jobs.account_profiles, extract.ACCOUNT_PROFILES_SQL),
    ("bequest_history", jobs.bequest_history, extract.BEQUEST_HISTORY_SQL),
    ("deaths_by_year", jobs.deaths_by_year, attrition.DEATHS_BY_YEAR_SQL),
    ("annual_attrition", jobs.annual_attrition, attrition.ANNUAL_ATTRITION_SQL),
    ("household_death_marks", jobs.household_death_marks, attrition.HOUSEHOLD_DEATH_MARKS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(job(spark, base), duck(base, sql))
