import pytest
from support import assert_same_rows, duck

from donorlens import jobs
from donorlens.plans import extract, flags, modelling, receipts

CASES = [
    ("donor_extract", jobs.donor_extract, extract.DONOR_EXTRACT_SQL),
    ("extract_quartile_shards", jobs.extract_quartile_shards, extract.EXTRACT_QUARTILE_SHARDS_SQL),
    ("split_export_halves", jobs.split_export_halves, modelling.SPLIT_EXPORT_HALVES_SQL),
    ("impute_birth_year_mean", jobs.impute_birth_year_mean, modelling.IMPUTE_BIRTH_YEAR_MEAN_SQL),
    ("impute_birth_year_median", jobs.impute_birth_year_median, modelling.IMPUTE_BIRTH_YEAR_MEDIAN_SQL),
    ("impute_birth_year_iterative", jobs.impute_birth_year_iterative, modelling.IMPUTE_BIRTH_YEAR_MEAN_SQL),
    ("one_hot_regions", jobs.one_hot_regions, modelling.ONE_HOT_REGIONS_SQL),
    ("feature_vectors", jobs.feature_vectors, modelling.FEATURE_VECTORS_SQL),
    ("clean_flag_labels", jobs.clean_flag_labels, flags.CLEAN_FLAG_LABELS_SQL),
    ("table_shapes", jobs.table_shapes, receipts.TABLE_SHAPES_SQL),
    ("csv_export_roundtrip", jobs.csv_export_roundtrip, receipts.CSV_EXPORT_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(job(spark, base), duck(base, sql), digits=5)
