"""Sources, sinks, streaming jobs and the model pipeline on small built inputs."""

import csv
import io
import os
import tempfile
import zipfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from donorlens.operators.ordering import ntile
from donorlens.plans import flags, model, prospects, receipts
from donorlens.sources.shards import MARKER, write_missing_shards
from donorlens.sources.storage import VersionedTable, path_exists
from donorlens.sources.zipped import scan_zipped_csv
from donorlens.streaming import receipts_stream as rs

UTC = timezone.utc


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="donorlens-test-")


ODD_ROWS = [
    (1, "02134", "  leading and trailing  ", "comma, inside", datetime(2020, 1, 1, 0, 0, 0, 123456, tzinfo=UTC)),
    (2, "2134", "", 'double "quotes"', datetime(1999, 12, 31, 23, 59, 59, 1, tzinfo=UTC)),
    (3, "02134-0001", None, "Zoë Ångström – ñ", None),
    (4, None, "x" * 5000, "line\nbreak", datetime(2024, 6, 30, 12, 0, tzinfo=UTC)),
]
ODD_SCHEMA = "id long, zipcode string, street string, note string, ts timestamp"


def _member(rows, columns, encoding):
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, quoting=csv.QUOTE_NOTNULL)
    writer.writerow(columns)
    for r in rows:
        writer.writerow([None if v is None else (v.isoformat() if hasattr(v, "isoformat") else str(v)) for v in r])
    return buffer.getvalue().encode(encoding)


def test_zipped_csv_source_skips_other_files_and_matches_by_header(spark):
    folder = _scratch()
    rows = [(1, "Zoë", "", date(1950, 1, 2)), (2, None, "O'Brien, Jr", None), (3, "Ann", " padded ", date(2001, 5, 6))]
    columns = ["id", "first", "last", "born"]
    with zipfile.ZipFile(os.path.join(folder, "a.zip"), "w") as z:
        z.writestr("one.csv", _member(rows[:2], columns, "utf-8"))
        z.writestr("readme.txt", "not a table")
    with zipfile.ZipFile(os.path.join(folder, "b.zip"), "w") as z:
        reordered = [(r[3], r[2], r[1], r[0]) for r in rows[2:]]
        z.writestr("two.CSV", _member(reordered, list(reversed(columns)), "ISO-8859-1"))
    with open(os.path.join(folder, "notes.csv"), "w") as f:
        f.write("id,first,last,born\n9,x,y,2000-01-01\n")
    schema = "id long, first string, last string, born date"
    got = sorted(scan_zipped_csv(spark, folder, spark.createDataFrame([], schema).schema).collect())
    assert [tuple(r) for r in got] == rows


def test_shards_complete_after_a_stop_without_duplicates(spark):
    df = ntile(spark.range(103).withColumnRenamed("id", "family_id"), [F.col("family_id")], 4, "quartile")
    folder = f"{_scratch()}/shards"
    assert write_missing_shards(df, folder, "quartile", range(1, 5)) == [1, 2, 3, 4]
    # a stop before shard 3 was marked complete: the rerun rewrites only that shard
    os.remove(os.path.join(folder, "quartile=3", MARKER))
    assert write_missing_shards(df, folder, "quartile", range(1, 5)) == [3]
    back = spark.read.parquet(folder)
    assert back.count() == 103
    assert back.select("family_id").distinct().count() == 103
    sizes = [r["count"] for r in back.groupBy("quartile").count().orderBy("quartile").collect()]
    assert sizes == [26, 26, 26, 25]


RECEIPT_SCHEMA = (
    "txn_id long, account_id long, family_id long, batch_id long, source_id long, transaction_type_code string, "
    "net_amount decimal(18,2), payment_method string, gift_date date, posted_ts timestamp, receipt_note string"
)


def _receipt(txn, fam, amount, posted, gift=date(2019, 5, 1), source=1, kind="PAYMENT", batch=10):
    from decimal import Decimal

    return (txn, fam, fam, batch, source, kind, Decimal(amount), "CASH", gift, posted, None)


def test_household_summary_upsert_is_exact_and_idempotent(spark):
    batches = spark.createDataFrame(
        [(10, date(2019, 5, 1), 2019), (11, None, None), (12, date(2021, 3, 1), 2021)],
        "batch_id long, batch_date date, fiscal_year int",
    )
    rows = [
        _receipt(1, 7, "10.00", datetime(2019, 6, 1, tzinfo=UTC)),
        _receipt(1, 7, "10.00", datetime(2019, 6, 1, tzinfo=UTC)),
        _receipt(2, 7, "50.00", datetime(2019, 7, 1, tzinfo=UTC), batch=12),
        _receipt(3, 7, "50.00", datetime(2020, 2, 1, tzinfo=UTC), batch=10),
        _receipt(4, 8, "5.00", datetime(2021, 1, 1, tzinfo=UTC), batch=11),
        _receipt(5, 8, "-5.00", datetime(2021, 1, 1, tzinfo=UTC)),
    ]
    all_rows = spark.createDataFrame(rows, RECEIPT_SCHEMA)
    target = VersionedTable(spark, f"{_scratch()}/summary")
    # Receipt 2 was posted first of all but arrives with the later ones.
    arrived = all_rows.where("txn_id in (2, 3, 4, 5)")
    target.commit(receipts.household_summary_state(batches)(all_rows.where("txn_id = 1")))
    merged = receipts.upsert_household_summary(target, arrived, all_rows, batches)
    again = receipts.upsert_household_summary(target, arrived, all_rows, batches)
    full = receipts.household_summary_from_receipts(all_rows, batches)
    for state in (merged, again):
        assert sorted(receipts.finish_household_summary(state).collect()) == sorted(full.collect())
    fam7 = full.where("family_id = 7").first()
    assert fam7["total_transactions"] == 3 and float(fam7["total_amount"]) == 110.0
    # largest amount ties go to the earlier (date, txn): txn 3 is dated 2019-05-01
    assert str(fam7["hpc_date"]) == "2019-05-01"
    assert fam7["mrc_date"] == date(2021, 3, 1)
    assert full.where("family_id = 8").first()["mrc_date"] is None


class _StoredOnce:
    """A stored table that gives back what is committed, without writing it."""

    def __init__(self, stored):
        self.read = lambda: stored
        self.commit = lambda df: df


def test_household_summary_merge_of_odd_receipts_removes_copies_once(spark):
    batches = spark.createDataFrame([(10, date(2019, 5, 1), 2019)], "batch_id long, batch_date date, fiscal_year int")
    old, new = datetime(2019, 6, 1, tzinfo=UTC), datetime(2021, 6, 1, tzinfo=UTC)
    rows = [
        _receipt(1, 7, "10.00", old),
        _receipt(2, 8, "20.00", old),
        # Each comes twice: a gift, one without a household, one of an unknown batch and two that are no gifts.
        *2 * [_receipt(3, 7, "30.00", new), _receipt(4, None, "40.00", new), _receipt(5, 9, "50.00", new, batch=99)],
        *2 * [_receipt(6, 8, "60.00", new, kind=None), _receipt(7, 8, "-1.00", new)],
    ]
    receipts_now = spark.createDataFrame(rows, RECEIPT_SCHEMA)
    arrived = receipts_now.where("txn_id > 2")
    stored = receipts.household_summary_state(batches)(receipts_now.where("txn_id <= 2"))
    full = sorted(receipts.household_summary_from_receipts(receipts_now, batches).collect())
    assert [r["total_transactions"] for r in full] == [2, 1]
    for before in (stored.localCheckpoint(), None):
        merged = receipts.upsert_household_summary(_StoredOnce(before), arrived, receipts_now, batches)
        assert sorted(receipts.finish_household_summary(merged).collect()) == full
        plan = merged._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
        assert plan.count("Exchange hashpartitioning(txn_id#") == 1


def test_clean_label_goldens(spark):
    df = spark.createDataFrame(
        [("Superfund Tier 8 Prospect FY24",), ("Superfund Planned Gift Only FY23",)], "superfund string"
    )
    got = dict(df.select("superfund", flags.clean_label("superfund")).collect())
    assert got == {"Superfund Tier 8 Prospect FY24": "Tier 8", "Superfund Planned Gift Only FY23": "Planned Gift Only FY23"}


def test_flag_rollup_rules(spark):
    rows = [
        (1, "SF_TIER2", "Superfund Tier 2", None),
        (1, "SFXTIER9", "wildcard underscore", date(2020, 1, 1)),
        (2, "CF_GROUP_A", "cf", date(2019, 1, 1)),
        (2, "SF_GROUP5_PLG_PROSP_FY24", "Superfund Planned Giving Prospect FY24", date(2019, 1, 1)),
        (2, "SOLICIT_NO_MAIL", "no mail", date(2018, 1, 1)),
        (3, "MD_GROUP1", "md", date(2020, 1, 1)),
        (4, "md_group1", "legacy lower case", None),
    ]
    df = spark.createDataFrame(
        [(a, a, c, n, None, e, None) for a, c, n, e in rows],
        "account_id long, family_id long, flagstd_code string, flagstd_name string, effective_date date, "
        "end_date date, last_change_date date",
    )
    out = {r["account_id"]: r for r in flags.open_flag_rollup(df).collect()}
    assert set(out) == {1, 2}
    assert out[1]["superfund"] == "Superfund Tier 2"
    assert out[2]["cf_group"] == "Y" and out[2]["md_group"] == "N" and out[2]["solicit_no_mail"] == "Y"
    assert out[2]["superfund_plannedgift"] == "Superfund Planned Giving Prospect FY24"
    assert out[2]["superfund"] is None


def test_upload_parsing_quarantines_non_ids(spark):
    # made-up upload lines, including the dirty forms a spreadsheet export produces
    lines = ["12345678.0", " 42 ", "", "NaN", "FAMILY_REF", None, "7.5", "99999999999999999999", "12345678", "0042.00"]
    df = spark.createDataFrame([(1, i + 1, v) for i, v in enumerate(lines)], "upload_id long, line_no int, family_ref string")
    accepted, rejected = prospects.parse_prospect_upload(df)
    assert sorted(r[0] for r in accepted.collect()) == [42, 12345678]
    assert accepted.count() + rejected.count() <= len(lines)
    assert sorted(r["line_no"] for r in rejected.collect()) == [3, 4, 5, 6, 7, 8]


def test_flatten_feature_ranking_handles_quotes_bad_json_and_lengths(spark):
    rows = [
        ("a", '{"Feature": ["x", "y"], "Importance": [0.7, 0.3]}'),
        ("b", "{'Feature': ['x', 'y', 'z'], 'Importance': [0.5, 0.5]}"),
        ("c", "not json"),
    ]
    df = spark.createDataFrame(rows, "imputer string, feature_importance string")
    out = {r["imputer"]: r for r in model.flatten_feature_ranking(df, width=3).collect()}
    assert (out["a"]["feature_1"], out["a"]["feature_1_score"], out["a"]["feature_3"]) == ("x", 0.7, None)
    assert out["b"]["feature_2"] == "y" and out["b"]["feature_3"] is None
    assert all(out["c"][f"feature_{i}"] is None for i in range(1, 4))


def _stage(spark, landing, rows):
    spark.createDataFrame(rows, RECEIPT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_streams_match_the_table_at_rest_across_a_restart(spark):
    folder = _scratch()
    landing = f"{folder}/landing"

    def t(day: int) -> datetime:
        return datetime(2021, 1, day, tzinfo=UTC)

    first = [
        _receipt(1, 7, "10.00", t(1), gift=date(2021, 1, 1)),
        _receipt(2, 7, "20.00", t(2), gift=date(2020, 11, 1), source=2),
        _receipt(3, 8, "30.00", t(2), gift=date(2021, 1, 2), source=2),
    ]
    second = [
        _receipt(3, 8, "30.00", t(2), gift=date(2021, 1, 2), source=2),
        _receipt(4, 7, "40.00", t(5), gift=date(2021, 1, 5), source=2),
        _receipt(5, 9, "-1.00", t(6), gift=date(2021, 1, 6)),
    ]
    sources = spark.createDataFrame([(1, "41000-001"), (2, "43600-107")], "source_id long, general_ledger_account string")
    schema = spark.createDataFrame([], RECEIPT_SCHEMA).schema
    _stage(spark, landing, first)
    queries = {
        "totals": lambda s: rs.start_household_totals(s, f"{folder}/totals", f"{folder}/ck_totals"),
        "alerts": lambda s: rs.start_bequest_alerts(s, sources, f"{folder}/alerts", f"{folder}/ck_alerts"),
        "daily": lambda s: rs.start_daily_totals(s, f"{folder}/daily", f"{folder}/late", f"{folder}/ck_daily"),
    }
    for start in queries.values():
        start(rs.receipt_stream(spark, landing, schema)).awaitTermination()
    _stage(spark, landing, second)
    for start in queries.values():
        start(rs.receipt_stream(spark, landing, schema)).awaitTermination()
    at_rest = spark.createDataFrame(first + second, RECEIPT_SCHEMA)
    assert sorted(rs.read_household_totals(spark, f"{folder}/totals").collect()) == sorted(
        rs.household_totals_at_rest(at_rest).collect()
    )
    alerts = rs.read_alerts(spark, f"{folder}/alerts").collect()
    assert sorted((r["family_id"], r["txn_id"]) for r in alerts) == [(7, 2), (8, 3)]
    assert sorted(rs.read_daily_totals(spark, f"{folder}/daily").collect()) == sorted(
        rs.daily_totals_at_rest(at_rest).collect()
    )
    assert rs.read_late_count(spark, f"{folder}/late") == 1


@pytest.fixture(scope="module")
def small_table(spark):
    import numpy as np

    rnd = np.random.default_rng(4)
    rows = []
    for i in range(120):
        dead = int(i % 3 == 0)
        label = int(dead and i % 2 == 0)
        hpc = float(rnd.uniform(10, 100) + 500 * label)
        birth = None if i % 7 == 0 else float(1930 + i % 40)
        region = [None, "ALPHA", "BETA", "GAMMA"][i % 4]
        rows.append((i, 3, hpc * 2, 5.0, hpc / 2, hpc, 20.0, 2.0, 5.0, birth, region, dead, label))
    return spark.createDataFrame(
        rows,
        "family_id long, total_transactions long, total_amount double, first_gift_amount double, "
        "mrc_amount double, hpc_amount double, years_since_first_gift double, years_since_mrc_gift double, "
        "years_since_hpc_gift double, birth_year double, region_code string, death_flag int, bequest_received int",
    )


def test_model_pipeline_laws(spark, small_table):
    categories = ["ALPHA", "BETA", "GAMMA"]
    settings = model.ForestSettings(trees=10, max_depth=5, max_bins=16, partitions=2)
    runs = model.run_bequest_model(small_table, categories, settings=settings)
    assert set(runs) == {"mean", "median", "mice"}
    dead = small_table.where("death_flag = 1").count()
    for name, run in runs.items():
        held = run.held_out.toPandas()
        assert len(held) == dead and held["family_id"].is_unique
        assert set(held["y_pred"]) <= {0, 1} and held["probability"].between(0, 1).all()
        imps = run.importances.toPandas()
        assert len(imps) == 11 and abs(imps["importance"].sum() - 1) < 1e-9 and (imps["importance"] >= 0).all()
        living = run.living.toPandas()
        assert len(living) == small_table.where("death_flag = 0").count() and (living["status"] == "alive").all()
    mean, mice = runs["mean"], runs["mice"]
    assert sorted(mean.held_out.drop("imputer").collect()) == sorted(mice.held_out.drop("imputer").collect())
    results = model.results_rows(
        model.union_all([r.held_out for r in runs.values()]), model.union_all([r.importances for r in runs.values()])
    ).collect()
    assert len(results) == 3 and all(0 <= r["accuracy"] <= 1 for r in results)
    # the planted signal is learned: held-out accuracy beats the majority rate
    majority = 1 - small_table.where("death_flag = 1").agg(F.avg("bequest_received")).first()[0]
    assert max(r["accuracy"] for r in results) > majority


def test_no_deceased_rows_is_an_error(spark, small_table):
    with pytest.raises(ValueError):
        model.run_bequest_model(
            small_table.where("death_flag = 0"), ["ALPHA"], settings=model.ForestSettings(trees=2, max_depth=2)
        )


def test_path_helpers(spark):
    folder = _scratch()
    assert not path_exists(spark, f"{folder}/nothing")


def test_upload_parsing_matches_a_plain_reference_on_random_lines(spark):
    import random
    import re

    # made-up upload lines drawn from digits, dots, letters and assorted white space
    rnd = random.Random(23)
    alphabet = ["0", "0", "1", "7", "9", ".", ".0", " ", "\t", " ", "\x85", "a", "N", "-", ","]
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))) for _ in range(600)]
    lines += ["9223372036854775807", "9223372036854775808", " 12.000 ", "12.", ".0"]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(lines)], "upload_id long, line_no int, family_ref string")
    got = {r["line_no"]: r["family_id"] for r in prospects.classify_upload_lines(df).collect()}
    for i, line in enumerate(lines):
        text = line.strip()
        expected = None
        if re.fullmatch(r"[0-9]+(\.0+)?", text, flags=re.ASCII):
            value = int(text.split(".")[0])
            expected = value if value < 2**63 else None
        assert got[i] == expected, (line, got[i], expected)


def test_interrupted_versions_are_ignored(spark):
    root = f"{_scratch()}/table"
    table = VersionedTable(spark, root)
    table.commit(spark.range(3))
    # a stopped write: files of version 1 without the commit marker
    spark.range(100).write.parquet(f"{root}/v=1")
    os.remove(os.path.join(root, "v=1", "_SUCCESS"))
    assert table.versions() == [0] and table.read().count() == 3
    assert table.commit(spark.range(5)).count() == 5 and table.versions() == [0, 1]


def test_receipt_validation_reasons_in_order(spark):
    from decimal import Decimal

    profiles = spark.createDataFrame([(1,), (2,)], "account_id long")
    batches = spark.createDataFrame([(10,)], "batch_id long")
    sources = spark.createDataFrame([(5,)], "source_id long")
    posted = datetime(2020, 1, 1, tzinfo=UTC)
    rows = [
        (100, 1, 1, 10, 5, "PAYMENT", Decimal("1.00"), None, date(2020, 1, 1), posted, None),  # valid
        (100, 1, 1, 10, 5, "PAYMENT", Decimal("1.00"), None, date(2020, 1, 1), posted, None),  # repeated delivery
        (101, None, None, 99, 99, "PAYMENT", Decimal("1.00"), None, None, posted, None),
        (102, 7, None, 99, 99, "PAYMENT", Decimal("1.00"), None, None, posted, None),
        (103, 2, None, 99, 99, "PAYMENT", Decimal("1.00"), None, None, posted, None),
        (104, 2, 2, 99, 99, "PAYMENT", Decimal("1.00"), None, None, posted, None),
        (105, 2, 2, 10, 99, "PAYMENT", Decimal("1.00"), None, None, posted, None),
        (106, 2, 2, 10, 5, "PAYMENT", Decimal("1.00"), None, None, posted, None),
    ]
    df = spark.createDataFrame(rows, RECEIPT_SCHEMA)
    got = {r["txn_id"]: (r["copies"], r["reason"]) for r in receipts.receipt_validation(df, profiles, batches, sources).collect()}
    assert got == {
        100: (2, None),
        101: (1, "no_account"),
        102: (1, "unknown_account"),
        103: (1, "no_family"),
        104: (1, "unknown_batch"),
        105: (1, "unknown_source"),
        106: (1, "no_gift_date"),
    }


def test_annual_attrition_golden(spark):
    from donorlens.plans import attrition

    added = [date(2000, 3, 1), date(2000, 5, 1), date(2002, 1, 1), None, date(2003, 1, 1)]
    profiles = spark.createDataFrame([(i, d) for i, d in enumerate(added)], "account_id long, account_added_date date")
    deaths = spark.createDataFrame(
        [(2000, 1), (2001, 1), (2003, 4), (None, 9)], "year_deceased int, deceased_count long"
    )
    got = {r["year_created"]: r for r in attrition.annual_attrition(profiles, deaths).collect()}
    assert set(got) == {2000, 2002, 2003, None}
    r = got[2000]
    assert (r["active_count"], r["deceased_count"], r["cumulative_deceased_count"], float(r["percentage"])) == (2, 1, 1, 50.0)
    assert got[2002]["active_count"] is None and got[2002]["percentage"] is None
    assert got[None]["deceased_count"] is None
    # 2003: 4 dated accounts so far (the undated one does not count), 6 deaths so far, 4 this year
    r = got[2003]
    assert (r["active_count"], r["cumulative_deceased_count"], float(r["percentage"])) == (2, 6, 200.0)
