"""Small cases with expected rows worked out by hand."""

import io
import tempfile
import zipfile
from datetime import date, datetime, timezone
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorlens import jobs
from donorlens.operators import sampling, stats
from donorlens.plans import attrition, extract, model, modelling, prospects
from donorlens.sources import storage, zipped
from donorlens.sources.zipped import scan_zipped_csv
from donorlens.streaming import receipts_stream


def test_whole_years_on_a_bin_edge_count_in_the_upper_bin(spark):
    ages = spark.range(20, 65).select(F.col("id").cast("double").alias("age"))
    rows = {r["bin"]: r for r in stats.histogram(ages, "age").collect()}
    assert rows[16]["lower"] == 53.0
    for r in rows.values():
        inside = [a for a in range(20, 65) if r["lower"] <= a < r["upper"] or (r["bin"] == 20 and a == 64)]
        assert r["count"] == len(inside)


def test_quantiles_with_one_common_value(spark):
    values = spark.range(1000).select(F.lit("a").alias("column_name"), F.when(F.col("id") < 900, 5.0).otherwise(F.col("id") * 1.0).alias("value"))
    found = {r["p"]: r["quantile"] for r in stats.exact_quantiles(values, [0.0, 0.5, 0.9, 1.0]).collect()}
    # Position 0.9 * 999 = 899.1 lies between the last 5 and 900.
    assert found == {0.0: 5.0, 0.5: 5.0, 0.9: pytest.approx(5.0 + 895.0 * 0.1), 1.0: 999.0}


def test_oversampling_needs_two_rows_of_the_class(spark):
    def rows(*labels):
        return spark.createDataFrame([(i, y, [float(i)]) for i, y in enumerate(labels)], "id long, y int, f array<double>")

    for labels in ((0, 0, 0), (0, 0, 1)):
        with pytest.raises(ValueError):
            sampling.smote(rows(*labels), "f", "y", "id", 5, 42)
    assert sampling.smote(rows(1, 1, 1, 0), "f", "y", "id", 5, 42).where("synthetic").count() == 0
    made = sampling.smote(rows(*[0] * 20, *[1] * 6), "f", "y", "id", 5, 42).where("synthetic")
    assert made.count() == 14 and made.where("y != 1").count() == 0


def test_a_head_may_belong_to_another_household(spark, sf001):
    profiles = spark.read.parquet(f"{sf001}/profiles.parquet")
    member = profiles.where("account_class_code = 'INDIVIDUAL'").limit(1).withColumns({"account_id": F.lit(1).cast("long"), "family_id": F.lit(2).cast("long")})
    head = member.withColumns({"account_id": F.lit(2).cast("long"), "family_id": F.lit(3).cast("long")})
    published = spark.read.parquet(f"{sf001}/published_names.parquet").limit(0)
    found = extract.account_profiles(member.unionByName(head), spark.createDataFrame([(1,)], "account_id long"), published)
    assert [r["account_id"] for r in found.collect()] == [1]


def test_zip_members_with_long_values_and_a_byte_order_mark(spark):
    """A made-up archive, as spreadsheets write it."""
    folder = tempfile.mkdtemp(prefix="donorlens-zip-")
    with zipfile.ZipFile(f"{folder}/a.zip", "w") as archive:
        archive.writestr("a.csv", "\ufeffid,name\n1," + "x" * 140_000 + "\n")
    schema = spark.createDataFrame([], "id long, name string").schema
    row = scan_zipped_csv(spark, folder, schema).first()
    assert row["id"] == 1 and len(row["name"]) == 140_000
    with pytest.raises(Exception, match="columns missing"):
        scan_zipped_csv(spark, folder, schema.add("city", "string")).collect()


def test_daily_totals_take_gifts_in_any_order(spark):
    folder = tempfile.mkdtemp(prefix="donorlens-stream-")
    schema = "txn_id long, transaction_type_code string, net_amount decimal(18,2), gift_date date, posted_ts timestamp"

    def arrive(*rows):
        full = [(i, "PAYMENT", Decimal(5), gift, datetime(2021, 3, day, tzinfo=timezone.utc)) for i, gift, day in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = receipts_stream.receipt_stream(spark, f"{folder}/in", spark.createDataFrame([], schema).schema)
        receipts_stream.start_daily_totals(stream, f"{folder}/day", f"{folder}/late", f"{folder}/state").awaitTermination()

    arrive((1, date(2021, 3, 9), 20), (2, date(2021, 1, 1), 20))
    arrive((3, date(2021, 3, 9), 10), (1, date(2021, 3, 9), 20))
    assert [tuple(r) for r in receipts_stream.read_daily_totals(spark, f"{folder}/day").collect()] == [(date(2021, 3, 9), 2, Decimal(10))]
    assert receipts_stream.read_late_count(spark, f"{folder}/late") == 1


def test_replaced_table_drops_old_partitions_and_may_be_empty(spark):
    folder = f"{tempfile.mkdtemp(prefix='donorlens-table-')}/t"
    df = spark.range(4).withColumn("part", F.col("id") % 2)
    storage.replace_table(df, folder, ["part"])
    assert storage.replace_table(df.where("part = 1"), folder, ["part"]).count() == 2
    assert storage.replace_table(df.limit(0), folder, ["part"]).count() == 0


def test_stored_tables_stay_in_one_place(spark):
    assert storage.table_folder(spark, "/data/a", "t") == storage.table_folder(spark, "/data/a/", "t")
    assert storage.table_folder(spark, "/data/a", "t") != storage.table_folder(spark, "/data/b", "t")


def test_unfinished_shards_are_completed_and_finished_sets_kept(spark):
    root = tempfile.mkdtemp(prefix="donorlens-shards-")
    df = spark.range(8).select("id", (F.col("id") % 4 + 1).cast("int").alias("quartile"))
    first = jobs._open_shard_set(spark, root)
    jobs.write_missing_shards(df, first, "quartile", [1, 2])
    assert jobs._open_shard_set(spark, root) == first
    jobs.write_missing_shards(df, first, "quartile", range(1, 5))
    assert jobs._open_shard_set(spark, root) != first


def test_age_groups(spark):
    ages = spark.createDataFrame([(84.0,), (85.0,), (86.0,), (None,)], "age double")
    found = {tuple(r) for r in prospects.age_groups(ages).collect()}
    assert found == {("up_to_85", 2, 0.5), ("85_or_more", 2, 0.5)}


def test_changes_between_uploads(spark):
    lines = [(1, "1"), (1, "2"), (2, "2"), (2, "3.0"), (2, "2"), (3, "none")]
    rows = spark.createDataFrame([(u, n, ref) for n, (u, ref) in enumerate(lines)], "upload_id long, line_no int, family_ref string")
    assert {tuple(r) for r in prospects.list_changes(rows).collect()} == {
        (1, 1, "added"), (1, 2, "added"), (2, 1, "dropped"), (2, 2, "kept"), (2, 3, "added"), (3, 2, "dropped"), (3, 3, "dropped"),
    }


def test_distributions_have_a_series_per_measure(spark):
    rows = spark.range(20, 65).select(*[F.col("id").cast("double").alias(c) for c in ("age", "years_since_first_gift")])
    found = prospects.distributions(rows.withColumn("years_since_mrc_gift", F.lit(None).cast("double")))
    counts = {(r["measure"], r["series"]): r["n"] for r in found.groupBy("measure", "series").agg(F.count("*").alias("n")).collect()}
    assert counts == {(m, s): n for m in ("age", "years_since_first_gift") for s, n in (("histogram", 20), ("density", 200))}


def test_mailing_gain_and_metric_comparison(spark):
    held_out = spark.createDataFrame([("mean", i, int(i < 3), 1.0 - i / 100) for i in range(25)], "imputer string, family_id long, y_true int, probability double")
    rows = model.mailing_gain(held_out).orderBy("decile").collect()
    assert [r["households"] for r in rows] == [3] * 5 + [2] * 5
    assert (rows[0]["cumulative_recall"], rows[0]["lift"]) == (1.0, pytest.approx(25 / 3))
    report = '{"1": {"precision": 0.5, "recall": 0.25, "f1-score": 0.3}}'
    results = spark.createDataFrame([("mean", 0.9, None, report)], "imputer string, accuracy double, auc_pr double, classification_report string")
    assert {(r["metric"], r["value"]) for r in model.compare_metrics(results).collect()} == {
        ("accuracy", 0.9), ("auc_pr", None), ("1.precision", 0.5), ("1.recall", 0.25), ("1.f1-score", 0.3),
    }


def test_neighbours_of_many_equal_points_and_far_groups(spark):
    """Made-up points: a third are equal, the others lie in groups far apart."""
    rng = np.random.default_rng(3)
    points = np.concatenate([np.full((200, 3), 7.0), rng.normal(0, 1, (200, 3)) + 1000.0 * rng.integers(0, 20, (200, 1)), rng.integers(0, 3, (200, 3))])
    rows = [(int(i), [float(x) for x in points[j]]) for j, i in enumerate(rng.permutation(len(points)))]
    found: dict[int, list] = {}
    for r in sampling.exact_neighbours(spark.createDataFrame(rows, "id long, feat array<double>"), 4, block_rows=20).collect():
        found.setdefault(r["qid"], []).append((r["j"], r["nid"]))
    ids = np.array([i for i, _ in rows])
    for i, feat in rows:
        distance = np.sqrt(((points - feat) ** 2).sum(1))
        distance[ids == i] = np.inf
        assert sorted(found[i]) == list(enumerate(ids[np.lexsort((ids, distance))[:4]]))


def test_points_are_compared_with_near_blocks_only():
    bounds = np.array([[0.0, 10.0, 20.0, 30.0], [9.0, 19.0, 29.0, 39.0]])
    queries = pd.DataFrame({"qb": [1, 1, 1], "id": [1, 2, 3], "feat": [[0.0]] * 3, "d": [15.0, 11.0, 15.0], "reach": [1.0, 2.5, np.inf]})
    (sent,) = sampling._other_blocks(bounds)([queries])
    assert sent["cb"].tolist() == [[], [0], [0, 2, 3]]


def test_copies_of_few_rows_are_spread_over_all_partitions(spark):
    rows = spark.range(20_000).select(F.col("id").alias("family_id"), (F.col("id") < 3).cast("int").alias("bequest_received"), F.array(F.col("id") * 1.0, F.rand(1)).alias("features"))
    balanced = sampling.smote(rows, "features", "bequest_received", "family_id", 5, 42)
    frame = model.training_frame(balanced, model.ForestSettings(partitions=8))
    sizes = [r["count"] for r in frame.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2 * (20_000 - 3) and max(sizes) <= 2 * sum(sizes) / 8


def test_zip_members_are_parsed_in_parts(monkeypatch):
    """A made-up archive whose second member is only in its last bytes no UTF-8."""
    monkeypatch.setattr(zipped, "FRAME_ROWS", 1000)
    monkeypatch.setattr(zipped, "PIECE_BYTES", 64)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("a.csv", "id,name\n" + "".join(f"{i},é\n" for i in range(2500)))
        archive.writestr("b.CSV", ("name,id\n" + "x,1\n" * 100 + "é,2\n").encode("latin-1"))
        archive.writestr("empty.csv", "")
    schema = T.StructType().add("id", "long").add("name", "string")
    frames = list(zipped._unpack(buffer.getvalue(), schema, None))
    assert [len(frame) for frame in frames] == [1000, 1000, 500, 101]
    assert frames[0]["name"][0] == "é" and frames[-1].iloc[-1].tolist() == [2, "é"]


def test_the_greater_latest_gift_decides_between_equal_summaries(spark):
    columns = "summary_type string, family_id long, refreshed_ts timestamp, total_transactions long, total_amount int, first_gift_amount int, first_gift_date date, mrc_amount int, mrc_date date, hpc_amount int, hpc_date date"
    row = lambda amount, day: ("DEV_OVERALL - HOUSEHOLD", 1, datetime(2024, 1, 1), 1, 5, 5, date(2020, 1, 1), amount, date(2020, 1, day), 5, date(2020, 1, 1))
    found = modelling.latest_household_summary(spark.createDataFrame([row(3, 9), row(9, 3)], columns)).first()
    assert found["mrc_amount"] == 9


def test_death_marks_are_joined_without_a_broadcast(spark):
    profiles = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "account_id long, family_id long")
    flags = spark.createDataFrame([(3, attrition.DECEASED_CODE), (1, "OTHER")], "family_id long, flagstd_code string")
    marks = attrition.household_death_marks(profiles, flags)
    assert "BroadcastHashJoin" not in marks._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, marks.collect())) == [(1, 0), (3, 1)]
