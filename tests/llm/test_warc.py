import gzip

import pytest
from pyspark.sql import functions as F

from donorlens.llm import queries, warc


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: copies long and short, null and odd addresses and bodies."""
    long_body = "<p>repeated body</p>" * 10
    rows = [
        (3, "http://a.example/3", long_body), (1, "http://a.example/1", long_body), (2, None, long_body),
        (4, "http://a.example/ü x\r\nInjected: yes", "short"), (5, "", "short"), (6, "u", None), (7, "u", ""),
        (8, "u", "é" * 49), (9, "u", "é" * 50), (10, "u", "é" * 50), (11, "u", "a\r\n\r\nContent-Length: 5\r\n\r\nb" * 9),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_round_trip_with_revisits(pages, folder, sha):
    index = warc.write_archives(warc.plan_records(pages), folder)
    found = {r["record_id"]: r for r in warc.read_records(index, folder).collect()}
    assert set(found) == set(range(1, 12))
    for page in pages.collect():
        row, body = found[page["page_id"]], (page["html"] or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(body), sha(body))
        assert row["payload"] is None or bytes(row["payload"]) == body
    assert {k: r["refers_to"] for k, r in found.items() if r["record_type"] == "revisit"} == {2: 1, 3: 1, 10: 9}


def test_selected_records_only(pages, folder):
    index = warc.write_archives(warc.plan_records(pages), folder)
    chosen = warc.read_records(index.where(F.col("record_id").isin(4, 11)), folder)
    assert {r["record_id"] for r in chosen.collect()} == {4, 11}
    entry = index.where("record_id = 11").first()
    with open(f"{folder[7:]}/archives/{entry['file']}", "rb") as archive:
        archive.seek(entry["offset"])
        assert warc.parse_record(gzip.decompress(archive.read(entry["length"])))[0] == 11


def test_empty_table(pages, folder):
    index = warc.write_archives(warc.plan_records(pages.limit(0)), folder)
    assert warc.read_records(index, folder).count() == 0


def test_ranges_are_joined_when_close():
    far = 10 * warc.GAP_BYTES
    assert list(warc.coalesce_ranges([(0, 10), (10, 5), (far, 7)])) == [
        (0, 15, [(0, 10), (10, 5)]), (far, 7, [(far, 7)]),
    ]
    assert list(warc.coalesce_ranges([])) == []


def test_every_page_of_a_table(spark, sf01):
    result = queries.page_archives(spark, sf01)
    pages = spark.read.parquet(f"{sf01}/pages.parquet").select(
        "page_id", F.octet_length("html").alias("n"), F.sha2(F.encode("html", "utf-8"), 256).alias("d")
    )
    same = result.join(pages, "page_id").where("payload_bytes = n and payload_digest = d")
    assert same.count() == pages.count() == result.count()


def test_archives_are_read_by_several_tasks(spark, pages, folder, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 200)
    index = warc.write_archives(warc.plan_records(pages).repartition(6, "record_id"), folder)
    records = warc.read_records(index, folder)
    assert records.select(F.spark_partition_id()).distinct().count() > 1
    assert records.count() == pages.count()
