import re

import pytest

from donorlens.llm import queries, source_mix


def test_water_fill_by_hand():
    # 1000 words at weights 1:2:3 ask for 166.7, 333.3 and 500; the last stops at 300.
    assert source_mix.water_fill([500, 400, 100], [1, 2, 3], 3) == pytest.approx([700 / 3, 1400 / 3, 300])
    assert source_mix.water_fill([10, 0], [1, 2], 3) == [10, 0]
    assert source_mix.water_fill([], [], 3) == []


def test_sources_reach_their_targets(spark, sf01):
    rows = queries.document_mix(spark, sf01).toPandas()
    texts = {r["doc_id"]: r for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows["source"] = [texts[i]["source"] for i in rows["doc_id"]]
    assert all(len(re.findall(r"[^\x20\x09-\x0D]+", texts[i]["text"] or "")) == n for i, n in zip(rows["doc_id"], rows["size"]))
    assert (rows["taken"] <= 3 * rows["size"]).all()
    for _, part in rows.groupby("source", dropna=False):
        assert part["size"].sum() == part["source_size"].iloc[0]
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= part["size"].max() / 2 + 1e-6
    assert rows.drop_duplicates("source")["target"].sum() == pytest.approx(rows["size"].sum())
    again = queries.document_mix(spark, sf01).toPandas()
    assert rows.set_index("doc_id")["taken"].to_dict() == again.set_index("doc_id")["taken"].to_dict()


def test_odd_rows_and_repeated_documents(odd_documents):
    mixed = source_mix.mix(odd_documents.withColumnRenamed("n_chars", "target"))
    rows = mixed.collect()
    assert len(rows) == odd_documents.count()
    assert all(r["size"] == 0 for r in rows if not (r["text"] or "").strip())
    assert source_mix.repeat_rows(mixed).count() == sum(r["repeats"] for r in rows)
    assert source_mix.mix(odd_documents.limit(0)).count() == 0
