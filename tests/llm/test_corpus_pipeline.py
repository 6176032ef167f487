import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_in_order(spark, sf001):
    documents = docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001).checkpoint()
        counts[name] = docs.count()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.schema.simpleString() == documents.schema.simpleString()
    assert documents.count() >= counts["known_language"] >= counts["one_of_each_group"] >= counts["repeated_passages"] > 0
    assert counts["weighted_mix"] == counts["token_ids"] > 0


def test_odd_and_empty_tables_pass_through(spark, odd_documents):
    for docs in (odd_documents, odd_documents.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, "").checkpoint()


def test_further_columns_and_repeated_ids(spark):
    """Made-up documents: two texts share an id, one is there twice, one repeats a passage."""
    words = [f"the of and house {i} garden{i} river{i} is was" for i in range(40)]
    one, two, three = " ".join(words[:12]), " ".join(words[12:24]), " ".join(words[24:36])
    rows = [(1, one), (1, two), (2, one), (2, one), (3, f"{three} {' '.join(words[:6])}"), (None, " ".join(words[36:]))]
    docs = spark.createDataFrame(
        [(i, text, "en", "s", len(text), "a", "b", 7, "c", "d") for i, text in rows],
        "doc_id long, text string, lang string, source string, n_chars long, removed string, kept string, size int, end string, whole string",
    )
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["one_of_each_group"](spark, docs, "").checkpoint()
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 9, r.text) for r in kept.collect()) == sorted((i or 9, text) for i, text in [*rows[:2], *rows[4:]])
    cleaned = {(r.doc_id, r.text[:20]): r for r in stages["repeated_passages"](spark, docs, "").collect()}
    assert cleaned[1, one[:20]].text == one and cleaned[1, two[:20]].text == two
    assert not any(i == 2 for i, _ in cleaned)
    passage = cleaned[3, three[:20]].text
    assert len(three) <= len(passage) < len(three) + 5
    mixed = stages["weighted_mix"](spark, docs, "").collect()
    assert len(mixed) == len(rows) and {(r.removed, r.kept, r.size, r.end, r.whole) for r in mixed} == {("a", "b", 7, "c", "d")}
