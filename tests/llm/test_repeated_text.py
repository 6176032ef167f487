import random

import numpy as np
import pytest

from donorlens.llm import repeated_text
from tests.llm.conftest import ODD_TEXTS


def brute_force(texts):
    """What stays of each text when all windows are looked up in order."""
    seen, kept = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        kept[key] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return kept


@pytest.fixture(scope="module")
def texts():
    """Made-up documents with shared passages of about 100 bytes, copies, edits and loops."""
    rng = random.Random(11)
    letters = lambda n: "".join(rng.choices("abcde é", k=n))
    passages = [letters(n) for n in (60, 99, 100, 101, 130, 400)]
    found = {}
    for i in range(120):
        parts = [letters(rng.randint(0, 150)) for _ in range(3)]
        for passage in rng.sample(passages, rng.randint(0, 3)):
            at = rng.randint(0, 20)
            parts.insert(rng.randrange(4), passage[at:] if rng.random() < 0.5 else passage)
        found[3 * i] = "".join(parts)
    for i in range(12):
        copy = list(found[3 * i])
        if i % 2 and copy:
            copy[len(copy) // 2] = "#"
        found[3 * i + 1] = "".join(copy)
    found |= {1000 + i: t for i, t in enumerate([*ODD_TEXTS, "ab" * 400, "z" * 99, "z" * 100, "z" * 101])}
    return found


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_kept_bytes_equal_brute_force(spark, texts, broadcast_bytes):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    try:
        rows = repeated_text.remove_repeats(df).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == brute_force(texts)
    for row in rows:
        size = len((texts[row["doc_id"]] or "").encode())
        assert size - sum(s["end"] - s["start"] for s in row["removed"]) == len(row["kept"])
        assert all(a["end"] < b["start"] for a, b in zip(row["removed"], row["removed"][1:]))


def test_whole_characters(spark):
    """Two made-up texts that share bytes from the middle of a character on."""
    body = " ".join(map(str, range(60)))
    rows = [(1, "é" + body + "é"), (2, "\u0169" + body + "\u00e8")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"]: bytes(r["kept"]) for r in repeated_text.remove_repeats(df, whole_characters=True).collect()}
    assert kept == {1: rows[0][1].encode(), 2: b""}


def test_long_texts_are_handled_in_chunks(monkeypatch):
    data = "".join(random.Random(2).choices("abcd", k=5000)).encode()
    whole = repeated_text.sample_positions(data)
    monkeypatch.setattr(repeated_text, "_CHUNK", 700)
    parts = repeated_text.sample_positions(data)
    for _, _, start, end, _ in (whole, parts):
        assert start[0] == 0 and end[-1] == 5000 and (start[1:] == end[:-1] - 99).all()


def test_empty_table(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
