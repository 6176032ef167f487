import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from donorlens.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_the_tokenizers_ids(spark, odd_documents, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    library.encode_special_tokens = True
    df = odd_documents.withColumn("ids", F.lit("replaced")).unionByName(odd_documents.withColumn("ids", F.lit("again")))
    pieces = packing.token_pieces(df, tokenizer_file, end=2, capacity=64)
    assert set(pieces.columns) == {"doc_id", "lang", "source", "n_chars", "piece", "start", "length", "ids"}
    found: dict[int, list] = {}
    for row in pieces.orderBy("doc_id", "piece").collect():
        found.setdefault(row.doc_id, []).append(row)
    for doc_id, text in odd_documents.select("doc_id", "text").collect():
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        rows = found[doc_id][::2]  # each document is there twice
        assert [i for row in rows for i in np.frombuffer(row.ids, "<u4")] == expected
        assert [row.start for row in rows] == np.cumsum([0, *(row.length for row in rows)])[:-1].tolist()
        assert all(row.length == 64 for row in rows[1:]) and rows[0].length <= 64


def test_sequences_are_full_and_gapless(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 1000)
    rng = np.random.default_rng(0)
    lengths = [*rng.integers(1, 1025, 3000).tolist(), *rng.integers(1, 100, 3000).tolist(), 1024, 1024]
    df = spark.createDataFrame([(i, n, "kept") for i, n in enumerate(lengths)], "id long, length long, offset string")
    placed = packing.pack(df).toPandas()
    assert sorted(placed["id"]) == list(range(len(lengths)))
    for _, group in placed.sort_values("offset").groupby("sequence_id"):
        assert group["offset"].tolist() == np.cumsum([0, *group["length"]])[:-1].tolist()
        assert group["length"].sum() <= 1024
    assert placed["sequence_id"].nunique() <= 1.03 * sum(lengths) / 1024


def test_the_best_fit_is_taken_and_the_fullest_closes(spark):
    sequences = packing.OpenSequences(10, most=2)
    assert [sequences.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [sequences.place(n) for n in (8, 9)] == [(2, 0), (3, 0)]
    assert sequences.place(5) == (4, 0)  # closes sequence 3, with room for 1
    assert sequences.place(1) == (2, 8)
    with pytest.raises(ValueError):
        sequences.place(11)


def test_no_documents(spark, tokenizer_file):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(empty, tokenizer_file, end=2)).collect() == []
