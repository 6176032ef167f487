import random

import numpy as np
import tiktoken

from donorlens.llm import byte_bpe


def reference(entries):
    ranks = {entry: rank for rank, entry in enumerate(entries)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_public_tokenizer_and_decode_to_the_text(spark, odd_documents, rank_file):
    vocabulary = byte_bpe.load_vocabulary(spark, rank_file)
    encoded = byte_bpe.encode(odd_documents.withColumnRenamed("n_chars", "ids"), vocabulary)
    rows = byte_bpe.decode(encoded, vocabulary).collect()
    expected = reference(vocabulary.value.entries)
    assert len(rows) == odd_documents.count()
    for row in rows:
        text = row["text"] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_runs_of_white_space_split_as_in_the_public_tokenizer(rank_file):
    with open(rank_file, "rb") as lines:
        coder = byte_bpe.ByteBpe(byte_bpe.PerfectHash(byte_bpe.read_ranks(lines.readlines())))
    expected = reference(coder.entries)
    chars = [" ", " ", "  ", "\t", "\n", "\x1c", "\x85", "\xa0", "a", "é", "'s", "²", "😀", "-", "漢"]
    rng = random.Random(7)
    for _ in range(3000):
        text = "".join(rng.choices(chars, k=rng.randint(0, 9)))
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == expected.encode_ordinary(text)


def test_perfect_hash_fills_every_slot_and_knows_strangers():
    entries = [f"entry {i}".encode() for i in range(1000)]
    table = byte_bpe.PerfectHash(entries)
    assert sorted(table.slots) == list(range(1000))
    assert [table.rank(e) for e in entries] == list(range(1000))
    assert table.rank(b"absent") is None and byte_bpe.PerfectHash([]).rank(b"x") is None


def test_empty_table(spark, odd_documents, rank_file):
    vocabulary = byte_bpe.load_vocabulary(spark, rank_file)
    assert byte_bpe.encode(odd_documents.limit(0), vocabulary).count() == 0
