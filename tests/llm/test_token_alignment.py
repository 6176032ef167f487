import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from donorlens.llm import token_alignment
from donorlens.llm.chunk_ids import byte_level_entries, piece_entries


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


#: Made-up texts; the second tokenizer reads the black block as a space, so those have no tokens.
TEXTS = ["wide   gaps\n\n  and \t tabs ", " starts with a space", "a▁b", "▁", "ﬁne <|endoftext|> <s> <0x41>", "it's they've 123,456.78"]


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_shared_offsets(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    at_a, at_b = token_alignment.align_ends(a, b)
    shared = sorted(set(a) & set(b))
    assert [a[i] for i in at_a] == shared and [b[i] for i in at_b] == shared


def test_alignment_equals_comparing_all_bytes(spark, odd_documents, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "KNOWN_LINKS", 20)
    library, processor = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    library.encode_special_tokens = True
    vocabulary = library.get_vocab()
    del vocabulary["<|endoftext|>"]
    entries = byte_level_entries(vocabulary), piece_entries(processor)
    texts = [*(row.text for row in odd_documents.select("text").collect()), *TEXTS]

    expected, kinds = {}, Counter()
    for key, text in enumerate(texts):
        ids = (library.encode(f" {text}", add_special_tokens=False).ids, processor.encode(text)) if text else ([], [])
        if text and any(b"".join(e[i] for i in side) != f" {text}".encode() for e, side in zip(entries, ids, strict=True)):
            ids = [], []
        # The token that owns each byte.
        a, b = (np.repeat(np.arange(len(side)), [len(e[i]) for i in side]) for e, side in zip(entries, ids, strict=True))
        links = [(ids[0][i], ids[1][j]) for i, j in sorted(set(zip(a.tolist(), b.tolist(), strict=True)))]
        kinds.update(links)
        groups, first = [], (0, 0)
        for at in range(len(a)):
            if at + 1 == len(a) or (a[at] != a[at + 1] and b[at] != b[at + 1]):
                sides = (side[s : last[at] + 1] for side, s, last in zip(ids, first, (a, b), strict=True))
                groups.append("|".join(",".join(map(str, side)) for side in sides))
                first = a[at] + 1, b[at] + 1
        expected[key] = len(ids[0]), len(ids[1]), len(groups), ";".join(groups), links
    most = Counter()
    for (_, b), n in kinds.items():
        most[b] = max(most[b], n)

    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("links", F.lit("replaced"))
    aligned = token_alignment.align_texts(df, *files).checkpoint()
    scores = {row.id: row for row in token_alignment.score_links(aligned, "id").collect()}
    assert len(scores) == len(texts)
    for row in aligned.collect():
        *counts, links = expected[row.id]
        assert [row.n_a, row.n_b, row.n_groups, row.groups] == counts
        assert [(link >> 32, link & 0xFFFFFFFF) for link in np.frombuffer(row.links, np.int64).tolist()] == links
        score = scores[row.id]
        assert (score.n_links, score.count_sum) == (len(links), sum(kinds[link] for link in links))
        assert score.n_best == sum(kinds[link] == most[link[1]] for link in links)


def test_no_texts(spark, files):
    aligned = token_alignment.align_texts(spark.createDataFrame([], "id long, text string"), *files)
    assert token_alignment.score_links(aligned, "id").collect() == []
