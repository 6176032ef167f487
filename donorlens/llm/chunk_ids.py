"""Token ids of whole texts from those of their distinct chunks.

A text can be cut before every space that follows a visible character: no
token of the tokenizers used here reaches over such a cut.  Each distinct chunk
is encoded once, many of them in one call, and remembered for later texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from sentencepiece import SentencePieceProcessor

from donorlens.llm.byte_bpe import SPLIT_PATTERN

#: Characters of the texts that are worked on together, and of the chunks that are remembered.
TOGETHER, REMEMBERED = 2_000_000, 6_000_000
#: Chunks that are encoded in one call.
CHUNKS_PER_CALL = 10_000

_wide_gap = re.compile(r"(?:^|\s) ").search
_cut = re.compile(r"(?<=\S)(?= )").split


def chunks(text: str) -> list[str]:
    """The text's chunks; all but the first are without the space that they begin with."""
    if not _wide_gap(text):
        return text.split(" ")
    first, *rest = _cut(text)
    return [first, *(chunk[1:] for chunk in rest)]


def chunks_after_space(text: str) -> list[str]:
    """The chunks of the text with a space put before it, each without its first space."""
    return text.split(" ") if not _wide_gap(text) else [chunk[1:] for chunk in _cut(f" {text}")]


def slices(batches: Iterable[pa.RecordBatch], text: int, together: int = TOGETHER) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of the batches with about ``together`` characters, and their texts (null: empty)."""
    for batch in batches:
        first, size, texts = 0, 0, []
        for value in batch.column(text):
            texts.append(value.as_py() or "")
            size += len(texts[-1])
            if size >= together:
                yield batch.slice(first, len(texts)), texts
                first, size, texts = first + len(texts), 0, []
        if texts:
            yield batch.slice(first), texts


class Remembered:
    """What ``make`` gives for each distinct chunk (a mapping for a set of them).

    It starts afresh after ``most`` characters.
    """

    def __init__(self, make: Callable[[set[str]], dict], most: int = REMEMBERED):
        self.make, self.most, self.known, self.size = make, most, {}, 0

    def learn(self, texts: Iterable[list[str]]) -> None:
        """Make sure that the chunks of all ``texts`` are in ``known``."""
        if self.size > self.most:
            self.known, self.size = {}, 0
        new = set().union(*texts).difference(self.known)
        self.size += sum(map(len, new))
        self.known.update(self.make(new))


class ChunkIds:
    """A tokenizer's ids for chunks.

    ``encode`` turns a list of texts into lists of ids; ``entries`` are the
    bytes that each id stands for.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], entries: list[bytes]):
        self.encode, self.entries = encode, entries
        self.lengths = np.array([len(entry) for entry in entries])

    def _bytes(self, ids: list[int]) -> bytes:
        return b"".join(map(self.entries.__getitem__, ids))

    def of_chunks(self, new: set[str]) -> tuple[dict[str, bytes], set[str]]:
        """Packed ids (little-endian uint32) of each chunk with a space before it.

        Also returns the chunks whose ids stand for other bytes than their own.
        """
        found, altered = {}, set()
        # White space at the end of a chunk would run into the next one.
        alone = [chunk for chunk in new if not chunk or chunk[-1].isspace()]
        joined = list(new.difference(alone))
        groups = [joined[i : i + CHUNKS_PER_CALL] for i in range(0, len(joined), CHUNKS_PER_CALL)]
        while groups:
            group = groups.pop()
            text = " " + " ".join(group)
            ids = self.encode([text])[0]
            if self._bytes(ids) != text.encode():
                # Find the chunks that the tokenizer changes.
                half = len(group) // 2
                groups += [group[:half], group[half:]] if half else []
                alone += [] if half else group
                continue
            packed = np.array(ids, "<u4").tobytes()
            ends = np.cumsum([len(chunk.encode()) + 1 for chunk in group])
            cuts = [0, *(4 * (np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1)).tolist()]
            found.update(zip(group, (packed[s:e] for s, e in pairwise(cuts)), strict=True))
        # A letter before it keeps each of these from being taken for an empty text.
        for chunk, ids in zip(alone, self.encode([f" x {chunk}" for chunk in alone]) if alone else [], strict=True):
            own = ids[int(np.searchsorted(np.cumsum(self.lengths[ids]), len(" x"))) + 1 :]
            found[chunk] = np.array(own, "<u4").tobytes()
            if self._bytes(own) != f" {chunk}".encode():
                altered.add(chunk)
        return found, altered


def byte_level_entries(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes behind each entry of a byte-level vocabulary, by id.

    Such vocabularies write printable bytes as the characters with their
    codes, and the others, in order, as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(printable))
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    entries = [b""] * (max(vocabulary.values()) + 1)
    for entry, number in vocabulary.items():
        entries[number] = bytes(map(byte_of.__getitem__, entry))
    return entries


def byte_level_ids(description: str) -> ChunkIds:
    """Ids by the byte-level BPE that ``description`` (the JSON of its ``tokenizers`` file) defines.

    Its ids must follow the order of its merges, as a rank file's do.
    """
    model = json.loads(description)["model"]
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"])
    if any(model["vocab"][left + right] != 256 + i for i, (left, right) in enumerate(pairs)):
        raise ValueError("the vocabulary's ids do not follow the order of its merges")
    entries = byte_level_entries({entry: i for entry, i in model["vocab"].items() if i < 256 + len(model["merges"])})
    encoding = tiktoken.Encoding(
        "chunks", pat_str=SPLIT_PATTERN, mergeable_ranks={entry: i for i, entry in enumerate(entries)}, special_tokens={}
    )
    return ChunkIds(lambda texts: list(map(encoding.encode_ordinary, texts)), entries)


def piece_entries(model) -> list[bytes]:
    """The bytes behind each id of a ``sentencepiece`` model; control pieces have none."""
    entries = []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            entries.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            entries.append(b"")
        else:
            entries.append(piece.replace("\u2581", " ").encode())
    return entries


def piece_ids(model: bytes) -> ChunkIds:
    """Ids by a ``sentencepiece`` model that puts a space before each text.

    No piece may hold a space after another character.
    """
    processor = SentencePieceProcessor(model_proto=model)
    entries = piece_entries(processor)
    if any(b" " in entry.lstrip(b" ") for entry in entries):
        raise ValueError("the model has pieces that reach over the space between words")
    return ChunkIds(lambda texts: processor.encode([text[1:] for text in texts], num_threads=1), entries)
