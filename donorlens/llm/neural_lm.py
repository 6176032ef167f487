"""Scoring texts with a log-bilinear language model.

The model predicts units from the few before them.  Frequent words are units
of their own, and there are more of them the more words the corpus has; all
other words fall into CLASSES units by their last letters.  The model's
representation of the next unit is a weighted sum of those of the units before.
Units are dealt into groups by how frequent they are: a unit's probability is
its group's times its own within the group, so it is normalised over all units
at the cost of few.  Both probabilities are learnt by noise-contrastive
estimation: telling what follows from noise drawn by share, which needs no sums
over all units.  The model learns on every partition of the corpus at once;
partitions' weights are averaged after each pass.  A word's share of its class
follows its count in the whole corpus.

Words are known by 64-bit hashes.  Counts of the most frequent ones are sent
to every task, at most KNOWN_WORDS of them; rarer words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.hashing import RunningHash, mix
from donorlens.llm.pinning import pin
from donorlens.llm.row_numbers import for_each_row
from donorlens.sources.storage import checkpoint_root

#: Units that words without one of their own share.
CLASSES = 128
#: Words with units of their own: this power of the number of distinct words.  It
#: is below 1 so that the weights of all tasks stay small beside the texts.
LEAST_WORDS, WORDS_POWER = 128, 2 / 3
SIZE, CONTEXT = 16, 5
KNOWN_WORDS = 1 << 20
#: Added to the count of every word, and once for all unknown ones.
SMOOTHING = 0.1
#: Damps the first steps of a weight.
FIRST_SQUARE = 1.0
PASSES, BATCH, RATE = 1, 4096, 0.14
#: Noise units and groups that each position is told from.
NOISE = 4
#: Positions that are shuffled together; only bounds memory.
CHUNK = 1 << 18
#: Positions that are scored together; only bounds memory.
SCORED = 1 << 14
#: Runs of up to so many rows are added up row by row for all of them at once.
SHORT_RUN = 4
#: Rows of weights that are averaged together.
BLOCK = 512
END = np.uint64(0x9E3779B97F4A7C15)
#: The class of a word by its last two bytes.
CLASS_OF = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(CLASSES)).astype(np.uint8)


def words_and_endings(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and class of each lower-cased word and of the end of the text."""
    joined = b" ".join((text or b"").lower().split())
    if not joined:
        return np.array([END]), np.array([0])
    codes = np.frombuffer(joined, np.uint8)
    gaps = np.flatnonzero(codes == 32)
    start, end = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(codes)]))
    last = codes[end - 1].astype(np.int64)
    ending = CLASS_OF[last << 8 | np.where(end - start > 1, codes[end - 2], 0)].astype(np.int64)
    return np.append(RunningHash(joined).spans(start, end), END), np.append(ending, 0)


@dataclass
class Counts:
    """Corpus counts; ``words`` and ``known`` are sorted by hash."""

    tokens: int
    distinct: int
    top: np.ndarray  # hashes of the words with units of their own, sorted
    words: np.ndarray
    known: np.ndarray  # counts of ``words``
    unit_tokens: np.ndarray  # first the units of ``top``, then the classes
    unit_words: np.ndarray

    def units(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.top):
            return endings
        at = np.minimum(np.searchsorted(self.top, words), len(self.top) - 1)
        return np.where(self.top[at] == words, at, len(self.top) + endings)

    def look_up(self, words: np.ndarray) -> np.ndarray:
        """Counts of ``words``, -1 where they are not at hand."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.known[at], -1)


def _log_softmax_at(scores: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log of the share of line ``own`` in each column."""
    scores -= scores.max(0)
    at = scores[own, np.arange(len(own))]
    return at - np.log(np.exp(scores, out=scores).sum(0))


def _noise_share(surplus: np.ndarray) -> np.ndarray:
    """The share of noise among what looks like this."""
    surplus = np.tanh(np.multiply(surplus, 0.5, dtype=np.float32))
    surplus *= 0.5
    surplus += 0.5
    return surplus


def _add_runs(values: np.ndarray, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows ``values[order]`` from each place in ``first`` to the next.

    Most runs are short, and numpy's reduceat takes as long for them as for long ones.
    """
    sizes = np.diff(first, append=len(order))
    sums = values.take(order[first], 0)
    short = np.flatnonzero((sizes > 1) & (sizes <= SHORT_RUN))
    for i in range(1, SHORT_RUN):
        short = short[sizes[short] > i]
        sums[short] += values.take(order[first[short] + i], 0)
    long = sizes > SHORT_RUN
    if long.any():
        starts = np.cumsum(sizes[long]) - sizes[long]
        sums[long] = np.add.reduceat(values.take(order[np.repeat(long, sizes)], 0), starts)
    return sums


@dataclass
class LogBilinear:
    """Units are kept by falling share, so that each group's stand together."""

    shares: np.ndarray  # of each unit in the corpus, above 0
    parts: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        self.shares = self.shares / self.shares.sum()
        n, order = len(self.shares), np.argsort(-self.shares, kind="stable")
        self.place = np.empty(n, np.int64)
        self.place[order] = np.arange(n)
        # Groups of frequent units are small, which keeps the mean cost low.
        reach = np.cumsum(np.sqrt(self.shares[order]))
        number = (reach / reach[-1] * np.ceil(np.sqrt(n) / 2) * (1 - 1e-9)).astype(int)
        self.first = np.append(np.flatnonzero(np.diff(number, prepend=-1)), n)
        self.group = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        self.sorted_shares = self.shares[order]
        of_groups = np.add.reduceat(self.sorted_shares, self.first[:-1])
        within = self.sorted_shares / of_groups[self.group]
        #: Log of how much noise there is of each group, and of each unit in its group.
        self.noise = {name: np.log(NOISE * x).astype(np.float32) for name, x in (("groups", of_groups), ("next", within))}
        self.through = np.append(0, np.cumsum(self.sorted_shares))
        self.parts = self.parts or self._start()
        self.squares = {name: np.full_like(values, FIRST_SQUARE) for name, values in self.parts.items()}
        #: How many positions each row has learnt from.
        self.learnt = {name: np.zeros(len(values), np.float32) for name, values in self.parts.items()}

    def _start(self) -> dict[str, np.ndarray]:
        """Weights that predict every unit by its share, whatever the context."""
        rng = np.random.default_rng(0)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        parts = {
            "before": small(len(self.shares) + 1, SIZE),  # the last row stands before the text
            "weights": np.full((CONTEXT, SIZE), 1 / CONTEXT, np.float32),
            "groups": small(len(self.first) - 1, SIZE + 1),  # the last column is added whatever the context
            "next": small(len(self.shares), SIZE + 1),
        }
        for name, noise in self.noise.items():
            parts[name][:, SIZE] = noise - np.log(NOISE)
        return parts

    def _predicted(self, before: np.ndarray) -> np.ndarray:
        predicted = np.ones((len(before), SIZE + 1), np.float32)
        np.einsum("ncs,cs->ns", before, self.parts["weights"], out=predicted[:, :SIZE])
        return predicted

    def _by_group(self, places: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """For each group among the sorted ``places``: where it is there, and its units."""
        bounds = np.searchsorted(places, self.first)
        for g in np.flatnonzero(np.diff(bounds)):
            yield slice(bounds[g], bounds[g + 1]), slice(self.first[g], self.first[g + 1])

    def _step(self, name: str, rows: slice | np.ndarray, gradient: np.ndarray, times: int | np.ndarray) -> None:
        seen = gradient * gradient
        seen += self.squares[name][rows]
        self.squares[name][rows] = seen
        np.sqrt(seen, out=seen)
        np.divide(gradient, seen, out=seen)
        seen *= RATE
        self.parts[name][rows] -= seen
        self.learnt[name][rows] += times

    def _step_each(self, name: str, rows: np.ndarray, gradients: np.ndarray, times: np.ndarray | None = None) -> None:
        """One step of each of ``rows``, which may repeat; each stands for one position, or for ``times``."""
        order = np.argsort(rows)
        rows = rows[order]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        positions = np.diff(first, append=len(rows)) if times is None else np.add.reduceat(times[order], first)
        self._step(name, rows[first], _add_runs(gradients, order, first), positions)

    def _draw(self, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """NOISE units of every group, and NOISE groups, by share."""
        start, end = self.through[self.first[:-1], None], self.through[self.first[1:], None]
        units = np.searchsorted(self.through, start + rng.random((len(start), NOISE)) * (end - start), side="right") - 1
        units = np.clip(units, self.first[:-1, None], self.first[1:, None] - 1)
        any_units = np.searchsorted(self.through, rng.random(NOISE) * self.through[-1], side="right") - 1
        return units, self.group[np.minimum(any_units, len(self.group) - 1)]

    def learn(self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator) -> None:
        """One step of telling ``targets`` from noise, drawn by share and shared by the batch.

        Groups are told from NOISE other ones, and units from NOISE of their group.
        """
        places = self.place[targets]
        order = np.argsort(places)
        places, contexts = places[order], contexts[order]
        before = self.parts["before"].take(contexts, 0)
        predicted = self._predicted(before)

        # Errors are shares of noise, less 1 for what is data.
        values = self.parts["next"].take(places, 0)
        error = _noise_share(np.einsum("ns,ns->n", predicted, values) - self.noise["next"][places])[:, None] - 1
        back = error * values
        first = np.flatnonzero(np.diff(places, prepend=-1))
        own_units = places[first], _add_runs(error * predicted, np.arange(len(places)), first), np.diff(first, append=len(places))

        # Positions of one group stand together and meet the same rows: their group's and its noise.
        units, others = self._draw(rng)
        bounds = np.searchsorted(places, self.first)
        sizes = np.diff(bounds)
        here = np.flatnonzero(sizes)
        rows = np.concatenate((self.parts["groups"][:, None], self.parts["next"][units]), 1)
        offsets = np.concatenate((self.noise["groups"][:, None], self.noise["next"][units]), 1)
        gradients = np.empty_like(rows)
        parts = [(g, slice(bounds[g], bounds[g + 1])) for g in here.tolist()]
        error = np.empty((len(places), 1 + NOISE), np.float32)
        for g, at in parts:
            np.matmul(predicted[at], rows[g].T, out=error[at])
        error = _noise_share(error - np.repeat(offsets, sizes, 0))
        error[:, 0] -= 1
        to_predicted = np.empty_like(back)
        for g, at in parts:
            np.matmul(error[at], rows[g], out=to_predicted[at])
            np.matmul(error[at].T, predicted[at], out=gradients[g])
        back += to_predicted
        values = self.parts["groups"][others]
        error = _noise_share(predicted @ values.T - self.noise["groups"][others])
        back += error @ values

        self._step("next", *own_units)
        self._step_each("next", units[here].ravel(), gradients[here, 1:].reshape(-1, SIZE + 1), np.repeat(sizes[here], NOISE))
        self._step_each(
            "groups", np.append(here, others), np.concatenate((gradients[here, 0], error.T @ predicted)),
            np.append(sizes[here], np.full(NOISE, len(places))),
        )
        back = back[:, :SIZE]
        # Each context's weights stand on a diagonal: one product instead of many short ones.
        spread = (np.eye(SIZE, dtype=np.float32)[:, None] * self.parts["weights"]).reshape(SIZE, -1)
        to_before = (back @ spread).reshape(-1, SIZE)
        self._step("weights", slice(None), np.einsum("ncs,ns->cs", before, back), len(places))
        self._step_each("before", contexts.ravel(), to_before)

    def log_probabilities(self, units: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Natural log of each unit's probability, normalised over all units."""
        out = np.empty(len(units))
        for i in range(0, len(units), SCORED):
            places = self.place[units[i : i + SCORED]]
            order = np.argsort(places)
            places = places[order]
            predicted = self._predicted(self.parts["before"].take(contexts[i : i + SCORED][order], 0))
            logs = _log_softmax_at(self.parts["groups"] @ predicted.T, self.group[places])
            for at, group in self._by_group(places):
                logs[at] += _log_softmax_at(self.parts["next"][group] @ predicted[at].T, places[at] - group.start)
            out[i + order] = logs
        return out


def _contexts(texts: list[np.ndarray], start: int) -> np.ndarray:
    """The CONTEXT units before each position of all ``texts``; ``start`` stands before each text."""
    before = np.full(CONTEXT, start, np.int32)
    padded = np.concatenate([part for units in texts for part in (before, units)], dtype=np.int32, casting="same_kind")
    lengths = np.array([len(units) for units in texts])
    at = np.arange(lengths.sum()) + np.repeat(np.arange(len(texts)) * CONTEXT, lengths)
    return np.lib.stride_tricks.sliding_window_view(padded, CONTEXT)[at]


def positions(batches: Iterator[pa.RecordBatch], counts: Counts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Contexts and next units of every position in the texts, about CHUNK at a time."""
    targets, size = [], 0
    for batch in batches:
        for text in batch.column(1):
            targets.append(counts.units(*words_and_endings(text.as_py())))
            size += len(targets[-1])
            if size >= CHUNK:
                yield _contexts(targets, len(counts.unit_tokens)), np.concatenate(targets)
                targets, size = [], 0
    if targets:
        yield _contexts(targets, len(counts.unit_tokens)), np.concatenate(targets)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [words_and_endings(text.as_py()) for text in batch.column(1)]
        if found:
            words, first, counts = np.unique(np.concatenate([w for w, _ in found]), return_index=True, return_counts=True)
            endings = np.concatenate([e for _, e in found])[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(endings, pa.int32()), pa.array(counts)], ["word", "ending", "n"]
            )


def count_words(rows: DataFrame) -> tuple[DataFrame, Counts]:
    """Every word's count, and the figures that all tasks need."""
    table = (
        rows.mapInArrow(_count, "word long, ending int, n long").groupBy("word")
        .agg(F.first("ending").alias("ending"), F.sum("n").alias("n")).transform(pin)
    )
    by_ending = table.groupBy("ending").agg(F.count("*").alias("words"), F.sum("n").alias("n")).toPandas()
    tokens, distinct = int(by_ending["n"].sum()), int(by_ending["words"].sum())
    # No more than KNOWN_WORDS words can have this share of all tokens.
    frequent = table.where(F.col("n") * KNOWN_WORDS >= tokens).toPandas()
    frequent["hash"] = frequent["word"].to_numpy(np.int64).view(np.uint64)
    own = max(LEAST_WORDS, round(distinct**WORDS_POWER))
    top = frequent.sort_values(["n", "hash"], ascending=[False, True]).head(own).sort_values("hash")
    frequent = frequent.sort_values("hash")
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    class_tokens[by_ending["ending"]], class_words[by_ending["ending"]] = by_ending["n"], by_ending["words"]
    np.subtract.at(class_tokens, top["ending"].to_numpy(int), top["n"].to_numpy())
    np.subtract.at(class_words, top["ending"].to_numpy(int), 1)
    return table, Counts(
        tokens, distinct, top["hash"].to_numpy(), frequent["hash"].to_numpy(), frequent["n"].to_numpy(),
        np.append(top["n"].to_numpy(float), class_tokens), np.append(np.ones(len(top)), class_words),
    )


def _add_up(tasks: pa.Table) -> pa.Table:
    """Add up what tasks have learnt about one block of weights."""
    learnt, total = 0.0, 0.0
    for a, b in zip(tasks["learnt"], tasks["total"], strict=True):
        learnt = learnt + np.frombuffer(a.as_py(), np.float32).astype(float)
        total = total + np.frombuffer(b.as_py(), np.float32).astype(float)
    return pa.table({"name": tasks["name"][:1], "first": tasks["first"][:1], "learnt": [learnt.tobytes()], "total": [total.tobytes()]})


def train(rows: DataFrame, counts: Counts) -> LogBilinear:
    """Learn from all of ``rows`` (id, text); each pass starts from the average of the last."""
    model = LogBilinear(counts.unit_tokens + 1)
    context = rows.sparkSession.sparkContext
    schema = "name string, first long, learnt binary, total binary"
    for number in range(PASSES):
        shared = context.broadcast((counts, model.shares, model.parts))

        def learn(batches: Iterator[pa.RecordBatch], number=number, shared=shared) -> Iterator[pa.RecordBatch]:
            known, shares, parts = shared.value
            own = LogBilinear(shares, {name: values.copy() for name, values in parts.items()})
            rng = np.random.default_rng(number)
            for contexts, targets in positions(batches, known):
                for at in np.array_split(rng.permutation(len(targets)), -(-len(targets) // BATCH)):
                    own.learn(contexts[at], targets[at], rng)
            for name, values in own.parts.items():
                learnt = own.learnt[name]
                total = values * learnt[:, None]
                first = [i for i in range(0, len(values), BLOCK) if learnt[i : i + BLOCK].any()]
                if first:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(first)), pa.array(first),
                         *(pa.array([x[i : i + BLOCK].tobytes() for i in first], pa.binary()) for x in (learnt, total))],
                        ["name", "first", "learnt", "total"])

        for row in rows.mapInArrow(learn, schema).groupBy("name", "first").applyInArrow(_add_up, schema).toLocalIterator():
            learnt = np.frombuffer(row["learnt"])
            total = np.frombuffer(row["total"]).reshape(len(learnt), -1)
            seen = np.flatnonzero(learnt)
            model.parts[row["name"]][row["first"] + seen] = total[seen] / learnt[seen, None]
        shared.unpersist()
    return model


@for_each_row
def score(df: DataFrame, is_training: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text with a model learnt from the ``is_training`` rows.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (those that
    the training rows have), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word counts alone) and ``score`` (by the model).  A
    null text counts as empty.  Without training rows every word is unknown.
    Keys are integers; rows with equal keys stay apart.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary"), is_training)
    training = rows.where(is_training).drop(is_training)
    table, counts = count_words(training)
    shared = df.sparkSession.sparkContext.broadcast((counts, train(training, counts)))
    schema = "id long, word long, times long, tokens long, known long, count_logs double, class_logs double"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value
        # What a word's count is divided by, for words that share a class.
        total = np.log10(known.unit_tokens + SMOOTHING * (known.unit_words + 1))
        waiting, size = [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words, endings = words_and_endings(text.as_py())
                waiting.append((key, words, known.units(words, endings)))
                size += len(words)
                if size >= CHUNK:
                    yield _stack(measured(waiting, known, model, total))
                    waiting, size = [], 0
        if waiting:
            yield _stack(measured(waiting, known, model, total))

    def measured(texts: list[tuple], known: Counts, model: LogBilinear, total: np.ndarray) -> list[tuple]:
        contexts = _contexts([units for _, _, units in texts], len(total))
        logs = model.log_probabilities(np.concatenate([units for _, _, units in texts]), contexts)
        first = np.cumsum([0, *(len(units) for _, _, units in texts[:-1])])
        found = []
        for (key, words, units), by_model in zip(texts, np.add.reduceat(logs, first) / np.log(10), strict=True):
            own_unit = units < len(known.top)
            n = known.unit_tokens[units]
            n[~own_unit] = known.look_up(words[~own_unit])
            here, logs = n >= 0, np.log10(np.maximum(n, 0) + SMOOTHING)
            by_model -= total[units[~own_unit]].sum() + logs[here & own_unit].sum()
            rare, times = np.unique(words[~here], return_counts=True)
            # The text's own row has a word that no join finds, and no times.
            own = mix(np.array([key], np.int64).view(np.uint64))
            found.append((key, np.append(own, rare).view(np.int64), np.append(0, times),
                          len(words), here.sum(), logs[here].sum(), by_model))
        return found

    def _stack(found: list[tuple]) -> pa.RecordBatch:
        lengths = [len(f[1]) for f in found]
        first = np.cumsum([0, *lengths[:-1]]) if found else np.empty(0, int)
        size = sum(lengths)
        columns = [np.repeat(np.array([f[0] for f in found], np.int64), lengths)]
        columns += [np.concatenate([f[at] for f in found] or [np.empty(0, np.int64)]) for at in (1, 2)]
        for at, kind in ((3, np.int64), (4, np.int64), (5, float), (6, float)):
            column = np.zeros(size, kind)
            column[first] = [f[at] for f in found]
            columns.append(column)
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), [c.split()[0] for c in schema.split(", ")])

    rare = table.where(F.col("n") * KNOWN_WORDS < counts.tokens).select("word", "n")
    measured = rows.drop(is_training).mapInArrow(measure, schema).join(rare, "word", "left")
    n = F.coalesce("n", F.lit(0))
    sums = measured.groupBy("id").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("count_logs") + F.col("times") * F.log10(n + SMOOTHING)).alias("count_logs"),
        F.sum("class_logs").alias("class_logs"),
    )
    per_token = float(np.log10(counts.tokens + SMOOTHING * (counts.distinct + 1)))
    return sums.select(
        F.col("id").alias(key), "n_tokens", "n_known", F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("count_logs") - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("count_logs") + F.col("class_logs")).alias("score"),
    )
