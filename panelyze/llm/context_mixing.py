"""Language-model scores by logistic mixing of context predictors.

A text is coded as its lower-case words, byte by byte and bit by bit, with an
end mark after each word and one after the text.  Several predictors give the
chance of the next bit from counts over the running text of all training
documents.  Their hashed contexts are the last two, three or five bytes, and the
word so far after the previous word or the previous two.  A gated set of weights
mixes them in the logistic domain, and an adaptive table refines the mix.  Both
are learned online in every chunk of documents: a bit is predicted without its
own count.  The chunks' weights and tables are averaged.

Words seen in training also have their own share, by group of documents.  A
document's score is a mixture over the groups and over how much the running
text's prediction counts beside those shares.  Chunks report their distinct
words; counts go back to the chunks, which score their documents.

Defined results: a NULL or empty text is one end token; rows without an id are
held out of training; repeated rows count and score as often as they occur.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelyze.llm.chunks import pack_chunks, unpack
from panelyze.session import materialize

_PREDICTORS = 5
_SLOTS = 1 << 21  # per predictor: the model's size does not grow with the corpus
_PLACES = 8
_STEPS = 33
_END = 0x20
_LEAD = 5  # empty bytes before each text, as many as the longest context of bytes
_BLOCK = 1 << 17

_GROUPS = 4
_COUNTS = [f"c{i}" for i in range(_GROUPS)]

_WORD_SCHEMA = "word binary, chunk long, " + ", ".join(f"{c} long" for c in _COUNTS)
_RESULT_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, "
                  "train_tokens long, base_score double, score double, n_bytes long, bits_per_byte double")


_SLICES = 64
_PRIOR = 0.2
_DISCOUNT = 0.75
_BLENDS = (0.0, 0.5, 0.9)  # weights of the running text's prediction beside the words' shares


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def refine(table: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Average mixed predictions with the adaptive table, read between its grid
    points; also each prediction's nearest point."""
    place = (np.clip(mixed, -7.999, 7.999) + 8) * ((_STEPS - 1) / 16)
    low = place.astype(np.int32)
    part = place - low
    return (table[low] * (1 - part) + table[low + 1] * part + _squash(mixed)) / 2, low + (part > 0.5)


def blocks(texts: list[bytes], size: int = _BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``size`` bytes each."""
    first = held = 0
    for i, text in enumerate(texts):
        held += len(text) + _LEAD + 2
        if held >= size:
            yield first, i + 1
            first, held = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _scatter(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x2C9277B5)
    return x ^ (x >> np.uint32(13))


class Running:
    """Texts of space-separated words in reading order, with every byte's contexts.

    Texts do not see each other: each begins after empty bytes and without previous words.
    """

    def __init__(self, texts: list[bytes]):
        gap = bytes(_LEAD)
        parts = [gap + (t + b"  " if t else b" ") for t in texts]
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        heads = np.cumsum(sizes) - sizes
        ends = np.flatnonzero(self.data == _END)
        self.n_words = np.searchsorted(ends, heads + sizes) - np.searchsorted(ends, heads)
        first = np.cumsum(self.n_words) - self.n_words
        starts = np.append(0, ends[:-1] + 1)
        starts[first] += _LEAD
        self.words = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
        place = np.arange(len(self.data)) - starts[self.words]
        self.places = np.where(place < 0, _PLACES, np.minimum(place, _PLACES - 1)).astype(np.uint8)
        # A word's beginning up to any byte, hashed by differences of one running sum.
        symbols = self.data.astype(np.uint32)
        power = np.cumprod(np.full(len(symbols), 0x9E3779B3, np.uint32), dtype=np.uint32)
        inverse = np.cumprod(np.full(len(symbols), pow(0x9E3779B3, -1, 1 << 32), np.uint32), dtype=np.uint32)
        total = np.cumsum((symbols + np.uint32(1)) * power, dtype=np.uint32)
        total = np.append(np.uint32(0), total[:-1])
        begun = (total - total[starts][self.words]) * inverse[starts][self.words]
        whole = _scatter(begun[ends]) | np.uint32(1)
        previous, earlier = np.zeros(len(ends) + 2, np.uint32), np.zeros(len(ends) + 2, np.uint32)
        previous[1:-1], earlier[2:] = whole, whole
        previous[first] = earlier[first] = earlier[first + 1] = 0
        back = [np.append(np.zeros(k, np.uint32), symbols[:-k]) for k in range(1, _LEAD + 1)]
        two = back[0] | back[1] << np.uint32(8)
        three = two | back[2] << np.uint32(16)
        five = _scatter(three | back[3] << np.uint32(24)) + back[4]
        after_one = _scatter(begun) + previous[self.words]
        after_two = _scatter(after_one) + earlier[self.words]
        self.contexts = np.stack([_scatter(c) for c in (two, three, five, after_one, after_two)])

    def halves(self, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The upper and lower four bits of the bytes ``at``, and each predictor's 16 slots for them."""
        contexts, symbols = self.contexts[:, at], self.data[at]
        for half in (symbols >> 4, symbols & 15):
            yield half, (((contexts * np.uint32(0x85EBCA6B)) >> np.uint32(15)) << np.uint32(4)).astype(np.intp)
            contexts = _scatter(contexts + half + np.uint32(1))

    def bits(self) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """(words, gate, bit, slots) of all bytes with the same place in their word."""
        for place in range(_PLACES):
            at = np.flatnonzero(self.places == place)
            if not len(at):
                continue
            words = self.words[at]
            for lower, (half, slots) in enumerate(self.halves(at)):
                node = np.ones(len(at), np.intp)
                for i in range(4):
                    bit = (half >> (3 - i)) & 1
                    yield words, place * 8 + lower * 4 + i, bit, slots + node
                    node = node * 2 + bit


def count_bits(texts: list[bytes], total: np.ndarray | None = None) -> np.ndarray:
    """How often each half byte followed each predictor's context (predictors x slots), added to ``total``."""
    if total is None:
        total = np.zeros((_PREDICTORS, _SLOTS), np.uint32)
    for first, last in blocks(texts, 8 * _BLOCK):
        running = Running(texts[first:last])
        for half, slots in running.halves(np.flatnonzero(running.places < _PLACES)):
            for own, slot in zip(total, slots, strict=True):
                own += np.bincount(slot + half, minlength=_SLOTS).astype(np.uint32)
    return total


def log_odds(counts: np.ndarray, seen: int | None = None) -> np.ndarray:
    """Log-odds of a 1 per predictor and slot; ``seen`` is a bit to leave out of its own count."""
    out = np.zeros(counts.shape, np.float32)
    for own, held in zip(out, counts, strict=True):
        nodes, width = own.reshape(-1, 16), 16
        held = held.reshape(-1, 16).astype(np.float32)
        while width > 1:
            zeros, ones = held[:, ::2], held[:, 1::2]
            nodes[:, width // 2:width] = np.log((np.maximum(ones - (seen == 1), 0) + _PRIOR)
                                                / (np.maximum(zeros - (seen == 0), 0) + _PRIOR))
            held, width = zeros + ones, width // 2
    return out


@dataclass
class Mixer:
    """Counts of every predictor, mixing weights per gate, and the refining table."""

    counts: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    @classmethod
    def fresh(cls, counts: np.ndarray) -> Mixer:
        gates = _PLACES * 8
        return cls(counts, np.tile(np.append(np.full(_PREDICTORS, 0.3), 0.0), (gates, 1)),
                   np.tile(_squash(np.linspace(-8, 8, _STEPS)), (gates, 1)))

    def learn(self, texts: list[bytes], odds: np.ndarray, rate: float = 0.05) -> None:
        """Adapt weights and table to training texts, in order, a block at a time.

        ``odds`` holds the log-odds without a seen 0 and without a seen 1.
        """
        past = np.full(self.weights.shape, 1.0)
        for first, last in blocks(texts):
            for _, gate, bit, slots in Running(texts[first:last]).bits():
                x = np.ones((_PREDICTORS + 1, len(bit)), np.float32)
                shifted = bit * np.intp(_SLOTS)
                for i, slot in enumerate(slots):
                    x[i] = odds[i].take(slot + shifted)
                mixed = self.weights[gate].astype(np.float32) @ x
                _, near = refine(self.refined[gate], mixed)
                hits = np.bincount(near, minlength=_STEPS)
                self.refined[gate] += (np.bincount(near, bit, minlength=_STEPS) - hits * self.refined[gate]) / (hits + 50)
                slope = x @ (bit - _squash(mixed)).astype(np.float32)
                # Steps shrink with each weight's own past slopes.
                past[gate] += slope.astype(np.float64) ** 2
                self.weights[gate] += rate * slope / np.sqrt(past[gate])

    def frozen(self) -> Scorer:
        return Scorer(log_odds(self.counts), self.weights.astype(np.float32), self.refined.astype(np.float32))


@dataclass
class Scorer:
    """A trained mixer with each slot's log-odds computed once."""

    odds: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The log-probability of every word after the ones before it, and the number of words per text.

        The end of a text is its last word.
        """
        running = Running(texts)
        out = np.zeros(int(running.n_words.sum()))
        for words, gate, bit, slots in running.bits():
            weights = self.weights[gate]
            mixed = np.full(len(bit), weights[-1], np.float32)
            for odds, weight, slot in zip(self.odds, weights, slots, strict=False):
                mixed += weight * odds.take(slot)
            chance, _ = refine(self.refined[gate], mixed)
            out += np.bincount(words, np.log(np.clip(np.where(bit == 1, chance, 1 - chance), 1e-6, None)), len(out))
        return out, running.n_words

    def score(self, texts: list[bytes]) -> np.ndarray:
        """log10 of each text's probability, its end included."""
        found, sizes = self.words(texts)
        return np.add.reduceat(found, np.cumsum(sizes) - sizes) / math.log(10)


def backed_off(c: np.ndarray, other: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """Log-probability of words counted ``c`` times among ``total``: their share, a
    little discounted, plus the discounted mass times another estimate, given as a logarithm."""
    if not total:
        return other
    with np.errstate(divide="ignore"):  # unseen words have no share of their own
        share = np.log(np.maximum(c - _DISCOUNT, 0) / total)
    return np.logaddexp(share, np.log(_DISCOUNT * distinct / total) + other)


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased words; bytes.split cuts at exactly the space, tab and line-end bytes."""
    return text.lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's distinct words and how often its training documents have them, by group."""
    for batch in batches:
        for number, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            _, texts, marks = unpack(data)
            counts: list[Counter[bytes]] = [Counter() for _ in range(_GROUPS)]
            words: set[bytes] = {b""}
            for text, group in zip(texts, marks, strict=True):
                own = tokens(text)
                if group < 0:
                    words.update(own)
                else:
                    counts[group].update(own)
                    counts[group][b""] += 1
            every = list(words.union(*counts))
            for i in range(0, len(every), 50_000):
                part = every[i:i + 50_000]
                yield pa.record_batch(
                    [pa.array(part, pa.binary()), pa.array([number] * len(part), pa.int64()),
                     *(pa.array([c.get(w, 0) for w in part], pa.int64()) for c in counts)],
                    names=["word", "chunk", *_COUNTS])


def _training_texts(data: bytes) -> list[bytes]:
    _, texts, marks = unpack(data)
    return [b" ".join(tokens(t)) for t, group in zip(texts, marks, strict=True) if group >= 0]


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's predictor counts, cut into slices that are summed elsewhere."""
    total = None
    for batch in batches:
        for data in batch.column(0).to_pylist():
            total = count_bits(_training_texts(data), total)
    if total is not None:
        for number, part in enumerate(np.split(total.ravel(), _SLICES)):
            packed = pa.compress(part.tobytes(), "zstd", asbytes=True)
            yield pa.record_batch([pa.array([number], pa.int32()), pa.array([packed], pa.binary())],
                                  names=["slice", "data"])


def _add_slices(table: pa.Table) -> pa.Table:
    size = _PREDICTORS * _SLOTS // _SLICES * 4
    total = np.zeros(size // 4, np.float32)
    for data in table["data"].to_pylist():
        total += np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), np.uint32)
    return pa.table({"slice": table["slice"][:1], "data": pa.array([total.tobytes()], pa.binary())})


def train(chunks: DataFrame, mixer_words: int | None = None) -> Scorer:
    """Fit on the running text of all training documents.

    The counts have a fixed number of slots, so what reaches the driver is bounded.
    """
    spark = chunks.sparkSession
    slices = chunks.select("data").mapInArrow(_count_slots, "slice int, data binary").groupBy("slice").applyInArrow(
        _add_slices, "slice int, data binary").collect()
    counts = np.zeros((_PREDICTORS, _SLOTS), np.float32)
    if slices:
        counts = np.concatenate([np.frombuffer(r["data"], np.float32) for r in sorted(slices)]).reshape(counts.shape)
    shared = spark.sparkContext.broadcast(counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds = None
        for batch in batches:
            for data in batch.column(0).to_pylist():
                texts = _training_texts(data)
                if mixer_words is not None:
                    before = np.cumsum([0] + [t.count(b" ") + 2 for t in texts])[:-1]
                    texts = texts[:int(np.searchsorted(before, mixer_words))]
                if not texts:
                    continue
                if odds is None:
                    odds = np.concatenate([log_odds(shared.value, 0), log_odds(shared.value, 1)], axis=1)
                mixer = Mixer.fresh(shared.value)
                mixer.learn(texts, odds)
                size = float(sum(map(len, texts)) + len(texts))
                values = size * np.concatenate([[1.0], mixer.weights.ravel(), mixer.refined.ravel()])
                yield pa.record_batch([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"])

    mixer = Mixer.fresh(counts)
    learned = (chunks.select("data").mapInArrow(learn, "place long, value double")
               .groupBy("place").agg(F.sum("value")).collect())
    if learned:
        size, *values = (r[1] for r in sorted(learned))
        weights, refined = np.split(np.array(values) / size, [mixer.weights.size])
        mixer.weights, mixer.refined = weights.reshape(mixer.weights.shape), refined.reshape(mixer.refined.shape)
    return mixer.frozen()


def score_documents(documents: DataFrame, held_out: Column, group: str | None = "lang",
                    mixer_words: int | None = None) -> DataFrame:
    """One row per document: token counts, the unigram baseline's log10 score and the model's.

    ``bits_per_byte`` is the model's score in bits over ``n_bytes``, the coded
    bytes: those of the lower-case words and one end mark for each token.

    The model learns from rows where ``held_out``, a condition on doc_id, is not
    true.  All their text trains the predictors and the mixing weights; a number
    of ``mixer_words`` limits the words of each chunk that train the weights.  Training documents are
    counted apart by the column ``group`` (its three most frequent values, and
    the rest).  A document is scored as a mixture over the groups; its own value
    of the column is not looked at.
    """
    spark = documents.sparkSession
    fold = F.coalesce(held_out, F.lit(True))
    part = F.lit(0)
    if group:
        names = [r[0] for r in documents.where(F.col(group).isNotNull() & ~fold).groupBy(group).count()
                 .orderBy(F.desc("count"), group).limit(_GROUPS - 1).collect()]
        for i, name in enumerate(names, 1):
            part = F.when(F.col(group).eqNullSafe(F.lit(name)), i).otherwise(part)
    chunks = pack_chunks(documents, 24_000_000, F.when(fold, -1).otherwise(part))
    each = Window.partitionBy("word")
    words = materialize(
        chunks.mapInArrow(_count_words, _WORD_SCHEMA)
        .select("word", "chunk", *[F.sum(c).over(each).alias(c) for c in _COUNTS],
                (F.min("chunk").over(each) == F.col("chunk")).alias("first")),
        "corpus_words")
    known = words.where("first AND " + " + ".join(_COUNTS) + " > 0")
    sums = known.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in _COUNTS], *[F.count_if(F.col(c) > 0) for c in _COUNTS],
                     F.count("*")).first()
    totals, distinct, n_distinct = sums[:_GROUPS], sums[_GROUPS:-1], sums[-1]
    n_train = sum(totals)
    model = spark.sparkContext.broadcast(train(chunks, mixer_words))

    def add_up(left: pa.Table, right: pa.Table) -> pa.Table:
        place = {w: i for i, w in enumerate(right["word"].to_pylist())}
        counts = [right[c].to_numpy() for c in _COUNTS]
        c = sum(counts)
        base = np.log10((c + 0.1) / (n_train + 0.1 * (n_distinct + 1)))
        groups = [i for i in range(_GROUPS) if totals[i]] or [0]
        prior = np.log([max(totals[i], 1) / max(n_train, 1) / len(_BLENDS) for i in groups])
        out: list[pa.Table] = []
        for data in left["data"].to_pylist():
            ids, texts, marks = unpack(data)
            for first, last in blocks(texts):
                own = [tokens(t) for t in texts[first:last]]
                running, sizes = model.value.words([b" ".join(t) for t in own])
                at = np.fromiter((place[w] for t in own for w in (*t, b"")), np.int64, len(running))
                heads = np.cumsum(sizes) - sizes
                overall = backed_off(c[at], running, n_train, n_distinct)
                parts = []
                for i, share in zip(groups, prior, strict=True):
                    by_group = backed_off(counts[i][at], overall, totals[i], distinct[i])
                    for blend in _BLENDS:
                        mixed = np.logaddexp(by_group + math.log(1 - blend), running + math.log(blend)) if blend else by_group
                        parts.append(share + np.add.reduceat(mixed, heads))
                score = np.logaddexp.reduce(parts)
                n_bytes = np.array([sum(map(len, t)) + len(t) + 1 for t in own])
                columns = [pa.array(ids[first:last], pa.int64()), np.array(marks[first:last]) < 0, sizes,
                           np.add.reduceat((c[at] > 0).astype(np.int64), heads), np.full(len(own), n_train),
                           np.add.reduceat(base[at], heads), score / math.log(10), n_bytes,
                           -score / math.log(2) / n_bytes]
                out.append(pa.table(columns, names=[f.split()[0] for f in _RESULT_SCHEMA.split(", ")]))
        return pa.concat_tables(out)

    return chunks.groupBy("chunk").cogroup(words.select("word", "chunk", *_COUNTS).groupBy("chunk")).applyInArrow(
        add_up, _RESULT_SCHEMA)
