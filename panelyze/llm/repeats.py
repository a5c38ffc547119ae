"""Remove passages that an earlier document already has, keeping the first copy.

A byte goes when it lies in a string of ``size`` bytes that also starts in a
document with a smaller id: where the longest previous factor, over the suffixes
of earlier documents, is at least ``size`` long.  No machine can sort all
suffixes of a large corpus, so they are first brought together by content:

1.  Each ``size``-byte window is keyed by the smallest hash of its 16-byte
    pieces, so equal windows have equal keys.  Consecutive windows with one key
    form a segment, which each chunk of documents reports once.
2.  A segment that an earlier document has too is removed whole.  Segments with
    a common key and different bytes may still share some windows.
3.  These are sent with their bytes.  Each group's suffixes are sorted, and the
    nearest suffixes of smaller documents before and after each one in this order
    give its longest previous factor.
4.  A key with very many different segments, such as that of a common phrase,
    would make one large group.  Its windows are dealt out by all of their bytes.

Each chunk sends one row to each bucket.  The number of buckets follows the
number of shuffle partitions, which should grow with the corpus as for any job.

Defined results: NULL and short texts lose nothing; rows with equal ids count as
one document and do not remove each other's text; rows without an id come last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from panelyze.llm.chunks import pack_chunks, unpack
from panelyze.session import materialize, shuffle_partitions

_PIECE = 16
_LAST = np.iinfo(np.int64).max
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * _A
    x += b
    x *= _B
    x ^= x >> np.uint64(29)
    return x


def _over(x: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every run of ``width`` values, by doubling."""
    done = 1
    while done * 2 <= width:
        x = join(x[:len(x) - done], x[done:])
        done *= 2
    rest = width - done
    return join(x[:len(x) - rest], x[rest:]) if rest else x


@dataclass
class Segments:
    """Runs of windows with one key: owning document (a row number), first byte, number of windows."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    content: np.ndarray


def find_segments(texts: list[bytes], size: int, batch_bytes: int = 1_000_000) -> Segments:
    found: list[tuple[np.ndarray, ...]] = []
    first = 0
    while first < len(texts):
        last, total = first, 0
        while last < len(texts) and (total == 0 or total + len(texts[last]) <= batch_bytes):
            total += len(texts[last])
            last += 1
        found.append(_segments(texts[first:last], first, size))
        first = last
    if not found:
        found = [_segments([], 0, size)]
    return Segments(*(np.concatenate(x) for x in zip(*found, strict=True)))


def _segments(texts: list[bytes], first_row: int, size: int) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    empty = np.zeros(0, np.int64)
    if len(data) < size:
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    piece = min(_PIECE, size)
    pieces = _over((data.astype(np.uint64) + np.uint64(1)) * _B, piece, _mix)
    keys = _over(pieces, size - piece + 1, np.minimum)
    windows = np.arange(len(keys))
    row = np.repeat(np.arange(len(texts)), sizes)[:len(keys)]
    inside = windows + size <= ends[row]
    change = np.ones(len(keys), bool)
    change[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(change)
    lengths = np.diff(np.append(starts, len(keys)))
    # Cut long runs so that a segment's first and last window together cover it.
    parts = -(-lengths // size)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, lengths = np.repeat(starts, parts) + within * size, np.repeat(lengths, parts) - within * size
    lengths = np.minimum(lengths, size)
    used = inside[starts]
    starts, lengths = starts[used], lengths[used]
    rest = size - piece
    whole = _mix(pieces[starts], pieces[starts + rest])
    for step in range(piece, size, piece):
        whole = _mix(whole, pieces[np.minimum(starts + step, starts + rest)])
    tail = starts + lengths - 1
    for step in (*range(0, size - piece, piece), rest):
        whole = _mix(whole, pieces[tail + step])
    whole = _mix(whole, lengths.astype(np.uint64))
    return (row[starts] + first_row, starts - (ends - sizes)[row[starts]], lengths, keys[starts], whole)


@dataclass
class Chunk:
    """A chunk's documents with their distinct segments, each held by its first document."""

    ids: np.ndarray
    texts: list[bytes]
    segments: Segments
    firsts: np.ndarray  # per distinct segment, its first occurrence
    code: np.ndarray  # per segment, the number of its distinct segment
    order: np.ndarray  # distinct segments by bucket
    cuts: np.ndarray

    @classmethod
    def open(cls, data: bytes, size: int, buckets: int) -> Chunk:
        ids, texts, _ = unpack(data)
        segments = find_segments(texts, size)
        _, firsts, code = np.unique(segments.content, return_index=True, return_inverse=True)
        bucket = (segments.key[firsts] >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        return cls(np.array([_LAST if i is None else i for i in ids], np.int64), texts, segments, firsts, code, order, cuts)

    def bucket(self, number: int) -> np.ndarray:
        return self.order[self.cuts[number]:self.cuts[number + 1]]

    def owners(self, distinct: np.ndarray) -> np.ndarray:
        return self.ids[self.segments.row[self.firsts[distinct]]]

    def shared(self, states: Iterable[tuple[int, bytes]], size: int) -> tuple[np.ndarray, ...]:
        """What must be compared by its bytes, by bucket: distinct segment, first window in it, number of windows.

        ``states`` gives the state of the segments of each bucket.
        """
        buckets = len(self.cuts) - 1
        parts = [(np.zeros(0, np.int64),) * 4]
        for b, state in states:
            own, state = self.bucket(b), np.frombuffer(zstandard.decompress(state), np.uint8)
            some = own[state == _SOME]
            parts.append((np.full(len(some), b), some, np.zeros(len(some), np.int64), self.segments.count[self.firsts[some]]))
            many = own[state == _MANY]
            if len(many):
                counts = self.segments.count[self.firsts[many]]
                windows = np.lib.stride_tricks.sliding_window_view(
                    np.frombuffer(b"".join(self.text(d, 0, c, size) for d, c in zip(many, counts, strict=True)), np.uint8), size)
                inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                offsets = np.cumsum(counts + size - 1) - (counts + size - 1)
                hashes = np.zeros(len(inner), np.uint64)
                for column in windows[np.repeat(offsets, counts) + inner].T:
                    hashes = _mix(hashes, column.astype(np.uint64))
                parts.append(((hashes >> np.uint64(32)).astype(np.int64) % buckets, np.repeat(many, counts), inner,
                              np.ones(len(inner), np.int64)))
        bucket, distinct, first, count = map(np.concatenate, zip(*parts, strict=True))
        order = np.lexsort((first, distinct, bucket))
        return bucket[order], distinct[order], first[order], count[order]

    def text(self, distinct: int, first: int, count: int, size: int) -> bytes:
        at = self.firsts[distinct]
        start = self.segments.start[at] + first
        return self.texts[self.segments.row[at]][start:start + count + size - 1]


def _press(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(a).tobytes() for a in arrays), 1)


def _rows(schema: str, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[c.split()[1]] for c in schema.split(", ")]
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) if row[-1] is not None else 0
        if len(held) == 4096 or size > 8_000_000:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names=names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names=names)


# States of a segment: an earlier document has it; some others, or very many, share its key.
_COPY, _SOME, _MANY = 1, 2, 3
_SENT = "bucket int, chunk long, n int, data binary"
_ANSWER = "chunk long, bucket int, data binary"


def judge_segments(sent: pd.DataFrame, widest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per chunk the states of its segments; 0 where no other segment has the key."""
    key, content, owner, source = [], [], [], []
    for i, (n, data) in enumerate(zip(sent["n"], sent["data"], strict=True)):
        raw = zstandard.decompress(data)
        key.append(np.frombuffer(raw, np.uint32, n))
        content.append(np.frombuffer(raw, np.uint64, n, 4 * n))
        owner.append(np.cumsum(np.frombuffer(raw, np.int64, n, 12 * n)))
        source.append(np.full(n, i))
    k, c, o = map(np.concatenate, (key, content, owner))
    order = np.lexsort((o, c, k))
    k, c, o = k[order], c[order], o[order]
    new_key = np.append(True, k[1:] != k[:-1])
    new = new_key | np.append(True, c[1:] != c[:-1])
    group = np.cumsum(new) - 1
    earlier = o[np.flatnonzero(new)][group] < o
    variants = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_key))[np.cumsum(new_key) - 1]
    state = np.empty(len(k), np.uint8)
    state[order] = np.where(earlier, _COPY, np.where(variants > widest, _MANY, np.where(variants > 1, _SOME, 0)))
    sizes = np.cumsum([0, *sent["n"]])
    for i, chunk in enumerate(sent["chunk"]):
        yield chunk, state[sizes[i]:sizes[i + 1]]


def previous_factors(texts: list[bytes], owners: np.ndarray, size: int) -> np.ndarray:
    """For every window of every text, the longest start of it that a text with a smaller owner holds too.

    Suffixes, and so the lengths, are cut after ``size`` bytes.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    counts = np.fromiter((len(t) - size + 1 for t in texts), np.int64, len(texts))
    offsets = np.cumsum([0, *map(len, texts)])[:-1]
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, size)[np.repeat(offsets, counts) + inner]
    owner = np.repeat(owners, counts)
    order = np.lexsort((owner, suffixes.view(f"S{size}")[:, 0]))
    owner = owner[order]
    common = np.zeros(len(order) + 1, np.int64)  # with the suffix before, in suffix order
    for a in range(1, len(order), 1 << 16):
        rows = suffixes[order[a - 1:a + (1 << 16)]]
        unlike = rows[1:] != rows[:-1]
        common[a:a + len(unlike)] = np.where(unlike.any(axis=1), unlike.argmax(axis=1), size)
    out = np.empty(len(order), np.int64)
    out[order] = np.maximum(_reach_smaller(owner, common[:-1]), _reach_smaller(owner[::-1], common[:0:-1])[::-1])
    return out


def _reach_smaller(owner: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The bytes each suffix has in common with the nearest one before it whose owner is smaller.

    A suffix that points to one without a smaller owner takes over the latter's
    pointer, so distances double from step to step.
    """
    before, reach = np.arange(len(owner)) - 1, common.copy()
    open_ = np.flatnonzero(reach > 0)
    while len(open_):
        open_ = open_[owner[before[open_]] >= owner[open_]]
        step = before[open_]
        reach[open_], before[open_] = np.minimum(reach[open_], reach[step]), before[step]
        open_ = open_[reach[open_] > 0]
    return reach


def remove_repeats(documents: DataFrame, size: int = 50, widest: int = 10_000) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of (doc_id, text).

    Keys with more than ``widest`` different segments are split by window.
    """
    chunks = pack_chunks(documents)
    buckets = 4 * shuffle_partitions(documents.sparkSession)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for number, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    chunk = Chunk.open(data, size, buckets)
                    for b in np.flatnonzero(np.diff(chunk.cuts)):
                        own = chunk.bucket(b)
                        at = chunk.firsts[own]
                        # Differences of ids are mostly small, which compresses well.
                        yield (int(b), number, len(own), _press(
                            chunk.segments.key[at].astype(np.uint32), chunk.segments.content[at],
                            np.diff(chunk.owners(own), prepend=0)))
        yield from _rows(_SENT, rows())

    def judge(sent: pa.Table) -> pa.Table:
        frame = sent.to_pandas()
        bucket = int(frame["bucket"].iloc[0])
        answers = [(int(c), bucket, _press(state)) for c, state in judge_segments(frame, widest) if state.any()]
        return pa.table({"chunk": pa.array([a[0] for a in answers], pa.int64()),
                         "bucket": pa.array([a[1] for a in answers], pa.int32()),
                         "data": pa.array([a[2] for a in answers], pa.binary())})

    states = materialize(chunks.mapInArrow(report, _SENT).groupBy("bucket").applyInArrow(judge, _ANSWER), "repeat_states")

    def send(left: pa.Table, right: pa.Table) -> pa.Table:
        def rows() -> Iterator[tuple]:
            for number, data in zip(left["chunk"].to_pylist(), left["data"].to_pylist(), strict=True):
                if not right.num_rows:
                    continue
                chunk = Chunk.open(data, size, buckets)
                bucket, distinct, first, count = chunk.shared(_by_bucket(right), size)
                for b, own in _runs(bucket):
                    texts = [chunk.text(*x, size) for x in zip(distinct[own], first[own], count[own], strict=True)]
                    yield (b, number, len(texts), zstandard.compress(
                        chunk.owners(distinct[own]).tobytes() + count[own].tobytes() + b"".join(texts), 1))
        return pa.Table.from_batches(_rows(_SENT, rows()), pa.schema(
            [("bucket", pa.int32()), ("chunk", pa.int64()), ("n", pa.int32()), ("data", pa.binary())]))

    def compare(sent: pa.Table) -> pa.Table:
        texts, owners, rows = [], [], []
        for n, data in zip(sent["n"].to_pylist(), sent["data"].to_pylist(), strict=True):
            raw = zstandard.decompress(data)
            owners.append(np.frombuffer(raw, np.int64, n))
            ends = 16 * n + np.cumsum(np.frombuffer(raw, np.int64, n, 8 * n) + size - 1)
            texts += [raw[a:b] for a, b in zip([16 * n, *ends[:-1].tolist()], ends.tolist(), strict=True)]
            rows.append(sum(len(t) - size + 1 for t in texts[-n:]))
        copied = np.split(previous_factors(texts, np.concatenate(owners), size) >= size, np.cumsum(rows)[:-1])
        return pa.table({"chunk": sent["chunk"], "bucket": sent["bucket"],
                         "data": pa.array([_press(np.packbits(c)) for c in copied], pa.binary())})

    matches = (chunks.groupBy("chunk").cogroup(states.groupBy("chunk")).applyInArrow(send, _SENT)
               .groupBy("bucket").applyInArrow(compare, _ANSWER))
    answers = states.selectExpr("*", "0 AS part").unionAll(matches.selectExpr("*", "1 AS part"))

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = []
        for data in left["data"].to_pylist():
            out += _cut_chunk(Chunk.open(data, size, buckets), right, size)
        columns = list(zip(*out, strict=True)) or [[]] * 5
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        return pa.table({n: pa.array(c, pa.binary() if n == "kept" else pa.int64())
                         for n, c in zip(names, columns, strict=True)})

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(cut, RESULT_SCHEMA)


def _by_bucket(answers: pa.Table) -> list[tuple[int, bytes]]:
    return sorted(zip(answers["bucket"].to_pylist(), answers["data"].to_pylist(), strict=True))


def _runs(bucket: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket of a sorted array with its place there."""
    edges = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b > a:
            yield int(bucket[a]), slice(a, b)


def _cut_chunk(chunk: Chunk, answers: pa.Table, size: int) -> Iterator[tuple]:
    s = chunk.segments
    parts = answers["part"].to_numpy()
    states = _by_bucket(answers.filter(pa.array(parts == 0)))
    compared = dict(_by_bucket(answers.filter(pa.array(parts == 1))))
    whole = np.zeros(len(chunk.firsts), bool)
    for b, data in states:
        whole[chunk.bucket(b)[np.frombuffer(zstandard.decompress(data), np.uint8) == _COPY]] = True
    # The windows of compared segments that are copies, as (segment, window) by segment.
    hits = [(np.zeros(0, np.int64),) * 2]
    bucket, distinct, first, count = chunk.shared(states, size)
    for b, own in _runs(bucket):
        n = count[own]
        copied = np.flatnonzero(np.unpackbits(np.frombuffer(zstandard.decompress(compared[b]), np.uint8), count=int(n.sum())))
        window = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[own], n)
        hits.append((np.repeat(distinct[own], n)[copied], window[copied]))
    hit, window = map(np.concatenate, zip(*hits, strict=True))
    order = np.argsort(hit, kind="stable")
    hit, window = hit[order], window[order]
    edges = np.searchsorted(hit, np.arange(len(chunk.firsts) + 1))
    partly = np.diff(edges) > 0
    # Within the chunk, every document after a segment's first one holds a copy.
    copied = whole[chunk.code] | (
        chunk.ids[s.row] > chunk.ids[s.row[chunk.firsts]][chunk.code])
    bounds = np.searchsorted(s.row, np.arange(len(chunk.texts) + 1))
    for i, text in enumerate(chunk.texts):
        own = np.arange(bounds[i], bounds[i + 1])
        steps = np.zeros(len(text) + 1, np.int32)
        gone = own[copied[own]]
        np.add.at(steps, s.start[gone], 1)
        np.add.at(steps, s.start[gone] + s.count[gone] + size - 1, -1)
        for j in own[~copied[own] & partly[chunk.code[own]]].tolist():
            d = chunk.code[j]
            at = s.start[j] + window[edges[d]:edges[d + 1]]
            np.add.at(steps, at, 1)
            np.add.at(steps, at + size, -1)
        removed = np.cumsum(steps[:-1]) > 0
        n = int(removed.sum())
        doc_id = None if chunk.ids[i] == _LAST else int(chunk.ids[i])
        if not n:
            yield doc_id, len(text), 0, 0, text
            continue
        spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
        yield doc_id, len(text), n, spans, np.frombuffer(text, np.uint8)[~removed].tobytes()
