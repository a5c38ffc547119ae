"""Exact Jaccard join of word n-gram sets, returned as groups of linked documents.

1.  Two sets that are alike enough share a shingle among the rarest few of
    either (their prefixes), so documents meet in one tile per prefix shingle
    that more than one of them has.
2.  In a tile they are ordered by set size and compared only within the size
    band that the threshold allows.  Each carries a hashed bitmap with the
    parity of its shingles; differing bits bound the overlap from above.  Tiles
    are split by size levels, since larger sets need larger bitmaps; documents
    near a limit enter both levels.
3.  What passes is joined into candidate groups, and only these documents' sets
    are brought together and intersected exactly.

Groups are passed on as spanning edges, never as all their pairs.  A candidate
group is compared in pairs of blocks, so no task holds more than two blocks.
Defined results: texts without words have an empty set and no links; rows with
equal ids count as one document; rows without an id take no part and are their
own component (NULL).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.llm.components import connect, spanning_forest
from panelyze.session import materialize

_BITS = 192
_BLOCK = 4000
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

# Byte values: lower-cased for A-Z, and whether they separate words.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_VALUES = np.random.default_rng(11).integers(1, 2 ** 63, 256, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _B
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word n-grams; all words as one if there are fewer."""
    out: list[np.ndarray] = []
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (not size or size + len(texts[last]) < 2_000_000):
            size += len(texts[last]) + 1
            last += 1
        out += _sets(texts[first:last], width)
        first = last
    return out


def _sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    none = np.zeros(0, np.uint64)
    if not len(starts):
        return [none] * len(texts)
    # A word's hash is a polynomial in its bytes' values, from its first byte on.
    lengths = ends - starts
    powers = np.cumprod(np.append(np.uint64(1), np.full(int(lengths.max()), _A)))
    letters = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    place = letters - np.repeat(starts, lengths)
    words = _mix(np.add.reduceat(_VALUES[_LOWER[data[letters]]] * powers[place], np.cumsum(lengths) - lengths))
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in texts)]))
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if a == b:
            out.append(none)
            continue
        n = min(width, b - a)
        total = words[a:b - n + 1].copy()
        for i in range(1, n):
            total = _mix(total * _A + words[a + i:b - n + 1 + i])
        # The number of words keeps a short text apart from part of a longer one.
        out.append(np.unique(_mix(total + np.uint64(n))))
    return out


def text_slices(texts: pa.Array, most: int = 8_000_000) -> Iterator[tuple[int, int]]:
    """(start, number of rows) of slices with up to 4000 texts and about ``most`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = min(max(int(np.searchsorted(ends, before + most)), first + 1), first + 4000, len(texts))
        yield first, last - first
        first = last


def bitmap(shingles: np.ndarray, level: int) -> np.ndarray:
    """Per bit, whether an odd number of shingles hash to it; 192 * 2^level bits."""
    bits = _BITS << level
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def level_of(size: int, percent: int) -> int:
    """The level whose bitmaps tell unlike sets of this size apart: half their bits
    differ, which must be clearly more than the threshold allows."""
    wanted = 6 * (100 - percent) / (100 + percent) * size
    return max(0, math.ceil(math.log2(wanted / _BITS))) if wanted > _BITS else 0


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets' overlap is at least ``percent`` of their union."""
    common = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _may_link(n1: np.ndarray, n2: np.ndarray, map1: np.ndarray, map2: np.ndarray, percent: int) -> np.ndarray:
    differing = np.bitwise_count(map1 ^ map2).sum(axis=-1, dtype=np.int64)
    overlap = (n1 + n2 - differing) // 2
    return (100 * overlap >= percent * (n1 + n2 - overlap)) & (100 * np.minimum(n1, n2) >= percent * np.maximum(n1, n2))


def prefix(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of which a linked set must have at least one: rare ones first, then by hash."""
    size = len(shingles) - -(-percent * len(shingles) // 100) + 1
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        frequent = common[at] == shingles
        if frequent.any():
            return np.concatenate([shingles[~frequent], shingles[frequent]])[:size]
    return shingles[:size]


def common_shingles(documents: DataFrame, width: int, sample: int = 4000) -> np.ndarray:
    """Shingles that many of about ``sample`` documents have.

    They only decide which shingles come last in the prefixes, not which
    documents are linked, so a sample is enough.
    """
    n = documents.count()
    rows = documents.sample(min(1.0, sample / max(n, 1)), seed=3).select(F.col("text").cast("binary")).toLocalIterator()
    sets = [s for r in rows for s in shingle_sets([bytes(r[0] or b"")], width)]
    if not sets:
        return np.zeros(0, np.uint64)
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    return values[counts >= max(4, len(sets) // 500)]


def _deal(tile: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the places of its tiles, in a fixed order."""
    bucket = ((tile >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((tile, bucket))
    cuts = np.flatnonzero(np.append(True, np.diff(bucket[order]) > 0)) if len(order) else []
    for own in np.split(order, cuts[1:]) if len(order) else []:
        yield int(bucket[own[0]]), own


@dataclass
class Slice:
    """The tiles of some documents of one level, with the documents' ids, set sizes and bitmaps."""

    tile: np.ndarray
    row: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    maps: np.ndarray

    def pack(self) -> bytes:
        parts = (self.tile, self.row.astype(np.uint32), self.ids, self.sizes, self.maps)
        return zstandard.compress(b"".join(np.ascontiguousarray(x).tobytes() for x in parts), 1)

    @classmethod
    def unpack(cls, data: bytes, n: int, level: int) -> Slice:
        raw, words = zstandard.decompress(data), (_BITS << level) // 64
        docs = (len(raw) - 12 * n) // (16 + 8 * words)
        tile, row = np.frombuffer(raw, np.uint64, n), np.frombuffer(raw, np.uint32, n, 8 * n).astype(np.int64)
        rest = np.frombuffer(raw[12 * n:], np.int64)
        return cls(tile, row, rest[:docs], rest[docs:2 * docs], rest[2 * docs:].view(np.uint64).reshape(docs, words))

    def only(self, places: np.ndarray) -> Slice:
        """These tiles, with the documents that have one of them."""
        docs, row = np.unique(self.row[places], return_inverse=True)
        return Slice(self.tile[places], row, self.ids[docs], self.sizes[docs], self.maps[docs])


def _ask(buckets: int):
    """Send every slice's tile hashes, without documents, to their buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, level, n, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tile = Slice.unpack(data, n, level).tile
                rows = [(bucket, level, part, tile[own].astype(np.uint32).tobytes()) for bucket, own in _deal(tile, buckets)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.int64(), pa.binary()), strict=True)],
                    names=["bucket", "level", "part", "data"])

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """One bit per tile sent: whether more than one document has it."""
    sent = [np.frombuffer(d, np.uint32) for d in asked["data"].to_pylist()]
    _, code, count = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    shared = np.split(count[code] > 1, np.cumsum(list(map(len, sent)))[:-1])
    return pa.table([asked["part"], asked["level"], asked["bucket"], pa.array([np.packbits(x).tobytes() for x in shared], pa.binary())],
                    names=["part", "level", "bucket", "shared"])


def _send(buckets: int):
    """Send documents with their bitmaps to the buckets of the tiles that they share."""

    def run(held: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        shared = dict(zip(answers["bucket"].to_pylist(), answers["shared"].to_pylist(), strict=True))
        for level, n, data in zip(*(held[c].to_pylist() for c in ("level", "n", "data")), strict=True):
            own = Slice.unpack(data, n, level)
            for bucket, places in _deal(own.tile, buckets):
                places = places[np.unpackbits(np.frombuffer(shared[bucket], np.uint8), count=len(places)).astype(bool)]
                if len(places):
                    rows.append((bucket, level, len(places), own.only(places).pack()))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.binary()), strict=True)],
                        names=["bucket", "level", "n", "data"])

    return run


def _meet(percent: int):
    """Candidate and certain edges among the documents of one bucket of tiles."""

    def meet(sent: pa.Table) -> pa.Table:
        level, first, parts = sent["level"][0].as_py(), 0, []
        for n, data in zip(sent["n"].to_pylist(), sent["data"].to_pylist(), strict=True):
            part = Slice.unpack(data, n, level)
            parts.append((part.tile, part.row + first, part.ids, part.sizes, part.maps))
            first += len(part.ids)
        tile, row, ids, sizes, maps = (np.concatenate(x) for x in zip(*parts, strict=True))
        words = maps.shape[1]
        doc, size = ids[row], sizes[row]
        order = np.lexsort((doc, size, tile))
        tile, doc, size, row = tile[order], doc[order], size[order], row[order]
        cuts = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
        count = np.diff(np.append(cuts, len(tile)))
        small = np.repeat(count <= 32, count)
        found = []
        for step in range(1, min(int(count.max()), 32)):
            i = np.flatnonzero((tile[:-step] == tile[step:]) & small[:-step])
            i = i[100 * size[i] >= percent * size[i + step]]
            for part in np.array_split(i, 1 + len(i) * words // 4_000_000):
                j = part + step
                part = part[_may_link(size[part], size[j], maps[row[part]], maps[row[j]], percent)]
                found.append(np.stack([doc[part], doc[part + step]]))
        for start, n in zip(cuts[count > 32].tolist(), count[count > 32].tolist(), strict=True):
            own = slice(start, start + n)
            found.append(_search(doc[own], size[own], maps[row[own]], percent))
        pairs = np.unique(np.concatenate([*found, np.zeros((2, 0), np.int64)], axis=1), axis=1)
        kept = spanning_forest(*pairs)
        return pa.table({"a": pairs[0][kept], "b": pairs[1][kept]})

    return meet


def _search(doc: np.ndarray, size: np.ndarray, maps: np.ndarray, percent: int) -> np.ndarray:
    """Spanning edges of a large tile: each document reached looks for those not reached yet."""
    left, edges = np.arange(len(doc)), []
    queue: list[int] = []
    while len(left):
        if not queue:
            queue.append(int(left[0]))
            left = left[1:]
        at = queue.pop()
        # Rows are ordered by size, so the band is a slice.
        low = np.searchsorted(size[left], -(-percent * size[at] // 100))
        high = np.searchsorted(size[left], 100 * size[at] // percent, side="right")
        band = left[low:high]
        hit = _may_link(size[at], size[band], maps[at], maps[band], percent)
        edges.append(np.stack([np.full(hit.sum(), doc[at]), doc[band[hit]]]))
        queue += band[hit].tolist()
        left = np.concatenate([left[:low], band[~hit], left[high:]])
    return np.concatenate([*edges, np.zeros((2, 0), np.int64)], axis=1)


def _intersect(width: int, percent: int):
    """Exact spanning edges among the documents of one or two blocks of a candidate group."""

    def run(rows: pa.Table) -> pa.Table:
        frame = pd.DataFrame({"doc": rows["doc_id"].to_numpy()}).assign(
            set=shingle_sets([t or b"" for t in rows["text"].to_pylist()], width))
        frame = frame.drop_duplicates("doc")
        frame = frame.assign(size=frame["set"].map(len)).sort_values(["size", "doc"], ignore_index=True)
        sets, size, doc = frame["set"].tolist(), frame["size"].to_numpy(), frame["doc"].to_numpy()
        level = level_of(int(size[-1]), percent)
        maps = np.stack([bitmap(s, level) for s in sets])
        left, queue, edges = np.arange(len(doc)), [], []
        while len(left):
            if not queue:
                queue.append(int(left[0]))
                left = left[1:]
            at = queue.pop()
            near = left[_may_link(size[at], size[left], maps[at], maps[left], percent)]
            hits = [j for j in near.tolist() if alike(sets[at], sets[j], percent)]
            edges += [(doc[at], doc[j]) for j in hits]
            queue += hits
            left = np.setdiff1d(left, hits, assume_unique=True)
        return pa.table({"a": pa.array([e[0] for e in edges], pa.int64()), "b": pa.array([e[1] for e in edges], pa.int64())})

    return run


def link_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of (doc_id, text)."""
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(docs, width))
    buckets = max(1, docs.count() // 16_000)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sizes (kind 0), exact copies (1: document and first copy) and slices of tiles (2)."""
        context = TaskContext.get()
        number = (context.partitionId() if context else 0) << 33
        for batch in batches:
            for at, rows_here in text_slices(batch.column(1)):
                part = batch.slice(at, rows_here)
                ids = part.column(0).to_pylist()
                sets = shingle_sets([t or b"" for t in part.column(1).to_pylist()], width)
                first: dict[bytes, int] = {}
                rows = [(0, 0, i, len(s), None) for i, s in zip(ids, sets, strict=True)]
                levels: dict[int, list[int]] = {}
                for row, (i, s) in enumerate(zip(ids, sets, strict=True)):
                    if i is None or not len(s):
                        continue
                    same = first.setdefault(s.tobytes(), i)
                    if same != i:
                        rows.append((1, 0, i, same, None))
                        continue
                    # A linked set may be larger by the threshold, and so belong to the next level.
                    for level in {level_of(len(s), percent), level_of(100 * len(s) // percent, percent)}:
                        levels.setdefault(level, []).append(row)
                for level, own in levels.items():
                    tiles = [prefix(sets[r], common.value, percent) for r in own]
                    tile, row = np.concatenate(tiles), np.repeat(np.arange(len(own)), list(map(len, tiles)))
                    held = np.array([(ids[r], len(sets[r])) for r in own], np.int64)
                    maps = np.stack([bitmap(sets[r], level) for r in own])
                    rows.append((2, level, number, len(tile), Slice(tile, row, held[:, 0], held[:, 1], maps).pack()))
                    number += 1
                yield pa.record_batch([pa.array(c, k) for c, k in zip(
                    zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    names=["kind", "level", "doc_id", "n", "data"])

    described = materialize(docs.mapInArrow(describe, "kind int, level int, doc_id long, n long, data binary"), "shingles")
    copies = described.where("kind = 1").selectExpr("doc_id AS a", "n AS b")
    # Most tiles hold a single document.  Their hashes alone tell which ones do not, and only
    # for these are documents sent with their bitmaps.
    slices = described.where("kind = 2").select(F.col("doc_id").alias("part"), "level", "n", "data")
    answers = (slices.mapInArrow(_ask(buckets), "bucket int, level int, part long, data binary").groupBy("bucket", "level")
               .applyInArrow(_answer, "part long, level int, bucket int, shared binary"))
    sent = (slices.groupBy("part").cogroup(answers.groupBy("part"))
            .applyInArrow(_send(buckets), "bucket int, level int, n long, data binary"))
    maybe = sent.groupBy("bucket", "level").applyInArrow(_meet(percent), "a long, b long")
    groups = materialize(connect(maybe), "candidate_groups")
    # Number a group's documents, and deal them into blocks of bounded size.
    blocks = materialize(groups.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks")), "blocks")
    dealt = (groups.join(blocks, "component")
             .withColumn("i", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.col("node").alias("doc_id"), "component", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j")))
    exact = (docs.join(dealt, "doc_id").groupBy("component", "i", "j")
             .applyInArrow(_intersect(width, percent), "a long, b long"))
    linked = connect(exact.unionAll(copies))
    sizes = described.where("kind = 0").select("doc_id", F.col("n").alias("n_shingles"))
    return (sizes.join(linked, sizes["doc_id"] == linked["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
