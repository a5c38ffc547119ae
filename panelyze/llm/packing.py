"""Pack documents into fixed windows, filling each with lexical neighbours.

Documents are tokenised and cut into full windows.  What is left of each is
sorted, over the whole corpus, by a key that documents with the same words tend
to share, and cut into shards of up to ``shard_docs`` remainders.  A shard has a BM25 inverted
index over its remainders.  The first unused one seeds a window, the index
returns its best unused neighbours, and they fill the window in order; the last
is cut to fit and its rest stays available.  Only a shard's last window needs
padding.  A key that very many remainders share just fills several shards.

Defined results: a NULL or empty text is its end token alone; repeated rows are
packed each; documents without a neighbour are joined by the next unused one.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from panelyze.session import materialize

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")

# The split pattern of the vocabulary, and its white space (Unicode's White_Space).
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = "\t-\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
# No token crosses from one of these units into the next.
_UNIT = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

_SPECIAL = "<|endoftext|>"


class Encoder:
    """Token ids of texts as little-endian 32-bit bytes.

    Units (a word with its leading space, or white space) repeat a lot, so each
    is encoded once and kept up to a limit.  New words are encoded together,
    one per line: no token crosses a line's end.
    """

    LIMIT = 400_000

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=_PATTERN, mergeable_ranks=table,
                                          special_tokens={_SPECIAL: len(table)})
        self.line_end = table[b"\n"]
        self.draws = token_draws(self.encoding.n_vocab)
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str, **options: object) -> np.ndarray:
        return np.array(self.encoding.encode(text, disallowed_special=(), **options), "<u4")

    def _learn(self, units: set[str]) -> None:
        words = [u for u in units if not u.isspace()]
        for unit in units.difference(words):
            self.known[unit] = self._ids(unit).tobytes()
        if words:
            ids = self._ids("\n".join(words) + "\n")
            ends, data = np.flatnonzero(ids == self.line_end) * 4, ids.tobytes()
            start = 0
            for word, end in zip(words, ends.tolist(), strict=True):
                self.known[word] = data[start:end]
                start = end + 4

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.LIMIT:
            self.known.clear()
        units = [_UNIT.findall(t) for t in texts]
        self._learn(set().union(*units).difference(self.known))
        find = self.known.__getitem__
        return [self._ids(t, allowed_special="all").tobytes() if _SPECIAL in t else b"".join(map(find, u))
                for t, u in zip(texts, units, strict=True)]


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary's rank file; the folder defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


class Bm25Shard:
    """An inverted index over token arrays: per term, the rows that hold it and their weights."""

    def __init__(self, texts: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        sizes = np.array([len(t) for t in texts])
        rows, terms, counts = [], [], []
        for i, text in enumerate(texts):
            found, n = np.unique(text, return_counts=True)
            rows.append(np.full(len(found), i))
            terms.append(found)
            counts.append(n)
        row, term, tf = map(np.concatenate, (rows, terms, counts))
        self.terms, code, df = np.unique(term, return_inverse=True, return_counts=True)
        idf = np.log(1 + (len(texts) - df + 0.5) / (df + 0.5))
        weight = idf[code] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * sizes[row] / sizes.mean()))
        order = np.argsort(code, kind="stable")
        self.rows, self.weights = row[order], weight[order]
        self.starts = np.concatenate([[0], np.cumsum(df)])
        # Each row's own terms, without those that no other row has.
        shared = df[code] > 1
        self.own = code[shared]
        self.own_starts = np.concatenate([[0], np.cumsum(np.bincount(row[shared], minlength=len(texts)))])
        self.size = len(texts)

    def neighbours(self, row: int, unused: np.ndarray) -> np.ndarray:
        """Unused rows that share a term with the row, best first."""
        codes = self.own[self.own_starts[row]:self.own_starts[row + 1]]
        sizes = self.starts[codes + 1] - self.starts[codes]
        places = np.arange(sizes.sum()) + np.repeat(self.starts[codes] - (np.cumsum(sizes) - sizes), sizes)
        scores = np.bincount(self.rows[places], self.weights[places], minlength=self.size)
        scores[~unused] = 0
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def token_draws(vocabulary: int) -> np.ndarray:
    """Four fixed random orders of all token ids, in which rare tokens, listed last by a vocabulary, tend to come first."""
    ids = np.arange(vocabulary, dtype=np.uint64)
    orders = []
    for salt in range(1, 5):
        mixed = (ids + np.uint64(salt << 32)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        orders.append(-np.log(((mixed >> np.uint64(11)).astype(float) + 1) / (1 << 53)) / np.log(ids + 2.0) ** 2)
    return np.stack(orders)


def lexical_key(ids: np.ndarray, draws: np.ndarray) -> bytes:
    """Four tokens of the text by which similar texts sort together.

    Each is the first of the text's tokens in one of the random orders, so two
    texts share it as often as they share tokens.
    """
    return ids[draws[:, ids].argmin(axis=1)].astype(">u4").tobytes()


def fill_windows(rests: list[np.ndarray], window: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (row, from, to) pieces that cover every token of ``rests`` once."""
    if not rests:
        return []
    index, windows = Bm25Shard(rests), []
    sizes = np.array([len(r) for r in rests])
    done = np.zeros(len(rests), int)
    unused = np.ones(len(rests), bool)
    seed = 0
    while True:
        while seed < len(rests) and not unused[seed]:
            seed += 1
        if seed == len(rests):
            return windows
        pieces, room = [], window

        def take(row: int) -> None:
            nonlocal room
            stop = min(int(sizes[row]), int(done[row]) + room)
            pieces.append((row, int(done[row]), stop))
            room -= stop - int(done[row])
            done[row] = stop
            unused[row] = stop < sizes[row]

        take(seed)
        if room:
            for row in index.neighbours(seed, unused):
                take(row)
                if not room:
                    break
        row = seed
        while room and row < len(rests):
            if unused[row]:
                take(row)
            row += 1
        windows.append(pieces)


def pack(documents: DataFrame, ranks: bytes, window: int = 1024, end_id: int = 0,
         shard_docs: int = 1024) -> DataFrame:
    """One row per piece: its ids, where it starts in its document, and its place in a sequence.

    A sequence's pieces have offsets without gaps from 0; sequences are unique
    within one result, like Spark's monotonically increasing ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    columns = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def batch_of(rows: list[tuple], *more: str) -> pa.RecordBatch:
        kinds = [*types, *[pa.binary()] * len(more)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=[*columns, *more])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Full windows, and remainders with their key."""
        encoder, end = _encoder(shared.value), np.array([end_id], "<u4").tobytes()
        context = TaskContext.get()
        sequence = (context.partitionId() if context else 0) << 33
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, out = batch.slice(at, 256), []
                encoded = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                for doc_id, data in zip(part.column(0).to_pylist(), encoded, strict=True):
                    ids = np.frombuffer(data + end, "<u4")
                    for start in range(0, len(ids), window):
                        piece = ids[start:start + window]
                        key = lexical_key(piece, encoder.draws) if len(piece) < window else None
                        out.append((doc_id, start, len(piece), piece.tobytes(), len(ids), sequence, 0, key))
                        sequence += 1
                yield batch_of(out, "key")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        # Above the numbers of full windows.
        sequence = (1 << 62) + ((context.partitionId() if context else 0) << 33)
        shard: list[tuple] = []

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in fill_windows([np.frombuffer(s[3], "<u4") for s in shard], window):
                offset = 0
                for row, first, last in pieces:
                    doc_id, start, _, ids, total = shard[row][:5]
                    out.append((doc_id, start + first, last - first, ids[4 * first:4 * last], total, sequence, offset))
                    offset += last - first
                sequence += 1
            shard.clear()
            return batch_of(out)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shard.append(row)
                if len(shard) >= shard_docs:
                    yield flush()
        if shard:
            yield flush()

    pieces = materialize(documents.select("doc_id", "text").mapInArrow(encode, PIECE_SCHEMA + ", key binary"), "pieces")
    rests = (pieces.where("key IS NOT NULL").repartitionByRange("key", "sequence_id")
             .sortWithinPartitions("key", "sequence_id").select(*columns))
    return pieces.where("key IS NULL").select(*columns).union(rests.mapInArrow(fill, PIECE_SCHEMA))
