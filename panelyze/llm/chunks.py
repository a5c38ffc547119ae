"""Chunks: documents packed together as compressed blobs, stored once.

An operator that must look something up for every word or passage of a corpus
sends each chunk's distinct keys once, not each document's, and gets the answers
back by chunk.  Compressed chunks are about a third of the texts' size, so they
can be brought together with their answers by a plain shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelyze.session import materialize

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.large_binary()), ("mark", pa.int32())])


def pack_chunks(documents: DataFrame, chunk_bytes: int = 16_000_000, mark: Column | None = None) -> DataFrame:
    """Store (doc_id, text) as rows (chunk, data) of about ``chunk_bytes`` of text each.

    A NULL text is packed as an empty one.  Documents are sorted by id within
    their chunk; rows without an id come last.  ``mark`` is a whole number to
    keep with each document, such as its fold.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        number = (context.partitionId() if context else 0) << 33
        ids: list[int | None] = []
        texts: list[bytes] = []
        marks: list[int] = []
        size = 0

        def flush() -> pa.RecordBatch:
            nonlocal number, size
            order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))
            table = pa.record_batch([pa.array([ids[i] for i in order], pa.int64()),
                                     pa.array([texts[i] for i in order], pa.large_binary()),
                                     pa.array([marks[i] for i in order], pa.int32())], schema=_SCHEMA)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, _SCHEMA, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(table)
            out = pa.record_batch([pa.array([number], pa.int64()), pa.array([sink.getvalue().to_pybytes()])],
                                  names=["chunk", "data"])
            ids.clear()
            texts.clear()
            marks.clear()
            number, size = number + 1, 0
            return out

        for batch in batches:
            for doc_id, text, marked in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                marks.append(marked)
                ids.append(doc_id)
                texts.append(text or b"")
                size += len(texts[-1])
                if size >= chunk_bytes:
                    yield flush()
        if ids:
            yield flush()

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"),
                            (F.lit(0) if mark is None else mark).cast("int").alias("mark"))
    return materialize(rows.mapInArrow(run, "chunk long, data binary"), "chunks")


def unpack(data: bytes) -> tuple[list[int | None], list[bytes], list[int]]:
    """The ids, texts and marks of one chunk."""
    table = pa.ipc.open_stream(pa.py_buffer(data)).read_all()
    return tuple(c.to_pylist() for c in table.columns)
