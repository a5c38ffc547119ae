"""From raw documents to packed training sequences.

The stages run in order.  Each takes the documents its predecessor kept and is
stored before the next one reads it, so a lost executor repeats one stage's
tasks at most.  All stages but the last return the columns of ``documents``.

Every stage takes odd rows as they come.  A NULL or empty text is not toxic, has
no copies and no personal data, and is packed as its end token alone.  Rows with
equal ids are judged each, but for near copies they count as one document.  Of
equally near copies the smallest id stays.  An empty table gives an empty result.
Further columns are carried along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.llm import jaccard, mixing, packing, pii, toxicity
from panelyze.session import materialize
from panelyze.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels table rates toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.score(rows, toxicity.fit(docs, labels)).where(F.col("score") < 0.3).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by a Jaccard similarity of 0.8 over five-word shingles, keep the smallest id."""
    groups = jaccard.link_documents(docs, width=5, percent=80)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(materialize(copies, "near_copies"), "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    found = pii.find_spans(docs.select(F.struct("*").alias("row"), "text"))
    redacted = found.select("row", pii.redact(F.col("text"), F.col("spans")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return redacted.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and text forms meet their target shares."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source", "lang")
    return mixing.mix(rows).where("sampled").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token windows filled with lexically close documents; ``ids`` are little-endian 32-bit token ids."""
    return packing.pack(docs, packing.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
