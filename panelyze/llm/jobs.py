"""The corpus operators applied to whole tables, with production parameters.

Every job takes (spark, folder of tables) and returns one result table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.llm import (context_mixing, jaccard, licenses, mixing, packing, pii, prefix_trie, quality, repeats,
                          spelling, topk, toxicity, warc)
from panelyze.session import fresh_path, materialize
from panelyze.sources.tables import table_path


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def _id_bucket(modulus: int) -> Column:
    """A stable fold of a document: crc32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def warc_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as deduplicated WARC archives and list the records read back."""
    path = fresh_path(spark, "warc")
    warc.write_archives(read(spark, tables, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).drop("payload")


def score_language(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under the corpus's own model; every tenth is held out."""
    return context_mixing.score_documents(read(spark, tables, "documents"), _id_bucket(10) == 0)


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; every fourth one is held out of training."""
    documents, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    model = toxicity.fit(documents, labels.where(_id_bucket(4) != 2))
    scored = toxicity.score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", (_id_bucket(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def remove_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones have."""
    cut = repeats.remove_repeats(read(spark, tables, "documents"), size=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Spans of personal data in every document."""
    found = pii.find_spans(read(spark, tables, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == pii.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in pii.BASE_PATTERNS],
                        F.sha2(pii.span_list(base), 256).alias("base_sha256"),
                        pii.span_list(F.col("spans")).alias("spans"))


def link_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets overlap by at least 90 %."""
    return jaccard.link_documents(read(spark, tables, "documents"), width=3, percent=90)


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Sampling probability and draw of every document for the target mix."""
    return mixing.mix(read(spark, tables, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "weight", "sampled")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding."""
    vectors = read(spark, tables, "embeddings").select("vec_id", topk.quantise(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in windows of 1024 tokens; token ids as a checksum per piece."""
    pieces = packing.pack(read(spark, tables, "documents"), packing.read_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def quality_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Every quality rule's result per document, the current policy's verdict, and what each rule costs.

    ``sole_rule`` is the rule without which the policy would keep the document,
    and ``sole_rule_documents`` the number of documents that this rule alone rejects.
    The texts are read once; verdicts and costs come from the stored ledger.
    """
    policy = {"v2": quality.POLICIES["v2"]}
    entries = materialize(quality.ledger(read(spark, tables, "documents")), "quality_ledger")
    # One row per rule.
    costs = F.broadcast(quality.ablation(entries, policy).select(
        F.col("rule").alias("sole_rule"), F.col("rejected_alone").alias("sole_rule_documents")))
    judged = quality.apply_policy(entries, policy["v2"]).withColumn("sole_rule", quality.sole_failure(policy["v2"]))
    return judged.join(costs, "sole_rule", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failures").bitwiseAND(quality.policy_mask(quality.POLICIES["v1"])) != 0).alias("base_failed"),
        "kept", "failures", "sole_rule", "sole_rule_documents")


def conversation_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """The trie of all conversations that begin alike, with what each shared prefix saves."""
    return prefix_trie.prefix_trie(prefix_trie.number_turns(read(spark, tables, "conversations")))


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Rare words of all documents with the frequent words that they are variants of."""
    return spelling.group_variants(spelling.running_words(read(spark, tables, "documents")))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that every document names, with the confidence of the surest notice."""
    found = licenses.find_licenses(read(spark, tables, "documents"))
    base = F.filter("detections", lambda d: d["base"])
    shown = F.filter("detections", lambda d: d["base"] | d["kept"])

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d["first_word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda d: d["first_word"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(shown).alias("labels"),
        F.coalesce(F.array_max(F.transform(shown, lambda d: d["confidence"])), F.lit(0.0)).alias("score"))
