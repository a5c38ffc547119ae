"""Quality rules as a bitmask ledger.

``ledger`` evaluates every rule once per document and stores the measurements
and one failure bit per rule.  A policy is a set of rules under a version name;
applying one, or comparing many, only reads the ledger's bits, never the texts.

Defined results: a NULL text has no words and fails ``few_words``; repeated
rows are judged one by one; an empty table gives an empty ledger.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]"
_SYMBOLS = r"[#*$%&|<>]"

# Rules in bit order: name -> condition under which a document fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines > 0 AND 100 * n_dup_lines > 50 * n_lines",
    "word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 20 * n_words)",
    "shouting": "2 * n_upper > n_letters",
    "few_letters": "2 * n_letters < word_chars",
}

# The base rules come first; later versions add rules.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": ("few_words", "repeated_words"),
    "v2": tuple(RULES),
}


def policy_mask(rules: Iterable[str]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in set(rules))


def _window_hashes(words: Column) -> Column:
    """A hash of each window of three words; NULL if there is none."""
    return F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))


def measure(documents: DataFrame) -> DataFrame:
    """Measurements of (doc_id, text), all from built-in functions."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents.select("doc_id", text.alias("_text"))
    docs = docs.withColumn("_words", F.array_remove(F.split("_text", _SPACE + "+"), ""))
    docs = docs.withColumn("_windows", _window_hashes(F.col("_words")))
    docs = docs.withColumn("_sorted", F.sort_array("_windows"))
    # Most texts repeat no window; only the others get their positions sorted.
    docs = docs.withColumn("_repeats", F.exists(
        F.sequence(F.lit(1), F.greatest(F.size("_sorted") - 1, F.lit(1))),
        lambda i: F.get("_sorted", i) == F.get("_sorted", i - 1)))
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_placed", F.when(F.col("_repeats"), placed))
    repeated = F.filter("_placed", lambda w, k: (
        (F.get("_placed", k - 1)["h"] == w["h"]) | (F.get("_placed", k + 1)["h"] == w["h"])))
    docs = docs.withColumn("_starts", F.sort_array(F.transform(repeated, lambda w: w["i"])))
    # Windows start at least one word apart and cover three words each.
    covered = F.aggregate(
        F.transform("_starts", lambda s, k: F.least(
            F.lit(3), F.coalesce(F.get("_starts", k + 1) - s, F.lit(3)))),
        F.lit(0).cast("long"), lambda a, x: a + x)
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(_WORD))
    docs = docs.withColumn("_lines", lines)
    return docs.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.length(F.regexp_replace("_text", r"\P{L}+", "")).cast("long").alias("n_letters"),
        F.length(F.regexp_replace("_text", r"\P{Lu}+", "")).cast("long").alias("n_upper"))


def ledger(documents: DataFrame) -> DataFrame:
    """Measurements plus ``failures``: bit i is set when rule i fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(documents).withColumn("failures", failures)


def apply_policy(entries: DataFrame, rules: Iterable[str], column: str = "kept") -> DataFrame:
    """Add a boolean: true when no rule of the policy fails."""
    return entries.withColumn(column, F.col("failures").bitwiseAND(F.lit(policy_mask(rules))) == 0)


def sole_failure(rules: Iterable[str]) -> Column:
    """The one rule of the policy that a document fails, or NULL if it fails none or several."""
    hit = F.col("failures").bitwiseAND(F.lit(policy_mask(rules)))
    return F.coalesce(*[F.when(hit == 1 << i, F.lit(rule)) for i, rule in enumerate(RULES)])


def ablation(entries: DataFrame, policies: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """Per policy version and rule: documents the rule rejects, and those that
    no other rule of the policy rejects (what dropping the rule would keep)."""
    masks = {v: policy_mask(r) for v, r in (POLICIES if policies is None else policies).items()}
    counts = entries.groupBy("failures").agg(F.count("*").alias("n"))
    cells = []
    for version, mask in masks.items():
        for i, rule in enumerate(RULES):
            if mask >> i & 1:
                cells.append(F.struct(F.lit(version).alias("policy"), F.lit(rule).alias("rule"),
                                      F.lit(1 << i).alias("bit"), F.lit(mask).alias("mask")))
    rows = counts.select("failures", "n", F.explode(F.array(*cells)).alias("c")).select("failures", "n", "c.*")
    hit = F.col("failures").bitwiseAND(F.col("mask"))
    return rows.groupBy("policy", "rule").agg(
        F.sum(F.when(hit.bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
        F.sum(F.when(hit == F.col("bit"), F.col("n")).otherwise(0)).alias("rejected_alone"))
