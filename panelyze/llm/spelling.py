"""Spelling variants: rare words that differ in one letter from a much more frequent word.

All pairs of words at an edit distance of one are found by exact signatures.
A word's letters form a multiset, which is a binary vector with one place per
letter and repetition.  One replaced letter changes two places, one added letter
changes one.  The alphabet is partitioned, and a signature holds a word's letters
outside of two parts (or of one, for words whose lengths differ), for every choice
of these parts: near words agree in at least one.  One edit also leaves the first
or the last half of a word as it is, so that half is part of the signature and
keeps apart the many words made of the same letters.  Words with an equal signature
meet in a join and are verified there.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelyze.session import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FREQUENT_FIRST = "entiarhouscldgbmzfwyqxvpkj"
_PARTS = 4


def _parts() -> list[str]:
    """The letters of each part: frequent ones dealt in turn, others by code point."""
    return ["".join([*_FREQUENT_FIRST[p::_PARTS], *(chr(c) for c in range(0xC0, 0x100) if c % _PARTS == p)])
            for p in range(_PARTS)]


def running_words(documents: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters, A-Z lower-cased; NULL and empty texts have none."""
    runs = F.split(F.translate("text", _UPPER, _UPPER.lower()), "[^a-zÀ-ÿ]+")
    return documents.select("doc_id", F.explode(runs).alias("word")).where("word <> ''")


def _signatures(omitted: int, length: Column) -> Column:
    """One signature per choice of omitted parts and per half, for near words of which the shorter has ``length``."""
    half = F.floor(length / 2).cast("int")
    halves = [F.substring("word", F.lit(1), half), F.substring("word", F.length("word") - half + 1, half)]
    parts = _parts()
    return F.array(*[
        F.concat_ws("|", F.lit(f"{omitted}{''.join(map(str, chosen))}{side}"), length, text,
                    F.translate("letters", "".join(parts[p] for p in chosen), ""))
        for chosen in combinations(range(_PARTS), omitted) for side, text in enumerate(halves)])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every ordered pair of words at an edit distance of one, from distinct (word, n)."""
    lettered = words.withColumn("letters", F.array_join(F.array_sort(F.split("word", "")), ""))
    length = F.length("word")
    same, shorter, longer = _signatures(2, length), _signatures(1, length), _signatures(1, length - 1)

    def side(name: str, signatures: Column) -> DataFrame:
        return lettered.select(F.col("word").alias(name), F.col("n").alias(f"{name}_n"), F.explode(signatures).alias("signature"))

    # Each word becomes some twenty signatures, which Spark does not foresee: the join must not be
    # taken for a small one, whose table would pass through the driver.
    found = (side("a", F.concat(same, shorter)).join(side("b", F.concat(same, longer)).hint("merge"), "signature")
             .where((F.length("a") < F.length("b")) | (F.col("a") < F.col("b")))
             .where(F.levenshtein("a", "b", 1) == 1))
    pairs = materialize(found.select("a", "a_n", "b", "b_n").distinct(), "near_words")
    return (pairs.toDF("word", "n", "near", "near_n")
            .unionAll(pairs.select("b", "b_n", "a", "a_n")))


def group_variants(occurrences: DataFrame, min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """Forms and roots of all words with at least ``min_length`` letters and ``min_count`` occurrences.

    ``occurrences`` has one row per running ``word``.  A word's form is its most
    frequent near word (ties: the smallest), if that is ``factor`` times as
    frequent; following forms leads to the root, which is the word itself if it
    has no form.  Returns (word, form, root, n, n_near, form_n).
    """
    words = materialize(occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= min_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    frequent = -F.col("best.rank") >= factor * F.col("n")
    forms = materialize(words.join(best.hint("merge"), "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")), "word_forms")
    # Counts grow by a factor with each step, so chains are short; every round doubles the steps taken.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word_roots")
    return forms.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
