"""Personal data found by weak supervision, in built-in functions only.

Patterns propose candidate spans.  Three labelers vote on each: its strict
format (regex), known values such as domains and issuer digits (gazetteer), and
cue words before it (context).  Expectation-maximisation over the counted vote
patterns estimates how reliable each labeler is; the resulting probabilities
train a logistic span classifier.  Both steps read a few hundred counts,
whatever the number of documents.

Spans of the four base kinds that pass their format checks are always kept;
the classifier decides on all other candidates.  Defined results: NULL and
empty texts have no spans; positions are code points, the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"
_HOST = "[A-Za-z0-9-]"

# Possessive quantifiers keep every search linear in the text's length; the
# look-behinds start a match only where a run of its characters starts.
BASE_PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Looser forms, kept only if the classifier accepts them.
EXTRA_PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++\x20?[\[(]at[\])]\x20?{_HOST}++(?:\x20?(?:\.|[\[(]dot[\])])\x20?{_HOST}++)++",
    "phone": r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-]\x20?[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    "id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "secret": r"(?<=(?:password|passwd|token|secret|api_key|apikey)\x20{0,2}[=:]\x20{0,2}[\x22']?)[A-Za-z0-9+/_-]{8,}+",
}

KINDS = ("email", "ip", "card", "phone", "id", "secret")

# A cheap test that a text can hold a kind at all.
_HINTS = {"email": "@|[\\[(]at[\\])]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]",
          "phone": r"\+[0-9]|[0-9]{3}[\x20.-][0-9]{4}", "id": "-[0-9]{2}-", "secret": "[=:]"}

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

_GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|io|de|fr|es|uk|eu|info)$",
    "ip": r"^(?!0+\.)(?!127\.)",
    "card": r"^(?:3[47]|4|5[1-5]|2[2-7]|6)",
    "phone": r"^\+(?:1|33|34|39|44|49)\b|555",
    "id": r"^(?!000|666|9)",
    "secret": r"(?=.*[0-9])(?=.*[A-Za-z])",
}

_CUES = {
    "email": r"(?i)(?:mail|contact|write|address|correo|courriel)\W*(?:\w+\W+)?$",
    "ip": r"(?i)(?:\bip|host|server|addr\w*|from)\W*$",
    "card": r"(?i)(?:card|visa|mastercard|amex|karte|carte|tarjeta|number)\W*(?:\w+\W+)?$",
    "phone": r"(?i)(?:phone|tel|telefon|call|fax|mobile|contact)\W*(?:\w+\W+)?$",
    "id": r"(?i)(?:ssn|social|security|id|number)\W*$",
    "secret": r"(?i)(?:password|passwd|token|secret|key)\W*$",
}

_SPAN = "array<struct<start:int,stop:int,kind:int,base:boolean,value:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _walk(items: Column, none: Column, step: Callable[[Column, Column], tuple[Column, Column, Column]],
          run: int = 512) -> Column:
    """Carry a position ``at`` from 0 through an array, and gather ``out``.

    ``step(at, item)`` gives the next position, whether to add something, and
    what.  An array is copied whenever it grows, so items are taken in runs and
    only each run's result is added to the long one.
    """

    def add(acc: Column, item: Column) -> Column:
        at, wanted, value = step(acc["at"], item)
        return F.struct(at.alias("at"), F.when(wanted, F.concat(acc["out"], F.array(value))).otherwise(acc["out"]).alias("out"))

    def join(acc: Column, first: Column) -> Column:
        part = F.aggregate(F.slice(items, first, run), F.struct(acc["at"].alias("at"), none.alias("out")), add)
        return F.transform(F.array(part), lambda p: F.struct(
            p["at"].alias("at"), F.concat(acc["out"], p["out"]).alias("out")))[0]

    firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(run))
    return F.aggregate(firsts, F.struct(F.lit(0).alias("at"), none.alias("out")), join)


def _spans(text: Column, kind: str, pattern: str, base: bool) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` that pass the kind's check.

    The pieces between matches and the matches themselves alternate, so their
    running lengths give the positions.
    """
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))

    def step(at: Column, piece: Column) -> tuple[Column, Column, Column]:
        start = at + piece["gap"]
        stop = start + F.length(piece["hit"])
        span = F.struct(start.alias("start"), stop.alias("stop"), F.lit(KINDS.index(kind)).alias("kind"),
                        F.lit(base).alias("base"), piece["hit"].alias("value"))
        return stop, piece["hit"].isNotNull() & _valid(kind, piece["hit"]), span

    none = F.array().cast(_SPAN)
    found = _walk(pieces, none, step)["out"]
    return F.when(text.rlike(_HINTS[kind]), found).otherwise(none)


def candidates(documents: DataFrame) -> DataFrame:
    """Add ``candidates``: every base span and every looser one, with its votes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.concat(*[_spans(text, k, p, True) for k, p in BASE_PATTERNS.items()])
    extra = F.concat(*[_spans(text, k, p, False) for k, p in EXTRA_PATTERNS.items()])
    docs = documents.withColumn("_base", base).withColumn("_extra", extra)
    free = F.filter("_extra", lambda e: ~F.exists(
        F.col("_base"), lambda b: (b["start"] < e["stop"]) & (e["start"] < b["stop"])))

    def voted(s: Column) -> Column:
        before = F.substr(text, F.greatest(s["start"] - 29, F.lit(1)), F.least(s["start"], F.lit(30)))

        def choose(patterns: dict[str, str], subject: Column) -> Column:
            return reduce(lambda rest, i: F.when(s["kind"] == i, subject.rlike(patterns[KINDS[i]])).otherwise(rest),
                          range(len(KINDS)), F.lit(False))

        return F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop"), s["base"].alias("base"),
            (s["base"] | s["kind"].isin(KINDS.index("id"), KINDS.index("secret"))).alias("regex"),
            choose(_GAZETTEER, s["value"]).alias("gazetteer"),
            choose(_CUES, before).alias("context"),
            (F.length(s["value"]) >= 12).alias("long"))

    return (docs.withColumn("candidates", F.array_sort(F.transform(F.concat("_base", free), voted)))
            .drop("_base", "_extra"))


VOTES = ("regex", "gazetteer", "context")


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for binary voters that err independently.

    ``votes`` has one row per vote pattern, ``counts`` how often it occurs.
    Returns the chance of a positive vote for a false and for a true candidate
    (2 x voters), and each pattern's probability of being true.
    """
    truth = 0.2 + 0.6 * votes.mean(axis=1)
    rates = np.full((2, votes.shape[1]), 0.5)
    for _ in range(rounds):
        sides = np.stack([counts * (1 - truth), counts * truth])
        # One pseudo-vote on each voter's likely side keeps rates off 0 and 1.
        rates = (sides @ votes + [[0.2], [0.8]]) / (sides.sum(axis=1, keepdims=True) + 1)
        share = (sides.sum(axis=1) + 1) / (counts.sum() + 2)
        odds = np.log(share[1] / share[0]) + votes @ np.log(rates[1] / rates[0]) \
            + (1 - votes) @ np.log((1 - rates[1]) / (1 - rates[0]))
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return rates, truth


def fit_logistic(features: np.ndarray, target: np.ndarray, counts: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Newton's method for a logistic model with soft targets and row counts."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (target - p)) - ridge * weights
        curve = (features * (counts * p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


@dataclass(frozen=True)
class SpanClassifier:
    """Weights: intercept, the three votes, length, then one per kind."""

    weights: tuple[float, ...]

    def accepts(self, span: Column) -> Column:
        flags = [F.lit(True), *[span[v] for v in VOTES], span["long"],
                 *[span["kind"] == i for i in range(len(KINDS))]]
        terms = [F.when(flag, F.lit(float(w))).otherwise(0.0) for flag, w in zip(flags, self.weights, strict=True)]
        return reduce(lambda a, b: a + b, terms) >= 0


def fit_classifier(found: DataFrame) -> SpanClassifier:
    """Fit on the counts of every vote pattern (at most 2 x 2^4 x 6 rows)."""
    cells = (found.select(F.explode("candidates").alias("c")).select("c.kind", "c.long", *[f"c.{v}" for v in VOTES])
             .groupBy("kind", "long", *VOTES).count().collect())
    size = 5 + len(KINDS)
    if not cells:
        return SpanClassifier((0.0,) * size)
    cells.sort()
    votes = np.array([[c[v] for v in VOTES] for c in cells], float)
    counts = np.array([c["count"] for c in cells], float)
    _, truth = estimate_reliability(votes, counts)
    kinds = np.array([[c["kind"] == i for i in range(len(KINDS))] for c in cells], float)
    long = np.array([[c["long"]] for c in cells], float)
    features = np.hstack([np.ones((len(cells), 1)), votes, long, kinds])
    return SpanClassifier(tuple(fit_logistic(features, truth, counts)))


def find_spans(documents: DataFrame, classifier: SpanClassifier | None = None, column: str = "spans") -> DataFrame:
    """Add the spans as ``column``, sorted by start and kind: array of (start, stop, kind, base).

    Rows are carried along as one value, so their columns may have any names;
    one named ``column`` is replaced.
    """
    found = candidates(documents.select(F.struct("*").alias("row"), "text"))
    model = classifier or fit_classifier(found)
    spans = F.transform(F.filter("candidates", lambda c: c["base"] | model.accepts(c)),
                        lambda c: F.struct(*[c[n].alias(n) for n in ("start", "stop", "kind", "base")]))
    return found.select(*[F.col("row")[c].alias(c) for c in documents.columns if c != column], spans.alias(column))


def kind_name(kind: Column) -> Column:
    return F.get(F.array(*[F.lit(k) for k in KINDS]), kind)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", kind_name(s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping
    spans the first names the whole stretch."""

    def step(at: Column, s: Column) -> tuple[Column, Column, Column]:
        piece = F.concat(F.substr(text, at + 1, s["start"] - at), F.lit("["), kind_name(s["kind"]), F.lit("]"))
        return F.greatest(at, s["stop"]), s["start"] >= at, piece

    walked = _walk(spans, F.array().cast("array<string>"), step)
    return F.when(F.size(spans) > 0, F.transform(F.array(walked), lambda w: F.concat(
        F.array_join(w["out"], ""), F.substr(text, w["at"] + 1)))[0]).otherwise(text)
