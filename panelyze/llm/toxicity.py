"""Toxic documents by a gapped string kernel and a support vector machine.

Two words are alike when they share subsequences of four characters; gaps
inside a subsequence lower its weight, so an insult with inserted or swapped
characters stays close to the plain one.  A squared-hinge support vector
machine is trained on words of labelled documents in the space that Nystroem
landmarks span.  Its decision function is linear in the subsequences, so it is
stored as one weight per subsequence (32^4 floats) and scoring costs the same
for any number of landmarks.

A document's score combines its worst word and the number of words on the
toxic side, calibrated on documents that the machine was not trained on.
Defined results: NULL and empty texts get the score of a text without any
toxic word; without labels of both kinds every score is the share of toxic
labels (0 if there are none); repeated rows get equal scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CODES = 32
_REACH = 7  # a subsequence spans at most so many characters
_DECAY = 0.7
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LONGEST = 24
_WINDOWS = ((24, 8), (12, 4))  # size and stride: in the short ones a short insult stands out
_SPACED = re.compile(r"(?<![^\W_])(?:[^\W_][ ._*-]){3,}[^\W_](?![^\W_])")
_SEPARATOR = re.compile("[ ._*-]")
_OFFSETS = list(combinations(range(1, _REACH), 3))


def _alphabet() -> np.ndarray:
    """Code points to 1..31: letters, look-alike digits and signs with their letter, the rest shared out."""
    codes = 27 + np.arange(0x3000) % (_CODES - 27)
    for i, letter in enumerate("abcdefghijklmnopqrstuvwxyz"):
        codes[ord(letter)] = codes[ord(letter.upper())] = i + 1
    for sign, letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}.items():
        codes[ord(sign)] = codes[ord(letter)]
    codes[0] = 0
    return codes.astype(np.int32)


_TABLE = _alphabet()


def _flat(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words with gaps of zeros between them, each word's start and length."""
    gap = "\0" * (_REACH - 1)
    text = (gap.join(words) + gap).encode("utf-32-le", "surrogatepass")
    points = np.frombuffer(text, "<u4")
    codes = _TABLE[np.where(points < len(_TABLE), points, 0x2FFF)]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate([[0], np.cumsum(sizes + _REACH - 1)[:-1]])
    return codes, starts, sizes


def _scale(sizes: np.ndarray) -> np.ndarray:
    """The kernel's normaliser: the norm of a word whose subsequences all differ."""
    total = np.zeros(len(sizes))
    for *_, last in _OFFSETS:
        total += np.maximum(sizes - last, 0) * _DECAY ** (2 * last)
    return np.sqrt(np.maximum(total, _DECAY ** 6))


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Inner product of each word's normalised subsequences with ``weights``."""
    if not words:
        return np.zeros(0)
    codes, starts, sizes = _flat(words)
    total = np.zeros(len(codes), np.float32)
    n = len(codes) - _REACH + 1
    first, second, third = (codes * _CODES ** i for i in (3, 2, 1))
    for a, b, c in _OFFSETS:
        total[:n] += (weights[first[:n] + second[a:a + n] + third[b:b + n] + codes[c:c + n]]
                      * np.float32(_DECAY ** c))
    return np.add.reduceat(total, starts) / _scale(sizes)


def subsequences(word: str) -> tuple[np.ndarray, np.ndarray]:
    """The word's normalised feature vector: its four-character subsequences and their weights."""
    codes, _, sizes = _flat([word])
    n = len(codes) - _REACH + 1
    found, weights = [], []
    for a, b, c in _OFFSETS:
        places = np.stack([codes[:n], codes[a:a + n], codes[b:b + n], codes[c:c + n]])
        places = places[:, (places > 0).all(axis=0)]
        found.append(_CODES ** np.arange(3, -1, -1) @ places)
        weights.append(np.full(places.shape[1], _DECAY ** c))
    slots, code = np.unique(np.concatenate(found), return_inverse=True)
    total = np.bincount(code, np.concatenate(weights), minlength=len(slots)) / _scale(sizes)[0]
    return slots, total.astype(np.float32)


def kernel(words: list[str], marks: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Kernel values of words (rows) and landmarks (columns); one table serves all landmarks in turn."""
    table, out = np.zeros(_CODES ** 4, np.float32), np.empty((len(words), len(marks)))
    for j, (slots, weights) in enumerate(marks):
        table[slots] = weights
        out[:, j] = word_scores(words, table)
        table[slots] = 0
    return out


def windows(word: str) -> list[str]:
    """The word itself, or overlapping parts that cover one of over 24 characters."""
    if len(word) <= _LONGEST:
        return [word]
    return [word[i:i + size] for size, stride in _WINDOWS
            for i in (*range(0, len(word) - size, stride), len(word) - size)]


def words_of(text: str | None) -> list[str]:
    """Distinct lower-case words, long ones in overlapping parts; spaced-out letters are joined."""
    text = (text or "").lower()
    found = {*_WORD.findall(text), *(_SEPARATOR.sub("", m) for m in _SPACED.findall(text))}
    return list({part for word in found for part in windows(word)})


def fit_machine(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Squared-hinge linear support vector machine by Newton's method; the last weight is the bias."""
    x = np.hstack([features, np.ones((len(features), 1))])
    cost = np.where(labels > 0, len(labels) / max((labels > 0).sum(), 1), len(labels) / max((labels < 0).sum(), 1)) / 2
    w = np.zeros(x.shape[1])
    for _ in range(20):
        active = labels * (x @ w) < 1
        part, c = x[active], cost[active][:, None]
        new = np.linalg.solve(np.eye(len(w)) * penalty + part.T @ (part * c), part.T @ (c[:, 0] * labels[active]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _one_per_copy(documents: list[list[str]]) -> list[list[str]]:
    """Copies and near copies share their word of smallest hash; keep the first of each."""
    return list({min((crc32(w.encode("utf-8", "replace")) for w in words), default=0): words
                 for words in reversed(documents)}.values())


def telling_words(toxic: list[list[str]], clean: list[list[str]]) -> tuple[list[str], list[str]]:
    """Words that occur in toxic documents too often to do so by chance, and
    the words of clean ones, most frequent first."""
    toxic, clean = _one_per_copy(toxic), _one_per_copy(clean)
    bad = Counter(w for words in toxic for w in words)
    good = Counter(w for words in clean for w in words)
    share = len(toxic) / max(len(toxic) + len(clean), 1)
    sizes = np.sort(list(bad.values()))
    positive = [w for w, n in bad.items() if good[w] <= 0.02 * n and len(w) > 2
                and share ** n * (len(sizes) - np.searchsorted(sizes, n)) < 0.05]
    positive.sort(key=lambda w: (-bad[w], w))
    return positive, sorted(good, key=lambda w: (-good[w], w))


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float
    link: tuple[float, float, float]

    def evidence(self, texts: list[list[str]]) -> np.ndarray:
        """Per document its highest word score and the number of words above 0."""
        vocabulary: dict[str, int] = {}
        rows = [[vocabulary.setdefault(w, len(vocabulary)) for w in words] for words in texts]
        scores = word_scores(list(vocabulary), self.weights) + self.bias
        out = np.tile([-2.0, 0.0], (len(texts), 1))
        for i, row in enumerate(rows):
            if row:
                own = scores[row]
                out[i] = max(own.max(), -2.0), np.log1p((own > 0).sum())
        return np.clip(out, -2.0, 4.0)

    def score(self, texts: list[list[str]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.link[1:] + self.link[0], -30, 30)))


def _fit_words(positive: list[str], negative: list[str], marks: list[str]) -> tuple[np.ndarray, float]:
    """Train in the space of the landmarks ``marks``; one weight per subsequence, and the bias."""
    points, maps = positive + negative, [subsequences(m) for m in marks]
    among = kernel(marks, maps)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    kept = values > 1e-4 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    w = fit_machine(kernel(points, maps) @ root, np.where(np.arange(len(points)) < len(positive), 1.0, -1.0))
    weights = np.zeros(_CODES ** 4, np.float32)
    for (slots, values), alpha in zip(maps, root @ w[:-1], strict=True):
        weights[slots] += np.float32(alpha) * values
    return weights, float(w[-1])


def train(toxic: list[list[str]], clean: list[list[str]], odds: float, landmarks: int = 200,
          negatives: int = 6000) -> ToxicityModel:
    """``toxic`` and ``clean`` hold documents as word lists; every other one calibrates.

    ``odds`` is the odds of a toxic label among all labelled documents, since
    the two lists may be sampled at different rates.
    """
    base = float(np.log(max(odds, 1e-9)))
    positive, common = telling_words(toxic[::2], clean[::2])
    if not positive or not clean:
        return ToxicityModel(np.zeros(_CODES ** 4, np.float32), -1.0, (base, 0.0, 0.0))
    positive = positive[:2000]
    # Start from the most frequent clean words, then add those that look most toxic so far.
    chosen = common[:negatives // 4]
    marks = positive[:landmarks // 2] + common[:landmarks // 8]
    for _ in range(4):
        weights, bias = _fit_words(positive, chosen, marks)
        hardest = np.argsort(-word_scores(common, weights), kind="stable")
        hard = [common[i] for i in hardest[:negatives // 4]]
        chosen = list(dict.fromkeys(chosen + hard))
        marks = list(dict.fromkeys(marks + hard[:landmarks // 8]))
    machine = ToxicityModel(weights, bias, (0.0, 0.0, 0.0))
    # Calibration: weighted so that the classes have their share among all labels.
    held = toxic[1::2] + clean[1::2]
    x = np.hstack([np.ones((len(held), 1)), machine.evidence(held)])
    y = (np.arange(len(held)) < len(toxic[1::2])).astype(float)
    each = np.where(y > 0, odds / max(y.sum(), 1), 1 / max((1 - y).sum(), 1)) * len(held) / (1 + odds)
    link = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ link, -30, 30)))
        slope = x.T @ (each * (y - p)) - 0.1 * link
        link = link + np.linalg.solve((x * (each * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return ToxicityModel(weights, bias, tuple(map(float, link)))


def fit(documents: DataFrame, labels: DataFrame, per_label: int = 2500) -> ToxicityModel:
    """Train on at most ``per_label`` documents of each label, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1).  The bound keeps training on one
    machine; scoring reads every document.
    """
    labelled = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    chosen = None
    for label in (0, 1):
        part = labelled.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = part if chosen is None else chosen.union(part)
    # At most 2 * per_label ids, so the broadcast is bounded.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toLocalIterator()
    found: dict[int, list[tuple[int, list[str]]]] = {0: [], 1: []}
    known: dict[str, str] = {}  # documents share their words' memory
    for r in rows:
        found[r["toxic"]].append((r["doc_id"], [known.setdefault(w, w) for w in sorted(words_of(r["text"]))]))
    toxic, clean = ([words for _, words in sorted(found[k])] for k in (1, 0))
    return train(toxic, clean, counts.get(1, 0) / max(counts.get(0, 0), 1))


def score(documents: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add the toxicity score (0 to 1) of each document as ``column``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            # Slices of about two million characters, so that long texts need no more memory than short ones.
            slices = texts.fillna("").str.len().cumsum() // 2_000_000
            out = [shared.value.score([words_of(t) for t in part]) for _, part in texts.groupby(slices, sort=False)]
            yield pd.Series(np.concatenate(out) if out else [], dtype="float64")

    return documents.withColumn(column, scores("text"))
