"""Language identification with a sparse linear model on character n-grams.

Multinomial logistic regression on TF-IDF weights of hashed character n-grams is trained online with
follow-the-regularised-leader and elastic-net penalties, which leave most weights at zero. A temperature,
fitted on rows that the training did not see, makes its probabilities honest.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Hashed n-grams: 2 to the power of this.
HASH_BITS = 16
#: Texts that are looked at together.
ROWS = 100
SIZES = (2, 3)


def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for i in range(sys.maxunicode + 1):
        x = chr(i)
        if x.isalpha():
            table[i] = ord(x.lower()[0])
    return table


def grams(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of all texts, and for each of them the number of its text.

    Letters count in lower case; everything between two words is one gap, and so are both ends.
    """
    points = letters[np.frombuffer("\0".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)]
    owner = np.repeat(np.arange(len(texts) + 1), [1, *(len(x) + 1 for x in texts)]) - 1
    keep = points != 0
    keep[1:] |= points[:-1] != 0
    points, owner = points[keep], owner[keep]
    points = np.concatenate(([0], points)).astype(np.uint32)
    owner = np.concatenate((owner[:1], owner))
    found, owners = [], []
    for size in SIZES:
        mixed = np.zeros(max(0, len(points) - size + 1), np.uint32)
        inner = np.ones(len(mixed), bool)
        for i in range(size):
            part = points[i:i + len(mixed)]
            mixed = (mixed ^ part) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
            if 0 < i < size - 1:
                inner &= part != 0
        inner &= (points[:len(mixed)] != 0) | (points[1:len(mixed) + 1] != 0)
        found.append(mixed[inner] >> np.uint32(32 - HASH_BITS))
        # The last character decides: a gap belongs to the text before it, a letter to its own.
        ends = np.where(points[:len(mixed)] != 0, owner[:len(mixed)], owner[1:len(mixed) + 1])
        owners.append(ends[inner])
    return np.concatenate(found), np.concatenate(owners)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram by language, inverse document frequency included
    bias: np.ndarray
    temperature: float
    letters: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 for texts without letters."""
        if not texts or not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        found, owner = grams(texts, self.letters)
        count = np.bincount(owner, minlength=len(texts))
        sums = np.stack([np.bincount(owner, w[found], len(texts)) for w in self.weights.T], axis=1)
        chance = softmax((sums / np.maximum(count, 1)[:, None] + self.bias) / self.temperature)
        best = chance.argmax(axis=1)
        return ([self.languages[b] if n else UNKNOWN for b, n in zip(best, count)],
                np.where(count > 0, chance[np.arange(len(texts)), best], 0.0))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(docs: DataFrame, rows_per_language: int = 500) -> LanguageModel:
    """Fit a model to the columns ``text`` and ``lang`` of ``docs``.

    About ``rows_per_language`` rows of each language are used, chosen by a hash of the text; this bounds
    what reaches the driver, as hashed n-gram counts. Rows without a language, or without letters, teach
    nothing; without any others the model answers ``und``.
    """
    letters = letter_table()
    labelled = docs.filter("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << HASH_BITS, 0)), np.zeros(0), 1.0, letters)
    share = F.try_element_at(F.create_map(*(F.lit(v) for k, n in sizes.items() for v in (k, rows_per_language / n))), F.col("lang"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)

    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            pairs = [np.unique(grams([x], letters)[0], return_counts=True) for x in texts.to_pylist()]
            yield pa.array([{"gram": g.astype(np.int32), "n": n.astype(np.int32)} for g, n in pairs],
                           pa.struct([("gram", pa.list_(pa.int32())), ("n", pa.list_(pa.int32()))]))

    # The copies of a text have one hash, and count once.
    sample = (labelled.filter(place < share).select("lang", "text").distinct()
              .select("lang", F.arrow_udf(counts, "struct<gram: array<int>, n: array<int>>")("text").alias("x")).collect())
    rows = sorted(((r.lang, np.array(r.x.gram, np.int64), np.array(r.x.n, float)) for r in sample if r.x.gram),
                  key=lambda r: (len(r[1]), r[1].tolist(), r[0]))
    return fit(rows, letters)


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], letters: np.ndarray, epochs: int = 3, alpha: float = 2.0,
        beta: float = 0.1, l1: float = 1e-4, l2: float = 1e-4, seed: int = 7) -> LanguageModel:
    """Train on (language, n-grams, counts) rows; every fifth row is kept back for the temperature."""
    languages = sorted({r[0] for r in rows})
    order = np.random.default_rng(seed).permutation(len(rows))
    frequency = np.zeros(1 << HASH_BITS)
    for _, gram, _ in rows:
        frequency[gram] += 1
    rarity = np.log((1 + len(rows)) / (1 + frequency)) + 1
    data = [(languages.index(rows[i][0]), rows[i][1], rows[i][2] / rows[i][2].sum() * rarity[rows[i][1]]) for i in order]
    z, n = np.zeros((2, 1 << HASH_BITS, len(languages)))
    bias = np.zeros(len(languages))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    taught = [x for i, x in enumerate(data) if i % 5] or data
    for _ in range(epochs):
        for label, gram, value in taught:
            w = weights(z[gram], n[gram])
            error = softmax(value @ w + bias)
            error[label] -= 1
            slope = value[:, None] * error
            z[gram] += slope - (np.sqrt(n[gram] + slope ** 2) - np.sqrt(n[gram])) / alpha * w
            n[gram] += slope ** 2
            bias -= 0.01 * error
    w = weights(z, n)
    held = data[::5]
    logits = np.array([value @ w[gram] + bias for _, gram, value in held])
    labels = np.array([label for label, _, _ in held])
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    temperature = min(np.geomspace(0.2, 5, 60), key=loss) if len(held) else 1.0
    return LanguageModel(languages, (w * rarity[:, None]).astype(np.float32), bias, float(temperature), letters)


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """Struct column of ``lang`` and ``score`` (0 to 1); a text that is null or has no letter is ``und``, 0."""

    def run(texts: pa.Array) -> pa.Array:
        # A few texts at a time, as each of their characters takes many times its size in n-grams.
        parts = [model.predict([x or "" for x in texts.slice(i, ROWS).to_pylist()]) for i in range(0, max(1, len(texts)), ROWS)]
        names, scores = [x for p in parts for x in p[0]], np.concatenate([p[1] for p in parts])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(run, "struct<lang: string, score: double>").asNondeterministic()(text)
