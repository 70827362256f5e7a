"""Toxicity scores from a weighted lexicon that is matched with an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and digits that stand for letters as
those letters, everything else between words as one space. The lexicon holds beginnings of words, so endings
don't hide a word; words of up to three letters are held whole. Exception phrases are two-word contexts in which a listed word is harmless. The weights
found are summed, divided by the root of the text's length in words, and turned into a chance.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.session import snapshot

#: Digits and signs that stand for letters; l, 1 and ! all fold to i, as any of them may stand for another.
DIGITS = {"0": "o", "1": "i", "!": "i", "l": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t"}
#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = {"а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
               "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ο": "o",
               "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ν": "v"}
#: Words of fewer letters are listed whole, with the space after them.
SHORTEST, LONGEST = 4, 14


class Folding(dict):
    """A table for ``str.translate`` that learns a character when it first comes up.

    Letters, digits and their marks stay, invisible characters go, and everything else becomes a space.
    """

    def __missing__(self, code: int) -> int | str | None:
        kind = unicodedata.category(chr(code))
        self[code] = code if kind[0] in "LMN" else None if kind == "Cf" else " "
        return self[code]


FOLD = Folding(str.maketrans(DIGITS | LOOK_ALIKES))


def folded(text: str) -> str:
    text = re.sub(r"!+(?!\w)", " ", text.lower())  # after a word, it stands for no letter
    return " ".join(["", *text.translate(FOLD).split(), ""])


@dataclass
class Lexicon:
    """Weights of word beginnings (folded; a space at the end stands for the end of the word), harmless two-word phrases, and how a density becomes a chance."""

    weights: dict[str, float]
    exceptions: frozenset[str] = field(default_factory=frozenset)
    slope: float = 1.0
    offset: float = -3.0

    def __post_init__(self) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            self.automaton.add_word(" " + word, (len(word), weight))
        if self.weights:
            self.automaton.make_automaton()

    def matches(self, text: str) -> Iterable[tuple[str, float]]:
        """The two-word phrase at each match in a folded text, and its weight; exceptions weigh nothing."""
        if not self.weights:
            return
        for end, (size, weight) in self.automaton.iter(text):
            start = end - size + 1
            middle = text.index(" ", end)
            stop = text.find(" ", middle + 1)
            phrase = text[start:stop if stop > 0 else middle]
            yield phrase, 0.0 if phrase in self.exceptions else weight

    def density(self, text: str) -> float:
        text = folded(text)
        return sum(w for _, w in self.matches(text)) / max(1, text.count(" ") - 1) ** 0.5

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-(self.slope * self.density(text) + self.offset))))


def learn(docs: DataFrame, labels: DataFrame, most_rows: int = 8000) -> Lexicon:
    """Learn a lexicon from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    About ``most_rows`` labelled rows are used, a third of them toxic, chosen by a hash of the id; this bounds
    what reaches the driver, as sets of words. Rows with a null label or text teach nothing. Without toxic
    rows the lexicon is empty and every text scores low.
    """
    known = labels.filter("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, most_rows / 3 / max(1, sizes.get(1, 0))).otherwise(most_rows / 1.5 / max(1, sizes.get(0, 0)))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20) < share)
    # At most about most_rows ids, whatever the size of the tables.
    sample = snapshot(docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id").select("toxic", "text"))

    def words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(folded(x).split())) for x in texts.to_pylist()], pa.list_(pa.string()))

    rows = sample.select("toxic", F.arrow_udf(words, "array<string>")("text").alias("words")).distinct().toLocalIterator()
    seen: dict[int, list[list[str]]] = {0: [], 1: []}
    for r in rows:
        seen[r.toxic].append([sys.intern(x) for x in r.words])  # one copy of each word in memory
    lexicon = Lexicon(choose_words(seen[1], seen[0]))

    def phrases(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({p for p, _ in lexicon.matches(folded(x))}) for x in texts.to_pylist()], pa.list_(pa.string()))

    found = (sample.select("toxic", F.explode(F.arrow_udf(phrases, "array<string>")("text")).alias("phrase"))
             .groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).filter("toxic = 0 and n >= 2"))
    lexicon = replace(lexicon, exceptions=frozenset(r.phrase for r in found.collect()))

    def density(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.density(x) for x in texts.to_pylist()], pa.float64())

    points = sample.select("toxic", F.arrow_udf(density, "double")("text").alias("x")).collect()
    slope, offset = logistic(np.array([p.x for p in points]), np.array([p.toxic for p in points]))
    return replace(lexicon, slope=slope, offset=offset)


def choose_words(toxic: list[Collection[str]], clean: list[Collection[str]], times: int = 8) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with the log of how much commoner they are there.

    Each step takes, among beginnings at least 50 times commoner there, the one that adds most weight to toxic
    texts that aren't yet covered ``times`` times; of equals the longest, which says most.
    """
    def starts(words: Collection[str]) -> set[str]:
        return {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)} | {w + " " for w in words if len(w) < SHORTEST}

    # Sixteen texts are enough to tell a rare word from chance, however many there are.
    least = max(2, min(16, len(toxic) // 100))
    seen = Counter(x for words in toxic for x in starts(words))
    seen = {x: n for x, n in seen.items() if n >= least}
    other = Counter(x for words in clean for x in starts(words) if x in seen)
    # One standard deviation less than was counted, so that a few chance hits don't make a word toxic.
    weight = {x: float(np.log((n - n ** 0.5 + 0.5) / (len(toxic) + 1)) - np.log((other[x] + 0.5) / (len(clean) + 1))) for x, n in seen.items()}
    weight = {x: w for x, w in weight.items() if w > np.log(50)}
    where: dict[str, list[int]] = {x: [] for x in weight}
    for i, words in enumerate(toxic):
        for x in starts(words):
            if x in where:
                where[x].append(i)
    need = np.full(len(toxic), times)
    where = {x: np.array(i) for x, i in where.items()}
    chosen: dict[str, float] = {}
    while where:
        gain = {x: int(np.count_nonzero(need[i])) for x, i in where.items()}
        best = max(gain, key=lambda x: (gain[x] * weight[x], len(x), x))
        if gain[best] < least:
            break
        need[where[best]] = np.maximum(need[where[best]] - 1, 0)
        chosen[best] = weight[best]
        where = {x: i for x, i in where.items() if gain[x] >= least and not x.startswith(best) and not best.startswith(x)}
    return chosen


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic regression with a slight penalty, both classes weighing the same."""
    if len(set(y.tolist())) < 2:
        return 1.0, -3.0
    scale = x.std() or 1.0
    data = np.stack([x / scale, np.ones(len(x))], axis=1)
    share = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-data @ w))
        slope = data.T @ (share * (p - y)) + 0.01 * w
        bend = (data * (share * p * (1 - p))[:, None]).T @ data + 0.01 * np.eye(2)
        w -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(w[0] / scale), float(w[1])


def toxicity_of(text: Column | str, lexicon: Lexicon) -> Column:
    """Column of scores from 0 to 1; a null text scores as an empty one."""
    parts = lexicon.weights, lexicon.exceptions, lexicon.slope, lexicon.offset

    def run(texts: pa.Array) -> pa.Array:
        own = Lexicon(*parts)
        return pa.array([own.score(x or "") for x in texts.to_pylist()], pa.float64())

    return F.arrow_udf(run, "double")(text)
