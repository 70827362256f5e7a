"""Finding and removing benchmark passages in a corpus with a suffix automaton.

The automaton holds every passage of every benchmark item at once. A document's words are streamed through
it; at each word it gives the longest passage of any item that ends there, so one pass finds all overlaps,
whatever the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.session import snapshot

#: Benchmark text (UTF-8 bytes) that one automaton holds. A larger benchmark is taken in blocks.
BLOCK_BYTES = 8 << 20

#: Words are runs of 0-9, a-z and everything outside ASCII; A-Z count as a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))

OVERLAPS = "struct<n_words: bigint, spans: array<struct<start: int, stop: int>>, items: array<string>, rest: string>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class SuffixAutomaton:
    """All passages of a set of word sequences.

    A state stands for passages that end at the same places; ``length`` is that of its longest one and
    ``link`` leads to the state of its longest shorter ending.
    """

    def __init__(self) -> None:
        self.length, self.link, self.next = [0], [-1], [{}]

    def add(self, sequence: list[int]) -> None:
        last = 0
        for x in sequence:
            last = self._extend(last, x)

    def _extend(self, last: int, x: int) -> int:
        known = self.next[last].get(x)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is None:
            new = self._state(self.length[last] + 1, {})
            while last >= 0 and x not in self.next[last]:
                self.next[last][x] = new
                last = self.link[last]
            if last < 0:
                self.link[new] = 0
                return new
            known = self.next[last][x]
            if self.length[known] == self.length[last] + 1:
                self.link[new] = known
                return new
        else:
            new = -1
        copy = self._state(self.length[last] + 1, dict(self.next[known]))
        self.link[copy] = self.link[known]
        self.link[known] = copy
        if new >= 0:
            self.link[new] = copy
        while last >= 0 and self.next[last].get(x) == known:
            self.next[last][x] = copy
            last = self.link[last]
        return new if new >= 0 else copy

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(0)
        self.next.append(following)
        return len(self.length) - 1

    def matches(self, sequence: list[int]) -> Iterator[tuple[int, int]]:
        """After each element: the state and the length of the longest known passage that ends there."""
        state = length = 0
        for x in sequence:
            while state and x not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if x in self.next[state]:
                state, length = self.next[state][x], length + 1
            yield state, length

    def ending(self, state: int, size: int) -> int:
        """The state of the last ``size`` elements of a state's passages."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state


class PassageFinder:
    """Finds windows of ``window`` consecutive item words in documents; an item of fewer words is one window."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.window, self.numbers, self.automaton = window, {}, SuffixAutomaton()
        sequences = [(name, [self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)]) for name, text in items]
        for _, sequence in sequences:
            self.automaton.add(sequence)
        #: Items by the state and the length of their windows.
        self.items: dict[tuple[int, int], set[str | None]] = {}
        self.short = sorted({len(s) for _, s in sequences if 0 < len(s) < window})
        for name, sequence in sequences:
            size = min(window, len(sequence))
            for state, length in self.automaton.matches(sequence):
                if size and length >= size:
                    self.items.setdefault((self.automaton.ending(state, size), size), set()).add(name)
        self.least = min([*self.short, window])

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Merged word ranges that are covered by windows, and the items that these come from."""
        numbers = np.fromiter((self.numbers.get(w, -1) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], numbers >= 0, [False])).astype(np.int8)))
        spans: list[tuple[int, int]] = []
        items: set[str | None] = set()
        for start, stop in edges.reshape(-1, 2)[edges[1::2] - edges[::2] >= self.least].tolist():
            for i, (state, length) in enumerate(self.automaton.matches(numbers[start:stop].tolist()), start + 1):
                for size in (*self.short, self.window):
                    if length < size:
                        break
                    found = self.items.get((self.automaton.ending(state, size), size))
                    if found:
                        items |= found
                        spans.append((i - size, i))
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def with_overlaps(docs: DataFrame, items: DataFrame, window: int = 10, column: str = "overlaps", cut: bool = False) -> DataFrame:
    """``docs`` with a struct of ``n_words``, ``spans`` (word ranges that occur in ``items``) and ``items``.

    ``docs`` has a column ``text``; ``items`` has ``item_id`` and ``text``. Null texts have no words. Items
    are read in blocks of bounded size; with more than one block, the documents are written to the shared
    checkpoint folder between them, so that tasks hold one automaton at a time. With ``cut``, the struct's ``rest`` is the
    text without the spans, or null if it has none; the same Python worker does both.
    """
    rows = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    docs = docs.withColumn(column, F.lit(None).cast(OVERLAPS))
    for i in range(blocks):
        # Only one block of about BLOCK_BYTES is on the driver at a time. Rows that are repeated count once.
        finder = PassageFinder([(r.item_id, r.text.encode()) for r in rows.filter(part == i).distinct().collect()], window)
        docs = docs.withColumn(column, _overlaps(finder, cut and i + 1 == blocks)(F.col("text"), F.col(column)))
        if i + 1 < blocks:
            docs = snapshot(docs)
    return docs


def _overlaps(finder: PassageFinder, cut: bool):
    def run(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for text, old in zip(texts.cast(pa.binary()).to_pylist(), before.to_pylist()):
            words = words_of(text or b"")
            spans, items = finder.find(words)
            if old:
                spans = merged([*spans, *((s["start"], s["stop"]) for s in old["spans"])])
                items |= set(old["items"])
            out.append({"n_words": len(words), "spans": [{"start": a, "stop": b} for a, b in spans],
                        "items": sorted(x for x in items if x is not None),
                        "rest": without_spans(text, spans).decode("utf-8", "replace") if cut and spans else None})
        spans = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", spans), ("items", pa.list_(pa.string())), ("rest", pa.string())]))

    return F.arrow_udf(run, OVERLAPS).asNondeterministic()  # so that a filter on it doesn't run it again


def words_hit(spans: Column | str) -> Column:
    """Number of words in a list of ranges."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])


def without_passages(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.0) -> DataFrame:
    """``docs`` without the benchmark passages in them.

    A document of which more than ``max_share`` of the words occur in benchmark passages goes whole (at the
    default of 0, every document with such a passage). From the others the passages are cut out. Columns,
    repeated rows and documents without text stay as they are.
    """
    # Whole rows as one column, so that no name in them can clash.
    found = with_overlaps(docs.select("text", F.struct("*").alias("row")), items, window, cut=max_share > 0)
    share = words_hit("overlaps.spans") / F.greatest("overlaps.n_words", F.lit(1))
    row = F.col("row").withField("text", F.coalesce("overlaps.rest", "text")) if max_share > 0 else F.col("row")
    return found.filter(share <= max_share).select(row.alias("row")).select("row.*")


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without its words in ``spans``, which are in order and don't overlap."""
    flat = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flat, [False])).astype(np.int8))).reshape(-1, 2)
    cuts = [0, *(int(x) for a, b in spans for x in (edges[a, 0], edges[b - 1, 1])), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
