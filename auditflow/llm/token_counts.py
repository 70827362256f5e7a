"""Counting the tokens of texts with a transducer that is compiled from the tokenizer's merges.

Merging byte pairs by rank looks at a whole word, but its result can be followed from left to right: the
last token after each character is the one suffix that is a token and that the merges leave apart from the
token before it. So a deterministic transducer can read a word character by character. Its state is the part
of the word that may still grow into a longer token, with the last token and the count at each place in it;
each transition carries how many tokens it adds (or takes back). States are compiled when first reached.

White space leads from every state to the start. A chunk of text between white space thus maps every state
to the same one, and such maps compose by adding their counts: the counts of documents are differences of
one running sum over all chunks of a batch.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from auditflow.llm.encoding import UNUSUAL, byte_characters

#: Distance of a character that ends a word from the same character inside one.
END = 0x10000


class Transducer:
    """Token counts of words under byte-pair merges with an end-of-word mark."""

    def __init__(self, vocabulary: list[str], merges: list[tuple[str, str]], suffix: str, most_states: int = 200_000):
        def marked(token: str) -> str:
            stem = token.removesuffix(suffix)
            return token if stem == token or not stem else stem[:-1] + chr(ord(stem[-1]) + END)

        self.tokens = {marked(x) for x in vocabulary}
        self.starts = {x[:n] for x in self.tokens for n in range(1, len(x))}
        self.ranks = {(marked(a), marked(b)): i for i, (a, b) in enumerate(merges)}
        self.most_states = most_states
        self.made_by = {a + b: (rank, (a, b)) for (a, b), rank in reversed(self.ranks.items())}
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self._clear()

    def _clear(self) -> None:
        #: A state: the open part of the word; for each place in it the last token and the tokens since then.
        start = ("", (("", 0),))
        self.states, self.numbers, self.moves = [start], {start: 0}, [{}]

    def count(self, word: str) -> int:
        """Tokens of a word of byte characters."""
        if len(self.states) > self.most_states:
            self._clear()
        state = total = 0
        for x in word[:-1] + chr(ord(word[-1]) + END):
            move = self.moves[state].get(x) or self._compile(state, x)
            state, total = move[0], total + move[1]
        return total

    def _compile(self, state: int, x: str) -> tuple[int, int]:
        """The transition from a state on a character: the next state, and the tokens that it adds."""
        text, places = self.states[state]
        text += x
        k = next(k for k in range(len(text)) if text[k:] in self.tokens and self._apart(places[k][0], text[k:]))
        added = 1 - places[k][1]
        places = (*((token, since + added) for token, since in places), (text[k:], 0))
        while text and text not in self.starts:
            text, places = text[1:], places[1:]
        following = (text, places)
        if following not in self.numbers:
            self.numbers[following] = len(self.states)
            self.states.append(following)
            self.moves.append({})
        self.moves[state][x] = move = (self.numbers[following], added)
        return move

    def _apart(self, left: str, right: str) -> bool:
        """Whether the merges keep two neighbouring tokens as they are.

        They don't if some pair across the border is joined before either half has grown further; of equal
        ranks the leftmost pair is joined first.
        """
        return not any((rank := self.ranks.get((a, b))) is not None and rank < a_until and rank <= b_until
                       for a, a_until in self._edge(left, 1) for b, b_until in self._edge(right, 0))

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at one end of a token while it is merged, and the rank that ends each stage."""
        if (token, side) not in self.edges:
            stages, until, part = [], float("inf"), token
            while part:
                stages.append((part, until))
                until, halves = self.made_by.get(part, (-1, ("", "")))
                part = halves[side]
            self.edges[token, side] = stages
        return self.edges[token, side]


class TokenCounter:
    """Counts the tokens of texts as the ``tokenizers`` library gives them without added special tokens.

    The transducer reads each distinct chunk between white space once. Texts with special tokens or unusual
    characters go through the library, as do all texts if the tokenizer isn't a lower-casing word BPE.
    """

    def __init__(self, tokenizer_json: str, most_chunks: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        model, self.special = config["model"], [x["content"] for x in config["added_tokens"]]
        steps = [x.get("type") for x in (config["normalizer"] or {}).get("normalizers", [])]
        self.compiled = model["type"] == "BPE" and bool(model["end_of_word_suffix"]) and steps == ["NFC", "Replace", "Lowercase"]
        if self.compiled:
            self.words = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
            self.transducer = Transducer(list(model["vocab"]), [tuple(x) for x in model["merges"]], model["end_of_word_suffix"])
            self.bytes = byte_characters()
        self.known: dict[str, int] = {}
        self.most_chunks = most_chunks

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        whole = [not self.compiled or bool(UNUSUAL.search(x)) or any(s in x for s in self.special) for x in texts]
        chunks = [[] if alone else x.lower().split() for x, alone in zip(texts, whole)]
        if len(self.known) > self.most_chunks:
            self.known.clear()
        for x in {x for own in chunks for x in own}.difference(self.known):
            self.known[x] = sum(self.transducer.count("".join(self.bytes[b] for b in word.encode()))
                                for word in self.words.findall(x))
        running = np.cumsum([0, *(self.known[x] for own in chunks for x in own)])
        ends = np.cumsum([0, *map(len, chunks)])
        counts = running[ends[1:]] - running[ends[:-1]]
        for i in np.flatnonzero(whole):
            counts[i] = len(self.tokenizer.encode(texts[i], add_special_tokens=False).ids)
        return counts


def token_count(text: Column | str, tokenizer_json: str) -> Column:
    """Column with the number of tokens (bigint) of each text; a null text counts as empty and has none."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(tokenizer_json)
        for texts in batches:
            yield pa.array(counter.count([x or "" for x in texts.to_pylist()]), pa.int64())

    return F.arrow_udf(run, "bigint")(text)
