"""Token ids of whole texts, with each distinct piece encoded once."""

from __future__ import annotations

import gc
import json
import os
import re
import unicodedata
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterable

#: Three white-space characters, or two at the end: the only gaps whose tokens depend on their length.
WIDE_GAP = re.compile(r"\s\s(?:\s|\Z)")
#: Characters whose class or spacing may differ between regular-expression libraries: white space beyond ASCII's, and all from U+0300.
UNUSUAL = re.compile("[^\0-\x1b\x20-\x84\x86-\x9f\xa1-\u02ff]")
#: Letters and digits among the usual characters.
LETTERS, DIGITS = ("".join(x for x in map(chr, range(0x300)) if unicodedata.category(x)[0] == kind) for kind in "LN")
#: How byte-level tokenizers split a text of usual characters into pieces; the most frequent kind comes first.
PIECES = re.compile(rf" ?[{LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{DIGITS}]+| ?[^\s{LETTERS}{DIGITS}]+|\s+(?!\S)|\s+")


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves,
    the others in order from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Remembered(dict):
    """What a function gives for each key, computed when a key is first looked up."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self.function(key)
        return found


class WordEncoder:
    """Encodes texts exactly as the ``tokenizers`` library does without added special tokens.

    Byte-level tokenizers split a text into pieces, mostly words, and encode them one by one. Words repeat, so pieces go
    through the tokenizer's model once and are then looked up. A text with unusual characters is split before each gap
    between words instead, and its parts go through the library once. Whole texts go through the library if they have
    special tokens, or unusual characters and wide gaps or zero characters, or if the tokenizer is of another kind.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        splitter = config["pre_tokenizer"] or {}
        self.by_word = (config["normalizer"] is None and splitter.get("type") == "ByteLevel"
                        and splitter["use_regex"] and not splitter["add_prefix_space"])
        self.special = [x["content"] for x in config["added_tokens"]]
        self.pieces = Remembered(self._piece_encoder())
        self.parts = Remembered(self._whole)
        self.most_words = most_words

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """For each text its ids, each as a little-endian unsigned 32-bit integer."""
        gc.disable()  # it would go through hundreds of thousands of short lists, none of them in a cycle
        try:
            return [self._text(x) for x in texts]
        finally:
            gc.enable()

    def _text(self, text: str) -> bytes:
        for known in (self.pieces, self.parts):
            if len(known) > self.most_words:
                known.clear()
        if not self.by_word or any(x in text for x in self.special):
            return self._whole(text)
        if not UNUSUAL.search(text):
            return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))
        if "\0" in text or WIDE_GAP.search(text):
            return self._whole(text)
        return b"".join(map(self.parts.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")))

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _piece_encoder(self) -> Callable[[str], bytes]:
        """A function from a piece to its ids. The tokenizer's model knows a piece under the names of its bytes."""
        tokenize, names = self.tokenizer.model.tokenize, "".join(byte_characters())
        ids = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        return lambda piece: b"".join([ids[x.id] for x in tokenize(charmap_decode(piece.encode(), "strict", names)[0])])
