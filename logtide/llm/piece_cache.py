"""Token ids of texts, asking the tokenizer only for words that weren't met before.

Most words of a text are repeats.  A Python worker keeps the ids of the words
it met, up to a fixed number of characters, also from one task to the next,
and asks the library's model for the others.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from typing import Any

import regex

from logtide.llm.byte_bpe import PATTERN

#: Characters kept by one cache, and some more per entry; when they are reached, it starts anew.
KEPT_CHARS = 1 << 26
#: Text up to a space that follows something visible, or to the end.
SEGMENT = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*(?:\s+\Z)?|\s+")
#: A space after white space; looking for the space first is faster.
INNER_SPACE = re.compile(r" (?<=\s )")


def spaced_parts(text: str) -> list[str]:
    """``text`` after a space, cut before every space that follows something visible, without those spaces.

    No pre-token of a byte-level vocabulary crosses such a place.
    """
    if text[:1] != " " and text[-1:] != " " and not INNER_SPACE.search(text):
        return text.split(" ")
    return [s[1:] for s in SEGMENT.findall(" " + text)]


def byte_characters() -> str:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else one from 256 on."""
    visible = [c for c in range(256) if 33 <= c <= 126 or 161 <= c <= 255 and c != 173]
    moved = {c: 256 + i for i, c in enumerate(c for c in range(256) if c not in set(visible))}
    return "".join(chr(moved.get(c, c)) for c in range(256))


class Known(dict):
    """Answers of ``ask`` by word, each asked for once while the cache has room."""

    def __init__(self, ask: Callable[[str], Any], kept_chars: int = KEPT_CHARS) -> None:
        super().__init__()
        self.ask, self.room, self.kept_chars = ask, kept_chars, kept_chars

    def __missing__(self, word: str) -> Any:
        answer = self.ask(word)
        self.room -= len(word) + 50
        if self.room < 0:
            self.clear()
            self.room = self.kept_chars
        self[word] = answer
        return answer


@lru_cache(maxsize=1)
def library(tokenizer: str) -> Any:
    """The tokenizers library's object for the JSON text of a tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer)


class ByteLevelEncoder:
    """Encodes by the model of a byte-level tokenizer, whose added tokens count as plain text.

    ``spaced`` has the ids of texts that follow a space, by what follows it.
    Ids are packed 32-bit integers: lists by the million would keep Python's
    garbage collector busy.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenize, self.characters = library(tokenizer).model.tokenize, dict(enumerate(byte_characters()))
        self.words = regex.compile(PATTERN).findall
        self.spaced, self.bare = Known(self._after_space), Known(self._word, KEPT_CHARS // 8)

    def __call__(self, text: str) -> bytes:
        return self._join(self.words(text))

    def _join(self, words: list[str]) -> bytes:
        return b"".join([self.spaced[w[1:]] if w[0] == " " else self.bare[w] for w in words])

    def _ids(self, characters: str) -> bytes:
        return array("I", [t.id for t in self.tokenize(characters)]).tobytes()

    def _word(self, word: str) -> bytes:
        return self._ids(word.encode().decode("latin-1").translate(self.characters))

    def _after_space(self, text: str) -> bytes:
        # A space and letters are one pre-token, and letters of ASCII stand for themselves.
        if text.isalpha():
            return self._ids(self.characters[32] + text) if text.isascii() else self._word(" " + text)
        words = self.words(" " + text)
        return self._join(words) if len(words) > 1 else self._word(" " + text)


@lru_cache(maxsize=1)
def byte_level_encoder(tokenizer: str) -> ByteLevelEncoder:
    """One encoder for all tasks of a Python worker."""
    return ByteLevelEncoder(tokenizer)


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> Callable[[str], bytes]:
    """Encodes whole texts as packed 32-bit integers, added tokens included."""
    encode, added = byte_level_encoder(tokenizer), {t.content: i for i, t in library(tokenizer).get_added_tokens_decoder().items()}
    around = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")

    def each(text: str) -> bytes:
        if any(a in text for a in added):
            parts = around.split(text)
            return b"".join(array("I", [added[p]]).tobytes() if i % 2 else plain(p) for i, p in enumerate(parts))
        return plain(text)

    def plain(text: str) -> bytes:
        first, *parts = spaced_parts(text)
        return encode(first) + b"".join(map(encode.spaced.__getitem__, parts))

    return each
