"""Cutting texts into words the way a word-level BPE vocabulary does, before any merging."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterable

import regex

# str.split() also cuts at these control characters, which the vocabulary does not count as white space.
SEPARATORS = regex.compile("[\x1c-\x1f]")
SOLID = regex.compile(r"\P{White_Space}+")


def solid_parts(text: str) -> list[str]:
    """The text's runs without white space. Their tokens don't depend on what stands around them."""
    return SOLID.findall(text) if SEPARATORS.search(text) else text.split()


def byte_symbols() -> str:
    """The character that stands for each byte in the vocabulary: printable ones stand for themselves."""
    others = iter(range(256, 512))
    return "".join(chr(b if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else next(others)) for b in range(256))


class WordVocabulary:
    """The words of texts by a vocabulary file in the ``tokenizers`` JSON format (BPE with a word-end suffix)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in stored["model"]["merges"]]
        self.suffix = stored["model"]["end_of_word_suffix"] or ""
        split = stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.symbols = str.maketrans({chr(b): c for b, c in enumerate(byte_symbols())})

    def spell(self, word: str) -> str:
        """The word with one character for each of its bytes."""
        return word if word.isascii() and word.isalpha() else word.encode().decode("latin-1").translate(self.symbols)


class WordValues(dict):
    """A value for every word seen so far; a new word's is computed on first use."""

    def __init__(self, value_of: Callable, known: dict):
        super().__init__(known)
        self.value_of = value_of

    def __missing__(self, word: str):
        value = self[word] = self.value_of(word)
        return value


class PartValues(dict):
    """Values of runs without white space: the sum of their words' values (counts, or ids as bytes).

    ``special`` has the values of special tokens, which count as one word where a text spells them out.
    At ``limit`` runs the store starts afresh, so it never grows with the corpus.
    """

    def __init__(self, vocabulary: WordVocabulary, value_of: Callable, special: dict, zero, limit: int):
        super().__init__()
        self.vocabulary, self.special, self.zero, self.limit = vocabulary, special, zero, limit
        self.words = WordValues(value_of, special)

    def learn(self, parts: Iterable[str]) -> None:
        """Add the values of all ``parts`` that are missing."""
        if len(self) > self.limit:
            self.clear()
            self.words = WordValues(self.words.value_of, self.special)
        parts = list(set(parts).difference(self))
        joined = "\n".join(parts)
        if self.vocabulary.specials.search(joined):
            self.update((part, self._with_special(part)) for part in parts if self.vocabulary.specials.search(part))
            parts = [part for part in parts if part not in self]
            joined = "\n".join(parts)
        if parts:
            self.update(zip(parts, map(self._value, self._lower(joined).split("\n")), strict=True))

    @staticmethod
    def _lower(text: str) -> str:
        # Letter by letter, without the special case of a final sigma.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _value(self, part: str):
        words = self.words
        if part.isalpha():
            return words[part]
        if part[:-1].isalpha():
            return words[part[:-1]] + words[part[-1]]
        total = self.zero
        for word in self.vocabulary.pattern.findall(part):
            total += words[word]
        return total

    def _with_special(self, part: str):
        total, at = self.zero, 0
        for found in self.vocabulary.specials.finditer(part):
            total += self._value(self._lower(part[at : found.start()])) + self.special[found[0]]
            at = found.end()
        return total + self._value(self._lower(part[at:]))
