"""Byte-level BPE token ids of whole texts, encoded once per distinct word."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache
from itertools import chain

#: How byte-level BPE splits a text into words, numbers, marks and white space before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space that white space surrounds, or that ends a text after white space, belongs to a longer run.
_SPACE_IN_RUN = re.compile(r"\s (?!\S)")
_WORD_START = re.compile(r"(?<=\S)(?= \S)")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library.

    Its tokens never cross a space between two words.  Words are therefore encoded once, and their
    ids kept until there are ``most_words`` of them.  The ids equal those of whole texts.
    """

    def __init__(self, path: str, most_words: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        import regex
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["merges"]]
        self.tokenizer.model = BPE(stored["vocab"], merges, cache_capacity=0)  # words are kept here instead
        self.model, self.split, self.letters = self.tokenizer.model, regex.compile(SPLIT), _byte_letters()
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)")
        self.marks = {mark: self._merge(mark) for mark in ",.;:!?"}
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.words = 0
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}

    def _merge(self, part: str) -> bytes:
        found = self.model.tokenize(part.encode().decode("latin-1").translate(self.letters))
        return array("I", [t.id for t in found]).tobytes()

    def _learn(self, words: set[str], known: dict[str, bytes], before: str) -> None:
        def ids(word: str) -> bytes:
            got = known.get(word)
            if got is None:
                got = known[word] = self._merge(before + word)
                self.words += 1
            return got

        for word in words - known.keys():
            if word.isalpha():
                ids(word)
                continue
            if word[-1:] in self.marks and word[:-1].isalpha():
                known[word] = ids(word[:-1]) + self.marks[word[-1]]
            elif self.added.search(word):
                known[word] = array("I", self.tokenizer.encode(before + word, add_special_tokens=False).ids).tobytes()
            else:
                known[word] = b"".join(map(self._merge, self.split.findall(before + word)))
            self.words += 1

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self.words > self.most_words:
            self._forget()
        split = []
        for text in texts:
            if _SPACE_IN_RUN.search(text):
                words = _WORD_START.split(text)
                split.append([words[0], *(w[1:] for w in words[1:])])
            else:
                split.append(text.split(" "))
        self._learn({words[0] for words in split}, self.first, "")
        self._learn(set(chain.from_iterable(words[1:] for words in split)), self.later, " ")
        return [self.first[words[0]] + b"".join(map(self.later.__getitem__, words[1:])) for words in split]


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each file in a Python worker, so that later tasks find its words known."""
    return WordEncoder(path)


def vocabulary_file(path: str | None = None) -> str:
    """``path``, or the byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
