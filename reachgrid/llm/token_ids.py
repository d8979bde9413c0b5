"""Token ids of whole texts with a byte-level BPE tokenizer file.

A byte-level tokenizer always starts a new piece at a single space between two
other characters, so a text can be cut there, and each distinct word needs to be
encoded only once per Python worker. The ids equal those of encoding the whole
text in one call.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

_CUT = re.compile(r"(?<=[^\s᠎]) (?=[^\s᠎])")
_SPACE = re.compile(r"[\s᠎]")
_MARKS = (".", ",")
#: Longer words are encoded anew each time.
_LONGEST = 64
#: Words remembered in each of two generations; the older one is dropped when the younger is full.
_MOST = 300_000


class _Spaced(Exception):
    """A text has white space next to white space."""


def _byte_letters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte: itself where printable."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class _Remembered(dict):
    """Ids (little-endian unsigned 32-bit) of words that follow ``lead``."""

    def __init__(self, encoder: TextEncoder, lead: str):
        super().__init__()
        self.encoder, self.lead, self.older = encoder, lead, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if not word and self.lead or word and (_SPACE.match(word[0]) or _SPACE.match(word[-1])):
                raise _Spaced
            ids = self.encoder.word_ids(self, word)
        if len(word) <= _LONGEST:
            if len(self) >= _MOST:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with the tokenizer in ``path``, without adding special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._letters = _byte_letters()
        self._space = chr(self._letters[32])
        self._mark = {mark: self._whole(mark) for mark in (*_MARKS, "\n")}
        self._after_space, self._at_start = _Remembered(self, " "), _Remembered(self, "")

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word_ids(self, known: _Remembered, word: str) -> bytes:
        """Ids of a word that stands after ``known.lead``; letters alone are one piece."""
        if len(word) > _LONGEST:
            return self._whole(known.lead + word)
        if word.isalpha():
            if word.isascii():
                letters = self._space + word if known.lead else word
            elif max(word) < "Ā":
                letters = (known.lead + word).encode().decode("latin-1").translate(self._letters)
            else:
                return self._whole(known.lead + word)
            return array("I", [t.id for t in self._model.tokenize(letters)]).tobytes()
        # A mark or line break is a piece of its own between a letter and a letter or the end.
        head, line, rest = word.partition("\n")
        body, mark = (head[:-1], head[-1]) if head.endswith(_MARKS) else (head, "")
        if body.isalpha() and max(body) < "Ā" and (not line or rest[:1].isalpha() and rest[0] < "Ā"):
            ids = known[body] + self._mark[mark] if mark else known[body]
            return ids + self._mark["\n"] + self._at_start[rest] if line else ids
        return self._whole(known.lead + word)

    def __call__(self, text: str | None) -> bytes:
        """All ids of ``text`` as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        for cut in (lambda: text.split(" "), lambda: _CUT.split(text)):
            pieces = cut()
            try:
                return self._at_start[pieces[0]] + b"".join(map(self._after_space.__getitem__, pieces[1:]))
            except _Spaced:
                continue
        return self._whole(pieces[0]) + b"".join(self._whole(" " + p) for p in pieces[1:])


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for ``path``, loaded once per Python worker."""
    return TextEncoder(path)


def tokenizer_path(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)
