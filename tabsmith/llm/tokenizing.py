"""Tokenizer access inside tasks, with a cache of encoded words.

Vocabularies whose pre-tokenizer drops white space encode each word on its own, so the ids
of a text are the ids of its words in a row. ``WordEncoder`` encodes each distinct word
once and looks the rest up, which is several times faster than encoding whole texts; other
vocabularies are encoded text by text. Where a vocabulary also ignores case and parts letters
from marks, a word such as ``Word!!`` is looked up as ``word`` and ``!!``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import cache
from itertools import chain

import numpy as np

_PROBES = ("a b", "It's  the\n3rd x", "x. y", "é ü", " a ", "ab cd-ef 12 34")

# Runs of Latin letters and of ASCII marks (without the apostrophe), where nothing else touches them;
# what is left of a word otherwise stays together.
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:-@\[-`{-~"
_RUN = re.compile(f"[{_LETTERS}]+|[{_MARKS}]+")
_RUNS = re.compile(rf"[{_LETTERS}]++(?![^{_MARKS} \n])|[{_MARKS}]++(?![^ \n])|[^ \n]+")
_RUN_PROBES = ("Word", "WORDS!! a", "Élan***", "straße,", "end.)", "x_ y", "naïve<|>", "a&&&b", "ÀÖØÝÞ; it's")
_PIECES_AT_ONCE = 1000


class Tokenizer:
    """One interface over ``tokenizers`` (.json files) and ``sentencepiece`` (.model files)."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            self._pieces, self._library = sentencepiece.SentencePieceProcessor(model_file=path), None
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            import tokenizers

            self._pieces, self._library = None, tokenizers.Tokenizer.from_file(path)
            self._library.no_truncation()
            self._library.no_padding()

    def encode_many(self, texts: list[str]) -> list[list[int]]:
        if self._pieces:
            return self._pieces.encode(texts, num_threads=1)
        return [x.ids for x in self._library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that the pre-tokenizer leaves whole, as bytes; many pieces go in one call."""
        found: list[bytes] = []
        for at in range(0, len(pieces), _PIECES_AT_ONCE):
            part = pieces[at:at + _PIECES_AT_ONCE]
            whole = None if self._pieces else self._library.encode(" ".join(part), add_special_tokens=False)
            ends = np.flatnonzero(np.diff(whole.word_ids, append=-1)) * 4 + 4 if whole else []
            if len(ends) == len(part):
                ids, ends = np.array(whole.ids, dtype="<u4").tobytes(), ends.tolist()
                found += [ids[a:b] for a, b in zip([0, *ends], ends)]
            else:  # some piece is not one word to this vocabulary
                found += _as_bytes(self.encode_many(part))
        return found

    def spans(self, text: str) -> np.ndarray:
        """Begin and end of every token in the characters of ``text``, one row per token."""
        if self._pieces:
            found = self._pieces.encode(text, return_type="proto").pieces
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))  # its offsets count bytes
            return characters[np.array([(x.begin, x.end) for x in found], dtype=np.int64).reshape(-1, 2)]
        found = self._library.encode(text, add_special_tokens=False).offsets
        return np.array(found, dtype=np.int64).reshape(-1, 2)


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers, word by word where possible."""

    def __init__(self, path: str, most_words: int = 400_000):
        self.tokenizer = Tokenizer(path)
        self._known: dict[str, bytes] = {}
        self._most = most_words
        whole = self.tokenizer.encode_many(list(_PROBES))
        parts = [list(chain.from_iterable(self.tokenizer.encode_many(self._words(x)))) for x in _PROBES]
        self._by_word = whole == parts and self.tokenizer.encode_many([""]) == [[]]
        self._by_run = self._by_word and self.tokenizer.encode_many(list(_RUN_PROBES)) == [
            list(chain.from_iterable(self.tokenizer.encode_many(self._runs(x)))) for x in _RUN_PROBES]

    @staticmethod
    def _words(text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    @staticmethod
    def _runs(text: str) -> list[str]:
        # The lower case of these two letters depends on the library or the letters around them.
        return _RUNS.findall(text if "Σ" in text or "İ" in text else text.lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self._by_word:
            return list(_as_bytes(self.tokenizer.encode_many(texts)))
        words = list(map(self._runs if self._by_run else self._words, texts))
        every = set(chain.from_iterable(words))
        new = every.difference(self._known)
        if len(self._known) + len(new) > self._most:
            self._known, new = {}, every
        runs = list(filter(_RUN.fullmatch, new)) if self._by_run else []
        others = list(new.difference(runs))
        self._known.update(zip(runs, self.tokenizer.encode_pieces(runs), strict=True))
        self._known.update(zip(others, _as_bytes(self.tokenizer.encode_many(others)), strict=True))
        return [b"".join(map(self._known.__getitem__, row)) for row in words]


def _as_bytes(rows: Iterable[list[int]]) -> Iterable[bytes]:
    return (np.array(ids, dtype="<u4").tobytes() for ids in rows)


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a Python worker, kept between tasks."""
    return WordEncoder(path)
