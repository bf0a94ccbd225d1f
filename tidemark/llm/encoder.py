"""Token ids of whole texts with the tokenizers library, encoding repeated words once."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

#: A run of white space before a space and another white-space character: cut more carefully.
_RUN = re.compile(r" \s")
_CUT = re.compile(r"(?= \S)")
#: Within a piece: after a letter before punctuation or white space, and after a single line break.
_WITHIN = re.compile(r"(?<=[^\W\d_])(?=[\s!-/:-@\[-`{-~])|(?<=\S\n)(?=\S)")
#: Marks a piece without a space before it; never part of a valid text.
_FIRST = "\ud800"
#: Whether a piece consists of Latin letters.
_is_word = re.compile(_FIRST + "?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


def _text(piece: str) -> str:
    return piece[1:] if piece[:1] == _FIRST else " " + piece


class TextEncoder:
    """Encodes texts piece by piece, with the same ids as the whole text at once.

    Pre-tokenizers of byte-level and word-level BPE always cut before a space
    that a non-space character follows, so the text may be cut there and each
    distinct piece encoded once; a new piece is cut further, as its word is often
    known without the punctuation behind it. Beyond ``max_pieces``, pieces are set
    aside, and forgotten if not used again before as many new ones came.
    """

    def __init__(self, tokenizer_json: str, max_pieces: int = 250_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.max_pieces = max_pieces
        #: Strings that are one token each wherever they stand; pieces that hold one are not cut further.
        self.whole = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.spelling = self._spelling()
        #: Ids of pieces as unsigned 32-bit integers.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _spelling(self) -> dict[int, str]:
        """How the vocabulary writes a word's space and each Latin letter; empty if it may cut such a word."""
        def written(text: str) -> list[str]:
            normalizer = self.tokenizer.normalizer
            text = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

        letters = "".join(filter(_is_word, map(chr, range(256))))
        spelling = {ord(c): "".join(written(c)) for c in letters}
        spelling[ord(" ")] = "".join(written(" a")).removesuffix(spelling[ord("a")])
        return spelling if all(written(w) == [w.translate(spelling)] for w in (letters, " " + letters)) else {}

    def _learn(self, new: list[str]) -> None:
        """Find the ids of new pieces; words of letters go to the vocabulary's merges directly."""
        together = " " + "\n ".join(new)
        uncut = {p for p in new if any(w in _text(p) for w in self.whole)} if any(w in together for w in self.whole) else set()
        parts = {}
        for piece in new:
            if piece not in uncut and not _is_word(piece):
                first, *rest = _WITHIN.split(piece)
                parts[piece] = [first, *[_FIRST + q for q in rest]]
        plain = {p for p in new if p not in parts and p not in uncut}.union(*parts.values()).difference(self.known)
        words = list(filter(_is_word, plain)) if self.spelling else []
        spelled = (" " + "\n ".join(words)).replace(" " + _FIRST, "").translate(self.spelling).split("\n")
        for word, letters in zip(words, spelled):
            self.known[word] = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        others = [*plain.difference(words), *uncut]
        for piece, found in zip(others, self.tokenizer.encode_batch_fast(list(map(_text, others)), add_special_tokens=False)):
            self.known[piece] = array("I", found.ids).tobytes()
        for piece, own in parts.items():
            self.known[piece] = b"".join([self.known[q] for q in own])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin; a null text has none."""
        pieces: list[list[str]] = []
        for text in texts:
            text = text or ""
            if _RUN.search(text):
                own = _CUT.split(text)
                own[1:] = [p[1:] for p in own[1:]]
            else:
                own = text.split(" ")
            own[0] = _FIRST + own[0]
            pieces.append(own)
        if len(self.known) > self.max_pieces:
            self.known, self.older = {}, self.known
        new = set().union(*pieces).difference(self.known)
        self.known.update([(p, self.older[p]) for p in new if p in self.older])
        self._learn([p for p in new if p not in self.known])
        ids = [b"".join(map(self.known.__getitem__, own)) for own in pieces]
        return np.frombuffer(b"".join(ids), np.uint32), np.cumsum([0] + [len(x) // 4 for x in ids])


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> TextEncoder:
    """This process's encoder, so that a worker's later tasks find the pieces that earlier ones learned."""
    return TextEncoder(tokenizer_json)
