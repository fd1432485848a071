"""Token ids of text pieces, each distinct piece encoded once per worker process."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import numpy as np

#: How texts are split before byte pairs are merged; merges never cross these pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: ASCII text, tabs, line ends and Latin letters: here the pattern below splits as the one above.
_OTHER = re.compile(r"[^\x20-\x7e\t\n\rÀ-ÖØ-öø-ſ]")
_SPLIT = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ſ]+|[0-9]+)|'(?:[stmd]|re|ve|ll)| ?[!-/:-@\[-`{-~]+|\s+(?!\S)|\s+")
_LONG_PIECE = 64


class PieceEncoder(dict):
    """Encodes texts piece by piece and remembers the ids of short pieces.

    ``encode`` is the tokenizer library's own function from a text to ids. Texts with
    characters outside the plain range go to it whole. ``encode_piece`` does the same for
    one piece, where the library has a quicker way for text that is split already.
    """

    def __init__(self, encode: Callable[[str], list[int]], encode_piece: Callable[[str], list[int]] | None = None,
                 most: int = 500_000):
        self.encode, self.encode_piece, self.most = encode, encode_piece or encode, most

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.encode_piece(piece)).tobytes()
        if len(piece) <= _LONG_PIECE:
            if len(self) >= self.most:
                self.clear()
            self[piece] = ids
        return ids

    def ids(self, text: str) -> np.ndarray:
        if _OTHER.search(text):
            return np.array(self.encode(text), np.uint32)
        return np.frombuffer(b"".join(map(self.__getitem__, _SPLIT.findall(text))), np.uint32)
