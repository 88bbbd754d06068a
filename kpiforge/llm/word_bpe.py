"""Token ids under a vocabulary that marks word ends and drops white space, encoding every word once per worker.

Such a vocabulary normalises and splits a text within its white-space separated
pieces, so a piece has the same ids wherever it stands.  Pieces of plain letters,
digits and signs are split further into lower-case words, which repeat far more
often; everything else goes to the ``tokenizers`` library piece by piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

MAX_PIECES = 700_000
MAX_WORDS = 1_000_000
#: Pieces whose lower case and word boundaries don't depend on a Unicode version.
_PLAIN = re.compile(r"[!-~¡¿«»À-ÖØ-öø-ÿ–—‘’“”…]*")
#: How the vocabulary splits them.
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class Encoder:
    def __init__(self, path: str) -> None:
        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        self.special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        vocabulary = self.model.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.pieces: dict[str, bytes] = {"": b""}
        self.words: dict[str, bytes] = {}

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of every text, as little-endian 32-bit numbers."""
        split = [x.replace("\n", " ").split(" ") for x in texts]
        if len(self.pieces) > MAX_PIECES:
            self.pieces = {"": b""}
        if len(self.words) > MAX_WORDS:
            self.words = {}
        self._learn(set(chain.from_iterable(split)).difference(self.pieces))
        return [b"".join(map(self.pieces.__getitem__, x)) for x in split]

    def _learn(self, pieces: set[str]) -> None:
        plain = {}
        every = " ".join(pieces)
        special = [x for x in self.special if x in every]
        for piece in pieces:
            if piece.isascii() and piece.isalpha():
                plain[piece] = (piece.lower(),)
            elif _PLAIN.fullmatch(piece) and not (special and any(x in piece for x in special)):
                plain[piece] = _WORDS.findall(piece.lower())
            else:
                self.pieces[piece] = self._ids(piece).tobytes()
        new = list(set(chain.from_iterable(plain.values())).difference(self.words))
        if new:
            ids = self._ids(" ".join(new))
            ends = np.flatnonzero(self.is_end[ids]) + 1
            if len(ends) != len(new):
                raise ValueError("the vocabulary doesn't end every word with a word-end token")
            raw, at = ids.tobytes(), [0, *(4 * ends).tolist()]
            self.words.update((word, raw[a:b]) for word, a, b in zip(new, at, at[1:]))
        for piece, parts in plain.items():
            self.pieces[piece] = self.words[parts[0]] if len(parts) == 1 else b"".join(map(self.words.__getitem__, parts))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text, add_special_tokens=False).ids, "<i4")


@lru_cache(1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def text_slices(texts: pa.Array, size: int = 1 << 20) -> Iterable[list[str]]:
    """The texts (null: empty) in lists of about ``size`` characters."""
    part, chars = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        chars += len(part[-1])
        if chars >= size:
            yield part
            part, chars = [], 0
    if part:
        yield part
