"""Token ids of texts, with a table of the words that have been encoded before.

A byte-level BPE vocabulary encodes each word on its own, so a text's ids are the
ids of its pieces one after the other. Encoding costs far more than looking up,
and words repeat, so each worker process keeps the ids of the words it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: File name of the default vocabulary, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"

#: Cuts a text only where the vocabulary's own splitting also cuts: at both ends of runs
#: of white space, of plain letters, and of plain punctuation that plain characters follow.
PIECE = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[\x00-@\[-`{-\x7f]|\Z)"
    r"| ?[!-/:-@\[-`{-~]+(?=[\x00- 0-9A-Za-z]|\Z)| ?\S+|\s+(?!\S)|\s+"
)

#: Pieces that are one word for the vocabulary.
WORD = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[!-&(-/:-@\[-`{-~]+)")

#: Characters that are white space for Python but not for the vocabulary.
SEPARATORS = re.compile("[\x1c-\x1f]")

#: Pieces whose ids are kept, about 150 MB at most, and the longest of them.
KEPT_PIECES, KEPT_LENGTH = 700_000, 32


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_letters() -> list[str]:
    """The visible character by which vocabulary files write each byte: itself, or one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class WordCachingEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids; keeps them by piece of text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.letters = dict(enumerate(byte_letters()))

    def __missing__(self, piece: str) -> bytes:
        """Single words go straight to the tokenizer's model, which is much faster."""
        if WORD.fullmatch(piece):
            word = piece.encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.tokenizer.model.tokenize(word)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        ids = array("I", ids).tobytes()
        if len(piece) <= KEPT_LENGTH and len(self) < KEPT_PIECES:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; null has none."""
        if not text:
            return b""
        if SEPARATORS.search(text):
            return self[text]
        return b"".join(map(self.__getitem__, PIECE.findall(text)))


@lru_cache(maxsize=1)
def encoder(path: str) -> WordCachingEncoder:
    """The worker process's encoder."""
    return WordCachingEncoder(path)
