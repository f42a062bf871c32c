"""Token identifiers of whole texts, with a bounded memory of the chunks seen before."""

from __future__ import annotations

import unicodedata
from array import array

MAX_REMEMBERED = 400_000
MAX_CHUNK = 64
STOPS = (".", ",")
LAST_PLAIN = "\u024f"  # of the Latin letters


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes for the code points from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


LETTERS = byte_letters()


class ChunkEncoder(dict):
    """Encodes texts with a lower-case byte-level tokenizer that never joins across white space.

    For such a tokenizer the identifiers of a text are those of its space-separated
    chunks, one after the other, so each distinct chunk is encoded once and remembered as
    little-endian unsigned 32-bit identifiers. At most ``2 * MAX_REMEMBERED`` chunks of at
    most ``MAX_CHUNK`` characters are kept; of these, the ones not met lately are forgotten.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            ids = self._ids(chunk)
        if len(chunk) <= MAX_CHUNK:
            if len(self) >= MAX_REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[chunk] = ids
        return ids

    def _ids(self, chunk: str) -> bytes:
        word = chunk[:-1] if chunk[-1:] in STOPS else chunk
        if not word.isalpha() or max(word) > LAST_PLAIN or "\u0130" in word:
            encoded = self.tokenizer.encode(chunk, add_special_tokens=False)
            return array("I", encoded.ids).tobytes()
        if len(word) < len(chunk):  # a letter and a stop never share a token
            return self[word] + self[chunk[-1]]
        # a single Latin word needs no splitting, only the vocabulary's spelling
        if word.isascii():
            word = word.lower()
        else:
            word = unicodedata.normalize("NFC", word).lower().encode().decode("latin-1").translate(LETTERS)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's identifiers, four bytes each."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_ENCODERS: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """The worker process's encoder for a tokenizer file, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ChunkEncoder(path)
    return _ENCODERS[path]
