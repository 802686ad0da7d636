"""Splitting texts into words, on their UTF-8 bytes and a whole batch at a time.

Every separator is an ASCII character, so splitting bytes gives the same words as splitting characters.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from revloom.llm.support.arrays import (
    HASH_BASE,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = b" \t\n\v\f\r"

# Tables for `bytes.translate` that turn separators into spaces. All but the first also lower-case A to Z.
PRESERVE_CASE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
LOWER_CASE = PRESERVE_CASE.lower()
ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE
)
ALPHABETIC = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in LOWER_CASE
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def word_count(text: str) -> Column:
    """The number of words between ASCII white space, as a built-in expression. Null has none."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


class Words:
    """The words of some texts, numbered through all of them.

    Text `i` has `counts[i]` words, from number `first[i]` on. Word `j` is the bytes `starts[j]:ends[j]` of the texts
    laid end to end, in which text `i` begins at `origins[i]`.
    """

    def __init__(self, texts: pa.Array, normalise: bytes = PRESERVE_CASE):
        self.texts: list[bytes] = (
            texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        self.origins = lengths_to_offsets(
            np.array([len(text) + 1 for text in self.texts], np.int64)
        )
        # The padding lets `hashes` read eight bytes at any position.
        self._bytes = np.frombuffer(
            b" ".join([*self.texts, b" " * 8]).translate(normalise), np.uint8
        )
        edges = np.flatnonzero(np.diff(self._bytes != ord(" "), prepend=False))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.first = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every normalised word."""
        octets = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        lengths = self.ends - self.starts
        head = octets[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(head ^ lengths.view(np.uint64) * np.uint64(HASH_BASE))
        longer = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            rest = lengths[longer] - offset
            chunk = (
                octets[self.starts[longer] + offset]
                & _LOW_BYTE_MASKS[np.minimum(rest, 8)]
            )
            hashes[longer] = mix64(hashes[longer] ^ chunk)
            longer = longer[rest > 8]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self._bytes[self.starts[word] : self.ends[word]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every `width` consecutive words of one text, and how many such windows each text has."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.first[:-1], counts), counts

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the normalised words, each followed by one space, and the offset of every word in them."""
        keep = self._bytes != ord(" ")
        keep[self.ends] = True
        return self._bytes[keep], lengths_to_offsets(self.ends - self.starts + 1)

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct normalised words, each followed by a space, and for every word its number among them."""
        data, offsets = self.spaced()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def byte_spans(
        self, text: int, starts: np.ndarray, ends: np.ndarray
    ) -> list[tuple[int, int]]:
        """Where the given non-empty ranges of one text's words lie in its original bytes."""
        first = self.first[text]
        origin = self.origins[text]
        opens = self.starts[first + starts] - origin
        closes = self.ends[first + ends - 1] - origin
        return list(zip(opens.tolist(), closes.tolist()))
