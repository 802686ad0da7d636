"""Unicode-aware tokenisation, with words and their character n-grams hashed to 64-bit keys."""

import unicodedata

import numpy as np
import pyarrow as pa

from revloom.llm.support.arrays import (
    RollingHash,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from revloom.llm.support.words import ALPHABETIC, Words

_SPACE = ord(" ")


class LetterWords:
    """A batch of texts tokenised into lower-cased runs of Unicode letters and combining marks.

    Characters are classified once per vocabulary entry, and `spellings` is the vocabulary size. `sequence` holds the
    vocabulary id of each word in text order, and text `i` maps to `sequence[first[i]:first[i + 1]]`.
    """

    def __init__(self, texts: pa.Array):
        # Split on ASCII separators at the byte level, then re-split the few tokens that contain non-ASCII separators.
        tokens = Words(texts, ALPHABETIC)
        token_vocab, token_ids = tokens.dictionary()
        vocab_text = (
            b"".join([b" ", *token_vocab.to_pylist()]).decode(errors="replace").lower()
        )
        code_points = np.frombuffer(vocab_text.encode("utf-32-le"), "<u4")

        unique_code_points = np.flatnonzero(np.bincount(code_points))
        categories = np.zeros(unique_code_points[-1] + 1, np.uint8)
        categories[unique_code_points] = [
            ord(unicodedata.category(chr(code))[0]) for code in unique_code_points
        ]
        is_letter = categories[code_points] == ord("L")
        is_word_char = is_letter | (categories[code_points] == ord("M"))
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False)).reshape(-1, 2)
        letters_before = lengths_to_offsets(is_letter)
        self._starts, self._ends = boundaries[
            letters_before[boundaries[:, 1]] > letters_before[boundaries[:, 0]]
        ].T
        self._hashes = RollingHash(mix64(np.where(is_word_char, code_points, _SPACE)))

        word_to_token = (
            np.searchsorted(np.flatnonzero(code_points == _SPACE), self._starts) - 1
        )
        words_per_token = np.bincount(word_to_token, minlength=len(token_vocab))
        lengths = words_per_token[token_ids]
        self.spellings = len(self._starts)
        self.sequence = concat_ranges(
            lengths_to_offsets(words_per_token)[token_ids], lengths
        )
        self.first = lengths_to_offsets(lengths)[tokens.first]

    def word_keys(self) -> np.ndarray:
        """Return one hash key per vocabulary entry, distinct from the key of an n-gram with the same letters."""
        return mix64(self._hashes.spans(self._starts, self._ends))

    def gram_keys(
        self, size: int, word_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash key and source word id of each character n-gram in `word_ids` (default: all words).

        N-grams longer than one character include the space on either side of a word.
        """
        selected_ids = np.arange(self.spellings) if word_ids is None else word_ids
        padding = int(size > 1)
        counts = np.maximum(
            self._ends[selected_ids]
            - self._starts[selected_ids]
            + 2 * padding
            + 1
            - size,
            0,
        )
        starts = concat_ranges(self._starts[selected_ids] - padding, counts)
        return self._hashes.spans(starts, starts + size), np.repeat(
            selected_ids, counts
        )
