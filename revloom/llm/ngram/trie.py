"""Store one shard of an n-gram model as a file of Elias-Fano encoded trie levels.

The layout follows Pibiri and Venturini 2017, "Efficient data structures for massive n-gram datasets":

    contexts       the previous words v
    successors     under v, the words w that follow it, each with a value
    histories      under v, the older words u that precede it
    continuations  under (u, v), the words w that follow both, each with a value

A continuation is labelled with its rank among the successors of v, which takes far fewer bits than its word id.
"""

from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

from revloom.llm.ngram.elias_fano import EliasFano, PackedIntegers
from revloom.llm.support.arrays import (
    factorize,
    lengths_to_offsets,
    is_run_start,
    fast_argsort,
    concat_ranges,
    find_runs,
)

Matches = tuple[np.ndarray, np.ndarray]

MISSING = -1
_QUERIES_AT_ONCE, _ORDERED_ID_BITS = 1 << 15, 16
# Two sequences for each of the four levels, plus the bigram and trigram values.
_NUM_SECTIONS = 10


class TrieLevel:
    """The children of all nodes in the parent level, stored as two monotone sequences.

    `pointers` holds the start offset of each parent's children. Their labels are sorted and offset by the last value
    stored for the preceding parents, so a label is found by a successor search relative to that base.
    """

    def __init__(self, pointers: np.ndarray, labels: np.ndarray):
        self.pointers = EliasFano(pointers)
        self._labels = EliasFano(labels)

    @staticmethod
    def encode(
        parents: np.ndarray, labels: np.ndarray, parent_count: int
    ) -> list[bytes]:
        """Encode child nodes, which must be sorted by parent and label."""
        gaps = np.where(is_run_start(parents), labels + 1, np.diff(labels, prepend=0))
        child_counts = np.bincount(parents, minlength=parent_count)
        return [
            EliasFano.encode(lengths_to_offsets(child_counts)),
            EliasFano.encode(lengths_to_offsets(gaps)),
        ]

    def find(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the index of each parent's child with the given label, or `MISSING` if either node is missing."""
        valid_indices = np.flatnonzero(parents != MISSING)
        starts, run_lengths = find_runs(parents[valid_indices])
        child_starts = self.pointers[parents[valid_indices[starts]]]
        child_ends = self.pointers[parents[valid_indices[starts]] + 1]
        targets = (
            np.repeat(self._labels[child_starts] + 1, run_lengths)
            + labels[valid_indices]
        )
        positions = self._labels.successor(
            targets,
            np.repeat(child_starts + 1, run_lengths),
            np.repeat(child_ends, run_lengths),
        )
        children = np.full(len(parents), MISSING)
        children[valid_indices] = np.where(
            self._labels[positions] == targets, positions - 1, MISSING
        )
        return children


@dataclass(frozen=True)
class Bigrams:
    """Distinct pairs of word ids, sorted by `previous` and `word`."""

    previous: np.ndarray
    word: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Trigrams:
    """Distinct trigrams in any order, each stored as a bigram index (`pair`) and the word before it (`older`)."""

    pair: np.ndarray
    older: np.ndarray
    values: np.ndarray


class Trie:
    """A trie backed by a zero-copy view of its file contents."""

    def __init__(self, content: pa.Buffer | bytes):
        data = np.frombuffer(content, np.uint8)
        sizes = np.frombuffer(content, "<i8", _NUM_SECTIONS)
        sections = np.split(data[sizes.nbytes :], np.cumsum(sizes)[:-1])
        levels = [TrieLevel(*sections[start : start + 2]) for start in range(0, 8, 2)]
        self._contexts, self._successors, self._histories, self._continuations = levels
        self._bigram_values, self._trigram_values = map(PackedIntegers, sections[8:])

    @staticmethod
    def encode(bigrams: Bigrams, trigrams: Trigrams) -> bytes:
        is_context_start = is_run_start(bigrams.previous)
        contexts = bigrams.previous[is_context_start]
        bigram_context_ids = np.cumsum(is_context_start) - 1
        context_ids = bigram_context_ids[trigrams.pair]
        id_limit = trigrams.older.max(initial=0) + 1
        histories, history_ids = factorize(context_ids * id_limit + trigrams.older)
        ranks = trigrams.pair - np.flatnonzero(is_context_start)[context_ids]
        order = fast_argsort(history_ids * len(bigrams.word) + ranks)
        sections = [
            *TrieLevel.encode(np.zeros_like(contexts), contexts, 1),
            *TrieLevel.encode(bigram_context_ids, bigrams.word, len(contexts)),
            *TrieLevel.encode(*np.divmod(histories, id_limit), len(contexts)),
            *TrieLevel.encode(history_ids[order], ranks[order], len(histories)),
            PackedIntegers.encode(bigrams.values),
            PackedIntegers.encode(trigrams.values[order]),
        ]
        return b"".join(
            [
                np.array([len(section) for section in sections], "<i8").tobytes(),
                *sections,
            ]
        )

    def longest_matches(
        self, older: np.ndarray, previous: np.ndarray, word: np.ndarray
    ) -> Matches:
        """Return each trigram's value, backing off to its final bigram, and a mask of where either was found.

        Queries are sorted in trie order and processed in batches that fit the CPU cache.
        """
        # Order does not affect the result, so rare word ids can be clamped in the sort key.
        order = fast_argsort(
            previous << _ORDERED_ID_BITS | np.minimum(word, (1 << _ORDERED_ID_BITS) - 1)
        )
        values = np.empty(len(word), np.int64)
        is_found = np.empty(len(word), bool)
        for start in range(0, len(order), _QUERIES_AT_ONCE):
            batch = order[start : start + _QUERIES_AT_ONCE]
            values[batch], is_found[batch] = self._match_sorted(
                older[batch], previous[batch], word[batch]
            )
        return values, is_found

    def _match_sorted(
        self, older: np.ndarray, previous: np.ndarray, word: np.ndarray
    ) -> Matches:
        """Look up each distinct context and bigram once. Only the older words need a lookup per trigram."""
        is_context_start = is_run_start(previous)
        starts = np.flatnonzero(is_context_start | is_run_start(word))
        context_words = previous[is_context_start]
        context_ids = self._contexts.find(np.zeros_like(context_words), context_words)[
            np.cumsum(is_context_start[starts]) - 1
        ]
        bigram_ids = self._successors.find(context_ids, word[starts])
        matched = np.flatnonzero(bigram_ids != MISSING)
        context_ids = context_ids[matched]
        bigram_ids = bigram_ids[matched]
        run_lengths = np.diff(starts, append=len(word))[matched]

        indices = concat_ranges(starts[matched], run_lengths)
        history_ids = self._histories.find(
            np.repeat(context_ids, run_lengths), older[indices]
        )
        trigram_ids = self._continuations.find(
            history_ids,
            np.repeat(bigram_ids - self._successors.pointers[context_ids], run_lengths),
        )
        values = np.zeros(len(word), np.int64)
        is_found = np.zeros(len(word), bool)
        values[indices], is_found[indices] = (
            np.repeat(self._bigram_values[bigram_ids], run_lengths),
            True,
        )
        values[indices[trigram_ids != MISSING]] = self._trigram_values[
            trigram_ids[trigram_ids != MISSING]
        ]
        return values, is_found


def write_trie(uri: str, content: bytes) -> None:
    """Write a trie atomically. Skip the write if an earlier task attempt already created the file."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    if not filesystem.get_file_info(path).is_file:
        temp_path = f"{path}.draft-{uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        filesystem.move(temp_path, path)


def open_trie(uri: str) -> Trie:
    """Memory-map a trie file. On a remote filesystem such as HDFS or S3, read the shard into memory instead."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        return Trie(file.read_buffer())
