"""Line-level deduplication by exact match or small edit distance."""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from revloom.llm.support.arrays import (
    HASH_BASE,
    SECONDARY_HASH_BASE,
    RollingHash,
    mix64,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)
from revloom.llm.support.batches import (
    with_computed_columns,
    slice_batches,
    total_text_bytes,
)
from revloom.llm.support.collisions import find_shared_keys
from revloom.llm.support.parcels import Records, choose_bucket_count
from revloom.llm.support.words import WHITESPACE
from revloom.operators.columns import with_computed
from revloom.operators.ranking import first_rows
from revloom.operators.skew import lookup
from revloom.storage.scratch import Steps, materialize

# Each character produces a deletion variant, so slices are smaller than in stages that emit one record per word.
_SLICE_BYTES = 400_000
_HALF_LENGTH_STEP = 8
# Identifies a line by position. `version` is a hash of the full text and distinguishes texts that share an id.
_LINE_KEY = ("doc_id", "version", "line_no")
_FINGERPRINT_COLUMNS = ("print_a", "print_b")


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 10, max_edits: int = 1
) -> DataFrame:
    """Remove every line within Levenshtein distance `max_edits` of an earlier line in the input.

    Lines are ordered by `doc_id`, then by position in the text. Texts are split on line feeds, and lines are compared
    after trimming ASCII whitespace. Blank lines are kept, and exact duplicates are removed regardless of length. Lines
    shorter than `min_chars` characters are only matched exactly, since they would often be similar by chance.

    Each distinct line emits hashed keys for itself and all its single-character deletions. Joining on these keys gives
    candidate pairs, whose edit distance is then verified. Lines that share neither half with another line cannot have
    a match within one edit, so they skip variant generation. If `max_edits` exceeds 1, each remaining line is also
    verified against earlier lines that share a segment with it. That step is quadratic in the lines per segment.

    Returns all input rows and columns, with duplicate lines removed from `text` and counted in `n_lines_removed`, which
    overwrites any existing column of that name. Null and empty texts are unchanged, and a text may become empty.
    Identical rows get identical results; different texts with the same id are ordered by hash. Rows with a null id are
    excluded from deduplication.
    """
    if max_edits < 0:
        raise ValueError(f"max_edits must not be negative, but is {max_edits}")
    rows = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("version"),
        struct("*").alias("row"),
    )
    texts = rows.select("doc_id", "version", "row.text")
    with Steps(docs.sparkSession) as steps:
        lines = steps.store(
            _fingerprint_lines(texts.filter(col("doc_id").isNotNull()), min_chars)
        )
        retained_lines = distinct_lines = steps.store(
            first_rows(lines, _FINGERPRINT_COLUMNS, _LINE_KEY)
        )
        if max_edits > 0:
            candidates = steps.store(
                _attach_line_text(_filter_shared_halves(distinct_lines), texts)
            )
            retained_lines = retained_lines.join(
                _find_single_edit_duplicates(candidates, steps),
                list(_LINE_KEY),
                "left_anti",
            )
        if max_edits > 1:
            retained_lines = steps.store(retained_lines)
            eligible_lines = steps.store(
                _attach_line_text(
                    distinct_lines.filter(col("halves").isNotNull()), texts
                )
            )
            retained_lines = retained_lines.join(
                _find_multi_edit_duplicates(eligible_lines, retained_lines, max_edits),
                list(_LINE_KEY),
                "left_anti",
            )
        removals = materialize(
            _collect_line_numbers(
                lines.join(retained_lines, list(_LINE_KEY), "left_anti")
            )
        )

    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "line_nos")
    deduped_text = array_join(
        transform(retained_positions, lambda position: get("lines", position)), "\n"
    )
    with_removals = lookup(rows, removals, ["doc_id", "version"])
    with_removals = with_computed(
        with_removals,
        {"lines": when(col("line_nos").isNotNull(), split("row.text", "\n"))},
    )
    result = col("row").withField("text", coalesce(deduped_text, "row.text"))
    result = result.withField(
        "n_lines_removed", coalesce(array_size("line_nos"), lit(0)).cast("long")
    )
    return with_removals.select(result.alias("row")).select("row.*")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(WHITESPACE.decode()))


def _fingerprint_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return each non-blank line's key and 128-bit fingerprint, plus half hashes for lines of at least `min_chars`.

    A single edit leaves the first or last half of the longer line intact. Either line of a pair may be the longer one,
    so halves are hashed for both cases. Rounding the half length down usually makes the two cases identical.
    """
    exploded = texts.select(
        "doc_id", "version", posexplode(split("text", "\n")).alias("line_no", "raw")
    )
    trimmed = with_computed(exploded, {"line": _trim_line(col("raw"))})
    lines = with_computed(trimmed, {"length": length("line")}).filter("length > 0")
    half_hashes = []
    for longer_length in (col("length"), col("length") + 1):
        half_length = (
            floor(longer_length / (2 * _HALF_LENGTH_STEP)) * _HALF_LENGTH_STEP
        ).cast("int")
        suffix = substring("line", col("length") - half_length + 1, half_length)
        half_hashes += [
            xxhash64(lit("head"), F.left("line", half_length)),
            xxhash64(lit("tail"), suffix),
        ]
    fingerprint = [
        xxhash64(lit(name), "line").alias(name) for name in _FINGERPRINT_COLUMNS
    ]
    half_hashes = when(col("length") >= min_chars, array_distinct(array(*half_hashes)))
    return lines.select(*_LINE_KEY, *fingerprint, half_hashes.alias("halves"))


def _filter_shared_halves(distinct_lines: DataFrame) -> DataFrame:
    halves = distinct_lines.select(*_LINE_KEY, explode("halves").alias("half"))
    return lookup(
        halves, halves.groupBy("half").count().filter("count > 1"), "half", "left_semi"
    )


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("doc_id", "version").agg(
        collect_set("line_no").alias("line_nos")
    )


def _attach_line_text(line_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per line key, with the key as `place`, the trimmed `text` and a compact surrogate `line_id`."""
    matched_texts = lookup(
        texts, _collect_line_numbers(line_keys), ["doc_id", "version"], "inner"
    )
    selected_lines = transform(
        "line_nos",
        lambda line_no: struct(
            line_no.alias("line_no"), get("lines", line_no).alias("raw")
        ),
    )
    lines = with_computed(matched_texts, {"lines": split("text", "\n")}).select(
        "doc_id", "version", inline(selected_lines)
    )
    return first_rows(lines, _LINE_KEY, ["line_no"]).select(
        monotonically_increasing_id().alias("line_id"),
        struct(*_LINE_KEY).alias("place"),
        _trim_line(col("raw")).alias("text"),
    )


def _find_single_edit_duplicates(lines: DataFrame, steps: Steps) -> DataFrame:
    """Return the keys of the distinct lines that are one edit away from an earlier line.

    Lines that produce the same variant by a deletion at the same position are all one edit apart, so the earliest one
    represents the group. Joining only against representatives avoids a quadratic number of pairs when millions of
    lines share a template.
    """
    num_buckets = choose_bucket_count(lines.sparkSession, total_text_bytes(lines))
    shared_keys = find_shared_keys(
        lines.select("line_id", "text"),
        _hash_deletion_variants,
        num_buckets,
        ("gaps", "runs"),
        with_first=True,
    )
    variants = steps.store(
        shared_keys.withColumnRenamed("owner", "line_id").join(
            lines.drop("text"), "line_id"
        )
    ).select(
        "line_id",
        "place",
        inline(arrays_zip("keys", "gaps", "runs")).alias("variant", "gap", "run"),
    )
    representatives = first_rows(
        variants, ["variant", "gap", "run"], [f"place.{name}" for name in _LINE_KEY]
    )
    matches = lookup(
        variants,
        representatives.select("variant", struct("*").alias("other")),
        "variant",
        "inner",
    )
    pairs = matches.filter(
        "other.place < place AND other.gap < gap + run AND gap < other.gap + other.run"
    )
    return _verify_candidate_pairs(
        pairs.select("line_id", col("other.line_id").alias("earlier_id")).distinct(),
        lines,
        1,
    )


def _find_multi_edit_duplicates(
    lines: DataFrame, line_keys: DataFrame, max_edits: int
) -> DataFrame:
    """Return the `line_keys` whose line is within `max_edits` of an earlier line in the distinct `lines`.

    The earlier line is split into `max_edits + 1` equal-width segments, numbered from 0. For some n, segment n is
    intact and preceded by n edits, so it appears in the later line shifted by at most n characters.
    Segments are used because the number of deletion variants grows as line length to the power of `max_edits`.
    """
    num_segments = max_edits + 1

    def segment_width(length_delta: int) -> Column:
        return floor(
            greatest(length("text") + length_delta, lit(0)) / num_segments
        ).cast("int")

    def explode_segments(
        df: DataFrame, width: Column, segment_shifts: list[tuple[int, int]]
    ) -> DataFrame:
        keys = [
            xxhash64(
                lit(index),
                "width",
                substring("text", col("width") * index + shift + 1, col("width")),
            )
            for index, shift in segment_shifts
        ]
        segment = explode(array_distinct(array(*keys))).alias("segment")
        return df.withColumn("width", width).select("line_id", "place", segment)

    indexed_segments = explode_segments(
        lines, segment_width(0), [(index, 0) for index in range(num_segments)]
    )
    probe_segments = explode_segments(
        lines.join(
            line_keys.select(struct(*_LINE_KEY).alias("place")), "place", "left_semi"
        ),
        explode(sequence(segment_width(-max_edits), segment_width(max_edits))),
        [
            (index, shift)
            for index in range(num_segments)
            for shift in range(-index, index + 1)
        ],
    )
    matches = probe_segments.join(
        indexed_segments.select("segment", struct("line_id", "place").alias("other")),
        "segment",
    )
    pairs = matches.filter("other.place < place").select(
        "line_id", col("other.line_id").alias("earlier_id")
    )
    return _verify_candidate_pairs(pairs.distinct(), lines, max_edits)


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the line key of `line_id` for each pair where that line is within `max_edits` of `earlier_id`."""
    earlier_lines = lines.select(
        col("line_id").alias("earlier_id"), col("text").alias("earlier_text")
    )
    pair_texts = lookup(
        pairs.join(lines, "line_id"), earlier_lines, "earlier_id", "inner"
    )
    checked_pairs = with_computed_columns(
        pair_texts,
        partial(_check_edit_distances, max_edits),
        "is_near boolean",
        "earlier_text",
    )
    return checked_pairs.filter("is_near").select("place.*")


def _check_edit_distances(
    max_edits: int, lines: pa.Array, earlier_lines: pa.Array
) -> dict:
    return {
        "is_near": [
            within_edits(*pair, max_edits)
            for pair in zip(_decode_lines(lines), _decode_lines(earlier_lines))
        ]
    }


def within_edits(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most `max_edits`, by trying each edit operation at the first mismatch."""
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    if max_edits == 1:
        return within_one_edit(left, right)
    prefix_len = _common_prefix_length(left, right)
    return any(
        within_edits(left[prefix_len + a :], right[prefix_len + b :], max_edits - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def within_one_edit(left: str, right: str) -> bool:
    """Return whether the edit distance is at most 1. Spark's `levenshtein` is quadratic even with a threshold."""
    prefix_len = _common_prefix_length(left, right)
    return (
        left[prefix_len + 1 :] in (right[prefix_len + 1 :], right[prefix_len:])
        or left[prefix_len:] == right[prefix_len + 1 :]
    )


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(min(len(left), len(right))),
        True,
        key=lambda i: left[: i + 1] != right[: i + 1],
    )


def _decode_lines(lines: pa.Array) -> list[str]:
    return [
        line.decode(errors="replace")
        for line in lines.cast(pa.large_binary()).to_pylist()
    ]


def _hash_deletion_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    """Yield hashes of each line and its single-character deletions, each with its range of possible edit positions.

    Deleting any character in a run of identical characters gives the same variant. The unmodified line matches an
    insertion at any position.
    """
    for batch in slice_batches(batches, _SLICE_BYTES):
        lines = _decode_lines(batch["text"])
        lengths = np.array([len(line) for line in lines])
        code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(lengths)
        char_line_indices = parent_indices(lengths)
        run_starts, run_lengths = find_runs(char_line_indices << 32 | code_points)

        line = np.concatenate([np.arange(len(lines)), char_line_indices[run_starts]])
        deletion_start, deletion_end = np.concatenate(
            [offsets[:-1], run_starts]
        ), np.concatenate([offsets[:-1], run_starts + 1])
        start, end = offsets[line], offsets[line + 1]
        partition_hash, key = (
            hashes.spans(start, deletion_start)
            + hashes.spans(deletion_end, end) * hashes.powers[deletion_start - start]
            for hashes in (
                RollingHash(mix64(code_points + 1), base)
                for base in (SECONDARY_HASH_BASE, HASH_BASE)
            )
        )
        yield partition_hash, key, batch["line_id"].to_numpy()[
            line
        ], deletion_start - start, np.concatenate([lengths + 1, run_lengths])
