"""Exact top-k maximum inner product search (MIPS)."""

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from revloom.llm.support.arrays import from_list_array, concat_ranges, find_runs
from revloom.operators.ranking import first_rows, top_per_key
from revloom.session import shuffle_partitions
from revloom.storage.scratch import materialize

# The inner product of two vectors with squared norms below this limit cannot overflow a long.
MAX_SQUARED_NORM = 9e18
# Bounds are widened by this fraction of the product of the norms to allow for floating-point rounding error.
_BOUND_TOLERANCE = 1e-9
_QUERIES_AT_ONCE = 256
_CANDIDATES_AT_ONCE = 1024
_COMPONENTS_AT_ONCE = 1 << 16


def quantise(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Return `vec_id` and `embedding`, with each component x quantised to the integer floor(scale * x).

    Drops vectors that are null, contain a null or non-finite component, or could overflow an integer score.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    # This also rejects nulls and NaNs: a null makes the sum null, and Spark orders NaN above every number.
    is_valid = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < MAX_SQUARED_NORM
    )
    return vectors.filter(is_valid).select(
        "vec_id", transform(scaled, lambda x: floor(x)).alias("embedding")
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    segment_lengths: Sequence[int] = (16, 4, 2),
    query_block: int = 2048,
    candidate_block: int = 16384,
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, as (`query_id`, `rank`, `vec_id`, `score`).

    Both inputs need `vec_id` and an integer `embedding`, as produced by `quantise`. Query and candidate blocks are
    cross joined into tiles of bounded size. Within a tile, the means and standard deviations of progressively shorter
    segments give a lower bound on each pair's distance, and hence an upper bound on its inner product. Exact integer
    scores are computed only for pairs whose bound reaches the query's k-th best score at every resolution.

    Ranks start at 1 and ties are broken by ascending id. Self-matches are excluded by id, and a query gets fewer than
    `k` rows if there are fewer candidates. Shorter vectors are zero-padded. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the greatest vector. Other columns are ignored.
    """
    queries = materialize(_deduplicate_vectors(queries))
    vectors = materialize(_deduplicate_vectors(vectors))
    num_tile_rows = max(ceil(queries.count() / query_block), 1)
    num_tile_cols = max(ceil(vectors.count() / candidate_block), 1)

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        block_id = pmod(xxhash64("vec_id"), num_blocks).cast("int").alias(block_col)
        replicated_df = df.select(
            "*",
            block_id,
            explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
        )
        # Tiles are small but compute-heavy, so fix the partition count to stop Spark coalescing partitions by size.
        num_partitions = min(
            4 * num_tile_rows * num_tile_cols,
            max(shuffle_partitions(df.sparkSession), num_tile_cols),
        )
        return replicated_df.repartition(
            num_partitions, "tile_row", "tile_column"
        ).groupBy("tile_row", "tile_column")

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_candidates, k, segment_lengths)

    cogrouped = group_by_tile(
        queries, "tile_row", num_tile_rows, "tile_column", num_tile_cols
    ).cogroup(
        group_by_tile(vectors, "tile_column", num_tile_cols, "tile_row", num_tile_rows)
    )
    tile_results_df = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    top_k_df = top_per_key(
        tile_results_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<long>")
    ).dropna()
    return first_rows(valid_df, ["vec_id"], [desc("embedding")])


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return the mean and standard deviation of each segment of `length` components, scaled by sqrt(length).

    These summaries preserve vector norms and never increase pairwise distances, so the inner product of two summaries
    is an upper bound on the inner product of their vectors.
    """
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % length))
    )
    segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(length)


class _VectorBlock:
    """A block of vectors stored as a dense matrix, with segment summaries from coarse to fine resolution."""

    def __init__(
        self, rows: pa.RecordBatch, dimensions: int, segment_lengths: Sequence[int]
    ):
        values, lengths = from_list_array(rows["embedding"])
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = np.zeros((len(lengths), dimensions), np.int64)
        self.vectors[np.arange(dimensions) < lengths[:, None]] = values
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.summaries = [
            segment_statistics(self.vectors, length) for length in segment_lengths
        ]


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, segment_lengths: Sequence[int]
) -> pa.Table:
    lengths = [
        from_list_array(chunk)[1]
        for table in (queries, candidates)
        for chunk in table["embedding"].chunks
    ]
    dimensions = max([1, *(chunk.max(initial=0) for chunk in lengths)])
    build_block = partial(
        _VectorBlock, dimensions=dimensions, segment_lengths=segment_lengths
    )

    def iter_blocks(rows: pa.Table, block_size: int) -> Iterator[_VectorBlock]:
        return map(
            build_block, filter(len, rows.combine_chunks().to_batches(block_size))
        )

    candidate_blocks = list(iter_blocks(candidates, _CANDIDATES_AT_ONCE))
    results = [np.zeros((3, 0), np.int64)]
    for block in iter_blocks(queries, _QUERIES_AT_ONCE):
        query_idx, vec_ids, scores = _search_top_k(block, candidate_blocks, k)
        results.append(np.stack([block.ids[query_idx], vec_ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _search_top_k(
    queries: _VectorBlock, candidate_blocks: Sequence[_VectorBlock], k: int
) -> np.ndarray:
    """Return the top `k` matches per query as an array with three rows: query index, candidate id and score."""
    top_k = np.zeros((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), np.iinfo(np.int64).min)
    for candidates in candidate_blocks:
        query_idx, candidate_idx = _prune_candidates(queries, candidates, thresholds)
        scores = np.empty(len(query_idx), np.int64)
        batch_size = max(_COMPONENTS_AT_ONCE // queries.vectors.shape[1], 1)
        for start in range(0, len(query_idx), batch_size):
            pairs = slice(start, start + batch_size)
            scores[pairs] = np.einsum(
                "ij,ij->i",
                queries.vectors[query_idx[pairs]],
                candidates.vectors[candidate_idx[pairs]],
            )

        eligible = np.flatnonzero(scores >= thresholds[query_idx])
        merged = np.hstack(
            [
                top_k,
                [
                    query_idx[eligible],
                    candidates.ids[candidate_idx[eligible]],
                    scores[eligible],
                ],
            ]
        )
        merged = merged[:, np.lexsort((merged[1], -merged[2], merged[0]))]
        starts, counts = find_runs(merged[0])
        top_k = merged[:, concat_ranges(starts, np.minimum(counts, k))]
        kth_best = merged[:, starts[counts >= k] + k - 1]
        thresholds[kth_best[0]] = kth_best[2]
    return top_k


def _prune_candidates(
    queries: _VectorBlock, candidates: _VectorBlock, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices whose upper bound meets the query's score threshold at every resolution.

    Each finer resolution evaluates only the queries and candidates that still have an unpruned pair.
    """
    relaxed_thresholds = (
        thresholds - _BOUND_TOLERANCE * queries.norms * candidates.norms.max()
    )
    rows = np.arange(len(queries.ids))
    columns = np.arange(len(candidates.ids))
    pair_mask = queries.ids[:, None] != candidates.ids
    for query_summaries, candidate_summaries in zip(
        queries.summaries, candidates.summaries
    ):
        pair_mask &= (
            query_summaries[rows] @ candidate_summaries[columns].T
            >= relaxed_thresholds[rows, None]
        )
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        pair_mask = pair_mask[row_mask].compress(column_mask, axis=1)
    query_idx, candidate_idx = np.divmod(
        np.flatnonzero(pair_mask), max(len(columns), 1)
    )
    return rows[query_idx], columns[candidate_idx]
