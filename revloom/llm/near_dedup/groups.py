"""Near-duplicate grouping using tensored MinHash LSH, with exact verification of every edge."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from revloom.llm.near_dedup.components import (
    merge_components,
    empty_components,
    map_to_roots,
)
from revloom.llm.near_dedup.prefix_filter import (
    generate_hub_pairs,
    build_prefix_index,
    generate_remaining_pairs,
)
from revloom.llm.near_dedup.signatures import TensoredBanding, compute_shingle_sets
from revloom.llm.support.arrays import to_list_array
from revloom.llm.support.batches import with_computed_columns
from revloom.operators.ranking import first_rows
from revloom.operators.skew import lookup
from revloom.storage.scratch import Steps, materialize

PROBED_HALVES = 4


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 75,
    banding: TensoredBanding = TensoredBanding(),
) -> DataFrame:
    """Find connected components of documents linked by a shingle Jaccard similarity of at least `threshold_pct`.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. Documents with identical shingle sets form one
    node. Nodes that share a key in a MinHash table are candidates, and every edge is verified on the full sets. Buckets
    are never capped or expanded into all pairs: each node is first compared with its most frequent bucket
    representative, and buckets that still span multiple components are then resolved exactly by prefix filtering.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept`
    (true if `component_id` is the row's own id).

    Null texts and texts without words have no shingles and match nothing. Rows with a null id also match nothing; they
    are kept and have a null component. Rows that share an id are each evaluated on their own text. Other columns are
    ignored.
    """
    return _compute_groups(docs, shingle_words, threshold_pct, banding).drop("version")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 75,
    banding: TensoredBanding = TensoredBanding(),
) -> DataFrame:
    """Return the rows kept by `find_near_duplicate_groups` with all columns, deduplicated by non-null id and text."""
    join_keys = ["doc_id", "version"]
    retained = _compute_groups(docs, shingle_words, threshold_pct, banding).filter(
        "kept"
    )
    rows = docs.select(*_document_key(), struct("*").alias("row"))
    deduped = first_rows(
        rows.join(retained, join_keys, "left_semi"), join_keys, ["version"]
    )
    return deduped.unionByName(rows.filter("doc_id IS NULL")).select("row.*")


def _document_key() -> list[Column]:
    """Return the document id and a text hash that distinguishes texts sharing that id."""
    return [col("doc_id").cast("long"), xxhash64("text").alias("version")]


def _compute_groups(
    docs: DataFrame, shingle_words: int, threshold_pct: int, banding: TensoredBanding
) -> DataFrame:
    texts = docs.select(*_document_key(), "text")
    with Steps(docs.sparkSession) as steps:
        signature_fn = partial(_compute_signatures, shingle_words, banding)
        signatures = with_computed_columns(
            texts, signature_fn, "size long, digest binary, halves array<long>"
        ).drop("text")
        signatures = steps.store(
            signatures.withColumn(
                "digest", expr("IF(size > 0 AND doc_id IS NOT NULL, digest, NULL)")
            )
        )
        distinct_signatures = first_rows(
            signatures.filter("digest IS NOT NULL"), ["digest"], ["doc_id", "version"]
        )
        nodes = steps.store(
            distinct_signatures.withColumn("node", monotonically_increasing_id())
        )

        candidates = steps.store(_find_shared_half_keys(nodes, banding, threshold_pct))
        shingle_sets = steps.store(
            _recompute_shingle_sets(
                nodes.join(candidates, "node", "left_semi"), texts, shingle_words
            )
        )
        roots = _find_connected_components(
            candidates, shingle_sets, threshold_pct, steps
        )

        members = _with_component(nodes.select("node", "digest", "doc_id"), roots)
        representatives = members.groupBy("component").agg(
            F.min("doc_id").alias("leader")
        )
        labelled_docs = lookup(
            signatures,
            lookup(members.drop("doc_id"), representatives, "component"),
            "digest",
        )
        result = labelled_docs.selectExpr(
            "doc_id",
            "version",
            "size AS n_shingles",
            "nvl(leader, doc_id) AS component_id",
        )
        return materialize(
            result.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def _compute_signatures(
    shingle_words: int, banding: TensoredBanding, texts: pa.Array
) -> dict:
    shingle_sets = compute_shingle_sets(texts, shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    half_keys = to_list_array(
        banding.half_keys(shingle_sets).ravel(), (sizes > 0) * 2 * banding.halves
    )
    return {
        "size": sizes,
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "halves": half_keys,
    }


def _find_shared_half_keys(
    nodes: DataFrame, banding: TensoredBanding, threshold_pct: int
) -> DataFrame:
    """Return the `left` and `right` half keys each node shares with another node. Only these can cause a collision."""
    half_keys = nodes.select("node", posexplode("halves").alias("slot", "half"))
    shared_keys = lookup(
        half_keys,
        half_keys.groupBy("half").count().filter("count > 1"),
        "half",
        "left_semi",
    )
    is_left = col("slot") < banding.halves
    per_node = shared_keys.groupBy("node").agg(
        collect_list(when(is_left, col("half"))).alias("left"),
        collect_list(when(~is_left, col("half"))).alias("right"),
    )
    return per_node.filter(
        size("left") + size("right") >= banding.fewest_equal_halves(threshold_pct / 100)
    )


def _explode_band_keys(candidates: DataFrame) -> DataFrame:
    """Return one row per combination of a node's left and right half keys, hashed into a band `key`."""
    half_key_pairs = candidates.withColumn("left", explode("left")).withColumn(
        "right", explode("right")
    )
    return half_key_pairs.withColumn("key", xxhash64("left", "right")).drop(
        "left", "right"
    )


def _recompute_shingle_sets(
    nodes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute shingle sets for `nodes`, which is much cheaper than storing the sets of all documents."""

    def shingle_batch(batch: pa.Array) -> dict:
        shingle_sets = compute_shingle_sets(batch, shingle_words)
        return {
            "shingles": to_list_array(
                np.concatenate(shingle_sets),
                np.array([len(shingles) for shingles in shingle_sets]),
            )
        }

    node_texts = lookup(texts, nodes, ["doc_id", "version"], "inner").select(
        "node", "size", "text"
    )
    return with_computed_columns(
        first_rows(node_texts, ["node"], ["size"]),
        shingle_batch,
        "shingles array<long>",
    ).drop("text")


def _find_connected_components(
    candidates: DataFrame, shingle_sets: DataFrame, threshold_pct: int, steps: Steps
) -> DataFrame:
    # Probing a few left half keys is enough to find a likely match. All tables are then checked for unresolved buckets.
    buckets = _explode_band_keys(
        candidates.withColumn("left", F.slice(sort_array("left"), 1, PROBED_HALVES))
    )
    representatives = buckets.groupBy("key").agg(
        F.min("node").alias("other"), count("*").alias("members")
    )
    matches = lookup(
        buckets, representatives.filter("members > 1"), "key", "inner"
    ).filter("node != other")
    best_matches = first_rows(
        matches.groupBy("node", "other").count(), ["node"], [desc("count"), "other"]
    )
    roots = merge_components(
        empty_components(shingle_sets.sparkSession),
        _verify_candidate_pairs(best_matches, shingle_sets, threshold_pct),
        steps,
    )

    buckets = _explode_band_keys(_with_component(candidates, roots))
    unresolved_buckets = (
        buckets.groupBy("key")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved_nodes = (
        lookup(buckets, unresolved_buckets, "key", "left_semi")
        .select("node")
        .distinct()
    )
    unresolved_sets = steps.store(shingle_sets.join(unresolved_nodes, "node"))
    entries = steps.store(
        build_prefix_index(unresolved_sets, threshold_pct), replacing=unresolved_sets
    )
    for generate_pairs in (generate_hub_pairs, generate_remaining_pairs):
        entries = steps.store(_with_component(entries, roots), replacing=entries)
        roots = merge_components(
            roots,
            _verify_candidate_pairs(
                generate_pairs(entries), shingle_sets, threshold_pct
            ),
            steps,
        )
    return roots


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return map_to_roots(df.withColumn("component", col("node")), "component", roots)


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the (`node`, `other`) pairs whose exact Jaccard similarity meets the threshold."""
    other_sets = shingle_sets.select(
        col("node").alias("other"), col("shingles").alias("other_shingles")
    )
    pair_sets = lookup(
        lookup(pairs, shingle_sets, "node", "inner"), other_sets, "other", "inner"
    )
    overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
    is_similar = (100 + threshold_pct) * overlap >= threshold_pct * (
        col("size") + size("other_shingles")
    )
    return pair_sets.filter(is_similar).select("node", "other")
