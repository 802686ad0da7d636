"""Convert source weights to exact word quotas, then sample documents into shuffled shards."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    row_number,
    sequence,
    split,
    when,
    xxhash64,
)

from revloom.llm.mixing.splitting_tree import assign_blocks_to_shards
from revloom.llm.support.words import word_count
from revloom.operators.ranking import (
    first_rows,
    number_rows,
    with_exclusive_running_totals,
)
from revloom.operators.skew import lookup
from revloom.storage.scratch import Steps, materialize

# Limits row size in the splitting tree. Above this count, adjacent sources share a pile; quotas stay exact.
MAX_PILES = 256
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture. Only `shards` rereads the texts.

    `documents` has one row per input row: `row_id`, `doc_id`, `source`, `size` in words, and the source's
    `source_size` and `target`. `draws` has one row each time a document is sampled: `row_id`, `epoch`, the number of
    `words` sampled, and the assigned `block`, `shard` and `position`.
    """

    documents: DataFrame
    draws: DataFrame
    texts: DataFrame

    def shards(self) -> DataFrame:
        """Return the sampled texts in training order, partitioned by `shard` and sorted by `position` within it."""
        # Join on the id as well as the content hash, so distinct rows stay separate even if hashes collide.
        join_keys = ["content", "id_key"]
        id_key = nvl(col("doc_id").cast("string"), lit("")).alias("id_key")
        texts = first_rows(
            self.texts.select("content", id_key, "source", "text"),
            join_keys,
            ["source"],
        )
        truncated_text = array_join(
            F.slice(split("text", _WORD_END_PATTERN), 1, col("words").cast("int")), ""
        )
        text = (
            when(col("words") < col("size"), truncated_text)
            .otherwise(col("text"))
            .alias("text")
        )
        rows = lookup(self.draws.select("*", id_key), texts, join_keys, "inner")
        rows = rows.select(
            "shard", "position", "doc_id", "source", "epoch", "words", text
        )
        return rows.repartition("shard").sortWithinPartitions("shard", "position")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    numbered = number_rows(docs.select("source").distinct(), [asc_nulls_last("source")])
    return numbered.select(
        "source", get(lit(list(cycle)), (col("place") - 1) % len(cycle)).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    min_shards: int = 16,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of `share` times the total word count of `docs`, allocated to sources by (`source`, `weight`).

    Each target is capped at `max_epochs` times the source size, and the excess is redistributed to the other sources
    by weight. Each source is shuffled and read over repeated epochs until its word target is met exactly. Only the
    last document sampled from a source can be truncated, and sample counts within a source differ by at most one.
    That stream is split into blocks of about `block_words` words, a splitting tree assigns them to shards of about
    `shard_blocks` blocks, and each shard is shuffled.

    Null is treated as a regular source. Sources without a positive weight are not sampled, nor are null or empty
    texts, which have no words. Every row is a document, whether its id is null, unique or duplicated. Other columns
    are ignored. The plan depends only on the rows and the seed, not on partitioning.
    """
    texts = docs.select(
        "doc_id",
        "source",
        "text",
        xxhash64("doc_id", "source", "text").alias("content"),
    )
    with Steps(docs.sparkSession) as steps:
        columns = {
            "row_id": monotonically_increasing_id(),
            "key": _source_join_key(),
            "size": word_count("text"),
        }
        doc_sizes = materialize(texts.withColumns(columns).drop("text"))
        weight = greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight")
        source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        weighted = source_sizes.join(
            weights.groupBy(_source_join_key().alias("key")).agg(weight), "key", "left"
        ).fillna(0)
        sources = materialize(
            _compute_quotas(
                _compute_targets(steps.store(weighted), share, max_epochs),
                block_words,
                steps,
            )
        )

        num_sources, total_blocks = sources.agg(
            count("*"), nvl(F.sum("blocks"), lit(0))
        ).first()
        pile_id = floor(col("source_no") / max(ceil(num_sources / MAX_PILES), 1))
        piles = sources.groupBy(pile_id).agg(
            F.min("first_block").alias("base"), F.sum("blocks").alias("size")
        )
        shard_assignments = assign_blocks_to_shards(
            piles,
            total_blocks,
            max(ceil(total_blocks / shard_blocks), min_shards),
            seed,
        )

        samples = _sample_documents(
            doc_sizes, sources, max_epochs, block_words, seed, steps
        ).join(shard_assignments, "block")
        shuffle_window = Window.partitionBy("shard").orderBy(
            xxhash64(lit(seed), "block", "start"), "block", "start"
        )
        draws = materialize(
            samples.withColumn("position", row_number().over(shuffle_window) - 1).drop(
                "start"
            )
        )
    documents = lookup(doc_sizes, sources, "key").select(
        "row_id", "doc_id", "source", "size", "source_size", "target"
    )
    return Mixture(documents, draws, texts)


def _source_join_key() -> Column:
    """Encode `source` as a non-null join key."""
    return nvl(concat(lit("+"), col("source").cast("string")), lit("-"))


def _compute_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute word targets by water-filling: raise words per unit weight until the capped targets reach the budget."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (cap > weight * words_per_weight)
        total_words, capped_words, uncapped_weight, uncapped_count = sources.agg(
            F.sum("source_size"),
            F.sum(when((weight > 0) & ~is_uncapped, cap).otherwise(0)),
            F.sum(when(is_uncapped, weight)),
            count_if(is_uncapped),
        ).first()
        if uncapped_count in (0, prev_uncapped_count):
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = max(
            (share * total_words - capped_words) / uncapped_weight, words_per_weight
        )
        prev_uncapped_count = uncapped_count


def _compute_quotas(sources: DataFrame, block_words: int, steps: Steps) -> DataFrame:
    """Add each source's word `quota`, number of `blocks`, and global word and block offsets."""
    quotas = sources.withColumn("quota", F.round("target").cast("long"))
    quotas = quotas.withColumn(
        "blocks", expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    increments = {
        "source_no": lit(1),
        "first_word": col("source_size"),
        "first_block": col("blocks"),
    }
    return with_exclusive_running_totals(quotas, ["key"], increments, steps.store)


def _sample_documents(
    doc_sizes: DataFrame,
    sources: DataFrame,
    max_epochs: int,
    block_words: int,
    seed: int,
    steps: Steps,
) -> DataFrame:
    """Return one row per sample, with its starting word offset in the source's stream and the block containing it."""
    sort_keys = ["key", xxhash64(lit(seed), "content"), "doc_id", "row_id"]
    doc_offsets = with_exclusive_running_totals(
        doc_sizes.filter("size > 0"),
        sort_keys,
        {"words_before": col("size")},
        steps.store,
    )
    samples = lookup(doc_offsets, sources, "key").withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    samples = samples.withColumn(
        "start", expr("epoch * source_size + words_before - first_word")
    ).filter("start < quota")
    return samples.selectExpr(
        *("row_id", "doc_id", "content", "size", "epoch", "start"),
        "least(size, quota - start) AS words",
        f"first_block + start div {block_words} AS block",
    )
