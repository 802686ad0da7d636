"""Size-bounded stratified sampling of classifier training data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from revloom.operators.ranking import first_rows, top_per_key
from revloom.session import literal_rows


def sample_training_data(
    labels: DataFrame, texts: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a deduplicated, hash-based stratified sample of `labels` (`key`, `label`) and `texts` (`key`, `text`).

    Both limits are split equally across labels. Texts are never truncated, so a label's last text may exceed its byte
    budget. Keys are sampled first so that unsampled texts are never shuffled. The `draw` column gives the rows a
    deterministic pseudo-random order.
    """
    labels = labels.dropna().withColumn("draw", xxhash64("key"))
    counts_df = labels.groupBy("label").count()
    label_counts = counts_df.limit(max_rows + 1).collect()
    if len(label_counts) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold every label")
    rows_per_label = max_rows // max(len(label_counts), 1)
    bytes_per_label = max_bytes // max(len(label_counts), 1)

    # Downsample each label to about twice its quota so that a frequent label does not overload one task.
    with_counts_df = labels.join(
        broadcast(literal_rows(labels.sparkSession, label_counts, counts_df.schema)),
        "label",
    )
    downsampled_df = with_counts_df.filter(
        (col("draw") / 2.0**64 + 0.5) * col("count") <= 2 * rows_per_label + 20
    ).drop("count")
    sampled_keys_df = top_per_key(
        downsampled_df.distinct(), ["label"], ["draw"], rows_per_label, "rank"
    )
    sampled_texts_df = (
        texts.dropna()
        .join(broadcast(sampled_keys_df), "key")
        .withColumn("content", xxhash64("text"))
    )

    label_window = Window.partitionBy("label").orderBy("draw", "content")
    bytes_before = F.sum(octet_length("text")).over(label_window) - octet_length("text")
    deduplicated_df = first_rows(
        sampled_texts_df, ["content", "label"], ["draw"]
    ).withColumn("bytes_before", bytes_before)
    return deduplicated_df.filter(col("bytes_before") <= bytes_per_label).select(
        "label", "draw", "text"
    )
