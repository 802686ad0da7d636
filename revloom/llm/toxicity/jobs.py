"""Training the toxicity model on a bounded sample, and scoring a corpus with it."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from revloom.llm.support.batches import with_computed_columns
from revloom.llm.support.sampling import sample_training_data
from revloom.llm.toxicity.model import ToxicityModel
from revloom.storage.scratch import Steps


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 16_000_000,
    seed: int = 0,
) -> ToxicityModel:
    """Learn `labels.toxic` from the `text` of the documents with the same `doc_id`.

    One task fits the network to a sample of whole texts within both bounds, of which each class has half. The sample
    is drawn by a hash, so training is repeatable. The model has at most some 20,000 embeddings, under a megabyte.

    Labels other than 0 and 1, labels without a document and null texts teach nothing. Of conflicting labels, toxic
    wins. Unless both classes have a text with words, every text gets the share of toxic labels, or 0 without labels.
    """
    texts = docs.select(col("doc_id").alias("key"), "text")
    usable = labels.select(col("doc_id").alias("key"), col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    with Steps(docs.sparkSession) as steps:
        per_document = usable.groupBy("key").agg(F.max("toxic").alias("label"))
        known = steps.store(per_document.join(texts.select("key").distinct(), "key"))
        toxic_share = known.agg(avg("label")).first()[0] or 0.0

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                rows = pa.concat_batches(batches).sort_by(
                    [("draw", "ascending"), ("text", "ascending")]
                )
                model = ToxicityModel.fit(
                    rows["text"], rows["label"].to_numpy(), toxic_share, seed
                )
                yield pa.record_batch({"model": [model.to_bytes()]})

        sample = sample_training_data(known, texts, max_documents, max_bytes)
        fitted = sample.repartition(1).mapInArrow(fit, "model binary").collect()
    return (
        ToxicityModel.from_bytes(fitted[0].model)
        if fitted
        else ToxicityModel.constant(toxic_share)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, from 0 to 1, and `predicted`, 1 from `threshold` on, replacing columns of those names.

    The network reads all overlapping windows of the whole `text`, and the worst one decides. No other column counts,
    and nothing is shuffled. A text that is null or has no letters scores 0.
    """
    scored = with_computed_columns(
        docs, lambda texts: {"score": model.score(texts)}, "score double"
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
