"""Predict a ticket's category using naive Bayes on the words in its subject."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from revloom.defaults import TICKET_TRAINING_END
from revloom.functions.text import word_tokens
from revloom.learning.registry import save_model
from revloom.sources.raw import Source, Sources
from revloom.storage.scratch import materialize
from revloom.storage.tables import Store

MODEL_NAME = "ticket_category_model"

# Words are hashed into this many buckets, so the model takes 128 KB per category.
NUM_FEATURES = 2**14
SMOOTHING = 0.1


def fit_category_model(
    training: DataFrame, num_features: int = NUM_FEATURES
) -> PipelineModel:
    """Fit the classifier on rows with a `subject` and a non-null `category`."""
    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(training)
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(
        label_indexer.transform(_tokenize_subjects(training))
    )


def predict_categories(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """Add `predicted_category`. A subject without words gets the most common category."""
    return model.transform(_tokenize_subjects(tickets)).select(
        *tickets.columns, "predicted_category"
    )


def classify_ticket_category(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    training_end: date = TICKET_TRAINING_END,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Train on labelled tickets created before `training_end` and predict a category for all other tickets.

    Saves the model and its accuracy on the later labelled tickets. If the training set is empty, no model is saved
    and every prediction is null.
    """
    is_training = (col("created_at").cast("date") < training_end) & col(
        "category"
    ).isNotNull()
    latest = Sources.open(spark, source).latest("support_tickets")
    tickets = materialize(
        latest.select(
            "ticket_id", "category", "subject", is_training.alias("is_training")
        )
    )
    training = tickets.filter("is_training")
    to_score = tickets.filter(~col("is_training"))
    if training.isEmpty():
        return to_score.select(
            "ticket_id",
            "category",
            lit(None).cast("string").alias("predicted_category"),
        )

    model = fit_category_model(training, num_features)
    predictions = predict_categories(model, to_score).select(
        "ticket_id", "category", "predicted_category"
    )
    is_correct = (col("category") == col("predicted_category")).cast("int")
    metrics = predictions.agg(
        count("category").alias("checked_tickets"), avg(is_correct).alias("accuracy")
    )
    save_model(Store(spark, target), MODEL_NAME, model, metrics)
    return predictions


def _tokenize_subjects(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("words", word_tokens("subject"))
