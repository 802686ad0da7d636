"""Predict deal wins using logistic regression on features available when a deal is created."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, log, lower, trim, when

from revloom.defaults import DEAL_TRAINING_END
from revloom.functions.arithmetic import coalesce_zero
from revloom.learning.registry import save_model
from revloom.operators.skew import lookup
from revloom.session import literal_rows
from revloom.sources.raw import Source, Sources
from revloom.storage.scratch import materialize
from revloom.storage.tables import Store
from revloom.warehouse.models import with_lead

MODEL_NAME = "deal_win_model"
CATEGORICAL_FEATURES = (
    "opportunity_type",
    "account_type",
    "industry",
    "lead_source",
    "lead_type",
)
NUMERIC_FEATURES = ("amount", "employee_count")

# Feature hashing keeps the model size fixed and needs no special handling for values unseen in training.
NUM_FEATURES = 4096
DEFAULT_WIN_PROBABILITY = 0.5


def build_deal_features(sources: Sources) -> DataFrame:
    """Build one feature row per live deal, with the `actual_won` label set for closed deals.

    Stage, flags, close date and update times are excluded from the features to avoid target leakage.
    """
    accounts = sources.latest("accounts").select(
        "account_id", "account_type", "industry", "employee_count"
    )
    deals = lookup(
        with_lead(sources.live("opportunities"), sources.raw("leads")),
        accounts,
        "account_id",
    )
    return deals.select(
        "opportunity_id",
        "created_at",
        when(col("is_closed"), col("is_won")).alias("actual_won"),
        *[lower(trim(name)).alias(name) for name in CATEGORICAL_FEATURES],
        *[coalesce_zero(log(name)).alias(f"log_{name}") for name in NUMERIC_FEATURES],
        *[
            log(name).isNull().cast("double").alias(f"lacks_{name}")
            for name in NUMERIC_FEATURES
        ],
    )


def fit_win_model(training: DataFrame) -> PipelineModel:
    inputs = [
        *CATEGORICAL_FEATURES,
        *(
            f"{prefix}_{name}"
            for name in NUMERIC_FEATURES
            for prefix in ("log", "lacks")
        ),
    ]
    hasher = FeatureHasher(
        inputCols=inputs, outputCol="features", numFeatures=NUM_FEATURES
    )
    labelled = hasher.transform(
        training.withColumn("label", col("actual_won").cast("double"))
    )
    regression = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    return PipelineModel([hasher, regression.fit(labelled)])


def score_deals(model: PipelineModel, features: DataFrame) -> DataFrame:
    win_probability = vector_to_array("probability")[1].alias("win_probability")
    return model.transform(features).select(
        "opportunity_id", "actual_won", win_probability
    )


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the labelled deal count and exact ROC AUC, which is null unless both classes are present."""
    labelled = scored.filter(col("actual_won").isNotNull()).withColumn(
        "label", col("actual_won").cast("double")
    )
    deal_count, won_count = labelled.agg(count("*"), count_if("actual_won")).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="win_probability", numBins=0
    )
    roc_auc = evaluator.evaluate(labelled) if 0 < won_count < deal_count else None
    return literal_rows(
        scored.sparkSession,
        [(deal_count, roc_auc)],
        "decided_deals long, roc_auc double",
    )


def predict_deal_wins(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    training_end: date = DEAL_TRAINING_END,
) -> DataFrame:
    """Train on labelled deals created before `training_end` and predict a win probability for every later deal.

    Saves the model and its metrics on the labelled holdout deals. If the training set is empty, no model is saved
    and every probability is 0.5.
    """
    deals = materialize(build_deal_features(Sources.open(spark, source)))
    training = deals.filter(
        (col("created_at") < training_end) & col("actual_won").isNotNull()
    )
    holdout = deals.filter(col("created_at") >= training_end)
    if training.isEmpty():
        return holdout.select(
            "opportunity_id",
            "actual_won",
            lit(DEFAULT_WIN_PROBABILITY).alias("win_probability"),
        )
    model = fit_win_model(training)
    scored = score_deals(model, holdout)
    save_model(Store(spark, target), MODEL_NAME, model, compute_roc_auc(scored))
    return scored
