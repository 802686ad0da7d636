"""Registry for fitted models and their evaluation metrics."""

import logging
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from revloom.storage.tables import Store

log = logging.getLogger(__name__)


def save_model(
    store: Store, name: str, model: PipelineModel, metrics: DataFrame
) -> None:
    """Save a model to a new directory, then mark it as current by overwriting the one-row `<name>_quality` table."""
    path = store.path(f"{name}/{uuid4().hex}")
    model.save(path)
    report = store.table(f"{name}_quality").replace(
        metrics.withColumn("model_path", lit(path))
    )
    log.info("fitted %s: %s", name, report.first().asDict())


def load_model(store: Store, name: str) -> PipelineModel:
    """Load the latest model saved under `name`."""
    return PipelineModel.load(store.read(f"{name}_quality").first()["model_path"])
