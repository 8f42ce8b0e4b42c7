"""Shared training utilities: the train/test split, model persistence and metrics reporting."""

import uuid
from collections.abc import Mapping
from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from reelscore.sources.reports import write_metrics
from reelscore.sources.tables import Warehouse

HOLDOUT_MODULUS = 5

Trained = TypeVar("Trained", bound=Model)


def held_out(id_col: str) -> Column:
    """Flag the rows held out from training for evaluation. These rows still receive predictions."""
    return (col(id_col) % HOLDOUT_MODULUS == 0).alias("held_out")


def with_prior_examples(examples: DataFrame, *labels: float) -> DataFrame:
    """Append one synthetic example per label, with null features and near-zero weight.

    These act as a prior: even with an empty training set, a model can be fitted and predicts their mean label.
    """
    prior_examples = examples.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(labels))).alias("label"), lit(1e-6).alias("weight")
    )
    return examples.unionByName(prior_examples, allowMissingColumns=True)


def save_and_reload(model: Trained, warehouse: Warehouse, name: str) -> Trained:
    """Save the model as a new version and reload it, returning the same model that downstream consumers will load."""
    path = warehouse.path(
        f"{name}/model/{_get_metrics_table(warehouse, name).next_number():06d}-{uuid.uuid4().hex[:8]}"
    )
    model.save(path)
    return type(model).load(path)


def report_model_metrics(
    warehouse: Warehouse, name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log and publish a model's held-out evaluation metrics; the commit number matches the model version."""
    write_metrics(_get_metrics_table(warehouse, name), metrics)


def _get_metrics_table(warehouse: Warehouse, name: str):
    return warehouse.snapshot(f"{name}/quality")
