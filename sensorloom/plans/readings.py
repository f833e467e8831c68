"""Batch jobs for data quality checks, analysis and model training on stored readings."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sensorloom.functions.times import at
from sensorloom.operators import fleet, quality, warning_model
from sensorloom.sources.warehouse import Warehouse
from sensorloom.tables import (
    CLIMATE_PAIRS,
    DISTINCT_READINGS,
    PLAUSIBLE_READINGS,
    VALIDATION_ERRORS,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """Model scores and area under the ROC curve for the holdout readings."""

    scores: DataFrame
    area_under_roc: float | None


def check_ranges(warehouse: Warehouse, logs: DataFrame) -> DataFrame:
    """Write valid readings and range violations to separate tables, and return the violations."""
    with warehouse.transaction() as transaction:
        transaction.replace(
            PLAUSIBLE_READINGS, logs.filter(~quality.has_range_violation())
        )
        transaction.replace(VALIDATION_ERRORS, quality.find_range_violations(logs))
    return warehouse.read(VALIDATION_ERRORS)


def drop_duplicates(warehouse: Warehouse, logs: DataFrame) -> DataFrame:
    """Write the first reading per device and timestamp, and return the dropped duplicates."""
    with warehouse.transaction() as transaction:
        transaction.replace(DISTINCT_READINGS, quality.deduplicate_readings(logs))
    return quality.find_duplicate_readings(logs, warehouse.read(DISTINCT_READINGS))


def correlate_climate(warehouse: Warehouse, logs: DataFrame) -> DataFrame:
    """Write all temperature and humidity pairs for plotting, and return their correlation."""
    with warehouse.transaction() as transaction:
        transaction.replace(CLIMATE_PAIRS, fleet.climate_pairs(logs))
    return fleet.compute_climate_correlation(warehouse.read(CLIMATE_PAIRS))


def train_warning_model(
    logs: DataFrame, cutoff: datetime, model_path: str
) -> EvaluationResult:
    """Train on readings before ``cutoff``, save the model to a new path, and evaluate it on the rest."""
    is_before_cutoff = col("reading_ts") < at(cutoff)
    model = warning_model.train(logs.filter(is_before_cutoff))
    model.save(model_path)
    scores = warning_model.score(model, logs.filter(~is_before_cutoff))
    evaluation = EvaluationResult(scores, warning_model.area_under_roc(scores))
    log.info(
        "Area under the ROC curve from %s on: %s", cutoff, evaluation.area_under_roc
    )
    return evaluation


def score_warnings(logs: DataFrame, model_path: str) -> DataFrame:
    """Score readings with a saved model."""
    return warning_model.score(PipelineModel.load(model_path), logs)
