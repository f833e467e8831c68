"""Logistic regression model that predicts a reading's ``warning`` status from its measures."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, when

from sensorloom.tables import MEASURES

FEATURE_COLUMNS = (*MEASURES, "signal_strength")


def is_warning() -> Column:
    """Return true for status ``warning``, false for ``normal`` and null otherwise."""
    return when(col("status").isin("warning", "normal"), col("status") == "warning")


def train(logs: DataFrame) -> PipelineModel:
    """Fit the model, imputing missing features with the training mean. If a class is absent, it always predicts 0.5."""
    train_df = logs.select(
        is_warning().cast("double").alias("label"), *FEATURE_COLUMNS
    ).dropna(subset="label")
    means = train_df.select(
        *(avg(col(name).cast("double")).alias(name) for name in train_df.columns)
    ).first()
    if means["label"] in (None, 0.0, 1.0):
        return PipelineModel(
            [
                SQLTransformer(
                    statement="SELECT *, 0.5D AS warning_probability FROM __THIS__"
                )
            ]
        )

    impute_sql = ", ".join(
        f"coalesce(double({name}), {means[name] or 0.0!r}D) AS filled_{name}"
        for name in FEATURE_COLUMNS
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"filled_{name}" for name in FEATURE_COLUMNS],
            outputCol="features",
        ),
        LogisticRegression(regParam=0.0),
    ]
    return Pipeline(stages=stages).fit(train_df)


def score(model: PipelineModel, logs: DataFrame) -> DataFrame:
    """Return each reading's actual ``is_warning`` label, if any, and its predicted ``warning_probability``."""
    predictions = model.transform(logs)
    if "probability" in predictions.columns:
        predictions = predictions.withColumn(
            "warning_probability", vector_to_array(col("probability"))[1]
        )
    return predictions.select(
        "log_id", "device_id", is_warning().alias("is_warning"), "warning_probability"
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Compute the ROC AUC, or return ``None`` unless both classes are present."""
    labelled = predictions.select(
        col("is_warning").cast("double").alias("label"), "warning_probability"
    ).dropna()
    if labelled.select(avg("label")).first()[0] in (None, 0.0, 1.0):
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="warning_probability", numBins=0
    ).evaluate(labelled)
