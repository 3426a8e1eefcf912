"""Models that predict a table's migration duration and failure probability, trained on past runs.

Features are limited to what is known before a run starts: its mode, its connections, and the table's size and columns
in the catalog. Both models are linear in a few engineered features, so they train in a few passes and can be scored as
a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.history.runs import (
    RESULT_KEY_COLUMNS,
    TABLE_KEY_COLUMNS,
    deduplicate_results,
    duration,
    succeeded,
)
from tableferry.operators.joins import join_lookup
from tableferry.schema.inventory import TABLE_ID, estimate_row_counts
from tableferry.schema.types import LONG_TEXT_TYPES, has_type
from tableferry.scratch import stage

# Fallback prediction when there is no training data.
DEFAULT_SECONDS = 60.0

# Duration is constant for small tables, then grows with the cell count (rows times columns). These are the knots of
# the piecewise linear fit: the cell counts at which the slope may change.
_CELL_KNOTS = (1e3, 1e4, 1e5, 1e6)
# Clamp predictions to between a microsecond and a few decades, even for tables far outside the training range.
_LOG_SECONDS_RANGE = (-14.0, 21.0)


@dataclass(frozen=True)
class Backtest:
    """Predictions for later runs from a model trained on earlier ones; ``score`` is None if it cannot be computed."""

    predictions: DataFrame
    score: float | None


def build_table_features(
    tables: DataFrame, columns: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Build the features of each table in the catalog: ``row_count``, ``column_count`` and ``long_columns``."""
    is_long = (F.col("max_length") < 0) | has_type(*LONG_TEXT_TYPES, "image")
    column_counts = columns.groupBy(TABLE_ID).agg(
        F.count("*").alias("column_count"), F.count_if(is_long).alias("long_columns")
    )
    table_stats = tables.join(estimate_row_counts(partitions), "object_id")
    row_counts = table_stats.groupBy(TABLE_ID).agg(
        F.sum("row_count").alias("row_count")
    )
    return row_counts.join(column_counts, TABLE_ID, "full").withColumnRenamed(
        "table_schema", "source_schema"
    )


def with_table_features(runs: DataFrame, traits: DataFrame) -> DataFrame:
    """Join past or planned runs to :func:`build_table_features` output. Tables not in the catalog get nulls."""
    return join_lookup(runs, traits, TABLE_KEY_COLUMNS)


def fit_duration_model(train_df: DataFrame) -> Column:
    """Fit on runs with table features and a ``seconds`` label; return an expression for the predicted seconds."""
    features = _duration_features()
    label = F.log("seconds")
    min_label, max_label = train_df.select(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return F.lit(DEFAULT_SECONDS if min_label is None else math.exp(min_label))
    model = LinearRegression(solver="normal", regParam=0.001).fit(
        _build_training_data(train_df, features, label)
    )
    lower, upper = map(F.lit, _LOG_SECONDS_RANGE)
    return F.exp(
        F.least(
            F.greatest(
                _linear_predictor(features, model.coefficients, model.intercept), lower
            ),
            upper,
        )
    )


def fit_failure_model(train_df: DataFrame) -> Column:
    """Fit on runs with table features and a ``did_fail`` label; return an expression for the failure probability."""
    features = _failure_features()
    run_count, failure_count = train_df.select(
        F.count("*"), F.count_if("did_fail")
    ).first()
    if failure_count in (0, run_count):
        # Laplace's rule of succession, which gives 0.5 when there are no runs.
        return F.lit((failure_count + 1) / (run_count + 2))
    labeled_df = _build_training_data(
        train_df, features, F.col("did_fail").cast("double")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labeled_df)
    return 1 / (
        1 + F.exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def backtest_durations(runs: DataFrame, traits: DataFrame, cutoff: date) -> Backtest:
    """Predict durations of successful runs from ``cutoff`` on. The score is the mean of |ln(predicted / actual)|."""
    timed_runs = runs.filter(succeeded() & (F.col("ended_at") > F.col("started_at")))
    train_df, test_df = _train_test_split(
        timed_runs, duration().alias("seconds"), traits, cutoff
    )
    predictions = test_df.withColumn("predicted_seconds", fit_duration_model(train_df))
    (log_mae,) = predictions.select(
        F.avg(F.abs(F.log(F.col("predicted_seconds") / F.col("seconds"))))
    ).first()
    return Backtest(
        predictions.select(*RESULT_KEY_COLUMNS, "predicted_seconds"), log_mae
    )


def backtest_risks(runs: DataFrame, traits: DataFrame, cutoff: date) -> Backtest:
    """Predict the failure risk of finished runs from ``cutoff`` on. The score is the area under the ROC curve."""
    finished_runs = runs.filter(F.col("status").isin("success", "failed"))
    train_df, test_df = _train_test_split(
        finished_runs, (~succeeded()).alias("did_fail"), traits, cutoff
    )
    predictions = test_df.select(
        *RESULT_KEY_COLUMNS, "did_fail", fit_failure_model(train_df).alias("risk")
    )
    if predictions.select("did_fail").distinct().count() < 2:
        return Backtest(predictions, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return Backtest(
        predictions,
        evaluator.evaluate(
            predictions.withColumn("label", F.col("did_fail").cast("double"))
        ),
    )


def _train_test_split(
    runs: DataFrame, label: Column, traits: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    feature_cols = [name for name in traits.columns if name not in TABLE_KEY_COLUMNS]
    df = stage(
        deduplicate_results(
            with_table_features(runs, traits),
            label,
            "lake_only",
            "connections",
            *feature_cols,
        )
    )
    is_before_cutoff = F.col("started_at").cast("date") < cutoff
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def _failure_features() -> list[Column]:
    row_count_missing = F.col("row_count").isNull().cast("double")
    return [
        _log_size(F.col("row_count")),
        _log_size(F.col("column_count")),
        _log_size(F.col("long_columns")),
        _log_size(F.col("connections")),
        F.col("connections").isNull().cast("double"),
        F.col("lake_only").cast("double"),
        row_count_missing,
    ]


def _duration_features() -> list[Column]:
    log_cells = _log_size(
        F.col("row_count").cast("double") * F.greatest("column_count", F.lit(1))
    )
    hinge_features = [
        F.greatest(log_cells - math.log(knot), F.lit(0.0)) for knot in _CELL_KNOTS
    ]
    return [
        *_failure_features(),
        *hinge_features,
        # Interaction terms: lake-only mode and long columns affect duration only for larger tables.
        hinge_features[1] * F.col("lake_only").cast("double"),
        hinge_features[1] * _log_size(F.col("long_columns")),
        # For a table without statistics, its connection count is the best proxy for its size.
        F.col("row_count").isNull().cast("double") * _log_size(F.col("connections")),
    ]


def _log_size(size: Column) -> Column:
    """Return ``log(1 + size)``, treating a null size as 0."""
    return F.log1p(F.greatest(size, F.lit(0)))


def _build_training_data(
    runs: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    return runs.select(
        array_to_vector(F.array(*features)).alias("features"), label.alias("label")
    )


def _linear_predictor(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    return sum(
        (
            feature * float(weight)
            for feature, weight in zip(features, weights, strict=True)
        ),
        F.lit(intercept),
    )
