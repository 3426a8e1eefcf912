"""Queries over the run history in a snapshot folder."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tableferry.history import forecasts, reports, runs
from tableferry.scratch import create_scratch_folder
from tableferry.sources.snapshot import read_table, read_tables

log = logging.getLogger(__name__)

# The models are trained on runs before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2025, 6, 1)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's table counts by outcome, rows migrated and duration."""
    return runs.summarize_jobs(_read_run_results(spark, folder))


def latest_table_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest status of each table across all jobs and restarts."""
    return runs.summarize_table_status(_read_run_results(spark, folder))


def failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily error counts by cause, and how many runs recovered on retry."""
    return runs.summarize_daily_errors(_read_run_results(spark, folder))


def load_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the p50 and p95 migration durations by table size and mode."""
    return runs.duration_percentiles(_read_run_results(spark, folder))


def peak_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily peak of database connections held by concurrent runs."""
    return runs.daily_connection_peaks(_read_run_results(spark, folder))


def run_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write all results as JSON reports and read them back."""
    report_folder = create_scratch_folder(spark, "reports")
    reports.save_reports(_read_run_results(spark, folder), report_folder)
    return reports.read_reports(spark, report_folder)


def load_duration_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the duration in seconds of each run from the cutoff on, using a model trained on earlier runs."""
    backtest = forecasts.backtest_durations(
        _read_run_results(spark, folder),
        _load_table_features(spark, folder),
        TRAINING_CUTOFF,
    )
    log.info("mean absolute log error of the forecasts: %s", backtest.score)
    return backtest.predictions


def failure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the failure probability of each run from the cutoff on, using a model trained on earlier runs."""
    backtest = forecasts.backtest_risks(
        _read_run_results(spark, folder),
        _load_table_features(spark, folder),
        TRAINING_CUTOFF,
    )
    log.info("area under the ROC curve of the risks: %s", backtest.score)
    return backtest.predictions


def _read_run_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_results")


def _load_table_features(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.build_table_features(
        *read_tables(spark, folder, "cat_tables", "cat_columns", "cat_partitions")
    )
