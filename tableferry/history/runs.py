"""Summaries of past runs. Inputs have the ``run_results`` schema, and duplicate results are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.numbers import sum_or_zero
from tableferry.functions.rows import any_of, first_matching_label
from tableferry.functions.sizing import load_profile_col
from tableferry.functions.times import seconds_between
from tableferry.operators.joins import join_lookup
from tableferry.operators.ordering import with_running_totals

TABLE_KEY_COLUMNS = ["source_schema", "table_name"]
# Rows that match on these columns are duplicates of the same result.
RESULT_KEY_COLUMNS = ["job_id", *TABLE_KEY_COLUMNS, "started_at"]

# Substrings that classify an error as a Spark crash or a connection failure; the first match takes precedence.
ERROR_MARKERS = {
    "CRASH": (
        "OutOfMemoryError",
        "Connection refused",
        "Py4JNetworkError",
        "Answer from Java side is empty",
    ),
    "CONNECTION": ("Can't connect", "Lost connection", "2003", "2013", "Timeout"),
}


def succeeded() -> Column:
    """Return a predicate that is true for successful runs."""
    return F.col("status") == "success"


def duration() -> Column:
    """Return a run's duration in seconds; null if it was killed, and possibly negative under clock skew."""
    return seconds_between(F.col("started_at"), F.col("ended_at"))


def total_rows_migrated() -> Column:
    """Return an aggregate expression that sums ``source_rows`` over successful runs."""
    return sum_or_zero(F.when(succeeded(), F.col("source_rows")))


def error_cause() -> Column:
    """Classify a run's last error as CRASH, CONNECTION or OTHER; UNKNOWN if none was recorded."""
    text = F.col("error_text")
    rules = (
        (cause, any_of(text.contains(marker) for marker in markers))
        for cause, markers in ERROR_MARKERS.items()
    )
    return first_matching_label(("UNKNOWN", text.isNull()), *rules, otherwise="OTHER")


def deduplicate_results(runs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return distinct rows of the result key and ``extra_cols``. Projecting first avoids shuffling long error text."""
    return runs.select(*RESULT_KEY_COLUMNS, *extra_cols).distinct()


def get_latest_results(runs: DataFrame) -> DataFrame:
    """Return ``started_at``, ``job_id`` and ``status`` of each table's latest run, regardless of report order."""
    latest_runs = runs.groupBy(TABLE_KEY_COLUMNS).agg(
        F.max(F.struct("started_at", "job_id", "status")).alias("last")
    )
    return latest_runs.select(*TABLE_KEY_COLUMNS, "last.*")


def summarize_jobs(runs: DataFrame) -> DataFrame:
    """Return each job's table counts by outcome, rows migrated and duration. A killed run counts as failed."""
    return (
        deduplicate_results(runs, "status", "attempts", "source_rows", "ended_at")
        .groupBy("job_id")
        .agg(
            F.count("*").alias("total_tables"),
            F.count_if(succeeded()).alias("successful"),
            F.count_if(~succeeded()).alias("failed"),
            F.count_if(F.col("attempts") > 1).alias("retried"),
            total_rows_migrated().alias("rows_moved"),
            F.min("started_at").alias("first_start"),
            F.max("ended_at").alias("last_end"),
        )
        .withColumn(
            "duration_seconds", seconds_between(F.col("first_start"), F.col("last_end"))
        )
    )


def summarize_table_status(runs: DataFrame) -> DataFrame:
    """Return each table's run count, latest run, and number of failures since its last success."""
    sort_key = F.struct("started_at", "job_id")
    latest_successes = (
        runs.filter(succeeded())
        .groupBy(TABLE_KEY_COLUMNS)
        .agg(F.max(sort_key).alias("success"))
    )
    failed_since_success = (F.col("status") == "failed") & (
        F.col("success").isNull() | (sort_key > F.col("success"))
    )
    results = deduplicate_results(
        join_lookup(runs, latest_successes, TABLE_KEY_COLUMNS),
        "status",
        F.col("success.started_at").alias("success_at"),
        failed_since_success.alias("failed_since"),
    )
    latest_run = F.max(F.struct("started_at", "job_id", "status"))
    return results.groupBy(TABLE_KEY_COLUMNS).agg(
        F.count("*").alias("runs"),
        *(
            latest_run[name].alias(f"last_{name}")
            for name in ("job_id", "status", "started_at")
        ),
        F.max("success_at").alias("last_success_at"),
        F.count_if("failed_since").alias("failures_since_success"),
    )


def summarize_daily_errors(runs: DataFrame) -> DataFrame:
    """Count affected runs, affected tables and runs that recovered on retry, per day and :func:`error_cause`."""
    error_runs = runs.filter(
        (F.col("status") == "failed") | F.col("error_text").isNotNull()
    )
    return (
        deduplicate_results(error_runs, "status", error_cause().alias("cause"))
        .groupBy(F.col("started_at").cast("date").alias("run_day"), "cause")
        .agg(
            F.count("*").alias("results"),
            F.count_distinct(*TABLE_KEY_COLUMNS).alias("tables_hit"),
            F.count_if(succeeded()).alias("recovered"),
        )
    )


def duration_percentiles(runs: DataFrame) -> DataFrame:
    """Return the p50 and p95 durations of successful runs in seconds, by table size and mode."""
    timed_runs = runs.filter(
        succeeded()
        & F.col("source_rows").isNotNull()
        & (F.col("ended_at") > F.col("started_at"))
    )
    size_class = load_profile_col(F.col("source_rows"), "size_class")
    percentiles = F.percentile_approx("seconds", [0.5, 0.95])
    return (
        deduplicate_results(
            timed_runs,
            size_class.alias("size_class"),
            "lake_only",
            duration().alias("seconds"),
        )
        .groupBy("size_class", "lake_only")
        .agg(
            F.count("*").alias("runs"),
            percentiles[0].alias("p50_seconds"),
            percentiles[1].alias("p95_seconds"),
        )
    )


def daily_connection_peaks(runs: DataFrame) -> DataFrame:
    """Return each day's peak connections at any run's start, when the peak first occurred, and the active run count.

    Each run adds its connections at its start and subtracts them at its end, so concurrency at any instant is a
    running total over time and no self-join is needed.
    """
    timed_runs = runs.filter(F.col("ended_at") > F.col("started_at"))
    results = deduplicate_results(
        timed_runs,
        "ended_at",
        F.coalesce("connections", F.lit(1)).cast("bigint").alias("held"),
    )
    events = F.array(
        F.struct(F.col("started_at").alias("instant"), F.lit(1).alias("step")),
        F.struct(F.col("ended_at").alias("instant"), F.lit(-1).alias("step")),
    )
    deltas = (
        results.select("held", F.inline(events))
        .groupBy("instant")
        .agg(
            F.sum(F.col("step") * F.col("held")).alias("more_connections"),
            F.sum("step").alias("more_runs"),
            F.bool_or(F.col("step") == 1).alias("is_start"),
        )
    )
    running_totals = with_running_totals(
        deltas,
        [],
        ["instant"],
        {
            "peak_connections": F.col("more_connections"),
            "active_runs": F.col("more_runs"),
        },
    )
    peak = F.struct(
        "peak_connections", F.col("instant").alias("peak_at"), "active_runs"
    )
    return (
        running_totals.filter("is_start")
        .groupBy(F.col("instant").cast("date").alias("run_day"))
        .agg(
            F.min_by(peak, F.struct(-F.col("peak_connections"), "instant")).alias(
                "peak"
            )
        )
        .select("run_day", "peak.*")
    )
