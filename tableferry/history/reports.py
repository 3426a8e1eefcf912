"""Read and write run results as JSON Lines reports, one record per table, with lookup by job id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import RequestError
from tableferry.functions.numbers import floor_div
from tableferry.functions.times import ISO_FORMAT
from tableferry.history.runs import duration
from tableferry.sources.snapshot import COLUMNS

SHORT_ERROR_LENGTH = 200
REPORT_COLUMNS = f"{COLUMNS['run_results']}, error_short string, duration_seconds double, rows_per_second double"
# Additional columns written by the jobs: each table's split plan, row counts and load throughput.
DETAIL_COLUMNS = (
    "target_schema string, list_position int, split_column string, lower_bound bigint, upper_bound bigint,"
    " num_splits int, day_column string, lake_rows bigint, warehouse_rows bigint, source_moved boolean,"
    " load_seconds double, load_rows_per_second double"
)

# Number of consecutive job ids per ``shelf`` partition. One partition per job would create too many small files.
JOBS_PER_PARTITION = 100


def save_reports(runs: DataFrame, folder: str) -> None:
    """Append deduplicated results to a report folder, adding the truncated error, duration and throughput."""
    reports = runs.distinct().withColumns(
        {
            "error_short": F.left("error_text", F.lit(SHORT_ERROR_LENGTH)),
            "duration_seconds": duration(),
            "rows_per_second": F.when(
                duration() > 0, F.col("source_rows") / duration()
            ),
            "shelf": floor_div(F.col("job_id"), JOBS_PER_PARTITION),
        }
    )
    writer = (
        reports.hint("rebalance", "shelf").write.mode("append").partitionBy("shelf")
    )
    writer.options(timestampNTZFormat=ISO_FORMAT, ignoreNullFields=False).json(folder)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the results of all jobs in a report folder."""
    return _read_report_json(spark, folder, REPORT_COLUMNS).drop("shelf")


def read_job_results(spark: SparkSession, folder: str, job_id: int) -> DataFrame:
    """Read a job's detailed results, scanning only its partition. Raise :class:`RequestError` for an unknown job."""
    reports = _read_report_json(spark, folder, f"{REPORT_COLUMNS}, {DETAIL_COLUMNS}")
    results = reports.filter(
        (F.col("shelf") == job_id // JOBS_PER_PARTITION) & (F.col("job_id") == job_id)
    )
    if results.isEmpty():
        raise RequestError(f"{folder} has no results of job {job_id}")
    return results.drop("shelf")


def stream_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report folder as a stream that picks up new results as running jobs write them."""
    reader = spark.readStream.schema(REPORT_COLUMNS)
    return reader.options(
        timestampNTZFormat=ISO_FORMAT, mode="FAILFAST", recursiveFileLookup=True
    ).json(folder)


def _read_report_json(spark: SparkSession, folder: str, schema_ddl: str) -> DataFrame:
    reader = spark.read.schema(f"{schema_ddl}, shelf bigint")
    return reader.options(timestampNTZFormat=ISO_FORMAT, mode="FAILFAST").json(folder)
