"""Heuristics that derive read parallelism, write parallelism and batch sizes from a table's row count."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.numbers import floor_div
from tableferry.functions.rows import first_matching_label

# Read parallelism for a source table, as (exclusive row count limit, number of splits).
SPLIT_COUNT_THRESHOLDS = (
    (10_000, 2),
    (100_000, 4),
    (500_000, 12),
    (1_000_000, 16),
    (10_000_000, 20),
)
# Larger tables get one split per this many rows, capped at the number of connections a source is expected to handle.
ROWS_PER_SPLIT = 500_000
MAX_SPLITS = 100

# An extract's writer count is its split count, clamped to these bounds.
MIN_WRITERS = 4
MAX_WRITERS = 32

# Tables left empty by a load are retried immediately up to this row count; larger ones are loaded separately.
RETRY_ROW_LIMIT = 200_000


class LoadProfile(NamedTuple):
    """Load settings for tables with up to ``max_rows`` rows."""

    size_class: str
    max_rows: int | None
    batch_size: int
    writers: int


LOAD_PROFILES = (
    LoadProfile("small", 99_999, batch_size=2_000, writers=1),
    LoadProfile("medium", 1_000_000, batch_size=5_000, writers=2),
    LoadProfile("large", None, batch_size=10_000, writers=4),
)


def split_count(row_count: int, max_splits: int = MAX_SPLITS) -> int:
    """Return the number of range splits to use when extracting a table."""
    for threshold, num_splits in SPLIT_COUNT_THRESHOLDS:
        if row_count < threshold:
            return min(num_splits, max_splits)
    return min(row_count // ROWS_PER_SPLIT, max_splits)


def split_count_col(row_count: Column) -> Column:
    """Column expression version of :func:`split_count`."""
    large_table_splits = F.least(
        floor_div(row_count, ROWS_PER_SPLIT), F.lit(MAX_SPLITS)
    )
    return first_matching_label(
        *(
            (num_splits, row_count < threshold)
            for threshold, num_splits in SPLIT_COUNT_THRESHOLDS
        ),
        otherwise=large_table_splits,
    ).cast("int")


def writer_count_col(num_splits: Column) -> Column:
    """Return the number of parallel writers for an extract with ``num_splits`` splits."""
    return F.least(F.greatest(num_splits, F.lit(MIN_WRITERS)), F.lit(MAX_WRITERS))


def get_load_profile(row_count: int) -> LoadProfile:
    """Return the load profile for a table with ``row_count`` rows."""
    return next(
        profile
        for profile in LOAD_PROFILES
        if profile.max_rows is None or row_count <= profile.max_rows
    )


def load_profile_col(row_count: Column, field: str) -> Column:
    """Column expression version of :func:`get_load_profile`, returning one field of the profile."""
    *bounded_profiles, largest_profile = LOAD_PROFILES
    rules = (
        (getattr(profile, field), row_count <= profile.max_rows)
        for profile in bounded_profiles
    )
    return first_matching_label(*rules, otherwise=getattr(largest_profile, field))


def estimate_batch_count(row_count: int, batch_size: int, num_writers: int) -> int:
    """Estimate the number of batches in a load, including one final partial batch per writer."""
    return (
        num_writers * (row_count // (num_writers * batch_size) + 1) if row_count else 0
    )


def batch_count_col(
    row_count: Column, batch_size: Column, num_writers: Column
) -> Column:
    """Column expression version of :func:`estimate_batch_count`."""
    return F.when(row_count == 0, 0).otherwise(
        num_writers * (floor_div(row_count, num_writers * batch_size) + 1)
    )


def retry_class_col(row_count: Column, row_limit: int = RETRY_ROW_LIMIT) -> Column:
    """Classify a failed table as 'small' (retry immediately) or 'large' (load separately)."""
    return F.when(row_count <= row_limit, "small").otherwise("large")
