"""Row-level expressions: hashes, checksums and labels."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.names import columns


def row_hash(column_names: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the given columns that is sensitive to the position of nulls.

    Spark's hash skips nulls, so on its own it cannot distinguish ``(null, 'a')`` from ``('a', null)``.
    """
    cols = columns(column_names)
    return F.xxhash64(
        F.lit(seed), *(expr for col in cols for expr in (col.isNull(), col))
    )


def checksum(column_names: Sequence[str]) -> Column:
    """Aggregate function: return an order-independent checksum string of a group's rows, including duplicates.

    Sums two independent 64-bit hashes per row. The sums are exact, so duplicate rows never cancel out.
    """
    hash_sums = [
        F.sum(row_hash(column_names, seed).cast("decimal(28,0)")).cast("string")
        for seed in (1, 2)
    ]
    return F.md5(F.concat_ws(":", F.count("*").cast("string"), *hash_sums))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(lambda acc, condition: acc & condition, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with OR."""
    return reduce(lambda acc, condition: acc | condition, conditions, F.lit(False))


def first_matching_label(
    *rules: tuple[object, Column], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first matching ``(label, condition)`` rule."""
    (label, condition), *remaining_rules = rules
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
