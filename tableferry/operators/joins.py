"""Skew-resistant many-to-one joins that avoid sending a hot key to a single task.

Adaptive query execution only splits a skewed join if both inputs come directly from a shuffle, which is not the case
when the lookup side has just been grouped by the join key. These joins detect and salt hot keys themselves: a key's
rows are spread over a number of salts proportional to its row count, and its lookup row is replicated for each salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tableferry.functions.names import column, columns
from tableferry.functions.rows import all_of, row_hash
from tableferry.scratch import stage_counted

# A key is hot if it has more than this many rows. This is also the target number of rows per salt.
HOT_KEY_ROWS_SETTING = "spark.tableferry.hotKeyRows"
HOT_KEY_ROWS = 150_000

# The hot key table holds two numbers per key. Above this many keys it is joined without a broadcast hint.
MAX_BROADCAST_KEYS = 4_000_000

# Expected number of sampled rows for a key right at the hot key threshold.
_HOT_KEY_SAMPLE_HITS = 100

# Integer keys that differ only in this many low bits form a key range. Each task gets many ranges, balancing the load.
_KEY_RANGE_BITS = 6


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    row_count: int | None = None,
    partitions: int | None = None,
    task_column: str | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has at most one row per key.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. ``match_nulls`` enables null-safe key comparison.
    Hot key detection costs one scan of the key columns. It is skipped if ``row_count``, an upper bound on the size
    of ``rows``, rules out hot keys. ``partitions`` overrides the session's partition count for the join.

    With ``partitions`` set, a single integer key is partitioned in ranges of adjacent values, and each range is salted
    as one key. Rows inserted together tend to be similar, and compress far better if the shuffle co-locates them.
    ``task_column`` adds a column that depends only on the key. Grouping by both then needs no further shuffle.
    """
    use_key_ranges = bool(partitions) and all(
        _is_single_integer_key(df, keys) for df in (rows, lookup)
    )
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    lookup = lookup.withColumnsRenamed(aliases)
    key_condition = all_of(
        (
            column(key).eqNullSafe(F.col(alias))
            if match_nulls
            else column(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    )

    def get_partition_id(key: str, salt: str | None = None) -> Column:
        base_partition = F.pmod(F.hash(_key_range_id(key)), F.lit(partitions))
        return (
            ((base_partition + F.col(salt)) % partitions).cast("int")
            if salt
            else base_partition
        )

    def repartition(df: DataFrame, key_names: Sequence[str]) -> DataFrame:
        if use_key_ranges:
            return df.repartitionById(partitions, get_partition_id(*key_names))
        return df.repartition(partitions, *columns(key_names)) if partitions else df

    def join_sides(
        left: DataFrame,
        left_keys: list[str],
        right: DataFrame,
        right_keys: list[str],
        condition: Column,
    ) -> DataFrame:
        if use_key_ranges:
            # Spark only recognizes the sides as co-partitioned if the partition id is part of the join condition.
            condition &= get_partition_id(*left_keys) == get_partition_id(*right_keys)
        result = (
            repartition(left, left_keys)
            .join(repartition(right, right_keys), condition, how)
            .drop(*right_keys)
        )
        partition_id = (
            get_partition_id(*keys)
            if use_key_ranges and "_salt" not in left_keys
            else F.lit(0)
        )
        return result.withColumn(task_column, partition_id) if task_column else result

    def prepare_salt_keys(
        df: DataFrame, key_names: Sequence[str]
    ) -> tuple[DataFrame, Sequence[str]]:
        return (
            (df.withColumn("_key_run", _key_range_id(*key_names)), ["_key_run"])
            if use_key_ranges
            else (df, key_names)
        )

    hot_keys = _detect_hot_keys(*prepare_salt_keys(rows, keys), row_count)
    if hot_keys is None:
        return join_sides(rows, [*keys], lookup, [*aliases.values()], key_condition)

    def with_salt_count(df: DataFrame, key_names: Sequence[str]) -> DataFrame:
        df, key_names = prepare_salt_keys(df, key_names)
        hashed = df.withColumn("_key_hash", row_hash(key_names))
        return hashed.join(hot_keys, "_key_hash", "left").drop("_key_hash", "_key_run")

    # Derive the salt from the partition id rather than the row position, so a retried task assigns the same salts.
    salt_count = F.coalesce("_salts", F.lit(1))
    salted = with_salt_count(rows.withColumn("_salt", F.spark_partition_id()), keys)
    salted = salted.withColumn("_salt", F.col("_salt") % salt_count).drop("_salts")

    # Hashes depend on the data type, so cast the lookup keys to the left side's key types before hashing.
    key_fields = zip(aliases.values(), rows.select(columns(keys)).schema, strict=True)
    cast_keys = {
        f"{alias}_retyped": F.col(alias).try_cast(field.dataType)
        for alias, field in key_fields
    }
    replicated = with_salt_count(lookup.withColumns(cast_keys), list(cast_keys))
    replicated = replicated.withColumn(
        "_for_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    ).drop("_salts", *cast_keys)
    salted_condition = key_condition & (F.col("_salt") == F.col("_for_salt"))
    return join_sides(
        salted,
        [*keys, "_salt"],
        replicated,
        [*aliases.values(), "_for_salt"],
        salted_condition,
    ).drop("_salt")


def anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Return the rows whose key is not in ``other``. Matching is null-safe, so a null never excludes other keys."""
    distinct_keys = other.select(columns(keys)).distinct()
    return join_lookup(
        rows, distinct_keys, keys, "left_anti", match_nulls=True, row_count=row_count
    )


def semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Return the rows whose key is in ``other``: the complement of :func:`anti_join`."""
    distinct_keys = other.select(columns(keys)).distinct()
    return join_lookup(
        rows, distinct_keys, keys, "left_semi", match_nulls=True, row_count=row_count
    )


def _is_single_integer_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    return len(keys) == 1 and isinstance(
        rows.select(columns(keys)).schema[0].dataType, IntegralType
    )


def _key_range_id(key: str) -> Column:
    return F.shiftright(column(key).cast("bigint"), _KEY_RANGE_BITS)


def _detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int | None
) -> DataFrame | None:
    """Return ``(_key_hash, _salts)`` for sampled hot keys, or None. Sampling affects the plan, never the result."""
    threshold = int(rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
    if row_count is not None and row_count <= threshold:
        return None
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
    hot_keys = (
        rows.select(columns(keys))
        .sample(fraction, seed=0)
        .groupBy(row_hash(keys).alias("_key_hash"))
        .agg(F.ceil(F.count("*") / (threshold * fraction)).alias("_salts"))
        .filter(F.col("_salts") > 1)
    )
    if hot_keys.isEmpty():
        return None
    # Materialize the hot keys: both sides of the join must see the same list, and a recomputed sample could differ.
    hot_keys, key_count = stage_counted(hot_keys)
    return F.broadcast(hot_keys) if key_count <= MAX_BROADCAST_KEYS else hot_keys
