"""Count 64-bit keys across a corpus and give each block of texts the global counts of its keys.

One row per key would be many times larger than the texts. Instead, each block pre-aggregates its keys and sends one
packed array to each shard of the key space. A hot key therefore costs one entry per block, so data skew does not
affect shard load. Shards return counts only for the small fraction of keys that occur more than once.

The lowest bit of a key is a flag. Counts for the unflagged and flagged variants of a key are reported together.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tableferry.llm.texts import BLOCK_BYTES

FLAG = np.uint64(1)

_BLOCKS_PER_SHARD = 2


class KeyCounts(NamedTuple):
    """Corpus-wide counts for the unflagged (``plain``) and flagged variants of each key."""

    plain: np.ndarray
    flagged: np.ndarray


# Returns the global counts of a block's keys, with zeros for keys that occur only once or never occur unflagged.
Lookup = Callable[[np.ndarray], KeyCounts]


def map_with_key_totals(
    texts: DataFrame,
    text_bytes: int,
    extract_keys: Callable[[pa.Table], np.ndarray],
    map_block: Callable[[pa.Table, Lookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Partition ``texts`` into blocks, count the keys from ``extract_keys`` globally, and apply ``map_block`` to each block.

    ``texts`` must be a staged table with a unique ``node`` column. Its text size, ``text_bytes``, sets the block count.
    """
    num_blocks = max(
        math.ceil(text_bytes / BLOCK_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    num_shards = math.ceil(num_blocks / _BLOCKS_PER_SHARD)

    def group_by_block() -> GroupedData:
        aliased_columns = (F.col(name).alias(name) for name in texts.columns)
        return texts.select(
            F.pmod(F.xxhash64("node"), F.lit(num_blocks)).alias("block"),
            *aliased_columns,
        ).groupBy("block")

    def count_block_keys(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(extract_keys(block), return_counts=True)
        partial_counts = _pack_arrays(
            "shard",
            (keys >> 32) * num_shards >> 32,
            keys=keys,
            counts=counts.astype(np.uint32),
        )
        return partial_counts.append_column(
            "block", pa.repeat(block["block"][0], len(partial_counts))
        )

    def process_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        key_index = pd.Index(_unpack_array(block_totals["keys"], np.uint64))
        totals = [
            np.append(_unpack_array(block_totals[name], np.int64), 0)
            for name in KeyCounts._fields
        ]

        def lookup(keys: np.ndarray) -> KeyCounts:
            indices = key_index.get_indexer(keys & ~FLAG)
            return KeyCounts(*(counts[indices] for counts in totals))

        return map_block(block, lookup)

    global_counts = (
        group_by_block()
        .applyInArrow(
            count_block_keys, "shard bigint, keys binary, counts binary, block bigint"
        )
        .groupBy("shard")
        .applyInArrow(
            _aggregate_shard, "block bigint, keys binary, plain binary, flagged binary"
        )
    )
    return (
        group_by_block()
        .cogroup(global_counts.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _aggregate_shard(questions: pa.Table) -> pa.Table:
    """Sum one shard's partial key counts and pack the totals by source block."""
    questions = questions.sort_by("block")
    keys = _unpack_array(questions["keys"], np.uint64)
    counts = _unpack_array(questions["counts"], np.uint32)
    block_ids = np.repeat(
        questions["block"].to_numpy(),
        [len(packed.as_buffer()) // 8 for packed in questions["keys"]],
    )
    key_codes, unique_keys = pd.factorize(keys & ~FLAG)
    totals = np.bincount(
        2 * key_codes + (keys & FLAG).astype(np.intp), counts, 2 * len(unique_keys)
    ).astype(np.int64)
    plain, flagged = totals[0::2], totals[1::2]

    output_mask = ((plain > 0) & (plain + flagged > 1))[key_codes]
    # If a block sent both variants of a key, they are adjacent. Deduplicate them so the totals are returned once.
    output_mask[1:] &= (key_codes[1:] != key_codes[:-1]) | (
        block_ids[1:] != block_ids[:-1]
    )
    key_codes = key_codes[output_mask]
    return _pack_arrays(
        "block",
        block_ids[output_mask],
        keys=unique_keys[key_codes],
        plain=plain[key_codes],
        flagged=flagged[key_codes],
    )


def _pack_arrays(
    partition_col: str, partition_ids: np.ndarray, **arrays: np.ndarray
) -> pa.Table:
    """Return one row per run of equal ``partition_ids``, with the matching slice of each array serialized to bytes."""
    unique_ids, starts = np.unique(partition_ids, return_index=True)
    packed_columns = {
        column: pa.array(
            [chunk.tobytes() for chunk in np.split(values, starts)[1:]], pa.binary()
        )
        for column, values in arrays.items()
    }
    return pa.table({partition_col: unique_ids.astype(np.int64), **packed_columns})


def _unpack_array(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
