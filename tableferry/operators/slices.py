"""Split a table into slices of bounded size that are read sequentially.

A slice is a group of Parquet files or a row range within one file, so slicing needs no shuffle or key and is
unaffected by duplicate rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.scratch import CountedRows, stage


def iter_file_slices(
    rows: DataFrame, max_rows: int, **reader_options: str
) -> Iterator[CountedRows]:
    """Yield slices of at most ``max_rows`` rows, read in place from a DataFrame that scans whole Parquet files.

    Slices are built lazily, and per-file row counts are fetched one partition at a time.
    """

    def read_files(uris: list[str]) -> DataFrame:
        paths = (re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris)
        return (
            rows.sparkSession.read.schema(rows.schema)
            .options(**reader_options)
            .parquet(*paths)
        )

    pending_uris: list[str] = []
    pending_row_count = 0
    for uri, file_row_count in (
        rows.groupBy(F.col("_metadata.file_path")).count().toLocalIterator()
    ):
        if file_row_count > max_rows:
            for offset in range(0, file_row_count, max_rows):
                in_slice = F.col("_metadata.row_index").between(
                    offset, offset + max_rows - 1
                )
                yield CountedRows(
                    read_files([uri]).filter(in_slice),
                    min(max_rows, file_row_count - offset),
                )
            continue
        if pending_row_count + file_row_count > max_rows:
            yield CountedRows(read_files(pending_uris), pending_row_count)
            pending_uris, pending_row_count = [], 0
        pending_uris.append(uri)
        pending_row_count += file_row_count
    if pending_uris:
        yield CountedRows(read_files(pending_uris), pending_row_count)


def iter_staged_slices(rows: DataFrame, max_rows: int) -> Iterator[CountedRows]:
    """Stage any DataFrame in the shared folder at full parallelism, then slice it with :func:`iter_file_slices`."""
    return iter_file_slices(stage(rows), max_rows)
