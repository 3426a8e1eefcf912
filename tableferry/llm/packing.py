"""Pack documents into training sequences, with similar documents next to each other.

Each document's tokens are feature-hashed into a short vector, which is projected onto the top principal components
of the corpus. The documents are range-sorted by the Hilbert key of that point and concatenated, and the token
stream is split every ``sequence_length`` tokens, so only the last sequence of the whole corpus needs padding.

Texts are tokenized once. The sort shuffles only keys and lengths, and the tokens are shuffled at most once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableferry.errors import RequestError
from tableferry.llm.hilbert import hilbert_keys
from tableferry.llm.texts import (
    BlockFunction,
    map_texts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
    build_struct_array,
)
from tableferry.llm.tokenizing import BlockTokenizer
from tableferry.operators.ordering import with_running_totals
from tableferry.scratch import stage

SEQUENCE_LENGTH = 4096
VECTOR_SIZE = 128
CURVE_DIMENSIONS, CURVE_BITS = 4, 15

_TOKENIZED_TYPE = pa.struct(
    {"ids": pa.binary(), "doc_tokens": pa.int64(), "vector": pa.binary()}
)
_PIECE_COLUMNS = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "curve_key bigint, token_ids binary"
)
_SPLIT_BATCH_SIZE = 1024


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: Path | str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and split them at sequence boundaries. Return one row per piece.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``. It is placed at ``offset``
    in sequence ``sequence_id``, and ``token_ids`` stores it as little-endian uint32 values. ``curve_key`` is the
    document's Hilbert key; ties are broken by ``doc_id``, nulls first. A null or empty text produces only ``end_id``.
    Duplicate rows are each packed separately, and other columns are dropped.

    ``tokenizer_path`` is a JSON file for the ``tokenizers`` library. Only the driver needs access to it.
    """
    if sequence_length < 1:
        raise RequestError("sequence_length must be at least 1")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = np.min_scalar_type(max_token_id).newbyteorder("<")
    broadcast_json = docs_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make_tokenize_fn() -> BlockFunction:
        return partial(
            _tokenize,
            tokenizer=BlockTokenizer(broadcast_json.value),
            end_id=end_id,
            id_type=id_type,
        )

    # Row ids distinguish duplicate rows but are non-deterministic, so materialize them before anything uses them.
    tokenized_df = stage(
        docs_df.select(
            F.col("doc_id").cast("bigint"),
            map_texts(make_tokenize_fn, _TOKENIZED_TYPE).alias("result"),
        ).select(F.monotonically_increasing_id().alias("row"), "doc_id", "result.*")
    )
    curve_key_udf = F.arrow_udf(
        _fit_pca_projection(tokenized_df.select("vector")).keys, "bigint"
    )
    keyed_df = stage(
        tokenized_df.select(
            "row", "doc_id", "doc_tokens", curve_key_udf("vector").alias("curve_key")
        )
    )
    offsets_df = with_running_totals(
        keyed_df,
        [],
        ["curve_key", "doc_id", "row"],
        {"stream_end": F.col("doc_tokens")},
    )
    return (
        tokenized_df.select("row", "ids")
        .join(offsets_df, "row")
        .mapInArrow(
            partial(
                _split_at_sequence_boundaries,
                sequence_length=sequence_length,
                id_type=id_type,
            ),
            _PIECE_COLUMNS,
        )
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate pieces into training sequences: ``(sequence_id, n_tokens, doc_ids, offsets, token_ids)``.

    ``token_ids`` is padded to ``sequence_length``, unless ``n_tokens`` is a power of two.
    """
    n_tokens = F.col("n_tokens")
    parts = F.col("parts")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0)
        .otherwise(sequence_length - n_tokens)
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.array_sort(
                F.collect_list(F.struct("offset", "doc_id", "token_ids"))
            ).alias("parts"),
        )
        .select(
            "sequence_id",
            n_tokens,
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
            F.concat(
                F.aggregate(
                    parts["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
                ),
                padding,
            ).alias("token_ids"),
        )
    )


class _Projection(NamedTuple):
    """A PCA projection: the mean document vector and the scaled principal components."""

    centre: np.ndarray
    directions: np.ndarray

    def keys(self, vectors: pa.Array) -> pa.Array:
        """Project each vector and return its Hilbert key."""
        points = np.tanh((_vectors_to_matrix(vectors) - self.centre) @ self.directions)
        return pa.array(
            hilbert_keys(np.rint((points + 1) / 2 * (2**CURVE_BITS - 1)), CURVE_BITS)
        )


def _fit_pca_projection(vectors_df: DataFrame) -> _Projection:
    """Fit PCA on all vectors. Moments are summed as integers, so the result is independent of summation order."""
    size = VECTOR_SIZE + 1

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((size, size), np.int64)
        for batch in batches:
            rows = np.column_stack(
                [np.ones(len(batch)), _vectors_to_matrix(batch["vector"])]
            )
            gram_matrix += (rows.T @ rows).astype(np.int64)
        cells = np.flatnonzero(np.tril(gram_matrix))
        yield pa.record_batch({"cell": cells, "moment": gram_matrix.take(cells)})

    cells = (
        vectors_df.mapInArrow(compute_partition_moments, "cell bigint, moment bigint")
        .groupBy("cell")
        .sum("moment")
        .toArrow()
    )
    moments = np.zeros((size, size))
    moments.put(*(column.to_numpy() for column in cells.columns))
    moments /= max(moments[0, 0], 1)
    mean = moments[1:, 0]
    variances, components = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean), "L")
    return _Projection(
        mean,
        components[:, ::-1][:, :CURVE_DIMENSIONS]
        / (2 * np.sqrt(max(variances[-1], 1))),
    )


def _vectors_to_matrix(vectors: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.int8).reshape(
        -1, VECTOR_SIZE
    )


def _tokenize(
    texts: pa.Array, tokenizer: BlockTokenizer, end_id: int, id_type: np.dtype
) -> pa.Array:
    ids, counts = tokenizer.tokenize(texts)
    terminated_ids = np.insert(
        ids.astype(id_type), lengths_to_offsets(counts)[1:], end_id
    )
    vectors = _to_binary_array(
        _hashed_vectors(ids, counts).ravel(), np.full(len(texts), VECTOR_SIZE)
    )
    return build_struct_array(
        _TOKENIZED_TYPE,
        _to_binary_array(terminated_ids, counts + 1),
        counts + 1,
        vectors,
    )


def _hashed_vectors(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build an int8 vector per text by signed feature hashing with square-root counts, scaled to L2 norm ~127."""
    num_buckets = 8 * VECTOR_SIZE
    token_to_bucket = (
        mix64(np.arange(int(ids.max(initial=0)) + 1, dtype=np.uint64)) % num_buckets
    ).astype(np.intp)
    bucket_counts = np.bincount(
        lengths_to_parent_indices(counts) * num_buckets + token_to_bucket[ids],
        minlength=len(counts) * num_buckets,
    )
    positive, negative = (
        np.sqrt(bucket_counts)
        .reshape(len(counts), 2, -1, VECTOR_SIZE)
        .sum(axis=2)
        .swapaxes(0, 1)
    )
    vectors = positive - negative
    return np.rint(
        127 * vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.int8)


def _to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Wrap consecutive slices of ``values`` with the given ``lengths`` as an Arrow binary array, without copying."""
    offsets = lengths_to_offsets(lengths) * values.itemsize
    binary_array = pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )
    return binary_array.cast(pa.binary())


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], sequence_length: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries, using their ``stream_end`` offsets in the token stream."""
    for batch in batches:
        for docs in pa.Table.from_batches([batch]).to_batches(_SPLIT_BATCH_SIZE):
            doc_ends = docs["stream_end"].to_numpy()
            doc_starts = doc_ends - docs["doc_tokens"].to_numpy()
            piece_counts = (
                (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
            )
            doc_indices = lengths_to_parent_indices(piece_counts)
            sequence_ids = concat_ranges(doc_starts // sequence_length, piece_counts)
            starts = np.maximum(sequence_ids * sequence_length, doc_starts[doc_indices])
            lengths = (
                np.minimum((sequence_ids + 1) * sequence_length, doc_ends[doc_indices])
                - starts
            )
            ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), id_type).astype(
                "<u4"
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "start": starts - doc_starts[doc_indices],
                    "length": lengths,
                    "doc_tokens": docs["doc_tokens"].take(doc_indices),
                    "sequence_id": sequence_ids,
                    "offset": starts % sequence_length,
                    "curve_key": docs["curve_key"].take(doc_indices),
                    "token_ids": _to_binary_array(ids, lengths),
                }
            )
