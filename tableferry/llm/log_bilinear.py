"""A log-bilinear trigram language model, trained with noise-contrastive estimation (NCE).

From Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models" (2012). The
embeddings of the two context tokens (``units``) are multiplied by their position matrices and summed into a
prediction. A token's score is the dot product of that prediction with its target embedding, plus a bias.

The output layer is a hierarchical softmax: consecutive tokens are grouped into classes, recursively, up to a single
root. Tokens and classes are the *nodes* of that tree. Each has an embedding and is normalised only against its
siblings, so computing an exact probability takes time logarithmic in the vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.texts import lengths_to_offsets, concat_ranges, mix64
from tableferry.scratch import scratch_scope, shuffles_released, stage

_CLASS_SIZE = 128
_CONTEXTS_PER_PRODUCT = 1024
# Work in base 2 because exp2 is cheaper than exp.
_BITS_PER_NAT = math.log2(math.e)

_MERGE_ROUNDS = 4
_EXAMPLES_PER_SHARD = 1 << 20
_STEPS_PER_SHARD = 256
_EXAMPLES_PER_NOISE_GROUP = 32
_GROUPS_PER_PRODUCT = 36
_SHORT_RUN = 6
_ROWS_PER_PART = 1 << 12
# Learning rates for the context embeddings, the position matrices and the target embeddings.
_LEARNING_RATES = (0.4, 0.04, 0.4)
# A part is a block of matrix rows; "places" holds each updated row's index within its part.
_UPDATE_COLUMNS = "matrix bigint, part bigint, shard bigint, places array<smallint>, changes binary, squares binary"

# Extracts (contexts, targets) from a table of input rows.
ExampleExtractor = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
# (matrix row indices, per-row gradients, validity mask)
_GradientTerms = tuple[np.ndarray, np.ndarray, np.ndarray]


class LogBilinearModel(NamedTuple):
    """Model parameters: per-token context embeddings, two stacked position matrices and per-node target embeddings.

    The last element of a target embedding is a bias, which is added to the node's log prior among its siblings
    (``log_shares``). Embeddings are stored in half precision and upcast for all arithmetic.
    """

    context_vectors: np.ndarray
    position_matrices: np.ndarray
    target_vectors: np.ndarray
    log_shares: np.ndarray

    def units_of(self, contexts: np.ndarray) -> np.ndarray:
        """Decode each context id, ``first * vocab_size + second``, into its two token ids."""
        return np.column_stack(np.divmod(contexts, len(self.context_vectors)))

    def inputs(self, contexts: np.ndarray) -> np.ndarray:
        """Concatenate the two token embeddings of each context."""
        vectors = self.context_vectors.take(self.units_of(contexts), axis=0)
        return vectors.astype(np.float32, copy=False).reshape(
            -1, len(self.position_matrices)
        )

    def predictions(self, inputs: np.ndarray) -> np.ndarray:
        """Return the predicted embedding for each input, with a constant 1 appended for the bias."""
        return np.hstack(
            [inputs @ self.position_matrices, np.ones((len(inputs), 1), np.float32)]
        )

    def log_probabilities(self, contexts: np.ndarray) -> np.ndarray:
        """Return normalised natural-log probabilities over the full vocabulary for each context."""
        tokens = np.arange(len(self.context_vectors))
        scores = (
            self.predictions(self.inputs(contexts)).astype(np.float64)
            @ self.target_vectors.T
            + self.log_shares
        )
        result = np.zeros((len(contexts), len(tokens)))
        for start, end, span in _tree_levels(len(tokens)):
            log_norms = np.logaddexp.reduceat(
                scores[:, start:end], np.arange(0, end - start, _CLASS_SIZE), axis=1
            )
            result += (
                scores[:, start + tokens // span]
                - log_norms[:, tokens // span // _CLASS_SIZE]
            )
        return result

    def log_probabilities_of(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's log-probability given its context, normalising only its ancestor classes."""
        levels = _tree_levels(len(self.context_vectors))

        @lru_cache(2 * len(levels))
        def get_sibling_weights(class_start: int, end: int) -> np.ndarray:
            nodes = slice(class_start, min(class_start + _CLASS_SIZE, end))
            vectors = self.target_vectors[nodes].astype(np.float32)
            vectors[:, -1] += self.log_shares[nodes]
            return vectors.T * _BITS_PER_NAT

        contexts, targets, inverse = _deduplicate_examples(contexts, targets)
        # The last class of a level may be smaller than the others, so it starts a new batch.
        last_classes = [
            (end - start - 1) // _CLASS_SIZE * _CLASS_SIZE * span
            for start, end, span in levels
        ]
        splits = {
            *range(0, len(targets), _CONTEXTS_PER_PRODUCT),
            *np.searchsorted(targets, last_classes),
            len(targets),
        }
        result = np.zeros(len(targets))
        for batch in (slice(*bounds) for bounds in pairwise(sorted(splits))):
            predictions = self.predictions(self.inputs(contexts[batch]))
            for start, end, span in levels:
                nodes = targets[batch] // span
                sibling_indices = nodes % _CLASS_SIZE
                class_starts = start + nodes - sibling_indices
                scores = np.empty(
                    (len(nodes), min(_CLASS_SIZE, end - class_starts[0])), np.float32
                )
                for low, high in pairwise(
                    [*np.flatnonzero(_is_run_start(class_starts)).tolist(), len(nodes)]
                ):
                    np.matmul(
                        predictions[low:high],
                        get_sibling_weights(int(class_starts[low]), end),
                        out=scores[low:high],
                    )
                result[batch] += _log2_softmax_at(scores, sibling_indices)
        return result[inverse] / _BITS_PER_NAT


class _NoiseGroups(NamedTuple):
    """Groups of examples that share noise samples, stored as padded arrays with one row per group.

    A group's first ``sizes`` examples are valid; each has two context tokens in ``units`` and one entry in ``targets``.
    All are scored against the group's first ``widths`` entries of ``nodes``: the targets' ancestor classes, followed
    by the distinct noise nodes, each weighted by its sample count in ``times``.
    """

    sizes: np.ndarray
    units: np.ndarray
    targets: np.ndarray
    widths: np.ndarray
    nodes: np.ndarray
    times: np.ndarray

    def trimmed(self, rows: np.ndarray) -> _NoiseGroups:
        """Select the groups at ``rows`` and drop the columns that contain only padding."""
        sizes = self.sizes[rows]
        widths = self.widths[rows]
        example_idx = np.s_[rows, : sizes.max()]
        node_idx = np.s_[rows, : widths.max()]
        return _NoiseGroups(
            sizes,
            self.units[example_idx],
            self.targets[example_idx],
            widths,
            self.nodes[node_idx],
            self.times[node_idx],
        )


def train_log_bilinear(
    df: DataFrame,
    extract_examples: ExampleExtractor,
    frequencies: np.ndarray,
    embedding_dim: int = 32,
    noise_ratio: int = 25,
) -> LogBilinearModel:
    """Train a model on every example in ``df``. ``frequencies`` are approximate target counts and must be positive.

    The model learns to distinguish each node on a target's path from ``noise_ratio`` samples of its siblings, which
    avoids normalisation. Rows are sharded by their uniformly distributed ``key``, and the shard count grows with the
    number of examples. Each task runs gradient descent on one shard, and updates are averaged after each round. The
    examples stay on the executors, but the model is broadcast and must fit in the memory of a single process.
    """
    rng = np.random.default_rng(0)
    levels = _tree_levels(len(frequencies))
    log_priors = []
    for _, _, span in levels:
        node_counts = np.add.reduceat(frequencies, np.arange(0, len(frequencies), span))
        classes = np.arange(len(node_counts)) // _CLASS_SIZE
        log_priors.append(
            np.log(node_counts / np.bincount(classes, node_counts)[classes])
        )
    model = LogBilinearModel(
        0.1
        * rng.standard_normal((len(frequencies), embedding_dim), np.float32).astype(
            np.float16
        ),
        0.1 * rng.standard_normal((2 * embedding_dim, embedding_dim), np.float32),
        np.zeros((levels[-1][1], embedding_dim + 1), np.float16),
        np.concatenate(log_priors, dtype=np.float32),
    )
    sq_grads = [np.ones(len(weights), np.float32) for weights in model[:-1]]
    num_shards = _MERGE_ROUNDS * math.ceil(
        frequencies.sum() / (_MERGE_ROUNDS * _EXAMPLES_PER_SHARD)
    )
    sharded_df = df.withColumn("shard", F.pmod("key", F.lit(num_shards)))

    def run_round(round_idx: int) -> None:
        broadcast_state = df.sparkSession.sparkContext.broadcast((model, sq_grads))

        def fit(shard: pa.Table) -> pa.Table:
            return _fit_shard(
                *broadcast_state.value,
                shard["shard"][0].as_py(),
                *extract_examples(shard.sort_by("key")),
                noise_ratio,
            )

        round_df = sharded_df.filter(
            F.col("shard") % _MERGE_ROUNDS == round_idx
        ).withColumn("task", (F.col("shard") / _MERGE_ROUNDS).cast("int"))
        updates_df = (
            round_df.repartitionById(num_shards // _MERGE_ROUNDS, "task")
            .groupBy("task")
            .applyInArrow(fit, _UPDATE_COLUMNS)
        )
        if round_idx == _MERGE_ROUNDS - 1:
            # Drop the squared gradients: they only affect the learning rates of later rounds.
            updates_df = updates_df.withColumn("squares", F.lit(None).cast("binary"))
        averaged_df = stage(
            updates_df.groupBy("matrix", "part").applyInArrow(
                _average_updates, _UPDATE_COLUMNS
            )
        )
        broadcast_state.destroy(blocking=True)
        for update in averaged_df.toLocalIterator():
            row_offsets, deltas, sq_grad_deltas = _unpack_updates(
                update.places, update.changes, update.squares
            )
            updated_rows = update.part * _ROWS_PER_PART + row_offsets
            model[update.matrix][updated_rows] += deltas
            sq_grads[update.matrix][updated_rows] += sq_grad_deltas

    for round_idx in range(_MERGE_ROUNDS):
        with shuffles_released(df.sparkSession), scratch_scope():
            run_round(round_idx)
    return model


def _tree_levels(vocab_size: int) -> list[tuple[int, int, int]]:
    """Return ``(start node, end node, tokens per node)`` for each level of the tree, from the leaves up."""
    levels = [(0, vocab_size, 1)]
    while vocab_size > levels[-1][2] * _CLASS_SIZE:
        start = levels[-1][1]
        span = levels[-1][2] * _CLASS_SIZE
        levels.append((start, start + math.ceil(vocab_size / span), span))
    return levels


def _deduplicate_examples(
    contexts: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return deduplicated contexts and targets, sorted by target, and the inverse indices that restore the input."""
    hash_bits = (
        63 - len(targets).bit_length() - int(targets.max(initial=0)).bit_length()
    )
    hashes = mix64(contexts.astype(np.uint64)) >> 64 - hash_bits
    order = _stable_argsort(targets.astype(np.uint64) << hash_bits | hashes)
    contexts = contexts.take(order)
    targets = targets.take(order)
    inverse = np.empty(len(order), np.int32)
    is_new = _is_run_start(contexts) | _is_run_start(targets)
    inverse[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return contexts[is_new], targets[is_new], inverse


def _log2_softmax_at(scores: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return each row's base-2 log-softmax at the given column index. May overwrite ``scores``."""
    target_scores = scores[np.arange(len(indices)), indices]
    # Subtract the row maximum only if needed: within these bounds, no row's sum can overflow or underflow.
    if target_scores.min() < -100 or scores.max() > 100:
        row_max = scores.max(axis=1)
        target_scores = target_scores - row_max
        scores = scores - row_max[:, None]
    return target_scores - np.log2(
        np.exp2(scores, out=scores) @ np.ones(scores.shape[1], np.float32)
    )


def _fit_shard(
    model: LogBilinearModel,
    initial_sq_grads: list[np.ndarray],
    shard_id: int,
    contexts: np.ndarray,
    targets: np.ndarray,
    noise_ratio: int,
) -> pa.Table:
    """Return the updates from one AdaGrad pass over a shard. The learning rate decays to zero across all rounds."""
    rng = np.random.default_rng(shard_id)
    examples = rng.permutation(_group_by_class(targets, rng))
    batches = np.array_split(
        np.arange(len(examples)), min(_STEPS_PER_SHARD, len(examples))
    )
    widths, shared_nodes, sample_counts = _sample_noise(
        model, targets[examples[:, 0]], batches, noise_ratio, rng
    )

    # Copy and reindex only the embeddings that this shard uses.
    tokens, (pairs,) = _reindex(
        len(model.context_vectors), model.units_of(contexts.take(examples.ravel()))
    )
    nodes, (targets, shared_nodes) = _reindex(
        len(model.target_vectors), targets.take(examples), shared_nodes
    )
    groups = _NoiseGroups(
        (examples >= 0).sum(axis=1),
        pairs.reshape(*examples.shape, 2),
        targets,
        widths,
        shared_nodes,
        sample_counts,
    )
    depth = len(_tree_levels(len(model.context_vectors))) - 1
    shard_rows = [tokens, np.arange(len(model.position_matrices)), nodes]
    matrices = [
        model[matrix_id].take(rows, axis=0).astype(np.float32)
        for matrix_id, rows in enumerate(shard_rows)
    ]
    initial_sq_grads = [
        values[rows] for values, rows in zip(initial_sq_grads, shard_rows, strict=True)
    ]
    sq_grads = [np.zeros_like(values) for values in initial_sq_grads]
    for step, batch in enumerate(batches):
        decay = 1 - (shard_id % _MERGE_ROUNDS + step / len(batches)) / _MERGE_ROUNDS
        gradients = _batch_gradients(matrices, groups, batch, depth, noise_ratio)
        for matrix_id, (updated_rows, gradient) in enumerate(gradients):
            sq_grad_sums = (
                sq_grads[matrix_id].take(updated_rows)
                + np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            )
            sq_grads[matrix_id][updated_rows] = sq_grad_sums
            gradient *= (
                _LEARNING_RATES[matrix_id]
                * decay
                / np.sqrt(initial_sq_grads[matrix_id].take(updated_rows) + sq_grad_sums)
            )[:, None]
            _subtract_rows(matrices[matrix_id], updated_rows, gradient)

    updates = []
    for matrix_id, (rows, sq_grad_sums) in enumerate(
        zip(shard_rows, sq_grads, strict=True)
    ):
        updated_rows = np.flatnonzero(sq_grad_sums)
        part_ids = rows[updated_rows] // _ROWS_PER_PART
        starts = np.flatnonzero(_is_run_start(part_ids))
        for part_id, run in zip(
            part_ids[starts].tolist(), np.split(updated_rows, starts)[1:], strict=True
        ):
            deltas = matrices[matrix_id].take(run, axis=0) - model[matrix_id].take(
                rows[run], axis=0
            )
            updates.append(
                _pack_updates(
                    {"matrix": matrix_id, "part": part_id, "shard": shard_id},
                    rows[run],
                    deltas,
                    sq_grad_sums[run],
                )
            )
    return pa.Table.from_pylist(updates)


def _group_by_class(targets: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Group example indices into rows by target class so they can share noise samples. Rows are padded with -1."""
    classes = targets // _CLASS_SIZE
    shuffled = rng.permutation(len(targets))
    sizes = np.bincount(classes)
    offsets = (
        lengths_to_offsets(-(-sizes // _EXAMPLES_PER_NOISE_GROUP))
        * _EXAMPLES_PER_NOISE_GROUP
    )
    groups = np.full(offsets[-1], -1)
    groups[concat_ranges(offsets[:-1], sizes)] = shuffled[
        _stable_argsort(classes[shuffled])
    ]
    return groups.reshape(-1, _EXAMPLES_PER_NOISE_GROUP)


def _sample_noise(
    model: LogBilinearModel,
    tokens: np.ndarray,
    batches: list[np.ndarray],
    noise_ratio: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample noise from the siblings on each token's path. Return the groups' ``widths``, ``nodes`` and ``times``."""
    levels = _tree_levels(len(model.context_vectors))
    draws = np.concatenate(
        [rng.random((len(levels), len(batch), noise_ratio)) for batch in batches],
        axis=1,
    )
    # Process groups in token order to improve locality between consecutive binary searches.
    order = _stable_argsort(tokens)
    noise = np.empty((len(tokens), len(levels), noise_ratio), np.int32)
    for level, (start, end, span) in enumerate(levels):
        # The priors in a class sum to one, so class n covers the interval from n to n + 1 of the cumulative sum.
        cum_probs = np.cumsum(np.exp(model.log_shares[start:end], dtype=np.float64))
        class_starts = tokens[order, None] // span // _CLASS_SIZE * _CLASS_SIZE
        low = np.where(class_starts > 0, cum_probs[class_starts - 1], 0)
        high = cum_probs.take(class_starts + _CLASS_SIZE - 1, mode="clip")
        noise[order, level] = start + np.searchsorted(
            cum_probs, high - (high - low) * draws[level].take(order, axis=0)
        )

    noise = np.sort(noise.reshape(len(tokens), -1))
    ancestors = [start + tokens // span for start, _, span in levels[1:]]
    candidates = np.column_stack([*ancestors, noise])
    is_new = np.column_stack(
        [np.ones((len(tokens), len(ancestors)), bool), _is_run_start(noise)]
    )
    starts = np.flatnonzero(is_new)
    widths = is_new.sum(axis=1)
    is_valid = np.arange(candidates.shape[1]) < widths[:, None]
    nodes = np.zeros(candidates.shape, np.int32)
    sample_counts = np.zeros(candidates.shape, np.float32)
    nodes[is_valid], sample_counts[is_valid] = candidates.take(starts), np.diff(
        starts, append=candidates.size
    )
    return widths, nodes, sample_counts


def _batch_gradients(
    matrices: list[np.ndarray],
    groups: _NoiseGroups,
    batch: np.ndarray,
    depth: int,
    noise_ratio: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``(distinct row indices, gradients)`` for each matrix, summed over the groups in ``batch``."""
    # Bucket groups by shape to minimise padding in each matrix multiplication.
    batch = batch[np.lexsort((groups.widths[batch], groups.sizes[batch]))]
    buckets = np.array_split(batch, math.ceil(len(batch) / _GROUPS_PER_PRODUCT))
    terms = (
        _contrastive_gradients(matrices, groups.trimmed(rows), depth, noise_ratio)
        for rows in buckets
    )
    context_grads, position_grads, target_grads, node_grads = zip(*terms, strict=True)
    return [
        _sum_by_row(*map(np.concatenate, zip(*context_grads, strict=True))),
        (np.arange(len(position_grads[0])), sum(position_grads)),
        _sum_by_row(*map(np.concatenate, zip(*target_grads, *node_grads, strict=True))),
    ]


def _contrastive_gradients(
    matrices: list[np.ndarray], groups: _NoiseGroups, depth: int, noise_ratio: int
) -> tuple[_GradientTerms, np.ndarray, _GradientTerms, _GradientTerms]:
    """Compute the logistic loss gradients for the context tokens, position matrices, targets and shared nodes.

    ``depth`` is the number of ancestor classes of a target, excluding the root.
    """
    context_vectors, position_matrices, target_vectors = matrices
    is_valid = (np.arange(groups.targets.shape[1]) < groups.sizes[:, None]).ravel()
    targets = groups.targets.ravel()
    padding = np.flatnonzero(~is_valid)
    width = target_vectors.shape[1]
    inputs = context_vectors.take(groups.units, axis=0).reshape(len(is_valid), -1)
    predictions = np.ones((len(is_valid), width), np.float32)
    np.matmul(inputs, position_matrices, out=predictions[:, :-1])
    predictions[padding] = 0
    grouped_predictions = predictions.reshape(len(groups.sizes), -1, width)

    leaf_vectors = target_vectors.take(targets, axis=0)
    node_vectors = target_vectors.take(groups.nodes, axis=0)
    leaf_score_grads = (
        _weighted_data_posterior(
            np.einsum("ij,ij->i", predictions, leaf_vectors), 1, noise_ratio
        )
        - 1
    )
    node_score_grads = _weighted_data_posterior(
        node_vectors @ grouped_predictions.mT, groups.times[..., None], noise_ratio
    )
    node_score_grads[:, :depth] -= 1
    prediction_grads = (node_score_grads.mT @ node_vectors[..., :-1]).reshape(
        len(is_valid), -1
    )
    prediction_grads += np.einsum("i,ij->ij", leaf_score_grads, leaf_vectors[:, :-1])
    prediction_grads[padding] = 0
    return (
        (
            groups.units.ravel(),
            (prediction_grads @ position_matrices.T).reshape(2 * len(is_valid), -1),
            is_valid.repeat(2),
        ),
        inputs.T @ prediction_grads,
        (targets, np.einsum("i,ij->ij", leaf_score_grads, predictions), is_valid),
        (
            groups.nodes.ravel(),
            (node_score_grads @ grouped_predictions).reshape(-1, width),
            groups.times.ravel() > 0,
        ),
    )


def _weighted_data_posterior(
    scores: np.ndarray, weights: np.ndarray | int, noise_ratio: int
) -> np.ndarray:
    """Return ``weights`` times the posterior probability that each node is data, not noise. Overwrites ``scores``."""
    scores *= -_BITS_PER_NAT
    with np.errstate(over="ignore"):
        np.exp2(scores, out=scores)
    scores += 1 / noise_ratio
    return np.divide(weights / noise_ratio, scores, out=scores)


def _sum_by_row(
    rows: np.ndarray, values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group the ``values`` selected by ``mask`` by row index, and return the distinct indices and their sums."""
    order = np.flatnonzero(mask)
    order = order.take(_stable_argsort(rows.take(order)))
    starts = np.flatnonzero(_is_run_start(rows.take(order)))
    lengths = np.diff(starts, append=len(order))
    # reduceat is slow on short runs. Sort them longest first so their n-th values can be added as one contiguous slice.
    sort_keys = np.maximum(_SHORT_RUN + 1 - lengths, 0).astype(np.uint8)
    by_length = np.argsort(sort_keys, kind="stable")
    ends = np.cumsum(np.bincount(sort_keys, minlength=_SHORT_RUN + 1))
    starts = starts.take(by_length)
    long_lengths = lengths.take(by_length[: ends[0]])
    sums = values.take(order.take(starts), axis=0)
    long_runs = values.take(
        order.take(concat_ranges(starts[: len(long_lengths)], long_lengths)), axis=0
    )
    sums[: len(long_lengths)] = np.add.reduceat(
        long_runs, lengths_to_offsets(long_lengths)[:-1]
    )
    for offset in range(1, _SHORT_RUN):
        short_runs = slice(len(long_lengths), ends[_SHORT_RUN - offset])
        sums[short_runs] += values.take(order.take(starts[short_runs] + offset), axis=0)
    return rows.take(order.take(starts)).astype(np.intp), sums


def _subtract_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Compute ``matrix[rows] -= values`` for distinct rows, copying whole rows instead of individual elements."""
    row_dtype = np.dtype((np.void, matrix.strides[0]))
    updated = matrix.take(rows, axis=0)
    updated -= values
    matrix.view(row_dtype).put(rows, updated.view(row_dtype))


def _reindex(size: int, *arrays: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the arrays' distinct values, which must be below ``size``, and each array as indices into them."""
    is_present = np.zeros(size, bool)
    index_map = np.empty(size, np.int32)
    for values in arrays:
        is_present[values] = True
    distinct = np.flatnonzero(is_present)
    index_map[distinct] = np.arange(len(distinct))
    return distinct, [index_map.take(values) for values in arrays]


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a fast stable ``argsort`` of non-negative integers. A value and its index must pack into 64 bits."""
    index_bits = len(values).bit_length()
    dtype = (
        np.uint32
        if int(values.max(initial=0)).bit_length() + index_bits <= 32
        else np.uint64
    )
    keys = values.astype(dtype) << index_bits | np.arange(len(values), dtype=dtype)
    keys.sort()
    return (keys & (1 << index_bits) - 1).astype(np.intp)


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values along the last axis."""
    starts = np.ones(values.shape, bool)
    np.not_equal(values[..., 1:], values[..., :-1], out=starts[..., 1:])
    return starts


def _average_updates(parts: pa.Table) -> pa.Table:
    """For one part of a matrix, average each row's update over the shards that updated it."""
    update_key = parts.select(["matrix", "part", "shard"])[:1].to_pylist()[0]
    delta_sums = None
    sq_grad_sums, shard_counts = np.zeros((2, _ROWS_PER_PART), np.float32)
    for part in parts.sort_by("shard").to_struct_array():
        rows, deltas, sq_grads = _unpack_updates(
            part["places"].values, part["changes"].as_py(), part["squares"].as_py()
        )
        delta_sums = (
            np.zeros((_ROWS_PER_PART, deltas.shape[1]), np.float32)
            if delta_sums is None
            else delta_sums
        )
        _subtract_rows(delta_sums, rows, -deltas)
        sq_grad_sums[rows] += sq_grads
        shard_counts[rows] += 1
    updated_rows = np.flatnonzero(shard_counts)
    means = (
        delta_sums[updated_rows] / shard_counts[updated_rows, None],
        sq_grad_sums[updated_rows] / shard_counts[updated_rows],
    )
    return pa.Table.from_pylist(
        [
            _pack_updates(
                update_key, update_key["part"] * _ROWS_PER_PART + updated_rows, *means
            )
        ]
    )


def _pack_updates(
    update_key: dict[str, int],
    rows: np.ndarray,
    deltas: np.ndarray,
    sq_grads: np.ndarray,
) -> dict:
    row_offsets = (rows % _ROWS_PER_PART).astype(np.int16)
    return update_key | {
        "places": row_offsets,
        "changes": deltas.astype(np.float16).tobytes(),
        "squares": sq_grads.tobytes(),
    }


def _unpack_updates(
    row_offsets: ArrayLike, deltas: bytes, sq_grads: bytes | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        np.asarray(row_offsets, np.intp),
        np.frombuffer(deltas, np.float16)
        .astype(np.float32)
        .reshape(len(row_offsets), -1),
        (
            np.zeros(len(row_offsets), np.float32)
            if sq_grads is None
            else np.frombuffer(sq_grads, np.float32)
        ),
    )
