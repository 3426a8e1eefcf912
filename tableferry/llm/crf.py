"""A linear-chain conditional random field (CRF) over batches of concatenated sequences.

Based on Lafferty, McCallum and Pereira, "Conditional random fields" (2001). Each token has a few attribute IDs.
A state's emission score at a token is the sum of the attribute weights of all tokens within ``WINDOW_RADIUS`` of it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tableferry.llm.optimizer import Adam
from tableferry.llm.texts import lengths_to_offsets, lengths_to_parent_indices

WINDOW_RADIUS = 2

# Reserved attribute IDs: NO_ATTRIBUTE always has zero weights, and EDGE marks positions outside the sequence.
NO_ATTRIBUTE, EDGE = 0, 1

_FORBIDDEN_TRANSITION_SCORE = -1e4


class Crf(NamedTuple):
    """CRF parameters: ``weights[window_position, attribute, state]`` and ``transitions[from, to]``.

    Every sequence starts with an implicit transition from state 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, attributes: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Compute scores ``[token, state]`` from per-type ``attributes`` and :func:`build_context_windows` output."""
        attributes = _with_edge_type(attributes)
        scores = np.zeros((windows.shape[1], len(self.transitions)), self.weights.dtype)
        for weights, type_ids in zip(self.weights, windows, strict=True):
            scores += weights[attributes].sum(axis=1).take(type_ids, axis=0)
        return scores

    def decode(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's state on the highest-scoring path of its sequence, using batched Viterbi decoding."""
        timesteps, viterbi_scores = _steps(lengths), []
        for indices in timesteps:
            if viterbi_scores:
                incoming_scores = (
                    viterbi_scores[-1][:, None, : len(indices)]
                    + self.transitions[:, :, None]
                ).max(axis=0)
                # Only relative scores matter, so subtract a common offset to preserve precision in long sequences.
                incoming_scores -= incoming_scores[0].copy()
            else:
                incoming_scores = self.transitions[0][:, None]
            viterbi_scores.append(
                np.add(incoming_scores, emissions.take(indices, axis=0).T, order="C")
            )

        states = np.zeros(len(emissions), np.intp)
        next_states = np.zeros(0, np.intp)
        for indices, scores in zip(
            reversed(timesteps), reversed(viterbi_scores), strict=True
        ):
            scores[:, : len(next_states)] += self.transitions.take(next_states, axis=1)
            states[indices] = next_states = scores.argmax(axis=0)
        return states

    def marginals(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token state probabilities and expected transition counts with the forward-backward algorithm."""
        timesteps = _steps(lengths)
        exp_transitions = np.exp(self.transitions)
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        forward = np.empty_like(exp_emissions)
        backward = np.ones_like(exp_emissions)
        expected_counts = np.zeros_like(exp_transitions)
        for step, indices in enumerate(timesteps):
            forward[indices] = _normalize_scores(
                (forward[indices - 1] @ exp_transitions if step else exp_transitions[0])
                * exp_emissions[indices]
            )
        for indices in reversed(timesteps[1:]):
            weighted_backward = exp_emissions[indices] * backward[indices]
            prev_backward = weighted_backward @ exp_transitions.T
            expected_counts += (
                forward[indices - 1]
                / (forward[indices - 1] * prev_backward).sum(axis=1, keepdims=True)
            ).T @ weighted_backward
            backward[indices - 1] = _normalize_scores(prev_backward)
        probabilities = _normalize_scores(forward * backward)
        expected_counts *= exp_transitions
        expected_counts[0] += probabilities[timesteps[0]].sum(axis=0)
        return probabilities, expected_counts


def build_context_windows(type_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the type IDs at offsets ``-WINDOW_RADIUS`` to ``WINDOW_RADIUS`` from each token.

    The result is indexed ``[window_position, token]``, with -1 as padding outside the sequence.
    """
    positions = np.arange(len(type_ids)) + WINDOW_RADIUS * (
        lengths_to_parent_indices(lengths) + 1
    )
    padded = np.full(len(type_ids) + WINDOW_RADIUS * (len(lengths) + 1), -1, np.int32)
    padded[positions] = type_ids
    return np.stack(
        [
            padded.take(positions + offset)
            for offset in range(-WINDOW_RADIUS, WINDOW_RADIUS + 1)
        ]
    )


def train_crf(
    attributes: np.ndarray,
    type_ids: np.ndarray,
    states: np.ndarray,
    lengths: np.ndarray,
    transition_mask: np.ndarray,
    num_steps: int = 120,
    l2_penalty: float = 0.3,
) -> Crf:
    """Train a CRF by maximising the L2-regularised log-likelihood of ``states`` given the tokens' ``type_ids``.

    Only transitions where ``transition_mask[from, to]`` is true are allowed.
    """
    num_attributes = attributes.max(initial=EDGE) + 1
    crf = Crf(
        np.zeros((2 * WINDOW_RADIUS + 1, num_attributes, len(transition_mask))),
        np.where(transition_mask, 0.0, _FORBIDDEN_TRANSITION_SCORE),
    )
    windows = build_context_windows(type_ids, lengths)
    type_attributes = _with_edge_type(attributes)
    observed_counts = np.zeros_like(crf.transitions)
    np.add.at(
        observed_counts,
        (
            np.maximum(build_context_windows(states, lengths)[WINDOW_RADIUS - 1], 0),
            states,
        ),
        1,
    )

    optimizer = Adam(crf, 0.3, num_steps, damping=3.0)
    for _ in range(num_steps if len(states) else 0):
        emission_grads, expected_counts = crf.marginals(
            crf.emissions(attributes, windows), lengths
        )
        emission_grads[np.arange(len(states)), states] -= 1
        weight_grads = l2_penalty * crf.weights
        for position, context_types in enumerate(windows):
            type_grads = _sum_by_group(
                context_types % len(type_attributes),
                emission_grads,
                len(type_attributes),
            )
            weight_grads[position] += _sum_by_group(
                type_attributes.ravel(),
                type_grads.repeat(type_attributes.shape[1], axis=0),
                num_attributes,
            )
        weight_grads[:, NO_ATTRIBUTE] = 0
        optimizer.descend(
            [
                weight_grads,
                (expected_counts - observed_counts + l2_penalty * crf.transitions)
                * transition_mask,
            ]
        )
    return Crf(*(values.astype(np.float32) for values in crf))


def _with_edge_type(attributes: np.ndarray) -> np.ndarray:
    return np.vstack([attributes, [EDGE] + [NO_ATTRIBUTE] * (attributes.shape[1] - 1)])


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T]
    )


def _normalize_scores(scores: np.ndarray) -> np.ndarray:
    return scores / scores.sum(axis=1, keepdims=True)


def _steps(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep for all sequences still active, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        starts[:batch_size] + step
        for step, batch_size in enumerate(batch_sizes.tolist())
    ]
