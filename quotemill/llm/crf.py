"""Batched inference for a linear-chain conditional random field (CRF)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from quotemill.llm.batches import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class Chains:
    """Sequences packed in time-major order, longest first, so each time step is one array slice.

    ``places`` maps each packed position to its index in the concatenated sequences, ``starts``
    holds each step's start offset, and ``widths`` holds the number of sequences active per step.
    """

    places: np.ndarray
    starts: list[int]
    widths: list[int]

    @classmethod
    def of(cls, offsets: np.ndarray) -> "Chains":
        lengths = np.diff(offsets)
        widths = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        sequence_starts = offsets[np.argsort(-lengths, kind="stable")]
        steps = np.repeat(np.arange(len(widths)), widths)
        source_indices = (
            sequence_starts[concat_ranges(np.zeros_like(widths), widths)] + steps
        )
        return cls(
            source_indices, lengths_to_offsets(widths)[:-1].tolist(), widths.tolist()
        )

    def links(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield the (previous, current) slices for each time step after the first."""
        for step in range(1, len(self.starts))[:: -1 if backwards else 1]:
            prev_start = self.starts[step - 1]
            curr_start = self.starts[step]
            width = self.widths[step]
            yield slice(prev_start, prev_start + width), slice(
                curr_start, curr_start + width
            )


def potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate each row of label scores, scaled for numerical stability in float32."""
    return np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), -30), dtype=np.float32
    )


def marginals(
    chains: Chains, emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the marginal label probabilities at each position from emission ``potentials``."""
    forward, backward, _ = _forward_backward(chains, emissions, transitions)
    forward *= backward
    backward[chains.places] = _normalize_rows(forward)
    return backward


def expected_transition_counts(
    chains: Chains, emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each label transition, summed over all sequences."""
    forward, backward, packed_emissions = _forward_backward(
        chains, emissions, transitions
    )
    exp_transitions = np.exp(transitions)
    total = np.zeros_like(transitions)
    for prev, curr in chains.links():
        backward_msg = packed_emissions[curr] * backward[curr]
        total += forward[prev].T @ (
            backward_msg
            / ((forward[prev] @ exp_transitions) * backward_msg).sum(1)[:, None]
        )
    return total * exp_transitions


def _forward_backward(
    chains: Chains, emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the scaled forward and backward weights and the emissions, all in packed order."""
    exp_transitions = np.exp(transitions - transitions.max(), dtype=np.float32)
    # Multiplying by a matrix of ones broadcasts each row's sum much faster than a row-wise sum.
    ones = np.ones_like(exp_transitions)
    packed_emissions = emissions.take(chains.places, axis=0)
    forward = packed_emissions.copy()
    backward = np.ones_like(packed_emissions)
    for prev, curr in chains.links():
        forward_msg = forward[prev].dot(exp_transitions)
        forward[curr] *= forward_msg / forward_msg.dot(ones)
    for prev, curr in chains.links(backwards=True):
        backward_msg = (packed_emissions[curr] * backward[curr]).dot(exp_transitions.T)
        backward[prev] = backward_msg / backward_msg.dot(ones)
    return forward, backward, packed_emissions


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.dot(np.ones(weights.shape[1], weights.dtype))[:, None]
