"""Inference in a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

import numpy as np

from bibliomart.llm.arrays import lengths_to_offsets, owners, concat_ranges


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected transition counts.

    ``scores`` has one row per label and one column per position, with sequences delimited by ``offsets``.
    ``transitions[a, b]`` scores label ``b`` after label ``a``. Each time step is vectorised across sequences.
    """
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    starts_by_length = offsets[:-1][np.argsort(-lengths, kind="stable")]
    packed_order = starts_by_length[
        concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ] + owners(step_offsets)
    step_slices = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for prev_start, start, stop in zip(
            step_offsets, step_offsets[1:], step_offsets[2:], strict=False
        )
    ]

    emission_potentials = np.exp(scores - scores.max(axis=0)).take(packed_order, axis=1)
    transition_potentials = np.exp(transitions).astype(scores.dtype)
    forward = emission_potentials / emission_potentials.sum(axis=0)
    for prev, curr in step_slices:
        raw_forward = emission_potentials[:, curr] * (
            transition_potentials.T @ forward[:, prev]
        )
        forward[:, curr] = raw_forward / raw_forward.sum(axis=0)

    backward = np.ones_like(forward)
    pairwise_sums = np.zeros_like(transition_potentials)
    for prev, curr in reversed(step_slices):
        weighted_backward = emission_potentials[:, curr] * backward[:, curr]
        raw_backward = transition_potentials @ weighted_backward
        scale = (forward[:, prev] * raw_backward).sum(axis=0)
        backward[:, prev] = raw_backward / scale
        pairwise_sums += (forward[:, prev] / scale) @ weighted_backward.T

    inverse_order = np.empty_like(packed_order)
    inverse_order[packed_order] = np.arange(len(packed_order))
    return (forward * backward).take(
        inverse_order, axis=1
    ), pairwise_sums * transition_potentials
