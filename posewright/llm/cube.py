"""The cube method of balanced sampling (Deville and Tillé, 2004) for two totals: tokens and documents.

The flight phase runs a zero-drift random walk on the inclusion probabilities that preserves both totals. Each
step moves at least one probability to 0 or 1. The landing phase resolves the few remaining fractional units.
"""

from __future__ import annotations

import numpy as np

LANDING_UNITS = 12
# Landing-phase cost of an error of one document, as a fraction of the mean token count per unit.
DOCUMENT_COST = 0.02
# A unit with more than this fraction of the undecided tokens must be resolved before the final rounding.
OUTLIER_SHARE = 0.2
_DECISION_TOLERANCE = 1e-9


def run_flight_phase(
    probs: np.ndarray, counts: np.ndarray, rng: np.random.Generator, max_fractional: int
) -> None:
    """Update ``probs`` in place until at most ``max_fractional`` (two or more) lie strictly between 0 and 1.

    ``counts`` holds each unit's token and document counts. Three units leave one direction that preserves both
    totals, so consecutive triples are all updated in one vectorized step.
    """
    while len(units := _fractional_indices(probs)) > max_fractional:
        triples = units[
            : 3 * min(len(units) // 3, len(units) - max_fractional)
        ].reshape(-1, 3)
        token_counts = counts[triples, 0]
        doc_counts = counts[triples, 1]
        directions = np.cross(token_counts, doc_counts)
        # For equal-sized documents, the two constraints are linearly dependent.
        is_collinear = ~directions.any(axis=1)
        directions[is_collinear] = np.cross(doc_counts[is_collinear], [0, 0, 1])
        probs[triples] = _random_walk_step(probs[triples], directions, rng)


def run_landing_phase(
    probs: np.ndarray, counts: np.ndarray, rng: np.random.Generator
) -> None:
    """Round the remaining fractional probabilities (up to a few hundred) to 0 or 1 in place.

    The random walk continues with all units offsetting the largest, so large units are resolved while the others
    can still compensate. For the last units, all roundings are enumerated and the closest to the totals is chosen.
    """
    while len(units := _fractional_indices(probs)) > LANDING_UNITS:
        token_counts = counts[units, 0]
        if token_counts.max() > OUTLIER_SHARE * token_counts.sum():
            probs[units] = _sample_largest_unit(probs[units], token_counts, rng)
            continue
        target_direction = 1e-3 * rng.standard_normal(len(units))
        target_direction[token_counts.argmax()] = 1
        std_devs = np.sqrt(probs[units] * (1 - probs[units]))
        constraint_basis, _ = np.linalg.qr(counts[units] * std_devs[:, None])
        direction = std_devs * (
            target_direction
            - constraint_basis @ (constraint_basis.T @ target_direction)
        )
        probs[units] = _random_walk_step(probs[None, units], direction[None], rng)[0]
    if len(units):
        roundings = np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1
        errors = np.abs((roundings - probs[units]) @ counts[units])
        probs[units] = roundings[
            (errors @ [1, DOCUMENT_COST * max(counts[units, 0].mean(), 1)]).argmin()
        ]


def _sample_largest_unit(
    probs: np.ndarray, token_counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve the largest unit and rescale the other probabilities to preserve the expected token total.

    The outcome is random if the other units can compensate either way; otherwise it minimizes the token error.
    """
    is_largest = np.arange(len(token_counts)) == token_counts.argmax()
    available_tokens = token_counts[~is_largest].sum()
    expected_tokens = probs[~is_largest] @ token_counts[~is_largest]
    required_tokens = probs @ token_counts - np.array([0, token_counts.max()])
    feasible_tokens = np.clip(required_tokens, 0, available_tokens)
    errors = np.abs(required_tokens - feasible_tokens)
    outcome = (
        errors.argmin() if errors.any() else int(rng.random() < probs[is_largest][0])
    )
    if feasible_tokens[outcome] < expected_tokens:
        probs = probs * feasible_tokens[outcome] / expected_tokens
    elif feasible_tokens[outcome] > expected_tokens:
        probs = 1 - (1 - probs) * (available_tokens - feasible_tokens[outcome]) / (
            available_tokens - expected_tokens
        )
    return np.where(is_largest, outcome, probs)


def _fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row randomly forward or backward to the unit cube's boundary, preserving its expected value."""
    with np.errstate(divide="ignore"):
        magnitudes = np.abs(directions)
        max_forward = (np.where(directions > 0, 1 - probs, probs) / magnitudes).min(
            axis=1
        )
        max_backward = (np.where(directions > 0, probs, 1 - probs) / magnitudes).min(
            axis=1
        )
    step_sizes = np.where(
        rng.random(len(probs)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    updated_probs = probs + step_sizes[:, None] * directions
    return np.where(
        updated_probs < _DECISION_TOLERANCE,
        0,
        np.where(updated_probs > 1 - _DECISION_TOLERANCE, 1, updated_probs),
    )
