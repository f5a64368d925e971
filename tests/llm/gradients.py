from __future__ import annotations

import numpy as np
import pytest


def assert_gradients_match_numerical(weights: dict, loss_and_gradients) -> None:
    """Check each weight array's gradient against a float64 central finite difference along a random direction."""
    rng = np.random.default_rng(0)
    weights.update({name: value.astype(float) for name, value in weights.items()})
    for name, gradient in loss_and_gradients()[1].items():
        direction = rng.normal(size=gradient.shape) * (gradient != 0)
        original = weights[name]
        losses = []
        for step in (1e-6, -1e-6, 0):
            weights[name] = original + step * direction
            losses.append(loss_and_gradients()[0])
        assert gradient.any(), name
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
            (gradient * direction).sum(), rel=1e-4
        ), name
