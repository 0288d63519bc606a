"""Group-sequential boundaries: how far apart two groups must be to stop a test early.

Looking at a test every day and stopping at the first significant result raises false alarms
far above the chosen level.  Alpha spending allots to each look a part of the level that
grows with the information gathered so far; the boundary of a look is set so that a test
without a difference crosses it there for the first time with just that probability.

Under no difference, z times the square root of information is a Brownian motion.  Its
density among tests not stopped yet is carried from look to look by numerical integration.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# workers need no installed copy of the package
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

LEVEL_Z = 1.959964  # two-sided 5%
FAR = 9.0  # standard deviations beyond which a normal density is negligible
NODES, WEIGHTS = np.polynomial.legendre.leggauss(16)


def spent_alpha(information: float) -> float:
    """False alarms allowed until a share of all information is there."""
    return math.erfc(LEVEL_Z / math.sqrt(2 * information)) if information > 0 else 0.0


def _grid(limit: float, width: float) -> tuple[np.ndarray, np.ndarray]:
    """Integration nodes and weights between ``-limit`` and ``limit``, in panels of ``width`` at most."""
    panels = max(1, math.ceil(2 * limit / width))
    half = limit / panels
    middles = -limit + half * (2 * np.arange(panels) + 1)
    return (middles[:, None] + half * NODES).ravel(), np.tile(half * WEIGHTS, panels)


def _upper_tail(x: np.ndarray) -> np.ndarray:
    return np.array([math.erfc(v) for v in x / math.sqrt(2)]) / 2


def _spread(places: np.ndarray, mass: np.ndarray, sd: float, targets: np.ndarray) -> np.ndarray:
    """Density at ``targets`` (sorted) after a normal step from the (sorted) places."""
    density = np.empty(len(targets))
    for start in range(0, len(targets), 256):
        to = targets[start : start + 256]
        near = slice(*np.searchsorted(places, [to[0] - FAR * sd, to[-1] + FAR * sd]))
        steps = (to[:, None] - places[near]) / sd
        density[start : start + 256] = np.exp(-steps * steps / 2) @ mass[near] / (sd * math.sqrt(2 * math.pi))
    return density


def stopping_boundaries(information: Sequence[float]) -> list[float]:
    """Boundary for |z| at each look, given the growing shares of information at the looks."""
    found: list[float] = []
    places, mass, before, limit = np.zeros(1), np.ones(1), 0.0, 0.0
    for look, share in enumerate(information):
        sd = math.sqrt(share - before)
        allowed = spent_alpha(share) - spent_alpha(before if found else 0.0)
        low, high = 0.0, limit + 40 * sd
        for _ in range(200):
            middle = (low + high) / 2
            if not low < middle < high:
                break
            near = places > middle - 40 * sd
            crossing = 2 * float(mass[near] @ _upper_tail((middle - places[near]) / sd))
            low, high = (middle, high) if crossing > allowed else (low, middle)
        limit = (low + high) / 2
        found.append(limit / math.sqrt(share))
        if look + 1 < len(information):
            nodes, weights = _grid(limit, 3 * min(sd, math.sqrt(information[look + 1] - share)))
            places, mass, before = nodes, weights * _spread(places, mass, sd, nodes), share
    return found


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def stopping_boundaries_udf(information: pd.Series) -> pd.Series:
    """Boundaries of all looks of a test; one row per test."""
    return information.map(stopping_boundaries)
