"""Forecasts of intermittent demand: Croston's method and three variants."""

from __future__ import annotations

import numpy as np

VERSIONS = ("classic", "optimized", "sba", "tsb")
FACTORS = np.arange(10, 31) / 100


def smoothed(values: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Last level of the values under every factor, and the squared one-step errors."""
    level, squares = np.full(len(factors), values[0], float), np.zeros(len(factors))
    for v in values[1:]:
        squares += (v - level) ** 2
        level = level + factors * (v - level)
    return level, squares


def _best(values: np.ndarray) -> float:
    """Level under the factor with the least errors; the smallest factor wins a tie."""
    level, squares = smoothed(values, FACTORS)
    return level[np.flatnonzero(squares <= squares.min() + 1e-9)[0]]


def intermittent_forecasts(y: np.ndarray, factor: float = 0.1) -> dict[str, float]:
    """One flat forecast for each of ``VERSIONS``; 0 for a series without demand.

    Croston's method smooths the sizes of the demands and the days between them apart;
    ``optimized`` searches a factor for each, ``sba`` corrects the bias, and ``tsb`` smooths
    the chance of a demand on every day instead, so it reacts when demand ends."""
    at = np.flatnonzero(y)
    if not len(at):
        return dict.fromkeys(VERSIONS, 0.0)
    sizes, gaps = y[at], np.diff(at, prepend=-1).astype(float)
    one = np.array([factor])
    size, gap = smoothed(sizes, one)[0][0], smoothed(gaps, one)[0][0]
    chance = smoothed((y != 0).astype(float), one)[0][0]
    return {"classic": size / gap, "optimized": _best(sizes) / _best(gaps), "sba": (1 - factor / 2) * size / gap, "tsb": size * chance}


def compare_versions(y: np.ndarray, held_out: int = 7) -> list[tuple[str, float, float | None, bool]]:
    """For each version its forecast, its error over the last ``held_out`` days when it only
    knows the earlier ones (None without earlier days), and whether it is the best."""
    made = intermittent_forecasts(y)
    errors = dict.fromkeys(VERSIONS)
    if len(y) > held_out:
        earlier = intermittent_forecasts(y[:-held_out])
        errors = {v: float(np.sqrt(np.mean((y[-held_out:] - earlier[v]) ** 2))) for v in VERSIONS}
    best = min(VERSIONS, key=lambda v: round(errors[v] or 0.0, 6))
    return [(v, float(made[v]), errors[v], v == best) for v in VERSIONS]
