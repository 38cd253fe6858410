"""Seasonal forecasts of single series: smoothing, ARIMA and Theta.

Each forecaster takes a history, a season length (1: no season), the cut-offs at which it
should forecast, and a horizon; it returns one forecast for each cut-off, made from the
values before it only. Forms and parameters are chosen for each cut-off from the one-step
errors up to there, with a penalty for further parameters.
"""

from __future__ import annotations

import itertools

import numpy as np

SEASONS = (3, 7, 14, 21, 28)
DAMPING = 0.95


def _criterion(squares: np.ndarray, n: int, parameters, scale: float):
    """Akaike's criterion; errors below a billionth of the scale count as none."""
    return n * np.log(np.maximum(squares / n, 1e-18 * scale**2 + 1e-300)) + 2 * np.asarray(parameters)


def _indices(y: np.ndarray, season: int) -> np.ndarray:
    """Additive seasonal indices: mean distance from the moving average over a full season."""
    width = season + 1 - season % 2
    weights = np.ones(width)
    if season % 2 == 0:
        weights[[0, -1]] = 0.5
    rest = y[width // 2: len(y) - width // 2] - np.convolve(y, weights / season, "valid")
    phase = (np.arange(len(rest)) + width // 2) % season
    found = np.bincount(phase, rest, season) / np.maximum(np.bincount(phase, minlength=season), 1)
    return found - found.mean()


def smoothing(y: np.ndarray, season: int, cuts: list[int], horizon: int) -> list[np.ndarray]:
    """Exponential smoothing in state-space form, with or without a damped trend.

    All parameter sets run through the series together; the states at the cut-offs are kept."""
    grid = np.array(list(itertools.product((0.02, 0.1, 0.25, 0.5, 0.8), (0.0, 0.02, 0.1),
                                           (0.0, 0.05, 0.2, 0.5) if season > 1 else (0.0,))))
    alpha, beta, gamma = grid.T
    trend = beta > 0
    start = y[: 2 * season] if season > 1 else y[:1]
    level, slope = np.full(len(grid), start.mean()), np.zeros(len(grid))
    seasonal = np.tile((start.reshape(-1, season).mean(axis=0) - start.mean())[:, None], len(grid)) if season > 1 else np.zeros((1, len(grid)))
    squares, out, scale = np.zeros(len(grid)), {}, np.abs(y).max()
    for t in range(len(y) + 1):
        if t in cuts:
            best = int(np.argmin(_criterion(squares, max(t, 1), 1 + 2 * trend + (gamma > 0), scale)))
            steps = np.arange(1, horizon + 1)
            damped = np.cumsum(DAMPING**steps) * slope[best]
            out[t] = level[best] + damped + seasonal[(t + steps - 1) % season, best]
        if t < len(y):
            place = t % season
            expected = level + DAMPING * slope
            error = y[t] - expected - seasonal[place]
            squares += error**2
            level = expected + alpha * error
            slope = DAMPING * slope + beta * error
            seasonal[place] += gamma * error
    return [out[t] for t in cuts]


def _lagged(x: np.ndarray, lags: list[int], first: int) -> np.ndarray:
    return np.column_stack([x[first - k: len(x) - k] for k in lags]) if lags else np.zeros((len(x) - first, 0))


def _arima_once(y: np.ndarray, season: int, horizon: int) -> np.ndarray:
    """ARIMA(p, d, q) with a seasonal difference and a seasonal moving-average term.

    Coefficients come from two regressions: a long autoregression gives the innovations,
    and the second regression uses them as the moving-average terms."""
    scale, best = np.abs(y).max(), (np.inf, np.full(horizon, y[-1]))
    for d in (0, 1):
        w = y[season:] - y[:-season] if season > 1 else y
        if d and np.diff(w).std() >= w.std() / 2:
            continue  # no drifting level, so a further difference would only add noise
        w = np.diff(w) if d else w
        far = [season] if season > 1 else []
        lags = sorted({*range(1, max(1, min(8, len(w) // 6)) + 1), *far})
        first = max(2, *lags)
        if len(w) < 2 * first + 8:
            continue
        long = _lagged(w, lags, first)
        noise = np.zeros(len(w))
        noise[first:] = w[first:] - long @ np.linalg.lstsq(long, w[first:], rcond=None)[0]
        for p, q in ((0, 0), (1, 0), (0, 1), (1, 1), (2, 1)):
            own, moving = list(range(1, p + 1)), list(range(1, q + 1)) + far
            level = [np.ones(len(w) - first)] if not d and season == 1 else []
            x = np.column_stack([_lagged(w, own, first), _lagged(noise, moving, first), *level])
            c = np.linalg.lstsq(x, w[first:], rcond=None)[0] if x.shape[1] else np.zeros(0)
            if p and np.abs(np.roots([1, *-c[:p]])).max() > 0.98:
                continue
            score = _criterion(((w[first:] - x @ c) ** 2).sum(), len(w) - first, len(c) + d, scale)
            if score < best[0]:
                best = (score, _run_on(y, w, noise, season, d, own, moving, c, horizon))
    return best[1]


def _run_on(y, w, noise, season, d, own, moving, c, horizon) -> np.ndarray:
    """Forecast the differenced series, then add the differences up again."""
    w, noise, y = list(w), list(noise), list(y)
    changes = [b - a for a, b in zip(y, y[season:])] if season > 1 else list(y)
    for _ in range(horizon):
        terms = [w[-k] for k in own] + [noise[-k] for k in moving] + [1.0]
        w.append(sum(a * b for a, b in zip(c, terms)))
        noise.append(0.0)
        changes.append(changes[-1] + w[-1] if d else w[-1])
        y.append(y[-season] + changes[-1] if season > 1 else changes[-1])
    return np.array(y[-horizon:])


def arima(y: np.ndarray, season: int, cuts: list[int], horizon: int) -> list[np.ndarray]:
    return [_arima_once(y[:t], season, horizon) for t in cuts]


def theta(y: np.ndarray, season: int, cuts: list[int], horizon: int) -> list[np.ndarray]:
    """The Theta method on the series without its season: smoothing plus half the slope of
    its trend line, or no slope if that fits better."""
    alpha, ends = np.array([0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9]), np.array(cuts)
    indices, rest, drift = [], np.zeros((len(cuts), max(cuts))), np.zeros((len(cuts), 2, 1))
    for i, t in enumerate(cuts):
        indices.append(_indices(y[:t], season) if season > 1 else np.zeros(1))
        rest[i, :t] = y[:t] - indices[i][np.arange(t) % season]
        drift[i, 1] = np.polyfit(np.arange(t), rest[i, :t], 1)[0] / 2 if t > 2 else 0.0
    # All cut-offs run through the series together; each stops at its own end.
    level, squares = np.tile(rest[:, :1, None], (1, 2, len(alpha))), np.zeros((len(cuts), 2, len(alpha)))
    for at in range(1, max(cuts)):
        live = slice(None) if at < ends.min() else ends > at
        error = rest[live, at, None, None] - level[live] - drift[live]
        squares[live] += error**2
        level[live] = level[live] + drift[live] + alpha * error
    out, steps = [], np.arange(1, horizon + 1)
    for i, t in enumerate(cuts):
        score = _criterion(squares[i], t, np.array([[1], [2]]), np.abs(y).max())
        line, a = np.unravel_index(np.argmin(score), score.shape)
        out.append(level[i, line, a] + drift[i, line, 0] * steps + indices[i][(t + steps - 1) % season])
    return out


MODELS = {"ets": smoothing, "arima": arima, "theta": theta}


def seasonal_forecast(y: np.ndarray, model: str, horizon: int, folds: int = 5, test_size: int = 2, least: int = 7) -> tuple[int, np.ndarray]:
    """The chosen season length and the forecast of one series, never below 0.

    Season lengths that fit twice into the first fold's history compete by their mean squared
    error over rolling-origin folds; the shortest wins a tie. Series shorter than ``least``
    repeat their last value."""
    n = len(y)
    if n < least:
        return 1, np.full(horizon, max(y[-1], 0.0))
    cuts = [n - test_size * k for k in range(folds, 0, -1)]
    errors = {}
    for season in (s for s in SEASONS if 2 * s <= cuts[0]):
        made = MODELS[model](y, season, cuts, test_size)
        errors[season] = np.mean([(y[t: t + test_size] - f) ** 2 for t, f in zip(cuts, made)])
    least_error = min(errors.values(), default=0.0) + 1e-12 * np.abs(y).max() ** 2
    season = min((s for s, e in errors.items() if e <= least_error), default=1)
    return season, np.maximum(MODELS[model](y, season, [n], horizon)[0], 0.0)
