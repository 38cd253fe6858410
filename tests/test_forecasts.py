"""Seasonal and intermittent forecasts: their laws, and plain loops over one value at a time."""

import math

import numpy as np
import pytest

from emberlake.operators import intermittent, seasonal
from emberlake.plans import usage


@pytest.mark.parametrize("model", seasonal.MODELS)
@pytest.mark.parametrize("week", [[5, 9, 7, 3, 8, 0, 0], [0, 0, 0, 0, 0, 0, 40], [1, 2, 3, 4, 5, 6, 7.5], [4] * 7])
def test_repeated_weeks_go_on(model, week):
    for extra in (0, 3):
        y = np.array((week * 25)[: 140 + extra], float)
        season, found = seasonal.seasonal_forecast(y, model, 90)
        assert np.abs(found - np.array((week * 40)[len(y): len(y) + 90])).max() <= 0.05 * max(week)
        assert season == (3 if len(set(week)) == 1 else 7)


@pytest.mark.parametrize("model", seasonal.MODELS)
def test_short_empty_and_noisy_series(model):
    assert seasonal.seasonal_forecast(np.array([3.0, 5.0]), model, 4)[1].tolist() == [5.0] * 4
    for n in (7, 12, 16, 40, 200):
        assert not seasonal.seasonal_forecast(np.zeros(n), model, 90)[1].any()
    rng = np.random.default_rng(10)
    wave = 20 + 8 * np.sin(2 * np.pi * np.arange(490) / 7)
    y = wave + rng.normal(size=490)
    season, found = seasonal.seasonal_forecast(y[:400], model, 90)
    assert season % 7 == 0 and np.abs(found - wave[400:]).mean() < 2
    for n in range(7, 60, 4):
        season, found = seasonal.seasonal_forecast(y[:n], model, 90)
        assert np.isfinite(found).all() and found.max() < 100
        assert (season == 1) == (n - 10 < 6)


def plain_croston(y, a, b):
    z = p = last = None
    for t, v in enumerate(y, 1):
        if v and z is None:
            z, p, last = v, t, t
        elif v:
            z, p, last = z + a * (v - z), p + b * (t - last - p), t
    return (z, p) if z is not None else (0.0, 1.0)


def least(values):
    best = None
    for hundredths in range(10, 31):
        level, total = values[0], 0.0
        for v in values[1:]:
            total += (v - level) ** 2
            level += hundredths / 100 * (v - level)
        if best is None or total < best[0] - 1e-9:
            best = (total, hundredths / 100)
    return best[1]


def plain_versions(y):
    if not any(y):
        return {"classic": 0.0, "optimized": 0.0, "sba": 0.0, "tsb": 0.0}
    z, p = plain_croston(y, 0.1, 0.1)
    u = float(y[0] != 0)
    for v in y[1:]:
        u += 0.1 * ((v != 0) - u)
    days = [t for t, v in enumerate(y, 1) if v]
    a, b = least([v for v in y if v]), least([t - s for s, t in zip([0, *days], days)])
    best = plain_croston(y, a, b)
    return {"classic": z / p, "optimized": best[0] / best[1], "sba": 0.95 * z / p, "tsb": z * u}


def test_intermittent_versions_match_plain_loops():
    rng = np.random.default_rng(11)
    for n in (1, 5, 8, 30, 300):
        for share in (0, 0.1, 0.5, 1):
            y = rng.integers(1, 9, n) * (rng.random(n) < share).astype(float)
            found = {v: (f, e, b) for v, f, e, b in intermittent.compare_versions(y)}
            made = plain_versions(y.tolist())
            assert {v: f for v, (f, _, _) in found.items()} == pytest.approx(made)
            errors = {v: e for v, (_, e, _) in found.items()}
            if n < 8:
                assert set(errors.values()) == {None} and found["classic"][2]
            else:
                earlier = plain_versions(y[:-7].tolist())
                assert errors == pytest.approx({v: math.sqrt(sum((x - earlier[v]) ** 2 for x in y[-7:]) / 7) for v in made})
            assert sum(b for _, _, b in found.values()) == 1


def test_every_series_is_forecast(spark, small_root):
    series = {r.unique_id for r in usage.usage_daily_panel(spark, small_root).select("unique_id").distinct().collect()}
    rows = usage.usage_seasonal_forecast(spark, small_root).collect()
    assert len(rows) == len(series) * 3 * 90 == len({(r.unique_id, r.model, r.ds) for r in rows})
    assert all(math.isfinite(r.forecast) and r.forecast >= 0 for r in rows)
    assert {r.unique_id for r in usage.usage_intermittent_compare(spark, small_root).where("best").collect()} == series
