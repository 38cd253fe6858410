"""Many-series time-series operators.

Shaping (spines, gap filling, resampling, folds, scaling, covariates) is Spark SQL. A
series holds at most one row per period, so a window or a grouped function over one
series is bounded by the length of the calendar, not by the size of the table; the
number of series is what grows, and that is what Spark spreads over tasks.

Model fitting runs per series in ``applyInPandas`` with small NumPy kernels of the
published methods (simple and Holt exponential smoothing, Theta, Croston and its
variants, naive and seasonal naive, moving average).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# --------------------------------------------------------------------------- shaping

def daily_panel(df: DataFrame, series: str, date: str, value: str, users: str | None = None) -> DataFrame:
    """Gap-filled daily panel ``(unique_id, ds, y[, users])``.

    y is the day's maximum non-NULL value (0 when every value is NULL or the day is
    missing); ``users`` counts distinct non-NULL users (0 on missing days). Each series
    runs from its own first date to the global last date.
    """
    aggs = [F.max(value).alias("y")]
    if users:
        aggs.append(F.countDistinct(users).alias("users"))
    daily = df.groupBy(F.col(series).alias("unique_id"), F.col(date).alias("ds")).agg(*aggs)
    last = df.agg(F.max(date)).first()[0]
    spine = (
        daily.groupBy("unique_id").agg(F.min("ds").alias("__first"))
        .select("unique_id", F.explode(F.sequence(F.col("__first"), F.lit(last))).alias("ds"))
    )
    out = spine.join(daily, ["unique_id", "ds"], "left").withColumn("y", F.coalesce(F.col("y"), F.lit(0.0)))
    if users:
        out = out.withColumn("users", F.coalesce(F.col("users"), F.lit(0)).cast("bigint"))
    return out


def period_end(ds: Column, grain: str) -> Column:
    """Sunday ending the week (a Sunday maps to itself) or the month's last day."""
    if grain == "week":
        return F.next_day(F.date_sub(ds, 1), "Sun")
    if grain == "month":
        return F.last_day(ds)
    if grain == "day":
        return ds
    raise ValueError(grain)


def resample(panel: DataFrame, grains: Sequence[str] = ("week", "month")) -> DataFrame:
    """Peak value, peak daily users and day count per series and period."""
    parts = []
    for g in grains:
        parts.append(
            panel.groupBy(F.lit(g).alias("grain"), "unique_id", period_end(F.col("ds"), g).alias("ds")).agg(
                F.max("y").alias("y"), F.max("users").cast("bigint").alias("users"), F.count(F.lit(1)).cast("int").alias("days")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecastable(periods: DataFrame, size: int, zero_pct: float, drop_digit_ids: bool = True) -> DataFrame:
    """Series with at least ``size`` periods, under ``zero_pct`` percent zeros, and
    (when scoped) without digits in their id."""
    stats = periods.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("__n"), F.avg((F.col("y") == 0).cast("double")).alias("__zero")
    )
    keep = (F.col("__n") >= size) & (F.col("__zero") < zero_pct / 100.0)
    if drop_digit_ids:
        keep = keep & ~F.col("unique_id").rlike("[0-9]")
    return periods.join(stats.where(keep).select("unique_id"), "unique_id", "left_semi")


def positions(panel: DataFrame) -> DataFrame:
    """1-based position ``t`` and series length ``n_rows`` (bounded per series by the calendar)."""
    w = Window.partitionBy("unique_id").orderBy("ds")
    return panel.withColumns(
        {"t": F.row_number().over(w), "n_rows": F.count(F.lit(1)).over(Window.partitionBy("unique_id"))}
    )


def rolling_origin_folds(panel: DataFrame, n_splits: int = 5, test_size: int = 2, min_length: int = 7) -> DataFrame:
    """Expanding train windows with consecutive test blocks at the end of each series.

    Fold f (1..n) tests positions T - (n + 1 - f) * s + 1 .. T - (n - f) * s and trains
    on every earlier position.
    """
    pos = positions(panel).where(F.col("n_rows") >= min_length)
    folds = pos.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_splits))))
    lo = F.col("n_rows") - (n_splits + 1 - F.col("fold")) * test_size + 1
    hi = F.col("n_rows") - (n_splits - F.col("fold")) * test_size
    role = F.when((F.col("t") >= lo) & (F.col("t") <= hi), "test").when(F.col("t") < lo, "train")
    return folds.withColumn("role", role).where(F.col("role").isNotNull())


def scale_series(panel: DataFrame) -> DataFrame:
    """Max-abs scaling and a constant shift per series, with the stored inverses."""
    w = Window.partitionBy("unique_id")
    m = F.max(F.abs("y")).over(w)
    shift = F.lit(10.0) + F.max((F.col("y") == 0).cast("double")).over(w)
    out = panel.withColumns({"max_abs": m, "shift": shift})
    return out.withColumns(
        {
            "y_scaled": F.when(F.col("max_abs") == 0, F.lit(0.0)).otherwise(F.col("y") / F.col("max_abs")),
            "y_shifted": F.col("y") + F.col("shift"),
        }
    )


def croston_classic(panel: DataFrame, alpha: float = 0.1, horizon: int = 7) -> DataFrame:
    """Classic Croston forecast z / p for the next ``horizon`` days of every series.

    Demand level z and interval p start at the first non-zero value and its 1-based
    position, and are smoothed over later non-zero values. The series' non-zero points
    (at most one per day) are folded in date order with ``aggregate``.
    """
    pos = positions(panel)
    nz = pos.where(F.col("y") != 0)
    demands = nz.groupBy("unique_id").agg(F.array_sort(F.collect_list(F.struct("t", "y"))).alias("__d"))
    ends = pos.groupBy("unique_id").agg(F.max("ds").alias("__last"))
    init = F.struct(
        F.lit(None).cast("double").alias("z"), F.lit(None).cast("double").alias("p"), F.lit(None).cast("int").alias("prev")
    )

    def step(acc, x):
        first = acc["z"].isNull()
        q = (x["t"] - acc["prev"]).cast("double")
        return F.struct(
            F.when(first, x["y"]).otherwise(acc["z"] + alpha * (x["y"] - acc["z"])).alias("z"),
            F.when(first, x["t"].cast("double")).otherwise(acc["p"] + alpha * (q - acc["p"])).alias("p"),
            x["t"].alias("prev"),
        )

    state = demands.select("unique_id", F.aggregate("__d", init, step).alias("s"))
    out = ends.join(state, "unique_id", "left").withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return out.select(
        "unique_id",
        F.date_add(F.col("__last"), F.col("h")).alias("ds"),
        F.coalesce(F.col("s.z") / F.col("s.p"), F.lit(0.0)).alias("forecast"),
    )


def naive_holdout_errors(panel: DataFrame, horizon: int = 7) -> DataFrame:
    """MAPE, sMAPE and MASE of a last-value forecast over the last ``horizon`` rows.

    A metric is NULL when any of its denominators is 0 (MASE also when the earlier
    part has no one-step change).
    """
    pos = positions(panel).where(F.col("n_rows") >= horizon + 1)
    cut = F.col("n_rows") - horizon
    w = Window.partitionBy("unique_id").orderBy("t")
    pos = pos.withColumn("__diff", F.abs(F.col("y") - F.lag("y").over(w)))
    fc = pos.where(F.col("t") == cut).select("unique_id", F.col("y").alias("__f"))
    scale = pos.where((F.col("t") <= cut) & (F.col("t") >= 2)).groupBy("unique_id").agg(F.avg("__diff").alias("__scale"))
    act = pos.where(F.col("t") > cut).join(fc, "unique_id")
    err = F.abs(F.col("y") - F.col("__f"))
    agg = act.groupBy("unique_id").agg(
        F.avg(F.try_divide(err, F.abs("y")) * 100).alias("__mape"),
        F.count_if(F.abs("y") == 0).alias("__zero_a"),
        F.avg(F.try_divide(200 * err, F.abs("y") + F.abs("__f"))).alias("__smape"),
        F.count_if(F.abs("y") + F.abs("__f") == 0).alias("__zero_s"),
        F.avg(err).alias("__mae"),
    ).join(scale, "unique_id", "left")
    return agg.select(
        "unique_id",
        F.when(F.col("__zero_a") == 0, F.col("__mape")).alias("mape"),
        F.when(F.col("__zero_s") == 0, F.col("__smape")).alias("smape"),
        F.when(F.col("__scale") > 0, F.col("__mae") / F.col("__scale")).alias("mase"),
    )


def covariates(panel: DataFrame, lags: Sequence[int] = (1, 2, 3), index: DataFrame | None = None) -> DataFrame:
    """Year, month, series index and lagged targets per row."""
    w = Window.partitionBy("unique_id").orderBy("ds")
    out = panel.withColumns({"year": F.year("ds"), "month": F.month("ds")})
    out = out.withColumns({f"lag_{k}": F.lag("y", k).over(w) for k in lags})
    if index is not None:
        out = out.join(index, "unique_id", "left")
    return out


def boxcox_lambda_grid(step: float = 0.1, lo: float = -1.0, hi: float = 2.0) -> list[float]:
    n = int(round((hi - lo) / step))
    return [round(lo + i * step, 10) for i in range(n + 1)]


def guerrero_boxcox(panel: DataFrame, period: int = 2, grid: Sequence[float] | None = None) -> DataFrame:
    """Box-Cox transform per series with Guerrero's lambda, and its inverse.

    Values are shifted to be positive (the constant shift of ``scale_series``). The
    series is cut into blocks of ``period``; for each lambda, the coefficient of
    variation of ``sd_block / mean_block ** (1 - lambda)`` is computed and the lambda
    with the smallest one is kept (ties to the smaller lambda). The lambda grid is a
    literal array exploded per block, so nothing is cross-joined.
    """
    grid = list(grid or boxcox_lambda_grid())
    scaled = scale_series(panel)
    pos = positions(scaled).withColumn("__block", F.floor((F.col("t") - 1) / period))
    blocks = pos.groupBy("unique_id", "__block").agg(
        F.avg("y_shifted").alias("__m"), F.stddev_samp("y_shifted").alias("__s"), F.count(F.lit(1)).alias("__n")
    ).where(F.col("__n") == period)
    per_lambda = blocks.withColumn("lam", F.explode(F.array(*[F.lit(float(g)) for g in grid])))
    ratio = F.col("__s") / F.pow(F.col("__m"), 1 - F.col("lam"))
    cv = per_lambda.groupBy("unique_id", "lam").agg((F.stddev_samp(ratio) / F.avg(ratio)).alias("__cv"))
    best = cv.where(F.col("__cv").isNotNull()).groupBy("unique_id").agg(
        F.min_by(F.col("lam"), F.struct(F.col("__cv"), F.col("lam"))).alias("lambda")
    )
    out = scaled.join(best, "unique_id", "left").withColumn("lambda", F.coalesce(F.col("lambda"), F.lit(1.0)))
    x = F.col("y_shifted")
    lam = F.col("lambda")
    bc = F.when(F.abs(lam) < 1e-12, F.log(x)).otherwise((F.pow(x, lam) - 1) / lam)
    out = out.withColumn("y_boxcox", bc)
    inv = F.when(F.abs(lam) < 1e-12, F.exp(F.col("y_boxcox"))).otherwise(F.pow(lam * F.col("y_boxcox") + 1, 1 / lam))
    return out.withColumn("y_restored", inv - F.col("shift"))

# --------------------------------------------------------------------------- numpy kernels

def _ses(y: np.ndarray, alpha: float) -> float:
    level = y[0]
    for v in y[1:]:
        level = level + alpha * (v - level)
    return level


def _holt(y: np.ndarray, alpha: float, beta: float) -> tuple[float, float]:
    level, trend = y[0], (y[1] - y[0]) if len(y) > 1 else 0.0
    for v in y[1:]:
        prev = level
        level = alpha * v + (1 - alpha) * (level + trend)
        trend = beta * (level - prev) + (1 - beta) * trend
    return level, trend


def forecast_kernel(y: np.ndarray, model: str, params: dict, h: int) -> np.ndarray:
    """Point forecasts of ``h`` steps from history ``y`` (oldest first)."""
    n = len(y)
    if n == 0:
        return np.full(h, np.nan)
    if model == "naive":
        return np.full(h, y[-1])
    if model == "seasonal_naive":
        s = int(params["season"])
        if n < s:
            return np.full(h, y[-1])
        last = y[-s:]
        return np.array([last[i % s] for i in range(h)])
    if model == "moving_average":
        w = int(params["window"])
        return np.full(h, float(np.mean(y[-w:])))
    if model == "ses":
        return np.full(h, _ses(y, float(params["alpha"])))
    if model == "holt":
        level, trend = _holt(y, float(params["alpha"]), float(params["beta"]))
        return level + trend * np.arange(1, h + 1)
    if model == "theta":
        # Theta method: SES level plus half the slope of a linear trend (theta = 2 lines).
        alpha = float(params["alpha"])
        t = np.arange(n)
        slope = np.polyfit(t, y, 1)[0] if n > 1 else 0.0
        level = _ses(y, alpha)
        steps = np.arange(1, h + 1)
        drift = 0.5 * slope * (steps - 1 + 1.0 / alpha - ((1 - alpha) ** n) / alpha)
        return level + drift
    if model == "ces":
        # Complex exponential smoothing (non-seasonal state-space form): the level l and
        # the imaginary part c are smoothed with a0 and a1; forecasts run the states on.
        a0, a1 = float(params["a0"]), float(params["a1"])
        level, comp = y[0], y[0]
        for v in y[1:]:
            e = v - level
            level, comp = (level - (1 - a1) * comp + (a0 - a1) * e, level + (1 - a0) * comp + (a0 + a1) * e)
        out = []
        for _ in range(h):
            out.append(level)
            level, comp = level - (1 - a1) * comp, level + (1 - a0) * comp
        return np.array(out)
    if model == "arima":
        # ARIMA(p, d, 0) fitted by least squares on the d-times differenced series.
        p, d = int(params["p"]), int(params.get("d", 0))
        z = np.diff(y, n=d) if d else y.copy()
        if len(z) <= p + 1:
            return np.full(h, y[-1])
        X = np.column_stack([np.ones(len(z) - p)] + [z[p - k - 1:len(z) - k - 1] for k in range(p)])
        coef, *_ = np.linalg.lstsq(X, z[p:], rcond=None)
        hist = list(z)
        out = []
        for _ in range(h):
            nxt = coef[0] + sum(coef[k + 1] * hist[-k - 1] for k in range(p))
            hist.append(nxt)
            out.append(nxt)
        f = np.array(out)
        if d:
            f = y[-1] + np.cumsum(f) if d == 1 else f
        return f
    if model in ("croston", "sba", "tsb"):
        alpha = float(params["alpha"])
        nz = np.nonzero(y)[0]
        if len(nz) == 0:
            return np.zeros(h)
        if model == "tsb":
            beta = float(params.get("beta", alpha))
            z, p = y[nz[0]], 1.0
            for v in y[nz[0] + 1:]:
                p = p + beta * ((1.0 if v != 0 else 0.0) - p)
                if v != 0:
                    z = z + alpha * (v - z)
            return np.full(h, z * p)
        z, p, prev = y[nz[0]], float(nz[0] + 1), nz[0]
        for i in nz[1:]:
            z = z + alpha * (y[i] - z)
            p = p + alpha * ((i - prev) - p)
            prev = i
        f = z / p
        if model == "sba":
            f *= 1 - alpha / 2
        return np.full(h, f)
    raise ValueError(model)


def default_grid(season_lengths: Sequence[int] = (7, 14, 28)) -> list[tuple[str, dict]]:
    """Model configurations searched per series."""
    grid: list[tuple[str, dict]] = [("naive", {})]
    grid += [("seasonal_naive", {"season": s}) for s in season_lengths]
    grid += [("moving_average", {"window": w}) for w in (7, 28)]
    grid += [("ses", {"alpha": a}) for a in (0.1, 0.3, 0.5)]
    grid += [("holt", {"alpha": a, "beta": b}) for a in (0.2, 0.5) for b in (0.05, 0.2)]
    grid += [("theta", {"alpha": a}) for a in (0.2, 0.5)]
    grid += [("arima", {"p": p, "d": d}) for p in (1, 2) for d in (0, 1)]
    grid += [("ces", {"a0": a0, "a1": 1.0}) for a0 in (1.1, 1.4)]
    grid += [("croston", {"alpha": 0.1}), ("sba", {"alpha": 0.1}), ("tsb", {"alpha": 0.1, "beta": 0.1})]
    return grid


def smape(actual: np.ndarray, pred: np.ndarray) -> float:
    den = np.abs(actual) + np.abs(pred)
    if np.any(den == 0) or len(actual) == 0:
        return float("nan")
    return float(np.mean(200.0 * np.abs(actual - pred) / den))


def mae(actual: np.ndarray, pred: np.ndarray) -> float:
    return float(np.mean(np.abs(actual - pred))) if len(actual) else float("nan")


def cv_errors(y: np.ndarray, grid, h: int, folds: int) -> list[tuple[str, str, float, int]]:
    """Mean fold MAE per configuration over rolling origins; failed folds are counted."""
    rows = []
    for model, params in grid:
        errs, failed = [], 0
        for f in range(folds):
            end = len(y) - (folds - f) * h
            if end < 2:
                failed += 1
                continue
            try:
                pred = forecast_kernel(y[:end], model, params, h)
                e = mae(y[end:end + h], pred)
                if math.isnan(e):
                    failed += 1
                else:
                    errs.append(e)
            except (ValueError, FloatingPointError, np.linalg.LinAlgError):
                failed += 1
        mean = float(np.mean(errs)) if errs and failed == 0 else float("nan")
        rows.append((model, _params_text(params), mean, failed))
    return rows


def _params_text(params: dict) -> str:
    return ",".join(f"{k}={params[k]}" for k in sorted(params))


def parse_params(text: str) -> dict:
    if not text:
        return {}
    return {k: float(v) for k, v in (kv.split("=") for kv in text.split(","))}
