"""Licence-usage forecasting jobs: the daily panel, weekly and monthly peaks, forecastable
series, folds, scaling, Box-Cox, Croston, naive hold-out errors, covariates, model
search per series, a published forecast report, a global model, stacked ensembles and
sample-path quantiles.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.operators import intermittent, seasonal
from emberlake.operators import timeseries as ts
from emberlake.operators.models import dealt_rows
from emberlake.operators.running import dense_sequence
from emberlake.session import new_work_dir, ship_library
from emberlake.sources import sinks
from emberlake.sources.tables import read_table

HORIZON = 7
REPORT_HORIZON = 90
FITS_PER_TASK = 20
Z80 = 1.2815515655446004  # standard normal quantile of 0.9 (two-sided 80% interval)


def usage(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_usage_daily")


def panel(spark: SparkSession, root: str) -> DataFrame:
    return ts.daily_panel(usage(spark, root), "feature_name", "usage_date", "feature_peak", "user_id")


def usage_daily_panel(spark: SparkSession, root: str) -> DataFrame:
    return panel(spark, root).select("unique_id", "ds", "y", "users")


USAGE_DAILY_PANEL_SQL = """
WITH d AS (SELECT feature_name AS unique_id, usage_date AS ds, max(feature_peak) AS y,
                  count(DISTINCT user_id) AS users FROM feature_usage_daily GROUP BY 1, 2),
f AS (SELECT unique_id, min(ds) AS first FROM d GROUP BY 1),
g AS (SELECT max(usage_date) AS last FROM feature_usage_daily),
s AS (SELECT unique_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS ds FROM f, g)
SELECT s.unique_id, s.ds, coalesce(d.y, 0.0) AS y, CAST(coalesce(d.users, 0) AS BIGINT) AS users
FROM s LEFT JOIN d ON s.unique_id = d.unique_id AND s.ds = d.ds
"""


def usage_weekly_peaks(spark: SparkSession, root: str) -> DataFrame:
    return ts.resample(panel(spark, root)).select("grain", "unique_id", "ds", "y", "users", "days")


USAGE_WEEKLY_PEAKS_SQL = f"""
WITH p AS ({USAGE_DAILY_PANEL_SQL}),
e AS (SELECT 'week' AS grain, unique_id, CAST(ds + CAST((7 - isodow(ds)) % 7 AS INTEGER) AS DATE) AS ds, y, users FROM p
      UNION ALL SELECT 'month', unique_id, CAST(last_day(ds) AS DATE), y, users FROM p)
SELECT grain, unique_id, ds, max(y) AS y, CAST(max(users) AS BIGINT) AS users, CAST(count(*) AS INTEGER) AS days
FROM e GROUP BY grain, unique_id, ds
"""


def forecast_panel(spark: SparkSession, root: str, grain: str = "month", size: int = 6, zero_pct: float = 70) -> DataFrame:
    periods = ts.resample(panel(spark, root), [grain]).select("unique_id", "ds", "y")
    return ts.forecastable(periods, size, zero_pct)


def usage_forecast_panel(spark: SparkSession, root: str) -> DataFrame:
    return forecast_panel(spark, root)


USAGE_FORECAST_PANEL_SQL = f"""
WITH w AS ({USAGE_WEEKLY_PEAKS_SQL}),
m AS (SELECT unique_id, ds, y FROM w WHERE grain = 'month'),
s AS (SELECT unique_id FROM m GROUP BY unique_id
      HAVING count(*) >= 6 AND avg(CASE WHEN y = 0 THEN 1.0 ELSE 0.0 END) < 0.7
         AND NOT regexp_matches(unique_id, '[0-9]'))
SELECT m.unique_id, m.ds, m.y FROM m JOIN s ON m.unique_id = s.unique_id
"""


def usage_rolling_folds(spark: SparkSession, root: str) -> DataFrame:
    return ts.rolling_origin_folds(panel(spark, root), 5, 2).select(
        "unique_id", F.col("fold").cast("int"), "ds", "role"
    )


USAGE_ROLLING_FOLDS_SQL = f"""
WITH p AS ({USAGE_DAILY_PANEL_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS t,
             count(*) OVER (PARTITION BY unique_id) AS tt FROM p),
f AS (SELECT o.*, CAST(r.range AS INTEGER) AS fold FROM o CROSS JOIN range(1, 6) r WHERE tt >= 7),
g AS (SELECT *, tt - (6 - fold) * 2 + 1 AS lo, tt - (5 - fold) * 2 AS hi FROM f)
SELECT unique_id, fold, ds, CASE WHEN t >= lo AND t <= hi THEN 'test' ELSE 'train' END AS role
FROM g WHERE t <= hi
"""


def usage_series_scaling(spark: SparkSession, root: str) -> DataFrame:
    return ts.scale_series(panel(spark, root)).select("unique_id", "ds", "y_scaled", "y_shifted", "max_abs", "shift")


USAGE_SERIES_SCALING_SQL = f"""
WITH p AS ({USAGE_DAILY_PANEL_SQL}),
s AS (SELECT *, max(abs(y)) OVER (PARTITION BY unique_id) AS max_abs,
             10.0 + max(CASE WHEN y = 0 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY unique_id) AS shift FROM p)
SELECT unique_id, ds, CASE WHEN max_abs = 0 THEN 0.0 ELSE y / max_abs END AS y_scaled, y + shift AS y_shifted,
       max_abs, shift FROM s
"""


def usage_croston_forecast(spark: SparkSession, root: str) -> DataFrame:
    return ts.croston_classic(panel(spark, root), 0.1, HORIZON)


USAGE_CROSTON_FORECAST_SQL = f"""
WITH p AS ({USAGE_DAILY_PANEL_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS t FROM p),
nz AS (SELECT unique_id, t, y, row_number() OVER (PARTITION BY unique_id ORDER BY t) AS j,
              t - lag(t) OVER (PARTITION BY unique_id ORDER BY t) AS q,
              count(*) OVER (PARTITION BY unique_id) AS k FROM o WHERE y <> 0),
zp AS (SELECT unique_id,
         sum(CASE WHEN j = 1 THEN power(0.9, k - 1) * y ELSE 0.1 * power(0.9, k - j) * y END) AS z,
         sum(CASE WHEN j = 1 THEN power(0.9, k - 1) * t ELSE 0.1 * power(0.9, k - j) * q END) AS pp
       FROM nz GROUP BY unique_id),
e AS (SELECT unique_id, max(ds) AS last FROM p GROUP BY unique_id)
SELECT e.unique_id, CAST(e.last + CAST(h.range AS INTEGER) AS DATE) AS ds, coalesce(zp.z / zp.pp, 0.0) AS forecast
FROM e CROSS JOIN range(1, 8) h LEFT JOIN zp ON e.unique_id = zp.unique_id
"""


def usage_naive_errors(spark: SparkSession, root: str) -> DataFrame:
    errors = ts.naive_holdout_errors(panel(spark, root), HORIZON)
    return errors


def naive_error_summary(errors: DataFrame) -> DataFrame:
    """Cross-series mean, median and undefined count per metric (NULLs ignored)."""
    parts = []
    for m in ("mape", "smape", "mase"):
        parts.append(
            errors.agg(
                F.lit(m).alias("metric"), F.avg(m).alias("mean"), F.median(m).alias("median"),
                F.count_if(F.col(m).isNull()).alias("undefined"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


USAGE_NAIVE_ERRORS_SQL = f"""
WITH p AS ({USAGE_DAILY_PANEL_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS t,
             count(*) OVER (PARTITION BY unique_id) AS tt,
             abs(y - lag(y) OVER (PARTITION BY unique_id ORDER BY ds)) AS d FROM p),
s AS (SELECT * FROM o WHERE tt >= 8),
f AS (SELECT unique_id, y AS fc FROM s WHERE t = tt - 7),
sc AS (SELECT unique_id, avg(d) AS scale FROM s WHERE t <= tt - 7 AND t >= 2 GROUP BY unique_id),
a AS (SELECT s.unique_id, s.y, f.fc FROM s JOIN f ON s.unique_id = f.unique_id WHERE s.t > s.tt - 7),
g AS (SELECT unique_id, avg(abs(y - fc) / abs(y) * 100) FILTER (WHERE y <> 0) AS mape,
             count(*) FILTER (WHERE y = 0) AS za,
             avg(200 * abs(y - fc) / (abs(y) + abs(fc))) FILTER (WHERE abs(y) + abs(fc) <> 0) AS smape,
             count(*) FILTER (WHERE abs(y) + abs(fc) = 0) AS zs, avg(abs(y - fc)) AS mae FROM a GROUP BY unique_id)
SELECT g.unique_id, CASE WHEN za = 0 THEN mape END AS mape, CASE WHEN zs = 0 THEN smape END AS smape,
       CASE WHEN sc.scale > 0 THEN mae / sc.scale END AS mase
FROM g LEFT JOIN sc ON g.unique_id = sc.unique_id
"""


def usage_series_covariates(spark: SparkSession, root: str) -> DataFrame:
    fp = forecast_panel(spark, root)
    ids = fp.select("unique_id").distinct()
    index = dense_sequence(ids, "__i", [F.col("unique_id")], F.substring("unique_id", 1, 1)).select(
        "unique_id", (F.col("__i") - 1).cast("int").alias("series_index")
    )
    out = ts.covariates(fp, (1, 2, 3), index)
    return out.select(
        "unique_id", "ds", F.col("year").cast("int"), F.col("month").cast("int"), "series_index", "lag_1", "lag_2", "lag_3"
    )


USAGE_SERIES_COVARIATES_SQL = f"""
WITH fp AS ({USAGE_FORECAST_PANEL_SQL}),
ix AS (SELECT unique_id, CAST(row_number() OVER (ORDER BY unique_id) - 1 AS INTEGER) AS series_index
       FROM (SELECT DISTINCT unique_id FROM fp))
SELECT fp.unique_id, fp.ds, CAST(year(fp.ds) AS INTEGER) AS year, CAST(month(fp.ds) AS INTEGER) AS month,
       ix.series_index,
       lag(fp.y, 1) OVER w AS lag_1, lag(fp.y, 2) OVER w AS lag_2, lag(fp.y, 3) OVER w AS lag_3
FROM fp JOIN ix ON fp.unique_id = ix.unique_id
WINDOW w AS (PARTITION BY fp.unique_id ORDER BY fp.ds)
"""


def usage_boxcox_transform(spark: SparkSession, root: str) -> DataFrame:
    out = ts.guerrero_boxcox(panel(spark, root), period=2)
    return out.select("unique_id", "ds", "y", "shift", "lambda", "y_boxcox", "y_restored")

# --------------------------------------------------------------------------- models per series

TUNE_SCHEMA = "unique_id string, model string, params string, cv_mae double, failed_folds int, rank int"


def _series_frame(pdf: pd.DataFrame) -> np.ndarray:
    return pdf.sort_values("ds")["y"].to_numpy(dtype=float)


def tune_models(panel_df: DataFrame, horizon: int = HORIZON, folds: int = 5) -> DataFrame:
    """Mean rolling-origin MAE of every configuration for every series.

    A configuration with a failed fold gets a NULL error and ranks last (a failed fit
    never breaks the mean). ``rank`` 1 is the series' best configuration, ties going to
    the earlier configuration in the grid.
    """
    ship_library(panel_df.sparkSession)
    grid = ts.default_grid()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = _series_frame(pdf)
        rows = ts.cv_errors(y, grid, horizon, folds)
        out = pd.DataFrame(rows, columns=["model", "params", "cv_mae", "failed_folds"])
        out["order"] = range(len(out))
        out["key"] = out["cv_mae"].fillna(np.inf)
        out = out.sort_values(["key", "order"])
        out["rank"] = range(1, len(out) + 1)
        out.insert(0, "unique_id", pdf["unique_id"].iloc[0])
        return out[["unique_id", "model", "params", "cv_mae", "failed_folds", "rank"]]

    return panel_df.select("unique_id", "ds", "y").groupBy("unique_id").applyInPandas(run, TUNE_SCHEMA)


def usage_forecast_tune(spark: SparkSession, root: str) -> DataFrame:
    return tune_models(panel(spark, root))


REPORT_SCHEMA = (
    "unique_id string, ds date, kind string, actual double, prediction double, lo80 double, hi80 double, "
    "abs_error double, month_end date, model string"
)


def forecast_report(panel_df: DataFrame, best: DataFrame, horizon: int = REPORT_HORIZON) -> DataFrame:
    """Backtest the chosen model on each series' last ``horizon`` points, refit on all
    points and forecast ``horizon`` more, with 80% bounds from the backtest residuals.

    Predictions are truncated to whole licences and clamped at 0.
    """
    ship_library(panel_df.sparkSession)
    chosen = best.where(F.col("rank") == 1).select("unique_id", "model", "params")
    joined = panel_df.select("unique_id", "ds", "y").join(chosen, "unique_id")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        y = pdf["y"].to_numpy(dtype=float)
        dates = pd.to_datetime(pdf["ds"]).dt.date.to_list()
        model, params = pdf["model"].iloc[0], ts.parse_params(pdf["params"].iloc[0])
        h = min(horizon, max(1, len(y) // 2))
        back = ts.forecast_kernel(y[:-h], model, params, h)
        resid = y[-h:] - back
        sd = float(np.std(resid)) if len(resid) > 1 else 0.0
        fut = ts.forecast_kernel(y, model, params, horizon)
        last = dates[-1]
        rows = []
        for d, a, p in zip(dates[-h:], y[-h:], back):
            rows.append((d, "backtest", a, p))
        for i, p in enumerate(fut, start=1):
            rows.append((last + dt.timedelta(days=i), "forecast", None, p))
        out = pd.DataFrame(rows, columns=["ds", "kind", "actual", "raw"])
        def clamp(v):
            return np.maximum(np.trunc(v), 0.0)

        out["prediction"] = clamp(out["raw"].to_numpy(dtype=float))
        out["lo80"] = clamp(out["raw"].to_numpy(dtype=float) - Z80 * sd)
        out["hi80"] = clamp(out["raw"].to_numpy(dtype=float) + Z80 * sd)
        out["abs_error"] = (out["actual"] - out["prediction"]).abs()
        out["month_end"] = (pd.to_datetime(out["ds"]) + pd.offsets.MonthEnd(0)).dt.date
        out["unique_id"] = pdf["unique_id"].iloc[0]
        out["model"] = model
        return out[["unique_id", "ds", "kind", "actual", "prediction", "lo80", "hi80", "abs_error", "month_end", "model"]]

    return joined.groupBy("unique_id").applyInPandas(run, REPORT_SCHEMA)


def usage_forecast_report(spark: SparkSession, root: str) -> DataFrame:
    p = panel(spark, root)
    report = forecast_report(p, tune_models(p))
    as_of = p.agg(F.max("ds")).first()[0]
    return sinks.write_run(report, new_work_dir(spark, "usage_forecast_report"), "usage_forecast", as_of)


def usage_global_forecast(spark: SparkSession, root: str, horizon: int = HORIZON) -> DataFrame:
    """One gradient-boosted model across all series on lagged targets and calendar
    covariates, forecasting every series ``horizon`` days ahead (direct strategy).

    Features for day d use only values at least ``horizon`` days older than d, so the
    same model scores the back-test window and the next ``horizon`` days.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    p = panel(spark, root).select("unique_id", "ds", "y")
    last = p.agg(F.max("ds")).first()[0]
    ids = p.select("unique_id").distinct()
    future = ids.select("unique_id", F.explode(F.sequence(F.lit(last + dt.timedelta(days=1)),
                                                          F.lit(last + dt.timedelta(days=horizon)))).alias("ds"))
    allrows = p.unionByName(future.withColumn("y", F.lit(None).cast("double")))
    w = Window.partitionBy("unique_id").orderBy("ds")
    lags = [horizon, horizon + 1, horizon + 7, 2 * horizon + 7]
    feats = allrows.withColumns({f"lag_{k}": F.lag("y", k).over(w) for k in lags})
    feats = feats.withColumn(
        "roll_mean", F.avg("y").over(w.rowsBetween(-(horizon + 6), -horizon))
    ).withColumns({"dow": F.dayofweek("ds").cast("double"), "month": F.month("ds").cast("double")})
    index = dense_sequence(ids, "series_index", [F.col("unique_id")], F.substring("unique_id", 1, 1))
    feats = feats.join(index, "unique_id").withColumn("series_index", F.col("series_index").cast("double"))
    cols = [f"lag_{k}" for k in lags] + ["roll_mean", "dow", "month", "series_index"]
    feats = feats.fillna(0.0, cols)
    cut = last - dt.timedelta(days=horizon)
    train = feats.where(F.col("y").isNotNull() & (F.col("ds") <= F.lit(cut)))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        GBTRegressor(labelCol="y", featuresCol="features", maxIter=20, maxDepth=4, seed=42),
    ])
    model = pipe.fit(dealt_rows(train.select("y", *cols)))
    scored = model.transform(feats.where(F.col("ds") > F.lit(cut)))
    return scored.select(
        "unique_id", "ds",
        F.when(F.col("ds") <= F.lit(last), "backtest").otherwise("forecast").alias("kind"),
        F.col("y").alias("actual"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction"),
    )


ENSEMBLE_SCHEMA = (
    "unique_id string, member string, weight double, holdout_smape double, stacked_smape double, stack_points int"
)
ENSEMBLE_MEMBERS = [("naive", {}), ("seasonal_naive", {"season": 7}), ("ses", {"alpha": 0.3}),
                    ("moving_average", {"window": 7}), ("theta", {"alpha": 0.3})]


def forecast_ensemble(panel_df: DataFrame, horizon: int = HORIZON, stack_points: int = 14) -> DataFrame:
    """Stack member forecasts by least squares on the last points before the hold-out.

    Members forecast the ``stack_points`` days before the hold-out one step at a
    time; weights fit those days by least squares; the stacked forecast of the
    hold-out (the last ``horizon`` days) is scored by sMAPE next to each member's.

    A series too short for that gets equal weights and 0 as ``stack_points``. Its errors
    are null if it has no point before the hold-out.
    """
    ship_library(panel_df.sparkSession)
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = _series_frame(pdf)
        uid = pdf["unique_id"].iloc[0]
        n = len(y)
        train_end = n - horizon
        used = stack_points if n >= horizon + stack_points + 2 else 0
        if used:
            start = train_end - stack_points
            X = np.array([[ts.forecast_kernel(y[:t], m, prm, 1)[0] for m, prm in ENSEMBLE_MEMBERS] for t in range(start, train_end)])
            weights, *_ = np.linalg.lstsq(X, y[start:train_end], rcond=None)
        else:
            weights = np.full(len(ENSEMBLE_MEMBERS), 1 / len(ENSEMBLE_MEMBERS))
        if train_end < 1:
            rows = [(uid, m, float(w), None, None, used) for (m, _), w in zip(ENSEMBLE_MEMBERS, weights)]
            return pd.DataFrame(rows, columns=ENSEMBLE_SCHEMA_COLUMNS).astype({"holdout_smape": float, "stacked_smape": float})
        hold = np.array([ts.forecast_kernel(y[:train_end], m, prm, horizon) for m, prm in ENSEMBLE_MEMBERS])
        stacked = weights @ hold
        actual = y[train_end:]
        st = ts.smape(actual, stacked)
        rows = [(uid, m, float(w), ts.smape(actual, hold[i]), st, used) for i, ((m, _), w) in enumerate(zip(ENSEMBLE_MEMBERS, weights))]
        return pd.DataFrame(rows, columns=ENSEMBLE_SCHEMA_COLUMNS)

    return panel_df.select("unique_id", "ds", "y").groupBy("unique_id").applyInPandas(run, ENSEMBLE_SCHEMA)


ENSEMBLE_SCHEMA_COLUMNS = [c.strip().split(" ")[0] for c in ENSEMBLE_SCHEMA.split(",")]


def usage_forecast_ensemble(spark: SparkSession, root: str) -> DataFrame:
    return forecast_ensemble(panel(spark, root))


PATH_SCHEMA = "unique_id string, ds date, path int, value double"


def sample_paths(panel_df: DataFrame, horizon: int = HORIZON, paths: int = 200, alpha: float = 0.3, seed: int = 42) -> DataFrame:
    """Simulated future paths per series: exponential smoothing plus bootstrapped
    one-step residuals, seeded by the series id so reruns repeat."""
    ship_library(panel_df.sparkSession)
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        y = pdf["y"].to_numpy(dtype=float)
        uid = pdf["unique_id"].iloc[0]
        last = pd.to_datetime(pdf["ds"]).dt.date.iloc[-1]
        level = y[0]
        resid = []
        for v in y[1:]:
            resid.append(v - level)
            level = level + alpha * (v - level)
        resid = np.array(resid) if resid else np.zeros(1)
        rng = np.random.default_rng(_stable_seed(seed, uid))
        rows = []
        for k in range(paths):
            lv = level
            for h in range(1, horizon + 1):
                v = lv + rng.choice(resid)
                rows.append((uid, last + dt.timedelta(days=h), k, float(v)))
                lv = lv + alpha * (v - lv)
        return pd.DataFrame(rows, columns=["unique_id", "ds", "path", "value"])

    return panel_df.select("unique_id", "ds", "y").groupBy("unique_id").applyInPandas(run, PATH_SCHEMA)


def _stable_seed(seed: int, key: str) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


def path_quantiles(paths_df: DataFrame, qs=(0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """Integer quantiles of sample paths per series and date (groups hold one value per path)."""
    names = {q: f"q{int(round(q * 100))}" for q in qs}
    return paths_df.groupBy("unique_id", "ds").agg(
        *[F.floor(F.percentile("value", q)).cast("int").alias(n) for q, n in names.items()]
    )


def usage_forecast_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return path_quantiles(sample_paths(panel(spark, root)))

# --------------------------------------------------------------------------- seasonal and intermittent models

def usage_seasonal_forecast(spark: SparkSession, root: str, horizon: int = REPORT_HORIZON) -> DataFrame:
    """Each series forecast by seasonal smoothing, seasonal ARIMA and seasonally adjusted
    Theta. A series has one value a day at most, so it fits one task; every series and model
    is a task's work of its own."""
    ship_library(spark)

    def run(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ds")
        season, found = seasonal.seasonal_forecast(rows["y"].to_numpy(float), key[1], horizon)
        days = pd.date_range(pd.Timestamp(rows["ds"].iloc[-1]) + pd.Timedelta(days=1), periods=horizon)
        return pd.DataFrame({"unique_id": key[0], "model": key[1], "ds": days.date, "season_length": season, "forecast": found})

    models = F.explode(F.array(*[F.lit(m) for m in seasonal.MODELS]))
    series = panel(spark, root).select("unique_id", "ds", "y", models.alias("model"))
    # Series are small but slow to fit. A fixed number of tasks keeps Spark from merging them by size.
    names = usage(spark, root).select("feature_name").distinct().count()
    tasks = max(spark.sparkContext.defaultParallelism, -(-names * len(seasonal.MODELS) // FITS_PER_TASK))
    series = series.repartition(tasks, "unique_id", "model")
    return series.groupBy("unique_id", "model").applyInPandas(
        run, "unique_id string, model string, ds date, season_length int, forecast double")


def usage_intermittent_compare(spark: SparkSession, root: str) -> DataFrame:
    """Four forecasts for irregular demand for every series, with their error on the last week."""
    ship_library(spark)

    def run(key, rows: pd.DataFrame) -> pd.DataFrame:
        found = intermittent.compare_versions(rows.sort_values("ds")["y"].to_numpy(float))
        return pd.DataFrame([(key[0], *r) for r in found], columns=["unique_id", "version", "forecast", "rmse", "best"])

    return panel(spark, root).select("unique_id", "ds", "y").groupBy("unique_id").applyInPandas(
        run, "unique_id string, version string, forecast double, rmse double, best boolean")
