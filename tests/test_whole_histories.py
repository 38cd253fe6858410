"""Jobs that use every ticket of a history and every series, however long or short."""

import datetime as dt
import os

from emberlake.plans import tickets, usage


def test_short_series_stay_in_the_ensemble(spark):
    first = dt.date(2024, 1, 1)
    rows = [(f"s{n}", first + dt.timedelta(days=i), float(i % 5 + 1)) for n in (1, 7, 12, 22, 40) for i in range(n)]
    found = usage.forecast_ensemble(spark.createDataFrame(rows, "unique_id string, ds date, y double"), horizon=7).collect()
    members = len(usage.ENSEMBLE_MEMBERS)
    for n in (1, 7, 12, 22, 40):
        own = [r for r in found if r.unique_id == f"s{n}"]
        assert len(own) == members and all((r.holdout_smape is None) == (r.stacked_smape is None) == (n <= 7) for r in own)
        assert all(r.stack_points == (14 if n == 40 else 0) for r in own)
        assert n == 40 or all(r.weight == 1 / members for r in own)
