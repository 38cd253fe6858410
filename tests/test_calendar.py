"""Week numbers at the edges of ten years, against Python's calendar."""

import datetime as dt

from emberlake.operators.dimdate import dim_date


def test_weeks_at_year_ends(spark):
    found = {r.date: r for r in dim_date(spark, dt.date(2018, 1, 1), dt.date(2029, 12, 31)).collect()}
    for year in range(2019, 2029):
        for back in range(-8, 9):
            day = dt.date(year, 1, 1) + dt.timedelta(days=back)
            iso, row = day.isocalendar(), found[day]
            assert row.work_week_label == f"{iso.year % 100:02}ww{iso.week}.{iso.weekday}"
            assert row.american_week_label == f"{day:%y}ww{int(day.strftime('%W'))}.{iso.weekday}"
            monday = day - dt.timedelta(days=day.weekday())
            first = next(y for y in (day.year + 1, day.year) if dt.date(y, 1, 1) <= monday + dt.timedelta(days=6))
            start = dt.date(first, 1, 1)
            start -= dt.timedelta(days=start.weekday())
            assert row.week_of_year_jan1 == (day - start).days // 7 + 1
