"""Laws of the additive forecast, accuracy on a planted series, and the backtest."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from roadlens.operators import forecasting
from roadlens.plans import forecast


def planted(days: int = 900, seed: int = 7) -> pd.DataFrame:
    # a made-up series: trend, a weekly pattern, a yearly wave, a holiday bump and noise
    rng = np.random.default_rng(seed)
    ds = pd.date_range("2019-01-01", periods=days, freq="D")
    d = np.arange(days)
    weekly = np.array([0, 1, 2, 3, 6, 9, 4])[ds.dayofweek]
    y = 40 + 0.01 * d + weekly + 5 * np.sin(2 * np.pi * d / 365.25) + rng.normal(0, 1.0, days)
    hol = [("Новий рік",) if (x.month == 1 and x.day == 1) else () for x in ds]
    y = y + np.array([15.0 if h else 0.0 for h in hol])
    return pd.DataFrame({"ds": ds.date, "y": y, "train": True, "holidays": [list(h) or None for h in hol]})


def test_planted_series_holdout_is_accurate():
    pdf = planted()
    pdf.loc[pdf.index[-30:], "train"] = False
    out = forecasting.fit_predict_frame(pdf)
    test = out.iloc[-30:]
    mae = np.mean(np.abs(pdf.y.iloc[-30:].to_numpy() - test.yhat.to_numpy()))
    assert mae < 2.0


def test_component_laws():
    pdf = planted(400)
    out = forecasting.fit_predict_frame(pdf)
    parts = out.trend + out.weekly + out.yearly + out.holidays
    assert np.allclose(parts, out.yhat)
    assert (out.yhat_lower <= out.yhat).all() and (out.yhat <= out.yhat_upper).all()
    assert np.allclose(out.weekly.iloc[:-7].to_numpy(), out.weekly.iloc[7:].to_numpy())
    no_holiday = pdf.holidays.isna().to_numpy()
    assert np.allclose(out.holidays.to_numpy()[no_holiday], 0.0)


def test_too_short_series_gives_no_rows():
    pdf = pd.DataFrame({"ds": [dt.date(2020, 1, 1)], "y": [3.0], "train": [True], "holidays": [None]})
    assert forecasting.fit_predict_frame(pdf).empty


def test_forecast_job_covers_future_dates(spark, small_dir):
    out = forecast.forecast_daily_accidents(spark, small_dir)
    dates = forecast.future_dates(spark, small_dir)
    assert out.select("ds").exceptAll(dates.select("ds")).isEmpty()
    assert dates.select("ds").exceptAll(out.select("ds")).isEmpty()
    with pytest.raises(ValueError):
        forecast.forecast_daily_accidents(spark, small_dir, periods=3)


def test_backtest_exact_parts(spark, small_dir):
    row = forecast.backtest_forecast(spark, small_dir).first()
    daily = forecast.daily_counts(spark, small_dir).toPandas()
    assert row.n_test == min(30, len(daily))
    assert abs(row.mean_daily - daily.y.mean()) < 1e-9
    assert abs(row.mae_pct_of_mean - 100 * row.mae / row.mean_daily) < 1e-9
    assert row.rmse >= row.mae


def test_district_forecasts_per_district(spark, small_dir):
    out = forecast.district_forecasts(spark, small_dir).toPandas()
    for _, grp in out.groupby("district"):
        assert np.allclose(grp.trend + grp.weekly + grp.yearly + grp.holidays, grp.yhat)
        assert (grp.yhat_lower <= grp.yhat_upper).all()


def test_band_holds_and_widens_with_distance(spark):
    frame = planted(1500)
    daily = spark.createDataFrame(frame[["ds", "y"]], "ds date, y double")
    holidays = spark.createDataFrame([], "ds date, holiday string")
    rows = forecast.band_coverage(daily, holidays).orderBy("from_day").collect()
    assert [(r.from_day, r.to_day) for r in rows] == [(1, 30), (31, 90), (91, 180), (181, 365)]
    cutoffs = (1499 - 365 - 730) // 90 + 1
    assert [r.n for r in rows] == [cutoffs * n for n in (30, 60, 90, 185)]
    widths = [r.mean_width for r in rows]
    assert widths == sorted(set(widths))
    assert 65 <= rows[0].inside_pct <= 95
    assert forecast.band_coverage(daily.where("ds < '2021-01-01'"), holidays).isEmpty()


def test_error_by_horizon(spark, small_dir):
    out = forecast.forecast_error_by_horizon(spark, small_dir).toPandas()
    assert set(out.horizon) <= set(range(1, 31))
    assert (out.rmse >= out.mae - 1e-9).all()
