"""An additive daily forecast model, fitted independently per series.

y(t) = trend(t) + weekly(t) + yearly(t) + holidays(t) + noise

* trend: piecewise linear; changepoints are spread evenly over the first 80%
  of the training rows, each adding a slope change;
* weekly and yearly: Fourier series with periods 7 and 365.25 days, in
  absolute days, so the weekly part repeats exactly every seven days;
* holidays: one additive effect per holiday name seen in training;
* the fit is a penalised least-squares (Gaussian prior) solve: changepoint
  slope changes get a tight prior, seasons and holidays a loose one; the
  noise variance from a first pass sets the penalty of the second;
* the band is yhat +- z * spread, z being the normal quantile of the band (80%
  by default). The spread is that of the training residuals, and past the
  training rows it grows with what further slope changes could do.

The model is small numpy work over one series at a time. Series are bounded
by the calendar (one row per day), not by the number of reports, and Spark
runs one group per series with ``applyInPandas``, so many series (districts,
backtest cut-offs) are fitted in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd

WEEKLY_PERIOD = 7.0
YEARLY_PERIOD = 365.25
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_SCALE = 0.05
SEASON_SCALE = 10.0
HOLIDAY_SCALE = 10.0
BAND = 0.8

COMPONENTS = ("trend", "weekly", "yearly", "holidays")
OUTPUT_COLUMNS = ("yhat", "yhat_lower", "yhat_upper", *COMPONENTS)


def epoch_days(ds: pd.Series) -> np.ndarray:
    """Whole days since 1970-01-01 of a date column (dates or timestamps)."""
    stamps = pd.to_datetime(ds)
    return ((stamps - pd.Timestamp("1970-01-01")) // pd.Timedelta(days=1)).to_numpy(dtype=np.int64)


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    k = np.arange(1, order + 1)
    angle = 2.0 * np.pi * np.outer(days.astype(float), k) / period
    return np.concatenate([np.sin(angle), np.cos(angle)], axis=1)


def _holiday_lists(values) -> list[tuple[str, ...]]:
    out = []
    for v in values:
        if v is None or (isinstance(v, float) and np.isnan(v)):
            out.append(())
        else:
            out.append(tuple(v))
    return out


@dataclass
class Fitted:
    d0: int
    span: float
    changepoints: np.ndarray
    names: tuple[str, ...]
    beta: np.ndarray
    groups: dict[str, slice]
    y_scale: float
    sigma: float

    def design(self, days: np.ndarray, holidays: list[tuple[str, ...]]) -> np.ndarray:
        t = (days - self.d0) / self.span
        trend = [np.ones_like(t), t] + [np.maximum(t - c, 0.0) for c in self.changepoints]
        hol = np.zeros((len(days), len(self.names)))
        index = {n: i for i, n in enumerate(self.names)}
        for row, names in enumerate(holidays):
            for n in names:
                j = index.get(n)
                if j is not None:
                    hol[row, j] = 1.0
        return np.concatenate(
            [np.stack(trend, axis=1), _fourier(days, WEEKLY_PERIOD, WEEKLY_ORDER),
             _fourier(days, YEARLY_PERIOD, YEARLY_ORDER), hol], axis=1)

    def predict(self, days: np.ndarray, holidays: list[tuple[str, ...]], band: float = BAND) -> dict[str, np.ndarray]:
        x = self.design(days, holidays)
        parts = {name: x[:, s] @ self.beta[s] * self.y_scale for name, s in self.groups.items()}
        yhat = parts["trend"] + parts["weekly"] + parts["yearly"] + parts["holidays"]
        reach = NormalDist().inv_cdf(0.5 + band / 2.0) * np.sqrt(self.sigma ** 2 + self.trend_variance(days))
        return {"yhat": yhat, "yhat_lower": yhat - reach, "yhat_upper": yhat + reach, **parts}

    def trend_variance(self, days: np.ndarray) -> np.ndarray:
        """How far the trend may have turned away by each day past the training rows.

        Slope changes are taken to go on as often and as strongly as they were:
        n per history length, Laplace distributed with scale b. A change at u
        moves the trend at h by its size times (h - u), which adds up to
        2 n b^2 h^3 / 3.
        """
        ahead = np.maximum((days - self.d0) / self.span - 1.0, 0.0)
        n = len(self.changepoints)
        scale = float(np.mean(np.abs(self.beta[2 : 2 + n]))) * self.y_scale if n else 0.0
        return 2.0 * n * scale ** 2 * ahead ** 3 / 3.0


def _solve(x: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    gram = x.T @ x + np.diag(penalty)
    return np.linalg.lstsq(gram, x.T @ y, rcond=None)[0]


def fit(days: np.ndarray, y: np.ndarray, holidays: list[tuple[str, ...]]) -> Fitted:
    """Fit the model on observed rows (days need not be contiguous)."""
    if len(days) < 2:
        raise ValueError("a forecast needs at least two observed days")
    order = np.argsort(days, kind="stable")
    days, y = days[order], y[order].astype(float)
    holidays = [holidays[i] for i in order]
    d0, d1 = int(days[0]), int(days[-1])
    span = float(max(d1 - d0, 1))
    t = (days - d0) / span
    hist = int(np.floor(len(days) * CHANGEPOINT_RANGE))
    n_cp = max(0, min(N_CHANGEPOINTS, hist - 1))
    if n_cp > 0:
        idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
        changepoints = np.unique(t[idx])
    else:
        changepoints = np.array([])
    names = tuple(sorted({n for hs in holidays for n in hs}))
    n_trend = 2 + len(changepoints)
    n_week, n_year = 2 * WEEKLY_ORDER, 2 * YEARLY_ORDER
    groups = {
        "trend": slice(0, n_trend),
        "weekly": slice(n_trend, n_trend + n_week),
        "yearly": slice(n_trend + n_week, n_trend + n_week + n_year),
        "holidays": slice(n_trend + n_week + n_year, n_trend + n_week + n_year + len(names)),
    }
    y_scale = float(np.max(np.abs(y))) or 1.0
    model = Fitted(d0, span, changepoints, names, np.array([]), groups, y_scale, 0.0)
    x = model.design(days, holidays)
    ys = y / y_scale
    scales = np.empty(x.shape[1])
    scales[groups["trend"]] = CHANGEPOINT_SCALE
    scales[groups["weekly"]] = SEASON_SCALE
    scales[groups["yearly"]] = SEASON_SCALE
    scales[groups["holidays"]] = HOLIDAY_SCALE
    free = np.zeros(x.shape[1], dtype=bool)
    free[:2] = True  # intercept and base slope are not penalised
    first = _solve(x, ys, np.where(free, 1e-9, 1e-3))
    noise = max(float(np.mean((ys - x @ first) ** 2)), 1e-6)
    penalty = np.where(free, 1e-9, noise / scales ** 2)
    model.beta = _solve(x, ys, penalty)
    resid = y - (x @ model.beta) * y_scale
    model.sigma = float(np.sqrt(np.mean(resid ** 2)))
    return model


def fit_predict_frame(pdf: pd.DataFrame, keys: tuple[str, ...] = (), band: float = BAND) -> pd.DataFrame:
    """Fit on rows with ``train`` true and a value ``y``, predict every row.

    ``pdf``: keys, ds, y (null where unknown), train (bool), holidays (names or null).
    Returns keys, ds and the model outputs. A series with fewer than two
    training rows yields no rows.
    """
    if pdf.empty:
        return pd.DataFrame(columns=[*keys, "ds", *OUTPUT_COLUMNS])
    days = epoch_days(pdf["ds"])
    holidays = _holiday_lists(pdf["holidays"])
    mask = pdf["train"].to_numpy(dtype=bool) & pdf["y"].notna().to_numpy()
    if mask.sum() < 2:
        return pd.DataFrame(columns=[*keys, "ds", *OUTPUT_COLUMNS])
    model = fit(days[mask], pdf["y"].to_numpy(dtype=float)[mask], [h for h, m in zip(holidays, mask) if m])
    pred = model.predict(days, holidays, band)
    out = pdf[[*keys, "ds"]].reset_index(drop=True).copy()
    for name in OUTPUT_COLUMNS:
        out[name] = pred[name]
    return out
