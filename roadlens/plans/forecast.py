"""Daily accident series and their forecasts.

The series are built with Spark aggregations over every current report; the
additive model (``operators.forecasting``) is fitted per series inside
``applyInPandas`` groups. Each group holds one row per calendar day of one
series, so group size is bounded by the time span, not by the report volume.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.text import fill_unknown, one_spelling, strip_outer
from roadlens.operators import forecasting, series
from roadlens.plans.context import PARSED_REPORTS_CTE, Inputs
from roadlens.session import settle

DEFAULT_PERIODS = 30
PERIOD_RANGE = (7, 365)
HOLDOUT_DAYS = 30

_FORECAST_SCHEMA = "ds date, yhat double, yhat_lower double, yhat_upper double, trend double, weekly double, yearly double, holidays double"


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body


def _check_periods(periods: int) -> None:
    if not PERIOD_RANGE[0] <= periods <= PERIOD_RANGE[1]:
        raise ValueError(f"periods must be between {PERIOD_RANGE[0]} and {PERIOD_RANGE[1]}")


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports per parsed date; days without reports are absent."""
    return series.daily_counts(Inputs(spark, data_dir).parsed)


DAILY_COUNTS_CTE = PARSED_REPORTS_CTE + """,
daily_counts AS (SELECT ds, count(*) AS y FROM parsed_reports WHERE ds IS NOT NULL GROUP BY ds)"""

DAILY_COUNTS_SQL = _with(DAILY_COUNTS_CTE, "SELECT ds, y FROM daily_counts")


def daily_counts_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series with every calendar day between the first and last date, zeros filled in."""
    return series.fill_gaps(daily_counts(spark, data_dir))


DAILY_COUNTS_FILLED_SQL = _with(DAILY_COUNTS_CTE, """
SELECT CAST(g.ds AS DATE) AS ds, coalesce(d.y, 0) AS y
FROM (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS ds FROM daily_counts) g
LEFT JOIN daily_counts d ON d.ds = CAST(g.ds AS DATE)""")


def holdout_split(spark: SparkSession, data_dir: str, n: int = HOLDOUT_DAYS) -> DataFrame:
    """The ``n`` latest observed days are 'test', the rest 'train'."""
    return series.holdout_split(daily_counts(spark, data_dir), n)


HOLDOUT_SPLIT_SQL = _with(DAILY_COUNTS_CTE, """
SELECT ds, y, CASE WHEN row_number() OVER (ORDER BY ds DESC) <= 30 THEN 'test' ELSE 'train' END AS split FROM daily_counts""")


def future_dates(spark: SparkSession, data_dir: str, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """Every observed date plus ``periods`` calendar days after the last one."""
    _check_periods(periods)
    return series.future_dates(daily_counts(spark, data_dir), periods)


FUTURE_DATES_SQL = _with(DAILY_COUNTS_CTE, """
SELECT ds, false AS is_future FROM daily_counts
UNION ALL
SELECT CAST(unnest(generate_series(max(ds) + 1, max(ds) + 30, INTERVAL 1 DAY)) AS DATE), true FROM daily_counts""")


def holiday_features(spark: SparkSession, data_dir: str, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """Holiday names (trimmed, distinct, sorted) of each forecast date that has any."""
    inputs = Inputs(spark, data_dir)
    dates = series.future_dates(daily_counts(spark, data_dir), periods).select("ds")
    return dates.join(series.holiday_names(inputs.holidays), "ds").select("ds", "holidays")


_TRIM = r"regexp_replace(holiday, '^[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{feff}]+|[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{feff}]+$', '', 'g')"

HOLIDAY_FEATURES_SQL = _with(DAILY_COUNTS_CTE, """
, dates AS (
  SELECT ds FROM daily_counts
  UNION ALL
  SELECT CAST(unnest(generate_series(max(ds) + 1, max(ds) + 30, INTERVAL 1 DAY)) AS DATE) FROM daily_counts)
SELECT d.ds, list_sort(list_distinct(list(""" + _TRIM + """))) AS holidays
FROM dates d JOIN holiday_calendar h ON h.ds = d.ds GROUP BY d.ds""")


def model_rows(daily: DataFrame, holidays: DataFrame, train: str | None = None, keys: tuple[str, ...] = (),
               periods: int | None = DEFAULT_PERIODS) -> DataFrame:
    """Rows handed to the model: observed rows (with y) plus future dates, each with its holidays.

    ``train`` is a boolean column expression over ``daily`` marking training
    rows (all observed rows when None).
    """
    marked = daily.withColumn("train", F.expr(train) if train else F.lit(True))
    if periods:
        ahead = series.future_dates(daily, periods, keys).where("is_future").select(
            *keys, "ds", F.lit(None).cast("bigint").alias("y"), F.lit(False).alias("train"))
        marked = marked.select(*keys, "ds", "y", "train").unionByName(ahead)
    names = series.holiday_names(holidays)
    return marked.join(names, "ds", "left").select(*keys, "ds", F.col("y").cast("double").alias("y"), "train", "holidays")


def fit_and_predict(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Run the model once per series. Without keys the whole (calendar-bounded) series is one group."""
    schema = ", ".join([*(f"{k} {dict(rows.dtypes)[k]}" for k in keys), _FORECAST_SCHEMA])
    fn = partial(forecasting.fit_predict_frame, keys=keys)
    grouping = [F.col(k) for k in keys] if keys else [F.lit(0).alias("_series")]
    grouped = rows.groupBy(*grouping)
    return grouped.applyInPandas(lambda pdf: fn(pdf), schema)


def forecast_daily_accidents(spark: SparkSession, data_dir: str, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """Fitted values over the observed days and the forecast for the next ``periods`` days."""
    _check_periods(periods)
    inputs = Inputs(spark, data_dir)
    return fit_and_predict(model_rows(daily_counts(spark, data_dir), inputs.holidays, periods=periods))


def backtest_forecast(spark: SparkSession, data_dir: str, n: int = HOLDOUT_DAYS) -> DataFrame:
    """Fit on all but the last ``n`` observed days and score the forecast on them."""
    inputs = Inputs(spark, data_dir)
    daily = daily_counts(spark, data_dir).persist()
    split = series.holdout_split(daily, n)
    train_rows = split.agg(F.count_if(F.col("split") == "train").alias("n")).first()["n"]
    if train_rows < 2:
        daily.unpersist()
        raise ValueError("the backtest needs at least two training days")
    rows = model_rows(split.select("ds", "y", "split"), inputs.holidays, "split = 'train'", periods=None)
    pred = fit_and_predict(rows)
    tested = split.where(F.col("split") == "test").join(pred, "ds").select("y", "yhat")
    errors = tested.agg(
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"),
        F.sqrt(F.avg(F.pow(F.col("y") - F.col("yhat"), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("n_test"),
    ).withColumn("_k", F.lit(1))
    mean_daily = daily.agg(F.avg("y").alias("mean_daily")).withColumn("_k", F.lit(1))
    return errors.join(mean_daily, "_k").select(
        "mae", "rmse", "mean_daily",
        (F.lit(100.0) * F.col("mae") / F.col("mean_daily")).alias("mae_pct_of_mean"),
        F.col("n_test").cast("bigint").alias("n_test"),
    )


def district_daily_counts(inputs: Inputs) -> DataFrame:
    parsed = inputs.parsed.withColumn("district", fill_unknown(strip_outer(F.col("district"))))
    return series.daily_counts(parsed, ("district",))


def district_forecasts(spark: SparkSession, data_dir: str, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """One independent model per district; each district is forecast past its own last date."""
    _check_periods(periods)
    inputs = Inputs(spark, data_dir)
    daily = district_daily_counts(inputs)
    rows = model_rows(daily, inputs.holidays, keys=("district",), periods=periods)
    return fit_and_predict(rows, ("district",))


def reconcile(forecasts: DataFrame, part: str = "district", whole: str = "") -> DataFrame:
    """Move forecasts by as little as makes the parts add up to the whole on every day.

    ``forecasts``: the name of the series (``whole`` for their total), ds, base
    and variance. Least squares weighted by 1 / variance share the day's gap
    out by variance: series that are hard to foresee give way most. Adds ``yhat``.
    """
    day = Window.partitionBy("ds")  # one row per series
    is_whole = F.col(part) == whole
    gap = F.sum(F.when(is_whole, F.col("base")).otherwise(-F.col("base"))).over(day)
    share = gap * F.col("variance") / F.sum("variance").over(day)
    return forecasts.withColumn("yhat", F.when(is_whole, F.col("base") - share).otherwise(F.col("base") + share))


def consistent_forecasts(reports: DataFrame, holidays: DataFrame, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """Daily forecasts of the city (district '') and every district whose sums agree.

    ``reports``: ds and district of every report. All series run from the first to
    the last date of any, days without reports counting 0; with fewer than two days there are no rows.
    """
    dated = reports.where("ds is not null").withColumn("district", one_spelling(F.col("district")))
    counts = settle(series.daily_counts(dated, ("district",)), "district-counts")
    span = counts.agg(F.min("ds").alias("low"), F.max("ds").alias("high"))
    days = span.where("low is not null").select(F.explode(F.sequence("low", "high")).alias("ds"))  # the calendar, so it is small
    names = counts.select("district").distinct().unionByName(span.where("low is not null").select(F.lit("").alias("district")))
    city = counts.groupBy("ds").agg(F.sum("y").alias("y")).select(F.lit("").alias("district"), "ds", "y")
    daily = names.crossJoin(F.broadcast(days)).join(counts.unionByName(city), ["district", "ds"], "left")
    daily = settle(daily.select("district", "ds", F.coalesce("y", F.lit(0).cast("bigint")).alias("y")), "district-days")
    fitted = settle(fit_and_predict(model_rows(daily, holidays, keys=("district",), periods=periods), ("district",)), "district-forecasts")
    past = fitted.join(daily, ["district", "ds"]).groupBy("district").agg(F.greatest(F.avg(F.pow(F.col("y") - F.col("yhat"), 2)), F.lit(1e-6)).alias("variance"))
    ahead = fitted.join(daily, ["district", "ds"], "left_anti").select("district", "ds", F.col("yhat").alias("base"))
    return reconcile(ahead.join(past, "district").select("district", "ds", "base", "variance"))


def reconciled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecasts for the city and its districts that add up on every day."""
    inputs = Inputs(spark, data_dir)
    return consistent_forecasts(inputs.parsed.select("ds", "district"), inputs.holidays)


def band_coverage(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """How often counts fall inside the forecast's band, and how wide it is, by days ahead.

    ``daily`` has ds and y. The model is fitted at cut-offs 90 days apart, from
    two years after the first date to one year before the last, each forecasting
    a year. Returns from_day, to_day, n, inside_pct, mean_width; a history too
    short for a cut-off gives no rows.
    """
    span = daily.agg(F.date_add(F.min("ds"), 730).alias("first"), F.date_sub(F.max("ds"), 365).alias("last"))
    days = F.sequence("first", "last", F.expr("INTERVAL 90 DAYS"))
    cutoffs = span.select(F.explode(F.when(F.col("first") <= F.col("last"), days)).alias("cutoff"))
    seen = cutoffs.join(daily, F.col("ds") <= F.col("cutoff")).select("cutoff", "ds", "y")
    year = F.sequence(F.date_add("cutoff", 1), F.date_add("cutoff", 365), F.expr("INTERVAL 1 DAY"))
    ahead = cutoffs.select("cutoff", F.explode(year).alias("ds"), F.lit(None).cast("bigint").alias("y"))
    pred = fit_and_predict(model_rows(seen.unionByName(ahead), holidays, "ds <= cutoff", keys=("cutoff",), periods=None), ("cutoff",))
    distance = F.datediff("ds", "cutoff")
    ends = F.when(distance <= 30, F.array(F.lit(1), F.lit(30))).when(distance <= 90, F.array(F.lit(31), F.lit(90))).when(
        distance <= 180, F.array(F.lit(91), F.lit(180))).otherwise(F.array(F.lit(181), F.lit(365)))
    scored = pred.where(distance > 0).withColumn("ends", ends).join(daily.select("ds", "y"), "ds", "left")
    return scored.groupBy(F.col("ends")[0].alias("from_day"), F.col("ends")[1].alias("to_day")).agg(
        F.count("y").alias("n"),
        F.try_divide(F.count_if(F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper"))) * F.lit(100.0), F.count("y")).alias("inside_pct"),
        F.avg(F.col("yhat_upper") - F.col("yhat_lower")).alias("mean_width"),
    )


def forecast_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the 80% band of the daily forecast holds up to a year ahead."""
    return band_coverage(settle(daily_counts(spark, data_dir), "daily-counts"), Inputs(spark, data_dir).holidays)


def forecast_error_by_horizon(spark: SparkSession, data_dir: str, horizon: int = DEFAULT_PERIODS,
                              step_days: int = 30, min_train_days: int = 365) -> DataFrame:
    """Rolling-origin evaluation: forecast from many cut-off dates, errors by days ahead.

    Cut-offs run every ``step_days`` from ``min_train_days`` after the first
    observed date up to ``horizon`` days before the last. For each cut-off the
    model is fitted on the observed days up to it and predicts the next
    ``horizon`` calendar days; errors are taken on observed days. All cut-offs
    are fitted in parallel, one ``applyInPandas`` group each.
    """
    inputs = Inputs(spark, data_dir)
    daily = daily_counts(spark, data_dir)
    span = daily.agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    first, last = F.date_add("_lo", min_train_days), F.date_sub("_hi", horizon)
    days = F.sequence(first, last, F.expr(f"INTERVAL {int(step_days)} DAYS"))
    cutoffs = span.select(F.explode(F.when(first <= last, days)).alias("cutoff"))  # none in a shorter history
    # every cut-off sees the days up to it (training) and the horizon after it (scoring)
    per_cut = cutoffs.join(daily, F.col("ds") <= F.date_add("cutoff", horizon)).select(
        "cutoff", "ds", "y", (F.col("ds") <= F.col("cutoff")).alias("_train"))
    rows = model_rows(per_cut.drop("_train"), inputs.holidays, "ds <= cutoff", keys=("cutoff",), periods=None)
    pred = fit_and_predict(rows, ("cutoff",))
    scored = pred.join(per_cut.where(~F.col("_train")), ["cutoff", "ds"]).select(
        F.datediff("ds", "cutoff").alias("horizon"), "cutoff", "y", "yhat")
    return scored.groupBy("horizon").agg(
        F.count_distinct("cutoff").alias("n_cutoffs"),
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"),
        F.sqrt(F.avg(F.pow(F.col("y") - F.col("yhat"), 2))).alias("rmse"),
        F.avg("y").alias("mean_y"),
    ).select("horizon", "n_cutoffs", "n", "mae", "rmse", (F.lit(100.0) * F.col("mae") / F.col("mean_y")).alias("mae_pct_of_mean"))
