"""Per-series models: goal lines, holiday calendars, quadratic projection and an additive forecast.

Every model is keyed: the input is a long table ``(keys..., ds, y)`` and
each series is fitted on its own, so any number of series fit in parallel.

- ``quadratic_projection`` needs only nine sums per series, so it is one
  grouped aggregation (combined map-side) and a closed-form 3 x 3 solve in
  column expressions; no series is ever gathered in one place.
- ``forecast`` fits an additive trend, weekly, yearly and holiday model per
  series with ``applyInPandas``.  A series holds at most one row per day,
  so a group's size is bounded by its calendar span (a few thousand rows),
  not by the volume of the data that was aggregated into it.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions import calendar as cal


def goal_line(spark: SparkSession, starts: DataFrame | list, days: int = 97, per_day: float = 7.7) -> DataFrame:
    """Linear target from each start date: day ``i`` (counted from 0) has goal ``per_day x i``.

    ``starts`` is a frame with a ``start`` date column (plus any keys) or a
    list of dates.
    """
    if not isinstance(starts, DataFrame):
        starts = spark.createDataFrame([(d if isinstance(d, dt.date) else dt.date.fromisoformat(d),)
                                        for d in starts], "start date")
    keys = [c for c in starts.columns if c != "start"]
    return (starts.select(*keys, "start", F.posexplode(F.sequence(F.lit(0), F.lit(days - 1))).alias("i", "_v"))
            .select(*keys, F.date_add("start", F.col("i")).alias("ds"),
                    (F.col("i") * F.lit(float(per_day))).alias("goal")))


def expand_holidays(holidays: DataFrame) -> DataFrame:
    """One row per day a holiday touches: ``(holiday, ds, offset)``.

    ``holidays`` has ``holiday``, ``ds`` and optional ``lower_window`` and
    ``upper_window`` (days before as a non-positive number, days after); a
    missing window means the day alone.
    """
    lo = F.coalesce(F.col("lower_window"), F.lit(0)) if "lower_window" in holidays.columns else F.lit(0)
    hi = F.coalesce(F.col("upper_window"), F.lit(0)) if "upper_window" in holidays.columns else F.lit(0)
    return (holidays.select("holiday", F.col("ds").alias("_day"),
                            F.explode(F.sequence(lo.cast("int"), hi.cast("int"))).alias("offset"))
            .select("holiday", F.date_add("_day", F.col("offset")).alias("ds"), "offset"))


def _nth_weekday(year: Column, month: int, weekday: int, n: int) -> Column:
    """The ``n``-th given weekday (1 = Sunday) of a month; ``n = -1`` is the last one."""
    if n > 0:
        first = F.make_date(year, F.lit(month), F.lit(1))
        shift = (F.lit(weekday) - F.dayofweek(first) + 7) % 7
        return F.date_add(first, shift + 7 * (n - 1))
    last = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.date_sub(last, (F.dayofweek(last) - F.lit(weekday) + 7) % 7)


def school_holidays(years: DataFrame) -> DataFrame:
    """School-year holidays of each calendar ``year`` in ``years``, built by calendar rule.

    Labor Day (first Monday of September), Columbus Day (second Monday of
    October), Veterans Day (11 November), Thanksgiving (fourth Thursday of
    November, through Monday), winter break (two weeks from the Monday before
    25 December), Martin Luther King Jr. Day (third Monday of January),
    Presidents' Day (third Monday of February), spring break (the week from
    the first Monday of April) and Memorial Day (last Monday of May).
    Columns: ``holiday, ds, lower_window, upper_window``.
    """
    y = F.col("year")
    xmas = F.make_date(y, F.lit(12), F.lit(25))
    rules = [
        ("labor day", _nth_weekday(y, 9, 2, 1), 0),
        ("columbus day", _nth_weekday(y, 10, 2, 2), 0),
        ("veterans day", F.make_date(y, F.lit(11), F.lit(11)), 0),
        ("thanksgiving", _nth_weekday(y, 11, 5, 4), 4),
        ("winter break", F.date_sub(xmas, (F.dayofweek(xmas) - 2 + 7) % 7), 14),
        ("mlk day", _nth_weekday(y, 1, 2, 3), 0),
        ("presidents day", _nth_weekday(y, 2, 2, 3), 0),
        ("spring break", _nth_weekday(y, 4, 2, 1), 4),
        ("memorial day", _nth_weekday(y, 5, 2, -1), 0),
    ]
    rows = F.array(*[F.struct(F.lit(name).alias("holiday"), day.alias("ds"),
                              F.lit(0).alias("lower_window"), F.lit(hi).alias("upper_window"))
                     for name, day, hi in rules])
    return years.select(F.inline(rows))


def quadratic_projection(series: DataFrame, keys: list[str], fit_from, fit_to, dates: DataFrame,
                         ds: str = "ds", y: str = "y") -> DataFrame:
    """Least squares ``y = a + b t + c t^2`` per series over ``[fit_from, fit_to]``, predicted at ``dates``.

    ``dates`` has the keys and a ``ds`` column of dates to predict.  A
    series with fewer than three distinct dates in the range gets NULL
    predictions.  Returns ``keys, ds, yhat``.

    Time is measured in days from ``fit_from``, then centred on the middle
    of each series' own dates in the range and scaled to half their span:
    the fitted curve is unchanged, but the normal equations stay well
    conditioned however the dates are placed.
    """
    lo, hi = cal.lit_date(fit_from), cal.lit_date(fit_to)
    pts = (series.where(F.col(ds).between(lo, hi) & F.col(y).isNotNull())
           .select(*keys, F.datediff(F.col(ds), lo).alias("_x"), F.col(y).cast("double").alias("v")))
    # Each series' own time span, to centre and scale its time axis.
    span = pts.groupBy(*keys).agg(((F.min("_x") + F.max("_x")) / 2.0).alias("_mid"),
                                  F.greatest((F.max("_x") - F.min("_x")) / 2.0, F.lit(1.0)).alias("_half"))
    pts = pts.join(span, keys).withColumn("t", (F.col("_x") - F.col("_mid")) / F.col("_half"))
    t, v = F.col("t"), F.col("v")
    m = (pts.groupBy(*keys, "_mid", "_half")
         .agg(F.count(F.lit(1)).cast("double").alias("s0"), F.sum(t).alias("s1"), F.sum(t * t).alias("s2"),
              F.sum(t * t * t).alias("s3"), F.sum(t * t * t * t).alias("s4"), F.sum(v).alias("r0"),
              F.sum(t * v).alias("r1"), F.sum(t * t * v).alias("r2"),
              F.count_distinct("_x").alias("n_dates")))
    s0, s1, s2, s3, s4 = (F.col(c) for c in ("s0", "s1", "s2", "s3", "s4"))
    r0, r1, r2 = F.col("r0"), F.col("r1"), F.col("r2")

    def det3(a, b, c, d, e, f, g, h, i):
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    det = det3(s0, s1, s2, s1, s2, s3, s2, s3, s4)
    ok = (F.col("n_dates") >= 3) & (det != 0)
    coef = m.select(
        *keys, "_mid", "_half",
        F.when(ok, det3(r0, s1, s2, r1, s2, s3, r2, s3, s4) / det).alias("a"),
        F.when(ok, det3(s0, r0, s2, s1, r1, s3, s2, r2, s4) / det).alias("b"),
        F.when(ok, det3(s0, s1, r0, s1, s2, r1, s2, s3, r2) / det).alias("c"))
    tq = (F.datediff(F.col("ds"), lo) - F.col("_mid")) / F.col("_half")
    return (dates.select(*keys, "ds").join(coef, keys, "left")
            .select(*keys, "ds", (F.col("a") + F.col("b") * tq + F.col("c") * tq * tq).alias("yhat")))


# Additive forecast ------------------------------------------------------------------------------

WEEKLY_ORDER = 3
YEARLY_ORDER = 10
CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
INTERVAL_Z = 1.2815515655446004  # two-sided 80% normal interval


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        angle = 2.0 * np.pi * k * days / period
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols) if cols else np.empty((len(days), 0))


def _fit_one(pdf: pd.DataFrame, holiday_names: list[str], trend_penalty: float,
             season_penalty: float, holiday_penalty: float) -> pd.DataFrame:
    """Fit one series by penalised least squares and predict every row (history and horizon)."""
    pdf = pdf.sort_values("ds").reset_index(drop=True)
    days = (pd.to_datetime(pdf["ds"]) - pd.Timestamp("1970-01-01")).dt.days.to_numpy(dtype=float)
    hist = pdf["y"].notna().to_numpy()
    y = pdf["y"].to_numpy(dtype=float)
    n = len(pdf)
    if hist.sum() < 2:
        level = float(y[hist].mean()) if hist.any() else np.nan  # one day tells a level and nothing else
        return pdf.assign(yhat=level, yhat_lower=level, yhat_upper=level, trend=level, weekly=0.0, yearly=0.0, holidays=0.0,
                          **{e: 0.0 for e in COMPONENT_ERRORS})
    d0, d1 = days[hist].min(), days[hist].max()
    span = max(d1 - d0, 1.0)
    t = (days - d0) / span
    scale = max(np.abs(y[hist]).max(), 1e-9)
    hist_t = np.sort(t[hist])
    cps = np.unique(np.quantile(hist_t[: max(int(len(hist_t) * CHANGEPOINT_RANGE), 1)],
                                np.linspace(0, 1, CHANGEPOINTS + 2)[1:-1]))
    trend_x = np.column_stack([np.ones(n), t] + [np.maximum(t - c, 0.0) for c in cps])
    weekly_x = _fourier(days, 7.0, WEEKLY_ORDER)
    yearly_x = _fourier(days, 365.25, YEARLY_ORDER)
    active = pdf["holiday_keys"].apply(lambda a: set(a) if a is not None else set())
    hol_x = np.column_stack([active.apply(lambda s, h=h: 1.0 if h in s else 0.0).to_numpy()
                             for h in holiday_names]) if holiday_names else np.empty((n, 0))
    x = np.hstack([trend_x, weekly_x, yearly_x, hol_x])
    parts = np.cumsum([0, trend_x.shape[1], weekly_x.shape[1], yearly_x.shape[1], hol_x.shape[1]])
    penalty = np.zeros(x.shape[1])
    penalty[2:parts[1]] = trend_penalty
    penalty[parts[1]:parts[3]] = season_penalty
    penalty[parts[3]:] = holiday_penalty
    xh, yh = x[hist], y[hist] / scale
    gram = xh.T @ xh + np.diag(penalty)
    beta = np.linalg.solve(gram, xh.T @ yh)
    resid = yh - xh @ beta
    dof = max(len(yh) - min(x.shape[1], len(yh) - 1), 1)
    sigma2 = float(resid @ resid) / dof
    inv = np.linalg.inv(gram)
    spread = np.sqrt(sigma2 * (1.0 + np.einsum("ij,jk,ik->i", x, inv, x))) * scale

    def part(i: int) -> np.ndarray:
        return x[:, parts[i]:parts[i + 1]] @ beta[parts[i]:parts[i + 1]] * scale

    def error(i: int) -> np.ndarray:
        """Standard error of one part, from its own block of the coefficients' covariance."""
        own, block = x[:, parts[i]:parts[i + 1]], inv[parts[i]:parts[i + 1], parts[i]:parts[i + 1]]
        return np.sqrt(np.maximum(sigma2 * np.einsum("ij,jk,ik->i", own, block, own), 0.0)) * scale

    yhat = x @ beta * scale
    return pdf.assign(yhat=yhat, yhat_lower=yhat - INTERVAL_Z * spread, yhat_upper=yhat + INTERVAL_Z * spread,
                      trend=part(0), weekly=part(1), yearly=part(2), holidays=part(3),
                      **{e: error(i) for i, e in enumerate(COMPONENT_ERRORS)})


COMPONENTS = ["trend", "weekly", "yearly", "holidays"]
COMPONENT_ERRORS = [f"{c}_error" for c in COMPONENTS]
FORECAST_COLUMNS = ["ds", "y", "is_forecast", "yhat", "yhat_lower", "yhat_upper", *COMPONENTS, *COMPONENT_ERRORS, "holiday_keys"]


def forecast(series: DataFrame, keys: list[str], holidays: DataFrame | None = None, periods: int = 90,
             freq_days: int = 1, trend_penalty: float = 10.0, season_penalty: float = 0.1,
             holiday_penalty: float = 0.01) -> DataFrame:
    """Additive forecast per series: piecewise-linear trend, weekly and yearly Fourier terms, holidays.

    ``series`` is ``(keys..., ds, y)`` with one row per observed day (days
    without activity may be absent; they are not filled with zeros).  Each
    series is extended ``periods`` steps of ``freq_days`` days past its last
    date, then fitted by ridge regression (penalties shrink trend changes,
    seasonal terms and holiday effects) with analytic 80% prediction bounds.
    ``holidays`` is ``(holiday, ds, lower_window, upper_window)``; each
    holiday day and offset is its own effect.  Returns history and horizon
    with ``yhat``, its bounds and the trend, weekly, yearly and holiday parts
    with their standard errors.
    """
    hist = series.select(*keys, "ds", F.col("y").cast("double").alias("y"))
    ends = hist.groupBy(*keys).agg(F.max("ds").alias("_end"))
    future = ends.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_k"), "_end").select(
        *keys, F.date_add("_end", F.col("_k") * freq_days).alias("ds"), F.lit(None).cast("double").alias("y"))
    rows = hist.withColumn("is_forecast", F.lit(False)).unionByName(
        future.withColumn("is_forecast", F.lit(True)))
    holiday_names: list[str] = []
    if holidays is not None:
        days = expand_holidays(holidays).select(
            "ds", F.concat_ws("|", "holiday", F.col("offset").cast("string")).alias("hk"))
        # Holiday keys are few (names x window offsets): they become the model's columns.
        holiday_names = sorted(r[0] for r in days.select("hk").distinct().collect())
        # One row per day a holiday touches: bounded by the holiday calendar, not by the data.
        per_day = F.broadcast(days.groupBy("ds").agg(F.collect_set("hk").alias("holiday_keys")))
        rows = rows.join(per_day, "ds", "left")
    else:
        rows = rows.withColumn("holiday_keys", F.lit(None).cast("array<string>"))
    key_fields = [f for f in rows.schema.fields if f.name in keys]
    out_schema = (", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields)
                  + ", ds date, y double, is_forecast boolean, yhat double, yhat_lower double,"
                    " yhat_upper double, " + "".join(f"{c} double, " for c in COMPONENTS + COMPONENT_ERRORS)
                  + "holiday_keys array<string>")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        out = _fit_one(pdf, holiday_names, trend_penalty, season_penalty, holiday_penalty)
        return out[keys + FORECAST_COLUMNS]

    return rows.groupBy(*keys).applyInPandas(fit, out_schema)


def forecast_components(fc: DataFrame, keys: list[str]) -> DataFrame:
    """Long table of a forecast's components: per date, per weekday and per day of the year.

    ``trend`` and ``holidays`` are given per date; the weekly profile takes
    the first row of each weekday and the yearly profile the first row of each
    month and day.  ``lower`` and ``upper`` bound the component itself at 80%,
    from the fit's covariance, not the forecast as a whole; days without a
    holiday have an effect of exactly 0.
    Columns: ``keys, component, ds, weekday, day_of_year, value, lower, upper``.
    """
    def part(rows: DataFrame, name: str, at: str = "") -> DataFrame:
        value, half = F.col(f"{at}{name}"), INTERVAL_Z * F.col(f"{at}{name}_error")
        return rows.select(*keys, F.lit(name).alias("component"), F.col(f"{at}ds").alias("ds"), value.alias("value"),
                           (value - half).alias("lower"), (value + half).alias("upper"))

    def profile(name: str, *bucket: Column) -> DataFrame:
        first = fc.groupBy(*keys, *bucket).agg(F.min_by(F.struct("ds", name, f"{name}_error"), "ds").alias("r"))
        return part(first, name, "r.")

    out = (part(fc, "trend").unionByName(part(fc, "holidays")).unionByName(profile("weekly", F.dayofweek("ds").alias("_w")))
           .unionByName(profile("yearly", F.month("ds").alias("_m"), F.dayofmonth("ds").alias("_d"))))
    return out.select(*keys, "component", "ds", F.dayofweek("ds").alias("weekday"),
                      F.dayofyear("ds").alias("day_of_year"), "value", "lower", "upper")
