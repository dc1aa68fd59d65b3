"""Models over the daily country series: short-term forecasts, growth-wave
fits and clusters of curve shapes.

All three start from ``daily_new_cases`` (one row per country and day), so
a country's series is bounded by the number of calendar days, whatever the
volume of raw reports.  The forecast is pure Spark aggregation; the wave
fit runs numpy per country through ``applyInPandas`` (Spark shuffles the
countries to tasks); the clustering is MLlib k-means.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseload.session import checkpoint_root

# z value of a two-sided 95% interval.
Z95 = 1.96
# Of a two-sided 99% interval: a trend less certain than this is not extrapolated.
Z99 = 2.576
# Days in the average that the forecasts start from.
AVERAGED = 7


def _fit() -> list[Column]:
    """What the forecasts need to know of the averages' logs ``y`` on days ``t``."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "t").alias("_b"),
        F.regr_r2("y", "t").alias("_r2"),
        F.var_samp("y").alias("_var"),
        F.avg("t").alias("_t_mean"),
        F.regr_sxx("y", "t").alias("_sxx"),
        F.max_by("y", "t").alias("_y_last"),
    ]


def _sure_trend() -> tuple[Column, Column]:
    """The growth per day to extrapolate, and the variance around the trend.

    The fitted slope is shrunk by how uncertain it is, down to none, so that
    sparse or noisy series repeat their last average.  Neighbouring averages
    share days, so only every seventh counts as an observation.
    """
    unexplained = F.coalesce(F.col("_var"), F.lit(0.0)) * (F.lit(1.0) - F.coalesce(F.col("_r2"), F.lit(1.0)))
    variance = F.when(F.col("n") > 2, F.greatest(unexplained * (F.col("n") - 1) / (F.col("n") - 2), F.lit(0.0))).otherwise(F.lit(0.0))
    doubt = F.lit(Z99 * Z99 * AVERAGED) * F.try_divide(variance, F.col("_sxx") * F.col("_b") * F.col("_b"))
    slope = F.col("_b") * F.greatest(F.lit(1.0) - doubt, F.lit(0.0))
    return F.when((F.col("n") >= AVERAGED) & doubt.isNotNull(), slope).otherwise(F.lit(0.0)), variance


def _daily_trend(a, b, t):
    """The log of day ``t``'s own value, from the trend ``a + b * t`` of the
    trailing average, which lags behind a growing series."""
    shares = sum((F.exp(-b * day) for day in range(AVERAGED)), F.lit(0.0)) / AVERAGED
    return a + b * t - F.ln(shares)


def case_forecast(
    smoothed: DataFrame,
    horizon: int = 14,
    fit_days: int = 28,
    as_of: str | None = None,
    holdout_days: int = 0,
) -> DataFrame:
    """Forecast each country's daily new cases for the next ``horizon`` days.

    ``smoothed`` is a seven-day average of daily new cases per country
    (columns country_region, date, avg_7d), such as
    :func:`~caseload.operators.series.robust_new_cases_7d` or
    :func:`~caseload.operators.series.rolling_new_cases_7d`.  Fits a
    log-linear trend, ``ln(1 + avg_7d) = a + b * t``, to the country's last
    ``fit_days`` days (up to ``as_of`` when given) with Spark's
    linear-regression aggregates, and extrapolates from the last average with
    as much of the trend as is certain, without the average's lag.  The 95%
    interval, in log space, covers the residual spread, the uncertainty of the
    fitted trend and the scatter of a daily count.
    Negative predictions are floored at 0.
    ``holdout_days`` leaves each country's last days out of the fit, so the
    forecast can be scored against them.
    """
    rolled = smoothed.select("country_region", "date", "avg_7d")
    if as_of is not None:
        rolled = rolled.filter(F.col("date") <= F.lit(as_of).cast("date"))
    if holdout_days:
        country_last = F.max("date").over(Window.partitionBy("country_region"))
        rolled = (
            rolled.withColumn("_country_last", country_last)
            .filter(F.col("date") <= F.date_sub(F.col("_country_last"), holdout_days))
            .drop("_country_last")
        )
    last = F.max("date").over(Window.partitionBy("country_region"))
    recent = (
        rolled.withColumn("_last", last)
        .withColumn("t", F.datediff("date", "_last").cast("double"))
        .filter(F.col("t") > -fit_days)
        .withColumn("y", F.log1p(F.greatest(F.col("avg_7d"), F.lit(0.0))))
    )
    fit = recent.groupBy("country_region").agg(F.max("date").alias("last_date"), *_fit())
    slope, variance = _sure_trend()
    steps = fit.select(
        "country_region",
        "last_date",
        F.col("n").cast("int").alias("fit_days"),
        slope.alias("_b"),
        F.col("_y_last").alias("_a"),
        F.sqrt(variance).alias("_s"),
        "_t_mean",
        "_sxx",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"),
    )
    yhat = _daily_trend(F.col("_a"), F.col("_b"), F.col("horizon"))
    distance = F.coalesce(F.try_divide(F.pow(F.col("horizon") - F.col("_t_mean"), F.lit(2)), "_sxx"), F.lit(0.0))
    of_trend = F.lit(AVERAGED) * (F.lit(1.0) / F.col("fit_days") + distance)
    spread = F.lit(Z95) * F.sqrt(F.col("_s") * F.col("_s") * (F.lit(1.0) + of_trend) + F.exp(-F.greatest(yhat, F.lit(0.0))))

    def back(y):
        return F.greatest(F.expm1(y), F.lit(0.0))

    return steps.select(
        "country_region",
        F.date_add("last_date", F.col("horizon")).alias("forecast_date"),
        "horizon",
        back(yhat).alias("predicted_new_cases"),
        back(yhat - spread).alias("lower"),
        back(yhat + spread).alias("upper"),
        F.expm1(F.col("_b")).alias("daily_growth"),
        "last_date",
        "fit_days",
    )


def _grid_cutoffs(lo, hi, step: int):
    """Days on the ``step``-day grid (multiples of ``step`` since 1970-01-01)
    between day numbers ``lo`` and ``hi`` inclusive, as an array."""
    first = F.ceil(lo / F.lit(float(step))).cast("int") * F.lit(step)
    return F.when(first <= hi, F.sequence(first, hi.cast("int"), F.lit(step))).otherwise(F.array().cast("array<int>"))


def forecast_backtest(
    smoothed: DataFrame, daily: DataFrame, horizon: int = 14, fit_days: int = 28, step_days: int = 28
) -> DataFrame:
    """Rolling-origin accuracy of the :func:`case_forecast` model per country.

    Cut-offs fall every ``step_days`` days.  At each cut-off that has a
    value, the trend is fitted to the ``fit_days`` days of ``smoothed`` up to it
    and scored on the ``horizon`` days after it that have a row in ``daily``
    (country_region, date, new_confirmed), the cases as reported.  ``naive_mae`` is the
    error of repeating the cut-off's average (persistence), and
    ``skill`` = 1 - mae / naive_mae, which is positive when the trend beats
    persistence.

    Each row is expanded only into the few cut-offs whose fit
    window or horizon contains it (at most fit_days / step_days + 1 and
    horizon / step_days + 1), so no pairs are formed within a country.
    """
    base = smoothed.select("country_region", "avg_7d", F.unix_date("date").alias("_d"))
    fit_rows = base.select(
        "country_region",
        "avg_7d",
        "_d",
        F.explode(_grid_cutoffs(F.col("_d"), F.col("_d") + (fit_days - 1), step_days)).alias("_c"),
    ).withColumns(
        {
            "t": (F.col("_d") - F.col("_c")).cast("double"),
            "y": F.log1p(F.greatest(F.col("avg_7d"), F.lit(0.0))),
        }
    )
    fits = (
        fit_rows.groupBy("country_region", "_c")
        .agg(F.max("t").alias("_t_last"), F.max_by("avg_7d", "t").alias("_avg_last"), *_fit())
        .filter((F.col("_t_last") == 0) & (F.col("n") >= 3))
        .select(
            "country_region",
            "_c",
            _sure_trend()[0].alias("_b"),
            F.col("_y_last").alias("_a"),
            F.greatest(F.col("_avg_last"), F.lit(0.0)).alias("_naive"),
        )
    )
    reported = daily.select("country_region", F.col("new_confirmed").alias("actual"), F.unix_date("date").alias("_d"))
    targets = reported.select(
        "country_region",
        "actual",
        "_d",
        F.explode(_grid_cutoffs(F.col("_d") - horizon, F.col("_d") - 1, step_days)).alias("_c"),
    )
    scored = fits.join(targets, ["country_region", "_c"]).withColumn("h", F.col("_d") - F.col("_c"))
    pred = F.greatest(F.expm1(_daily_trend(F.col("_a"), F.col("_b"), F.col("h"))), F.lit(0.0))
    err = F.abs(pred - F.col("actual"))
    naive = F.abs(F.col("_naive") - F.col("actual"))
    out = scored.groupBy("country_region", "_c").agg(
        F.count(F.lit(1)).cast("int").alias("days_scored"),
        F.avg(err).alias("mae"),
        F.avg(F.when(F.col("actual") != 0, err / F.abs(F.col("actual")))).alias("mape"),
        F.avg(naive).alias("naive_mae"),
    )
    return out.select(
        "country_region",
        F.date_from_unix_date("_c").alias("cutoff_date"),
        "days_scored",
        "mae",
        "mape",
        "naive_mae",
        (F.lit(1.0) - F.try_divide(F.col("mae"), F.col("naive_mae"))).alias("skill"),
    )


WAVE_SCHEMA = T.StructType(
    [
        T.StructField("country_region", T.StringType()),
        T.StructField("wave", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("peak_date", T.DateType()),
        T.StructField("midpoint_date", T.DateType()),
        T.StructField("size", T.DoubleType()),
        T.StructField("growth_rate", T.DoubleType()),
        T.StructField("peak_daily_cases", T.DoubleType()),
        T.StructField("fit_r2", T.DoubleType()),
    ]
)


def _fit_waves(pdf: pd.DataFrame, min_separation: int, min_peak_share: float) -> pd.DataFrame:
    """Segment one country's daily series into logistic waves.

    The seven-day mean of non-negative new cases is split at the lowest day
    between neighbouring peaks.  Each wave is a logistic curve
    ``K / (1 + exp(-r (t - t0)))``: K is the wave's case count, t0 the day
    its cumulative count passes K / 2, and r = 4 * peak / K (a logistic's
    daily peak is K r / 4).  ``fit_r2`` compares the sum of the waves with
    the country's cumulative count.
    """
    country = pdf["country_region"].iloc[0]
    pdf = pdf.sort_values("date")
    days = pd.date_range(pdf["date"].min(), pdf["date"].max(), freq="D")
    new = pdf.set_index(pd.to_datetime(pdf["date"]))["new_confirmed"].reindex(days, fill_value=0.0)
    new = new.clip(lower=0.0).to_numpy(dtype=float)
    smooth = pd.Series(new).rolling(7, min_periods=1, center=True).mean().to_numpy()
    if smooth.max() <= 0:
        return pd.DataFrame(columns=[f.name for f in WAVE_SCHEMA.fields])
    window = pd.Series(smooth).rolling(2 * min_separation + 1, min_periods=1, center=True).max().to_numpy()
    peaks = [i for i in range(len(smooth)) if smooth[i] > 0 and smooth[i] == window[i]
             and smooth[i] >= min_peak_share * smooth.max()]
    merged: list[int] = []
    for i in peaks:
        if merged and i - merged[-1] < min_separation:
            if smooth[i] > smooth[merged[-1]]:
                merged[-1] = i
        else:
            merged.append(i)
    cuts = [0] + [a + int(np.argmin(smooth[a:b + 1])) for a, b in zip(merged, merged[1:])] + [len(smooth)]
    t = np.arange(len(smooth), dtype=float)
    rows, model = [], np.zeros(len(smooth))
    for w, (lo, hi) in enumerate(zip(cuts, cuts[1:]), start=1):
        seg = new[lo:hi]
        size = float(seg.sum())
        if size <= 0:
            continue
        peak = lo + int(np.argmax(smooth[lo:hi]))
        mid = lo + int(np.searchsorted(np.cumsum(seg), size / 2.0))
        rate = 4.0 * float(smooth[peak]) / size
        model += size / (1.0 + np.exp(np.clip(-rate * (t - mid), -700.0, 700.0)))
        rows.append([country, w, days[lo].date(), days[hi - 1].date(), days[peak].date(), days[mid].date(),
                     size, rate, float(smooth[peak])])
    actual = np.cumsum(new)
    sst = float(((actual - actual.mean()) ** 2).sum())
    r2 = 1.0 - float(((actual - model) ** 2).sum()) / sst if sst > 0 else None
    out = pd.DataFrame(rows, columns=[f.name for f in WAVE_SCHEMA.fields][:-1])
    out["fit_r2"] = r2
    return out


def growth_curve_fit(daily: DataFrame, min_separation: int = 21, min_peak_share: float = 0.05) -> DataFrame:
    """One row per country and wave with the wave's logistic parameters
    (size, midpoint, growth rate), its dates and the country's fit quality.

    ``min_separation`` is the least number of days between two wave peaks;
    a peak below ``min_peak_share`` of the country's highest is noise.
    """
    series = daily.select("country_region", "date", "new_confirmed")
    return series.groupBy("country_region").applyInPandas(
        lambda pdf: _fit_waves(pdf, min_separation, min_peak_share), schema=WAVE_SCHEMA
    )


def curve_clusters(daily: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group countries by the shape of their epidemic curve.

    A country's shape is the share of its (non-negative) new cases in each
    calendar month, so countries of different size but similar timing look
    alike.  MLlib k-means groups the shapes; ``cluster`` is the group and
    ``peak_month`` the month holding the largest share.
    """
    monthly = daily.groupBy("country_region", F.trunc("date", "month").alias("month")).agg(
        F.sum(F.greatest(F.col("new_confirmed"), F.lit(0.0))).alias("cases")
    )
    total = F.sum("cases").over(Window.partitionBy("country_region"))
    # Countries x months: small, and read three times below (months, features,
    # peaks), so it is materialised once in the reliable checkpoint folder.
    checkpoint_root(daily.sparkSession)
    shares = (
        monthly.withColumn("total", total)
        .filter(F.col("total") > 0)
        .withColumn("share", F.col("cases") / F.col("total"))
        .checkpoint(eager=True)
    )
    # Distinct months: bounded by the calendar, not by rows.
    months = [r[0] for r in shares.select("month").distinct().orderBy("month").collect()]
    if not months:
        return daily.sparkSession.createDataFrame(
            [], "country_region string, cluster int, peak_month date, total_new_cases double"
        )
    labels = [m.isoformat() for m in months]
    wide = (
        shares.withColumn("m", F.date_format("month", "yyyy-MM-dd"))
        .groupBy("country_region")
        .pivot("m", labels)
        .agg(F.first("share"))
        .na.fill(0.0, subset=labels)
    )
    peak = shares.groupBy("country_region").agg(
        F.max_by("month", F.struct("share", F.col("month"))).alias("peak_month"),
        F.first("total").alias("total_new_cases"),
    )
    features = VectorAssembler(inputCols=labels, outputCol="features").transform(wide).cache()
    n = features.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    assigned = model.transform(features).select("country_region", F.col("cluster").cast("int").alias("cluster"))
    return assigned.join(peak, "country_region").select("country_region", "cluster", "peak_month", "total_new_cases")
