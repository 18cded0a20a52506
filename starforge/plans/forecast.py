"""Monthly revenue forecast from the sales trend.

The monthly series has one row per calendar month, so the model's statistics
are a handful of sums over a calendar-sized table: a least-squares linear
trend over the month index and a multiplicative seasonal factor per calendar
month (the mean ratio of actual to trend). Forecasts extend the trend past the
last order month and apply the factor of each month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.plans.context import RunContext
from starforge.session import materialize


def monthly_series(run: RunContext) -> DataFrame:
    """Revenue per order month, with ``t`` the months since the first month."""
    s = run.silver("crm_sales_details").where(F.col("sls_ord_dt").isNotNull())
    months = s.groupBy(F.trunc("sls_ord_dt", "month").alias("order_month")).agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("double").alias("y")
    )
    idx = F.year("order_month") * 12 + F.month("order_month")
    # One row per calendar month: a window over the whole series is bounded by the calendar.
    return months.withColumn("t", (idx - F.min(idx).over(Window.partitionBy())).cast("double"))


def fit_trend(series: DataFrame) -> DataFrame:
    """Least-squares ``y = intercept + slope * t`` as a one-row table, with the last month."""
    n, st, sy = F.count(F.lit(1)), F.sum("t"), F.sum("y")
    stt, sty = F.sum(F.col("t") * F.col("t")), F.sum(F.col("t") * F.col("y"))
    sums = series.agg(
        n.alias("n"), st.alias("st"), sy.alias("sy"), stt.alias("stt"), sty.alias("sty"),
        F.max("order_month").alias("last_month"), F.max("t").alias("last_t"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    return sums.select(
        slope.alias("slope"),
        ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("intercept"),
        "last_month",
        "last_t",
    )


def monthly_sales_forecast(run: RunContext, horizon: int = 12) -> DataFrame:
    """Revenue forecast for the ``horizon`` months after the last order month.

    Columns: forecast_month, months_ahead, trend_sales, seasonal_factor and
    forecast_sales (trend times factor, never below 0).
    """
    # One row per calendar month, read by the fit, the seasonal factors and the forecast: write it once.
    series = materialize(monthly_series(run), "monthly-series")
    model = fit_trend(series)
    trend_at = F.col("intercept") + F.col("slope") * F.col("t")
    # The model is one row; attach it to every month through a constant key.
    fitted = series.withColumn("__k", F.lit(1)).join(
        F.broadcast(model.select("slope", "intercept").withColumn("__k", F.lit(1))), "__k"
    )
    seasonal = (
        fitted.where(trend_at > 0)
        .groupBy(F.month("order_month").alias("calendar_month"))
        .agg(F.avg(F.col("y") / trend_at).alias("seasonal_factor"))
    )
    ahead = model.select(
        "slope", "intercept", "last_month", "last_t", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead")
    )
    future = ahead.select(
        F.add_months("last_month", F.col("months_ahead")).alias("forecast_month"),
        F.col("months_ahead").cast("int"),
        (F.col("intercept") + F.col("slope") * (F.col("last_t") + F.col("months_ahead"))).alias("trend_sales"),
    )
    out = future.join(
        F.broadcast(seasonal), F.month("forecast_month") == F.col("calendar_month"), "left"
    ).withColumn("seasonal_factor", F.coalesce("seasonal_factor", F.lit(1.0)))
    return out.select(
        "forecast_month",
        "months_ahead",
        "trend_sales",
        "seasonal_factor",
        F.greatest(F.col("trend_sales") * F.col("seasonal_factor"), F.lit(0.0)).alias("forecast_sales"),
    )
