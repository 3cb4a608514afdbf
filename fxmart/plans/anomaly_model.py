"""A learned per-series anomaly model for daily returns.

The fixed rule flags a return more than two standard deviations from its
30-row mean. Returns are heavy-tailed and series differ, so this model learns
each series' own normal behaviour from a training period instead:

* ``center`` -- the median percent return,
* ``scale``  -- the median absolute deviation from it, times 1.4826 (so it
  estimates the standard deviation for normal data, robust to the spikes
  the model is meant to find),
* ``threshold`` -- the ``quantile`` (default 99.5%) of the training scores
  ``|return - center| / scale``, and at least ``min_threshold``.

Days from the scoring period get ``score = |return - center| / scale`` and
``is_anomaly = score > threshold``. Fitting is one grouped aggregate per
series with mergeable quantile sketches; scoring is a join of the scored rows
with one model row per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.plans.marts import daily_returns
from fxmart.sources.tables import read_table

SERIES = ["feed_id", "currency_code"]
MAD_TO_SD = 1.4826


def fit(returns: DataFrame, quantile: float = 0.995, min_threshold: float = 3.0, min_days: int = 30, accuracy: int = 10_000) -> DataFrame:
    """One model row per series: center, scale, threshold, and a reason if it can't be used to score.

    A series has no usable model with fewer than ``min_days`` returns (``few_days``),
    or if most of them are equal (``no_spread``).
    """
    r = returns.where(F.col("daily_return_pct").isNotNull()).withColumn(
        "ret", F.col("daily_return_pct").cast("double")
    )
    center = r.groupBy(*SERIES).agg(
        F.percentile_approx("ret", 0.5, accuracy).alias("center"), F.count(F.lit(1)).alias("train_days")
    )
    dev = r.join(center, SERIES).withColumn("dev", F.abs(F.col("ret") - F.col("center")))
    scale = dev.groupBy(*SERIES).agg((F.percentile_approx("dev", 0.5, accuracy) * MAD_TO_SD).alias("scale"))
    reason = F.when(F.col("train_days") < min_days, "few_days").when(F.col("scale") == 0, "no_spread")
    model = center.join(scale, SERIES).withColumn("reason", reason)
    usable = model.where(F.col("reason").isNull()).select(*SERIES, "scale")
    scored = dev.join(usable, SERIES).withColumn("s", F.col("dev") / F.col("scale"))
    thresholds = scored.groupBy(*SERIES).agg(F.percentile_approx("s", quantile, accuracy).alias("q"))
    threshold = F.when(F.col("reason").isNull(), F.greatest(F.col("q"), F.lit(min_threshold)))
    return model.join(thresholds, SERIES, "left").select(
        *SERIES, "center", "scale", threshold.alias("threshold"), "train_days", "reason"
    )


def score(returns: DataFrame, model: DataFrame) -> DataFrame:
    """Score every row with its series' model; rows that can't be scored have a NULL score and a ``reason``.

    Besides the model's reasons there are ``no_history`` (the series is new) and ``no_return``.
    """
    out = returns.join(model, SERIES, "left")
    reason = (
        F.when(F.col("daily_return_pct").isNull(), "no_return")
        .when(F.col("train_days").isNull(), "no_history")
        .otherwise(F.col("reason"))
    )
    distance = F.abs(F.col("daily_return_pct").cast("double") - F.col("center"))
    s = F.when(reason.isNull(), distance / F.col("scale"))
    return out.select(
        *SERIES,
        "rate_date",
        "daily_return_pct",
        "center",
        "scale",
        "threshold",
        s.alias("score"),
        (s > F.col("threshold")).alias("is_anomaly"),
        reason.alias("reason"),
    )


def learned_anomalies(rates: DataFrame, cutoff="2024-01-01", **fit_options) -> DataFrame:
    """Fit on returns before ``cutoff`` and score the returns from ``cutoff`` on."""
    returns = daily_returns(rates)
    c = F.lit(cutoff).cast("date")
    model = fit(returns.where(F.col("rate_date") < c), **fit_options)
    return score(returns.where(F.col("rate_date") >= c), model)


def learned_anomaly_model_job(spark: SparkSession, root: str, cutoff="2024-01-01") -> DataFrame:
    """Fit on rates before ``cutoff`` and score the returns from ``cutoff`` on."""
    return learned_anomalies(read_table(spark, root, "rates"), cutoff)
