"""Drift metrics comparing new readings with those used to fit the feature state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hivegauge.functions.values import finite
from hivegauge.operators.ordered import total, with_running_aggregates
from hivegauge.operators.sensor_stats import N_ROWS
from hivegauge.persistence.workspace import checkpoint, create_small_dataframe

# A stored standard deviation below this indicates a stuck sensor and cannot normalise a mean shift.
MIN_SPREAD = 0.001


def compute_distribution_drift(
    train_df: DataFrame, new_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute both datasets' counts, null rates and means, and their distance, for each measure.

    The distance is the exact Kolmogorov-Smirnov statistic. Each dataset is scanned once to count
    the rows per distinct value, and all metrics are derived from those counts.
    """
    sides = ("train", "new")
    value = F.col("value")
    values = F.posexplode(F.array(*map(finite, measures))).alias("position", "value")
    counts = checkpoint(
        train_df.select(values, F.lit(1).alias("train"), F.lit(0).alias("new"))
        .union(new_df.select(values, F.lit(0), F.lit(1)))
        .groupBy("position", "value")
        .agg(*[F.sum(side).alias(side) for side in sides])
    )
    n_values = {
        side: F.sum(F.when(value.isNotNull(), F.col(side)).otherwise(0))
        for side in sides
    }
    summary_stats = counts.groupBy("position").agg(
        *[n.alias(f"{side}_n") for side, n in n_values.items()],
        *[
            F.try_divide(F.sum(side) - n, F.sum(side)).alias(f"{side}_null_share")
            for side, n in n_values.items()
        ],
        *[
            F.try_divide(F.sum(value * F.col(side)), n).alias(f"{side}_mean")
            for side, n in n_values.items()
        ],
    )

    cumsums = {f"{side}_below": total(F.col(side)) for side in sides}
    train_cdf, new_cdf = (
        F.try_divide(F.col(f"{side}_below") + F.col(side), F.col(f"{side}_n"))
        for side in sides
    )
    # ``summary_stats`` has one row per measure, so it is safe to broadcast.
    distances = (
        with_running_aggregates(
            counts.filter(value.isNotNull()), ["position"], ["value"], cumsums
        )
        .join(F.broadcast(summary_stats), "position")
        .groupBy("position")
        .agg(F.max(F.abs(train_cdf - new_cdf)).alias("ks_distance"))
    )
    names = [
        {"position": position, "measure": name}
        for position, name in enumerate(measures)
    ]
    return (
        create_small_dataframe(
            train_df.sparkSession, names, "position int, measure string"
        )
        .join(summary_stats, "position", "left")
        .join(distances, "position", "left")
        .fillna(0, ["train_n", "new_n"])
        .drop("position")
    )


def compute_sensor_drift(
    stored_df: DataFrame, new_df: DataFrame, key: str, measure: str
) -> DataFrame:
    """Compare stored and new sensor statistics. The mean shift is in stored standard deviations."""
    stored_stats = stored_df.select(
        key,
        F.col(N_ROWS).alias("n_train"),
        F.col(f"{measure}_mean").alias("stored_mean"),
        F.col(f"{measure}_std").alias("stored_std"),
    )
    new_stats = new_df.select(
        key, F.col(N_ROWS).alias("n_new"), F.col(f"{measure}_mean").alias("new_mean")
    )
    status = F.when(F.isnull("n_train"), "unseen").when(F.isnull("n_new"), "silent")
    shift = (F.col("new_mean") - F.col("stored_mean")) / F.col("stored_std")
    return stored_stats.join(new_stats, key, "full").select(
        key,
        status.otherwise("known").alias("status"),
        F.zeroifnull("n_train").alias("n_train"),
        F.zeroifnull("n_new").alias("n_new"),
        "stored_mean",
        "stored_std",
        "new_mean",
        F.when(F.col("stored_std") >= MIN_SPREAD, shift).alias("mean_shift"),
    )
