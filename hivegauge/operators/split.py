"""Exact-size holdout splits, and cross-validation folds grouped by sensor.

Assignment is based on a seeded hash of each row's ID, so it is deterministic across runs and
task retries, regardless of how the data is partitioned or ordered.
"""

import logging
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hivegauge.operators.labels import majority
from hivegauge.operators.ordered import total, with_running_aggregates
from hivegauge.operators.skew import lookup_join, with_group_aggregates
from hivegauge.persistence.workspace import checkpoint

log = logging.getLogger(__name__)

SPLIT = "split"
TRAIN = "train"
VALIDATION = "val"

# Class proportions are logged for at most this many of the largest classes.
_MAX_LOGGED_CLASSES = 20


def allocate_holdout_quotas(
    sizes: DataFrame, n_holdout: int, n_rows: int, n_classes: int
) -> DataFrame:
    """Allocate each class (``_stratum``, ``n``) a proportional ``quota`` of ``n_holdout`` rows.

    Uses the largest remainder method, breaking ties by class order.
    """
    numerator_sql = f"CAST(n AS DECIMAL(19, 0)) * {n_holdout}"
    quotas = sizes.selectExpr(
        "*",
        f"{numerator_sql} DIV {n_rows} AS whole",
        f"-({numerator_sql} % {n_rows}) AS lack",
        "0 AS everything",
    )
    rank_agg = {"turn": total(F.lit(1))}
    quotas = with_running_aggregates(
        quotas, ["everything"], ["lack", "_stratum"], rank_agg, n_classes
    )
    quotas = with_group_aggregates(
        quotas, ["everything"], {"given": F.sum("whole")}, n_classes
    )
    extra = (F.col("turn") < n_holdout - F.col("given")).cast("int")
    return quotas.select("_stratum", "n", (F.col("whole") + extra).alias("quota"))


def assign_holdout_split(
    df: DataFrame,
    id_columns: Sequence[str],
    fraction: float = 0.2,
    seed: int = 42,
    stratify_by: str | None = None,
    name: str = VALIDATION,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add a ``split`` column: ``name`` for exactly ``fraction`` of the rows, otherwise ``train``.

    ``id_columns`` must uniquely identify rows. The ``stratify_by`` label must not be null, but may
    have any number of classes. The rows with the smallest hashes in each class are held out.
    Finding the thresholds takes two scans of the IDs, or one given ``sizes``, a stored ``count``
    per label. Rows are not sorted, and are shuffled only if the classes are too many to broadcast.
    """
    if not 0 < fraction < 1:
        raise ValueError(
            f"The held-out fraction must lie between 0 and 1, not {fraction}"
        )
    stratum = (F.col(stratify_by) if stratify_by else F.lit(0)).alias("_stratum")
    counts = df.withColumn("count", F.lit(1)) if sizes is None else sizes
    sizes = checkpoint(counts.select(stratum, "count").groupBy("_stratum").sum("count"))
    sizes = sizes.toDF("_stratum", "n")
    n_rows, n_classes = sizes.agg(F.sum("n"), F.count("*")).first()
    if not n_classes:
        return df.withColumn(SPLIT, F.lit(TRAIN))
    n_holdout = math.ceil(n_rows * Fraction(str(fraction)))
    quotas = checkpoint(allocate_holdout_quotas(sizes, n_holdout, n_rows, n_classes))
    if stratify_by:
        _log_class_proportions(quotas, name, n_holdout, n_rows)

    # Uniformly distributed between 0 and 1; the ID columns break the rare ties.
    draw = F.xxhash64(F.lit(seed), *id_columns) / float(1 << 64) + 0.5
    keyed_df = df.select(
        "*", stratum, F.struct(draw.alias("draw"), *id_columns).alias("_ticket")
    )
    thresholds = _find_sampling_thresholds(
        keyed_df.select("_stratum", "_ticket"), quotas, n_holdout, n_classes
    )
    split = (
        F.when(F.col("_ticket") <= F.col("_cut"), name).otherwise(TRAIN).alias(SPLIT)
    )
    with_thresholds = lookup_join(
        keyed_df, thresholds, ["_stratum"], ["_ticket"], lookup_rows=n_classes
    )
    return with_thresholds.select(*df.columns, split)


def _log_class_proportions(
    quotas: DataFrame, name: str, n_holdout: int, n_rows: int
) -> None:
    top_classes = sorted(
        quotas.orderBy(F.desc("n"), "_stratum").take(_MAX_LOGGED_CLASSES)
    )
    if len(top_classes) == 1:
        log.warning("There is only one class, so the split is not stratified")
    train_shares = {
        label: round((n - quota) / (n_rows - n_holdout or 1), 4)
        for label, n, quota in top_classes
    }
    holdout_shares = {
        label: round(quota / n_holdout, 4) for label, _, quota in top_classes
    }
    log.info("Class shares: %s %s, %s %s", TRAIN, train_shares, name, holdout_shares)


def _find_sampling_thresholds(
    keyed_df: DataFrame, quotas: DataFrame, n_holdout: int, n_classes: int
) -> DataFrame:
    """Return each class's k-th smallest sampling key as ``_cut``, where k is the class's quota.

    The k-th smallest of n uniform draws lies very near k/n (Meng, "Scalable Simple Random Sampling
    and Stratified Sampling", 2013). Only an interval around k/n, about 8 * sqrt(n) rows, is ranked;
    draws below it are just counted. In the rare case that it misses the threshold, it is widened.
    """
    sampling_key = F.col("_ticket")
    quota = F.col("quota")
    n = F.col("n")
    keyed_df = lookup_join(
        keyed_df, quotas, ["_stratum"], ["_ticket"], "inner", n_classes
    )
    distance = (sampling_key.draw - quota / n) * F.sqrt(n)
    rank = F.sum("count").over(Window.partitionBy("_stratum").orderBy("_cut"))
    margin = 4
    while True:
        thresholds = checkpoint(
            keyed_df.filter(distance <= margin)
            .groupBy(
                "_stratum",
                "quota",
                F.when(distance >= -margin, sampling_key).alias("_cut"),
            )
            .count()
            .withColumn("rank", rank)
            .filter((F.col("rank") == quota) & F.col("_cut").isNotNull())
        )
        if thresholds.agg(F.sum(quota)).first()[0] == n_holdout:
            return thresholds.select("_stratum", "_cut")
        if margin**2 >= quotas.agg(F.max(n)).first()[0]:
            raise ValueError("The split needs columns that identify each row")
        margin *= 4


def assign_folds(
    readings: DataFrame, key: str, label: str, n_folds: int = 5, seed: int = 42
) -> DataFrame:
    """Assign labelled sensors to folds round-robin in hash order, stratified by majority label."""
    sensors = (
        readings.dropna(subset=[key, label])
        .groupBy(key, label)
        .count()
        .groupBy(key)
        .agg(
            F.sum("count").alias("n_rows"),
            majority(label, "count").alias("majority_label"),
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), key))
    )
    ranked = with_running_aggregates(
        checkpoint(sensors),
        ["majority_label"],
        ["draw", key],
        {"turn": total(F.lit(1))},
    )
    fold = (F.col("turn") % n_folds).cast("int")
    return ranked.select(key, "n_rows", "majority_label", fold.alias("fold"))
