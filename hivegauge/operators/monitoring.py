"""Monitoring reports comparing served predictions with ground-truth sizes from later inspections.

The prediction log may contain exact duplicates; each (call, model version) pair is counted once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hivegauge.config import DEFAULT_METRICS
from hivegauge.functions.values import clip, build_struct, to_utc_date, nan_to_null
from hivegauge.operators.labels import label_histories
from hivegauge.operators.metrics import outcome_counts, compute_metrics
from hivegauge.operators.ordered import total, with_running_aggregates
from hivegauge.operators.skew import split_hot_buckets
from hivegauge.persistence.workspace import checkpoint
from hivegauge.schema import (
    LABEL,
    MODEL_VERSION,
    PREDICTION,
    PROBABILITIES,
    SENSOR,
    SIZES,
)

PREDICTION_KEY = ("call_id", MODEL_VERSION)


def deduplicate_predictions(
    prediction_log: DataFrame, *columns: str | Column, window: WindowSpec | None = None
) -> DataFrame:
    """Deduplicate predictions, projecting to the key and ``columns`` before the shuffle.

    If given, ``window`` must partition or order by the prediction key and all of ``columns``.
    Duplicates are then dropped using its shuffle and sort, which downstream steps can reuse.
    """
    predictions = prediction_log.select(*PREDICTION_KEY, *columns)
    if window is None:
        return predictions.distinct()
    is_first = F.row_number().over(window) == F.rank().over(window)
    return (
        predictions.withColumn("_is_first", is_first)
        .filter("_is_first")
        .drop("_is_first")
    )


def count_outcomes_by_version(prediction_log: DataFrame) -> DataFrame:
    """Count deduplicated predictions per model version, label and predicted class."""
    return outcome_counts(
        deduplicate_predictions(prediction_log, LABEL, PREDICTION),
        LABEL,
        [MODEL_VERSION],
    )


def compute_metrics_by_version(
    prediction_log: DataFrame, metrics: Sequence[str] = DEFAULT_METRICS
) -> DataFrame:
    """Compute call, labelled call and class counts and the given metrics per model version."""
    metrics_df = compute_metrics(
        count_outcomes_by_version(prediction_log), [MODEL_VERSION], metrics
    )
    return metrics_df.withColumnRenamed("n_rows", "n_calls").drop("n_correct")


def _filter_labelled(prediction_log: DataFrame) -> DataFrame:
    return prediction_log.filter(F.col(LABEL).isNotNull())


def is_right() -> Column:
    """Return whether the prediction exactly matches the label, or null if there is no label."""
    return F.col(PREDICTION) == F.col(LABEL)


def _probability(size: str) -> Column:
    return F.coalesce(nan_to_null(f"{PROBABILITIES}.{size.lower()}"), F.lit(0.0))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def per_class_report(prediction_log: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and exact one-vs-rest AUC per model version and size class.

    The AUC avoids pairwise comparisons: predictions are counted per distinct score, and each
    score's positives are multiplied by the running total of lower-scored negatives. Ties count half.
    """
    one_vs_rest_structs = [
        build_struct(
            label=F.lit(size),
            score=F.col(f"score_{size}"),
            is_true=F.col(LABEL) == size,
            is_predicted=F.col(PREDICTION) == size,
        )
        for size in SIZES
    ]
    scores = [_probability(size).alias(f"score_{size}") for size in SIZES]
    per_score = (
        deduplicate_predictions(
            _filter_labelled(prediction_log), LABEL, PREDICTION, *scores
        )
        .select(MODEL_VERSION, F.inline(F.array(*one_vs_rest_structs)))
        .groupBy(MODEL_VERSION, "label", "score")
        .agg(
            F.count_if("is_true").alias("positives"),
            F.count_if(~F.col("is_true")).alias("negatives"),
            F.count_if("is_predicted").alias("predicted"),
            F.count_if(F.col("is_true") & F.col("is_predicted")).alias("hits"),
        )
    )
    keys = [MODEL_VERSION, "label"]
    aggregates = {"negatives_below": total(F.col("negatives"))}
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_below") + F.col("negatives") / 2)
    )
    n_true = F.sum("positives")
    n_predicted = F.sum("predicted")
    n_true_positives = F.sum("hits")
    return (
        with_running_aggregates(checkpoint(per_score), keys, ["score"], aggregates)
        .groupBy(*keys)
        .agg(
            n_true.alias("n_true"),
            n_predicted.alias("n_predicted"),
            n_true_positives.alias("n_hit"),
            _safe_divide(n_true_positives, n_predicted).alias("precision_score"),
            _safe_divide(n_true_positives, n_true).alias("recall_score"),
            _safe_divide(2 * n_true_positives, n_true + n_predicted).alias("f1_score"),
            F.try_divide(u_statistic, n_true.cast("double") * F.sum("negatives")).alias(
                "auc"
            ),
        )
    )


def daily_alerts(
    prediction_log: DataFrame, baselines: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compute accuracy per version and UTC day, flagging values below ``baseline - tolerance``."""
    daily_accuracy = (
        deduplicate_predictions(
            _filter_labelled(prediction_log),
            to_utc_date("served_at").alias("served_day"),
            is_right().alias("right"),
        )
        .groupBy(MODEL_VERSION, "served_day")
        .agg(
            F.count("*").alias("n_labelled"),
            F.avg(F.col("right").cast("int")).alias("accuracy"),
        )
    )
    is_degraded = F.col("accuracy") < F.col("baseline") - tolerance
    return daily_accuracy.join(baselines, MODEL_VERSION, "left").withColumn(
        "alert", F.coalesce(is_degraded, F.lit(False))
    )


def compare_versions(prediction_log: DataFrame) -> DataFrame:
    """Compare each pair of model versions on the calls that both served.

    To avoid a self-join, calls are counted per distinct combination of predictions (one entry per
    version), and only these few combinations are exploded into version pairs.
    """
    prediction_struct = build_struct(
        version=F.col(MODEL_VERSION), said=F.col(PREDICTION), right=is_right()
    )
    combination_counts = (
        prediction_log.groupBy("call_id")
        .agg(F.sort_array(F.collect_set(prediction_struct)).alias("answers"))
        .filter(F.array_size("answers") > 1)
        .groupBy("answers")
        .count()
    )
    a, b = F.col("a"), F.col("b")
    is_labelled = a["right"].isNotNull() & b["right"].isNotNull()
    conditions = {
        "n_shared": F.lit(True),
        "n_agree": a["said"] == b["said"],
        "n_labelled": is_labelled,
        "n_both_right": a["right"] & b["right"],
        "n_only_a_right": a["right"] & ~b["right"],
        "n_only_b_right": ~a["right"] & b["right"],
    }
    accuracy_gain = F.try_divide(
        F.col("n_only_b_right") - F.col("n_only_a_right"), "n_labelled"
    )
    return (
        combination_counts.select("*", F.posexplode("answers").alias("position", "b"))
        .withColumn("a", F.explode(F.slice("answers", 1, F.col("position"))))
        .groupBy(a["version"].alias("version_a"), b["version"].alias("version_b"))
        .agg(
            *[
                F.sum(F.when(c, F.col("count")).otherwise(0)).alias(n)
                for n, c in conditions.items()
            ]
        )
        .withColumn("accuracy_gain", accuracy_gain)
    )


def compute_calibration(prediction_log: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute mean confidence and observed accuracy per model version and confidence bin."""
    confidence = clip(F.greatest(*map(_probability, SIZES)), 0.0, 1.0)
    # Comparing with each bin edge is exact, whereas multiplying and flooring can be one bin too high.
    bin_index = sum(
        (F.col("confidence") >= i / n_bins).cast("int") for i in range(1, n_bins)
    )
    return (
        deduplicate_predictions(
            _filter_labelled(prediction_log),
            confidence.alias("confidence"),
            is_right().alias("right"),
        )
        .groupBy(MODEL_VERSION, bin_index.alias("confidence_bin"))
        .agg(
            F.count("*").alias("n_labelled"),
            F.avg("confidence").alias("mean_confidence"),
            F.avg(F.col("right").cast("int")).alias("accuracy"),
        )
    )


def summarise_sensor_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the most frequent prediction and the number of changes per sensor and model version.

    Regular groups are deduplicated and aggregated in one shuffle. Hot groups are split off
    beforehand and distributed across many tasks.
    """
    keys = [SENSOR, MODEL_VERSION]
    order_cols = ["served_at", "call_id"]
    columns = [SENSOR, "served_at", PREDICTION]
    regular_df, hot_df = split_hot_buckets(prediction_log, keys)
    window = Window.partitionBy(*keys).orderBy(*order_cols, PREDICTION)
    predictions = deduplicate_predictions(regular_df, *columns, window=window)
    # These rows have no hot keys, so pass n_rows=0 to skip a second round of hot key detection.
    histories = label_histories(predictions, keys, order_cols, PREDICTION, n_rows=0)
    if hot_df is not None:
        predictions = checkpoint(deduplicate_predictions(hot_df, *columns))
        histories = histories.unionByName(
            label_histories(predictions, keys, order_cols, PREDICTION)
        )
    return histories.select(
        *keys,
        F.col("n_rows").alias("n_calls"),
        F.col("majority_label").alias("verdict"),
        (F.col("n_majority") / F.col("n_rows")).alias("verdict_share"),
        F.col("n_changes").alias("n_flips"),
        F.col("last.served_at").alias("last_served_at"),
    )
