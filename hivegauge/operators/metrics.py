"""Classification metrics, all derived from one small table of label and prediction counts."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hivegauge.config import DEFAULT_METRICS
from hivegauge.functions.values import build_struct
from hivegauge.schema import PREDICTION


def outcome_counts(
    predictions: DataFrame,
    label: str,
    group_cols: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Count rows per ``group_cols``, ``label`` and prediction as ``n``, including null labels."""
    count_expr = F.sum(weight_col) if weight_col else F.count("*")
    return predictions.groupBy(
        *group_cols, F.col(label).cast("string").alias("label"), PREDICTION
    ).agg(count_expr.alias("n"))


def compute_metrics(
    outcomes: DataFrame,
    group_cols: Sequence[str] = (),
    metrics: Sequence[str] = DEFAULT_METRICS,
) -> DataFrame:
    """Compute ``n_rows``, ``n_labelled``, ``n_correct``, ``n_classes`` and ``metrics`` per group.

    The classes are all label and prediction values in labelled rows. Macro F1 is the unweighted
    mean over them, so a class with no true positives contributes 0. Metrics are null without labels.
    """
    label, n = F.col("label"), F.col("n")
    # Explode each outcome into two rows: one for its true class (side 0), one for its prediction.
    both_classes = F.array(label, F.when(label.isNotNull(), F.col(PREDICTION)))
    is_label_side = F.col("side") == 0
    is_true_positive = is_label_side & (label == F.col(PREDICTION))
    per_class = (
        outcomes.select("*", F.posexplode(both_classes).alias("side", "class"))
        .groupBy(*group_cols, "class")
        .agg(
            F.sum(F.when(is_label_side, n)).alias("n_true"),
            F.sum(F.when(is_true_positive, n).otherwise(0)).alias("hits"),
            F.sum(n).alias("n_either"),
        )
    )
    has_class = F.col("class").isNotNull()
    n_labelled = F.zeroifnull(F.sum(F.when(has_class, F.col("n_true"))))
    metric_exprs = {
        "accuracy": F.try_divide(F.sum("hits"), n_labelled),
        "f1_macro": F.avg(F.when(has_class, 2 * F.col("hits") / F.col("n_either"))),
    }
    return per_class.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum("n_true")).alias("n_rows"),
        n_labelled.alias("n_labelled"),
        F.zeroifnull(F.sum("hits")).alias("n_correct"),
        F.count("class").alias("n_classes"),
        *[expr.alias(name) for name, expr in metric_exprs.items() if name in metrics],
    )


def build_confusion_matrix(
    outcomes: DataFrame, classes: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's confusion matrix cells, with counts and shares of the true label total.

    Zero-count cells are included. Outcomes outside ``classes`` are ignored.
    """
    in_matrix = F.col("label").isin(*classes) & F.col(PREDICTION).isin(*classes)
    cell = F.struct("label", PREDICTION)
    cell_counts = F.map_from_entries(
        F.collect_list(F.when(in_matrix, F.struct(cell, "n")))
    )
    all_cells = [
        build_struct(label=F.lit(actual), **{PREDICTION: F.lit(predicted)})
        for actual, predicted in product(classes, repeat=2)
    ]
    label_total = F.sum("n").over(Window.partitionBy(*group_cols, "label"))
    return (
        outcomes.groupBy(*group_cols)
        .agg(cell_counts.alias("counted"))
        .select("*", F.inline(F.array(*all_cells)))
        .select(
            *group_cols,
            "label",
            PREDICTION,
            F.zeroifnull(F.col("counted")[cell]).alias("n"),
        )
        .withColumn("label_share", F.try_divide("n", label_total))
    )


def confusion_matrix(outcomes: DataFrame, classes: Sequence[str]) -> list[list[int]]:
    """Collect the confusion matrix as nested lists: rows are true classes, columns predictions."""
    in_matrix = F.col("label").isin(*classes) & F.col(PREDICTION).isin(*classes)
    cells = outcomes.filter(in_matrix).select("label", PREDICTION, "n").collect()
    counts = {(actual, predicted): n for actual, predicted, n in cells}
    return [
        [counts.get((actual, predicted), 0) for predicted in classes]
        for actual in classes
    ]
