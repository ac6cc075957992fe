"""Descriptive statistics and correlations for feature selection before training."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hivegauge.functions.values import build_struct
from hivegauge.operators.quantiles import quantiles_from_counts, value_counts
from hivegauge.persistence.workspace import create_small_dataframe

# A feature whose range is below this is treated as constant, allowing for rounding error.
CONSTANT_TOLERANCE = 1e-9


def profile_features_by_class(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute the mean, sample stddev, min, exact median and max of each feature per class."""
    stat_structs = [
        build_struct(
            column_name=F.lit(name),
            feature_mean=F.avg(name),
            feature_std=F.stddev_samp(name),
            feature_min=F.min(name),
            feature_max=F.max(name),
        )
        for name in features
    ]
    class_stats = (
        df.groupBy(label)
        .agg(F.count("*").alias("n_rows"), F.array(*stat_structs).alias("features"))
        .select(label, "n_rows", F.inline("features"))
    )
    keys = [label, "column_name"]
    medians = quantiles_from_counts(value_counts(df, features, [label]), keys, [0.5])
    return class_stats.join(medians, keys, "left").select(
        label,
        F.col("column_name").alias("feature"),
        "n_rows",
        "feature_mean",
        "feature_std",
        "feature_min",
        F.col("quantiles")[0].alias("feature_median"),
        "feature_max",
    )


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of non-null features; null if either is constant.

    The first scan computes means, standard deviations and ranges. The second sums the products of
    the standardised values.
    """
    n_rows, means, stddevs, value_ranges = df.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
        F.array(*[F.max(name) - F.min(name) for name in features]),
    ).first()
    standardised = {
        name: (F.col(name) - mean) / stddev
        for name, mean, stddev, value_range in zip(
            features, means, stddevs, value_ranges
        )
        if n_rows > 1 and value_range >= CONSTANT_TOLERANCE
    }
    pairs = list(combinations(standardised, 2))
    products = F.array(*[F.expr(f"sum(`{a}` * `{b}`)") for a, b in pairs])
    (sums,) = df.withColumns(standardised).agg(products).first()
    correlations = {
        pair: max(-1.0, min(1.0, total / n_rows)) for pair, total in zip(pairs, sums)
    }
    records = [
        {
            "feature_a": a,
            "feature_b": b,
            "n_rows": n_rows,
            "correlation": correlations.get((a, b)),
        }
        for a, b in combinations(features, 2)
    ]
    schema = "feature_a string, feature_b string, n_rows bigint, correlation double"
    return create_small_dataframe(df.sparkSession, records, schema)
