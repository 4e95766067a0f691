"""Train/test splits of cases and rows, and statistics of each case's training pool.

Leave-one-case-out statistics are derived from one aggregate row per case, so their cost is linear
in the number of cases even though each case has a different training pool.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oxywarn.config import ALL_FEATURES, DEFAULT_TASK, TRAIN_SHARE, Task
from oxywarn.functions.numbers import to_flag
from oxywarn.functions.reshape import stack_records
from oxywarn.operators.features import is_complete, with_features
from oxywarn.operators.ordered import Windows, apply_per_group
from oxywarn.operators.series import apply_per_series
from oxywarn.runtime import materialize


def count_classes(n_rows: Column, n_pos: Column) -> Column:
    """Count the distinct labels among ``n_rows`` rows with ``n_pos`` positives."""
    return to_flag(n_pos > 0) + to_flag(n_pos < n_rows)


def has_both_labels(n_rows_col: str = "n_rows", n_pos_col: str = "n_pos") -> Column:
    """Return whether both classes are present, as required to train or test a classifier."""
    return count_classes(F.col(n_rows_col), F.col(n_pos_col)) == 2


def label_counts(features_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count all samples, complete samples and complete positive samples per case."""
    return features_df.groupBy("case_id").agg(
        F.count("*").alias("n_series"),
        F.count_if(is_complete(features)).alias("n_rows"),
        F.count_if(is_complete(features) & (F.col("y") == 1)).alias("n_pos"),
    )


def n_training_rows(n_rows: Column, train_fraction: float = TRAIN_SHARE) -> Column:
    """Return the number of training rows in a case's chronological split."""
    return F.floor(n_rows * train_fraction)


def chronological_split(
    samples: DataFrame,
    task: Task = DEFAULT_TASK,
    features: Sequence[str] = ALL_FEATURES,
    train_fraction: float = TRAIN_SHARE,
) -> DataFrame:
    """Return complete feature rows with a row index ``idx`` and a train/test ``split`` column.

    The earliest ``train_fraction`` of each case's rows is assigned to the training set.
    """

    def assign_split(series: DataFrame, windows: Windows) -> DataFrame:
        features_df = with_features(
            series.drop("resampled"), windows, task, ["y", *features]
        )
        complete_df = features_df.filter(is_complete(features)).drop("dt_ms")
        indexed_df = windows.totals(
            windows.numbered(windows.settled(complete_df)), n=F.count("*")
        )
        is_train = F.col("idx") < n_training_rows(F.col("n"), train_fraction)
        return indexed_df.withColumn(
            "split", F.when(is_train, "train").otherwise("test")
        ).drop("n")

    return apply_per_series(samples, task, assign_split)


def get_evaluation_status(pool: dict[str, Column]) -> Column:
    """Return ``ok`` or the reason a case cannot be evaluated against its training ``pool``.

    Expects the columns produced by ``label_counts``.
    """
    return (
        F.when(F.col("n_series") == 0, "build_failed")
        .when(~has_both_labels(), "one_class_test")
        .when(pool["n_cases"] == 0, "no_train")
        .when(count_classes(pool["n_train"], pool["n_pos"]) < 2, "one_class_train")
        .otherwise("ok")
    )


def pool_contributions(eligible: Column) -> dict[str, Column]:
    """Return a ``label_counts`` row's contribution to a training pool, zero if not ``eligible``."""
    counts = {"n_cases": F.lit(1), "n_train": F.col("n_rows"), "n_pos": F.col("n_pos")}
    return {
        name: (count * to_flag(eligible)).cast("long") for name, count in counts.items()
    }


def leave_one_out_status(counts: DataFrame, requested_cases: DataFrame) -> DataFrame:
    """Check whether each requested case can be held out while training on the other requested ones.

    ``status`` trains only on cases with both labels; ``status_keep_all`` on every built case.
    """
    cases = materialize(
        requested_cases.select("case_id").join(counts, "case_id", "left"), "cases"
    )
    cases = cases.fillna(0)
    return cases.select(
        "case_id",
        count_classes(F.col("n_rows"), F.col("n_pos")).alias("n_classes"),
        get_evaluation_status(_leave_one_out_pool(cases, has_both_labels())).alias(
            "status"
        ),
        get_evaluation_status(_leave_one_out_pool(cases, F.col("n_series") > 0)).alias(
            "status_keep_all"
        ),
    )


def leave_one_out_weights(counts: DataFrame) -> DataFrame:
    """Compute the training pool size and balanced class weights for each held-out case."""
    cases = materialize(counts.filter(F.col("n_rows") > 0), "cases")
    pool_filters = {"all": F.lit(True), "two_class": has_both_labels()}
    pool_sizes = cases.select(
        F.col("case_id").alias("test_case"),
        stack_records(
            {"pool": name, **_leave_one_out_pool(cases, eligible)}
            for name, eligible in pool_filters.items()
        ),
    )
    n_train, n_pos = F.col("n_train"), F.col("n_pos")
    return pool_sizes.select(
        "*",
        F.try_divide(n_train, 2 * (n_train - n_pos)).alias("weight_0"),
        F.try_divide(n_train, 2 * n_pos).alias("weight_1"),
    )


def leave_one_out_scaling(
    df: DataFrame, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Compute each feature's mean and population standard deviation, holding out each case in turn.

    Subtracting a case from global totals risks catastrophic cancellation when that case is an
    outlier. Instead, the preceding and following cases are aggregated separately and then merged.
    """
    moments = [
        F.struct(
            F.lit(name).alias("feature"),
            F.avg(name).alias("mean"),
            F.var_pop(name).alias("variance"),
            F.min(name).alias("least"),
            F.max(name).alias("greatest"),
        )
        for name in features
    ]
    cases = df.groupBy(F.col("case_id").alias("test_case")).agg(
        F.count("*").alias("n"), F.array(*moments).alias("moments")
    )
    feature_moments = materialize(
        cases.select("test_case", "n", F.inline("moments")), "moments"
    )

    def add_pooled_moments(cases: DataFrame, windows: Windows) -> DataFrame:
        return _add_side_moments(
            _add_side_moments(cases, windows, "before"), windows, "after"
        )

    pooled_df = apply_per_group(
        feature_moments, ["feature"], ["test_case"], add_pooled_moments
    )
    before, after = F.col("before"), F.col("after")
    n = F.zeroifnull(before.n) + F.zeroifnull(after.n)
    delta = after.mean - before.mean
    mean = F.coalesce(before.mean + delta * after.n / n, before.mean, after.mean)
    merged_squares = (
        before.squares + after.squares + delta * delta * before.n * after.n / n
    )
    sum_squares = F.greatest(
        F.coalesce(merged_squares, before.squares, after.squares), F.lit(0.0)
    )
    has_variance = F.least(before.least, after.least) < F.greatest(
        before.greatest, after.greatest
    )
    return pooled_df.select(
        "test_case",
        "feature",
        n.alias("n_train"),
        F.when(n > 0, mean).alias("train_mean"),
        F.when(has_variance, F.sqrt(sum_squares / n))
        .when(n > 0, 1.0)
        .alias("train_scale"),
    )


def _add_side_moments(cases: DataFrame, windows: Windows, side: str) -> DataFrame:
    """Add a struct with the pooled moments of the cases ``before`` or ``after`` each case.

    Sums are centered on the mean of the first case (the last for ``after``), which belongs to
    every pool on that side.
    """
    reverse = side == "after"
    reference_mean = (F.max_by if reverse else F.min_by)("mean", "test_case")
    n = F.col("n")
    offset = F.col("mean") - F.col("origin")
    cumulative_df = windows.running(
        windows.totals(cases, origin=reference_mean),
        reverse=reverse,
        strict=True,
        pool_n=(F.sum, n),
        pool_sum=(F.sum, n * offset),
        pool_squares=(F.sum, n * (F.col("variance") + offset * offset)),
        pool_least=(F.min, F.col("least")),
        pool_greatest=(F.max, F.col("greatest")),
    )
    mean_offset = F.col("pool_sum") / F.col("pool_n")
    pooled_moments = F.struct(
        F.col("pool_n").alias("n"),
        (F.col("origin") + mean_offset).alias("mean"),
        (F.col("pool_squares") - F.col("pool_sum") * mean_offset).alias("squares"),
        F.col("pool_least").alias("least"),
        F.col("pool_greatest").alias("greatest"),
    )
    return cumulative_df.select(*cases.columns, pooled_moments.alias(side))


def _leave_one_out_pool(cases: DataFrame, eligible: Column) -> dict[str, Column]:
    """Return training pool totals over all ``eligible`` cases, excluding the current row's case."""
    contributions = pool_contributions(eligible)
    totals = cases.agg(
        *[F.zeroifnull(F.sum(count)) for count in contributions.values()]
    ).first()
    return {
        name: total - count
        for (name, count), total in zip(contributions.items(), totals)
    }
