"""Exact precision-recall curves and ROC AUC for any number of groups in one job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oxywarn.operators.metrics import precision_recall_f1
from oxywarn.operators.ordered import Windows, apply_per_group


def pr_curve(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str = "score",
    census: DataFrame | None = None,
) -> DataFrame:
    """Compute one curve point per group and distinct score for the rule ``score >= threshold``.

    Each point has the label counts at exactly that score (``pos``, ``neg``), the alert counts
    (``tp``, ``fp``), ``precision``, ``recall``, ``f1``, and its ascending ``position`` among the
    group's ``n_points``. Rows with a null score never alert but count towards ``n_pos`` and
    ``n_neg``. Scores are never binned. See ``apply_per_group`` for ``census``.
    """

    def add_cumulative_counts(score_counts: DataFrame, windows: Windows) -> DataFrame:
        # Aggregating tied scores can shrink a skewed group enough that it no longer needs splitting.
        score_counts, windows = windows.reordered(score_counts, "threshold")
        cumulative_counts = windows.running(
            score_counts,
            reverse=True,
            tp=(F.sum, F.col("pos")),
            fp=(F.sum, F.col("neg")),
            n_at_or_above=(F.sum, F.lit(1)),
        )
        return windows.totals(
            cumulative_counts,
            n_pos=F.sum("pos"),
            n_neg=F.sum("neg"),
            n_points=F.count("threshold"),
        )

    score_counts = df.groupBy(*keys, F.col(score_col).alias("threshold")).agg(
        F.count_if(F.col("y") == 1).alias("pos"),
        F.count_if(F.col("y") == 0).alias("neg"),
    )
    curves = apply_per_group(
        score_counts,
        keys,
        ["threshold"],
        add_cumulative_counts,
        df if census is None else census,
    )
    points = curves.dropna(subset="threshold")
    tp, fp = F.col("tp"), F.col("fp")
    position = F.col("n_points") - F.col("n_at_or_above")
    return points.withColumns(
        precision_recall_f1(tp, fp, F.col("n_pos") - tp) | {"position": position}
    )


def roc_auc(df: DataFrame, keys: Sequence[str], score_col: str = "score") -> DataFrame:
    """Compute ROC AUC per group: the probability that a positive scores higher than a negative.

    Ties count as 0.5. The AUC is null unless the group has both labels.
    """
    u_statistic = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2))
    n_pos, n_neg = F.sum("pos"), F.sum("neg")
    return (
        pr_curve(df, keys, score_col)
        .groupBy(*keys)
        .agg(
            n_pos.alias("n_pos"),
            n_neg.alias("n_neg"),
            F.try_divide(u_statistic, n_pos.cast("double") * n_neg).alias("roc_auc"),
        )
    )
