"""Classification metrics for alerts, and summaries across cases."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oxywarn.config import DEFAULT_THRESHOLD, FALSE_ALARM_COST, MISS_COST
from oxywarn.functions.numbers import safe_ratio, stable_mean
from oxywarn.functions.reshape import alias_columns, stack_records

RATIOS = ("precision", "recall", "f1")
METRICS = (*RATIOS, "tn", "fp", "fn", "tp")
ERROR_METRICS = (*RATIOS, "fp", "fn")
SUMMARY_METRICS = ("roc_auc", *ERROR_METRICS)


class AlertRule:
    """An alert condition and the label columns that identify its results.

    Each label is a literal or an expression over the grouping keys.
    """

    def __init__(self, alert: Column, **labels: Any) -> None:
        self.alert = alert
        self.labels = labels


def meets_threshold(
    threshold: str | float = DEFAULT_THRESHOLD, score_col: str = "score"
) -> Column:
    """Return whether the score is at least ``threshold``, given as a number or a column name."""
    return F.col(score_col) >= (
        F.col(threshold) if isinstance(threshold, str) else threshold
    )


def precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return precision, recall and F1, each defaulting to 0 where undefined."""
    return {
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
    }


def confusion_aggregates(alert: Column) -> dict[str, Column]:
    """Build aggregate expressions for the ``METRICS`` of ``alert`` against the label ``y``."""
    positive = F.col("y") == 1
    tn = F.count_if(~alert & ~positive)
    fp = F.count_if(alert & ~positive)
    fn = F.count_if(~alert & positive)
    tp = F.count_if(alert & positive)
    return precision_recall_f1(tp, fp, fn) | {"tn": tn, "fp": fp, "fn": fn, "tp": tp}


def alert_change_aggregates(before: Column, after: Column) -> dict[str, Column]:
    """Build aggregates counting alerts a rule change adds and removes, overall and on positives."""
    positive = F.col("y") == 1
    return {
        "added": F.count_if(after & ~before),
        "removed": F.count_if(before & ~after),
        "recovered": F.count_if(after & ~before & positive),
        "lost": F.count_if(before & ~after & positive),
    }


def alert_metrics(df: DataFrame, keys: Sequence[str], alert: Column) -> DataFrame:
    """Compute ``METRICS`` per group for one alert rule. Also supports streaming DataFrames."""
    return df.groupBy(*keys).agg(*alias_columns(confusion_aggregates(alert)))


def rule_metrics(
    df: DataFrame, keys: Sequence[str], rules: Iterable[AlertRule]
) -> DataFrame:
    """Compute ``METRICS`` per group and rule, along with the group's ``n_rows`` and ``n_pos``.

    All rules are evaluated in a single pass; only the aggregated rows are exploded per rule.
    """
    positive = F.col("y") == 1
    counts = {"n_rows": F.count("*"), "n_pos": F.count_if(positive)}
    records = []
    for i, rule in enumerate(rules):
        counts[f"tp{i}"] = F.count_if(rule.alert & positive)
        counts[f"fp{i}"] = F.count_if(rule.alert & ~positive)
        records.append(rule.labels | {"tp": F.col(f"tp{i}"), "fp": F.col(f"fp{i}")})
    group_counts = df.groupBy(*keys).agg(*alias_columns(counts))
    tp = F.col("tp")
    fp = F.col("fp")
    n_pos = F.col("n_pos")
    return group_counts.select(
        *keys, "n_rows", n_pos, stack_records(records)
    ).withColumns(
        precision_recall_f1(tp, fp, n_pos - tp)
        | {"tn": F.col("n_rows") - n_pos - fp, "fn": n_pos - tp}
    )


def classification_report(
    df: DataFrame, keys: Sequence[str], alert: Column
) -> DataFrame:
    """Compute per-class metrics and their macro and weighted averages for each group."""
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    n_0, n_1, n = tn + fp, tp + fn, tn + fp + fn + tp
    class_0 = precision_recall_f1(tn, fn, fp)
    class_1 = precision_recall_f1(tp, fp, fn)
    macro = {name: (class_0[name] + class_1[name]) / 2 for name in RATIOS}
    weighted = {
        name: (class_0[name] * n_0 + class_1[name] * n_1) / n for name in RATIOS
    }
    entries = [
        {"entry": "class_0", **class_0, "support": n_0},
        {"entry": "class_1", **class_1, "support": n_1},
        {"entry": "macro", **macro, "support": n},
        {"entry": "weighted", **weighted, "support": n},
    ]
    accuracy = ((tn + tp) / n).alias("accuracy")
    return alert_metrics(df, keys, alert).select(
        *keys, stack_records(entries), accuracy
    )


def pivot_variants(
    results: DataFrame, keys: Sequence[str], prefixes: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per group, with prefixed ``ERROR_METRICS`` columns for each variant."""
    columns = {
        f"{prefix}_{metric}": F.max(F.when(F.col("variant") == variant, F.col(metric)))
        for variant, prefix in prefixes.items()
        for metric in ERROR_METRICS
    }
    return results.groupBy(*keys).agg(*alias_columns(columns))


def macro_averages(metrics: Sequence[str] = SUMMARY_METRICS) -> list[Column]:
    """Build mean aggregates that weight every case equally, regardless of its length."""
    return [stable_mean(metric).alias(metric) for metric in metrics]


def summarize(
    results: DataFrame, keys: Sequence[str], metrics: Sequence[str] = SUMMARY_METRICS
) -> DataFrame:
    """Return the case count and mean ``metrics`` per group."""
    return results.groupBy(*keys).agg(
        F.count("*").alias("n_cases"), *macro_averages(metrics)
    )


def summarize_valid(
    results: DataFrame, keys: Sequence[str], target_recall: float
) -> DataFrame:
    """Average metrics and count ``ok`` cases per group. Skipped cases must have null metrics."""
    return results.groupBy(*keys).agg(
        *macro_averages(),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count("*").alias("n_total"),
        F.lit(float(target_recall)).alias("target_recall"),
    )


def recall_shortfall(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count cases below the recall target and measure the shortfall, per group and target."""
    shortfall = F.greatest(F.col("target_recall") - F.col("recall"), F.lit(0.0))
    return (
        results.withColumn("shortfall", shortfall)
        .groupBy(*keys, "target_recall")
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if(F.col("shortfall") > 0).alias("n_below"),
            stable_mean("shortfall").alias("mean_shortfall"),
            F.min("recall").alias("worst_recall"),
        )
    )


def null_unless_ok(*names: str) -> list[Column]:
    """Return the named columns, set to null where ``status`` is not ``ok``."""
    return [F.when(F.col("status") == "ok", F.col(name)).alias(name) for name in names]


def rank_models(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``model_rank`` by descending ROC AUC, breaking ties at nine decimals by model name."""
    rank_window = Window.partitionBy(*keys).orderBy(
        F.round("roc_auc", 9).desc(), "model"
    )
    return summary.withColumn("model_rank", F.dense_rank().over(rank_window))


def rank_targets_by_cost(
    results: DataFrame,
    keys: Sequence[str],
    miss_cost: int = MISS_COST,
    false_alarm_cost: int = FALSE_ALARM_COST,
) -> DataFrame:
    """Compute mean metrics per group and recall target, ranked by misclassification cost.

    All targets in a group cover the same cases, so ranking by integer total cost is exact.
    """
    total_cost = F.sum(miss_cost * F.col("fn") + false_alarm_cost * F.col("fp")).alias(
        "total_cost"
    )
    targets = results.groupBy(*keys, "target_recall").agg(
        F.count("*").alias("n_cases"), *macro_averages(), total_cost
    )
    rank_window = Window.partitionBy(*keys).orderBy("total_cost", "target_recall")
    return targets.select(
        *targets.columns[:-1],
        (F.col("total_cost") / F.col("n_cases")).alias("cost"),
        F.row_number().over(rank_window).alias("cost_rank"),
    )
