"""One logistic model per case, each fitted on that case's own earlier rows."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oxywarn.models import newton
from oxywarn.models.learners import empty_scores
from oxywarn.models.training_set import balanced_weight, center_and_scale
from oxywarn.operators.skew import HeavyGroups, find_heavy_groups
from oxywarn.runtime import materialize

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(newton)

_SOLVER_STATE_SCHEMA = "case_id long, coefficients array<double>, step array<double>, best double, done boolean"
_LOSS_TERMS_SCHEMA = "case_id long, term long, value double"


def score_with_per_case_models(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the features with a ``score``. Each case needs both labels in its ``train`` split.

    There are too many cases to fit each with MLlib. A normal-sized case is fitted within one task.
    Large (skewed) cases run the same Newton steps together, with one pass over their rows per step.
    """
    schema = empty_scores(rows, features).schema

    def score_small_cases(cases: DataFrame) -> DataFrame:
        by_case = cases.groupBy("case_id")
        return by_case.applyInArrow(
            lambda case: newton.score_case(case, features), schema
        )

    large_cases = find_heavy_groups(rows, ["case_id"])
    if large_cases is None:
        return score_small_cases(rows)
    design_rows = materialize(
        _with_design(large_cases.select(rows), features, large_cases), "design"
    )
    with_coefficients = large_cases.join(
        design_rows, _fit_large_cases(design_rows, len(features) + 1, large_cases)
    )
    products = F.zip_with(
        "design", "coefficients", lambda value, weight: value * weight
    )
    margin = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    scored = with_coefficients.withColumn("score", 1 / (1 + F.exp(-margin))).select(
        schema.names
    )
    return score_small_cases(large_cases.exclude(rows)).unionByName(scored)


def _with_design(
    rows: DataFrame, features: Sequence[str], large_cases: HeavyGroups
) -> DataFrame:
    """Replace the features with a standardised ``design`` array and add a class-balancing ``weight``."""
    scalings = F.array(*map(center_and_scale, features)).alias("scalings")
    by_case = rows.filter(F.col("split") == "train").groupBy("case_id")
    case_stats = by_case.agg(
        scalings, F.count("*").alias("n_rows"), F.sum("y").alias("n_pos")
    )
    scaled = [
        (F.col(name) - F.col("scalings")[index].center) / F.col("scalings")[index].scale
        for index, name in enumerate(features)
    ]
    return large_cases.join(rows, materialize(case_stats, "moments")).select(
        *rows.drop(*features).columns,
        F.array(*scaled, F.lit(1.0)).alias("design"),
        balanced_weight(F.col("n_rows"), F.col("n_pos")).alias("weight"),
    )


def _fit_large_cases(
    design_rows: DataFrame, n_coefs: int, large_cases: HeavyGroups
) -> DataFrame:
    """Fit the ``coefficients`` of each large case with distributed Newton steps."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            case_ids = batch["case_id"].to_numpy()
            for case_id in np.unique(case_ids):
                rows = batch.filter(case_ids == case_id)
                design = rows["design"].flatten().to_numpy().reshape(-1, n_coefs)
                y = rows["y"].to_numpy()
                weights = rows["weight"].to_numpy()
                case_terms = newton.compute_loss_terms(
                    design, y, weights, rows["coefficients"][0].values.to_numpy()
                )
                terms = np.concatenate(case_terms, axis=None)
                columns = [
                    np.full(len(terms), int(case_id)),
                    np.arange(len(terms)),
                    terms,
                ]
                yield pa.record_batch(columns, names=["case_id", "term", "value"])

    def update_state(state_table: pa.Table, totals: pa.Table) -> pa.Table:
        if totals.num_rows == 0:
            return state_table
        (state_row,), terms = (
            state_table.to_pylist(),
            totals.sort_by("term")["value"].to_numpy(),
        )
        state = newton.Search(
            *(np.array(state_row[name]) for name in newton.Search._fields)
        )
        hessian = terms[1 + n_coefs :].reshape(n_coefs, n_coefs)
        next_state = state.advance(terms[0], terms[1 : 1 + n_coefs], hessian)._asdict()
        fields = {
            name: np.asarray(value).tolist() for name, value in next_state.items()
        }
        return pa.Table.from_pylist([state_row | fields], state_table.schema)

    zeros = F.array_repeat(F.lit(0.0), n_coefs)
    initial_state = dict(
        zip(newton.Search._fields, (zeros, zeros, F.lit(math.inf), F.lit(False)))
    )
    cases = large_cases.members.select(F.col("case_id").cast("long"))
    states = materialize(cases.withColumns(initial_state), "searches")
    train_rows = design_rows.filter(F.col("split") == "train").select(
        "case_id", "design", "y", "weight"
    )
    for _ in range(newton.MAX_STEPS):
        unconverged = states.filter(~F.col("done")).select("case_id", "coefficients")
        if unconverged.isEmpty():
            break
        partial_sums = large_cases.join(train_rows, unconverged).mapInArrow(
            compute_partial_sums, _LOSS_TERMS_SCHEMA
        )
        totals = partial_sums.groupBy("case_id", "term").agg(
            F.sum("value").alias("value")
        )
        cogrouped = states.groupBy("case_id").cogroup(totals.groupBy("case_id"))
        states = materialize(
            cogrouped.applyInArrow(update_state, _SOLVER_STATE_SCHEMA), "searches"
        )
    return states.select("case_id", "coefficients")
