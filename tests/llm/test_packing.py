"""Test best-fit bin packing with conflict constraints."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oxywarn.llm import near_duplicates
from oxywarn.llm.packing import PackingRules, best_fit, pack_documents
from oxywarn.llm.tokenizing import TextEncoder
from oxywarn.runtime import materialize
from tests.llm.corpora import make_documents, sorted_rows

LABELS = st.sampled_from([None, "a", "b", "c", "d"])
ITEM_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"


def brute_force_packing(
    chunks: list[tuple], rules: PackingRules
) -> list[tuple[int, int]]:
    bins, placements = [], []
    for length, source, cluster in chunks:
        candidates = [
            (-sum(chunk[0] for chunk in contents), bin_id)
            for bin_id, contents in enumerate(bins)
            if sum(chunk[0] for chunk in contents) + length <= rules.capacity
            and (
                source is None
                or [x[1] for x in contents].count(source) < rules.max_per_source
            )
            and (cluster is None or cluster not in [chunk[2] for chunk in contents])
        ]
        negated_offset, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (not candidates)
        bins[bin_id].append((length, source, cluster))
        placements.append((bin_id, -negated_offset))
    return placements


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 12), LABELS, LABELS), min_size=1),
    st.integers(1, 3),
)
def test_best_fit_matches_brute_force(chunks, max_per_source):
    rules = PackingRules(12, max_per_source)
    assert list(best_fit(*zip(*chunks), rules)) == brute_force_packing(chunks, rules)


def test_every_token_is_packed_once_without_conflicts(spark):
    rng = random.Random(1)
    rules = PackingRules(capacity=100, pool_pieces=300)
    rows = [
        (
            n,
            rng.randint(1, 140),
            "hot" if n % 3 == 0 else f"s{n % 10}",
            7 if n % 3 == 1 else n,
        )
        for n in range(10, 1210)
    ]
    rows += [
        (1, None, None, None),
        (2, 0, "hot", 7),
        (None, 30, None, 2),
        (3, 5000, "s1", 3),
    ]
    rows += [(4, 10, None, None)] * 40
    items_df = spark.createDataFrame(rows, ITEM_SCHEMA).withColumn(
        "pool", F.lit("extra")
    )
    packed = pack_documents(items_df, rules).toPandas()

    token_counts = Counter()
    for doc_id, n_tokens, *_ in rows:
        token_counts[doc_id or 0] += n_tokens or 0
    assert (
        packed.fillna({"doc_id": 0}).groupby("doc_id").n_tokens.sum().to_dict()
        == token_counts
    )
    assert sorted(packed.query("doc_id == 3").token_start) == list(range(0, 5000, 100))
    assert len(packed.query("doc_id == 4")) == 40

    ordered = packed.sort_values(["bin_id", "bin_offset", "n_tokens"])
    end_offsets = ordered.groupby("bin_id").n_tokens.cumsum()
    assert (
        end_offsets == ordered.bin_offset + ordered.n_tokens
    ).all() and end_offsets.max() == 100
    for column in ("source", "cluster"):
        assert not packed.dropna(subset=column).duplicated(["bin_id", column]).any()
    chunks = packed.sort_values("n_tokens", ascending=False)
    single_pool_placements = best_fit(
        list(chunks.n_tokens), list(chunks.source), list(chunks.cluster), rules
    )
    assert packed.bin_id.nunique() < 1.06 * len(
        {bin_id for bin_id, _ in single_pool_placements}
    )
    assert sorted_rows(pack_documents(items_df.repartition(5), rules)) == sorted_rows(
        pack_documents(items_df, rules)
    )


def test_token_counts_and_clusters_share_one_python_udf_pass(
    spark, capsys, monkeypatch
):
    def explain_and_materialize(df, label):
        if label == "sketches":
            df.explain()
        return materialize(df, label)

    monkeypatch.setattr(near_duplicates, "materialize", explain_and_materialize)
    docs_df = make_documents(spark, [(1, "one two"), (2, "One  two"), (3, None)])
    clustered_df = near_duplicates.select_with_cluster(
        docs_df, ["doc_id", TextEncoder().count()]
    )
    clustered_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    first_row, duplicate_row, null_row = sorted_rows(clustered_df)
    assert (
        first_row[1] == 2
        and first_row[2] == duplicate_row[2]
        and null_row == (3, 0, None)
    )


def test_empty_input_returns_no_bins(spark):
    assert pack_documents(spark.createDataFrame([], ITEM_SCHEMA)).isEmpty()


def test_rejects_zero_capacity():
    with pytest.raises(ValueError, match="positive"):
        PackingRules(capacity=0)
