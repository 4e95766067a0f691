"""Test min-max hashing, connected components and near-duplicate grouping against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from oxywarn.llm import near_duplicates
from oxywarn.llm.components import connected_components
from oxywarn.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from oxywarn.llm.shingles import MinMaxHash, compute_shingle_sets
from tests.conftest import override_settings
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    sorted_rows,
    edge_case_rows,
    random_prose,
    random_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def reference_components(n_nodes: int, edges) -> list[set[int]]:
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            for node in (merged := components[a] | components[b]):
                components[node] = merged
    return components


def brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(row[1]) for row in rows]
    overlaps = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(range(len(rows)), 2)
    }
    edges = [
        x
        for x, n in overlaps.items()
        if n and 7 * n >= 3 * (len(sets[x[0]]) + len(sets[x[1]]))
    ]
    results = []
    for row, shingle_set, component in zip(
        rows, sets, reference_components(len(rows), edges)
    ):
        min_doc_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        results.append((row[0], len(shingle_set), min_doc_id, row[0] == min_doc_id))
    return sorted_rows(results)


def test_hashing_preserves_shingle_set_sizes_and_overlaps():
    texts = [row[1] or "" for row in edge_case_rows()]
    texts += [
        "a b c d e f",
        " A  b\vc\fd\re ",
        "a b c d",
        "a b c",
        "É b c",
        "é b c",
        "a " * 9,
    ]
    hashed = compute_shingle_sets(pa.array(["skipped", *texts])[1:])
    for (a, hashes_a), (b, hashes_b) in combinations(zip(texts, hashed), 2):
        assert len(hashes_a) == len(shingles(a))
        assert len(np.intersect1d(hashes_a, hashes_b)) == len(shingles(a) & shingles(b))


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(1)
    hasher = MinMaxHash(n_permutations=60)
    unions = rng.integers(2**63, size=(3000, 4), dtype=np.uint64)
    a = hasher.signatures(list(unions[:, :3]))
    b = hasher.signatures(list(unions[:, 1:]))
    estimates = (a == b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * 0.25 / 120


def test_lsh_bands_collide_at_threshold_and_rarely_for_dissimilar_pairs():
    unions = np.random.default_rng(2).integers(2**63, size=(2000, 80), dtype=np.uint64)

    def compute_collision_rate(n_exclusive: int) -> float:
        a = list(unions[:, n_exclusive:])
        b = list(unions[:, :-n_exclusive])
        return (MinMaxHash().bands(a) == MinMaxHash().bands(b)).any(axis=1).mean()

    assert compute_collision_rate(10) == 1
    assert compute_collision_rate(32) < 0.03


def test_connected_components_on_graph_larger_than_one_task(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(199, n) for n in range(100, 150)]
        + [(70, 71)] * 2
    )
    edges_df = spark.createDataFrame(edges, "a long, b long")
    actual = connected_components(edges_df, task_links=30).toPandas()
    assert actual.node.is_unique
    expected = {
        frozenset(nodes) for nodes in reference_components(200, edges) if len(nodes) > 1
    }
    assert set(actual.groupby("component").node.agg(frozenset)) == expected


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(3)
    base = random_prose(rng, 120)
    passage = random_prose(rng, 100)
    chain_words = random_words(rng, 200)
    boundary_words = random_words(rng, 12)
    texts = [
        *[base] * 5,
        *(replace_random_words(rng, base, rng.randint(1, 5)) for _ in range(150)),
        *(f"{random_prose(rng, rng.randint(8, 40))} {passage}" for _ in range(150)),
        *(" ".join(chain_words[n : n + 64]) for n in range(0, 130, 8)),
        *(
            " ".join(boundary_words[:10]),
            " ".join(boundary_words),
            "one two",
            "ONE  two",
            "one two three",
        ),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    assert sorted_rows(
        find_near_duplicate_groups(make_documents(spark, rows))
    ) == brute_force_duplicates(rows)


def test_skewed_buckets_need_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(4)
    pair_counts = []
    original_confirmed = near_duplicates._confirmed
    base = random_prose(rng, 150)
    passage = random_prose(rng, 100)
    texts = [replace_random_words(rng, base, 1) for _ in range(600)]
    texts += [f"{passage} {' '.join(random_words(rng, 22))}" for _ in range(600)]

    def spy_confirmed(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    assert (
        find_near_duplicate_groups(make_documents(spark, enumerate(texts)))
        .where("kept")
        .count()
        == 601
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = make_documents(spark, edge_case_rows())
    with override_settings(spark, broadcastValues=0, heavyGroupRows=1):
        deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        row for index, row in enumerate(edge_case_rows()) if index not in (7, 11)
    ]
    assert sorted_rows(deduplicated_df) == sorted_rows(make_documents(spark, expected))


def test_empty_input_returns_no_groups(spark):
    groups_df = find_near_duplicate_groups(make_documents(spark, []))
    assert groups_df.isEmpty()
    assert dict(groups_df.dtypes) == dict.fromkeys(groups_df.columns, "bigint") | {
        "kept": "boolean"
    }
