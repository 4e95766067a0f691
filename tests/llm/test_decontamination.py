"""Tests comparing the prefix-filtered join with a brute-force sliding-window search."""

import random
import re

import pytest
from pyspark.sql import functions as F

from oxywarn.llm import decontamination
from oxywarn.llm.decontamination import (
    ContaminationConfig,
    compute_benchmark_overlap,
    drop_contaminated,
)
from tests.conftest import override_settings
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    sorted_rows,
    edge_case_rows,
    random_prose,
    random_words,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlaps(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ids_by_window = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - 12, bool(tokens))):
            ids_by_window.setdefault(tuple(tokens[start : start + 13]), set()).add(
                item_id
            )
    overlaps = []
    for doc_id, text, *_ in rows:
        tokens, hit_positions, matched_ids = tokenize(text), set(), set()
        for length in set(map(len, ids_by_window)):
            for start in range(len(tokens) - length + 1):
                if item_ids := ids_by_window.get(tuple(tokens[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        overlaps.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted_ids,
                20 * len(hit_positions) >= len(tokens) > 0,
            )
        )
    return sorted_rows(overlaps)


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    long_item = random_words(rng, 40)
    single_window = random_words(rng, 13)
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[20:] + random_words(rng, 5))),
        (2, " ".join(single_window)),
        (2, " ".join(single_window)),
        (3, "Zebra"),
        (4, "Éa, b_c"),
        (5, "la la la la la la la"),
        (6, None),
        (7, "?!"),
        (None, "item without any id"),
    ]
    texts = [
        " ".join(long_item),
        " ".join(long_item[:12]),
        " ".join(reversed(long_item)),
        f"{random_prose(rng, 10)} {', '.join(long_item[22:38]).upper()}; {random_prose(rng, 9)} {' '.join(single_window)}",
        " ".join(single_window + random_words(rng, 247)),
        " ".join(single_window + random_words(rng, 248)),
        " ".join(single_window[1:] + random_words(rng, 9) + single_window[:-1]),
        "zebras and ZEBRA",
        "éa b c, Éa b-c",
        "la " * 6 + "x " + "la " * 9,
        "an item without any id",
        f"{random_prose(rng, 30_000)} {' '.join(single_window)}",
    ]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (0, "zebra"),
        (None, texts[3]),
        *edge_case_rows(),
    ], items


def test_overlap_matches_brute_force(spark, corpus):
    rows, items = corpus
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA).withColumn(
        "window", F.lit("extra")
    )
    overlap_df = compute_benchmark_overlap(make_documents(spark, rows), benchmark_df)
    assert sorted_rows(overlap_df.drop("spans")) == brute_force_overlaps(rows, items)
    assert overlap_df.where("doc_id = 3").first().spans == [(10, 26), (35, 48)]


def test_drops_only_contaminated_rows_with_broadcast_disabled(spark, corpus):
    rows, items = corpus
    with override_settings(spark, broadcastValues=0, heavyGroupRows=1):
        clean_df = drop_contaminated(
            make_documents(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA)
        )
    expected_rows = [
        row for row in rows if not brute_force_overlaps([row], items)[0][-1]
    ]
    assert len(expected_rows) < len(rows)
    assert sorted_rows(clean_df) == sorted_rows(make_documents(spark, expected_rows))


def test_lower_containment_threshold_tolerates_one_replaced_word(spark):
    rng = random.Random(2)
    item = " ".join(random_words(rng, 13))
    docs = make_documents(
        spark, [(n, replace_random_words(rng, item, n)) for n in (0, 1, 7)]
    )
    config = ContaminationConfig(shingle_words=2, min_containment_percent=80)
    overlap_df = compute_benchmark_overlap(
        docs, spark.createDataFrame([(1, item)], ITEM_SCHEMA), config
    )
    assert sorted_rows(overlap_df.select("doc_id", "n_hit")) == [
        (0, 13),
        (1, 13),
        (7, 0),
    ]


def test_common_phrase_adds_no_candidates_and_plans_avoid_python_udfs(
    spark, monkeypatch, capsys
):
    rng = random.Random(3)
    materialized = {}
    original_materialize = decontamination.materialize
    phrase = " ".join(random_words(rng, 9))
    suffix = " ".join(random_words(rng, 4))

    def explain_and_materialize(df, label):
        df.explain()
        materialized[label] = original_materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(decontamination, "materialize", explain_and_materialize)
    rows = [
        (0, f"{phrase} {suffix}"),
        *((n, f"{phrase} {random_prose(rng, 9)}") for n in range(1, 50)),
    ]
    compute_benchmark_overlap(
        make_documents(spark, rows), spark.createDataFrame(rows[:1], ITEM_SCHEMA)
    ).explain()
    assert materialized["candidates"].count() == 1
    plans = capsys.readouterr().out
    assert not re.search("EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plans)


def test_empty_tables(spark):
    benchmark_df = spark.createDataFrame([(1, "a b")], ITEM_SCHEMA)
    assert compute_benchmark_overlap(make_documents(spark, []), benchmark_df).isEmpty()
    overlap_df = compute_benchmark_overlap(
        make_documents(spark, [(1, "a b")]), benchmark_df.limit(0)
    )
    assert sorted_rows(overlap_df) == [(1, 2, 0, [], [], False)]
