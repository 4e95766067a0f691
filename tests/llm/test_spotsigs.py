"""Test SpotSigs fingerprints and pruned matching against unhashed reference signatures."""

import random
import re
from itertools import combinations

import pytest
import regex

from oxywarn.llm.spotsigs import SpotSigs
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    sorted_rows,
    edge_case_rows,
    random_prose,
    random_words,
)

CLASSIC_CONFIG = SpotSigs(
    anchors=("the", "of", "and"), chain_length=2, distance=2, spare_anchors=None
)


def reference_signatures(text: str | None) -> frozenset[tuple]:
    anchor_offsets, content_words = [("", 0)], []
    for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()):
        if word in CLASSIC_CONFIG.anchors:
            anchor_offsets.append((word, len(content_words)))
        else:
            content_words.append(word)
    return frozenset(
        (anchor, *content_words[start : start + 4 : 2])
        for anchor, start in anchor_offsets
    )


def jaccard(a: frozenset, b: frozenset) -> float:
    return len(a & b) / (len(a) + len(b) - len(a & b))


def test_compare_returns_jaccard_similarity_of_signatures(spark, capsys):
    rng = random.Random(1)
    text = random_prose(rng, 200)
    other_texts = [
        text.upper(),
        replace_random_words(rng, text, 20),
        "the the a of",
        *(row[1] for row in edge_case_rows()),
    ]
    rows = [(n, text, other) for n, other in enumerate(other_texts)] + [(99, None, "?")]
    df = spark.createDataFrame(rows, "n int, text string, other string")
    similarity_df = CLASSIC_CONFIG.compare(df, "text", {"other": "alike"}, floor=0.01)
    similarity_df.explain()
    assert not re.search(
        "EvalPython|InArrow|InPandas|Exchange", capsys.readouterr().out
    )
    for row, (_, a, b) in zip(similarity_df.orderBy("n").collect(), rows, strict=True):
        sizes = sorted([len(reference_signatures(a)), len(reference_signatures(b))])
        assert len(row.other) == 12 * len(reference_signatures(b))
        assert (row.text == row.other) == (
            reference_signatures(a) == reference_signatures(b)
        )
        assert row.alike == (
            jaccard(reference_signatures(a), reference_signatures(b))
            if 100 * sizes[0] >= sizes[1]
            else 0
        )


def test_fallback_anchors_distinguish_texts_without_stopwords(spark):
    rng = random.Random(2)
    pair = [
        " | ".join(["same", "first", "words", *random_words(rng, 300, "east")])
        for _ in range(2)
    ]
    df = spark.createDataFrame([pair], ["text", "other"])
    assert (
        CLASSIC_CONFIG.compare(df, "text", {"other": "alike"}, 0.01).first().alike == 1
    )
    assert SpotSigs().compare(df, "text", {"other": "alike"}, 0.01).first().alike < 0.2


@pytest.mark.parametrize("threshold", [0.44, 0.75])
def test_match_finds_all_pairs_meeting_threshold(spark, threshold):
    rng = random.Random(3)
    base = random_prose(rng, 300).split()
    texts = [
        replace_random_words(rng, " ".join(base[: rng.randint(30, 300)]), n % 9)
        for n in range(60)
    ]
    rows = [
        *enumerate(texts + texts[:3] + [random_prose(rng, 50) for _ in range(20)]),
        *edge_case_rows(),
    ]
    members_df, pairs_df = CLASSIC_CONFIG.match(make_documents(spark, rows), threshold)

    doc_signatures = sorted(
        ((row[0], reference_signatures(row[1])) for row in rows if row[0] is not None),
        reverse=True,
    )
    canonical_ids = {signatures: doc_id for doc_id, signatures in doc_signatures}
    assert sorted_rows(members_df) == sorted_rows(
        (doc_id, canonical_ids[signatures]) for doc_id, signatures in doc_signatures
    )
    all_pairs = combinations(canonical_ids, 2)
    scored_pairs = [
        (*sorted((canonical_ids[a], canonical_ids[b])), jaccard(a, b))
        for a, b in all_pairs
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert len(expected) > 20 and sorted_rows(pairs_df) == sorted_rows(expected)


def test_empty_input_returns_no_matches(spark):
    assert all(df.isEmpty() for df in SpotSigs().match(make_documents(spark, [])))
