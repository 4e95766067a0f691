"""Tests for the quality classifier and toxicity classifier chain on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from oxywarn.llm.calibration import Calibration
from oxywarn.llm.corpus import resolve_labels, collect_sample, sample_texts
from oxywarn.llm.quality import Compressors, fit_quality_model
from oxywarn.llm.stems import (
    SparseBinaryMatrix,
    distinct_stems,
    fit_linear_model,
    extract_stem_features,
)
from oxywarn.llm.toxicity import fit_chain, predict_out_of_fold
from tests.llm.corpora import (
    make_documents,
    sorted_rows,
    edge_case_rows,
    random_prose,
    random_words,
)

JUNK_TRANSFORMS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:1] * 90),
]

# Synthetic placeholders for insults and threats.
INSULTS = ["zorbag", "quixwit"]
THREATS = ["vulkrush", "gaxmash"]


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(5, 2, 20_000), np.ones(20_000)])
    true_probs = 1 / (1 + np.exp(4 - x[:, 0]))
    calibration = Calibration.fit(x, rng.random(len(x)) < true_probs)
    np.testing.assert_allclose(calibration.probability(x), true_probs, atol=0.02)


def test_resolve_labels_deduplicates_and_drops_conflicts(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, None), (4, 0), (5, 7)]
    labels_df = spark.createDataFrame(rows, "doc_id long, toxic int")
    assert sorted_rows(resolve_labels(labels_df, ["toxic"])) == [(1, 1), (4, 0)]


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    docs = make_documents(spark, [(n, "x" * 100) for n in range(200)])
    sample_df = sample_texts(docs, docs.select("doc_id"), 50)
    resampled_df = sample_texts(
        docs.repartition(2), docs.select("doc_id").repartition(5), 50
    )
    assert sample_df.count() == 50 and sorted_rows(sample_df) == sorted_rows(
        resampled_df
    )
    assert collect_sample(sample_df, 1050).num_rows == 10


def test_quality_model_generalises_to_held_out_documents(spark):
    rng = random.Random(1)
    texts = [random_prose(rng, rng.randint(40, 200)) for _ in range(700)]
    rows = [
        (n, rng.choice(JUNK_TRANSFORMS)(text) if n % 4 == 0 else text)
        for n, text in enumerate(texts)
    ]
    train_labels = [(n, int(n % 4 > 0)) for n in range(500)] + [
        (9001, 0),
        (None, 1),
        (9002, None),
    ]
    docs = make_documents(spark, rows + edge_case_rows())
    model = fit_quality_model(
        docs, spark.createDataFrame(train_labels, "doc_id long, quality int")
    )
    scores = docs.select("doc_id", model.score().alias("score")).toPandas()

    assert len(scores) == docs.count() and scores.score.between(0, 1).all()
    held_out = scores.query("500 <= doc_id < 700")
    assert ((held_out.score - (held_out.doc_id % 4 > 0)) ** 2).mean() < 0.03
    scores_by_id = scores.groupby("doc_id").score
    assert (
        scores_by_id.max()[9001] == scores_by_id.max()[9002]
        and scores_by_id.nunique()[9007] == 1
    )


def test_compression_features_weight_all_chunks_of_long_text_equally():
    # Both vocabularies are synthetic.
    rng = random.Random(1)
    bad_vocab = random_words(rng, 300, "south")
    good_vocab = random_words(rng, 300)
    dictionaries = (" ".join(bad_vocab).encode(), " ".join(good_vocab).encode())
    texts = [
        " ".join(rng.choices(vocab, k=n))
        for vocab in (good_vocab, bad_vocab)
        for n in (220, 50_000)
    ]
    texts.append(" ".join(rng.choices(good_vocab, k=600)) * 50)
    savings, min_ratios = Compressors([dictionaries], 3).measure(pa.array(texts)).T

    assert savings[0] > 0 > savings[2]
    np.testing.assert_allclose(savings[[1, 3]], savings[[0, 2]], rtol=0.5)
    assert min_ratios[4] < min_ratios[1] / 10


def test_models_return_default_scores_without_training_data(spark):
    labels_df = spark.createDataFrame(
        [(1, 1, 1)], "doc_id long, quality int, toxic int"
    )
    empty_df = make_documents(spark, [])
    docs = make_documents(spark, edge_case_rows())
    chain = fit_chain(empty_df, labels_df, ["quality", "toxic"])
    columns = [fit_quality_model(empty_df, labels_df).score(), chain.predict()["toxic"]]
    assert set(sorted_rows(docs.select(*columns))) == {(0.5, 0.0)}
    assert empty_df.select(*columns).isEmpty()


def test_stems_ignore_case_and_split_off_symbols():
    stems = distinct_stems(pa.array(["«Zorbags!» a", "", " "])).to_pylist()
    assert set(stems[0]) == {"« ", "zorb", "zorba", "zorbag", "zorbags ", "!» ", "a "}
    assert stems[1:] == [[], []]


def test_stem_features_encode_presence_repetition_and_density():
    texts = ["zorb" + " a" * 300, "zorb zorbs" + " a" * 900, "zorb"]
    matrix = extract_stem_features(pa.array(texts), ["zorb"])
    assert list(zip(matrix.rows, matrix.features)) == [
        (0, 0),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 2),
    ]


def test_out_of_fold_predictions_do_not_leak_labels():
    labels = np.arange(60.0) % 2
    folds = np.arange(60) // 20
    leaky_features = SparseBinaryMatrix(60, np.flatnonzero(labels), folds[labels == 1])
    empty_inputs = np.empty((60, 0))
    feature_masks = np.ones((3, 3), bool)
    model = fit_linear_model(
        leaky_features, empty_inputs, labels, feature_masks[0], 0.5
    )
    assert np.abs(model.probability(leaky_features, empty_inputs) - labels).max() < 0.1
    oof_predictions = predict_out_of_fold(
        leaky_features, empty_inputs, labels, folds, feature_masks, 0.5
    )
    np.testing.assert_array_equal(
        oof_predictions[labels == 1], oof_predictions[labels == 0]
    )


@pytest.fixture(scope="module")
def chained(spark):
    rng, rows, labels = random.Random(2), [], []
    for n in range(800):
        insult = int(rng.random() < 0.15)
        threat = int(rng.random() < 0.1)
        toxic_words = [rng.choice(INSULTS)] * insult + [rng.choice(THREATS)] * threat
        inflected = [
            word + rng.choice(["", "s", "ing!", "ed,"]) for word in toxic_words
        ]
        rows.append(
            (n, " ".join([random_prose(rng, 30), *inflected, random_prose(rng, 30)]))
        )
        labels.append((n, None if n % 50 == 0 else insult, threat, insult | threat))
    rows += [(8000, f"{random_prose(rng, 50_000)} “ZORBAG”"), *edge_case_rows()]
    docs = make_documents(spark, rows)
    categories = ["insult", "threat", "toxic"]
    train_labels_df = spark.createDataFrame(labels[:600], ["doc_id", *categories])
    chain = fit_chain(docs, train_labels_df, categories)
    scores = (
        docs.select("doc_id", chain.predict().alias("p"))
        .select("doc_id", "p.*")
        .toPandas()
    )
    return chain, scores.set_index("doc_id"), labels


def test_chain_predicts_all_categories_for_held_out_documents(chained):
    _, scores, labels = chained
    for doc_id, *expected in labels[601:649]:
        assert list(scores.loc[doc_id] >= 0.5) == expected


def test_final_classifier_uses_earlier_category_predictions(chained):
    chain, _, _ = chained
    assert [len(link.input_weights) for link in chain.links] == [0, 1, 2]
    assert (chain.links[-1].input_weights > 1).all()


def test_chain_flags_single_insult_in_long_text_but_not_edge_cases(chained):
    _, scores, _ = chained
    assert scores.toxic[8000] > 0.5
    edge_case_scores = scores[~scores.index.isin([*range(800), 8000])]
    assert len(edge_case_scores) == len(edge_case_rows()) and (
        edge_case_scores < 0.1
    ).all(axis=None)
