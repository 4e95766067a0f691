"""Test Kneser-Ney models against the textbook formula, and language ID on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from oxywarn.llm import kneser_ney
from oxywarn.llm.calibration import Calibration
from oxywarn.llm.kneser_ney import (
    Ngrams,
    count_ngrams,
    compute_cross_entropies,
    estimate,
    ngram_reader,
)
from oxywarn.llm.language import (
    LanguageTrainingConfig,
    _get_top_two_languages,
    fit_language_identifier,
)
from oxywarn.runtime import materialize
from tests.llm.corpora import (
    SYLLABLES,
    make_documents,
    sorted_rows,
    edge_case_rows,
    random_prose,
)

TRAINING_TEXTS = ["The cat, the hat!", "  a bat & 12 rats", "", "that"]


def trigrams(text: str) -> list[str]:
    padded = "  " + "".join(f"{word} " for word in re.findall("[a-z]+", text.lower()))
    return [padded[n : n + 3] for n in range(len(padded) - 2)]


def reference_probability(gram: str, counts: Counter) -> float:
    if not gram:
        return 2**-16
    backoff_prob = reference_probability(
        gram[1:], Counter(observed[1:] for observed in counts)
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == gram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    return (
        max(counts[gram] - 0.75, 0) + 0.75 * len(context_counts) * backoff_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def counts(spark):
    texts_df = spark.createDataFrame(
        [("en", text) for text in TRAINING_TEXTS], ["part", "text"]
    )
    return materialize(
        count_ngrams(texts_df, ngram_reader(3)).withColumnRenamed("part", "lang"), "n"
    )


def test_cross_entropy_matches_recursive_reference(counts):
    trigram_counts = Counter(gram for text in TRAINING_TEXTS for gram in trigrams(text))
    assert dict(counts.select("gram", "count").collect()) == trigram_counts
    texts = ["the rat", "?", "Zebra-hat", "t"]
    surprisals = [
        [
            -math.log2(reference_probability(gram, trigram_counts))
            for gram in trigrams(text)
        ]
        or [0]
        for text in texts
    ]
    models = [estimate(counts, 3, 0.75, 1000).common["en"]]
    actual = compute_cross_entropies(models, ngram_reader(3).read(pa.array(texts)))
    np.testing.assert_allclose(actual[:, 0], [np.mean(bits) for bits in surprisals])


@pytest.mark.parametrize("max_common", [0, 30])
def test_cross_entropy_with_joined_rare_terms_matches_reference(
    spark, counts, max_common
):
    models = estimate(counts, 3, 0.75, max_common)
    common_model = models.common["en"]
    assert (
        max_common // 2
        <= len(common_model.grams.keys) + len(common_model.contexts.keys)
        <= max_common
    )

    trigram_counts = Counter(gram for text in TRAINING_TEXTS for gram in trigrams(text))
    texts = ["the rat that the cat", "the rat that the cat", "?", "Zebra-hat", "t", ""]
    surprisals = [
        [
            -math.log2(reference_probability(gram, trigram_counts))
            for gram in trigrams(text)
        ]
        or [0]
        for text in texts
    ]
    docs = make_documents(spark, enumerate(texts))
    scored_df = models.measure(
        docs, "bits", lambda entropies, _: pa.array(entropies[:, 0]), pa.float64()
    )
    actual = [row.bits for row in scored_df.orderBy("doc_id").collect()]
    np.testing.assert_allclose(actual, [np.mean(bits) for bits in surprisals])


def test_predictions_are_independent_of_broadcast_model_size(spark):
    rng = random.Random(2)
    rows = [
        (n, random_prose(rng, 30, lang), lang)
        for n, lang in enumerate(["north", "south", "east"] * 40)
    ]
    docs = make_documents(spark, rows + edge_case_rows())
    full_identifier = fit_language_identifier(docs)
    split_identifier = fit_language_identifier(
        docs, LanguageTrainingConfig(max_common=500)
    )
    assert (
        full_identifier.models.rare is None
        and split_identifier.models.rare.count() > 500
    )

    result_df = split_identifier.identify(
        full_identifier.identify(docs, "whole"), "split"
    )
    assert result_df.columns == [*docs.columns, "whole", "split"]
    predictions = result_df.select("whole", "split").collect()
    assert len(predictions) == docs.count()
    for full_prediction, split_prediction in predictions:
        assert split_prediction.asDict() == pytest.approx(full_prediction.asDict())


def test_conditional_probabilities_sum_to_one(counts):
    model = estimate(counts, 3, 0.75, 1000).common["en"]
    grams = np.array(
        [(ord("t"), ord("h"), codepoint) for codepoint in range(1, 2**16 + 1)],
        np.uint32,
    )
    single_gram_texts = Ngrams(grams, np.arange(len(grams)), np.ones(len(grams), int))
    assert np.exp2(
        -compute_cross_entropies([model], single_gram_texts)
    ).sum() == pytest.approx(1)


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark):
    rng = random.Random(1)
    languages = ["north", "south"] * 200
    rows = [
        (n, random_prose(rng, rng.randint(8, 80), lang), lang)
        for n, lang in enumerate(languages)
    ]
    identifier = fit_language_identifier(
        make_documents(spark, rows[:300] + edge_case_rows())
    )
    assert set(identifier.languages) == set(SYLLABLES) - {"east"}

    unknown_lang_rows = [
        (501, random_prose(rng, 40, "east")),
        (502, "kwyjibo xvzkp fjgw bpvk zzyw"),
    ]
    docs = make_documents(spark, rows[300:] + unknown_lang_rows + edge_case_rows())
    result_df = identifier.identify(docs).select("doc_id", "verdict.*")
    predictions = result_df.toPandas().set_index("doc_id").sort_index()
    held_out = predictions.loc[list(range(300, 400))]
    assert list(held_out.lang) == languages[300:]
    assert not held_out.rejected.any() and held_out.score.min() > 0.8
    assert (
        predictions.rejected[[501, 502]].all()
        and predictions.score[[501, 502]].max() < 0.5
    )
    non_alpha = predictions.loc[[9001, 9002, 9003, 9004]]
    assert set(zip(non_alpha.lang, non_alpha.score, non_alpha.rejected)) == {
        ("und", 0, True)
    }
    assert (predictions.lang[9006], predictions.rejected[9006]) == ("north", False)
    assert len(predictions) == docs.count() and (predictions.lang == "und").sum() == 4


def test_learns_language_from_single_training_example(spark):
    docs = make_documents(spark, [(1, "hello there", "en")])
    prediction = fit_language_identifier(docs).identify(docs).first().verdict
    assert (prediction.lang, prediction.rejected) == ("en", False)


def test_language_is_undetermined_without_training_data(spark):
    identifier = fit_language_identifier(make_documents(spark, []))
    result_df = identifier.identify(
        make_documents(spark, [(1, "hello"), (2, None)]), "v"
    )
    assert sorted_rows(result_df.select("v.lang", "v.rejected")) == [
        ("und", False),
        ("und", True),
    ]


def test_calibration_uses_all_documents_containing_letters(spark):
    rng = random.Random(3)
    rows = [
        (n, random_prose(rng, 20, lang), lang)
        for n, lang in enumerate(["north", "south"] * 60)
    ]
    docs = make_documents(
        spark, [*rows, rows[0], (None, rows[1][1], "south"), (500, "12 ?", "north")]
    )
    assert fit_language_identifier(docs).rejection.n_documents == len(rows) + 2


def test_weighted_calibration_matches_repeated_examples():
    features = np.array([[0.0], [1.0], [0.5], [3.0]])
    labels = np.array([1, 1, 0, 0])
    counts = np.array([7, 2, 1, 4])
    weighted = Calibration.fit(features, labels, counts)
    repeated = Calibration.fit(features.repeat(counts, axis=0), labels.repeat(counts))
    np.testing.assert_allclose(
        weighted.probability(features), repeated.probability(features), atol=1e-4
    )


def test_rejects_unknown_languages_despite_training_outlier(spark):
    rng = random.Random(4)
    rows = [
        (n, random_prose(rng, 80, lang), lang)
        for n, lang in enumerate(["north", "south"] * 60)
    ]
    identifier = fit_language_identifier(
        make_documents(spark, [*rows, (500, "x", "north")])
    )
    assert identifier.rejection.threshold == 0.5
    assert identifier.drop_rejected(
        make_documents(spark, [(1, "ΣΊΣΥΦΟΣ 漢字 Straße")])
    ).isEmpty()


def test_smoothing_does_not_broadcast(counts, monkeypatch, capsys):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(kneser_ney, "materialize", explain_and_materialize)
    estimate(counts, 3, 0.75, 1000)
    plans = capsys.readouterr().out
    assert "Window" in plans and "Broadcast" not in plans


def test_model_sets_are_collected_sequentially(spark, monkeypatch):
    active_calls, concurrency_levels = [], []

    def estimate_spy(*args):
        active_calls.append(args)
        models = estimate(*args)
        concurrency_levels.append(len(active_calls))
        active_calls.pop()
        return models

    monkeypatch.setattr("oxywarn.llm.language.estimate", estimate_spy)
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(TRAINING_TEXTS * 3)]
    fit_language_identifier(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )
    assert concurrency_levels == [1, 1, 1]


def test_calibration_scores_texts_in_single_udf_pass(spark, counts, capsys):
    texts_df = materialize(
        spark.createDataFrame([("the rat",), ("?",), (None,)], ["text"]), "texts"
    )
    top_languages_df = _get_top_two_languages(
        texts_df, estimate(counts, 3, 0.75, 1000), ["en"]
    )
    top_languages_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [row.is_best for row in top_languages_df.collect()] == [True, False]
