"""Tests for toxicity scoring. All abusive sentences are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from guildmart.llm.label_model import LabelModel
from guildmart.llm.toxicity import THRESHOLD, fit_toxicity_model, toxicity_score
from guildmart.llm.voters import PATTERNS, LabelingFunctions
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose


def score_texts(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, list(enumerate(texts)))
        .select(toxicity_score(model))
        .collect()
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(100_000) < 0.2
    rates = np.where(
        true_labels[:, None],
        [0.7, 0.6, 0.5, 0.6, 0.5, 0.1],
        [0.02, 0.03, 0.01, 0.05, 0.08, 0.1],
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.005)]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))

    assert model.accuracies == pytest.approx(
        [true_labels[fired].mean() for fired in votes.T], abs=0.03
    )
    assert model.pairs == [(4, 6)]
    single_vote_prob, correlated_votes_prob = model.posterior(
        np.array([[0, 0, 0, 0, 1, 0, 0], [0, 0, 0, 0, 1, 0, 1]], bool)
    )
    assert correlated_votes_prob == pytest.approx(single_vote_prob, abs=0.05)


def test_labeling_functions_match_words_stems_and_patterns():
    labeling_fns = LabelingFunctions(
        {"words": ["crétin", "fool"], "stems": ["idio*"], "none": []}, PATTERNS
    )
    texts = ["«CRÉTIN»", "foolproof idiocy", "", "Oh, shut up, you’re a fo", "ol"]
    votes = labeling_fns.unpacked(labeling_fns.votes(pa.array(texts)).to_numpy())
    assert [np.array(labeling_fns.names)[row].tolist() for row in votes] == [
        ["words"],
        ["stems"],
        [],
        ["dismissal"],
        [],
    ]


def test_classifier_learns_term_not_covered_by_labeling_functions(spark):
    rng = Random(0)
    toxic_terms = ["idiot", "pathetic", "crap", "shut up", "zorblat"]
    rows = [
        (
            n,
            " ".join(
                [generate_prose(30, n), *rng.sample(toxic_terms, 4 * (n % 4 == 0))]
            ),
        )
        for n in range(300)
    ]
    model = fit_toxicity_model(documents(spark, rows), make_labels_df(spark, []))
    texts = [
        generate_prose(30),
        "crap",
        "crap zorblat",
        generate_prose(9000) + " pathetic idiot",
    ]
    clean_score, known_term_score, new_term_score, toxic_suffix_score = score_texts(
        spark, model, texts
    )
    assert "zorblat" not in model.voters.terms
    assert (
        clean_score < known_term_score < new_term_score / 5
        and clean_score < THRESHOLD < toxic_suffix_score
    )


def test_learns_new_language_from_labels_with_edge_case_rows(scaled_spark):
    rows = [
        (n, generate_prose(30, n) + " grubnak vexmor" * (n % 5 == 0))
        for n in range(100)
    ] + list(EDGE_CASE_ROWS)
    labels = [(n, int(n % 5 == 0)) for n in range(70)] + [
        (None, 1),
        (7, None),
        (901, 0),
        (905, 0),
        (905, 0),
        (999, 1),
    ]
    model = fit_toxicity_model(
        documents(scaled_spark, rows), make_labels_df(scaled_spark, labels)
    )
    toxic_score, *edge_scores = score_texts(
        scaled_spark, model, ["Grubnak vexmor!", *(text for _, text in EDGE_CASE_ROWS)]
    )
    assert (
        0 <= min(edge_scores)
        and max(edge_scores) < THRESHOLD < toxic_score <= 1
        and edge_scores[0] == edge_scores[1]
    )


def test_empty_table(spark):
    model = fit_toxicity_model(documents(spark, []), make_labels_df(spark, []))
    assert score_texts(spark, model, []) == [] and score_texts(
        spark, model, ["any"]
    ) == [0.5]
