"""These tests use made-up nonsense words in place of real toxic terms."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from herdflow.llm import plans
from herdflow.llm.toxicity import ToxicityModel
from tests.llm.corpora import EDGE_CASE_ROWS, ZipfTextGenerator, documents, labels


def score_texts(spark, model, texts):
    scores_df = documents(spark, enumerate(texts)).select(model.score("text"))
    return np.array([row[0] for row in scores_df.collect()])


@pytest.fixture(scope="module")
def prose():
    return ZipfTextGenerator(0)


@pytest.fixture(scope="module")
def model(spark, prose):
    """Fit a model whose positive examples contain a toxic term or a specific bigram of benign words."""
    phrases = [
        "pickle green",
        "green pickle",
        "green and pickle",
        "zorblat",
        "",
        "zorbling",
    ] * 100
    texts = [
        " ".join([prose.text(20), phrase, prose.text(20), phrase]) for phrase in phrases
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(len(texts))]
    return ToxicityModel.fit(
        documents(spark, enumerate(texts)), labels(spark, label_rows)
    )


def test_score_reflects_words_inflections_and_word_order(spark, prose, model):
    phrases = ["zorblat", "zorbish", "green pickle", "pickle green", "green", "quuxish"]
    texts = [
        f"{prose.text(15)} {phrase} {prose.text(5)} {phrase}" for phrase in phrases
    ]
    assert list(score_texts(spark, model, texts) >= 0.5) == [True] * 3 + [False] * 3


def test_benign_text_does_not_dilute_toxic_passage(spark, prose, model):
    benign_text = prose.text(20_000)
    toxic_text = " ".join(f"{prose.text(9)} zorblat" for _ in range(15))
    scores = score_texts(
        spark, model, [benign_text, f"{benign_text} {toxic_text}", benign_text]
    )
    assert scores[0] == scores[2] < 0.5 <= scores[1]


def test_learns_toxic_term_that_also_occurs_in_long_benign_texts(spark, prose):
    toxic_texts = [
        f"{prose.text(15)} zorblat {prose.text(15)} zorblat" for _ in range(12)
    ]
    long_benign_texts = [
        f"{prose.text(3000)} zorblat {prose.text(3000)}" for _ in range(12)
    ]
    short_benign_texts = [prose.text(32) for _ in range(12)]
    texts = toxic_texts + long_benign_texts + short_benign_texts
    label_rows = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))
    ]
    model = ToxicityModel.fit(
        documents(spark, enumerate(texts)), labels(spark, label_rows)
    )
    toxic_text = f"{prose.text(15)} zorblat {prose.text(15)} zorblat"
    benign_text = prose.text(32)
    assert list(score_texts(spark, model, [toxic_text, benign_text]) >= 0.5) == [
        True,
        False,
    ]


def test_conditional_probabilities_sum_to_one(model):
    models = model.models.value
    outcomes = np.append(models.words, np.uint64(12345))
    for context in outcomes[[0, 1, 2, 50, -2, -1]]:
        bigrams = np.column_stack([np.full(len(outcomes), context), outcomes]).ravel()
        assert models.probabilities(bigrams)[:, ::2].sum(axis=1) == pytest.approx(
            1, abs=1e-4
        )


def test_accuracy_on_held_out_documents(spark, large_sample):
    scores_df = plans.toxicity_scores(spark, large_sample)
    labeled_df = scores_df.where("held_out").join(
        plans.read_labels(spark, large_sample, "toxic"), "doc_id"
    )
    positive_rates = dict(labeled_df.groupBy("label").agg(F.avg("predicted")).collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_edge_case_rows(spark, model):
    texts = [text for _, text in EDGE_CASE_ROWS]
    assert all(score_texts(spark, model, texts) < 0.5)
    small_model = ToxicityModel.fit(
        documents(spark, EDGE_CASE_ROWS), labels(spark, [(1, 0), (4, 1), (5, None)])
    )
    scores = score_texts(spark, small_model, texts)
    assert all((scores >= 0) & (scores <= 1)) and scores[0] == scores[1] == scores[2]


@pytest.mark.parametrize(
    "rows, known, score", [([], [], 0), (EDGE_CASE_ROWS, [(4, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, rows, known, score):
    model = ToxicityModel.fit(documents(spark, rows), labels(spark, known))
    assert set(score_texts(spark, model, [None, "any text"])) == {score}
