import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from herdflow.llm import plans
from herdflow.llm.logistic import fit_lasso_logistic, sigmoid
from herdflow.llm.quality import QualityModel, text_statistics
from herdflow.llm.rule_ensemble import RuleEnsemble
from tests.llm.corpora import EDGE_CASE_ROWS, documents, labels


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(5000, 6))
    weights = rng.uniform(1, 2, 5000)
    targets = rng.random(5000) < sigmoid(1 + 2 * features[:, 0] - features[:, 1])
    intercept, coefficients = fit_lasso_logistic(
        features, targets, weights, penalty=0.04
    )
    residuals = (
        (sigmoid(intercept + features @ coefficients) - targets)
        * weights
        / weights.sum()
    )
    assert list(np.sign(coefficients)) == [1, -1, 0, 0, 0, 0]
    assert [residuals.sum(), *residuals @ features[:, :2]] == pytest.approx(
        [0, -0.04, 0.04], abs=1e-8
    )
    assert np.abs(residuals @ features[:, 2:]).max() <= 0.04


def test_rules_learn_conjunction_and_compile_to_native_spark_expressions(spark):
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(2000) for name in "abcd"} for _ in range(2)
    )
    targets = [
        (features["a"] > 0.5) & (features["b"] <= 0.3)
        for features in (train_features, test_features)
    ]
    model = RuleEnsemble.fit(
        train_features, targets[0].astype(int), np.ones(2000), penalty=0.005
    )
    assert len(model.weights) <= 8 and " and " in str(model)

    scored = spark.createDataFrame(pa.table(test_features)).select(
        model.probability(F.struct(*"abcd"))
    )
    scores = scored.toArrow()[0].to_numpy()
    logits = model.intercept + sum(
        w * rule.holds(test_features) for rule, w in model.weights.items()
    )
    assert scores == pytest.approx(sigmoid(logits))
    assert np.mean((scores > 0.5) == targets[1]) > 0.99
    assert "Python" not in scored._jdf.queryExecution().executedPlan().toString()


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(
        spark, [(1, "go go go go\nNOW$ 12."), (2, None), (3, "12.")]
    ).coalesce(1)
    first_stats, null_stats, last_stats = (
        row[0].asDict() for row in docs.select(text_statistics("text")).collect()
    )
    assert first_stats == pytest.approx(
        {
            "letter_share": 11 / 20,
            "capital_share": 3 / 20,
            "digit_share": 2 / 20,
            "punctuation_share": 1 / 20,
            "symbol_share": 1 / 20,
            "words": 6,
            "words_per_line": 3,
            "mean_word_bytes": 15 / 6,
            "short_word_share": 5 / 6,
            "stutter_share": 3 / 6,
            "repeated_word_share": 3 / 6,
            "repeated_trigram_share": 1 / 6,
        }
    )
    assert set(null_stats.values()) == {0} and last_stats["stutter_share"] == 0


def test_accuracy_on_held_out_documents(spark, sample):
    scores = plans.quality_scores(spark, sample)
    labeled_scores = scores.where("held_out").join(
        plans.read_labels(spark, sample, "quality"), "doc_id"
    )
    accuracy = F.avg((F.col("predicted") == F.col("label")).cast("int"))
    assert (
        min(row[1] for row in labeled_scores.groupBy("label").agg(accuracy).collect())
        >= 0.9
    )


def test_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    training_labels = labels(spark, [(1, 0), (2, 0), (3, 0), (4, 1), (5, 1), (6, None)])
    model = QualityModel.fit(docs, training_labels)
    scores = [row[0] for row in docs.select(model.score("text")).collect()]
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] < scores[3]
    )
    filtered_docs = model.keep_good(docs)
    assert filtered_docs.columns == docs.columns and filtered_docs.count() == sum(
        score >= 0.7 for score in scores
    )


@pytest.mark.parametrize(
    "rows, known, score", [([], [], 1), (EDGE_CASE_ROWS, [(4, 0)], 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, rows, known, score):
    model = QualityModel.fit(documents(spark, rows), labels(spark, known))
    assert set(
        documents(spark, EDGE_CASE_ROWS).select(model.score("text")).collect()
    ) == {(score,)}
