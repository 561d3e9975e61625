import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from herdflow.llm.hidden_markov import HiddenMarkov
from herdflow.llm.language_model import LanguageModel
from tests.llm.corpora import EDGE_CASE_ROWS, ZipfTextGenerator, documents

SEQUENCES = [[0, 2], [1, 3, 3, 0, 2], [3], [2, 1, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array([len(sequence) for sequence in SEQUENCES])


def tokenize(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return [*map(bytes.decode, words), ""]


def assert_unigram_scores(scores, training_rows, rows):
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1

    def build_expected_row(doc_id, tokens):
        score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        return str(doc_id), len(tokens), sum(token in counts for token in tokens), score

    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.n_known, row.base_score) for row in scores
    )
    expected = sorted(
        build_expected_row(doc_id, tokenize(text)) for doc_id, text in rows
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_forward_backward_matches_brute_force():
    hmm = HiddenMarkov.random(3, np.arange(1.0, 5.0))
    log_likelihoods = []
    expected_counts = np.zeros(hmm.counts_shape)
    for symbols in SEQUENCES:
        counts, likelihood = np.zeros(hmm.counts_shape), 0
        for path in map(np.array, product(range(3), repeat=len(symbols))):
            path_prob = hmm.start[path[0]] * hmm.transitions[path[:-1], path[1:]].prod()
            joint_prob = path_prob * hmm.emissions[symbols, path].prod()
            np.add.at(
                counts,
                ([0, *(1 + path[:-1]), *np.add(4, symbols)], [*path, *path]),
                joint_prob,
            )
            likelihood += joint_prob
        log_likelihoods.append(math.log10(likelihood))
        expected_counts += counts / likelihood
    assert list(hmm.log_likelihoods(SYMBOLS, LENGTHS)) == pytest.approx(log_likelihoods)
    assert hmm.expected_counts(SYMBOLS, LENGTHS) == pytest.approx(
        expected_counts, rel=1e-4
    )


def test_hmm_learns_word_order_and_outperforms_unigram_baseline(spark):
    nouns = ZipfTextGenerator(0, 300, "abcdef")
    verbs = ZipfTextGenerator(1, 300, "uvwxyz")
    phrases = (
        [f"{nouns.text(1)} {verbs.text(1).upper()}" for _ in range(40)]
        for _ in range(330)
    )
    rows = list(enumerate(map(" ".join, phrases)))
    shuffled = [
        (-doc_id, " ".join(nouns.random.sample(text.split(), 80)))
        for doc_id, text in rows[300:]
    ]
    model = LanguageModel.fit(
        documents(spark, rows[:300]), states=4, broadcast_tokens=200
    )
    scores = model.score(documents(spark, rows[300:] + shuffled)).collect()
    assert_unigram_scores(scores, rows[:300], rows[300:] + shuffled)
    scores_by_id = {row.doc_id: row for row in scores}
    for doc_id, _ in rows[300:]:
        assert scores_by_id[doc_id].score > max(
            scores_by_id[-doc_id].score, scores_by_id[doc_id].base_score
        )

    counts = Counter(token for _, text in rows[:300] for token in tokenize(text))
    tokens = tokenize(rows[300][1])
    symbols, _ = model.alphabet.value.look_up(pa.array(tokens))
    conditional_probs = (
        np.array([counts[token] + 1 for token in tokens]) / model.shares[symbols]
    )
    symbol_log_likelihood = model.chain.log_likelihoods(symbols, np.array([81]))[0]
    assert scores_by_id[300].score == pytest.approx(
        symbol_log_likelihood + np.log10(conditional_probs).sum()
    )


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_and_empty_tables(spark, training):
    model = LanguageModel.fit(documents(spark, training), folds=1, passes=0)
    scores = model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    assert_unigram_scores(scores, training, EDGE_CASE_ROWS)
    assert all(-math.inf < row.score < 0 for row in scores)
    assert model.score(documents(spark, [])).collect() == []
