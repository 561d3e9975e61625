"""All credentials in this module are fake test data, mostly randomly generated."""

import random
import string

import numpy as np
import pytest

from herdflow.llm.automata import Automaton
from herdflow.llm.secret_scan import SecretScanner
from tests.llm.corpora import EDGE_CASE_ROWS, ZipfTextGenerator, documents

BASE62 = string.ascii_letters + string.digits


def generate_random_strings(seed, count, prefix, alphabet, length):
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def log_likelihood(automaton, text):
    return automaton.log_likelihoods(
        text.encode(), np.array([0]), np.array([len(text)])
    )[0]


def scan_spans(scanner, spark, texts):
    rows = sorted(scanner.find(documents(spark, enumerate(texts))).collect())
    return [
        [(span.kind, text[span.start : span.end], span.plain) for span in row.spans]
        for row, text in zip(rows, texts)
    ]


def test_state_merging_preserves_prefix_and_generalizes_suffix():
    automaton = Automaton.learn(
        key.encode()
        for key in generate_random_strings(0, 300, "demo_", "0123456789", 20)
    )
    assert len(automaton.next_states) <= 8
    assert np.exp2(automaton.log_probabilities).sum(axis=1) == pytest.approx(1)
    assert all(
        log_likelihood(automaton, key) > -80
        for key in generate_random_strings(1, 50, "demo_", "0123456789", 20)
    )
    assert (
        log_likelihood(automaton, "mode_" + "1" * 20)
        == log_likelihood(automaton, "demo_12x4")
        == -np.inf
    )


def test_learned_formats_detect_unseen_credentials_and_ignore_long_words(spark):
    formats = {"demo": ("demo_", BASE62, 24), "trial": ("TRIAL-", "ABCDEF0123", 14)}
    train_keys = [
        (kind, key)
        for kind, spec in formats.items()
        for key in generate_random_strings(0, 200, *spec)
    ]
    test_keys = [
        (kind, key)
        for kind, spec in formats.items()
        for key in generate_random_strings(1, 20, *spec)
    ]
    generator = ZipfTextGenerator(0)
    clean_texts = [
        "_".join(generator.words(5)) + " " + "".join(generator.words(5))
        for _ in range(300)
    ]
    texts = [f"né 😀 {key}. {generator.text(9)}" for _, key in test_keys] + clean_texts
    credentials_df = spark.createDataFrame(
        [*train_keys, (None, None)], "kind string, value string"
    )
    scanner = SecretScanner.fit(documents(spark, enumerate(texts)), credentials_df)
    expected = [[(kind, key, False)] for kind, key in test_keys] + [[]] * len(
        clean_texts
    )
    assert scan_spans(scanner, spark, texts) == expected


def test_formats_are_learned_from_the_corpus_by_default(spark):
    *assigned_keys, bare_key = generate_random_strings(0, 100, "demo_", BASE62, 24)
    generator = ZipfTextGenerator(0)
    texts = [
        bare_key,
        *(f"token={key} {''.join(generator.words(40))}" for key in assigned_keys),
    ]
    docs_df = documents(spark, enumerate(texts))
    scanner = SecretScanner.fit(docs_df)
    assert scan_spans(scanner, spark, texts[:2]) == [
        [("assign", bare_key, False)],
        [("assign", f"token={assigned_keys[0]}", True)],
    ]
    assert docs_df.select(scanner.without_secrets("text")).first()[0] == "[ASSIGN]"


def test_fixed_patterns_match_without_training_data(spark):
    digest = "0123456789abcdef" * 2
    access_key = "AKIA" + "X" * 12
    texts = [
        f'é "Api_Key" : "{digest}" {access_key}',
        f"secret=short {digest[1:]} {access_key[:-1]} to\u212aen=12345678",
    ]
    assert scan_spans(SecretScanner.fit(documents(spark, [])), spark, texts) == [
        [
            ("assign", f'Api_Key" : "{digest}', True),
            ("hex", digest, True),
            ("access", access_key, True),
        ],
        [],
    ]


def test_edge_case_rows_and_empty_input(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scanner = SecretScanner.fit(docs_df)
    assert scanner.find(docs_df).collect() == [
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert (
        docs_df.select("doc_id", scanner.without_secrets("text")).collect()
        == EDGE_CASE_ROWS
    )
    assert scanner.find(documents(spark, [])).collect() == []
