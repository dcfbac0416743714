"""Test text signals against a Python reference, and the label model against known accuracies."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywick.llm import queries
from tallywick.llm.label_model import fit_label_model
from tallywick.llm.quality_rules import evaluate_quality
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    create_documents_df,
    generate_prose,
    query_corpus_tables,
    with_conflicting_columns,
)

BASE_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_base_signals(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_base_signals_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a\n", "é😀<\t", "\n", " \r\n", "\u00a0\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "b " * 40_000,
        f"{generate_prose(0, 40_000)} {generate_prose(0, 12)}",
    ]
    rows = [*enumerate(texts), (None, generate_prose(1)), (0, texts[0])]
    result_df = evaluate_quality(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_rows_equal(
        result_df.select("doc_id", *BASE_SIGNAL_COLUMNS),
        [(n, *compute_reference_base_signals(t or "")) for n, t in rows],
    )
    assert result_df.filter(
        "base_failed AND kept OR NOT p_good BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_accuracies_and_outperforms_majority_vote(spark):
    rng = np.random.default_rng(0)
    accuracy = np.array([0.97, 0.9, 0.6, 0.6, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracy, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    votes_df = spark.createDataFrame(
        zip(votes.tolist(), (true_labels[:, 0] > 0).tolist()), ["votes", "good"]
    )
    model = fit_label_model(votes_df, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracy] * 2, 0.05
    )
    num_correct = votes_df.filter(
        (model.probability(F.col("votes")) >= 0.5) == F.col("good")
    ).count()
    assert num_correct > 1.04 * np.sum(
        (votes.sum(axis=1) >= 0) == (true_labels[:, 0] > 0)
    )


def test_single_failed_rule_does_not_reject_good_document(spark):
    low_quality = [generate_prose(n).replace(" ", "### ") + "###" for n in range(20)]
    unpunctuated = [generate_prose(n).replace(".", "") for n in range(20, 30)]
    texts = low_quality + unpunctuated + [generate_prose(n) for n in range(30, 130)]
    rows = sorted(
        evaluate_quality(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.kept for row in rows] == [False] * 20 + [True] * 110
    # This rule fails only good documents and passes all low-quality ones, so it gets zero weight.
    assert rows[25].votes["closed_lines"] == -1 and rows[25].p_good == rows[50].p_good


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_prose(n, 20 + 9 * n)) for n in range(60)]
    )
    assert all(row.kept for row in evaluate_quality(docs_df).collect())


def test_verdicts_agree_with_unseen_labels(spark, sample_dir):
    labels_by_doc = dict(
        query_corpus_tables(sample_dir, "SELECT doc_id, quality FROM labels")[1]
    )
    rows = (
        queries.quality_rule_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .collect()
    )
    for label, min_recall in [(0, 0.9), (1, 0.99)]:
        assert (
            np.mean(
                [r.kept == label for r in rows if labels_by_doc.get(r.doc_id) == label]
            )
            >= min_recall
        )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []
