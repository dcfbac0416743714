"""Test the classifier's updates against the published FTRL algorithm, and its held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallywick.llm import quality_classifier, queries
from tallywick.llm.quality_classifier import FtrlOptimizer, NgramFeatures, train
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    crc32,
    create_documents_df,
    generate_prose,
    query_corpus_tables,
    with_conflicting_columns,
)


def create_labelled_corpus_df(spark, num_docs):
    """Return documents and labels: clean prose for odd IDs, prose with symbol noise for even IDs."""
    texts = [
        generate_prose(n) if n % 2 else generate_prose(n).replace(" ", "$$$ ")
        for n in range(num_docs)
    ]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(num_docs)], "doc_id long, label int"
    )
    return create_documents_df(spark, enumerate(texts)), labels_df


def test_ftrl_updates_match_reference_implementation():
    rng = np.random.default_rng(0)
    ftrl = FtrlOptimizer(rate=0.5, smoothing=1.0, l1=0.8, l2=0.1)
    state = np.zeros((2, 4))
    z = [0.0] * 4
    n = [0.0] * 4

    def compute_weight(i):
        if abs(z[i]) <= 0.8:
            return 0.0
        return -(z[i] - math.copysign(0.8, z[i])) / (
            (1.0 + math.sqrt(n[i])) / 0.5 + 0.1
        )

    for features in rng.normal(size=(200, 4)) * [1, 1, 1, 0.01]:
        label = int(features[0] > features[1])
        state = ftrl.learn(state, features, label)
        weights = list(map(compute_weight, range(4)))
        error = 1 / (1 + math.exp(-np.dot(weights, features))) - label
        for i, gradient in enumerate(error * features):
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weights[i]
            )
            n[i] += gradient**2
    assert ftrl.weights(state) == pytest.approx(list(map(compute_weight, range(4))))
    assert compute_weight(0) > 1 and compute_weight(3) == 0


def test_features_count_ngrams_within_each_text():
    ((indptr, indices, values),) = NgramFeatures().of(pa.array(["a a b!", None, "b"]))
    assert indptr.tolist() == [0, 8, 9, 11]
    # Excluding the intercept: "a" twice, then "b", "!", three bigrams and one repeated-word feature.
    assert sorted(values[1:8] ** 2 * 9) == pytest.approx([1] * 6 + [2])
    assert indices[10] in indices[:8]


def test_held_out_accuracy(spark, sample_dir):
    labels_by_doc = dict(
        query_corpus_tables(sample_dir, "SELECT doc_id, quality FROM labels")[1]
    )
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert (
        len(rows)
        == query_corpus_tables(sample_dir, "SELECT count(*) FROM documents")[1][0][0]
    )
    for row in rows:
        assert row.held_out == (crc32(row.doc_id) % 5 == 0) and row.predicted == (
            row.score >= 0.3
        )
    for label, min_recall in [(0, 0.8), (1, 0.98)]:
        held_out = [
            row
            for row in rows
            if row.held_out and labels_by_doc.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, sample_dir, tmp_path
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    for row in labels:
        row["quality"] ^= crc32(row["doc_id"]) % 5 == 0
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    scores = [
        sorted(queries.quality_scores(spark, d).collect())
        for d in (sample_dir, tmp_path)
    ]
    assert scores[0] == scores[1]


def test_distributed_training_on_bounded_sample_is_deterministic(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "EXAMPLES_PER_TASK", 20)
    docs_df, labels_df = create_labelled_corpus_df(spark, 200)
    model = train(docs_df, labels_df, max_examples=80)
    retrained_model = train(
        docs_df.repartition(7), labels_df.union(labels_df), max_examples=80
    )
    assert np.array_equal(model.weights, retrained_model.weights)
    assert np.count_nonzero(model.weights) < 80 * 400
    for doc_id, score in docs_df.select("doc_id", model.score()).collect():
        assert abs(score - doc_id % 2) < 0.3


def test_scores_edge_case_rows(spark):
    docs_df, labels_df = create_labelled_corpus_df(spark, 20)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, start=100),
        (None, "no id"),
        (3, generate_prose(3)),
    ]
    rows.append((50, generate_prose(0, 50_000)))
    edge_case_labels = [(100, 0), (101, 0), (None, 1), (103, None), (104, 7), (999, 1)]
    edge_case_labels += [(105, 0), (105, 1)]
    docs_df = with_conflicting_columns(docs_df.union(create_documents_df(spark, rows)))
    model = train(
        docs_df,
        labels_df.union(spark.createDataFrame(edge_case_labels, labels_df.schema)),
    )
    scores = docs_df.select("doc_id", model.score()).collect()
    assert len(scores) == 30 and all(0 < score < 1 for _, score in scores)
    assert dict(scores)[100] == dict(scores)[101] and dict(scores)[50] > 0.5


def test_empty_training_set_gives_neutral_scores(spark):
    docs_df, labels_df = create_labelled_corpus_df(spark, 3)
    model = train(create_documents_df(spark, []), labels_df)
    assert create_documents_df(spark, []).select(model.score()).collect() == []
    assert docs_df.select(model.score()).collect() == [(0.5,)] * 3
