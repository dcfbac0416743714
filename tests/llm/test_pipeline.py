"""Test that each pipeline stage is applied to the output of the previous stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

import corpus_pipeline
from tallywick.llm.queries import read_table
from tallywick.llm.staging import materialize_as_parquet
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())])
FOOTER = "All rights are reserved for the owner of this made-up page."


def write_corpus(data_dir, rows, labels):
    docs = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    docs = docs.append_column("n_chars", pc.utf8_length(docs["text"]).cast(pa.int64()))
    pq.write_table(docs, data_dir / "documents.parquet")
    labels = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in labels]
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_stages_remove_injected_defects_and_keep_clean_documents(spark, tmp_path):
    clean = {n: generate_prose(n) for n in range(60)}
    low_quality = {n: generate_prose(n).replace(" ", "$$$ ") for n in range(100, 130)}
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, start=300))
    # An exact duplicate, and a near-duplicate that differs only in its line breaks.
    duplicates = {200: clean[7], 201: clean[8].replace("\n", " ")}
    texts = (
        clean
        | low_quality
        | edge_cases
        | duplicates
        | {n: f"{clean[n]}\n{FOOTER}" for n in (1, 2, 3)}
    )
    rows = [(n, text, None, ["a", "b", None][n % 3]) for n, text in texts.items()]
    labels = [(n, int(n not in low_quality)) for n in texts if n % 2 or n in edge_cases]
    data_dir = write_corpus(tmp_path, [*rows, rows[9]], labels)

    docs_df = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir), name)
        stage_outputs.append(docs_df.collect())
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
    filtered, line_deduped, doc_deduped = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs[:3]
    )
    mixed, chunks = stage_outputs[3:]

    assert filtered.keys() - edge_cases.keys() == clean.keys() | duplicates.keys()
    assert line_deduped.keys() == filtered.keys() - {200}
    assert {n: line_deduped[n] for n in clean} == clean | {1: texts[1]}
    assert doc_deduped.keys() - edge_cases.keys() == clean.keys() and len(
        stage_outputs[2]
    ) == len(doc_deduped)
    assert all(
        row.text == doc_deduped[row.doc_id] for row in mixed
    ) and preserves_conflicting_columns(mixed)
    assert all(row.n_chars == len(row.text) for row in mixed if row.text)
    source_counts = Counter(row.source for row in mixed if row.doc_id in clean)
    for source, weight in {"a": 5, "b": 2, None: 1}.items():
        assert abs(source_counts[source] - 60 * weight / 8) < 2
    assert Counter(c.doc_id for c in chunks if c.start == 0) == Counter(
        r.doc_id for r in mixed
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
