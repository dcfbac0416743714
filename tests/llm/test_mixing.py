"""Test source targets against iterative reallocation, and check systematic sampling properties."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywick.llm import queries
from tallywick.llm.mixing import (
    mix_sources,
    weights_by_name,
    plan_mix,
    round_robin_weights,
)
from tests.helpers import assert_rows_equal, group_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    create_documents_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)


def compute_reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        capped = {
            s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {s: weight for s, weight in weights.items() if s not in capped}


def count_id_size_pairs(rows):
    return Counter(
        (doc_id, len(WORD_PATTERN.findall(text or ""))) for doc_id, text, *_ in rows
    )


def assert_plan_matches_targets(plan):
    rows_by_source = group_rows(plan, "source")
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_reference_targets(sizes).items():
        rows, expected_copies = rows_by_source[source], target / (sizes[source] or 1)
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                math.floor(expected_copies) <= row.copies <= math.ceil(expected_copies)
            )
        assert abs(sum(row.copies for row in rows) - expected_copies * len(rows)) < 1
        sampled_size = sum(row.copies * row.size for row in rows)
        assert abs(sampled_size - target) <= max(row.size for row in rows)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    counts = {"Z": 4, "a": 900, "b": 40, "": 100, "\uffff": 60, "😀": 150, None: 80}
    sources = [source for source, count in counts.items() for _ in range(count)]
    random_rows = [
        (n, "w " * int(rng.paretovariate(1.2) * 9), None, s)
        for n, s in enumerate(sources)
    ]
    edge_case_rows = [(None, text, None, "b") for text in EDGE_CASE_TEXTS]
    return (
        random_rows
        + edge_case_rows
        + [(7, "one and the same", None, "a")] * 300
        + [(8, None, None, "wordless")]
    )


def test_each_source_is_within_one_document_of_target(spark, rows):
    plan = plan_mix(
        create_documents_df(spark, rows), round_robin_weights([5, 2, 1])
    ).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == count_id_size_pairs(rows)
    assert {row.copies for row in plan} == {0, 1, 2, 3}
    assert_plan_matches_targets(plan)


def test_mix_matches_plan_regardless_of_partitioning(spark, rows):
    weights = round_robin_weights([5, 2, 1])
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        plan = plan_mix(create_documents_df(spark, rows), weights).collect()
    docs = with_conflicting_columns(
        create_documents_df(spark, rows[::-1], partitions=7)
    )
    mixed_df = mix_sources(docs, weights)
    assert mixed_df.columns == docs.columns and preserves_conflicting_columns(
        mixed_df.collect()
    )
    assert set(mixed_df.collect()) <= set(docs.collect())
    planned_counts = Counter(
        (row.doc_id, row.size) for row in plan for _ in range(row.copies)
    )
    assert count_id_size_pairs(mixed_df.collect()) == planned_counts


def test_copy_counts_are_unbiased_across_sampling_offsets(spark):
    rows = [
        (size, None, None, f"source {n}") for n in range(2000) for size in (1, 2, 3)
    ]
    plan = plan_mix(
        create_documents_df(spark, rows), F.lit(1), budget=0.4, size=F.col("doc_id")
    ).collect()
    for size_group in group_rows(plan, "size").values():
        assert np.mean([row.copies for row in size_group]) == pytest.approx(
            0.4, abs=0.04
        )


def test_named_weights_respect_max_copies_when_budget_is_infeasible(spark):
    docs = create_documents_df(
        spark, [(1, "a b", None, "x"), (2, "c", None, None), (3, "d", None, "y")]
    )
    plan = plan_mix(docs, weights_by_name({"x": 1, None: 9}), budget=10, max_copies=2)
    assert_rows_equal(
        plan.select("doc_id", "target", "copies"),
        [(1, 4.0, 2), (2, 2.0, 2), (3, 0.0, 0)],
    )


def test_source_mix_matches_targets_on_sample_data(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_plan_matches_targets(plan)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_documents_df(spark, []), F.lit(1)).collect() == []
