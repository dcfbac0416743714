"""Test the edit-distance join for line deduplication against brute-force pairwise comparison."""

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from tallywick.llm import line_dedup
from tallywick.llm.edit_distance import (
    char_histogram,
    histogram_distance,
    within_edit_distance,
)
from tallywick.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    levenshtein,
    generate_prose,
    with_conflicting_columns,
)


def apply_random_edits(rng, line, edits, alphabet):
    for _ in range(edits):
        position = rng.randrange(len(line) + 1)
        n_deleted, n_inserted = rng.choice([(1, 0), (0, 1), (1, 1)])
        line = (
            line[:position]
            + n_inserted * rng.choice(alphabet)
            + line[position + n_deleted :]
        )
    return line


cached_levenshtein = cache(levenshtein)


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_bit_parallel_distance_matches_builtin_levenshtein(spark, edits):
    rng = random.Random(edits)
    lines = [
        "".join(rng.choices("ab😀é", k=rng.choice([0, 1, 3, 9, 80])))
        for _ in range(3000)
    ]
    pairs = [
        (line, apply_random_edits(rng, line, rng.randint(0, edits + 3), "ab😀é"))
        for line in lines
    ]
    left, right = F.col("one"), F.col("other")
    distances_df = spark.createDataFrame(pairs, "one string, other string").select(
        F.levenshtein(left, right),
        within_edit_distance(left, right, edits),
        histogram_distance(char_histogram(left), char_histogram(right)),
        F.abs(F.length(left) - F.length(right)),
    )
    for distance, is_within, histogram_diff, length_diff in distances_df.collect():
        assert (
            is_within == (distance <= edits)
            and histogram_diff + length_diff <= 2 * distance
        )


@pytest.mark.parametrize(
    ("edits", "block_chars"), [(1, 1 << 18), (2, 100), (3, 1 << 18)]
)
def test_removes_only_exact_and_near_duplicates_of_earlier_lines(
    spark, edits, block_chars
):
    rng, alphabet = random.Random(0), "abcdefgé漢"
    base_lines = ["".join(rng.choices(alphabet, k=length)) for length in range(28, 76)]
    # Variants of different base lines are far apart, so only compare variants of the same base.
    lines = [
        (apply_random_edits(rng, base, rng.randint(0, 4), alphabet), base)
        for base in base_lines * 12
    ]
    rng.shuffle(lines)
    rows = []
    expected = []
    seen = {base: [] for base in base_lines}
    for doc_id in range(96):
        doc_lines, retained_lines, n_exact, n_near = (
            lines[6 * doc_id : 6 * doc_id + 6],
            [],
            0,
            0,
        )
        for line, base in doc_lines:
            candidates = [
                other for other in seen[base] if min(len(line), len(other)) >= 32
            ]
            if line in seen[base]:
                n_exact += 1
            elif any(cached_levenshtein(line, other) <= edits for other in candidates):
                n_near += 1
            else:
                retained_lines.append(line)
            seen[base].append(line)
        rows.append((doc_id, "\n".join(line for line, _ in doc_lines)))
        expected.append((doc_id, "\n".join(retained_lines), 6, n_exact, n_near))
    assert sum(row[4] for row in expected) > 50
    docs = create_documents_df(spark, rows).select("doc_id", "text")
    assert_rows_equal(dedup_lines(docs, edits, block_chars=block_chars), expected)


def test_lines_sharing_only_a_template_are_not_compared(spark, monkeypatch):
    rng = random.Random(0)
    compared_ids = []
    original_near_repeats = line_dedup._near_repeats

    def spy_near_repeats(candidates, edits):
        compared_ids.extend(
            row.doc_id for row in candidates.select("line.place.doc_id").collect()
        )
        return original_near_repeats(candidates, edits)

    monkeypatch.setattr(line_dedup, "_near_repeats", spy_near_repeats)
    template = "This made-up page was last changed by the user "
    lines = [template + rng.randbytes(20).hex() for _ in range(3000)]
    lines += [lines[5][1:], lines[6][:60] + "??" + lines[6][60:]]
    deduped_df = dedup_lines(create_documents_df(spark, enumerate(lines)))
    assert_rows_equal(
        deduped_df.filter("n_near = 1").select("doc_id"), [(3000,), (3001,)]
    )
    # A few other lines match by chance on the segment where the template ends.
    assert {5, 6, 3000, 3001} <= set(compared_ids) and len(set(compared_ids)) < 30


def test_handles_edge_case_rows(spark):
    long_line = generate_prose(1, 5000, per_line=5000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(10, "a\n\n b\r\nb\n \na\n")] * 2,
        (11, "z"),
        (None, "z"),
    ]
    rows += [(12, long_line), (13, f"?{long_line[1:]}?\nnew")]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = dedup_lines(docs.withColumn("N_near", F.lit(9)))
    assert preserves_conflicting_columns(deduped_df.collect())
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines", "n_exact", "n_near"),
        [
            *(
                (*row, n_lines, 0, 0)
                for row, n_lines in zip(rows, [0, 0, 0, 1, 2, 1, 1])
            ),
            *[(10, "a\n\n b\r\n \n", 4, 2, 0)] * 2,
            (None, "z", 1, 0, 0),
            (11, "", 1, 1, 0),
            (12, long_line, 1, 0, 0),
            (13, "new", 2, 0, 1),
        ],
    )


def test_drops_only_documents_whose_lines_are_all_duplicates(spark):
    line = generate_prose(2, 12)
    rows = [(1, line), (2, f"{line}\n"), (3, f"{line}!"), (4, f"{line}\nmore")]
    docs = create_documents_df(spark, [*rows, (5, None), (6, "\n")])
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(1, line), (4, "more"), (5, None), (6, "\n")],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []
