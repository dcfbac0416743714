"""Test connected components and row offsets against pure Python reference implementations."""

import random

from tallywick.llm.components import connected_components
from tallywick.llm.offsets import compute_row_offsets
from tests.helpers import assert_rows_equal
from tests.llm.corpus import find_connected_components


def test_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, n) for n in range(1000, 1500)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ] * 2
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_row_offsets_count_preceding_rows_across_levels(spark):
    cells = [
        (key, a, b, 1 + a * b)
        for key in ("x", None)
        for a in range(4)
        for b in range(3)
    ]
    df = spark.createDataFrame(cells, "key string, a int, b int, rows long")
    expected = [
        (
            key,
            a,
            b,
            sum(cell[3] for cell in cells if cell[0] == key and cell[1:3] < (a, b)),
        )
        for key, a, b, _ in cells
    ]
    assert_rows_equal(compute_row_offsets(df, ["key"], ["a", "b"]), expected)
