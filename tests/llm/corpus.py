"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import zlib

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "input_row content node block bucket draw place cell first near new a.b".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n",
    "x",
    "İß 😀\x00 \u00a0é\u3000\n\n漢字",
    "4 %% 2",
    "y" * 70_000,
]


def generate_prose(seed, num_words=120, per_line=12):
    """Generate random sentences, one per line. Different seeds share only a few stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice("the of and to in is that for".split())
        return "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8)))

    lines = (
        range(start, min(start + per_line, num_words))
        for start in range(0, num_words, per_line)
    )
    return "\n".join(
        " ".join(generate_word() for _ in line).capitalize() + "." for line in lines
    )


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def preserves_conflicting_columns(rows):
    return all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def crc32(value):
    return zlib.crc32(str(value).encode())


def levenshtein(one, other):
    row = list(range(len(other) + 1))
    for i, left_char in enumerate(one, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(other):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_connected_components(ids, edges):
    """Map each id to the smallest id in its connected component, by merging sets."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def query_corpus_tables(folder, statement):
    """Run a DuckDB query over the corpus tables it references and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in set(re.findall("documents|labels|pages|embeddings", statement)):
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()
