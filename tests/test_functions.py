"""Test column functions against independent reference implementations."""

import math
import random
from datetime import date

import pytest
import xxhash
from pyspark.sql import functions as F

from tallywick.functions.distributions import normal_p_value, student_p_value
from tallywick.functions.fields import escape, unescape
from tallywick.functions.hashing import hash_bucket
from tallywick.functions.metrics import round_half_even
from tallywick.periods import Period


def evaluate(spark, column_fn, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


@pytest.mark.parametrize(("width", "buckets"), [(64, 50), (32, 50), (64, 7)])
def test_hash_bucket_matches_unsigned_xxh64(spark, width, buckets):
    ids = [*range(-200, 200), 2 ** (width - 1) - 1, -(2 ** (width - 1))]
    expected = [
        xxhash.xxh64_intdigest(number.to_bytes(width // 8, "little", signed=True))
        % buckets
        for number in ids
    ]
    actual = evaluate(
        spark, lambda x: hash_bucket(x, buckets, width), [*ids, None], "bigint"
    )
    assert actual == [*expected, None]


def test_round_half_even_rounds_scaled_double(spark):
    assert evaluate(spark, round_half_even, [0.125, 0.135, 0.575], "double") == [
        0.12,
        0.14,
        0.57,
    ]


def test_normal_p_value(spark):
    actual = evaluate(
        spark, normal_p_value, [1.959963984540054, 10.0, -0.3, 1e6, None], "double"
    )
    assert actual[:2] == pytest.approx(
        [0.05, math.erfc(10 / math.sqrt(2))], rel=1e-10, abs=0
    )
    assert actual[2:] == [1.0, 0.0, None]


@pytest.mark.parametrize(
    ("dof", "closed_form"),
    [
        (1.0, lambda t: 2 * math.atan2(1, abs(t)) / math.pi),
        (2.0, lambda t: 1 - abs(t) / math.sqrt(2 + t * t)),
        (1e9, lambda t: math.erfc(abs(t) / math.sqrt(2))),
    ],
)
def test_student_p_value_matches_closed_form(spark, dof, closed_form):
    values = [0.0, 1e-6, 0.5, -1.0, 1.5, 2.0, -6.0]
    actual = evaluate(
        spark, lambda t: student_p_value(t, F.lit(dof)), [*values, None], "double"
    )
    assert actual[:-1] == pytest.approx(
        [closed_form(t) for t in values], rel=1e-6, abs=0
    )
    assert actual[-1] is None


def test_escape_round_trips_and_output_has_no_delimiters(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("\\\\\t\n\r\0tnrNB0 é", k=rng.randrange(9)))
        for _ in range(3000)
    ]
    assert evaluate(spark, lambda x: unescape(escape(x)), texts, "string") == texts
    escaped = evaluate(spark, escape, texts, "string")
    assert not set("".join(escaped)) & set("\t\n\r\0")
    assert "\\N" not in escaped


def test_period_parsing_and_validation():
    week = Period.days_before(date(2026, 3, 7), 7)
    assert week == Period.parse("2026-02-28..2026-03-06") == Period.parse(str(week))
    assert len(week.days()) == 7
    assert Period.parse("2026-03-06") == Period.days_before(date(2026, 3, 7))
    with pytest.raises(ValueError, match="before its start"):
        Period(week.end, week.start)
