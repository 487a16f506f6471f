import hashlib
import math
import random
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from farelake.functions import clock, money
from farelake.functions.casts import safe_cast
from farelake.functions.keys import fingerprint, row_id, unambiguous_id
from farelake.functions.trips import failed_rule_names, is_valid
from farelake.schemas import DOUBLE, INT, LONG, TEXT, TIME, schema
from farelake.sources.frames import create_local_df
from tests.support import trip, make_trips_df

NAN = float("nan")


def evaluate(spark, expression, rows, **columns):
    return [
        row[0]
        for row in create_local_df(spark, rows, schema(**columns))
        .select(expression)
        .collect()
    ]


def round_half_up(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_row_id_is_sha256_of_concatenated_columns(spark):
    row = (7, datetime(2025, 3, 9, 2, 30, 0, 500000), -0.0, 1.5e7, 1e-4, None)
    columns = {"a": INT, "b": TIME, "c": DOUBLE, "d": DOUBLE, "e": DOUBLE, "f": TEXT}
    hash_input = b"7||2025-03-09 02:30:00.5||-0.0||1.5E7||1.0E-4||NULL"
    assert evaluate(spark, row_id(list(columns)), [row], **columns) == [
        hashlib.sha256(hash_input).hexdigest()
    ]


@pytest.mark.parametrize(
    "pair", [[("a||b", "c"), ("a", "b||c")], [(None, "q"), ("NULL", "q")]]
)
def test_unambiguous_id_avoids_row_id_collisions(spark, pair):
    assert len(set(evaluate(spark, row_id(["x", "y"]), pair, x=TEXT, y=TEXT))) == 1
    assert (
        len(set(evaluate(spark, unambiguous_id(["x", "y"]), pair, x=TEXT, y=TEXT))) == 2
    )


def test_fingerprint_distinguishes_null_position_but_not_signed_zero(spark):
    rows = [(1.0, None), (None, 1.0), (0.0, NAN), (-0.0, NAN)]
    null_last, null_first, zero, negative_zero = evaluate(
        spark, fingerprint(["x", "y"]), rows, x=DOUBLE, y=DOUBLE
    )
    assert null_last != null_first
    assert zero == negative_zero


@pytest.mark.parametrize(
    "start, end, wall, elapsed",
    [
        ("2025-03-09 01:30:00.900", "2025-03-09 03:30:00.100", 7200, 3600),
        ("2025-03-09 02:30:00", "2025-03-09 03:30:00", 3600, 0),
        ("2025-11-02 01:30:00", "2025-11-02 02:00:00", 1800, 5400),
        ("1969-12-31 23:59:59.500", "1970-01-01 00:00:00.250", 1, 1),
        ("2025-01-01 00:00:01", "2025-01-01 00:00:00.999", -1, -1),
    ],
)
def test_wall_clock_and_elapsed_seconds(spark, start, end, wall, elapsed):
    timestamps = [(datetime.fromisoformat(start), datetime.fromisoformat(end))]
    a, b = F.col("a"), F.col("b")
    durations = F.array(
        clock.seconds_between(a, b), clock.elapsed_seconds(a, b, "America/New_York")
    )
    assert evaluate(spark, durations, timestamps, a=TIME, b=TIME) == [[wall, elapsed]]


def test_merged_accumulators_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    amounts_by_group = {
        group: [
            Decimal(rng.randint(-9999, 99999)).scaleb(-rng.choice([2, 2, 3, 7]))
            for _ in range(size)
        ]
        for group, size in enumerate([1, 2, 2, 4, 10, 50] * 100)
    }
    rows = [
        (group, rng.randint(0, 2), float(v))
        for group, amounts in amounts_by_group.items()
        for v in amounts
    ]
    amounts_df = create_local_df(spark, rows, schema(group=INT, part=INT, value=DOUBLE))
    grouped_amounts = amounts_df.groupBy("group", "part")
    merged = money.merge_accumulators("tally")
    grouped_partials = grouped_amounts.agg(
        money.accumulate_amounts("value").alias("tally")
    ).groupBy("group")
    for group, total, mean in grouped_partials.agg(
        money.total(merged), money.mean(merged)
    ).collect():
        exact_total = sum(amounts_by_group[group])
        assert (total, mean) == (
            round_half_up(exact_total),
            round_half_up(exact_total / len(amounts_by_group[group])),
        )


@pytest.mark.parametrize(
    "values, total, mean",
    [
        ([None, None], None, None),
        ([1.005], 1.01, 1.01),
        ([-1.005, None], -1.01, -1.01),
        ([0.01, 0.02], 0.03, 0.02),
        ([1.0, NAN], NAN, NAN),
        ([1.0, math.inf], math.inf, math.inf),
        ([1e300, 1.0], 1e300, 5e299),
        ([1e307], 1e307, 1e307),
        ([1e15, 0.03, -1e15], 0.03, 0.01),
    ],
)
def test_accumulators_handle_edge_case_values(spark, values, total, mean):
    total_and_mean = F.array(
        money.total_or_null(money.accumulate_amounts("x")),
        money.mean(money.accumulate_amounts("x")),
    )
    [actual] = evaluate(spark, total_and_mean, [(value,) for value in values], x=DOUBLE)
    assert actual == [
        x and pytest.approx(x, rel=1e-15, nan_ok=True) for x in (total, mean)
    ]


def test_exact_difference_keeps_cent_precision_for_large_amounts(spark):
    difference = money.exact_difference(F.col("total"), [F.col("fare"), F.col("tip")])
    rows = [(1e15, 1e15, 0.01), (1e307, 1e307, None), (0.3, 0.1, 0.2)]
    assert evaluate(spark, difference, rows, total=DOUBLE, fare=DOUBLE, tip=DOUBLE) == [
        -0.01,
        0,
        0,
    ]


def test_to_cents_rounds_half_away_from_zero(spark):
    amounts = [(1.005,), (-1.005,), (0.29,), (2.675,), (None,)]
    cents = evaluate(spark, money.to_cents(F.col("x")), amounts, x=DOUBLE)
    assert cents == [101, -101, 29, 268, None]


@pytest.mark.parametrize(
    "source, target, readable, unreadable",
    [
        (
            TEXT,
            INT,
            {" 007 ": 7, "+1": 1, "-2": -2},
            ["", "1.0", "1\t", "1\n", "1e3", "2147483648"],
        ),
        (DOUBLE, LONG, {2.9: 2, -2.9: -2}, [NAN, math.inf, 2.0**63, -1e19]),
        (LONG, INT, {5: 5}, [2**31]),
        (
            TEXT,
            TIME,
            {" 2025-03-09 02:30:00 ": datetime(2025, 3, 9, 2, 30)},
            [
                "2025",
                "2025-02-29 00:00:00",
                "2025-01-01 23:59:60",
                "0000-01-01 00:00:00",
            ],
        ),
        (
            TimestampType(),
            TIME,
            {
                datetime(2025, 11, 2, 6, 30, 0, 7, timezone.utc): datetime(
                    2025, 11, 2, 6, 30, 0, 7
                )
            },
            [],
        ),
    ],
)
def test_safe_cast_returns_null_for_invalid_values(
    spark, source, target, readable, unreadable
):
    rows = [(value,) for value in [*readable, *unreadable, None]]
    actual = evaluate(spark, safe_cast(F.col("x"), source, target), rows, x=source)
    assert actual == [*readable.values(), *[None] * len(unreadable), None]


def test_failed_rule_names_and_is_valid(spark):
    cases = [
        (trip(trip_distance=None), []),
        (trip(minutes=0, trip_distance=0.0, total_amount=-0.0), []),
        (trip(trip_distance=NAN, total_amount=None), []),
        (trip(None), ["missing_pickup", "missing_dropoff"]),
        (trip(tpep_dropoff_datetime=None), ["missing_dropoff"]),
        (
            trip(minutes=-1, trip_distance=-1.0),
            ["dropoff_before_pickup", "negative_distance"],
        ),
        (trip(trip_distance=None, total_amount=-1.0), ["negative_amount"]),
    ]
    validated_df = make_trips_df(spark, [row for row, _ in cases]).select(
        failed_rule_names(), is_valid()
    )
    assert validated_df.collect() == [
        (failed_rules, not failed_rules) for _, failed_rules in cases
    ]
