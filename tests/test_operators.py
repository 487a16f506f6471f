import hashlib
import math
import random
from datetime import datetime, timedelta

import pytest
from farelake.operators.bronze import (
    distinct_trips,
    deduplicate_lookup_with_id,
    deduplicate_trips_with_id,
)
from farelake.operators.gold import gold_from_silver, gold_from_trips
from farelake.operators.silver import clean_trips, clean_zones
from farelake.operators.spells import merge_sessions, build_minute_sessions
from farelake.schemas import GOLD_METRICS, LOOKUP_SCHEMA, schema
from farelake.sources.frames import create_local_df
from tests.support import (
    FEBRUARY_FILE,
    collect_sorted_rows,
    reference_sessions,
    trip,
    make_trips_df,
    make_zones_df,
)


def test_deduplicates_within_file_but_not_across_files(spark):
    trips_df = make_trips_df(
        spark, [trip(), trip(), trip(None), trip(None), trip(source_file=FEBRUARY_FILE)]
    )
    assert distinct_trips(trips_df).count() == 3
    assert (
        len(
            set(collect_sorted_rows(deduplicate_trips_with_id(trips_df), "raw_trip_id"))
        )
        == 3
    )


def test_bronze_preserves_signed_zero(spark):
    trips_df = make_trips_df(
        spark, [trip(tip_amount=zero) for zero in (0.0, -0.0, -0.0)]
    )
    tips = [
        str(row.tip_amount) for row in deduplicate_trips_with_id(trips_df).collect()
    ]
    assert sorted(tips) == ["-0.0", "0.0"]


def test_bronze_keeps_one_row_on_id_collision(spark):
    trips_df = make_trips_df(
        spark, [trip(store_and_fwd_flag=flag) for flag in (None, "NULL")]
    )
    assert deduplicate_trips_with_id(trips_df).count() == 1
    lookup_df = create_local_df(
        spark, [("1", "a||b", "c", None), ("1", "a", "b||c", "NULL")], LOOKUP_SCHEMA
    )
    assert deduplicate_lookup_with_id(lookup_df).count() == 1


def test_lookup_cleaning(spark):
    records = [
        ("007", " a ", "b\t", "  "),
        (" 7", "a", "b\t ", ""),
        ("x", "c", None, "N/A"),
        (None,) * 4,
    ]
    cleaned_df = clean_zones(create_local_df(spark, records, LOOKUP_SCHEMA))
    assert collect_sorted_rows(cleaned_df) == [
        (None, "c", None, "N/A"),
        (7, "a", "b\t", ""),
    ]


def test_gold_groups_by_zone_name_fans_out_duplicate_keys_and_keeps_unmatched_ids(
    spark,
):
    zones_df = make_zones_df(
        spark, [(1, "A"), (2, "B"), (3, "A"), (4, "C"), (4, "D"), (None, "E")]
    )
    trips_df = make_trips_df(
        spark,
        [
            trip(total_amount=1.5, trip_distance=0.01),
            trip(pulocationid=3, total_amount=2.5, trip_distance=0.02),
            trip(total_amount=-1.0),
            trip(
                pulocationid=None, dolocationid=9, total_amount=None, trip_distance=None
            ),
            trip(dolocationid=4),
        ],
    )
    gold_df = gold_from_trips(trips_df, zones_df)
    assert collect_sorted_rows(
        gold_df, "pickup_zone", "dropoff_zone", *GOLD_METRICS
    ) == [
        (None, None, 1, None, None),
        ("A", "B", 2, 4.0, 0.02),
        ("A", "C", 1, 10.0, 2.0),
        ("A", "D", 1, 10.0, 2.0),
    ]
    assert collect_sorted_rows(
        gold_from_silver(clean_trips(trips_df), zones_df)
    ) == collect_sorted_rows(gold_df)


def test_merging_per_file_sessions_matches_reference(spark):
    rng, gap = random.Random(3), timedelta(minutes=15)
    rows = [
        trip(
            datetime(2025, 3, 9)
            + timedelta(
                minutes=5 * rng.randint(0, 200), microseconds=rng.randint(0, 1)
            ),
            pulocationid=rng.choice([1, 2, None]),
            source_file=rng.choice("abc"),
        )
        for _ in range(250)
    ]
    per_file_sessions_df = merge_sessions(
        build_minute_sessions(make_trips_df(spark, rows), "source_file"),
        gap,
        "source_file",
    )
    assert collect_sorted_rows(
        merge_sessions(per_file_sessions_df, gap)
    ) == reference_sessions(rows, gap)
