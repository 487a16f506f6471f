"""Test audits on rows with injected faults. `test_plain_sql` compares them on full tables."""

from datetime import date, datetime, timedelta

from farelake.audits import amounts, completeness, drift, feeds
from tests.support import (
    FEBRUARY_FILE,
    MARCH_FILE,
    collect_sorted_rows,
    trip,
    make_trips_df,
)


def test_net_revenue_drops_duplicate_trips_and_one_charge_per_reversal(spark):
    duplicate_trips = [
        trip(total_amount=7.0, source_file=name) for name in ("a", "b", "c")
    ]
    charges = [trip(passenger_count=passenger_count) for passenger_count in (1, 2)]
    duplicate_reversals = [
        trip(total_amount=-10.0, source_file=name) for name in ("a", "b")
    ]
    edge_cases = [trip(total_amount=None), trip(total_amount=-3.0), trip(None)]
    trips_df = make_trips_df(
        spark, duplicate_trips + charges + duplicate_reversals + edge_cases
    )
    assert collect_sorted_rows(amounts.net_revenue(trips_df).drop("month")) == [
        (6, 41, 2, 14, 1, 10, 3, 17)
    ]


def test_detects_drift_from_wrong_units_and_time_zone(spark):
    def make_evening_trips(
        source_file: str, units_per_mile: float = 1, offset_hours: int = 0
    ) -> list[dict]:
        start = datetime(2025, 1, 1, 18) + timedelta(hours=offset_hours)
        return [
            trip(
                start + timedelta(days=n, hours=n % 3),
                trip_distance=(1 + n % 3) * units_per_mile,
                source_file=source_file,
            )
            for n in range(300)
        ]

    undersized_sample = [
        trip(total_amount=float("nan"), trip_distance=None, source_file="one")
    ]
    pending = (
        make_evening_trips("usual")
        + make_evening_trips(FEBRUARY_FILE, 1.609)
        + make_evening_trips(MARCH_FILE, offset_hours=5)
    )
    drift_df = drift.file_drift(
        make_trips_df(spark, pending + undersized_sample),
        make_trips_df(spark, make_evening_trips("history")),
    )
    flagged = collect_sorted_rows(
        drift_df.filter("has_drifted"), "source_file", "measure"
    )
    assert flagged == [(FEBRUARY_FILE, "trip_distance"), (MARCH_FILE, "pickup_hour")]


def test_day_without_trips_is_gap_only_for_high_volume_vendor(spark):
    gap_date = date(2025, 2, 3)
    rows = [
        trip(datetime(2025, 2, day, 8, minute), vendorid=vendor)
        for day in range(1, 8)
        for vendor, trip_count in {1: 60, 2: 60, 3: 2, None: 5}.items()
        for minute in range(trip_count)
        if vendor == 1 or day != gap_date.day
    ]
    gaps_df = completeness.vendor_coverage(make_trips_df(spark, rows)).filter("is_gap")
    assert collect_sorted_rows(gaps_df, "pickup_date", "vendorid", "trip_count") == [
        (gap_date, 2, 0)
    ]


def test_convention_faults_are_reported_only_for_affected_vendor(spark):
    def make_evening_trips(
        vendor: int, offset_hours: int = 0, **overrides
    ) -> list[dict]:
        start = datetime(2025, 1, 1, 18) + timedelta(hours=offset_hours)
        return [
            trip(start + timedelta(days=n), vendorid=vendor, **overrides)
            for n in range(30)
        ]

    pending = (
        make_evening_trips(1)
        + make_evening_trips(2, trip_distance=3.22)
        + make_evening_trips(3, total_amount=1000.0)
    )
    pending += make_evening_trips(4, offset_hours=5) + make_evening_trips(
        5, payment_type=2
    )
    pending += make_evening_trips(
        6, minutes=0, trip_distance=float("nan"), payment_type=None
    )
    faults_df = feeds.detect_convention_faults(
        make_trips_df(spark, pending),
        make_trips_df(spark, make_evening_trips(1)),
        "America/New_York",
    )
    assert collect_sorted_rows(faults_df.filter("is_present"), "vendorid", "fault") == [
        (2, "kilometres"),
        (3, "cents"),
        (4, "utc_times"),
        (5, "card_and_cash_swapped"),
    ]


def test_detects_exact_hours_of_closely_spaced_outages(spark):
    start = datetime(2025, 2, 1)
    outage_trip_counts = dict.fromkeys(range(10, 40), 0) | {50: 1, 51: 2, 52: 1}
    rows = [
        trip(start + timedelta(hours=hour, minutes=minute), vendorid=vendor)
        for hour in range(60)
        for vendor, trip_count in {1: 20, 2: outage_trip_counts.get(hour, 20)}.items()
        for minute in range(trip_count)
    ]
    outages_df = feeds.detect_outages(
        make_trips_df(spark, rows), make_trips_df(spark, rows[:400])
    )
    assert collect_sorted_rows(outages_df.drop("evidence")) == [
        (2, start + timedelta(hours=10), start + timedelta(hours=39), 0, 600),
        (2, start + timedelta(hours=50), start + timedelta(hours=52), 4, 60),
    ]


def test_detects_low_volume_vendor_outage_with_sufficient_evidence(spark):
    start = datetime(2025, 2, 1)
    pending = [
        trip(start + timedelta(minutes=minute), vendorid=1) for minute in range(60 * 60)
    ]
    history = [
        trip(start - timedelta(minutes=minute + 1), vendorid=vendor)
        for vendor, trip_count in {1: 994, 2: 5, 3: 1}.items()
        for minute in range(trip_count)
    ]
    outages_df = feeds.detect_outages(
        make_trips_df(spark, pending), make_trips_df(spark, history)
    )
    assert collect_sorted_rows(
        outages_df, "vendorid", "first_hour", "last_hour", "trip_count"
    ) == [(2, start, start + timedelta(hours=59), 0)]
