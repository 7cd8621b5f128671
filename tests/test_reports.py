"""Test reports on small synthetic datasets against hand-computed expected values."""

import datetime as dt

import pytest

from assaylake.analytics import queries as analytics
from assaylake.linkage import queries as linkage
from assaylake.quality import queries as quality
from tests.awkward import write_tables
from tests.samples import (
    NOON,
    noon_plus,
    delivery,
    make_lab_feed_row,
    make_drug_feed_row,
    make_lab_archive_row,
)
from tests.support import assert_rows, tuples

MARCH = dt.date(2025, 3, 1)


def day(day_of_month: int) -> dt.date:
    return MARCH.replace(day=day_of_month)


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def test_reports_units_that_differ_from_catalog(report):
    measurements = [
        ("mmol/L", "5"),
        ("MMOL/L", "6"),
        ("mg/dL", "90"),
        ("mg/dL", "110"),
        ("NA", "1"),
    ]
    feed = [
        make_lab_feed_row(f"L{i}", row=i, unit=unit, result_value=value)
        for i, (unit, value) in enumerate(measurements)
    ]
    catalog = [{"test_type": "glucose", "unit": "mmol/L"}]
    result = report(quality.unit_mismatches, lab_feed=feed, test_catalog=catalog)
    assert tuples(result, "unit", "results", "avg_result_value", "case_only") == [
        ("MMOL/L", 1, 6, True),
        ("mg/dL", 2, 100, False),
    ]


def test_header_drift_is_reported_only_when_column_set_changes(report):
    headers = ["A,b", " B ,a", "a,b,New One"]
    drops = [
        delivery(drop_id, "x.csv", header) for drop_id, header in enumerate(headers)
    ]
    result = report(quality.header_drift, file_drops=drops)
    assert tuples(
        result, "column_names", "files", "first_seen", "last_seen", "first_drop_id"
    ) == [
        ("a,b", 2, NOON, noon_plus(minutes=1), 0),
        ("a,b,new_one", 1, noon_plus(minutes=2), noon_plus(minutes=2), 2),
    ]


def test_changed_timestamps_and_test_types_count_as_corrections(report):
    redelivery = {"row": 2, "landed_at": noon_plus(days=1, hours=6)}
    feed = [
        *(
            make_lab_feed_row(result_id)
            for result_id in ("resent", "retimed", "renamed")
        ),
        make_lab_feed_row("finished", completed_time=None),
        make_lab_feed_row("resent", **redelivery),
        make_lab_feed_row("retimed", 75, **redelivery),
        make_lab_feed_row(
            "renamed", row=2, test_type="urea", landed_at=noon_plus(days=1, hours=2)
        ),
        make_lab_feed_row("finished", **redelivery),
    ]
    assert tuples(report(quality.correction_rates, lab_feed=feed)) == [
        ("core", MARCH, 4, 2, 0.5, 4)
    ]


def test_delay_breakdown_splits_at_completion_time(report):
    feed = [
        make_lab_feed_row("L1", 60, landed_at=noon_plus(minutes=70)),
        make_lab_feed_row("L2", 20, landed_at=noon_plus(minutes=70)),
        make_lab_feed_row("landed too early", 90, landed_at=noon_plus(minutes=70)),
    ]
    assert tuples(report(quality.delay_breakdown, lab_feed=feed)) == [
        ("core", None, 2, 40, 30, 0.5)
    ]


def test_person_summary_aggregates_merged_patient_ids(report):
    merges = {"P1": "P2", "P2": "P3", "P3": None}
    registry = [
        {"patient_id": key, "merged_into": target} for key, target in merges.items()
    ]
    minutes_by_patient = {"P1": 10, "P2": 20, "P3": 60, "unknown": 5}
    feed = [
        make_lab_feed_row(key, minutes, patient_id=key)
        for key, minutes in minutes_by_patient.items()
    ]
    result = report(linkage.person_summary, lab_feed=feed, patients=registry)
    assert tuples(result, "patient_id", "total_tests", "avg_turnaround_minutes") == [
        ("P3", 3, 30),
        ("unknown", 1, 5),
    ]


def test_reorder_episode_ends_when_closing_stock_exceeds_reorder_level(report):
    stock_by_day = {1: 9, 2: 5, 3: 2, 6: 8, 7: 4}
    feed = [
        make_drug_feed_row(
            day_num, quantity=str(qty), reorder_level="5", updated_at=str(day(day_num))
        )
        for day_num, qty in stock_by_day.items()
    ]
    result = report(analytics.reorder_episodes, drug_feed=feed)
    assert tuples(
        result, "low_since", "restocked_on", "lowest_quantity", "days_low"
    ) == [
        (day(2), day(6), 2, 4),
        (day(7), None, 4, None),
    ]


def test_occupied_ward_without_tests_has_zero_load(report):
    stays = [
        {
            "admission_id": "A1",
            "ward_id": 1,
            "admitted_at": NOON,
            "discharged_at": noon_plus(days=1),
        },
        {
            "admission_id": "A2",
            "ward_id": 1,
            "admitted_at": NOON,
            "discharged_at": NOON,
        },
        {"admission_id": "A3", "ward_id": 2, "admitted_at": noon_plus(days=2)},
    ]
    archive = [make_lab_archive_row("L1", admission_id="A1")]
    archive += [
        make_lab_archive_row(f"outpatient {day_num}", result_date=day(day_num))
        for day_num in (2, 3)
    ]
    assert tuples(
        report(analytics.ward_daily_load, lab_archive=archive, admissions=stays)
    ) == [
        (1, day(1), 1, 2, 0.5),
        (1, day(2), 0, 1, 0),
        (2, day(3), 0, 1, 0),
    ]


def test_completion_curve_treats_pending_results_as_right_censored(report):
    pending_since = analytics.ARCHIVE_END - dt.timedelta(minutes=20)
    archive = [
        make_lab_archive_row(f"L{minutes}", minutes) for minutes in (15, 25, 100)
    ]
    archive.append(
        make_lab_archive_row(
            "pending", collected_time=pending_since, completed_time=None
        )
    )
    curve = report(analytics.turnaround_completion_curve, lab_archive=archive)
    assert_rows(
        curve.filter("within_minutes <= 120").drop("test_type", "priority"),
        [(15, 4, 1, 1 / 4), (30, 4, 1, 5 / 8), (60, 4, 1, 5 / 8), (120, 4, 1, 1.0)],
    )


def test_value_drift_flags_only_shifted_distributions(report):
    archive = [
        make_lab_archive_row(f"L{value}", result_value=float(value))
        for value in range(20)
    ]
    feed = [
        make_lab_feed_row(
            f"{site}{value}", lab_site=site, result_value=str(value + shift)
        )
        for site, shift in {"steady": 0, "shifted": 15}.items()
        for value in range(20)
    ]
    feed.append(make_lab_feed_row("L1", unit="new"))
    result = report(quality.result_value_drift, lab_archive=archive, lab_feed=feed)
    assert_rows(
        result.select("lab_site", "tests", "baseline_tests", "distance", "drifted"),
        [
            ("core", 1, 0, None, False),
            ("shifted", 20, 20, 0.75, True),
            ("steady", 20, 20, 0.0, False),
        ],
    )
