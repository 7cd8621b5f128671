"""Tests for building Gold from two hand-written files and updating it incrementally."""

import pytest

from assaylake.gold import dimensions, fact, incremental, summaries
from assaylake.gold.layer import build_gold
from assaylake.schemas import LAB_RAW_COLUMNS, MissingColumnsError
from assaylake.silver.lab import clean_lab, get_valid_lab_rows
from assaylake.sources.incoming import read_csv_files
from assaylake.sources.stored import StoredTable
from assaylake.sources.tables import read_table
from tests.samples import (
    NOON,
    TWO_BATCHES,
    noon_plus,
    march_date,
    make_lab_feed_row,
    make_lab_archive_row,
)
from tests.support import assert_rows, stop_before_publishing, tuples, write_files


@pytest.fixture
def bronze(spark, tmp_path):
    records_df = read_csv_files(
        spark, write_files(tmp_path / "in", TWO_BATCHES)
    ).aligned(LAB_RAW_COLUMNS)
    return records_df.withColumnsRenamed(
        {"file_name": "src_file", "record_no": "src_row"}
    )


def test_gold_tables_match_hand_computed_values(bronze, tmp_path):
    gold = build_gold(clean_lab(bronze), f"{tmp_path}/gold")
    minutes = tuples(gold["fact_lab_turnaround"], "lab_result_id", "turnaround_minutes")
    assert minutes == [("L1", 90.5), ("L2", 45), ("L4", 0)]
    assert tuples(gold["dim_patient"]) == [("P1", 1), ("P2", 2), ("P3", 3)]
    assert tuples(gold["dim_test_type"]) == [("glucose", 1), ("sodium", 2)]
    assert tuples(
        gold["dim_date"], "date_id", "day_of_week", "day_name", "month_name"
    ) == [
        (20240301, 5, "Friday", "March"),
        (20240302, 6, "Saturday", "March"),
        (20240303, 7, "Sunday", "March"),
        (20240305, 2, "Tuesday", "March"),
    ]
    assert tuples(gold["daily_summary"]) == [
        (march_date(1), 2, 2, 5.5, 5.5, 5.5, 67.75),
        (march_date(3), 3, 3, 93.5, 4.5, 140, -0.25),
    ]
    assert tuples(gold["patient_summary"]) == [
        ("P1", 2, march_date(1), march_date(3), 72.75, 45, 2),
        ("P2", 2, march_date(1), march_date(3), 136, 22.5, 2),
        ("P3", 2, march_date(3), march_date(3), 4.5, None, 2),
    ]
    assert tuples(gold["test_type_summary"]) == [
        ("glucose", 3, 3, 5, 4.5, 5.5, 67.75),
        ("sodium", 3, 3, 138, 136, 140, -0.25),
    ]


def test_fact_applies_correction_retained_in_silver(bronze):
    turnaround_df = fact.turnaround_fact(get_valid_lab_rows(bronze)).select(
        "lab_result_id", "turnaround_minutes"
    )
    assert tuples(turnaround_df) == [("L1", 120), ("L2", 45), ("L4", 0)]


def test_csv_tables_are_sorted_by_key_across_files(as_if_large, hospital, tmp_path):
    table_names = ["dim_date", "daily_summary"]
    build_gold(
        read_table(as_if_large, hospital, "lab_archive"), str(tmp_path), table_names
    )
    for name in table_names:
        part_files = sorted((tmp_path / name).rglob("*.csv"))
        lines = [
            line for path in part_files for line in path.read_text().splitlines()[1:]
        ]
        assert len(part_files) > 1 and lines == sorted(lines)


@pytest.mark.parametrize(
    ("build", "absent"),
    [
        (fact.turnaround_fact, ["unit", "result_date"]),
        (dimensions.patient_dimension, ["patient_id"]),
        (dimensions.lab_test_dimension, ["test_type"]),
        (
            dimensions.date_dimension,
            ["result_date", "collected_time", "completed_time"],
        ),
        (summaries.by_day, ["result_date", "collected_time"]),
    ],
)
def test_error_lists_missing_columns(table, build, absent):
    with pytest.raises(MissingColumnsError) as exc_info:
        build(table("lab_archive", []).drop(*absent))
    assert exc_info.value.missing == absent


def test_legacy_silver_with_missing_columns_is_still_summarized(table):
    silver_df = table("lab_archive", [make_lab_archive_row("L1")]).drop(
        "result_date", "completed_time"
    )
    assert tuples(summaries.by_day(silver_df)) == [(NOON.date(), 1, 1, 5, 5, 5, None)]
    assert tuples(dimensions.date_dimension(silver_df), "date") == [(NOON.date(),)]


def test_empty_silver_leaves_summaries_unchanged(spark, table, tmp_path):
    for rows in ([make_lab_archive_row("L1")], []):
        build_gold(table("lab_archive", rows), str(tmp_path), list(summaries.SUMMARIES))
        for name in summaries.SUMMARIES:
            assert StoredTable(spark, tmp_path / name).count() == 1


def test_monthly_merge_resumes_and_reprocesses_months_with_new_rows(
    spark, table, tmp_path
):
    def merge(rows: list[dict]) -> list[str]:
        return incremental.merge_feed_by_month(table("lab_feed", rows), str(tmp_path))

    archive_rows = [
        make_lab_archive_row("tie"),
        make_lab_archive_row("kept", 90),
        make_lab_archive_row(None),
    ]
    incremental.initialize_fact(table("lab_archive", archive_rows), str(tmp_path))
    feed_rows = [
        make_lab_feed_row("tie"),
        make_lab_feed_row("kept"),
        make_lab_feed_row("late", landed_at=noon_plus(days=40)),
    ]
    with stop_before_publishing(after=1):
        merge(feed_rows)
    assert merge(feed_rows) == ["2025-04-01"]
    assert merge(feed_rows) == []
    assert merge([*feed_rows, make_lab_feed_row("late", 70)]) == ["2025-03-01"]
    assert_rows(
        StoredTable(spark, tmp_path)
        .read()
        .select("lab_result_id", "turnaround_minutes", "origin"),
        [
            ("tie", 60.0, "feed"),
            ("kept", 90.0, "archive"),
            (None, 60.0, "archive"),
            ("late", 70.0, "feed"),
        ],
    )


def test_backfill_replaces_only_affected_dates(spark, table, tmp_path):
    earlier_rows = [
        make_lab_archive_row("L2", result_date=march_date(day)) for day in range(1, 17)
    ]
    history_df = table("lab_archive", [make_lab_archive_row("L1"), *earlier_rows])
    initial_df = build_gold(history_df, str(tmp_path), ["daily_summary"])[
        "daily_summary"
    ]
    summary_table = StoredTable(spark, tmp_path / "daily_summary")
    unaffected_file = min(initial_df.inputFiles())
    feed_rows = [
        make_lab_feed_row("L2"),
        make_lab_feed_row("L3"),
        make_lab_feed_row("L4", collected_time="2025-02-01"),
    ]
    for _ in range(2):
        summaries.refresh_daily_summary(
            history_df, clean_lab(table("lab_feed", feed_rows)), summary_table.path
        )
        daily_df = summary_table.read().selectExpr(
            "string(result_date)", "total_tests", "unique_patients"
        )
        assert tuples(daily_df)[15:] == [
            ("2024-03-16", 1, 1),
            ("2025-02-01", 1, 1),
            ("2025-03-01", 2, 1),
        ]
        assert unaffected_file in summary_table.read().inputFiles()
