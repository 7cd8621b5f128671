"""Tests for the cell parsers and time functions. The malformed values are synthetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from assaylake.functions import cells, names, times
from assaylake.session import create_small_dataframe
from tests.support import settings

LEAP_DAY = dt.date(2024, 2, 29)

PARSER_CASES = {
    cells.text: {
        **dict.fromkeys(cells.MISSING_TOKENS),
        " NA": " NA",
        "na": "na",
        " ": " ",
    },
    cells.number: {
        **{
            "1e3": 1000.0,
            " -2.5 ": -2.5,
            ".5": 0.5,
            "8.": 8.0,
            "+7E-1": 0.7,
            "007": 7.0,
        },
        **dict.fromkeys(
            [
                "1d",
                "1f",
                "<5",
                "1,000",
                "1e999",
                "inf",
                "NaN",
                "0x1p3",
                "１２",
                "1\n",
                ".",
            ]
        ),
    },
    cells.whole_number: {
        **{" +12 ": 12, str(2**63 - 1): 2**63 - 1},
        **dict.fromkeys([str(2**63), "12.0", "1e3"]),
    },
    cells.boolean: {"TRUE": True, " false ": False, **dict.fromkeys(["t", "yes", "1"])},
    cells.lab_time: {
        "2024-02-29": dt.datetime(2024, 2, 29),
        " 2024-02-29T07:05 ": dt.datetime(2024, 2, 29, 7, 5),
        "2024-02-29 07:05Z": dt.datetime(2024, 2, 29, 7, 5),
        "2024-03-01T01:00:00+02:00": dt.datetime(2024, 2, 29, 23),
        "2024-02-29 23:50-00:30": dt.datetime(2024, 3, 1, 0, 20),
        "2025-03-09 02:30:00.000001": dt.datetime(2025, 3, 9, 2, 30, 0, 1),
        **dict.fromkeys(
            ["2023-02-29", "12:30", "2024", "2024-02-29 24:00", "02/29/2024", "now"]
        ),
    },
    cells.lab_date: {"2024-02-29 23:50-05:00": LEAP_DAY, "2024-02-29 25:00": None},
    cells.stock_date: {
        **dict.fromkeys(
            ["2024-02-29", "02/29/2024", "29.02.2024", " 20240229 "], LEAP_DAY
        ),
        **dict.fromkeys(["29-Feb-2024", "29-fEB-2024"], LEAP_DAY),
        **dict.fromkeys(
            ["29/02/2024", "2/29/2024", "30.02.2024", "2024-02-29 10:00:00"]
        ),
    },
    cells.stock_time: {
        "29-OCT-2024T07:05:09": dt.datetime(2024, 10, 29, 7, 5, 9),
        "20240229": dt.datetime(2024, 2, 29),
        **dict.fromkeys(["20240229 07:05", "20240229 07:60:00", "20240229 07:05:09Z"]),
    },
    names.normal_header: {"\t Batch  No. ": "batch__no.", "TEMP (°C)": "temp_(°c)"},
    names.folded_label: {"  Γ-GT   Total ": "γ-gt total"},
    names.folded_person: {"Öst,  Al": "al öst", " , ": ""},
}


def evaluate(spark, expression, rows: list[tuple], schema: str) -> list:
    return (
        create_small_dataframe(spark, rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsers_return_expected_values(as_if_large, read, ansi):
    expected = {**PARSER_CASES[read], None: None}
    with settings(as_if_large, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            as_if_large, read(F.col("cell")), list(zip(expected)), "cell string"
        )
    assert dict(zip(expected, actual)) == expected


def test_durations_are_exact_across_full_date_range_and_dst(as_if_large):
    intervals = [
        (dt.datetime.min, dt.datetime.max),
        (dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 3, 10)),
        (dt.datetime(2025, 1, 1, 0, 0, 30), dt.datetime(2025, 1, 1)),
    ]
    micros = times.micros_between(F.col("start"), F.col("end"))
    actual = evaluate(
        as_if_large, micros, intervals, "start timestamp_ntz, end timestamp_ntz"
    )
    assert actual == [
        (end - start) // dt.timedelta(microseconds=1) for start, end in intervals
    ]


def test_hour_floor_and_ceiling(as_if_large):
    two_am = dt.datetime(2025, 3, 9, 2)
    three_am = dt.datetime(2025, 3, 9, 3)
    bounds = F.array(times.hour_floor(F.col("time")), times.hour_ceiling(F.col("time")))
    rows = [(two_am,), (two_am.replace(microsecond=1),)]
    assert evaluate(as_if_large, bounds, rows, "time timestamp_ntz") == [
        [two_am, two_am],
        [two_am, three_am],
    ]
