"""Generators for small test tables in which nearly every row is an edge case.

All ids, names and malformed values are synthetic.
"""

import csv
import datetime as dt
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from assaylake.schemas import LAB_RAW_COLUMNS, STOCK_RAW_COLUMNS

TEXT = pa.string()
LONG = pa.int64()
REAL = pa.float64()
TIME, DATE = pa.timestamp("us"), pa.date32()
_LINEAGE_COLUMNS = {"src_file": TEXT, "src_row": LONG}
TABLE_SCHEMAS = {
    "lab_feed": {
        **dict.fromkeys(LAB_RAW_COLUMNS, TEXT),
        **_LINEAGE_COLUMNS,
        "landed_at": TIME,
    },
    "drug_feed": {
        **dict.fromkeys(STOCK_RAW_COLUMNS, TEXT),
        **_LINEAGE_COLUMNS,
        "landed_at": TIME,
    },
    "lab_archive": {
        **dict.fromkeys(LAB_RAW_COLUMNS[:4], TEXT),
        "result_value": REAL,
        "unit": TEXT,
        "collected_time": TIME,
        "completed_time": TIME,
        "result_date": DATE,
        **dict.fromkeys(LAB_RAW_COLUMNS[8:], TEXT),
        **_LINEAGE_COLUMNS,
    },
    "file_drops": {
        "drop_id": LONG,
        "feed": TEXT,
        "file_name": TEXT,
        "dropped_at": TIME,
        "body": TEXT,
    },
    "patients": {
        "patient_id": TEXT,
        "full_name": TEXT,
        "birth_date": DATE,
        "sex": TEXT,
        "registered_at": TIME,
        "merged_into": TEXT,
    },
    "admissions": {
        "admission_id": TEXT,
        "patient_id": TEXT,
        "ward_id": LONG,
        "admission_type": TEXT,
        "admitted_at": TIME,
        "discharged_at": TIME,
    },
    "wards": {
        "ward_id": LONG,
        "ward_name": TEXT,
        "specialty": TEXT,
        "beds": pa.int32(),
    },
    "test_catalog": {
        "test_type": TEXT,
        "lab_section": TEXT,
        "unit": TEXT,
        "normal_low": REAL,
        "normal_high": REAL,
        "target_minutes": pa.int32(),
    },
    "warehouse_patients": {"patient_key": LONG, "patient_id": TEXT},
}

NAN = float("nan")
MISSING_VALUES = [None, "", "NA", "null", "#N/A N/A"]
# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    " ",
    " NA",
    'a "b", c',
    "two\r\nlines",
    "back\\slash",
    "#1",
    "é" * 33,
    "\uff21",
    "\U0001f9ea",
]
RESULT_IDS = (
    [f"L{number}" for number in range(150)]
    + ["L1"] * 60
    + ["l1", "L1 "]
    + EDGE_CASE_STRINGS
)
PATIENT_IDS = (
    [f"P{number}" for number in range(30)]
    + ["P0"] * 20
    + ["007", "7"]
    + EDGE_CASE_STRINGS
)
ADMISSION_IDS = [f"A{number}" for number in range(60)] + ["L1", "é" * 33]
CATALOG_TEST_TYPES = ["glucose", "hdl", "ldl", "γ-gt", "white cells", "NA", ""]
TEST_TYPES = CATALOG_TEST_TYPES * 5 + [
    "GLUCOSE",
    " Γ-GT ",
    "white   cells",
    "xdl",
    "glucos",
    "urea",
    "x" * 256,
]
UNITS = ["mmol/L", "mmol/L", "g/L"]
SITES = ["core"] * 4 + ["north", "Core", "core "]
PRIORITIES = ["stat", "urgent", "routine", "STAT"]
VALID_NUMBERS = ["1", "1.0", " 1e0 ", "+12", ".5", "8.", "-0", "0", "-3.25", "1E2"]
INVALID_NUMBERS = [
    "1d",
    "<5",
    "1,000",
    "1e999",
    "Infinity",
    "0x10",
    "１２",
    "1\n",
    "\t1",
    ".",
    "1_0",
]
INVALID_TIMESTAMPS = [
    "12:30",
    "2025",
    "2025-02-30",
    "2025-3-9",
    "0000-01-01",
    "2025-03-09 24:00",
    "2025-03-09 10:00:60",
    "2025-03-09 10",
    "2025-03-09T",
    "2025-03-09Z",
    "2025-03-09 10:00:00.1234567",
    "2025-03-09 10:00 +02:00",
    "2025-03-09 10:00+0200",
    "2025-03-09\n",
    "31.02.2025",
    "09-Foo-2025",
]
# DST starts in New York on 9 March 2025, so 02:00-02:59 does not exist there.
BASE_TIMESTAMPS = [
    dt.datetime(2025, 3, 9, 2),
    dt.datetime(2024, 12, 30, 23),
    dt.datetime(2025, 2, 28, 12),
]
TIME_OFFSETS = [
    dt.timedelta(**offset)
    for offset in (
        {"seconds": 0},
        {"microseconds": 1},
        {"microseconds": -1},
        {"seconds": 30},
        {"seconds": -30},
        {"minutes": 30},
        {"hours": 1},
        {"hours": 24},
        {"hours": 36},
        {"hours": 72},
        {"days": 8},
    )
]


class _RandomDataGenerator(random.Random):
    def cell(self, values: list, missing: float = 0.08):
        return self.choice(MISSING_VALUES if self.random() < missing else values)

    def maybe(self, value, missing: float = 0.1):
        return None if self.random() < missing else value

    def time(self, base: dt.datetime | None = None) -> dt.datetime:
        return (
            base or self.choice(BASE_TIMESTAMPS) + self.choice(TIME_OFFSETS)
        ) + self.choice(TIME_OFFSETS)

    def lab_time(self, ts: dt.datetime) -> str:
        east_ts = ts + dt.timedelta(hours=5, minutes=30)
        west_ts = ts - dt.timedelta(minutes=45)
        valid_timestamps = [
            ts.isoformat(" "),
            ts.isoformat() + "Z",
            f" {ts.isoformat(' ', 'milliseconds')}  ",
            east_ts.isoformat() + "+05:30",
            west_ts.isoformat(" ", "minutes") + "-00:45",
            ts.date().isoformat(),
        ]
        return self.cell(valid_timestamps * 20 + INVALID_TIMESTAMPS)

    def stock_time(self, time_suffixes: list[str]) -> str:
        date_format = self.choice(
            ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", " %Y%m%d", "%d-%b-%Y"]
        )
        date_str = self.choice([str.upper, str.lower, str])(
            self.time().strftime(date_format)
        )
        return self.cell(
            [date_str + self.choice(time_suffixes)] * 150 + INVALID_TIMESTAMPS
        )

    def lab_cells(self) -> dict:
        collected_time = self.time()
        return {
            "lab_result_id": self.cell(RESULT_IDS),
            "patient_id": self.cell(PATIENT_IDS),
            "admission_id": self.cell(ADMISSION_IDS, missing=0.4),
            "test_type": self.cell(TEST_TYPES),
            "result_value": self.cell(VALID_NUMBERS * 3 + INVALID_NUMBERS),
            "unit": self.cell(UNITS),
            "collected_time": self.lab_time(collected_time),
            "completed_time": self.lab_time(self.time(collected_time)),
            "lab_site": self.cell(SITES),
            "priority": self.cell(PRIORITIES),
            "remark": self.cell(
                EDGE_CASE_STRINGS * 9 + ['long, "quoted"\n' * 3000], missing=0.2
            ),
        }

    def stock_cells(self) -> dict:
        return {
            "drug_code": self.cell(["D1", "D1", "d1", "1", "1.0"]),
            "drug_name": self.cell(["0,9 %"], missing=0.3),
            "store_id": self.cell(["1", "01", "2"]),
            "quantity": self.cell(VALID_NUMBERS),
            "reorder_level": self.cell(VALID_NUMBERS[:2] * 30 + INVALID_NUMBERS),
            "unit_cost": self.choice(MISSING_VALUES),
            "refrigerated": self.cell(["true"] * 20 + ["FALSE", " True ", "yes", "1"]),
            "expiry_date": self.stock_time([""] * 9 + [" 10:00:00"]),
            "updated_at": self.stock_time(
                ["", " 02:30:00", "T02:30:00 ", "T23:59:59", " 02:30"]
            ),
        }

    def archive_cells(self) -> dict:
        collected_time = self.time()
        return self.lab_cells() | {
            "result_value": self.maybe(
                self.choice([NAN, 0.1 + 0.2, 1.0, 5.0, -2.5, 1e-300])
            ),
            "collected_time": self.maybe(collected_time),
            "completed_time": self.maybe(self.time(collected_time)),
            "result_date": self.maybe(self.time(collected_time).date()),
        }

    def with_copies(self, row_factory, num_rows: int) -> list[dict]:
        """Generate rows, including all-null rows, exact duplicates and one-field variants."""
        rows = []
        for _ in range(num_rows):
            row, random_value = row_factory(), self.random()
            if random_value < 0.03:
                row = dict.fromkeys(row)
            elif random_value < 0.4 and rows:
                changed_columns = self.sample(sorted(row), self.randrange(2))
                row = self.choice(rows) | {name: row[name] for name in changed_columns}
            rows.append(row)
        return rows

    def feed(self, row_factory, num_rows: int) -> list[dict]:
        files = ["a.csv"] * 3 + ["B.csv", "NA", "\uff21.csv", "\U0001f9ea.csv"]
        return [
            row
            | {
                "src_file": self.choice(files),
                "src_row": row_number,
                "landed_at": self.time(),
            }
            for row_number, row in enumerate(
                self.with_copies(row_factory, num_rows), start=-3
            )
        ]

    def body(self, row_factory) -> str:
        extra_columns = self.sample(
            ["Batch  No.", "temp (°C)", "drop_id", "a`b", "x,y", ""], self.randrange(3)
        )
        columns = [
            name for name in row_factory() if self.random() > 0.03
        ] + extra_columns
        self.shuffle(columns)
        format_header = self.choice(
            [str, str.upper, lambda name: f"\t{name.replace('_', ' ').title()} "]
        )
        lines = [
            [format_header(name) for name in columns]
            + [columns[0].upper()] * (self.random() < 0.08)
        ]
        for row in self.with_copies(row_factory, self.choice([0, 1, 5, 20])):
            values = [row.get(name, "extra") for name in columns]
            lines.append(
                self.choice([values] * 12 + [values[:-2], [*values, ""], [], [""]])
            )
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL])
        line_ending = self.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(lines)
        body = self.choice(["", "", "\ufeff", "\r\n\n", "\ufeff\n"]) + buffer.getvalue()
        return self.choice([body] * 8 + [body.rstrip("\r\n"), "", "\n", "a;b\n1;2\n"])

    def delivery(self, drop_id: int) -> dict:
        feed = self.choice(["lab_results"] * 6 + ["api"] * 3 + ["API"])
        file_names = [f"f{number}.csv" for number in range(20)]
        file_names += [
            "a.csv",
            "b.csv",
            "x y=1/é*.csv",
            ".csv",
            "a.CSV",
            "a.csv.tmp",
            "_SUCCESS",
        ]
        return {
            "drop_id": drop_id,
            "feed": feed,
            "file_name": self.choice(file_names),
            "dropped_at": self.time(BASE_TIMESTAMPS[0]),
            "body": self.body(
                self.lab_cells if feed == "lab_results" else self.stock_cells
            ),
        }

    def patient(self, patient_id: str) -> dict:
        name_parts = [
            "".join(self.choices("abÉé", k=self.randrange(4))) for _ in range(2)
        ]
        return {
            "patient_id": patient_id,
            "full_name": self.maybe(self.choice([" ", ", "]).join(name_parts)),
            "birth_date": self.maybe(
                self.choice([dt.date(1900, 1, 1)] * 3 + [dt.date(2000, 2, 29)])
            ),
            "sex": self.cell(["F", "M", "F "]),
            "registered_at": self.maybe(self.time()),
            "merged_into": self.maybe(self.choice(PATIENT_IDS), missing=0.3),
        }

    def stay(self, admission_id: str) -> dict:
        admitted_at = self.time()
        return {
            "admission_id": admission_id,
            "patient_id": self.cell(PATIENT_IDS),
            "ward_id": self.maybe(self.randrange(6)),
            "admission_type": self.cell(["emergency"] * 4 + ["Emergency", "planned"]),
            "admitted_at": self.maybe(admitted_at),
            "discharged_at": self.maybe(self.time(admitted_at), missing=0.2),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all nine tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    registered_ids = sorted(set(PATIENT_IDS) - {"P1", "P2"}) + ["NA"]
    file_drops = [rng.delivery(drop_id) for drop_id in range(-2, 80)]
    file_drops += [
        rng.choice(file_drops) | {"drop_id": drop_id} for drop_id in range(80, 90)
    ]
    bounds = [None, NAN, 1.0, 3.0]
    return {
        "lab_feed": rng.feed(rng.lab_cells, 700),
        "lab_archive": rng.feed(rng.archive_cells, 500),
        "drug_feed": rng.feed(rng.stock_cells, 300),
        "file_drops": file_drops,
        "patients": [rng.patient(patient_id) for patient_id in registered_ids],
        "admissions": [
            rng.stay(admission_id) for admission_id in [*ADMISSION_IDS[3:], "NA"]
        ],
        "wards": [
            {
                "ward_id": ward_id,
                "ward_name": rng.cell(EDGE_CASE_STRINGS),
                "specialty": rng.cell(["a"], 0.5),
            }
            for ward_id in range(4)
        ],
        "test_catalog": [
            {
                "test_type": test_type,
                "unit": rng.maybe(UNITS[0]),
                "normal_low": rng.choice(bounds),
                "normal_high": rng.choice([*bounds, float("inf")]),
                "target_minutes": rng.choice([None, 0, 30, 30, 60, 2**31 - 1]),
            }
            for test_type in CATALOG_TEST_TYPES
        ],
        "warehouse_patients": [
            {"patient_key": key, "patient_id": rng.choice(PATIENT_IDS)}
            for key in (-5, 3, 4, 9, 2**40)
        ],
    }


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write `rows` as Parquet with the schema of `table_name`. Missing columns become null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table_name])), path
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)
