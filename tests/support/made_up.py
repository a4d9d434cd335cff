"""Synthetic test data. No name, identifier or note here belongs to a real person."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chartloom.schema import RESOURCES, Field, Resource

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc_datetime(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all ten resource tables as Parquet.

    ``line_no`` defaults to the input order. Omitted columns are null and omitted tables are empty.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name, resource in RESOURCES.items():
        schema = pa.schema(
            [
                ("line_no", pa.int64()),
                *((f.name, ARROW_TYPES[f.data_type]) for f in resource.fields),
            ]
        )
        rows = [
            {"line_no": line_no, **row}
            for line_no, row in enumerate(tables.get(name, ()), 1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), folder / f"ehr_{name}.parquet"
        )
    return str(folder)


def write_file_table(
    folder: Path, table: str, files: Iterable[tuple[str, datetime, str]]
) -> str:
    """Write ``resource_files`` or ``patient_files`` from (path, timestamp, content) tuples."""
    folder.mkdir(parents=True, exist_ok=True)
    time_column = "arrived_at" if table == "resource_files" else "modified_at"
    schema = pa.schema(
        [
            ("path", pa.string()),
            (time_column, ARROW_TYPES["timestamp"]),
            ("file_text", pa.string()),
        ]
    )
    rows = [dict(zip(schema.names, file)) for file in files]
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table}.parquet")
    return str(folder)


# Keep the value pools small so that ties, duplicates and boundary values occur frequently.
PATIENT_IDS = [
    *["0-catch-all"] * 8,
    "1a",
    "1A",
    " 1a ",
    "",
    "b 2",
    "b-2",
    "c,3",
    'd"4',
    "é5",
    "../6%2F",
    "😀",
    "ｚ",
]
EDGE_CASE_TEXTS = [
    "",
    " padded ",
    "None",
    "NA",
    'a "quoted", word',
    "two\nlines",
    "windows\r\nlines\r",
    "back\\slash\\",
    "#hash\0nul",
    "INSULIN pen",
    "ınsulin",
    "İnsulin",
    "Oake's Syndrome, blood sugar 1%",
    "10 mg",
]
STRING_POOLS = {
    "code": [
        "7101-4",
        "7102-2",
        *["7103-9", "5201-6"] * 3,
        "7104-8",
        "7105-5",
        "8",
        "8.0",
        "8.0.0",
        "10",
        "",
    ],
    "reasoncode": ["8", "8.0", "9", ".0"],
    "obs_value": [
        "0",
        "72",
        "100",
        "101",
        "170.5",
        "-3.25",
        "007",
        "1e3",
        " 7.1",
        "7,1",
        "5\n",
        "NaN",
        "1d",
        "",
        "٣",
    ],
    "units": ["cm", "cm", "kg", "lb", ""],
    "category": ["medication", "laboratory", "vital-signs"],
    "encounterclass": ["inpatient", "inpatient", "wellness"],
    "txn_type": ["CHARGE", "CHARGE", "PAYMENT", "TRANSFERIN", "TRANSFEROUT"],
    "gender": ["F", "f", "M", ""],
    "ssn": ["000-00-0000", "", *(f"999-00-{n:04d}" for n in range(60))],
    "drivers": ["", *(f"999-00-{n:04d}" for n in range(200))],
    "passport": ["000-00-0000", *(f"X{n}" for n in range(200))],
    **dict.fromkeys(["reaction1", "reaction2"], ["1.0", "1", "2.0"]),
    **dict.fromkeys(["severity1", "severity2"], ["MILD", "MODERATE", "SEVERE", "mild"]),
    **dict.fromkeys(
        ["organization", "provider", "providerid", "placeofservice", "payer", "county"],
        [*"wxyz", ""],
    ),
}
DAYS = [
    "1969-12-31",
    "1970-01-01",
    "1980-02-29",
    "2007-07-01",
    "2007-07-02",
    "2015-12-31",
    "2021-03-14",
]
DAYS += [
    "2023-11-05",
    "2024-12-31",
    "2025-01-01",
    "2025-07-01",
    "2025-12-31",
    "2026-01-01",
]
OFFSETS = [
    0,
    0,
    0,
    1,
    1799,
    1800,
    3600,
    86399,
    *(days * 86400 + extra for days in (7, 30, 365) for extra in (0, 1)),
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows with nulls, duplicates, ties and boundary values, skewed so about a third share one patient."""
    rng = random.Random(seed)
    patient_ids = PATIENT_IDS + [f"p{n}" for n in range(6)]

    def generate_value(resource: Resource, field: Field) -> object:
        if rng.random() < 0.08 or field.name == "deathdate" and rng.random() < 0.5:
            return None
        if field.name == resource.key:
            return rng.choice(patient_ids)
        if field.name in ("id", "encounter", "appointmentid", "claimid"):
            return f"e{rng.randrange(rng.choice([3, 400]))}"
        if field.data_type == "string":
            return rng.choice(STRING_POOLS.get(field.name, EDGE_CASE_TEXTS))
        if field.data_type == "bigint":
            return rng.choice([1, 2**53 + 1, rng.randrange(100)])
        if field.data_type == "double":
            return rng.choice(
                [float("nan"), 1e-5, 1e300]
                if field.name == "lat"
                else [0.0, 0.1, 19.99, -5.0, 12345678.9]
            )
        if field.data_type == "date":
            return date.fromisoformat(rng.choice(DAYS))
        return utc_datetime(rng.choice(DAYS)) + timedelta(seconds=rng.choice(OFFSETS))

    tables = {}
    for name, resource in RESOURCES.items():
        row_count = {"patients": 45, "observations": 2500}.get(name, 300)
        rows = [
            {field.name: generate_value(resource, field) for field in resource.fields}
            for _ in range(row_count)
        ]
        excluded_ids = rng.sample(patient_ids[8:], 3)
        rows = [
            row
            for row in rows + rng.choices(rows, k=row_count // 10)
            if row[resource.key] not in excluded_ids
        ]
        tables[name] = [
            {**row, "line_no": n}
            for row, n in zip(rows, rng.sample(range(2**60), len(rows)))
        ]
    return tables


FIELD_POOLS = {
    "string": [*EDGE_CASE_TEXTS, "", "", "8", "8.0", "01930", "it's"],
    "bigint": ["", *["8", "8.0", "-12"] * 30, "8.5", "1234567890123456789", " 8"],
    "double": ["", *["8", "-1.25"] * 40, "1e3", "1.", "NaN"],
    "date": ["", *["2024-02-29"] * 20, "2023-02-29", "2024-3-9"],
    "timestamp": [
        "",
        *["2024-03-09T14:05:00Z"] * 20,
        "2024-03-09T24:00:00Z",
        "2024-03-09 14:05:00",
    ],
}
EXTRA_NAMES = [
    "ward-code",
    "ward code",
    "WARD.CODE",
    "ward.code",
    "pos",
    "it's `odd`",
    "${x}",
]
KEY_SPELLINGS = [
    "patient_id",
    "PATIENTID",
    "PATIENT",
    "PATIENT",
    "patient",
    "patients_Id",
    "id",
    "Id",
    "PATIENT_REF",
]


def make_random_csv(rng: random.Random, rows: Sequence[Sequence[str]]) -> str:
    """Serialize rows as CSV, randomizing line endings, blank lines, the byte-order mark and the trailing newline."""
    line_ending = rng.choice(["\n", "\r\n"])
    lines = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\r\n").writerow(row)
        lines += [buffer.getvalue()[:-2], *[""] * (rng.random() < 0.1)]
    return (
        rng.choice(["", "", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )


def _make_random_header(
    rng: random.Random, resource: str, prefix_counts: Sequence[int]
) -> dict[str, str]:
    fields = (
        RESOURCES[resource].data_fields
        if resource in RESOURCES
        else [Field("", "string", "NAME")]
    )
    columns = {f.csv_name: f.data_type for f in fields if rng.random() < 0.97}
    columns |= dict.fromkeys(rng.sample(EXTRA_NAMES, rng.choice([0, 0, 3])), "string")
    return {
        f"{resource}_" * rng.choice(prefix_counts) + name: data_type
        for name, data_type in columns.items()
    }


def make_edge_case_deliveries(seed: int = 1) -> list[tuple[str, datetime, str]]:
    """Generate a delivery log with header variants, ragged rows, type errors, invalid paths and duplicate entries."""
    rng, files = random.Random(seed), []
    for batch in (f"batch {n}" for n in range(12)):
        for resource in [*RESOURCES, "fee (2026).v1", ".."]:
            if rng.random() < 0.15:
                continue
            key_column = rng.choice(KEY_SPELLINGS)
            header = list(
                (
                    _make_random_header(rng, resource, [0, 0, 1, 2])
                    | {key_column: "key"}
                ).items()
            )
            rng.shuffle(header)
            type_pools = {**FIELD_POOLS, "key": PATIENT_IDS[4:16]}
            column_pools = {
                "ADDRESS": ["1 Made-up Way", "2 Made-up Way", ""],
                "CITY": ["Nowhere", ""],
            }
            rows = [
                [
                    rng.choice(
                        column_pools.get(name.rpartition("_")[2], type_pools[dtype])
                    )
                    for name, dtype in header
                ]
                for _ in range(rng.choice([0, 3, 12, 30]))
            ]
            rows = [rng.choice([*[row] * 10, row[:-1], [*row, "x"]]) for row in rows]
            text = (
                make_random_csv(rng, [[name for name, _ in header], *rows])
                if rng.random() < 0.95
                else ""
            )
            files.append(
                (
                    f"{batch}/{resource}.csv",
                    utc_datetime(f"2026-01-0{rng.randint(1, 6)}"),
                    text,
                )
            )
    invalid_paths = [
        "patients.csv",
        "batch 0/old/patients.csv",
        "batch 1/patients.CSV",
        "batch 2/patients.csv.tmp",
    ]
    files += [
        (p, utc_datetime("2026-02-01"), "Id,LAST\n1a,Stray\n") for p in invalid_paths
    ] + rng.choices(files, k=15)
    return rng.sample(files, len(files))


def make_edge_case_archive(seed: int = 1) -> list[tuple[str, datetime, str]]:
    """Generate patient folders with schema drift, incomplete merges, backups, extra files and SQL name collisions."""
    rng = random.Random(seed)
    contents = {"patients/index.csv": "SHELF\n1\n"}

    def generate_table(resources: Sequence[str]) -> list[list[str]]:
        row_count, columns = rng.choice([0, 1, 4, 25]), {}
        for resource in resources:
            row_mask = [n < rng.randint(0, row_count) for n in range(row_count)]
            for name, dtype in (
                {"PATIENT": "string"} | _make_random_header(rng, resource, [1, 1, 2])
            ).items():
                pool = rng.choice(
                    [
                        FIELD_POOLS[dtype],
                        FIELD_POOLS[dtype],
                        [""],
                        ["", "3"],
                        ["3", "3.5"],
                    ]
                )
                columns[name] = [
                    rng.choice(pool) if is_populated else ""
                    for is_populated in row_mask
                ]
        names = rng.sample(list(columns), len(columns))
        return [
            names,
            *([columns[name][n] for name in names] for n in range(row_count)),
        ]

    for patient_id in [
        "mrn-1 A",
        "MRN 1-a",
        "mrn_1_a",
        "mrn.1.a",
        "É-2",
        "é-2",
        "patient_3",
        "50%",
        *map(str, range(24)),
    ]:
        folder = f"patients/patient_{patient_id}"
        merged = generate_table(
            [resource for resource in RESOURCES if rng.random() < 0.85]
        )
        if rng.random() < 0.85:
            contents[f"{folder}/merged_patient_data.csv"] = (
                make_random_csv(rng, merged) if rng.random() < 0.9 else ""
            )
        if rng.random() < 0.6:
            old_rows = [row[::-1] for row in merged][: rng.choice([3, 99, 99])]
            old_rows[0] = [
                name.replace("conditions_conditions_", "conditions_")
                for name in old_rows[0]
            ]
            edited_rows = [
                [rng.choice([value, "8"]) for value in row] for row in old_rows[1:2]
            ]
            if rng.random() < 0.4:
                old_rows[1:2] = edited_rows
            backup = rng.choice([old_rows, old_rows, [row[1:] for row in old_rows], []])
            contents[f"{folder}/merged_patient_data_backup.csv"] = (
                make_random_csv(rng, backup) if backup else ""
            )
        for resource in rng.sample(list(RESOURCES), rng.choice([0, 2, 4])):
            contents[f"{folder}/{resource}.csv"] = (
                make_random_csv(rng, generate_table([resource]))
                if rng.random() < 0.9
                else ""
            )
        extra_file = rng.choice(
            ["old/merged_patient_data.csv", "SCAN.CSV", "notes.txt", "one column.csv"]
        )
        contents[f"{folder}/{extra_file}"] = 'NOTE\n""\nmade up\n'
    return [
        (path, utc_datetime("2026-03-01") + timedelta(hours=rng.randrange(96)), text)
        for path, text in contents.items()
    ]


def write_prompts(
    folder: Path, questions: Iterable[str | None], asked_at: datetime
) -> str:
    """Write the ``doctor_prompts`` table with sequential prompt IDs starting at 0."""
    schema = pa.schema(
        {
            "prompt_id": pa.int64(),
            "asked_at": ARROW_TYPES["timestamp"],
            "question": pa.string(),
        }
    )
    rows = [
        {"prompt_id": n, "asked_at": asked_at, "question": text}
        for n, text in enumerate(questions)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, schema), folder / "doctor_prompts.parquet"
    )
    return str(folder)


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    """Write files under ``folder`` from a mapping of relative paths to contents."""
    for path, text in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    """Write every input table to ``folder``, populated with edge-case data."""
    write_file_table(folder, "resource_files", make_edge_case_deliveries(seed))
    write_file_table(folder, "patient_files", make_edge_case_archive(seed))
    write_prompts(
        folder,
        [None, "Who was never prescribed insulin?", "List the visits of patient p1"],
        utc_datetime(DAYS[-2]),
    )
    return write_tables(folder, **make_edge_case_tables(seed))
