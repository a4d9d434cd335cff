"""Python reference implementations of jobs not expressible in SQL. Each yields the expected rows for a data folder."""

from __future__ import annotations

import csv
import io
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby, pairwise, zip_longest

from chartloom.schema import RESOURCES
from tests.support.compare import read_parquet_records

csv.field_size_limit(2**30)

PATIENT_KEY_COLUMNS = ["patient_id", "PATIENTID", "PATIENT", "patient", "patients_Id"]
NEEDS = {
    "Patient Demographics": [
        "patients_FIRST",
        "patients_LAST",
        "patients_GENDER",
        "patients_BIRTHDATE",
    ],
    "Clinical Record Count": ["medications_DESCRIPTION", "conditions_DESCRIPTION"],
    "Healthcare Summary": [
        "patients_HEALTHCARE_EXPENSES",
        "patients_HEALTHCARE_COVERAGE",
        "procedures_CODE",
    ],
}
ANSWER_FIELDS = {
    "Patient Demographics": ["first_name", "last_name", "gender", "birth_date"],
    "Clinical Record Count": [
        "total_records",
        "unique_medications",
        "unique_conditions",
    ],
    "Healthcare Summary": ["total_expenses", "coverage", "total_procedures"],
}


@dataclass
class CsvFile:
    path: str
    time: datetime | None
    header: list[str]
    names: list[str]
    records: list[list[str]]

    @property
    def batch(self):
        return self.path.split("/")[0]

    @property
    def resource(self):
        return self.path.split("/")[-1][:-4]

    @property
    def patient_id(self):
        return self.path.split("/")[1].removeprefix("patient_")

    @property
    def key(self):
        return find_first_match(
            PATIENT_KEY_COLUMNS + ["id", "Id"] * (self.resource == "patients"),
            self.header,
        )

    def get(self, record, name):
        return record[self.names.index(name)] or None if name in self.names else None

    def column(self, name):
        return [self.get(record, name) for record in self.records]

    def keyed(self):
        """Yield the patient key, index and fields of each well-formed record with a non-empty key."""
        for index, record in enumerate(self.records):
            if (
                self.key
                and len(record) == len(self.header)
                and record[self.header.index(self.key)]
            ):
                yield record[self.header.index(self.key)], index, record


def parse_csv(text):
    rows = [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if row
    ]
    return (rows[0], rows[1:]) if rows else ([], [])


def find_first_match(candidates, names):
    return next((name for name in candidates if name in names), None)


def bare(name, resource):
    while name.startswith(f"{resource}_"):
        name = name[len(resource) + 1 :]
    return name


def repaired(name):
    return next(
        (f"{r}_{bare(name, r)}" for r in RESOURCES if name.startswith(f"{r}_")), name
    )


def distinct(values):
    return len(set(values) - {None})


def strip_decimal_suffix(code):
    return code and code.removesuffix(".0")


def typed(text, data_type):
    parsers = {
        "string": (r"(?s).+", str),
        "bigint": (r"-?[0-9]{1,18}(\.0)?", lambda t: int(t.removesuffix(".0"))),
        "double": (r"-?[0-9]+(\.[0-9]+)?", float),
        "date": (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date.fromisoformat),
        "timestamp": (
            r"[0-9-]{10}T[0-9:]{8}Z",
            lambda t: datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC),
        ),
    }
    pattern, convert = parsers[data_type]
    try:
        return convert(text) if text and re.fullmatch(pattern, text) else None
    except ValueError:
        return None


def infer_column_type(values):
    values = [value for value in values if value]
    if not values:
        return "empty"
    if all(re.fullmatch("-?[0-9]+", value) for value in values):
        return "INTEGER"
    return (
        "REAL"
        if all(typed(value, "double") is not None for value in values)
        else "TEXT"
    )


def read_delivered_files(folder, resource=None):
    for row in {
        row["path"]: row for row in read_parquet_records(folder, "resource_files")
    }.values():
        if row["path"].count("/") == 1 and row["path"].endswith(
            f"/{resource}.csv" if resource else ".csv"
        ):
            header, records = parse_csv(row["file_text"])
            names = [bare(name, row["path"].split("/")[1][:-4]) for name in header]
            yield CsvFile(row["path"], row["arrived_at"], header, names, records)


def read_archived_files(folder, file_name="merged_patient_data\\.csv"):
    for row in sorted(
        read_parquet_records(folder, "patient_files"), key=lambda row: row["path"]
    ):
        if re.fullmatch(f"patients/patient_[^/]+/{file_name}", row["path"]):
            header, records = parse_csv(row["file_text"])
            yield CsvFile(
                row["path"],
                row["modified_at"],
                header,
                list(map(repaired, header)),
                records,
            )


def slices(folder, resources=RESOURCES):
    """Group rows by patient and resource, keeping only patients in ``ehr_patients``."""
    by_patient = {
        row["id"]: {}
        for row in read_parquet_records(folder, "ehr_patients")
        if row["id"] is not None
    }
    for name in resources:
        for row in read_parquet_records(folder, f"ehr_{name}"):
            by_patient.get(row[RESOURCES[name].key], {}).setdefault(name, []).append(
                row
            )
    return by_patient


def read_first_rows_by_id(folder, table):
    return {
        row["id"]: row
        for row in reversed(read_parquet_records(folder, table))
        if row["id"] is not None
    }


def is_missing(value):
    return (
        value is None or value == "" or isinstance(value, float) and math.isnan(value)
    )


def prefix_resource_files(folder):
    for file in read_delivered_files(folder):
        for column_no, (old_name, name) in enumerate(zip(file.header, file.names), 1):
            is_key = old_name in (
                "patient_id",
                "id",
                "patient",
                "Id",
                "PATIENT",
                "PATIENTID",
            )
            yield file.path, column_no, old_name, (
                old_name if is_key else f"{file.resource}_{name}"
            ), len(file.records)


def detect_patient_keys(folder):
    for file in read_delivered_files(folder):
        naive_key = find_first_match(
            ["patient_id", "id", "Id", "PATIENTID", "PATIENT", "patients_Id"],
            file.header,
        )
        yield file.path, file.resource, naive_key, file.key, file.key and distinct(
            key for key, _, _ in file.keyed()
        )


def load_resource_catalog(folder):
    counts = defaultdict(Counter)
    for file in (file for file in read_delivered_files(folder) if file.header):
        counts[file.resource]["files"] += 1
        fields = RESOURCES[file.resource].fields if file.resource in RESOURCES else ()
        for record in file.records:
            if len(record) != len(file.header):
                counts[file.resource]["ragged"] += 1
                continue
            values = [(file.get(record, f.csv_name), f.data_type) for f in fields]
            counts[file.resource][
                (
                    "mistyped"
                    if any(v and typed(v, t) is None for v, t in values)
                    else "loaded"
                )
            ] += 1
    return [
        (name, n["files"], n["loaded"], n["ragged"], n["mistyped"])
        for name, n in counts.items()
    ]


def ingest_observation_files(folder):
    for file in read_delivered_files(folder, "observations"):
        for record_no, record in enumerate(file.records, 1):
            if len(record) != len(file.header):
                yield file.path, record_no, None, None, None, None, None, "ragged"
                continue
            names = (
                find_first_match(PATIENT_KEY_COLUMNS, file.names),
                "DATE",
                "CODE",
                "VALUE",
                "UNITS",
            )
            patient, raw_time, code, value, units = (
                file.get(record, name) for name in names
            )
            observed_at = typed(raw_time, "timestamp")
            status = (
                "no_patient"
                if not patient
                else "bad_time" if raw_time and not observed_at else "accepted"
            )
            yield file.path, record_no, patient, observed_at, strip_decimal_suffix(
                code
            ), value, units, status


def build_records_from_deliveries(folder):
    grouped_values = defaultdict(lambda: defaultdict(list))
    for file in read_delivered_files(folder):
        for key, _, record in file.keyed():
            value_column = "CODE" if file.resource == "procedures" else "DESCRIPTION"
            grouped_values[file.batch, key][file.resource].append(
                file.get(record, value_column)
            )
    for (batch, key), values in grouped_values.items():
        if "patients" in values:
            distinct_counts = (
                distinct(values.get(name, ()))
                for name in ("medications", "conditions", "procedures")
            )
            yield batch, key, len(values), max(
                map(len, values.values())
            ), *distinct_counts


def stream_split_deliveries(folder):
    sources = defaultdict(list)
    for file in read_delivered_files(folder):
        for key, _, _ in file.keyed():
            sources[key, file.resource].append(file)
    return [
        (*key, len(fs), distinct(f.path for f in fs), max(f.time for f in fs))
        for key, fs in sources.items()
    ]


def patient_versions(folder):
    for file in sorted(
        read_delivered_files(folder, "patients"),
        key=lambda file: (file.time, file.path),
    ):
        for key, _, record in file.keyed():
            yield key, file, record


def upsert_patient_updates(folder):
    existing = read_first_rows_by_id(folder, "ehr_patients")
    columns = ("last_name", "address", "city", "healthcare_expenses")
    table = {
        key: (*(row[c] for c in columns), "untouched", None)
        for key, row in existing.items()
    }
    for key, file, record in patient_versions(folder):
        text_values = (file.get(record, name) for name in ("LAST", "ADDRESS", "CITY"))
        expenses = typed(file.get(record, "HEALTHCARE_EXPENSES"), "double")
        table[key] = (
            *text_values,
            expenses,
            "updated" if key in existing else "inserted",
            file.path,
        )
    return [(key, *row) for key, row in table.items()]


def patient_address_history(folder):
    versions = defaultdict(dict)
    for key, file, record in patient_versions(folder):
        if file.get(record, "ADDRESS"):
            versions[key][file.time] = file.get(record, "ADDRESS"), file.get(
                record, "CITY"
            )
    for key, by_time in versions.items():
        periods = [
            (address, list(times)) for address, times in groupby(by_time, by_time.get)
        ]
        for (address, times), (_, next_times) in pairwise([*periods, (None, [None])]):
            yield key, times[0], next_times[0], *address, len(times)


def audit_outcomes(patient_id, columns, row_count):
    """Yield the results of the three audit queries for one patient. ``columns`` maps column names to values."""
    for query, required in NEEDS.items():
        missing = [name for name in required if name not in columns]
        if missing:
            yield patient_id, query, False, f"missing: {missing[0]}", None, None
        elif query == "Clinical Record Count":
            yield patient_id, query, True, None, 1, [
                str(row_count),
                *(str(distinct(columns[n])) for n in required),
            ]
        elif row_count == 0:
            yield patient_id, query, True, None, 0, []
        else:
            result = [
                str(distinct(columns[n])) if n == "procedures_CODE" else columns[n][0]
                for n in required
            ]
            yield patient_id, query, True, None, 1, result


def audit_patient_files(folder):
    for file in read_archived_files(folder):
        yield from audit_outcomes(
            file.patient_id,
            {name: file.column(name) for name in file.names},
            len(file.records),
        )


def audit_merged_records(folder):
    for patient_id, tables in slices(folder).items():
        columns = {
            f"{name}_{field.csv_name}": [
                None if row[field.name] is None else str(row[field.name])
                for row in rows
            ]
            for name, rows in tables.items()
            for field in RESOURCES[name].fields
        }
        yield from audit_outcomes(patient_id, columns, max(map(len, tables.values())))


def passes(file):
    return all(name in file.names for required in NEEDS.values() for name in required)


def grade(files):
    passed = sum(map(passes, files))
    rating = (
        "EXCELLENT"
        if 100 * passed > 95 * len(files)
        else "GOOD" if 100 * passed > 85 * len(files) else "NEEDS WORK"
    )
    return len(files), passed, len(files) - passed, rating


def audit_report(folder):
    files = list(read_archived_files(folder))
    if not files:
        return [(0, 0, 0, 0, None, None, None)]
    total, passed, failed, rating = grade(files)
    pass_percent = float(
        (Decimal(100 * passed) / total).quantize(Decimal("0.1"), ROUND_HALF_UP)
    )
    return [
        (
            total,
            passed,
            failed,
            3 * total,
            pass_percent,
            sum(len(f.records) for f in files) / total,
            rating,
        )
    ]


def stream_audit_files(folder):
    files = sorted(read_archived_files(folder), key=lambda file: file.time)
    return [
        (day, *grade(list(daily_files)))
        for day, daily_files in groupby(files, lambda file: file.time.date())
    ]


def audit_top_errors(folder):
    counts = Counter(
        error[:30] for _, _, _, error, _, _ in audit_patient_files(folder) if error
    )
    ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    return [(rank, *item) for rank, item in enumerate(ranked[:5], 1)]


def audit_passing_samples(folder):
    sample_ids = sorted(
        file.patient_id for file in read_archived_files(folder) if passes(file)
    )[:3]
    for patient_id, query, _, _, _, result in audit_patient_files(folder):
        for index, field in enumerate(
            ANSWER_FIELDS[query] if patient_id in sample_ids else ()
        ):
            yield patient_id, query, field, result[index] if result else None


def read_merged_files(folder):
    text_columns = [
        "patients_LAST",
        "medications_DESCRIPTION",
        "observations_CODE",
        "observations_VALUE",
    ]
    column_types = {
        "patients_BIRTHDATE": "date",
        "encounters_START": "timestamp",
        "claims_transactions_CHARGEID": "bigint",
        "claims_transactions_AMOUNT": "double",
    }
    for file in read_archived_files(folder):
        for pos, record in enumerate(file.records):
            code = strip_decimal_suffix(file.get(record, "procedures_CODE"))
            values = (
                typed(file.get(record, name), data_type)
                for name, data_type in column_types.items()
            )
            yield file.patient_id, pos, *(
                file.get(record, name) for name in text_columns
            ), code, *values


def archive_utilization(folder):
    for file in read_archived_files(folder):
        start_times = [
            time
            for text in file.column("encounters_START")
            if (time := typed(text, "timestamp"))
        ]
        distinct_counts = distinct(file.column("medications_DESCRIPTION")), distinct(
            file.column("procedures_CODE")
        )
        yield file.patient_id, len(file.records), *distinct_counts, max(
            start_times, default=None
        )


def search_patient_files(folder):
    for file in read_archived_files(folder):
        for pos, text in enumerate(file.column("medications_DESCRIPTION")):
            if text and b"insulin" in text.encode().lower():
                yield file.patient_id, pos, text


def adhoc_archive_sql(folder):
    files = {file.patient_id: file for file in read_archived_files(folder)}
    for patient_id, matches in groupby(
        search_patient_files(folder), lambda match: match[0]
    ):
        start_times = [
            typed(files[patient_id].column("medications_START")[pos], "timestamp")
            for _, pos, _ in matches
        ]
        valid_times = [start for start in start_times if start]
        yield patient_id, len(start_times), min(valid_times, default=None), max(
            valid_times, default=None
        )


def unmerge_patient_files(folder):
    for file in read_archived_files(folder):
        for resource in RESOURCES:
            column_indices = [
                index
                for index, name in enumerate(file.names)
                if name.startswith(f"{resource}_")
            ]
            non_empty_counts = [
                sum(record[index] != "" for index in column_indices)
                for record in file.records
            ]
            while non_empty_counts and not non_empty_counts[-1]:
                non_empty_counts.pop()
            for pos, (count, record) in enumerate(zip(non_empty_counts, file.records)):
                code, description = (
                    file.get(record, f"{resource}_{name}")
                    for name in ("CODE", "DESCRIPTION")
                )
                yield file.patient_id, resource, pos, count, strip_decimal_suffix(
                    code
                ), description


def patient_column_types(folder):
    for file in read_archived_files(folder):
        for name in file.names:
            yield file.patient_id, name, infer_column_type(file.column(name)).replace(
                "empty", "TEXT"
            )


def column_type_drift(folder):
    type_counts = defaultdict(Counter)
    for file in read_archived_files(folder):
        for name in file.names:
            type_counts[name][infer_column_type(file.column(name))] += 1
    for name, counts in type_counts.items():
        widest_type = find_first_match(["TEXT", "REAL", "INTEGER"], counts) or "TEXT"
        yield name, counts["empty"], counts["INTEGER"], counts["REAL"], counts[
            "TEXT"
        ], widest_type


def export_sql_script(folder):
    def to_sql_literal(value, sql_type):
        if value and sql_type == "TEXT":
            return "'" + value.translate({ord("'"): "''", ord("\n"): " "}) + "'"
        return value or "NULL"

    for file in (file for file in read_archived_files(folder) if file.header):
        table = "patient_" + re.sub("[- ]", "_", file.patient_id)
        names = [re.sub("[- .]", "_", name) for name in file.names]
        types = [
            infer_column_type(file.column(name)).replace("empty", "TEXT")
            for name in file.names
        ]
        statements = [
            f"-- TABLE FOR PATIENT: {file.patient_id}",
            f"DROP TABLE IF EXISTS {table};",
            f"CREATE TABLE {table} ({','.join(f'\n    {n} {t}' for n, t in zip(names, types))}\n);",
            f"-- DATA FOR PATIENT: {file.patient_id}",
            *(
                f"INSERT INTO {table} ({', '.join(names)}) VALUES ({', '.join(map(to_sql_literal, r, types))});"
                for r in file.records
            ),
        ]
        yield from (
            (file.patient_id, statement_no, statement)
            for statement_no, statement in enumerate(statements, 1)
        )


def sql_name_collisions(folder):
    def find_collisions(kind, entries):
        name_counts = Counter(sql_name.encode().lower() for _, _, sql_name in entries)
        with_counts = (
            (p, kind, source, name, name_counts[name.encode().lower()])
            for p, source, name in entries
        )
        return [entry for entry in with_counts if entry[-1] > 1]

    files = [file for file in read_archived_files(folder) if file.header]
    yield from find_collisions(
        "table",
        [
            (p, p, "patient_" + re.sub("[- ]", "_", p))
            for p in (f.patient_id for f in files)
        ],
    )
    for file in files:
        yield from find_collisions(
            "column",
            [(file.patient_id, n, re.sub("[- .]", "_", n)) for n in file.names],
        )


def resume_folder_merge(folder):
    merged_ids = {
        file.patient_id for file in read_archived_files(folder) if file.header
    }
    columns_by_patient = defaultdict(dict)
    for file in read_archived_files(folder, r"(?!merged_patient_data)[^/]*\.csv"):
        for index, name in enumerate(
            () if file.patient_id in merged_ids else file.header
        ):
            columns_by_patient[file.patient_id].setdefault(
                name, [record[index] for record in file.records]
            )
    for patient_id, columns in columns_by_patient.items():
        for column_no, (name, values) in enumerate(columns.items(), 1):
            yield from (
                (patient_id, pos, column_no, name, value)
                for pos, value in enumerate(values)
                if value
            )


def leftover_files(folder):
    merged_ids = {
        file.patient_id for file in read_archived_files(folder) if file.header
    }
    sizes = {
        row["path"]: len(row["file_text"].encode())
        for row in read_parquet_records(folder, "patient_files")
    }
    for file in read_archived_files(folder, r"(?!merged_patient_data\.csv$)[^/]*\.csv"):
        if file.patient_id in merged_ids:
            yield file.patient_id, file.path, (
                "backup" if file.path.endswith("_backup.csv") else "slice"
            ), sizes[file.path]


def backup_drift_check(folder):
    backups = {
        file.patient_id: file
        for file in read_archived_files(folder, r"merged_patient_data_backup\.csv")
    }
    for file in (
        file for file in read_archived_files(folder) if file.patient_id in backups
    ):
        backup = backups[file.patient_id]
        common_columns, unmatched = set(file.names) & set(backup.names), len(
            set(file.names) ^ set(backup.names)
        )
        renamed = sum(
            file.header[file.names.index(n)] != backup.header[backup.names.index(n)]
            for n in common_columns
        )
        changed = sum(
            new != old
            for n in common_columns
            for new, old in zip(file.column(n), backup.column(n))
        )
        data_matches = (
            not unmatched and not changed and len(file.records) == len(backup.records)
        )
        yield file.patient_id, renamed, unmatched, len(file.records), len(
            backup.records
        ), changed, data_matches


def export_patient_csv_files(folder):
    for patient_id, tables in slices(folder).items():
        fields = [
            (name, field)
            for name in sorted(tables)
            for field in RESOURCES[name].data_fields
        ]
        row_count = max(map(len, tables.values()))
        non_empty_count = sum(
            not is_missing(row[field.name])
            for name, field in fields
            for row in tables[name]
        )
        if patient_id:
            yield patient_id, ",".join(
                ["patient_id", *(f"{n}_{f.csv_name}" for n, f in fields)]
            ), row_count, row_count + non_empty_count


def export_patient_slices(folder):
    for patient_id, tables in slices(folder).items():
        for name, rows in tables.items() if patient_id else ():
            fields = RESOURCES[name].fields
            header = ",".join(
                f"{name}_" * (f.name != RESOURCES[name].key) + f.csv_name
                for f in fields
            )
            non_empty_count = sum(
                not is_missing(row[field.name]) for field in fields for row in rows
            )
            yield patient_id, f"{name}.csv", header, len(rows), non_empty_count


def export_resource_folder(folder):
    for name, resource in RESOURCES.items():
        if rows := read_parquet_records(folder, f"ehr_{name}"):
            yield name, len(rows), distinct(row[resource.key] or None for row in rows)


def column_fill_profile(folder):
    for name, resource in RESOURCES.items():
        rows = read_parquet_records(folder, f"ehr_{name}")
        for field in resource.fields:
            non_empty_values = [
                row[field.name] for row in rows if not is_missing(row[field.name])
            ]
            yield name, field.name, len(rows), len(rows) - len(non_empty_values), len(
                set(non_empty_values)
            )


def duplicate_patient_clusters(folder):
    clusters = {key: {key} for key in read_first_rows_by_id(folder, "ehr_patients")}
    patient_by_identifier = {}
    for row in (
        row
        for row in read_parquet_records(folder, "ehr_patients")
        if row["id"] is not None
    ):
        for identifier in (
            (id_type, row[id_type])
            for id_type in ("ssn", "drivers", "passport")
            if row[id_type]
        ):
            if identifier != ("ssn", "000-00-0000"):
                merged_cluster = (
                    clusters[row["id"]]
                    | clusters[patient_by_identifier.setdefault(identifier, row["id"])]
                )
                clusters.update(dict.fromkeys(merged_cluster, merged_cluster))
    return [(key, min(cluster), len(cluster)) for key, cluster in clusters.items()]


def provider_referral_rank(folder):
    visits = [
        (row["patient"], row["start_time"].timestamp(), row["line_no"], row["provider"])
        for row in read_first_rows_by_id(folder, "ehr_encounters").values()
        if None not in (row["patient"], row["provider"], row["start_time"])
        and row["start_time"].timestamp() > 0
    ]
    referrals = [
        (a[3], b[3])
        for a, b in pairwise(sorted(visits))
        if a[0] == b[0] and a[3] != b[3] and b[1] - a[1] <= 720 * 3600
    ]
    providers = {visit[3] for visit in visits}
    out_degree = Counter(source for source, _ in referrals)
    in_degree = Counter(target for _, target in referrals)
    scores = {provider: 1 / len(providers) for provider in providers}
    for _ in range(20):
        dangling_mass = sum(
            score for provider, score in scores.items() if not out_degree[provider]
        )
        contributions = {
            provider: dangling_mass / len(providers) for provider in providers
        }
        for source, target in referrals:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            provider: 0.15 / len(providers) + 0.85 * contributions[provider]
            for provider in providers
        }
    return [
        (provider, in_degree[provider], out_degree[provider], score)
        for provider, score in scores.items()
    ]


def diagnosis_sets(folder):
    codes_by_patient = defaultdict(set)
    for row in read_parquet_records(folder, "ehr_conditions"):
        if row["patient"] is not None and row["code"] is not None:
            codes_by_patient[row["patient"]].add(row["code"])
    return codes_by_patient


def frequent_condition_sets(folder):
    baskets = list(diagnosis_sets(folder).values())

    def extend_itemset(prefix, prefix_baskets):
        for code in sorted(
            {
                code
                for basket in prefix_baskets
                for code in basket
                if not prefix or code > prefix[-1]
            }
        ):
            matching = [basket for basket in prefix_baskets if code in basket]
            if len(matching) >= 3 and 200 * len(matching) >= len(baskets):
                yield "|".join([*prefix, code]), len(prefix) + 1, len(matching), len(
                    matching
                ) / len(baskets)
                yield from extend_itemset([*prefix, code], matching)

    return extend_itemset([], baskets)


def audit_custom_queries(folder):
    def parse_numbers(raw_values):
        values = [typed(text, "double") for text in raw_values if text]
        if None in values:
            raise ValueError
        return values

    def get_peak_readings(values, codes, types):
        by_code = defaultdict(list)
        for value, code, value_type in zip(values, codes, types):
            if code and value_type == "numeric":
                by_code[code].append(value)
        return [
            max(parse_numbers(by_code[code]), default=None) for code in sorted(by_code)
        ]

    def get_expense_ratio(*columns):
        expenses, coverage = (
            max(parse_numbers(column), default=None) for column in columns
        )
        return [None if None in (expenses, coverage) else expenses / coverage]

    queries = {
        "Peak Readings": (
            get_peak_readings,
            ["observations_VALUE", "observations_CODE", "observations_TYPE"],
        ),
        "Expense Ratio": (
            get_expense_ratio,
            ["patients_HEALTHCARE_EXPENSES", "patients_HEALTHCARE_COVERAGE"],
        ),
        "Medication Cost": (
            lambda costs: [sum(parse_numbers(costs)) if any(costs) else None],
            ["medications_TOTALCOST"],
        ),
    }
    statuses = {
        KeyError: "missing_column",
        ValueError: "bad_value",
        ZeroDivisionError: "division_by_zero",
    }
    for file in read_archived_files(folder):
        columns = {name: file.column(name) for name in file.names}
        for name, (query, required) in queries.items():
            try:
                rows = query(*(columns[column] for column in required))
                yield file.patient_id, name, "ok", len(rows), (
                    rows[0] if rows else None
                ), None
            except tuple(statuses) as error:
                yield file.patient_id, name, statuses[
                    type(error)
                ], None, None, AnyMessage()


class AnyMessage:
    def __eq__(self, other):
        return isinstance(other, str) and other != ""


def merge_any_resources(folder):
    files = sorted(read_delivered_files(folder), key=lambda file: file.path)
    patient_ids = {
        key
        for file in files
        if file.resource == "patients"
        for key, _, _ in file.keyed()
    }
    row_offsets = Counter()
    for file in files:
        for key, _, record in file.keyed():
            for raw_name, name, value in zip(file.header, file.names, record):
                if key in patient_ids and raw_name != file.key and value:
                    yield key, row_offsets[
                        key, file.resource
                    ], file.resource, f"{file.resource}_{name}", value
            row_offsets[key, file.resource] += 1


def fetch_patient_slice(folder):
    observations = {
        key: t["observations"]
        for key, t in slices(folder, ["observations"]).items()
        if key and t
    }
    for key in sorted(observations)[:1]:
        for pos, row in enumerate(observations[key]):
            yield key, pos, *(
                row[field.name] or None
                for field in RESOURCES["observations"].data_fields
            )


def query_patient_table(folder):
    patients = {
        key: defaultdict(list, tables) for key, tables in slices(folder).items()
    }

    def get_values(key, resource, column):
        return [
            row[column] for row in patients[key][resource] if row[column] is not None
        ]

    def count_insulin_rows(key):
        return sum(
            b"insulin" in text.encode().lower()
            for text in get_values(key, "medications", "description")
        )

    by_observation_count = sorted(
        (-len(t["observations"]), key)
        for key, t in patients.items()
        if t["observations"]
    )
    for key in {
        *sorted(filter(count_insulin_rows, patients))[:1],
        *(key for _, key in by_observation_count[:1]),
    }:
        distinct_counts = distinct(
            get_values(key, "medications", "description")
        ), distinct(get_values(key, "procedures", "code"))
        row_count = max(map(len, patients[key].values()))
        latest = max(get_values(key, "encounters", "start_time"), default=None)
        yield key, "patient_" + re.sub(
            "[- ]", "_", key
        ), row_count, *distinct_counts, latest, count_insulin_rows(key)


def script_patient_database(folder):
    def to_sql_literal(value):
        if is_missing(value):
            return "NULL"
        if isinstance(value, float):
            fixed_point = f"{Decimal(repr(value)):f}"
            return fixed_point if "." in fixed_point else f"{fixed_point}.0"
        if isinstance(value, int):
            return str(value)
        text = (
            f"{value:%Y-%m-%dT%H:%M:%SZ}" if isinstance(value, datetime) else str(value)
        )
        return "'" + text.translate({ord("'"): "''", ord("\n"): " "}) + "'"

    def get_sql_type(field, rows):
        has_values = any(not is_missing(row[field.name]) for row in rows)
        return (
            {"bigint": "INTEGER", "double": "REAL"}.get(field.data_type, "TEXT")
            if has_values
            else "TEXT"
        )

    for key, tables in slices(folder).items():
        fields = [
            (name, field) for name in tables for field in RESOURCES[name].data_fields
        ]
        column_defs = [
            "patient_id TEXT",
            *(f"{n}_{f.csv_name} {get_sql_type(f, tables[n])}" for n, f in fields),
        ]
        merged = (
            dict(zip(tables, rows))
            for rows in zip_longest(*tables.values(), fillvalue={})
        )
        lines = [
            ", ".join(
                map(to_sql_literal, [key, *(row[n].get(f.name) for n, f in fields)])
            )
            for row in merged
        ]
        if key:
            table = "patient_" + re.sub("[- ]", "_", key)
            yield key, table, ", ".join(column_defs), len(lines), lines[0], lines[
                -1
            ], sum(map(len, lines))
