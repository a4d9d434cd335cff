"""Schemas of the ten clinical resources: columns, types, patient keys and CSV header names."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

PATIENT_ID = "patient_id"
LINE_NO = "line_no"
RESOURCE = "resource"
POS = "pos"

# Columns of each resource in file order. The type defaults to string.
_COLUMNS = {
    "allergies": """
        start_date date, stop_date date, patient, encounter, code, code_system, description, allergy_type,
        category, reaction1, description1, severity1, reaction2, description2, severity2""",
    "claims_transactions": """
        id, claimid, chargeid bigint, patientid, txn_type, amount double, pay_method, fromdate timestamp,
        todate timestamp, placeofservice, procedurecode, modifier1, modifier2, diagnosisref1 bigint,
        diagnosisref2 bigint, diagnosisref3 bigint, diagnosisref4 bigint, units bigint, departmentid bigint,
        notes, unitamount double, transferoutid bigint, transfertype, payments double, adjustments double,
        transfers double, outstanding double, appointmentid, linenote, patientinsuranceid,
        feescheduleid bigint, providerid, supervisingproviderid""",
    "conditions": "start_date date, stop_date date, patient, encounter, code_system, code, description",
    "encounters": """
        id, start_time timestamp, stop_time timestamp, patient, organization, provider, payer,
        encounterclass, code, description, base_encounter_cost double, total_claim_cost double,
        payer_coverage double, reasoncode, reasondescription""",
    "immunizations": "given_time timestamp, patient, encounter, code, description, base_cost double",
    "medications": """
        start_time timestamp, stop_time timestamp, patient, payer, encounter, code, description,
        base_cost double, payer_coverage double, dispenses bigint, totalcost double, reasoncode,
        reasondescription""",
    "observations": """
        obs_time timestamp, patient, encounter, category, code, description, obs_value, units, obs_type""",
    "patients": """
        id, birthdate date, deathdate date, ssn, drivers, passport, prefix, first_name, middle, last_name,
        suffix, maiden, marital, race, ethnicity, gender, birthplace, address, city, state, county, fips,
        zip, lat double, lon double, healthcare_expenses double, healthcare_coverage double,
        income bigint""",
    "payer_transitions": """
        patient, memberid, start_date timestamp, end_date timestamp, payer, secondary_payer,
        plan_ownership, owner_name""",
    "procedures": """
        start_time timestamp, stop_time timestamp, patient, encounter, code_system, code, description,
        base_cost double, reasoncode, reasondescription""",
}

# Resources whose patient key is not the column `patient`.
_PATIENT_KEY_COLUMNS = {"claims_transactions": "patientid", "patients": "id"}

# CSV header names that are not simply the column name in upper case.
_CSV_NAMES = {
    "allergy_type": "TYPE",
    "code_system": "SYSTEM",
    "first_name": "FIRST",
    "given_time": "DATE",
    "last_name": "LAST",
    "obs_time": "DATE",
    "obs_type": "TYPE",
    "obs_value": "VALUE",
    "pay_method": "METHOD",
    "start_date": "START",
    "start_time": "START",
    "stop_date": "STOP",
    "stop_time": "STOP",
    "encounters.id": "Id",
    "patients.id": "Id",
    "payer_transitions.start_date": "START_DATE",
}

# String columns that hold numeric-looking codes, to which spreadsheet tools tend to append ".0".
CODE_COLUMNS = frozenset(
    {"code", "fips", "procedurecode", "reaction1", "reaction2", "reasoncode", "zip"}
)


@dataclass(frozen=True)
class Field:
    """One column of a resource."""

    name: str
    data_type: str
    csv_name: str


@dataclass(frozen=True)
class Resource:
    """Schema of one clinical record type. Its table has ``line_no`` (the source order) followed by ``fields``."""

    name: str
    key: str
    fields: tuple[Field, ...]

    @property
    def ddl(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(
            [f"{LINE_NO} bigint", *(f"{f.name} {f.data_type}" for f in self.fields)]
        )

    @property
    def data_fields(self) -> tuple[Field, ...]:
        """All fields except the patient key."""
        return tuple(f for f in self.fields if f.name != self.key)

    @property
    def event_time(self) -> str:
        """The event time column: the first date or timestamp field."""
        return next(f.name for f in self.fields if f.data_type in ("date", "timestamp"))

    @property
    def stop_time(self) -> str | None:
        """The end time column of a clinical period, or ``None`` if the resource has none."""
        return next((f.name for f in self.fields if f.csv_name == "STOP"), None)

    def type_of(self, column: str) -> str:
        """Return the declared SQL type of ``column``."""
        return next(f.data_type for f in self.fields if f.name == column)


def _parse_resource(resource: str, columns: str) -> Resource:
    fields = []
    for column in columns.split(","):
        name, _, data_type = column.strip().partition(" ")
        csv_name = _CSV_NAMES.get(f"{resource}.{name}") or _CSV_NAMES.get(
            name, name.upper()
        )
        fields.append(Field(name, data_type or "string", csv_name))
    return Resource(
        resource, _PATIENT_KEY_COLUMNS.get(resource, "patient"), tuple(fields)
    )


RESOURCES: dict[str, Resource] = {
    name: _parse_resource(name, columns) for name, columns in _COLUMNS.items()
}

# The resources whose rows are dated clinical events with a code and a description.
CLINICAL_RESOURCES = (
    "allergies",
    "conditions",
    "encounters",
    "immunizations",
    "medications",
    "observations",
    "procedures",
)


def resource_from_columns(
    resource: str, columns: Iterable[tuple[str, str]]
) -> Resource:
    """Build a resource schema from an exported table's column names and types: declared fields first, then extras.

    A resource not in ``RESOURCES`` has no declared fields and is keyed by ``patient_id``.
    """
    declared = RESOURCES.get(resource, Resource(resource, PATIENT_ID, ()))
    known_names = {LINE_NO, *(field.name for field in declared.fields)}
    extra_fields = (
        Field(name, data_type, name)
        for name, data_type in columns
        if name not in known_names
    )
    return Resource(resource, declared.key, (*declared.fields, *extra_fields))
