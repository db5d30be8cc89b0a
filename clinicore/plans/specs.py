"""Declared table specs for the five clinic extracts.

A spec names the columns of a raw extract and the cleaning rules that apply to
them: which columns are parsed as dates, times or numbers, which text columns
are normalized, which gaps are filled by median, mode or a constant, and
whether rows still incomplete after filling are dropped. One generic function
(:func:`clinicore.plans.clean.clean_table`) applies any spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[str, ...]
    dates: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    title_case: tuple[str, ...] = ()
    upper_case: tuple[str, ...] = ()
    median_fill: tuple[str, ...] = ()
    mode_fill: tuple[str, ...] = ()
    constant_fill: dict[str, str] = field(default_factory=dict)
    drop_incomplete: bool = False
    sparse_threshold: float = 0.70

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def clean_types(self) -> dict[str, str]:
        types = {c: "string" for c in self.columns}
        types.update({c: "date" for c in self.dates})
        types.update({c: "double" for c in self.numbers})
        return types

    def clean_schema_ddl(self) -> str:
        types = self.clean_types
        return ", ".join(f"{c} {types[c]}" for c in self.columns)


APPOINTMENTS = TableSpec(
    name="appointments",
    columns=(
        "appointment_id",
        "patient_id",
        "doctor_id",
        "appointment_date",
        "appointment_time",
        "reason_for_visit",
        "status",
    ),
    dates=("appointment_date",),
    times=("appointment_time",),
    constant_fill={"doctor_id": "Unknown", "status": "Unknown", "reason_for_visit": "Not Specified"},
    drop_incomplete=True,
)

BILLS = TableSpec(
    name="bills",
    columns=("bill_id", "patient_id", "treatment_id", "bill_date", "amount", "payment_method", "payment_status"),
    dates=("bill_date",),
    numbers=("amount",),
    median_fill=("amount",),
    drop_incomplete=True,
)

DOCTORS = TableSpec(
    name="doctors",
    columns=(
        "doctor_id",
        "first_name",
        "last_name",
        "specialization",
        "phone_number",
        "years_experience",
        "hospital_branch",
        "email",
    ),
    numbers=("phone_number", "years_experience"),
    title_case=("specialization",),
    median_fill=("phone_number", "years_experience"),
    constant_fill={"email": "Not Provided"},
)

PATIENTS = TableSpec(
    name="patients",
    columns=(
        "patient_id",
        "first_name",
        "last_name",
        "gender",
        "date_of_birth",
        "contact_number",
        "address",
        "registration_date",
        "insurance_provider",
        "insurance_number",
        "email",
    ),
    dates=("date_of_birth", "registration_date"),
    numbers=("contact_number",),
    upper_case=("gender",),
    median_fill=("contact_number",),
    mode_fill=("date_of_birth", "registration_date"),
    constant_fill={
        "gender": "Unknown",
        "insurance_provider": "Unknown",
        "insurance_number": "Unknown",
        "address": "Not Provided",
        "email": "Not Provided",
    },
)

TREATMENTS = TableSpec(
    name="treatments",
    columns=("treatment_id", "appointment_id", "treatment_type", "description", "cost", "treatment_date"),
    dates=("treatment_date",),
    numbers=("cost",),
    median_fill=("cost",),
    mode_fill=("treatment_date",),
    constant_fill={"treatment_type": "Unknown", "description": "Not Provided"},
)

# Source order used by every multi-table job and report.
SPECS: dict[str, TableSpec] = {s.name: s for s in (APPOINTMENTS, BILLS, DOCTORS, PATIENTS, TREATMENTS)}
TABLE_NAMES: tuple[str, ...] = tuple(SPECS)
