"""Profiles: groups of tables that are delivered and checked together.

Profiles are declarative. Define one to enable the freshness, duplicate and volume checks for a
new group of tables.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """Check configuration for a single table.

    Attributes:
        name: The table name without a release suffix.
        entity: The columns whose distinct values the volume check counts. A single column is an
            ID, and nulls are excluded. Multiple columns form a tuple in which null is a value.
        key: The business key, which should be unique. If empty, the duplicate check is skipped.
        dates: Date columns in priority order, coalesced to get each row's business date. If empty,
            the freshness check is skipped.
        event_id: The ID column of an event table.
        duplicate_prefix: Prefix for the table's columns in the duplicate scorecard.
        date_label: Prefix for the table's labels in the freshness report.
        optional: Whether the table can be missing from a release without failing a check.
    """

    name: str
    entity: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    event_id: str | None = None
    duplicate_prefix: str | None = None
    date_label: str | None = None
    optional: bool = False

    @property
    def prefix(self) -> str:
        return self.duplicate_prefix or self.name.lower()

    @property
    def label(self) -> str:
        return self.date_label or f"MAX {self.name} DATE"


@dataclass(frozen=True)
class Profile:
    """A named group of tables.

    Attributes:
        name: The lowercase name that identifies the profile in the registry.
        tables: The tables included in a delivery.
        new_label: Suffix for the freshness labels of the release under review.
        previous_label: Suffix for the freshness labels of the baseline.
        null_when_clean: Report null instead of 0 for a table without duplicates.
    """

    name: str
    tables: tuple[Table, ...]
    new_label: str = "LATEST"
    previous_label: str = "PREVIOUS"
    null_when_clean: bool = False

    def __post_init__(self) -> None:
        if not self.name or self.name != self.name.strip().lower():
            raise ValueError(
                f"a profile name must be trimmed and in lower case: {self.name!r}"
            )
        names = [table.name for table in self.tables]
        if not names or len(set(names)) < len(names):
            raise ValueError(
                f"profile {self.name!r} must name at least one table, and each once"
            )
        if len(set(self.prefixes)) < len(self.prefixes):
            raise ValueError(
                f"profile {self.name!r} gives two tables the same duplicate prefix"
            )

    @property
    def prefixes(self) -> list[str]:
        """The column prefixes for the duplicate scorecard, in table order."""
        return [table.prefix for table in self.tables if table.key]


_PATIENT_ID_COLUMNS = ("patient_id",)
_PATIENT_TOKEN_COLUMNS = ("patient_token_1", "patient_token_2")

# Claims tables, with the scorecard prefixes and freshness labels used in their reports.
MEDICAL_EVENTS = Table(
    "MEDICAL_EVENTS",
    entity=_PATIENT_ID_COLUMNS,
    key=("medical_event_id", *_PATIENT_ID_COLUMNS),
    dates=("service_date",),
    event_id="medical_event_id",
    duplicate_prefix="medical",
    date_label="MAX SERVICE_DATE",
)
PHARMACY_EVENTS = Table(
    "PHARMACY_EVENTS",
    entity=_PATIENT_ID_COLUMNS,
    key=("pharmacy_event_id", *_PATIENT_ID_COLUMNS),
    dates=("fill_date",),
    event_id="pharmacy_event_id",
    duplicate_prefix="pharmacy",
    date_label="MAX FILL_DATE",
)
INPATIENT_EVENTS = Table(
    "INPATIENT_EVENTS",
    entity=_PATIENT_ID_COLUMNS,
    key=("utilization_id", *_PATIENT_ID_COLUMNS),
    dates=("claim_through_date", "discharge_date", "claim_from_date", "admit_date"),
    event_id="utilization_id",
    duplicate_prefix="inpatient",
    date_label="MAX INPATIENT DATE",
)
NON_INPATIENT_EVENTS = Table(
    "NON_INPATIENT_EVENTS",
    entity=_PATIENT_ID_COLUMNS,
    key=("utilization_id", *_PATIENT_ID_COLUMNS),
    dates=("service_date",),
    event_id="utilization_id",
    duplicate_prefix="non_inpatient",
    date_label="MAX NON_INPATIENT SERVICE_DATE",
)
MEDICAL_HEADERS = Table(
    "MEDICAL_HEADERS",
    entity=_PATIENT_TOKEN_COLUMNS,
    key=("encounter_key", *_PATIENT_TOKEN_COLUMNS),
    event_id="encounter_key",
    duplicate_prefix="headers",
)
MEDICAL_SERVICE_LINES = Table(
    "MEDICAL_SERVICE_LINES",
    entity=_PATIENT_TOKEN_COLUMNS,
    dates=("service_to", "service_from", "date_of_service"),
    event_id="encounter_key",
    date_label="MAX SERVICE_LINE DATE",
)
PHARMACY = Table(
    "PHARMACY",
    entity=_PATIENT_TOKEN_COLUMNS,
    key=("claim_id", *_PATIENT_TOKEN_COLUMNS),
    dates=("fill_date",),
    event_id="claim_id",
    duplicate_prefix="pharmacy",
    date_label="MAX RX FILL_DATE",
)

EVENT_TABLES = (
    MEDICAL_EVENTS,
    PHARMACY_EVENTS,
    INPATIENT_EVENTS,
    NON_INPATIENT_EVENTS,
    MEDICAL_HEADERS,
    MEDICAL_SERVICE_LINES,
    PHARMACY,
)
KEYED_TABLES = tuple(table for table in EVENT_TABLES if table.key)
DATED_TABLES = tuple(table for table in EVENT_TABLES if table.dates)
TOKEN_TABLES = tuple(
    table for table in EVENT_TABLES if table.entity == _PATIENT_TOKEN_COLUMNS
)

PLAID = Profile(
    "plaid",
    (
        PHARMACY_EVENTS,
        MEDICAL_EVENTS,
        Table("PATIENT_DEMOGRAPHICS", entity=_PATIENT_ID_COLUMNS),
        Table("PATIENT_ENROLLMENT", entity=_PATIENT_ID_COLUMNS),
        Table("PATIENT_GEOGRAPHY", entity=_PATIENT_ID_COLUMNS),
        Table("PLANS"),
        Table("PROVIDERS"),
    ),
    null_when_clean=True,
)
KRD = Profile(
    "krd",
    (
        replace(PHARMACY_EVENTS, duplicate_prefix="rx", date_label="MAX RX FILL_DATE"),
        INPATIENT_EVENTS,
        NON_INPATIENT_EVENTS,
        Table("PATIENT_DEMOGRAPHICS", entity=_PATIENT_ID_COLUMNS),
        Table("PATIENT_GEOGRAPHY", entity=_PATIENT_ID_COLUMNS),
        Table("PATIENT_INSURANCE", entity=_PATIENT_ID_COLUMNS),
        Table("PATIENT_MORTALITY", entity=_PATIENT_ID_COLUMNS),
        Table("PROVIDERS"),
    ),
)
HT = Profile(
    "ht",
    (
        PHARMACY,
        MEDICAL_HEADERS,
        MEDICAL_SERVICE_LINES,
        Table("PATIENT_ENROLLMENT", entity=_PATIENT_TOKEN_COLUMNS),
        Table("PATIENT_SUMMARIES", entity=_PATIENT_TOKEN_COLUMNS),
        Table("PLANS"),
        Table("PAYERS"),
        Table("PROVIDER_SUMMARIES"),
        Table("ALLOWED_AMOUNTS", optional=True),
        Table("VISIT_SUMMARIES", optional=True),
    ),
    new_label="(LATEST)",
    previous_label="(PREVIOUS)",
)

BUILT_IN_PROFILES = (PLAID, KRD, HT)

# Alternative profile names accepted in registries.
PROFILE_ALIASES = {"houndstooth": "ht", "encounters": "ht", "encounters+": "ht"}
