"""Key columns shared across the library.

A *target* is one dataset. Each *release* of a target is a full refresh of its tables under a new
suffix. One such table is a *snapshot*, and the snapshots of one table form a *series*.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

TARGET_KEY = ["db_name", "schema_name"]
RELEASE_KEY = [*TARGET_KEY, "suffix"]
SERIES_KEY = [*TARGET_KEY, "table_name"]
SNAPSHOT_KEY = [*SERIES_KEY, "suffix"]

TOKEN_COLUMNS = ["patient_token_1", "patient_token_2"]
PATIENT_COLUMNS = ["patient_id", *TOKEN_COLUMNS]
BUSINESS_KEY = ["event_id", *PATIENT_COLUMNS]

# Sentinel values that suppliers send for unidentified patients.
PLACEHOLDER_ID = 9999999999
PLACEHOLDER_TOKEN = "0000000000000000"


class Snapshot(NamedTuple):
    """Identifier for one release of a table."""

    db_name: str
    schema_name: str
    table_name: str
    suffix: str

    @classmethod
    def of(cls, record: Mapping[str, str]) -> Snapshot:
        return cls(*(record[name] for name in SNAPSHOT_KEY))

    @property
    def release(self) -> tuple[str, str, str]:
        return self.db_name, self.schema_name, self.suffix

    @property
    def object_name(self) -> str:
        return f"{self.table_name}_{self.suffix}"

    def __str__(self) -> str:
        return f"{self.db_name}.{self.schema_name}.{self.object_name}"
