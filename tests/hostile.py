"""A synthetic warehouse with low-cardinality values, producing many nulls, ties and duplicates."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random
from typing import Any

import pyarrow as pa

from driftgate.columns import PLACEHOLDER_ID, PLACEHOLDER_TOKEN, Snapshot
from driftgate.profiles import BUILT_IN_PROFILES, Profile
from tests.support import SCHEMAS, START_TIME, WarehouseBuilder

_LONG_NOTE = "note " * 40
_VALUES = {
    "patient_id": [None, PLACEHOLDER_ID, 1, 2, 3, 4],
    "patient_token_1": [None, PLACEHOLDER_TOKEN, "", "a", "b", "c", "é"],
    "patient_token_2": [None, None, PLACEHOLDER_TOKEN, "a", "z"],
    "feed": [None, "", "F1", "f1"],
    "code": [None, " ", "A1", " a1\xa0", "B2"],
    "provider_id": [None, 1, 1, 2],
    "paid_cents": [None, -5, 0, 5, 10],
    "claim_note": [None, "", _LONG_NOTE + "a", _LONG_NOTE + "b"],
}
_DAYS = [
    None,
    None,
    date(1900, 1, 1),
    *(date(2024, 12, 30) + timedelta(days=n) for n in range(5)),
]
_SUFFIXES = ["V9", "V10", "007", "1", "2"]
_LOAD_DELAYS = [0, 30, 60, 120, 121, 150, 240, 700, 1439, 1440]
_MANIFESTS = [
    '["T_@", "PLANS_@", "PHARMACY_@"]',
    "('PLANS', 'MEDICAL_EVENTS_@',)",
    '{"n": 7, "z": {"a": "PLANS_@", "b": {"c": "DEEP_1"}}, "z": "it\'s_x", "l": ["L_1"]}',
    "{'a': 'say \"hi\"', 'b': 'PROVIDERS_@'}",
    ' "T\\u005f@" ',
    "T_@",
]
# Intentionally invalid manifests.
_BROKEN_MANIFESTS = [
    None,
    "",
    "[]",
    '["PLANS"]',
    '{"a": "T_@"',
    '["T_@"] x',
    '["T_@",]',
    "T_",
]
_RELEASE_STATUSES = [
    "QA",
    " QA\t",
    "qa",
    "LATEST",
    "\u3000LATEST",
    "ARCHIVED",
    "REJECTED",
    "",
    None,
]
_CELL_VALUES_BY_COLUMN = {
    "TEST": [
        None,
        "max fill_date latest",
        "MAX FILL_DATE (PREVIOUS)",
        "NON_INPATIENT SERVICE_DATE LATEST VS PREVIOUS",
        "NON_INPATIENT SERVICE_DATE PREVIOUS",
        "SERVICE LINE DATE LATEST",
        "SERVICE_DATE",
    ],
    "RESULT": [
        *("2024-02-29", "\t20240229 ", "02/29/2024", "2024-02-29T1", "2024-03-01"),
        *(None, "2023-02-29", "2024-2-9"),
    ],
    "TABLE_NAME": [None, "\xa0", " A_B "],
    "Table": ["", "_C_"],
    "ROW_DELTA_PCT": [
        *("2", "2.004", "-2.005", "+1e1", ".5e1", "7."),
        *(None, "NaN", "3,5", "1e999", "3d"),
    ],
    "patient_delta_pct": ["-2", " 1234567.125\n", "Infinity", "4.1%", "0x10"],
    "rx_duplicate_percentage": ["0", "-0.0", "0.004", "1.005"],
    "DUPLICATE_PERCENTAGE": ["12.5", "", "-3"],
    None: ["5"],
}


def _random_value(rng: Random, field: pa.Field) -> Any:
    if field.name in _VALUES:
        return rng.choice(_VALUES[field.name])
    if field.type == pa.date32():
        return rng.choice(_DAYS)
    if pa.types.is_timestamp(field.type):
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        return rng.choice(
            [None, *(START_TIME + timedelta(minutes=n) + jitter for n in _LOAD_DELAYS)]
        )
    return None if field.type == pa.string() else rng.choice([None, 1, 2, 3, 4, 5])


def _generate_next_release_rows(
    rng: Random, table: str, previous_rows: list[dict]
) -> list[dict]:
    """Return a mix of retained, modified, duplicate and new rows, or occasionally no rows."""
    fields = [
        f for f in SCHEMAS[table] if f.name not in ("db_name", "schema_name", "suffix")
    ]
    if rng.random() < 0.15:
        return []
    rows = [row for row in previous_rows if rng.random() < 0.7]
    rows += [
        {f.name: _random_value(rng, f) for f in fields}
        for _ in range(rng.randint(1, 10))
    ]
    for row in rng.choices(rows, k=rng.choice([0, 2, 8])):
        field = rng.choice([fields[0], fields[-1], *fields])
        rows.append({**row, field.name: _random_value(rng, field)})
    return rows


def _add_random_releases(
    warehouse: WarehouseBuilder,
    rng: Random,
    target: tuple[str, str],
    profile: Profile,
    gaps: float,
) -> None:
    """Add five releases. ``gaps`` is the probability that the catalog omits a table or column."""
    for table in profile.tables:
        storage_table = table.name.lower() if table.event_id else "reference_rows"
        rows: list[dict] = []
        for release_index, suffix in enumerate(_SUFFIXES):
            rows = _generate_next_release_rows(rng, storage_table, rows)
            snapshot = Snapshot(*target, table.name, suffix)
            warehouse.rows[storage_table] += [
                {**row, **snapshot._asdict()} for row in rows
            ]
            columns = [*table.key, *table.entity, *table.dates, None, "extra"]
            if rng.random() >= gaps:
                catalog_columns = [name for name in columns if rng.random() >= gaps]
                created_at = START_TIME + timedelta(
                    days=10 * release_index, hours=rng.choice([0, 11, 23, 240])
                )
                warehouse.list_object(
                    *target, snapshot.object_name, catalog_columns, created_at
                )


def _add_random_log_entries(
    warehouse: WarehouseBuilder, rng: Random, db_name: str
) -> None:
    for _ in range(rng.randint(0, 7)):
        manifest = rng.choice(_MANIFESTS + _BROKEN_MANIFESTS)
        entry = {
            "db_name": db_name,
            "cohort_id": rng.choice([None, "", "a", "B", "\uffff", "\U0001f600"]),
            "status": rng.choice(_RELEASE_STATUSES),
            "table_info": manifest and manifest.replace("@", rng.choice(_SUFFIXES)),
            "run_start_time": rng.choice(
                [None, START_TIME, START_TIME, START_TIME + timedelta(days=1)]
            ),
        }
        warehouse.rows["cohort_metadata"] += [entry] * rng.choice([1, 1, 2])


def _add_random_registry_entries(
    warehouse: WarehouseBuilder, rng: Random, target: tuple[str, str], profile: Profile
) -> None:
    db_name, schema_name = target
    for _ in range(rng.choice([1, 1, 1, 2])):
        warehouse.register(
            db_name,
            rng.choice(
                [f" {profile.name.upper()}\xa0"] * 12 + [None, "", "Encounters+"]
            ),
            schema_name,
            status=rng.choice([None] * 6 + ["", "ERROR", "QA  done", "\xa0qa DONE"]),
            email=rng.choice([None, " ", " Owner@example.org\t"]),
            remark=rng.choice([None, "", ' a,"b"\\\n c ', "\r", "x\r\ny", "#再", '""']),
        )


def _add_reviewable_release_log(
    warehouse: WarehouseBuilder, rng: Random, db_name: str
) -> None:
    review_entry = {
        "status": "QA",
        "table_info": rng.choice(_MANIFESTS).replace("@", "2"),
    }
    baseline_entry = {
        "status": rng.choice(["LATEST", "ARCHIVED", None]),
        "table_info": '["T_1"]',
    }
    run_start_time = START_TIME + timedelta(days=2)
    warehouse.add(
        "cohort_metadata",
        db_name=db_name,
        run_start_time=run_start_time,
        **review_entry,
    )
    warehouse.add("cohort_metadata", db_name=db_name, **baseline_entry)


def _add_random_site_rows(warehouse: WarehouseBuilder, rng: Random) -> None:
    for row_id in rng.sample(range(5000), 900):
        column_names = rng.choices(
            [*_CELL_VALUES_BY_COLUMN, "TEST", "RESULT"], k=rng.randint(0, 7)
        )
        cells = [
            {"col": name, "val": rng.choice(_CELL_VALUES_BY_COLUMN[name])}
            for name in column_names
        ]
        metadata = {
            "run_id": row_id % 9,
            "db_name": "DB_1",
            "schema_name": "S",
            "check_name": "own",
        }
        cells = rng.choice([cells] * 8 + [None, [None, *cells]])
        warehouse.add("site_check_rows", row_id=row_id, cells=cells, **metadata)


def build_adversarial_warehouse(seed: int) -> WarehouseBuilder:
    """Generate 150 databases. The first six, two per profile, are always fully checked."""
    rng, warehouse = Random(seed), WarehouseBuilder()
    for db_number in range(1, 151):
        db_name = rng.choice(["DB{}", "d'b {}", "D/B@{}%", "DB_{}=é"]).format(db_number)
        profile = BUILT_IN_PROFILES[db_number % len(BUILT_IN_PROFILES)]
        is_fully_checked = db_number <= 6
        _add_random_log_entries(warehouse, rng, db_name)
        if db_number % 19:
            warehouse.list_object(
                db_name, "INTERNAL", "COHORT_METADATA", [], START_TIME
            )
        if db_number <= 24:
            _add_reviewable_release_log(warehouse, rng, db_name)
        if is_fully_checked:
            warehouse.register(db_name, profile.name)
        for schema_name in ["S", "007"][: rng.choice([1, 1, 2])]:
            target = (db_name, schema_name)
            if db_number <= 60:
                _add_random_registry_entries(warehouse, rng, target, profile)
            if db_number <= 30:
                _add_random_releases(
                    warehouse,
                    rng,
                    target,
                    profile,
                    gaps=0 if is_fully_checked else 0.02,
                )
    _add_random_site_rows(warehouse, rng)
    for rows in warehouse.rows.values():
        rng.shuffle(rows)
    return warehouse
