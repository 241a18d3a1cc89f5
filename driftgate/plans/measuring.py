"""Compute the snapshot metrics required by the standard checks, for all targets in one plan."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from driftgate.checkbook import (
    DUPLICATES,
    FRESHNESS,
    STANDARD_BOOK,
    STANDARD_CHECKS,
    VOLUME,
    CheckBook,
)
from driftgate.columns import SNAPSHOT_KEY, TARGET_KEY, Snapshot
from driftgate.failures import MissingColumnError
from driftgate.functions.keys import SNAPSHOT_ID, with_snapshot_id
from driftgate.operators.assignment import (
    resolve_check_inputs,
    numbered_tables,
    snapshots_to_measure,
)
from driftgate.operators.checks import (
    select_check_columns,
    measure_duplicates,
    measure_freshness,
    measure_volume,
    table_overview,
)
from driftgate.operators.frames import (
    MaterializedFrame,
    get_column_types,
    create_local_df,
    pin,
    union_by_name,
    string_schema,
)
from driftgate.plans.baselines import BaselineMetricsCache
from driftgate.profiles import Profile, Table
from driftgate.session import run_concurrently
from driftgate.sources.base import Source
from driftgate.sources.frames import FrameSource

_TABLE_ATTR_BY_CHECK = {VOLUME: "entity", DUPLICATES: "key", FRESHNESS: "dates"}


def measure_snapshots(
    source: Source,
    inputs_df: DataFrame,
    book: CheckBook,
    baseline_cache: BaselineMetricsCache | None = None,
) -> DataFrame:
    """Return metrics for each snapshot read by a valid standard check in ``inputs_df``.

    Volume and freshness share one scan of both releases. The duplicate check uses a second scan
    of only the new release's key columns. Rows are shuffled with a numeric snapshot ID.
    Snapshots with metrics in ``baseline_cache`` are not scanned.
    """
    tables = numbered_tables(book)
    required_df = snapshots_to_measure(inputs_df)
    cached_dfs = []
    if baseline_cache is not None:
        cached_dfs = [baseline_cache.recall(required_df, tables)]
        required_df = required_df.join(
            cached_dfs[0], [*SNAPSHOT_KEY, "version", "spec"], "left_anti"
        )
    selection = pin(required_df.selectExpr("*", "monotonically_increasing_id() AS id"))
    standard_checks = book.standard_checks

    passes = []
    if VOLUME in standard_checks:
        passes.append((measure_volume, (VOLUME, FRESHNESS)))
    elif FRESHNESS in standard_checks:
        passes.append((measure_freshness, (FRESHNESS,)))
    if DUPLICATES in standard_checks:
        passes.append((measure_duplicates, (DUPLICATES,)))

    metrics_df = selection.frame
    for measure, checks in passes:
        metrics_df = metrics_df.join(
            measure(_read_check_rows(source, selection, tables, checks), ["id"]),
            "id",
            "left",
        )
    return union_by_name([metrics_df, *cached_dfs])


def measure_profile(
    source: Source,
    targets_df: DataFrame,
    profile: Profile,
    checks: Collection[str] = STANDARD_CHECKS,
) -> DataFrame:
    """Return metrics for the given standard checks on the targets that use ``profile``."""
    book = CheckBook({(profile.name, name): profile for name in checks}, required=())
    return measure_snapshots(
        source,
        resolve_check_inputs(targets_df, source.catalog_for(targets_df), book),
        book,
    )


def check_frames(
    profile: Profile, new: Mapping[str, DataFrame], previous: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the standard checks on two releases, each a mapping of table name to DataFrame.

    Requires no registry or release log. Returns ``table_overview`` for the profile's tables.
    """
    snapshot_dfs = {
        Snapshot("", "", table, version): df
        for version, tables in (("previous", previous), ("new", new))
        for table, df in tables.items()
    }
    source = FrameSource(next(iter(snapshot_dfs.values())).sparkSession, snapshot_dfs)
    target_df = create_local_df(
        source.spark,
        [("", "", profile.name, "new", "previous")],
        string_schema([*TARGET_KEY, "profile", "new_suffix", "previous_suffix"]),
    )
    book = STANDARD_BOOK.with_profile(profile)
    inputs = pin(resolve_check_inputs(target_df, source.catalog(), book))
    if errors := {
        row["check_name"]: row["error"] for row in inputs.records() if row["error"]
    }:
        raise ValueError(f"the frames do not fit profile {profile.name!r}: {errors}")
    return table_overview(measure_snapshots(source, inputs.frame, book)).drop(
        *TARGET_KEY
    )


def _read_check_rows(
    source: Source,
    selection: MaterializedFrame,
    tables: list[Table],
    checks: Sequence[str],
) -> DataFrame:
    """Union the input rows for ``checks``, tagging each with the ``id`` of its snapshot.

    Tables with the same check columns have the same *shape* and share a scan. The shape is part
    of the join key because two profiles may count patients differently for the same table.
    """
    shapes = [(table.entity, table.key, table.dates) for table in tables]
    required_attrs: dict[int, dict[Snapshot, set[str]]] = defaultdict(
        lambda: defaultdict(set)
    )
    for record in selection.records():
        if attrs := {_TABLE_ATTR_BY_CHECK[name] for name in checks if record[name]}:
            required_attrs[shapes.index(shapes[record["spec"]["number"]])][
                Snapshot.of(record)
            ] |= attrs

    def scan_shape(shape_id: int) -> list[DataFrame]:
        table = tables[shape_id]
        shape_sql = f"{shape_id} AS shape"
        return [
            select_check_columns(
                df,
                _prune_table_columns(table, snapshots, df, required_attrs[shape_id]),
                shape_sql,
            )
            for snapshots, df in source.scans(required_attrs[shape_id].keys())
        ]

    dfs = [
        df
        for shape_dfs in run_concurrently(source.spark, scan_shape, required_attrs)
        for df in shape_dfs
    ]
    union_df = union_by_name(
        dfs or [select_check_columns(source.read([]), Table(""), "0 AS shape")]
    )
    shape_lookup_sql = (
        f"array({', '.join(str(shapes.index(shape)) for shape in shapes)})[spec.number]"
    )
    ids_df = selection.frame.filter(" OR ".join(checks)).selectExpr(
        "*", f"{shape_lookup_sql} AS shape"
    )
    return _with_scan_key(union_df).join(
        selection.for_join(_with_scan_key(ids_df).select("id", "scan_key")), "scan_key"
    )


def _prune_table_columns(
    table: Table,
    snapshots: Collection[Snapshot],
    df: DataFrame,
    required_attrs: Mapping[Snapshot, set[str]],
) -> Table:
    """Prune a table definition to the columns a scan's checks need, raising if any are missing."""
    column_types = get_column_types(df)
    columns_by_attr = {}
    for snapshot in snapshots:
        for attr in required_attrs[snapshot]:
            columns_by_attr[attr] = getattr(table, attr)
            if missing_columns := [
                name
                for name in columns_by_attr[attr]
                if name.lower() not in column_types
            ]:
                raise MissingColumnError(
                    f"table {snapshot} has no column {', '.join(missing_columns)}"
                )
    return Table(table.name, **columns_by_attr)


def _with_scan_key(df: DataFrame) -> DataFrame:
    return with_snapshot_id(df).selectExpr(
        "*", f"xxhash64({SNAPSHOT_ID[0]}, shape) AS scan_key"
    )
