"""Read and write the target registry, a manually edited CSV file."""

from __future__ import annotations

import csv
import io
import uuid

from pyspark.sql import DataFrame, SparkSession

from driftgate.functions.text import quote_name
from driftgate.operators.frames import create_local_df, string_schema
from driftgate.sources.files import FileSystem
from driftgate.sources.stored import CSV_OPTIONS

# Maps registry column names to CSV headers.
HEADERS = {
    "db_name": "Database",
    "schema_name": "Schema",
    "fabric": "Fabric",
    "status": "Status",
    "email": "Email",
}
_REQUIRED_COLUMNS = ("db_name", "schema_name")


def read_targets(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry CSV, matching headers case-insensitively and in any order.

    Database and Schema are required. Missing Fabric, Status or Email columns are filled with
    nulls, and extra columns are preserved. ``line_no`` is the row's position in the file, unless
    the file already has that column. Files with duplicate headers or rows with more fields than
    headers are rejected because they cannot be written back without data loss.
    """
    headers, *rows = _read_csv_rows(spark, path)
    header_map = {
        "line_no": "line_no",
        **{header.lower(): name for name, header in HEADERS.items()},
    }
    names = [
        header_map.get(h.strip().lower(), h or f"_c{i}") for i, h in enumerate(headers)
    ]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"registry {path} repeats a header")
    for line_no, row in enumerate(rows, start=1):
        if any(row[len(names) :]):
            raise ValueError(
                f"line {line_no} of registry {path} has more cells than headers"
            )
    if missing_headers := [
        HEADERS[name] for name in _REQUIRED_COLUMNS if name not in names
    ]:
        raise ValueError(
            f"registry {path} has no column {' or '.join(missing_headers)}"
        )

    column_exprs = {name: quote_name(name) for name in names}
    if "line_no" in names:
        column_exprs["line_no"] = (
            "coalesce(bigint(line_no), raise_error('a line has no line_no'))"
        )
    else:
        # All rows are in a single partition, so the generated IDs are consecutive.
        column_exprs = {"line_no": "monotonically_increasing_id() + 1", **column_exprs}
    column_exprs |= {name: f"coalesce({name}, '')" for name in _REQUIRED_COLUMNS}
    column_exprs |= {name: "string(NULL)" for name in HEADERS if name not in names}
    padded_rows = (
        [cell or None for cell in row + [""] * len(names)][: len(names)] for row in rows
    )
    return create_local_df(
        spark, padded_rows, string_schema(map(quote_name, names))
    ).selectExpr(
        *(f"{expr} AS {quote_name(name)}" for name, expr in column_exprs.items())
    )


def _read_csv_rows(spark: SparkSession, path: str) -> list[list[str]]:
    """Parse the CSV on the driver, as Spark's reader alters embedded newlines and drops fields."""
    fs = FileSystem(spark, path)
    if fs.is_folder(path):
        raise IsADirectoryError(f"a registry is a single file: {path}")
    return [row for row in csv.reader(io.StringIO(fs.read_text(path), "")) if row] or [
        []
    ]


def write_targets(registry: DataFrame, path: str) -> None:
    """Write the registry in ``line_no`` order, never leaving a partial file if interrupted.

    It is safe to write back to the path ``registry`` was read from. The ``line_no`` column is
    omitted if the existing file does not have it.
    """
    spark = registry.sparkSession
    fs = FileSystem(spark, path)
    output_df = (
        registry.repartition(1)
        .sortWithinPartitions("line_no")
        .withColumnsRenamed(HEADERS)
    )
    if fs.exists(path):
        headers = _read_csv_rows(spark, path)[0]
        if "line_no" not in (header.strip().lower() for header in headers):
            output_df = output_df.drop("line_no")

    staging_dir = f"{path}.draft-{uuid.uuid4().hex}"
    try:
        output_df.write.options(**CSV_OPTIONS).csv(staging_dir)
        (part_file,) = fs.names(staging_dir)
        fs.save_as(f"{staging_dir}/{part_file}", path)
    finally:
        fs.remove_own(staging_dir)
