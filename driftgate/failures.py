"""Non-fatal errors that are recorded per check or database without aborting the run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import SparkSession

from driftgate.session import run_concurrently

logger = logging.getLogger(__name__)

NO_DEFINITION = "NO_DEFINITION"
MISSING_TABLE = "MISSING_TABLE"
MISSING_COLUMN = "MISSING_COLUMN"
CHECK_FAILED = "CHECK_FAILED"

SPARK_FAILURES = (PySparkException, Py4JJavaError)


class MissingSnapshotError(LookupError):
    """Raised when the requested snapshot does not exist."""


class MissingColumnError(LookupError):
    """Raised when a snapshot's files are missing a column required by a check."""


def describe_root_cause(error: Exception) -> str:
    """Return a one-line summary: the innermost error with an error class, then the root cause.

    Spark wraps the root cause in several exceptions, and the outer ones only report a job failure.
    """
    if isinstance(error, MissingSnapshotError | MissingColumnError):
        return str(error)
    if isinstance(error, PythonException):
        return str(error).strip().rpartition("\n")[2]
    java_error = getattr(error, "java_exception", None) or getattr(
        error, "_origin", None
    )
    if java_error is None:
        return _first_line(f"{type(error).__name__}: {error}")
    error_class_message = root_cause = None
    while java_error is not None:
        message = _first_line(java_error.getMessage() or "")
        if message.startswith("["):
            error_class_message, root_cause = message, None
        else:
            root_cause = _first_line(java_error.toString())
        java_error = java_error.getCause()
    return " Caused by ".join(filter(None, (error_class_message, root_cause)))


def _first_line(text: str) -> str:
    return text.strip().partition("\n")[0]


def error_code(error: Exception) -> str:
    """Map an exception raised by a check to its error code in the detail report."""
    condition = (
        (error.getCondition() or "") if isinstance(error, PySparkException) else ""
    )
    if isinstance(error, MissingSnapshotError) or condition.endswith(
        ("TABLE_OR_VIEW_NOT_FOUND", "PATH_NOT_FOUND")
    ):
        return MISSING_TABLE
    if isinstance(error, MissingColumnError) or condition.startswith(
        "UNRESOLVED_COLUMN"
    ):
        return MISSING_COLUMN
    return CHECK_FAILED


def halves[Item](items: Sequence[Item], _: Exception) -> list[Sequence[Item]]:
    """Bisect a failed batch when the error does not identify the failing item."""
    return [items[: len(items) // 2], items[len(items) // 2 :]]


def run_with_failure_isolation[Item, Result](
    spark: SparkSession,
    batches: Sequence[Sequence[Item]],
    run_batch: Callable[[Sequence[Item]], Result],
    split_batch: Callable[[Sequence[Item], Exception], list[Sequence[Item]]] = halves,
    recoverable_errors: tuple[type[Exception], ...] = (
        *SPARK_FAILURES,
        MissingSnapshotError,
        MissingColumnError,
    ),
) -> tuple[list[Result], dict[Item, Exception]]:
    """Run each batch as one job, splitting and retrying failed batches to isolate failing items.

    Returns the results of all successful batches and the exception for each failed item. One bad
    item costs a few progressively smaller jobs rather than one job per item.
    """

    def try_batch(items: Sequence[Item]) -> Result | Exception:
        try:
            return run_batch(items)
        except recoverable_errors as error:
            logger.warning(
                "%s, of %d, failed: %s",
                items[0],
                len(items),
                describe_root_cause(error),
            )
            return error

    results, failures = [], {}
    while batches := [items for items in batches if items]:
        attempts, batches = (
            zip(batches, run_concurrently(spark, try_batch, batches), strict=True),
            [],
        )
        for items, outcome in attempts:
            if not isinstance(outcome, Exception):
                results.append(outcome)
            elif len(items) == 1:
                failures[items[0]] = outcome
            else:
                batches += split_batch(items, outcome)
    return results, failures
