"""Load user-defined checks from SQL files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from driftgate.checkbook import STANDARD_BOOK, CheckBook
from driftgate.profiles import PROFILE_ALIASES
from driftgate.sources.files import FileSystem
from driftgate.user_checks import SqlCheck


def read_checks(
    spark: SparkSession,
    folder: str,
    book: CheckBook = STANDARD_BOOK,
    names: Mapping[str, str] | None = None,
) -> CheckBook:
    """Add the checks in ``folder`` to ``book``.

    ``<name>.sql`` is a default for every target. ``<profile>/<name>.sql`` applies to one profile
    and overrides any default or standard check with the same name. ``names`` maps file names to
    check names: for example, ``{"counts.sql": "volume"}`` overrides the volume check.
    """
    fs = FileSystem(spark, folder)
    if not fs.is_folder(folder):
        raise NotADirectoryError(folder)
    profile_by_folder: dict[str, str | None] = {folder: None}
    for name in fs.names(folder):
        profile_by_folder[f"{folder}/{name}"] = PROFILE_ALIASES.get(
            name.lower(), name.lower()
        )
    for check_folder, profile in profile_by_folder.items():
        for name in fs.names(check_folder):
            if name.endswith(".sql"):
                path = f"{check_folder}/{name}"
                check = SqlCheck(fs.read_text(path), path.removeprefix(f"{folder}/"))
                check_name = (names or {}).get(name, name.removesuffix(".sql"))
                book = book.with_check(check_name, check, profile)
    return book
