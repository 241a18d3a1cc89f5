"""Release-over-release data quality checks on Spark."""

from driftgate.checkbook import STANDARD_BOOK, CheckBook
from driftgate.columns import Snapshot
from driftgate.plans.measuring import check_frames
from driftgate.plans.review import Review, run_qa
from driftgate.profiles import Profile, Table
from driftgate.session import build_session
from driftgate.sources.check_folder import read_checks
from driftgate.sources.named import CatalogSource, FolderSource
from driftgate.sources.registry import read_targets, write_targets
from driftgate.sources.reports import Reports
from driftgate.sources.stacked import StackedSource
from driftgate.user_checks import ReleasePair, SqlCheck

__all__ = [
    "STANDARD_BOOK",
    "CatalogSource",
    "CheckBook",
    "FolderSource",
    "Profile",
    "ReleasePair",
    "Reports",
    "Review",
    "Snapshot",
    "SqlCheck",
    "StackedSource",
    "Table",
    "build_session",
    "check_frames",
    "read_checks",
    "read_targets",
    "run_qa",
    "write_targets",
]
