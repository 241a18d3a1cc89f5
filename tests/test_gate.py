from __future__ import annotations

import pytest

from driftgate.operators.frames import union_by_name
from driftgate.operators.releases import deciding_entries, release_head
from driftgate.sources.stacked import StackedSource
from tests.support import records, collect_sorted_rows

# Keys are release logs as status:suffix pairs, newest first; '-' is a manifest without a suffix.
RELEASE_LOG_CASES = {
    "QA:4 OLD:3 LATEST:2": ("RUN", "4", "2"),
    "QA:4 LATEST:- LATEST:2": ("RUN", "4", "2"),
    "QA:4 OLD:3 OLD:2": ("RUN", "4", "3"),
    "QA:4 QA:3 OLD:2": ("RUN", "4", "3"),
    "QA:4 OLD:- QA:2 OLD:1": ("RUN", "4", "1"),
    "QA:4 QA:- :2": ("RUN", "4", "2"),
    "QA:4 LATEST:4": ("RUN", "4", "4"),
    "QA:4": ("ERROR_SUFFIX", None, None),
    "QA:- QA:3 LATEST:2": ("ERROR_SUFFIX", None, None),
    "QA:4;DROP LATEST:2": ("ERROR_SUFFIX", None, None),
    "QA:4 LATEST:é": ("ERROR_SUFFIX", None, None),
    "QA:4\\n LATEST:2": ("ERROR_SUFFIX", None, None),
    "LATEST:4 QA:3": ("SKIPPED_RELEASED", None, None),
    "qa:4 LATEST:3": ("SKIPPED_RELEASED", None, None),
    "": ("NO_METADATA", None, None),
}


def test_release_head_from_split_log_matches_full_log(spark, hostile_dir):
    log_df = StackedSource(spark, hostile_dir).release_log()
    split_dfs = [
        log_df.filter(f"(cohort_id IS NULL) = {is_null}") for is_null in (True, False)
    ]
    assert collect_sorted_rows(
        release_head(union_by_name(map(deciding_entries, split_dfs)))
    ) == collect_sorted_rows(release_head(log_df))
