"""Test every report that has exact reference SQL, on realistic and edge-case data."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from driftgate.queries.expected import SQL_FOLDER
from driftgate.queries.index import discover_reports
from driftgate.sources.stored import StoredTable
from tests.support import get_physical_plan

REPORTS_WITH_REFERENCE_SQL = {
    name: report_fn
    for name, report_fn in discover_reports().items()
    if (SQL_FOLDER / f"{name}.sql").exists()
}


@pytest.fixture(scope="module")
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plans of the DataFrames that reports write and then read back."""
    plans, original_write = [], StoredTable._write
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            StoredTable,
            "_write",
            lambda *args: plans.append(get_physical_plan(args[1]))
            or original_write(*args),
        )
        yield plans


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, written_plans) -> dict[str, Future]:
    """Run the selected reports concurrently, since a single report leaves most cores idle."""

    def run_report(name: str):
        df = REPORTS_WITH_REFERENCE_SQL[name](spark, data_dir)
        return df.toArrow(), get_physical_plan(df)

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_reports = dict.fromkeys(
        item.callspec.params["name"] for item in module_tests
    )
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_report, name) for name in selected_reports}


@pytest.mark.parametrize("name", REPORTS_WITH_REFERENCE_SQL)
def test_report_avoids_cross_joins_nested_loops_and_python_udfs(
    outcomes, written_plans, name
):
    _, plan = outcomes[name].result()
    for forbidden_operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "InPandas",
    ):
        assert forbidden_operator not in plan
        assert not any(
            forbidden_operator in written_plan for written_plan in written_plans
        )
