"""Check that each report with reference SQL matches DuckDB's result and has a scalable query plan."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from creditmill.catalog import get_reports
from creditmill.plain_sql import plain_sql
from tests.support import (
    assert_same_rows,
    large_table_paths,
    get_physical_plan,
    run_sql,
)

REPORTS_WITH_SQL = {
    name: report for name, report in get_reports().items() if plain_sql(report)
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def runs(request, spark) -> tuple[str, dict[str, Future]]:
    """Return the data directory and a future with the physical plan and rows of each selected report.

    Reports run concurrently because each uses little more than one core on small tables.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_reports = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_report(name: str) -> tuple:
        result_df = REPORTS_WITH_SQL[name](spark, data_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    with (
        large_table_paths(spark) if request.param == "messy" else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        return data_dir, {
            name: pool.submit(run_report, name) for name in sorted(selected_reports)
        }


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(runs, name):
    data_dir, futures = runs
    plan, rows = futures[name].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert_same_rows(rows, run_sql(plain_sql(REPORTS_WITH_SQL[name]), data_dir))
