"""Compare each plan with its reference SQL on generated, edge-case and empty tables."""

from functools import partial
from pathlib import Path

import pytest

from spanloom import plans
from spanloom.plans.catalog import all_plans
from spanloom.plans.definitions import load_definition
from spanloom.sources.tables import SCHEMAS
from tests.awkward import build_model_tables
from tests.support import assert_same_rows, computed_ahead, run_sql, write_tables

PLANS = all_plans()
SQL_DEFINITION_NAMES = {
    path.stem for path in Path(plans.__file__).parent.rglob("*.sql")
}


@pytest.fixture(scope="module")
def folders(tiny_dir, awkward_dir, tmp_path_factory):
    empty_tables = dict.fromkeys(SCHEMAS, []) | build_model_tables()
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), **empty_tables)
    return {"generated": tiny_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    def run_plan(name, tables):
        result_df = PLANS[name](spark, folders[tables])
        return result_df.columns, result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = {
        (case["name"], case["tables"]): partial(run_plan, **case)
        for case in selected_cases
    }
    with computed_ahead(jobs) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in PLANS if name in SQL_DEFINITION_NAMES]
)
def test_plan_matches_reference_sql(results, folders, name, tables):
    columns, rows = results[name, tables].result()
    expected = run_sql(folders[tables], load_definition(name))
    assert columns == expected.column_names
    assert_same_rows(rows, expected)
