"""Tests that each plan's output matches its SQL definition, where one exists."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from quarterwatt.plans.catalog import discover_plans
from quarterwatt.plans.sql_definitions import list_definitions, load_definition
from tests.comparison import assert_matches_sql

PLANS = discover_plans()
PLANS_WITH_SQL_DEFINITIONS = [name for name in list_definitions() if name in PLANS]
PROPERTY_TESTED_PLANS = {
    "approx_forecast_error_quantiles",
    "approx_price_quantiles",
    "approx_reporting_assets",
    "asset_profile_clusters",
    "import_deliveries",
    "performance_report_text",
    "predicted_production",
    "production_model",
    "run_all_jobs",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since a serial run would leave most cores idle."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def compare(name: str, tables: str) -> None:
        data_dir = data_dirs[tables]
        assert_matches_sql(
            PLANS[name](spark, data_dir), load_definition(name), data_dir
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL_DEFINITIONS)
def test_plan_matches_sql_definition(request, comparisons, name, tables):
    comparisons[request.node.name].result()
