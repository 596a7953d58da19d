"""Compare every entry point with its reference SQL on typical, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from notelake.cli import get_query_functions
from notelake.queries.sql import load_statement
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_matches_sql, write_inputs

ENTRY_POINTS = get_query_functions()
STATEMENT_NAMES = {
    "stream_ingest_notes": "note_accounts",
    "stream_late_notes": "late_notes",
    "stream_daily_intake": "daily_intake",
    "stream_health_days": "enrich_health",
    "stream_unit_conflicts": "unit_conflicts",
    "stream_apply_estimates": "estimated_foods",
}
# These have no exact expected output and are only smoke-tested here; other tests check the results.
ENTRY_POINTS_WITHOUT_SQL = {
    "approx_food_reach",
    "approx_frequent_foods",
    "approx_intake_percentiles",
    "diet_profiles",
    "estimate_nutrients_with_model",
    "forecast_weight",
    "interpret_free_meal_text",
    "predict_food_category",
    "predict_food_nutrients",
    "predict_satisfaction",
    "preview_done_tasks",
    "stream_new_foods",
}


def check(spark, name: str, data_dir: str) -> None:
    result_df = ENTRY_POINTS[name](spark, data_dir)
    if name in ENTRY_POINTS_WITHOUT_SQL:
        result_df.toArrow()
    else:
        sql = load_statement(STATEMENT_NAMES.get(name, name))
        assert_matches_sql(result_df.drop("created_at"), data_dir, sql)


@pytest.fixture(scope="module")
def outcomes(request, spark, small_data, tmp_path_factory):
    """Yield futures for the selected checks, run concurrently because each barely uses one core."""
    data_dirs = {
        "ordinary": small_data,
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }
    selected_params = [
        i.callspec.params for i in request.session.items if i.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    cases = [(params["name"], params["tables"]) for params in selected_params]
    yield {
        (name, dataset): pool.submit(check, spark, name, data_dirs[dataset])
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(ENTRY_POINTS))
@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
def test_entry_point(outcomes, name, tables):
    outcomes[name, tables].result()
