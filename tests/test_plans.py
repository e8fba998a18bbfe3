"""Compare every plan that has an exact result with its reference SQL statement."""

import re
import threading
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from paintflow.plans.index import PLANS
from paintflow.plans.sql import load_statements
from tests.builders import with_settings
from tests.compare import assert_same_rows, physical_plan, run_sql
from tests.prefetch import DATASETS, prefetch

SQL = load_statements()
# New rows may be assigned any unused id, so these plans are compared without the id column.
WITHOUT_IDS = {
    "init_positions_from_config": "seeded_positions_without_ids",
    "load_dictionaries": "loaded_dictionaries_without_ids",
}
UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
_plan_capture = threading.local()


@pytest.fixture(scope="module", autouse=True)
def note_stored_plans():
    """Capture the physical plans of intermediate writes, since the final plan may be just a scan."""
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plan_text = physical_plan(writer._df)
        assert_no_unwanted_operators(plan_text)
        getattr(_plan_capture, "plans", []).append(plan_text)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield


def assert_no_unwanted_operators(plan_text):
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan_text]


def find_table_scans(spark, folder, name, table_name):
    """Return the scans of a source table in a query's final plan and its intermediate writes."""
    _plan_capture.plans = []
    result_df = PLANS[name](
        with_settings(spark, {"spark.sql.maxMetadataStringLength": "999"}), folder
    )
    plan_text = "".join([*_plan_capture.plans, physical_plan(result_df)])
    return re.findall(rf"FileScan .*/{table_name}\.parquet.*", plan_text)


def check(spark, folder, name):
    result_df = PLANS[name](spark, folder)
    if name in WITHOUT_IDS:
        assert_same_rows(result_df.drop("id"), run_sql(folder, SQL[WITHOUT_IDS[name]]))
    elif name in SQL:
        assert_same_rows(result_df, run_sql(folder, SQL[name]))
    else:
        result_df.toArrow()
    assert_no_unwanted_operators(physical_plan(result_df))


@pytest.fixture(scope="module")
def outcomes(request):
    yield from prefetch(request, check)


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("dataset", DATASETS)
def test_plan(outcomes, dataset, name):
    outcomes[dataset, name].result()


def test_time_range_filter_is_pushed_down_to_scans(spark, small_dir):
    for scan in find_table_scans(spark, small_dir, "defects_by_model", "inspections"):
        assert "GreaterThanOrEqual(date_time" in scan and "LessThan(date_time" in scan
    (scan,) = find_table_scans(spark, small_dir, "defects_by_model", "defect_details")
    assert re.search(r"history_id#\d+L >= .*history_id#\d+L <= ", scan)


def test_position_at_inspection_scans_station_passes_once(spark, small_dir):
    assert (
        len(
            find_table_scans(
                spark, small_dir, "position_at_inspection", "station_passes"
            )
        )
        == 1
    )


def test_every_plan_has_docstring_and_readme_entry():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert not [
        name for name, plan in PLANS.items() if not plan.__doc__ or name not in readme
    ]


def test_only_separately_tested_plans_lack_reference_sql():
    assert set(PLANS) - set(SQL) - set(WITHOUT_IDS) == {
        "approx_chattering_tags",
        "approx_distinct_bodies",
        "approx_transit_percentiles",
        "classify_defect_type",
        "defect_factor_regression",
        "predict_repair",
        "publish_documented_marts",
        "release_device_config",
        "trace_defect_root_causes",
    }
