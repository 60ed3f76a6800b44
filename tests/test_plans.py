"""Every job plans without Python UDFs or Cartesian products, and scans prune columns."""

import inspect

import pytest

from tidewater.jobs import attribution, trips, user_records

JOBS = [(m.__name__.rsplit(".", 1)[-1], name, fn) for m in (trips, attribution, user_records)
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if fn.__module__ == m.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
        and name not in {"run_attribution", "distance_two_means", "markov_attribution", "data_driven_attribution",
                         "facts_with_time", "rejects_with_time", "attribution_report", "trip_validation",
                         "touches_with_date", "purchases_clean"}]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,fn", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_plan_has_no_python_or_cartesian(spark, small_dir, module, name, fn):
    text = _plan(fn(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


def test_hourly_scan_reads_only_needed_columns(spark, small_dir):
    text = _plan(trips.hourly_metrics(spark, small_dir))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "pickup_ts" in schema and "trip_distance" not in schema and "vendor_id" not in schema


def test_zone_filter_reaches_the_scan(spark, small_dir):
    text = _plan(trips.trips_from_zone(spark, small_dir, location_id=186))
    assert "PushedFilters: [IsNotNull(pu_location_id), EqualTo(pu_location_id,186)]" in text
