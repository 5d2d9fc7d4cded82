"""Physical plans: single scans, pushed filters, no shuffle of the points, Python only for HTML."""

from __future__ import annotations

import pytest

from conftest import data_dir
from sparktally.operators import clustering as km
from sparktally.operators.histogram import summary_histogram
from sparktally.plans import calendar as C
from sparktally.plans import clustering as P
from sparktally.plans import readings as R
from sparktally.plans import shared as S
from sparktally.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_summary_histogram_scans_once(no_aqe):
    df = read_table(no_aqe, data_dir("sf0.01"), "readings")
    plan = _plan(summary_histogram(df.select("value"), "value"))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<value:double>" in plan


@pytest.mark.parametrize("job", [R.readings_uniformity_by_group, R.readings_group_medians])
def test_ordinary_groups_are_sorted_where_their_first_exchange_puts_them(no_aqe, job):
    lines = _plan(job(no_aqe, data_dir("sf0.01"))).split("\n")
    scan = next((i for i, line in enumerate(lines) if "FileScan parquet" in line), None)
    assert scan is not None, "all values went through an intermediate table"
    window = max(i for i, line in enumerate(lines[:scan]) if " Window " in line)
    assert sum("Exchange hashpartitioning" in line for line in lines[window:scan]) == 1


def test_group_filter_reaches_the_scan(no_aqe):
    plan = _plan(R.readings_group_summary(no_aqe, data_dir("sf0.01")))
    assert "EqualTo(group_id,1)" in plan
    assert "source_file" not in plan


def test_points_are_not_shuffled(no_aqe):
    base = data_dir("sf0.01")
    valid, seeds = P._valid(no_aqe, base)
    plan = _plan(km.assign(valid, seeds))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    for line in plan.split("\n"):
        if "Exchange hashpartitioning" in line:
            assert "point_id" not in line and "features" not in line


@pytest.mark.parametrize("job", [S.events_value_histogram, R.readings_summary_stats, R.readings_histogram_by_group,
                                 R.readings_duplicate_keys, P.nearest_centroid])
def test_no_python_outside_extraction(no_aqe, job):
    plan = _plan(job(no_aqe, data_dir("sf0.01")))
    for marker in ("Python", "ArrowEval", "MapInArrow", "MapInPandas"):
        assert marker not in plan


def test_extraction_sends_only_id_and_html_to_python(no_aqe):
    plan = _plan(C.calendar_events(no_aqe, data_dir("sf0.01")))
    assert "MapInArrow" in plan
    assert "ReadSchema: struct<page_id:bigint,html:string>" in plan
