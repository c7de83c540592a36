"""Sink round trips, slot reruns, and the shape of the physical plans of the main jobs."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from sluice import runs
from sluice.plans.whitelist import read_slot_lines, run_url_whitelist
from sluice.sources.sinks import list_folders, write_folders, write_json_lines, write_text_lines

LOG = "host string, url string, dstip string, ip string, getorpost string, date string, hour string"


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_text_lines_are_bare_and_skip_null(spark, tmp_path):
    df = spark.createDataFrame([("x\ty",), (None,), ("[z]",)], "url string")
    write_text_lines(df, str(tmp_path / "out"))
    files = [f for f in os.listdir(tmp_path / "out") if f.startswith("part-")]
    assert len(files) == 1
    assert sorted(open(tmp_path / "out" / files[0], encoding="utf-8").read().splitlines()) == ["[z]", "x\ty"]


def test_json_lines_omit_null_fields(spark, tmp_path):
    df = spark.createDataFrame([("h", None, "")], "host string, ip string, cookie string")
    write_json_lines(df, str(tmp_path / "out"))
    back = spark.read.schema("host string, ip string, cookie string").json(str(tmp_path / "out")).collect()
    assert [tuple(r) for r in back] == [("h", None, "")]


def test_slot_rerun_with_empty_result_clears_old_lines(spark, tmp_path):
    # Made-up request rows for the test.
    log = spark.createDataFrame([("a.test", "/p", "1.1.1.1", "2.2.2.2", "GET", "20260309", "14")], LOG)
    domains = spark.createDataFrame([], "domain string")
    out = str(tmp_path / "slots")
    run_url_whitelist(log, domains, out, "20260309", "14")
    run_url_whitelist(log, domains, out, "20260309", "13")
    assert read_slot_lines(spark, out, "20260309", "14").count() == 1
    run_url_whitelist(log.where("false"), domains, out, "20260309", "14")
    assert read_slot_lines(spark, out, "20260309", "14").count() == 0
    assert read_slot_lines(spark, out, "20260309", "13").count() == 0
    assert sorted(list_folders(spark, out)) == ["20260309-13", "20260309-14"]


def test_write_folders_replaces_only_written_keys(spark, tmp_path):
    root = str(tmp_path / "days")
    first = spark.createDataFrame([("d1", "x"), ("d1", "y"), ("d2", "z")], "day string, value string")
    assert sorted(write_folders(first, root, ["day"], "text")) == ["d1", "d2"]
    second = spark.createDataFrame([("d1", "w")], "day string, value string")
    write_folders(second, root, ["day"], "text")
    assert sorted(r.value for r in spark.read.text(f"{root}/d1").collect()) == ["w"]
    assert sorted(r.value for r in spark.read.text(f"{root}/d2").collect()) == ["z"]
    assert list_folders(spark, root) == ["d1", "d2"]


def test_write_folders_names_folders_by_raw_values(spark, tmp_path):
    root = str(tmp_path / "keys")
    df = spark.createDataFrame([("a:b", "x"), ("c d", "y")], "key string, value string")
    assert sorted(write_folders(df, root, ["key"], "text")) == ["a:b", "c d"]
    assert [r.value for r in spark.read.text(f"{root}/a:b").collect()] == ["x"]


def test_whitelist_slot_plan_prunes_and_pushes_down(spark, sf001, tmp_path):
    plan = _plan(runs.url_whitelist_filter(spark, sf001, output_root=str(tmp_path)))
    scan = plan[plan.index("Scan parquet"):]
    assert "PushedFilters: [IsNotNull(date), IsNotNull(hour), EqualTo(date,20260309), EqualTo(hour,14)]" in scan
    read_schema = [line for line in scan.splitlines() if "ReadSchema" in line][0]
    assert "getorpost" not in read_schema and "ip:" not in read_schema.replace("dstip:", "")


JOBS_WITHOUT_UDF = ["url_whitelist_filter", "listed_host_requests", "province_call_top_k", "fraud_candidates",
                    "fraud_profile", "calls_with_places", "number_call_degrees", "dial_code_call_counts",
                    "host_daily_requests", "fraud_profile_daily", "province_call_counts"]


@pytest.mark.parametrize("name", JOBS_WITHOUT_UDF)
def test_plans_stay_in_the_jvm(spark, sf001, tmp_path, name):
    fn = getattr(runs, name)
    kwargs = {"output_root": str(tmp_path)} if "output_root" in fn.__code__.co_varnames else {}
    plan = _plan(fn(spark, sf001, **kwargs))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                        "PythonUDF"):
        assert python_node not in plan, name
    if name != "fraud_candidates":
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, name


def test_top_k_limits_each_group_before_the_shuffle(spark, sf001):
    # A hot day sends at most k rows per map task into the window's shuffle.
    plan = _plan(runs.top_hosts_per_day(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _simple_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


FACT_SCANS = {"url_whitelist_filter": "http_log", "url_whitelist_backfill": "http_log",
              "listed_host_requests": "http_log", "host_daily_requests": "http_log",
              "province_call_top_k": "calls", "fraud_candidates": "calls", "fraud_profile": "calls",
              "fraud_candidates_daily": "calls", "number_call_degrees": "calls", "calls_with_places": "calls"}


@pytest.mark.parametrize("name", sorted(FACT_SCANS))
def test_fact_table_is_scanned_once(spark, sf001, tmp_path, name):
    fn = getattr(runs, name)
    kwargs = {"output_root": str(tmp_path)} if "output_root" in fn.__code__.co_varnames else {}
    plan = _simple_plan(fn(spark, sf001, **kwargs))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and f"/{FACT_SCANS[name]}.parquet" in line]
    assert len(scans) == 1, (name, scans)


def test_slot_filter_prunes_partitions_of_a_partitioned_log(spark, sf001, tmp_path):
    root = str(tmp_path / "tables")
    spark.read.parquet(f"{sf001}/http_log.parquet").write.partitionBy("date", "hour").parquet(f"{root}/http_log.parquet")
    spark.read.parquet(f"{sf001}/domains.parquet").write.parquet(f"{root}/domains.parquet")
    got = runs.url_whitelist_filter(spark, root, output_root=str(tmp_path / "a"))
    plan = _plan(got)
    assert "PartitionFilters: [isnotnull(date" in plan and "(date#" in plan and "= 20260309)" in plan
    assert "hour#" in plan.split("PartitionFilters:")[1].split("\n")[0]
    want = runs.url_whitelist_filter(spark, sf001, output_root=str(tmp_path / "b"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
