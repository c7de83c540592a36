"""The command-line runner finds the jobs and writes a job's result."""

from __future__ import annotations

from collections import Counter

from sluice import runs
from sluice.__main__ import jobs, main


def test_jobs_are_listed():
    found = jobs()
    assert {"url_whitelist_filter", "fraud_candidates", "call_graph_components"} <= set(found)


def test_cli_writes_the_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    assert main(["province_call_top_k", sf001, "--out", out, "--param", "k=5"]) == 0
    written = spark.read.parquet(out)
    want = runs.province_call_top_k(spark, sf001, k=5)
    assert Counter(map(tuple, written.select(*want.columns).collect())) == Counter(map(tuple, want.collect()))
