"""SQL over the registered table views gives the same rows as the DataFrame jobs."""

from __future__ import annotations

from collections import Counter

from sluice import runs
from sluice.sources.tables import register_views


def test_sql_over_views_matches_job(spark, sf001):
    assert "calls" in register_views(spark, sf001)
    sql = spark.sql("""
        SELECT date, host, count(*) AS get_requests, count(DISTINCT url) AS distinct_paths
        FROM http_log WHERE getorpost = 'GET' AND host IN (SELECT host FROM listed_hosts)
        GROUP BY date, host""")
    job = runs.listed_host_daily_counts(spark, sf001)
    assert Counter(map(tuple, sql.collect())) == Counter(map(tuple, job.select(*sql.columns).collect()))


def test_view_keeps_text_hours_and_prunes_columns(spark, sf001):
    register_views(spark, sf001, ["http_log"])
    df = spark.sql("SELECT hour FROM http_log WHERE date = '20260309'")
    assert dict(df.dtypes)["hour"] == "string"
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<date:string,hour:string>" in plan
