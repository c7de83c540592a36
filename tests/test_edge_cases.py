"""Hand-worked cases for the whitelist filter, the request export and the call jobs.

All rows here are made up for the tests; expected values follow from the job rules.
"""

from __future__ import annotations

from collections import Counter

from sluice.plans import calls as C
from sluice.plans import fraud, whitelist

LOG = "host string, url string, dstip string, ip string, getorpost string, date string, hour string"
CALLS = "calling_number string, called_number string, btime long, answerdur long"


def _log(spark, rows):
    """Request rows of slot 20240101/00 from ``(host, dstip)`` pairs."""
    return spark.createDataFrame([(h, "/p", d, "198.51.100.1", "GET", "20240101", "00") for h, d in rows], LOG)


def _kept_hosts(spark, hosts, normalize=False):
    domains = spark.createDataFrame([(".example.com",), ("example.net",), (".a.example.org",)], "domain string")
    rows = whitelist.url_whitelist_filter(_log(spark, [(h, "192.0.2.1") for h in hosts]), domains, "20240101", "00",
                                          normalize).collect()
    return sorted(r.url.split("\t")[1] for r in rows)


HOSTS = ["www.example.com", "example.com", "example.net", "www.example.net", "x.a.example.org", "a.example.org",
         "www.example.com:8080", "longname.example.com:80", "WWW.EXAMPLE.COM", "notexample.com", "localhost"]


def test_whitelist_default_matching(spark):
    assert _kept_hosts(spark, HOSTS) == sorted(["example.com", "www.example.net", "a.example.org",
                                                "www.example.com:8080", "longname.example.com:80",
                                                "WWW.EXAMPLE.COM", "notexample.com", "localhost"])


def test_whitelist_normalized_matching(spark):
    assert _kept_hosts(spark, HOSTS, normalize=True) == ["localhost", "notexample.com"]


def test_whitelist_null_line_survives_only_without_flagged_null(spark):
    domains = spark.createDataFrame([(".example.com",)], "domain string")
    alone = _log(spark, [("localhost", None)])
    got = whitelist.url_whitelist_filter(alone, domains, "20240101", "00").collect()
    assert [r.url for r in got] == [None]
    both = _log(spark, [("localhost", None), ("www.example.com", None)])
    assert whitelist.url_whitelist_filter(both, domains, "20240101", "00").collect() == []


A, B, CC, U = "10000010001", "10000020002", "10000010003", "10000990004"
T = 1704067200000


def _calls(spark):
    return spark.createDataFrame([(A, B, T, 60000), (A, B, T, 60001), (A, CC, T, 300001),
                                  (B, CC, T + 3599001, 300000), (A, U, T, 1000), (CC, B, T, None)], CALLS)


def _index(spark):
    return spark.createDataFrame([("1000001", "HOME", "C1", "OP1"), ("1000002", "AWAY", "C2", "OP2")],
                                 "section string, province string, city string, operator string")


def test_province_counts_and_rank_filter(spark):
    home = spark.createDataFrame([("1000001", "C1", "OP1")], "section string, city string, operator string")
    counts = C.province_call_counts(_calls(spark), home, _index(spark), "2024-01-02 00:00:00", k=1)
    got = Counter((r.code, r.phone, r.type, r.number) for r in counts.collect())
    assert got == Counter([("AWAY", A, 2, 2), ("AWAY", CC, 2, 1), ("HOME", A, 2, 1), ("HOME", A, 1, 1),
                           ("AWAY", B, 1, 1)])
    top = C.province_call_counts(_calls(spark), home, _index(spark), "2024-01-02 00:00:00", k=1,
                                 rank_within=("code", "type"))
    assert ("AWAY", CC, 2, 1) not in {(r.code, r.phone, r.type, r.number) for r in top.collect()}


def test_fraud_candidates_rules_and_list(spark):
    rules = spark.createDataFrame([(150, 6)], "in_dive_out int, day_count int")
    listed = spark.createDataFrame([(CC,)], "phonenum string")
    rows = fraud.fraud_candidates(_calls(spark), _index(spark), rules, listed, "20240102").collect()
    assert [tuple(r) for r in rows] == [(A, "C1", "OP1", 1, 8, "20240102")]


def test_fraud_profile(spark):
    listed = spark.createDataFrame([(B,), (CC,)], "phonenum string")
    got = {(r.swindle_Num, r.time_Stamp, r.city): tuple(r)[3:]
           for r in fraud.fraud_profile(_calls(spark), _index(spark), listed, "HOME").collect()}
    assert got == {
        (B, "2024-01-01-00", "AWAY"): (3, 0, 3, 120001, 0, 120001, 1, 1, 0),
        (B, "2024-01-01-01", "AWAY"): (1, 1, 0, 300000, 300000, 0, 0, 1, 0),
        (CC, "2024-01-01-00", "HOME"): (1, 1, 1, 300001, 300001, 300001, 0, 0, 1),
        (CC, "2024-01-01-00", "AWAY"): (1, 0, 1, None, 0, None, 0, 0, 0),
        (CC, "2024-01-01-01", "AWAY"): (1, 1, 0, 300000, 300000, 0, 0, 1, 0),
    }
