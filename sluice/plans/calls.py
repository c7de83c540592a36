"""Call-record jobs: regional call counts, traffic between provinces and carriers, reports.

Every lookup table (number index, home-province index, fraud list, dialling codes) has a
fixed size and is broadcast, so the call table is scanned once per job and shuffled only
by the final grouping. Where a job needs only how many index rows match a number block,
the index is first collapsed to ``(section, attribute, rows)`` and the row count travels
as a weight: one joined row per distinct attribute instead of one per index row, with
the same totals, since repeated index rows must still multiply every count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.numbers import ceil_seconds, number_section, number_tail, utc_hour_label
from sluice.functions.slots import run_stamp
from sluice.operators.aggregates import ratio_and_total
from sluice.operators.joins import drop_listed, either_key_join, small_side
from sluice.operators.ranking import top_k_per_group, top_n

CALL_COLUMNS = ["calling_number", "called_number", "btime", "answerdur"]


def index_weights(index: DataFrame, attrs: list[str], prefix: str) -> DataFrame:
    """``index`` collapsed to ``(section, *attrs, rows)``, columns renamed with ``prefix``."""
    grouped = index.where(F.col("section").isNotNull()).groupBy("section", *attrs).agg(
        F.count(F.lit(1)).alias("rows"))
    return small_side(grouped.select(*[F.col(c).alias(f"{prefix}{c}") for c in ["section", *attrs, "rows"]]))


def enrich_end(calls: DataFrame, index: DataFrame, number: str, attrs: list[str], prefix: str,
               how: str = "inner") -> DataFrame:
    """Join each call to the weighted index rows of one end's number block."""
    w = index_weights(index, attrs, prefix)
    return calls.join(w, number_section(number) == F.col(f"{prefix}section"), how).drop(f"{prefix}section")


def both_ends(calls: DataFrame, phone_index: DataFrame, attrs: list[str]) -> DataFrame:
    """Calls whose two ends are both indexed, with ``calling_<attr>``, ``called_<attr>`` and ``w``.

    ``w`` is the number of (caller index row, callee index row) pairs the call stands for.
    """
    out = enrich_end(calls, phone_index, "calling_number", attrs, "calling_")
    out = enrich_end(out, phone_index, "called_number", attrs, "called_")
    return out.withColumn("w", F.col("calling_rows") * F.col("called_rows")).drop("calling_rows", "called_rows")


def calls_with_places(calls: DataFrame, phone_index: DataFrame) -> DataFrame:
    """Each call once per pair of matching index rows of its two ends, with their attributes."""
    attrs = ["province", "city", "operator"]
    out = calls
    for end in ("calling", "called"):
        idx = small_side(phone_index.select(F.col("section").alias(f"{end}_section"),
                                            *[F.col(a).alias(f"{end}_{a}") for a in attrs]))
        out = out.join(idx, number_section(f"{end}_number") == F.col(f"{end}_section"), "inner")
    return out.select(*CALL_COLUMNS, *[f"{e}_{a}" for e in ("calling", "called") for a in attrs])


# --- the home region -------------------------------------------------------------------

def home_region_rows(calls: DataFrame, home_index: DataFrame, with_city: bool = False) -> DataFrame:
    """One weighted row per (call, direction) touching the home region.

    Type 2: the caller's block is in ``home_index`` (local end = caller, other = callee).
    Type 1: the callee's block is (other = caller). ``hw`` counts the matching home rows;
    a call inside the region gives both types.
    """
    sides = F.array(
        F.struct(F.lit(2).alias("type"), F.col("calling_number").alias("local"),
                 F.col("called_number").alias("other")),
        F.struct(F.lit(1).alias("type"), F.col("called_number").alias("local"),
                 F.col("calling_number").alias("other")),
    )
    rows = calls.select("calling_number", "answerdur", F.inline(sides))
    attrs = ["city"] if with_city else []
    w = index_weights(home_index, attrs, "h_")
    rows = rows.join(w, number_section("local") == F.col("h_section"), "inner")
    return rows.withColumnRenamed("h_rows", "hw").drop("h_section")


def home_region_by_province(calls: DataFrame, home_index: DataFrame, phone_index: DataFrame) -> DataFrame:
    """Home-region rows joined to the other party's province: ``code, phone, type, w``."""
    rows = home_region_rows(calls, home_index)
    p = index_weights(phone_index, ["province"], "p_")
    rows = rows.join(p, number_section("other") == F.col("p_section"), "inner")
    return rows.select(F.col("p_province").alias("code"), F.col("calling_number").alias("phone"),
                       F.col("type").cast("int").alias("type"), (F.col("hw") * F.col("p_rows")).alias("w"))


def province_call_counts(calls: DataFrame, home_index: DataFrame, phone_index: DataFrame,
                         as_of: datetime | str, k: int = 50,
                         rank_within: tuple[str, ...] = ("code", "phone", "type")) -> DataFrame:
    """Calls per (other party's province, caller, direction), with a top-``k`` rank filter.

    ``rank_within`` names the window partition of the rank filter. Partitioned by the same
    keys as the counts (the default), every rank is 1 and the filter keeps every row;
    ``("code", "type")`` keeps the ``k`` busiest callers per province and direction.
    """
    counts = (home_region_by_province(calls, home_index, phone_index)
              .groupBy("code", "phone", "type").agg(F.sum("w").alias("number")))
    if tuple(rank_within) != ("code", "phone", "type"):
        counts = top_k_per_group(counts, list(rank_within),
                                 [F.col("number").desc(), F.col("phone").asc_nulls_first()], k)
    return counts.withColumn("create_time", F.lit(run_stamp(as_of, days=1)))


def province_call_top_k(calls: DataFrame, home_index: DataFrame, phone_index: DataFrame,
                        as_of: datetime | str, k: int = 50) -> DataFrame:
    """The ``k`` busiest callers per (province, direction) among home-region calls."""
    return province_call_counts(calls, home_index, phone_index, as_of, k, rank_within=("code", "type"))


def province_direction_totals(calls: DataFrame, home_index: DataFrame, phone_index: DataFrame) -> DataFrame:
    """Home-region calls and distinct callers per (other party's province, direction)."""
    per_caller = (home_region_by_province(calls, home_index, phone_index)
                  .groupBy("code", "type", "phone").agg(F.sum("w").alias("n")))
    return per_caller.groupBy("code", "type").agg(F.sum("n").alias("calls"), F.count("phone").alias("callers"))


def home_city_call_volume(calls: DataFrame, home_index: DataFrame) -> DataFrame:
    """Calls, answered calls and talk time per home-region city and direction."""
    rows = home_region_rows(calls, home_index, with_city=True)
    answered = F.col("answerdur") > 0
    return (rows.groupBy(F.col("h_city").alias("city"), F.col("type").cast("int").alias("type"))
            .agg(F.sum("hw").alias("calls"),
                 F.sum(F.when(answered, F.col("hw")).otherwise(0)).alias("answered"),
                 F.sum(F.when(answered, F.col("hw") * F.col("answerdur")).otherwise(0)).alias("talk_ms")))


# --- traffic between places and carriers ----------------------------------------------

def province_pair_traffic(calls: DataFrame, phone_index: DataFrame) -> DataFrame:
    """Calls and talk time per (caller province, callee province)."""
    rows = both_ends(calls, phone_index, ["province"])
    return rows.groupBy("calling_province", "called_province").agg(
        F.sum("w").alias("calls"), F.sum(F.col("w") * F.col("answerdur")).alias("total_answerdur"))


def operator_pair_traffic(calls: DataFrame, phone_index: DataFrame) -> DataFrame:
    """Calls, answered calls and talk time per (caller carrier, callee carrier)."""
    rows = both_ends(calls, phone_index, ["operator"])
    return rows.groupBy("calling_operator", "called_operator").agg(
        F.sum("w").alias("calls"),
        F.sum(F.when(F.col("answerdur") > 0, F.col("w")).otherwise(0)).alias("answered"),
        F.sum(F.col("w") * F.col("answerdur")).alias("total_answerdur"))


def duration_buckets_by_province(calls: DataFrame, phone_index: DataFrame) -> DataFrame:
    """Histogram of call durations (60 s and 300 s edges, rounded up) per caller province."""
    rows = enrich_end(calls, phone_index, "calling_number", ["province"], "p_")
    s, w = ceil_seconds("answerdur"), F.col("p_rows")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, w).otherwise(0))

    return rows.groupBy(F.col("p_province").alias("province")).agg(
        F.sum(w).alias("calls"), weighted(F.col("answerdur").isNull()).alias("unanswered"),
        weighted(s <= 60).alias("upto_60"), weighted((s > 60) & (s <= 300)).alias("upto_300"),
        weighted(s > 300).alias("over_300"))


def answer_rate_by_operator(calls: DataFrame, phone_index: DataFrame) -> DataFrame:
    """Share of calls answered per caller carrier."""
    rows = enrich_end(calls, phone_index, "calling_number", ["operator"], "p_")
    agg = rows.groupBy(F.col("p_operator").alias("operator")).agg(
        F.sum("p_rows").alias("calls"),
        F.sum(F.when(F.col("answerdur") > 0, F.col("p_rows")).otherwise(0)).alias("answered"))
    return agg.withColumn("answer_rate", F.col("answered").cast("double") / F.col("calls").cast("double"))


def approx_distinct_callers_by_province(calls: DataFrame, phone_index: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact calls and a HyperLogLog++ estimate of distinct callers per caller province."""
    rows = enrich_end(calls.select("calling_number"), phone_index, "calling_number", ["province"], "p_")
    return rows.groupBy(F.col("p_province").alias("province")).agg(
        F.sum("p_rows").alias("calls"),
        F.approx_count_distinct("calling_number", rsd).cast("double").alias("distinct_callers"))


def approx_duration_quantiles_by_province(calls: DataFrame, phone_index: DataFrame,
                                          accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of answered durations per caller province.

    Index rows are joined unweighted here so that repeated index rows repeat the durations
    in the multiset; the rank error of ``percentile_approx`` is at most ``n / accuracy``.
    """
    idx = small_side(phone_index.select(F.col("section").alias("p_section"), F.col("province")))
    rows = calls.select("calling_number", "answerdur").join(
        idx, number_section("calling_number") == F.col("p_section"), "inner")
    q = F.percentile_approx("answerdur", [0.5, 0.95], accuracy)
    return (rows.groupBy("province").agg(F.count("answerdur").alias("answered"), q.alias("q"))
            .select("province", "answered", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p95")))


# --- whole-table call reports ----------------------------------------------------------

def call_volume_by_hour(calls: DataFrame) -> DataFrame:
    """Calls, answered calls and talk time per UTC hour of the start rounded up to the second."""
    return calls.groupBy(utc_hour_label("btime").alias("time_stamp")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("answerdur") > 0).alias("answered"),
        F.sum("answerdur").alias("total_answerdur"))


def number_call_degrees(calls: DataFrame) -> DataFrame:
    """Outgoing and incoming calls, ratio and total for every calling number (raw strings)."""
    from sluice.operators.aggregates import in_out_degree

    deg = in_out_degree(calls, "calling_number", "called_number")
    ratio, total = ratio_and_total("out_count", "in_count")
    return deg.select(F.col("node").alias("number"), "out_count", "in_count",
                      ratio.alias("in_div_out"), total.alias("day_count"))


def international_calls(calls: DataFrame) -> DataFrame:
    """Calls with a party whose number begins with ``00``."""
    return calls.where(F.col("calling_number").startswith("00") | F.col("called_number").startswith("00"))


def dial_code_call_counts(calls: DataFrame, dial_codes: DataFrame, max_len: int = 4) -> DataFrame:
    """International call volume per dialling code; every matching code counts, not only the longest.

    Each ``00`` end is exploded into its distinct candidate codes (1 to ``max_len``
    characters after the ``00``), so one end matches a code row at most once, and the
    candidates are equi-joined to the broadcast code list.
    """
    ends = calls.select("answerdur", F.explode(F.array("calling_number", "called_number")).alias("e")) \
        .where(F.col("e").startswith("00"))
    prefixes = F.array_distinct(F.array(*[F.substring("e", 3, n) for n in range(1, max_len + 1)]))
    cand = ends.select("answerdur", F.explode(prefixes).alias("prefix"))
    codes = small_side(dial_codes.select("code").where(F.col("code").isNotNull()))
    return (cand.join(codes, F.col("prefix") == F.col("code"), "inner")
            .groupBy("code").agg(F.count(F.lit(1)).alias("matches"), F.sum("answerdur").alias("total_answerdur")))


def top_callers(calls: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` calling numbers with the most calls, ties by number."""
    counts = (calls.where(F.col("calling_number").isNotNull()).groupBy("calling_number")
              .agg(F.count(F.lit(1)).alias("call_count")))
    return top_n(counts, [F.col("call_count").desc(), F.col("calling_number").asc()], n)


def calls_dedup(calls: DataFrame) -> DataFrame:
    """Distinct call records with their number of copies (NULLs equal)."""
    return calls.groupBy(*CALL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def call_record_quality(calls: DataFrame, phone_index: DataFrame) -> DataFrame:
    """One-row report of malformed, repeated and unindexed call records.

    Rows are collapsed to distinct records with their copy count first; every flag depends
    on the record alone, so the index lookup runs on distinct records only.
    """
    grouped = calls_dedup(calls)
    sections = small_side(phone_index.select(F.col("section").alias("_s")).where(F.col("_s").isNotNull()).distinct())
    grouped = grouped.join(sections, number_section("calling_number") == F.col("_s"), "left")
    c = F.col("copies")

    def count(cond: Column) -> Column:
        return F.sum(F.when(cond, c).otherwise(0))

    a, b = F.col("calling_number"), F.col("called_number")
    return grouped.agg(
        F.sum(c).alias("rows"), count(a.isNull() | (a == "")).alias("missing_calling"),
        count(b.isNull() | (b == "")).alias("missing_called"), count(F.col("btime").isNull()).alias("missing_btime"),
        count(F.col("answerdur") < 0).alias("negative_answerdur"), count(a == b).alias("self_calls"),
        count(F.col("_s").isNull()).alias("unindexed_calling"), F.sum(c - 1).alias("repeated_rows"))


def unindexed_sections(calls: DataFrame, phone_index: DataFrame) -> DataFrame:
    """Number blocks of 11+-character numbers used in calls but missing from the index."""
    def side(number: str, caller: int) -> Column:
        sec = F.when(F.length(number) >= 11, number_section(number))
        return F.struct(sec.alias("section"), F.lit(caller).alias("c"), F.lit(1 - caller).alias("d"))

    ends = calls.select(F.inline(F.array(side("calling_number", 1), side("called_number", 0)))) \
        .where(F.col("section").isNotNull())
    sections = small_side(phone_index.select(F.col("section").alias("_s")).distinct())
    return (ends.join(sections, F.col("section") == F.col("_s"), "left_anti")
            .groupBy("section").agg(F.sum("c").cast("long").alias("as_caller"),
                                    F.sum("d").cast("long").alias("as_callee")))


def phone_index_conflicts(phone_index: DataFrame) -> DataFrame:
    """Number blocks listed more than once, with how many distinct entries they carry."""
    return (phone_index.groupBy("section")
            .agg(F.count(F.lit(1)).alias("index_rows"),
                 F.count_distinct(F.struct("province", "city", "operator")).alias("distinct_entries"))
            .where(F.col("index_rows") > 1))


def home_index_consistency(home_index: DataFrame, phone_index: DataFrame, home: str = "河南") -> DataFrame:
    """Blocks on which the home-province list and the general index disagree.

    A NULL section names no block and is left out of every comparison.
    """
    blocks = F.col("section").isNotNull()
    h = home_index.where(blocks).select("section").distinct()
    p = phone_index.where(blocks).select("section").distinct()
    ph = phone_index.where(blocks & (F.col("province") == F.lit(home))).select("section").distinct()
    not_in_p = h.join(p, "section", "left_anti").withColumn("issue", F.lit("not_in_phone_index"))
    other = (h.join(p, "section", "left_semi").join(ph, "section", "left_anti")
             .withColumn("issue", F.lit("other_province")))
    missing = ph.join(h, "section", "left_anti").withColumn("issue", F.lit("missing_from_home_index"))
    return not_in_p.unionByName(other).unionByName(missing)


# --- known fraud numbers ---------------------------------------------------------------

def fraud_number_activity(calls: DataFrame, fraud_numbers: DataFrame) -> DataFrame:
    """Calls made and received by each known fraud number, matched on the last 11 characters."""
    listed = fraud_numbers.select("phonenum").distinct()
    pairs = either_key_join(calls, listed.where(F.col("phonenum").isNotNull()),
                            [number_tail("calling_number"), number_tail("called_number")], "phonenum")
    acts = pairs.groupBy("phonenum").agg(
        F.count(F.lit(1)).alias("call_count"),
        F.count_if(number_tail("calling_number") == F.col("phonenum")).alias("calls_out"),
        F.count_if(number_tail("called_number") == F.col("phonenum")).alias("calls_in"),
        F.min("btime").alias("first_btime"), F.max("btime").alias("last_btime"),
        F.sum("answerdur").alias("total_answerdur"))
    zero = F.lit(0).cast("long")
    acts = acts.withColumnRenamed("phonenum", "_p")
    return listed.join(acts, F.col("phonenum").eqNullSafe(F.col("_p")), "left").select(
        "phonenum", F.coalesce("call_count", zero).alias("call_count"),
        F.coalesce("calls_out", zero).alias("calls_out"), F.coalesce("calls_in", zero).alias("calls_in"),
        "first_btime", "last_btime", "total_answerdur")


def calls_without_listed_parties(calls: DataFrame, fraud_numbers: DataFrame) -> DataFrame:
    """Distinct call records in which neither number is exactly a listed fraud number."""
    return drop_listed(calls, fraud_numbers, ["calling_number", "called_number"], "phonenum").distinct()


def fraud_contact_top_callers(calls: DataFrame, fraud_numbers: DataFrame, n_callers: int = 100,
                              n: int = 20) -> DataFrame:
    """Of the ``n_callers`` busiest callers, the ``n`` most in contact with listed numbers.

    Contacts count (call, list row) pairs in either direction; callers without contacts
    fill the remaining places in call-volume order. The busiest-caller set is bounded by
    ``n_callers`` and broadcast, as is the fixed-size list with its repeat counts.
    """
    top = F.broadcast(top_callers(calls, n_callers))
    listed = small_side(fraud_numbers.where(F.col("phonenum").isNotNull())
                        .groupBy("phonenum").agg(F.count(F.lit(1)).alias("m")))
    sides = F.array(F.struct(F.col("calling_number").alias("x"), F.col("called_number").alias("other")),
                    F.struct(F.col("called_number").alias("x"), F.col("calling_number").alias("other")))
    ends = calls.select(F.inline(sides))
    contacts = (ends.join(top.select(F.col("calling_number").alias("x")), "x", "left_semi")
                .join(listed, F.col("other") == F.col("phonenum"), "inner")
                .groupBy("x").agg(F.sum("m").alias("contact_count")))
    ranked = top.join(contacts, top["calling_number"] == contacts["x"], "left").select(
        "calling_number", "call_count", F.coalesce("contact_count", F.lit(0)).cast("long").alias("contact_count"))
    return top_n(ranked, [F.col("contact_count").desc(), F.col("call_count").desc(),
                          F.col("calling_number").asc()], n)


def fraud_list_quality(fraud_numbers: DataFrame) -> DataFrame:
    """Listed fraud numbers that are repeated or not written as plain 11-digit numbers."""
    p = F.col("phonenum")
    trimmed = F.regexp_replace(p, r"^\s+|\s+$", "")
    form = (F.when(p.rlike(r"^[0-9]{11}$"), "plain").when(trimmed.rlike(r"^[0-9]{11}$"), "padded")
            .when(p.rlike(r"^86[0-9]{11}$"), "prefixed").otherwise("other"))
    counted = fraud_numbers.groupBy("phonenum").agg(F.count(F.lit(1)).alias("copies"))
    out = counted.select("phonenum", "copies", form.alias("form"),
                         F.when(form != "other", F.substring(trimmed, -11, 11)).alias("digits"))
    return out.where((F.col("form") != "plain") | (F.col("copies") > 1))


def validate_calls(calls: DataFrame) -> DataFrame:
    """Append ``reason``: the first problem that makes a call record unusable, or NULL.

    Checked in order: no caller, no callee (NULL or blank after trimming white space),
    no start time, negative duration. A NULL duration is a valid unanswered call.
    """
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.regexp_replace(F.col(c), r"^\s+|\s+$", "") == "")

    reason = (F.when(blank("calling_number"), "no_caller").when(blank("called_number"), "no_callee")
              .when(F.col("btime").isNull(), "no_time").when(F.col("answerdur") < 0, "bad_duration"))
    return calls.withColumn("reason", reason)


# Reference SQL (DuckDB) stating the results in plain form, used by the tests.

def _sec(x: str) -> str:
    """SQL for a number's block: first 7 of the last 11 characters, first L-4 when shorter."""
    return (f"(CASE WHEN length({x}) >= 11 THEN substr({x}, length({x}) - 10, 7) "
            f"ELSE substr({x}, 1, greatest(length({x}) - 4, 0)) END)")


def _hour(ms: str) -> str:
    return f"strftime(make_timestamp(ceil({ms} / 1000.0)::BIGINT * 1000000), '%Y-%m-%d-%H')"


_HOME_ROWS = f"""
WITH r AS (
  SELECT 2 AS type, c.calling_number, c.called_number AS other FROM calls c JOIN home_index h
    ON h.section = {_sec('c.calling_number')}
  UNION ALL
  SELECT 1, c.calling_number, c.calling_number FROM calls c JOIN home_index h ON h.section = {_sec('c.called_number')}
), j AS (
  SELECT p.province AS code, r.calling_number AS phone, r.type FROM r JOIN phone_index p ON p.section = {_sec('r.other')}
)
"""

PROVINCE_CALL_COUNTS_SQL = _HOME_ROWS + """
SELECT code, phone, type::INTEGER AS type, count(*)::BIGINT AS number, '2026-03-15 01:30:00' AS create_time
FROM j GROUP BY code, phone, type
"""

PROVINCE_CALL_TOP_K_SQL = _HOME_ROWS + """
SELECT code, phone, type, number, create_time FROM (
  SELECT code, phone, type::INTEGER AS type, count(*)::BIGINT AS number, '2026-03-15 01:30:00' AS create_time,
         row_number() OVER (PARTITION BY code, type ORDER BY count(*) DESC, phone NULLS FIRST) AS rk
  FROM j GROUP BY code, phone, type
) WHERE rk <= 50
"""

PROVINCE_DIRECTION_TOTALS_SQL = _HOME_ROWS + """
SELECT code, type::INTEGER AS type, count(*)::BIGINT AS calls, count(DISTINCT phone)::BIGINT AS callers
FROM j GROUP BY code, type
"""

HOME_CITY_CALL_VOLUME_SQL = f"""
WITH r AS (
  SELECT h.city, 2 AS type, c.answerdur FROM calls c JOIN home_index h ON h.section = {_sec('c.calling_number')}
  UNION ALL
  SELECT h.city, 1, c.answerdur FROM calls c JOIN home_index h ON h.section = {_sec('c.called_number')}
)
SELECT city, type::INTEGER AS type, count(*)::BIGINT AS calls,
       sum(CASE WHEN answerdur > 0 THEN 1 ELSE 0 END)::BIGINT AS answered,
       sum(CASE WHEN answerdur > 0 THEN answerdur ELSE 0 END)::BIGINT AS talk_ms
FROM r GROUP BY city, type
"""

_BOTH_ENDS = f"""
WITH j AS (
  SELECT c.*, a.province AS calling_province, a.city AS calling_city, a.operator AS calling_operator,
         b.province AS called_province, b.city AS called_city, b.operator AS called_operator
  FROM calls c JOIN phone_index a ON a.section = {_sec('c.calling_number')}
               JOIN phone_index b ON b.section = {_sec('c.called_number')}
)
"""

CALLS_WITH_PLACES_SQL = _BOTH_ENDS + "SELECT * FROM j"

PROVINCE_PAIR_TRAFFIC_SQL = _BOTH_ENDS + """
SELECT calling_province, called_province, count(*)::BIGINT AS calls, sum(answerdur)::BIGINT AS total_answerdur
FROM j GROUP BY calling_province, called_province
"""

OPERATOR_PAIR_TRAFFIC_SQL = _BOTH_ENDS + """
SELECT calling_operator, called_operator, count(*)::BIGINT AS calls,
       sum(CASE WHEN answerdur > 0 THEN 1 ELSE 0 END)::BIGINT AS answered, sum(answerdur)::BIGINT AS total_answerdur
FROM j GROUP BY calling_operator, called_operator
"""

_CALLER_END = f"""
WITH j AS (SELECT c.*, p.province, p.operator FROM calls c JOIN phone_index p ON p.section = {_sec('c.calling_number')})
"""

DURATION_BUCKETS_BY_PROVINCE_SQL = _CALLER_END + """
SELECT province, count(*)::BIGINT AS calls,
  sum(CASE WHEN answerdur IS NULL THEN 1 ELSE 0 END)::BIGINT AS unanswered,
  sum(CASE WHEN ceil(answerdur / 1000.0) <= 60 THEN 1 ELSE 0 END)::BIGINT AS upto_60,
  sum(CASE WHEN ceil(answerdur / 1000.0) > 60 AND ceil(answerdur / 1000.0) <= 300 THEN 1 ELSE 0 END)::BIGINT
    AS upto_300,
  sum(CASE WHEN ceil(answerdur / 1000.0) > 300 THEN 1 ELSE 0 END)::BIGINT AS over_300
FROM j GROUP BY province
"""

ANSWER_RATE_BY_OPERATOR_SQL = _CALLER_END + """
SELECT operator, count(*)::BIGINT AS calls, sum(CASE WHEN answerdur > 0 THEN 1 ELSE 0 END)::BIGINT AS answered,
       sum(CASE WHEN answerdur > 0 THEN 1 ELSE 0 END) / count(*)::DOUBLE AS answer_rate
FROM j GROUP BY operator
"""

CALL_VOLUME_BY_HOUR_SQL = f"""
SELECT {_hour('btime')} AS time_stamp, count(*)::BIGINT AS calls,
       sum(CASE WHEN answerdur > 0 THEN 1 ELSE 0 END)::BIGINT AS answered, sum(answerdur)::BIGINT AS total_answerdur
FROM calls GROUP BY 1
"""

NUMBER_CALL_DEGREES_SQL = """
WITH o AS (SELECT calling_number AS number, count(*) AS out_count FROM calls
           WHERE calling_number IS NOT NULL GROUP BY 1),
i AS (SELECT called_number AS number, count(*) AS in_count FROM calls GROUP BY 1)
SELECT o.number, o.out_count::BIGINT AS out_count, coalesce(i.in_count, 0)::BIGINT AS in_count,
       ceil(greatest(coalesce(i.in_count, 0), 1) / o.out_count::DOUBLE)::BIGINT AS in_div_out,
       (o.out_count + greatest(coalesce(i.in_count, 0), 1))::BIGINT AS day_count
FROM o LEFT JOIN i ON o.number = i.number
"""

INTERNATIONAL_CALLS_SQL = """
SELECT * FROM calls WHERE starts_with(calling_number, '00') OR starts_with(called_number, '00')
"""

DIAL_CODE_CALL_COUNTS_SQL = """
WITH e AS (
  SELECT calling_number AS e, answerdur FROM calls WHERE starts_with(calling_number, '00')
  UNION ALL
  SELECT called_number, answerdur FROM calls WHERE starts_with(called_number, '00')
), m AS (
  SELECT d.code, e.answerdur FROM e JOIN dial_codes d
    ON d.code = substr(e.e, 3, 1) OR d.code = substr(e.e, 3, 2) OR d.code = substr(e.e, 3, 3)
    OR d.code = substr(e.e, 3, 4)
)
SELECT code, count(*)::BIGINT AS matches, sum(answerdur)::BIGINT AS total_answerdur FROM m GROUP BY code
"""

TOP_CALLERS_SQL = """
SELECT calling_number, count(*)::BIGINT AS call_count FROM calls WHERE calling_number IS NOT NULL
GROUP BY 1 ORDER BY call_count DESC, calling_number LIMIT 100
"""

CALLS_DEDUP_SQL = """
SELECT calling_number, called_number, btime, answerdur, count(*)::BIGINT AS copies FROM calls GROUP BY ALL
"""

CALL_RECORD_QUALITY_SQL = f"""
SELECT count(*)::BIGINT AS rows,
  sum(CASE WHEN calling_number IS NULL OR calling_number = '' THEN 1 ELSE 0 END)::BIGINT AS missing_calling,
  sum(CASE WHEN called_number IS NULL OR called_number = '' THEN 1 ELSE 0 END)::BIGINT AS missing_called,
  sum(CASE WHEN btime IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_btime,
  sum(CASE WHEN answerdur < 0 THEN 1 ELSE 0 END)::BIGINT AS negative_answerdur,
  sum(CASE WHEN calling_number = called_number THEN 1 ELSE 0 END)::BIGINT AS self_calls,
  sum(CASE WHEN {_sec('calling_number')} IN (SELECT section FROM phone_index WHERE section IS NOT NULL)
      THEN 0 ELSE 1 END)::BIGINT AS unindexed_calling,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM calls)))::BIGINT AS repeated_rows
FROM calls
"""

UNINDEXED_SECTIONS_SQL = """
WITH s AS (
  SELECT substr(calling_number, length(calling_number) - 10, 7) AS section, 1 AS c, 0 AS d FROM calls
  WHERE length(calling_number) >= 11
  UNION ALL
  SELECT substr(called_number, length(called_number) - 10, 7), 0, 1 FROM calls WHERE length(called_number) >= 11
)
SELECT section, sum(c)::BIGINT AS as_caller, sum(d)::BIGINT AS as_callee FROM s
WHERE section NOT IN (SELECT section FROM phone_index WHERE section IS NOT NULL) GROUP BY section
"""

PHONE_INDEX_CONFLICTS_SQL = """
SELECT section, count(*)::BIGINT AS index_rows, count(DISTINCT [province, city, operator])::BIGINT AS distinct_entries
FROM phone_index GROUP BY section HAVING count(*) > 1
"""

HOME_INDEX_CONSISTENCY_SQL = """
WITH h AS (SELECT DISTINCT section FROM home_index), p AS (SELECT DISTINCT section FROM phone_index),
ph AS (SELECT DISTINCT section FROM phone_index WHERE province = '河南')
SELECT section, 'not_in_phone_index' AS issue FROM h WHERE section NOT IN (SELECT section FROM p WHERE section IS NOT NULL)
  AND section IS NOT NULL
UNION ALL
SELECT section, 'other_province' FROM h WHERE section IN (SELECT section FROM p)
  AND section NOT IN (SELECT section FROM ph WHERE section IS NOT NULL)
UNION ALL
SELECT section, 'missing_from_home_index' FROM ph WHERE section NOT IN (SELECT section FROM h WHERE section IS NOT NULL)
"""

CALLS_VALIDATED_LOAD_SQL = """
SELECT * FROM calls
WHERE NOT (calling_number IS NULL OR trim(calling_number, ' ' || chr(9) || chr(10) || chr(13)) = '')
  AND NOT (called_number IS NULL OR trim(called_number, ' ' || chr(9) || chr(10) || chr(13)) = '')
  AND btime IS NOT NULL AND (answerdur IS NULL OR answerdur >= 0)
"""

FRAUD_NUMBER_ACTIVITY_SQL = """
WITH f AS (SELECT DISTINCT phonenum FROM fraud_numbers),
m AS (
  SELECT f.phonenum, c.* FROM f JOIN calls c ON right(c.calling_number, 11) = f.phonenum
                                            OR right(c.called_number, 11) = f.phonenum
)
SELECT f.phonenum, count(m.phonenum)::BIGINT AS call_count,
  sum(CASE WHEN right(m.calling_number, 11) = m.phonenum THEN 1 ELSE 0 END)::BIGINT AS calls_out,
  sum(CASE WHEN right(m.called_number, 11) = m.phonenum THEN 1 ELSE 0 END)::BIGINT AS calls_in,
  min(m.btime) AS first_btime, max(m.btime) AS last_btime, sum(m.answerdur)::BIGINT AS total_answerdur
FROM f LEFT JOIN m ON f.phonenum = m.phonenum GROUP BY f.phonenum
"""

CALLS_WITHOUT_LISTED_PARTIES_SQL = """
SELECT DISTINCT * FROM calls
WHERE (calling_number IS NULL OR calling_number NOT IN (SELECT phonenum FROM fraud_numbers WHERE phonenum IS NOT NULL))
  AND (called_number IS NULL OR called_number NOT IN (SELECT phonenum FROM fraud_numbers WHERE phonenum IS NOT NULL))
"""

FRAUD_CONTACT_TOP_CALLERS_SQL = """
WITH t AS (
  SELECT calling_number, count(*) AS call_count FROM calls WHERE calling_number IS NOT NULL
  GROUP BY 1 ORDER BY call_count DESC, calling_number LIMIT 100
), c AS (
  SELECT t.calling_number,
    (SELECT count(*) FROM calls k JOIN fraud_numbers f ON k.called_number = f.phonenum
      WHERE k.calling_number = t.calling_number)
    + (SELECT count(*) FROM calls k JOIN fraud_numbers f ON k.calling_number = f.phonenum
      WHERE k.called_number = t.calling_number) AS contact_count
  FROM t
)
SELECT t.calling_number, t.call_count::BIGINT AS call_count, c.contact_count::BIGINT AS contact_count
FROM t JOIN c USING (calling_number)
ORDER BY contact_count DESC, call_count DESC, calling_number LIMIT 20
"""

FRAUD_LIST_QUALITY_SQL = """
WITH c AS (SELECT phonenum, count(*)::BIGINT AS copies FROM fraud_numbers GROUP BY phonenum),
f AS (
  SELECT *, CASE WHEN regexp_full_match(phonenum, '[0-9]{11}') THEN 'plain'
                 WHEN regexp_full_match(trim(phonenum, ' ' || chr(9) || chr(10) || chr(13)), '[0-9]{11}') THEN 'padded'
                 WHEN regexp_full_match(phonenum, '86[0-9]{11}') THEN 'prefixed' ELSE 'other' END AS form
  FROM c
)
SELECT phonenum, copies, form,
       CASE WHEN form <> 'other' THEN right(trim(phonenum, ' ' || chr(9) || chr(10) || chr(13)), 11) END AS digits
FROM f WHERE form <> 'plain' OR copies > 1
"""
