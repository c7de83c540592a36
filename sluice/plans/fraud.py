"""Rule-based detection of likely fraud callers and the hourly profile of known fraud numbers.

Detection counts, for every calling number, the calls it makes and receives. A call is
counted once per index row matching its caller's block plus once per row matching its
callee's block, so each call carries a weight and one scan of the call table feeds a
single grouped sum (partial aggregation before the shuffle absorbs the busiest callers).
The thresholds table has no join key and is applied after aggregation, when there is one
row per number, as a broadcast nested-loop semi join against its handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.numbers import ceil_seconds, number_section, number_tail, utc_day_label, utc_hour_label
from sluice.operators.aggregates import in_out_degree, ratio_and_total
from sluice.operators.joins import either_key_join, small_side, threshold_semi_join
from sluice.operators.ranking import top_n
from sluice.plans.calls import index_weights

CANDIDATE_COLUMNS = ["sus_swindle_num", "phone_location", "phone_provider", "inDivOut", "day_count", "find_time"]


def call_weights(calls: DataFrame, phone_index: DataFrame) -> DataFrame:
    """Calls with ``m``: matching index rows of the caller's block plus those of the callee's."""
    w = index_weights(phone_index, [], "i_")
    out = calls
    for end in ("calling", "called"):
        ww = w.select(F.col("i_section").alias(f"{end}_s"), F.col("i_rows").alias(f"{end}_m"))
        out = out.join(ww, number_section(f"{end}_number") == F.col(f"{end}_s"), "left")
    m = F.coalesce(F.col("calling_m"), F.lit(0)) + F.coalesce(F.col("called_m"), F.lit(0))
    return out.withColumn("m", m).drop("calling_s", "called_s", "calling_m", "called_m").where(F.col("m") > 0)


def rule_passes(df: DataFrame, rules: DataFrame) -> Column:
    """Some rule allows the number's ratio and volume (a NULL on either side never passes)."""
    return ((df["inDivOut"] <= F.ceil(rules["in_dive_out"] / F.lit(100)))
            & (df["day_count"] >= rules["day_count"]))


def flag_candidates(calls: DataFrame, phone_index: DataFrame, fraud_rules: DataFrame,
                    fraud_numbers: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Numbers whose weighted in/out counts pass a rule, located through the index, minus listed ones.

    ``group`` adds keys (such as the calendar day) that split the counts. Returns
    ``*group, sus_swindle_num, phone_location, phone_provider, inDivOut, day_count``, distinct.
    """
    group = list(group or [])
    weighted = call_weights(calls, phone_index)
    deg = in_out_degree(weighted, "calling_number", "called_number", weight="m", group=group)
    return candidates_from_degrees(deg, phone_index, fraud_rules, fraud_numbers, group)


def weighted_degrees(calls: DataFrame, phone_index: DataFrame, group: list[str]) -> DataFrame:
    """Weighted out/in counts per (group, number), pure targets included, for merging later."""
    return in_out_degree(call_weights(calls, phone_index), "calling_number", "called_number", weight="m",
                         group=group, sources_only=False)


def candidates_from_degrees(deg: DataFrame, phone_index: DataFrame, fraud_rules: DataFrame,
                            fraud_numbers: DataFrame, group: list[str]) -> DataFrame:
    """Apply the rules, the index lookup and the list exclusion to ``node, out_count, in_count``."""
    deg = deg.where(F.col("out_count") > 0)
    ratio, total = ratio_and_total("out_count", "in_count")
    deg = deg.select(*group, F.col("node").alias("sus_swindle_num"), ratio.alias("inDivOut"),
                     total.alias("day_count"))
    passed = threshold_semi_join(deg, fraud_rules, rule_passes)
    places = small_side(phone_index.select(F.col("section").alias("_s"), F.col("city").alias("phone_location"),
                                           F.col("operator").alias("phone_provider")))
    located = passed.join(places, number_section("sus_swindle_num") == F.col("_s"), "inner").drop("_s")
    listed = small_side(fraud_numbers.select(F.col("phonenum").alias("_p")).where(F.col("_p").isNotNull()).distinct())
    unlisted = located.join(listed, F.col("sus_swindle_num") == F.col("_p"), "left_anti")
    return unlisted.select(*group, "sus_swindle_num", "phone_location", "phone_provider",
                           "inDivOut", "day_count").distinct()


def fraud_candidates(calls: DataFrame, phone_index: DataFrame, fraud_rules: DataFrame,
                     fraud_numbers: DataFrame, find_time: str) -> DataFrame:
    """Likely fraud callers over the given calls, stamped with ``find_time`` (``yyyyMMdd``)."""
    return (flag_candidates(calls, phone_index, fraud_rules, fraud_numbers)
            .withColumn("find_time", F.lit(find_time)).select(*CANDIDATE_COLUMNS))


def fraud_candidates_daily(calls: DataFrame, phone_index: DataFrame, fraud_rules: DataFrame,
                           fraud_numbers: DataFrame) -> DataFrame:
    """The detection rules applied to each UTC calendar day of calls separately."""
    dated = calls.where(F.col("btime").isNotNull()).withColumn("find_time", utc_day_label("btime"))
    return flag_candidates(dated, phone_index, fraud_rules, fraud_numbers, group=["find_time"]) \
        .select(*CANDIDATE_COLUMNS)


def candidate_preview(candidates: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` candidates by volume, then number, location and provider (NULLs first)."""
    return top_n(candidates, [F.col("day_count").desc(), F.col("sus_swindle_num").asc_nulls_first(),
                              F.col("phone_location").asc_nulls_first(),
                              F.col("phone_provider").asc_nulls_first()], n)


def fraud_profile_rows(calls: DataFrame, phone_index: DataFrame, fraud_numbers: DataFrame,
                       home: str = "河南") -> DataFrame:
    """Weighted rows of the fraud profile before grouping.

    Each call pairs once with every list row equal to the last 11 characters of either
    end; both ends must be indexed and one of them in ``home``. ``w`` counts the
    (caller index row, callee index row) pairs with those provinces.
    """
    listed = fraud_numbers.select("phonenum").where(F.col("phonenum").isNotNull())
    pairs = either_key_join(calls, listed, [number_tail("calling_number"), number_tail("called_number")],
                            "phonenum")
    p = index_weights(phone_index, ["province"], "p_")
    for end in ("calling", "called"):
        pe = p.select(F.col("p_section").alias(f"{end}_s"), F.col("p_province").alias(f"{end}_p"),
                      F.col("p_rows").alias(f"{end}_w"))
        pairs = pairs.join(pe, number_section(f"{end}_number") == F.col(f"{end}_s"), "inner")
    h = F.lit(home)
    rows = pairs.where((F.col("calling_p") == h) | (F.col("called_p") == h))
    return rows.select(
        F.col("phonenum").alias("swindle_Num"), utc_hour_label("btime").alias("time_Stamp"),
        F.when(F.col("calling_p") == h, F.col("called_p")).otherwise(F.col("calling_p")).alias("city"),
        (F.col("calling_w") * F.col("called_w")).alias("w"), "answerdur",
        (F.col("called_p") == h).alias("in_home"), (F.col("calling_p") == h).alias("out_home"))


PROFILE_KEYS = ["swindle_Num", "time_Stamp", "city"]


def profile_measures() -> list[Column]:
    """The nine profile measures over weighted rows; all are sums, so partial results merge by sum."""
    w, d, s = F.col("w"), F.col("answerdur"), ceil_seconds("answerdur")

    def count(cond: Column) -> Column:
        return F.sum(F.when(cond, w).otherwise(0))

    return [
        F.sum(w).alias("call_city_count"), count(F.col("in_home")).alias("call_in_city_count"),
        count(F.col("out_home")).alias("call_out_city_count"), F.sum(w * d).alias("call_city_time"),
        F.sum(F.when(F.col("in_home"), w * d).otherwise(0)).alias("call_in_city_time"),
        F.sum(F.when(F.col("out_home"), w * d).otherwise(0)).alias("call_out_city_time"),
        count(s <= 60).alias("call_duration1"), count((s > 60) & (s <= 300)).alias("call_duration5"),
        count(s > 300).alias("call_duration5plus"),
    ]


def fraud_profile(calls: DataFrame, phone_index: DataFrame, fraud_numbers: DataFrame,
                  home: str = "河南") -> DataFrame:
    """Hourly traffic of known fraud numbers per counterpart province, for calls touching ``home``."""
    return fraud_profile_rows(calls, phone_index, fraud_numbers, home).groupBy(*PROFILE_KEYS).agg(*profile_measures())


def fraud_profile_daily(calls: DataFrame, phone_index: DataFrame, fraud_numbers: DataFrame,
                        home: str = "河南") -> DataFrame:
    """The fraud profile per UTC day (``yyyy-MM-dd`` of the rounded-up start) instead of per hour.

    Grouped straight from the weighted rows, so a day costs one aggregation, not a re-aggregation
    of hourly results; the measures are the same nine sums.
    """
    rows = fraud_profile_rows(calls, phone_index, fraud_numbers, home)
    return (rows.withColumn("day", F.substring("time_Stamp", 1, 10))
            .groupBy("swindle_Num", "day", "city").agg(*profile_measures()))


def fraud_candidates_history(daily: DataFrame) -> DataFrame:
    """History of flagged numbers from daily candidate lists (see :func:`merge_candidate_history`)."""
    per_day = daily.groupBy("sus_swindle_num", "find_time").agg(
        F.max_by(F.struct("inDivOut", "day_count"), F.struct("inDivOut", "day_count")).alias("v"))
    return per_day.groupBy("sus_swindle_num").agg(
        F.min("find_time").alias("first_day"), F.max("find_time").alias("last_day"),
        F.count(F.lit(1)).alias("days_flagged"),
        F.max_by(F.col("v"), F.col("find_time")).alias("last"),
    ).select("sus_swindle_num", "first_day", "last_day", "days_flagged",
             F.col("last.inDivOut").alias("in_div_out"), F.col("last.day_count").alias("day_count"))


def merge_candidate_history(history: DataFrame | None, day_list: DataFrame, day: str) -> DataFrame:
    """Merge one day's candidate list into the history: insert new numbers, update known ones.

    Days are merged in date order; a day not after the latest day already in the history
    has been merged before and leaves it unchanged, so re-merging is a no-op.
    """
    todays = (day_list.where(F.col("find_time") == F.lit(day)).groupBy("sus_swindle_num")
              .agg(F.max("inDivOut").alias("d_ratio"), F.max("day_count").alias("d_count")))
    if history is None:
        return todays.select("sus_swindle_num", F.lit(day).alias("first_day"), F.lit(day).alias("last_day"),
                             F.lit(1).cast("long").alias("days_flagged"), F.col("d_ratio").alias("in_div_out"),
                             F.col("d_count").alias("day_count"))
    latest = history.agg(F.max("last_day")).first()[0]
    if latest is not None and day <= latest:
        return history
    t = todays.withColumnRenamed("sus_swindle_num", "t_num").withColumn("_hit", F.lit(True))
    merged = history.join(t, history["sus_swindle_num"].eqNullSafe(t["t_num"]), "full_outer")
    hit = F.col("_hit").isNotNull()
    return merged.select(
        F.coalesce("sus_swindle_num", "t_num").alias("sus_swindle_num"),
        F.coalesce("first_day", F.lit(day)).alias("first_day"),
        F.when(hit, F.lit(day)).otherwise(F.col("last_day")).alias("last_day"),
        (F.coalesce("days_flagged", F.lit(0)) + F.when(hit, 1).otherwise(0)).cast("long").alias("days_flagged"),
        F.when(hit, F.col("d_ratio")).otherwise(F.col("in_div_out")).alias("in_div_out"),
        F.when(hit, F.col("d_count")).otherwise(F.col("day_count")).alias("day_count"))


def run_history_merges(spark, daily: DataFrame, history_root: str) -> DataFrame:
    """Merge the daily candidate lists into the history, day by day in date order.

    The daily lists are written once; each merge result is written as its own version
    ``history_root/merged=<day>`` and read back, so every merge starts from stored data.
    Returns the latest version.
    """
    daily.write.mode("overwrite").parquet(f"{history_root}/daily")
    stored = spark.read.parquet(f"{history_root}/daily")
    days = [r[0] for r in stored.select("find_time").distinct().orderBy("find_time").collect()]
    history = None
    for day in days:
        merged = merge_candidate_history(history, stored, day)
        merged.write.mode("overwrite").parquet(f"{history_root}/merged={day}")
        history = spark.read.parquet(f"{history_root}/merged={day}")
    if history is None:
        return merge_candidate_history(None, stored, "")
    return history


# Reference SQL (DuckDB) stating the results in plain form, used by the tests.

def _sec(x: str) -> str:
    return (f"(CASE WHEN length({x}) >= 11 THEN substr({x}, length({x}) - 10, 7) "
            f"ELSE substr({x}, 1, greatest(length({x}) - 4, 0)) END)")


def _candidates_sql(day_expr: str, find_time: str, where: str) -> str:
    return f"""
WITH c AS (SELECT *, {day_expr} AS d FROM calls WHERE {where}),
e AS (
  SELECT c.d, c.calling_number, c.called_number FROM c JOIN phone_index p ON p.section = {_sec('c.calling_number')}
  UNION ALL
  SELECT c.d, c.calling_number, c.called_number FROM c JOIN phone_index p ON p.section = {_sec('c.called_number')}
),
o AS (SELECT d, calling_number AS x, count(*) AS out_n FROM e GROUP BY d, calling_number),
i AS (SELECT d, called_number AS x, count(*) AS in_n FROM e GROUP BY d, called_number),
r AS (
  SELECT o.d, o.x, ceil(coalesce(i.in_n, 1) / o.out_n::DOUBLE)::BIGINT AS in_div_out,
         (o.out_n + coalesce(i.in_n, 1))::BIGINT AS day_count
  FROM o LEFT JOIN i ON o.d = i.d AND o.x = i.x
),
k AS (
  SELECT DISTINCT r.* FROM r, fraud_rules f
  WHERE r.in_div_out <= ceil(f.in_dive_out / 100.0) AND r.day_count >= f.day_count
)
SELECT x AS sus_swindle_num, p.city AS phone_location, p.operator AS phone_provider,
       in_div_out AS "inDivOut", day_count, {find_time} AS find_time
FROM k JOIN phone_index p ON p.section = {_sec('k.x')}
EXCEPT
SELECT x, p.city, p.operator, in_div_out, day_count, {find_time}
FROM k JOIN phone_index p ON p.section = {_sec('k.x')} JOIN fraud_numbers f ON f.phonenum = k.x
"""


FRAUD_CANDIDATES_SQL = _candidates_sql("1", "'20260316'", "true")
FRAUD_CANDIDATES_DAILY_SQL = _candidates_sql("strftime(make_timestamp(btime * 1000), '%Y%m%d')", "d",
                                             "btime IS NOT NULL")
CANDIDATE_PREVIEW_SQL = ("SELECT * FROM (" + FRAUD_CANDIDATES_SQL + ") ORDER BY day_count DESC, "
                         "sus_swindle_num NULLS FIRST, phone_location NULLS FIRST, phone_provider NULLS FIRST LIMIT 20")

FRAUD_CANDIDATES_HISTORY_SQL = """
WITH daily AS (SELECT DISTINCT sus_swindle_num, find_time, "inDivOut", day_count FROM (""" + \
    FRAUD_CANDIDATES_DAILY_SQL + """))
SELECT sus_swindle_num, min(find_time) AS first_day, max(find_time) AS last_day,
       count(DISTINCT find_time)::BIGINT AS days_flagged,
       arg_max("inDivOut", find_time) AS in_div_out, arg_max(day_count, find_time) AS day_count
FROM daily GROUP BY sus_swindle_num
"""

FRAUD_PROFILE_SQL = f"""
WITH m AS (
  SELECT f.phonenum, c.* FROM calls c JOIN fraud_numbers f
    ON right(c.calling_number, 11) = f.phonenum OR right(c.called_number, 11) = f.phonenum
), j AS (
  SELECT m.*, a.province AS cp, b.province AS dp FROM m
    JOIN phone_index a ON a.section = {_sec('m.calling_number')}
    JOIN phone_index b ON b.section = {_sec('m.called_number')}
  WHERE a.province = '河南' OR b.province = '河南'
)
SELECT phonenum AS "swindle_Num",
  strftime(make_timestamp(ceil(btime / 1000.0)::BIGINT * 1000000), '%Y-%m-%d-%H') AS "time_Stamp",
  CASE WHEN cp = '河南' THEN dp ELSE cp END AS city,
  count(*)::BIGINT AS call_city_count,
  sum(CASE WHEN dp = '河南' THEN 1 ELSE 0 END)::BIGINT AS call_in_city_count,
  sum(CASE WHEN cp = '河南' THEN 1 ELSE 0 END)::BIGINT AS call_out_city_count,
  sum(answerdur)::BIGINT AS call_city_time,
  sum(CASE WHEN dp = '河南' THEN answerdur ELSE 0 END)::BIGINT AS call_in_city_time,
  sum(CASE WHEN cp = '河南' THEN answerdur ELSE 0 END)::BIGINT AS call_out_city_time,
  sum(CASE WHEN ceil(answerdur / 1000.0) <= 60 THEN 1 ELSE 0 END)::BIGINT AS call_duration1,
  sum(CASE WHEN ceil(answerdur / 1000.0) > 60 AND ceil(answerdur / 1000.0) <= 300 THEN 1 ELSE 0 END)::BIGINT
    AS call_duration5,
  sum(CASE WHEN ceil(answerdur / 1000.0) > 300 THEN 1 ELSE 0 END)::BIGINT AS call_duration5plus
FROM j GROUP BY 1, 2, 3
"""

FRAUD_PROFILE_DAILY_SQL = """
SELECT "swindle_Num", left("time_Stamp", 10) AS day, city,
  sum(call_city_count)::BIGINT AS call_city_count, sum(call_in_city_count)::BIGINT AS call_in_city_count,
  sum(call_out_city_count)::BIGINT AS call_out_city_count, sum(call_city_time)::BIGINT AS call_city_time,
  sum(call_in_city_time)::BIGINT AS call_in_city_time, sum(call_out_city_time)::BIGINT AS call_out_city_time,
  sum(call_duration1)::BIGINT AS call_duration1, sum(call_duration5)::BIGINT AS call_duration5,
  sum(call_duration5plus)::BIGINT AS call_duration5plus
FROM (""" + FRAUD_PROFILE_SQL + """) GROUP BY 1, 2, 3
"""
