"""Hourly whitelist filter of proxied requests and the reports built on the same matching.

A request is *whitelisted* when its host's two- or three-label suffix key equals a
whitelist entry exactly (see :func:`sluice.functions.hosts.suffix_key`). The job emits,
for one hourly slot, every distinct request line that no whitelisted request produced.

The whitelist is a fixed-size list and is broadcast; every log row is flagged map-side
with two hash lookups, so the only shuffle is the final grouping by output line.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.hosts import normalized_entry, normalized_host, request_line, strip_port, suffix_key
from sluice.functions.slots import relative_slot, slot_folder
from sluice.operators.joins import small_side
from sluice.operators.ranking import top_k_per_group
from sluice.sources.sinks import exclusive_run, slot_path, write_text_lines


def slot_rows(http_log: DataFrame, date: str, hour: str | None = None) -> DataFrame:
    """Rows of one day or one hourly slot; equality on the bare slot columns prunes partitions."""
    cond = F.col("date") == F.lit(date)
    if hour is not None:
        cond = cond & (F.col("hour") == F.lit(hour))
    return http_log.where(cond)


def _entries(domains: DataFrame, name: str) -> DataFrame:
    return small_side(domains.select(F.col("domain").alias(name)).where(F.col(name).isNotNull()).distinct())


def with_suffix_keys(df: DataFrame) -> DataFrame:
    """Append ``key_2`` and ``key_3``, the whitelist keys of each row's host."""
    return df.withColumns({"key_2": suffix_key("host", 2), "key_3": suffix_key("host", 3)})


def flag_whitelisted(df: DataFrame, domains: DataFrame, flag: str = "whitelisted") -> DataFrame:
    """Append boolean ``flag``: the row's 2- or 3-label key equals a whitelist entry exactly.

    Two broadcast left joins against the distinct entries; neither can multiply rows.
    """
    keyed = with_suffix_keys(df)
    keyed = keyed.join(_entries(domains, "_d2"), F.col("key_2") == F.col("_d2"), "left")
    keyed = keyed.join(_entries(domains, "_d3"), F.col("key_3") == F.col("_d3"), "left")
    return (keyed.withColumn(flag, F.col("_d2").isNotNull() | F.col("_d3").isNotNull())
            .drop("_d2", "_d3", "key_2", "key_3"))


def host_suffixes(host) -> "F.Column":
    """Every label-boundary suffix of the lower-cased, port-free host (the host itself included)."""
    labels = F.split(normalized_host(host), r"\.", -1)
    n = F.size(labels)
    return F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(labels, i, n - i + 1), "."))


def flag_whitelisted_normalized(df: DataFrame, domains: DataFrame, keys: list[str],
                                flag: str = "whitelisted") -> DataFrame:
    """Case-insensitive, port-free matching at any depth, aggregated to one flag per ``keys`` group.

    Entries are lower-cased with one leading dot removed (empty entries ignored); a host
    matches when it equals an entry or ends with ``.`` + entry, i.e. when one of its
    label-boundary suffixes equals the entry, which is an equi-join on the exploded suffixes.
    """
    entries = small_side(domains.select(normalized_entry("domain").alias("_entry"))
                         .where(F.col("_entry").isNotNull() & (F.col("_entry") != "")).distinct())
    exploded = df.select(*keys, F.explode_outer(host_suffixes("host")).alias("_suffix"))
    matched = exploded.join(entries, F.col("_suffix") == F.col("_entry"), "left")
    return matched.groupBy(*keys).agg(F.max(F.col("_entry").isNotNull()).alias(flag))


def kept_lines(flagged: DataFrame, keys: list[str], flag: str = "whitelisted") -> DataFrame:
    """Distinct ``keys`` groups never produced by a flagged row (NULL keys compare equal)."""
    return flagged.groupBy(*keys).agg(F.max(flag).alias("_any")).where(~F.col("_any")).drop("_any")


def url_whitelist_filter(http_log: DataFrame, domains: DataFrame, date: str | None = None,
                         hour: str | None = None, normalize: bool = False) -> DataFrame:
    """Distinct request lines of a slot that no whitelisted request produced.

    A line is ``dstip TAB host TAB http://host+url`` (NULL when a part is NULL). With
    ``date``/``hour`` unset, every slot is processed and ``date, hour`` lead the output.
    ``normalize=True`` switches to case-insensitive, port-free matching at any depth.
    """
    rows = http_log if date is None else slot_rows(http_log, date, hour)
    slot_keys = ["date", "hour"] if date is None else []
    rows = rows.withColumn("url", request_line("dstip", "host", "url"))
    keys = slot_keys + ["url"]
    if normalize:
        flagged = flag_whitelisted_normalized(rows, domains, keys)
    else:
        flagged = flag_whitelisted(rows.select(*keys, "host"), domains)
    return kept_lines(flagged, keys)


def url_whitelist_audit(http_log: DataFrame, domains: DataFrame, date: str, hour: str) -> DataFrame:
    """Which entry removed which line: distinct ``(url, domain, depth)`` with key_depth = domain."""
    rows = with_suffix_keys(slot_rows(http_log, date, hour)).select(
        request_line("dstip", "host", "url").alias("url"),
        F.inline(F.array(F.struct(F.lit(2).alias("depth"), F.col("key_2").alias("key")),
                         F.struct(F.lit(3).alias("depth"), F.col("key_3").alias("key")))))
    entries = _entries(domains, "domain")
    return (rows.join(entries, F.col("key") == F.col("domain"), "inner")
            .select("url", "domain", "depth").distinct())


def run_url_whitelist(http_log: DataFrame, domains: DataFrame, output_root: str, date: str, hour: str,
                      normalize: bool = False, single_file: bool = True) -> DataFrame:
    """Compute one slot and replace its folder ``output_root/yyyyMMdd-HH`` with one text file.

    A run of the same slot still going in this application is cancelled first.
    Returns the computed lines (the NULL line, if any, is returned but never written).
    ``single_file=False`` writes one part file per task instead, for slots too large for
    one writer.
    """
    result = url_whitelist_filter(http_log, domains, date, hour, normalize)
    spark = result.sparkSession
    with exclusive_run(spark, f"url-whitelist-{date}-{hour}"):
        write_text_lines(result, slot_path(output_root, slot_folder(date, hour)), single_file=single_file)
    return result


def run_url_whitelist_for_time(http_log: DataFrame, domains: DataFrame, output_root: str,
                               as_of: datetime | str, lag_hours: int = 2) -> DataFrame:
    """Scheduled entry point: filter the slot ``lag_hours`` before ``as_of`` (one shifted instant)."""
    date, hour = relative_slot(as_of, hours=lag_hours)
    return run_url_whitelist(http_log, domains, output_root, date, hour)


def read_slot_lines(spark: SparkSession, output_root: str, date: str, hour: str) -> DataFrame:
    """Lines written for one slot, one row per line."""
    return spark.read.text(slot_path(output_root, slot_folder(date, hour))).withColumnRenamed("value", "url")


def top_non_whitelisted_hosts_per_day(http_log: DataFrame, domains: DataFrame, k: int = 20) -> DataFrame:
    """Per date, the ``k`` hosts with most requests not covered by the whitelist."""
    rows = flag_whitelisted(http_log.select("date", "host").where(F.col("host").isNotNull()), domains)
    counts = rows.where(~F.col("whitelisted")).groupBy("date", "host").agg(F.count(F.lit(1)).alias("requests"))
    ranked = top_k_per_group(counts, ["date"], [F.col("requests").desc(), F.col("host").asc()], k, "rank")
    return ranked.select("date", F.col("rank").cast("int"), "host", "requests")


def whitelist_coverage_by_slot(http_log: DataFrame, domains: DataFrame) -> DataFrame:
    """Per slot, distinct request lines, how many the filter keeps and how many it removes."""
    rows = http_log.select("date", "hour", "host", request_line("dstip", "host", "url").alias("line"))
    per_line = (flag_whitelisted(rows, domains).groupBy("date", "hour", "line")
                .agg(F.max("whitelisted").alias("w")))
    return (per_line.groupBy("date", "hour")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("w")).alias("kept"))
            .withColumn("removed", F.col("lines") - F.col("kept")))


def whitelist_hits_by_domain(http_log: DataFrame, domains: DataFrame) -> DataFrame:
    """Requests and distinct requests covered by each whitelist entry (zeros when none)."""
    keyed = with_suffix_keys(http_log.select("dstip", "host", "url"))
    exploded = keyed.select("dstip", "host", "url",
                            F.explode(F.array_distinct(F.array("key_2", "key_3"))).alias("key"))
    entries = _entries(domains, "domain")
    hits = exploded.join(entries, F.col("key") == F.col("domain"), "inner")
    per_request = hits.groupBy("domain", "dstip", "host", "url").agg(F.count(F.lit(1)).alias("n"))
    per_domain = per_request.groupBy("domain").agg(F.sum("n").alias("rows"),
                                                   F.count(F.lit(1)).alias("distinct_requests"))
    all_entries = domains.select("domain").where(F.col("domain").isNotNull()).distinct()
    return (all_entries.join(per_domain, "domain", "left")
            .select("domain", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("distinct_requests", F.lit(0)).cast("long").alias("distinct_requests")))


def host_suffix_keys(http_log: DataFrame) -> DataFrame:
    """Each distinct host with its port-free name, label count and the two whitelist keys."""
    hosts = http_log.select("host").where(F.col("host").isNotNull()).distinct()
    return hosts.select("host", strip_port("host").alias("host_name"),
                        F.size(F.split("host", r"\.", -1)).cast("int").alias("labels"),
                        suffix_key("host", 2).alias("key_2"), suffix_key("host", 3).alias("key_3"))


def domain_list_quality(domains: DataFrame) -> DataFrame:
    """Whitelist entries that are repeated or cannot match under the job's rules, with issue codes."""
    d = F.col("domain")
    bare = F.when(d.startswith("."), F.substring(d, 2, 1 << 30)).otherwise(d)
    labels = F.size(F.split(bare, r"\.", -1))
    counted = domains.groupBy("domain").agg(F.count(F.lit(1)).alias("copies"))
    checks = [
        ("repeated", F.col("copies") > 1), ("empty", d == ""), ("blank", d.rlike(r"^\s|\s$")),
        ("upper", d != F.lower(d)), ("wildcard", d.contains("*")),
        ("too_short", labels < 2), ("too_deep", labels > 3),
    ]
    issues = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks])))
    return counted.select("domain", "copies", issues.alias("issues")).where(F.size("issues") > 0)


def run_url_whitelist_backfill(http_log: DataFrame, domains: DataFrame, output_root: str) -> DataFrame:
    """Filter every hourly slot of the log and write one folder ``yyyyMMdd-HH`` per slot.

    All slots are computed and written by one job; each slot folder is replaced on its own.
    """
    from sluice.sources.sinks import write_folders

    result = url_whitelist_filter(http_log, domains)
    lines = result.where(F.col("url").isNotNull()).select("date", "hour", F.col("url").alias("value"))
    write_folders(lines, output_root, ["date", "hour"], "text")
    return result


def publish_slot_results(spark: SparkSession, results_root: str, publish_root: str) -> DataFrame:
    """Hand every written slot to a downstream consumer.

    The lines of all slot folders under ``results_root`` are copied, in one job, to
    ``publish_root/lines/slot=yyyyMMdd-HH``, and a JSON manifest with each slot's line count
    and location is written to ``publish_root/manifest`` last, so a consumer that waits for
    the manifest never sees a half-copied slot. Returns the manifest.
    """
    lines = spark.read.text(f"{results_root.rstrip('/')}/*").withColumn(
        "slot", F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{8}-[0-9]{2})/[^/]*$", 1))
    lines.write.mode("overwrite").partitionBy("slot").text(f"{publish_root}/lines")
    published = spark.read.text(f"{publish_root}/lines")
    manifest = published.groupBy("slot").agg(F.count(F.lit(1)).alias("lines")).withColumn(
        "path", F.concat(F.lit(f"{publish_root}/lines/slot="), F.col("slot")))
    manifest.repartition(1).write.mode("overwrite").json(f"{publish_root}/manifest")
    return spark.read.schema("slot string, lines long, path string").json(f"{publish_root}/manifest")


# Reference SQL (DuckDB) stating the results in plain form, used by the tests.

_KEYS_SQL = """
WITH k AS (
  SELECT *, string_split(host, '.') AS lab,
         CASE WHEN strpos(host, ':') > 0 THEN substr(host, 1, strpos(host, ':') - 1) ELSE host END AS hn
  FROM http_log
), keyed AS (
  SELECT *,
    CASE WHEN len(lab) >= 2 THEN right(hn, length(lab[len(lab)]) + length(lab[len(lab) - 1]) + 2) END AS key_2,
    CASE WHEN len(lab) >= 3 THEN right(hn, length(lab[len(lab)]) + length(lab[len(lab) - 1])
                                          + length(lab[len(lab) - 2]) + 3) END AS key_3,
    dstip || chr(9) || host || chr(9) || 'http://' || host || url AS line
  FROM k
)
"""

URL_WHITELIST_FILTER_SQL = _KEYS_SQL + """
SELECT line AS url FROM keyed WHERE date = '20260309' AND hour = '14'
EXCEPT
SELECT line FROM keyed WHERE date = '20260309' AND hour = '14'
  AND (key_2 IN (SELECT domain FROM domains WHERE domain IS NOT NULL)
       OR key_3 IN (SELECT domain FROM domains WHERE domain IS NOT NULL))
"""

URL_WHITELIST_FOR_TIME_SQL = URL_WHITELIST_FILTER_SQL.replace("'14'", "'23'")

URL_WHITELIST_BACKFILL_SQL = _KEYS_SQL + """
SELECT date, hour, line AS url FROM keyed
EXCEPT
SELECT date, hour, line FROM keyed
WHERE key_2 IN (SELECT domain FROM domains WHERE domain IS NOT NULL)
   OR key_3 IN (SELECT domain FROM domains WHERE domain IS NOT NULL)
"""

URL_WHITELIST_AUDIT_SQL = _KEYS_SQL + """
SELECT DISTINCT line AS url, domain, 2 AS depth FROM keyed JOIN domains ON key_2 = domain
WHERE date = '20260309' AND hour = '14'
UNION
SELECT DISTINCT line, domain, 3 FROM keyed JOIN domains ON key_3 = domain
WHERE date = '20260309' AND hour = '14'
"""

URL_WHITELIST_FILTER_NORMALIZED_SQL = """
WITH e AS (
  SELECT DISTINCT CASE WHEN starts_with(lower(domain), '.') THEN substr(lower(domain), 2) ELSE lower(domain) END AS entry
  FROM domains
), s AS (
  SELECT *, lower(CASE WHEN strpos(host, ':') > 0 THEN substr(host, 1, strpos(host, ':') - 1) ELSE host END) AS hn,
         dstip || chr(9) || host || chr(9) || 'http://' || host || url AS line
  FROM http_log WHERE date = '20260309' AND hour = '14'
)
SELECT line AS url FROM s
EXCEPT
SELECT line FROM s JOIN e ON e.entry <> '' AND (s.hn = e.entry OR ends_with(s.hn, '.' || e.entry))
"""

WHITELIST_COVERAGE_BY_SLOT_SQL = _KEYS_SQL + """
, lines AS (SELECT DISTINCT date, hour, line FROM keyed),
removed AS (
  SELECT DISTINCT date, hour, line FROM keyed
  WHERE key_2 IN (SELECT domain FROM domains WHERE domain IS NOT NULL)
     OR key_3 IN (SELECT domain FROM domains WHERE domain IS NOT NULL)
)
SELECT l.date, l.hour, count(*)::BIGINT AS lines,
       sum(CASE WHEN r.hour IS NULL THEN 1 ELSE 0 END)::BIGINT AS kept,
       sum(CASE WHEN r.hour IS NULL THEN 0 ELSE 1 END)::BIGINT AS removed
FROM lines l LEFT JOIN removed r
  ON l.date = r.date AND l.hour = r.hour AND l.line IS NOT DISTINCT FROM r.line
GROUP BY l.date, l.hour
"""

WHITELIST_HITS_BY_DOMAIN_SQL = _KEYS_SQL + """
, d AS (SELECT DISTINCT domain FROM domains WHERE domain IS NOT NULL)
SELECT d.domain, count(keyed.host)::BIGINT AS rows,
       count(DISTINCT CASE WHEN keyed.host IS NOT NULL THEN [keyed.dstip, keyed.host, keyed.url] END)::BIGINT
         AS distinct_requests
FROM d LEFT JOIN keyed ON keyed.key_2 = d.domain OR keyed.key_3 = d.domain
GROUP BY d.domain
"""

TOP_NON_WHITELISTED_HOSTS_PER_DAY_SQL = _KEYS_SQL + """
, c AS (
  SELECT date, host, count(*)::BIGINT AS requests FROM keyed
  WHERE host IS NOT NULL
    AND NOT coalesce(key_2 IN (SELECT domain FROM domains WHERE domain IS NOT NULL), false)
    AND NOT coalesce(key_3 IN (SELECT domain FROM domains WHERE domain IS NOT NULL), false)
  GROUP BY date, host
)
SELECT date, rank::INTEGER AS rank, host, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY requests DESC, host) AS rank FROM c
) WHERE rank <= 20
"""

HOST_SUFFIX_KEYS_SQL = _KEYS_SQL + """
SELECT DISTINCT host, hn AS host_name, len(lab)::INTEGER AS labels, key_2, key_3 FROM keyed WHERE host IS NOT NULL
"""

DOMAIN_LIST_QUALITY_SQL = """
WITH c AS (
  SELECT domain, count(*)::BIGINT AS copies,
         CASE WHEN starts_with(domain, '.') THEN substr(domain, 2) ELSE domain END AS bare
  FROM domains GROUP BY domain
), i AS (
  SELECT domain, copies, list_sort(list_filter([
    CASE WHEN copies > 1 THEN 'repeated' END,
    CASE WHEN domain = '' THEN 'empty' END,
    CASE WHEN regexp_matches(domain, '^\\s|\\s$') THEN 'blank' END,
    CASE WHEN domain <> lower(domain) THEN 'upper' END,
    CASE WHEN strpos(domain, '*') > 0 THEN 'wildcard' END,
    CASE WHEN len(string_split(bare, '.')) < 2 THEN 'too_short' END,
    CASE WHEN len(string_split(bare, '.')) > 3 THEN 'too_deep' END], lambda x: x IS NOT NULL)) AS issues
  FROM c
)
SELECT * FROM i WHERE len(issues) > 0
"""
