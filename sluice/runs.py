"""Ready-to-run jobs over a folder of input tables: each takes ``(spark, root)``.

``root`` holds one Parquet folder per table (``root/calls.parquet`` and so on). Run
parameters (slot, run time, home province) default to the sample run documented in the
README and can be overridden by keyword. Jobs that write files put them under
``output_root``, or under a fresh folder of the session's checkpoint folder when unset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import calls as C
from sluice.plans import classifier, fraud, network, requests, whitelist
from sluice.sources.sinks import scratch_path
from sluice.sources.tables import Tables

SLOT_DATE, SLOT_HOUR = "20260309", "14"
EXPORT_DAY = "20260309"
CALLS_AS_OF = "2026-03-16 01:30:00"
FIND_TIME = "20260316"
HOME = "河南"


def _out(spark: SparkSession, output_root: str | None, name: str) -> str:
    return output_root or scratch_path(spark, name)


# --- whitelist filter -------------------------------------------------------------------

def url_whitelist_filter(spark: SparkSession, root: str, date: str = SLOT_DATE, hour: str = SLOT_HOUR,
                         output_root: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return whitelist.run_url_whitelist(t.http_log, t.domains, _out(spark, output_root, "url-whitelist"), date, hour)


def url_whitelist_filter_normalized(spark: SparkSession, root: str, date: str = SLOT_DATE, hour: str = SLOT_HOUR,
                                    output_root: str | None = None) -> DataFrame:
    """The slot filter with case-insensitive, port-free matching of whitelist entries at any depth."""
    t = Tables(spark, root)
    return whitelist.run_url_whitelist(t.http_log, t.domains, _out(spark, output_root, "url-whitelist-normalized"),
                                       date, hour, normalize=True)


def url_whitelist_for_time(spark: SparkSession, root: str, as_of: str = "2026-03-10 01:30:00",
                           output_root: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return whitelist.run_url_whitelist_for_time(t.http_log, t.domains, _out(spark, output_root, "url-whitelist"),
                                                as_of)


def url_whitelist_backfill(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return whitelist.run_url_whitelist_backfill(t.http_log, t.domains, _out(spark, output_root, "url-whitelist"))


def url_whitelist_audit(spark: SparkSession, root: str, date: str = SLOT_DATE, hour: str = SLOT_HOUR) -> DataFrame:
    t = Tables(spark, root)
    return whitelist.url_whitelist_audit(t.http_log, t.domains, date, hour)


def whitelist_result_publish(spark: SparkSession, root: str, output_root: str | None = None,
                             publish_root: str | None = None) -> DataFrame:
    """Filter every slot, then hand all slot folders to a consumer; returns the manifest."""
    t = Tables(spark, root)
    out = _out(spark, output_root, "url-whitelist")
    whitelist.run_url_whitelist_backfill(t.http_log, t.domains, out)
    return whitelist.publish_slot_results(spark, out, publish_root or f"{out}-published")


def top_non_whitelisted_hosts_per_day(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return whitelist.top_non_whitelisted_hosts_per_day(t.http_log, t.domains)


def whitelist_coverage_by_slot(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return whitelist.whitelist_coverage_by_slot(t.http_log, t.domains)


def whitelist_hits_by_domain(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return whitelist.whitelist_hits_by_domain(t.http_log, t.domains)


def host_suffix_keys(spark: SparkSession, root: str) -> DataFrame:
    return whitelist.host_suffix_keys(Tables(spark, root).http_log)


def domain_list_quality(spark: SparkSession, root: str) -> DataFrame:
    return whitelist.domain_list_quality(Tables(spark, root).domains)


# --- listed-host export and request reports -------------------------------------------

def listed_host_requests(spark: SparkSession, root: str, day: str = EXPORT_DAY,
                         output_root: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return requests.run_listed_host_requests(t.http_log, t.listed_hosts, _out(spark, output_root, "listed-hosts"), day)


def listed_host_requests_for_time(spark: SparkSession, root: str, as_of: str = "2026-03-10 00:10:00",
                                  output_root: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return requests.run_listed_host_requests_for_time(t.http_log, t.listed_hosts,
                                                      _out(spark, output_root, "listed-hosts"), as_of)


def listed_host_requests_backfill(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return requests.run_listed_host_requests_backfill(t.http_log, t.listed_hosts,
                                                      _out(spark, output_root, "listed-hosts"))


def listed_host_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return requests.listed_host_daily_counts(t.http_log, t.listed_hosts)


def listed_host_new_paths(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return requests.listed_host_new_paths(t.http_log, t.listed_hosts)


def slot_distinct_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.slot_distinct_requests(Tables(spark, root).http_log)


def host_daily_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.host_daily_requests(Tables(spark, root).http_log)


def approx_distinct_clients_per_host(spark: SparkSession, root: str) -> DataFrame:
    return requests.approx_distinct_clients_per_host(Tables(spark, root).http_log)


def top_hosts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return requests.top_hosts_per_day(Tables(spark, root).http_log)


def top_clients_per_day(spark: SparkSession, root: str) -> DataFrame:
    return requests.top_clients_per_day(Tables(spark, root).http_log)


def hosts_per_server_ip(spark: SparkSession, root: str) -> DataFrame:
    return requests.hosts_per_server_ip(Tables(spark, root).http_log)


def http_log_quality(spark: SparkSession, root: str) -> DataFrame:
    return requests.http_log_quality(Tables(spark, root).http_log)


def http_log_slot_load(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Load the request log into a date/hour partitioned table; returns rows per written partition."""
    from sluice.sources.tables import table_path as path_of

    return requests.load_http_log_slots(spark, path_of(root, "http_log"), _out(spark, table_path, "http-log-slots"))


# --- calls: home region, places and carriers ------------------------------------------

def province_call_counts(spark: SparkSession, root: str, as_of: str = CALLS_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return C.province_call_counts(t.calls, t.home_index, t.phone_index, as_of)


def province_call_top_k(spark: SparkSession, root: str, as_of: str = CALLS_AS_OF, k: int = 50) -> DataFrame:
    t = Tables(spark, root)
    return C.province_call_top_k(t.calls, t.home_index, t.phone_index, as_of, k)


def province_direction_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.province_direction_totals(t.calls, t.home_index, t.phone_index)


def home_city_call_volume(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.home_city_call_volume(t.calls, t.home_index)


def calls_with_places(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.calls_with_places(t.calls, t.phone_index)


def province_pair_traffic(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.province_pair_traffic(t.calls, t.phone_index)


def operator_pair_traffic(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.operator_pair_traffic(t.calls, t.phone_index)


def duration_buckets_by_province(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.duration_buckets_by_province(t.calls, t.phone_index)


def answer_rate_by_operator(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.answer_rate_by_operator(t.calls, t.phone_index)


def approx_distinct_callers_by_province(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.approx_distinct_callers_by_province(t.calls, t.phone_index)


def approx_duration_quantiles_by_province(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.approx_duration_quantiles_by_province(t.calls, t.phone_index)


# --- calls: whole-table reports --------------------------------------------------------

def call_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return C.call_volume_by_hour(Tables(spark, root).calls)


def number_call_degrees(spark: SparkSession, root: str) -> DataFrame:
    return C.number_call_degrees(Tables(spark, root).calls)


def international_calls(spark: SparkSession, root: str) -> DataFrame:
    return C.international_calls(Tables(spark, root).calls)


def dial_code_call_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.dial_code_call_counts(t.calls, t.dial_codes)


def top_callers(spark: SparkSession, root: str) -> DataFrame:
    return C.top_callers(Tables(spark, root).calls)


def calls_dedup(spark: SparkSession, root: str) -> DataFrame:
    return C.calls_dedup(Tables(spark, root).calls)


def call_record_quality(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.call_record_quality(t.calls, t.phone_index)


def unindexed_sections(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.unindexed_sections(t.calls, t.phone_index)


def phone_index_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return C.phone_index_conflicts(Tables(spark, root).phone_index)


def home_index_consistency(spark: SparkSession, root: str, home: str = HOME) -> DataFrame:
    t = Tables(spark, root)
    return C.home_index_consistency(t.home_index, t.phone_index, home)


def calls_validated_load(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Load call records, sending unusable ones with their reason to a quarantine table."""
    from sluice.sources.loads import load_validated_calls
    from sluice.sources.tables import table_path as path_of

    out = _out(spark, output_root, "calls-load")
    return load_validated_calls(spark, path_of(root, "calls"), f"{out}/calls", f"{out}/calls_quarantine")


# --- known fraud numbers and detection ------------------------------------------------

def fraud_number_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.fraud_number_activity(t.calls, t.fraud_numbers)


def calls_without_listed_parties(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.calls_without_listed_parties(t.calls, t.fraud_numbers)


def fraud_contact_top_callers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.fraud_contact_top_callers(t.calls, t.fraud_numbers)


def fraud_list_quality(spark: SparkSession, root: str) -> DataFrame:
    return C.fraud_list_quality(Tables(spark, root).fraud_numbers)


def fraud_candidates(spark: SparkSession, root: str, find_time: str = FIND_TIME) -> DataFrame:
    t = Tables(spark, root)
    return fraud.fraud_candidates(t.calls, t.phone_index, t.fraud_rules, t.fraud_numbers, find_time)


def fraud_candidates_daily(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fraud.fraud_candidates_daily(t.calls, t.phone_index, t.fraud_rules, t.fraud_numbers)


def candidate_preview(spark: SparkSession, root: str, find_time: str = FIND_TIME) -> DataFrame:
    return fraud.candidate_preview(fraud_candidates(spark, root, find_time))


def fraud_profile(spark: SparkSession, root: str, home: str = HOME) -> DataFrame:
    t = Tables(spark, root)
    return fraud.fraud_profile(t.calls, t.phone_index, t.fraud_numbers, home)


def fraud_profile_daily(spark: SparkSession, root: str, home: str = HOME) -> DataFrame:
    t = Tables(spark, root)
    return fraud.fraud_profile_daily(t.calls, t.phone_index, t.fraud_numbers, home)


def fraud_candidates_history(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    daily = fraud.fraud_candidates_daily(t.calls, t.phone_index, t.fraud_rules, t.fraud_numbers)
    return fraud.run_history_merges(spark, daily, _out(spark, history_root, "candidate-history"))


def fraud_number_classifier(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return classifier.fraud_number_classifier(t.calls, t.phone_index, t.fraud_numbers)


# --- call graph ------------------------------------------------------------------------

def call_graph_components(spark: SparkSession, root: str) -> DataFrame:
    return network.call_graph_components(Tables(spark, root).calls)


def fraud_contact_distance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return network.fraud_contact_distance(t.calls, t.fraud_numbers)


def approx_heavy_callers(spark: SparkSession, root: str) -> DataFrame:
    return network.approx_heavy_callers(Tables(spark, root).calls)
