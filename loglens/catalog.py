"""Catalog of the ready-made jobs, by name.

Every job is a function ``job(spark, data_dir, **params) -> DataFrame`` that
reads the raw tables under ``data_dir`` (``<data_dir>/<table>.parquet``).
Jobs that write tables or run streams put them in a fresh folder under
the session's checkpoint folder unless a target is given.

Where a job's result can be stated in plain SQL, a DuckDB query computing
it sits next to the job's module as ``<job name>.sql``; ``expected_sql``
returns it. Those queries are independent statements of what each job
returns and serve as its test oracle.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loglens.plans import bodies, cdn, cdn_csv, cdn_planning, orders, people, text, web
from loglens.streaming import bodies as stream_bodies
from loglens.streaming import cdn as stream_cdn
from loglens.streaming import clients as stream_clients
from loglens.streaming import orders as stream_orders
from loglens.streaming import web as stream_web
from loglens.streaming import words as stream_words

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # raw CDN log
    "cdn_line_fields": cdn.cdn_line_fields,
    "cdn_unique_ips": cdn.cdn_unique_ips,
    "cdn_unique_ips_approx": cdn.cdn_unique_ips_approx,
    "cdn_top_ips": cdn.cdn_top_ips,
    "cdn_top_ips_approx": cdn.cdn_top_ips_approx,
    "ip_hit_ranking": cdn.ip_hit_ranking,
    "cdn_top_videos": cdn.cdn_top_videos,
    "video_unique_ips_approx": cdn.video_unique_ips_approx,
    "video_hourly_unique_ips": cdn.video_hourly_unique_ips,
    "top_videos_per_hour": cdn.top_videos_per_hour,
    "cdn_hourly_traffic": cdn.cdn_hourly_traffic,
    "cdn_hourly_traffic_by_date": cdn.cdn_hourly_traffic_by_date,
    "cdn_daily_summary": cdn.cdn_daily_summary,
    "ip_video_fanout": cdn.ip_video_fanout,
    "response_size_quantiles": cdn.response_size_quantiles,
    "sampled_hourly_traffic": cdn.sampled_hourly_traffic,
    "served_requests": cdn.served_requests,
    "video_lines": cdn.video_lines,
    "lines_of_year": cdn.lines_of_year,
    "cdn_bad_lines": cdn.cdn_bad_lines,
    "cdn_lines_by_day_export": cdn.cdn_lines_by_day_export,
    "ip_traffic_clusters": cdn.ip_traffic_clusters,
    "cdn_cache_hit_ratio": cdn.cdn_cache_hit_ratio,
    "cdn_edge_traffic": cdn.cdn_edge_traffic,
    "cdn_status_mix": cdn.cdn_status_mix,
    "cdn_referer_sites": cdn.cdn_referer_sites,
    "cdn_client_bursts": cdn.cdn_client_bursts,
    "related_videos": cdn.related_videos,
    "cdn_bandwidth_95th": cdn_planning.cdn_bandwidth_95th,
    "cdn_heavy_networks": cdn_planning.cdn_heavy_networks,
    "cdn_request_limit_trial": cdn_planning.cdn_request_limit_trial,
    "cdn_cache_size_curve": cdn_planning.cdn_cache_size_curve,
    # CDN CSV export
    "csv_unique_ips": cdn_csv.csv_unique_ips,
    "csv_top_ips": cdn_csv.csv_top_ips,
    "csv_epoch_hours": cdn_csv.csv_epoch_hours,
    "csv_hourly_traffic": cdn_csv.csv_hourly_traffic,
    "cdn_csv_typed": cdn_csv.cdn_csv_typed,
    "cdn_csv_bad_rows": cdn_csv.cdn_csv_bad_rows,
    "cdn_log_csv_reconcile": cdn_csv.cdn_log_csv_reconcile,
    "csv_top_videos": cdn_csv.csv_top_videos,
    # web access log
    "request_pages": web.request_pages,
    "top_pages": web.top_pages,
    "distinct_pages": web.distinct_pages,
    "access_hourly_hits": web.access_hourly_hits,
    "top_pages_per_day": web.top_pages_per_day,
    "access_log_typed": web.access_log_typed,
    "web_sessions": web.web_sessions,
    "logs_by_page": web.logs_by_page,
    "page_link_rank": web.page_link_rank,
    "access_status_mix": web.access_status_mix,
    "visitor_retention": web.visitor_retention,
    "page_transitions": web.page_transitions,
    "page_to_video": web.page_to_video,
    # text lines
    "word_count": text.word_count,
    "top_words": text.top_words,
    "line_tokens": text.line_tokens,
    "frequent_words_approx": text.frequent_words_approx,
    "word_tfidf": text.word_tfidf,
    "word_count_merge": text.word_count_merge,
    # order messages
    "parse_order_messages": orders.parse_order_messages,
    "order_totals": orders.order_totals,
    "order_dedup_ingest": orders.order_dedup_ingest,
    "republish_orders_json": orders.republish_orders_json,
    "order_price_outliers": orders.order_price_outliers,
    # people export
    "people_to_jdbc": people.people_to_jdbc,
    "people_bad_lines": people.people_bad_lines,
    "people_upsert": people.people_upsert,
    "people_history": people.people_history,
    # event bodies
    "event_body_quarantine": bodies.event_body_quarantine,
    # streams
    "stream_word_count": stream_words.stream_word_count,
    "stream_word_count_sql": stream_words.stream_word_count_sql,
    "stream_word_count_total": stream_words.stream_word_count_total,
    "stream_word_count_window": stream_words.stream_word_count_window,
    "stream_word_first_seen": stream_words.stream_word_first_seen,
    "stream_word_count_jdbc": stream_words.stream_word_count_jdbc,
    "file_stream_lines": stream_words.file_stream_lines,
    "cdn_incremental_ingest": stream_cdn.cdn_incremental_ingest,
    "stream_cdn_unique_ips": stream_cdn.stream_cdn_unique_ips,
    "stream_video_unique_ips": stream_cdn.stream_video_unique_ips,
    "stream_cdn_hourly_traffic": stream_cdn.stream_cdn_hourly_traffic,
    "stream_hourly_unique_ips_approx": stream_cdn.stream_hourly_unique_ips_approx,
    "stream_top_ips_window": stream_cdn.stream_top_ips_window,
    "stream_video_hits_window": stream_cdn.stream_video_hits_window,
    "stream_late_cdn_lines": stream_cdn.stream_late_cdn_lines,
    "stream_client_activity": stream_clients.stream_client_activity,
    "stream_logs_by_page": stream_web.stream_logs_by_page,
    "stream_page_hits_running": stream_web.stream_page_hits_running,
    "stream_web_sessions": stream_web.stream_web_sessions,
    "order_metrics": stream_orders.order_metrics,
    "order_counter_updates": stream_orders.order_counter_updates,
    "stream_order_minute_revenue": stream_orders.stream_order_minute_revenue,
    "replay_batches": stream_orders.replay_batches,
    "message_stream_records": stream_orders.message_stream_records,
    "event_body_stream": stream_bodies.event_body_stream,
    "stream_event_body_pages": stream_bodies.stream_event_body_pages,
}

_SQL_DIRS = [Path(__file__).parent / "plans", Path(__file__).parent / "streaming"]


def expected_sql(name: str) -> str | None:
    """DuckDB SQL stating the result of job ``name`` with default parameters, if any."""
    for folder in _SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def all_expected_sql() -> dict[str, str]:
    """Expected-result SQL of every job that has one."""
    return {name: sql for name in JOBS if (sql := expected_sql(name)) is not None}
