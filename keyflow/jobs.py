"""Every job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyflow.plans import analytics, audience, console, enrolment, graphs, posts
from keyflow.streaming import enrolment as live_enrolment
from keyflow.streaming import live, pipes, serving, totals

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    # Posts and the talk schedule
    "posts_per_talk": posts.posts_per_talk,
    "table_join": posts.table_join,
    "talk_label": posts.talk_label,
    "mentions_per_user": posts.mentions_per_user,
    "hashtags_per_user": posts.hashtags_per_user,
    "count_by_key": posts.count_by_key,
    "distinct_set_by_key": posts.distinct_set_by_key,
    "hourly_count": posts.hourly_count,
    "hour_key": posts.hour_key,
    "keyword_filter": posts.keyword_filter,
    "rekey": posts.rekey,
    "explode_hashtags": posts.explode_hashtags,
    "hashtag_usage_per_user": posts.hashtag_usage_per_user,
    "changelog_table": posts.changelog,
    "key_to_datetime": posts.key_to_datetime,
    "list_user_counts": posts.list_user_counts,
    "list_user_hashtags": posts.list_user_hashtags,
    "list_talks": posts.list_talks,
    "json_decode_strict": posts.decode_strict,
    "json_encode": posts.json_encode,
    # Enrolments
    "csv_scan": enrolment.csv_scan,
    "typed_projection": enrolment.typed_projection,
    "valid_row_filter": enrolment.valid_row_filter,
    "quarantine_bad_enrolments": enrolment.quarantine_bad_enrolments,
    "json_encode_non_empty": enrolment.json_encode_non_empty,
    "keyed_sink": enrolment.keyed_sink,
    "enrolment_ingest": enrolment.enrolment_ingest,
    "atomic_sink": enrolment.atomic_sink,
    "envelope_roundtrip": enrolment.envelope_roundtrip,
    "json_decode_skip_bad": enrolment.json_decode_skip_bad,
    "committed_scan": enrolment.committed_scan,
    "enrolment_consume": enrolment.enrolment_consume,
    "record_count": enrolment.record_count,
    "progress_sample": enrolment.progress_sample,
    "enrolment_counts_by_year": enrolment.enrolment_counts_by_year,
    "resumable_scan": enrolment.resumable_scan,
    "transaction_report": enrolment.transaction_report,
    "enrolment_trends": enrolment.enrolment_trends,
    "consumer_lag": enrolment.consumer_lag,
    "topic_partition_summary": enrolment.topic_partition_summary,
    # Console files
    "keyed_text_scan": console.keyed_text_scan,
    "publish_schedule_file": console.publish_schedule_file,
    "publish_post_backup": console.publish_post_backup,
    # Analytics
    "dedupe_redelivered_posts": analytics.dedupe_redelivered_posts,
    "compact_schedule_topic": analytics.compact_schedule_topic,
    "late_arrival_report": analytics.late_arrival_report,
    "schedule_history": analytics.schedule_history,
    "latest_user_profiles": analytics.latest_user_profiles,
    "user_name_history": analytics.user_name_history,
    "hashtag_trends_hourly": analytics.hashtag_trends_hourly,
    "top_hashtags_per_talk": analytics.top_hashtags_per_talk,
    "talk_engagement": analytics.talk_engagement,
    "approx_distinct_authors_per_hour": analytics.approx_distinct_authors_per_hour,
    "approx_top_hashtags": analytics.approx_top_hashtags,
    "approx_follower_quantiles": analytics.approx_follower_quantiles,
    "sample_posts": analytics.sample_posts,
    "hashtag_cooccurrence": analytics.hashtag_cooccurrence,
    "user_sessions": analytics.user_sessions,
    "land_posts_table": analytics.land_posts_table,
    "retweet_spread": audience.retweet_spread,
    "posts_with_talk_title": audience.posts_with_talk_title,
    "talk_audience_flow": audience.talk_audience_flow,
    "mention_rank": graphs.mention_rank,
    "hashtag_communities": graphs.hashtag_communities,
    "post_language_classifier": graphs.post_language_classifier,
    "hashtag_recommendation": graphs.hashtag_recommendation,
    # Live jobs (run until caught up; pass state_dir=... to resume)
    "live_mentions_per_user": live.live_mentions_per_user,
    "live_hashtags_per_user": live.live_hashtags_per_user,
    "live_hourly_mentions": live.live_hourly_mentions,
    "live_posts_per_talk": live.live_posts_per_talk,
    "live_schedule_table": live.live_schedule_table,
    "serve_live_results": serving.serve_live_results,
    "materialized_view": live.materialized_view,
    "compact_result_tables": live.compact_result_tables,
    "stream_exactly_once": live.exactly_once_talks,
    "live_enrolment_consume": live_enrolment.live_enrolment_consume,
    "live_enrolment_totals": totals.live_enrolment_totals,
    "stream_scan": pipes.stream_scan,
    "idempotent_sink": pipes.idempotent_sink,
    "print_posts": pipes.print_posts,
    "replay_stream_results": pipes.replay_stream_results,
    "stream_fan_out": pipes.stream_fan_out,
    "stream_dedupe_posts": pipes.stream_dedupe_posts,
    "windowed_mentions_watermark": pipes.windowed_mentions_watermark,
}


def run(spark: SparkSession, name: str, root: str, **params) -> DataFrame:
    return JOBS[name](spark, root, **params)
