"""Every batch query equals its equivalent SQL (DuckDB) on the sf0.01 tables."""

from __future__ import annotations

import pytest

from causerie.plans import activity, authors, community, quality, reports, sinks, words
from tests.conftest import duck, normalize

CASES = {
    "monthly_counts": (activity.run_monthly_counts, activity.MONTHLY_COUNTS_SQL),
    "monthly_counts_in_zone": (activity.run_monthly_counts_in_zone, activity.MONTHLY_COUNTS_PARIS_SQL),
    "user_counts": (activity.run_user_counts, activity.USER_COUNTS_SQL),
    "user_monthly_counts": (activity.run_user_monthly_counts, activity.USER_MONTHLY_COUNTS_SQL),
    "user_server_counts": (activity.run_user_server_counts, activity.USER_SERVER_COUNTS_SQL),
    "server_monthly_counts": (activity.run_server_monthly_counts, activity.SERVER_MONTHLY_COUNTS_SQL),
    "channel_counts": (activity.run_channel_counts, activity.CHANNEL_COUNTS_SQL),
    "hourly_activity": (activity.run_hourly_activity, activity.HOURLY_ACTIVITY_SQL),
    "monthly_attachments": (activity.run_monthly_attachments, activity.MONTHLY_ATTACHMENTS_SQL),
    "monthly_active_users": (activity.run_monthly_active_users, activity.MONTHLY_ACTIVE_USERS_SQL),
    "user_activity_span": (activity.run_user_activity_span, activity.USER_ACTIVITY_SPAN_SQL),
    "tokenize": (words.run_tokenize, words.TOKENIZE_SQL),
    "stopword_filter": (words.run_stopword_filter, words.STOPWORD_FILTER_SQL),
    "stopwords_load": (words.run_stopwords_load, words.STOPWORDS_LOAD_SQL),
    "unmatchable_stopwords": (words.run_unmatchable_stopwords, words.UNMATCHABLE_STOPWORDS_SQL),
    "stopword_hits": (words.run_stopword_hits, words.STOPWORD_HITS_SQL),
    "word_counts": (words.run_word_counts, words.WORD_COUNTS_SQL),
    "word_counts_unicode": (words.run_word_counts_unicode, words.WORD_COUNTS_UNICODE_SQL),
    "top_words": (words.run_top_words, words.TOP_WORDS_SQL),
    "top_words_per_month": (words.run_top_words_per_month, words.TOP_WORDS_PER_MONTH_SQL),
    "top_words_per_year": (words.run_top_words_per_year, words.TOP_WORDS_PER_YEAR_SQL),
    "top_words_per_server": (words.run_top_words_per_server, words.TOP_WORDS_PER_SERVER_SQL),
    "top_words_per_user": (words.run_top_words_per_user, words.TOP_WORDS_PER_USER_SQL),
    "monthly_word_counts": (words.run_monthly_word_counts, words.MONTHLY_WORD_COUNTS_SQL),
    "word_first_month": (words.run_word_first_month, words.WORD_FIRST_MONTH_SQL),
    "user_word_totals": (words.run_user_word_totals, words.USER_WORD_TOTALS_SQL),
    "monthly_timeline": (reports.run_monthly_timeline, reports.MONTHLY_TIMELINE_SQL),
    "available_years": (reports.run_available_years, reports.AVAILABLE_YEARS_SQL),
    "latest_year": (reports.run_latest_year, reports.LATEST_YEAR_SQL),
    "yearly_series": (reports.run_yearly_series, reports.YEARLY_SERIES_SQL),
    "all_years_series": (reports.run_all_years_series, reports.ALL_YEARS_SERIES_SQL),
    "members_latest": (reports.run_members_latest, reports.MEMBERS_LATEST_SQL),
    "user_display_names": (reports.run_user_display_names, reports.USER_DISPLAY_NAMES_SQL),
    "top_users": (reports.run_top_users, reports.TOP_USERS_SQL),
    "top_users_per_year": (reports.run_top_users_per_year, reports.TOP_USERS_PER_YEAR_SQL),
    "unmatched_users": (reports.run_unmatched_users, reports.UNMATCHED_USERS_SQL),
    "inactive_members": (reports.run_inactive_members, reports.INACTIVE_MEMBERS_SQL),
    "duplicate_members": (reports.run_duplicate_members, reports.DUPLICATE_MEMBERS_SQL),
    "dashboard_snapshot": (reports.run_dashboard_snapshot, reports.DASHBOARD_SNAPSHOT_SQL),
    "log_decode": (quality.run_log_decode, quality.LOG_DECODE_SQL),
    "decode_quality": (quality.run_decode_quality, quality.DECODE_QUALITY_SQL),
    "log_quarantine": (quality.run_log_quarantine, quality.LOG_QUARANTINE_SQL),
    "log_duplicate_values": (quality.run_log_duplicate_values, quality.LOG_DUPLICATE_VALUES_SQL),
    "stream_late_records": (quality.run_stream_late_records, quality.STREAM_LATE_RECORDS_SQL),
    "count_invariants": (quality.run_count_invariants, quality.COUNT_INVARIANTS_SQL),
    "corpus_summary": (quality.run_corpus_summary, quality.CORPUS_SUMMARY_SQL),
    "sink_replace_merge": (sinks.run_sink_replace_merge, sinks.SINK_REPLACE_MERGE_SQL),
    "user_retention": (community.run_user_retention, community.USER_RETENTION_SQL),
    "message_authors": (authors.run_message_authors, authors.MESSAGE_AUTHORS_SQL),
    "channel_conversations": (community.run_channel_conversations, community.CHANNEL_CONVERSATIONS_SQL),
    "sink_merge_history": (sinks.run_sink_merge_history, sinks.SINK_MERGE_HISTORY_SQL),
    "sink_additive_merge": (sinks.run_sink_additive_merge, sinks.SINK_ADDITIVE_MERGE_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_equivalent_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    got = normalize(job(spark, sf001).collect())
    expected = normalize(con.execute(sql).fetchall())
    assert got == expected


def test_ordered_outputs_keep_their_order(spark, sf001, con):
    got = [tuple(r) for r in reports.run_monthly_timeline(spark, sf001).collect()]
    assert got == [tuple(r) for r in con.execute(reports.MONTHLY_TIMELINE_SQL).fetchall()]
    got = [tuple(r) for r in reports.run_all_years_series(spark, sf001).collect()]
    assert got == [tuple(r) for r in con.execute(reports.ALL_YEARS_SERIES_SQL).fetchall()]
