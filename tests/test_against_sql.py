"""Each query with an exactly stated result equals its DuckDB reference SQL.

Runs on the sf0.01 tables and on the odd tables (nulls, repeats, bad dates).
"""

from __future__ import annotations

import pytest

from stancelens.plans import accounts, cleaning, enrich, hashtags, hydration, labels, retweets, spikes, timeseries, tweets, words
from tests.oracle import assert_same, duck

CASES = {
    "enrich_tweets": (enrich.enriched_from_tables, enrich.ENRICHED_TWEETS_SQL),
    "tweet_sentiment_join": (enrich.tweet_sentiment_join_job, enrich.TWEET_SENTIMENT_JOIN_SQL),
    "tweet_dates": (enrich.tweet_dates_job, enrich.TWEET_DATES_SQL),
    "tweet_id_validation": (enrich.tweet_id_validation_job, enrich.TWEET_ID_VALIDATION_SQL),
    "latest_tweet_versions": (enrich.latest_tweet_versions_job, enrich.LATEST_TWEET_VERSIONS_SQL),
    "label_coverage": (enrich.label_coverage_job, enrich.LABEL_COVERAGE_SQL),
    "hydration_rate_by_month": (enrich.hydration_rate_by_month_job, enrich.HYDRATION_RATE_BY_MONTH_SQL),
    "hashtag_occurrences": (hashtags.hashtag_occurrences_job, hashtags.HASHTAG_OCCURRENCES_SQL),
    "hashtag_counts_by_class": (hashtags.hashtag_counts_by_class_job, hashtags.HASHTAG_COUNTS_BY_CLASS_SQL),
    "top_hashtags_by_class": (hashtags.top_hashtags_by_class_job, hashtags.TOP_HASHTAGS_BY_CLASS_SQL),
    "hashtag_cloud_weights": (hashtags.hashtag_cloud_weights_job, hashtags.HASHTAG_CLOUD_WEIGHTS_SQL),
    "tweets_with_hashtags": (hashtags.tweets_with_hashtags_job, hashtags.TWEETS_WITH_HASHTAGS_SQL),
    "hashtag_class_share": (hashtags.hashtag_class_share_job, hashtags.HASHTAG_CLASS_SHARE_SQL),
    "hashtag_case_variants": (hashtags.hashtag_case_variants_job, hashtags.HASHTAG_CASE_VARIANTS_SQL),
    "hashtag_monthly_trend": (hashtags.hashtag_monthly_trend_job, hashtags.HASHTAG_MONTHLY_TREND_SQL),
    "rising_hashtags": (hashtags.rising_hashtags_job, hashtags.RISING_HASHTAGS_SQL),
    "hashtag_first_seen": (hashtags.hashtag_first_seen_job, hashtags.HASHTAG_FIRST_SEEN_SQL),
    "hashtag_cooccurrence_pairs": (hashtags.hashtag_cooccurrence_pairs_job, hashtags.HASHTAG_COOCCURRENCE_PAIRS_SQL),
    "language_counts": (tweets.language_counts_job, tweets.LANGUAGE_COUNTS_SQL),
    "english_tweet_texts": (tweets.english_tweet_texts_job, tweets.ENGLISH_TWEET_TEXTS_SQL),
    "first_english_tweets": (tweets.first_english_tweets_job, tweets.FIRST_ENGLISH_TWEETS_SQL),
    "sentiment_class_report": (tweets.sentiment_class_report_job, tweets.SENTIMENT_CLASS_REPORT_SQL),
    "language_by_class": (tweets.language_by_class_job, tweets.LANGUAGE_BY_CLASS_SQL),
    "top_authors_by_class": (tweets.top_authors_by_class_job, tweets.TOP_AUTHORS_BY_CLASS_SQL),
    "author_class_profile": (tweets.author_class_profile_job, tweets.AUTHOR_CLASS_PROFILE_SQL),
    "retweet_source_accounts": (tweets.retweet_source_accounts_job, tweets.RETWEET_SOURCE_ACCOUNTS_SQL),
    "weekday_hour_profile": (tweets.weekday_hour_profile_job, tweets.WEEKDAY_HOUR_PROFILE_SQL),
    "monthly_class_series": (timeseries.monthly_class_series_job, timeseries.MONTHLY_CLASS_SERIES_SQL),
    "daily_class_series": (timeseries.daily_class_series_job, timeseries.DAILY_CLASS_SERIES_SQL),
    "monthly_class_series_wide": (timeseries.monthly_class_series_wide_job, timeseries.MONTHLY_CLASS_SERIES_WIDE_SQL),
    "daily_class_series_wide": (timeseries.daily_class_series_wide_job, timeseries.DAILY_CLASS_SERIES_WIDE_SQL),
    "class_share_by_month": (timeseries.class_share_by_month_job, timeseries.CLASS_SHARE_BY_MONTH_SQL),
    "daily_class_moving_average": (timeseries.daily_class_moving_average_job, timeseries.DAILY_CLASS_MOVING_AVERAGE_SQL),
    "class_volume_spike_days": (timeseries.class_volume_spike_days_job, timeseries.CLASS_VOLUME_SPIKE_DAYS_SQL),
    "message_tokens": (cleaning.message_tokens_job, cleaning.MESSAGE_TOKENS_SQL),
    "message_tokens_no_stop_words": (cleaning.message_tokens_no_stop_words_job, cleaning.MESSAGE_TOKENS_NO_STOP_WORDS_SQL),
    "entity_free_tokens": (cleaning.entity_free_tokens_job, cleaning.ENTITY_FREE_TOKENS_SQL),
    "distinct_label_rows": (cleaning.distinct_label_rows_job, cleaning.DISTINCT_LABEL_ROWS_SQL),
    "complete_label_rows": (cleaning.complete_label_rows_job, cleaning.COMPLETE_LABEL_ROWS_SQL),
    "non_retweet_labels": (cleaning.non_retweet_labels_job, cleaning.NON_RETWEET_LABELS_SQL),
    "clean_label_messages": (cleaning.clean_tokens_from_tables, cleaning.CLEAN_LABEL_MESSAGES_SQL),
    "cleaning_funnel": (cleaning.cleaning_funnel_job, cleaning.CLEANING_FUNNEL_SQL),
    "token_length_stats_by_class": (cleaning.token_length_stats_by_class_job, cleaning.TOKEN_LENGTH_STATS_BY_CLASS_SQL),
    "word_counts_by_class": (words.word_counts_by_class_job, words.WORD_COUNTS_BY_CLASS_SQL),
    "top_words_by_class": (words.top_words_by_class_job, words.TOP_WORDS_BY_CLASS_SQL),
    "word_chart_table": (words.word_chart_table_job, words.WORD_CHART_TABLE_SQL),
    "bigram_counts_by_class": (words.bigram_counts_by_class_job, words.BIGRAM_COUNTS_BY_CLASS_SQL),
    "distinctive_words_by_class": (words.distinctive_words_by_class_job, words.DISTINCTIVE_WORDS_BY_CLASS_SQL),
    "label_class_counts": (labels.label_class_counts_job, labels.LABEL_CLASS_COUNTS_SQL),
    "class_label_rows": (labels.class_label_rows_job, labels.CLASS_LABEL_ROWS_SQL),
    "conflicting_labels": (labels.conflicting_labels_job, labels.CONFLICTING_LABELS_SQL),
    "label_quality_report": (labels.label_quality_report_job, labels.LABEL_QUALITY_REPORT_SQL),
    "duplicate_message_groups": (labels.duplicate_message_groups_job, labels.DUPLICATE_MESSAGE_GROUPS_SQL),
    "label_spot_check": (labels.label_spot_check_job, labels.LABEL_SPOT_CHECK_SQL),
    "label_summary_stats": (labels.label_summary_stats_job, labels.LABEL_SUMMARY_STATS_SQL),
    "keyword_message_count": (labels.keyword_message_count_job, labels.KEYWORD_MESSAGE_COUNT_SQL),
    "retweet_share_by_class": (labels.retweet_share_by_class_job, labels.RETWEET_SHARE_BY_CLASS_SQL),
    "mention_counts_by_class": (labels.mention_counts_by_class_job, labels.MENTION_COUNTS_BY_CLASS_SQL),
    "hashtag_stance_lift": (hashtags.hashtag_stance_lift_job, hashtags.HASHTAG_STANCE_LIFT_SQL),
    "author_stance_drift": (tweets.author_stance_drift_job, tweets.AUTHOR_STANCE_DRIFT_SQL),
    "stance_shift_around_spikes": (timeseries.stance_shift_around_spikes_job, timeseries.STANCE_SHIFT_AROUND_SPIKES_SQL),
    "spike_day_hashtags": (spikes.spike_day_hashtags_job, spikes.SPIKE_DAY_HASHTAGS_SQL),
    "export_class_series": (timeseries.export_class_series_job, timeseries.EXPORT_CLASS_SERIES_SQL),
    "spread_speed_by_class": (retweets.spread_speed_by_class_job, retweets.SPREAD_SPEED_BY_CLASS_SQL),
    "cross_stance_retweets": (retweets.cross_stance_retweets_job, retweets.CROSS_STANCE_RETWEETS_SQL),
    "retweet_cascade_sizes": (retweets.retweet_cascade_sizes_job, retweets.RETWEET_CASCADE_SIZES_SQL),
    "account_automation_signals": (accounts.account_automation_signals_job, accounts.ACCOUNT_AUTOMATION_SIGNALS_SQL),
    "label_agreement_by_text": (labels.label_agreement_by_text_job, labels.LABEL_AGREEMENT_BY_TEXT_SQL),
    "plan_next_hydration": (hydration.plan_next_hydration_job, hydration.PLAN_NEXT_HYDRATION_SQL),
    "language_stance_series": (timeseries.language_stance_series_job, timeseries.LANGUAGE_STANCE_SERIES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duck(sf001), sql, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), duck(odd), sql, name)
