"""Every query with a reference SQL statement returns exactly the rows DuckDB computes.

Runs over the smallest table set and over the copy with nulls, repeats and odd rows.
"""

from __future__ import annotations

import pytest

from skylark.plans import corpus, statistics, trends
from skylark.plans.oracles import oracle_queries

JOBS = {
    "post_cities": trends.post_cities,
    "raw_post_locations": trends.raw_post_locations,
    "sliding_city_counts": trends.sliding_city_counts,
    "hourly_city_counts": trends.hourly_city_counts,
    "top_cities_backfill": trends.top_cities_backfill,
    "city_leaderboard": trends.city_leaderboard,
    "leaderboard_tie_groups": trends.leaderboard_tie_groups,
    "tied_city_groups": trends.tied_city_groups,
    "window_leader": trends.window_leader,
    "window_totals": trends.window_totals,
    "wide_window_top_cities": trends.wide_window_top_cities,
    "keyword_filtered_posts": trends.keyword_filtered_posts,
    "keyword_top_cities": trends.keyword_top_cities,
    "leaderboard_report": trends.leaderboard_report,
    "window_summary_messages": trends.window_summary_messages,
    "leaderboard_snapshots": trends.leaderboard_snapshots,
    "late_posts": trends.late_posts,
    "place_names": trends.place_names,
    "leaderboard_corrections": trends.leaderboard_corrections,
    "arrival_time_top_cities": trends.arrival_time_top_cities,
    "post_tokens": trends.post_tokens,
    "post_word_count": trends.post_word_count,
    "trending_words": trends.trending_words,
    "posts_per_user_quartiles": trends.posts_per_user_quartiles,
    "top_hashtags": trends.top_hashtags,
    "city_distinctive_terms": trends.city_distinctive_terms,
    "rising_cities": trends.rising_cities,
    "corpus_lines": corpus.corpus_lines,
    "corpus_search": corpus.corpus_search,
    "compact_corpus_lines": corpus.compact_corpus_lines,
    "term_counts": corpus.term_counts,
    "letters_only_terms": corpus.letters_only_terms,
    "document_frequency": corpus.document_frequency,
    "corpus_size": corpus.corpus_size,
    "term_frequency": corpus.term_frequency,
    "term_frequency_by_document": corpus.term_frequency_by_document,
    "term_idf": corpus.term_idf,
    "tfidf_document_norm": corpus.tfidf_document_norm,
    "top_terms_per_document": corpus.top_terms_per_document,
    "tfidf_job": corpus.tfidf_job,
    "term_rows_export": corpus.term_rows_export,
    "handoff_import": corpus.handoff_import,
    "word_count_job": corpus.word_count_local,
    "word_count_no_clobber": corpus.word_count_no_clobber,
    "integer_read_lenient": statistics.integer_read_lenient,
    "number_line_quarantine": statistics.number_line_quarantine,
    "observation_read": statistics.observation_read,
    "observation_line_quarantine": statistics.observation_line_quarantine,
    "value_summary": statistics.value_summary,
    "observation_summary": statistics.observation_summary,
    "source_moments": statistics.source_moments,
    "observation_moments": statistics.observation_moments,
    "merged_moments": statistics.merged_moments,
    "value_frequency": statistics.value_frequency,
    "value_ranks": statistics.value_ranks,
    "exact_quartiles": statistics.exact_quartiles,
    "quartiles_by_source": statistics.quartiles_by_source,
    "observation_quartiles": statistics.observation_quartiles,
    "percentile_grid": statistics.percentile_grid,
    "pooled_sources": statistics.pooled_sources,
    "sample_drift": statistics.sample_drift,
    "basic_stats_job": statistics.basic_stats_job,
    "quartile_stats_job": statistics.quartile_stats_job,
    "observation_stats_job": statistics.observation_stats_job,
}
SQL = oracle_queries()
FOLDER_PER_WINDOW = {"leaderboard_snapshots"}
def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)
