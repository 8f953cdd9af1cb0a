"""Test each plan with exact results against its reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reviewpulse.plans import (
    corrections,
    corrections_sql,
    dashboard,
    dashboard_sql,
    facts,
    facts_sql,
    health,
    health_sql,
    messages,
    messages_sql,
    preparation,
    preparation_sql,
    sentiment,
    sentiment_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    messages.ingest_messages: messages_sql.LANDED_LINES,
    messages.split_malformed_messages: messages_sql.MESSAGE_VERDICTS,
    messages.decode_messages: messages_sql.DECODED_MESSAGES,
    messages.cut_message_batches: messages_sql.MESSAGE_BATCHES,
    messages.message_field_profile: messages_sql.MEMBER_PROFILE,
    preparation.read_batch_files: preparation_sql.FILE_REVIEWS,
    preparation.list_batch_files: preparation_sql.FILE_INVENTORY,
    preparation.clean_text: preparation_sql.CLEANED_TEXTS,
    preparation.parse_event_time: preparation_sql.EVENT_TIMES,
    preparation.filter_valid_reviews: preparation_sql.VALID_REVIEWS,
    preparation.dedup_batch_reviews: preparation_sql.DEDUPLICATED_BATCHES,
    preparation.check_fact_constraints: preparation_sql.REJECTED_REVIEWS,
    preparation.batch_stage_counts: preparation_sql.STAGE_COUNTS,
    preparation.arrival_delay_profile: preparation_sql.ARRIVAL_DELAYS,
    preparation.conflicting_redeliveries: preparation_sql.CONFLICTING_REDELIVERIES,
    sentiment.score_sentiment: sentiment_sql.REVIEW_SCORES,
    sentiment.score_documents: sentiment_sql.DOCUMENT_SCORES,
    sentiment.batch_label_distribution: sentiment_sql.BATCH_LABELS,
    sentiment.batch_category_report: sentiment_sql.BATCH_CATEGORIES,
    sentiment.contradictory_reviews: sentiment_sql.CONTRADICTIONS,
    sentiment.rating_label_agreement: sentiment_sql.RATING_LABEL_AGREEMENT,
    sentiment.label_threshold_sweep: sentiment_sql.THRESHOLD_SWEEP,
    sentiment.load_lexicon_file: sentiment_sql.MERGED_LEXICON,
    sentiment.lexicon_change_impact: sentiment_sql.LEXICON_CHANGE_IMPACT,
    sentiment.lexicon_coverage: sentiment_sql.LEXICON_COVERAGE,
    sentiment.missing_lexicon_terms: sentiment_sql.MISSING_TERMS,
    sentiment.product_sentiment_terms: sentiment_sql.PRODUCT_TERMS,
    facts.init_store: facts_sql.STORE_TABLES,
    facts.score_landed_batches: facts_sql.FACTS_AFTER_SCORING,
    facts.score_batches_strict: facts_sql.FACTS_AFTER_STRICT_SCORING,
    facts.insert_new_reviews: facts_sql.FACTS_AFTER_LOADING,
    facts.insert_batches_strict: facts_sql.STRICT_BATCH_OUTCOMES,
    facts.run_requested_batches: facts_sql.RUN_LOG,
    facts.replay_batches: facts_sql.FACTS_ADDED_WITH_REPLAY,
    facts.archive_scored_batches: facts_sql.ARCHIVED_BATCHES,
    facts.rebuild_facts_from_archive: facts_sql.REBUILT_FACTS,
    facts.rescore_history: facts_sql.RESCORED_FACTS,
    facts.record_errors: facts_sql.FAILURE_LOG,
    dashboard.product_sentiment_ranking: dashboard_sql.PRODUCT_RANKING,
    dashboard.country_ranking: dashboard_sql.COUNTRY_RANKING,
    dashboard.dashboard_kpis: dashboard_sql.KPIS,
    dashboard.top_products: dashboard_sql.TOP_PRODUCTS,
    dashboard.product_label_breakdown: dashboard_sql.LABEL_BREAKDOWN,
    dashboard.recent_reviews: dashboard_sql.RECENT_FEED,
    dashboard.recent_feed_display: dashboard_sql.FEED_DISPLAY,
    dashboard.recent_label_distribution: dashboard_sql.FEED_LABELS,
    dashboard.category_country_rollup: dashboard_sql.CATEGORY_COUNTRY_ROLLUP,
    dashboard.worst_products_per_category: dashboard_sql.WORST_PRODUCTS,
    dashboard.product_rolling_sentiment: dashboard_sql.ROLLING_SENTIMENT,
    dashboard.weekly_sentiment_drops: dashboard_sql.WEEKLY_DROPS,
    dashboard.product_name_history: dashboard_sql.NAME_HISTORY,
    streams.stream_landed_batches: streams_sql.PRODUCTS_FROM_FILES,
    streams.messages_to_summaries: streams_sql.HOURS_FROM_MESSAGES,
    streams.stream_dedup_reviews: streams_sql.FIRST_ARRIVALS,
    streams.stream_ingest_health: streams_sql.INGEST_HEALTH,
    streams.stream_hourly_sentiment: streams_sql.LIVE_HOURS,
    streams.stream_live_kpis: streams_sql.LIVE_KPIS,
    streams.stream_negative_bursts: streams_sql.NEGATIVE_BURSTS,
    streams.land_and_run_batches: streams_sql.FILE_RUNS,
    streams.land_and_archive_in_object_store: streams_sql.ARCHIVED_MESSAGES,
    corrections.withdraw_batches: corrections_sql.WITHDRAWN_FACTS,
    corrections.readmit_quarantined_reviews: corrections_sql.READMITTED_REVIEWS,
    sentiment.product_aspect_sentiment: sentiment_sql.ASPECT_SENTIMENT,
    health.failure_causes: health_sql.FAILURE_CAUSES,
    health.refusal_rates: health_sql.REJECTION_RATES,
    health.spelling_variants: health_sql.SPELLING_VARIANTS,
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""

    def compare(plan, data_dir: str) -> None:
        assert_matches_sql(plan(spark, data_dir), data_dir, SQL_BY_QUERY[plan])

    selected_cases = [
        (item.callspec.params["plan"], item.callspec.params["folder"])
        for item in request.session.items
        if item.originalname == test_plan_matches_sql.__name__
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (plan, folder): pool.submit(compare, plan, request.getfixturevalue(folder))
        for plan, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("plan", SQL_BY_QUERY, ids=lambda plan: plan.__name__)
def test_plan_matches_sql(comparisons, plan, folder):
    comparisons[plan, folder].result()


@pytest.mark.parametrize(
    "plan",
    [
        messages.cut_message_batches,
        dashboard.product_name_history,
        dashboard.country_ranking,
        streams.messages_to_summaries,
    ],
    ids=lambda plan: plan.__name__,
)
def test_order_dependent_plans_match_sql_across_partitions(
    spark, many_partitions, awkward_dir, plan
):
    assert_matches_sql(plan(spark, awkward_dir), awkward_dir, SQL_BY_QUERY[plan])
