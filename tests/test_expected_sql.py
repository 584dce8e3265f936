"""Jobs against the expected-result SQL kept beside their code, on the odd tables."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from postwave import jobs
from postwave.operators import listings as listing_ops
from postwave.operators import (communities, documents, fetches, keyword_review, messages,
                                newest, recovery, search, stats, trends)
from postwave.plans import ingest, landing, refresh, staging, strict, takedown
from postwave.sources import lake, listings

EXPECTED = {
    "listing_scan": listings.LISTING_SCAN_SQL,
    "message_quarantine": messages.MESSAGE_QUARANTINE_SQL,
    "message_decode": messages.MESSAGE_DECODE_SQL,
    "post_enrich": messages.POST_ENRICH_SQL,
    "lake_land_batch": messages.POST_ENRICH_SQL,
    "topic_lake_stream": messages.POST_ENRICH_SQL,
    "stream_topic_counts": messages.DECODABLE_PER_TOPIC_SQL,
    "stream_posts_per_day": stats.POSTS_PER_DAY_SQL,
    "daily_stats_refresh": refresh.DAILY_STATS_REFRESH_SQL,
    "latest_refresh_read": refresh.LATEST_REFRESH_READ_SQL,
    "daily_table_branch_tag": staging.DAILY_TABLE_BRANCH_TAG_SQL,
    "branch_create": staging.BRANCH_CREATE_SQL,
    "branch_append": staging.BRANCH_APPEND_SQL,
    "branch_read": staging.BRANCH_READ_SQL,
    "branch_drop": staging.BRANCH_DROP_SQL,
    "tag_create": staging.TAG_CREATE_SQL,
    "tag_read": staging.TAG_READ_SQL,
    "table_history": staging.TABLE_HISTORY_SQL,
    "snapshot_read": staging.SNAPSHOT_READ_SQL,
    "listing_guard": listing_ops.LISTING_GUARD_SQL,
    "listing_explode": listing_ops.LISTING_EXPLODE_SQL,
    "text_clean": listing_ops.TEXT_CLEAN_SQL,
    "numeric_cast": listing_ops.NUMERIC_CAST_SQL,
    "post_project": listing_ops.POST_PROJECT_SQL,
    "keyword_newest": newest.KEYWORD_NEWEST_SQL,
    "publish_report": ingest.PUBLISH_REPORT_SQL,
    "ingest_run_report": ingest.INGEST_RUN_REPORT_SQL,
    "keyword_fetch_status": ingest.KEYWORD_FETCH_STATUS_SQL,
    "listings_to_lake": ingest.LISTINGS_TO_LAKE_SQL,
    "load_delay_report": stats.LOAD_DELAY_REPORT_SQL,
    "quarantine_report": ingest.QUARANTINE_REPORT_SQL,
    "lake_conform": lake.LAKE_CONFORM_SQL,
    "community_growth": stats.COMMUNITY_GROWTH_SQL,
    "lake_rebuild_by_day": stats.LAKE_BY_DAY_SQL,
    "search_document_load": documents.CURRENT_DOCUMENTS_SQL,
    "search_request_log": search.SEARCH_REQUEST_LOG_SQL,
    "community_overlap": communities.COMMUNITY_OVERLAP_SQL,
    "trending_terms": trends.TRENDING_TERMS_SQL,
    "lake_takedown": takedown.LAKE_TAKEDOWN_SQL,
    "quarantine_recover": recovery.QUARANTINE_RECOVER_SQL,
    "keyword_review": keyword_review.KEYWORD_REVIEW_SQL,
    "fetch_gap_report": fetches.FETCH_GAP_REPORT_SQL,
    "post_score_growth": fetches.POST_SCORE_GROWTH_SQL,
    "lake_land_restart_report": landing.LANDING_REPORT_SQL,
    "strict_ingest": strict.STRICT_INGEST_SQL,
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_matches_expected_sql(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), EXPECTED[name], digits=5)
