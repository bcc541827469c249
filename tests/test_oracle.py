"""Every job with reference SQL returns the same rows as that SQL (DuckDB) at sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from hirewire.plans import (
    cleaning,
    cleaning_sql,
    firms,
    firms_sql,
    incremental,
    marts,
    marts_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    reviews,
    reviews_sql,
    streams,
    streams_sql,
)
from tests.conftest import data_root
from tests.oracle import compare, duck

PAIRS = [
    (cleaning.dedup_latest_postings, cleaning_sql.DEDUP_LATEST_POSTINGS),
    (cleaning.build_silver_postings, cleaning_sql.SILVER_POSTINGS),
    (cleaning.build_multi_source_silver, cleaning_sql.MULTI_SOURCE_SILVER),
    (cleaning.posted_date_parse_audit, cleaning_sql.POSTED_DATE_PARSE_AUDIT),
    (cleaning.snapshot_date_audit, cleaning_sql.SNAPSHOT_DATE_AUDIT),
    (cleaning.title_classification_audit, cleaning_sql.TITLE_CLASSIFICATION_AUDIT),
    (cleaning.origin_site_audit, cleaning_sql.ORIGIN_SITE_AUDIT),
    (cleaning.quarantine_keyless_rows, cleaning_sql.KEYLESS_ROWS),
    (cleaning.duplicate_records_in_files, cleaning_sql.DUPLICATE_RECORDS),
    (cleaning.employer_name_variants, cleaning_sql.EMPLOYER_NAME_VARIANTS),
    (cleaning.posting_capture_history, cleaning_sql.CAPTURE_HISTORY),
    (cleaning.snapshot_file_profile, cleaning_sql.SNAPSHOT_FILE_PROFILE),
    (cleaning.new_postings_per_snapshot, cleaning_sql.NEW_POSTINGS_PER_SNAPSHOT),
    (cleaning.late_upload_report, cleaning_sql.LATE_UPLOAD_REPORT),
    (cleaning.layer_counts, cleaning_sql.LAYER_COUNTS),
    (cleaning.title_changes_on_recapture, cleaning_sql.TITLE_CHANGES_ON_RECAPTURE),
    (marts.build_evaluation_feed, marts_sql.EVALUATION_FEED),
    (marts.build_salary_postings, marts_sql.SALARY_POSTINGS),
    (marts.build_posting_technologies, marts_sql.POSTING_TECHNOLOGIES),
    (marts.build_posting_trends, marts_sql.POSTING_TRENDS),
    (marts.match_posting_terms, marts_sql.POSTING_TERMS),
    (marts.salary_pattern_hits, marts_sql.SALARY_PATTERN_HITS),
    (reports.employer_month_totals, reports_sql.EMPLOYER_MONTH_TOTALS),
    (reports.rank_employers_in_month, reports_sql.RANK_EMPLOYERS_IN_MONTH),
    (reports.trends_for_month, reports_sql.TRENDS_FOR_MONTH),
    (reports.top_employers_last_month, reports_sql.TOP_EMPLOYERS_LAST_MONTH),
    (reports.employer_category_totals, reports_sql.EMPLOYER_CATEGORY_TOTALS),
    (reports.employer_month_growth, reports_sql.EMPLOYER_MONTH_GROWTH),
    (reports.category_mix_by_month, reports_sql.CATEGORY_MIX_BY_MONTH),
    (reports.language_mix_by_month, reports_sql.LANGUAGE_MIX_BY_MONTH),
    (reports.seniority_mix_by_category, reports_sql.SENIORITY_MIX_BY_CATEGORY),
    (reports.origin_site_mix, reports_sql.ORIGIN_SITE_MIX),
    (reports.salary_disclosure_rate, reports_sql.SALARY_DISCLOSURE_RATE),
    (reports.posting_age_at_capture, reports_sql.POSTING_AGE_AT_CAPTURE),
    (reports.language_score_profile, reports_sql.LANGUAGE_SCORE_PROFILE),
    (reports.undated_postings_report, reports_sql.UNDATED_POSTINGS_REPORT),
    (reports.latest_postings, reports_sql.LATEST_POSTINGS),
    (reports.poll_evaluation_feed, reports_sql.POLL_EVALUATION_FEED),
    (reports.poll_feed_by_upload_time, reports_sql.POLL_FEED_BY_UPLOAD_TIME),
    (reports.term_frequency, reports_sql.TERM_FREQUENCY),
    (reports.postings_with_all_terms, reports_sql.POSTINGS_WITH_ALL_TERMS),
    (reports.technology_trends_monthly, reports_sql.TECHNOLOGY_TRENDS_MONTHLY),
    (reports.technology_pairs, reports_sql.TECHNOLOGY_PAIRS),
    (reports.technology_share_by_category, reports_sql.TECHNOLOGY_SHARE_BY_CATEGORY),
    (reports.employer_technology_profile, reports_sql.EMPLOYER_TECHNOLOGY_PROFILE),
    (reports.list_pending_uploads, reports_sql.LIST_PENDING_UPLOADS),
    (quality.run_quality_checks, quality_sql.QUALITY_REPORT),
    (incremental.merge_silver_incremental, streams_sql.MERGED_SILVER),
    (incremental.merge_technologies_incremental, streams_sql.MERGED_TECHNOLOGIES),
    (streams.stream_first_seen_postings, streams_sql.FIRST_SEEN_POSTINGS),
    (streams.stream_merge_silver, streams_sql.MERGED_SILVER),
    (streams.stream_rows_per_file, streams_sql.ROWS_PER_FILE),
    (streams.stream_tag_technologies, streams_sql.TAGGED_RAW_ROWS),
    (streams.stream_upload_window_counts, streams_sql.UPLOAD_WINDOW_COUNTS),
    (streams.saved_search_alerts, streams_sql.SEARCH_ALERTS),
    (reviews.review_label_conflicts, reviews_sql.REVIEW_LABEL_CONFLICTS),
    (reviews.relevance_rule_agreement, reviews_sql.RELEVANCE_RULE_AGREEMENT),
    (reviews.language_threshold_calibration, reviews_sql.LANGUAGE_THRESHOLD_CALIBRATION),
    (firms.repost_clusters, firms_sql.REPOST_CLUSTERS),
]

FOLDERS = ["sf0.01", "odd"]
_CONNECTIONS: dict[str, object] = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(os.path.join(data_root(), folder))
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql(spark, folder, job, sql):
    ok, msg = compare(job(spark, os.path.join(data_root(), folder)), _con(folder), sql)
    assert ok, msg
