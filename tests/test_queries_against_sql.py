"""Every query that SQL can state gives the same rows as DuckDB: on the supplied, odd and empty tables."""

from functools import partial

import pytest

from tests.support import assert_matches_sql, get_supplied_data_dir
from threatlens.queries import (
    dashboard,
    dashboard_sql,
    enrichment,
    enrichment_sql,
    features,
    features_sql,
    feed,
    feed_sql,
    logs,
    logs_sql,
    streams,
    streams_sql,
    uploads,
    uploads_sql,
    verdicts,
    verdicts_sql,
)
from threatlens.session import side_by_side

REFERENCE_SQL = {
    enrichment.enrich_incidents: enrichment_sql.ENRICHED_INCIDENTS,
    enrichment.clean_security_events: enrichment_sql.CLEAN_SECURITY_EVENTS,
    enrichment.clean_attack_sessions: enrichment_sql.CLEAN_ATTACK_SESSIONS,
    enrichment.event_profile: enrichment_sql.EVENT_PROFILE,
    enrichment.session_profile: enrichment_sql.SESSION_PROFILE,
    enrichment.join_coverage: enrichment_sql.JOIN_COVERAGE,
    enrichment.stage_counts: enrichment_sql.STAGE_COUNTS,
    enrichment.impact_by_attack: enrichment_sql.IMPACT_BY_ATTACK,
    enrichment.yearly_totals: enrichment_sql.YEARLY_TOTALS,
    enrichment.severity_vs_data: enrichment_sql.SEVERITY_VS_DATA,
    enrichment.attack_overview: enrichment_sql.ATTACK_OVERVIEW,
    enrichment.preview_enriched: enrichment_sql.ENRICHED_PREVIEW,
    dashboard.dashboard_refresh: dashboard_sql.DASHBOARD_PANELS,
    dashboard.serve_published_dashboard: dashboard_sql.FULL_DASHBOARD,
    dashboard.dataset_status: dashboard_sql.DATASET_STATUS,
    dashboard.filter_incidents: dashboard_sql.CRITICAL_SERVICE_INCIDENTS,
    dashboard.filter_domains: dashboard_sql.FILTER_DOMAINS,
    dashboard.incident_detail: dashboard_sql.INCIDENT_DETAIL,
    dashboard.kpis: dashboard_sql.KPIS,
    dashboard.attack_share: dashboard_sql.ATTACK_SHARE,
    dashboard.loss_by_year_attack: dashboard_sql.LOSS_BY_YEAR_ATTACK,
    dashboard.incidents_by_year_attack: dashboard_sql.INCIDENTS_BY_YEAR_ATTACK,
    dashboard.avg_loss_by_attack: dashboard_sql.AVG_LOSS_BY_ATTACK,
    dashboard.incidents_by_industry: dashboard_sql.INCIDENTS_BY_INDUSTRY,
    dashboard.severity_by_attack: dashboard_sql.SEVERITY_BY_ATTACK,
    dashboard.data_by_attack: dashboard_sql.DATA_BY_ATTACK,
    dashboard.top_countries_by_incidents: dashboard_sql.TOP_COUNTRIES_BY_INCIDENTS,
    dashboard.top_countries_by_loss: dashboard_sql.TOP_COUNTRIES_BY_LOSS,
    uploads.load_incident_files: uploads_sql.LOADED_INCIDENTS,
    uploads.load_event_files: uploads_sql.LOADED_EVENTS,
    uploads.load_session_files: uploads_sql.LOADED_SESSIONS,
    uploads.infer_file_schemas: uploads_sql.FILE_SCHEMAS,
    uploads.validate_uploads: uploads_sql.UPLOAD_VALIDATION_RESULTS,
    uploads.enrich_uploaded_files: uploads_sql.ENRICHED_UPLOADS,
    uploads.merge_uploaded_incidents: uploads_sql.HISTORY_WITH_UPLOADS,
    uploads.merge_late_events: uploads_sql.ENRICHED_WITH_LATE_EVENTS,
    logs.normalize_logs: logs_sql.NORMALIZED_LOGS,
    logs.audit_log_lines: logs_sql.LINE_AUDIT,
    logs.quarantined_log_lines: logs_sql.QUARANTINED_LINES,
    logs.log_attack_types: logs_sql.MATCHED_KEYWORDS,
    logs.classify_logs_site_rules: logs_sql.SITE_RULE_CLASSIFICATIONS,
    logs.map_logs_site_aliases: logs_sql.EXTENDED_KEY_FIELDS,
    logs.log_fallback_counts: logs_sql.FALLBACK_COUNTS,
    logs.log_key_inventory: logs_sql.KEY_INVENTORY,
    logs.log_source_profile: logs_sql.SOURCE_PROFILE,
    feed.read_live_feed: feed_sql.PARSED_FEED_LINES,
    feed.append_live_feed: feed_sql.FEED_AS_WRITTEN,
    feed.live_summary: feed_sql.LIVE_SUMMARY,
    feed.recent_events: feed_sql.RECENT_EVENTS,
    feed.drop_feed_replays: feed_sql.DEDUPLICATED_FEED,
    feed.live_vs_history: feed_sql.LIVE_VS_HISTORY,
    feed.archive_feed_daily: feed_sql.DAILY_METRICS,
    streams.stream_normalize_logs: logs_sql.NORMALIZED_LOGS,
    streams.monitor_logs_live: streams_sql.MONITORING_METRICS,
    streams.monitor_external_feed: streams_sql.EXTERNAL_FEED_PANEL,
    streams.stream_live_summary: feed_sql.LIVE_SUMMARY,
    streams.stream_recent_events: feed_sql.RECENT_EVENTS,
    streams.stream_feed_hourly: streams_sql.HOURLY_METRICS,
    streams.stream_event_profile: enrichment_sql.EVENT_PROFILE,
    streams.stream_enrich_live_events: streams_sql.ENRICHED_LIVE_EVENTS,
    features.drop_incomplete_sessions: features_sql.COMPLETE_SESSIONS,
    features.category_cardinality: features_sql.CATEGORY_CARDINALITY,
    features.index_categories: features_sql.CATEGORY_DICTIONARIES,
    features.one_hot_sessions: features_sql.ONE_HOT_SESSIONS,
    features.assemble_outcome_features: features_sql.OUTCOME_FEATURES,
    features.scale_features: features_sql.SCALED_FEATURES,
    features.encode_new_sessions: features_sql.ENCODED_UPLOADS,
    verdicts.prediction_distribution: verdicts_sql.PREDICTION_DISTRIBUTION,
    verdicts.compare_models: verdicts_sql.MODEL_COMPARISON,
    verdicts.per_class_metrics: verdicts_sql.PER_CLASS_METRICS,
    verdicts.confusion_matrix: verdicts_sql.CONFUSION_MATRIX,
    verdicts.roc_auc: verdicts_sql.ROC_AUC,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_equals_sql(spark, query, odd_dir, empty_dir):
    def check(data_dir):
        try:
            assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    side_by_side(
        spark,
        [
            partial(check, data_dir)
            for data_dir in (get_supplied_data_dir("sf0.001"), odd_dir, empty_dir)
        ],
    )
