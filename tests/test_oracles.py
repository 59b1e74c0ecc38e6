"""Jobs against their plain-SQL statements, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from bidscope.plans import estimates, identity, ingest, outputs, places, profiling, reports, streams
from conftest import assert_same

CASES = [
    (ingest.log_rejects, ingest.LOG_REJECTS_SQL),
    (ingest.ingest_audit, ingest.INGEST_AUDIT_SQL),
    (ingest.app_dict_scan, ingest.APP_DICT_SCAN_SQL),
    (ingest.app_dict_publish, ingest.APP_DICT_PUBLISH_SQL),
    (ingest.stopwords_scan, ingest.STOPWORDS_SCAN_SQL),
    (ingest.has_device_id, ingest.HAS_DEVICE_ID_SQL),
    (ingest.primary_user_id, ingest.PRIMARY_USER_ID_SQL),
    (ingest.all_user_ids, ingest.ALL_USER_IDS_SQL),
    (ingest.app_name_backfill, ingest.APP_NAME_BACKFILL_SQL),
    (reports.request_flags, reports.REQUEST_FLAGS_SQL),
    (reports.exposure_flags, reports.EXPOSURE_FLAGS_SQL),
    (reports.bid_measures, reports.BID_MEASURES_SQL),
    (reports.funnel_flags, reports.FUNNEL_FLAGS_SQL),
    (places.geo_bbox_filter, places.GEO_BBOX_FILTER_SQL),
    (places.geo_cells, places.GEO_CELLS_SQL),
    (places.geo_cache_lookup, places.GEO_CACHE_LOOKUP_SQL),
    (profiling.tag_all, profiling.TAG_ALL_SQL),
    (profiling.session_profiles, profiling.SESSION_PROFILES_SQL),
    (profiling.profile_window_sum, profiling.PROFILE_WINDOW_SUM_SQL),
    (profiling.top_keywords, profiling.TOP_KEYWORDS_SQL),
    (profiling.profile_text, profiling.PROFILE_TEXT_SQL),
    (reports.business_area_funnel, reports.BUSINESS_AREA_FUNNEL_SQL),
    (places.geo_response_scan, places.GEO_RESPONSE_SCAN_SQL),
    (places.business_areas_extract, places.BUSINESS_AREAS_EXTRACT_SQL),
    (places.poi_explode, places.POI_EXPLODE_SQL),
    (places.poi_area_counts, places.POI_AREA_COUNTS_SQL),
    (places.poi_type_counts, places.POI_TYPE_COUNTS_SQL),
    (places.poi_by_id, places.POI_BY_ID_SQL),
    (places.geo_cache_runs, places.GEO_CACHE_RUNS_SQL),
    (places.geo_cache_refresh, places.GEO_CACHE_REFRESH_SQL),
    (profiling.tag_ad_slot, profiling.TAG_AD_SLOT_SQL),
    (profiling.tag_app, profiling.TAG_APP_SQL),
    (profiling.tag_channel, profiling.TAG_CHANNEL_SQL),
    (profiling.tag_keywords, profiling.TAG_KEYWORDS_SQL),
    (profiling.stopword_filter, profiling.STOPWORD_FILTER_SQL),
    (reports.app_dict_join, reports.APP_DICT_JOIN_SQL),
    (profiling.tag_region, profiling.TAG_REGION_SQL),
    (profiling.tag_business_area, profiling.TAG_BUSINESS_AREA_SQL),
    (profiling.daily_session_profiles, profiling.DAILY_SESSION_PROFILES_SQL),
    (profiling.tag_device, profiling.TAG_DEVICE_SQL),
    (ingest.log_typed, ingest.LOG_TYPED_SQL),
    (ingest.parquet_sink, ingest.PARQUET_SINK_SQL),
    (reports.parquet_scan, reports.PARQUET_SCAN_SQL),
    (streams.stream_log_to_parquet, streams.STREAM_LOG_TO_PARQUET_SQL),
    (streams.stream_region_funnel, streams.STREAM_REGION_FUNNEL_SQL),
    (outputs.report_json_sink_job, outputs.REPORT_JSON_SINK_SQL),
    (outputs.report_text_sink_job, outputs.REPORT_TEXT_SINK_SQL),
    (streams.stream_ingest, streams.STREAM_INGEST_SQL),
    (streams.stream_advertiser_spend, streams.STREAM_ADVERTISER_SPEND_SQL),
    (streams.stream_values, streams.STREAM_VALUES_SQL),
    (streams.stream_resume, streams.STREAM_RESUME_SQL),
    (streams.stream_offset_ledger, streams.STREAM_OFFSET_LEDGER_SQL),
    (identity.identity_edges, identity.IDENTITY_EDGES_SQL),
    (identity.connected_components, identity.CONNECTED_COMPONENTS_SQL),
    (identity.component_members, identity.COMPONENT_MEMBERS_SQL),
    (identity.component_sizes, identity.COMPONENT_SIZES_SQL),
    (identity.unified_profiles, identity.UNIFIED_PROFILES_SQL),
    (identity.profile_preview, identity.PROFILE_PREVIEW_SQL),
    (identity.identity_vertices, identity.IDENTITY_VERTICES_SQL),
    (identity.component_join, identity.COMPONENT_JOIN_SQL),
    (estimates.approx_distinct_devices_by_app, estimates.APPROX_DISTINCT_DEVICES_BY_APP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_log_scan_matches_sql(spark, sf001, duck):
    got = ingest.log_scan(spark, sf001)
    assert_same(got, duck, ingest.LOG_SCAN_SQL)
