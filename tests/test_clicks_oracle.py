"""Click jobs agree with their DuckDB statements on real and odd tables."""

import pytest

from gaugeline.plans import clicks as P
from tests.oracle import assert_same_rows

CASES = [
    (P.message_dedup, P.MESSAGE_DEDUP_SQL),
    (P.click_decode, P.CLICK_DECODE_SQL),
    (P.click_rejects, P.CLICK_REJECTS_SQL),
    (P.click_families, P.CLICK_FAMILIES_SQL),
    (P.click_latest, P.CLICK_LATEST_SQL),
    (P.click_reject_summary, P.CLICK_REJECT_SUMMARY_SQL),
    (P.click_replay_versions, P.CLICK_REPLAY_VERSIONS_SQL),
    (P.click_event_lag, P.CLICK_EVENT_LAG_SQL),
    (P.click_publish, P.CLICK_PUBLISH_SQL),
    (P.click_store_flat, P.CLICK_STORE_FLAT_SQL),
    (P.click_store_changes, P.CLICK_STORE_CHANGES_SQL),
    (P.click_rollup, P.CLICK_ROLLUP_SQL),
    (P.click_rollup_by_day, P.CLICK_ROLLUP_BY_DAY_SQL),
    (P.click_hourly_traffic, P.CLICK_HOURLY_TRAFFIC_SQL),
    (P.top_urls_by_country, P.TOP_URLS_BY_COUNTRY_SQL),
    (P.user_activity, P.USER_ACTIVITY_SQL),
    (P.agent_mix, P.AGENT_MIX_SQL),
    (P.city_rollup, P.CITY_ROLLUP_SQL),
    (P.dwell_by_url, P.DWELL_BY_URL_SQL),
    (P.user_sessions, P.USER_SESSIONS_SQL),
    (P.page_transitions, P.PAGE_TRANSITIONS_SQL),
    (P.user_retention, P.USER_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), sql, root)
