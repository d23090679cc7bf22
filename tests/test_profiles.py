import pytest

from adpulse.plans import profiles as P
from tests.oracle import assert_same, duck

CASES = [
    (P.event_user_keys, P.EVENT_USER_KEYS_SQL),
    (P.ad_slot_tags, P.AD_SLOT_TAGS_SQL),
    (P.app_tags, P.APP_TAGS_SQL),
    (P.channel_tags, P.CHANNEL_TAGS_SQL),
    (P.device_tags, P.DEVICE_TAGS_SQL),
    (P.keyword_tags, P.KEYWORD_TAGS_SQL),
    (P.region_tags, P.REGION_TAGS_SQL),
    (P.business_area_tags, P.BUSINESS_AREA_TAGS_SQL),
    (P.user_tag_weights, P.USER_TAG_WEIGHTS_SQL),
    (P.city_unique_devices, P.CITY_UNIQUE_DEVICES_SQL),
    (P.top_devices_by_events, P.TOP_DEVICES_BY_EVENTS_SQL),
    (P.keyword_popularity, P.KEYWORD_POPULARITY_SQL),
    (P.user_profiles, P.USER_PROFILES_SQL),
    (P.ad_slot_profiles, P.AD_SLOT_PROFILES_SQL),
    (P.tag_user_counts, P.TAG_USER_COUNTS_SQL),
    (P.profile_date_diff, P.PROFILE_DATE_DIFF_SQL),
    (P.event_tags_of, P.EVENT_TAG_EXPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_profile_query_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), duck(sf_dir), sql)


@pytest.mark.parametrize("query,sql", [CASES[0], CASES[8]], ids=["event_user_keys", "user_tag_weights"])
def test_profile_query_on_odd_rows(spark, data_root, query, sql):
    odd = data_root + "/odd"
    assert_same(query(spark, odd), duck(odd), sql)
