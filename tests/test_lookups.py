import pytest

from adpulse.plans import dictionary as D
from adpulse.plans import geo as G
from adpulse.plans import poi as O
from tests.oracle import assert_same, duck

CASES = [
    (D.publish_app_dictionary, D.PUBLISH_APP_DICTIONARY_SQL),
    (D.app_dictionary_conflicts, D.APP_DICTIONARY_CONFLICTS_SQL),
    (D.app_dictionary_rejects, D.APP_DICTIONARY_REJECTS_SQL),
    (D.unknown_app_events, D.UNKNOWN_APP_EVENTS_SQL),
    (O.poi_area_counts, O.POI_AREA_COUNTS_SQL),
    (O.poi_type_counts, O.POI_TYPE_COUNTS_SQL),
    (O.response_business_areas, O.RESPONSE_BUSINESS_AREAS_SQL),
    (O.geocode_response_audit, O.GEOCODE_RESPONSE_AUDIT_SQL),
    (G.cell_event_counts, G.CELL_EVENT_COUNTS_SQL),
    (G.uncached_area_cells, G.UNCACHED_AREA_CELLS_SQL),
    (G.refresh_area_cache, G.REFRESH_AREA_CACHE_SQL),
    (G.funnel_by_business_area, G.FUNNEL_BY_BUSINESS_AREA_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_lookup_query_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), duck(sf_dir), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_lookup_query_on_odd_rows(spark, data_root, query, sql):
    odd = data_root + "/odd"
    assert_same(query(spark, odd), duck(odd), sql)
