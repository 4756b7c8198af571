import datetime as dt

import pytest

from starloom.functions.search import first_hit
from starloom.plans import chart_star as cs

CASES = [
    ("track_enrichment", cs.track_enrichment_query),
    ("chart_tracks_dim", cs.chart_tracks_dim_query),
    ("chart_artists_dim", cs.chart_artists_dim_query),
    ("chart_albums_dim", cs.chart_albums_dim_query),
    ("chart_regions_dim", cs.chart_regions_dim_query),
    ("chart_album_trends", cs.chart_album_trends_query),
]


def test_first_hit_rules():
    # Made-up search answers.
    good = '{"tracks":{"items":[{"album":{"name":"A","album_type":"album","release_date":"2017"},' \
           '"popularity":null,"duration_ms":1000,"explicit":false},{"album":{}}]}}'
    hit = first_hit(good)
    assert hit["album_name"] == "A" and hit["popularity"] is None and hit["explicit"] is False
    assert first_hit('{"tracks":{"items":[]}}') is None
    assert first_hit(good[:-5]) is None
    assert first_hit('{"tracks":{"items":[{"album":{"name":"A","album_type":"x","release_date":"1"},'
                     '"duration_ms":1,"explicit":true}]}}') is None
