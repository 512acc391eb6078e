"""Orbit revisions, requests still to make and thresholds on made-up rows."""

import json

from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.operators import metrics, refetch, revisions
from orbitlake.operators.ranking import with_previous
from tests.landed_rows import at, feed, listed, orbit

ANY = {"orbital_data": None}


def _pages(spark, rows):
    """(fetch_id, fetched_at, page_number, status, body)"""
    return spark.createDataFrame([(i, 1, at(t), n, s, b) for i, t, n, s, b in rows], schemas.BROWSE_PAGE_SCHEMA)


def _lookups(spark, rows):
    """(lookup_id, asteroid_id, fetched_at, status, body)"""
    return spark.createDataFrame([(i, a, at(t), s, b) for i, a, t, s, b in rows], schemas.LOOKUP_SCHEMA)


def _page(*objects, total=3):
    return json.dumps({"page": {"total_pages": total}, "near_earth_objects": list(objects)})


def test_orbit_versions_follow_each_change(spark):
    def body(moid, **more):
        return json.dumps({"orbital_data": orbit(moid), **more})

    lookups = _lookups(spark, [
        (1, "7", "2025-01-01", 200, body("0.1")),
        (2, "7", "2025-01-01T08:00", 200, body(".1")),
        (3, "7", "2025-01-03", 200, body("0.2")),
        (4, "7", "2025-01-04", 200, json.dumps(ANY)),  # says nothing
        (5, "7", "2025-01-04", 500, body("0.9")),
        (6, "7", "2025-01-05", 200, body("bad")),
        (7, "7", "2025-01-06", 200, "{"),
        (8, "7", "2025-01-09", 200, body("0.1")),
    ])
    pages = _pages(spark, [
        (1, "2025-01-03", 0, 200, _page(listed("7", "2025-01-01", orbital_data=orbit("0.5")), {"orbital_data": orbit()})),
        (2, "2025-01-06", 0, 200, _page({"id": 7, "orbital_data": orbit(None)}, {"id": "8", "orbital_data": orbit("1")})),
    ])
    for p, k in ((pages, lookups), (pages.orderBy(F.desc("fetch_id")), lookups.orderBy(F.desc("lookup_id")))):
        rows = revisions.orbit_history(p, k).orderBy("asteroid_id", "valid_from").collect()
        days = [(r.asteroid_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.records, r.moid_au) for r in rows]
        assert days == [("7", 1, 3, 2, 0.1), ("7", 3, 5, 1, 0.2), ("7", 5, 9, 2, None), ("7", 9, None, 1, 0.1), ("8", 6, None, 1, 1.0)]
    assert revisions.orbit_history(pages.limit(0), lookups.limit(0)).count() == 0


def test_previous_row_crosses_chunks(spark):
    rows = spark.createDataFrame([(g, n) for g in "ab" for n in (3, 5, 6, 40, 41, 77)], "g string, n long")
    found = with_previous(rows, ["g"], "n", F.floor(F.col("n") / 10), ["n"]).collect()
    assert {(r.g, r.n): r.previous and r.previous.n for r in found} == {
        (g, n): p for g in "ab" for n, p in zip((3, 5, 6, 40, 41, 77), (None, 3, 5, 6, 40, 41), strict=True)
    }


def test_refetch_plan_covers_every_gap(spark):
    def response(k, status, days):
        return (k, at("2025-02-01"), "2025-01-01", "2025-01-07", status, feed({d: [listed(a, d) for a in ids] for d, ids in days.items()}))

    responses = spark.createDataFrame([
        response(1, 200, {"2025-01-02": ["1", "2"], "2025-01-03": []}),
        response(2, 429, {"2025-01-04": ["3"]}),
        response(3, 200, {f"2025-01-{d:02}": ["1"] for d in range(9, 15)}),
    ], schemas.FEED_RESPONSE_SCHEMA)
    found = refetch.feed_requests(responses, "2025-01-01", "2025-01-16").collect()
    assert sorted(r[1:] for r in found) == [("2025-01-01", "2025-01-07", 5), ("2025-01-08", "2025-01-14", 1), ("2025-01-15", "2025-01-21", 2)]
    assert refetch.feed_requests(responses, "2025-01-09", "2025-01-14").count() == 0
    lookups = _lookups(spark, [(1, "1", "2025-01-01", 200, "{}"), (2, "2", "2025-01-01", 404, "{}")])
    assert [tuple(r) for r in refetch.orbit_requests(responses, lookups).collect()] == [("orbit", "2", "2", 1)]
    pages = _pages(spark, [
        (1, "2025-01-01", 1, 200, _page(total=3)),
        (2, "2025-01-02", 4, 200, _page(total=9)),
        (3, "2025-01-02", 5, 500, _page(total=99)),
        (4, "2025-01-01", 20, 200, _page(total=30)),
    ])
    assert sorted(r[1:] for r in refetch.page_requests(pages).collect()) == [("0", "0", 1), ("2", "3", 2), ("5", "8", 4)]
    assert refetch.page_requests(pages.limit(0)).count() == 0


def test_best_threshold_tries_every_score(spark):
    rows = [("a", p, y) for p, y in ((0.9, 0), (0.4, 1), (0.4, 1), (0.3, 0), (0.2, 1), (None, 1), (float("nan"), 1))]
    rows += [("b", 0.7, 0), ("c", 0.6, 1), ("c", 0.1, 1), ("d", 0.1, 1), ("d", 0.9, 0)]
    table = spark.createDataFrame(rows, "v string, p double, y int")
    found = {r.v: tuple(r)[1:] for r in metrics.best_threshold(table, "y", "p", ["v"]).collect()}
    assert found == {
        "a": (5, 0.2, 0.75, 0.6, 1.0, 0.0),
        "b": (1, None, None, None, None, 0.0),
        "c": (2, 0.1, 1.0, 1.0, 1.0, 2 / 3),
        "d": (2, 0.1, 2 / 3, 0.5, 1.0, 0.0),
    }
