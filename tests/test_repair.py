"""Reconciling landed feeds with the stored feature table."""

import datetime as dt
import json

from orbitlake import schemas
from orbitlake.plans import ingest
from orbitlake.sources import tables
from orbitlake.sources.store import FeatureStore
from tests.conftest import data_dir
from tests.landed_rows import at, feed, listed, log_row, orbit, write
from tests.test_plans import plan


def test_repair_by_hand(spark, tmp_path):
    """Four feed days: one stored, one with a gap and unusable listings, one
    that lists an approach of the day before, and one without objects."""
    root = str(tmp_path / "landed")
    first = feed(
        {
            "2025-01-01": [listed("1", "2025-01-01")],
            "2025-01-02": [
                listed("1", "2025-01-02"),
                listed("1", "2025-01-02", absolute_magnitude_h=21.0),
                listed("2", "2025-01-02"),  # no orbit
                listed("3", "2025-01-02", close_approach_data=[]),
                listed(None, "2025-01-02"),
            ],
            "no day": [listed("1", "2025-01-09")],
        }
    )
    later = feed({"2025-01-03": [listed("1", "2025-01-02", absolute_magnitude_h=22.0)], "2025-01-04": []})
    responses = [(1, at("2025-01-05"), "", "", 200, first), (2, at("2025-01-06"), "", "", 200, later)]
    responses += [(3, at("2025-01-07"), "", "", 200, first), (4, at("2025-01-07"), "", "", 503, None)]
    write(spark, root, "neo_feed_responses", schemas.FEED_RESPONSE_SCHEMA, responses)
    looked_up = json.dumps({"orbital_data": orbit()})
    write(spark, root, "neo_lookups", schemas.LOOKUP_SCHEMA, [(1, "1", at("2025-01-05"), 200, looked_up)])
    stored = [log_row("1", "2025-01-01", "2025-01-02", absolute_magnitude_h=7.0)]
    write(spark, root, "neo_approaches", schemas.APPROACH_LOG_SCHEMA, stored)

    store = FeatureStore(spark, str(tmp_path / "store"))
    store.features.upsert(ingest.feature_table_build(spark, root))
    days = [dt.date(2025, 1, d) for d in (1, 2, 3, 4)]
    found = sorted(tuple(r) for r in ingest.ingest_repair(spark, root, store).collect())
    assert found == list(zip(days, (1, 1, 1, 0), (0, 1, 1, 0)))
    held = {r["close_approach_date"]: r["absolute_magnitude_h"] for r in store.features.read().collect()}
    # The stored row stays; the gap gets the listing fetched last.
    assert held == {days[0]: 7.0, days[1]: 21.0}
    assert store.latest.read().first()["close_approach_date"] == days[1]
    again = sorted(tuple(r) for r in ingest.ingest_repair(spark, root, store).collect())
    assert again == list(zip(days, (1, 1, 1, 0), (0, 0, 0, 0)))


def test_repair_expects_what_the_daily_ingest_gives(spark):
    root = data_dir("odd")
    found = {r["feed_date"]: r["expected_rows"] for r in ingest.ingest_repair(spark, root).collect()}
    responses, lookups = tables.feed_responses(spark, root), tables.lookups(spark, root)
    for day in sorted(found)[:: max(1, len(found) // 5)]:
        assert found[day] == ingest.feed_batch(responses, lookups, day, day)[2].count()


def test_listings_are_chosen_before_they_meet_orbits(spark):
    """With every join shuffled, the orbit join reads one listing per approach
    and no landed text."""
    root = data_dir("sf0.01")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, _, rows = ingest.feed_batch(tables.feed_responses(spark, root), tables.lookups(spark, root), None, None)
        text = plan(rows)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    tree = text.split("\n\n")[0].splitlines()
    join = next(i for i, line in enumerate(tree) if "SortMergeJoin" in line)
    assert "BroadcastHashJoin" not in text
    assert any("Aggregate" in line for line in tree[join : join + 8])
    # The listings come from the parsed table; only lookups are parsed here.
    assert sum("Scan parquet" in line for line in tree) == 1 and "neo_lookups" in text
