"""Jobs over the newest catalogue records, on made-up rows."""

import json

from orbitlake import schemas
from orbitlake.operators import feature_table as ft
from orbitlake.operators import model as mdl
from orbitlake.plans import catalogue, training
from orbitlake.sources import tables
from orbitlake.sources.store import FeatureStore
from tests.conftest import data_dir
from tests.landed_rows import at, listed, log_row, orbit, write

DAY = "2025-03-01"


def _folder(spark, tmp_path, log, pages, lookups):
    """pages: (fetched_at, objects); lookups: (asteroid_id, fetched_at, body)"""
    root = str(tmp_path / "tables")
    write(spark, root, "neo_approaches", schemas.APPROACH_LOG_SCHEMA, log)
    bodies = [(k, 1, at(t), k, 200, json.dumps({"near_earth_objects": found})) for k, (t, found) in enumerate(pages)]
    write(spark, root, "neo_browse_pages", schemas.BROWSE_PAGE_SCHEMA, bodies)
    write(spark, root, "neo_lookups", schemas.LOOKUP_SCHEMA, [(k, a, at(t), 200, json.dumps(b)) for k, (a, t, b) in enumerate(lookups)])
    return root


def test_refresh_applies_newer_records_once(spark, tmp_path):
    log = [log_row("1", d, "2025-02-01") for d in (DAY, "2025-03-09")]
    log += [log_row("1", "2025-04-01", "2025-06-01"), log_row("2", DAY, "2025-02-01"), log_row("3", DAY, "2025-02-01", moid_au=0.1)]
    unchanged = {"orbital_data": {"minimum_orbit_intersection": "0.1"}}
    newer = listed("1", DAY, True, name="renamed", absolute_magnitude_h=None, orbital_data=orbit("0.25", "not-a-date"))
    pages = [("2025-05-01", [newer, listed("2", DAY, True)]), ("2025-04-01", [listed("1", DAY, name="older")])]
    root = _folder(spark, tmp_path, log, pages, [("2", "2025-05-01", {"is_sentry_object": True}), ("3", "2025-05-01", unchanged)])
    store = FeatureStore(spark, str(tmp_path / "store"))
    store.features.upsert(ft.build_feature_table(tables.approach_log(spark, root)))
    store.latest.upsert(ft.build_latest_table(store.features.read()))
    before = {(r.asteroid_id, str(r.close_approach_date)): r for r in store.features.read().collect()}

    rows = {(r.asteroid_id, str(r.close_approach_date)): r for r in catalogue.catalogue_refresh(spark, root, store).collect()}
    assert set(rows) == {("1", DAY), ("1", "2025-03-09"), ("2", DAY)}
    one, two = rows["1", DAY], rows["2", DAY]
    assert (one.name, one.moid_au, one.is_potentially_hazardous, one.label_changed) == ("renamed", 0.25, 1, True)
    assert (one.absolute_magnitude_h, str(one.first_observation_date), one.est_diameter_mean_km) == (0.5, "2001-02-03", 1.0)
    assert one.relative_velocity_kmh == before["1", DAY].relative_velocity_kmh
    # A lookup fetched at the same time comes before the page; it tells one flag alone.
    assert (two.is_sentry_object, two.name, two.label_changed) == (1, "made up 2", False)
    after = {(r.asteroid_id, str(r.close_approach_date)): r for r in store.features.read().collect()}
    assert after == before | {k: type(before[k])(*[r[c] for c in before[k].__fields__]) for k, r in rows.items()}
    latest = {r.asteroid_id: r.is_sentry_object for r in store.latest.read().collect()}
    assert latest == {"1": 0, "2": 1, "3": 0}
    assert catalogue.catalogue_refresh(spark, root, store).count() == 0


def test_future_approaches_come_from_the_newest_record(spark, tmp_path, monkeypatch):
    def approach(day, speed="10", body="Earth", distance="20"):
        return {
            "close_approach_date": day,
            "relative_velocity": {"kilometers_per_hour": speed},
            "miss_distance": {"kilometers": distance},
            "orbiting_body": body,
        }

    found = [approach("2025-12-31"), approach("2026-01-01", " 11 "), approach("2026-01-01", "12"), approach("2030-01-01", body="Venus")]
    found += [approach("2031-01-01", "fast"), approach("2032-01-01", distance=""), approach("2033-02-30"), approach("2199-01-01", "13")]
    full = listed("1", DAY, close_approach_data=found, orbital_data=orbit())
    nameless = {k: v for k, v in full.items() if k != "name"}
    pages = [
        ("2025-05-01", [full, listed("2", DAY, close_approach_data=found, is_sentry_object=None, orbital_data=orbit())]),
        ("2025-04-01", [{**full, "close_approach_data": [approach("2027-01-01")]}]),
        ("2025-06-01", [nameless, listed("3", DAY, close_approach_data=found)]),  # 3 has no orbit
    ]
    root = _folder(spark, tmp_path, [], pages, [])
    for name in ("model_runs", "model_aliases"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    model = training.fitted_model(spark, data_dir("sf0.001"), params=mdl.TreeParams(rounds=2))[0]
    monkeypatch.setattr(catalogue, "champion_model", lambda *_: model)
    rows = catalogue.future_approach_scores(spark, root).orderBy("close_approach_date").collect()
    assert [(r.asteroid_id, str(r.close_approach_date), r.relative_velocity_kmh) for r in rows] == [
        ("1", "2026-01-01", 11.0), ("1", "2199-01-01", 13.0),
    ]
    assert all(0 <= r.hazard_probability <= 1 and r.model_version for r in rows)
