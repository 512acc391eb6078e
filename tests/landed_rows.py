"""Small made-up landed responses and log rows for tests of the jobs."""

from __future__ import annotations

import datetime as dt
import json

from orbitlake import schemas

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def listed(asteroid: str | None, day: str, hazardous=False, **changes) -> dict:
    """A made-up object as a feed or catalogue lists it."""
    found = {
        "id": asteroid,
        "name": f"made up {asteroid}",
        "absolute_magnitude_h": 20.0,
        "estimated_diameter": {"kilometers": {"estimated_diameter_min": 0.5, "estimated_diameter_max": 1.5}},
        "is_potentially_hazardous_asteroid": hazardous,
        "is_sentry_object": False,
        "close_approach_data": [
            {
                "close_approach_date": day,
                "relative_velocity": {"kilometers_per_hour": "1000"},
                "miss_distance": {"kilometers": "5000"},
            }
        ],
    }
    return {**found, **changes}


def orbit(moid: str | None = "0.1", first_seen: str = "2001-02-03") -> dict:
    return {"minimum_orbit_intersection": moid, "first_observation_date": first_seen}


def feed(days: dict[str, list[dict]]) -> str:
    return json.dumps({"element_count": sum(map(len, days.values())), "near_earth_objects": days})


def log_row(asteroid: str, day: str, ingested: str, batch: int = 1, **changes) -> dict:
    """A row of the approach log, made up."""
    row = dict.fromkeys(schemas.APPROACH_LOG_SCHEMA.names, 0.5)
    row |= {"asteroid_id": asteroid, "name": f"made up {asteroid}", "close_approach_date": day}
    row |= {"is_sentry_object": 0, schemas.LABEL: 0, "first_observation_date": "2001-02-03"}
    return row | {"batch_id": batch, "ingested_at": at(ingested)} | changes


def prediction(asteroid: str, day: str, scored: str, hazardous: int | None = 0, p: float | None = 0.25, version="1", **changes) -> dict:
    """A row of the prediction log, made up."""
    row = {"asteroid_id": asteroid, "name": f"made up {asteroid}", "close_approach_date": dt.date.fromisoformat(day)}
    row |= {"first_observation_date": None, "predicted_hazardous": hazardous, "hazard_probability": p}
    return row | {"model_version": version, "source": "nasa_catalog", "scored_at": at(scored)} | changes


def write(spark, folder, name: str, schema, rows: list) -> None:
    rows = [tuple(r[c] for c in schema.names) if isinstance(r, dict) else r for r in rows]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
