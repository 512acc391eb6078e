"""DuckDB statements of what the landed-response queries return.

DuckDB's ``json_type`` returns NULL for an absent path and 'NULL' for a JSON
null, which is the distinction the validation rules turn on.
"""

from __future__ import annotations

from orbitlake.plans.sql_common import strict_date


def lenient(expr: str) -> str:
    v = f"TRY_CAST(trim({expr}, ' \t\n\r') AS DOUBLE)"
    return f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END"


def flag(o: str, key: str) -> str:
    return f"CASE WHEN json_type({o}, '$.{key}') = 'BOOLEAN' THEN CASE WHEN json_extract_string({o}, '$.{key}') = 'true' THEN 1 ELSE 0 END ELSE 0 END"


def approaches(o: str) -> str:
    return f"CASE WHEN json_type({o}, '$.close_approach_data') = 'ARRAY' THEN json_array_length({o}, '$.close_approach_data') ELSE 0 END"


def velocity(o: str) -> str:
    return lenient(f"json_extract_string({o}, '$.close_approach_data[0].relative_velocity.kilometers_per_hour')")


def distance(o: str) -> str:
    return lenient(f"json_extract_string({o}, '$.close_approach_data[0].miss_distance.kilometers')")


def reason(o: str) -> str:
    km = f"json_type({o}, '$.estimated_diameter.kilometers')"
    return f"""CASE
    WHEN {approaches(o)} = 0 THEN 'no_approaches'
    WHEN json_type({o}, '$.id') IS NULL THEN 'missing_id'
    WHEN json_type({o}, '$.id') = 'NULL' THEN 'null_id'
    WHEN json_type({o}, '$.name') IS NULL THEN 'missing_name'
    WHEN {km} IS NULL OR {km} = 'NULL' THEN 'missing_diameter'
    WHEN json_type({o}, '$.is_potentially_hazardous_asteroid') = 'NULL'
      OR json_type({o}, '$.is_sentry_object') = 'NULL' THEN 'null_flag'
    WHEN {velocity(o)} IS NULL THEN 'bad_velocity'
    WHEN {distance(o)} IS NULL THEN 'bad_distance'
  END"""


ORBIT = {
    "moid_au": "minimum_orbit_intersection",
    "perihelion_dist_au": "perihelion_distance",
    "aphelion_dist_au": "aphelion_distance",
    "eccentricity": "eccentricity",
    "semi_major_axis_au": "semi_major_axis",
    "inclination_deg": "inclination",
    "jupiter_tisserand": "jupiter_tisserand_invariant",
}


def orbit_columns(o: str, prefix: str = "$.orbital_data") -> str:
    cols = [f"{lenient(f'json_extract_string({o}, {chr(39)}{prefix}.{src}{chr(39)})')} AS {name}" for name, src in ORBIT.items()]
    cols.append(f"{strict_date(f'json_extract_string({o}, {chr(39)}{prefix}.first_observation_date{chr(39)})')} AS first_observation_date")
    return ",\n  ".join(cols)


def flat_columns(o: str, fallback_date: str | None = None, orbit: bool = True) -> str:
    km = "$.estimated_diameter.kilometers"
    date_text = f"json_extract_string({o}, '$.close_approach_data[0].close_approach_date')"
    if fallback_date:
        date_text = f"coalesce({date_text}, {fallback_date})"
    cols = [
        f"json_extract_string({o}, '$.id') AS asteroid_id",
        f"json_extract_string({o}, '$.name') AS name",
        f"{strict_date(date_text)} AS close_approach_date",
        f"{lenient(f'json_extract_string({o}, {chr(39)}{km}.estimated_diameter_min{chr(39)})')} AS est_diameter_min_km",
        f"{lenient(f'json_extract_string({o}, {chr(39)}{km}.estimated_diameter_max{chr(39)})')} AS est_diameter_max_km",
        f"{lenient(f'json_extract_string({o}, {chr(39)}$.absolute_magnitude_h{chr(39)})')} AS absolute_magnitude_h",
        f"{velocity(o)} AS relative_velocity_kmh",
        f"{distance(o)} AS miss_distance_km",
        f"{flag(o, 'is_sentry_object')} AS is_sentry_object",
    ]
    if orbit:
        cols.append(orbit_columns(o))
    cols.append(f"{flag(o, 'is_potentially_hazardous_asteroid')} AS is_potentially_hazardous")
    return ",\n  ".join(cols)


FEED_LISTINGS = """
feed AS (
  SELECT response_id, fetched_at, start_date, end_date, body::JSON AS j
  FROM neo_feed_responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body::JSON, '$.near_earth_objects') = 'OBJECT'
), days AS (
  SELECT response_id, fetched_at, start_date, end_date, k AS feed_key,
         json_extract(j, '$.near_earth_objects."' || k || '"') AS arr
  FROM feed, unnest(json_keys(j, '$.near_earth_objects')) AS t(k)
), listings AS (
  SELECT response_id, fetched_at, start_date, end_date, feed_key,
         TRY_CAST(feed_key AS DATE) AS feed_date, pos AS position,
         json_extract(arr, '$[' || pos || ']') AS o
  FROM days, unnest(range(CAST(CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr) ELSE 0 END AS BIGINT))) AS t(pos)
)"""

BROWSE_OBJECTS = """
pages AS (
  SELECT fetch_id, crawl_id, fetched_at, page_number,
         TRY_CAST(json_extract(body::JSON, '$.page.total_pages') AS BIGINT) AS total_pages, body::JSON AS j
  FROM neo_browse_pages
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
), objects AS (
  SELECT fetch_id, crawl_id, fetched_at, page_number, total_pages, pos AS position,
         json_extract(j, '$.near_earth_objects[' || pos || ']') AS o
  FROM pages, unnest(range(CAST(CASE WHEN json_type(j, '$.near_earth_objects') = 'ARRAY'
                                THEN json_array_length(j, '$.near_earth_objects') ELSE 0 END AS BIGINT))) AS t(pos)
)"""

LATEST_FETCH = """
chosen AS (
  SELECT page_number, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id, count(*) AS fetches
  FROM pages GROUP BY page_number
)"""

LATEST_LOOKUP = """
lk AS (
  SELECT lookup_id, asteroid_id, fetched_at, body::JSON AS o
  FROM neo_lookups WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body::JSON) <> 'NULL'
), latest_lookup AS (
  SELECT asteroid_id, arg_max(lookup_id, (fetched_at, lookup_id)) AS lookup_id FROM lk GROUP BY asteroid_id
), chosen_lookup AS (
  SELECT lk.* FROM lk JOIN latest_lookup USING (asteroid_id, lookup_id)
)"""

ORBIT_TABLE = f"""
orbits AS (
  SELECT asteroid_id, lookup_id,
  {orbit_columns('o')}
  FROM chosen_lookup
)"""

_ORBIT = ", ".join([*ORBIT, "first_observation_date"])

#: Lookups and catalogue objects, one record per asteroid and time, numbered by changes.
ORBIT_HISTORY = f"""
WITH {BROWSE_OBJECTS}, {LATEST_LOOKUP}, records AS (
  SELECT asteroid_id, fetched_at, 1 AS kind, lookup_id AS id, 0 AS position, o FROM lk
  UNION ALL SELECT json_extract_string(o, '$.id'), fetched_at, 0, fetch_id, position, o FROM objects
), counted AS (
  SELECT asteroid_id, fetched_at, {orbit_columns('o')} FROM records
  WHERE asteroid_id IS NOT NULL AND json_type(o, '$.orbital_data') <> 'NULL'
  QUALIFY row_number() OVER (PARTITION BY asteroid_id, fetched_at ORDER BY kind DESC, id DESC, position DESC) = 1
), marked AS (
  SELECT *, lag(fetched_at) OVER w IS NULL OR row({_ORBIT}) IS DISTINCT FROM lag(row({_ORBIT})) OVER w AS starts
  FROM counted WINDOW w AS (PARTITION BY asteroid_id ORDER BY fetched_at)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY asteroid_id ORDER BY fetched_at) AS version FROM marked
)
SELECT asteroid_id, min(fetched_at) AS valid_from, count(*) AS records, {_ORBIT},
  lead(min(fetched_at)) OVER (PARTITION BY asteroid_id ORDER BY version) AS valid_to
FROM numbered GROUP BY asteroid_id, version, {_ORBIT}"""

#: Days, pages and orbits that no successful response has, as requests.
REFETCH_PLAN = f"""
WITH RECURSIVE {FEED_LISTINGS}, {BROWSE_OBJECTS}, {LATEST_LOOKUP}, missing AS (
  SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
  WHERE strftime(d, '%Y-%m-%d') NOT IN (SELECT feed_key FROM days)
), windows AS (
  SELECT min(d) AS s FROM missing
  UNION ALL SELECT (SELECT min(d) FROM missing WHERE d > s + 6) FROM windows WHERE s IS NOT NULL
), unlanded AS (
  SELECT n, n - row_number() OVER (ORDER BY n) AS run
  FROM range((SELECT CAST(arg_max(total_pages, (fetched_at, fetch_id)) AS BIGINT) FROM pages)) t(n)
  WHERE n NOT IN (SELECT page_number FROM pages)
)
SELECT 'feed' AS kind, CAST(s AS VARCHAR) AS first_item, CAST(s + 6 AS VARCHAR) AS last_item,
  (SELECT count(*) FROM missing WHERE d BETWEEN s AND s + 6) AS missing
FROM windows WHERE s IS NOT NULL
UNION ALL SELECT 'page', CAST(min(n) AS VARCHAR), CAST(max(n) AS VARCHAR), count(*) FROM unlanded GROUP BY run
UNION ALL SELECT DISTINCT 'orbit', id, id, 1 FROM (SELECT json_extract_string(o, '$.id') AS id FROM listings)
WHERE id IS NOT NULL AND id NOT IN (SELECT asteroid_id FROM lk)"""

EXPECTED_SQL = {
    "orbit_history": ORBIT_HISTORY,
    "refetch_plan": REFETCH_PLAN,
    "feed_records": f"""
WITH {FEED_LISTINGS}
SELECT response_id, feed_date, position, json_extract_string(o, '$.id') AS asteroid_id,
       {approaches('o')} AS n_approaches
FROM listings""",
    "feed_reject_report": f"""
WITH {FEED_LISTINGS}, r AS (SELECT *, {reason('o')} AS reason FROM listings)
SELECT response_id, feed_date, position, json_extract_string(o, '$.id') AS asteroid_id, reason
FROM r WHERE reason IS NOT NULL""",
    "feed_window": f"""
WITH {FEED_LISTINGS}, bounds AS (
  SELECT max(feed_date) - 6 AS s, max(feed_date) AS e FROM listings
), ids AS (
  SELECT feed_date, response_id, json_extract_string(o, '$.id') AS asteroid_id
  FROM listings, bounds WHERE feed_date BETWEEN s AND e
)
SELECT feed_date, asteroid_id, count(*) AS listings, count(DISTINCT response_id) AS responses
FROM ids WHERE asteroid_id IS NOT NULL GROUP BY ALL""",
    "feed_envelope_check": """
WITH r AS (
  SELECT response_id, start_date, end_date,
    http_status = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_type(body::JSON, '$.near_earth_objects') = 'OBJECT' AS ok,
    CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) THEN body::JSON END AS j
  FROM neo_feed_responses
), keys AS (
  SELECT response_id, k, TRY_CAST(k AS DATE) AS d,
         json_array_length(json_extract(j, '$.near_earth_objects."' || k || '"')) AS n,
         TRY_CAST(start_date AS DATE) AS s, TRY_CAST(end_date AS DATE) AS e
  FROM r, unnest(json_keys(j, '$.near_earth_objects')) AS t(k) WHERE ok
), per AS (
  SELECT response_id, sum(coalesce(n, 0)) AS listings,
         count(*) FILTER (WHERE d IS NULL OR d < s OR d > e) AS outside,
         count(DISTINCT d) FILTER (WHERE d BETWEEN s AND e) AS inside
  FROM keys GROUP BY response_id
)
SELECT r.response_id, ok AS ok_status,
  CASE WHEN ok THEN TRY_CAST(json_extract(j, '$.element_count') AS BIGINT) END AS element_count,
  CASE WHEN ok THEN coalesce(per.listings, 0) END AS listings,
  CASE WHEN ok THEN coalesce(TRY_CAST(json_extract(j, '$.element_count') AS BIGINT) = coalesce(per.listings, 0), false) ELSE false END AS count_matches,
  CASE WHEN ok THEN coalesce(per.outside, 0) END AS days_outside,
  CASE WHEN ok THEN date_diff('day', TRY_CAST(start_date AS DATE), TRY_CAST(end_date AS DATE)) + 1 - coalesce(per.inside, 0) END AS days_missing
FROM r LEFT JOIN per USING (response_id)""",
    "browse_records": f"""
WITH {BROWSE_OBJECTS}
SELECT fetch_id, page_number, position, json_extract_string(o, '$.id') AS asteroid_id,
       {approaches('o')} AS n_approaches,
       coalesce(json_type(o, '$.orbital_data') IS NOT NULL AND json_type(o, '$.orbital_data') <> 'NULL', false) AS has_orbit
FROM objects""",
    "browse_page_range": f"""
WITH {BROWSE_OBJECTS}, inrange AS (
  SELECT * FROM pages WHERE page_number >= 0 AND page_number < total_pages
)
SELECT page_number, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id, count(*) AS fetches
FROM inrange GROUP BY page_number""",
    "browse_flat_records": f"""
WITH {BROWSE_OBJECTS}
SELECT fetch_id, position,
  {flat_columns('o')}
FROM objects WHERE {reason('o')} IS NULL""",
    "first_seen_objects": f"""
WITH {BROWSE_OBJECTS}, {LATEST_FETCH}, acc AS (
  SELECT objects.fetch_id, objects.page_number, position, json_extract_string(o, '$.id') AS asteroid_id
  FROM objects JOIN chosen USING (fetch_id) WHERE {reason('o')} IS NULL
)
SELECT asteroid_id,
  arg_min(page_number, (page_number, position)) AS page_number,
  arg_min(position, (page_number, position)) AS position,
  arg_min(fetch_id, (page_number, position)) AS fetch_id,
  count(*) AS copies
FROM acc GROUP BY asteroid_id""",
    "lookup_approaches": f"""
WITH {LATEST_LOOKUP}, a AS (
  SELECT asteroid_id, pos AS position, json_extract(o, '$.close_approach_data[' || pos || ']') AS c
  FROM chosen_lookup, unnest(range(CAST(CASE WHEN json_type(o, '$.close_approach_data') = 'ARRAY'
                                     THEN json_array_length(o, '$.close_approach_data') ELSE 0 END AS BIGINT))) AS t(pos)
)
SELECT asteroid_id, position,
  {strict_date("json_extract_string(c, '$.close_approach_date')")} AS close_approach_date,
  {lenient("json_extract_string(c, '$.relative_velocity.kilometers_per_hour')")} AS relative_velocity_kmh,
  {lenient("json_extract_string(c, '$.miss_distance.kilometers')")} AS miss_distance_km
FROM a""",
    "orbit_table": f"""
WITH {LATEST_LOOKUP}, {ORBIT_TABLE}
SELECT * FROM orbits""",
    "enrich_orbits": f"""
WITH {FEED_LISTINGS}, {LATEST_LOOKUP}, {ORBIT_TABLE}, acc AS (
  SELECT response_id, feed_date, position,
  {flat_columns('o', fallback_date='feed_key', orbit=False)}
  FROM listings WHERE {reason('o')} IS NULL
)
SELECT acc.response_id, acc.feed_date, acc.position, acc.asteroid_id, acc.name, acc.close_approach_date,
  acc.est_diameter_min_km, acc.est_diameter_max_km, acc.absolute_magnitude_h, acc.relative_velocity_kmh,
  acc.miss_distance_km, acc.is_sentry_object, orbits.moid_au, orbits.perihelion_dist_au, orbits.aphelion_dist_au,
  orbits.eccentricity, orbits.semi_major_axis_au, orbits.inclination_deg, orbits.jupiter_tisserand,
  orbits.first_observation_date, acc.is_potentially_hazardous
FROM acc LEFT JOIN orbits USING (asteroid_id)""",
    "lookup_health": """
WITH d AS (
  SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, asteroid_id, http_status FROM neo_lookups
), per_id AS (
  SELECT fetch_date, asteroid_id, count(*) AS n,
         count(*) FILTER (WHERE http_status = 200) AS ok, count(*) FILTER (WHERE http_status = 404) AS nf
  FROM d GROUP BY ALL
)
SELECT fetch_date, sum(n) AS lookups, sum(ok) AS ok, sum(nf) AS not_found, sum(n) - sum(ok) - sum(nf) AS failed,
       count(*) AS distinct_ids, count(*) FILTER (WHERE ok = 0) AS ids_without_success
FROM per_id GROUP BY fetch_date""",
    "landed_duplicate_responses": """
WITH ok AS (SELECT response_id, body FROM neo_feed_responses WHERE http_status = 200 AND body IS NOT NULL),
g AS (SELECT body, min(response_id) AS first_response_id, count(*) AS copies FROM ok GROUP BY body HAVING count(*) > 1)
SELECT response_id, first_response_id, copies FROM ok JOIN g USING (body) WHERE response_id > first_response_id""",
    "approach_version_changes": """
SELECT asteroid_id, close_approach_date,
  count(DISTINCT (name, est_diameter_min_km, est_diameter_max_km, absolute_magnitude_h, relative_velocity_kmh,
                  miss_distance_km, is_sentry_object, moid_au, perihelion_dist_au, aphelion_dist_au, eccentricity,
                  semi_major_axis_au, inclination_deg, jupiter_tisserand, first_observation_date,
                  is_potentially_hazardous)) AS versions,
  count(DISTINCT batch_id) AS batches, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
  min(is_potentially_hazardous) <> max(is_potentially_hazardous) AS label_changed
FROM neo_approaches GROUP BY asteroid_id, close_approach_date
HAVING count(DISTINCT (name, est_diameter_min_km, est_diameter_max_km, absolute_magnitude_h, relative_velocity_kmh,
                  miss_distance_km, is_sentry_object, moid_au, perihelion_dist_au, aphelion_dist_au, eccentricity,
                  semi_major_axis_au, inclination_deg, jupiter_tisserand, first_observation_date,
                  is_potentially_hazardous)) >= 2""",
    "ingest_summary": f"""
WITH t AS (
  SELECT batch_id, ingested_at, asteroid_id, is_potentially_hazardous,
    {strict_date('close_approach_date')} IS NOT NULL
      AND est_diameter_min_km IS NOT NULL AND NOT isnan(est_diameter_min_km)
      AND absolute_magnitude_h IS NOT NULL AND NOT isnan(absolute_magnitude_h)
      AND moid_au IS NOT NULL AND NOT isnan(moid_au) AS ok
  FROM neo_approaches
)
SELECT batch_id, min(ingested_at) AS ingested_at, count(*) AS rows_received,
  count(*) FILTER (WHERE ok) AS rows_parsed,
  count(*) FILTER (WHERE ok AND is_potentially_hazardous = 1) AS hazardous_rows,
  count(DISTINCT asteroid_id) FILTER (WHERE ok) AS distinct_objects
FROM t GROUP BY batch_id""",
}


def _null_profile() -> str:
    cols = [
        ("asteroid_id", "s"), ("name", "s"), ("close_approach_date", "s"),
        ("est_diameter_min_km", "d"), ("est_diameter_max_km", "d"), ("absolute_magnitude_h", "d"),
        ("relative_velocity_kmh", "d"), ("miss_distance_km", "d"), ("is_sentry_object", "i"),
        ("moid_au", "d"), ("perihelion_dist_au", "d"), ("aphelion_dist_au", "d"), ("eccentricity", "d"),
        ("semi_major_axis_au", "d"), ("inclination_deg", "d"), ("jupiter_tisserand", "d"),
        ("first_observation_date", "s"), ("is_potentially_hazardous", "i"), ("batch_id", "i"), ("ingested_at", "t"),
    ]
    parts = []
    for c, kind in cols:
        nans = f"count(*) FILTER (WHERE isnan({c}))" if kind == "d" else "0"
        blanks = f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))" if kind == "s" else "0"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"{nans} AS nans, {blanks} AS blanks FROM neo_approaches"
        )
    return "\nUNION ALL\n".join(parts)


EXPECTED_SQL["column_null_profile"] = _null_profile()


