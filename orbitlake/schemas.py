"""Column lists and schemas shared by every job.

The feature table has one row per (asteroid_id, close_approach_date); the
latest-per-asteroid table has one row per asteroid_id; the prediction table
has one row per (asteroid_id, close_approach_date).
"""

from __future__ import annotations

from pyspark.sql import types as T

APPROACH_KEYS = ["asteroid_id", "close_approach_date"]
ENTITY_KEYS = ["asteroid_id"]

# Model inputs, in the order the classifier sees them: raw, orbital, derived.
RAW_FEATURES = [
    "est_diameter_min_km",
    "est_diameter_max_km",
    "absolute_magnitude_h",
    "relative_velocity_kmh",
    "miss_distance_km",
    "is_sentry_object",
]
ORBITAL_FEATURES = [
    "moid_au",
    "perihelion_dist_au",
    "aphelion_dist_au",
    "eccentricity",
    "semi_major_axis_au",
    "inclination_deg",
    "jupiter_tisserand",
]
DERIVED_FEATURES = [
    "est_diameter_mean_km",
    "diameter_to_distance_ratio",
    "kinetic_energy_proxy",
    "log_miss_distance_km",
    "log_kinetic_energy_proxy",
]
MODEL_FEATURES = RAW_FEATURES + ORBITAL_FEATURES + DERIVED_FEATURES

LABEL = "is_potentially_hazardous"

# Rows missing any of these cannot be scored meaningfully and are dropped.
CRITICAL_COLUMNS = ["est_diameter_min_km", "absolute_magnitude_h", "moid_au"]

# The 18 parsed columns an ingest produces before derivation, in table order.
PARSED_COLUMNS = [
    "asteroid_id",
    "name",
    "close_approach_date",
    *RAW_FEATURES,
    *ORBITAL_FEATURES,
    "first_observation_date",
    LABEL,
]
FEATURE_TABLE_COLUMNS = PARSED_COLUMNS + DERIVED_FEATURES

_INT_COLUMNS = {"is_sentry_object", LABEL}
_DATE_COLUMNS = {"close_approach_date", "first_observation_date"}
_STRING_COLUMNS = {"asteroid_id", "name"}


def _type_of(name: str) -> T.DataType:
    if name in _INT_COLUMNS:
        return T.IntegerType()
    if name in _DATE_COLUMNS:
        return T.DateType()
    if name in _STRING_COLUMNS:
        return T.StringType()
    return T.DoubleType()


FEATURE_TABLE_SCHEMA = T.StructType([T.StructField(c, _type_of(c)) for c in FEATURE_TABLE_COLUMNS])
PARSED_SCHEMA = T.StructType([T.StructField(c, _type_of(c)) for c in PARSED_COLUMNS])

# Columns the data-quality check inspects: everything but the label.
QUALITY_COLUMNS = [c for c in FEATURE_TABLE_COLUMNS if c != LABEL]

PREDICTION_OUTPUTS = ["predicted_hazardous", "hazard_probability", "model_version", "source"]
PREDICTION_TABLE_COLUMNS = [
    "asteroid_id",
    "name",
    "close_approach_date",
    "first_observation_date",
    *PREDICTION_OUTPUTS,
]
PREDICTION_LOG_COLUMNS = PREDICTION_TABLE_COLUMNS + ["scored_at"]

PREDICTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("asteroid_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("close_approach_date", T.DateType()),
        T.StructField("first_observation_date", T.DateType()),
        T.StructField("predicted_hazardous", T.IntegerType()),
        T.StructField("hazard_probability", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

# The parsed approach log as earlier ingest runs appended it.
APPROACH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("asteroid_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("close_approach_date", T.StringType()),
        *[T.StructField(c, T.IntegerType() if c in _INT_COLUMNS else T.DoubleType()) for c in RAW_FEATURES],
        *[T.StructField(c, T.DoubleType()) for c in ORBITAL_FEATURES],
        T.StructField("first_observation_date", T.StringType()),
        T.StructField(LABEL, T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

FEED_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

BROWSE_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("asteroid_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField(
            "params",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])),
        ),
        T.StructField(
            "metrics",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.DoubleType())])),
        ),
        T.StructField(
            "feature_importance",
            T.ArrayType(T.StructType([T.StructField("feature", T.StringType()), T.StructField("gain", T.DoubleType())])),
        ),
    ]
)

MODEL_ALIASES_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("alias", T.StringType()),
        T.StructField("model_version", T.LongType()),
        T.StructField("set_at", T.TimestampType()),
    ]
)

# Rejected landed objects, one row per listing (feed) or object (catalogue page).
FEED_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("feed_date", T.DateType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("asteroid_id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
BROWSE_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("asteroid_id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# One metric of one monitoring run, and one feature's drift test.
MONITORING_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)
DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("feature", T.StringType()),
        T.StructField("statistic", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("drifted", T.BooleanType()),
        T.StructField("n_reference", T.LongType()),
        T.StructField("n_current", T.LongType()),
    ]
)
