"""Fixed schemas of the warehouse layers.

Every read of raw data uses an explicit schema: inference is slow on large inputs and silently
changes types when a file holds odd values.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns a tracker writes for one event, in file order.
EVENT_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

# Funnel stages counted by the marts, in funnel order.
STAGES = ["view", "cart", "purchase"]

# Event types the detail layer accepts as known.
KNOWN_EVENT_TYPES = ["view", "cart", "purchase", "remove_from_cart"]

RAW_EVENT_FIELDS = [
    T.StructField("event_time", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
]

# A raw event as one monthly CSV file holds it.
RAW_EVENT_SCHEMA = T.StructType(RAW_EVENT_FIELDS)

# The raw layer: raw events plus the month partition of the file they arrived in.
RAW_LAYER_SCHEMA = T.StructType(RAW_EVENT_FIELDS + [T.StructField("dt_month", T.StringType())])

# The detail layer (warehouse form): parsed time, price flag and the UTC day partition last.
DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        *RAW_EVENT_FIELDS[1:],
        T.StructField("price_is_illegal", T.IntegerType()),
        T.StructField("dt", T.DateType()),
    ]
)

DETAIL_COLUMNS = [f.name for f in DETAIL_SCHEMA.fields]

# The detail layer as the file job writes it: raw text time kept, parsed time added.
FILE_DETAIL_SCHEMA = T.StructType(
    RAW_EVENT_FIELDS
    + [
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("dt", T.DateType()),
        T.StructField("price_is_illegal", T.IntegerType()),
    ]
)

FUNNEL_MART_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("session_count", T.LongType()),
        T.StructField("user_count", T.LongType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("brand", T.StringType()),
    ]
)

RETENTION_MART_SCHEMA = T.StructType(
    [
        T.StructField("cohort_date", T.DateType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("retention_count", T.LongType()),
        T.StructField("cohort_size", T.LongType()),
        T.StructField("retention_rate", T.DoubleType()),
    ]
)

RFM_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
    ]
)

RFM_SERVING_SCHEMA = T.StructType(
    RFM_METRICS_SCHEMA.fields
    + [
        T.StructField("r_score", T.IntegerType()),
        T.StructField("f_score", T.IntegerType()),
        T.StructField("m_score", T.IntegerType()),
        T.StructField("fm_score", T.IntegerType()),
        T.StructField("rfm_segment", T.StringType()),
    ]
)

CLUSTER_MART_SCHEMA = T.StructType(
    RFM_METRICS_SCHEMA.fields + [T.StructField("prediction", T.IntegerType())]
)

# Schemas of the marts by their serving names, used to read exported CSV back with types.
MART_SCHEMAS = {
    "funnel_stats": FUNNEL_MART_SCHEMA,
    "user_retention": RETENTION_MART_SCHEMA,
    "user_rfm": RFM_SERVING_SCHEMA,
    "user_clusters": CLUSTER_MART_SCHEMA,
}
