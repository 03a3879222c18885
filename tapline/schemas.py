"""Declared schemas of the raw logs, the canonical logs and the feature table."""

from pyspark.sql import types as T

# Raw logs as the collectors store them.
RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("event_data", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

RAW_PAY_SCHEMA = T.StructType([
    T.StructField("pay_date", T.DateType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("value_prop", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Canonical names used by every operator.
USER = "user_id"
ITEM = "value_prop_id"
TIME = "timestamp"
AMOUNT = "amount"
KEYS = (USER, ITEM)
EVENT_KEYS = (USER, ITEM, TIME)

# Columns each canonical log must carry before features are built.
REQUIRED_COLUMNS = {
    "prints": (USER, ITEM, TIME),
    "taps": (USER, ITEM, TIME),
    "pays": (USER, ITEM, TIME, AMOUNT),
}

FEATURE_COLUMNS = (
    "user_id", "value_prop_id", "timestamp", "clicked",
    "print_count_3w", "tap_count_3w", "pay_count_3w", "total_amount_3w",
)

FEATURE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("value_prop_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("clicked", T.IntegerType()),
    T.StructField("print_count_3w", T.LongType()),
    T.StructField("tap_count_3w", T.LongType()),
    T.StructField("pay_count_3w", T.LongType()),
    T.StructField("total_amount_3w", T.DoubleType()),
])

# A feature export is the feature table tagged with the run that produced it.
EXPORT_SCHEMA = T.StructType([T.StructField("run_id", T.StringType())] + FEATURE_SCHEMA.fields)

# Expected types of an exported feature table, as a substring contract:
# an actual type passes when its name contains the expected text.
FEATURE_TYPE_CONTRACT = {
    "user_id": "string",
    "value_prop_id": "string",
    "timestamp": "timestamp",
    "clicked": "int",
    "print_count_3w": "int",
    "tap_count_3w": "int",
    "pay_count_3w": "int",
    "total_amount_3w": "double",
}

FEATURE_NAMES = ("print_count_3w", "tap_count_3w", "pay_count_3w", "total_amount_3w")
