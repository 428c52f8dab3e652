"""Column definitions and schemas for the customer, export, request and score tables."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "customer_id"
LABEL = "churn"
SEED = 1337

NUMERIC_COLUMNS = ("tenure", "monthly_charges", "total_charges")
CATEGORICAL_COLUMNS = ("gender", "internet_service", "contract", "payment_method")
ADDON_COLUMNS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
FLAG_COLUMNS = (
    "senior_citizen",
    "partner",
    "dependents",
    "phone_service",
    "multiple_lines",
    *ADDON_COLUMNS,
    "paperless_billing",
)

ATTRIBUTE_SCHEMA = StructType(
    [
        StructField("gender", StringType()),
        StructField("tenure", LongType()),
        StructField("internet_service", StringType()),
        StructField("contract", StringType()),
        StructField("payment_method", StringType()),
        StructField("monthly_charges", DoubleType()),
        StructField("total_charges", DoubleType()),
        *(StructField(flag, BooleanType()) for flag in FLAG_COLUMNS),
    ]
)
ATTRIBUTES = tuple(ATTRIBUTE_SCHEMA.names)

CUSTOMER_SCHEMA = StructType(
    [
        StructField(KEY, StringType()),
        *ATTRIBUTE_SCHEMA,
        StructField(LABEL, BooleanType()),
    ]
)
CUSTOMER_COLUMNS = tuple(CUSTOMER_SCHEMA.names)

# Only these three customer columns are typed in the billing export; the rest arrive as strings.
_EXPORT_TYPES = {
    "senior_citizen": IntegerType(),
    "tenure": LongType(),
    "monthly_charges": DoubleType(),
}
EXPORT_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("exported_at", TimestampNTZType()),
        *(
            StructField(name, _EXPORT_TYPES.get(name, StringType()))
            for name in CUSTOMER_COLUMNS
        ),
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("caller_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("payload", StringType()),
    ]
)

SCORE_SCHEMA = StructType(
    [
        StructField("score_id", LongType()),
        StructField(KEY, StringType()),
        StructField("model_name", StringType()),
        StructField("scored_at", TimestampNTZType()),
        StructField("probability", DoubleType()),
        StructField(LABEL, BooleanType()),
    ]
)
