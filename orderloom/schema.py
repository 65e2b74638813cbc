"""Schemas for messages, events and raw rows, and order status constants."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
MONEY_MEAN = DecimalType(14, 6)

# The accepted statuses in lifecycle order, which is also the tiebreaker for equal timestamps.
STATUSES = ("placed", "confirmed", "shipped", "delivered", "cancelled")
OPEN_STATUSES = ("placed", "confirmed", "shipped")
FINAL_STATUSES = ("delivered", "cancelled")

# The maximum length, in code points, of each string column in the typed raw table.
TEXT_LIMITS = {
    "order_id": 36,
    "user_id": 36,
    "product_id": 20,
    "product_name": 100,
    "category": 50,
    "status": 20,
    "city": 50,
    "payment_method": 30,
}


def _struct(types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The twelve event fields and their decoded types.
_EVENT_TYPES = {
    "order_id": StringType(),
    "user_id": StringType(),
    "product_id": StringType(),
    "product_name": StringType(),
    "category": StringType(),
    "quantity": IntegerType(),
    "unit_price": MONEY,
    "amount": MONEY,
    "status": StringType(),
    "city": StringType(),
    "payment_method": StringType(),
    "event_ts": TimestampType(),
}

EVENT_SCHEMA = _struct(_EVENT_TYPES)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)
EVENT_DDL = ", ".join(
    f"{name} {data_type.simpleString()}" for name, data_type in _EVENT_TYPES.items()
)

# Deduplication key: uniquely identifies a status event across resends.
EVENT_KEY = ("order_id", "status", "event_ts")

# In message payloads, monetary values are unrounded JSON numbers and the timestamp is an ISO 8601 string.
PAYLOAD_SCHEMA = _struct(
    _EVENT_TYPES
    | {"unit_price": DoubleType(), "amount": DoubleType(), "event_ts": StringType()}
)

RAW_SCHEMA = _struct(
    _EVENT_TYPES | {"is_high_value": BooleanType(), "ingested_at": TimestampType()}
)
RAW_COLUMNS = tuple(RAW_SCHEMA.names)

MESSAGE_SCHEMA = _struct(
    {
        "msg_offset": LongType(),
        "msg_partition": LongType(),
        "broker_ts": TimestampType(),
        "msg_key": BinaryType(),
        "msg_value": BinaryType(),
    }
)
MESSAGE_POSITION = ("msg_partition", "msg_offset")
