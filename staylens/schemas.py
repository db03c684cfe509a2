"""Schemas of the raw inputs. Every reader declares one to avoid the cost of schema inference."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The fields of a booking file, in file order.
BOOKING_FIELDS = (
    "id",
    "date_time",
    "user_id",
    "channel",
    "is_package",
    "guest_note",
    "srch_ci",
    "srch_co",
    "srch_adults_cnt",
    "srch_children_cnt",
    "hotel_id",
)

BOOKING_FILE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in BOOKING_FIELDS]
)

RAW_BOOKINGS_SCHEMA = StructType(
    [*BOOKING_FILE_SCHEMA, StructField("folder_year", IntegerType())]
)

# The booking change feed: one row per version received.
BOOKING_FEED_SCHEMA = StructType(
    [
        StructField("arrival_no", LongType()),
        StructField("received_at", TimestampType()),
        *RAW_BOOKINGS_SCHEMA,
    ]
)

DELIVERY_LINES_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

MESSAGES_SCHEMA = StructType(
    [
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_time", TimestampType()),
        StructField("msg_time_type", IntegerType()),
    ]
)

# The ordering key for messages in a topic: a greater (partition, offset) is treated as later.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
