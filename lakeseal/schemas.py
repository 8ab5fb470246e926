"""Input table schemas and their key columns."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

OBJECT_ID_COLUMNS = ["bucket", "object_key"]
KEY_ID_COLUMNS = ["kek_label", "kek_version"]

_VERSION_FIELDS = [
    StructField("version_id", LongType()),
    StructField("bucket", StringType()),
    StructField("object_key", StringType()),
    StructField("last_modified", TimestampNTZType()),
    StructField("size", LongType()),
]
_BODY_FIELDS = [
    StructField("content", BinaryType()),
    StructField("content_length", LongType()),
    StructField("content_type", StringType()),
    StructField("content_md5", StringType()),
    StructField("sse_kms_key_id", StringType()),
    StructField("user_metadata", MapType(StringType(), StringType())),
    StructField("cipher", StringType()),
    StructField("wrapped_key", BinaryType()),
]
_FEED_FIELDS = [
    StructField("is_delete_marker", BooleanType()),
    StructField("published_at", TimestampNTZType()),
]

OBJECT_SCHEMA = StructType(_VERSION_FIELDS + _BODY_FIELDS)
OBJECT_COLUMNS = OBJECT_SCHEMA.fieldNames()
CHANGE_SCHEMA = StructType(_VERSION_FIELDS + _BODY_FIELDS + _FEED_FIELDS)
VERSION_SCHEMA = StructType(
    [*_VERSION_FIELDS, StructField("key_descriptor", StringType()), *_FEED_FIELDS]
)
MANIFEST_SCHEMA = "line_no bigint, line string"
SECRETS_SCHEMA = "revision bigint, published_at timestamp_ntz, body string"

SEGMENTED_OBJECT_SCHEMA = (
    "version_id bigint, bucket string, object_key string, last_modified timestamp_ntz,"
    " content_length bigint, segment_bytes bigint, content_md5 string, sse_kms_key_id string,"
    " key_descriptor string, wrapped_key binary"
)
SEGMENTED_OBJECT_COLUMNS = SEGMENTED_OBJECT_SCHEMA.split()[::2]
SEGMENT_SCHEMA = "version_id bigint, segment_no bigint, content binary"
SEGMENT_COLUMNS = SEGMENT_SCHEMA.split()[::2]
RANGE_REQUEST_SCHEMA = (
    "request_id bigint, version_id bigint, first_byte bigint, last_byte bigint"
)
