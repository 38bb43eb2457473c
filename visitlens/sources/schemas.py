"""Fixed schemas of histories, stream messages and request batches."""

from __future__ import annotations

from pyspark.sql import types as T

VISIT = T.StructType([
    T.StructField("url", T.StringType(), True),
    T.StructField("timestamp", T.LongType(), True),
])

# A labelled history, as in training files.
HISTORY = T.StructType([
    T.StructField("uid", T.StringType(), True),
    T.StructField("gender_age", T.StringType(), True),
    T.StructField("visits", T.ArrayType(VISIT, True), True),
])

# An unlabelled history, as in one stream message.
MESSAGE = T.StructType([
    T.StructField("uid", T.StringType(), True),
    T.StructField("visits", T.ArrayType(VISIT, True), True),
])

HISTORY_DDL = "struct<uid:string,gender_age:string,visits:array<struct<url:string,timestamp:bigint>>>"
MESSAGE_DDL = "struct<uid:string,visits:array<struct<url:string,timestamp:bigint>>>"

# Request batches carry visits with a url only, in one of three layouts.
REQUEST_VISITS_DDL = "array<struct<url:string>>"
REQUEST_RECORDS_DDL = f"array<struct<uid:string,visits:{REQUEST_VISITS_DDL}>>"
REQUEST_COLUMN_LISTS_DDL = f"struct<uid:array<string>,visits:array<{REQUEST_VISITS_DDL}>>"
REQUEST_COLUMN_MAPS_DDL = (f"struct<uid:map<string,string>,"
                           f"visits:map<string,{REQUEST_VISITS_DDL}>>")

# Columns of a message topic as the Kafka source exposes them.
KAFKA_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
