"""Declared schemas of the stored tables and the canonical column names."""

from __future__ import annotations

from pyspark.sql import types as T

TRUST_TYPE = T.DecimalType(27, 15)
SCORE_TYPE = T.DecimalType(10, 6)
SUM_TYPE = T.DecimalType(38, 6)
PERCENT_TYPE = T.DecimalType(38, 2)

JUDGMENTS = T.StructType(
    [
        T.StructField("judgment_id", T.LongType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("worker_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("_golden", T.BooleanType()),
        T.StructField("_channel", T.StringType()),
        T.StructField("_trust", TRUST_TYPE),
        T.StructField("_country", T.StringType()),
        T.StructField("airline_sentiment", T.StringType()),
        T.StructField("negativereason", T.StringType()),
        T.StructField("airline", T.StringType()),
        T.StructField("airline_sentiment_gold", T.StringType()),
        T.StructField("negativereason_gold", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

#: What Spark's ``binaryFile`` source yields; a stream needs it declared.
RAW_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

CSV_UPLOADS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

GOLD_TWEETS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("airline", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("airline_sentiment_gold", T.StringType()),
    ]
)

SENSES = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("sense_order", T.IntegerType()),
        T.StructField("pos_score", T.DecimalType(9, 6)),
        T.StructField("neg_score", T.DecimalType(9, 6)),
    ]
)

SENTIMENT_RESULTS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("sentiment_analysis", T.StringType()),
        T.StructField("airline_sentiment_gold", T.StringType()),
        T.StructField("accuracy_score", T.IntegerType()),
    ]
)

# Columns of one ingested export record: where it came from, then the typed judgment
# columns that a CSV export carries (timestamps are not part of an export).
INGESTED = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("judgment_id", T.LongType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("worker_id", T.LongType()),
        T.StructField("_golden", T.BooleanType()),
        T.StructField("_channel", T.StringType()),
        T.StructField("_trust", TRUST_TYPE),
        T.StructField("_country", T.StringType()),
        T.StructField("airline_sentiment", T.StringType()),
        T.StructField("negativereason", T.StringType()),
        T.StructField("airline", T.StringType()),
        T.StructField("airline_sentiment_gold", T.StringType()),
        T.StructField("negativereason_gold", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("problem", T.StringType()),
        T.StructField("collisions", T.ArrayType(T.StringType())),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)

# Header spellings of the export files that differ from the canonical column names:
# the short names of the original table definition and the crowd platform's id columns.
HEADER_ALIASES = {
    "golden": "_golden",
    "channel": "_channel",
    "trust": "_trust",
    "country": "_country",
    "sentiment_gold": "airline_sentiment_gold",
    "_id": "judgment_id",
    "_unit_id": "unit_id",
    "_worker_id": "worker_id",
}

# Canonical columns an export may carry, with the type each is stored as.
EXPORT_COLUMNS = [f for f in INGESTED.fields if f.name not in ("source_path", "record_no")]
