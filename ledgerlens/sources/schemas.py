"""Declared schemas of the landed tables.

Readers always pass these schemas, so nothing is inferred from data and a
stream can start on an empty folder.
"""

from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# The usual Kafka row shape.
TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

PEOPLE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

TRIPLES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("f0", T.IntegerType()),
    T.StructField("f1", T.IntegerType()),
    T.StructField("f2", T.IntegerType()),
])

ITEM_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("emitted_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("id", T.StringType()),
])

# Which merchant took each card transaction.
PAYMENT_MERCHANTS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
])

SCHEMAS = {
    "transactions": TRANSACTIONS,
    "text_lines": TEXT_LINES,
    "topic_records": TOPIC_RECORDS,
    "people": PEOPLE,
    "triples": TRIPLES,
    "item_feed": ITEM_FEED,
    "payment_merchants": PAYMENT_MERCHANTS,
}
