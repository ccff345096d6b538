"""Declared schemas of the bank's three source tables."""

from pyspark.sql import types as T

REGIONS = T.StructType([
    T.StructField("region_id", T.IntegerType()),
    T.StructField("region_name", T.StringType()),
])

CUSTOMER_NODES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

CUSTOMER_TRANSACTIONS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("txn_amount", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

TABLES = {
    "regions": REGIONS,
    "customer_nodes": CUSTOMER_NODES,
    "mobile_customer_nodes": CUSTOMER_NODES,  # customers who may change region between stays
    "customer_transactions": CUSTOMER_TRANSACTIONS,
}

LEDGER_COLUMNS = [f.name for f in CUSTOMER_TRANSACTIONS.fields]
STAY_COLUMNS = [f.name for f in CUSTOMER_NODES.fields]
