"""Readers for the source tables, always with their declared schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.sources import schemas


def table_path(source_dir: str, name: str) -> str:
    """Location of one source table below a data folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(source_dir, name))


def read_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A table that jobs write, or an empty one before the first write.

    Only a missing folder counts as "nothing written yet"; any other trouble is an error.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "regions")


def read_customer_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "customer_nodes")


def read_mobile_customer_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "mobile_customer_nodes")


def read_customer_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "customer_transactions")
