"""Access to the landed Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, base).positions`` reads positions.parquet."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def read_dimension(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """A dimension from a database through Spark's JDBC source; the query runs in the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
