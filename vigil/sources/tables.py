"""Loading the monitoring tables.

Every table is one Parquet dataset named after the table inside a root
folder.  Reads are lazy, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.session import pin_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the root folder."""
    pin_utc(spark)
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Named access to the tables of one folder: ``Tables(spark, root).alarm``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        pin_utc(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return load(self.spark, self.root, name)
