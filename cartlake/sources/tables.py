"""Reading and storing Parquet tables by name under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartlake.session import configure


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    configure(spark)
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """The landing-zone tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = configure(spark)
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
