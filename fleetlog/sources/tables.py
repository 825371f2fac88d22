"""Access to the input tables of a fleet: one Parquet table per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("uplinks", "server_log", "devices", "networks", "power_profiles")


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (a folder or a single Parquet file)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
