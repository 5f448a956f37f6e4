"""Small tables written for a test."""

from __future__ import annotations


def write_tables(spark, folder, **tables) -> str:
    """Write each (rows, schema) as ``<name>.parquet`` in ``folder`` and return the folder's path."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
