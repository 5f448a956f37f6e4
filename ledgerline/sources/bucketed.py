"""Copies of tables stored in buckets of a key, ready for repeated joins on it.

Two tables with equally many buckets of one key join bucket by bucket, without a
shuffle of either.  The copies are built once for each state of their tables.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.stored import stored_copy
from ledgerline.sources.tables import read_table, table_path

ROWS_PER_BUCKET = 1_000_000
FEWEST_BUCKETS = 8


def bucket_count(tables: list[DataFrame]) -> int:
    """Buckets that suit the largest of ``tables``, by its rows."""
    return max(FEWEST_BUCKETS, -(-max(table.count() for table in tables) // ROWS_PER_BUCKET))


def read_bucketed(spark: SparkSession, data_dir: str, name: str, key: str, buckets: int) -> DataFrame:
    """Table ``name`` from a stored copy in ``buckets`` buckets of ``key``, each sorted by it."""
    table = read_table(spark, data_dir, name)

    def catalog_name(folder: str) -> str:
        return f"{name}_by_{key}_{zlib.crc32(folder.encode()):08x}"

    def build(folder: str) -> None:
        (table.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
         .option("path", folder).saveAsTable(catalog_name(folder)))

    folder = stored_copy(spark, f"{name}_in_{buckets}_buckets_of_{key}", [table_path(data_dir, name)], build)
    found = catalog_name(folder)
    if not spark.catalog.tableExists(found):  # written by another session
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
        spark.sql(f"CREATE TABLE `{found}` ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
                  f"INTO {buckets} BUCKETS LOCATION '{folder}'")
    return spark.table(found)
