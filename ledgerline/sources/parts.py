"""Tables made of named parts, each a folder of its own.

A change replaces, adds or drops whole parts and leaves all others as they are:
it writes new folders and then publishes the next list of parts.  A reader takes
the latest list, so it sees the table before or after a change and never in
between, and a job that fails before publishing changes nothing.  No file is
overwritten or removed.  A table has one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LIST = "version long, part string, folder string"


def _versions(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LIST).parquet(f"{table}/parts")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _latest(spark: SparkSession, table: str) -> tuple[int, dict[str, str]]:
    versions = _versions(spark, table)
    if versions is None:
        return 0, {}
    newest = (versions.groupBy("version").agg(F.collect_list(F.struct("part", "folder")).alias("parts"))
              .orderBy(F.desc("version")).limit(1).collect())
    # A row without a part stands for a version that has none.
    return max([row["version"] for row in newest], default=0), {
        part: folder for row in newest for part, folder in row["parts"] if part is not None}


def live_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of every part of the table at ``table``; none if it was never published."""
    return _latest(spark, table)[1]


def new_part(table: str) -> str:
    """A folder, never used before, for a part that is about to be written."""
    return f"{table}/data/{uuid.uuid4().hex}"


def publish(spark: SparkSession, table: str, parts: dict[str, str]) -> None:
    """Make ``parts`` (name to folder) the table's content from now on."""
    version = _latest(spark, table)[0] + 1
    rows = [(version, part, folder) for part, folder in parts.items()] or [(version, None, None)]
    spark.createDataFrame(rows, _LIST).coalesce(1).write.mode("append").parquet(f"{table}/parts")


def read_parts(spark: SparkSession, schema, folders: list[str]) -> DataFrame:
    """The rows of all ``folders``; an empty table if there are none."""
    folders = sorted(set(folders))
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
