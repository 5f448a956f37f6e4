"""Reading the Parquet tables.

Every table is one Parquet file or folder named ``<table>.parquet`` inside a
data folder.  Reads are lazy, so Catalyst prunes columns and pushes filters
into the Parquet scan of whatever query is built on top.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

# Declared column types of the store, invoicing, HR and blog tables.
INVOICES_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("number", T.StringType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("invoice_total", T.DecimalType(9, 2)),
    T.StructField("payment_total", T.DecimalType(9, 2)),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("payment_date", T.DateType()),
])

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("invoice_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("amount", T.DecimalType(9, 2)),
    T.StructField("payment_method", T.IntegerType()),
])

# The audit table's DDL: every column NOT NULL, action_type at most 50 characters.
PAYMENTS_AUDIT_SCHEMA = T.StructType([
    T.StructField("client_id", T.LongType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("amount", T.DecimalType(9, 2), False),
    T.StructField("action_type", T.StringType(), False),
    T.StructField("action_date", T.TimestampNTZType(), False),
])
PAYMENTS_AUDIT_MAX_LENGTHS = {"action_type": 50}

CUSTOMERS_COLUMNS = ["customer_id", "first_name", "last_name", "birth_date",
                     "phone", "state", "points"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_grown(spark: SparkSession, data_dir: str, name: str, *added: str) -> DataFrame:
    """Table ``name`` with the rows that jobs wrote to the folders ``added``."""
    table = read_table(spark, data_dir, name)
    return table.unionByName(spark.read.schema(table.schema).parquet(*added)) if added else table


def schema_problems(actual: T.StructType, declared: T.StructType) -> list[str]:
    """The declared columns that are missing or stored under another type.

    Nullability is not compared: Parquet accepts NULL in a NOT NULL column,
    so NULL rules are checked on the rows (see ``sinks.write_typed``).
    """
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    return problems


def _check_files(declared: T.StructType) -> Callable:
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path in batch["path"]:
                files, name = FileSystem.from_uri(path)
                stored = from_arrow_schema(pq.read_schema(name, filesystem=files))
                found += [(path, problem) for problem in schema_problems(stored, declared)]
            yield pd.DataFrame(found, columns=["path", "problem"])

    return check


def read_typed(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read ``path`` under a declared schema; ``TypeError`` if any file departs from it.

    Spark fills a column that a file lacks with NULL and widens narrower types
    without a word, so every file's own schema is compared first, from its
    footer and in parallel.  The error names each kind of departure with one
    file that has it and their number.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(path).select("path"))
    problems = (files.mapInPandas(_check_files(declared), "path string, problem string")
                .groupBy("problem").agg(F.min("path").alias("path"), F.count("*").alias("files")).collect())
    if problems:
        raise TypeError("schema mismatch: " + "; ".join(
            f"{p['problem']} ({p['files']} files, such as {p['path']})" for p in problems))
    return spark.read.schema(declared).parquet(path)


# Table property that marks the tables made by ``register_in_namespace``.
REGISTERED_BY = "registered_by"


def register_in_namespace(spark: SparkSession, namespace: str, name: str, path: str,
                          location: str) -> str:
    """Expose the Parquet data at ``path`` as catalog table ``namespace.name``.

    The database is created under ``location`` (a shared folder); the table is
    an external table over the existing files, so nothing is copied.
    A table that this function registered before is replaced.  Any other table
    of that name is left alone and raises ``ValueError``.  Returns the
    qualified name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    qualified = f"`{namespace}`.`{name}`"
    if spark.catalog.tableExists(qualified):
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
        if properties.get(REGISTERED_BY) != __name__:
            raise ValueError(f"{qualified} exists and was not registered from files; it is left as it is")
        spark.sql(f"DROP TABLE {qualified}")  # an external table: its files stay
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}' "
              f"TBLPROPERTIES ('{REGISTERED_BY}' = '{__name__}')")
    return qualified
