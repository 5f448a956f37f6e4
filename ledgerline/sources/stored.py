"""Derived data that is built once and read by every later job.

Indexes, summaries and rearranged copies are worth keeping while the files they
were made from stay as they are.  ``stored_copy`` finds the copy that belongs to
the present state of those files, or builds it.  ``stored_segments`` keeps data
that can be made file by file, so that new files leave what is there as it is.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_output_dir, shared_dir

_WHERE = "path string"


_COVERED = "folder string, path string, length long, modificationTime timestamp"


def _files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Names, sizes and times of change of all files at ``paths``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("path", "length", "modificationTime")


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of change of all files at ``paths``."""
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    found = _files(spark, paths).agg(F.count("*").alias("files"), F.sum(one).alias("digest")).first()
    return f"{found['files']}_{found['digest']}".replace("-", "m")


def _finished(spark: SparkSession, register: str) -> str | None:
    try:
        # Two jobs that built the same copy at once have both registered theirs.
        return spark.read.schema(_WHERE).parquet(register).agg(F.min("path")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored_copy(spark: SparkSession, job: str, sources: list[str], build: Callable[[str], object]) -> str:
    """The folder that ``build(folder)`` filled from the files at ``sources``.

    It is built on first use and again whenever a source file changes.  A copy
    counts only after it was written whole, so a job that fails half-way leaves
    none behind.  It lies in the shared folder, where other sessions find it too.
    """
    register = f"{shared_dir(spark)}/ledgerline/{job}/finished/{files_state(spark, sources)}"
    found = _finished(spark, register)
    if found is None:
        folder = new_output_dir(spark, job)
        build(folder)
        spark.createDataFrame([(folder,)], _WHERE).coalesce(1).write.mode("append").parquet(register)
        found = _finished(spark, register)
    return found


def _segments(spark: SparkSession, register: str, present: set[tuple]) -> dict[str, set[tuple]]:
    """Folders of finished segments whose files are all present, none of them in two."""
    covered = defaultdict(set)
    try:
        for folder, *file in spark.read.schema(_COVERED).parquet(register).collect():
            covered[folder].add(tuple(file))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    valid, seen = {}, set()
    # A segment that took in others comes before them.
    for folder, files in sorted(covered.items(), key=lambda entry: (-len(entry[1]), entry[0])):
        if files <= present and not files & seen:
            valid[folder] = files
            seen |= files
    return valid


def stored_segments(spark: SparkSession, job: str, source: str, build: Callable[[list[str], str], object]) -> list[str]:
    """Folders that ``build(files, folder)`` filled, which together cover each file at ``source`` once.

    New files get a segment of their own, which also takes in every segment up to
    twice its size.  Each segment is thus more than twice as large as the next
    smaller one, so a table that grows by many loads has few of them, and each of its
    files is read again a number of times that grows only with the logarithm of the
    loads.  If a file was changed or removed, the other files of
    its segment count as new.  The names of the table's files are held on the
    driver, as in any Spark read.
    """
    register = f"{shared_dir(spark)}/ledgerline/{job}/segments/{hashlib.sha256(source.encode()).hexdigest()[:32]}"
    present = {tuple(file) for file in _files(spark, [source]).collect()}
    valid = _segments(spark, register, present)
    new = present.difference(*valid.values())
    if not new:
        return list(valid)

    def size(files: set[tuple]) -> int:
        return sum(length for _, length, _ in files)

    for files in sorted(valid.values(), key=size):
        if size(files) <= 2 * size(new):
            new = new | files
    folder = new_output_dir(spark, job)
    build(sorted(path for path, *_ in new), folder)
    spark.createDataFrame([(folder, *file) for file in new], _COVERED).coalesce(1).write.mode("append").parquet(register)
    return [folder, *(old for old, files in valid.items() if not files & new)]
