"""Fixity audit of web archive replicas by hash trees.

A replica is a table of WARC records: archive file, offset and bytes.  Records
are hashed, and a tree is built over each archive: a leaf covers a range of
offsets and hashes its records in order, and every node above hashes
``FAN_OUT`` neighbouring ranges.  Equal roots prove two copies of an archive
equal.  Where roots differ, only the children of differing nodes are compared,
level by level, down to the damaged records.

The tree of a replica can be stored and compared later without its records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.sinks import stage

FAN_OUT = 16
# Width of a leaf in bytes.
LEAF_BYTES = 1 << 18


@dataclass(frozen=True)
class HashTree:
    """``records`` (archive, offset, length, hash, leaf) and ``nodes`` (archive,
    level, node, hash); level 0 holds the leaves, the last level one root per archive."""
    records: DataFrame
    nodes: DataFrame
    levels: int


def warc_record(url: Column, body: Column, date: str) -> Column:
    """The bytes of a WARC resource record for a page; NULL url and body count as empty."""
    content = F.coalesce(body, F.lit("")).cast("binary")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit(f"\r\nWARC-Date: {date}\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(content).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), content, F.lit("\r\n\r\n").cast("binary"))


def _joined_hash(order: str, hashed: str) -> Column:
    """Hash over (position, hash) of the rows of a group, in order."""
    members = F.array_sort(F.collect_list(F.struct(order, hashed)))
    lines = F.transform(members, lambda m: F.concat_ws(" ", m[order].cast("string"), m[hashed]))
    return F.sha2(F.array_join(lines, "\n"), 256)


def hash_records(records: DataFrame, content: str = "content") -> DataFrame:
    """``records`` with ``length`` and ``hash`` in place of their bytes, which are
    read once and go no further.  NULL content is hashed like empty content."""
    octets = F.coalesce(F.col(content).cast("binary"), F.lit("").cast("binary"))
    return records.withColumns({"length": F.octet_length(octets).cast("long"),
                                "hash": F.sha2(octets, 256)}).drop(content)


def build_tree(hashed: DataFrame, archive: str = "archive", offset: str = "offset",
               leaf_bytes: int = LEAF_BYTES, fan_out: int = FAN_OUT) -> HashTree:
    """Hash tree of a replica, from its records after ``hash_records``.

    Records without archive or offset can't be located and are left out.  A
    record stored twice at an offset changes the tree.  No records: no nodes.
    """
    hashed = hashed.select(
        F.col(archive).alias("archive"), F.col(offset).alias("offset"), "length", "hash",
        F.expr(f"`{offset}` div {leaf_bytes}").alias("leaf")).dropna(subset=["archive", "offset"])
    hashed = stage(hashed, "fixity_records")
    top = hashed.agg(F.max("leaf")).first()[0]
    level = hashed.groupBy("archive", F.col("leaf").alias("node")).agg(_joined_hash("offset", "hash").alias("hash"))
    nodes, levels = stage(level, "fixity_level"), 1
    level = nodes
    nodes = nodes.withColumn("level", F.lit(0))
    while top:
        top //= fan_out
        level = stage(level.groupBy("archive", F.expr(f"node div {fan_out}").alias("parent"))
                      .agg(_joined_hash("node", "hash").alias("hash"))
                      .withColumnRenamed("parent", "node"), "fixity_level")
        nodes = nodes.unionByName(level.withColumn("level", F.lit(levels)))
        levels += 1
    return HashTree(hashed, nodes, levels)


def audit(original: HashTree, replica: HashTree, fan_out: int = FAN_OUT) -> DataFrame:
    """The records in which two replicas differ: ``archive``, ``offset``, ``problem``
    ("changed", "missing" or "extra" in ``replica``) and both hashes.

    Both trees must be built with the same leaf width and fan-out.  Replicas
    of different length compare from the lower tree's root, so an archive that
    exists on one side only is found as missing or extra records.
    """
    level = min(original.levels, replica.levels) - 1
    suspects = None
    while level >= 0:
        def side(tree: HashTree, name: str, level: int = level) -> DataFrame:
            return tree.nodes.filter(F.col("level") == level).select("archive", "node", F.col("hash").alias(name))

        ours, theirs = side(original, "ours"), side(replica, "theirs")
        if suspects is not None:
            parents = suspects.withColumnRenamed("node", "parent")
            ours, theirs = (nodes.withColumn("parent", F.expr(f"node div {fan_out}"))
                            .join(parents, ["archive", "parent"], "left_semi").drop("parent")
                            for nodes in (ours, theirs))
        differing = (ours.join(theirs, ["archive", "node"], "full")
                     .filter(~F.col("ours").eqNullSafe(F.col("theirs"))).select("archive", "node"))
        suspects = stage(differing, "fixity_suspects")
        level -= 1
    leaves = suspects.withColumnRenamed("node", "leaf")

    def suspected(tree: HashTree, name: str) -> DataFrame:
        rows = tree.records.join(leaves, ["archive", "leaf"], "left_semi")
        return rows.groupBy("archive", "offset").agg(
            F.array_join(F.array_sort(F.collect_list("hash")), " ").alias(name))

    both = suspected(original, "original_hash").join(suspected(replica, "replica_hash"), ["archive", "offset"], "full")
    problem = (F.when(F.col("replica_hash").isNull(), "missing")
               .when(F.col("original_hash").isNull(), "extra").otherwise("changed"))
    return (both.filter(~F.col("original_hash").eqNullSafe(F.col("replica_hash")))
            .select("archive", "offset", problem.alias("problem"), "original_hash", "replica_hash"))
