"""Deals documents to shards down a tree of regions and racks.

At every level a document draws a number for each branch from a hash of its key
and the branch's name, weighted by what the branch can hold, and follows the
smallest. A branch's draw depends on nothing but its own weight, so documents move
only towards branches that gained weight and away from those that lost it; places
within all other branches stay as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import run_dir

#: A branch's name to its own branches, or a shard's number to its weight.
Tree = dict

#: Rows of the table of part sizes, which is sent to every task.
MAX_PARTS = 1 << 16


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> Tree:
    """Shards 0 to ``shards - 1`` of equal weight, in racks and regions of equal size."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        region = rack // racks_per_region
        tree.setdefault(f"region {region}", {}).setdefault(f"rack {rack}", {})[shard] = 1.0
    return tree


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` and a new ``shard`` in a region of its own, which alone takes documents from others."""
    return tree | {f"region of {shard}": {f"rack of {shard}": {shard: weight}}}


def weight_of(branch: Tree | float) -> float:
    return math.fsum(map(weight_of, branch.values())) if isinstance(branch, dict) else float(branch)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` draws in ``tree``. A null key is a key like any other."""
    branches: dict[str, list[Column]] = {}

    def walk(name: str, branch: Tree | float) -> int:
        if not isinstance(branch, dict):
            return 0
        below = [(str(child), weight_of(x)) for child, x in branch.items()]
        if name in branches or not below or min(w for _, w in below) <= 0:
            raise ValueError("every branch needs a name of its own and shards with a positive weight")
        branches[name] = [F.struct(F.lit(c).alias("name"), F.lit(w).alias("weight")) for c, w in below]
        return 1 + max(walk(str(child), x) for child, x in branch.items())

    depth = walk("", tree)
    known = F.create_map(*[x for name, below in branches.items() for x in (F.lit(name), F.array(*below))])

    def draw(branch: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, branch["name"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.ln(even) / branch["weight"]).alias("draw"), branch["name"].alias("name"))

    def descend(name: Column, _: Column) -> Column:
        return F.coalesce(F.array_min(F.transform(F.try_element_at(known, name), draw))["name"], name)

    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(""), descend).cast("int")


def shard_count(branch: Tree | float) -> int:
    return sum(map(shard_count, branch.values())) if isinstance(branch, dict) else 1


def dealt(docs: DataFrame, tree: Tree) -> DataFrame:
    """``docs`` with ``shard``, a part of it and the place in that part.

    The rows of a shard are dealt over many parts, so a shard or a ``doc_id`` with
    very many rows is no task of its own.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(2 * tasks, MAX_PARTS) // shard_count(tree))
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")
    order = Window.partitionBy("shard", "_part").orderBy("doc_id", "text")
    own = docs.drop("shard", "slot", "_part", "_place").withColumn("_part", part)
    own = own.withColumn("shard", shard_of(F.col("doc_id"), tree))
    return own.withColumn("_place", F.row_number().over(order))


def read_shards(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Rows stored by ``sharded`` with ``shard`` and ``slot``, their place in it from 0 without gaps.

    Without a ``schema`` it is taken from the files, of which an empty table has none.
    """
    stored = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    sizes = stored.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    placed = stored.join(F.broadcast(starts), ["shard", "_part"])  # at most MAX_PARTS rows
    return placed.withColumn("slot", F.col("_start") + F.col("_place") - 1).drop("_part", "_place", "_start")


def sharded(docs: DataFrame, tree: Tree, path: str | None = None) -> DataFrame:
    """Store ``docs`` with a folder per shard under ``path`` and read them back.

    Needs ``doc_id`` and ``text``; other columns are kept, but for those named
    ``shard`` or ``slot``, which are replaced. Nulls, empty and very long texts and
    repeated rows are stored like all others. An empty table gives no rows. ``path``
    must not exist yet; by default it is a new folder that all executors share.
    """
    path = path or run_dir(docs.sparkSession, "shards")
    rows = dealt(docs, tree)
    rows.write.partitionBy("shard").parquet(path)
    return read_shards(docs.sparkSession, path, rows.schema)
