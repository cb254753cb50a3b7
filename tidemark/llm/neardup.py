"""Groups documents that share most of their word shingles.

Candidates come from MinHash tables whose keys are pairs: each document has two
small collections of sub-keys, and every sub-key of one combined with every
sub-key of the other is a table key. ``2 * m`` sub-keys so give ``m * m`` tables.
Two documents meet in a table exactly if they agree in a sub-key of each
collection, so documents without a partner in the first collection drop out
before any pair is formed.

Similarities are then taken on the full shingle sets, and groups are the
connected components of the confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import settled
from tidemark.llm.text import bytes_of, mixed, shingles_of, signed, slices, words_of

#: Sub-keys per collection, and minhashes in each. Two documents of similarity 0.8
#: miss each other with a probability of about 1 in 10,000 (2 * (1 - 0.8**3)**14).
SUB_KEYS, ROWS = 14, 3
#: Documents of one sub-key that a task compares with as many others.
BLOCK = 500


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the shingle set and both collections of sub-keys."""
    n = 2 * SUB_KEYS * ROWS
    factor = mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    shift = mixed(np.arange(n + 1, 2 * n + 1, dtype=np.uint64))

    def minima(own: np.ndarray) -> np.ndarray:
        parts = np.array_split(own, len(own) // 4096 + 1)
        return reduce(np.minimum, ((x[:, None] * factor + shift).min(axis=0) for x in parts))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, digests, keys = [], [], np.zeros((batch.num_rows, n), dtype=np.uint64)
            for i, own in enumerate(shingles_of(words_of(*bytes_of(batch.column("text"))), size)):
                counts.append(len(own))
                digests.append(int(np.bitwise_xor.reduce(mixed(own))) if len(own) else 0)
                if len(own):
                    keys[i] = minima(own)
            sub = np.zeros((batch.num_rows, 2 * SUB_KEYS), dtype=np.uint64)
            for r in range(ROWS):
                sub = mixed(sub + keys[:, r::ROWS])
            sub += np.arange(2 * SUB_KEYS, dtype=np.uint64)
            halves = [
                pa.FixedSizeListArray.from_arrays(pa.array(signed(x.ravel())), SUB_KEYS).cast(pa.list_(pa.int64()))
                for x in (sub[:, :SUB_KEYS], sub[:, SUB_KEYS:])
            ]
            yield pa.record_batch(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(signed(np.array(digests, dtype=np.uint64))),
                    *halves,
                ],
                ["doc_id", "n_shingles", "digest", "left", "right"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest long, left array<long>, right array<long>"
    )


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` with its full set of shingle hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own = list(shingles_of(words_of(*bytes_of(batch.column("text"))), size))
            offsets = np.cumsum([0, *map(len, own)]).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(signed(np.concatenate(own))))
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), sets], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id long, shingles array<long>")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links ``a``-``b`` lead to.

    Every round hands labels across links and then follows each label to its own
    label, so long chains close in few rounds.
    """
    both = settled(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = settled(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("root").alias("near"))
        new = labels.join(near, labels.node == near.a).select("node", "root", F.least("root", "near").alias("next"))
        up = labels.select(F.col("node").alias("next"), F.col("root").alias("up"))
        new = settled(new.join(up, "next").select("node", F.least("next", "up").alias("next"), "root"), "labels")
        labels = new.select("node", F.col("next").alias("root"))
        if new.where("root <> next").isEmpty():
            return labels


def table_rows(reps: DataFrame) -> DataFrame:
    """``bucket`` and ``doc_id`` for every table key that more than one document has."""
    first = reps.select("doc_id", F.explode("left").alias("key"))
    shared = first.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    kept = first.join(shared, "key").join(reps.select("doc_id", "right"), "doc_id")
    rows = kept.select("doc_id", "key", F.explode("right").alias("other"))
    rows = settled(rows.select(F.xxhash64("key", "other").alias("bucket"), "doc_id"), "tables")
    return rows.join(rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "bucket")


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each document, one of which any similar document must also have.

    Shingles are ordered by the number of ``sets`` that hold them. ``rank`` counts from 1
    and includes those that no other set has, which get no row.
    """
    each = sets.select("doc_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("key"))
    shared = each.groupBy("key").agg(F.count("*").alias("n_docs")).where("n_docs > 1")
    own = Window.partitionBy("doc_id")
    place = F.row_number().over(own.orderBy("n_docs", "key")) + F.col("n_shingles") - F.count("*").over(own)
    ranked = each.join(shared, "key").select("doc_id", "n_shingles", "key", place.alias("rank"))
    return ranked.where(F.col("rank") <= F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1)


def open_pairs(sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """``a`` and ``b``, once each, for all documents in ``sets`` that may be similar but are not connected.

    Two sets with so much in common share one of their rarest shingles; how many of these
    count follows from both sizes. Copies that differ too much from each other have only
    shingles of their own there, so a large group of them forms no pairs.

    Documents are compared within each such shingle. Those of its largest group need
    no comparison with each other, so only the others meet all. Both sides are dealt
    into blocks, so that a frequent shingle is spread over many tasks.
    """
    each = rare_shingles(sets, percent).join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    each = settled(each.withColumn("root", F.coalesce("root", "doc_id")), "rare-shingles")
    groups = each.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key")
    groups = groups.agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("n_roots"))
    across, down = F.ceil(F.col("n") / BLOCK), F.ceil((F.col("n") - F.col("main.n")) / BLOCK)
    groups = groups.where("n_roots > 1").select("key", F.col("main.root").alias("main"), across.alias("across"), down.alias("down"))
    each = each.join(groups, "key")
    own_row, own_column = (F.pmod(F.xxhash64("doc_id"), F.col(n)) for n in ("down", "across"))
    rows, columns = (F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)) for n in ("down", "across"))
    x = each.where("root <> main").withColumn("i", own_row).withColumn("j", columns).alias("x")
    y = each.withColumn("j", own_column).withColumn("i", rows).alias("y")
    same_block = (F.col("x.key") == F.col("y.key")) & (F.col("x.i") == F.col("y.i")) & (F.col("x.j") == F.col("y.j"))
    apart = (F.col("x.root") != F.col("y.root")) & ((F.col("y.root") == F.col("y.main")) | (F.col("y.doc_id") < F.col("x.doc_id")))
    common = F.ceil((F.col("x.n_shingles") + F.col("y.n_shingles")) * percent / (100 + percent))  # the least that similar sets share
    within = [F.col(f"{d}.rank") <= F.col(f"{d}.n_shingles") - common + 1 for d in "xy"]
    a, b = F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")
    return x.join(y, same_block & apart & within[0] & within[1]).select(a, b).distinct()


def links(docs: DataFrame, reps: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links that connect ``reps``, one document for each different shingle set.

    At first each table links its documents to one of them, so no table costs more
    than its rows. Documents that are connected then count as one, and the one with
    the most links so far leads: an original gathers its copies, also where these
    differ too much from each other. When that confirms nothing new, the documents that
    still meet others in a table are compared through their rarest shingles, so no
    link between them is left.
    """
    rows = settled(table_rows(reps), "shared-tables")
    sought = rows.select("doc_id").distinct()
    sets = settled(shingle_sets(docs.join(sought, "doc_id", "left_semi").dropDuplicates(["doc_id"]), size), "sets")

    def judged(pairs: DataFrame) -> DataFrame:
        a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
        b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
        sizes = F.size("sa") + F.size("sb")
        common = F.size(F.array_intersect("sa", "sb"))
        linked = (100 * common >= percent * (sizes - common)).alias("linked")
        return settled(pairs.join(a, "a").join(b, "b").select("a", "b", linked), "judged")

    lead = rows.groupBy("bucket").agg(F.min("doc_id").alias("b"))
    pairs = rows.join(lead, "bucket").where("b < doc_id").groupBy(F.col("doc_id").alias("a")).agg(F.min("b").alias("b"))
    tried = judged(pairs)
    while True:
        found = tried.where("linked").select("a", "b")
        roots = components(found)
        ends = found.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("n_links"))
        known = roots.withColumnRenamed("node", "doc_id").join(ends, "doc_id")
        grouped = rows.join(known, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
        turn = F.struct((-F.coalesce("n_links", F.lit(0))).alias("rank"), F.xxhash64("bucket", "doc_id").alias("turn"), "doc_id")
        one = settled(grouped.groupBy("bucket", "root").agg(F.min(turn).alias("one")), "open-tables")
        lead = one.groupBy("bucket").agg(F.min("one").alias("lead"), F.count("*").alias("n")).where("n > 1")
        pairs = one.join(lead, "bucket").where("one.doc_id <> lead.doc_id")
        x, y = F.col("one.doc_id"), F.col("lead.doc_id")
        pairs = pairs.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct()
        new = judged(pairs.join(tried, ["a", "b"], "left_anti"))
        tried = tried.union(new)
        if new.where("linked").isEmpty():
            break
    still = one.join(lead.select("bucket"), "bucket").select("bucket", "root")
    still = grouped.join(still, ["bucket", "root"], "left_semi").select("doc_id").distinct()
    rest = open_pairs(sets.join(still, "doc_id", "left_semi"), roots, percent).join(tried, ["a", "b"], "left_anti")
    return found.union(judged(rest).where("linked").select("a", "b"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles overlap by ``percent`` or more.

    Words are runs of characters other than white space, with A-Z in lower case.
    Overlap is the size of the intersection over that of the union. ``docs`` has
    ``doc_id`` and ``text``; other columns are ignored.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept``, true for that document. A text
    with fewer than ``size`` words has its whole word sequence as one shingle. A
    null or empty text has none and links with nothing. Rows that repeat a
    ``doc_id`` repeat its result. An empty table gives no rows.
    """
    known = settled(sketches(docs, size), "sketches")
    same = known.where("n_shingles > 0").groupBy("digest", "n_shingles")
    reps = settled(
        same.agg(F.min("doc_id").alias("doc_id"), F.first("left").alias("left"), F.first("right").alias("right")), "sets-once"
    )
    roots = components(links(docs, reps, size, percent))
    group = reps.select("digest", "n_shingles", F.col("doc_id").alias("node")).join(roots, "node", "left")
    group = settled(group.select("digest", "n_shingles", F.coalesce("root", "node").alias("root")), "groups")
    out = known.select("doc_id", "n_shingles", "digest").join(group, ["digest", "n_shingles"], "left")
    component = F.coalesce("root", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
