"""Groups of documents that share most of their word sequences."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.llm.components import connected_components
from taktline.llm.shingles import shingle_sequence
from taktline.llm.storage import stored
from taktline.llm.text import in_blocks, mix, spread, text_bytes

SKETCH = 64
# Chance that the sketches of two linked documents share fewer values than expected.
MISSED = 1e-7
_SET = "doc_id long, size int, first long, second long, hashes array<long>"


def _sets(docs: DataFrame, words: int, most: int | None = None) -> DataFrame:
    """Each text's distinct shingles: their number, two sums over their hashes
    that identify the set, and the hashes in ascending order, or the ``most``
    smallest of them."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            values, ends = shingle_sequence(*text_bytes(batch.column("text")), words, short=True)
            values = values >> np.uint64(1)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            order = np.lexsort((values, owner))
            values = values[order]
            new = np.ones(len(values), bool)
            new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
            values, sizes = values[new], np.bincount(owner[new], minlength=batch.num_rows)
            starts = np.cumsum(sizes) - sizes
            sums = []
            for salt in (1, 2):
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(salt << 32)), dtype=np.uint64)))
                sums.append((total[starts + sizes] - total[starts]).view(np.int64))
            kept = sizes if most is None else np.minimum(sizes, most)
            lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(kept))).astype(np.int32),
                                             pa.array(values[spread(starts, kept)].view(np.int64)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int32()), *map(pa.array, sums), lists],
                                  names=["doc_id", "size", "first", "second", "hashes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, _SET)


def _least_shared(similarity: float) -> int:
    """How many values the sketches of two large linked sets share at least,
    but for a chance of ``MISSED``."""
    chance, n = 0.0, 0
    while True:
        chance += comb(SKETCH, n) * similarity ** n * (1 - similarity) ** (SKETCH - n)
        if chance > MISSED:
            return max(1, min(n, int(SKETCH * (2 * similarity - 1))))
        n += 1


def _alike(a: Column, b: Column, size_a: Column, size_b: Column, percent: int, least: int) -> Column:
    """Whether two sets are linked: first by the estimate from the sketch of
    their union, then by all their values."""
    sketch_a, sketch_b = F.slice(a, 1, SKETCH), F.slice(b, 1, SKETCH)
    union = F.slice(F.array_sort(F.array_union(sketch_a, sketch_b)), 1, SKETCH)
    both = F.size(F.array_intersect(union, F.array_intersect(sketch_a, sketch_b)))
    shared = F.size(F.array_intersect(a, b))
    return ((both >= F.least(F.lit(least), F.floor(F.size(union) * (percent / 100))))
            & (shared * 100 >= (size_a + size_b - shared) * percent))


def _rare_lists(values: DataFrame, needed: Column) -> DataFrame:
    """Which nodes hold which of their rarest values: value, node, size, and
    ``rest``, how many of the node's shared values are at least as common.

    ``values`` has a row for each value of each set (node, size, first). Two
    sets that share ``needed`` values still share one when each leaves out its
    ``needed`` - 1 most common ones. Values of a single set fill the remaining
    places first and need no list.
    """
    common = values.groupBy("value").agg(F.count("*").alias("owners")).filter("owners > 1")
    own = Window.partitionBy("node", "size", "first")
    return stored(values.join(common, "value")
                  .withColumns({"place": F.row_number().over(own.orderBy("owners", "value")),
                                "shared": F.count("*").over(own)})
                  .filter(F.col("place") <= F.col("shared") - needed + 1)
                  .groupBy("value", "node", "size").agg(F.max(F.col("shared") - F.col("place") + 1).alias("rest")))


def _enough(rest: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether ``rest`` common values suffice to link sets of these two sizes."""
    return rest * (100 + percent) >= (size + other) * percent


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents of ``docs`` (doc_id, text) whose sets of ``words``-word
    shingles overlap by at least ``percent`` of their union, and group what is
    linked, directly or through others.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the
    group) and kept (whether it is the document's own), one row per input row.
    A-Z are folded. A text with fewer words is one shingle; a null text or one
    without words has none and is linked with nothing. Rows with one doc_id
    are one document.

    Equal sets are joined first, so copies cost one comparison together. Each
    remaining set keeps its smallest hashes as a sketch. Linked sets share so
    many sketch values that one of them is left even without the most common
    ones, and lists of the documents per remaining value yield the pairs to
    compare. The members of a list are compared with its first member. Sets in
    lists that then still hold several groups are listed anew by all their
    values, which excludes far more: the rarest value that two sets share also
    bounds how many they can share, and must leave enough for a link. They are
    compared with ever more first members, leaving out whatever is already in
    one group, until each list lies within one group or all its pairs are
    settled.
    """
    rows = stored(_sets(docs, words, SKETCH))
    same = ["size", "first", "second"]
    filled = rows.filter("size > 0")
    classes = stored(filled.groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("hashes").alias("hashes")))
    least = _least_shared(percent / 100)
    small = F.greatest(F.lit(1), F.floor(F.col("size") * ((2 * percent - 100) / percent)))
    lists = _rare_lists(classes.select("node", "size", "first", F.explode("hashes").alias("value")),
                        F.when(F.col("size") > SKETCH, least).otherwise(small)).withColumn("rest", F.col("size"))
    members = lists.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(_sets(docs.join(members, "doc_id", "left_semi"), words)
                  .select(F.col("doc_id").alias("node"), "size", "first", "hashes"))

    groups = classes.select("node", F.col("node").alias("group")).filter("false")
    if filled.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").count():
        # A document with several rows joins the groups of all its texts.
        named = filled.select("doc_id", *same).join(classes.drop("hashes"), same)
        repeated = (named.filter("doc_id != node").select("doc_id", "node").distinct()
                    .join(classes.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"))
        groups = connected_components(repeated.select(F.col("doc_id").alias("a"), F.col("node").alias("b")))

    def mixed(lists: DataFrame) -> DataFrame:
        known = lists.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
        several = (known.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                              F.min("size").alias("smallest")).filter("low < high"))
        partner = F.greatest("smallest", F.ceil(F.col("size") * percent / 100))
        return stored(known.join(several.select("value", "smallest"), "value")
                      .filter(_enough(F.col("rest"), F.col("size"), partner, percent)).drop("smallest"))

    heads = 1
    while not (lists := mixed(lists)).isEmpty():
        place = F.row_number().over(Window.partitionBy("value").orderBy("node", "size"))
        first = (lists.withColumn("place", place).filter(F.col("place") <= heads)
                 .select("value", F.col("node").alias("head"), F.col("size").alias("head_size"),
                         F.col("rest").alias("head_rest"), F.col("group").alias("head_group")))
        near = _enough(F.least("rest", "head_rest"), F.col("size"), F.col("head_size"), percent)
        pairs = (lists.join(first, "value").filter((F.col("head") < F.col("node")) & near
                                                   & (F.col("head_group") != F.col("group")))
                 .select("head", "head_size", "node", "size").distinct())
        left = sets.drop("first").select(F.col("node").alias("head"), F.col("size").alias("head_size"), F.col("hashes").alias("head_hashes"))
        links = (pairs.join(left, ["head", "head_size"]).join(sets.drop("first"), ["node", "size"])
                 .filter(_alike(F.col("head_hashes"), F.col("hashes"), F.col("head_size"), F.col("size"), percent, least))
                 .select(F.col("node").alias("a"), F.col("head").alias("b")))
        groups = connected_components(links.unionAll(groups.select("node", "group")))
        settled = first.groupBy("value").agg(F.max("head").alias("last"))
        lists = lists.join(settled, "value").filter(F.col("node") > F.col("last")).select("value", "node", "size", "rest")
        if heads == 1:
            open_sets = sets.join(mixed(lists).select("node").distinct(), "node", "left_semi")
            lists = _rare_lists(open_sets.select("node", "size", "first", F.explode("hashes").alias("value")),
                                F.ceil(F.col("size") * percent / 100))
        heads *= 32

    nodes = classes.drop("hashes").join(groups, "node", "left").select(*same, F.coalesce("group", "node").alias("group"))
    group = F.coalesce("group", "doc_id")
    return (rows.drop("hashes").join(nodes, same, "left")
            .select("doc_id", F.col("size").cast("long").alias("n_shingles"), group.alias("component_id"),
                    F.col("doc_id").eqNullSafe(group).alias("kept")))
