"""Clusters of similar sets: candidate buckets in, connected components out.

Buckets come from a banding method; items that share a bucket may be similar. No bucket is
expanded into all its pairs. First, every bucket's members are compared with its smallest item
only. Where members are then still unconnected, their buckets are replaced by finer ones: an
item goes under its rarest elements alone, as many as it can lack in common with a similar
item. Sets that are similar share at least one of these, and how many rarer elements either
has bounds what they can share, so heavily edited copies of a text hardly ever meet. In these
buckets the items with the fewest rare elements, the centres of their groups, come first; what
is still unconnected after them is compared in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendstar.llm.store import stored


LINKS_PER_TASK = 200_000


def _rows(*links: tuple[str, ...]) -> Column:
    """Several links out of each row, each with the condition it may name; unlike a union, this keeps the partitioning."""
    made = [F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b, *_ in links]
    wanted = [F.when(F.expr(rest[0]), link) if rest else link for link, (_, _, *rest) in zip(made, links, strict=True)]
    return F.inline(F.array_compact(F.array(*wanted)))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every item that occurs in ``links`` (``a``, ``b``).

    Returns ``item`` and ``component``, the component's smallest item. Works by alternating
    large-star and small-star steps: every item is re-linked to the smallest item that it or
    its neighbours know, until only stars are left.
    """
    def signature(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = signature(edges)
    while True:
        # Few links need few tasks; in a single one, the steps below need no shuffle.
        edges = edges.coalesce(before[0] // LINKS_PER_TASK + 1)
        both = edges.select(_rows(("a", "b"), ("b", "a")))
        known = both.join(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "a")
        large = known.select(_rows(("b", "m", "b > a"), ("a", "m", "m < a"))).distinct()
        known = large.join(large.groupBy("a").agg(F.min("b").alias("m")), "a")
        edges = stored(known.select(_rows(("a", "m"), ("b", "m", "b <> m"))).distinct(), "links")
        after = signature(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("item")).distinct().select("item", F.col("item").alias("component"))
    return edges.select(F.col("a").alias("item"), F.col("b").alias("component")).unionAll(roots)


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets share at least ``percent`` of their union.

    ``sets`` has ``item`` and ``hashes``, the distinct elements as longs.
    """
    left = sets.select(F.col("item").alias("a"), F.col("hashes").alias("x"))
    right = sets.select(F.col("item").alias("b"), F.col("hashes").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(right, "b")
        .join(left, "a")
        .select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("both"))
        .where(f"100L * shared >= {int(percent)}L * (both - shared)")
        .select("a", "b")
    )


def _by_rare_elements(sets: DataFrame, percent: int) -> DataFrame:
    """Each item under its rarest elements, with how many elements it has from there on.

    Two sets that share ``percent`` of their union have one of these ``bucket`` values in common.
    Elements of a single item are counted but need no bucket.
    """
    each = sets.select("item", F.size("hashes").alias("size"), F.explode("hashes").alias("bucket"))
    frequency = each.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.coalesce("n", F.lit(1)), "bucket")) - 1
    placed = each.join(frequency, "bucket", "left").withColumn("place", place)
    return placed.where(f"n > 1 and place <= size - ({int(percent)}L * size + 99) div 100").select(
        "bucket", "item", "size", "place", (F.col("size") - F.col("place")).alias("rest")
    )


def _unconnected(members: DataFrame, found: DataFrame) -> DataFrame:
    """The ``members`` of buckets that span several components, with their ``component``."""
    labelled = members.drop("component").join(found, "item", "left").withColumn("component", F.coalesce("component", "item"))
    apart = labelled.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    return labelled.join(apart.select("bucket"), "bucket")


def similar_components(
    members: DataFrame,
    load_sets: Callable[[DataFrame], DataFrame],
    percent: int,
    screen: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame | None:
    """Components of the items whose sets share at least ``percent`` of their union.

    ``members`` has ``bucket`` and ``item``; similar items are taken to share a bucket.
    ``load_sets`` gets a table of distinct ``item`` and returns their ``hashes``; it is asked
    only for items that share a bucket. ``screen`` may drop pairs that cannot be similar before
    that. Returns ``item`` and ``component`` for all linked items, or None if there are none.
    """
    crowded = members.groupBy("bucket").agg(F.min("item").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    left = stored(members.join(crowded, "bucket"), "buckets")
    pairs = left.where("item <> first").select(F.col("first").alias("a"), F.col("item").alias("b")).distinct()
    pairs = stored(screen(pairs) if screen else pairs, "pairs")
    if left.isEmpty():
        return None
    items = pairs.select(F.col("a").alias("item")).unionAll(pairs.select(F.col("b").alias("item"))).distinct()
    links = stored(similar_pairs(pairs, stored(load_sets(items), "sets"), percent), "similar")
    found = stored(connected_components(links), "components")

    open_items = _unconnected(left.where("n > 2").select("bucket", "item"), found).select("item").distinct()
    sets = stored(load_sets(open_items), "sets")
    left = stored(_unconnected(_by_rare_elements(sets, percent), found), "buckets")
    for centres in (4, None):
        if left.isEmpty():
            break
        first = left
        if centres:
            rank = F.row_number().over(Window.partitionBy("bucket").orderBy("place", "item"))
            first = left.withColumn("rank", rank).where(F.col("rank") <= centres)
        needed = f"({percent}L * (m.size + l.size) + {99 + percent}) div {100 + percent}"
        possible = F.expr(
            "m.bucket = l.bucket and m.component <> l.component and (l.place < m.place or l.place = m.place and l.item < m.item)"
            f" and least(m.rest, l.rest) >= {needed}"
        )
        pairs = left.alias("m").join(first.alias("l"), possible).select(F.col("l.item").alias("a"), F.col("m.item").alias("b")).distinct()
        new = stored(similar_pairs(pairs, sets, percent), "similar")
        if not new.isEmpty():
            links = links.unionAll(new)
            found = stored(connected_components(links), "components")
        if centres:
            left = stored(_unconnected(left, found), "buckets")
    return found
