"""Work on groups of rows that stays bounded per task, and connected components of links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlend.llm.storage import stored


def map_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame | None], schema: str) -> DataFrame:
    """`fn` on the rows of each distinct `keys`, which must be bounded in number.

    Groups stream through a task in key order, so millions of tiny groups cost no set-up each.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, out, size = None, [], 0
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if not len(rows):
                continue
            same = np.ones(len(rows) - 1, dtype=bool)
            for k in keys:
                values = rows[k].to_numpy()
                same &= values[1:] == values[:-1]
            starts = np.concatenate(([0], np.flatnonzero(~same) + 1))
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                if (found := fn(rows.iloc[a:b])) is not None:
                    out.append(found)
                    size += len(found)
            rest = rows.iloc[starts[-1] :]
            if size > 10_000:
                yield pd.concat(out, ignore_index=True)
                out, size = [], 0
        if rest is not None and (found := fn(rest)) is not None:
            out.append(found)
        if out:
            yield pd.concat(out, ignore_index=True)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def in_block_pairs(df: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """Deal each group of `key` to pairs of blocks so that any two members meet in some task.

    A group of up to `block` rows stays whole. A larger one is cut into blocks by a hash of
    `member`, and every pair of blocks becomes a group of its own, named by (key, left, right).
    """
    sizes = df.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"), F.count(F.lit(1)).alias("_rows"))
    cut = df.join(sizes.filter("_rows > 1").drop("_rows"), key).withColumn("_own", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    other = F.explode(F.expr("if(_blocks = 1, array(0), filter(sequence(0, _blocks - 1), b -> b != _own or _blocks = 1))"))
    return (
        cut.withColumn("_other", other)
        .withColumn("left", F.least("_own", "_other"))
        .withColumn("right", F.greatest("_own", "_other"))
        .drop("_own", "_other", "_blocks")
    )


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the same members as all links would, at most n - 1 of them.

    `linked(i, others)` tells which of `others` member i is linked with. Members already reached
    are not compared again, so a group of mutual copies takes one pass.
    """
    found: list[tuple[int, int]] = []
    unseen = np.arange(n)
    while len(unseen) > 1:
        reached, unseen = [int(unseen[0])], unseen[1:]
        while reached and len(unseen):
            i = reached.pop()
            hit = linked(i, unseen)
            found += [(i, int(j)) for j in unseen[hit]]
            reached += unseen[hit].tolist()
            unseen = unseen[~hit]
    return found


def links_through_hubs(df: DataFrame, key: str, member: str, block: int, compare: Callable[[pd.DataFrame], Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """Links (a, b) that connect the members of each group of `key` as all links would.

    A member is in one group only; `df` is read several times. `compare(rows)` gives the test of
    `spanning_links` for some rows. Groups of up to `block` rows are compared whole. A larger one is
    cut into blocks by hash, and one member, the hub, joins all of them: members connected with it
    there are settled. The others then meet every block of their group, while settled members don't
    meet each other again. So a group of mutual copies takes work in proportion to its size.
    """

    def connect(rows: pd.DataFrame) -> pd.DataFrame | None:
        if len(rows) < 2:
            return None
        rows = rows.sort_values("_is_hub", ascending=False, kind="stable")
        node, hub, root = rows[member].to_numpy(), rows["_is_hub"].to_numpy(), {}
        for i, j in spanning_links(len(rows), compare(rows)):
            root[j] = root.get(i, i)
        a, b = list(root.values()), list(root)
        return pd.DataFrame({"a": node[a], "b": node[b], "settled": hub[a]}) if root else None

    own, rows, schema = F.xxhash64(member), F.count(F.lit(1)), "a long, b long, settled boolean"
    sizes = df.groupBy(key).agg(F.ceil(rows / block).cast("int").alias("_blocks"), F.min_by(member, own).alias("_hub"), rows.alias("_rows")).filter("_rows > 1")
    cut = df.join(sizes, key).withColumn("_is_hub", F.col(member) == F.col("_hub")).drop("_hub", "_rows")
    places = F.when(F.col("_is_hub"), F.expr("sequence(0, _blocks - 1)")).otherwise(F.array(F.pmod(own, F.col("_blocks")).cast("int")))
    links = stored(map_groups(cut.withColumn("left", F.explode(places)), [key, "left"], connect, schema), "hub-links")

    settled = links.filter("settled").select(F.col("b").alias(member), F.lit(True).alias("_settled")).distinct()
    marked = cut.filter("_blocks > 1").join(settled, member, "left").withColumn("_open", F.expr("not _is_hub and _settled is null"))
    parts = marked.groupBy(key).agg(
        F.ceil(F.count_if("_open") / block).cast("int").alias("_open_blocks"), F.ceil(F.count_if(~F.col("_open")) / block).cast("int").alias("_settled_blocks")
    ).filter("_open_blocks > 0")
    if parts.isEmpty():
        return links.select("a", "b")
    # Open members are in the first blocks of their group, settled ones in the others.
    place = F.when(F.col("_open"), F.pmod(own, F.col("_open_blocks"))).otherwise(F.col("_open_blocks") + F.pmod(own, F.col("_settled_blocks")))
    other = F.expr("explode(filter(sequence(0, if(_open, _open_blocks + _settled_blocks, _open_blocks) - 1), b -> b != _own))")
    pairs = marked.join(parts, key).withColumn("_own", place.cast("int")).withColumn("_other", other)
    pairs = pairs.withColumn("left", F.least("_own", "_other")).withColumn("right", F.greatest("_own", "_other")).drop("_settled", "_open", "_own", "_other", "_blocks", "_open_blocks", "_settled_blocks")
    return links.unionByName(map_groups(pairs, [key, "left", "right"], connect, schema)).select("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b), where component is the smallest node.

    Alternates two rewritings of the links: each node hands its larger neighbours, then its
    smaller ones, to its smallest neighbour. Both keep the components, and the links end as stars
    around the smallest nodes after about log(n) rounds. Only joins and grouped minimums run, so
    a node with very many links is no single task's work.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").filter("a != b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
