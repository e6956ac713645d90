"""Find all links inside groups of similar items without listing pairs.

Hash tables say which items may be alike.  In every table slot one member, another in
each slot, is the centre, and each other member is paired with it alone: a slot of n
items gives n pairs, not n**2.  Centre pairs that pass a rough test are joined into
clusters.  Inside a cluster every pair is compared exactly, in cells: a cluster is cut
into parts of bounded size, and a task compares two parts at a time.  A task returns one
row per item, with its number of links and the group it belongs to, never the links.

An item stands for all rows with the same content; its id is a hash of that content.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsync.operators.graph import connected_components
from cellarsync.session import materialize

_OUT = "id long, links long, root long"


def slot_members(items: DataFrame) -> DataFrame:
    """(key, id, centre) of items (id, keys) that share a key with their slot's centre, but for the centre itself."""
    rows = items.select("id", F.explode("keys").alias("key"))
    # The order of the ids is another one in each slot, so centres differ from table to table.
    first = F.min(F.col("id").bitwiseXOR(F.col("key"))).alias("first")
    centres = rows.groupBy("key").agg(first, F.count("*").alias("n")).where("n > 1")
    centres = materialize(centres.select("key", F.col("first").bitwiseXOR(F.col("key")).alias("centre")), "centres")
    return rows.join(centres, "key").where("id != centre").select("key", "id", "centre")


def compared_cells(members: DataFrame, most_rows: int, most_weight: int) -> DataFrame:
    """Members (cluster, id, weight) once for each cell they are compared in; ``bin`` names the task's group.

    Members that are alone in their cluster have nothing to be compared with, and go.
    """
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("weight").alias("w")).where("n > 1")
    sizes = materialize(sizes.select("cluster", "w", F.greatest(
        F.ceil(F.col("n") / most_rows), F.ceil(F.col("w") / most_weight), F.lit(1)).alias("parts")), "sizes")
    total = sizes.where("parts = 1").agg(F.sum("w")).first()[0] or 0
    bins = 1 + total // most_weight  # whole small clusters share a group
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    cut = members.join(sizes.drop("w"), "cluster").withColumn("part", part)
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    cut = cut.withColumn("x", F.least("part", "other")).withColumn("y", F.greatest("part", "other"))
    return cut.select("id", "cluster", "part", "x", "y", F.when(
        F.col("parts") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(
        F.xxhash64("cluster", "x", "y")).alias("bin"))


def first_connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected with."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label[None, :], len(label)).min(axis=1, initial=len(label))
        new = np.minimum(label, near)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _compare(linked: Callable[[pa.Table], np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("cluster", "x", "y", "id")])
        cell = np.stack([table[c].to_numpy() for c in ("cluster", "x", "y")])
        cuts = np.flatnonzero((cell[:, 1:] != cell[:, :-1]).any(axis=0)) + 1
        out = []
        for start, end in zip([0, *cuts], [*cuts, table.num_rows]):
            rows = table.slice(start, end - start)
            links = linked(rows)
            np.fill_diagonal(links, False)
            if cell[1, start] != cell[2, start]:  # pairs within a part are another cell's
                part = rows["part"].to_numpy()
                links &= part[:, None] != part[None, :]
            ids = rows["id"].to_numpy()
            out.append((ids, links @ rows["copies"].to_numpy(), ids[first_connected(links)]))
        return pa.table({k: np.concatenate(v).astype(np.int64) for k, v in zip(("id", "links", "root"), zip(*out))})
    return run


def link_all(items: DataFrame, pairs: DataFrame, payload: DataFrame | Callable[[DataFrame], DataFrame],
             linked: Callable[[pa.Table], np.ndarray], most_rows: int, most_weight: int) -> DataFrame:
    """(id, links, component) of every item that has a link.

    ``items`` has id, copies and weight; ``pairs`` (id, centre) joins items into clusters.
    ``payload`` is what ``linked`` compares: a table by id, or a function that makes it for
    the given ids alone.  ``linked`` returns the matrix of links among the rows of a cell.
    """
    clusters = materialize(connected_components(pairs, "id", "centre").select(
        F.col("node").alias("id"), F.col("component").alias("cluster")), "clusters")
    members = materialize(clusters.join(items.select("id", "copies", "weight"), "id"), "members")
    payload = payload(clusters.select("id")) if callable(payload) else payload
    rows = compared_cells(members, most_rows, most_weight).join(members.select("id", "copies"), "id").join(payload, "id")
    found = materialize(rows.groupBy("bin").applyInArrow(_compare(linked), _OUT), "links")
    found = found.where("links > 0")
    components = connected_components(found, "id", "root")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    return materialize(counts.join(components.withColumnRenamed("node", "id"), "id"), "linked")


def label_rows(rows: DataFrame, items: DataFrame, linked: DataFrame) -> DataFrame:
    """Rows (item, row_id, ...) with n_links, component_id and kept, from their item's links.

    ``items`` has id, first (its smallest row id) and copies.  A row without an item is
    linked with nothing.  Null row ids name no component, unless it holds no other.
    """
    named = materialize(items.select("id", "first", "copies").join(linked, "id", "left").select(
        F.col("id").alias("item"), "first", F.coalesce("component", "id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "named")
    least = materialize(named.groupBy("component").agg(F.min("first").alias("least")), "least")
    named = materialize(named.join(least, "component").select("item", "n_links", "least"), "labels")
    component = F.when(F.col("item").isNull(), F.col("row_id")).otherwise(F.col("least"))
    return rows.join(named, "item", "left").withColumns({
        "n_links": F.coalesce("n_links", F.lit(0).cast("long")), "component_id": component,
        "kept": F.coalesce(F.col("row_id") == component, component.isNull())}).drop("item", "least")
