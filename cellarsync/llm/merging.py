"""Merge similar items into components by confirming few of their pairs.

``linking`` compares all pairs inside a cluster, for callers that count links.  To know the
components alone, most pairs needn't be looked at.  Every item is first held against the
best centres of its table slots.  A slot's centre is the member that shares slots with the most items.  Among many
changed copies of one text that is the text itself, so that about n comparisons join n copies.

Two like items may still meet only in slots with other centres.  Such slots show
by holding more than one component.  Only in these, and only between components, are all
sketches compared, all with all however many a slot holds; slots with mostly the same items
are compared as one.  What may be linked by its sketch is gathered in clusters and compared
on full sets.  Slots and clusters are cut into cells of bounded size for that; no table ever
has a row per pair.  This stays in proportion to the number of items unless very many are
nearly alike and yet not linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarsync.llm.linking import compared_cells, first_connected
from cellarsync.operators.graph import connected_components
from cellarsync.session import discard, materialize

CELL = 1024  # items in each of the two parts that are compared at a time
BIN = 1 << 13  # items of small clusters that a task's group holds, about
SHINGLES = 1 << 20  # of all items in such a part, about
BEST = 2  # centres that an item is held against before its slots are looked at


def popular_centres(items: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of items (id, keys) with the centres of their slots, but for the centres themselves."""
    rows = items.select("id", F.explode("keys").alias("key"))
    shared = materialize(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-slots")
    members = materialize(rows.join(shared, "key"), "slot-members")
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    best = F.max(F.struct("company", "id")).alias("best")
    centres = materialize(members.join(company, "id").groupBy("key").agg(best).select("key", F.col("best.id").alias("b")), "centres")
    pairs = materialize(members.join(centres, "key").where("id != b").select(F.col("id").alias("a"), "b").distinct(), "centre-pairs")
    discard(shared, members, centres)
    return pairs


def _rename(merged: DataFrame, links: DataFrame) -> DataFrame:
    """``merged`` after joining the components named by ``links``; replaces the table that it was."""
    names = materialize(connected_components(links, "component_a", "component_b"), "names")
    renamed = merged.join(names.select(F.col("node").alias("component"), F.col("component").alias("name")), "component", "left")
    new = names.select(F.col("node").alias("id"), "component").join(merged, "id", "left_anti")
    after = materialize(renamed.select("id", F.coalesce("name", "component").alias("component")).unionByName(new), "merged")
    discard(names, merged)
    return after


def confirm_pairs(pairs: DataFrame, confirmed: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, component) of the items that are linked with one of their best centres, and of these.

    ``pairs`` has a, b and equal, which says how alike their sketches are.  ``confirmed`` keeps the
    linked ones of the pairs that it is given.
    """
    order = Window.partitionBy("a").orderBy(F.desc("equal"), F.asc("b"))
    best = materialize(pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST).select("a", "b"), "pairs")
    merged = materialize(connected_components(confirmed(best), "a", "b").withColumnRenamed("node", "id"), "merged")
    discard(best)
    return merged


def _cells(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The cells of a task's rows, each with a matrix of the pairs that it has to look at."""
    table = table.sort_by([(c, "ascending") for c in ("cluster", "x", "y", "id")])
    cell = np.stack([table[c].to_numpy() for c in ("cluster", "x", "y")])
    cuts = np.flatnonzero((cell[:, 1:] != cell[:, :-1]).any(axis=0)) + 1
    for start, end in zip([0, *cuts], [*cuts, table.num_rows]):
        rows = table.slice(start, end - start)
        names, parts = rows["component"].to_numpy(), rows["part"].to_numpy()
        pairs = names[:, None] != names[None, :]
        if cell[1, start] != cell[2, start]:  # pairs within a part are another cell's
            pairs &= parts[:, None] != parts[None, :]
        yield rows, pairs


def _alike(rows: pa.Table, least_equal: int, percent: int) -> np.ndarray:
    """Matrix of the rows whose sketches agree in ``least_equal`` places.

    Sets whose sizes differ too much can't share ``percent`` of their union, and are left out.
    """
    marks = rows["marks"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    equal = np.zeros((rows.num_rows, rows.num_rows), np.int8)
    for column in marks.T:
        equal += column[:, None] == column[None, :]
    size = rows["size"].to_numpy().astype(np.int64)
    return (equal >= least_equal) & (100 * np.minimum(size[:, None], size) >= percent * np.maximum(size[:, None], size))


def _gather(least_equal: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Each item that may be linked with another component's, and the first one that it is connected with."""
        out = []
        for rows, pairs in _cells(table):
            pairs &= _alike(rows, least_equal, percent)
            some, ids = pairs.any(axis=1), rows["id"].to_numpy()
            out.append((ids[some], ids[first_connected(pairs)[some]]))
        return pa.table({n: np.concatenate(c).astype(np.int64) for n, c in zip(("id", "root"), zip(*out))})
    return run


def _link(least_equal: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Components that a link joins, by the full sets of their items."""
        out = [np.empty((0, 2), np.int64)]
        for rows, pairs in _cells(table):
            pairs = np.triu(pairs & _alike(rows, least_equal, percent))
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for column in rows["shingles"].chunks for s in column]
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            known, places = np.unique(np.concatenate(sets), return_inverse=True)
            places = [places[a:b] for a, b in zip(bounds, bounds[1:])]
            names, mine = rows["component"].to_numpy(), np.zeros(len(known), bool)
            for i in np.flatnonzero(pairs.any(axis=1)):
                others = np.flatnonzero(pairs[i])
                sizes = np.array([len(places[j]) for j in others])
                mine[places[i]] = True
                shared = np.add.reduceat(mine[np.concatenate([places[j] for j in others])], np.cumsum(sizes) - sizes, dtype=np.int64)
                mine[places[i]] = False
                linked = np.unique(names[others[100 * shared >= percent * (sizes + len(places[i]) - shared)]])
                out.append(np.stack([np.full(len(linked), names[i]), linked], axis=1))
        found = np.unique(np.concatenate(out), axis=0)
        return pa.table({"component_a": found[:, 0], "component_b": found[:, 1]})
    return run


def joined_slots(members: DataFrame, slots: DataFrame) -> DataFrame:
    """(id, cluster) such that all items that share a slot share a cluster.

    Nearly alike items meet again in most of their slots.  ``slots`` (key, low, n) with the same first
    component ``low`` therefore become one cluster, unless comparing them one by one takes fewer comparisons.
    ``members`` has id, key and low.
    """
    apart = slots.groupBy("low").agg(F.sum(F.col("n") * F.col("n")).alias("apart"))
    together = members.groupBy("low").agg(F.count_distinct("id").alias("n"))
    joined = together.join(apart, "low").select("low", (F.col("n") * F.col("n") <= F.col("apart")).alias("joined"))
    named = slots.join(joined, "low").select("key", F.when(F.col("joined"), F.col("low")).otherwise(F.col("key")).alias("cluster"))
    # By slot, as a single component may be the first one of most members.
    return members.join(named, "key").select("id", "cluster").distinct()


def open_slots(items: DataFrame, merged: DataFrame, least_equal: int, percent: int) -> DataFrame:
    """(id, root) of items that may be linked with an item of another component; rows that share a root belong together.

    ``items`` has id, size, keys and marks (the sketch).
    """
    named = materialize(items.join(merged, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"), "keys"), "named")
    rows = named.select("id", "component", F.explode("keys").alias("key"))
    slots = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    slots = materialize(slots.where("low != high").select("key", "low", "n"), "open-slots")
    members = materialize(rows.join(slots, "key").select("id", "key", "low"), "slot-members")
    clusters = materialize(joined_slots(members, slots), "slot-clusters")
    cells = compared_cells(clusters.withColumn("weight", F.lit(1)), CELL, BIN)
    cells = cells.join(named.select("id", "component"), "id").join(items.select("id", "size", "marks"), "id")
    found = materialize(cells.groupBy("bin").applyInArrow(_gather(least_equal, percent), "id long, root long").distinct(), "open-items")
    discard(named, slots, members, clusters)
    return found


def link_open(items: DataFrame, merged: DataFrame, found: DataFrame, least_equal: int, percent: int,
              sets: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(component_a, component_b) that links between the items of ``found`` (id, root) join.

    Texts travel once per cell, not once per pair: many copies may lie just short of a link
    with each of many others, and all of these pairs have to be looked at.
    """
    clusters = connected_components(found, "id", "root").select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    members = materialize(clusters.join(merged, "id", "left").join(items.select("id", "size", "marks"), "id").select(
        "id", "cluster", F.coalesce("component", "id").alias("component"), "size", "marks", F.col("size").alias("weight")), "open-members")
    cells = compared_cells(members.select("id", "cluster", "weight"), CELL, SHINGLES)
    rows = cells.join(members.select("id", "component", "size", "marks"), "id").join(sets(members.select("id")), "id")
    links = materialize(rows.groupBy("bin").applyInArrow(
        _link(least_equal, percent), "component_a long, component_b long").distinct(), "links")
    discard(members)
    return links


def merge_similar(items: DataFrame, centres: DataFrame, least_equal: int, percent: int,
                  confirmed: Callable[[DataFrame], DataFrame], sets: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, component) of every item that is linked with another, over links of any length.

    ``centres`` are the pairs (a, b, equal) of items with the centres of their slots.  ``sets``
    gives (id, shingles) for a table of ids.
    """
    merged = confirm_pairs(centres, confirmed)
    found = open_slots(items, merged, least_equal, percent)
    if not found.isEmpty():
        links = link_open(items, merged, found, least_equal, percent, sets)
        merged = merged if links.isEmpty() else _rename(merged, links)
    discard(found)
    return merged
