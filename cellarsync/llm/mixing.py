"""Mix the sources of a corpus to target weights.

A source's weight is its share of the tokens raised to an exponent between 0 (all sources
alike) and 1 (as they are), and normalised.  The exponent is bisected: the lowest that
keeps every source within a repetition limit, or the highest that reaches an entropy.

The weights turn into documents by passes.  A source is cut into blocks by a hash; each
pass puts the blocks, and the documents in each, into a new random order, and passes
follow one another until the source's share of the token budget is used up.  Only sums
per source and block are compared with the budget, so a source with most of the corpus is
spread over many tasks.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarsync.session import materialize

BLOCKS = 1024
NEW = ["mix_source", "mix_weight", "mix_pass", "mix_block", "mix_order"]  # columns of a mixture


def temperature_weights(tokens: np.ndarray, repetition: float | None = None, entropy: float | None = None) -> np.ndarray:
    """Normalised weights of sources with so many tokens each.

    With ``repetition``, the flattest weights under which no source is read more than so many
    times when the one that is repeated least is read once.  With ``entropy``, the weights
    nearest the sources' own shares whose entropy, as a part of the highest possible, is at
    least that.
    """
    if (repetition is None) == (entropy is None):
        raise ValueError("give either a repetition limit or an entropy")
    share = tokens / tokens.sum()

    def weights(exponent: float) -> np.ndarray:
        w = np.exp(exponent * np.log(share / share.max()))
        return w / w.sum()

    def fine(exponent: float) -> bool:
        w = weights(exponent)
        if repetition is not None:
            times = w / share
            return times.max() / times.min() <= repetition
        return len(w) == 1 or -(w * np.log(w)).sum() / math.log(len(w)) >= entropy

    # Repetition falls with the exponent, entropy too: the limit lies where ``fine`` changes.
    good, bad = (1.0, 0.0) if repetition is not None else (0.0, 1.0)
    if fine(bad):
        return weights(bad)
    for _ in range(60):
        middle = (good + bad) / 2
        good, bad = (middle, bad) if fine(middle) else (good, middle)
    return weights(good)


def mix_sources(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", repetition: float | None = 2.0,
                entropy: float | None = None, budget: int | None = None, most_sources: int = 100_000, seed: int = 0) -> DataFrame:
    """The documents of the mixture with all their columns, and mix_source, mix_weight, mix_pass, mix_block and mix_order.

    Tokens are words between spaces or line ends, one at least per document, null texts included.  Without a
    ``budget`` in tokens, it is the least with which every document is read at least once; a
    smaller one leaves documents out.  A document comes once in each pass that reaches it;
    within a pass, blocks and then ``mix_order`` give the random order.  Null is a source of its own.  One row
    per source goes to the driver; more than ``most_sources`` are an error.  Columns of ``docs`` that bear the
    names of the new ones are replaced.
    """
    id, text, source = (F.col("doc")[name] for name in (id, text, source))

    def count_tokens() -> Column:
        words = F.octet_length(text) - F.octet_length(F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))) + 1
        return F.coalesce(words, F.lit(1)).cast("long")

    place = F.xxhash64(id, F.octet_length(text), F.lit(seed))
    name = F.to_json(F.struct(source.cast("string").alias("source")))  # tells null from any text
    columns = [c for c in docs.columns if c not in NEW]
    rows = docs.select(F.struct(*columns).alias("doc")).withColumns({"mix_source": name, "_place": place, "_block": F.pmod(place, F.lit(BLOCKS))})
    blocks = materialize(rows.groupBy("mix_source", "_block").agg(F.sum(count_tokens()).alias("tokens")), "blocks")
    totals = blocks.groupBy("mix_source").agg(F.sum("tokens").alias("tokens")).limit(most_sources + 1).toPandas()
    if len(totals) > most_sources:
        raise ValueError(f"more than {most_sources} sources")
    spark = docs.sparkSession
    if not len(totals):
        totals = totals.assign(weight=0.0, quota=0)
    else:
        share = totals["tokens"].to_numpy(float)
        weight = temperature_weights(share, repetition, entropy)
        size = float(budget) if budget is not None else (share / weight).max() * (1 - 1e-12)
        totals = totals.assign(weight=weight, quota=np.ceil(size * weight).astype(np.int64))
    plan = spark.createDataFrame(totals, "mix_source string, total long, weight double, quota long")
    passes = F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("quota") / F.col("total")) - 1, F.lit(0)))
    order = Window.partitionBy("mix_source", "mix_pass").orderBy(F.xxhash64("_block", "mix_pass", F.lit(seed)), "_block")
    # At most BLOCKS rows per source and pass: what each pass may take of each block.
    cuts = blocks.join(F.broadcast(plan), "mix_source").where("quota > 0").withColumn("mix_pass", F.explode(passes)).withColumns({
        "mix_block": F.row_number().over(order),
        "_room": F.col("quota") - F.col("mix_pass") * F.col("total") - F.sum("tokens").over(order) + F.col("tokens")})
    cuts = materialize(cuts.where("_room > 0").select(
        "mix_source", "_block", F.col("weight").alias("mix_weight"), "mix_pass", "mix_block", "_room",
        (F.col("_room") >= F.col("tokens")).alias("_whole")), "cuts")
    # A pass ends in one block at most; there, documents are taken in order while room is left.
    mix_order = F.xxhash64("_place", "mix_pass")
    ends = rows.join(cuts.where("NOT _whole"), ["mix_source", "_block"]).select(
        "mix_source", "mix_pass", "_room", mix_order.alias("order"), count_tokens().alias("tokens"))
    before = Window.partitionBy("mix_source", "mix_pass").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))).where("before < _room")
    ends = materialize(ends.groupBy("mix_source", "mix_pass").agg(F.max("order").alias("_end")), "ends")
    cuts = materialize(cuts.join(ends, ["mix_source", "mix_pass"], "left").drop("_room"), "plan")
    mixed = rows.join(cuts, ["mix_source", "_block"]).withColumn("mix_order", mix_order)
    return mixed.where("_whole OR mix_order <= _end").select(
        "doc.*", *NEW)
