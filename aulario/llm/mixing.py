"""Mixing sources to target weights by Sainte-Laguë apportionment, in built-in functions only.

The mix is made of equal blocks of words. Blocks go to sources by the highest quotients of their
targets, and a source's blocks to its shards in the same way. Within a shard the documents are put
in a seeded order, their words are cut into blocks, and a seeded permutation says which blocks fill
the quota. A quota beyond the shard's size takes whole epochs first. A large source has many shards,
so only the table with one row for each source is ever ranked as a whole.

A null text has no words, and a null source is a source like any other. Rows that share an id, or
have none, are separate documents. The same input and seed give the same mix under any
partitioning. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from aulario.llm.frames import (
    WORD_PATTERN,
    set_aside,
    materialize_and_clean_shuffle,
    text_or_empty,
)
from aulario.operators.joins import lookup_join

_INPUT_COLUMNS = ("doc_id", "text", "source")
_PLAN_COLUMNS = ("size", "source_size", "target", "taken", "epochs", "extra_spans")
# Bounds the rows that meet when one source's blocks are apportioned. Its shards grow instead.
_MAX_SHARDS = 2**16
# A prime above any shard's number of blocks, so that multiplying by it permutes them.
_STRIDE = 2**31 - 1


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 64,
    shard_docs: int = 256,
    seed: int = 0,
) -> DataFrame:
    """All rows, with how much of each the mix takes.

    ``weights`` has one row for each ``source`` with its ``weight``. A source without a positive
    weight gets nothing. The others share ``budget`` times all the words, but none is asked for
    more than ``max_epochs`` times its own; the excess is shared again by weight.

    Adds or replaces ``size`` in words, the source's ``source_size`` and ``target``, and ``taken``:
    the whole text ``epochs`` times, plus ``extra_spans`` of words once (from 0, end excluded).
    """
    docs, restore = set_aside(docs, _PLAN_COLUMNS, _INPUT_COLUMNS)
    shard_counts = docs.groupBy("source").agg(
        least(ceil(count("*") / shard_docs), lit(_MAX_SHARDS)).alias("shards")
    )
    sized = docs.select(
        "*",
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
        xxhash64(lit(seed), "doc_id", text_or_empty()).alias("draw"),
    )
    sharded = lookup_join(
        sized,
        materialize_and_clean_shuffle(shard_counts),
        ["source"],
        spread_by="draw",
        null_safe=True,
    )
    sharded = sharded.withColumn(
        "shard", struct("source", pmod("draw", "shards").alias("no"))
    )
    shards = materialize_and_clean_shuffle(
        sharded.groupBy("shard").agg(F.sum("size").alias("shard_size"))
    )

    shards = shards.withColumn("source", col("shard.source"))
    sources = _with_targets(shards, weights, budget, max_epochs)
    house = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    sources = apportion(
        sources.withColumn("house", house), [], "source", "target", "house"
    )
    sources = sources.select(
        "source", "source_size", "target", col("seats").alias("house")
    )
    shards = lookup_join(
        shards,
        materialize_and_clean_shuffle(sources),
        ["source"],
        spread_by="shard",
        null_safe=True,
    )
    quotas = apportion(shards, ["source"], "shard", "shard_size", "house").select(
        "shard",
        "shard_size",
        "source_size",
        "target",
        least(col("seats") * block_words, col("shard_size") * max_epochs).alias(
            "quota"
        ),
    )
    return restore(_select_blocks(sharded.join(quotas, "shard"), block_words, seed))


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """The mix that ``plan_mix`` planned: a row for each ``epoch`` in which a document is taken.

    ``text`` is the whole text, or the words of the extra spans joined by spaces, and ``taken`` is
    its number of words. Documents of which nothing is taken are left out.
    """
    added = ("epoch", "taken")
    plan, restore = set_aside(plan, added, (*_INPUT_COLUMNS, *_PLAN_COLUMNS))
    spans = col("extra_spans")
    copies = (col("epochs") + least(F.size(spans), lit(1))).cast("int")
    rows = plan.select(
        "*", posexplode(array_repeat(lit(0), copies)).alias("epoch", "_")
    )
    is_whole = col("epoch") < col("epochs")

    def excerpt(words: Column) -> Column:
        pieces = transform(
            spans, lambda s: F.slice(words, s.start + 1, s.end - s.start)
        )
        return array_join(flatten(pieces), " ")

    # Passed through a one-element array, so that the text is split once and not for each span.
    partial = transform(
        array(regexp_extract_all("text", lit(WORD_PATTERN), 0)), excerpt
    )[0]
    taken = when(is_whole, col("size")).otherwise(_total_span_length(spans))
    text = when(taken == col("size"), col("text")).otherwise(partial)
    return restore(rows.withColumns({"taken": taken, "text": text})).drop(
        "epochs", "extra_spans"
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Weights that repeat ``cycle`` over the sources in order of code point, null last."""
    place = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = array(*map(lit, cycle))[place % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def apportion(
    parties: DataFrame, group: Sequence[str], party: str, votes: str, house: str
) -> DataFrame:
    """Add the ``seats`` that each ``party`` wins of its group's ``house`` by Sainte-Laguë.

    Seats go to the highest quotients votes / (2k + 1), ties to the smaller party key. The last
    winning quotient lies within half a seat for each party of the exact shares, so only the seats
    between those bounds are ranked: a few for each party, however large the house is.
    """
    rivals = Window.partitionBy(*group)
    share = zeroifnull(try_divide(votes, F.sum(votes).over(rivals)))
    slack = count("*").over(rivals) / 2
    bounded = parties.select(
        "*",
        greatest(floor(share * (col(house) - slack)), lit(0)).alias("_sure"),
        ceil(share * (col(house) + slack)).alias("_most"),
    )
    bids = bounded.withColumn(
        "_open", col(house) - F.sum("_sure").over(rivals)
    ).withColumn("_held", explode(sequence("_sure", "_most")))
    quotient = col(votes) / (2 * col("_held") + 1)
    place = row_number().over(rivals.orderBy(quotient.desc(), asc_nulls_last(party)))
    return (
        bids.withColumn("_wins", (place <= col("_open")) & (quotient > 0))
        .groupBy(*parties.columns)
        .agg((F.max("_sure") + count_if("_wins")).alias("seats"))
    )


def _with_targets(
    shards: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Each source's ``target``: its weight times a common level, or its cap if that is lower."""
    sizes = shards.groupBy("source").agg(F.sum("shard_size").alias("source_size"))
    weights = weights.filter("weight > 0").select(
        col("source").alias("weighed"), "weight"
    )
    sources = sizes.join(weights, col("source").eqNullSafe(col("weighed")), "left")
    weight = col("weight").cast("double")
    cap = when(weight.isNotNull(), col("source_size") * max_epochs).otherwise(0)

    # Sources fill up in order of cap per weight. Supposing that exactly those before a source are
    # full gives a level that is never too high, and right for one of them.
    everyone = Window.partitionBy()
    by_room = everyone.orderBy(cap / weight, "source")
    full = F.sum(cap).over(by_room.rowsBetween(Window.unboundedPreceding, 0)) - cap
    sharing = F.sum(weight).over(everyone.orderBy(desc(cap / weight), desc("source")))
    levels = sources.withColumn(
        "level", (budget * F.sum("source_size").over(everyone) - full) / sharing
    )
    target = least(cap, weight * F.max("level").over(everyone))
    return levels.select("source", "source_size", target.alias("target"))


def _select_blocks(rows: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Fill each shard's ``quota`` with whole epochs, then with blocks in seeded order."""
    stream = Window.partitionBy("shard").orderBy("draw", "doc_id", "size")
    end = F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.select(
        "*",
        (end - col("size")).alias("offset"),
        expr("quota DIV greatest(shard_size, 1)").alias("epochs"),
        expr("quota % greatest(shard_size, 1)").alias("wanted"),
        greatest(ceil(col("shard_size") / block_words), lit(1)).alias("blocks"),
    )
    offset = col("offset")
    size = col("size")
    blocks = col("blocks")
    rotation = pmod(xxhash64(lit(seed), "shard"), blocks)
    last_lacks = blocks * block_words - col("shard_size")

    def turn(block: Column) -> Column:
        return pmod(block * _STRIDE + rotation, blocks)

    def span(block: Column) -> Column:
        after_last = (turn(block) > turn(blocks - 1)).cast("int")
        still_wanted = (
            col("wanted") - turn(block) * block_words + after_last * last_lacks
        )
        start = block * block_words - offset
        end = least(start + least(still_wanted, lit(block_words)), size)
        bounds = {"start": start, "end": end}
        return struct(
            *[greatest(v, lit(0)).cast("int").alias(k) for k, v in bounds.items()]
        )

    touched = sequence(
        floor(offset / block_words), floor((offset + size) / block_words)
    )
    spans = F.filter(transform(touched, span), lambda s: s.end > s.start)
    return rows.withColumns(
        {"extra_spans": spans, "epochs": when(size > 0, col("epochs")).otherwise(0)}
    ).withColumn("taken", col("epochs") * size + _total_span_length(col("extra_spans")))


def _total_span_length(spans: Column) -> Column:
    return aggregate(spans, lit(0), lambda total, span: total + span.end - span.start)
