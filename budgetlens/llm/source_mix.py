"""Interleave sources to target weights by proportionate-fair (Pfair) scheduling.

Time is counted in slots, each filled by one block of text from one source. With weight w,
the k-th block (from 0) of a source is released at slot floor(k / w) and due by slot
ceil((k + 1) / w). Among the released blocks the one with the earliest deadline goes first.
As the shares of a period sum to all its slots, every block meets its window, so at any slot each source has had
its weighted share of the slots so far, give or take less than one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.llm.ranks import running_total

BLOCK_BYTES = 65_536
SLOTS = 10_000


def target_shares(documents: DataFrame, weights: dict[str, float] | None = None, slots: int = SLOTS,
                  flatten: float = 0.5) -> DataFrame:
    """One row per source: ``source``, ``share`` (its slots in every period) and ``period``.

    Without ``weights`` a source weighs its text volume to the power ``flatten``, which lifts
    small sources. Shares are whole slots by largest remainders: weights that are multiples of
    one slot are met exactly, others are missed by less than one slot in a period. No source gets
    less than one slot, nor does one that ``weights`` does not name; the period is that much longer.
    """
    volume = documents.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("double") + 1).alias("volume"))
    if weights is None:
        weighed = volume.withColumn("weight", F.pow("volume", F.lit(flatten)))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None).cast("map<string,double>")
        weighed = volume.withColumn("weight", F.coalesce(F.element_at(named, F.col("source")).cast("double"), F.lit(0.0)))
    total = weighed.agg(F.sum("weight").alias("total"))
    exact = F.lit(slots) * F.coalesce(F.try_divide("weight", "total"), F.lit(0.0))
    parts = weighed.join(F.broadcast(total)).select("source", F.floor(exact).alias("whole"), (exact - F.floor(exact)).alias("rest"))
    turn = F.row_number().over(Window.orderBy(F.desc("rest"), "source"))
    left = F.lit(slots) - F.sum("whole").over(Window.partitionBy())
    shares = parts.select("source", F.greatest(F.col("whole") + (turn <= left).cast("int"), F.lit(1)).cast("long").alias("share"))
    period = shares.agg(F.sum("share").alias("period"))
    return shares.join(F.broadcast(period))


def pfair_period(shares: DataFrame) -> DataFrame:
    """The schedule of one period: ``source``, ``turn`` (its blocks from 0) and the ``slot`` of each.

    After a period every source has had exactly its share and the schedule repeats. The
    period's length depends on the weights alone, so it is worked out in one row.
    """
    state = shares.groupBy("period").agg(F.sort_array(F.collect_list(F.struct("source", "share"))).alias("sources"))
    empty = "cast(array() AS array<struct<at:int,turn:bigint,slot:bigint>>) AS plan"
    # The plan grows by runs of 100 slots, as each addition copies what it is added to.
    return state.selectExpr("period", "sources", f"""
        aggregate(sequence(0L, (period - 1) div 100),
            struct(transform(sources, s -> 0L) AS turns, {empty}),
            (before, run) -> transform(array(aggregate(sequence(run * 100, least(run * 100 + 99, period - 1)),
                    struct(before.turns AS turns, {empty}),
                    (done, slot) -> transform(array(array_min(filter(
                            transform(sources, (s, i) -> struct(
                                cast(ceil((done.turns[i] + 1) * period / s.share) AS bigint) AS deadline, i AS at,
                                done.turns[i] AS turn, (done.turns[i] * period) div s.share AS release, s.share AS share)),
                            x -> x.release <= slot AND x.turn < x.share))),
                        next -> struct(
                            transform(done.turns, (t, i) -> IF(i = next.at, t + 1, t)) AS turns,
                            concat(done.plan, array(struct(next.at AS at, next.turn AS turn, slot AS slot))) AS plan))[0])),
                added -> struct(added.turns AS turns, concat(before.plan, added.plan) AS plan))[0],
            done -> done.plan) AS plan
        """).selectExpr("sources", "inline(plan)").selectExpr("sources[at].source AS source", "turn", "slot")


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, block_bytes: int = BLOCK_BYTES,
                slots: int = SLOTS) -> DataFrame:
    """Give every document the slot in which its source's turn comes.

    Returns ``doc_id``, ``source``, ``block`` (the source's block that holds the document's
    first byte), ``slot``, ``release`` and ``deadline`` (the block's window). Reading documents
    by ``slot`` gives the mixture. Within a source the order is random but repeatable. All
    documents are kept: once a source runs dry, its slots stay empty and the others go on in
    their mutual proportions.

    Null sources form one source; null and empty texts count one byte; equal documents are
    placed one after the other; an empty table gives an empty result. Other columns are not read.
    """
    rows = documents.select("doc_id", "source", "text")
    shares = target_shares(rows, weights, slots)
    sized = rows.select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("_bytes"))
    placed = running_total(sized, "source", "doc_id", F.col("_bytes"), "_before", sized.count())
    placed = placed.withColumn("block", F.expr(f"_before div {int(block_bytes)}L"))
    plan = pfair_period(shares).withColumnsRenamed({"source": "_source", "turn": "_turn", "slot": "_slot"})
    share = shares.withColumnRenamed("source", "_of")
    placed = placed.join(F.broadcast(share), F.col("source").eqNullSafe(F.col("_of")))
    placed = placed.withColumn("_turn_of", F.col("block") % F.col("share"))
    return placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_turn_of") == F.col("_turn"))).select(
        "doc_id", "source", "block", F.expr("(block div share) * period + _slot").alias("slot"),
        F.expr("(block * period) div share").alias("release"),
        F.expr("((block + 1) * period + share - 1) div share").alias("deadline"))


def in_mixed_order(documents: DataFrame, weights: dict[str, float] | None = None, block_bytes: int = BLOCK_BYTES,
                   slots: int = SLOTS) -> DataFrame:
    """The documents, with all their columns, sorted by the slots that ``mix_sources`` gives them."""
    placed = mix_sources(documents, weights, block_bytes, slots).groupBy(F.col("doc_id").alias("_of")).agg(F.min("slot").alias("_slot"))
    whole = documents.select(F.struct("*").alias("_document"), F.col("doc_id").alias("_id"))
    mixed = whole.join(placed, F.col("_id").eqNullSafe(F.col("_of")), "left").withColumn("_spread", F.xxhash64("_id"))
    return mixed.repartitionByRange("_slot", "_spread").sortWithinPartitions("_slot", "_spread").select("_document.*")
