"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its documents in random order, reshuffled for each of up to
``max_epochs`` epochs. A document's virtual finish time is its queue's cumulative word count,
including that document, divided by the source's weight. The mix is all queues sorted by finish
time and truncated at the budget. Every prefix therefore has the target proportions, and an
exhausted source's share is redistributed to the others by weight.

Any number of sources and any skew are supported: no source is processed in a single task or
collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellsign.llm.bloom import split_possible_members
from tellsign.llm.rows import (
    IDENTITY,
    row_identity_key,
    named,
    one_per,
    shuffle_partitions,
    unpack_rows,
    word_count,
    pack_rows,
)
from tellsign.operators.joins import lookup_join
from tellsign.operators.ordered import sort_with_totals, with_running_total
from tellsign.operators.tables import collect_as_literal
from tellsign.sources.scratch import materialize, release


@dataclass(frozen=True)
class MixPlan:
    """A plan for a data mix. The planning tables are materialized and contain no text.

    Attributes:
        members: One row per input row, with its ``size`` in words.
        sources: One row per source, with ``source_size``, ``weight`` and ``target`` in words.
        schedule: One row per use of a document, with its ``epoch`` and contiguous ``position``.
    """

    docs: DataFrame
    identity: Column
    members: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's id and size, its source's size and target, and the words ``taken``."""
        words_taken = self.schedule.groupBy("member").agg(F.sum("size").alias("taken"))
        return (
            lookup_join(self.members, self.sources, ["queue"])
            .join(words_taken, "member", "left")
            .select(
                F.col(IDENTITY)["id"].alias("doc_id"),
                "size",
                "source_size",
                "target",
                F.coalesce("taken", F.lit(0)).alias("taken"),
                "queue.source",
            )
        )

    def documents(self, *, numbered: bool = False) -> DataFrame:
        """Return the selected rows unchanged, in mix order, once per scheduled use.

        Rows with the same id, source and text are interchangeable. A Bloom filter of the selected
        rows avoids shuffling the text of unselected rows.

        Args:
            numbered: Add ``epoch`` and ``position``, replacing existing columns with those names.
        """
        scheduled = self.schedule.select(IDENTITY, "epoch", "position")
        num_partitions = shuffle_partitions(scheduled.sparkSession)
        # Positions are contiguous, so partition ranges are known without sampling the joined texts.
        partition_id = F.floor(
            F.col("position") * num_partitions / max(scheduled.count(), 1)
        ).cast("int")
        packed = pack_rows(self.docs, **{IDENTITY: self.identity})
        candidates, _ = split_possible_members(
            packed, IDENTITY, scheduled.filter(F.col("epoch") == 0)
        )
        deduplicated = one_per(candidates, IDENTITY)
        rows = lookup_join(
            scheduled, deduplicated, [IDENTITY], "inner"
        ).repartitionById(num_partitions, partition_id)
        extra_cols = ("epoch", "position") if numbered else ()
        return unpack_rows(rows.sortWithinPartitions("position"), *extra_cols)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Select and order whole documents so that each source approximates its share of the budget.

    The mix never exceeds the budget and is deterministic for the same rows and seed. Null is
    treated as a separate source. Null or blank texts have no words and are never selected. Rows
    with a null or duplicate id, and fully duplicate rows, each count as a document with its own
    position in the shuffled queue. Ties in finish time are broken by source. Texts are never
    truncated, so a very long one can leave its source under target by up to its size. Other
    columns are ignored, and empty input produces an empty mix.

    Args:
        weights: Table of ``source`` and ``weight``. Weights are summed per source, and sources
            without a positive weight are excluded.
        budget: Word budget for the mix. Defaults to the total word count of the documents.
        max_epochs: Maximum number of times a document may be used.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    identity = row_identity_key(id_col, source_col, text_col)
    members = _with_duplicate_index(
        docs.select(
            F.monotonically_increasing_id().alias("member"),
            identity.alias(IDENTITY),
            _source_join_key(named(source_col)),
            word_count(text_col).alias("size"),
        )
    )
    sources = materialize(_join_source_weights(members, weights))
    word_budget = (
        collect_as_literal(sources.agg(F.sum("source_size")))
        if budget is None
        else F.lit(budget)
    )
    sources = sources.withColumn(
        "target", _target_word_count(sources, word_budget, max_epochs)
    )
    queued = materialize(_with_finish_times(members, sources, max_epochs, seed))
    ordered = sort_with_totals(
        queued, ["finish", "queue"], {"spent": F.col("size"), "served": F.lit(1)}
    )
    schedule = ordered.filter(F.col("spent") <= word_budget).select(
        "member", IDENTITY, "size", "epoch", (F.col("served") - 1).alias("position")
    )
    return MixPlan(docs, identity, members, sources, materialize(schedule))


def _source_join_key(source: Column) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(source.alias("source")).alias("queue")


def _with_duplicate_index(members: DataFrame) -> DataFrame:
    """Materialize the members with ``repeat``: the number of preceding duplicates, or null if none.

    Without it, all duplicates of a row would hash to the same position, skewing one task and
    appearing consecutively in the mix.
    """
    materialized = materialize(members)
    counted = with_running_total(
        materialized, [IDENTITY], ["member"], "repeat", F.lit(1)
    )
    indexed = materialize(
        counted.withColumn("repeat", F.nullif(F.col("repeat") - 1, F.lit(0)))
    )
    release(materialized)
    return indexed


def _join_source_weights(members: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = members.groupBy("queue").agg(F.sum("size").alias("source_size"))
    weight = F.nanvl(F.col("weight").cast("double"), F.lit(0.0))
    source_weights = weights.groupBy(_source_join_key(F.col("source"))).agg(
        F.sum(weight).alias("weight")
    )
    return sizes.join(source_weights, "queue", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )


def _target_word_count(sources: DataFrame, budget: Column, max_epochs: int) -> Column:
    """Return each source's ideal word count, assuming documents could be split anywhere.

    Sources are exhausted in order of supply divided by weight. Assuming that only the first k are
    exhausted gives a candidate virtual time at which the budget is spent. The actual time is the
    maximum over all k.
    """
    supply = F.col("source_size") * max_epochs
    weight = F.col("weight")
    active_sources = sources.filter(weight > 0)
    ranked = sort_with_totals(
        active_sources,
        [-supply / weight, "queue"],
        {"open_supply": supply, "open_weight": weight},
    )
    exhausted_supply = collect_as_literal(active_sources.agg(F.sum(supply))) - F.col(
        "open_supply"
    )
    cutoff_time = collect_as_literal(
        ranked.agg(F.max((budget - exhausted_supply) / F.col("open_weight")))
    )
    return F.when(weight > 0, F.least(supply, cutoff_time * weight)).otherwise(0.0)


def _with_finish_times(
    members: DataFrame, sources: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Return one row per document and epoch, with its virtual ``finish`` time.

    Each queue is ordered by a uniform hash, so hash ranges split it into evenly sized buckets.
    Running totals are computed within each bucket, then offset by the preceding buckets' totals.
    """
    num_buckets = shuffle_partitions(members.sparkSession)
    doc_epochs = (
        members.filter(F.col("size") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", IDENTITY, "repeat"))
        .withColumn("stretch", F.shiftright(F.shiftright("draw", 32) * num_buckets, 32))
    )
    bucket_keys = ["queue", "epoch", "stretch"]
    cumulative_size = F.sum(F.sum("size")).over(
        Window.partitionBy("queue").orderBy("epoch", "stretch")
    )
    bucket_offsets = (
        doc_epochs.groupBy(*bucket_keys)
        .agg((cumulative_size - F.sum("size")).alias("opening"))
        .join(sources.filter(F.col("weight") > 0).select("queue", "weight"), "queue")
    )
    running_total = F.sum("size").over(
        Window.partitionBy(*bucket_keys).orderBy("draw", IDENTITY, "member")
    )
    finish_time = (F.col("opening") + running_total) / F.col("weight")
    return doc_epochs.join(bucket_offsets, bucket_keys).select(
        *members.columns, "epoch", finish_time.alias("finish")
    )
