"""Mix sources to target weights by Pareto order sampling (Rosén 1997), with built-ins only.

A source first gives every document as many whole copies as fit into its target. The remainder is
an unequal-probability sample without replacement: documents are ranked by random odds divided by
their inclusion odds, and taken in that order. The sample's size is fixed in words, so a source
misses its target by at most half a document.

Targets are shared out on a table of one row per source, and the plan comes down to a few numbers
in each. Applying it needs no sort and moves no text.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    regexp_count,
    rint,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from rimewatch.llm.documents import WORD_PATTERN, text_or_empty
from rimewatch.partitioning.heavy import uniform_hash
from rimewatch.partitioning.joins import broadcast_if_small, null_safe_join, lookup_join
from rimewatch.runtime import ScratchSpace, materialize, ensure_parallelism


@dataclass(frozen=True)
class MixSettings:
    """The mix has ``budget`` times the corpus's words, and no source over ``max_copies`` times.

    In the sample, a document's chance grows as its size to the power ``size_power``, up to
    certainty: 1 is sampling proportional to size, and 0 gives equal chances.
    """

    budget: float = 1.5
    max_copies: float = 2.0
    size_power: float = 1.0
    seed: int = 42


def cyclic_weights(cycle: Sequence[float]) -> Column:
    """Weights that repeat over the sources in code point order, null last."""
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in cycle]), position % len(cycle))


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Weights by source name; all other sources, and null, weigh ``default``."""
    named = (
        when(col("source") == name, float(weight)) for name, weight in weights.items()
    )
    return coalesce(*named, lit(float(default)))


def allocate_copies(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """How much of each row of ``docs`` the mix takes.

    Gives ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the words
    ``taken``, ``source`` and ``copies``. ``weight`` is evaluated on one row per source. What a
    source cannot supply is shared among the others by weight. Null is a source like any other.
    Documents without words get only the whole copies. The draw depends on ``doc_id``, so rows that
    repeat it with the same size are taken all or none, and reruns agree.
    """
    sizes = materialize(_select_word_counts(ensure_parallelism(docs, ["doc_id"])))
    return _with_copies(
        sizes, _build_sampling_plan(sizes, weight, settings), settings
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )


def mix_sources(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as :func:`allocate_copies` says."""
    with ScratchSpace() as scratch:
        plan = _build_sampling_plan(
            scratch.store(_select_word_counts(ensure_parallelism(docs, ["doc_id"]))),
            weight,
            settings,
        )
    rows = _with_copies(
        _select_word_counts(docs, struct("*").alias("row")), plan, settings
    )
    copies = explode(array_repeat(lit(0), col("copies")))
    return rows.select("row", copies).select("row.*")


def _select_word_counts(docs: DataFrame, *others: Column) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return docs.select(
        col("doc_id").cast("long"), "source", size.alias("size"), *others
    )


def _with_water_filling_level(
    rows: DataFrame, by: Sequence[str], amount: Column
) -> DataFrame:
    """Add the ``level`` at which min(``cap``, level * ``weight``) adds up to ``amount``.

    Rows fill up in the order of cap / weight. Supposing that just those before some row are full
    gives a level that is right or too low, so the highest of these levels is the right one.
    """
    group = Window.partitionBy(*by)
    unfilled = group.orderBy(try_divide("cap", "weight").desc())
    full = F.sum("cap").over(group) - F.sum("cap").over(unfilled)
    supposed = try_divide(amount - full, F.sum("weight").over(unfilled))
    level = coalesce(F.max("level").over(group), lit(0.0))
    return rows.withColumn("level", supposed).withColumn("level", level)


def _compute_source_targets(
    lengths: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Per source: its target, the whole copies that fit into it, and the remainder."""
    size = col("source_size")
    target = col("target")
    whole = col("whole")
    sources = (
        lengths.groupBy("source")
        .agg(F.sum("words").alias("source_size"), F.sum("docs").alias("source_docs"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "cap", when(col("weight") > 0, size * settings.max_copies).otherwise(0.0)
        )
    )
    return (
        _with_water_filling_level(
            sources, [], F.sum(size).over(Window.partitionBy()) * settings.budget
        )
        .withColumn("target", least("cap", col("level") * col("weight")))
        .withColumn("whole", coalesce(floor(try_divide(target, size)), lit(0)))
        .withColumn("remainder", greatest(target - whole * size, lit(0.0)))
        .drop("weight", "cap", "level")
    )


def _sampling_rank(settings: MixSettings) -> Column:
    """The log of random odds over inclusion odds: -inf if a document is certain, inf if barred."""
    chance = when(col("size") > 0, col("level") * F.pow("size", settings.size_power))
    draw = greatest(uniform_hash("doc_id", lit(settings.seed)), lit(2.0**-54))
    log_odds = log(draw) - log1p(-draw) - log(chance) + log1p(-chance)
    return when(chance >= 1, -math.inf).when(chance > 0, log_odds).otherwise(math.inf)


def _build_sampling_plan(
    sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Per source: its target, whole copies, the ``level`` of chances, and the last rank taken."""
    with ScratchSpace() as scratch:
        totals = F.sum("size").alias("words"), count("*").alias("docs")
        lengths = scratch.store(sizes.groupBy("source", "size").agg(*totals))
        words = col("words")
        shares = null_safe_join(
            lengths,
            _compute_source_targets(lengths, weight, settings),
            ["source"],
            "inner",
        )
        shares = shares.withColumns(
            {"cap": words, "weight": words * F.pow("size", settings.size_power)}
        )
        sources = scratch.store(
            _with_water_filling_level(shares, ["source"], col("remainder"))
            .drop("size", "words", "docs", "cap", "weight")
            .distinct()
        )
        ranked = lookup_join(sizes, sources, ["source"], "doc_id")
        cutoffs = _compute_rank_cutoffs(
            ranked.withColumn("rank", _sampling_rank(settings)), scratch
        )
        return materialize(null_safe_join(sources, cutoffs, ["source"], "left"))


def _compute_rank_cutoffs(ranked: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Per source, the rank up to which its documents come nearest to its remainder.

    No source is sorted whole. Ranks are summed in bands of about the square root of its documents,
    and only the band in which the remainder runs out is looked into.
    """
    words = col("words")
    rank = col("rank")
    lacking = col("lacking")
    ascending = Window.partitionBy("source").orderBy("rank")
    earlier = F.sum(words).over(ascending) - words
    ranked = ranked.filter(rank < math.inf)
    ranked = ranked.withColumn("band", rint(rank * sqrt("source_docs") / 8))
    edges = scratch.store(
        ranked.groupBy("source", "remainder", "band")
        .agg(F.sum("size").alias("words"), F.max(rank).alias("rank"))
        .withColumn("lacking", col("remainder") - earlier)
        .withColumn("reached", lag(rank).over(ascending))
        .filter((lacking > 0) & (lacking <= words))
        .select("source", "band", "lacking", "reached")
    )
    return (
        null_safe_join(ranked, broadcast_if_small(edges), ["source", "band"], "inner")
        .groupBy("source", "lacking", "reached", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "last", when(earlier + words / 2 < lacking, rank).otherwise(col("reached"))
        )
        .groupBy("source")
        .agg(F.max("last").alias("cutoff"))
    )


def _with_copies(sizes: DataFrame, plan: DataFrame, settings: MixSettings) -> DataFrame:
    sampled = _sampling_rank(settings) <= coalesce("cutoff", lit(-math.inf))
    copies = (col("whole") + sampled.cast("int")).cast("int")
    return lookup_join(sizes, plan, ["source"], "doc_id").withColumn("copies", copies)
