"""Mix data sources according to target weights, using only DataFrame operations.

Each source's documents are randomly ordered by hash, and a running total of their word counts
locates the budget cutoff. The order is range-partitioned, so any source can spread over all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.texts import WHITESPACE_CHARS, ensure_min_partitions
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordered import add_row_numbers, add_running_totals
from tillstar.scratch import spool


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    ranked = add_row_numbers(sources, [F.col("source").asc_nulls_last()], "place").rows
    index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, cycle))), index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row of ``doc_id``, ``source`` and ``text``.

    A fraction ``share`` of all words is allocated to the sources by their weights, given as
    ``source, weight``. Each source is capped at ``max_epochs`` epochs, and its excess is
    redistributed by weight. A source contributes full epochs and then documents in random order,
    truncating the last one to meet the target to the nearest word.

    Returns ``doc_id``, ``source``, ``draw`` (the random sort key), ``size``, ``source_size``,
    ``target`` and ``taken``. Null text has size 0, null is treated as a regular source, and sources
    without a positive weight are not sampled. Duplicate rows and null IDs count as documents. Empty
    input returns no rows. The plan depends on the rows and ``seed`` but not on partitioning.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(f"[^{WHITESPACE_CHARS}]+")), F.lit(0)
    ).cast("bigint")
    projected = ensure_min_partitions(docs.select("doc_id", "source", "text"))
    sizes = spool(projected.select(*_row_key_columns(seed), word_count.alias("size")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = compute_source_targets(sources, weights, share, max_epochs)
    cumulative = add_running_totals(
        sizes, ["draw", "doc_id"], {"reached": F.col("size")}, ["source"]
    )

    budget = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    epochs = F.call_function("div", budget, epoch_size)
    remainder = budget % epoch_size
    remaining_budget = F.greatest(
        remainder - (F.col("reached") - F.col("size")), F.lit(0)
    )
    sampled_words = epochs * F.col("size") + F.least(remaining_budget, "size")
    return lookup_join(cumulative, targets, "source", null_safe=True).select(
        "doc_id",
        "source",
        "draw",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
    )


def compute_source_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count to rows of ``source`` and ``source_size``.

    Uses water-filling: all sources below their cap get the same number of words per unit of weight.
    In order of cap per weight, each source gives a candidate level that assumes only the preceding
    sources are capped. The maximum is the true level, so no iterative redistribution is needed.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    weights = weights.groupBy("source").agg(
        F.sum(weight).cast("double").alias("weight")
    )
    sources = spool(
        lookup_join(sources, weights.filter(weight > 0), "source", null_safe=True)
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cumulative = add_running_totals(
        sources.filter(weight.isNotNull()),
        [cap / weight, "source"],
        {"filled": cap, "weighed": weight},
    )
    uncapped_weight = F.col("weighed_overall") - F.col("weighed") + weight
    level = (
        cumulative.agg(
            F.max((budget - F.col("filled") + cap) / uncapped_weight)
        ).first()[0]
        or 0.0
    )
    target = F.least(cap.cast("double"), F.coalesce(weight * level, F.lit(0.0)))
    return sources.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply :func:`plan_mix`, returning one row per sampled copy with all columns of ``docs``.

    Upsampled documents keep their ID. At most one document per source is truncated, at a word
    boundary. Documents without words are dropped. Rows with the same ID, source and text are
    assumed to match in all other columns.
    """
    plan = plan_mix(docs, weights, share, max_epochs, seed).filter(F.col("taken") > 0)
    # Matching the join key types lets the join reuse the deduplication shuffle.
    plan = spool(
        plan.select(F.struct("doc_id", "source", "draw").alias("key"), "size", "taken")
    )
    join_key = F.struct(*_row_key_columns(seed)).cast(plan.schema["key"].dataType)
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    sampled = plan.hint("shuffle_hash").join(keyed_docs.dropDuplicates(["key"]), "key")
    sampled = sampled.withColumn(
        "wanted", F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    )
    text, limit = F.col("row.text"), F.col("wanted")
    text = F.when(
        limit < F.col("size"), _first_words(text, limit.cast("int"))
    ).otherwise(text)
    return sampled.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _row_key_columns(seed: int) -> list[Column]:
    doc_id = F.col("doc_id").cast("bigint")
    source = F.col("source").cast("string")
    sort_key = F.xxhash64(F.lit(seed), doc_id, F.col("text").cast("string"))
    return [doc_id.alias("doc_id"), source.alias("source"), sort_key.alias("draw")]


def _first_words(text: Column, num_words: Column) -> Column:
    words = F.split(text, f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])")
    return F.array_join(F.slice(words, 1, num_words), "")
