"""Exact frequent itemset mining for itemsets of any size.

Itemsets start from their least frequent item and are extended by one item per pass. Prefixes with
very high support are counted over basket rows distributed across all tasks. Once a prefix has few
enough baskets and candidate extensions, it becomes a *prefix class*: a single row with a bitset of
baskets for each extension (Eclat). Tasks extend classes by only one item before the child classes
are repartitioned, so no single task mines the exponentially many itemsets under a prefix.
"""

import sys
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.bitsets import word_bits, word_index
from tillstar.operators.baskets import Baskets, BasketLimits
from tillstar.operators.joins import lookup_join
from tillstar.scratch import checkpoint, checkpoint_with_metrics, spool
from tillstar.session import get_shuffle_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORDS_PER_STEP = 1 << 20


def find_frequent_itemsets(baskets: Baskets, min_shared: int) -> DataFrame:
    """Return itemsets of two or more sorted ``items`` found in at least ``min_shared`` baskets."""
    pairs = baskets.frequent_pairs(min_shared)
    # Each row holds a frequent prefix, a tail of candidate extensions and a basket count.
    candidates = baskets.partners_in_baskets(pairs).select(
        F.array("item").alias("items"),
        F.col("partners").alias("tail"),
        F.lit(1).alias("weight"),
    )
    results, classes = [], []
    while True:
        candidates = spool(candidates)
        oversized_df, metrics = checkpoint_with_metrics(
            _find_oversized_prefixes(candidates, min_shared, baskets.limits),
            sets=F.count("*"),
        )
        if not metrics["sets"]:
            classes.append(_build_prefix_classes(candidates, min_shared))
            break
        classes.append(
            _build_prefix_classes(
                lookup_join(candidates, oversized_df, "items", "anti"), min_shared
            )
        )
        itemsets, candidates = _find_frequent_extensions(
            lookup_join(candidates, oversized_df, "items", "semi"), min_shared
        )
        results.append(itemsets)
        candidates = _extend_prefixes(candidates)
    results += _mine_prefix_classes(reduce(DataFrame.union, classes), min_shared)
    return reduce(DataFrame.union, results).withColumn("items", F.sort_array("items"))


def _find_oversized_prefixes(
    candidates: DataFrame, min_shared: int, limits: BasketLimits
) -> DataFrame:
    """Return the prefixes whose prefix class could exceed ``limits``."""
    max_extensions = F.sum(F.col("weight") * F.size("tail")) / min_shared
    is_oversized = (F.sum("weight") > limits.baskets_per_set) | (
        max_extensions > limits.extensions_per_set
    )
    return (
        candidates.groupBy("items")
        .agg(is_oversized.alias("common"))
        .filter("common")
        .select("items")
    )


def _extend_prefixes(candidates: DataFrame) -> DataFrame:
    """Extend each prefix by each item in its tail, using the subsequent items as the new tail."""
    return (
        candidates.select("*", F.posexplode("tail").alias("index", "next"))
        .filter(F.col("index") + 1 < F.size("tail"))
        .groupBy(
            F.array_append("items", F.col("next")).alias("items"),
            F.slice("tail", F.col("index") + 2, F.size("tail")).alias("tail"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _find_frequent_extensions(
    candidates: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return the next level of frequent itemsets and ``candidates`` minus infrequent tail items."""
    extensions = checkpoint(
        candidates.select("items", F.explode("tail").alias("next"), "weight")
        .groupBy("items", "next")
        .agg(F.sum("weight").alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )
    frequent_items = extensions.groupBy("items").agg(
        F.collect_list("next").alias("frequent")
    )
    pruned_df = lookup_join(candidates, frequent_items, "items", "inner").select(
        "items", F.array_intersect("tail", "frequent").alias("tail"), "weight"
    )
    return (
        extensions.select(
            F.array_append("items", F.col("next")).alias("items"), "shared"
        ),
        pruned_df,
    )


def _build_prefix_classes(candidates: DataFrame, min_shared: int) -> DataFrame:
    """Collect each prefix's frequent ``extensions`` as structs of ``shared, item, bits``."""
    window = Window.partitionBy("items").orderBy("items")
    end_offset = F.sum("weight").over(window.rowsBetween(Window.unboundedPreceding, 0))
    basket_id = F.explode(
        F.sequence(F.col("end") - F.col("weight"), F.col("end") - 1)
    ).alias("basket")
    words = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    word_indices = F.sequence(F.lit(0), word_index(F.col("baskets") - 1))
    bitset = F.transform(
        word_indices, lambda word: F.zeroifnull(F.col("words")[word])
    ).alias("bits")
    return (
        candidates.repartition(get_shuffle_partitions(candidates.sparkSession), "items")
        .withColumns({"end": end_offset, "baskets": F.sum("weight").over(window)})
        .select("items", "baskets", "tail", basket_id)
        .withColumn("item", F.explode("tail"))
        .groupBy("items", "baskets", "item", word_index("basket").alias("word"))
        .agg(word_bits(F.col("basket")).alias("bits"))
        .groupBy("items", "baskets", "item")
        .agg(F.sum(F.bit_count("bits")).alias("shared"), words.alias("words"))
        .filter(F.col("shared") >= min_shared)
        .groupBy("items")
        .agg(F.collect_list(F.struct("shared", "item", bitset)).alias("extensions"))
        .withColumn("extensions", F.sort_array("extensions", asc=False))
    )


def _mine_prefix_classes(classes: DataFrame, min_shared: int) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of the prefix classes and their descendants, level by level."""
    num_partitions = get_shuffle_partitions(classes.sparkSession)
    while True:
        classes = spool(classes)
        extensions = F.inline(F.arrays_zip("extensions.item", "extensions.shared"))
        itemsets = classes.select("items", extensions.alias("item", "shared"))
        yield itemsets.select(
            F.array_append("items", F.col("item")).alias("items"), "shared"
        )
        parents = classes.filter(F.size("extensions") > 1)
        if parents.isEmpty():
            return
        expand = partial(_expand_class_batches, min_shared)
        classes = parents.repartition(num_partitions, "items").mapInArrow(
            expand, classes.schema
        )


def _expand_class_batches(
    min_shared: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first_bitsets = pc.struct_field(pc.list_element(batch["extensions"], 0), "bits")
        widths = pc.list_value_length(first_bitsets).to_numpy()
        for width in np.unique(widths).tolist():
            yield from _generate_child_classes(
                batch.filter(widths == width), width, min_shared
            )


def _generate_child_classes(
    classes: pa.RecordBatch, width: int, min_shared: int
) -> Iterator[pa.RecordBatch]:
    """Build child classes by intersecting each extension's bitset with its earlier siblings'."""
    extensions = classes["extensions"].flatten()
    class_indices = pc.list_parent_indices(classes["extensions"])
    bitsets = (
        extensions.field("bits").flatten().to_numpy().view(np.uint64).reshape(-1, width)
    )
    class_starts = np.searchsorted(class_indices, class_indices)
    pair_counts = np.arange(len(class_starts)) - class_starts
    chunk_ids = np.cumsum(pair_counts) * width // _WORDS_PER_STEP
    for chunk in np.split(
        np.arange(len(class_starts)), np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        left = np.repeat(chunk, pair_counts[chunk])
        right = np.arange(len(left)) + np.repeat(
            chunk - np.cumsum(pair_counts[chunk]), pair_counts[chunk]
        )
        intersections = bitsets[left] & bitsets[right]
        support = np.bitwise_count(intersections).sum(axis=1, dtype=np.int64)
        frequent = np.flatnonzero(support >= min_shared)
        parents, starts = np.unique(left[frequent], return_index=True)
        fields = [
            support[frequent],
            extensions.field("item").take(right[frequent]),
            _build_list_array(
                np.arange(len(frequent)) * width,
                intersections[frequent].ravel().view(np.int64),
            ),
        ]
        prefixes = classes["items"].take(class_indices.take(parents))
        items = _append_to_lists(prefixes, extensions.field("item").take(parents))
        child_extensions = pa.StructArray.from_arrays(fields, extensions.type.names)
        yield pa.record_batch(
            {"items": items, "extensions": _build_list_array(starts, child_extensions)}
        )


def _build_list_array(starts: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def _append_to_lists(lists: pa.ListArray, values: pa.Array) -> pa.ListArray:
    row_indices = np.arange(len(lists))
    flattened = lists.flatten()
    offsets = lists.offsets.to_numpy()
    order = np.insert(
        np.arange(len(flattened)), offsets[1:], len(flattened) + row_indices
    )
    return _build_list_array(
        offsets[:-1] + row_indices, pa.concat_arrays([flattened, values]).take(order)
    )
