"""Exact co-occurrence counts for baskets of any size.

A basket of n items has n * (n - 1) / 2 pairs, so only *narrow* baskets, up to a fixed size, are
expanded into pairs. *Wide* baskets are counted without expansion, in two parts:

* pairs already found in narrow baskets are looked up in the wide ones by their less frequent item;
* other pairs matter only if both items are in several wide baskets. These items are counted in
  tiles of the co-occurrence matrix, and each tile emits only the cells that can be in the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.ordered import add_row_numbers, top_n_per_group
from tillstar.operators.tiles import count_cooccurrences
from tillstar.scratch import checkpoint, spool

_PAIR_COLUMNS = ["item", "partner"]


@dataclass(frozen=True)
class BasketLimits:
    """Thresholds for switching between exact counting strategies. They do not affect results.

    Attributes:
        narrow_size: the maximum size of a basket that is expanded into pairs.
        tile_size: the number of items along each side of a matrix tile.
        baskets_per_set: the maximum support of an itemset whose extensions are stored as bitsets.
        extensions_per_set: the maximum number of extensions for such an itemset.
    """

    narrow_size: int = 256
    tile_size: int = 2048
    baskets_per_set: int = 8_192
    extensions_per_set: int = 8_192


class Baskets:
    """Sets of ``item_col`` values grouped by ``basket_cols``. These columns must not be null.

    Attributes:
        members: the distinct rows of the basket columns and ``item``.
        supports: each ``item`` with its ``support``, the number of baskets containing it.
        count: the number of baskets.
    """

    def __init__(
        self,
        df: DataFrame,
        basket_cols: Sequence[str],
        item_col: str,
        limits: BasketLimits = BasketLimits(),
    ):
        self._basket = list(basket_cols)
        self.limits = limits
        self.members = spool(
            df.select(*basket_cols, F.col(item_col).alias("item")).distinct()
        )
        self.supports = checkpoint(_count_item_support(self.members))
        basket_sizes = self.members.groupBy(*basket_cols).count()
        self.count, self._wide_count = basket_sizes.agg(
            F.count("*"), F.count_if(F.col("count") > limits.narrow_size)
        ).first()

    def top_partners(self, n: int, min_shared: int) -> DataFrame:
        """Return each item's top ``n`` co-occurring items as ``item, partner, shared, place``."""
        pairs = self._pairs(self._members_with_support(min_shared), min_shared, best=n)
        return top_n_per_group(pairs, ["item"], [F.desc("shared"), "partner"], n)

    def frequent_pairs(self, min_shared: int) -> DataFrame:
        """Return each pair in at least ``min_shared`` baskets once, with the rarer as ``item``."""
        pairs = self._pairs(self._members_with_support(min_shared), min_shared)
        unique_pairs = checkpoint(pairs.filter(F.col("item") < F.col("partner")))
        return checkpoint(_orient_by_support(unique_pairs, self.supports))

    def partners_in_baskets(self, pairs: DataFrame) -> DataFrame:
        """For each basket and ``item`` of ``pairs``, collect its ``partners`` in that basket."""
        paired_items = pairs.select(
            F.explode(F.array(*_PAIR_COLUMNS)).alias("item")
        ).distinct()
        return (
            _find_pair_baskets(
                pairs, lookup_join(self.members, paired_items, "item", "semi")
            )
            .groupBy(*self._basket, "item")
            .agg(F.sort_array(F.collect_list("partner")).alias("partners"))
        )

    def _members_with_support(self, min_support: int) -> DataFrame:
        frequent_items = self.supports.filter(F.col("support") >= min_support).select(
            "item"
        )
        return lookup_join(self.members, frequent_items, "item", "semi")

    def _pairs(
        self, members: DataFrame, min_shared: int, best: int | None = None
    ) -> DataFrame:
        """Count the pairs in at least ``min_shared`` baskets, returning each in both directions.

        If ``best`` is set, only each item's top ``best`` partners are guaranteed to be present with
        complete counts.
        """
        if not self._wide_count:
            return _symmetrize_pairs(
                _count_narrow_pairs(members).filter(F.col("shared") >= min_shared)
            )
        basket_cols = self._basket
        basket_sizes = members.groupBy(*basket_cols).count()
        wide_baskets = checkpoint(
            basket_sizes.filter(F.col("count") > self.limits.narrow_size).select(
                *basket_cols
            )
        )
        wide_members = checkpoint(
            lookup_join(members, wide_baskets, basket_cols, "semi")
        )
        narrow_pairs = checkpoint(
            _count_narrow_pairs(lookup_join(members, wide_baskets, basket_cols, "anti"))
        )
        wide_matches = _find_pair_baskets(
            checkpoint(
                _orient_by_support(narrow_pairs, _count_item_support(wide_members))
            ),
            wide_members,
        )
        pair_totals = (
            narrow_pairs.union(
                wide_matches.select(
                    F.least(*_PAIR_COLUMNS), F.greatest(*_PAIR_COLUMNS), F.lit(1)
                )
            )
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.sum("shared").alias("shared"))
            .filter(F.col("shared") >= min_shared)
        )
        return (
            _symmetrize_pairs(pair_totals)
            .union(
                _count_tiled_pairs(
                    wide_members, min_shared, best, self.limits.tile_size
                )
            )
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.max("shared").alias("shared"))
        )


def _basket_columns(members: DataFrame) -> list[str]:
    return [name for name in members.columns if name != "item"]


def _count_item_support(members: DataFrame) -> DataFrame:
    return members.groupBy("item").agg(F.count("*").alias("support"))


def _count_narrow_pairs(members: DataFrame) -> DataFrame:
    """Count the pairs in narrow baskets with a self-join, keeping ``item < partner``."""
    return (
        members.join(
            members.withColumnRenamed("item", "partner"), _basket_columns(members)
        )
        .filter(F.col("item") < F.col("partner"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.inline(F.array(F.struct(*_PAIR_COLUMNS), _swap_pair())), "shared"
    )


def _swap_pair() -> Column:
    return F.struct(F.col("partner").alias("item"), F.col("item").alias("partner"))


def _orient_by_support(pairs: DataFrame, supports: DataFrame) -> DataFrame:
    """Order each pair so that ``item`` has the lower support. Drop pairs missing either support."""
    pairs = lookup_join(pairs, supports, "item", "inner")
    pairs = lookup_join(
        pairs, supports.toDF("partner", "partner_support"), "partner", "inner"
    )
    is_ordered = F.col("support") <= F.col("partner_support")
    pair = F.when(is_ordered, F.struct(*_PAIR_COLUMNS)).otherwise(_swap_pair())
    return pairs.select(pair.alias("pair"), "shared").select("pair.*", "shared")


def _find_pair_baskets(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Find the baskets containing each pair: join on ``item``, then semi-join on ``partner``."""
    candidates = lookup_join(members, pairs.select(*_PAIR_COLUMNS), "item", "inner")
    partners = members.withColumnRenamed("item", "partner")
    return candidates.join(partners, partners.columns, "semi")


def _count_tiled_pairs(
    members: DataFrame, min_shared: int, best: int | None, tile_size: int
) -> DataFrame:
    """Count pairs of frequent items in matrix tiles of at most ``tile_size`` items per side."""
    frequent_items = (
        _count_item_support(members)
        .filter(F.col("support") >= min_shared)
        .select("item")
    )
    item_numbers, num_items = add_row_numbers(frequent_items, ["item"], "number")
    members = lookup_join(members, item_numbers, "item", "inner").drop("item")
    pair_counts = count_cooccurrences(
        members, min(tile_size, num_items + 1), min_shared, best
    )
    if best is not None:
        order_by = [F.desc("shared"), "partner_number"]
        pair_counts = checkpoint(
            top_n_per_group(pair_counts, ["number"], order_by, best)
        )
    pair_counts = lookup_join(pair_counts, item_numbers, "number")
    pair_counts = lookup_join(
        pair_counts, item_numbers.toDF("partner", "partner_number"), "partner_number"
    )
    return pair_counts.select(*_PAIR_COLUMNS, "shared")
