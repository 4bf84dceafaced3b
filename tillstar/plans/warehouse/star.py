"""The star schema: a product dimension, a fact table, and the denormalised view that joins them.

A product *version* is a distinct combination of id, name, category and price. The dimension has
one row per version, and each fact references the version that was sold.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.functions.keys import content_key
from tillstar.functions.measures import coalesce_zero, sales_measures
from tillstar.operators import dimensions
from tillstar.operators.joins import PartitionSpec, lookup_join
from tillstar.operators.rows import enrich, filter_not_null
from tillstar.schemas import (
    ANALYTICS_VIEW_SCHEMA,
    BIGINT,
    FACTS_SCHEMA,
    STORED_NAMES,
    VERSION_COLUMNS,
    struct_of,
)
from tillstar.scratch import checkpoint, checkpoint_with_metrics, new_scratch_path
from tillstar.sources.datasets import read_dataset
from tillstar.sources.star_tables import fact_table, product_table, view_table
from tillstar.sources.tables import Table

PRODUCT_KEY = "product_key"


class AddedVersions(NamedTuple):
    """A batch's product versions with their keys, and the load id if any were inserted."""

    versions: DataFrame
    load_id: str | None


def version_key() -> Column:
    """Return the content key of a row's product version."""
    return content_key(*map(F.col, VERSION_COLUMNS))


def dim_products(sales: DataFrame) -> DataFrame:
    """Build the product dimension from ``sales`` and check that its content keys are unique."""
    versions = dimensions.distinct_members(sales, VERSION_COLUMNS)
    keyed_versions = dimensions.add_surrogate_key(
        versions, VERSION_COLUMNS, PRODUCT_KEY
    )
    return dimensions.require_unique_keys(keyed_versions, PRODUCT_KEY)


def fact_sales(sales: DataFrame, key_overrides: DataFrame | None = None) -> DataFrame:
    """Build one fact per sale, deriving the product key from the row to avoid a dimension join.

    ``key_overrides`` optionally lists the versions whose key differs from their content key.
    """
    derived_key = F.when(F.col("product_id").isNotNull(), version_key())
    if key_overrides is None:
        return (
            enrich(sales)
            .withColumn(PRODUCT_KEY, derived_key)
            .select(*FACTS_SCHEMA.names)
        )
    facts = build_facts_by_lookup(sales, key_overrides)
    return facts.withColumn(PRODUCT_KEY, F.coalesce(PRODUCT_KEY, derived_key)).select(
        *FACTS_SCHEMA.names
    )


def build_facts_by_lookup(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the fact columns to ``sales``, looking up keys in the deduplicated ``versions``."""
    return dimensions.lookup_dimension_keys(
        enrich(sales), versions, VERSION_COLUMNS, PRODUCT_KEY
    )


def join_product_versions(
    facts: DataFrame, products: DataFrame, fanned_out: bool = False
) -> DataFrame:
    """Join facts to the product dimension to add the four version attributes."""
    return dimensions.star_join(
        facts, products, PRODUCT_KEY, VERSION_COLUMNS, fanned_out=fanned_out
    )


def build_analytics_rows(
    facts: DataFrame, products: DataFrame, partition_spec: PartitionSpec | None = None
) -> DataFrame:
    """Build the denormalised view with one row per fact."""
    attributes = [
        name for name in VERSION_COLUMNS if name in ANALYTICS_VIEW_SCHEMA.names
    ]
    sales = dimensions.star_join(
        facts, products, PRODUCT_KEY, attributes, gathering=partition_spec
    )
    return sales.select(*ANALYTICS_VIEW_SCHEMA.names)


def summarise_sales_by_key(products: DataFrame, facts: DataFrame) -> DataFrame:
    """Summarise sales per product key, including keys present in only one of the two tables."""
    sales_by_key = facts.groupBy(PRODUCT_KEY).agg(
        *sales_measures(),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    dimension = products.select(
        PRODUCT_KEY, F.lit(True).alias("in_dimension"), *VERSION_COLUMNS
    )
    return dimension.join(sales_by_key, PRODUCT_KEY, "full").withColumns(
        {
            "in_dimension": F.col("in_dimension").isNotNull(),
            "sale_count": coalesce_zero("sale_count"),
        }
    )


class Warehouse:
    """The dimension, fact and view tables under ``root`` (by default a new scratch directory).

    An existing fact table is opened with its stored schema and partition granularity. For a new
    table, ``fact_schema`` can extend the seven required fact columns, and ``fact_grain`` can
    override the default monthly partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        fact_schema: StructType = FACTS_SCHEMA,
        fact_grain: str | None = None,
    ):
        self.spark = spark
        self.root = root = root or new_scratch_path(spark, "warehouse")
        self.products = product_table(spark, root)
        self.facts = fact_table(spark, root, fact_schema, fact_grain)
        self.view = view_table(spark, root)
        self._orphans = Table(
            spark, root, "orphan_keys", struct_of(**{PRODUCT_KEY: BIGINT})
        )

    @classmethod
    def starting_from(
        cls, spark: SparkSession, data_dir: str, root: str | None
    ) -> "Warehouse":
        """Open the star schema at ``root``, seeding any missing table from ``data_dir``."""
        warehouse = cls(spark, root)
        products, facts = warehouse.star_or(data_dir)
        if not warehouse.products.exists():
            warehouse.products.replace(products)
        if not warehouse.facts.exists():
            warehouse.take_in_facts(facts)
        return warehouse

    def star_or(self, data_dir: str) -> tuple[DataFrame, DataFrame]:
        """Read the dimension and facts from this warehouse, falling back to ``data_dir``."""
        if self.facts.exists():
            return self.products.recover().read(), self.facts.recover().read()
        products = read_dataset(self.spark, data_dir, "stored_products")
        if self.products.exists():
            existing_products = self.products.recover().read()
            if not products.subtract(existing_products).isEmpty():
                raise ValueError(
                    f"the facts of {data_dir} do not fit the dimension in {self.root}"
                )
            products = existing_products
        return products, read_dataset(self.spark, data_dir, "stored_facts")

    def take_in_facts(self, facts: DataFrame) -> None:
        """Overwrite the fact table with externally loaded facts, which may have orphan keys."""
        if self._orphans.exists():
            self._record_orphans(facts)
        self.facts.replace(facts)

    def tables(self) -> list[Table]:
        """List the tables that have been written."""
        return [
            table for table in (self.products, self.facts, self.view) if table.exists()
        ]

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL over the tables, using their stored table and column names."""
        for table in self.tables():
            table.read().withColumnsRenamed(STORED_NAMES).createOrReplaceTempView(
                table.name
            )
        return self.spark.sql(query)

    def replace_star(self, products: DataFrame, facts: DataFrame) -> None:
        """Overwrite the dimension and then the fact table."""
        self.products.replace(products)
        self.facts.replace(facts)

    def add_versions(self, sales: DataFrame) -> AddedVersions:
        """Insert new product versions from ``sales`` into the dimension, preserving existing keys.

        Orphan keys are reserved so that orphaned facts never join to the wrong product. Loads do
        not create orphans, so these keys are computed only once. The dimension is semi-joined to
        the batch, which avoids shuffling the dimension when the batch is small.
        """
        products = self.products.recover().read()
        reserved_keys = products.select(PRODUCT_KEY)
        if self.facts.exists():
            if not self._orphans.exists():
                self._record_orphans(self.facts.recover().read())
            reserved_keys = reserved_keys.union(self._orphans.read())
        batch_versions = checkpoint(dimensions.distinct_members(sales, VERSION_COLUMNS))
        existing_versions = lookup_join(
            products, batch_versions, VERSION_COLUMNS, "semi", null_safe=True
        )
        combined_versions = existing_versions.unionByName(
            batch_versions, allowMissingColumns=True
        )
        is_new = F.col(PRODUCT_KEY).isNull()
        versions, metrics = checkpoint_with_metrics(
            dimensions.deduplicate_members(
                combined_versions, VERSION_COLUMNS, PRODUCT_KEY
            ),
            unseen=F.count_if(is_new),
        )
        if not metrics["unseen"]:
            return AddedVersions(versions, None)
        new_versions = versions.filter(is_new).drop(PRODUCT_KEY)
        inserts = dimensions.assign_unused_keys(
            new_versions, VERSION_COLUMNS, PRODUCT_KEY, reserved_keys
        )
        return AddedVersions(
            filter_not_null(versions, PRODUCT_KEY).union(inserts),
            self.products.append(inserts),
        )

    def refresh_view(self) -> Table:
        """Rebuild the denormalised view from the stored dimension and facts."""
        return self.replace_view(self.products.read(), self.facts.read())

    def replace_view(self, products: DataFrame, facts: DataFrame) -> Table:
        """Overwrite the view from the given dimension and facts, shuffling the facts only once."""
        view_rows = build_analytics_rows(facts, products, self.view.layout.gathering())
        return self.view.replace(view_rows, gathered=True)

    def facts_with_versions(self, fanned_out: bool = False) -> DataFrame:
        """Read all facts joined to their product version attributes.

        ``fanned_out`` hints that sales were stored once for each version of their product.
        """
        return join_product_versions(
            self.facts.read(), self.products.read(), fanned_out
        )

    def _record_orphans(self, facts: DataFrame) -> None:
        fact_keys = filter_not_null(facts, PRODUCT_KEY).select(PRODUCT_KEY).distinct()
        self._orphans.replace(
            fact_keys.join(
                self.products.read().select(PRODUCT_KEY), PRODUCT_KEY, "anti"
            )
        )
