"""Readers for the landed raw tables.

Every raw table is a Parquet dataset ``<root>/<name>.parquet``. Reads are
lazy; Catalyst prunes columns and pushes filters into the scan, so callers
select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "site_users", "site_usermeta", "crm_contact_versions", "form_definitions",
    "form_entries", "form_entry_meta", "store_order_lines", "mail_people",
    "mail_attributes", "mail_deliveries", "mail_metrics", "directory_companies",
    "mail_campaigns", "directory_people", "directory_company_history", "engagement_export",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root``."""
    return spark.read.parquet(table_path(root, name))


class RawTables:
    """Lazy accessor for the landed tables under one root folder.

    ``raw.site_users`` reads ``<root>/site_users.parquet`` once per accessor.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        # One scan object per table: repeated uses share it, so identical
        # sub-plans are recognised and their shuffles reused within a query.
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 64,
                    fetch_size: int = 100_000) -> DataFrame:
    """Read a whole database table in parallel.

    With a numeric ``partition_column`` and its bounds the table is read as
    ``num_partitions`` range queries at once instead of one long cursor; rows
    are fetched ``fetch_size`` at a time. The result feeds the table-copy job,
    which replaces a raw table only when the source is not empty.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, query: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of one source-side query (for example, one post type of a
    shop's posts table); Spark pushes column pruning and filters into it."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
