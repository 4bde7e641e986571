"""Lake tables of the filing workload, read by name from a folder of Parquet files.

Every table is one ``<name>.parquet`` file or folder under a root. Reads are lazy, so a later
``where`` or ``select`` reaches the scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The tables of the filing workload and what they hold.
TABLES = {
    "filing_index": "raw rows of the filing lookup table, in arrival order",
    "accession_requests": "accession numbers users asked for, as typed",
    "query_log": "one row per query sent to the lookup service",
    "api_pages": "raw JSON replies of the lookup service, one row per fetched page",
    "dataset_catalog": "the bulk dataset catalog: short name and title",
    "dataset_requests": "requests to copy bulk datasets, in batches",
    "dataset_links": "raw replies of the link service, one per attempt of a request",
    "dataset_downloads": "what the bulk host returned for each opened link",
    "lookup_replies": "recorded replies of the paged lookup endpoint, by date slice",
    "filing_objects": "filing bodies at the source store, one per key",
    "transfer_attempts": "ledger of past copy runs, one row per item and run",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy DataFrame over table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def register_tables(spark: SparkSession, root: str, names=None) -> None:
    """Register tables under ``root`` as temporary views named after them."""
    for name in names or TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)
