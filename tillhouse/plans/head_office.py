"""Head office staging tables, derived from the sites' feed tables.

Each site reports its own stores and catalogue, but the stock and catalogue reports expect unique
ids. Records are deduplicated by id across sites, keeping the most recently landed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.feeds import FEEDS
from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.session import configure_session
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import SCHEMAS, read_table


def read_staging(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a staging table from `data_dir`, which may be a landing directory or a warehouse."""
    warehouse = Warehouse(configure_session(spark), data_dir)
    if not warehouse.exists():
        return read_table(spark, data_dir, table_name)
    df = warehouse.read(FEEDS[table_name].table)
    if "id" in df.columns:
        df = deduplicate_by_key(df, ["id"], "last", "landed")
    df = df.withColumnRenamed("type", f"{table_name.removesuffix('s')}_type")
    return df.select(StructType.fromDDL(SCHEMAS[table_name]).names)
