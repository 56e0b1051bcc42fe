"""Reading the input tables and finding the shared work folder."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Input tables of a sell-out warehouse, as parquet files named <table>.parquet.
TABLE_NAMES = (
    "sellout_raw",
    "landing_files",
    "dim_company",
    "dim_company_group",
    "dim_product",
    "dim_distributor",
    "registry_responses",
    "fact_sellout",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def literal_path(path: str) -> str:
    """A path with glob characters escaped, so a reader takes it as one file."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections push down."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def shared_work_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the cluster's shared checkpoint directory.

    The checkpoint directory (``spark.checkpoint.dir``) is the one place every
    executor can reach; intermediate tables and streaming checkpoints go there,
    never to a machine-local temporary folder. Each call returns a fresh path.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small intermediate results that several later steps read (a size
    check, a join, an id assignment), so their inputs are not recomputed each
    time. The checkpoint is reliable: a lost executor does not lose it.
    """
    return df.checkpoint(eager=True)


def stored_rows(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet into the shared folder and read back: ``materialize`` for large results.

    Checkpoints hold rows as they are in memory, many times the size of compressed columns.
    """
    path = shared_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
