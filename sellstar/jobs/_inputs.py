"""Lazy access to the input tables of a job, and the silver and gold they imply."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sellstar.operators.cleanse import DEFAULT_EXCLUDED_DISTRIBUTOR, build_silver
from sellstar.operators.facts import build_gold
from sellstar.sources.tables import read_table


class Inputs:
    """The tables under ``tables_dir``; derived tables are built once per job."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        excluded: str = DEFAULT_EXCLUDED_DISTRIBUTOR,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.excluded = excluded

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def raw(self) -> DataFrame:
        return self.table("sellout_raw")

    @property
    def dim_company(self) -> DataFrame:
        return self.table("dim_company")

    @property
    def dim_company_group(self) -> DataFrame:
        return self.table("dim_company_group")

    @property
    def dim_product(self) -> DataFrame:
        return self.table("dim_product")

    @property
    def dim_distributor(self) -> DataFrame:
        return self.table("dim_distributor")

    @property
    def responses(self) -> DataFrame:
        return self.table("registry_responses")

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_sellout")

    @cached_property
    def silver(self) -> DataFrame:
        return build_silver(self.raw, self.excluded)

    @cached_property
    def gold(self) -> DataFrame:
        return build_gold(self.silver, self.dim_company, self.dim_product, self.dim_distributor)
