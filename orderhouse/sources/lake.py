"""Data lake layout: one root folder that holds every layer, from raw files to reports."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderhouse import schema
from orderhouse.session import new_scratch_path
from orderhouse.sources import catalog
from orderhouse.sources.filesystem import Folder
from orderhouse.sources.store import Store, Table

STAGED_ORDERS = Table("stg_orders", schema.STAGING_SCHEMA, partition_by="load_date")
RESTAURANTS = Table("dim_restaurant", schema.RESTAURANT_SCHEMA)
CUSTOMERS = Table("dim_customer", schema.CUSTOMER_SCHEMA)
FACTS = Table("fact_orders", schema.FACT_SCHEMA, partition_by="load_date")


class Lake:
    """The raw, staging, warehouse and mart layers under ``root``, and the stored reports.

    If ``catalog_prefix`` is set, even to an empty string, the layers are also registered in the
    Spark catalog as the schemas ``<prefix>staging``, ``<prefix>warehouse`` and ``<prefix>mart``.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_prefix: str | None = None
    ) -> None:
        if not re.fullmatch(r"\w*", catalog_prefix or "", re.ASCII):
            raise ValueError(
                f"{catalog_prefix!r} cannot start the name of a catalog schema"
            )
        self.spark = spark
        self.root = Folder(spark, root).location
        self.catalog_prefix = catalog_prefix
        self.raw = Store(spark, f"{self.root}/raw")
        self.staging = self._layer("staging")
        self.warehouse = self._layer("warehouse")

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> Lake:
        """Create an empty lake in the cluster's shared scratch folder for a trial run."""
        root = new_scratch_path(spark)
        return cls(spark, root, f"trial_{root[-12:]}_" if in_catalog else None)

    @property
    def in_catalog(self) -> bool:
        return self.catalog_prefix is not None

    def catalog_schema(self, layer: str) -> str:
        """Return a layer's schema name in the Spark catalog."""
        if not self.in_catalog:
            raise ValueError(
                "This job needs a lake that was opened with a catalog_prefix"
            )
        return f"{self.catalog_prefix}{layer}"

    def report(self, job_name: str) -> Store:
        """Return a reporting job's store. Each job has its own, so jobs can run concurrently."""
        return Store(self.spark, f"{self.root}/reports/{job_name}")

    def stores(self) -> list[Store]:
        """Return the stores of all layers and existing reports."""
        job_names = Folder(self.spark, f"{self.root}/reports").names()
        return [self.raw, self.staging, self.warehouse, *map(self.report, job_names)]

    def staged_orders(self) -> DataFrame:
        """Read the published staging table."""
        return self.staging.read(STAGED_ORDERS.name)

    def restaurants(self) -> DataFrame:
        """Read the published restaurant dimension."""
        return self.warehouse.read(RESTAURANTS.name)

    def customers(self) -> DataFrame:
        """Read the published customer dimension."""
        return self.warehouse.read(CUSTOMERS.name)

    def facts(self) -> DataFrame:
        """Read the published facts. Join within one ``snapshot()`` if a rebuild may be running."""
        return self.warehouse.read(FACTS.name)

    def _layer(self, name: str) -> Store:
        on_publish = (
            partial(catalog.expose, self.catalog_schema(name))
            if self.in_catalog
            else None
        )
        return Store(self.spark, f"{self.root}/{name}", on_publish)
