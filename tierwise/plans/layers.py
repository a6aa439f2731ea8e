"""Lazily derived layer tables over one folder of bronze tables."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tierwise.params import AS_OF, LOADED_AT
from tierwise.plans import gold, silver
from tierwise.schemas import BRONZE
from tierwise.sources.tables import read_table


class Layers:
    """Bronze, silver and gold DataFrames of one warehouse build.

    Bronze tables are read from ``root`` with their declared schemas, unless
    given in ``bronze``; silver tables given in ``silver`` (for instance read
    back from a warehouse) are used instead of being derived.  Silver and gold tables are derived on first use and
    shared afterwards, so the dimensions and the fact of one build carry the
    same surrogate keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        as_of: dt.date = AS_OF,
        loaded_at: dt.datetime = LOADED_AT,
        bronze: dict[str, DataFrame] | None = None,
        silver: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.loaded_at = loaded_at
        self._bronze = dict(bronze or {})
        self._silver = dict(silver or {})

    def bronze(self, name: str) -> DataFrame:
        if name not in self._bronze:
            if self.root is None:
                raise KeyError(f"no bronze table {name!r} and no source folder")
            self._bronze[name] = read_table(self.spark, self.root, name, BRONZE[name])
        return self._bronze[name]

    # Silver, by silver table name.
    @cached_property
    def crm_cust_info(self) -> DataFrame:
        if "crm_cust_info" in self._silver:
            return self._silver["crm_cust_info"]
        return silver.clean_customers(self.bronze("crm_customer_info"), self.loaded_at)

    @cached_property
    def crm_prd_info(self) -> DataFrame:
        if "crm_prd_info" in self._silver:
            return self._silver["crm_prd_info"]
        return silver.clean_products(self.bronze("crm_product_info"), self.loaded_at)

    @cached_property
    def crm_sales_details(self) -> DataFrame:
        if "crm_sales_details" in self._silver:
            return self._silver["crm_sales_details"]
        return silver.clean_sales(self.bronze("crm_sales_details"), self.loaded_at)

    @cached_property
    def erp_loc_a101(self) -> DataFrame:
        if "erp_loc_a101" in self._silver:
            return self._silver["erp_loc_a101"]
        return silver.clean_locations(self.bronze("erp_customer_location_a101"), self.loaded_at)

    @cached_property
    def erp_cust_az12(self) -> DataFrame:
        if "erp_cust_az12" in self._silver:
            return self._silver["erp_cust_az12"]
        return silver.clean_demographics(self.bronze("erp_customer_data_az12"), self.as_of, self.loaded_at)

    @cached_property
    def erp_px_cat_g1v2(self) -> DataFrame:
        if "erp_px_cat_g1v2" in self._silver:
            return self._silver["erp_px_cat_g1v2"]
        return silver.clean_categories(self.bronze("erp_product_categories_g1v2"), self.loaded_at)

    def silver(self, name: str) -> DataFrame:
        return getattr(self, name)

    # Gold.
    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.build_dim_customers(self.crm_cust_info, self.erp_cust_az12, self.erp_loc_a101)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.build_dim_products(self.crm_prd_info, self.erp_px_cat_g1v2)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.build_fact_sales(self.crm_sales_details, self.dim_products, self.dim_customers)

    def gold(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def star(self) -> DataFrame:
        """Fact rows with the attributes of the product and the customer their
        surrogate keys name.

        Each fact row's keys come from one natural-key match, so the
        attributes are carried through the same two joins that assign the
        keys instead of joining the fact back to both dimensions."""
        return gold.build_sales_star(self.crm_sales_details, self.dim_products, self.dim_customers)

    @cached_property
    def report_star(self) -> DataFrame:
        """The star without surrogate keys, for reports that return none.

        Numbering a dimension sorts and stores all its rows, which these reports don't need."""
        products = gold.product_rows(self.crm_prd_info, self.erp_px_cat_g1v2)
        customers = gold.customer_rows(self.crm_cust_info, self.erp_cust_az12, self.erp_loc_a101)
        return gold.build_sales_star(self.crm_sales_details, products, customers)
