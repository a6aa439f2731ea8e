"""Silver quality checks between bronze and silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.aggregates import total
from tierwise.operators.quality import (
    Figure,
    equal_or_false,
    measure_report,
    null_count,
    observe_figures,
    observed_report,
    outside_domain,
    raise_on_failure,
)
from tierwise.plans.layers import Layers
from tierwise.schemas import (
    GENDER_DOMAIN,
    MAINTENANCE_DOMAIN,
    MARITAL_STATUS_DOMAIN,
    PRODUCT_LINE_DOMAIN,
    SILVER_OF,
)

CHECK_KEYS = ["check_name", "table_name", "column_name"]


def _rows():
    return F.count(F.lit(1))


def assertion_figures() -> dict[str, list[Figure]]:
    """The figures of the seven load assertions, by the bronze or silver table they are taken from."""
    parity_sales = ("row_parity", "crm_sales_details", "*")
    parity_loc = ("row_parity", "erp_loc_a101", "*")
    nn_cust = ("not_null", "crm_cust_info", "cst_id")
    nn_sales = ("not_null", "crm_sales_details", "sls_ord_num")
    dom_ms = ("domain", "crm_cust_info", "cst_marital_status")
    dom_g = ("domain", "crm_cust_info", "cst_gndr")
    recon = ("sum_reconciles", "crm_sales_details", "sls_sales")
    zero = F.lit(0)
    return {
        "bronze.crm_sales_details": [
            Figure(parity_sales, "expected", _rows()),
            Figure(recon, "expected", total("sls_sales")),
        ],
        "silver.crm_sales_details": [
            Figure(parity_sales, "actual", _rows()),
            Figure(nn_sales, "expected", zero),
            Figure(nn_sales, "actual", null_count("sls_ord_num")),
            Figure(recon, "actual", total("sls_sales")),
        ],
        "bronze.erp_customer_location_a101": [Figure(parity_loc, "expected", _rows())],
        "silver.erp_loc_a101": [Figure(parity_loc, "actual", _rows())],
        "silver.crm_cust_info": [
            Figure(nn_cust, "expected", zero),
            Figure(nn_cust, "actual", null_count("cst_id")),
            Figure(dom_ms, "expected", zero),
            Figure(dom_ms, "actual", outside_domain("cst_marital_status", MARITAL_STATUS_DOMAIN)),
            Figure(dom_g, "expected", zero),
            Figure(dom_g, "actual", outside_domain("cst_gndr", GENDER_DOMAIN)),
        ],
    }


def silver_assertions(layers: Layers) -> DataFrame:
    """The seven load assertions: row parity of sales and locations, non-NULL
    customer ids and order numbers, decoded customer codes, and reconciled
    sales totals.  Five table scans in all; every check runs whatever fails."""
    figures = [(getattr(layers, layer)(table), figs)
               for (layer, table), figs in ((name.split("."), figs) for name, figs in assertion_figures().items())]
    report = measure_report(figures, CHECK_KEYS, ["expected", "actual"])
    return report.withColumn("passed", equal_or_false("expected", "actual"))


class LoadWatch:
    """The seven load assertions, measured on rows as a load reads and writes them.

    Each table with figures passes through :meth:`table` on its way; no table is read a
    second time.  The figures of a write that Spark repeats after a lost executor count once,
    since cleaning these tables moves no bronze row to another task before it is written."""

    def __init__(self):
        self._figures = assertion_figures()
        self._taken = []

    def table(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        figures = self._figures.get(f"{layer}.{name}")
        if figures is None:
            return df
        df, taken = observe_figures(df, figures)
        self._taken.append((taken, figures))
        return df

    def report(self, spark: SparkSession) -> DataFrame:
        """The report of :func:`silver_assertions`; call it once every table is written."""
        report = observed_report(spark, self._taken, CHECK_KEYS, ["expected", "actual"])
        return report.withColumn("passed", equal_or_false("expected", "actual"))


def run_quality_checks(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Report of the seven silver assertions over the bronze tables in ``root``.

    A failed check is reported; with ``strict`` it also raises."""
    report = silver_assertions(Layers(spark, root))
    if strict:
        raise_on_failure(report)
    return report


def row_parity_report(layers: Layers) -> DataFrame:
    """Bronze against silver row counts for all six tables."""
    figures = []
    for bronze_name, silver_name in SILVER_OF.items():
        keys = (bronze_name,)
        figures.append((layers.bronze(bronze_name), [Figure(keys, "bronze_rows", _rows())]))
        figures.append((layers.silver(silver_name), [Figure(keys, "silver_rows", _rows())]))
    report = measure_report(figures, ["table_name"], ["bronze_rows", "silver_rows"])
    return report.withColumn("passed", equal_or_false("bronze_rows", "silver_rows"))


def check_row_parity(spark: SparkSession, root: str) -> DataFrame:
    """Row parity of every bronze table with its silver table."""
    return row_parity_report(Layers(spark, root))


NOT_NULL_KEYS = {
    "crm_cust_info": ("cst_id", "cst_key"),
    "crm_prd_info": ("prd_id", "prd_key"),
    "crm_sales_details": ("sls_ord_num", "sls_prd_key", "sls_cust_id"),
    "erp_loc_a101": ("cid",),
    "erp_cust_az12": ("cid",),
    "erp_px_cat_g1v2": ("id",),
}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL business keys per silver key column; passes only with none."""
    layers = Layers(spark, root)
    figures = [
        (layers.silver(t), [Figure((t, c), "null_rows", null_count(c)) for c in cols])
        for t, cols in NOT_NULL_KEYS.items()
    ]
    report = measure_report(figures, ["table_name", "column_name"], ["null_rows"])
    return report.withColumn("passed", F.col("null_rows") == 0)


DOMAINS = {
    "crm_cust_info": {"cst_marital_status": MARITAL_STATUS_DOMAIN, "cst_gndr": GENDER_DOMAIN},
    "erp_cust_az12": {"gen": GENDER_DOMAIN},
    "crm_prd_info": {"prd_line": PRODUCT_LINE_DOMAIN},
    "erp_px_cat_g1v2": {"maintenance": MAINTENANCE_DOMAIN},
}


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    """Silver code values outside their allowed sets (NULL passes)."""
    layers = Layers(spark, root)
    figures = [
        (layers.silver(t), [Figure((t, c), "violations", outside_domain(c, allowed)) for c, allowed in cols.items()])
        for t, cols in DOMAINS.items()
    ]
    report = measure_report(figures, ["table_name", "column_name"], ["violations"])
    return report.withColumn("passed", F.col("violations") == 0)


SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")


def check_sum_reconciles(spark: SparkSession, root: str) -> DataFrame:
    """64-bit bronze and silver totals of each sales measure."""
    layers = Layers(spark, root)
    figures = [
        (layers.bronze("crm_sales_details"), [Figure((m,), "bronze_total", total(m)) for m in SALES_MEASURES]),
        (layers.crm_sales_details, [Figure((m,), "silver_total", total(m)) for m in SALES_MEASURES]),
    ]
    report = measure_report(figures, ["measure"], ["bronze_total", "silver_total"])
    return report.withColumn("passed", equal_or_false("bronze_total", "silver_total"))

