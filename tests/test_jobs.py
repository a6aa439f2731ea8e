from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tierwise.functions.measures import repaired_sales
from tierwise.operators.cleanse import prefer_source
from tierwise.plans import jobs, warehouse
from tierwise.sources import extracts
from tierwise.sources.warehouse import Warehouse


def contents(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_failed_write_keeps_previous_table(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.write(spark.range(3), "bronze", "t")
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        wh.write(failing, "bronze", "t")
    assert contents(wh.read("bronze", "t")) == [(0,), (1,), (2,)]
    wh.write(spark.range(2), "bronze", "t")
    assert contents(wh.read("bronze", "t")) == [(0,), (1,)]


def test_missing_table(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, scratch_dir).read("silver", "nothing")


def test_refresh_twice_gives_identical_tables(spark, odd):
    first = contents(jobs.refresh_warehouse(spark, odd))
    wh = Warehouse.for_job(spark, jobs.FROM_EXTRACTS, odd)
    before = {t: contents(wh.read("gold", t)) for t in ("dim_customers", "dim_products", "fact_sales")}
    second = contents(jobs.refresh_warehouse(spark, odd))
    assert first == second and len(first) == 15
    after = {t: contents(wh.read("gold", t)) for t in ("dim_customers", "dim_products", "fact_sales")}
    assert before == after
    quarantine = wh.read("quarantine", "rejected_lines")
    assert quarantine.count() == jobs.ingest_rejects(spark, odd).count() > 0


def test_load_silver_reports_failed_checks_without_stopping(spark, odd):
    report = {r.table_name: r.rows_loaded for r in jobs.load_silver(spark, odd).collect()}
    assert set(report) == {"crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_loc_a101",
                           "erp_cust_az12", "erp_px_cat_g1v2"}
    wh = Warehouse.for_job(spark, jobs.FROM_BRONZE_TABLES, odd)
    checks = wh.read("audit", "quality_checks").collect()
    assert len(checks) == 7 and not all(r.passed for r in checks)


def test_build_gold_orphans(spark, odd):
    report = {r.table_name: r for r in jobs.build_gold(spark, odd).collect()}
    fact = report["fact_sales"]
    assert fact.orphans > 0 and report["dim_products"].orphans is None


def test_tables_are_released_together(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.release(*[wh.write(spark.range(3), "gold", t, release=False) for t in ("dim", "fact")])
    wh.write(spark.range(5), "gold", "dim", release=False)  # a load that stops before its fact
    assert [wh.read("gold", t).count() for t in ("dim", "fact")] == [3, 3]


def test_gold_query_writes_tables_readable_by_name(spark, odd):
    fact = warehouse.fact_sales(spark, odd)
    stored = Warehouse.for_job(spark, jobs.FROM_BRONZE_TABLES, odd)
    assert stored.read("gold", "fact_sales").count() == fact.count() == spark.table("fact_sales").count()
    unknown = fact.join(spark.table("dim_products"), "product_key", "left_anti").where("product_key is not null")
    assert unknown.count() == 0


def test_small_rules(spark):
    row = spark.createDataFrame([("n/a", "n/a", "Male")], "a string, b string, c string")
    assert prefer_source(row, "out", ["a", "b", "c"]).first()["out"] == "Male"
    sale = spark.createDataFrame([(None, 100_000, 100_000)], "s int, q int, p int")
    assert sale.select(repaired_sales("s", "q", "p")).first()[0] is None
    text = spark.createDataFrame([("7\r",), ("7",)], "v string")
    assert [r[0] for r in text.select(F.col("v").rlike(extracts._INTEGER)).collect()] == [False, True]


def test_bronze_from_a_folder_of_csv_files(spark, scratch_dir):
    # Made-up extracts of all six sources; integers of the second sales file end in a second carriage return.
    files = {
        "crm/cust_info.csv": ["1,A1,Ann,Lee,M,F,2020-01-01"],
        "crm/prd_info.csv": ["1,AC-HE-P,Helmet,3,R,2020-01-01,"],
        "crm/sales_details_1.csv": ["O1,P,1,20200101,20200102,20200103,7,1,7\r"],
        "crm/sales_details_2.csv": ["O2,P,1,20200101,20200102,20200103,7,1,7\r\r"] * 11,
        "erp/CUST_AZ12.csv": ["A1,1990-01-01,F", "A2"],
        "erp/LOC_A101.csv": ["A-1,DE"],
        "erp/PX_CAT_G1V2.csv": ["AC_HE,Accessories,Helmets,Yes"],
    }
    for name, lines in files.items():
        target = Path(scratch_dir) / name
        target.parent.mkdir(exist_ok=True)
        target.write_bytes("\n".join(["header", *lines, ""]).encode())
    report = {r.table_name: tuple(r)[1:] for r in jobs.load_csv_folder(spark, scratch_dir).collect()}
    assert report == {
        "crm_customer_info": (1, 0, 0, 1), "crm_product_info": (1, 0, 0, 1), "crm_sales_details": (2, 1, 11, 1),
        "erp_customer_data_az12": (1, 0, 1, 1), "erp_customer_location_a101": (1, 0, 0, 1), "erp_product_categories_g1v2": (1, 0, 0, 1)}
    wh = Warehouse.for_job(spark, jobs.FROM_FILES, scratch_dir)
    assert contents(wh.read("bronze", "crm_sales_details")) == [("O1", "P", 1, 20200101, 20200102, 20200103, 7, 1, 7)]
