import pytest
import datetime as dt

from tierwise.schemas import EXTRACT_LINES
from tierwise.sources import extracts


def lines(spark, path, rows):
    return spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(rows)], EXTRACT_LINES)


HEADER = "﻿sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"


def test_sales_lines(spark):
    rows = [
        HEADER,
        "SO1,P1,7,20200101,20200102,20200103,10,1,10\r",
        "SO2, P2 ,+8,,,,,,-3",
        "SO3,P3,x7,20200101,20200102,20200103,10,1,10",
        'SO4,P4,7,20200101,20200102,20200103,10,1,"10, note"',
        "SO5,P5,7,20200101",
        "",
        "\r",
        "SO6,P6,7,20200101,20200102,20200103,99999999999,1,10",
        "SO7,P7, 7,20200101,20200102,20200103,10,1,10",
        '"SO8",P8,9223372036854775807,1,2,3,4,5,6',
    ]
    c = extracts.classify_lines(lines(spark, "landing/source_crm/sales_details_000001.csv", rows))
    reasons = {r.line_no: r.reason for r in c.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "bad_value", 5: "field_count", 6: "field_count",
                       7: None, 8: None, 9: "bad_value", 10: "bad_value", 11: None}
    report = extracts.file_report(c).first()
    assert (report.table_name, report.data_lines, report.rows_rejected, report.rows_loaded, report.failed) == (
        "crm_sales_details", 8, 5, 3, False)
    got = {r.sls_ord_num: r for r in extracts.accepted_rows(c, "crm_sales_details").collect()}
    assert set(got) == {"SO1", "SO2", '"SO8"'}
    assert got["SO2"].sls_prd_key == " P2 " and got["SO2"].sls_cust_id == 8 and got["SO2"].sls_price == -3
    assert got["SO2"].sls_order_dt is None
    assert got["SO1"].sls_price == 10
    assert got['"SO8"'].sls_cust_id == 9223372036854775807


def test_dates_and_timestamps(spark):
    rows = ["prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
            "1,CO-RF-X1,Name,5,M ,2016-07-01,",
            "2,CO-RF-X2,Name,5,M ,31/12/2019,",
            "3,CO-RF-X3,Name,5,M ,2019-02-30,",
            "4,CO-RF-X4,Name,2147483648,M ,2019-02-03,"]
    c = extracts.classify_lines(lines(spark, "landing/source_crm/prd_info_000005.csv", rows))
    assert {r.line_no: r.reason for r in c.collect() if r.line_no > 1} == {2: None, 3: "bad_value", 4: "bad_value", 5: "bad_value"}
    row = extracts.accepted_rows(c, "crm_product_info").first()
    assert row.prd_start_dt == dt.datetime(2016, 7, 1) and row.prd_end_dt is None


def test_error_budget_refuses_file(spark):
    good = "CU-1,DE"
    bad = "CU-1"
    a = lines(spark, "landing/source_erp/LOC_A101_000001.csv", ["CID,CNTRY"] + [good] * 3 + [bad] * 11)
    b = lines(spark, "landing/source_erp/LOC_A101_000002.csv", ["CID,CNTRY"] + [good] * 3 + [bad] * 10)
    c = extracts.classify_lines(a.unionByName(b))
    report = {r.path[-10:]: r for r in extracts.file_report(c).collect()}
    assert (report["000001.csv"].failed, report["000001.csv"].rows_loaded) == (True, 0)
    assert (report["000002.csv"].failed, report["000002.csv"].rows_loaded) == (False, 3)
    assert extracts.accepted_rows(c, "erp_customer_location_a101").count() == 3
    assert extracts.rejected_lines(c).count() == 21


def test_stems(spark):
    df = spark.createDataFrame([(p,) for p in ["a/PX_CAT_G1V2_000006.csv", "CUST_AZ12.csv", "x/cust_info_1.csv", "x/other_1.csv"]], "path string")
    from pyspark.sql import functions as F

    got = [r.t for r in df.select(extracts.source_table(F.col("path")).alias("t")).collect()]
    assert got == ["erp_product_categories_g1v2", "erp_customer_data_az12", "crm_customer_info", None]


def test_csv_files_numbered_across_splits(spark, scratch_dir):
    import os

    from tierwise.schemas import BRONZE

    # Made-up location extracts: CRLF endings, blank lines, a quoted field, bad lines.
    good = [f"CU-{i:04d},DE\r" for i in range(300)]
    first = ["CID,CNTRY\r"] + good[:150] + ["", "CU-9,\"Spain, north\"\r"] + good[150:]
    second = ["CID,CNTRY"] + ["x"] * 11 + ["CU-1,US"]
    for name, rows in (("LOC_A101_000001.csv", first), ("LOC_A101_000002.csv", second)):
        with open(os.path.join(scratch_dir, name), "w", newline="") as f:
            f.write("\n".join(rows) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        lines = extracts.read_landing_files(spark, f"{scratch_dir}/*.csv")
        got = {(r.path.rsplit("/", 1)[-1], r.line_no): r.line for r in lines.collect()}
        rows = extracts.csv_ingest(spark, f"{scratch_dir}/*.csv", BRONZE["erp_customer_location_a101"], max_errors=10, skip_refused=True)
        loaded = rows.collect()
        with pytest.raises(ValueError, match="LOC_A101_000002.csv"):
            extracts.csv_ingest(spark, f"{scratch_dir}/*.csv", BRONZE["erp_customer_location_a101"], max_errors=10)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {("LOC_A101_000001.csv", i + 1): line for i, line in enumerate(first)}
    want.update({("LOC_A101_000002.csv", i + 1): line for i, line in enumerate(second)})
    assert got == want
    assert len(loaded) == 300 and {r.cntry for r in loaded} == {"DE"}
