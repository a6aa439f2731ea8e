"""Declared schemas of the three layers and the code tables used to decode them."""

from __future__ import annotations

from pyspark.sql import types as T

TEXT_LIMIT = 50
"""Longest text value, in characters, that the declared layer tables hold."""


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(),
}


def _struct(columns: str) -> T.StructType:
    """A nullable struct from ``"name TYPE, name TYPE"``."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Bronze: typed copies of the six source extracts, in file column order.
BRONZE = {
    "crm_customer_info": _struct(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_product_info": _struct(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    ),
    "crm_sales_details": _struct(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_customer_location_a101": _struct("cid STRING, cntry STRING"),
    "erp_customer_data_az12": _struct("cid STRING, bdate DATE, gen STRING"),
    "erp_product_categories_g1v2": _struct(
        "id STRING, cat STRING, subcat STRING, maintenance STRING"
    ),
}

# Silver: cleaned tables, each stamped with its load time.
SILVER = {
    "crm_cust_info": _struct(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_prd_info": _struct(
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, "
        "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE, dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_sales_details": _struct(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
        "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "erp_loc_a101": _struct("cid STRING, cntry STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_cust_az12": _struct("cid STRING, bdate DATE, gen STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_px_cat_g1v2": _struct(
        "id STRING, cat STRING, subcat STRING, maintenance STRING, dwh_create_date TIMESTAMP_NTZ"
    ),
}

# Which silver table each bronze table feeds.
SILVER_OF = {
    "crm_customer_info": "crm_cust_info",
    "crm_product_info": "crm_prd_info",
    "crm_sales_details": "crm_sales_details",
    "erp_customer_location_a101": "erp_loc_a101",
    "erp_customer_data_az12": "erp_cust_az12",
    "erp_product_categories_g1v2": "erp_px_cat_g1v2",
}

# Gold: the star schema.
GOLD = {
    "dim_customers": _struct(
        "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING, "
        "last_name STRING, country STRING, marital_status STRING, new_gen STRING, "
        "birthdate DATE, create_date DATE"
    ),
    "dim_products": _struct(
        "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
        "category_id STRING, category STRING, subcategory STRING, maintenance STRING, "
        "product_cost INT, product_line STRING, start_date DATE"
    ),
    "fact_sales": _struct(
        "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
        "shipping_date DATE, due_date DATE, sales_amount INT, quantity INT, sls_price INT"
    ),
}

# Landing files: one row per physical line of a comma-separated extract.
EXTRACT_LINES = _struct("path STRING, line_no INT, line STRING")

# File name stem of each landing extract and the bronze table it loads.
SOURCE_STEMS = {
    "cust_info": "crm_customer_info",
    "prd_info": "crm_product_info",
    "sales_details": "crm_sales_details",
    "LOC_A101": "erp_customer_location_a101",
    "CUST_AZ12": "erp_customer_data_az12",
    "PX_CAT_G1V2": "erp_product_categories_g1v2",
}

# Code tables.  Keys are matched after trimming spaces and upper-casing.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}
UNKNOWN = "n/a"

# Allowed decoded values, for domain checks.
MARITAL_STATUS_DOMAIN = ("Single", "Married", UNKNOWN)
GENDER_DOMAIN = ("Female", "Male", UNKNOWN)
PRODUCT_LINE_DOMAIN = ("Mountain", "Road", "Other Sales", "Touring", UNKNOWN)
MAINTENANCE_DOMAIN = ("Yes", "No")
