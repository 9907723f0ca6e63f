"""Declared schemas of the source tables and of the warehouse's four target tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
STRING = StringType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()
PRICE = DecimalType(12, 2)
PROFIT = DecimalType(18, 4)
EXACT_AMOUNT = DecimalType(38, 2)
EXACT_PROFIT = DecimalType(38, 4)
RATIO = DecimalType(38, 6)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas into one schema."""
    return StructType([field for schema in schemas for field in schema])


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


def _prefix_fields(prefix: str, schema: StructType) -> StructType:
    return StructType(
        [StructField(prefix + field.name, field.dataType) for field in schema]
    )


SALES_LINE = columns(
    order_number=LONG,
    item_sk=LONG,
    sold_date_sk=LONG,
    sold_time_sk=LONG,
    bill_customer_sk=LONG,
    warehouse_sk=LONG,
    quantity=LONG,
    list_price=PRICE,
    sales_price=PRICE,
    net_profit=PROFIT,
    loaded_at=TIMESTAMP,
)
CHANNEL_SALES_LINE = concat_schemas(columns(channel=STRING), SALES_LINE)

# The column order is also the field order of an inventory file without a header.
INVENTORY = columns(
    inv_date_sk=LONG, inv_item_sk=LONG, inv_quantity_on_hand=LONG, inv_warehouse_sk=LONG
)

INVENTORY_FILES = columns(line_id=LONG, file_date=DATE, line_text=STRING)

CUSTOMER_EXTRACTS = columns(
    c_customer_sk=LONG,
    extract_date=DATE,
    c_customer_id=STRING,
    c_salutation=STRING,
    c_first_name=STRING,
    c_last_name=STRING,
    c_preferred_cust_flag=STRING,
    c_birth_day=LONG,
    c_birth_month=LONG,
    c_birth_year=LONG,
    c_birth_country=STRING,
    c_login=STRING,
    c_email_address=STRING,
    c_current_addr_sk=LONG,
    c_current_cdemo_sk=LONG,
    c_current_hdemo_sk=LONG,
    c_first_sales_date_sk=LONG,
    c_first_shipto_date_sk=LONG,
    c_last_review_date_sk=LONG,
)

CUSTOMER_ADDRESS = columns(
    ca_address_sk=LONG,
    ca_address_id=STRING,
    ca_street_number=STRING,
    ca_street_name=STRING,
    ca_suite_number=STRING,
    ca_city=STRING,
    ca_county=STRING,
    ca_state=STRING,
    ca_zip=STRING,
    ca_country=STRING,
    ca_location_type=STRING,
    ca_gmt_offset=DOUBLE,
)

CUSTOMER_DEMOGRAPHICS = columns(
    cd_demo_sk=LONG,
    cd_gender=STRING,
    cd_marital_status=STRING,
    cd_education_status=STRING,
    cd_purchase_estimate=LONG,
    cd_credit_rating=STRING,
    cd_dep_count=LONG,
    cd_dep_employed_count=LONG,
    cd_dep_college_count=LONG,
)

HOUSEHOLD_DEMOGRAPHICS = columns(
    hd_demo_sk=LONG,
    hd_income_band_sk=LONG,
    hd_buy_potential=STRING,
    hd_dep_count=LONG,
    hd_vehicle_count=LONG,
)

INCOME_BAND = columns(ib_income_band_sk=LONG, ib_lower_bound=LONG, ib_upper_bound=LONG)

ITEM_DIM = columns(
    i_item_sk=LONG,
    i_item_id=STRING,
    i_product_name=STRING,
    i_item_desc=STRING,
    i_category=STRING,
    i_class=STRING,
    i_brand=STRING,
    i_current_price=PRICE,
    i_wholesale_cost=PRICE,
)

WAREHOUSE_DIM = columns(
    w_warehouse_sk=LONG,
    w_warehouse_id=STRING,
    w_warehouse_name=STRING,
    w_warehouse_sq_ft=LONG,
    w_city=STRING,
    w_state=STRING,
)

DATE_DIM = columns(
    d_date_sk=LONG, d_date=DATE, yr_num=LONG, wk_num=LONG, day_of_wk_num=LONG
)

SOURCE_SCHEMAS = {
    "catalog_sales": _prefix_fields("cs_", SALES_LINE),
    "web_sales": _prefix_fields("ws_", SALES_LINE),
    "inventory": INVENTORY,
    "inventory_files": INVENTORY_FILES,
    "customer_extracts": CUSTOMER_EXTRACTS,
    "customer_address": CUSTOMER_ADDRESS,
    "customer_demographics": CUSTOMER_DEMOGRAPHICS,
    "household_demographics": HOUSEHOLD_DEMOGRAPHICS,
    "income_band": INCOME_BAND,
    "item_dim": ITEM_DIM,
    "warehouse_dim": WAREHOUSE_DIM,
    "date_dim": DATE_DIM,
}

# Non-nullable columns that identify a source row or record when it arrived.
REQUIRED_COLUMNS = {
    "catalog_sales": ("cs_order_number", "cs_item_sk", "cs_loaded_at"),
    "web_sales": ("ws_order_number", "ws_item_sk", "ws_loaded_at"),
    "inventory": ("inv_date_sk", "inv_item_sk", "inv_warehouse_sk"),
    "inventory_files": ("line_id", "file_date", "line_text"),
    "customer_extracts": ("c_customer_sk", "extract_date"),
    "customer_address": ("ca_address_sk",),
    "customer_demographics": ("cd_demo_sk",),
    "household_demographics": ("hd_demo_sk",),
    "income_band": ("ib_income_band_sk",),
    "item_dim": ("i_item_sk",),
    "warehouse_dim": ("w_warehouse_sk",),
    "date_dim": tuple(DATE_DIM.names),
}

# Additional columns that feed the fact tables and customer history. Losing a value here would corrupt those tables.
MEASURED_COLUMNS = {
    "catalog_sales": (
        "cs_sold_date_sk",
        "cs_warehouse_sk",
        "cs_quantity",
        "cs_sales_price",
        "cs_net_profit",
    ),
    "web_sales": (
        "ws_sold_date_sk",
        "ws_warehouse_sk",
        "ws_quantity",
        "ws_sales_price",
        "ws_net_profit",
    ),
    "inventory": ("inv_quantity_on_hand",),
    "customer_extracts": tuple(
        drop_fields(CUSTOMER_EXTRACTS, "c_customer_sk", "extract_date").names
    ),
}

# The target schemas below use the column order that existing dashboards expect.

DAILY_SALES = columns(
    warehouse_sk=LONG,
    item_sk=LONG,
    sold_date_sk=LONG,
    sold_wk_num=LONG,
    sold_yr_num=LONG,
    daily_qty=LONG,
    daily_sales_amt=DOUBLE,
    daily_net_profit=DOUBLE,
)

# The daily fact with exact decimal amounts, used for incremental aggregation in streaming jobs.
EXACT_DAILY_SALES = concat_schemas(
    drop_fields(DAILY_SALES, "daily_sales_amt", "daily_net_profit"),
    columns(daily_sales_amt=EXACT_AMOUNT, daily_net_profit=EXACT_PROFIT),
)

WEEKLY_SALES_INVENTORY = columns(
    warehouse_sk=LONG,
    item_sk=LONG,
    sold_wk_sk=LONG,
    sold_wk_num=LONG,
    sold_yr_num=LONG,
    sum_qty_wk=LONG,
    sum_amt_wk=DOUBLE,
    sum_profit_wk=DOUBLE,
    avg_qty_dy=RATIO,
    inv_qty_wk=LONG,
    wks_sply=RATIO,
    low_stock_flg_wk=BOOLEAN,
)

CUSTOMER = select_fields(
    CUSTOMER_EXTRACTS,
    "c_salutation",
    "c_preferred_cust_flag",
    "c_first_sales_date_sk",
    "c_customer_sk",
    "c_login",
    "c_current_cdemo_sk",
    "c_first_name",
    "c_current_hdemo_sk",
    "c_current_addr_sk",
    "c_last_name",
    "c_customer_id",
    "c_last_review_date_sk",
    "c_birth_month",
    "c_birth_country",
    "c_birth_year",
    "c_birth_day",
    "c_email_address",
    "c_first_shipto_date_sk",
)
ADDRESS_ATTRIBUTES = select_fields(
    CUSTOMER_ADDRESS,
    "ca_street_name",
    "ca_suite_number",
    "ca_state",
    "ca_location_type",
    "ca_country",
    "ca_address_id",
    "ca_county",
    "ca_street_number",
    "ca_zip",
    "ca_city",
    "ca_gmt_offset",
)
DEMOGRAPHIC_ATTRIBUTES = select_fields(
    CUSTOMER_DEMOGRAPHICS,
    "cd_dep_employed_count",
    "cd_dep_count",
    "cd_credit_rating",
    "cd_education_status",
    "cd_purchase_estimate",
    "cd_marital_status",
    "cd_dep_college_count",
    "cd_gender",
)
HOUSEHOLD_ATTRIBUTES = select_fields(
    HOUSEHOLD_DEMOGRAPHICS,
    "hd_buy_potential",
    "hd_dep_count",
    "hd_vehicle_count",
    "hd_income_band_sk",
)
INCOME_ATTRIBUTES = select_fields(INCOME_BAND, "ib_lower_bound", "ib_upper_bound")
VALIDITY = columns(start_date=TIMESTAMP, end_date=TIMESTAMP)

CUSTOMER_SNAPSHOT = concat_schemas(CUSTOMER, VALIDITY)
CUSTOMER_DIM = concat_schemas(
    CUSTOMER,
    ADDRESS_ATTRIBUTES,
    DEMOGRAPHIC_ATTRIBUTES,
    HOUSEHOLD_ATTRIBUTES,
    INCOME_ATTRIBUTES,
    VALIDITY,
)
