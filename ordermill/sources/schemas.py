"""Schema definitions for the input and warehouse tables."""

import re
from collections.abc import Iterable

_LANDED_LINES_SCHEMA = """
    invoice string, stock_code string, description string, quantity double, invoice_time timestamp_ntz,
    price double, customer_id bigint, country string, source_sheet string, loaded_at timestamp,
    source_file string, source_sha256 string
"""

AUDIT_TABLE = "landing_audit"
BRONZE_TABLE = "bronze_lines"
STAGING = "staging"
KEPT_LINES = "silver_order_lines"
REJECTED_LINES = "silver_rejected_lines"
FACT = "fct_sales"
DIM_CUSTOMER = "dim_customer"
DIM_PRODUCT = "dim_product"
DIM_COUNTRY = "dim_country"
DIM_DATE = "dim_date"

SILVER_TABLES = (KEPT_LINES, REJECTED_LINES)
GOLD_TABLES = (FACT, DIM_CUSTOMER, DIM_PRODUCT, DIM_COUNTRY, DIM_DATE)

# Join key from the fact table to each dimension (many-to-one).
FOREIGN_KEYS = {
    DIM_DATE: "date_key",
    DIM_CUSTOMER: "customer_key_sk",
    DIM_PRODUCT: "product_key",
    DIM_COUNTRY: "country_key",
}

# Business key that uniquely identifies a row in each dimension.
NATURAL_KEYS = {
    DIM_DATE: "date_day",
    DIM_CUSTOMER: "customer_key",
    DIM_PRODUCT: "stock_code",
    DIM_COUNTRY: "country",
}

SCHEMAS = {
    BRONZE_TABLE: _LANDED_LINES_SCHEMA,
    "incoming_lines": _LANDED_LINES_SCHEMA,
    "extract_files": """
        delivery_id bigint, file_name string, source_sheet string, received_at timestamp, min_bytes bigint,
        file_text string
    """,
    AUDIT_TABLE: """
        delivery_id bigint, file_name string, source_sheet string, size_bytes bigint, sha256 string, status string
    """,
    "control_totals": "source_sheet string, expected_rows bigint",
    "market_access": "user_id bigint, country string",
    "report_requests": """
        request_id bigint, measure_name string, time_calc string, date_from date, date_to date,
        country string, line_type string, user_id bigint
    """,
    KEPT_LINES: """
        order_line_key string, invoice_no string, stock_code string, description string, quantity int,
        unit_price decimal(18,4), line_amount decimal(29,4), invoice_ts timestamp_ntz, invoice_date date,
        customer_id bigint, customer_key string, is_guest boolean, country string, line_type string,
        is_cancellation boolean, was_duplicated boolean, source_sheet string, loaded_at timestamp_ntz
    """,
    REJECTED_LINES: """
        invoice_no string, stock_code string, description string, quantity int, unit_price decimal(18,4),
        line_amount decimal(29,4), invoice_ts timestamp_ntz, customer_id bigint, country string,
        line_type string, source_sheet string, reject_reason string
    """,
    FACT: """
        order_line_key string, date_key int, customer_key_sk string, product_key string, country_key string,
        invoice_no string, line_type string, is_cancellation boolean, is_guest boolean, quantity int,
        unit_price decimal(18,4), line_amount decimal(29,4), gross_sales_amount decimal(29,4),
        cancellation_amount decimal(29,4), units_sold int, invoice_ts timestamp_ntz, invoice_date date
    """,
    DIM_CUSTOMER: """
        customer_key_sk string, customer_key string, is_guest boolean, country string,
        has_multiple_countries boolean, first_order_date date, last_order_date date, cohort_month date,
        order_count bigint, gross_sales decimal(38,4), cancellations decimal(38,4), net_sales decimal(38,4)
    """,
    DIM_PRODUCT: """
        product_key string, stock_code string, description string, is_description_missing boolean,
        description_variants bigint, first_sold_date date, last_sold_date date, invoice_count bigint,
        units_sold bigint, avg_unit_price double
    """,
    DIM_COUNTRY: """
        country_key string, country string, is_domestic boolean, is_unallocated boolean, invoice_count bigint,
        customer_count bigint, gross_sales decimal(38,4), first_order_date date, last_order_date date
    """,
    DIM_DATE: """
        date_key int, date_day date, calendar_year int, calendar_quarter int, month_number int,
        month_name string, month_short string, month_start date, year_month_key int, iso_week int,
        day_of_week int, day_name string, is_weekend boolean, fiscal_year int, fiscal_month_number int
    """,
}


def _column_types(table: str) -> dict[str, str]:
    return dict(field.split() for field in re.split(r",\s", SCHEMAS[table]))


def column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return list(_column_types(table))


def partial_schema(table: str, columns: Iterable[str]) -> str:
    """Return the DDL schema for a subset of a table's columns."""
    types = _column_types(table)
    return ", ".join(f"{name} {types[name]}" for name in columns)
