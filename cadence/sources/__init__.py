"""Readers and writers: warehouse tables in, result tables out."""

from cadence.sources.warehouse import (
    Warehouse, SchemaError, load_customers, load_sales_lines, customers_from,
    sales_lines_from, read_jdbc, require_columns,
)

__all__ = [
    "Warehouse", "SchemaError", "load_customers", "load_sales_lines",
    "customers_from", "sales_lines_from", "read_jdbc", "require_columns",
    
]
