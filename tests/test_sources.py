import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from cadence.sources import SchemaError, customers_from, sales_lines_from


def test_missing_or_mistyped_required_columns_fail(spark):
    fact = spark.createDataFrame([("SO1", 1, 2, dt.datetime(2023, 1, 1), Decimal("1.5"))],
                                 "sales_order_number string, customer_key long, product_key long,"
                                 " order_date timestamp_ntz, sales_amount decimal(19,4)")
    with pytest.raises(SchemaError):
        sales_lines_from(fact.drop("product_key"))
    with pytest.raises(SchemaError):
        sales_lines_from(fact.withColumn("order_date", fact["order_date"].cast("string")))
    cust = spark.createDataFrame([(1, "2020-01-01")], "customer_key long, birth_date string")
    with pytest.raises(SchemaError):
        customers_from(cust)
