"""Source layouts: one file per table, or a folder per table named by a template."""

from __future__ import annotations

from omspark import jobs
from omspark.sources.raw import RawTables
from tests.builders import source_folder
from tests.compare import normalise

TABLES = {
    "order_headers": [{"orderid": 1, "orderdate": "2025-01-02", "customerid": 1, "updatedat": "2025-01-02T10:00:00"}],
    "orderitems": [{"orderitemid": 1, "orderid": 1, "productid": 1, "quantity": 2, "unitprice": "3.50", "updatedat": "2025-01-02T10:00:00"}],
    "products": [{"productid": 1, "supplierprice": "1.25"}],
}


def test_folder_per_table_layout_feeds_every_job(spark):
    root = source_folder(spark, TABLES)
    for name in TABLES:
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{root}/folders/{name}")
    by_folder = RawTables(spark, f"{root}/folders", layout="{root}/{table}")
    assert by_folder.path("orders") == f"{root}/folders/order_headers"
    assert by_folder.table("orders").count() == 1
    from_template = normalise(jobs.orders_fact(spark, f"{root}/folders/{{table}}").collect())
    assert len(from_template) == 1
    assert from_template == normalise(jobs.orders_fact(spark, root).collect())
