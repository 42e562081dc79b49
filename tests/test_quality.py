"""Checks find planted defects, let NULLs and boundary values pass, and pass clean data."""

from __future__ import annotations

from pyspark.sql import functions as F

from omspark import jobs
from omspark.plans import quality
from omspark.sources.schemas import landing_schema
from tests.builders import frame, rows_of, source_folder

TS = "2026-01-20 00:00:00"


def _clean_tables():
    customers = [
        dict(customerid=i, firstname="F", lastname="L", email=f"u{i}@example.com",
             address=f"Street {i}", city="City", state="Asti", updatedat=TS)
        for i in range(1, 51)
    ]
    stores = [dict(storeid=i, storename=f"Store {i}", updatedat=TS) for i in range(1, 11)]
    suppliers = [dict(supplierid=i, suppliername=f"S{i}", updatedat=TS) for i in range(1, 6)]
    employees = [
        dict(employeeid=i, managerid=max(1, i // 2), jobtitle="Worker", updatedat=TS)
        for i in range(1, 21)
    ]
    products = [
        dict(productid=i, name=f"P{i}", category="01", retailprice="20.00", supplierprice="10.00",
             supplierid=1 + i % 5, updatedat=TS)
        for i in range(1, 101)
    ]
    orders = [
        dict(orderid=i, orderdate="2025-06-01", customerid=1 + i % 50, storeid=1 + i % 10,
             employeeid=1 + i % 20, status="02", updatedat=TS)
        for i in range(1, 1001)
    ]
    lines = [
        dict(orderitemid=i, orderid=1 + i % 1000, productid=1 + i % 100, quantity=2,
             unitprice="15.00", updatedat=TS)
        for i in range(1, 5001)
    ]
    return dict(customers=customers, stores=stores, suppliers=suppliers, employees=employees,
                products=products, order_headers=orders, orderitems=lines)


def test_clean_data_passes_every_configured_test(spark):
    src = source_folder(spark, _clean_tables())
    report = rows_of(jobs.run_data_tests(spark, src), "check_name", "failures", "status")
    assert len(report) == 9
    assert all(f == 0 and s == "pass" for _, f, s in report), report
    assert jobs.check_primary_keys(spark, src).count() == 0
    assert jobs.check_foreign_keys(spark, src).count() == 0
    assert jobs.check_column_types(spark, src).count() == 0


def test_planted_defects_are_found(spark):
    t = _clean_tables()
    # Made-up defects planted for the test.
    t["customers"][0]["email"] = "  "
    t["customers"][1]["address"] = None
    t["customers"][2]["address"] = ""
    t["customers"][3]["address"] = "\t"
    t["customers"][4]["city"] = "x" * 101
    t["customers"][5]["city"] = "y" * 100
    t["order_headers"][1]["status"] = "09"
    t["order_headers"][2]["status"] = " 03"
    t["order_headers"][3]["status"] = None
    t["order_headers"].append(dict(t["order_headers"][0]))
    t["order_headers"].append(dict(t["order_headers"][5], updatedat="2026-01-21 00:00:00", status="03"))
    t["orderitems"][0]["quantity"] = -100
    t["orderitems"].append(dict(orderitemid=9001, orderid=5555, productid=1, quantity=1,
                                unitprice="1.00", updatedat=TS))
    t["orderitems"].append(dict(orderitemid=9002, orderid=None, productid=1, quantity=1,
                                unitprice="1.00", updatedat=TS))
    t["stores"] = t["stores"][:-1]
    t["employees"] = [e for e in t["employees"] if e["employeeid"] != 2]
    src = source_folder(spark, t)

    report = dict(rows_of(jobs.run_data_tests(spark, src), "check_name", "failures"))
    assert report == {
        "string_not_empty_customers_stg_email": 1,
        "string_not_empty_customers_address": 1,
        "not_null_customers_address": 1,
        "not_null_orders_stg_orderid": 0,
        "unique_orders_stg_orderid": 0,
        "accepted_values_orders_stg_statuscd": 2,
        "relationships_orderitems_stg_orderid": 1,
        "orders_fact_negative_revenue_check": 1,
        "record_count_check": 2,
    }
    accepted = dict(rows_of(jobs.check_accepted_values(spark, src), "value_field", "n_records"))
    assert accepted == {"09": 1, " 03": 1}
    unique = rows_of(jobs.check_unique(spark, src), "table_name", "unique_field", "n_records")
    assert sorted(unique) == [("order_headers", 1, 2), ("order_headers", 6, 2)]
    blanks = rows_of(jobs.check_string_not_empty(spark, src), "table_name", "column_name", "row_id", "value")
    assert sorted(blanks) == [("customers", "address", 3, ""), ("customers_stg", "email", 1, "  ")]
    types = rows_of(jobs.check_column_types(spark, src), "table_name", "column_name", "n_records")
    assert types == [("customers", "city", 1)]
    fks = rows_of(jobs.check_foreign_keys(spark, src), "table_name", "column_name", "key_value", "n_records")
    assert ("orders", "storeid", 10, 100) in fks
    assert ("employees", "managerid", 2, 2) in fks
    assert ("orderitems", "orderid", 5555, 1) in fks
    assert all(c != "orderid" or k is not None for _, c, k, _ in fks)
    pks = rows_of(jobs.check_primary_keys(spark, src), "table_name", "key_value", "n_records")
    assert sorted(pks) == [("order_headers", 1, 2), ("order_headers", 6, 2)]
    counts = rows_of(jobs.check_record_counts(spark, src), "table_name", "record_count", "expected_count")
    assert sorted(counts) == [("employees", 19, 20), ("stores", 9, 10)]


def test_suite_selection(spark):
    src = source_folder(spark, _clean_tables())
    picked = jobs.check_suite_selected(
        spark, src, select=("record_count_check", "no_such_check", "record_count_check")
    )
    assert rows_of(picked, "check_name", "failures", "status") == [("record_count_check", 0, "pass")]
    assert jobs.check_suite_selected(spark, src, select=()).count() == 0


def test_freshness_limits_grade_down(spark):
    tables = {
        "exactly_one_day": frame(spark, "events_raw", [dict(event_id=1, created_at="2026-01-31 00:00:00")]),
        "just_over_one_day": frame(spark, "events_raw", [dict(event_id=1, created_at="2026-01-30 23:59:59.999999")]),
        "exactly_three_days": frame(spark, "events_raw", [dict(event_id=1, created_at="2026-01-29 00:00:00")]),
        "over_three_days": frame(spark, "events_raw", [dict(event_id=1, created_at="2026-01-28 23:59:59")]),
        "empty": frame(spark, "events_raw", []),
    }
    report = quality.source_freshness(tables, "2026-02-01 00:00:00", loaded_at="created_at")
    got = {r.table_name: (r.status, r.age_seconds) for r in report.collect()}
    assert got["exactly_one_day"] == ("pass", 86400.0)
    assert got["just_over_one_day"][0] == "warn"
    assert abs(got["just_over_one_day"][1] - 86400.000001) < 1e-6
    assert got["exactly_three_days"][0] == "warn"
    assert got["over_three_days"][0] == "error"
    assert got["empty"] == ("error", None)


def test_column_types_counts_code_points_and_numeric_range(spark):
    df = spark.createDataFrame(
        [("é" * 100, "12345678.99"), ("é" * 101, "123456789.00"), (None, None), ("ok", "x")],
        "name string, retailprice string",
    )
    declared = {"products": landing_schema("products")}
    padded = df.select(
        F.lit(1).cast("bigint").alias("productid"),
        "name",
        F.lit(None).cast("string").alias("category"),
        "retailprice",
        F.lit(None).cast("decimal(10,2)").alias("supplierprice"),
        F.lit(None).cast("bigint").alias("supplierid"),
        F.lit(None).cast("timestamp_ntz").alias("updatedat"),
    )
    got = rows_of(quality.check_column_types({"products": padded}, declared), "column_name", "n_records")
    assert sorted(got) == [("name", 1), ("retailprice", 2)]


def test_freshness_defaults_to_now(spark):
    src = source_folder(spark, _clean_tables())
    report = jobs.source_freshness(spark, src, as_of=None).collect()
    assert len(report) == 7
    assert all(r.age_seconds > 0 for r in report)


def test_date_order_boundaries(spark):
    shipments = frame(
        spark,
        "online_orders",
        [
            dict(order_id=1, order_date="2025-01-02", ship_date="2025-01-01"),
            dict(order_id=2, order_date="2025-01-02", ship_date="2025-01-02"),
            dict(order_id=3, order_date="2025-01-02", ship_date=None),
            dict(order_id=4, order_date="2025-01-02", ship_date="2025-01-05"),
        ],
    )
    assert rows_of(quality.check_date_order(shipments), "order_id") == [(1,)]


def test_numbers_outside_the_declared_types_are_found(spark):
    root = source_folder(spark, {})
    lines = spark.sql(
        "SELECT 1L orderitemid, 1L orderid, 1L productid, 3000000000L quantity, 1.50BD unitprice, timestamp_ntz'2025-01-01' updatedat"
        " UNION ALL SELECT 2L, 1L, 1L, 3L, 123456789012.50BD, timestamp_ntz'2025-01-01'"
    )
    lines.write.mode("overwrite").parquet(f"{root}/orderitems.parquet")
    found = {(r["table_name"], r["column_name"], r["n_records"]) for r in jobs.check_column_types(spark, root).collect()}
    assert found == {("orderitems", "quantity", 1), ("orderitems", "unitprice", 1)}
