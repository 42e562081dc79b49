"""Column expressions on odd values: NULL parts, exact codes, rounding, blanks."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from omspark.functions import full_name, is_blank, line_amount, status_decode, to_celsius


def test_full_name_treats_null_as_empty(spark):
    df = spark.createDataFrame(
        [("Ada", "Rossi"), ("Ada", None), (None, "Rossi"), (None, None), (" Ada", "rossi ")],
        "first string, last string",
    )
    got = [r[0] for r in df.select(full_name("first", "last")).collect()]
    assert got == ["Ada Rossi", "Ada ", " Rossi", " ", " Ada rossi "]


def test_status_decode_is_exact(spark):
    df = spark.createDataFrame([("01",), ("02",), ("03",), (" 03",), ("2",), ("09",), (None,)], "s string")
    got = [r[0] for r in df.select(status_decode("s")).collect()]
    assert got == ["In Progress", "Completed", "Cancelled", None, None, None, None]


def test_line_amount_exact_and_null(spark):
    df = spark.createDataFrame(
        [(D("10.10"), 3), (D("0.01"), -2), (None, 1), (D("1.00"), None)],
        "p decimal(10,2), q int",
    )
    out = df.select(line_amount("p", "q").alias("t"))
    assert out.schema["t"].dataType.simpleString() == "decimal(21,2)"
    assert [r[0] for r in out.collect()] == [D("30.30"), D("-0.02"), None, None]


def test_to_celsius_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(D("212.0"),), (D("0.1"),), (D("32.0"),), (D("-40.0"),), (D("33.8"),), (None,)],
        "f decimal(12,1)",
    )
    got = [r[0] for r in df.select(to_celsius("f", 1).cast("decimal(12,1)")).collect()]
    assert got == [D("100.0"), D("-17.7"), D("0.0"), D("-40.0"), D("1.0"), None]


def test_blank_means_spaces_only(spark):
    df = spark.createDataFrame([("",), ("  ",), ("\t",), (" a ",), (None,)], "s string")
    got = [r[0] for r in df.select(is_blank("s")).collect()]
    assert got == [True, True, False, False, None]
    assert df.where(is_blank(F.col("s"))).count() == 2


def test_utc_now_ignores_the_session_zone(spark):
    import datetime as dt

    from omspark.functions import utc_now

    before = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        got = spark.range(1).select(utc_now("Europe/Rome")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    after = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    assert before - dt.timedelta(seconds=5) <= got <= after + dt.timedelta(seconds=5)


def test_to_celsius_is_exact_at_many_places(spark):
    df = spark.sql("SELECT CAST('0.1' AS DECIMAL(12,1)) AS f")
    assert str(df.select(to_celsius("f", 8)).first()[0]) == "-17.72222222"
