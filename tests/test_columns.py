"""Cleaning and parsing of raw text, including awkward values."""

import datetime
from decimal import Decimal

import pytest

from tillbook.functions import (address_line_1, address_line_2, buyer_label, clean, full_name,
                                to_date_any, to_id, to_int, to_money, to_zip)


def one(spark, value, fn):
    df = spark.createDataFrame([(value,)], "x string")
    return df.select(fn(clean("x")).alias("y")).first()[0]


@pytest.mark.parametrize("text,want", [
    ("001234", 1234), ("0", 0), ("1234x", None), ("-1234", None), (" 12", None), ("12\n", None),
    ("12\r\r", 12), ("", None), (None, None), ("99999999999999999999", None),
    ("9223372036854775807", 9223372036854775807), ("١٢", None),
])
def test_to_id(spark, text, want):
    assert one(spark, text, to_id) == want


@pytest.mark.parametrize("text,want", [
    ("00501", 501), ("501", 501), ("73301-1234", None), ("123456", None), ("", None), ("5 01", None),
])
def test_to_zip(spark, text, want):
    assert one(spark, text, to_zip) == want


@pytest.mark.parametrize("text,want", [
    ("12.50", Decimal("12.50")), ("$12.50", Decimal("12.50")), ("$1,234.50", Decimal("1234.50")),
    ("20", Decimal("20.00")), (" 12.50", Decimal("12.50")), ("12.505", Decimal("12.51")),
    ("12.504999", Decimal("12.50")), ("N/A", None), ("TBD", None), ("$45,120.00", None),
    ("9999.99", Decimal("9999.99")), ("9999.995", None), ("", None), ("1e3", None),
    ("12.50\r", Decimal("12.50")), (".5", Decimal("0.50")),
])
def test_to_money(spark, text, want):
    assert one(spark, text, to_money) == want


@pytest.mark.parametrize("text,want", [
    ("7", 7), ("+7", 7), (" 7", 7), ("-3", -3), ("3.5", None), ("", None), ("seven", None),
    ("2147483648", None), ("26\r", 26),
])
def test_to_int(spark, text, want):
    assert one(spark, text, to_int) == want


@pytest.mark.parametrize("text,want", [
    ("2021-3-4", datetime.date(2021, 3, 4)), ("2021-03-04", datetime.date(2021, 3, 4)),
    ("3/4/2021", datetime.date(2021, 3, 4)), ("03/04/2021", datetime.date(2021, 3, 4)),
    ("3-4-2021", datetime.date(2021, 3, 4)), ("0000-00-00", None), ("00/00/0000", None),
    ("2023-02-30", None), ("14/03/1990", None), ("2021-03-04 10:00:00", None),
    ("March 7 1993", None), ("0000-01-01", None), ("2024-02-29", datetime.date(2024, 2, 29)),
    ("2021-3-4\r", datetime.date(2021, 3, 4)), ("", None), ("Cancelled", None),
])
def test_to_date_any(spark, text, want):
    assert one(spark, text, to_date_any) == want


def test_labels_and_addresses(spark):
    rows = [(2, "Ada", "Stone", "1 Elm St", "4B", "Holtsville", "NY", 501),
            (11, "Cy", None, "3 Ash St", " ", "Austin", "TX", 73301),
            (12, "Di", "Vale", None, "Apt 1", None, "TX", 1)]
    df = spark.createDataFrame(rows, "id long, f string, l string, a1 string, a2 string, "
                                     "city string, state string, zip int")
    out = df.select(buyer_label("id", "f", "l"), full_name("f", "l"),
                    address_line_1("a1", "a2"), address_line_2("city", "state", "zip")).collect()
    assert tuple(out[0]) == ("2 Ada Stone", "Ada Stone", "1 Elm St #4B", "Holtsville, NY   00501")
    assert tuple(out[1]) == (None, None, "3 Ash St", "Austin, TX   73301")
    assert tuple(out[2]) == ("12 Di Vale", "Di Vale", None, None)
