"""One record with extreme values, made up for the test, must not fail the others."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tickframe.functions.decimals import add_exact_amount, add_wire_decimal, wire_decimal_text


def test_extreme_exponents_do_not_fit(spark):
    rows = [("1e9223372036854775807",), ("10e9223372036854775807",), ("1.5e-9223372036854775808",), ("5.25",), ("0e9223372036854775807",)]
    found = [r.x for r in add_exact_amount(spark.createDataFrame(rows, "t string"), "t", "x", 18, 2).select("x").collect()]
    assert found == [None, None, None, Decimal("5.25"), Decimal("0.00")]


def test_wire_decimals_are_exact_or_missing(spark):
    members = [None, 0, 1, -5, 525, -52500, 10**18, 9 * 10**18, 2**63 - 1, -(2**63)]
    scales = [None, 0, 1, 2, 3, 4, 18, 19, 20, 21, -1, -9, -16, -30, 2**31 - 1, -(2**31)]
    rows = spark.createDataFrame([(u, s) for u in members for s in scales], "u long, s int")
    for precision, decimals in ((18, 2), (18, 0), (28, 0), (19, 2)):
        for r in add_wire_decimal(rows, "u", "s", "x", precision, decimals).collect():
            want = None
            if r.u == 0 and r.s is not None:
                want = Decimal(0)
            elif r.u is not None and r.s is not None and abs(r.s) < 50:
                exact = Fraction(r.u) * Fraction(10) ** (decimals - r.s)
                want = Decimal(int(exact)).scaleb(-decimals) if exact.denominator == 1 and abs(exact) < 10**precision else None
            assert r.x == want, (r, precision, decimals)


def test_wire_decimal_text_keeps_the_scale(spark):
    rows = spark.createDataFrame([(525, 2), (-5, 3), (0, 2), (0, -2), (7, -2), (-(2**63), 20), (None, 2), (5, None)], "u long, s int")
    assert [r[0] for r in rows.select(wire_decimal_text(F.col("u"), F.col("s"))).collect()] == [
        "5.25", "-0.005", "0.00", "0", "700", "-0.09223372036854775808", None, None]


def test_extreme_wire_scales_have_no_text(spark):
    rows = spark.createDataFrame([(0, 2147483647), (1, -2147483648), (-5, 2)], "u long, s int")
    assert [r[0] for r in rows.select(wire_decimal_text(F.col("u"), F.col("s"))).collect()] == [None, None, "-0.05"]
