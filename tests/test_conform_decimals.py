"""A decimal field takes exactly the numbers that its type can hold."""

from __future__ import annotations

from decimal import Decimal, localcontext

import pytest

from recordflow.operators.conform import convert_text

NUMBERS = [
    "0", "-0.0", "1", "-1.50", "00012.3400", ".5", "5.", "1e3", "12e-2", "1.5E+1", "0e99999999999", "1e99999999999", "1e-99999999999",
    "9" * 30, "9" * 38, "9" * 39, "1" + "0" * 37, "0." + "1" * 31, "0." + "1" * 20 + "0" * 30, "99999999.99", "99999999.995",
    "1" + "0" * 20 + "e-20", "123456789012345678.12345678901234567890",
]


@pytest.mark.parametrize("kind", ["decimal(10,2)", "decimal(38,0)", "decimal(38,20)", "decimal(38,38)", "decimal(5,5)", "decimal"])
def test_decimals_are_exact(spark, kind):
    precision, scale = {"decimal": (10, 0)}.get(kind) or tuple(map(int, kind[8:-1].split(",")))
    df = spark.createDataFrame([(n,) for n in [*NUMBERS, "", " 1", "1 ", "x", "١", None]], "text string")
    got = {r["text"]: r["v"] for r in df.select("text", convert_text(df["text"], kind).alias("v")).collect()}
    with localcontext(prec=400):
        for text, value in got.items():
            if text not in NUMBERS:
                assert value is None, text
                continue
            mantissa, _, exponent = text.lower().partition("e")
            if not Decimal(mantissa):
                wanted = Decimal(0)
            elif abs(int(exponent or 0)) > 999:
                wanted = None
            else:
                number = Decimal(text)
                units = number.scaleb(scale)
                wanted = number if units == int(units) and abs(units) < 10**precision else None
            assert value == wanted, text
