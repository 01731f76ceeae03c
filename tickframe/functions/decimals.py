"""Exact decimal conversions as Spark column expressions.

Everything here is built from built-in functions, so it runs inside the JVM
and whole-stage code generation.  Nothing is ever rounded: a value that
would need rounding, or that does not fit the target precision, becomes NULL.

A number is first brought to a normal form ``(negative, core, exponent)``:
``core`` is its digit string without leading or trailing zeros and the value
is ``core x 10^exponent``.  Exactness at scale ``s`` is then ``exponent >= -s``
and the fit test is ``len(core) + exponent <= integer digits``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grammar of an amount sent as text: optional sign, ASCII digits with at most
# one point and at least one digit, optional exponent.  No white space.
AMOUNT_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


# Most decimals, or zeros before the point, of an amount written as text.
MAX_TEXT_SCALE = 400


def _from_normal_form(negative: Column, core: Column, exponent: Column, precision: int, scale: int) -> Column:
    """``core x 10^exponent`` as ``decimal(precision, scale)`` when exact and fitting, else NULL.

    Exactness and fit are decided on the normal form first, so the final
    cast of the scientific text never rounds.
    """
    int_digits = precision - scale
    # An exponent near the limits of its type counts as beyond reach, not as an error.
    fits = (exponent >= -scale) & (exponent <= int_digits) & (F.length(core) + F.least(exponent, F.lit(int_digits)) <= int_digits)
    text = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), core, F.lit("E"), exponent.cast("string"))
    target = f"decimal({precision},{scale})"
    return (F.when(core == "", F.lit(0).cast(target))
            .when(fits, text.cast(target)))


def add_exact_amount(df: DataFrame, text_col: str, out_col: str, precision: int, scale: int) -> DataFrame:
    """Add ``out_col``: the exact value of the amount text in ``text_col``, or NULL.

    The text must match ``AMOUNT_PATTERN`` and its value must need no non-zero
    digit beyond ``scale`` decimals and fit ``decimal(precision, scale)``.
    ``'5.250'`` and ``'525E-2'`` give 5.25 at scale 2, ``'5.255'`` gives NULL.
    The normal form is staged in helper columns so that each regular
    expression is evaluated once per row.
    """
    text = F.col(text_col)
    body = F.regexp_replace(text, r"^[+-]", "")
    mantissa = F.regexp_extract(body, r"^([0-9.]*)", 1)
    exp_text = F.regexp_extract(body, r"[eE]([+-]?[0-9]+)$", 1)
    t = f"_{out_col}"
    df = df.withColumn(f"{t}_ok", text.rlike(AMOUNT_PATTERN)).withColumn(f"{t}_m", mantissa).withColumn(
        f"{t}_x", exp_text)
    df = df.withColumn(f"{t}_f", F.when(F.instr(F.col(f"{t}_m"), ".") > 0,
                                        F.substring_index(F.col(f"{t}_m"), ".", -1)).otherwise(F.lit("")))
    df = df.withColumn(f"{t}_l", F.regexp_replace(
        F.concat(F.substring_index(F.col(f"{t}_m"), ".", 1), F.col(f"{t}_f")), r"^0+", ""))
    df = df.withColumn(f"{t}_c", F.regexp_replace(F.col(f"{t}_l"), r"0+$", ""))
    written = F.when(F.col(f"{t}_x") == "", F.lit(0).cast("bigint")).otherwise(F.col(f"{t}_x").try_cast("bigint"))
    shift = F.length(F.col(f"{t}_l")) - F.length(F.col(f"{t}_c")) - F.length(F.col(f"{t}_f"))
    exponent = F.try_add(written, shift.cast("bigint"))
    df = df.withColumn(f"{t}_e", exponent)
    value = _from_normal_form(text.startswith("-"), F.col(f"{t}_c"), F.col(f"{t}_e"), precision, scale)
    df = df.withColumn(out_col, F.when(F.col(f"{t}_ok"), value))
    return df.drop(*[f"{t}_{x}" for x in ("ok", "m", "x", "f", "l", "c", "e")])


def add_wire_decimal(df: DataFrame, unscaled_col: str, scale_col: str | None, out_col: str,
                     precision: int, target_scale: int) -> DataFrame:
    """Add ``out_col`` = ``unscaled x 10^-scale`` as ``decimal(precision, target_scale)``.

    NULL when the value would need rounding or does not fit.  With
    ``scale_col=None`` the member is read as the whole value (scale 0), which
    is the legacy convention.
    """
    unscaled = F.col(unscaled_col)
    scale = F.col(scale_col).cast("bigint") if scale_col else F.lit(0)
    # The power of ten that must divide the member; no member but 0 is a multiple of 10^19.
    surplus = F.pow(F.lit(10), F.greatest(F.least(scale - target_scale, F.lit(19)), F.lit(0))).cast("decimal(20,0)")
    exact = scale.isNotNull() & (unscaled.cast("decimal(20,0)") % surplus == 0)
    # Exponents are kept in reach of the cast; ten to the precision is too large for any member but 0.
    exponent = F.greatest(F.least(-scale, F.lit(precision)), F.lit(-40))
    text = F.concat(unscaled.cast("string"), F.lit("E"), exponent.cast("string"))
    target = f"decimal({precision},{target_scale})"
    # Nearly all members have the target's scale, and need no text.
    plain = (unscaled.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-target_scale))).try_cast(target)
    return df.withColumn(out_col, F.when(scale == target_scale, plain).when(exact, text.try_cast(target)))


def wire_decimal_text(unscaled: Column, scale: Column) -> Column:
    """Plain text of ``unscaled x 10^-scale`` with exactly ``scale`` decimals ({-5, 2} is '-0.05').

    NULL for a scale beyond ``MAX_TEXT_SCALE`` to either side, which no amount has.
    """
    # Spark repeats the code of a part wherever it is used; many texts in one query would be too much code to compile.
    scale = F.when(F.abs(scale.cast("bigint")) <= MAX_TEXT_SCALE, scale)
    digits = F.translate(unscaled.cast("string"), "-", "")
    padded = F.lpad(digits, F.greatest(F.length(digits), scale + 1), "0")
    fraction = F.overlay(padded, F.lit("."), F.length(padded) - scale + 1, F.lit(0))
    whole = F.concat(digits, F.repeat(F.when(unscaled == 0, "").otherwise("0"), -scale))
    return F.concat(F.when(unscaled < 0, "-").otherwise(""), F.when(scale > 0, fraction).otherwise(whole))


def decimal_to_unscaled(value: Column, scale: int) -> Column:
    """The wire member of a native decimal at ``scale`` (5.25 at scale 2 is 525); NULL beyond int64."""
    return (value * F.lit(10 ** scale)).try_cast("bigint")


def whole_price_unscaled(price: Column) -> Column:
    """The legacy wire member of a price: the price itself, only for whole-number prices."""
    return F.when(price == F.floor(price), price.try_cast("bigint"))
