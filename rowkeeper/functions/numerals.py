"""Numerals of any length in bases 2 to 36, exactly, as column expressions.

A number is held as an array of limbs, least significant first, each limb a
BIGINT below a limb base such as 10^9; reading a numeral is Horner's rule over
its digits with every step a multiply-and-add over the limbs. Limbs turn into
text of another base when the limb base is a power of that base.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Limb bases that are powers of an output base: (limb base, digits per limb).
DECIMAL_LIMB = (10 ** 9, 9)
HEX_LIMB = (16 ** 7, 7)
BASE36_LIMB = (36 ** 6, 6)
BINARY_LIMB = (2 ** 31, 31)

_DIGITS36 = "0123456789abcdefghijklmnopqrstuvwxyz"


def digit_values(numeral: Column) -> Column:
    """Values of the characters: 0-9, then letters a-z (either case) as 10-35."""
    chars = F.filter(F.split(F.lower(numeral), ""), lambda c: c != "")
    return F.transform(chars, lambda c: F.when(c <= "9", F.ascii(c) - 48).otherwise(F.ascii(c) - 87).cast("bigint"))


def _mul_add(limbs: Column, mult: Column, add: Column, limb_base: int) -> Column:
    b = F.lit(limb_base).cast("bigint")
    init = F.struct(F.array().cast("array<bigint>").alias("out"), add.cast("bigint").alias("carry"))

    def step(st, limb):
        t = limb * mult + st["carry"]
        return F.struct(F.concat(st["out"], F.array(t % b)).alias("out"), F.floor(t / b).cast("bigint").alias("carry"))

    return F.aggregate(limbs, init, step,
                       lambda st: F.when(st["carry"] > 0, F.concat(st["out"], F.array(st["carry"])))
                       .otherwise(st["out"]))


def to_limbs(digits: Column, base: Column, limb: tuple[int, int]) -> Column:
    """Limbs (least significant first) of the number with ``digits`` in ``base``."""
    start = F.array(F.lit(0).cast("bigint"))
    return F.aggregate(digits, start, lambda acc, d: _mul_add(acc, base.cast("bigint"), d, limb[0]))


def limb_text(limbs: Column, limb: tuple[int, int], out_base: int) -> Column:
    """Text of a limb array in ``out_base`` (lower case), no leading zeros, '0' for zero."""
    width = limb[1]

    def fmt(x: Column) -> Column:
        if out_base == 10:
            return x.cast("string")
        if out_base == 16:
            return F.lower(F.hex(x))
        if out_base == 2:
            return F.bin(x)
        return F.lower(F.conv(x.cast("string"), 10, out_base))

    parts = F.transform(F.reverse(limbs), lambda x: F.lpad(fmt(x), width, "0"))
    return F.regexp_replace(F.array_join(parts, ""), "^0+(?=.)", "")


def value_text(numeral: Column, base: Column, out_base: int = 10) -> Column:
    """The numeral's value written in ``out_base``."""
    limb = {10: DECIMAL_LIMB, 16: HEX_LIMB, 36: BASE36_LIMB, 2: BINARY_LIMB}[out_base]
    return limb_text(to_limbs(digit_values(numeral), base, limb), limb, out_base)


def invalid_reason(numeral: Column, base: Column) -> Column:
    """Why a numeral is not valid in its base, or 'ok'. The first that applies:
    null_numeral, null_base, bad_base (not 2 to 36), empty, bad_char (not 0-9,
    a-z, A-Z), digit_not_below_base."""
    return (F.when(numeral.isNull(), "null_numeral")
            .when(base.isNull(), "null_base")
            .when((base < 2) | (base > 36), "bad_base")
            .when(numeral == "", "empty")
            .when(numeral.rlike("[^0-9a-zA-Z]"), "bad_char")
            .when(F.array_max(digit_values(numeral)) >= base, "digit_not_below_base")
            .otherwise("ok"))


def carry_limbs(pos_sums: Column, limb_base: int, spare: int = 6) -> Column:
    """Normalise per-position sums into limbs with carries.

    ``pos_sums`` is an array of struct(pos, s) with s a DECIMAL(38,0) sum of
    limbs at position pos, positions 0..n-1 all present; ``spare`` extra
    positions take the final carry.
    """
    b = F.lit(limb_base).cast("decimal(38,0)")
    ordered = F.transform(F.array_sort(pos_sums), lambda x: x["s"].cast("decimal(38,0)"))
    padded = F.concat(ordered, F.array_repeat(F.lit(0).cast("decimal(38,0)"), spare))
    init = F.struct(F.array().cast("array<bigint>").alias("out"), F.lit(0).cast("decimal(38,0)").alias("carry"))

    def step(st, s):
        t = (s + st["carry"]).cast("decimal(38,0)")
        low = F.pmod(t, b).cast("decimal(38,0)")
        return F.struct(F.concat(st["out"], F.array(low.cast("bigint"))).alias("out"),
                        F.floor((t - low) / b).cast("decimal(38,0)").alias("carry"))

    return F.aggregate(padded, init, step, lambda st: st["out"])


def digit_char(d: Column) -> Column:
    return F.substring(F.lit(_DIGITS36), (d + 1).cast("int"), 1)
