"""Masking personal data column by column, or inside free text.

Every rule is a column expression, so masking runs inside the scan's stage
with no shuffle; null stays null under every rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeeper.functions import patterns as P
from rowkeeper.functions.values import value_text

# The rules mask_columns knows; parameterised rules are given as tuples,
# e.g. ("partial", 1, 2) or ("noise", 10).
RULES = ["chars", "partial", "email", "hash", "year", "noise", "null"]


def _chars(c: Column) -> Column:
    """Upper-case letters to X, other letters to x, digits to n; the rest stays."""
    lower = F.regexp_replace(c.cast("string"), r"[\p{L}&&[^\p{Lu}]]", "x")
    return F.regexp_replace(F.regexp_replace(lower, r"\p{Lu}", "X"), r"[0-9]", "n")


def _partial(c: Column, left: int, right: int) -> Column:
    """The first ``left`` and last ``right`` characters kept, the others '*';
    a value no longer than left + right is hidden whole."""
    s = c.cast("string")
    n = F.length(s)
    tail = F.substring(s, n - F.lit(right) + 1, F.lit(right)) if right else F.lit("")
    return F.when(n <= left + right, F.repeat(F.lit("*"), n)).otherwise(
        F.concat(F.substring(s, 1, left), F.repeat(F.lit("*"), n - F.lit(left + right)), tail))


def _email(c: Column) -> Column:
    """First character of the trimmed, lower-case address, '***@', its domain; not an address gives null."""
    text = F.lower(F.btrim(c, F.lit(" \t")))
    shaped = text.rlike(r"\A[^@]+@[^@]+\.[^@]+\z") & ~text.rlike(r"\A[^@]*@[^@]*\.\z") & ~text.rlike(r"\A[^@]+@\.")
    return F.when(shaped, F.concat(F.substring(text, 1, 1), F.lit("***@"), F.substring_index(text, "@", -1)))


def _hash(c: Column, dt: T.DataType, salt: str) -> Column:
    """Lower-case hex SHA-256 of the salt and the value's text: equal values
    stay equal, so joins on the hashed column still work."""
    return F.when(c.isNotNull(), F.sha2(F.concat(F.lit(salt), value_text(c, dt)), 256))


def _noise(c: Column, dt: T.DataType, pct: float, key: Column, salt: str) -> Column:
    """The number moved by up to ``pct`` percent, the same way every run: the
    factor comes from an MD5 hash of the row key and the salt."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(salt), key.cast("string"))), 1, 8), 16, 10).cast("double")
    factor = F.lit(1.0) + F.lit(pct / 100.0) * (h / F.lit(float(0xFFFFFFFF)) * 2 - 1)
    return (c.cast("double") * factor).cast(dt)


def mask_columns(df: DataFrame, rules: dict, salt: str, key: str | None = None) -> DataFrame:
    """``df`` with the columns named in ``rules`` masked, the others as they are.

    Rules: "chars" (letters to X/x, digits to n), ("partial", left, right)
    (ends kept, the rest '*'), "email" (first letter, ***@, domain), "hash"
    (salted SHA-256, joins still work), "year" (date or timestamp cut to its
    year), ("noise", pct) (numbers moved by up to pct percent, from a hash of
    ``key`` and the salt) and "null".
    """
    out = []
    for f in df.schema:
        rule = rules.get(f.name)
        c = F.col(f.name)
        if rule is None:
            out.append(c)
            continue
        name, *args = (rule,) if isinstance(rule, str) else rule
        if name == "chars":
            m = _chars(c)
        elif name == "partial":
            m = _partial(c, int(args[0]), int(args[1]))
        elif name == "email":
            m = _email(c)
        elif name == "hash":
            m = _hash(c, f.dataType, salt)
        elif name == "year":
            m = F.trunc(c.cast("date"), "year").cast(f.dataType)
        elif name == "noise":
            if key is None:
                raise ValueError("the noise rule needs a key column")
            m = _noise(c, f.dataType, float(args[0]), F.col(key), salt)
        elif name == "null":
            m = F.lit(None).cast(f.dataType)
        else:
            raise ValueError(f"unknown masking rule {rule!r} for column {f.name}; known: {RULES}")
        out.append(F.when(c.isNotNull(), m).alias(f.name))
    unknown = set(rules) - set(df.columns)
    if unknown:
        raise ValueError(f"no such columns to mask: {sorted(unknown)}")
    return df.select(*out)


def mask_in_text(df: DataFrame, text: str, out: str = "masked") -> DataFrame:
    """``df`` with ``out`` = ``text`` where addresses became [email] and
    number runs of 7+ digits became [number], and the counts email_hits and
    number_hits."""
    masked, e, n = P.mask_text(F.col(text))
    return df.withColumn(out, masked).withColumn("email_hits", e.cast("int")).withColumn(
        "number_hits", n.cast("int"))
