"""E-mail address normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters cut from both ends before an address is compared.
EDGE_BLANKS = " \t\r\n"

# One @, text before it, a domain with a dot that has text on both sides, no white space.
VALID_ADDRESS = r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z"


def email_norm(c: Column) -> Column:
    return F.lower(F.btrim(c, F.lit(EDGE_BLANKS)))


def is_valid(norm: Column) -> Column:
    return F.coalesce(norm.rlike(VALID_ADDRESS), F.lit(False))


def local_part(norm: Column) -> Column:
    return F.when(is_valid(norm), F.substring_index(norm, "@", 1))


def domain(norm: Column) -> Column:
    return F.when(is_valid(norm), F.substring_index(norm, "@", -1))


def untagged_local(norm: Column) -> Column:
    return F.substring_index(local_part(norm), "+", 1)


def dedup_address(norm: Column) -> Column:
    """The person's address: local part cut at its first '+', '@', domain."""
    return F.when(is_valid(norm), F.concat(untagged_local(norm), F.lit("@"), domain(norm)))
