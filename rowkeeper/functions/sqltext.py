"""SQL object definitions as text: comments, headers, names and pieces.

These are regular expressions over the text, not a parser: a CREATE inside a
string literal ahead of the real header is read as the header.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block comments /* ... */ and line comments -- ... up to the line feed,
# whichever starts first.
COMMENTS = r"(?s)/\*.*?\*/|--[^\n]*"

# Characters that make up a bare name.
NAME_CHARS = r"[\p{L}\p{N}_@#$]"

_PART = r"(\[[^\]]*\]|\"[^\"]*\"|" + NAME_CHARS + r"+)"

# The first header: verb, kind, then a one- or two-part name.
_OPENING = (r"(?i)(?<!" + NAME_CHARS + r")(CREATE\s+OR\s+ALTER|CREATE\s+OR\s+REPLACE|CREATE|ALTER)\s+"
            r"(PROCEDURE|PROC|FUNCTION|VIEW|TRIGGER)\s+")
_NAME = _PART + r"(?:\." + _PART + r")?"
HEADER = _OPENING + _NAME

# The same header in a text that still has its comments: whole comments are stepped over.
_COMMENT = r"/\*[\s\S]*?\*/|--[^\n]*"
_UP_TO_NAME = (r"\A((?>" + _COMMENT + r"|[^/\-CcAa]+|[\s\S])*?"
               + _OPENING.replace(r"\s+", r"(?:\s|" + _COMMENT + r")+") + ")" + _NAME)


def strip_comments(c: Column) -> Column:
    """Comments replaced by one space, so the words around them stay apart."""
    return F.regexp_replace(c, COMMENTS, " ")


def strip_comments_and_literals(c: Column) -> Column:
    """Comments replaced by a space, string literals by an empty one."""
    return F.regexp_replace(c, COMMENTS + r"|(')[^']*'", " $1$1 ")


def unquote(part: Column) -> Column:
    """A name part without its [] or double quotes; '' (no part) is null."""
    inner = part.substr(F.lit(2), F.length(part) - F.lit(2))
    return (F.when(part == "", F.lit(None))
            .when(part.startswith("[") | part.startswith('"'), inner)
            .otherwise(part))


def header_parts(text: Column) -> tuple[Column, Column, Column]:
    """(kind, schema_name, object_name) of the first header, after comments
    are removed; all null when there is none."""
    clean = strip_comments(text)
    kind_raw = F.upper(F.regexp_extract(clean, HEADER, 2))
    p1 = F.regexp_extract(clean, HEADER, 3)
    p2 = F.regexp_extract(clean, HEADER, 4)
    kind = F.when(kind_raw == "", F.lit(None)).when(kind_raw == "PROC", F.lit("PROCEDURE")).otherwise(kind_raw)
    schema = F.when(p2 != "", unquote(p1))
    name = F.when(p2 != "", unquote(p2)).otherwise(unquote(p1))
    return kind, schema, name


def without_header_name(text: Column) -> Column:
    """The text, comments included, without the name in its first header."""
    return F.regexp_replace(text, _UP_TO_NAME, "$1")


def piece_pattern(limit: int) -> str:
    """Pieces of at most ``limit`` characters: the rest when it fits, else up
    to the last line feed within the limit, else exactly ``limit`` characters."""
    return rf"(?s).{{1,{limit}}}\z|.{{0,{limit - 1}}}\n|.{{1,{limit}}}"


def table_reference(schema: str, table: str) -> str:
    """A reference to schema.table: each part bare, in [] or in double quotes,
    any case, not inside a longer word."""
    def alts(p: str) -> str:
        q = re.escape(p)
        return rf"(?:{q}|\[{q}\]|\"{q}\")"
    return rf"(?i)(?<![\p{{L}}\p{{N}}_]){alts(schema)}\.{alts(table)}(?![\p{{L}}\p{{N}}_])"
