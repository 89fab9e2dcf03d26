"""Patterns for personal data inside free text (Java regular expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An e-mail address inside text: local part, @, labels, and a last label that begins
# with two letters. It begins where a run of its characters does, or where the last match
# ended, so a long run without an at sign is read only once. Each label is taken for
# good, so a domain of any length is read in a loop: labels that can end an address are
# passed as long as another one follows.
_OTHER_LABELS = r"(?:\.(?![A-Za-z]{2})[A-Za-z0-9-]++)*+"
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:" + _OTHER_LABELS + r"\.[A-Za-z0-9-]++(?=" + _OTHER_LABELS + r"\.[A-Za-z]{2}))*+"
         + _OTHER_LABELS + r"\.[A-Za-z]{2,}")

# A number run: from a digit to a digit over digits, spaces, hyphens and
# parentheses, holding at least seven digits. Possessive, so a run of any length
# is read in a loop instead of one call for each digit.
NUMBER_RUN = r"[0-9](?:[ ()-]*+[0-9]){6,}+"

# Four groups of four digits joined by single spaces or hyphens, not inside a
# longer digit sequence.
CARD = r"(?<![0-9])[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}(?![0-9])"

# White space that breaks joins: space, tab, CR, LF, no-break space, zero-width space.
STRAY_SPACE_CLASS = "[ \t\r\n\u00a0\u200b]"
UNUSUAL_SPACE_CLASS = "[\t\r\n\u00a0\u200b]"

# Tab, no-break space and zero-width space: invisible or unusual white space.
INVISIBLE_SPACE_CLASS = "[\\t\\u00a0\\u200b]"

EMAIL_TOKEN = "[email]"
NUMBER_TOKEN = "[number]"


def mask_text(c: Column) -> tuple[Column, Column, Column]:
    """Addresses become [email], then number runs become [number].

    Returns (masked text, address count, number count); null text gives
    null text and counts of 0.
    """
    email_hits = F.coalesce(F.regexp_count(c, F.lit(EMAIL)), F.lit(0))
    step1 = F.regexp_replace(c, EMAIL, EMAIL_TOKEN)
    number_hits = F.coalesce(F.regexp_count(step1, F.lit(NUMBER_RUN)), F.lit(0))
    masked = F.regexp_replace(step1, NUMBER_RUN, NUMBER_TOKEN)
    return masked, email_hits, number_hits


def has_email(c: Column) -> Column:
    return F.coalesce(c.rlike(EMAIL), F.lit(False))


def has_number_run(c: Column) -> Column:
    """A number run of 7+ digits outside any address."""
    return F.coalesce(F.regexp_replace(c, EMAIL, EMAIL_TOKEN).rlike(NUMBER_RUN), F.lit(False))


def has_card(c: Column) -> Column:
    return F.coalesce(c.rlike(CARD), F.lit(False))
