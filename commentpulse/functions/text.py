"""Text cleaning and tokenizing as Spark column expressions.

The cleaning rules run in a fixed order; each is one ``regexp_replace`` on the
JVM, so a whole cleaning pass stays inside whole-stage code generation.
Spark's regular expressions are Java's, where ``\\s`` means exactly space, tab,
line feed, vertical tab, form feed and carriage return; other Unicode spaces
(NBSP, U+3000) are therefore deleted by the character filter, not collapsed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1. a lower-case web link and the run of non-space characters after it
URL_PATTERN = r"https?://\S+"
# 2. a user or community mention, with an optional leading slash, anywhere; both
# forms are written out, which Java rules out faster than an optional slash and a group
MENTION_PATTERN = r"(?:/[ur]|[ur])/[A-Za-z0-9_-]+"
# 3. line breaks and tabs
BREAK_PATTERN = r"[\n\r\t]+"
# 4. anything but ASCII letters, digits, whitespace and . , ! ? ' -
# Kept characters are listed one by one: Java looks these up in a table, while it
# tries ranges and classes in turn for every character, which takes many times as long.
DISALLOWED_PATTERN = "[^" + string.ascii_letters + string.digits + r" \t\n\x0B\f\r.,!?'\-]"
# 5. runs of whitespace
SPACE_RUN_PATTERN = r"\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(c: Column | str) -> Column:
    """Delete ``http://`` or ``https://`` links (case-sensitive)."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def strip_mentions(c: Column | str) -> Column:
    """Delete ``u/name`` and ``r/name`` mentions; no word boundary is needed."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, "")


def flatten_breaks(c: Column | str) -> Column:
    """Turn each run of LF, CR or tab into one space."""
    return F.regexp_replace(_col(c), BREAK_PATTERN, " ")


def keep_chars(c: Column | str) -> Column:
    """Delete every character outside the kept ASCII set."""
    return F.regexp_replace(_col(c), DISALLOWED_PATTERN, "")


def collapse_spaces(c: Column | str) -> Column:
    """Turn each run of whitespace into one space."""
    return F.regexp_replace(_col(c), SPACE_RUN_PATTERN, " ")


def trim_lower(c: Column | str) -> Column:
    """Trim spaces and lower-case."""
    return F.lower(F.trim(_col(c)))


def clean_text(c: Column | str) -> Column:
    """The six cleaning rules in order; null stays null.

    The result holds only ``[a-z0-9 .,!?'-]``, has no leading, trailing or
    doubled spaces, and cleaning it again changes nothing.
    """
    out = _col(c)
    for step in (strip_urls, strip_mentions, flatten_breaks, keep_chars, collapse_spaces, trim_lower):
        out = step(out)
    return out


def tokens(c: Column | str) -> Column:
    """Space-separated tokens of cleaned text, without empty tokens.

    Cleaned text has single spaces only, so the only empty token comes from an
    empty string; it is filtered out so that blank text has no tokens.
    """
    return F.filter(F.split(_col(c), " "), lambda t: F.length(t) > 0)
