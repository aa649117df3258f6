"""Text helpers expressed as Spark column expressions.

The archive files were written by hand and by many tools, so the parsing
rules follow Python's own string semantics (``str.strip``, ``splitlines``,
``int()`` and ``float()``) closely; all of them run JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# four ASCII separators 0x1C-0x1F.
_WS = r"[\s\x1c-\x1f]"

# Line breaks as Python's str.splitlines() sees them.
LINE_BREAK = "\\r\\n|[\\n\\x0b\\x0c\\r\\x1c\\x1d\\x1e\\x85\\u2028\\u2029]"

# A strict integer as int() accepts it: optional sign, digits, single
# underscores between digit groups.
INT_TEXT = r"^[+-]?[0-9]+(_[0-9]+)*$"

# A decimal or scientific number as float() accepts it, and its special words.
_DIGITS = r"[0-9]+(_[0-9]+)*"
FLOAT_TEXT = (rf"^[+-]?(({_DIGITS}(\.({_DIGITS})?)?)|(\.{_DIGITS}))"
              rf"([eE][+-]?{_DIGITS})?$")
FLOAT_WORD = r"(?i)^[+-]?(nan|inf|infinity)$"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces too)."""
    return F.regexp_replace(col, rf"(?U)^{_WS}+|{_WS}+$", "")


def blank_to_null(col: Column) -> Column:
    """NULL for a value that is empty after stripping, else the stripped value."""
    s = strip(col)
    return F.when(s != "", s)


def split_lines(text: Column) -> Column:
    """Split text into lines like ``str.splitlines``.

    A final line break does not open an empty last line, and an empty text has
    no lines at all.
    """
    parts = F.split(text, LINE_BREAK, -1)
    n = F.size(parts)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, n - 1)).otherwise(parts)


def parse_int(col: Column) -> Column:
    """Strict integer text to ``bigint``: ``'1900.0'`` or ``'12a'`` give NULL."""
    s = strip(col)
    return F.when(s.rlike(INT_TEXT), F.regexp_replace(s, "_", "").try_cast("bigint"))


def parse_float(col: Column, stripped: bool = False) -> Column:
    """Number text to ``double`` as Python's ``float()`` reads it.

    ``nan`` and ``inf`` words parse (to NaN and infinities); anything else
    that is not a decimal or scientific number gives NULL.  Pass
    ``stripped=True`` for text already stripped of surrounding white space.
    """
    s = col if stripped else strip(col)
    word = F.lower(F.regexp_replace(s, "^[+-]", ""))
    neg = s.startswith("-")
    special = (F.when(word == "nan", F.lit(float("nan")))
               .when(neg, F.lit(float("-inf")))
               .otherwise(F.lit(float("inf"))))
    return (F.when(s.rlike(FLOAT_TEXT), F.regexp_replace(s, "_", "").try_cast("double"))
            .when(s.rlike(FLOAT_WORD), special))


def is_finite(col: Column) -> Column:
    """True for a number that is neither NaN nor infinite."""
    return ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def finite_or_null(col: Column) -> Column:
    """The value when finite, else NULL (NaN > 10 is true in Spark)."""
    return F.when(is_finite(col), col)


def decode_utf8_dropping_invalid(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping every byte that is not valid UTF-8.

    Each invalid sequence is first replaced by U+FFFD and the marks removed.
    A U+FFFD that the file itself holds stands aside meanwhile as the
    noncharacter U+10FFFF; seen as Latin-1, both are plain byte sequences.
    """
    latin, own, aside = F.decode(content, "ISO-8859-1"), "\xef\xbf\xbd", "\xf4\x8f\xbf\xbf"
    marked = F.encode(F.replace(latin, F.lit(own), F.lit(aside)), "ISO-8859-1")
    drop = lambda c: F.regexp_replace(F.make_valid_utf8(c.cast("string")), "\ufffd", "")
    return F.when(latin.contains(own), F.replace(drop(marked), F.lit("\U0010ffff"), F.lit("\ufffd"))).otherwise(
        drop(content))
