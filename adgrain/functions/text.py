"""Text helpers: splitting category lists and trimming Unicode whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Python's str.isspace() treats as whitespace (tab, line
# breaks, space, no-break space, the typographic spaces, ideographic space, ...).
# The highest one is U+3000, so the scan stops there.
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

_CLASS = "[" + "".join(f"\\u{ord(ch):04x}" for ch in WHITESPACE) + "]"
# Java regular expression removing leading and trailing whitespace.
TRIM_PATTERN = f"^{_CLASS}+|{_CLASS}+$"


def trim_whitespace(col: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace.

    ``F.trim`` removes only ASCII spaces, so a token padded with a tab or a
    no-break space would keep its padding and miss its category.
    """
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, TRIM_PATTERN, "")


def _literal_pattern(delimiter: str) -> str:
    return "".join(f"\\u{ord(ch):04x}" for ch in delimiter)


def split_list(col: Column | str, delimiter: str = ",") -> Column:
    """Split a delimited list at every delimiter, keeping empty tokens.

    A NULL list is read as ``''``, which gives the single token ``''``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(F.coalesce(c, F.lit("")), _literal_pattern(delimiter), -1)
