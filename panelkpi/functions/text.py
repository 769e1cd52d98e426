"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkpi.config import NULL_TOKENS

# The characters with the Unicode White_Space property, by code point.
WHITE_SPACE_CODE_POINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITE_SPACE = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)


def trim_white_space(c: Column) -> Column:
    """Strip all Unicode white space (tabs, no-break spaces...) from both ends.

    Spark's ``trim`` removes only the ASCII space; ``btrim`` with an explicit character set
    covers the rest without a regular expression.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def normalise_label(c: Column) -> Column:
    """Trimmed and upper-cased label; null stays null."""
    return F.upper(trim_white_space(c))


def null_if_token(c: Column) -> Column:
    """Null for an empty cell or one of the null tokens, else the cell verbatim."""
    return F.when(F.find_in_set(c, F.lit(",".join(NULL_TOKENS))) == 0, c)
