"""Text cleanup and strict integer parsing as JVM-side column expressions.

Raw lines are split the way a Java ``String.split`` does it: at every
separator, with trailing empty fields dropped. Fields are trimmed of every
character up to U+0020 (tabs, CR and other controls included), which
``F.trim`` does not do since it only removes spaces.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: U+0000 to U+0020 inclusive.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))
# Characters an integer may hold; the cast then checks the sign's place and range.
_INTEGER_CHARS = "+-0123456789"


def trim_control(c: Column) -> Column:
    """Remove every character up to U+0020 from both ends of ``c``."""
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))


def split_fields(line: Column, sep: str) -> Column:
    """Split ``line`` at every ``sep`` and drop trailing empty fields.

    Returns an array; a null line gives null.
    """
    sep_re = re.escape(sep)
    stripped = F.when(
        line.endswith(F.lit(sep)), F.regexp_replace(line, f"(?:{sep_re})+$", "")
    ).otherwise(line)
    return F.split(stripped, sep_re)


def field(fields: Column, index: int) -> Column:
    """1-based field ``index`` of a split array, or null when it is missing."""
    return F.get(fields, index - 1)


def _integer_shaped(text: Column) -> Column:
    return F.translate(text, _INTEGER_CHARS, "") == F.lit("")


def strict_int64(text: Column) -> Column:
    """``text`` as a bigint if it is a signed ASCII integer in range, else null.

    Only signs and ASCII digits may appear, so the cast's own leniency
    (surrounding Unicode spaces, for one) never admits a line.
    """
    return F.when(_integer_shaped(text), text.try_cast("bigint"))


def strict_int32(text: Column) -> Column:
    """``text`` as an int if it is a signed ASCII integer in 32-bit range, else null."""
    return F.when(_integer_shaped(text), text.try_cast("int"))


def strip_quotes(text: Column) -> Column:
    """Remove every double quote from ``text``."""
    return F.replace(text, F.lit('"'), F.lit(""))
