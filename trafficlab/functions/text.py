"""Column expressions for splitting lines into tokens and fields.

Lines are tokenized by the rule of Java's ``String.split(" ")``: every single
space is a separator, trailing empty tokens are dropped, leading and inner
empty tokens are kept, and an empty line yields one empty token.
Spark's ``split`` keeps trailing empty tokens, so the rule is rebuilt here from
built-in functions and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def single_space_tokens(line) -> Column:
    """Array of tokens of ``line`` under the single-space rule.

    - ``""`` gives ``[""]``;
    - a line of spaces only gives ``[]``;
    - otherwise the line without its trailing spaces, split at every space.
    A null line gives null (no tokens after ``explode``).
    """
    line = _col(line)
    trimmed = F.rtrim(line)  # rtrim removes trailing U+0020 only, like the rule
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def split_exact(value, separator: str) -> Column:
    """Split on a literal one-character separator, keeping every empty field."""
    pattern = "\\" + separator if separator in ".$|()[]{}^?*+\\" else separator
    return F.split(_col(value), pattern, -1)


def strip_line_marks(value) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return.

    Plain string functions, no regular expression: this runs once per landed line.
    """
    v = _col(value)
    no_bom = F.when(v.startswith("\ufeff"), F.substring(v, F.lit(2), F.length(v))).otherwise(v)
    return (F.when(no_bom.endswith("\r"), F.substring(no_bom, F.lit(1), F.length(no_bom) - 1))
             .otherwise(no_bom))
