"""IPv4 addresses as numbers.

A dotted address takes up to 15 bytes as text and four as a number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_PART = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# The four parts fill the upper half of a long, the lower half is zero.
_SHIFTS = (56, 48, 40, 32)


def address_number(address: Column) -> Column:
    """A number for a dotted address; null for other text, also for parts with leading zeros."""
    parts = [F.substring_index(F.substring_index(address, ".", at), ".", -1).cast("long") for at in (1, 2, 3, 4)]
    number = reduce(Column.bitwiseOR, map(F.shiftleft, parts, _SHIFTS))
    return F.when(address.rlike(rf"\A{_PART}([.]{_PART}){{3}}\z"), number)


def address_text(number: Column) -> Column:
    """The dotted address that ``address_number`` made ``number`` from; null for null."""
    parts = [F.shiftrightunsigned(number, shift).bitwiseAND(F.lit(255)) for shift in _SHIFTS]
    return F.when(number.isNotNull(), F.concat_ws(".", *parts))
