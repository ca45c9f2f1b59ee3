"""Deterministic pseudo-random numbers derived from row content.

``uniform_from_key`` maps a seed and key fields to a number in [0, 1) from the
first 8 hexadecimal digits of an MD5 digest.  It depends only on the row, so a
sample built on it is the same on every run and under any partitioning, and it
can be reproduced outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2 ** 32)


def uniform_from_key(seed, *parts) -> Column:
    """u = int(md5("seed:part1:part2...")[:8], 16) / 2**32."""
    pieces = [F.lit(str(seed))]
    for p in parts:
        pieces.append(F.col(p).cast("string") if isinstance(p, str) else p.cast("string"))
    text = F.concat_ws(":", *pieces)
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(TWO_POW_32)
