"""Predicates on visitor ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_identified(user_id) -> Column:
    """True for a user id that is not SQL null and does not contain ``null``.

    The test is case-sensitive: ``NULL`` and the empty id count as ids.
    Anonymous visits are logged with the text ``null``; the test is a
    substring test, so an id such as ``xnullx`` is dropped as well.
    """
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    return c.isNotNull() & ~c.contains("null")
