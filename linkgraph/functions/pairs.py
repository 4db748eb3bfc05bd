"""Column expressions for page pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_pair(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """Order a pair with the two-branch rule: ``(a, b)`` when ``a < b`` is true, else ``(b, a)``.

    A comparison with NULL is not true, so ``(NULL, t)`` becomes ``(t, NULL)``
    and ``(t, NULL)`` becomes ``(NULL, t)``.  ``least``/``greatest`` would skip
    the NULL instead and give ``(t, t)``, which is why they are not used here.
    """
    a, b = _col(a), _col(b)
    first = F.when(a < b, a).otherwise(b)
    second = F.when(a < b, b).otherwise(a)
    return first, second


def pair_key(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """Smaller and larger id of a pair whose ends are both non-NULL."""
    a, b = _col(a), _col(b)
    return F.least(a, b), F.greatest(a, b)
