"""RFM scoring rules: quintile buckets, the three-digit code and segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Segment names in rule order; the first matching rule wins.
SEGMENT_NAMES = ["Champions", "Loyal", "New Customers", "At Risk",
                 "Big Spenders", "Others"]


def quintile_cut_positions(n: int, q: int = 5) -> list[int]:
    """1-based positions after which the quintile bucket goes up.

    With ``n`` ordered items, ``bucket(r) = max(1, ceil(q (r-1) / (n-1)))``
    (and 1 when ``n == 1``) is the bucket ``pandas.qcut`` gives rank ``r``.
    ``bucket(r) <= k`` exactly when ``r <= floor(k (n-1) / q) + 1``, so an
    item's bucket is ``1 +`` the number of these positions it lies after.
    """
    if n <= 0:
        return []
    return [(k * (n - 1)) // q + 1 for k in range(1, q)]


def rfm_code(r: Column, f: Column, m: Column) -> Column:
    """The scores as a three-character code such as '545' (not a sum)."""
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """Segment of a score triple; rules are tried in order.

    Champions: R>=4, F>=4, M>=4.  Loyal: R>=3, F>=3, M>=3.  New Customers:
    R>=4, F<=2.  At Risk: R<=2, F>=3, M>=3.  Big Spenders: M>=4, F<=2.
    Everything else is Others.  Order matters: (5, 1, 5) is New Customers.
    """
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal")
            .when((r >= 4) & (f <= 2), "New Customers")
            .when((r <= 2) & (f >= 3) & (m >= 3), "At Risk")
            .when((m >= 4) & (f <= 2), "Big Spenders")
            .otherwise("Others"))
