"""Daily returns and z-scores on ``decimal(10,4)`` rates.

The percent return truncates the price ratio to 4 decimals before scaling,
so returns move in steps of 0.01 (80.0000 then 79.9999 gives -0.01). The
ratio is computed in exact integer ticks of 1/10000, so no floating point
touches it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ticks(rate: Column) -> Column:
    """A decimal(10,4) rate as a whole number of 1/10000 units."""
    return (rate * 10000).cast("long")


def pct_return(rate, prev, kind: str = "decimal(10,4)") -> Column:
    """``trunc4(rate / prev) * 100 - 100`` as ``kind``; NULL if either is NULL or prev is 0."""
    r, p = _col(rate), _col(prev)
    # integral division truncates toward zero, which is the truncation asked for
    ratio_ticks = F.call_function("div", _ticks(r) * 10000, _ticks(p))
    pct = (ratio_ticks - 10000).cast("decimal(20,0)") / F.lit(100)
    return F.when(p != 0, pct.try_cast(kind))


def abs_return(rate, prev) -> Column:
    """``rate - prev`` as decimal(10,4); NULL if either is NULL or prev is 0."""
    r, p = _col(rate), _col(prev)
    return F.when(p != 0, (r - p).try_cast("decimal(10,4)"))


def z_score(x, mean, sd) -> Column:
    """``(x - mean) / sd``, NULL when ``sd`` is 0 or NULL."""
    return (_col(x).cast("double") - _col(mean)) / F.nullif(_col(sd), F.lit(0.0))


def flag_anomaly(z, threshold: float = 2.0) -> Column:
    """``|z| > threshold``; NULL with ``z``."""
    return F.abs(_col(z)) > F.lit(threshold)
