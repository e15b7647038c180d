"""Join helpers with an explicit size check on the side that is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (roster, calendar, file headers) that is shipped to every
# executor. Above it the join falls back to a shuffle join on the keys.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_limit(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.toolpath.broadcastMaxRows", None)
    return int(conf) if conf else DEFAULT_BROADCAST_ROWS


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Counts at most ``max_rows + 1`` rows of a dimension table to decide broadcasting."""
    limit = broadcast_limit(df) if max_rows is None else max_rows
    return df.limit(limit + 1).count() <= limit


def join_dimension(
    fact: DataFrame, dim: DataFrame, on, how: str = "inner", rows_bound: int | None = None
) -> DataFrame:
    """Join a large table to a small one, broadcasting the small side only if it is small.

    ``rows_bound`` is a known upper bound on the dimension's rows (a calendar span, a
    roster already counted); without it one bounded count runs on the dimension. Above
    the limit Spark plans a regular shuffle join (and AQE may still switch to a
    broadcast at run time from the measured shuffle size).
    """
    limit = broadcast_limit(dim)
    small = rows_bound <= limit if rows_bound is not None else fits_broadcast(dim, limit)
    side = F.broadcast(dim) if small else dim
    return fact.join(side, on, how)


class Dimension:
    """A dimension table whose row count is checked once and reused for every join."""

    def __init__(self, df: DataFrame):
        self.df = df
        self._rows: int | None = None

    @property
    def rows_bound(self) -> int:
        if self._rows is None:
            limit = broadcast_limit(self.df)
            n = self.df.limit(limit + 1).count()
            self._rows = n
        return self._rows

    def join(self, fact: DataFrame, on, how: str = "inner", columns: list[str] | None = None) -> DataFrame:
        dim = self.df.select(*columns) if columns else self.df
        return join_dimension(fact, dim, on, how, self.rows_bound)


def as_dimension(df: "DataFrame | Dimension") -> Dimension:
    return df if isinstance(df, Dimension) else Dimension(df)


def frame(df: "DataFrame | Dimension") -> DataFrame:
    return df.df if isinstance(df, Dimension) else df
