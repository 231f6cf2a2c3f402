"""Join helpers: broadcast only sides whose size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast explicitly. Code
# lists and their dimensions hold a few thousand rows; one million rows of a
# few short strings stay well under Spark's 8 GB broadcast limit.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_bounded(df: DataFrame, row_bound: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when ``row_bound`` proves it holds at most ``limit`` rows.

    Otherwise the side is left to a shuffled join; adaptive execution may
    still broadcast it if it measures small at run time.
    """
    if row_bound is not None and row_bound <= limit:
        return F.broadcast(df)
    return df
