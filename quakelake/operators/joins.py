"""Joins against per-file or other small tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default largest row count of a side that is broadcast on purpose.  Per-file
# tables carry about a hundred bytes a row, so this keeps a broadcast under
# ~50 MB.  A session can raise or lower it with the setting below.
MAX_BROADCAST_ROWS = 500_000
BROADCAST_ROWS_SETTING = "spark.quakelake.broadcastMaxRows"


def broadcast_limit(df: DataFrame) -> int:
    """The session's bound on rows of a deliberately broadcast side."""
    value = df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, None)
    return int(value) if value else MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it provably has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows.  A larger side is left
    to the planner: adaptive execution then runs a shuffle join and splits
    skewed partitions of the big side.
    """
    limit = broadcast_limit(df) if max_rows is None else max_rows
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def deal_crowded(many: DataFrame, few: DataFrame, keys: list[str], parts: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join with a column ``share``, so that no key keeps one task busy alone.

    Keys that hold more than one in ``parts`` rows of ``many`` are dealt over several shares;
    each share gets a copy of the key's rows of ``few``. At most ``parts`` keys are that
    crowded, so their list is broadcast. Join on the keys and on ``share``.
    """
    rows = max(many.count(), 1)
    crowded = many.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * parts > rows)
    crowded = F.broadcast(crowded.select(*keys, F.ceil(F.col("n") * parts / F.lit(rows)).cast("int").alias("shares")))
    dealt = many.join(crowded, keys, "left").withColumn("share", F.coalesce(F.pmod(F.xxhash64(*many.columns), "shares"), F.lit(0)).cast("int"))
    copied = few.join(crowded, keys, "left").withColumn("share", F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)))
    return dealt.drop("shares"), copied.drop("shares")
