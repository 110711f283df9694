"""Stable sharding of rows by jump consistent hashing (Lamping and Veach)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.llm.shared import free_name, numbered_within


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key; needs no table, and one more shard takes keys only into itself."""
    keys = keys.astype(np.uint64)
    shard = np.zeros(len(keys), dtype=np.int64)
    moving = np.arange(len(keys))
    jump = np.zeros(len(keys), dtype=np.int64)
    while len(moving):
        shard[moving] = jump
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        part = (keys[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump = np.floor((shard[moving] + 1) * (2.0**31 / part)).astype(np.int64)
        moving, jump = moving[jump < shards], jump[jump < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a key column; a null key has a place of its own among the keys."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy().view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (0, 1, ... in order of the key inside the shard) and ``grown_shard`` (with one more shard).

    ``rows`` is read twice.  Rows with equal keys share a shard and have slots
    of their own; an empty table stays empty.  Columns of ``rows`` that have one
    of these names stay, and the new one gets an underscore after it.
    """
    placed = rows.select(F.struct("*").alias("row"), F.col(key).alias("key"), shard_of(F.col(key), shards).alias("shard"))
    numbered = numbered_within(placed, ["shard"], ["key"], "slot").withColumn("grown_shard", shard_of(F.col("key"), shards + 1))
    return numbered.select("row.*", *[F.col(c).alias(free_name(rows, c)) for c in ("shard", "slot", "grown_shard")])
