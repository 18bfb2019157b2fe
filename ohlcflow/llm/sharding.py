"""Stable assignment of rows to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ohlcflow.llm.running import running_totals


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every 64-bit key, by Lamping and Veach's jump consistent hash.

    Going from n to n + 1 shards moves 1 / (n + 1) of the keys, all of them into the new shard.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.float64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving].astype(np.int64)
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump[moving] = np.floor((shard[moving] + 1) * (float(1 << 31) / step))
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a stable key; only the key and the number of shards decide."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def jumped(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), shards).astype(np.int32))

    return jumped(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", keep: list[str] | None = None,
                  position: str | None = None) -> DataFrame:
    """Give every row its ``shard`` and its ``slot``, gapless from 0, within the shard.

    Rows with equal keys, null included, share a shard and take neighbouring slots.  With
    ``position``, a column of numbers from 0 to 1, the slots of a shard follow it instead, so that
    reading a shard from its first slot keeps a planned order.  ``keep`` names the columns to carry
    along (all by default).  An empty table stays empty.
    """
    ordered = [] if position is None else [position]
    rows = docs.select(*dict.fromkeys([key, *ordered, *(docs.columns if keep is None else keep)]))
    rows = rows.drop("shard", "slot").withColumn("shard", shard_of(F.col(key), shards))
    return running_totals(rows, "shard", key, F.lit(1), "slot", position=position).withColumn("slot", F.col("slot").cast("long"))
