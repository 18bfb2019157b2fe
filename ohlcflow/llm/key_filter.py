"""A fixed-size filter that tells early which rows a later join can drop."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ohlcflow.llm.shared import shared

BITS = 1 << 26
_BITMAP = 8 * 4096  # bits in one of Spark's bitmaps


def slot(key: Column) -> Column:
    """The filter's bit of a key."""
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def key_filter(keys: DataFrame, key: str, hashed: bool = False) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Keep the rows of a batch whose ``slot`` one of the keys has.

    The slot of keys that are 64-bit hashes already (``hashed``) is their remainder by ``BITS``.
    The filter takes 8 MB whatever the number of keys.  It never drops a row whose key is wanted;
    of the others it lets more pass the more keys there are, so the exact join has to follow.
    """
    place = (F.pmod(F.col(key), F.lit(BITS)) if hashed else slot(F.col(key))) + 1
    rows = (keys.select(F.bitmap_bucket_number(place).alias("number"), F.bitmap_bit_position(place).alias("bit"))
            .groupBy("number").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bitmap = np.zeros((BITS // _BITMAP, _BITMAP // 8), np.uint8)
    for row in rows.toLocalIterator():
        bitmap[row["number"] - 1] = np.frombuffer(row["bits"], np.uint8)
    wanted = shared(keys.sparkSession, bitmap.ravel())
    held: list[np.ndarray] = []

    def kept(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not held:
            held.append(wanted())
        slots = batch.column("slot").to_numpy(zero_copy_only=False)
        return batch.filter(pa.array((held[0][slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1))

    return kept
