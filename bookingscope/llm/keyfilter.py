"""A bit filter of fixed size over the keys of a table, to thin out rows before a join.

The filter never loses a row whose key is in the table, and lets some others
through; the join that follows decides. Its size doesn't depend on the table:
2**26 bits are 8 MB on the driver and in each Python worker. For tables with far
more keys than bits it lets every row through, and only saves nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 1 << 26
#: Bits in one row of Spark's bitmap functions.
ROW_BITS = 32768


def key_filter(keys: DataFrame, column: str, bits: int = BITS):
    """Broadcast the filter of a long column."""
    slot = F.pmod(F.col(column), F.lit(bits)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(slot).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    table = np.zeros((bits // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row in rows:
        table[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(table.ravel())


def maybe_in(key: Column, table) -> Column:
    """Whether a long key may be in the filtered table; never false for one that is. Other columns stay out of Python."""
    @F.arrow_udf(T.BooleanType())
    def test(keys: pa.Array) -> pa.Array:
        bits = table.value
        slots = np.mod(keys.fill_null(0).to_numpy(zero_copy_only=False), len(bits) * 8)
        return pa.array((bits[slots >> 3] >> (slots & 7)) & 1 == 1)

    return test(key)
