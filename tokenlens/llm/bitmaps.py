"""Sets of 64-bit codes as bitmaps of fixed size, for tasks to leave out what can't matter.

A code that was put in is always found. Others are found now and then, and more often in a
crowded bitmap, so whoever asks has to bear a wrong yes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the position in a bitmap.
MAP_BITS = 25


def bitmap(codes: DataFrame, code: Column) -> np.ndarray:
    """Which of the 2**MAP_BITS places hold one of the codes; 32 places to an element."""
    place = F.shiftrightunsigned(code, 64 - MAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(32)).cast("int"))
    found = codes.groupBy(F.shiftright(place, 5).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (MAP_BITS - 5), np.uint32)
    out[found.column("at").to_numpy()] = found.column("bits").to_numpy().astype(np.uint32)
    return out


def in_bitmap(bits: np.ndarray, code: np.ndarray) -> np.ndarray:
    place = code >> np.uint64(65 - (32 * len(bits)).bit_length())
    return (bits[(place >> np.uint64(5)).astype(np.int64)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1
