"""A DataFrame-backed Bloom filter for prefiltering the input of a selective join before the shuffle."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
)

DEFAULT_SLOTS = 1 << 21

_BITS_PER_VALUE = 3


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over `members`, keyed by the 64-bit hash expression `hashed`.

    A hash's low bits select a slot and its high bits select three of the slot's 64 bits. Only occupied slots are
    stored, so the filter has at most `slots` rows and can be broadcast regardless of the member count. More
    members only raise the false positive rate, which is about 1% at five members per slot.
    """

    members: DataFrame
    hashed: Column
    slots: int = DEFAULT_SLOTS

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose hash may be in the filter, including false positives."""
        return self._test(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the complement of `passing`: rows whose hash is definitely not in the filter."""
        return self._test(df, "left_anti")

    def _test(self, df: DataFrame, how: str) -> DataFrame:
        slot = pmod(self.hashed, lit(self.slots))
        mask = reduce(
            lambda acc, bit: acc.bitwiseOR(bit), map(self._bit, range(_BITS_PER_VALUE))
        )
        slots_df = self.members.groupBy(slot.alias("slot")).agg(
            bit_or(mask).alias("bits")
        )
        return df.join(
            broadcast(slots_df),
            (slot == col("slot")) & (mask.bitwiseAND(col("bits")) == mask),
            how,
        )

    def _bit(self, index: int) -> Column:
        bit_position = (
            shiftrightunsigned(self.hashed, 58 - 6 * index).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("long"), bit_position)
