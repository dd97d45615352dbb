"""A blocked Bloom filter stored as a table so that it can scale beyond a single machine.

Each key maps to a single 256-bit block (Putze, Sanders and Singler, 2007). Building takes one grouped
``bit_or``, and probing takes one join on the block index.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.common import all_of, bit_mask
from recordflow.operators.lookup import lookup
from recordflow.schemas import LONG, struct_of

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_SCHEMA = struct_of(block_count=LONG, block=LONG, **dict.fromkeys(_WORD_COLUMNS, LONG))

# Allocating 16 bits and setting 8 per key gives a false positive rate of about 0.15%.
_KEYS_PER_BLOCK = 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter represented by its non-empty blocks and total block count."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str, path: str) -> "BloomFilter":
        """Build and save a filter of the non-null values of ``key``, sized by their cardinality."""
        df = df.where(F.col(key).isNotNull())
        block_count = (
            df.agg(F.approx_count_distinct(key)).first()[0] // _KEYS_PER_BLOCK + 1
        )
        blocks = df.groupBy(_block(key, block_count).alias("block")).agg(
            *(F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items())
        )
        blocks.withColumn("block_count", F.lit(block_count).cast("long")).write.parquet(
            path
        )
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomFilter":
        blocks = spark.read.schema(_SCHEMA).parquet(path)
        first_row = blocks.select("block_count").first()
        return cls(blocks.drop("block_count"), first_row[0] if first_row else 1)

    def mark(self, df: DataFrame, key: str, output_column: str) -> DataFrame:
        """Add ``output_column``, which is true for all stored keys and occasional false positives."""
        probed = lookup(
            df.withColumn("block", _block(key, self.block_count)),
            self.blocks,
            ["block"],
        )
        might_contain = all_of(
            F.col(word).bitwiseAND(mask) == mask
            for word, mask in _bit_masks(key).items()
        )
        return probed.select(
            *df.columns, might_contain.eqNullSafe(True).alias(output_column)
        )


def _block(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return a mask for each word, with two bits selected by separate bytes of a second hash."""
    key_hash = F.xxhash64(F.lit("bits"), key)
    bits = [bit_mask(F.shiftright(key_hash, shift)) for shift in range(0, 64, 8)]
    return {
        word: first.bitwiseOR(second)
        for word, first, second in zip(_WORD_COLUMNS, bits[::2], bits[1::2])
    }
