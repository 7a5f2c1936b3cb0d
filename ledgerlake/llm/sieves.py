"""Sieves of fixed size that drop rows without a match before they are shuffled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ledgerlake.session import new_workspace

SIEVE_BITS = 27  # 16 MB, whatever the input


def sieve_of(rows: DataFrame, hashes: Column) -> np.ndarray:
    """A bit per residue of the 64-bit hashes of all rows, for :func:`passes`.

    What misses the sieve has no match; the rest may have one. With very many hashes
    the sieve fills up, which keeps more rows and loses none.
    """
    residue = F.pmod(hashes, F.lit(1 << SIEVE_BITS))
    found = (
        rows.select(residue.alias("residue")).groupBy(F.shiftright("residue", 6).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(residue % 64 as int))")).alias("bits")).toArrow()
    )
    sieve = np.zeros(1 << (SIEVE_BITS - 6), np.uint64)
    sieve[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return sieve


def passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash, signed or not, may be among the sieve's."""
    residues = hashes.view(np.uint64) & np.uint64((1 << SIEVE_BITS) - 1)
    return (sieve[residues >> np.uint64(6)] >> (residues & np.uint64(63)) & np.uint64(1)).astype(bool)


def may_match(sieve: np.ndarray, hashes: Column) -> Column:
    """A column of :func:`passes`; the hashes must not be null."""

    @F.arrow_udf(BooleanType())
    def test(values: pa.Array) -> pa.Array:
        return pa.array(passes(sieve, values.to_numpy()))

    return test(hashes)


def without(rows: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``gone``; null keys stay.

    Only rows that may have to go are joined. The rest, with all their text, is never
    shuffled. ``rows`` is read twice.
    """
    spark = rows.sparkSession
    store = f"{new_workspace(spark, 'gone')}/keys"
    gone.select(key).write.parquet(store)
    gone = spark.read.parquet(store)
    maybe = may_match(sieve_of(gone, F.xxhash64(key)), F.xxhash64(key))
    return rows.where(~maybe).union(rows.where(maybe).join(gone, key, "left_anti").select(rows.columns))
