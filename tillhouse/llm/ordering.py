"""Lead and lag over a table's global sort order, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

RANGES_PER_PARTITION = 4
# Ratio of a range's length to the overlap margin on each side of a range boundary.
MARGINS_PER_RANGE = 32


def with_neighbours(
    df: DataFrame, keys: DataFrame, value: Column, offsets: Sequence[int]
) -> DataFrame:
    """Add a `neighbours` array holding `value` at each of the row offsets, ordered by `key`.

    Offsets may be negative, and an out-of-bounds offset gives null. `keys` holds the same `key`
    column as `df`; it is read twice, so it should be cheap to compute.

    Rows are split into ranges of about equal size, regardless of key distribution. Rows near a
    boundary are replicated to the adjacent range, so the result does not depend on the boundaries.
    """
    boundaries, num_boundaries = _sample_range_boundaries(
        keys, reach=max(map(abs, offsets))
    )
    # Each boundary has three split points, so every third cell is the interior of a range.
    replicated = df.withColumn(
        "cell", _find_range_index(F.col("key"), boundaries, num_boundaries)
    ).withColumn("key_range", F.expr("explode(sequence(cell DIV 3, (cell + 2) DIV 3))"))
    window = Window.partitionBy("key_range").orderBy("key")
    neighbours = F.array(*(F.lead("shown", offset).over(window) for offset in offsets))
    return (
        replicated.repartition("key_range")
        .withColumn("shown", value)
        .withColumn("neighbours", neighbours)
        .filter("key_range = (cell + 1) DIV 3")
        .drop("cell", "key_range", "shown")
    )


def _sample_range_boundaries(keys: DataFrame, reach: int) -> tuple[Column, int]:
    """Return a sorted array of boundary keys, each between its two margin keys, and its length.

    The keys come from a sample whose size depends only on the number of shuffle partitions. Keys
    that are `reach` positions apart in the sample are at least that far apart in the table.
    """
    num_ranges = RANGES_PER_PARTITION * int(
        keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    samples_per_range = MARGINS_PER_RANGE * reach
    sample_modulus = keys.count() // (num_ranges * samples_per_range) + 1
    sample = keys.filter(F.pmod(F.xxhash64("key"), F.lit(sample_modulus)) == 0).agg(
        F.sort_array(F.collect_set("key")).alias("sample")
    )
    boundaries_expr = f"""
        flatten(transform(
            filter(sequence(0, size(sample), {samples_per_range}),
                i -> i > 0 AND i + {reach} < size(sample)),
            i -> array(sample[i - {reach}], sample[i], sample[i + {reach}])))"""
    boundaries_json, count = sample.selectExpr(
        f"to_json({boundaries_expr})", f"size({boundaries_expr})"
    ).first()
    return (
        F.from_json(F.lit(boundaries_json), ArrayType(keys.schema["key"].dataType)),
        count,
    )


def _find_range_index(key: Column, boundaries: Column, num_boundaries: int) -> Column:
    """Count the sorted boundaries that are less than or equal to the key, using binary search."""
    strides = F.lit(
        [1 << power for power in range(num_boundaries.bit_length(), -1, -1)]
    )

    def advance(index: Column, stride: Column) -> Column:
        return index + F.when(
            F.try_element_at(boundaries, index + stride) <= key, stride
        ).otherwise(0)

    return F.aggregate(strides, F.lit(0), advance)
