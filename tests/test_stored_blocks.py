"""Tests for checkpointing rows in blocks, for reuse across the iterations of a model fit."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallycast.operators.solving import (
    checkpoint_blocks,
    sum_over_blocks,
    sum_over_rows,
)
from tallycast.runtime import configured
from tallycast.solvers.sums import products


def test_block_sums_match_row_sums(spark):
    df = spark.range(50_000, numPartitions=2)
    columns = [F.lit(1.0), F.col("id") / 2]
    blocks = checkpoint_blocks(df, columns)
    assert blocks.count() == 6
    expected = sum_over_rows(df, columns, products)
    np.testing.assert_array_equal(sum_over_blocks(blocks, products), expected)


def test_partition_blocks_are_split_across_arrow_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.num_rows]}) for batch in batches)

    blocks = checkpoint_blocks(spark.range(100_000, numPartitions=1), [F.col("id") / 2])
    with configured(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "100000"}):
        assert (
            max(
                row.size
                for row in blocks.mapInArrow(get_batch_sizes, "size long").collect()
            )
            <= 2
        )
