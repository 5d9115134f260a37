"""Tests for array prefix scans and span overlap filtering against pure Python references."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from rollbook.llm.spans import drop_spans_overlapping_base, prefix_scan


def test_prefix_scan_computes_running_sums_and_maxima(spark):
    rng = random.Random(19)
    arrays = [
        [rng.randrange(-50, 50) for _ in range(length)]
        for length in (*range(18), 255, 256, 257, 5_000)
    ]
    input_df = spark.createDataFrame(
        [(array,) for array in arrays], "numbers array<int>"
    )
    numbers = F.col("numbers")
    sums = prefix_scan(numbers, lambda a, b: a + b)
    maxima = prefix_scan(numbers, lambda a, b: F.greatest(a, b))
    actual = input_df.coalesce(1).select(sums, maxima).collect()
    assert list(map(tuple, actual)) == [
        (list(accumulate(array)), list(accumulate(array, max))) for array in arrays
    ]


def test_drops_spans_overlapping_base_spans_but_keeps_adjacent_spans(spark):
    rng = random.Random(20)
    starts = [rng.choices(range(30), k=rng.randrange(12)) for _ in range(300)]
    cases = [
        [(start, start + rng.randint(1, 8), rng.random() < 0.4) for start in case]
        for case in starts
    ]
    cases.append([(0, 2, False), (2, 4, True), (4, 6, False)])
    input_df = spark.createDataFrame(
        [(case,) for case in cases],
        "spans array<struct<start int, end int, base boolean>>",
    )
    actual = (
        input_df.coalesce(1)
        .select(drop_spans_overlapping_base(F.col("spans")))
        .collect()
    )
    for case, (filtered_spans,) in zip(cases, actual, strict=True):
        base_offsets = {
            offset for start, end, base in case if base for offset in range(start, end)
        }
        expected = [
            (start, end, base)
            for start, end, base in case
            if base or base_offsets.isdisjoint(range(start, end))
        ]
        assert sorted(map(tuple, filtered_spans)) == sorted(expected)
