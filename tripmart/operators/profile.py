"""Column profiles: row counts, NULL counts and distinct counts in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: 2^14 registers give a relative standard error
# near 0.8%, so a 5% tolerance is more than six standard errors away.
SKETCH_LG_K = 14


def profile(df: DataFrame, columns: Sequence[str], approx: bool = False) -> DataFrame:
    """One row per column: ``column``, ``n_rows``, ``n_null`` and distinct non-NULL values.

    The distinct count is exact (``n_distinct``, bigint) or an HLL sketch estimate
    (``n_distinct_approx``, double). One aggregation computes every column; exact
    distinct counts expand rows once per column inside Spark's distinct aggregation,
    while the approximate form keeps one fixed-size, mergeable sketch per column and
    needs no expansion and no shuffle of values.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(columns):
        aggs.append(F.count(F.col(c)).alias(f"__nn{i}"))
        if approx:
            sketch = F.hll_sketch_agg(F.col(c).cast("string"), SKETCH_LG_K)
            aggs.append(F.hll_sketch_estimate(sketch).alias(f"__nd{i}"))
        else:
            aggs.append(F.count_distinct(F.col(c)).alias(f"__nd{i}"))
    one = df.agg(*aggs)
    distinct_name = "n_distinct_approx" if approx else "n_distinct"
    distinct_type = "double" if approx else "bigint"
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.col("__n").alias("n_rows"),
            (F.col("__n") - F.col(f"__nn{i}")).alias("n_null"),
            F.col(f"__nd{i}").cast(distinct_type).alias(distinct_name),
        )
        for i, c in enumerate(columns)
    ])
    return one.select(F.inline(rows))
