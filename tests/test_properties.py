"""Properties over random small inputs: results do not depend on partitioning, reruns add
nothing, and every operator agrees with a plain-Python version."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripmart.operators import first_per_key, insert_absent

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["a", "b", "c", None])
rows = st.lists(st.tuples(keys, st.integers(0, 5), st.integers(0, 1000)), min_size=0, max_size=40)


@SETTINGS
@given(data=rows, parts=st.integers(1, 7))
def test_first_per_key_is_the_python_minimum_whatever_the_partitioning(spark, data, parts):
    # Made-up rows: a key, an order value and a unique tie-breaking id.
    data = [(k, o, i) for i, (k, o, _) in enumerate(data)]
    df = spark.createDataFrame(data, "k string, o int, id int").repartition(parts)
    got = {(r.k, r.id) for r in first_per_key(df, ["k"], [F.col("o"), F.col("id")]).collect()}
    best = {}
    for k, o, i in data:
        if k not in best or (o, i) < best[k]:
            best[k] = (o, i)
    assert got == {(k, i) for k, (o, i) in best.items()}


@SETTINGS
@given(batch=rows, history=rows)
def test_insert_absent_twice_adds_nothing(spark, batch, history):
    schema = "k string, o int, v int"
    b = spark.createDataFrame(batch, schema)
    h = spark.createDataFrame(history, schema)
    once = insert_absent(b, h, ["k", "o"])
    stored = {(k, o) for k, o, _ in history}
    assert Counter(tuple(r) for r in once.collect()) == Counter(r for r in batch if (r[0], r[1]) not in stored)
    grown = h.unionByName(once)
    assert insert_absent(once, grown, ["k", "o"]).count() == 0


names = st.sampled_from(["유로", "위안화", "일본", "미국", None])
