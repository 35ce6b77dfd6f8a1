import glob
import os
import random

import pytest
from pyspark.sql import types as T

from adsift.streaming.common import ChangeLog

SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("at", T.LongType()),
                       T.StructField("value", T.LongType())])


@pytest.mark.parametrize("order", [[], ["at"]])
def test_snapshots_change_no_reading(spark, scratch, order):
    rng = random.Random(1)
    sink, want = ChangeLog(f"{scratch}/sink", ["key"], order, snapshot_every=2), {}
    batches = [{rng.choice("abcde") if i else None: (rng.randrange(100), 10 * n + i) for i in range(3)} for n in range(6)]
    for n, batch in enumerate(batches):
        rows = spark.createDataFrame([(k, *v) for k, v in batch.items()], SCHEMA)
        sink.write_batch(rows, n)
        if n == 4:  # replayed after a failure
            sink.write_batch(rows, n)
        for key, (at, value) in batch.items():
            if not order or key not in want or at >= want[key][0]:
                want[key] = (at, value)
        assert {r.key: (r.at, r.value) for r in sink.read(spark, SCHEMA).collect()} == want
    assert len(glob.glob(f"{scratch}/sink/_snapshots/*")) == 3


def test_only_later_batches_are_read_and_broken_snapshots_are_not(spark, scratch):
    sink = ChangeLog(f"{scratch}/sink", ["key"], snapshot_every=3)
    for n in range(5):
        sink.write_batch(spark.createDataFrame([("a", 0, n), (f"k{n}", 0, n)], SCHEMA), n)
    os.makedirs(f"{scratch}/sink/_snapshots/4-unfinished")
    assert sink._last_snapshot(spark)[0] == 3
    assert {r.key: r.value for r in sink.read(spark, SCHEMA).collect()} == {"a": 4, **{f"k{n}": n for n in range(5)}}
    plan = sink.read(spark, SCHEMA)._jdf.queryExecution().executedPlan().toString()
    assert "_batch" in plan and ">= 3" in plan
