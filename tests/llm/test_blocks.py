"""What blocks of documents learn about their keys from the whole corpus."""

import numpy as np

from areahealth.llm import blocks


def test_totals_reach_their_blocks_without_moving_again(spark):
    own = {1: [5, 7, 1 << 63], 2: [7, 1 << 63]}
    rows = [tuple(r.values()) for block, keys in own.items() for r in blocks.keyed(block, np.array(keys, dtype=np.uint64), np.arange(1, len(keys) + 1, dtype=np.uint64), 4).to_pylist()]
    sent = spark.createDataFrame(rows, "block long, part int, keys binary, values binary")
    told = blocks.by_block(blocks.add_up(sent, "<u8", "test-totals"), "totals")
    assert "Exchange" not in told._jdf.queryExecution().toString()
    totals = {r.block: np.concatenate([blocks.unpack(p.totals, "<u8") for p in r.totals]).tolist() for r in told.collect()}
    assert totals == {1: [1, 3, 5], 2: [3, 5]}
