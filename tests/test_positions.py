"""Delivered positions: first deliveries are kept once, however late, and a replayed batch sees what it saw."""

import random

from shopflow.sources.versions import Tables
from shopflow.streaming.positions import BLOCK, DELIVERED, undelivered

SCHEMA = "topic string, seq long"


def test_every_position_comes_once_and_few_intervals_are_kept(spark, tmp_path):
    rng, path, seen = random.Random(2), str(tmp_path / "positions"), set()
    late = {("a", BLOCK - 3), ("b", 17)}
    for number in range(4):
        span = [(topic, BLOCK - 200 + 100 * number + i) for topic in "ab" for i in range(100)]
        rows = [r for r in span if r not in late] + rng.sample(sorted(seen), min(len(seen), 30)) + span[5:9]
        rows += sorted(late) if number == 3 else []
        frame = spark.createDataFrame(rows, SCHEMA)
        for _ in range(2):  # the second run stands for a restart after a crash
            found = [tuple(r) for r in undelivered(frame, path, number, ("topic",)).collect()]
            assert sorted(found) == sorted(set(rows) - seen)
        seen |= set(rows)
    held = Tables(spark, path).read(DELIVERED, {"after"}).collect()
    assert sum(r.high - r.low + 1 for r in held) == len(seen) and len(held) == 5
