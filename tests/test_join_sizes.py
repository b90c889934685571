"""Large tables are not taken for small ones: joins between them send neither side to every executor."""

import numpy as np

from shopflow.llm import topk
from shopflow.llm.scratch import Scratch
from shopflow.operators import cdc, orders


def test_facts_are_joined_by_a_shuffle(spark, capsys):
    # made-up changes, far larger than what is sent to all executors
    def facts(table, parse):
        raw = spark.range(2_000_000).selectExpr(
            "id AS seq", f"concat('s.shop.', '{table}') AS topic", "'c' AS op", "id AS ts_ms", "if(id % 2 = 0, null, concat(id, '{}')) AS before",
            """concat('{"id":', id, '}') AS after""")
        return orders.valid_facts(parse(cdc.change_envelopes(raw, "shop", [table])))
    orders.interval_join(facts("order_info", orders.parse_orders), facts("order_detail", orders.parse_details)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_copies_of_queries_are_not_sent_to_all(spark, capsys):
    values = np.random.default_rng(3).integers(-9, 9, (60, 4)).tolist()
    vectors = spark.createDataFrame(list(enumerate(values)), "vec_id long, vector array<long>")
    found = topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), Scratch(spark, "nearest"), k=3, block_rows=16)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert found.count() == 9


def test_facts_without_copies_are_joined_by_a_shuffle(spark, tmp_path):
    # made-up changes; measured after their copies are removed, they are well above what is sent to all executors here
    spark.range(40_000).selectExpr(
        "id AS seq", "concat('s.shop.', if(id % 2 = 0, 'order_info', 'order_detail')) AS topic", "'c' AS op", "id AS ts_ms", "string(null) AS before",
        """concat('{"id":', id, ',"order_id":', id - 1, ',"create_time":"2026-06-01 00:00:00","note":"', repeat(sha2(string(id), 512), 3), '"}') AS after"""
    ).write.parquet(f"{tmp_path}/changes")
    facts = lambda table, parse: orders.valid_facts(parse(cdc.change_envelopes(spark.read.parquet(f"{tmp_path}/changes"), "shop", [table])))
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "1m")
    try:
        joined = orders.interval_join(facts("order_info", orders.parse_orders), facts("order_detail", orders.parse_details))
        assert len(joined.collect()) == 20_000
        plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set(key, before)
    assert "isFinalPlan=true" in plan and "SortMergeJoin" in plan and "Broadcast" not in plan
