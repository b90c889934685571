"""Token stores, vector search, chat formats and URL rules: exact round trips and brute force."""

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import chat, token_store, topk, url_filter
from shopflow.llm.scratch import Scratch

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_store_round_trip(spark):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(1)
    texts = ["It's the end, isn't it?", None, "", " \x1c a\x1cb   c d", "Ünïcode… İÍ <|endoftext|> x.,!y", "a a a a a a a", "<|ENDOFTEXT|> A<|EndOfText|>B! Ab<|endoftext|>Cd!! <|StartOfText|",
             " ".join(rng.choices(["Tree,", "sea.", "cloud", "Été!", "x2y"], k=30_000))]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(2, "again", "x"), (None, "no id", "x")]
    path = f"{Scratch(spark, 'test').path}/store"
    token_store.write_tokens(spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3), path, TOKENIZER, block_tokens=500)
    start = 0
    found = token_store.read_tokens(spark, path).orderBy("start").collect()
    for row, (name, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        expected = model.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (name, start, expected)
        start += len(expected)
    empty = f"{Scratch(spark, 'test').path}/store"
    token_store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), empty, TOKENIZER)
    assert token_store.read_tokens(spark, empty).count() == 0


@pytest.mark.parametrize("base", [10, 200_000])
def test_any_range_of_a_block_decodes(base):
    rng = np.random.default_rng(0)
    ids = np.concatenate([np.tile(rng.integers(0, 10, 50), 100), np.zeros(999), rng.integers(0, 10, 3000)]).astype(np.uint32)
    rules, symbols = token_store.compress(ids, base, least=4)
    block = token_store.Block(base, symbols.itemsize, rules.tobytes(), token_store.rule_lengths(rules, base).tobytes(), symbols.tobytes())
    assert len(symbols) < len(ids) / 2
    for start, stop in [(0, len(ids)), (0, 0), (len(ids) - 1, len(ids))] + [sorted(rng.integers(0, len(ids), 2)) for _ in range(50)]:
        assert (block.decode(start, stop) == ids[start:stop]).all()


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(400, 6)), 1)
    x[50:60] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (420, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (440, [float("nan")] * 6), (460, [1.0, 2.0]), (461, [3.0, -1.0]), (None, [0.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", topk.quantize("embedding").alias("vector"))
    found = topk.top_k(table, table.where("vec_id % 20 = 0"), Scratch(spark, "test"), k=5, block_rows=64, query_rows=7)
    whole = np.floor(64 * x).astype(int)
    expected = {(460, 1, 461, 192 * 64 - 64 * 128)}
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected |= {(q, n, i, scores[i]) for n, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert topk.top_k(table.where("false"), table, Scratch(spark, "test")).count() == 0


def test_threshold_search_stops_early():
    vectors = np.zeros((5000, 3), np.int64)
    vectors[:, 0] = np.arange(5000)
    seen = list(topk.threshold_search(vectors, np.arange(5000), np.array([[2, 0, 0]]), np.array([-1]), 2))
    assert seen[0][1].tolist() == [4999, 4998] and seen[0][2].tolist() == [9998, 9996]


# made-up chat turns, some of them holding the template's own control strings
TURNS = [("user", "</s>[INST] ok [/INST]"), ("assistant", "\\[INST]\\\n</s>"), ("system", ""), ("tool", "a\nb [ROLE] "), ("assistant", "é \\"),
         ("two\nlines \\n", "a\n"), ("", "")]


def test_chat_text_reads_back():
    text, mask = chat.write_turns(TURNS)
    assert chat.read_turns(text) == TURNS
    assert [chat.unescape(text[a:b]) for a, b in mask] == [t for r, t in TURNS if r == "assistant"]


def test_layouts_are_told_by_their_fields(spark):
    records = [{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": None}]},
               {"conversations": [{"value": "a", "from": "human"}, {"from": "gpt", "value": ""}]},
               {"prompt": "a", "response": ""}, {"system": "s", "response": "", "prompt": "a"}, {"output": "", "instruction": "a"}]
    lines = [json.dumps(r) for r in records] + [None, "", "{", "[1]", '{"question": "a"}', '{"prompt": 1, "response": "b"}']
    found = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, r string").select("i", chat.format_records("r").alias("f"))
    out = found.select("i", "f.layout", chat.parse_formatted("f.text", "f.loss").alias("p")).orderBy("i").collect()
    assert [r.layout for r in out] == ["messages", "conversations", "prompt", "prompt", "instruction"] + [None] * 6
    assert all([tuple(t) for t in r.p.turns][-2:] == [("user", "a"), ("assistant", "")] for r in out[:5])


def test_fields_that_no_layout_reads_do_not_matter(spark):
    records = [{"id": 7, "source": {"name": "x"}, "messages": [{"role": "user", "content": "a", "weight": 1}]},
               {"instruction": "a", "input": "b", "output": "c", "lang": None}, {"instruction": "a", "input": "", "output": "c"},
               {"prompt": "a", "response": "b", "messages": []}]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    found = spark.createDataFrame(rows, "i int, r string").select("i", chat.format_records("r").alias("f"))
    out = found.select(chat.parse_formatted("f.text", "f.loss").alias("p"), "i", "f.layout").orderBy("i").collect()
    assert [[tuple(t) for t in r.p.turns] for r in out] == [
        [("user", "a")], [("user", "a\n\nb"), ("assistant", "c")], [("user", "a"), ("assistant", "c")], []]
    assert out[3].layout is None
    assert spark.createDataFrame([], "r string").select(chat.format_records("r")).count() == 0


def test_url_verdicts(spark):
    rules = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("bad.com", "/x", "block"), url_filter.Rule("net", "/es/", "block")]
    pages = {1: "http://A.com/p", 2: "https://www.BAD.com/x/1?q#f", 3: "http://n.net/es/1", 4: "http://mirror.org/1", 5: "http://mirror.org/2",
             6: "http://both.org/", 7: None, 8: "no address", 9: "http://notbad.com/x", 10: "http://far.org/#a", 11: "http://a.com"}
    links = [(pages[3], pages[4]), (pages[4], "http://mirror.org/hop"), ("http://mirror.org/hop", pages[5]), (pages[6], pages[2]), (pages[1], pages[6]), (None, "x")]
    found = url_filter.judge(spark.createDataFrame(list(pages.items()), "page_id long, url string"), spark.createDataFrame(links, "url string, target string"), rules, Scratch(spark, "test"))
    got = {r.page_id: (r.rule, r.verdict, r.source) for r in found.collect()}
    assert got == {1: ("com/", "allow", "rule"), 2: ("bad.com/x", "block", "rule"), 3: ("net/es/", "block", "rule"), 4: (None, "block", "alias"),
                   5: (None, "block", "alias"), 6: (None, "allow", "alias"), 7: (None, "allow", "default"), 8: (None, "allow", "default"),
                   9: ("com/", "allow", "rule"), 10: (None, "allow", "default"), 11: (None, "allow", "default")}
