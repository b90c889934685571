"""Operations on documents against brute-force versions, over small rows with odd ones among them."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import decontamination, language, mixing, near_dup, quality, secret_scan
from shopflow.llm.components import components
from shopflow.llm.samples import sampled_texts
from shopflow.llm.scratch import Scratch

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, source string, row long, size int, hits string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdéö", k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, repeated rows, nulls, blanks and one very long text."""
    rng = random.Random(5)
    base = [sentence(rng, rng.randint(1, 150)) for _ in range(40)]
    near = [" ".join(t.split()[:-1] + ["changed"]) for t in base]
    texts = base + near + base[:5] + [None, "", " \n ", "?!", "one", "One.", sentence(rng, 60_000)]
    made = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, 2, "x") for i, t in enumerate(texts)]
    return made + made[:2] + [(None, base[3], None, 1, 2, "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_components_equal_reachability(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)]
    links += [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(80)] + [(7, 7), (None, 3)]
    root = {n: n for link in links for n in link if n is not None}
    for _ in root:
        for a, b in links:
            if a is not None:
                root[a] = root[b] = min(root[a], root[b])
    expected = {n: r for n, r in root.items() if any(n in link and link[0] != link[1] for link in links if link[0] is not None)}
    found = components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test"))
    assert dict(map(tuple, found.collect())) == expected
    assert components(spark.createDataFrame([], "a long, b long"), Scratch(spark, "test")).count() == 0


def test_near_duplicates_equal_all_pairs(spark, docs, rows, empty):
    found = near_dup.near_duplicates(docs, Scratch(spark, "test")).orderBy("row").collect()
    assert len(found) == len(rows)
    by_text = {}
    for got in found:
        by_text.setdefault(got.row, got)
    order = [r for r in docs.withColumn("n", F.monotonically_increasing_id()).orderBy("n").collect()]
    shingles = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(r.text)) else set() for r in order]
    root = list(range(len(order)))
    for _ in range(3):
        for i, a in enumerate(shingles):
            for j, b in enumerate(shingles[:i]):
                if a and len(a & b) >= 0.8 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    classes = {}
    for place, got in zip(root, found):
        classes.setdefault(place, set()).add((got.class_id, ))
    assert all(len(c) == 1 for c in classes.values())
    assert sum(got.first for got in found) == len(classes)
    assert near_dup.near_duplicates(empty, Scratch(spark, "test")).count() == 0


def test_near_duplicates_among_texts_with_a_long_common_passage(spark):
    # invented texts: all share 170 words (similarity 0.72), and 100 pairs share 14 words more (0.83)
    passage = " ".join(f"common{i}" for i in range(170))
    own = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    texts = [(i, f"{passage} {own(f'pair{i // 2}', 14)} {own(f'text{i}', 18)}") for i in range(200)]
    texts += [(i, f"{passage} {own(f'text{i}', 32)}") for i in range(200, 1000)]
    found = near_dup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), Scratch(spark, "test"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i // 2 * 2 if i < 200 else i for i, _ in texts}


def test_near_duplicates_that_repeat_a_line_unequally(spark):
    # invented texts: both of a pair have the same distinct shingles, one of them repeats a line far more often
    line = "again and again this line "
    texts = [(i, " ".join(f"w{i // 2}x{k}" for k in range(300)) + " " + line * (10 if i % 2 else 1000)) for i in range(40)]
    found = near_dup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), Scratch(spark, "test"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i // 2 * 2 for i in range(40)}


def test_signatures_estimate_probability_jaccard():
    elements, weights = np.arange(40, dtype=np.uint64), np.ones(40)
    owner = np.repeat([0, 1], 30)
    members = np.concatenate([elements[:30], elements[10:]])
    kept = near_dup.prob_minhash(owner, members, np.ones(60), 2, 4000)
    assert abs((kept[0] == kept[1]).mean() - 20 / 40) < 0.04
    heavier = near_dup.prob_minhash(np.repeat([0, 1], 2), np.array([1, 2, 1, 2], np.uint64), np.array([1.0, 1, 3, 1]), 2, 4000)
    # each element counts 1 / sum(max(a_i / a_j, b_i / b_j)): 1 / (1 + 1) and 1 / (3 + 1)
    assert abs((heavier[0] == heavier[1]).mean() - 0.75) < 0.04


@pytest.mark.parametrize("slice_chars", [2_000_000, 200])
def test_passages_equal_comparison_of_all_windows(spark, docs, rows, empty, slice_chars):
    rng = random.Random(9)
    items = [(i, " ".join(words(rows[i][1])[:n])) for i, n in ((1, 13), (2, 40), (3, 9), (6, 1), (7, 20))]
    items += [(50, None), (51, "..."), (52, sentence(rng, 30)), (53, items[1][1]), items[0]]
    bench = spark.createDataFrame(items, "item_id long, text string")
    find = lambda table: decontamination.find_passages(table, bench, Scratch(spark, "test"), into="found", slice_chars=slice_chars)
    windows = {}
    for name, text in items:
        w = words(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(name))
    hits = F.col("found")
    for got in find(docs).select("text", hits.alias("f"), decontamination.words_hit(hits).alias("n"), decontamination.contaminated(hits).alias("bad")).collect():
        w, hit, names = words(got.text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    names |= found
        assert (got.f.words, got.n, set(got.f["items"])) == (len(w), len(hit), names)
        assert got.bad == (bool(hit) and 20 * len(hit) >= len(w))
    assert find(empty).count() == 0


def test_mix_meets_targets(spark, docs, rows, empty):
    plan = mixing.mix_sources(docs, Scratch(spark, "test"), block_words=32, shard_slots=16)
    taken = mixing.words_taken(plan).collect()
    assert len(taken) == len(rows) and all(r.taken <= 3 * r.size for r in taken)
    by_source = {}
    for r in taken:
        by_source.setdefault(r.source, []).append(r)
    for group in by_source.values():
        assert sum(r.size for r in group) == group[0].source_size
        assert abs(sum(r.taken for r in group) - group[0].target) <= 1
    mixed = mixing.mixed_documents(docs, plan)
    assert mixed.columns == docs.columns
    words_of = lambda t: Counter(re.findall(mixing.WORD, t or ""))
    out = mixed.groupBy("source").agg(F.sum(mixing.word_count("text")).alias("n")).collect()
    assert {r.source: r.n for r in out} == {s: sum(r.taken for r in g) for s, g in by_source.items() if sum(r.taken for r in g)}
    whole = {r[0]: words_of(r[1]) for r in rows}
    assert all(not words_of(r.text) - whole[r.doc_id] for r in mixed.collect())
    assert mixing.words_taken(mixing.mix_sources(empty, Scratch(spark, "test"))).count() == 0


def test_slots_are_permuted_at_random(spark):
    places = lambda n, seed=3: [r[0] for r in spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(seed))).collect()]
    for n in (1, 2, 3, 5, 17, 256, 1000, 30011):
        assert sorted(places(n)) == list(range(n))
    assert places(1000) != places(1000, 4)
    # a source with a third of all slots: its counts per shard of 1,000 vary as in random draws
    for seed in range(3):
        counts = Counter(place // 1000 for place in places(150000, seed)[20000:70000])
        spread = (sum((counts[shard] - 1000 / 3) ** 2 for shard in range(150)) / 150) ** 0.5
        assert 11 < spread < 19  # 14.9 expected


def test_samples_do_not_depend_on_the_parts(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), (F.col("id") % 2).alias("label"))
    sample = lambda parts: sampled_texts(docs, docs, 40, 100, parts=parts)
    assert len(sample(1)) == 80 and sample(1) == sample(7) == sample(256)


def test_source_targets_share_the_excess_by_weight(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 10), (None, 89), ("d", 0)], "source string, size long")
    # weights a 1, b 2, c 3, d 1, null 2: b, c and d stop at 3, 30 and 0; a and null share 167 as 1 to 2
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 167 / 3, "b": 3, "c": 30, "d": 0, None: 334 / 3})


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    texts = [(i, sentence(rng, 80) if i % 2 else " ".join(w.upper() + "!!" for w in sentence(rng, 60).split()), i % 2) for i in range(400)]
    table = spark.createDataFrame(texts + [(-1, None, 1), (None, "x", 0)], "doc_id long, text string, label int")
    model = quality.train(table.where("doc_id < 200"), table.where("doc_id < 200").select("doc_id", "label"))
    scores = table.select("doc_id", "label", quality.score("text", model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    assert np.mean([(r.s >= 0.5) == r.label for r in scores if (r.doc_id or 0) >= 200]) > 0.97
    untrained = quality.train(table, table.where("false").select("doc_id", "label"))
    assert untrained.scores([None, "", "text"]).tolist() == [0.5] * 3


def test_languages_of_held_out_texts(spark, empty):
    rng = random.Random(4)
    letters = {"xa": "aeilmnort", "xb": "aeilmnoru", "ya": "bdfgkpswz", "yb": "bdfgkpswy"}
    make = lambda name, n: " ".join("".join(rng.choices(letters[name], k=5)) for _ in range(n))
    rows = [(i, make(name, 60), name) for i, name in enumerate(list(letters) * 60)]
    table = spark.createDataFrame(rows + [(900, None, "xa"), (901, "12 !?", None), (902, "", "ya")], "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 120"))
    assert sorted(model.families) == [("xa", "xb"), ("ya", "yb")]
    found = table.select("doc_id", "lang", language.identify("text", model).alias("f")).collect()
    assert np.mean([r.f.lang == r.lang for r in found if 120 <= r.doc_id < 900]) > 0.95
    assert {(r.f.lang, r.f.score) for r in found if r.doc_id >= 900} == {("und", 0.0)}
    unknown = language.train(empty.withColumn("lang", F.lit(None).cast("string")))
    assert table.select(language.identify("text", unknown).alias("f")).where("f.lang <> 'und'").count() == 0


# the credentials below are made up for the test
SECRETS = ['password: "abcd1234x"', "API-KEY=zzz", "apikey=ABCDEFGH.1", "Token = 12345678", "secret:short", "AKIA" + "B" * 12,
           "AKIAB", "f" * 31, "0f" * 20, "x ghp_" + "a1" * 20, "-----BEGIN RSA PRIVATE KEY-----", "pass word=abcdefgh1", None, "", "é" * 9 + "token=abcdefgh"]


def test_secrets_equal_scanning_every_text(spark):
    rng = random.Random(2)
    texts = SECRETS + [" ".join(x or "" for x in rng.sample(SECRETS, 5)) for _ in range(30)]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", secret_scan.find_secrets("text").alias("s")).collect()
    for row in found:
        expected = sorted((m.start(), n, m.end()) for n, rule in enumerate(secret_scan.BASE_RULES + secret_scan.MORE_RULES)
                          for m in re.finditer(rule.pattern, row.text or "", rule.flags) if len(m[rule.group]) >= rule.least)
        kinds = [rule.kind for rule in secret_scan.BASE_RULES + secret_scan.MORE_RULES]
        assert [(s.start, kinds.index(s.kind), s.stop) for s in row.s] == expected
    assert sum(len(row.s) for row in found) > 30


def test_trigram_queries():
    assign, access, hexadecimal = map(secret_scan.trigram_query, secret_scan.BASE_RULES)
    assert frozenset({"tok", "oke", "ken"}) in assign[0] and frozenset({"api", "pik", "ike", "key"}) in assign[0]
    assert access == [[frozenset({"aki", "kia"})]]
    assert hexadecimal == []
