"""Lexical search, phrases and web archives against plain versions, over small rows with odd ones among them."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopflow.llm import collocations, lexical, queries, warc
from shopflow.llm.ranking import first_rows
from shopflow.llm.scratch import Scratch

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def best_documents(docs, items, k=10):
    """(item, rank, id, score) by going over all documents for every item."""
    counted = [(i, Counter(WORD.findall(lower(text)))) for i, text in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    size, total = len(counted), sum(n for *_, n in counted)
    held, out = Counter(t for _, c, _ in counted for t in c), []
    for item, terms in items.items():
        found = []
        for i, c, n in counted:
            m = 10 + (90 * n * size) // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * held[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
                        for t in terms if t in c)
            if score > 0:
                found.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(found, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdé", k=rng.randint(1, 5))) for _ in range(300)]
    draw = lambda n: " ".join(vocabulary[min(299, int(rng.paretovariate(0.7)) - 1)] for _ in range(n))
    made = [draw(rng.randint(1, 80)) for _ in range(700)] + [draw(50_000)]
    return made + made[:30] + [None, "", " \n", "?!", "Only", "ONLY once", "a\x00b"]


def test_search_equals_going_over_all_documents(spark, texts):
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(5, texts[5], "x", 1), (None, texts[9], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, query string, score int").repartition(3)
    asked = [(1, texts[0]), (2, texts[700][:3000]), (3, None), (4, "never-seen-words"), (5, "only"), (5, texts[3]), (None, texts[4])]
    items = defaultdict(set)
    for item, text in asked:
        items[item] |= set(WORD.findall(lower(text)))
    items = {item: terms for item, terms in items.items() if terms}
    want = best_documents([row[:2] for row in rows], items)
    frame = spark.createDataFrame(asked, "item_id int, text string")
    for settings in ({}, {"queries_at_once": 2, "block_docs": 100}):
        found = lexical.rank_documents(docs, frame, Scratch(spark, "test"), **settings)
        assert sorted(map(tuple, found.collect()), key=str) == want
    empty = docs.where("false")
    assert lexical.rank_documents(empty, frame, Scratch(spark, "test")).count() == 0
    assert lexical.rank_documents(docs, frame.where("false"), Scratch(spark, "test")).count() == 0


def phrases(rows, least, most):
    """The phrases of each language by counting every run of one to five words."""
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    found[lang][tuple(words[i:i + size])] += 1
    out = []
    for lang, count in found.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= count[p[i:j]]}
        scored = []
        for p in often.keys() - inside:
            score, cut = min((1000 * often[p] * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -often[p], " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        out += [(lang, rank, x[2].decode(), -x[1], x[3], x[4], total[lang], -x[0]) for rank, x in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def test_phrases_equal_counting_every_run(spark, texts):
    rng = random.Random(4)
    rows = [(rng.choice(["en", "fr", None]), text and text.replace(" a ", rng.choice([". ", "\t", "\r\n", " , "]))) for text in texts]
    rows += [("en", "one Fixed phrase, of words"), ("en", "one fixed phrase of words")] * 6 + [("de", None), ("de", "a\x00b c! a\x00b c")] * 4
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, phrase string").repartition(4)
    for least, most in ((5, 2000), (8, 7)):
        found = collocations.collocations(docs, Scratch(spark, "test"), least=least, most=most)
        want = phrases(rows, least, most)
        assert sorted(map(tuple, found.collect())) == want and len(want) > 10
    assert collocations.collocations(docs.where("false"), Scratch(spark, "test")).count() == 0


def test_first_rows_equal_a_plain_ranking(spark):
    rows = spark.range(3000).select((F.col("id") % 3).alias("g"), F.pmod(F.xxhash64("id"), F.lit(500)).alias("v"), "id")
    order = [F.desc("v"), F.asc("id")]
    found = [first_rows(rows, "g", order, 20, size).orderBy("g", "place").collect() for size in (1, 2_000_000)]
    assert found[0] == found[1] and len(found[0]) == 60


PAGES = "page_id long, url string, html string, size int, digest string"


def test_archives_give_back_every_page(spark, tmp_path):
    # invented payloads: line breaks at odd places, text that looks like a record, repeats and odd urls
    long = ["x\r\n\r\ny" * 300, "\r\n" * 900 + "z", "WARC/1.1\r\nContent-Length: 5\r\n\r\nHello\r\n\r\n" * 40, "é" * 500, "a" * 999, "b" * 1_200_000 + "\r\n"]
    rows = [(10 * i + j, f"http://h/{i}/{j}", text) for i, text in enumerate(long) for j in range(4)]
    rows += [(100, None, None), (101, "http://h/ a\nb", ""), (102, "", "\r\n"), (None, "http://h/n", long[0]), (None, None, "n" * 1000), (None, None, "n" * 1000)]
    rows += [rows[3], rows[0]]
    pages = spark.createDataFrame([(*row, 1, "x") for row in rows], PAGES).repartition(3)
    warc.write_archive(pages, str(tmp_path / "archive"), Scratch(spark, "test"))
    records = warc.read_archive(spark, str(tmp_path / "archive"))
    largest = {}
    for i, _, html in rows:
        if i is not None and len((html or "").encode()) >= 1000:
            largest[html] = max(i, largest.get(html, i))
    want = []
    for i, url, html in rows:
        html, top = html or "", largest.get(html)
        revisit = top is not None and top != i
        shown = url and url.replace(" ", "%20").replace("\n", "%0A")
        want.append((None if i is None else str(i), shown, html.encode(), hashlib.sha1(html.encode()).hexdigest(),
                     "revisit" if revisit else "response", str(top) if revisit else None))
    whole = warc.resolve_revisits(records, "payload").select("page_id", "url", "payload", "digest", "type", "original").collect()
    assert sorted(((r[0], r[1], bytes(r[2]), *r[3:]) for r in whole), key=str) == sorted(want, key=str)
    assert records.where("type = 'revisit' AND payload IS NOT NULL").count() == 0
    warc.write_archive(pages.where("false"), str(tmp_path / "empty"), Scratch(spark, "test"))
    assert warc.read_archive(spark, str(tmp_path / "empty")).count() == 0


def test_a_cut_archive_is_refused(spark, tmp_path):
    import gzip
    # made up: a record that states more bytes than follow
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 50\r\n\r\nshort\r\n\r\n"))
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_folder_queries_on_odd_tables(spark, odd_dir):
    read = lambda name: spark.read.parquet(f"{odd_dir}/{name}.parquet")
    docs = read("documents").select("doc_id", "text", "lang").collect()
    items = {r.item_id: set(WORD.findall(lower(r.text))) for r in read("benchmark").collect()}
    assert sorted(map(tuple, queries.benchmark_neighbours(spark, odd_dir).collect()), key=str) == best_documents([r[:2] for r in docs], items)
    assert sorted(map(tuple, queries.common_phrases(spark, odd_dir).collect())) == phrases([(r.lang, r.text) for r in docs], 100, 2000)
    pages = read("pages").collect()
    found = {r.page_id: r for r in queries.archived_pages(spark, odd_dir).collect()}
    assert len(found) == len(pages)
    for page in pages:
        html = (page.html or "").encode()
        assert (found[page.page_id].payload_bytes, found[page.page_id].payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
