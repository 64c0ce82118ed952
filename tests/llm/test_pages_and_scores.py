import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsmith.llm.decontaminate import common_words, find_leaks
from tabsmith.llm.html_text import extract_main_text, main_text
from tabsmith.llm.shard_table import assign_shards, fill_table
from tabsmith.llm.toxicity import fit_positive_unlabelled, fit_toxicity, score_texts
from tabsmith.llm.web_archive import archive_pages, read_captures, url_key

LONG = "A long sentence about the subject of this page, with enough words to stand out. " * 3


def test_article_without_its_surroundings(spark):
    page = f"""<!doctype html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
        <header><h1>Site</h1></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>
        <div class="cookie-notice">We use cookies</div><aside>Side</aside><!-- x -->
        <article><h1>Title &amp; more</h1><p>{LONG}<p>Second&nbsp; <b>bold</b>
        line.</p><div class="ad">Buy</div><form><input>Send</form><p>Short.</p></article>
        <div id=comments><p>{LONG}</p></div><footer>&copy; me</footer>"""
    want = f"Title & more\n{LONG.strip()}\nSecond bold line.\nShort."
    assert main_text(page) == want
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (None, "u", "", None), (1, "u", page, "x"), (4, "u", "<p>a < b", "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [(r["page_id"], r["text"], r["n_chars"]) for r in got] == [
        (1, want, len(want)), (2, "", 0), (None, "", 0), (1, want, len(want)), (4, "a < b", 5)]


def test_article_inside_marked_blocks():
    text = LONG.strip()
    article, want = f"<article><h1>T</h1><p>{LONG}</p></article>", f"T\n{text}"
    for wrapper in ('div style="overflow:hidden"', 'div class="overflow-hidden"', 'div class="has-sidebar"', "form"):
        assert main_text(f"<{wrapper}>{article}<div class=sidebar>Side</div></{wrapper.split()[0]}>") == want
    assert main_text(f"<form><div><h1>T</h1><p>{LONG}</p></div></form>") == want
    section = '<section id="related-work"><h2 id="search-results">Results</h2><p>More.</p></section>'
    assert main_text(article.replace("</article>", section + "</article>")) == f"{want}\nResults\nMore."
    for hidden in ("hidden", 'aria-hidden="true"', 'style="color:red; display: none"'):
        assert main_text(article.replace("</article>", f"<div {hidden}>No</div></article>")) == want
    comments = f"<div id=comments><article><p>{LONG * 3}</p></article></div>"
    assert main_text(article + comments) == want


def test_archives_return_every_page(spark):
    pages = [(k, f"http://www.h{k % 3}.example.com/p?{k}", f"<p>{k // 2} é</p>" if k % 7 else "same", "x") for k in range(60)]
    pages += [(60, None, None, "x"), (61, "http://a.example/", "", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, refers_to string")
    directory, folder = archive_pages(df)
    got = {int(r["page_id"]): r for r in read_captures(directory, folder).collect()}
    first = {}
    for page_id, url, html, _ in pages:
        payload = (html or "").encode()
        response = first.setdefault(payload, page_id)
        row = got.pop(page_id)
        assert (row["url"], row["payload_bytes"]) == (url, len(payload))
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["record_type"] == ("response" if response == page_id else "revisit")
        assert row["refers_to"] == (None if response == page_id else str(response))
        assert row["payload"] is None or bytes(row["payload"]) == payload
    assert not got
    one = read_captures(directory, folder, ["http://h1.example.com/p?4", "http://nowhere.example/"]).collect()
    assert [r["page_id"] for r in one] == ["4"]
    assert read_captures(*archive_pages(df.limit(0))).count() == 0
    assert url_key("https://u@WWW.b.example.org:8080/x?y#z") == "org,example,b:8080)/x?y"


def test_shards_are_even_and_move_little(spark):
    names = [f"s{k}" for k in range(10)]
    table, more = fill_table(names, 1009), fill_table([*names, "new"], 1009)
    assert set(np.bincount(table)) <= {100, 101}
    moved = sum(a != b for a, b in zip(table, more, strict=True) if b != 10)
    assert moved < 0.1 * 1009
    df = spark.range(1000).select(F.expr("nullif(id, 0)").alias("doc_id"), F.lit("x").alias("shard_id"))
    got = assign_shards(df.union(df), names, size=1009)
    assert got.count() == 2000 and got.distinct().count() == 1000
    assert "Python" not in got._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        fill_table(names, 1000)


def test_positive_unlabelled_learning_ranks_hidden_positives():
    rng = np.random.default_rng(0)
    label = rng.random(6000) < 0.2
    x = (rng.random((6000, 5)) < np.where(label[:, None], [0.8, 0.7, 0.3, 0.3, 0.3], [0.02, 0.02, 0.3, 0.3, 0.3])).astype(np.float32)
    weights, bias = fit_positive_unlabelled(x[label][:300], x[2000:], 0.2)
    assert np.mean((x[:2000] @ weights + bias > 0) == label[:2000]) > 0.93


def test_toxic_texts_are_found(spark):
    # Made-up texts; "blarg" and "zonk" play the part of insults.
    rng = random.Random(4)
    rows = []
    for k in range(600):
        words = [rng.choice("abcdefghij") * rng.randint(2, 4) for _ in range(60)]
        if k % 6 == 0:
            words[5], words[30] = "Blarg!", "zonk"
        rows.append((k, " ".join(words), "x"))
    docs = spark.createDataFrame([*rows, (900, None, "x"), (901, "", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, int(k % 6 == 0)) for k in range(300)] + [(301, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in score_texts(docs, fit_toxicity(docs, labels)).collect()}
    assert all((got[k] >= 0.5) == (k % 6 == 0) for k in range(600))
    assert got[900] == got[901] < 0.5
    assert fit_toxicity(docs, labels.limit(0)) is None


def test_leaks_exact_and_paraphrased(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    items = [[word() for _ in range(rng.randint(15, 50))] for _ in range(20)]
    rows, want = [], set()
    for k in range(200):
        words = [word() for _ in range(150)]
        if k % 5 == 0:
            item = list(items[k // 5 % 20])
            if k % 2:
                for at in range(2, len(item), 7):
                    item[at] = word()
            words[40:40] = [w.upper() + "," for w in item]
            want.add((k, k // 5 % 20))
        rows.append((k, " ".join(words), "x"))
    docs = spark.createDataFrame([*rows, (900, None, "x"), (None, rows[0][1], None)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(50, None), (51, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, benchmark).collect()} == want
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert common_words(np.array([1, 2, 3, 4]), np.array([9, 1, 3, 8, 4])).tolist() == [True, False, True, True]


def test_leaks_of_an_item_that_many_documents_hold(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    items = [" ".join(word() for _ in range(30)) for _ in range(3)]
    rows = [(k, " ".join([*(word() for _ in range(60)), *items[:1] * (k % 3 == 0), word()])) for k in range(300)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    leaks = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in leaks} == {(k, 0) for k in range(0, 300, 3)}


def test_leaks_of_items_made_of_common_words(spark):
    rng = random.Random(5)
    common = ["".join(rng.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(400)]
    plain = rng.sample(common, 30)
    marked = rng.sample(common, 30)
    marked[3:24:4] = [f"rare{k}" for k in range(6)]
    reworded = [w if w in common else "other" for w in marked]
    held = {7: (plain, 0), 8: (marked, 1), 9: (reworded, 1)}
    rows = []
    for k in range(300):
        words = rng.choices(common, k=200)
        words[50:50] = held[k][0] if k in held else []
        rows.append((k, " ".join(words)))
    benchmark = spark.createDataFrame([(0, " ".join(plain)), (1, " ".join(marked))], "item_id long, text string")
    leaks = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in leaks} == {(k, item) for k, (_, item) in held.items()}
