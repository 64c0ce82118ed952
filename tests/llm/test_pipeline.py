import random

import pytest

import corpus_pipeline as stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_words(rng, n):
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(n)]


def documents(spark, texts):
    """A table of documents from a dictionary of texts by id."""
    return spark.createDataFrame([(k, t, None if k % 2 else "en", "made up", len(t or "")) for k, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folder with made-up benchmark items and quality labels: odd ids are good, even ones full of symbols."""
    folder, rng = tmp_path_factory.mktemp("corpus"), random.Random(1)
    items = [(k, " ".join(made_up_words(rng, 30))) for k in range(3)] + [(8, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), items


def kept(docs):
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_quality_keeps_good_prose_alone(spark, tables):
    rng = random.Random(2)
    texts = {k: (" " if k % 2 else "### ").join(made_up_words(rng, rng.randint(80, 200))) for k in range(120)}
    odd = {900: None, 901: "", 902: "too short", 903: "word " * 300}
    assert kept(stages.quality(spark, documents(spark, texts | odd), tables[0])) == {k: t for k, t in texts.items() if k % 2}


def test_one_of_each_group_of_near_copies_stays(spark, tables):
    rng = random.Random(3)
    words = made_up_words(rng, 200)
    texts = {7: " ".join(words), 3: " ".join([*words[:-1], "changed"]), 5: " ".join(words), 9: " ".join(made_up_words(rng, 200)),
             10: "", 11: "", 12: None}
    assert kept(stages.near_copies(spark, documents(spark, texts), tables[0])) == {k: texts[k] for k in (3, 9, 10, 11, 12)}


def test_later_copies_of_a_passage_go(spark, tables):
    rng = random.Random(4)
    passage = "é" + " ".join(made_up_words(rng, 60)) + "é"
    before, after, other = (" ".join(made_up_words(rng, 40)) for _ in range(3))
    texts = {1: f"{before}|{passage}|{after}", 2: f"{other}<{passage}>", 3: passage, 4: "", 5: None}
    got = kept(stages.repeated_passages(spark, documents(spark, texts), tables[0]))
    assert got == {1: texts[1], 2: f"{other}<>", 4: "", 5: ""}


def test_documents_with_benchmark_items_go(spark, tables):
    rng = random.Random(5)
    folder, items = tables
    texts = {k: " ".join(made_up_words(rng, 100)) for k in range(20)} | {30: None, 31: ""}
    leaking = {40 + k: f"{texts[k]} {item} {texts[k + 1]}" for k, item in items if item}
    assert kept(stages.benchmark_passages(spark, documents(spark, texts | leaking), folder)) == texts


def test_packed_documents_fit_their_sequences(spark, tables):
    rng = random.Random(6)
    texts = {k: " ".join(made_up_words(rng, rng.choice([5, 300, 3000]))) for k in range(30)} | {40: None, 41: ""}
    rows = stages.packing(spark, documents(spark, texts), tables[0]).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 4096


def test_every_stage_takes_an_empty_table(spark, tables):
    for _, stage in stages.STAGES:
        assert stage(spark, documents(spark, {1: "x"}).limit(0), tables[0]).count() == 0
