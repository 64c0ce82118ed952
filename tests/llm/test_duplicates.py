import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabsmith.llm import repeated_text
from tabsmith.llm.components import connected_components
from tabsmith.llm.repeated_text import find_anchors, longest_previous_factors, remove_repeats, suffix_order
from tabsmith.llm.similar_sets import _differing_bits, _long_sketch, _sketch, similar_classes
from tabsmith.llm.text_arrays import RangeHash, text_slices

SCHEMA = "doc_id long, text string, kept string, component_id string"


def made_up_texts(seed, n=60):
    """Invented texts: shared passages, edited copies, exact copies, periodic and very short ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    passages = [" ".join(word() for _ in range(rng.choice([20, 60]))) for _ in range(4)]
    texts = []
    for k in range(n):
        words = [word() for _ in range(rng.choice([3, 12, 40, 150]))]
        if k % 3 == 0:
            words[len(words) // 2:len(words) // 2] = passages[k % 4].split()
        if k % 4 == 1 and texts:
            words = texts[rng.randrange(len(texts))].split(" ")
            words[rng.randrange(len(words))] = "edit"
        texts.append(" ".join(words))
    return [*texts, texts[0], texts[0], "", "a", "A", "ha " * 300, "ha " * 200, passages[1].upper()]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("together", [1000, 2])
def test_repeats_like_a_plain_search(spark, monkeypatch, keep_first, together):
    monkeypatch.setattr(repeated_text, "SORTED_TOGETHER", together)
    texts, length = made_up_texts(5), 60
    rows = [(k, t, "x", "x") for k, t in enumerate(texts)] + [(900, None, "x", None), (None, texts[0], None, "x")]
    got = {r["doc_id"]: bytes(r["kept"]) for r in
           remove_repeats(spark.createDataFrame(rows, SCHEMA), length, keep_first, other_cols=("component_id",)).collect()}
    data = [t.encode() for t in texts]
    often = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    before = set()
    for k, d in enumerate(data):
        gone = set()
        for i in range(len(d) - length + 1):
            string = d[i:i + length]
            if (string in before) if keep_first else often[string] > 1:
                gone |= set(range(i, i + length))
            before.add(string)
        assert got[k] == bytes(b for i, b in enumerate(d) if i not in gone)
    assert got[900] == b"" and got[None] == data[0]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_previous_factors_like_a_plain_search():
    rng = random.Random(4)
    data = "".join(rng.choice(["ab", "a", "abcab" * 4, "c"]) for _ in range(120)).encode()
    length, starts = 20, np.arange(0, len(data) - 20)
    order, shared = suffix_order(np.frombuffer(data, dtype=np.uint8), starts, length)
    assert [data[i:i + length] for i in order] == sorted(data[i:i + length] for i in starts)
    steps = np.array([0, 8, 16, length])  # lengths are known to the last doubling
    for i, factor in zip(order, longest_previous_factors(order, shared), strict=True):
        longest = max((len(os.path.commonprefix([data[i:i + length], data[j:j + length]])) for j in range(i)), default=0)
        assert factor == steps[steps <= longest][-1]


def plain_classes(texts, percent=80):
    sets, parent = [], list(range(len(texts)))
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {k: (len(s), root(k)) for k, s in enumerate(sets)}


def test_classes_like_all_pairs(spark):
    texts = made_up_texts(8, 80)
    rng = random.Random(2)
    base = [f"w{k}" for k in range(60)]
    for _ in range(25):  # near copies at many distances, chains included
        base = list(base)
        base[rng.randrange(60)] = f"n{rng.random()}"
        texts.append(" ".join(base))
    rows = [(k, t, "x", "x") for k, t in enumerate(texts)] + [(900, None, "x", None)]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.pop(900) == (0, 900)
    assert got == plain_classes(texts)
    assert similar_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 30)] + [(100, k) for k in range(101, 130)] + [(5, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 10 for k in range(10, 31)} | {k: 100 for k in range(100, 130)}


def test_sketches_never_differ_in_more_bits_than_sets_in_members():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**64, 6000, dtype=np.uint64)
    for size in (0, 1, 40, 1500, 5000):
        for changed in (0, 1, 9, 400):
            a = pool[:size]
            b = np.concatenate((a[min(changed, size):], pool[size:size + changed]))
            differing = sum(int(x).bit_count() for x in (_sketch(a) ^ _sketch(b)).view(np.uint64))
            assert differing <= len(np.setxor1d(a, b))
            assert changed not in (1, 9) or differing > 0


def test_long_sketches_tell_long_sets_apart():
    rng = np.random.default_rng(4)
    pool = rng.integers(0, 2**64, 90_000, dtype=np.uint64)
    for size, other in ((0, 3), (5, 5), (1500, 1300), (9000, 8000), (40_000, 33_000)):
        for common in (0, other // 2, other):
            a, b = pool[:size], np.concatenate((pool[:min(common, size)], pool[size:size + other - common]))
            differing, apart = len(np.setxor1d(a, b)), _differing_bits(_long_sketch(a), _long_sketch(b))
            assert apart <= differing
            if size > 1000 and common <= other // 2:  # far from 80% alike
                assert 180 * apart > 20 * (len(a) + len(b))


def test_long_documents_that_share_passages_are_no_copies(spark):
    rng = random.Random(6)
    passages = [" ".join(f"p{k}x{j}" for j in range(70)) for k in range(6)]
    texts = []
    for k in range(50):  # 2,500 words each, of which two passages also stand in others
        words = [f"d{k}w{rng.randrange(10**6)}" for _ in range(2500)]
        for p in rng.sample(passages, 2):
            words[rng.randrange(2500):0] = p.split()
        texts.append(" ".join(words))
    texts += [texts[7].replace("d7w1", "edited"), texts[7] + " end", " ".join(texts[9].split()[:2300])]
    rows = [(k, t, "x", "x") for k, t in enumerate(texts)] + [(7, texts[7], "x", "x")]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain_classes(texts)
    assert got[52][1] == 9 and got[51][1] == 7


def test_hashing_a_batch_holds_little_at_a_time():
    texts = pa.array(["ab cd" * 200] * 4000)  # 4 MB
    tracemalloc.start()
    try:
        for piece in text_slices(texts):
            find_anchors(RangeHash(piece.data).windows(40), piece.bounds, 200)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 48 << 20
