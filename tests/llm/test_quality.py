import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsmith.llm.quality import (
    COUNTS,
    FEATURES,
    MONOTONIC,
    features,
    fit_quality_trees,
    fit_trees,
    judge_quality,
    slice_statistics,
)
from tabsmith.llm.text_arrays import text_slices


def plain_counts(text):
    """The first five statistics, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered |= {i, i + 1, i + 2}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="ab é#\n\t|", max_size=40), max_size=6), st.sampled_from([1, 20, 1000]))
def test_counts_equal_a_plain_count(texts, most):
    got = [row[:5].tolist() for piece in text_slices(pa.array(texts, pa.string()), most) for row in slice_statistics(piece)]
    assert got == [plain_counts(t) for t in texts]


def test_trees_learn_and_keep_the_constraints():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 3))
    y = ((x[:, 0] < 0.5) & (x[:, 1] > 0.2)).astype(float)
    model = fit_trees(x, y, np.array([-1, 0, 0]))
    held_out = rng.random((2000, 3))
    truth = (held_out[:, 0] < 0.5) & (held_out[:, 1] > 0.2)
    assert np.mean((model.score(held_out) > 0.5) == truth) > 0.97
    line = np.tile(held_out[:50, None], (1, 40, 1))
    line[:, :, 0] = np.linspace(0, 1, 40)
    assert (np.diff(model.score(line.reshape(-1, 3)).reshape(50, 40), axis=1) <= 1e-12).all()


def test_judgement_with_odd_rows(spark):
    # Made-up texts: clean prose of varied length, and the same with symbols attached.
    rng = np.random.default_rng(1)
    clean = [" ".join(rng.choice(list("abcdefghijkl"), (n, 4)).view("<U4").ravel()) for n in rng.integers(80, 200, 120)]
    rows = [(i, t if i % 2 else t.replace(" ", "### "), "x") for i, t in enumerate(clean)]
    odd = [(900, None, None), (901, "", "x"), (902, "word " * 500, "x"), (None, clean[0], "x"), (1, clean[1], "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(3, None)], "doc_id long, quality int")
    got = judge_quality(docs, labels).collect()
    assert len(got) == len(rows) + len(odd)
    kept = {r["doc_id"]: r["kept"] for r in got}
    assert all(kept[i] == bool(i % 2) for i in range(120))
    assert not (kept[900] or kept[901] or kept[902])
    none = judge_quality(docs.limit(0), labels.limit(0))
    assert none.count() == 0
    assert set(COUNTS) < set(none.columns)
    assert set(MONOTONIC) < set(FEATURES)


def test_fit_on_a_bounded_sample(spark):
    """Rows made up for the test: long texts are good, and only some of them may be fitted on."""
    rows = [(k, *([10 + 200 * (k % 2)] * len(COUNTS)), k % 2) for k in range(2000)]
    table = spark.createDataFrame(rows, ["doc_id", *COUNTS, "quality"]).repartition(7)
    statistics, labels = table.select("doc_id", *COUNTS), table.select("doc_id", "quality")
    for most in (300, 5000):
        model = fit_quality_trees(statistics, labels, max_rows=most)
        low, high = model.score(features(np.array([[10] * len(COUNTS), [210] * len(COUNTS)])))
        assert low < 0.1 and high > 0.9
