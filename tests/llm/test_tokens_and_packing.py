import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabsmith.llm.packing import pack_documents, pack_pieces, plan_packing
from tabsmith.llm.token_counts import count_in_chunks, count_tokens
from tabsmith.llm.tokenizing import Tokenizer, WordEncoder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = f"{TOKENIZERS}/word_bpe_49k.json"
# Made-up texts, among them special strings and control characters inside words.
ODD = ["", " ", "don't STOP\x1cit", "a<|endoftext|>b", "é\n\nü  x", "x" * 3000, "word " * 900, "a   \n\n b " * 300]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_chunks_count_like_whole_texts(name):
    tokenizer = Tokenizer(f"{TOKENIZERS}/{name}")
    for text in ODD:
        for chunk, overlap in ((100, 10), (700, 50)):
            assert count_in_chunks(tokenizer, text, chunk, overlap) == len(tokenizer.encode_many([text])[0])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_per_row(spark, name):
    texts = [*ODD, None, ODD[2]]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r[0]: (r[1], r[2]) for r in count_tokens(docs, f"{TOKENIZERS}/{name}", chunk_chars=500).collect()}
    tokenizer = Tokenizer(f"{TOKENIZERS}/{name}")
    want = tokenizer.encode_many([t or "" for t in texts])
    assert got == {i if i else None: (len((t or "").encode()), len(want[i])) for i, t in enumerate(texts)}
    assert count_tokens(docs.limit(0), WORDS).count() == 0


ENCODERS = [WordEncoder(f"{TOKENIZERS}/{name}") for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")]
PARTS = ["Word", "THE", "é", "É", "e\u0301", "\u0301", "ΑΣ", "İ", "ß", "'", "'s", "'LL", "_", "!!", ".", "<|endoftext|>", "12", "²",
         " ", "\n", "\t", "\x1c", "\u00a0", "中文", "😀"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), max_size=4))
def test_encoded_words_equal_whole_texts(texts):
    for encoder in ENCODERS:
        want = [np.array(ids, dtype="<u4").tobytes() for ids in encoder.tokenizer.encode_many(texts)] if texts else []
        assert encoder.encode(texts) == want == encoder.encode(texts)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_places_every_piece(lengths):
    places = plan_packing(np.bincount(np.array(lengths, dtype=int), minlength=31), 30)
    assert -(-sum(lengths) // 30) <= places.sequences <= len(lengths)


def test_exact_complements_leave_no_gap():
    counts = np.bincount([25, 5, 20, 6, 4, 10, 12, 5, 3], minlength=31)
    assert plan_packing(counts, 30).sequences == 3


def test_packed_sequences_hold_the_documents(spark):
    texts = [*ODD, None, *["same text here"] * 40]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    got = pack_documents(docs, WORDS, capacity=64).toPandas()
    ids = {i if i else None: [*x, 1] for i, x in enumerate(Tokenizer(WORDS).encode_many([t or "" for t in texts]))}
    assert got["length"].sum() == sum(map(len, ids.values()))
    for row in got.itertuples():
        own = ids[None if np.isnan(row.doc_id) else row.doc_id][row.start:row.start + row.length]
        assert row.start == 64 * row.piece
        assert zlib.crc32(np.array(own, dtype="<u4").tobytes()) == row.ids_crc32
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 64
    assert pack_documents(docs.limit(0), WORDS).count() == 0
    lengths = spark.range(500).select(F.col("id").alias("doc_id"), F.lit(8).cast("long").alias("length"))
    assert pack_pieces(lengths, 64).select("sequence_id").distinct().count() == 63
