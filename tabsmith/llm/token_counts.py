"""Token counts of whole documents, however long.

A document of up to ``chunk_chars`` characters is encoded in one go. A longer one is
encoded in overlapping chunks, so that memory follows the chunk: inside each overlap the
two encodings are spliced at a boundary that both agree on and that no token can cross
(white space follows a word there). When an overlap holds no such boundary it is widened
until it does; a text without any white space is in the end encoded whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.llm.tokenizing import Tokenizer, word_encoder

BATCH_CHARS = 2_000_000


def count_in_chunks(tokenizer: Tokenizer, text: str, chunk_chars: int, overlap_chars: int) -> int:
    """Number of tokens of ``text``, from overlapping chunks spliced at stable boundaries."""
    total, begin = 0, 0  # tokens before ``begin`` are counted; ``begin`` is a stable boundary
    end = min(chunk_chars, len(text))
    spans = tokenizer.spans(text[begin:end]) + begin
    while end < len(text):
        overlap = min(overlap_chars, end - begin)
        while True:
            start = end - overlap
            ahead_end = min(start + max(chunk_chars, 2 * overlap), len(text))
            ahead = tokenizer.spans(text[start:ahead_end]) + start
            cut = _common_boundary(text, start, end, spans, ahead)
            if cut is not None or start == begin:
                break
            overlap = min(2 * overlap, end - begin)
        if cut is None:  # the new chunk covers all that was not counted yet
            spans, end = ahead, ahead_end
            continue
        total += int((spans[:, 1] <= cut).sum())
        spans, begin, end = ahead[ahead[:, 0] >= cut], cut, ahead_end
    return total + len(spans)


def _common_boundary(text: str, start: int, end: int, left: np.ndarray, right: np.ndarray) -> int | None:
    """The last place in ``text[start:end]`` where a word ends and neither encoding has a token across."""
    for cut in range(end - 1, start, -1):
        if text[cut] in " \n\t\r" and not text[cut - 1].isspace():
            if all(not ((spans[:, 0] < cut) & (spans[:, 1] > cut)).any() for spans in (left, right)):
                if np.array_equal(*(spans[(spans[:, 0] >= start + (cut - start) // 2) & (spans[:, 1] <= cut)]
                                    for spans in (left, right))):
                    return cut
    return None


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = 50_000, overlap_chars: int = 256) -> DataFrame:
    """Bytes and tokens of every text: ``id_col``, ``n_bytes``, ``n_tokens``.

    One row per input row, repeated and null ids included. A null or empty text has 0 bytes
    and 0 tokens. Other columns of ``docs`` are ignored.
    """
    schema = T.StructType([docs.select(id_col).schema[0], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            column = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
            lengths = pc.utf8_length(column).to_numpy(zero_copy_only=False)
            counts = np.zeros(len(lengths), dtype=np.int64)
            groups = np.cumsum(np.where(lengths > chunk_chars, 0, lengths)) // BATCH_CHARS
            for group in np.unique(groups):
                rows = np.flatnonzero((groups == group) & (lengths <= chunk_chars))
                ids = encoder.encode(column.take(pa.array(rows)).to_pylist())
                counts[rows] = [len(x) // 4 for x in ids]
            for row in np.flatnonzero(lengths > chunk_chars):
                counts[row] = count_in_chunks(encoder.tokenizer, column[int(row)].as_py(), chunk_chars, overlap_chars)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(column).cast(pa.int64()), pa.array(counts)],
                names=[id_col, "n_bytes", "n_tokens"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(count, schema)
