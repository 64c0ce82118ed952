"""Fill-in-the-middle training texts: prefix and suffix first, the middle last.

A text is cut at two places between words. Marks go in front of its three parts, and one part
changes places with its neighbours inside the same buffer: reversing two adjacent blocks each,
and then both together, exchanges them without a second copy of the text. The same rotation
undone, and the marks taken out, gives back the exact text. Every text is handled on its own, so
the work is one pass without a shuffle, and a task holds a few megabytes of text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.text_arrays import find_words, text_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def exchange(block: np.ndarray, left: int) -> None:
    """Exchange the first ``left`` bytes of ``block`` with the rest, in place, by three reversals."""
    for part in (block[:left], block[left:], block):
        part[:] = part[::-1]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text``, cut at bytes ``first`` and ``second``, in the order that ``form`` names."""
    out = bytearray(text)
    out[second:second] = SUFFIX
    out[first:first] = MIDDLE
    out[:0] = PREFIX
    block = np.frombuffer(out, dtype=np.uint8)
    if form == SUFFIX_FIRST:
        exchange(block, second + 2 * MARK)
    else:
        exchange(block[first + MARK:], second - first + MARK)
    return bytes(out)


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` was given; only ``form`` and the marks tell the order."""
    if form == PLAIN:
        return output
    out = bytearray(output)
    block = np.frombuffer(out, dtype=np.uint8)
    if form == SUFFIX_FIRST:
        exchange(block, out.index(PREFIX))
    else:
        suffix = out.index(SUFFIX)
        exchange(block[suffix:], out.index(MIDDLE) - suffix)
    del block  # a bytearray cannot shrink while an array looks at it
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = out.index(mark)
        del out[at:at + MARK]
    return bytes(out)


def infill_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                 percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Training texts, about ``percent`` of them rearranged, the others as they are.

    One row per input row: ``id_col``, ``n_units`` (words with the space before them, and space at
    the end), ``form`` ("plain", "psm" or "spm"), ``prefix_chars``, ``middle_chars`` (null for plain)
    and ``output``. Cuts and form follow from ``seed`` and the id alone, so repeated rows come out
    alike, and rows without an id all draw the same numbers. Null and empty texts stay plain and
    empty; texts that hold one of the marks stay plain. Other columns are left out.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.sha2(key, 256).alias("draws"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                words, begins = find_words(piece), (piece.data & 0xC0) != 0x80
                columns = [[], [], [], [], []]
                for r in range(piece.rows):
                    start, end = int(piece.bounds[r]), int(piece.bounds[r + 1])
                    cuts = words.ends[words.first[r]:words.first[r + 1]]
                    if end > (cuts[-1] if len(cuts) else start):
                        cuts = np.append(cuts, end)
                    text, n = piece.data[start:end].tobytes(), len(cuts)
                    drawn = batch.column(2)[piece.first + r].as_py()
                    h = [int(drawn[k:k + 8], 16) for k in range(0, 32, 8)]
                    if not n or h[2] % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                        values = (n, PLAIN, None, None, text)
                    else:
                        a, b = (int(cuts[k - 1]) if k else start for k in sorted((h[0] % (n + 1), h[1] % (n + 1))))
                        form = SUFFIX_FIRST if h[3] % 100 < suffix_first_percent else PREFIX_FIRST
                        values = (n, form, int(np.count_nonzero(begins[start:a])), int(np.count_nonzero(begins[a:b])),
                                  rearrange(text, a - start, b - start, form))
                    for column, value in zip(columns, values, strict=True):
                        column.append(value)
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, piece.rows), *map(pa.array, columns, types)],
                    names=["id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    return rows.mapInArrow(cut, f"id {id_type}, n_units long, form string, prefix_chars long, middle_chars long, "
                                "output string").withColumnRenamed("id", id_col)


def restore_texts(infilled: DataFrame) -> DataFrame:
    """The rows of :func:`infill_texts` with the exact original text as ``restored``."""
    def undo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output, form = batch.column("output"), batch.column("form")
            for piece in text_slices(output):
                rows = batch.slice(piece.first, piece.rows)
                texts = [restore(piece.data[a:b].tobytes(), f.as_py()) for a, b, f in
                         zip(piece.bounds[:-1], piece.bounds[1:], form.slice(piece.first, piece.rows), strict=True)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())],
                                                 names=[*batch.schema.names, "restored"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in infilled.schema)
    return infilled.mapInArrow(undo, f"{schema}, restored string")
