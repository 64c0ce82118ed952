"""Packing of tokenised documents into training sequences of a fixed length.

The packing is planned on the histogram of piece lengths, which has at most ``capacity``
entries however many documents there are: longest pieces first, each gap is closed by one,
two or three available lengths that sum to it exactly, as many times as the counts allow;
what cannot be closed exactly is filled with the longest lengths that still fit. Pieces are
then numbered within their length and take the planned places, in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.llm.tokenizing import word_encoder
from tabsmith.session import materialize

BATCH_CHARS = 2_000_000


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids: id, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is the ids of its text followed by ``end_id``; a null or empty text is
    ``end_id`` alone. Only documents longer than ``capacity`` are cut.
    """
    schema = T.StructType([docs.select(id_col).schema[0], T.StructField("piece", T.IntegerType()),
                           *(T.StructField(x, T.LongType()) for x in ("start", "length", "ids_crc32"))])
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            column = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
            groups = np.cumsum(pc.utf8_length(column).to_numpy(zero_copy_only=False)) // BATCH_CHARS
            rows: list[int] = []
            found: list[tuple[int, int, int, int]] = []
            for group in np.unique(groups):
                members = np.flatnonzero(groups == group)
                for row, ids in zip(members, encoder.encode(column.take(pa.array(members)).to_pylist()), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = memoryview(ids)[at:at + 4 * capacity]
                        rows.append(int(row))
                        found.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            values = np.array(found, dtype=np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, type=pa.int64())), pa.array(values[:, 0].astype(np.int32)),
                 *(pa.array(values[:, k]) for k in (1, 2, 3))], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(cut, schema)


@dataclass
class Places:
    """Runs of places for pieces of one length, in the order in which pieces take them.

    Run k serves the pieces of ``length[k]`` ranked from ``rank[k]``; ``each[k]`` of them in a
    row share a sequence, the first of which is ``sequence[k]``, side by side from ``offset[k]``.
    """

    length: np.ndarray
    rank: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def _exact_fill(gap: int, left: np.ndarray) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, preferring few and long ones."""
    if left[gap]:
        return [gap]
    high = np.arange(gap - 1, 0, -1)
    pair = (left[high] > 0) & (left[gap - high] > 0) & ((2 * high != gap) | (left[high] > 1))
    if pair.any():
        longest = int(high[pair.argmax()])
        return [longest, gap - longest]
    available = np.flatnonzero(left[:gap])
    for first in available[::-1]:
        rest = gap - int(first)
        if rest > 2 * first:
            break
        second = available[(available <= first) & (available < rest)]
        third = rest - second
        good = second[(third <= second) & (left[third] > 0)]
        for x in good[::-1]:
            parts = [int(first), int(x), rest - int(x)]
            if all(left[p] >= parts.count(p) for p in parts):
                return parts
    return None


def plan_packing(counts: np.ndarray, capacity: int) -> Places:
    """Places for ``counts[n]`` pieces of each length n up to ``capacity``."""
    left, used = counts.astype(np.int64).copy(), np.zeros(capacity + 1, dtype=np.int64)
    runs: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            gap, parts = capacity - longest, [longest]
            fill = _exact_fill(gap, left) if gap else []
            if fill is None:
                fill = []
                while gap:
                    fits = np.flatnonzero(left[:gap + 1])
                    if not len(fits):
                        break
                    most = int(min(left[fits[-1]], gap // fits[-1]))
                    fill += [int(fits[-1])] * most
                    left[fits[-1]] -= most
                    gap -= most * int(fits[-1])
                for x in fill:
                    left[x] += 1
            parts += fill
            left[longest] += 1
            kinds = {x: parts.count(x) for x in dict.fromkeys(parts)}
            times = min(int(left[x]) // n for x, n in kinds.items())
            offset = 0
            for x, n in kinds.items():
                runs.append((x, int(used[x]), n, sequence, offset))
                used[x] += n * times
                left[x] -= n * times
                offset += n * x
            sequence += times
    runs.sort()
    return Places(*np.array(runs, dtype=np.int64).reshape(-1, 5).T, sequences=sequence)


def pack_pieces(pieces: DataFrame, capacity: int = 4096, spread: int = 64) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each; sequences are gapless from offset 0.

    ``pieces`` needs a ``length`` between 1 and ``capacity`` and should be a stored table, as it is
    read twice. Pieces of one length are numbered in ``spread`` groups, so that a length
    shared by a large part of all rows is not handled by one task. What reaches Spark's
    driver is one count per length and group. No rows give no rows.
    """
    keys = [c for c in pieces.columns if c != "length"]
    salted = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(spread)).cast("int"))
    sizes = np.zeros((capacity + 1, spread), dtype=np.int64)
    for row in salted.groupBy("length", "_group").count().collect():
        sizes[row["length"], row["_group"]] = row["count"]
    places = plan_packing(sizes.sum(axis=1), capacity)
    before = np.cumsum(sizes, axis=1) - sizes
    run_of = places.length << 40 | places.rank

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, group, nth = (batch.column(k).to_numpy(zero_copy_only=False)
                                  for k in (batch.num_columns - 3, batch.num_columns - 2, batch.num_columns - 1))
            rank = before[length, group] + nth - 1
            run = np.searchsorted(run_of, length << 40 | rank, side="right") - 1
            nth = rank - places.rank[run]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(places.sequence[run] + nth // places.each[run]),
                 pa.array(places.offset[run] + nth % places.each[run] * length)], names=schema.names)

    numbered = salted.withColumn("_nth", F.row_number().over(
        Window.partitionBy("length", "_group").orderBy(*keys)).cast("long"))
    schema = T.StructType([*pieces.select(*keys, "length").schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return numbered.select(*keys, "length", "_group", "_nth").mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise, cut and pack ``docs``; see :func:`token_pieces` and :func:`pack_pieces`."""
    pieces = materialize(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col), "token-pieces")
    return pack_pieces(pieces, capacity)
