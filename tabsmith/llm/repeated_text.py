"""Removal of long strings that occur more than once in a corpus, by suffix order.

In suffix order, equal strings stand next to each other; among them, the previous smaller
position is an earlier match of the same string. Longest-previous-factor arrays built on that
order tell for every position whether the string that begins there occurs before, so later
copies can go while the first one stays, or all can go.

One suffix array over a whole corpus would need one task for everything. Instead every string
of ``length`` bytes is represented by its anchor, the smallest hash among the short substrings
inside it. Equal strings have equal anchors, so it is enough to sort the surroundings of equal
anchors together: anchors found once drop out, equal surroundings are sorted once and carry
their number, and the rest is dealt out to many small suffix arrays. Where an anchor has too many
different surroundings for one array, its strings are parted by where the anchor stands in them and
by the bytes they then have in common, again and again until every array is small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.text_arrays import RangeHash, mix, text_slices
from tabsmith.operators.lookups import checked_broadcast
from tabsmith.session import materialize

ANCHOR_BYTES = 40
SORTED_TOGETHER = 1_000  # surroundings in one suffix array; larger groups are parted first
SORT_BYTES = 1 << 18
_ROWS_AT_ONCE = 2_000
_BLOCK = 1 << 22


def find_anchors(hashes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes inside the rows given by ``bounds``.

    ``hashes[p]`` belongs to the ``ANCHOR_BYTES`` bytes from p; of equal hashes the leftmost counts.
    Returns the position of every anchor with the first and last begin of the strings it stands for.
    """
    span = length - ANCHOR_BYTES + 1
    inside = np.zeros(bounds[-1] + 1, dtype=np.int32)  # +1 where strings of a row begin, -1 after the last
    long_rows = np.diff(bounds) >= length
    np.add.at(inside, bounds[:-1][long_rows], 1)
    np.add.at(inside, bounds[1:][long_rows] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside)[:-1] > 0)
    anchors = []
    for begin in range(0, len(hashes), _BLOCK):
        part = hashes[begin:begin + _BLOCK + span]
        least = part >> np.uint64(23) << np.uint64(23) | np.arange(len(part), dtype=np.uint64)
        width = 1
        while width < span and len(least):  # minimum over [p, p + width), doubled up to the span
            step = min(width, span - width)
            least = np.minimum(least[:max(len(least) - step, 0)], least[step:])
            width += step
        own = starts[np.searchsorted(starts, begin):np.searchsorted(starts, begin + _BLOCK)]
        anchors.append((least[own - begin] & np.uint64((1 << 23) - 1)).astype(np.int64) + begin)
    at = np.concatenate(anchors) if anchors else starts
    new = np.flatnonzero(np.diff(at, prepend=-1))  # anchors never move back from one string to the next
    return at[new], starts[new], starts[np.append(new[1:], len(at)) - 1] if len(at) else starts


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by the given spans; runs that touch are one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.ones(len(starts), dtype=bool)
    new[1:] = starts[1:] > reach[:-1]
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)] if len(starts) else reach


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in suffix order, and how many bytes each has in common with the one before it.

    The order is found by prefix doubling up to ``length``, and so are the common bytes: ``length`` means
    that many or more, a smaller number is the last width at which the two were still equal.
    Every start must have ``length`` bytes before the end.
    """
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    key = np.zeros(len(data), dtype=np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k:k + len(data)].astype(np.uint64)
    # The rank of a class is its place in the order, so classes can be split one by one.
    rank, open_, equal, width = np.zeros(len(data) + length, dtype=np.int64), np.arange(len(data)), 0, 8
    common = np.full(len(data), length, dtype=np.int32)
    while True:
        order = np.argsort(key)
        key, open_ = key[order], open_[order]
        new = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        sizes = np.diff(np.append(new, len(key)))
        old = rank[open_]
        old_begin = np.flatnonzero(np.concatenate(([True], old[1:] != old[:-1])))
        shift = np.repeat(new, sizes) - np.repeat(old_begin, np.diff(np.append(old_begin, len(old))))
        rank[open_] = old + shift
        begin = rank[open_[new]]
        common[begin] = np.minimum(common[begin], equal)
        open_ = open_[np.repeat(sizes > 1, sizes)]  # a string found once stays where it is
        if width == length or not len(open_):
            break
        step = min(width, length - width)
        key = rank[open_].astype(np.uint64) << np.uint64(32) | rank[open_ + step].astype(np.uint64)
        equal, width = width, width + step
    places = rank[starts]
    order = np.argsort(places, kind="stable")
    places = places[order]
    shared = np.full(len(starts), length, dtype=np.int32)
    shared[:1] = 0
    new = np.flatnonzero(places[1:] != places[:-1]) + 1
    if len(new):  # positions between two starts count as well
        shared[new] = np.minimum.reduceat(common[:places[-1] + 1], places[new - 1] + 1)
    return order, shared


def _reach_of_previous_smaller(place: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Bytes that every entry has in common with the nearest entry before it that has a smaller place."""
    before, reach = np.arange(len(place)) - 1, shared.copy()
    open_ = np.flatnonzero(place[before] >= place)
    open_ = open_[before[open_] >= 0]
    while len(open_):  # whatever an entry has skipped is skipped by those that look past it
        over = before[open_]
        reach[open_] = np.minimum(reach[open_], reach[over])
        before[open_] = before[over]
        open_ = open_[before[open_] >= 0]
        open_ = open_[place[before[open_]] >= place[open_]]
    return reach


def longest_previous_factors(place: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """How many bytes from each entry on also occur at a smaller place; entries come in suffix order.

    The longest earlier match is the previous or the next entry with a smaller place. ``shared`` holds
    the bytes in common with the entry before, 0 for the first.
    """
    back = np.concatenate((shared[:1], shared[:0:-1]))
    return np.maximum(_reach_of_previous_smaller(place, shared), _reach_of_previous_smaller(place[::-1], back)[::-1])


def part_surroundings(batch: pa.RecordBatch, length: int, shift: int) -> pa.RecordBatch:
    """Surroundings of anchors (``id``, ``at``, ``start``, ``part``), cut by where the anchor stands in a string.

    Strings whose anchor stands at one of ``2 ** shift`` neighbouring offsets stay together. All of
    them hold the same bytes around the anchor, and these bytes are the new ``anchor``.
    """
    texts = [x.as_buffer() for x in batch["part"]]
    sizes = np.array([len(x) for x in texts])
    ranges = RangeHash(np.frombuffer(b"".join(texts), dtype=np.uint8))
    at, start = batch["at"].to_numpy(), batch["start"].to_numpy()
    least, most = at - start - (sizes - length), at - start
    cells = (most >> shift) - (least >> shift) + 1
    row = np.repeat(np.arange(len(sizes)), cells)
    cell = (least >> shift)[row] + np.arange(len(row)) - np.repeat(np.cumsum(cells) - cells, cells)
    low, high = cell << shift, np.minimum((cell + 1 << shift) - 1, length - ANCHOR_BYTES)
    shortest, longest = np.maximum(low, least[row]), np.minimum(high, most[row])
    zero = (np.cumsum(sizes) - sizes - start)[row]  # where the text of a row would begin in the joined bytes
    at = at[row]
    begin, end = at - longest, at - shortest + length
    anchor = mix(ranges(zero + at - low, zero + at - high + length) ^ mix((low << 20 | high).astype(np.uint64)))
    around = mix(ranges(zero + begin, zero + end) ^ mix((shortest << 20 | longest).astype(np.uint64)))
    parts = [texts[r].slice(a, b).to_pybytes() for r, a, b in zip(row, begin - start[row], end - begin, strict=True)]
    return pa.RecordBatch.from_arrays(
        [batch["id"].take(pa.array(row)), pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64)), pa.array(at),
         pa.array(begin), pa.array(end), pa.array(np.ones(len(row), dtype=np.int64)), pa.array(parts, pa.binary())],
        names=["id", "anchor", "around", "at", "start", "end", "copies", "part"])


def compare_surroundings(places: DataFrame, keep_first: bool) -> DataFrame:
    """``places`` that matter, with ``whole`` (all its strings are repeats), ``sorted`` and ``crowded``.

    Of equal surroundings one is to be sorted among the others of its anchor, unless there are none.
    """
    # Grouped before they are joined, so that a string found everywhere does not fill one task.
    surroundings = places.groupBy("anchor", "around").agg(
        F.sum("copies").alias("total"), F.min(F.when(F.col("copies") > 0, F.struct("id", "at"))).alias("first"))
    crowds = surroundings.groupBy("anchor").agg(F.count("*").alias("crowd"))
    repeats = surroundings.join(crowds, "anchor").filter("total > 1 or crowd > 1")
    is_first = (F.col("copies") > 0) & (F.struct("id", "at") == F.col("first"))
    whole = ~is_first if keep_first else (F.col("total") > 1) | (F.col("copies") == 0)
    return (places.join(repeats, ["anchor", "around"])
            .withColumns({"whole": whole, "sorted": is_first & (F.col("crowd") > 1), "crowded": F.col("crowd") > SORTED_TOGETHER})
            .filter("whole or sorted").drop("around", "copies", "total", "first", "crowd"))


def repeated_spans(docs: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """Byte spans of ``docs`` (``id``, ``text``) covered by repeated strings: ``id``, ``start``, ``end``; they may overlap."""
    id_field = docs.schema[0].dataType.simpleString()

    def anchors(batches: Iterator[pa.RecordBatch], only_hashes: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                ranges, bounds = RangeHash(piece.data), piece.bounds
                hashes = ranges.windows(ANCHOR_BYTES)
                at, start, last = find_anchors(hashes, bounds, length)
                if only_hashes:
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64))], names=["anchor"])
                    continue
                row = np.searchsorted(bounds, at, side="right") - 1
                end = last + length
                around = mix(ranges(start, end) ^ mix((at - start << 20 | end - at).astype(np.uint64)))
                # Surroundings that repeat inside a text: one row stands for all, the others are repeats already.
                _, one, copies = np.unique(np.stack((row.astype(np.uint64), around)), axis=1,
                                           return_index=True, return_counts=True)
                again = np.ones(len(at), dtype=bool)
                again[one] = False
                order = np.concatenate((one, np.flatnonzero(again)))
                count = np.concatenate((copies, np.zeros(again.sum(), dtype=np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row[order] + piece.first)), pa.array(hashes[at[order]].view(np.int64)),
                     pa.array(around[order].view(np.int64)), pa.array((at - bounds[row])[order]),
                     pa.array((start - bounds[row])[order]), pa.array((end - bounds[row])[order]), pa.array(count)],
                    names=["id", "anchor", "around", "at", "start", "end", "copies"])

    common = materialize(docs.select("id", "text").mapInArrow(lambda b: anchors(b, True), "anchor long")
                         .groupBy("anchor").count().filter("count > 1").select("anchor"), "common-anchors")
    found = docs.mapInArrow(lambda b: anchors(b, False), f"id {id_field}, anchor long, around long, at long, "
                                                         "start long, end long, copies long")
    places = materialize(found.join(checked_broadcast(common, limit=500_000), "anchor"), "anchor-occurrences")
    placed = materialize(compare_surroundings(places, keep_first), "anchor-places")

    asked = materialize(placed.filter("sorted").groupBy("id").agg(
        F.collect_list(F.struct("anchor", "at", "start", "end", "crowded")).alias("places")), "anchor-texts")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(2)
            fields = places.flatten()
            row = np.repeat(np.arange(batch.num_rows), np.diff(places.offsets.to_numpy()))
            start, end = fields.field("start").to_numpy(), fields.field("end").to_numpy()
            texts = [x.as_buffer() for x in batch.column(1).cast(pa.large_binary())]
            parts = [texts[r].slice(a, b - a).to_pybytes() for r, a, b in zip(row, start, end, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), *(fields.field(k) for k in ("anchor", "at", "start", "crowded")),
                 pa.array(parts, pa.binary())], names=["id", "anchor", "at", "start", "crowded", "part"])

    parts = docs.join(checked_broadcast(asked, limit=500_000), "id").select("id", "text", "places").mapInArrow(
        cut_out, f"id {id_field}, anchor long, at long, start long, crowded boolean, part binary")
    parts = materialize(parts, "anchor-surroundings")

    def part_batches(batches: Iterator[pa.RecordBatch], shift: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS_AT_ONCE):
                yield part_surroundings(batch.slice(first, _ROWS_AT_ONCE), length, shift)

    whole, small = placed.filter("whole").select("id", "start", "end"), parts.filter("not crowded")
    shift = (length - ANCHOR_BYTES).bit_length()
    while shift and not (crowded := parts.filter("crowded")).isEmpty():
        shift = max(shift - 2, 0)  # at 0 all surroundings of an anchor are one string, so none are left to sort
        cells = materialize(crowded.select("id", "at", "start", "part").mapInArrow(
            partial(part_batches, shift=shift), f"id {id_field}, anchor long, around long, at long, start long, end long, "
                                                "copies long, part binary"), "parted-surroundings")
        parts = materialize(compare_surroundings(cells, keep_first).withColumn("part", F.when(F.col("sorted"), F.col("part"))), "parted-places")
        whole = whole.unionAll(parts.filter("whole").select("id", "start", "end"))
        parts = parts.filter("sorted").select("id", "anchor", "at", "start", "crowded", "part")
        small = small.unionAll(parts.filter("not crowded"))
    span = f"id {id_field}, start long, end long"

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Strings repeated among the parts of each anchor; parts arrive ordered by anchor, id and start."""
        waiting: list[pa.RecordBatch] = []

        def flush(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            begin, ids = table["start"].to_numpy(), table["id"].combine_chunks()
            texts = [x.as_buffer() for x in table["part"].combine_chunks()]
            sizes = np.array([len(x) for x in texts])
            data = np.frombuffer(b"".join(texts), dtype=np.uint8)
            counts = np.maximum(sizes - length + 1, 0)
            row = np.repeat(np.arange(len(sizes)), counts)
            shift = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            order, shared = suffix_order(data, (np.cumsum(sizes) - sizes)[row] + shift, length)
            text = ids.dictionary_encode()
            by_id = np.argsort(np.argsort(text.dictionary.to_numpy(zero_copy_only=False), kind="stable"))
            place = by_id[text.indices.to_numpy()][row].astype(np.int64) << 40 | begin[row] + shift
            flags = np.zeros(len(row), dtype=bool)
            matched = longest_previous_factors(place[order], shared) if keep_first else np.maximum(shared, np.append(shared[1:], 0))
            flags[order] = matched == length
            edge = np.diff(np.concatenate(([0], flags, [0])).astype(np.int8))
            edge_row = np.diff(np.concatenate(([-1], row, [-1]))) != 0  # runs end with their part
            on = np.concatenate((flags, [False]))
            starts = np.flatnonzero(on & ((edge == 1) | edge_row))
            ends = np.flatnonzero(np.concatenate(([False], flags)) & ((edge == -1) | edge_row)) - 1
            at = begin[row] + shift
            return pa.RecordBatch.from_arrays([ids.take(pa.array(row[starts])), pa.array(at[starts]),
                                               pa.array(at[ends] + length)], names=["id", "start", "end"])

        size = 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size >= SORT_BYTES:
                table = pa.Table.from_batches(waiting)
                anchor = table["anchor"].to_numpy()
                ends = np.append(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor))
                begin = 0
                for k, end in enumerate(ends[:-1]):  # the last anchor may go on in the next batch
                    if k + 2 == len(ends) or (ends[k + 1] - begin) * 2 * length > SORT_BYTES:
                        yield flush(table.slice(begin, end - begin))
                        begin = int(end)
                waiting = table.slice(begin).to_batches()
                size = sum(b.nbytes for b in waiting)
        if waiting:
            yield flush(pa.Table.from_batches(waiting))

    in_order = (small.select("id", "anchor", "start", "part").repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(sort_suffixes, span))
    return whole.unionAll(in_order)


def remove_repeats(docs: DataFrame, length: int = 200, keep_first: bool = False, id_col: str = "doc_id",
                   text_col: str = "text", other_cols: Sequence[str] = ()) -> DataFrame:
    """Every text without the bytes covered by a string of ``length`` bytes that also begins elsewhere.

    Columns: ``id_col``, ``other_cols`` as they are, ``kept`` (the remaining UTF-8 bytes), ``n_bytes`` and
    ``removed`` (the maximal removed runs, as ``start`` and ``end``). Matches are judged on the input and never cross texts;
    one text may match itself. With ``keep_first`` the first copy, by id and position, stays.

    One row per input row. Null and short texts lose nothing. Rows without an id are left whole
    and are not searched; rows that repeat an id must repeat its text and count as copies of it.
    """
    others = [f"other{k}" for k in range(len(other_cols))]
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       *(F.col(c).alias(o) for c, o in zip(other_cols, others, strict=True)))
    spans = repeated_spans(docs.select("id", "text").filter(F.col("id").isNotNull() & (F.octet_length("text") >= length)), length, keep_first)

    run = "array<struct<start: long, end: long>>"
    arrow_runs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [merge_spans(*(x.values.field(k).to_numpy() for k in ("start", "end"))) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[{"start": a, "end": b} for a, b in zip(*r, strict=True)] for r in runs], arrow_runs)],
                names=["id", "runs"])

    runs = materialize(spans.groupBy("id").agg(F.collect_list(F.struct("start", "end"))).mapInArrow(
        merge, f"id {docs.schema[0].dataType.simpleString()}, runs {run}"), "repeated-runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], [x or [] for x in batch.column(2).to_pylist()]
            for text, own in zip(batch.column(1), removed, strict=True):
                data = (text.as_py() or "").encode()
                edges = [0, *(x for r in own for x in (r["start"], r["end"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[3:], pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(removed, arrow_runs)], names=["id", *others, "kept", "n_bytes", "removed"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.drop("text").schema)
    return docs.join(checked_broadcast(runs, limit=500_000), "id", "left").select("id", "text", "runs", *others).mapInArrow(
        cut, f"{kinds}, kept binary, n_bytes long, removed {run}").toDF(
        id_col, *other_cols, "kept", "n_bytes", "removed")
