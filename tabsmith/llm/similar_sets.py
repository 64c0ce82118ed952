"""Exact Jaccard join of documents on word shingles, down to classes of linked documents.

Two sets that are similar enough share members among their first few in any fixed order.
Small sets list all pairs of those first members and meet where a pair is equal; large sets
enter one inverted list per member and are found by scanning the lists. The size at which one
turns into the other is chosen by the cost of both on the sizes at hand. The order goes from rare
to frequent shingles, so that shared passages do not bring dissimilar documents together: a long
document has enough shingles of its own to fill its first places. Frequencies are counted over all
sets in a table of fixed size, where a shingle shares its counter with others; this can only make
the order less sharp, never lose a link.

Only classes are wanted, not all pairs. Equal sets are one node from the start. A first round
compares every set with the most central one in its lists, which already joins groups of near
copies; the second compares only sets of different classes. Short sketches of the sets tell, without
error, most pairs that differ in too many members before they leave the join. No link is lost, and
the pairs inside a group of copies are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.llm.components import connected_components
from tabsmith.llm.text_arrays import RangeHash, find_words, mix, ngrams, text_slices
from tabsmith.operators.lookups import checked_broadcast
from tabsmith.session import materialize

SHINGLE_WORDS = 5
COUNTER_BITS = 20
BLOCK_COUNTERS = 1 << 14
SKETCH_WORDS = 16


def shingle_sets(column: pa.Array, n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``n``-word shingles of every text.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    for piece in text_slices(column):
        words = find_words(piece)
        hashes = RangeHash(piece.data, fold_case=True)(words.starts, words.ends)
        shingles = ngrams(hashes, n)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            yield np.unique(shingles[a:b - n + 1] if b - a >= n else ngrams(hashes[a:b], int(b - a))[:1] if b > a
                            else shingles[:0])


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(shingles.sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else 0


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether the members under each of 1,024 bits are odd in number, as 16 words of 64 bits.

    A member that only one of two sets holds turns one bit, so the sketches of two sets differ
    in no more bits than the sets differ in members.
    """
    counts = np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only for rows ``a`` and ``b`` whose sets cannot be similar enough."""
    differing = sum(F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(SKETCH_WORDS))
    return (100 + percent) * differing <= (100 - percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _long_sketch(shingles: np.ndarray) -> bytes:
    """As :func:`_sketch`, with at least one bit a member, so that it tells long sets apart as well."""
    bits = max(64 * SKETCH_WORDS, 1 << (max(len(shingles), 1) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _differing_bits(a: bytes, b: bytes) -> int:
    """In how many bits two long sketches differ; the longer one is folded to the other's length."""
    short, long = sorted((np.frombuffer(a, dtype=np.uint8), np.frombuffer(b, dtype=np.uint8)), key=len)
    while len(long) > len(short):
        long = long[:len(long) // 2] ^ long[len(long) // 2:]
    return int(np.bitwise_count(short ^ long).sum())


def first_members(size: int, percent: int, more: int = 0) -> int:
    """How many first members hold ``more + 1`` common ones of any set with enough similarity."""
    return min(size, size + (-percent * size) // 100 + 1 + more)


def choose_boundary(sizes: dict[int, int], list_length: float, percent: int) -> int:
    """The largest set size that lists pairs, at the least total cost.

    Pairs cost a row each; a single member costs a row and the scan of its list.
    """
    def cost(boundary: int) -> float:
        total = 0.0
        for size, count in sizes.items():
            if size <= boundary:
                p = first_members(size, percent, 1)
                total += count * p * (p - 1) / 2
            if 100 * size > percent * boundary:
                total += count * first_members(size, percent) * (1 + list_length)
        return total

    return min(range(0, 101, 5), key=cost)


def _counters(shingles: np.ndarray) -> np.ndarray:
    """The place of every shingle's counter."""
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def rank_frequencies(docs: DataFrame) -> np.ndarray:
    """The rank of each counter by how many sets hold its shingles, over all texts in the second column.

    Every task adds up its own texts and sends its table in blocks, which are added up by block; the
    result has the same few megabytes for any input.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in _in_parts(batches):
            sets = [_counters(s) for s in shingle_sets(batch.column(1))]
            found += np.bincount(np.concatenate([*sets, np.zeros(0, np.int64)]), minlength=len(found))
        blocks = [x.tobytes() for x in found.reshape(-1, BLOCK_COUNTERS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())],
                                         names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(counts.as_buffer(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
                                         names=["block", "counts"])

    schema = "block int, counts binary"
    out = np.zeros(1 << COUNTER_BITS, dtype=np.int64).reshape(-1, BLOCK_COUNTERS)
    for row in docs.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        out[row["block"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return np.unique(out, return_inverse=True)[1].ravel().astype(np.int32)


def _signatures(shingles: np.ndarray, frequency: np.ndarray, percent: int, boundary: int) -> np.ndarray:
    """Where a set can be met: pairs of first members if it is small, single ones if it is large."""
    size = len(shingles)
    shingles = shingles[np.argsort(frequency[_counters(shingles)], kind="stable")]
    out = []
    if size <= boundary:
        first = shingles[:first_members(size, percent, 1)]
        a, b = np.triu_indices(len(first), 1)
        # The order of a pair is the same in every set.
        out.append(mix(first[a] * np.uint64(3) + first[b]))
    if 100 * size > percent * boundary:
        out.append(shingles[:first_members(size, percent)])
    return np.concatenate(out) if out else shingles[:0]


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``: set ids) whose similarity is at least ``percent``, by whole sets.

    Sketches with a bit a member go first, at a fortieth of the sets' size: they rule out, without
    error, nearly all pairs that only share passages, and whole sets are sent for the others alone.
    """
    pairs = materialize(pairs, "set-pairs")
    needed = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    owners = materialize(nodes.join(needed, "set_id").select("id", "set_id"), "set-owners")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            sets = list(shingle_sets(batch.column(1)))
            # 40 bits tell the shingles of two documents apart.
            members = [x.view(np.uint8).reshape(-1, 8)[:, 3:].tobytes() for x in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(members, pa.binary()), pa.array(map(_long_sketch, sets), pa.binary())],
                names=["set_id", "members", "sketch"])

    sets = materialize(docs.join(checked_broadcast(owners), "id").select("set_id", "text")
                       .mapInArrow(pack, "set_id long, members binary, sketch binary"), "sets")

    def may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            possible = [(100 + percent) * _differing_bits(x.as_py(), y.as_py()) <= (100 - percent) * n.as_py()
                        for x, y, n in zip(*batch.columns[2:], strict=True)]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(possible, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def members(data: pa.Scalar) -> np.ndarray:
            wide = np.zeros((len(data.as_buffer()) // 5, 8), dtype=np.uint8)
            wide[:, :5] = np.frombuffer(data.as_buffer(), dtype=np.uint8).reshape(-1, 5)
            return wide.view(np.uint64).ravel()

        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                both = np.sort(np.concatenate((members(x), members(y))), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    size = F.octet_length("members") / 5
    close = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("sketch").alias("x"), size.alias("m")), "a")
             .join(sets.select(F.col("set_id").alias("b"), F.col("sketch").alias("y"), size.alias("n")), "b")
             .select("a", "b", "x", "y", (F.col("m") + F.col("n")).cast("long").alias("n")).mapInArrow(may_link, "a long, b long"))
    close = materialize(close, "close-sets")
    return (close.join(sets.select(F.col("set_id").alias("a"), F.col("members").alias("x")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("members").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def _in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds the sets of few texts at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def similar_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their shingle sets have a Jaccard similarity of at least ``percent`` /
    100; ``component_id`` is the smallest id that links lead to, the document itself included.
    A null text, or one without words, has no shingles and no links. One row per input row:
    repeated rows share their class, and rows without an id are linked like others.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[0].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            sets = list(shingle_sets(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_id, sets), pa.int64()),
                 pa.array([int(s[:1].view(np.int64)[0]) if len(s) else 0 for s in sets], pa.int64()),
                 pa.array(map(_sketch, sets), pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_id", "least", "sketch"])

    described = materialize(docs.mapInArrow(
        describe, f"id {id_type}, n_shingles long, set_id long, least long, sketch array<long>"), "set-sizes")
    nodes = materialize(described.filter("n_shingles > 0 and id is not null").groupBy("set_id").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("size"), F.first("least").alias("least"),
        F.first("sketch").alias("sketch")), "set-nodes")

    owners = checked_broadcast(nodes.select("id"))
    frequency = rank_frequencies(docs.join(owners, "id", "left_semi"))
    sizes = {r["size"]: r["count"] for r in nodes.filter("size <= 200").groupBy("size").count().collect()}
    lists = nodes.agg(F.count("*"), F.count_distinct("least")).first()
    boundary = choose_boundary(sizes, lists[0] / max(lists[1], 1), percent)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            sets = list(shingle_sets(batch.column(1)))
            own = [_signatures(s, frequency, percent, boundary) for s in sets]
            counts = [len(x) for x in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.uint64), *own]).view(np.int64)),
                 pa.array(np.repeat(np.array([_set_id(s) for s in sets], dtype=np.int64), counts)),
                 pa.array(np.repeat(np.array([len(s) for s in sets], dtype=np.int32), counts))],
                names=["signature", "set_id", "size"])

    entries = docs.join(owners, "id", "left_semi").mapInArrow(enter, "signature long, set_id long, size int")
    same_list = Window.partitionBy("signature")
    group = F.floor(F.log(F.col("size").cast("double")) / np.log(100 / percent))
    shared = materialize(
        entries.withColumn("members", F.count("*").over(same_list)).filter("members > 1")
        .select("signature", "set_id", "size", "members"), "shared-signatures")

    # The original of a group of near copies has no edits of its own, so its lists are the longest.
    # Every set is compared with the most central set that it meets.
    central = materialize(shared.groupBy("set_id").agg((F.sum("members") / F.first("size")).alias("central")), "central-sets")
    hub = F.max(F.struct("central", "set_id")).over(Window.partitionBy("signature", group))
    hubs = shared.join(checked_broadcast(central), "set_id").withColumn("hub", hub).groupBy("set_id").agg(F.max("hub")["set_id"].alias("b"))
    first = _verified(hubs.select(F.col("set_id").alias("a"), "b").filter("a != b"), docs, nodes, percent)
    links = materialize(first, "set-links")
    classes = connected_components(links)
    sizes_ = classes.groupBy("component").agg(F.count("*").alias("n"))
    classes = materialize(classes.join(sizes_, "component").select(F.col("node").alias("set_id"), "component", "n"), "classes")

    # In every list, the members outside its largest class meet all members of other classes.
    placed = shared.join(checked_broadcast(classes), "set_id", "left").select(
        "signature", "set_id", "size", F.coalesce("component", "set_id").alias("class"), F.coalesce("n", F.lit(1)).alias("n"))
    main = F.max(F.struct("n", "class")).over(same_list)["class"]
    mixed = materialize(placed.withColumn("main", main).withColumn("others", F.max((F.col("class") != F.col("main")).cast("int"))
                                                                   .over(same_list)).filter("others = 1"), "mixed-signatures")
    mixed = mixed.join(nodes.select("set_id", "sketch"), "set_id")
    a, b = mixed.filter("class != main").alias("a"), mixed.alias("b")
    fits = (100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
    once = (F.col("b.class") == F.col("b.main")) | (F.col("a.set_id") > F.col("b.set_id"))
    rest = a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.class") != F.col("b.class")) & fits & once
                  & _may_link("a", "b", percent))
    rest = rest.select(F.greatest("a.set_id", "b.set_id").alias("a"), F.least("a.set_id", "b.set_id").alias("b")).distinct()
    links = links.unionAll(_verified(rest, docs, nodes, percent))

    joined = connected_components(links).withColumnRenamed("node", "set_id")
    roots = nodes.join(joined, "set_id", "left").select("set_id", "id", F.coalesce("component", "set_id").alias("root"))
    labels = roots.groupBy("root").agg(F.min("id").alias("component_id"))
    by_set = roots.join(labels, "root").select("set_id", "component_id")
    return described.join(by_set, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
