"""Near-duplicate documents: an exact Jaccard join of word shingle sets by shared prefixes.

A set's prefix is its lowest shingle hashes, somewhat more of them than a linked set can lack. Two
linked sets therefore share several prefix elements, and a set that shares fewer than that with all
others together has no links. Most sets end there. Of the shared elements of the others the crowded
are kept as keys, as many as ensure that linked sets have a common key.

Sets with a common key are compared: first by a short parity bit map, which bounds how much they
differ, then by the size of their intersection. Where very many sets have a key, each first meets
only two hubs, which joins most such groups cheaply. Sets of such a group that stay apart are then
compared in blocks, so no link between two components is missed.

Documents with equal sets are one node from the start, so copies are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from trafficlens.llm.components import components
from trafficlens.llm.shared import LOCATOR, broadcast_if_small, file_backed, located, text_bytes
from trafficlens.session import settings
from trafficlens.sources.store import materialize
from trafficlens.sources.tables import read_table

SHINGLE = 5
# Links need 100 * intersection >= PERCENT * union. The bounds below follow from it.
PERCENT = 80
CROWD = 100  # keys of more sets than this do not pair all of them
PAIRS = 1 << 18  # about how many pairs leave in one batch
ROWS = 1000  # texts or sets that a task passes to Python at once
PREFIX_ELEMENTS = 1 << 20  # about how many prefix elements leave in one batch
BLOCK_SETS, BLOCK_ELEMENTS = 1000, 1 << 18  # about what one side of a block comparison holds
COLUMNS = 4096  # of the matrix that bounds intersections

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; a shorter text is one shingle as a whole."""
    words = text.lower().split()
    n = len(words) - SHINGLE + 1
    if n < 1:
        return np.array([xxh3_64_intdigest(b" ".join(words), seed=len(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    total = hashes[:n] * FACTORS[0]
    for i in range(1, SHINGLE):
        total += hashes[i:i + n] * FACTORS[i]
    return np.unique(mixed(total))


def prefix(elements: np.ndarray) -> np.ndarray:
    """The lowest elements of a sorted set: as many as a linked set can lack, a tenth of the set, and one."""
    n = len(elements)
    return elements[:n * (100 - PERCENT) // 100 + n // 10 + 1]


# How many prefix elements a set of n_shingles has in common with any set it links to, at least: the
# tenth and one of the smallest set that can link to it.
COMMON = f"(n_shingles * {PERCENT} + 99) div 1000 + 1"


def parity(elements: np.ndarray) -> np.ndarray:
    """A bit map of about one bit per element: whether an odd number of elements falls on the bit."""
    bits = 1 << max(6, (len(elements) - 1).bit_length())
    places = (elements & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8), bitorder="little")


def may_link(x: np.ndarray, y: np.ndarray, elements: int) -> bool:
    """Whether sets with these bit maps, of so many elements together, can overlap enough.

    The longer map is folded to the length of the other. Each bit that differs then stands for at
    least one element that only one of the sets has.
    """
    while len(x) != len(y):
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return (100 + PERCENT) * int(np.bitwise_count(x ^ y).sum()) <= (100 - PERCENT) * elements


def _node(elements: np.ndarray) -> int:
    return xxh3_64_intdigest(elements.tobytes()) >> 1


def _set_batches(batches: Iterator[pa.RecordBatch], with_elements: bool) -> Iterator[pa.RecordBatch]:
    """Replace the text in the first column by the number of shingles, the set's node, its elements and bit map."""
    for rows in batches:
        sets = [shingle_set(text) for text in text_bytes(rows.column(0))]
        columns = {"n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                   "node": pa.array([_node(s) if len(s) else None for s in sets], pa.int64())}
        if with_elements:
            columns["elements"] = pa.array([s.tobytes() for s in sets], pa.binary())
            columns["parity"] = pa.array([parity(s).tobytes() for s in sets], pa.binary())
        yield pa.RecordBatch.from_arrays([*rows.columns[1:], *columns.values()],
                                         names=[*rows.schema.names[1:], *columns])


def _prefix_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefix elements, each once per batch with a node that has it and the batch's other nodes that do."""
    prefixes, n = {}, 0

    def batch() -> pa.RecordBatch:
        element = np.concatenate([*prefixes.values()])
        node = np.repeat(np.array([*prefixes], np.int64), [len(p) for p in prefixes.values()])
        order = np.argsort(element)
        element, node = element[order].view(np.int64), node[order]
        first = np.concatenate([[True], element[1:] != element[:-1]])
        starts = np.flatnonzero(first)
        ends = np.cumsum(~first)[np.append(starts[1:], len(element)) - 1]
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        others = pa.ListArray.from_arrays(pa.array(offsets), pa.array(node[~first]), mask=pa.array(offsets[1:] == offsets[:-1]))
        return pa.RecordBatch.from_arrays([pa.array(element[starts]), pa.array(node[starts]), others],
                                          names=["element", "node", "others"])

    for rows in batches:
        for text in text_bytes(rows.column(0)):
            if len(s := shingle_set(text)) and (node := _node(s)) not in prefixes:
                prefixes[node] = prefix(s).copy()
                n += len(prefixes[node])
            if n > PREFIX_ELEMENTS:
                yield batch()
                prefixes, n = {}, 0
    if prefixes:
        yield batch()


def _pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of the nodes in each ascending list; in long lists only those with the first or last node."""
    found, n = [np.empty((2, 0), np.int64)], 0

    def batch() -> pa.RecordBatch:
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    for rows in batches:
        for nodes in rows.column("nodes"):
            x = nodes.values.to_numpy()
            if len(x) <= CROWD:
                found.append(x[np.stack(np.triu_indices(len(x), 1))])
            else:
                found += [np.stack([np.full(len(x) - 1, x[0]), x[1:]]), np.stack([x[:-1], np.full(len(x) - 1, x[-1])])]
            n += found[-1].shape[1]
            if n > PAIRS:
                yield batch()
                found, n = found[:1], 0
    yield batch()


def linked(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets overlap enough."""
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= PERCENT * (len(x) + len(y) - both)


def _linked_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets overlap enough."""
    for rows in batches:
        keep = [linked(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64))
                for x, y in zip(rows.column("x"), rows.column("y"))]
        yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _near_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose bit maps allow enough overlap."""
    for rows in batches:
        keep = [may_link(np.frombuffer(x.as_py(), np.uint8), np.frombuffer(y.as_py(), np.uint8), n)
                for x, y, n in zip(rows.column("x"), rows.column("y"), rows.column("n").to_pylist())]
        yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def key_holders(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``nodes``: the different ascending lists of two or more nodes that have some key.

    Any two linked nodes are together in a list. ``sets`` has the ``n_shingles`` of each node.
    """
    same = Window.partitionBy("element")
    shared = (docs.select("text").mapInArrow(_prefix_batches, "element long, node long, others array<long>")
              .select("*", F.sum(1 + F.coalesce(F.array_size("others"), F.lit(0))).over(same).alias("holders"),
                      (F.min("node").over(same) != F.max("node").over(same)).alias("apart"),
                      F.count("others").over(same).alias("together"))
              .where("apart OR together > 0")
              .select("element", "holders", F.explode(F.concat(F.array("node"), F.coalesce("others", F.array().cast("array<long>"))))
                      .alias("node")))
    sizes = sets.where("node IS NOT NULL").groupBy("node").agg(F.max("n_shingles").alias("n_shingles"))
    # Elements come in one order for all sets, the rarest first. Without the last ones, fewer than
    # linked sets have in common, they still have one in common.
    keys = (shared.groupBy("node").agg(F.sort_array(F.collect_set(F.struct("holders", "element"))).alias("found"))
            .join(sizes, "node").withColumn("spare", F.size("found") - F.expr(COMMON)).where("spare >= 0")
            .select("node", F.explode(F.expr("slice(found.element, 1, int(spare) + 1)")).alias("element")))
    return materialize(keys.groupBy("element").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
                       .where(F.size("nodes") > 1).select("nodes").distinct(), "holders")


def linked_pairs(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """Those of the pairs (``a``, ``b``) of nodes whose sets link."""
    def side(node: str, column: str, value: str, *more) -> DataFrame:
        return elements.select(F.col("node").alias(node), F.col(column).alias(value), *more)

    size = F.col("n_shingles")
    near = (pairs.join(side("a", "parity", "x", size.alias("m")), "a").join(side("b", "parity", "y", size.alias("n")), "b")
            .where(f"100 * least(m, n) >= {PERCENT} * greatest(m, n)").select("a", "b", "x", "y", (F.col("m") + F.col("n")).alias("n")))
    near = materialize(near.mapInArrow(_near_batches, "a long, b long"), "near")
    return materialize(near.join(side("a", "elements", "x"), "a").join(side("b", "elements", "y"), "b")
                       .mapInArrow(_linked_batches, "a long, b long"), "links")


def _block_links(rows: pa.Table) -> pa.Table:
    """Links that join the components of two blocks' sets; sets of one component are not compared."""
    sets = [np.frombuffer(e.as_py(), np.uint64) for e in rows["elements"]]
    node, label, block = (rows[c].to_numpy().copy() for c in ("node", "root", "block"))
    size = np.array([len(s) for s in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[column] > 1
    column = (np.cumsum(n > 1) - 1)[column[shared]] % COLUMNS
    width = int(column.max(initial=0)) + 1
    cells = np.bincount(np.repeat(np.arange(len(sets)), size)[shared] * width + column, minlength=len(sets) * width)
    cells = cells.reshape(len(sets), width).astype(np.float32)
    left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    # Elements that share a column can only raise the product; the factor covers its rounding.
    most = cells[left] @ cells[right].T * np.float32(1.001)
    fits = (100 + PERCENT) * most >= PERCENT * (size[left][:, None] + size[right])
    found = []
    for i, near in zip(left, fits):
        while len(at := np.flatnonzero(near & (label[right] != label[i]))):
            j = right[at[0]]
            near[at[0]] = False
            if linked(sets[i], sets[j]):
                found.append((node[i], node[j]))
                label[label == label[j]] = label[i]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def missed_links(holders: DataFrame, elements: DataFrame, roots: DataFrame) -> DataFrame | None:
    """Links (``a``, ``b``) that join all components of ``roots`` between which any link exists.

    ``elements`` holds the sets by node. Only nodes of long lists of ``holders`` were not all paired.
    Where such a list reaches across components its nodes form a crowd, with those of other lists
    that share a node, and each crowd is compared block by block. None if there is no crowd.
    """
    sets = elements.join(broadcast_if_small(roots), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"), "elements")
    lists = holders.where(F.size("nodes") > CROWD).select(F.xxhash64("nodes").alias("element"), F.explode("nodes").alias("node"))
    crowded = materialize(lists.join(broadcast_if_small(roots), "node", "left").select(
        "element", "node", F.coalesce("root", "node").alias("root")), "crowded")
    shared = materialize(crowded.groupBy("element").agg(F.min("node").alias("hub"), F.min("root").alias("low"),
                                                       F.max("root").alias("high"))
                         .where("low < high").select("element", "hub"), "shared")
    if shared.isEmpty():
        return None
    crowds = components(crowded.join(broadcast_if_small(shared), "element")
                        .select(F.col("node").alias("a"), F.col("hub").alias("b")))
    crowds = crowds.select("node", F.col("root").alias("crowd"))
    sizes = elements.select("node", "n_shingles").join(broadcast_if_small(crowds), "node").groupBy("crowd").agg(F.ceil(
        F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_ELEMENTS)).alias("blocks"))
    crowds = materialize(crowds.join(broadcast_if_small(materialize(sizes, "sizes")), "crowd"), "crowds")
    blocks = (sets.join(broadcast_if_small(crowds), "node")
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    return materialize(blocks.groupBy("crowd", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
                       .applyInArrow(_block_links, "a long, b long"), "missed")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` and the row's locator, one row per row of ``docs``.

    Documents link when their sets of distinct five-word shingles (A-Z lower-cased) have a Jaccard
    similarity of 0.8 or more. ``component_id`` is the smallest ``doc_id`` that links reach. Texts
    without words link with nothing and form their own component. Rows without an id take part and
    get the component's id, null if no row in it has one. An empty table gives no rows.
    """
    # A text's set takes more memory than the text, so few are in hand at a time.
    with settings(docs.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(ROWS)}):
        docs = file_backed(docs)
        rows = located(docs.select("text", "doc_id"))
        kind = docs.schema["doc_id"].dataType.simpleString()
        sets = materialize(rows.mapInArrow(partial(_set_batches, with_elements=False),
                           f"doc_id {kind}, _file string, _row long, n_shingles long, node long"), "sets")
        holders = key_holders(docs, sets)

        # Only sets with a common key are built again for the comparison, each from one of its documents.
        wanted = holders.select(F.explode("nodes").alias("node")).distinct()
        places = materialize(sets.join(wanted, "node").groupBy("node").agg(F.min(F.struct(*LOCATOR)).alias("p"))
                             .select("p.*"), "places")
        elements = materialize(rows.join(broadcast_if_small(places), list(LOCATOR)).select("text").mapInArrow(
            partial(_set_batches, with_elements=True), "n_shingles long, node long, elements binary, parity binary"), "elements")
        pairs = materialize(holders.mapInArrow(_pair_batches, "a long, b long").distinct(), "pairs")
        links = linked_pairs(pairs, elements)
        roots = components(links)
        if (missed := missed_links(holders, elements, roots)) is not None:
            roots = components(links.unionByName(missed))

        sets = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        smallest = materialize(sets.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("smallest")),
                               "smallest")
        return sets.join(smallest, "root", "left").select(
            "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
            .alias("component_id"), *LOCATOR)


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every component, the one with its smallest id; columns unchanged.

    Texts without words all stay. Of rows that repeat that id the first in the files stays; rows
    without an id stay only where their component has none.
    """
    docs = file_backed(docs)
    found = materialize(near_duplicates(docs), "components")
    first = found.where("n_shingles > 0 AND doc_id <=> component_id").groupBy("component_id", "doc_id").agg(
        F.min(F.struct(*LOCATOR)).alias("p")).select("p.*")
    dropped = materialize(found.where("n_shingles > 0").select(*LOCATOR).join(first, list(LOCATOR), "left_anti"),
                          "dropped")
    return (located(docs.select(F.struct("*").alias("doc")))
            .join(broadcast_if_small(dropped), list(LOCATOR), "left_anti").select("doc.*"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near duplicates of every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id")
