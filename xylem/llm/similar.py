"""Exact n-gram Jaccard join by parity sketches.

Documents link when their sets of five-word shingles have a Jaccard
similarity of ``MIN_SIMILARITY`` percent or more.  Two linked sets of sizes a
and b differ in at most (a + b) / 7 shingles.

A sketch deals a document's shingle hashes out to many lanes and XORs
those within a lane.  A shingle that only one of two documents has changes one lane,
so the lanes in which two sketches differ never outnumber the shingles in
which the sets differ.  By the pigeonhole principle linked documents then
agree in many of any third of their lanes.  Sketches are joined on single
lanes per size band, and only documents that share enough lanes with others
go on.  Pairs are checked against one-bit-per-lane sketches first and then
against the sets themselves, so the result is exact up to 64-bit hash collisions.

Lanes that many documents share are tried last, which keeps common
passages out of the join, and equal sets count as one node.  A group of
near copies is first linked through one member.  Groups that stay apart although
they share enough lanes are then compared by their closest pair, again and again until
that adds no link; only between what is still apart are all pairs formed, each in the
first lane that its nodes share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xylem.llm.arrow import pieces
from xylem.llm.common import free_name, release_finished, shuffle_partitions
from xylem.llm.components import connected
from xylem.llm.shingles import mix, shingle_hashes
from xylem.session import materialize

#: Least similarity of a link, in percent; the bounds below are worked out for it.
MIN_SIMILARITY = 75
#: Documents whose lanes are counted to find common ones, and how many of them must share a common lane.
SAMPLE_DOCS, COMMON_IN = 5000, 10
#: Bits of the sketch that pairs are compared by.
SKETCH_BITS = 1024
#: A node's least tried lanes, which go with it; NO_LANE fills them up.
LEAST_LANES, NO_LANE = 16, 2**64 - 1
#: Lanes that a task gathers before it sends them.
FLUSH_LANES = 2_000_000
#: Pairs that a task gathers before it sends them.
FLUSH_PAIRS = 500_000
NO_ID = 2**63 - 1
#: Rows of ids (up to 24 bytes each) that are few enough to send to all executors.
BROADCAST_ROWS = 1_000_000
#: Sets that a task compares with one other.
COMPARED_TOGETHER = 1000
#: Classes of components, by their ids, for which a node counts shared lanes: the bits of a long.
CLASSES = 64


def node_of(shingles: np.ndarray) -> int:
    """An id for a set of shingles: its hash as a signed 64-bit integer, 0 for the empty set."""
    if not len(shingles):
        return 0
    total = np.sum(mix(shingles + np.uint64(1)), dtype=np.uint64, keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def _signed(value: int) -> int:
    """An unsigned 64-bit integer as the long with the same bits."""
    return value - 2**64 if value >= 2**63 else value


def _bands(size: int) -> set[int]:
    """Size bands (powers of 16) of a document: its own, and that of its smallest possible partner."""
    return {(size.bit_length() - 1) // 4, ((-(-3 * size // 4)).bit_length() - 1) // 4}


def lanes(shingles: np.ndarray, band: int) -> np.ndarray:
    """Sorted distinct ``shingles`` as the parity of each lane that has any, in lane order."""
    shift = np.uint64(64 - max(16, 4 * band + 8))  # many more lanes than a document of the band has shingles
    lane = shingles >> shift
    starts = np.flatnonzero(np.r_[True, lane[1:] != lane[:-1]])
    parity = np.bitwise_xor.reduceat(shingles, starts)
    return mix(parity + mix(lane[starts] + np.uint64(band << 48)))


def _tried(shingles: np.ndarray, band: int, common: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The lanes that a document is joined on.

    A third of its size may differ; it tries a sixteenth more, so a linked
    partner agrees in at least ``_shared_at_least`` of them.
    """
    found, size = lanes(shingles, band), len(shingles)
    if len(common):
        at = np.minimum(np.searchsorted(common, found), len(common) - 1)
        last = common[at] == found
        if last.any():
            found = np.r_[found[~last], found[last][np.argsort(rank[at[last]])]]
    return found[:size // 3 + 1 + size // 16]


def _all_tried(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The distinct lanes that a document is joined on in any of its bands, in ascending order."""
    return np.unique(np.concatenate([_tried(shingles, band, *common) for band in _bands(len(shingles))]))


def _shared_at_least(size):
    """Lanes that a document of ``size`` shingles shares with any linked partner."""
    return F.floor(F.ceil(size * 0.75) / 16) + 1


def sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles in each of ``SKETCH_BITS`` lanes, one bit a lane."""
    counts = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(counts & 1).tobytes()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in pieces(batches):
        yield batch, [np.unique(s) for s in shingle_hashes(batch.column("text"))]


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(id, version, n_shingles, node) of each row of (id, version, text)."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches):
            yield pa.record_batch([batch.column("id"), batch.column("version"), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([node_of(s) for s in sets], pa.int64())],
                                  names=["id", "version", "n_shingles", "node"])

    return docs.mapInArrow(measure, "id long, version long, n_shingles long, node long")


def common_lanes(docs: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Lanes that many documents of a sample share, sorted, and their order by frequency.

    They only set the order in which lanes are tried, so the sample doesn't
    affect the result.  Their number is bounded by the size of the sample.
    """
    def all_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches):
            found = [lanes(s, band) for s in sets if len(s) for band in _bands(len(s))]
            values, counts = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(counts)], names=["lane", "n"])

    rows = (docs.sample(min(1.0, SAMPLE_DOCS / max(total, 1)), seed=11).mapInArrow(all_lanes, "lane long, n long")
            .groupBy("lane").agg(F.sum("n").alias("n")).filter(F.col("n") >= COMMON_IN).collect())
    lane = np.array([r["lane"] for r in rows], np.int64).view(np.uint64)
    count = np.array([r["n"] for r in rows], np.int64)
    order = np.argsort(lane)
    lane, rank = lane[order], np.empty(len(rows), np.int64)
    rank[np.lexsort((lane, count[order]))] = np.arange(len(rows))
    return lane, rank


def _groups(lane: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (lane, node) rows sorted by lane, and which of them begin a lane."""
    order = np.lexsort((node, lane))
    lane, node = lane[order], node[order]
    new = np.r_[True, (lane[1:] != lane[:-1]) | (node[1:] != node[:-1])][:len(lane)]
    lane, node = lane[new], node[new]
    return lane, node, np.r_[True, lane[1:] != lane[:-1]][:len(lane)]


def _shared(node: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From rows grouped by lane: the nodes that share lanes with others, and how many."""
    alone = first & np.r_[first[1:], True][:len(first)]
    return np.unique(node[~alone], return_counts=True)


def shared_lanes(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], n: int) -> DataFrame:
    """(node, lanes): how many of its tried lanes a node shares with others, in one row or several.

    Lanes travel as packed arrays, one for each task that receives them.
    Nodes that share a lane within a sending task are counted there, and only one
    of them goes on to meet those of other tasks; however many near copies
    there are, a receiving task gets a few rows of each lane.  The one that goes on, the
    least, may be counted twice.  Only the low half of a lane's hash travels: two that
    agree by chance cost a comparison, no more.
    """
    def flush(lane: list[np.ndarray], node: list[np.ndarray]) -> pa.RecordBatch:
        lanes_, nodes, first = _groups(np.concatenate(lane), np.concatenate(node))
        counted = [x.astype(np.int64).tobytes() for x in _shared(nodes, first)]
        lanes_, nodes = lanes_[first], nodes[first]
        cuts = np.searchsorted(lanes_, np.array([(i << 64) // n for i in range(1, n)], np.uint64)).tolist()
        rows = [(int(nodes[0]) % n, None, *counted)] + [
            (i, lanes_[a:b].astype(np.uint32).tobytes(), nodes[a:b].tobytes(), None)
            for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(lanes_)], strict=True)) if b > a]
        return pa.record_batch([pa.array(c, k) for c, k in zip(
            zip(*rows, strict=True), (pa.int32(), *[pa.binary()] * 3), strict=True)], names=["part", "lanes", "nodes", "counts"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane, node, held = [], [], 0
        for _, sets in _sets(batches):
            for shingles in sets:
                for band in _bands(len(shingles)) if len(shingles) else ():
                    lane.append(_tried(shingles, band, *common))
                    node.append(np.full(len(lane[-1]), node_of(shingles)))
                    held += len(lane[-1])
                if held >= FLUSH_LANES:
                    yield flush(lane, node)
                    lane, node, held = [], [], 0
        if held:
            yield flush(lane, node)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane, node = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        names = ["node", "lanes"]
        for batch in batches:
            for lanes_, nodes, counts in zip(*(batch.column(c) for c in ("lanes", "nodes", "counts")), strict=True):
                if counts.is_valid:
                    yield pa.record_batch([pa.array(np.frombuffer(v.as_buffer(), np.int64)) for v in (nodes, counts)],
                                          names=names)
                else:
                    lane.append(np.frombuffer(lanes_.as_py(), np.uint32))
                    node.append(np.frombuffer(nodes.as_py(), np.int64))
        _, nodes, first = _groups(np.concatenate(lane), np.concatenate(node))
        yield pa.record_batch([pa.array(x) for x in _shared(nodes, first)], names=names)

    return (docs.mapInArrow(send, "part int, lanes binary, nodes binary, counts binary")
            .repartition(n, "part").mapInArrow(meet, "node long, lanes long"))


def _hubs(sets: DataFrame) -> DataFrame:
    """(node, hub) for the nodes of ``sets`` that share one of their least lanes: the node that heads most of these.

    A lane is headed by the node that shares the largest part of its own lanes
    (``lanes`` of ``tried``).  Among near copies that is the text from which
    the others were made, and most of them are similar to it even where they are
    not to each other.  Ties go to the largest node, as small ones may have been counted twice.
    """
    shared = F.least(F.lit(1000), F.floor(1000 * F.col("lanes") / F.col("tried")))
    least = sets.select("node", shared.alias("shared"), F.explode("least").alias("lane")).filter(
        F.col("lane") != F.lit(_signed(NO_LANE)))
    heads = least.groupBy("lane").agg(F.max(F.struct("shared", "node"))["node"].alias("hub"))
    return (least.join(heads, "lane").filter("node != hub")
            .groupBy("node", "hub").agg(F.count(F.lit(1)).alias("lanes"))
            .groupBy("node").agg(F.max(F.struct("lanes", "hub"))["hub"].alias("hub")))


def _few(df: DataFrame) -> DataFrame:
    """``df``, to be sent to all executors if it has few rows; it must be stored and narrow."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _verified(pairs: DataFrame, sets: DataFrame, n: int) -> DataFrame:
    """Those of the distinct node pairs (a, b), which are stored, whose sets are similar enough.

    The sets of all b move to that of their a.  A node in many pairs is sent to
    several tasks, each of which compares it with some of its partners.
    """
    counts = materialize(pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / COMPARED_TOGETHER).alias("tasks")))
    pairs = materialize(pairs.join(_few(counts), "a").select(
        "a", "b", F.pmod(F.xxhash64("b"), "tasks").alias("task")))
    shingles = sets.select("node", "shingles")
    ones = (shingles.join(_few(counts.withColumnRenamed("a", "node")), "node")
            .select(F.col("node").alias("a"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"),
                    F.lit(None).cast("long").alias("b"), "shingles"))
    others = shingles.join(_few(pairs.withColumnRenamed("b", "node")), "node").select(
        "a", "task", F.col("node").alias("b"), "shingles")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, one_key = np.zeros(0, np.uint64), None
        for batch in pieces(batches, "shingles"):
            keep = []
            for a, task, is_other, packed in zip(
                    batch.column("a").to_pylist(), batch.column("task").to_pylist(),
                    batch.column("b").is_valid().to_pylist(), batch.column("shingles"), strict=True):
                found = np.frombuffer(packed.as_buffer(), np.uint64)
                if is_other and one_key != (a, task):
                    keep.append(False)  # a shares too few lanes with anyone, so its set isn't here
                elif is_other:
                    both = np.sort(np.concatenate([one, found]), kind="stable")
                    same = int((both[1:] == both[:-1]).sum())
                    keep.append(100 * same >= MIN_SIMILARITY * (len(both) - same))
                else:
                    one, one_key = found.copy(), (a, task)
                    keep.append(False)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (ones.unionByName(others).repartition(n, "a", "task")
            .sortWithinPartitions("a", "task", F.asc_nulls_first("b")).mapInArrow(check, "a long, b long"))


def _lanes_apart(sets: DataFrame, common: tuple[np.ndarray, np.ndarray], n: int) -> DataFrame:
    """(lane, node, others) of the lanes that nodes of different components try.

    ``sets`` has each node's root, and the hub that it has been compared with;
    a lane that only these two share is left out.  ``others`` has a bit for each
    class of components that the node meets in the lane, besides its own component.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "shingles"):
            sets_ = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("shingles")]
            found = [_all_tried(s, common) for s in sets_]
            sizes = [len(f) for f in found]
            yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64)), *(
                pa.array(np.repeat(batch.column(c).to_numpy(), sizes)) for c in ("node", "root", "hub"))],
                names=["lane", "node", "root", "hub"])

    def several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            node, root, hub = (table.column(c).to_numpy() for c in ("node", "root", "hub"))
            starts, sizes = _runs(table.column("lane").to_numpy())
            apart = np.minimum.reduceat(root, starts) != np.maximum.reduceat(root, starts)
            two = np.flatnonzero(sizes == 2)
            a, b = starts[two], starts[two] + 1
            apart[two] &= (hub[a] != node[b]) & (hub[b] != node[a])
            met = pa.table([table.column("lane"), table.column("node"), pa.array(_others(root, sizes))],
                           names=["lane", "node", "others"])
            yield from met.filter(pa.array(np.repeat(apart, sizes))).to_batches()

    return (sets.select("node", "root", "hub", "shingles")
            .mapInArrow(send, "lane long, node long, root long, hub long")
            .repartition(n, "lane").sortWithinPartitions("lane")
            .mapInArrow(several, "lane long, node long, others long"))


def _bit(of: np.ndarray) -> np.ndarray:
    """The bit of each component's class."""
    return np.int64(1) << (of & (CLASSES - 1))


def _others(root: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For rows grouped in lanes of ``sizes``: the classes of the other components in the row's lane."""
    lane = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((root, lane))
    new = np.r_[True, (np.diff(lane[order]) != 0) | (np.diff(root[order]) != 0)][:len(order)]
    kinds, components = np.unique(lane[order][new] * CLASSES + (root[order][new] & (CLASSES - 1)), return_counts=True)
    once, twice = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    np.bitwise_or.at(once, kinds // CLASSES, _bit(kinds))
    kinds = kinds[components > 1]
    np.bitwise_or.at(twice, kinds // CLASSES, _bit(kinds))
    own = _bit(root)
    return once[lane] & ~own | twice[lane] & own


def _to_meet(lanes_apart: DataFrame, sizes: DataFrame, n: int) -> DataFrame:
    """(lane, node, may): the lanes in which a node has to meet others, and the classes of components in question.

    A partner shares ``_shared_at_least`` lanes, so the node meets its class in as many;
    lanes without such a class are left out.  Of the others the node leaves out its last ones, one
    fewer than a partner shares with it.  As all nodes go by the same order, the first lane that two partners
    share stays with both, and a node with hardly more lanes than a partner shares keeps only a few.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "node"):
            lane, node, others, shared = (table.column(c).to_numpy() for c in ("lane", "node", "others", "shared"))
            order = np.lexsort((lane.view(np.uint64), node))
            lane, node, others, shared = lane[order], node[order], others[order], shared[order]
            starts, sizes = _runs(node)
            may = np.zeros(len(starts), np.int64)
            for i in range(CLASSES):
                may |= np.where(np.add.reduceat(others >> i & 1, starts) >= shared[starts], _bit(np.int64(i)), 0)
            may = np.repeat(may, sizes)
            met = others & may != 0
            lane, node, may, shared = lane[met], node[met], may[met], shared[met]
            starts, sizes = _runs(node)
            first = np.arange(len(node)) - np.repeat(starts, sizes) <= np.repeat(sizes, sizes) - shared
            yield pa.record_batch([pa.array(c[first]) for c in (lane, node, may)], names=["lane", "node", "may"])

    return (lanes_apart.join(_few(sizes.select("node", _shared_at_least(F.col("size")).alias("shared"))), "node")
            .repartition(n, "node").sortWithinPartitions("node").mapInArrow(choose, "lane long, node long, may long"))


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str = "lane") -> Iterator[pa.Table]:
    """The same rows, sorted by ``key``, cut only where its value changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy()
        if not len(values):
            continue
        last = int(np.searchsorted(values, values[-1]))
        if last or held and held[-1].column(key)[-1].as_py() != values[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value starts in sorted ``values``, and its number of rows."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    return starts, np.diff(np.r_[starts, len(values)])


def _row_pairs(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of the same lane, in blocks of bounded size."""
    two = starts[sizes == 2]
    yield two, two + 1
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        for i in range(0, size, 256):
            for j in range(i, size, 1024):
                x, y = np.meshgrid(np.arange(i, min(i + 256, size)), np.arange(j, min(j + 1024, size)), indexing="ij")
                yield start + x[x < y], start + y[x < y]


def _met_before(least: np.ndarray, x: np.ndarray, y: np.ndarray, lane: np.ndarray) -> np.ndarray:
    """Whether rows ``x`` and ``y`` also share one of their least lanes below ``lane``."""
    both = np.sort(np.concatenate([least[x], least[y]], axis=1), axis=1)
    return ((both[:, 1:] == both[:, :-1]) & (both[:, 1:] < lane[:, None])).any(axis=1)


def _closest(found: np.ndarray) -> np.ndarray:
    """Of rows (root, other root, distance, a, b), the one of least distance for each pair of roots."""
    found = found[np.lexsort(found.T[::-1])]
    return found[np.r_[True, (found[1:, :2] != found[:-1, :2]).any(axis=1)][:len(found)]]


def _pairs_apart(members: DataFrame, n: int, closest: bool) -> DataFrame:
    """Node pairs (a, b) that share a lane but no component, and may be similar by their sketches.

    ``members`` has (lane, node, root, now, size, sketch, least, may): ``may`` goes by
    the components ``root``, ``now`` has those of today.  Pairs are formed and
    compared in blocks within a task.  A pair leaves it only from the first lane that
    its nodes share, as far as their least lanes tell, so hardly any comes twice.
    With ``closest`` each pair of components gives only its closest nodes.
    """
    names = ["one", "other", "distance", "a", "b"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = [], 0

        def gathered() -> pa.RecordBatch:
            found = np.concatenate([np.zeros((0, 5), np.int64), *seen])
            return pa.record_batch([pa.array(c) for c in (_closest(found) if closest else found).T], names=names)

        for table in _whole_groups(batches):
            lane, node, root, now, size, may_link = (
                table.column(c).to_numpy() for c in ("lane", "node", "root", "now", "size", "may"))
            bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)
            least = table.column("least").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, LEAST_LANES)
            for x, y in _row_pairs(*_runs(lane)):
                may = (may_link[x] & _bit(root[y]) != 0) & (may_link[y] & _bit(root[x]) != 0) & (now[x] != now[y])
                may &= 100 * np.minimum(size[x], size[y]) >= MIN_SIMILARITY * np.maximum(size[x], size[y])
                x, y = x[may], y[may]
                differ = np.bitwise_count(bits[x] ^ bits[y]).sum(axis=1, dtype=np.int64)
                near = 7 * differ <= size[x] + size[y]
                x, y, differ = x[near], y[near], differ[near]
                new = ~_met_before(least, x, y, lane[x].view(np.uint64))
                x, y, differ = x[new], y[new], differ[new]
                x, y = np.where(now[x] < now[y], x, y), np.where(now[x] < now[y], y, x)
                found = np.stack([now[x], now[y], 10000 * differ // (size[x] + size[y]), node[x], node[y]], axis=1)
                seen.append(_closest(found) if closest else found)
                held += len(seen[-1])
                if held > FLUSH_PAIRS:
                    yield gathered()
                    seen, held = [], 0
        yield gathered()

    pairs = (members.select("lane", "node", "root", "now", "size", "sketch", "least", "may").repartition(n, "lane")
             .sortWithinPartitions("lane").mapInArrow(compare, ", ".join(f"{c} long" for c in names)))
    if closest:
        return pairs.groupBy("one", "other").agg(F.min(F.struct("distance", "a", "b")).alias("pair")).select("pair.a", "pair.b")
    return pairs.select("a", "b").distinct()


def _with_sets(docs: DataFrame, ids: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(node, size, tried, least, sketch, shingles) of the documents whose id is in ``ids``.

    ``tried`` is the number of lanes that the node is joined on, ``least`` has the first of them.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches):
            sets = [s for s in sets if len(s)]
            tried = [_all_tried(s, common) for s in sets]
            least = [np.r_[t[:LEAST_LANES], np.full(max(0, LEAST_LANES - len(t)), NO_LANE, np.uint64)].view(np.int64)
                     for t in tried]
            yield pa.record_batch([
                pa.array([node_of(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([len(t) for t in tried], pa.int64()), pa.array(least, pa.list_(pa.int64())),
                pa.array([sketch(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["node", "size", "tried", "least", "sketch", "shingles"])

    return docs.join(_few(ids), "id", "left_semi").mapInArrow(
        collect, "node long, size long, tried long, least array<long>, sketch binary, shingles binary")


def _address(text: str) -> tuple[Column, Column]:
    """A row's id, NULL after all others, and its text's hash, which tells rows with a repeated id apart."""
    return (F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), F.xxhash64(F.coalesce(F.col(text), F.lit(""))))


def _rooted(docs: DataFrame, text: str) -> DataFrame:
    """(id, version, n_shingles, root) of each row of ``docs``: its address, and the node that stands for its group."""
    n = shuffle_partitions(docs.sparkSession)
    id_, version = _address(text)
    rows = docs.select(id_.alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    own = materialize(shingle_sets(docs.select(
        id_.alias("id"), version.alias("version"), F.coalesce(F.col(text), F.lit("")).alias("text"))))
    nodes = own.filter("n_shingles > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("size"))

    common = common_lanes(rows, own.count())
    likely = materialize(shared_lanes(rows, common, n).groupBy("node").agg(F.sum("lanes").alias("lanes"))
                         .join(nodes, "node").filter(F.col("lanes") >= _shared_at_least(F.col("size")))
                         .select("node", "id", "lanes"))
    release_finished(docs.sparkSession)
    sets = materialize(_with_sets(rows, likely.select("id"), common))

    # First each node with the one that heads most of its lanes: a group of copies falls together.
    hubs = materialize(_hubs(sets.join(_few(likely.select("node", "lanes")), "node")))
    release_finished(docs.sparkSession)
    links = materialize(_verified(hubs.select(F.col("hub").alias("a"), F.col("node").alias("b")), sets, n))
    roots = connected(links)
    release_finished(docs.sparkSession)

    # Then whatever shares a lane but lies apart.
    placed = (sets.join(_few(hubs), "node", "left").withColumn("hub", F.coalesce("hub", "node"))
              .join(_few(roots), "node", "left").withColumn("root", F.coalesce("root", "node")))
    sizes = materialize(placed.select("node", "size"))
    members = materialize(_to_meet(_lanes_apart(placed, common, n), sizes, n)).join(
        placed.select("node", "root", "size", "sketch", "least"), "node")

    def linked(closest: bool) -> DataFrame:
        now = members.join(_few(roots.withColumnRenamed("root", "now")), "node", "left").withColumn(
            "now", F.coalesce("now", "node"))
        return materialize(_verified(materialize(_pairs_apart(now, n, closest)), sets, n))

    while not (more := linked(closest=True)).isEmpty():
        links = links.unionByName(more)
        roots = connected(links)
        release_finished(docs.sparkSession)
    roots = connected(links.unionByName(linked(closest=False)))

    return own.join(roots, "node", "left").select(
        "id", "version", "n_shingles", F.coalesce("root", "node").alias("root"))


def similar_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents joined into groups by links of similarity, over any number of steps.

    Returns one row per row of ``docs``: doc_id, n_shingles (size of its
    set) and component_id, the smallest doc_id of its group.  NULL and empty
    texts have no shingles and are alone.  A NULL doc_id comes after all others.
    """
    grouped = _rooted(docs, text)
    first = grouped.filter("n_shingles > 0").groupBy("root").agg(F.min("id").alias("first"))
    return grouped.join(first, "root", "left").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "n_shingles",
        F.when(F.col("n_shingles") == 0, F.nullif("id", F.lit(NO_ID)))
        .otherwise(F.nullif("first", F.lit(NO_ID))).alias("component_id"))


def one_per_group(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with only the first row, by doc_id, of each group of similar texts.

    Each row is judged by its own text, whether its doc_id is NULL, repeated or
    neither.  A NULL doc_id comes after all others, and rows with one doc_id are ordered by
    their texts' hashes.  Documents without words all stay.
    """
    grouped = _rooted(docs, text).filter("n_shingles > 0")
    first = grouped.groupBy("root").agg(F.min(F.struct("id", "version")).alias("first"))
    listed = materialize(
        grouped.groupBy("root", "id", "version").agg(F.count(F.lit(1)).alias("n")).join(first, "root")
        .select("id", "version", (F.struct("id", "version") == F.col("first")).alias("stays"), "n")
        .filter("not stays or n > 1").select("id", "version", "stays"))
    id_, version = free_name(docs, "listed_id"), free_name(docs, "listed_version")
    here = [a == F.col(b) for a, b in zip(_address(text), (id_, version), strict=True)]
    once = docs.join(_few(listed.select(F.col("id").alias(id_), F.col("version").alias(version))), here, "left_anti")
    # Of equal rows that are first in their group, one stays.
    equal = docs.join(_few(listed.filter("stays").select(F.col("id").alias(id_), F.col("version").alias(version))),
                      here, "left_semi")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return once.unionByName(equal.groupBy(*[a.alias(b) for a, b in zip(_address(text), (id_, version), strict=True)])
                            .agg(F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")).select("row.*"))
