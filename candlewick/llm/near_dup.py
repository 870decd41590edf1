"""Near duplicates: an n-gram Jaccard join with Bayesian pruning of candidates.

Documents are sets of word shingles.  Those with equal sets are one node.  Nodes that agree on
a band of MinHash values are candidates; their values are compared step by step, and a pair is
dropped as soon as its similarity is unlikely to reach the threshold.  What the others connect is
verified on the full shingle sets.  Groups of any size are worked in blocks of bounded size, and
each block gives a row or two per member, never one per pair.  Candidates only need to be connected,
so a node that is found leaves the search; exact link counts take every pair of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.hashing import distinct, mixed, shingle_hashes, slices, word_hashes
from candlewick.llm.store import saved, text_of

HASHES = 96
BAND = 4  # a band of four 16-bit values is one 64-bit number
STEP = 16  # values compared before each decision
BUCKET = 1 << 16  # nodes of a band's bucket that one block holds
SEARCHED = 64  # larger blocks are searched from node to node instead of pair by pair
BLOCK = 4096  # candidates of a group that one block holds
CONTENT = 1 << 21  # shingles that one block holds, unless one set is larger
TILE = 512  # sets whose intersections are counted at once
_SEEDS = mixed(np.arange(1, HASHES + 1)).astype(np.uint32) | np.uint32(1)


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """How many of the first 16, 32, ... values must agree for a pair to stay.

    With a uniform prior, m of n matches leave a probability of P(Binomial(n + 1, threshold)
    <= m) that the similarity reaches the threshold; below the tolerance the pair is dropped."""
    least = []
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        least.append(m)
    return least


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    values, _, bounds = distinct(*shingle_hashes(*word_hashes(texts), size))
    return values, bounds


def _signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values, the low 16 bits of each; all 0 for an empty set."""
    out = np.zeros((len(bounds) - 1, HASHES), np.uint16)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        low, starts = (values >> np.uint64(32)).astype(np.uint32), bounds[:-1][full]
        for k, seed in enumerate(_SEEDS):
            out[full, k] = np.minimum.reduceat((low ^ (seed >> np.uint32(7))) * seed, starts)
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [
        None, pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * width), pa.py_buffer(rows)])


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _nodes(docs: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Every document's set, and one node for each different set, named by its least id."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            values, bounds = _sets(batch.column(1), size)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(v, dtype=np.uint64)])
                    for v in (values, mixed(values))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds)),
                 *[pa.array((s[bounds[1:]] - s[bounds[:-1]]).astype(np.int64)) for s in sums],
                 _binary(_signatures(values, bounds))], ["id", "shingles", "set_a", "set_b", "signature"])

    kind = docs.schema["id"].dataType.simpleString()
    sets = saved(docs.mapInArrow(
        sketched, f"id {kind}, shingles long, set_a long, set_b long, signature binary"), "near-sets")
    nodes = sets.groupBy("set_a", "set_b", "shingles", "signature").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"))
    return sets.drop("signature"), saved(nodes, "near-nodes")


def _candidates(nodes: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes which may reach the threshold together."""
    kind = nodes.schema["node"].dataType.simpleString()

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bands = _matrix(batch.column(1), np.uint64)
                keys = mixed(bands + mixed(np.arange(bands.shape[1])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(np.arange(len(bands)), bands.shape[1]))),
                     pa.array(keys.ravel().astype(np.int64))], ["node", "key"])

    full = nodes.where("shingles > 0").select("node", "signature")
    keys = full.mapInArrow(banded, f"node {kind}, key long")
    shared = saved(keys.groupBy("key").count().where("count > 1"), "near-buckets")
    own, blocks = F.pmod(F.xxhash64("node"), F.col("blocks")), F.ceil(F.col("count") / BUCKET)
    members = (keys.join(shared, "key").withColumn("blocks", blocks).withColumn("own", own)
               .join(full, "node")
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                       "own", "node", "signature"))
    least = least_matches(threshold, tolerance)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            group = np.stack([table[c].to_numpy() for c in ("key", "i", "j")])
            new = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0))
            cut = int(new[-1]) + 1 if len(new) else 0  # the last group may go on in the next batch
            if cut:
                yield from _pairs(table.slice(0, cut), group[:, :cut], least)
            rest = table.slice(cut).combine_chunks().to_batches()
            held = rest[0] if rest else None
        if held is not None:
            yield from _pairs(pa.Table.from_batches([held]),
                              np.stack([held[c].to_numpy(zero_copy_only=False) for c in ("key", "i", "j")]), least)

    return saved(members.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
                 .mapInArrow(compared, f"a {kind}, b {kind}"), "near-candidates")


def _connected(count: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The first row that each of ``count`` rows is connected to by the pairs ``one``, ``two``."""
    first = np.arange(count)
    while True:
        least = np.minimum(first[one], first[two])
        if (least == first[one]).all() and (least == first[two]).all():
            return first
        np.minimum.at(first, one, least)
        np.minimum.at(first, two, least)


def _similar(value: np.ndarray, values: np.ndarray, least: list[int]) -> np.ndarray:
    """The rows of ``values`` that survive the comparison with ``value``."""
    rows, matches = np.arange(len(values)), np.zeros(len(values), np.int64)
    for step, enough in enumerate(least):
        part = slice(step * STEP, (step + 1) * STEP)
        matches += np.count_nonzero((values[:, part] if step == 0 else values[rows, part]) == value[part], axis=1)
        rows, matches = rows[matches >= enough], matches[matches >= enough]
    return rows


def _searched(values: np.ndarray, least: list[int]) -> np.ndarray:
    """The first row that each row is connected to, found from neighbour to neighbour.

    Rows leave the search when they are found, so near copies take a few passes, not one per pair."""
    first, left = np.arange(len(values)), np.arange(len(values))
    open_values = values
    while len(left):
        start, queue = left[0], [left[0]]
        left, open_values = left[1:], open_values[1:]
        while queue and len(left):
            near = _similar(values[queue.pop()], open_values, least)
            if len(near):
                first[left[near]] = start
                queue.extend(left[near])
                stay = np.ones(len(left), bool)
                stay[near] = False
                left, open_values = left[stay], open_values[stay]
    return first


def _pairs(rows: pa.Table, group: np.ndarray, least: list[int]) -> Iterator[pa.RecordBatch]:
    """Links between the members of each group of sorted rows that survive the comparison."""
    values, node, own = _matrix(rows["signature"], np.uint16), rows["node"], rows["own"].to_numpy()
    starts = np.flatnonzero(np.r_[True, (group[:, 1:] != group[:, :-1]).any(axis=0)])
    sizes = np.diff(np.r_[starts, len(values)])
    first = np.arange(len(values))
    for a, size in zip(starts[sizes > SEARCHED], sizes[sizes > SEARCHED]):
        first[a:a + size] = a + _searched(values[a:a + size], least)
    few, across, found = np.repeat(sizes <= SEARCHED, sizes), group[1] != group[2], []
    for apart in range(1, min(SEARCHED, len(values))):
        one = np.flatnonzero((group[:, apart:] == group[:, :-apart]).all(axis=0) & few[apart:])
        if not len(one):
            break
        # Two blocks meet to compare across; within a block its own group does.
        one = one[~across[one] | (own[one] != own[one + apart])]
        matches = np.zeros(len(one), np.int64)
        for step, enough in enumerate(least):
            part = slice(step * STEP, (step + 1) * STEP)
            matches += (values[one, part] == values[one + apart, part]).sum(axis=1)
            one, matches = one[matches >= enough], matches[matches >= enough]
        found.append((one, one + apart))
    if found:
        first = np.minimum(first, _connected(len(values), *(np.concatenate(x) for x in zip(*found))))
    linked = np.flatnonzero(first != np.arange(len(first)))
    yield pa.RecordBatch.from_arrays(
        [node.take(pa.array(i)).combine_chunks() for i in (linked, first[linked])], ["a", "b"])


def _common(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray], known: int,
            shape: tuple[int, int]) -> np.ndarray:
    """How many values each of some sets shares with each of some others; ``shape`` says how many.

    Sets come as ``(row, value)`` with values below ``known``; a bounded number counts at a time."""
    held = [np.zeros(known, bool) for _ in range(2)]
    for mark, (_, value) in zip(held, (one, two)):
        mark[value] = True
    shared = np.flatnonzero(held[0] & held[1])
    code = np.full(known, -1)
    code[shared] = np.arange(len(shared))
    sides = [(row[code[value] >= 0], code[value][code[value] >= 0]) for row, value in (one, two)]
    common = np.zeros(shape, np.float32)
    for low in range(0, len(shared), 4096):
        holds = [np.zeros((n, min(4096, len(shared) - low)), np.float32) for n in shape]
        for h, (row, value) in zip(holds, sides):
            here = (value >= low) & (value < low + 4096)
            h[row[here], value[here] - low] = 1
        common += holds[0] @ holds[1].T
    return common


def _links(sets: list[np.ndarray], own: np.ndarray, copies: np.ndarray, across: bool,
           threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The first set that each set is connected to, and how many documents it is linked to.

    With ``across`` only sets with different ``own`` are compared."""
    n, length = len(sets), np.array([len(s) for s in sets])
    row = np.repeat(np.arange(n), length)
    _, value, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[value] > 1  # what one set alone holds is in no intersection
    row, value, known = row[shared], value[shared], len(held)
    starts = range(0, n, TILE)
    tiles = [slice(*np.searchsorted(row, [a, a + TILE])) for a in starts]
    first, others = np.arange(n), np.zeros(n, np.int64)
    for i, a in enumerate(starts):
        for j, b in list(enumerate(starts))[i:]:
            one, two = slice(a, min(a + TILE, n)), slice(b, min(b + TILE, n))
            if across and own[one.start] == own[two.stop - 1]:  # sets are sorted by their block
                continue
            common = _common((row[tiles[i]] - a, value[tiles[i]]), (row[tiles[j]] - b, value[tiles[j]]), known,
                             (one.stop - a, two.stop - b))
            close = common >= threshold * (length[one, None] + length[two] - common) - 1e-6
            if across:
                close &= own[one, None] != own[two]
            if i == j:
                np.fill_diagonal(close, False)
            else:
                others[two] += (copies[one].astype(float) @ close).astype(np.int64)
            others[one] += (close @ copies[two].astype(float)).astype(np.int64)
            # Pairs that are connected already add nothing.
            x, y = np.nonzero(close & (first[one, None] != first[two]))
            if len(x):
                first = _connected(n, np.r_[0:n, x + a], np.r_[first, y + b])
    return first, others


def _verified(docs: DataFrame, nodes: DataFrame, candidates: DataFrame, threshold: float,
              size: int) -> DataFrame:
    """Exact links among connected candidates: per ``node`` and block the documents it is linked
    to (``others``), and a link to ``first`` that keeps connected nodes connected."""
    kind = docs.schema["id"].dataType.simpleString()
    groups = components(candidates).join(nodes.select("node", "copies", "shingles"), "node")
    blocks = groups.groupBy("least").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("shingles") / CONTENT)).alias("blocks"))
    members = saved(groups.join(blocks, "least")
                    .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks"))), "near-members")
    # A member meets every block of its group, so parts are dealt by the content that this makes.
    parts = max(1, (members.agg(F.sum(F.col("blocks") * F.col("shingles"))).first()[0] or 0) // (CONTENT // 16))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            values, bounds = _sets(batch.column(1), size)
            content = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(values)])
            yield pa.RecordBatch.from_arrays([batch.column(0), content], ["node", "set"])

    ids = members.select(F.col("node").alias("id")).hint("shuffle_hash")
    sets = docs.join(ids, "id", "left_semi").mapInArrow(listed, f"node {kind}, set binary")
    i, j = F.least("own", "other"), F.greatest("own", "other")
    met = (members.join(sets, "node")
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select(F.pmod(F.xxhash64("least", i, j), F.lit(parts)).alias("part"), "least", i.alias("i"),
                   j.alias("j"), "own", "node", "copies", "set"))

    def checked(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("least", "i", "j", "own")]).combine_chunks()
        group = np.stack([table[c].to_numpy() for c in ("least", "i", "j")])
        starts = np.flatnonzero(np.r_[True, (group[:, 1:] != group[:, :-1]).any(axis=0)])
        own, copies = table["own"].to_numpy(), table["copies"].to_numpy()
        first, others = np.arange(len(table)), np.zeros(len(table), np.int64)
        for a, b in zip(starts, [*starts[1:], len(table)]):
            sets = [np.frombuffer(s, np.uint64) for s in table["set"].slice(a, b - a).to_pylist()]
            linked, others[a:b] = _links(sets, own[a:b], copies[a:b], group[1, a] != group[2, a], threshold)
            first[a:b] = a + linked
        return pa.table([table["node"], table["node"].take(pa.array(first)), pa.array(others)],
                        ["node", "first", "others"])

    return saved(met.groupBy("part").applyInArrow(checked, f"node {kind}, first {kind}, others long")
                 .where("others > 0"), "near-links")


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``a``, ``b``: every ``node`` and its ``least`` node.

    Alternates two steps that hang neighbours on their least neighbour, until each component is
    a star; the number of rounds is logarithmic.  No node's neighbours are gathered."""
    edges, before = links.select("a", "b"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        edges = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a > b").distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = edges.join(least, "a")
        edges = saved(hung.select(F.col("b").alias("a"), F.col("m").alias("b")).union(hung.select("a", "m"))
                      .where("a > b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("least")).union(
                edges.select("b", "b").distinct())
        before = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = 0.8, size: int = 5, tolerance: float = 1e-5) -> DataFrame:
    """One row per document: the id, ``class_id``, ``class_size``, ``n_links`` and ``copies``.

    Documents are linked when their sets of ``size``-word shingles have a Jaccard similarity of
    ``threshold`` or more, and a class is what links connect; it is named by its least id.
    ``n_links`` counts the other documents linked to this one, ``copies`` those with an equal
    set, itself included.  A text of fewer words is one shingle; texts without words, null among
    them, equal each other.  Rows without an id are left out, and ids are taken to be unique;
    repeated rows count as copies.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    sets, nodes = _nodes(docs, size)
    links = _verified(docs, nodes, _candidates(nodes, threshold, tolerance), threshold, size)
    others = links.groupBy("node").agg(F.sum("others").alias("others"))
    connected = components(links.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")))
    rows = (nodes.join(connected, "node", "left").join(others, "node", "left")
            .withColumn("class_id", F.coalesce("least", "node")))
    classes = rows.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    rows = rows.join(classes, "class_id").select(
        "set_a", "set_b", "shingles", "class_id", "class_size", "copies",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (sets.join(saved(rows, "near-classes"), ["set_a", "set_b", "shingles"])
            .select(F.col("id").alias(id_col), "class_id", "class_size", "n_links", "copies"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **settings) -> DataFrame:
    """``docs`` with one document of each class, that with the least id.  Rows without an id
    stay; rows that share an id stay or go together."""
    dropped = saved(near_duplicates(docs, id_col, text_col, **settings)
                    .where(F.col("class_id") != F.col(id_col)).select(id_col).distinct(), "near-dropped")
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
