"""Packing tokenised documents into fixed windows by best-fit decreasing.

Documents longer than a window are first cut into full windows; the pieces, longest first, go
to the open window with the least room that still holds them.  Pieces of equal length are
interchangeable, so the packing is computed on the number of pieces of each length: its cost
and memory depend on the window's size, not on the number of documents.  A segment tree over
remaining capacities finds the tightest open window.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.hashing import slices
from candlewick.llm.store import saved, text_of, without

# Word parts whose ids a worker remembers; beyond that it starts afresh.
REMEMBERED = 1_000_000
# Marks that stand at a word's end as a token run of their own when a letter or digit precedes.
_TAIL = ".,!?;:#$%&*"


class WordTokenizer:
    """Token ids of texts for a tokenizer that treats white-space separated words alone.

    Each different word of a batch is encoded once, split into its stem and the punctuation
    after it, and stems are remembered from batch to batch."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that end a word
        self.closes[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}  # bytes, which the garbage collector need not visit

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text's closed by ``end_id``, and where each text begins."""
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        bounds = words.offsets.to_numpy()
        coded = words.values.dictionary_encode()
        ids = self._word_ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(lengths) - lengths
        flat = np.frombuffer(b"".join(ids), np.uint32)

        codes = coded.indices.to_numpy(zero_copy_only=False)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        size = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(size)])
        rows = np.arange(len(texts))
        text_ends = ends[bounds[1:]] + rows + 1
        out = np.full(int(ends[-1]) + len(texts), end_id, np.uint32)
        taken = np.ones(len(out), bool)
        taken[text_ends - 1] = False
        out[taken] = flat[np.repeat(starts[codes] - ends[:-1], size) + np.arange(ends[-1])]
        return out, np.concatenate([[0], text_ends])

    def _word_ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, stems, tails, new = self.known, [], [], {}
        for word in words:
            stem = word.rstrip(_TAIL)
            # Lower case may end in a mark of its own, which joins the punctuation after it.
            if not stem or not stem.lower()[-1].isalnum() or "<|" in word:
                stem = word
            tail = word[len(stem):]
            # Lower case only where the tokenizer would do it too, to share stems.
            if stem.isascii() and "<|" not in stem:
                stem = stem.lower()
            stems.append(stem)
            tails.append(tail)
            if stem not in known:
                new[stem] = None
            if tail not in known:
                new[tail] = None
        new = list(new)
        letters = [w for w in new if w.lower().isalpha()]
        self._learn_letters(letters)
        others = list(set(new).difference(letters))
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        known.update((w, array("I", e.ids).tobytes()) for w, e in zip(others, encoded))
        return [known[s] + known[t] for s, t in zip(stems, tails)]

    def _learn_letters(self, words: list[str]) -> None:
        """Ids of words of letters alone, encoded many at a time: each ends in the one token
        that closes it."""
        for first in range(0, len(words), 5_000):
            part = words[first:first + 5_000]
            ids = np.array(self.tokenizer.encode_batch_fast(
                [" ".join(part)], add_special_tokens=False)[0].ids, np.uint32)
            ends = (np.flatnonzero(self.closes[ids]) + 1).tolist()
            content = ids.tobytes()
            self.known.update((w, content[4 * a:4 * b])
                              for w, a, b in zip(part, [0, *ends[:-1]], ends, strict=True))


_TOKENIZERS: dict[int, WordTokenizer] = {}


def token_pieces(docs: DataFrame, definition: str, window: int = 4096, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids, closed by ``end_id`` and cut into pieces of ``window`` ids.

    ``definition`` is the JSON of a tokenizer.  Returns the id column, ``start`` (ids before the
    piece), ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).  Null
    counts as empty; an empty document is the end id alone.
    """
    key = docs.select(id_col).schema[0]
    schema = f"`{id_col}` {key.dataType.simpleString()}, start long, length int, doc_tokens long, ids binary"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _TOKENIZERS.get(hash(definition))
        if tokenizer is None:
            _TOKENIZERS.clear()
            tokenizer = _TOKENIZERS[hash(definition)] = WordTokenizer(definition)
        for batch in slices(batches, 1, 16 << 20):
            ids, bounds = tokenizer.encode(batch.column(1), end_id)
            tokens = np.diff(bounds)
            count = -(-tokens // window)
            row = np.repeat(np.arange(len(tokens)), count)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * window
            length = np.minimum(tokens[row] - start, window)
            cuts = np.append(bounds[row] + start, bounds[-1]).astype(np.int32) * 4
            content = pa.Array.from_buffers(pa.binary(), len(row), [
                None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(start), pa.array(length, pa.int32()),
                 pa.array(tokens[row]), content], [id_col, "start", "length", "doc_tokens", "ids"])

    return docs.select(id_col, text_of(text_col).alias("text")).mapInArrow(pieces, schema)


class _Rooms:
    """Segment tree over remaining capacities: which is the smallest open one that is enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << (capacity + 1).bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node := node >> 1:
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child, or the root: go up until there is a right sibling
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    Returns runs ``(length, first_rank, last_rank, first_window, per_window, offset)``: pieces
    of that length with those ranks fill windows from ``first_window`` on, ``per_window`` to
    each, the first at ``offset``.  Since a window stays the tightest until a piece no longer
    fits, whole groups of windows with equal room are filled at once.
    """
    rooms, groups, runs, windows = _Rooms(capacity), {}, [], 0

    def leave(room: int, first: int, count: int) -> None:
        if count and room:
            groups.setdefault(room, []).append((first, count))
            rooms.set(room, True)

    for length in sorted(counts, reverse=True):
        rank, last = 0, counts[length]
        while rank < last:
            room = rooms.tightest(length)
            if room is None:
                room, first, count = capacity, windows, -(-(last - rank) // (capacity // length))
                windows += count
            else:
                first, count = groups[room].pop()
                if not groups[room]:
                    rooms.set(room, False)
            each = room // length
            full = min(count, (last - rank) // each)
            if full:
                runs.append((length, rank, rank + full * each - 1, first, each, capacity - room))
                leave(room - each * length, first, full)
                rank += full * each
            if full < count and rank < last:  # the last pieces, in a window of their own
                runs.append((length, rank, last - 1, first + full, last - rank, capacity - room))
                leave(room - (last - rank) * length, first + full, 1)
                rank, full = last, full + 1
            leave(room, first + full, count - full)
    return runs


def pack(pieces: DataFrame, window: int = 4096, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in its sequence.

    Every ``length_col`` lies between 1 and ``window``.  Pieces are numbered within their
    length, task by task, so that one very common length is never gathered.  The packing's runs
    are sent to every task: their number is bounded by the window's size.  Input columns named
    like a result column are replaced.
    """
    spark = pieces.sparkSession
    own = saved(without(pieces, "sequence_id", "offset").select(
        F.struct("*").alias("piece"), F.col(length_col).alias("size"), F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row")), "packing-pieces")
    counts = saved(own.groupBy("size", "part").count(), "packing-counts")
    total = {r[0]: r[1] for r in counts.groupBy("size").agg(F.sum("count")).collect()}
    runs = spark.createDataFrame(
        best_fit_decreasing(total, window) or [(0,) * 6],
        "length long, first long, last long, window long, each long, room long")

    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("size", "part").orderBy("row")
    ranked = (own.withColumn("rank", F.row_number().over(inside) - 1)
              .join(base, ["size", "part"]).withColumn("rank", F.col("rank") + F.col("base")))
    place = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(runs), (F.col("size") == F.col("length"))
                        & F.col("rank").between(F.col("first"), F.col("last")))
            .select("piece.*", (F.col("window") + F.floor(place / F.col("each"))).alias("sequence_id"),
                    (F.col("room") + place % F.col("each") * F.col("size")).alias("offset")))


def sequences(placed: DataFrame, window: int = 4096, pad_id: int = 0) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``ids`` (little-endian unsigned 32-bit) and ``length``, the
    ids before the padding.  ``pad_id`` fills them up to ``window``, but for those whose length is a power of two.

    A sequence holds at most ``window`` pieces, so its group is bounded."""
    pad = int(pad_id).to_bytes(4, "little").hex()
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))),
                        lambda p: p["ids"])
    return (placed.groupBy("sequence_id")
            .agg(F.array_join(parts, "").alias("_hex"), F.sum("length").cast("int").alias("length"))
            .select("sequence_id", "length", F.unhex(F.concat("_hex", F.repeat(F.lit(pad), F.when(
                F.bit_count("length") > 1, F.lit(window) - F.col("length")).otherwise(0)))).alias("ids")))
