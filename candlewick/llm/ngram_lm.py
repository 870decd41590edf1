"""A bigram language model by deleted interpolation, trained on and applied to the corpus.

A word's probability mixes its maximum-likelihood estimates after the word before it, on its own,
and over the vocabulary.  The weights depend on how often the word before was seen; they are
learned by expectation-maximisation on held-out documents, whose own counts are deleted first.

Counts are never gathered: documents are cut into blocks, every block asks for the counts of its
different words and word pairs, and the questions are dealt out by hash.  The task that gets a
range of hashes adds up what the training documents hold and answers all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.hashing import mixed, word_hashes
from candlewick.llm.store import saved, text_of

BLOCK_BYTES = 8 << 20  # text in a block, unless one document is longer
RANGE_TOKENS = 1 << 21  # training and scored tokens for each range of hashes
START, END = (np.uint64(h) for h in (0x5354415254, 0x454E44))  # around every text
SCORE, TRAIN, HELD = 0, 1, 2  # what a document is for; held-out ones are trained on as well
BUCKETS = 32
FINENESS = 4  # bins per factor of two when held-out estimates are summed up for the weights


def _packed(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, all first bytes first."""
    rows = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    return pa.compress(rows.T.tobytes(), "zstd", asbytes=True)


def _unpacked(content: bytes, count: int, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    data = pa.decompress(content, count * size, "zstd", asbytes=True) if count else b""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, count).T).view(dtype).ravel()


def _blocks(docs: DataFrame) -> DataFrame:
    """The documents as blocks of word codes: ``docs`` has ``id``, ``text`` and ``role``."""
    kind = docs.schema["id"].dataType

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False))
            piece, role = size // BLOCK_BYTES, batch.column(2).to_numpy()
            for group in np.unique(piece * 2 + (role == HELD)):
                rows = pa.array(np.flatnonzero(piece * 2 + (role == HELD) == group))
                part = batch.take(rows)
                words, bounds = word_hashes(pc.ascii_lower(part.column(1)))
                lengths = np.diff(bounds)
                stream = np.insert(words, np.repeat(bounds[1:], 2)[:-1], np.tile([END, START], len(rows))[:-1])
                stream = np.concatenate([[START], stream]).astype(np.uint64)
                known, codes, count = np.unique(stream, return_inverse=True, return_counts=True)
                order = np.argsort(-count, kind="stable")
                rank = np.empty(len(order), np.uint32)
                rank[order] = np.arange(len(order))
                number += 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([number]), pa.array([bool(group % 2)]), pa.array([part.column(0).to_pylist()]),
                    pa.array([lengths.tolist()], pa.list_(pa.int64())),
                    pa.array([part.column(2).to_pylist()], pa.list_(pa.int32())),
                    pa.array([len(known)]), pa.array([_packed(known[order])]), pa.array([_packed(rank[codes])]),
                ], ["block", "held", "ids", "lengths", "roles", "n_known", "known", "codes"])

    return docs.mapInArrow(coded, f"block long, held boolean, ids array<{kind.simpleString()}>, lengths array<long>, "
                                  "roles array<int>, n_known long, known binary, codes binary")


class _Block:
    """A block's tokens: ``words`` and ``pairs`` are its different ones by ascending hash, and
    ``word_at`` and ``pair_at`` give each token's place there (a pair ends in its token)."""

    def __init__(self, row: dict):
        lengths = np.array(row["lengths"], np.int64) + 2
        hashes = _unpacked(row["known"], row["n_known"], np.uint64)
        codes = _unpacked(row["codes"], int(lengths.sum()), np.uint32)
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.words, at = hashes[order], place[codes]
        starts = np.cumsum(lengths) - lengths
        is_start = np.zeros(len(codes), bool)
        is_start[starts] = True
        self.token = ~is_start  # every text's start is a context, not a token
        self.word_at, self.before_at = at, np.roll(at, 1)
        stream = self.words[at]
        pairs = mixed(np.roll(stream, 1) * np.uint64(0x9E3779B97F4A7C15) + stream)[self.token]
        self.pairs, self.pair_at = np.unique(pairs, return_inverse=True)
        self.text = np.repeat(np.arange(len(lengths)), lengths)
        self.role = np.repeat(np.array(row["roles"], np.int32), lengths)


def _ranges(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of hashes begins, and the end; parts is a power of 2."""
    step = (1 << 64) // parts
    return np.append(np.searchsorted(hashes, np.arange(parts, dtype=np.uint64) * np.uint64(step % (1 << 64))), len(hashes))


def _answers(blocks: DataFrame, parts: int) -> DataFrame:
    """For every block, its words' and pairs' counts in all training documents, range by range."""
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            block, rows = _Block(row), []
            trained = block.role != SCORE
            for pair, keys, at, count in (
                    (False, block.words, block.word_at, trained), (True, block.pairs, block.pair_at, trained[block.token])):
                counts = np.bincount(at, count, len(keys)).astype(np.uint32)
                cuts = _ranges(keys, parts)
                rows += [(part, row["block"], row["held"], pair, int(b - a), _packed(np.diff(keys[a:b], prepend=np.uint64(0))),
                          _packed(counts[a:b])) for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             ["part", "block", "held", "pair", "n", "keys", "counts"])

    def answered(table: pa.Table) -> pa.Table:
        rows, out, vocabulary = table.to_pylist(), [], 0
        for pair in (False, True):
            own = [r for r in rows if r["pair"] == pair]
            if not own:
                continue
            keys = [np.cumsum(_unpacked(r["keys"], r["n"], np.uint64), dtype=np.uint64) for r in own]
            counts = np.concatenate([_unpacked(r["counts"], r["n"], np.uint32) for r in own])
            held = np.repeat([r["held"] for r in own], [r["n"] for r in own])
            different, at = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(at, counts).astype(np.uint64)
            deleted = np.bincount(at, counts * held).astype(np.uint64)
            if not pair:
                vocabulary = int((total[different != START] > 0).sum())
            first = 0
            for r in own:
                here = at[first:first + r["n"]]
                first += r["n"]
                out.append((r["block"], pair, r["part"], r["n"], _packed(total[here]),
                            _packed(deleted[here]) if r["held"] else None, vocabulary if not out else 0))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    names = ["block", "pair", "part", "n", "total", "deleted", "vocabulary"]
    types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]
    questions = blocks.mapInArrow(asked, "part long, block long, held boolean, pair boolean, n long, keys binary, counts binary")
    return saved(questions.groupBy("part").applyInArrow(
        answered, "block long, pair boolean, part long, n long, total binary, deleted binary, vocabulary long"), "lm-counts")


def _with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Each block with its answers in the order of their ranges; as many as it has words, at most."""
    own = answers.groupBy("block").agg(F.array_sort(F.collect_list(
        F.struct("pair", "part", "n", "total", "deleted"))).alias("answers"))
    return blocks.join(own, "block")


def _counts(row: dict, pair: bool, deleted: bool) -> np.ndarray:
    """Training counts of a block's words or pairs, with held-out ones taken off if asked."""
    parts = []
    for a in row["answers"]:
        if a["pair"] == pair:
            total = _unpacked(a["total"], a["n"], np.uint64)
            parts.append(total - _unpacked(a["deleted"], a["n"], np.uint64) if deleted else total)
    return np.concatenate(parts).astype(np.float64)


def _estimates(row: dict, block: _Block, tokens: float, deleted: bool) -> tuple[np.ndarray, ...]:
    """Per token: its count, its estimate after the word before, its own, and the bucket."""
    words, pairs = _counts(row, False, deleted), _counts(row, True, deleted)
    count, context = words[block.word_at][block.token], words[block.before_at][block.token]
    after = np.divide(pairs[block.pair_at], context, out=np.zeros(len(context)), where=context > 0)
    return count, after, count / max(tokens, 1.0), np.minimum(np.log2(1 + context).astype(int), BUCKETS - 1)


def _weights(rows: list, rounds: int = 60) -> np.ndarray:
    """Mixture weights per bucket by expectation-maximisation on summed-up held-out tokens."""
    weights = np.tile([0.1, 0.6, 0.3], (BUCKETS, 1))
    if rows:
        bucket, n = np.array([r["bucket"] for r in rows]), np.array([r["n"] for r in rows], float)
        shares = np.array([[r["after"], r["alone"], r["any"]] for r in rows]) / n[:, None]
        for _ in range(rounds):
            parts = weights[bucket] * shares
            parts *= (n / parts.sum(axis=1))[:, None]
            # Added counts keep a bucket with few held-out tokens near its start.
            total = np.stack([np.bincount(bucket, parts[:, k], BUCKETS) for k in range(3)], axis=1) + [0.1, 0.6, 0.3]
            weights = total / total.sum(axis=1, keepdims=True)
    weights[0] = [0.0, *weights[0, 1:] / weights[0, 1:].sum()]  # nothing ever followed such a word
    return weights


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
                held_out_share: int = 20) -> DataFrame:
    """Score every document by a model of those for which ``train`` holds.

    Returns the id column and ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``vocabulary``, ``base_score`` (add-one unigrams) and ``score``, both log10
    probabilities of the text.  Words are lower-cased in A to Z, and each text ends in a token of
    its own, so null and empty texts have one.  One in ``held_out_share`` training documents sets
    the weights.  Without training documents all words are equally likely.
    """
    role = (F.when(~F.coalesce(train, F.lit(False)), SCORE)
            .when(F.pmod(F.xxhash64(text_of(text_col)), F.lit(held_out_share)) == 0, HELD).otherwise(TRAIN))
    blocks = saved(_blocks(docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"),
                                       role.alias("role"))), "lm-blocks")
    tokens = F.aggregate(F.zip_with("lengths", "roles", lambda n, r: F.when(r == SCORE, 0).otherwise(n + 1)),
                         F.lit(0).cast("long"), lambda a, b: a + b)
    every = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b + 1)
    sums = blocks.agg(F.sum(tokens).alias("train"), F.sum(F.when(F.col("held"), tokens)).alias("held"),
                      F.sum(every).alias("all")).first()
    trained, held = sums["train"] or 0, sums["held"] or 0
    parts = 1 << max(0, int((sums["all"] or 0) // RANGE_TOKENS)).bit_length()
    answers = _answers(blocks, parts)
    vocabulary = answers.agg(F.sum("vocabulary")).first()[0] or 0
    floor = 1 / (vocabulary + 1)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            _, after, alone, bucket = _estimates(row, _Block(row), trained - held, True)
            bins = [np.round(FINENESS * np.log2(np.maximum(x, floor * 1e-6) / floor)) for x in (after, alone)]
            keys, at = np.unique(np.stack([bucket, *bins]).astype(np.int32), axis=1, return_inverse=True)
            at = at.ravel()
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, keys), pa.array(np.bincount(at).astype(float)), pa.array(np.bincount(at, after)),
                 pa.array(np.bincount(at, alone))], ["bucket", "x", "y", "n", "after", "alone"])

    bins = (_with_answers(blocks.where("held"), answers)
            .mapInArrow(summed, "bucket int, x int, y int, n double, after double, alone double")
            .groupBy("bucket", "x", "y").agg(*[F.sum(c).alias(c) for c in ("n", "after", "alone")])
            .withColumn("any", F.col("n") * floor))
    weights = _weights(bins.collect())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            block = _Block(row)
            count, after, alone, bucket = _estimates(row, block, trained, False)
            share = weights[bucket]
            chance = share[:, 0] * after + share[:, 1] * alone + share[:, 2] * floor
            text, n = block.text[block.token], len(row["ids"])
            yield pa.RecordBatch.from_arrays([
                pa.array(row["ids"], id_type), pa.array(np.bincount(text, minlength=n)),
                pa.array(np.bincount(text, count > 0, n).astype(np.int64)),
                pa.array(np.bincount(text, np.log10((count + 1) / (trained + vocabulary + 1)), n)),
                pa.array(np.bincount(text, np.log10(chance), n))], columns)

    from pyspark.sql.pandas.types import to_arrow_type

    kind, columns = docs.schema[id_col].dataType, [id_col, "n_tokens", "n_known", "base_score", "score"]
    id_type = to_arrow_type(kind)
    return (_with_answers(blocks, answers).mapInArrow(
        scored, f"`{id_col}` {kind.simpleString()}, n_tokens long, n_known long, base_score double, score double")
        .withColumns({"train_tokens": F.lit(trained).cast("long"), "vocabulary": F.lit(vocabulary).cast("long")}))
