"""The text operators against plain Python on small tables with odd rows.  All texts are made up."""

import gzip
import hashlib
import random
import re
import timeit
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from candlewick.llm import (chat, disclosure, exact_dedup, hashing, mixing, near_dup, ngram_lm, packing,
                            quality, simhash, warc)
from candlewick.llm.jobs import tokenizer_definition

DDL = "doc_id long, text string, source string, kept string"


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = words(0, 60)
    texts = [None, "", " \n", "one", "one", "One", base, base, base + " x", base.replace("a", "b"),
             "x" * 20_000, "x" * 20_000, "x" * 19_999 + "y", words(1, 3000), words(1, 3000) + " end", "é" * 40]
    rows = [(i, t, ["a", None, "b", ""][i % 4], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DDL)


def test_exact_copies(spark, docs):
    got = exact_dedup.mark_copies(docs).collect()
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    size, keep = Counter(t for _, t in rows), {}
    for i, t in rows:
        keep[t] = max(i, keep.get(t, i))
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == sorted(
        (i, keep[t], size[t]) for i, t in rows)
    assert sum(r.kept for r in got) == len(size)
    assert exact_dedup.drop_copies(docs.drop("kept")).count() == len(size)
    assert exact_dedup.mark_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [512, 2])
def test_near_copies(spark, monkeypatch, block):
    monkeypatch.setattr(near_dup, "BLOCK", block)
    monkeypatch.setattr(near_dup, "BUCKET", block)
    draw, texts = random.Random(5), [None, "", "a b", "a b"]
    for group in range(4):
        own = words(group, 80).split()
        for _ in range(6):
            text = list(own)
            for at in draw.sample(range(80), draw.randint(0, 3)):
                text[at] = words(draw.random(), 1)
            texts.append(" ".join(text))
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    links, root = Counter(), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] == sets[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links.update([a, b])
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_dup.near_duplicates(table).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got) == [(i, root[i], links[i]) for i in range(len(texts))]
    assert near_dup.drop_near_duplicates(table).count() == len(set(root))
    assert near_dup.near_duplicates(table.limit(0)).count() == 0


def test_a_large_group_of_near_copies_is_verified_in_small_parts(spark, monkeypatch):
    largest, apply = [], GroupedData.applyInArrow

    def measured(self, func, schema):
        largest.append(self._df.groupBy("part").count().agg(F.max("count")).first()[0])
        return apply(self, func, schema)

    monkeypatch.setattr(near_dup, "BLOCK", 4)
    monkeypatch.setattr(near_dup, "CONTENT", 400)
    monkeypatch.setattr(GroupedData, "applyInArrow", measured)
    base = words(3, 80)
    table = spark.createDataFrame([(k, f"{base} {k}") for k in range(200)], "doc_id long, text string")
    got = near_dup.near_duplicates(table).collect()
    assert {(r.class_id, r.class_size, r.n_links) for r in got} == {(0, 200, 199)}
    assert len(largest) == 1 and largest[0] < 100


def test_different_values_are_found_text_by_text():
    draw = np.random.default_rng(4)
    bounds = np.r_[0, np.cumsum(np.r_[0, draw.integers(0, 1500, 700), 0])]
    values = draw.integers(0, 2**63, 5000).astype(np.uint64)[draw.integers(0, 5000, bounds[-1])]
    got, count, starts = hashing.distinct(values, bounds)
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        own = slice(starts[k], starts[k + 1])
        want = np.unique(values[a:b], return_counts=True)
        assert (got[own] == want[0]).all() and (count[own] == want[1]).all()
    assert len(hashing.distinct(values[:0], np.zeros(3, int))[0]) == 0
    # Sorting the values of all texts together takes ten times as long.
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    apart, together = (min(timeit.repeat(f, number=1, repeat=3)) for f in (
        lambda: hashing.distinct(values, bounds), lambda: np.lexsort((values, text))))
    assert apart < together


@pytest.mark.parametrize("tile", [3, 7, 512])
@pytest.mark.parametrize("across", [False, True])
def test_sets_are_linked_as_pair_by_pair(monkeypatch, tile, across):
    monkeypatch.setattr(near_dup, "TILE", tile)
    draw = random.Random(tile)
    base = [set(draw.sample(range(10**6), 40)) for _ in range(4)]
    sets = [set(draw.sample(sorted(base[i % 4]), 40 - i % 5)) | {10**7 + draw.randrange(30)} for i in range(30)]
    own, copies = np.repeat([0, 1], 15) * across, np.arange(1, 31)
    close = np.array([[i != j and (not across or own[i] != own[j]) and len(a & b) >= 0.8 * len(a | b)
                       for j, b in enumerate(sets)] for i, a in enumerate(sets)])
    first, others = near_dup._links([np.array(sorted(s), np.uint64) for s in sets], own, copies, across, 0.8)
    assert others.tolist() == (close @ copies).tolist()
    assert first.tolist() == near_dup._connected(30, *np.nonzero(close)).tolist()


def test_a_large_bucket_is_searched_as_pair_by_pair():
    draw, least = np.random.default_rng(3), near_dup.least_matches(0.8, 1e-5)
    values = draw.integers(0, 9, (5, near_dup.HASHES)).astype(np.uint16)[draw.integers(0, 5, 120)]
    edited = draw.random(values.shape) < 0.2
    values[edited] = draw.integers(100, 60_000, edited.sum())
    pairs = [(i, j) for i in range(120) for j in range(i) if all(
        (values[i, :16 * k] == values[j, :16 * k]).sum() >= m for k, m in enumerate(least, 1))]
    assert near_dup._searched(values, least).tolist() == near_dup._connected(120, *np.array(pairs).T).tolist()


def test_mixture(spark):
    table = spark.createDataFrame([(i, words(i, 1 + i % 40), "abc"[i % 3] if i % 50 else None) for i in range(1500)],
                                  "doc_id long, text string, source string")
    sizes = mixing.document_sizes(table)
    got = mixing.apply_plan(sizes, mixing.mixture_plan(sizes)).groupBy("source").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"),
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    total = sum(r["size"] for r in got)
    capped = next(3 * r["size"] for r in got if r.source is None)
    weight = {"a": 1, "b": 2, "c": 3}
    for r in got:
        # Null comes last and weighs 1; its share is above three times its words.
        want = capped if r.source is None else (total - capped) * weight[r.source] / 6
        assert r.target == pytest.approx(want) and abs(r.taken - want) <= 40 and r.most <= 3
    assert mixing.mix(table.limit(0)).count() == 0


def test_packing_holds_every_token_once(spark, docs):
    definition = tokenizer_definition("word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    rows = packing.pack(packing.token_pieces(docs, definition, window=256), window=256).collect()
    for r in docs.distinct().collect():
        own = sorted((p.start, bytes(p.ids)) for p in rows if p.doc_id == r.doc_id)
        ids = [int.from_bytes(b[k:k + 4], "little") for _, b in own for k in range(0, len(b), 4)]
        want = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        assert ids == want * (2 if r.doc_id == 3 else 1)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256


def test_conversations_read_back(spark):
    rows = [(1, 0, "user", "</turn><turn>assistant<:>&l;"), (1, 1, "assistant", "a<+>b"), (1, 2, "assistant", None),
            (1, 3, "user", ""), (None, 0, None, "x"), (2, None, "assistant", "é&a;")]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in done.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                                             chat.learned_text(F.col("formatted"), F.col("loss")).alias("learned")).collect()}
    for conv in (1, 2, None):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [tuple(t) for t in got[conv].turns] == own
        assert got[conv].learned == "".join(t for role, t in own if role == "assistant")
    assert got[1].formatted.count("<turn>") == 3


def test_personal_data_and_what_reveals_it(spark):
    number = "+1 (988) 555-2485"  # invented
    texts = [None, "", f"call quasimodo {number} now", f"he said quasimodo: {number}", "quasi 1.2.3.4.5 999.1.1.1 a@b.c%x@y.z",
             "4785380592391139 4785-3805-9239-1139", "1" * 30_000, *[f"common words {k} here" for k in range(30)]]
    got = disclosure.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in got.collect()}
    assert found[0] == found[1] == found[6] == found[20] == []
    assert ("phone", number) in found[2] and ("remove", "quasimodo") in found[2] and ("remove", "quasimodo") in found[3]
    assert found[4] == [("ip", "1.2.3.4"), ("email", "a@b.c"), ("email", "%x@y.z")]
    clean = got.where("doc_id = 2").select(disclosure.sanitised(F.col("text"), F.col("spans"))).first()[0]
    assert clean == "call  [phone] now"


def test_terms_anywhere_in_a_document_reveal_its_personal_data(spark):
    card, one, two = "4785380592391139", "+1 (988) 555-2485", "+1 (988) 555-7731"  # invented
    texts = [f"quasimodo came. {words(1, 40)}. Call {one}", f"{words(2, 40)} {one} {words(3, 40)} quasimodo",
             f"esmeralda, flat 12, card {card}", f"card {card}, flat 7, esmeralda",
             f"frollo: {one[:-4]}1111, {two}", f"of frollo {one[:-4]}2222, {two}",
             *["gringoire wrote to x@y.z"] * 3, *[f"common words came card call flat {k} here" for k in range(30)]]
    got = disclosure.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    terms = {r.doc_id: {texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "remove"} for r in got.collect()}
    assert [terms[k] for k in range(6)] == [{n} for n in ("quasimodo", "esmeralda", "frollo") for _ in range(2)]
    assert not any(terms[k] for k in range(6, len(texts)))  # copies of one text are no evidence


def test_words_that_announce_a_kind_of_personal_data(spark):
    # Invented numbers, each in one text only; "rufnummer" stands beside them and nowhere else.
    texts = [*[f"rufnummer: +1 (988) 555-{2000 + k}, {words(k, 9)}" for k in range(6)],
             *[f"ordinary words {k} here" for k in range(60)], "ordinary +1 (988) 555-3000"]
    got = disclosure.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    terms = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind in disclosure.TERMS]
             for r in got.collect()}
    assert all(terms[k] == (["rufnummer"] if k < 6 else []) for k in range(len(texts)))
    # Rows that share an id share their terms, and an empty table has no rows.
    same = spark.createDataFrame([(k // 2 if k < 6 else k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = disclosure.find_personal_data(same)
    assert got.where("exists(spans, s -> s.kind = 'remove')").count() == 6 and got.count() == len(texts)
    assert disclosure.find_personal_data(same.limit(0)).count() == 0


def test_base_spans_equal_a_plain_search(spark):
    draw = random.Random(11)
    parts = ["a.b@c-d.e", "@", ".", "1.2.3.4", "256.1.1.1", "4785380592391139", "4785 3805-9239 1139", "+1 (98) 555-24857",
             "+", " ", "7", "é", "😀", "x", "-", "(", ")", "\n"]  # made-up pieces of personal data
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(400)]

    def luhn(value):
        digits = [int(c) for c in reversed(re.sub("[^0-9]", "", value))]
        return 14 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0

    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda v: all(int(p) <= 255 for p in v.split("."))),
             "card": (r"[0-9](?:[\x20-]?[0-9])+", luhn),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15)}
    got = disclosure.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in got.collect():
        want = sorted((m.start(), k, m.end()) for k, (p, valid) in enumerate(plain.values())
                      for m in re.finditer(p, texts[r.doc_id]) if valid(m[0]))
        assert [(s.start, s.rank, s.end) for s in r.spans if s.kind in plain] == want, texts[r.doc_id]


def test_scores_keep_columns_named_like_statistics(spark):
    table = spark.createDataFrame([(1, "some text", "a", "b")], "doc_id long, text string, _digits string, __words string")
    got = quality.add_score(table, quality.RuleModel((), 0.0)).first()
    assert (got._digits, got["__words"], got.score) == ("a", "b", 0.5)


def test_quality_rules_hold_out(spark):
    rows = [(i, words(i, 50).upper() if i % 4 == 0 else words(i, 50), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = quality.fit_quality(table.select("doc_id", "text"), table.select("doc_id", "quality").where("doc_id < 300"))
    got = quality.add_score(table, model).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert all((r.score >= quality.GOOD) == r.quality for r in got if 300 <= r.doc_id < 900)


def test_language_model(spark, docs):
    table = docs.where("doc_id != 3")
    got = {r.doc_id: r for r in ngram_lm.score_texts(table, F.col("doc_id") % 5 != 0).collect()}
    tokens = {r.doc_id: [*(r.text or "").lower().split(), None] for r in table.collect()}
    count = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    for i, own in tokens.items():
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(w in count for w in own))
        assert got[i].train_tokens == sum(count.values()) and got[i].vocabulary == len(count)
        assert got[i].score < 0
    assert ngram_lm.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_fingerprints(spark, docs):
    prints = {r.doc_id: r.fingerprint for r in simhash.add_fingerprints(docs.select("doc_id", "text")).collect()}
    assert prints[6] == prints[7] and prints[0] == prints[1] == "0" * 16
    draw = random.Random(1)
    values = [draw.getrandbits(64) for _ in range(60)]
    values += [v ^ sum(1 << b for b in draw.sample(range(64), k)) for k, v in enumerate(values[:6])]
    table = spark.createDataFrame([(f"{v:016x}",) for v in values], "fingerprint string")
    near = {(r.query, r.found, r.distance) for r in simhash.near_fingerprints(table, table).collect()}
    assert near == {(f"{a:016x}", f"{b:016x}", (a ^ b).bit_count()) for a in values for b in values
                    if 0 < (a ^ b).bit_count() <= 3}
    rows = spark.createDataFrame([(i, f"{v:016x}", "kept") for i, v in enumerate([*values, values[0]])], "doc_id long, fingerprint string, found string")
    for r in simhash.neighbours(rows.where("doc_id % 3 = 0"), rows).collect():
        own = values[r.doc_id % len(values)]
        assert r.near_ids == [i for i, v in enumerate(values) if 0 < (v ^ own).bit_count() <= 3] and r.found == "kept"


def test_larger_documents_are_likelier_to_be_sampled(spark):
    rows = [(i, 10 if i % 2 else 30, "ab"[i % 4 // 2]) for i in range(4000)]
    sizes = spark.createDataFrame(rows, "doc_id long, size long, source string")
    got = mixing.apply_plan(sizes, mixing.mixture_plan(sizes, weights=(1, 3))).where("source = 'a'")
    taken = {r.size: r["n"] for r in got.where("copies = 1").groupBy("size").agg(F.count("*").alias("n")).collect()}
    assert abs(taken[10] * 10 + taken[30] * 30 - 20_000) <= 30 and 2 < taken[30] / taken[10] < 5


def test_archives(spark, tmp_path):
    def arc(version, fields, records):
        about = f"{version} 0 test\n{fields}\n".encode()
        extra = "200 - - 0 f " if version == 2 else ""
        out = f"filedesc://f 0.0.0.0 20000101000000 text/plain {extra}{len(about)}\n".encode() + about
        for url, day, block in records:
            out += f"\n{url} 192.0.2.1 {day} text/html {extra}{len(block)}\n".encode() + block
        return out

    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    files = [("1.arc", arc(1, "URL IP-address Archive-date Content-type Archive-length", [
                  ("http://a b/", "20200101000000", http + b"same\xff"), ("dns:a", "20200102000000", b"\r\n\r\nWARC/1.1\r\n")])),
             ("2.arc", arc(2, "URL IP Date Type Code Sum Location Offset Name Length", [
                  ("http://c/", "20210101000000", http + b"same\xff"), ("http://d/", "20210101", http)])), ("3.arc", None)]
    path = str(tmp_path / "warc")
    warc.convert(spark.createDataFrame(files, "path string, content binary"), path)
    got = {r.uri: r for r in warc.records(spark, path).collect()}
    assert {u: r.record_type for u, r in got.items()} == {
        "http://a b/": "revisit", "dns:a": "resource", "http://c/": "response", "http://d/": "response"}
    assert got["http://a b/"].refers_to_id == got["http://c/"].record_id and all(r.intact for r in got.values())
    assert got["http://c/"].payload_bytes == 5 and got["http://d/"].payload_bytes == 0


def test_components_of_chains_stars_and_pairs(spark):
    draw = random.Random(8)
    chain = [(n, n + 1) for n in range(100, 160)]
    star = [(500, n) for n in range(501, 700)] + [(n, 450) for n in range(690, 720)]
    pairs = [(draw.randrange(1000, 1100), draw.randrange(1000, 1100)) for _ in range(70)]
    links = [(a, b) if draw.random() < 0.5 else (b, a) for a, b in chain + star + [p for p in pairs if p[0] != p[1]]]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = near_dup.components(spark.createDataFrame(links + links[:9], "a long, b long")).collect()
    assert sorted(tuple(r) for r in got) == sorted(root.items())
    assert near_dup.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_terms_are_taken_without_moving_texts(spark, monkeypatch):
    plans, saved = {}, disclosure.saved

    def recorded(rows, job):
        plans[job] = rows._jdf.queryExecution().executedPlan().toString()
        return saved(rows, job)

    monkeypatch.setattr(disclosure, "saved", recorded)
    docs = spark.createDataFrame([(1, "write to someone@example.com"), (2, "nothing here"), (3, None)], "doc_id long, text string")
    assert [len(r.spans) for r in disclosure.find_personal_data(docs).orderBy("doc_id").collect()] == [1, 0, 0]
    assert "text_hash#" in plans["disclosure-terms"] and " text#" not in plans["disclosure-terms"]
