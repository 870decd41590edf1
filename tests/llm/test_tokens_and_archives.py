"""Token ids of unusual words, and archives as other programs write them.  All content is made up."""

import gzip
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from candlewick.llm import packing, warc
from candlewick.llm.jobs import tokenizer_definition


def test_ids_are_the_tokenizers_own():
    definition = tokenizer_definition("word_bpe_49k.json")
    tokenizer, draw = Tokenizer.from_str(definition), random.Random(3)
    marks = "aZİıßŐ́éÇñ中ﬁΣς9_'-.,!?;:#$%&* \n"
    texts = ["TATİLİ. Son", "İ.", "Σ.Σ,", "é. É!"]
    texts += ["".join(draw.choices(marks, k=draw.randint(1, 30))) for _ in range(3000)]
    ids, bounds = packing.WordTokenizer(definition).encode(pa.array(texts), 2)
    for k, text in enumerate(texts):
        want = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert ids[bounds[k]:bounds[k + 1]].tolist() == want, repr(text)


def test_sequences_are_padded_unless_a_power_of_two_long(spark):
    def ids(n):
        return np.full(n, 7, "<u4").tobytes()

    rows = [(1, 0, 3, ids(3)), (1, 3, 2, ids(2)), (2, 0, 4, ids(4)), (3, 0, 8, ids(8))]
    placed = spark.createDataFrame(rows, "sequence_id long, offset long, length int, ids binary")
    got = {r["sequence_id"]: (r["length"], len(r["ids"]) // 4) for r in packing.sequences(placed, window=8).collect()}
    assert got == {1: (5, 8), 2: (4, 4), 3: (8, 8)}


def record(kind, number, block, *more):
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", *more,
            f"Content-Length: {len(block)}"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def test_archives_gzipped_record_by_record(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    records = [record("warcinfo", 0, b"software: none\r\n"),
               record("response", 1, http + b"one", "WARC-Target-URI: http://a/", "WARC-Payload-Digest: sha1:WRONG"),
               record("response", 2, http + b"two", "warc-target-uri:http://b/"), record("metadata", 3, b"")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "b.warc").write_bytes(b"".join(records)[:-20])
    got = warc.records(spark, str(tmp_path)).collect()
    seen = sorted((r.record_id[-1], r.record_type, r.uri, r.payload_bytes, r.intact) for r in got if r.record_id[-1] != "3")
    assert seen == sorted(2 * [("0", "warcinfo", None, 16, None), ("1", "response", "http://a/", 3, False),
                               ("2", "response", "http://b/", 3, None)])
    assert next(r for r in got if r.record_id[-1] == "2").payload_digest == warc.digest(b"two")
    assert sum(r.record_type == "metadata" for r in got) == 1


def test_headers_without_all_fields_are_skipped():
    about = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    head = b"filedesc://f 0.0.0.0 20000101000000 text/plain %d\n" % len(about)
    arc = head + about + b"\nhttp://a/ 5\nhttp://b/ 192.0.2.1 20200101 text/html 2\nhi\n"
    assert [(h["url"], block) for _, h, block in warc.read_arc(arc)] == [("http://b/", b"hi")]


def test_large_archives_are_cut_by_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 100)
    monkeypatch.setattr(warc, "CHUNKS_A_FILE", 2)
    about = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    arc = b"filedesc://f 0.0.0.0 20000101000000 text/plain %d\n" % len(about) + about
    arc += b"".join(b"\nhttp://%d/ 192.0.2.1 20200101 text/html 3\n%03d" % (i, i) for i in range(9))
    path = str(tmp_path / "out")
    warc.convert(spark.createDataFrame([("f", arc)], "path string, content binary").coalesce(1), path)
    assert len(list((tmp_path / "out").glob("*.gz"))) >= 4
    assert sorted(r.uri for r in warc.records(spark, path).collect()) == [f"http://{i}/" for i in range(9)]
