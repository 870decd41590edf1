"""Secret scans on texts with invented credentials."""

import re

from candlewick.llm import secrets
from candlewick.llm.disclosure import sanitised

# Credentials made up for these tests; none was ever in use.
LIVE = "q8Zr2LmX0vTy5KdW9cHb"
COMMON = "7f3b9c1e5d8a2046b7c9e1f30a5d"
KEY = "AKIA" + "ABCD0123" * 2


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, spans string")
    out = secrets.find_secrets(docs, **options).collect()
    assert sorted(r["doc_id"] for r in out) == sorted(r[0] for r in rows)
    return {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in out}


def test_owners_tell_examples_from_live_credentials(spark):
    rows = [(i, f"owner{i % 5}", f"token: {COMMON}", "") for i in range(20)]
    rows += [(100, "owner1", f"é PASSWORD = '{LIVE}'", ""), (101, "owner1", f"see {LIVE} here", ""),
             (102, None, "secret=changeme", ""), (103, None, None, ""), (104, "owner2", "", ""), (105, "owner2", KEY, "")]
    got = found(spark, rows)
    assert all(got[i] == [("assign", 0, 35), ("hex", 7, 35), ("example", 7, 35)] for i in range(20))
    assert got[100] == [("assign", 2, 34), ("live", 14, 34)]
    assert got[101] == [("live", 4, 24)]
    assert got[102] == [("assign", 0, 15)]
    assert got[103] == got[104] == []
    assert got[105] == [("access", 0, 20), ("live", 0, 20)]


def test_repeated_use_in_one_repository_counts_once(spark):
    rows = [(i, "a", f"x {COMMON}", "same") for i in range(5)]
    assert found(spark, rows, repository_col="spans", most_repositories=1)[0][-1][0] == "live"
    assert found(spark, rows, most_repositories=1)[0][-1][0] == "example"


def test_base_spans_equal_the_plain_patterns(spark):
    plain = {"assign": r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             "access": r"(AKIA[A-Z0-9]+)", "hex": r"([0-9a-f]+)"}
    least = {"assign": 6, "access": 20, "hex": 24}
    texts = ["token==abcdef token=ab password", "api_key\": \"abc.def\" apikey='x' API_KEY:1234567",
             "AKIAAKIA" + "X" * 12 + " akia" + "0" * 24, "0" * 23 + "g" + "0" * 24, "toKen=abcdefgh token =  \"\"abcdefg",
             "token=" * 5_000, "f" * 200_000, "token" + " " * 50_000 + "= abcdef", "\U0001F600 token=abcdef"]
    got = found(spark, [(i, "s", t, "") for i, t in enumerate(texts)])
    for i, t in enumerate(texts):
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(plain.values()) for m in re.finditer(p, t)
                      if len(m[1]) >= list(least.values())[k])
        kinds = list(plain)
        assert [s for s in got[i] if s[0] in plain] == [(kinds[k], a, b) for a, k, b in want], t[:40]


def test_redaction_and_empty_table(spark):
    text = f"key {KEY} end"
    docs = spark.createDataFrame([(1, "s", text)], "doc_id long, source string, text string")
    out = secrets.find_secrets(docs).join(docs, "doc_id")
    assert out.select(sanitised(out["text"], out["spans"])).first()[0] == "key [access] end"
    assert secrets.find_secrets(docs.limit(0)).collect() == []
