"""Source divergence against plain Python, on rows that the test builds."""

import re
from collections import Counter, defaultdict

import pytest

from candlewick.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def modelled(rows, least, top):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        words = [w.translate(LOWER) for w in TERM.findall(text or "")]
        counts[lang, source].update(words)
        docs[lang].update(set(words))

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = [g[1] for g in groups if g[0] == lang]

        def rates(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (c[t] + 2) // total for t in kept}

        rate = {s: rates(counts[lang, s]) for s in sources}
        usual = rates(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(apart(rate[s][t], rate[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-apart(rate[s][t], usual[t]), t.encode(), t) for t in kept
                     if counts[lang, s][t] and rate[s][t] > usual[t]]
            out |= {(lang, s, "pair", o, -v, n) for n, (v, _, o) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", t, -v, n) for n, (v, _, t) in enumerate(sorted(terms)[:top], 1)}
    return out


# Made-up texts: nulls, repeated rows, ties, other letters, punctuation alone, a very long text.
ROWS = [
    ("en", "a", "The cat sat, the CAT ran"), ("en", "a", "The cat sat, the CAT ran"), ("en", "b", "the dog-cat É é"),
    ("en", "b", None), ("en", "c", ""), ("en", "c", "?!... 123"), ("en", None, "cat é É ǅ"), ("de", "a", "der Hund"),
    ("de", "b", "der hund\x00der Hund"), (None, "a", "x"), (None, None, "x y"), ("fr", "a", None),
    ("en", "d", "long words " * 30_000 + "cat"), ("en", "d", " dog"), ("en", "a", "dog sat ran long"),
]


@pytest.mark.parametrize("bits", [64, 2])
def test_equals_plain_python_also_when_words_share_digests(spark, bits):
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "lang string, source string, text string, term int")
    got = [tuple(r) for r in divergence.source_divergence(docs, least=2, top=3, bits=bits).collect()]
    assert len(got) == len(set(got))
    assert set(got) == modelled(ROWS, 2, 3)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(docs).collect() == []
