"""Sanitising personal data and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.  Redacting them is
not enough when a rare word is only found in documents with one number: whoever reads the word
knows the number.  How strongly a term reveals an entity is its pointwise mutual
information with the entity over the corpus, as a share of the entity's own information content;
terms above one threshold are generalised, above a higher one removed.  Words that announce a kind
of personal data, whatever its value, are weighed in the same way against the kind as a whole.  All
steps are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.store import saved, text_of, without

# Kinds of personal data in the order in which spans with one start are listed.  Possessive
# quantifiers and the look-behind keep the search linear in long runs; matches are those of the
# plain greedy patterns, leftmost first.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this cannot hold the kind.
_NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
TERMS = ("general", "remove")
_TERM = r"\p{L}{4,}"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _matches(text: Column, pattern: Column) -> Column:
    """All matches: ``start`` and ``value``."""
    values, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    state = "struct<at:int,found:array<struct<start:int,value:string>>>"

    def step(s: Column, m: Column) -> Column:
        start = s["at"] + F.length(m["gap"])
        match = F.struct(start.alias("start"), m["value"].alias("value"))
        return F.struct((start + F.length(m["value"])).alias("at"),
                        F.array_append(s["found"], match).alias("found")).cast(state)

    parts = F.arrays_zip(values, F.slice(gaps, 1, F.size(values))).cast("array<struct<value:string,gap:string>>")
    begin = F.struct(F.lit(0).alias("at"), F.array().alias("found")).cast(state)
    return F.aggregate(parts, begin, step, lambda s: s["found"])


def _passes_luhn(digits: Column) -> Column:
    turned = F.reverse(digits)
    odd = F.regexp_replace(turned, r"(.).?", "$1")
    even = F.translate(F.regexp_replace(turned, r".(.?)", "$1"), "0123456789", "0246813579")
    total = F.aggregate(F.split(F.concat(odd, even), ""), F.lit(0),
                        lambda s, d: s + F.coalesce(d.try_cast("int"), F.lit(0)))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def entities(text: Column) -> Column:
    """Personal data in a text, kind by kind: ``kind``, ``rank`` of the kind, ``start`` and
    ``value``."""
    return F.concat(*[_of_kind(text, kind, rank) for rank, kind in enumerate(KINDS)])


def _of_kind(text: Column, kind: str, rank: int) -> Column:
    hits = F.filter(_matches(text, F.lit(KINDS[kind])), lambda m: _valid(kind, m["value"]))
    named = F.transform(hits, lambda m: F.struct(
        F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), m["start"].alias("start"),
        m["value"].alias("value")))
    likely = text.rlike("[0-9]") if _NEEDS[kind] is None else F.contains(text, F.lit(_NEEDS[kind]))
    return F.when(likely, named).otherwise(F.array()).cast(
        "array<struct<kind:string,rank:int,start:int,value:string>>")


def _terms(text: Column) -> Column:
    """Different words of a text, without those that e-mail addresses are made of."""
    plain = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, KINDS["email"], " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(F.lower(plain), F.lit(_TERM), F.lit(0)))


def _holders(found: DataFrame) -> DataFrame:
    """Different texts with each entity and, under the empty ``value``, with each kind of entity."""
    holders = found.groupBy("kind", "value", "text_hash").agg(F.count("*").alias("times"))
    # All entities of a text are in the same documents.
    kinds = holders.groupBy("kind", F.lit("").alias("value"), "text_hash").agg(F.max("times").alias("times"))
    return saved(holders.union(kinds), "disclosure-holders")


def _terms_beside(named: DataFrame) -> DataFrame:
    """The different terms of all texts with personal data."""
    return saved(named.select("text_hash", "terms").dropDuplicates(["text_hash"])
                 .select("text_hash", F.explode("terms").alias("term")), "disclosure-terms")


def revealing_terms(docs: DataFrame, holders: DataFrame, terms: DataFrame, text_col: str = "text",
                    general: float = 0.9, remove: float = 0.97, support: int = 2,
                    kind_support: int = 5) -> DataFrame:
    """Terms that reveal an entity: ``kind``, ``value``, ``term``, ``disclosure``, ``action``.

    An empty ``value`` stands for any entity of the kind.  ``holders`` has one row per entity and
    different text with it: ``kind``, ``value``, ``text_hash`` and ``times``, the documents with this
    text; ``terms`` has the terms of these texts.  Terms count anywhere in a document.  A term needs
    ``support`` different texts with the entity, or ``kind_support`` with the kind, so copies of one
    text are one piece of evidence.  ``disclosure`` is 1 when the term occurs in documents with the
    entity only.
    """
    words = saved(docs.select(F.explode(_terms(text_of(text_col))).alias("term")).groupBy("term").agg(
        F.count("*").alias("occurs")).where(F.col("occurs") >= support), "disclosure-words")
    enough = F.col("texts") >= F.when(F.col("value") == "", kind_support).otherwise(support)
    known = holders.groupBy("kind", "value").agg(F.sum("times").alias("known"), F.count("*").alias("texts")).where(enough)
    named = F.col("value") != ""
    # There are only as many kinds as KINDS has, so their rows are sent to every task.
    held = holders.where(named).join(known.where(named).select("kind", "value"), ["kind", "value"], "left_semi").union(
        holders.where(~named).select("kind", "value", "text_hash", "times"))
    together = (terms.join(held, "text_hash").groupBy("kind", "value", "term")
                .agg(F.sum("times").alias("together"), F.count("*").alias("texts")).where(enough).drop("texts"))
    together = together.where(named).join(known.drop("texts"), ["kind", "value"]).union(
        together.where(~named).join(F.broadcast(known.where(~named).drop("texts")), ["kind", "value"]))
    total = float(docs.count())
    share = F.least(F.col("together") / F.col("occurs"), F.lit(1.0))
    content = F.log2(F.greatest(F.lit(total) / F.col("known"), F.lit(2.0)))
    return (together.join(words, "term")
            .withColumn("disclosure", 1 + F.log2(share) / content)
            .where(F.col("disclosure") >= general)
            .select("kind", "value", "term", "disclosure",
                    F.when(F.col("disclosure") >= remove, TERMS[1]).otherwise(TERMS[0]).alias("action")))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       general: float = 0.9, remove: float = 0.97) -> DataFrame:
    """``docs`` with ``spans``: where personal data and terms that reveal it lie in the text.

    A span has ``kind`` (email, ip, card, phone; ``general`` or ``remove`` for a term), ``start``
    and ``end`` in characters, end exclusive; spans are in order of start, then of kind.  A
    term is marked wherever it occurs in a document that names the entity, or any of the kind
    when the term reveals the kind.  Null counts as
    empty and has no spans.  Rows that share an id share their terms; rows without an id have
    personal data only.  An input column ``spans`` is replaced.
    """
    docs = without(docs, "spans")
    text = text_of(text_col)
    different = F.array_distinct(F.transform(entities(text), lambda e: F.struct(
        e["kind"].alias("kind"), e["value"].alias("value"))))
    # One row per document with personal data; only these texts are cut into terms, where they are read.
    row = F.filter(F.array(F.struct(different.alias("entities"))), lambda r: F.size(r["entities"]) > 0)
    named = saved(docs.where(text.rlike("[0-9@]")).select(F.col(id_col).alias("_id"), text.alias("text"), F.inline(row)).select(
        "_id", F.xxhash64("text").alias("text_hash"), "entities", _terms(F.col("text")).alias("terms")), "disclosure-entities")
    found = named.select("_id", "text_hash", F.inline("entities"))
    holders = _holders(found)
    beside = _terms_beside(named)
    revealing = saved(revealing_terms(docs, holders, beside, text_col, general, remove), "disclosure-revealing")

    def either(action: str) -> Column:
        terms = F.array_sort(F.collect_set(F.when(F.col("action") == action, F.col("term"))))
        return F.when(F.size(terms) > 0, F.concat(
            F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(terms, "|"), F.lit(r")(?!\p{L})")))

    by_text = (beside.join(revealing, "term").join(holders, ["text_hash", "kind", "value"])
               .groupBy("text_hash").agg(*[either(a).alias(f"_{a}") for a in TERMS]))
    marked = named.select("_id", "text_hash").distinct().join(by_text, "text_hash")
    patterns = [F.array_sort(F.collect_set(f"_{a}")) for a in TERMS]
    by_doc = saved(marked.groupBy("_id").agg(*[F.when(F.size(p) > 0, F.array_join(p, "|")).alias(f"_{a}")
                                              for p, a in zip(patterns, TERMS)]), "disclosure-documents")

    def terms(rank: int, action: str) -> Column:
        hits = F.transform(_matches(text, F.col(f"_{action}")), lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"),
            (m["start"] + F.length(m["value"])).alias("end"), F.lit(action).alias("kind")))
        return F.when(F.col(f"_{action}").isNotNull(), hits).otherwise(F.array()).cast(SPANS)

    base = F.transform(entities(text), lambda e: F.struct(
        e["start"].alias("start"), e["rank"].alias("rank"),
        (e["start"] + F.length(e["value"])).alias("end"), e["kind"].alias("kind")))
    spans = [base.cast(SPANS), *(terms(r, a) for r, a in enumerate(TERMS, len(KINDS)))]
    return (docs.join(by_doc, docs[id_col] == by_doc["_id"], "left")
            .select(*[docs[c] for c in docs.columns], F.array_sort(F.concat(*spans)).alias("spans")))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with removed terms left out and other spans replaced by their kind, such as
    ``[email]``.  Of overlapping spans the first counts."""
    state = "struct<at:int,parts:array<string>>"

    def step(s: Column, p: Column) -> Column:
        label = F.when(p["kind"] == TERMS[1], F.lit("")).otherwise(F.concat(F.lit("["), p["kind"], F.lit("]")))
        part = F.concat(F.substring(text, s["at"] + 1, p["start"] - s["at"]), label)
        return F.when(p["start"] < s["at"], s).otherwise(F.struct(
            p["end"].alias("at"), F.array_append(s["parts"], part).alias("parts")).cast(state))

    begin = F.struct(F.lit(0).alias("at"), F.array().alias("parts")).cast(state)
    return F.aggregate(spans, begin, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
