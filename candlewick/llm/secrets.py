"""Finding credentials in texts, and telling leaked ones from examples by who else has them.

Passwords and tokens in assignments, access key ids and long hexadecimal strings are found by
pattern, as are other strings that look random.  A pattern cannot tell a working credential from
the one that a manual prints.  The corpus can: digests of all candidates are counted by
distinct owners and repositories.  What many owners have is a copied ``example``; what looks random
and stays with few is ``live``.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.hashing import slices
from candlewick.llm.store import saved, text_of

# Kinds in the order in which spans with one start are listed: pattern, the group that holds the
# credential, and its least length.  Letters count in either case only where the pattern says so.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Strings that are reported only when they turn out to be live.
RANDOM = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
VERDICTS = ("example", "live")
# A text without this holds no candidate.
_LIKELY = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{16}|"
           r"[A-Za-z0-9+/_=-]{20}")
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
FOUND = "array<struct<start:int,rank:int,end:int,from:int,digest:binary,random:boolean>>"

_PATTERNS = {kind: re.compile(p, re.ASCII) for kind, (p, _, _) in KINDS.items()}
_RANDOM = re.compile(RANDOM, re.ASCII)


def looks_random(value: str) -> bool:
    """At least 16 characters, digits and letters among them, and 3 bits or more a character."""
    if len(value) < 16 or value.isalpha() or value.isdigit():
        return False
    return -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values()) >= 3.0


def candidates(text: str) -> list[tuple[int, int, int, int, bytes, bool]]:
    """Start, rank of the kind, end, where the credential in it starts, its digest and whether it looks
    random.  Matches of one kind do not overlap; those with too short a credential are dropped."""
    found = []
    for rank, (kind, (_, group, least)) in enumerate(KINDS.items()):
        for m in _PATTERNS[kind].finditer(text):
            if len(m[group]) >= least:
                found.append((m.start(), rank, m.end(), m.start(group), m[group]))
    known = {(f[3], f[2]) for f in found}
    found += [(m.start(), len(KINDS), m.end(), m.start(), m[0]) for m in _RANDOM.finditer(text)
              if (m.start(), m.end()) not in known and looks_random(m[0])
              and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])]
    return [(*f[:4], hashlib.blake2b(f[4].encode(), digest_size=16).digest(), looks_random(f[4]))
            for f in sorted(found)]


def scan(docs: DataFrame, id_col: str, owner: Column, repository: Column, text_col: str) -> DataFrame:
    """``id``, ``owner``, ``repository`` and ``found`` (all candidates) of every row."""
    rows = docs.select(F.col(id_col).alias("id"), owner.cast("string").alias("owner"),
                       repository.cast("string").alias("repository"), text_of(text_col).alias("text"))
    found_type = T.StructType.fromDDL(f"found {FOUND}")["found"]
    schema = T.StructType([*rows.schema.fields[:3], found_type])
    arrow = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()),
                                ("from", pa.int32()), ("digest", pa.binary()), ("random", pa.bool_())]))
    names = [f.name for f in arrow.value_type]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 3):
            likely = pc.match_substring_regex(batch.column(3), _LIKELY).to_pylist()
            found = [[dict(zip(names, c)) for c in candidates(batch.column(3)[i].as_py())] if hit else []
                     for i, hit in enumerate(likely)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, arrow)],
                                             ["id", "owner", "repository", "found"])

    return rows.mapInArrow(scanned, schema)


def ownership(found: DataFrame, most_owners: int = 3, most_repositories: int = 1000) -> DataFrame:
    """Per ``digest``: how many ``owners`` and ``repositories`` have it, and the ``verdict``.

    An ``example`` has more than ``most_owners`` owners or ``most_repositories`` repositories; other
    strings are ``live`` if they look random, else they have no verdict.  Repeated uses in one
    repository count once, and a very common string is counted in parts."""
    uses = (found.select("owner", "repository", F.inline("found"))
            .groupBy("digest", "random", "owner", "repository").agg(F.lit(1).alias("n")))
    owners = uses.groupBy("digest", "random", "owner").agg(F.sum("n").alias("repositories"))
    known = owners.groupBy("digest", "random").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    wide = (F.col("owners") > most_owners) | (F.col("repositories") > most_repositories)
    return known.select("digest", "owners", "repositories", F.when(wide, VERDICTS[0]).when(
        F.col("random"), VERDICTS[1]).alias("verdict"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", owner_col: str = "source",
                 repository_col: str | None = None, text_col: str = "text", most_owners: int = 3,
                 most_repositories: int = 1000) -> DataFrame:
    """The id column and ``spans`` of every row: where credentials lie in the text.

    A span has ``kind``, ``start`` and ``end`` in characters, end exclusive; spans are in order of
    start, then of kind: those of ``KINDS``, then ``example`` or ``live`` over the credential alone,
    as the corpus tells (see ``ownership``).  Without ``repository_col`` every row's id is its repository.
    Null texts count as empty and have no spans, a null owner is one owner, and repeated rows keep
    their own spans."""
    found = saved(scan(docs, id_col, F.col(owner_col), F.col(repository_col or id_col), text_col)
                  .withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    full = found.where(F.size("found") > 0)
    verdicts = ownership(full, most_owners, most_repositories)
    named = F.element_at(F.array(*map(F.lit, KINDS)), F.col("rank") + 1)

    def span(start: str, rank: Column, kind: Column) -> Column:
        return F.struct(F.col(start).alias("start"), rank.cast("int").alias("rank"), F.col("end"), kind.alias("kind"))

    judged = F.when(F.col("verdict").isNotNull(), span("from", F.when(
        F.col("verdict") == VERDICTS[0], len(KINDS)).otherwise(len(KINDS) + 1), F.col("verdict")))
    base = F.when(F.col("rank") < len(KINDS), span("start", F.col("rank"), named))
    # A string found by its look alone counts only if it is live.
    judged = F.when((F.col("rank") < len(KINDS)) | (F.col("verdict") == VERDICTS[1]), judged)
    marked = (full.select("row", "id", F.inline("found")).join(verdicts, "digest")
              .groupBy("row").agg(F.first("id").alias("id"), F.array_sort(F.array_distinct(F.concat(
                  F.collect_list(base), F.collect_list(judged)))).cast(SPANS).alias("spans")))
    none = found.where(F.size("found") == 0).select("id", F.array().cast(SPANS).alias("spans"))
    return marked.select("id", "spans").unionByName(none).withColumnRenamed("id", id_col)
