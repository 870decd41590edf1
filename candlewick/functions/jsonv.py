"""JSON checks on Spark's VARIANT type.

``try_parse_json`` turns text into a variant (null when the text is not JSON), and
``schema_of_variant`` names the JSON type of any path, so presence, null and type checks on
dirty feed frames and outbox payloads stay JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text) -> Column:
    """Variant of the text, or null when it is not valid JSON."""
    return F.try_parse_json(_col(text))


def kind(v, path: str = "$") -> Column:
    """JSON type name at ``path``: ``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``BIGINT``,
    ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN``, ``VOID`` for JSON null; null when absent."""
    node = _col(v) if path == "$" else F.variant_get(_col(v), path, "variant")
    return F.schema_of_variant(node)


def is_object(v, path: str = "$") -> Column:
    return F.coalesce(kind(v, path).startswith("OBJECT"), F.lit(False))


def is_string(v, path: str) -> Column:
    return F.coalesce(kind(v, path) == "STRING", F.lit(False))


def is_number(v, path: str) -> Column:
    return F.coalesce(kind(v, path).rlike(_NUMERIC), F.lit(False))


def is_integral(v, path: str) -> Column:
    return F.coalesce(kind(v, path).rlike(_INTEGRAL), F.lit(False))


def is_present(v, path: str) -> Column:
    """Present and not JSON null."""
    k = kind(v, path)
    return F.coalesce(k.isNotNull() & (k != "VOID"), F.lit(False))


def is_numeric_text(v, path: str) -> Column:
    """A JSON number, or a JSON string holding a number (quoted numbers count)."""
    text = F.try_variant_get(_col(v), path, "string")
    return is_number(v, path) | (is_string(v, path) & F.coalesce(text.rlike(_NUMBER), F.lit(False)))


def get(v, path: str, type_: str) -> Column:
    """Value at ``path`` cast to ``type_``, or null when absent or not castable."""
    return F.try_variant_get(_col(v), path, type_)


def array_of(v, path: str) -> Column:
    """Elements at ``path`` as ``array<variant>``; null when absent, null or not an array."""
    return F.try_variant_get(_col(v), path, "array<variant>")
