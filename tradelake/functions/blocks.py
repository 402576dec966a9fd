"""Decoding of API response blocks ``{root: {"data": [[cell, ...], ...]}}``.

Cells are bound by position later, so they are read as text. Spark's JSON
readers turn numbers into doubles or trimmed decimals (``91.5820`` becomes
``91.582``); to keep each number exactly as written, bare numbers are first
wrapped in quotes with one regular-expression pass, then the body is parsed
with string cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every block a response can hold. Unknown roots decode as missing blocks.
KNOWN_ROOTS = (
    "securitytypes",
    "securitygroups",
    "engines",
    "markets",
    "boards",
    "securities",
    "history",
    "history.cursor",
)

# A JSON string literal (group 1) or a bare JSON number (group 2). The string
# form is unrolled with possessive loops so long strings do not recurse.
_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
# Raw control characters cannot occur in valid JSON, so they are free markers.
_OPEN, _CLOSE = "\u0001", "\u0002"

_BLOCK_SCHEMA = "struct<" + ", ".join(f"`{r}`: struct<data: array<array<string>>>" for r in KNOWN_ROOTS) + ">"


def quote_bare_numbers(body: Column) -> Column:
    """``body`` with every number outside string literals quoted as text."""
    marked = F.regexp_replace(body, _STRING_OR_NUMBER, f"$1{_OPEN}$2{_CLOSE}")
    # A string match leaves an empty marker pair behind; a number match leaves
    # the number between the markers, which become quotes.
    marked = F.replace(marked, F.lit(_OPEN + _CLOSE), F.lit(""))
    return F.translate(marked, _OPEN + _CLOSE, '""')


def response_block(body: Column) -> Column:
    """The parsed body: one struct field per known root, each with string cells."""
    return F.from_json(quote_bare_numbers(body), _BLOCK_SCHEMA)


def block_rows(parsed: Column, root: Column) -> Column:
    """``data`` of the block named by ``root``; NULL when it is missing."""
    expr = F.lit(None).cast("array<array<string>>")
    for name in reversed(KNOWN_ROOTS):
        expr = F.when(root == F.lit(name), parsed.getField(name).getField("data")).otherwise(expr)
    return expr
