"""Row rules of the stored tables: cell count, NOT NULL, type and length.

Rather than failing a whole batch on one bad row, every row gets the sorted
list of its violations; rows with none load, the others are quarantined with
their reasons. ``checked = accepted + rejected`` holds by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.tables import TableSpec


def cell(cells: Column, i: int) -> Column:
    """Cell ``i`` (0-based) of a row, NULL when the row is shorter."""
    return F.try_element_at(cells, F.lit(i + 1))


def _cell_sql(cells: str, i: int) -> str:
    return f"try_element_at({cells}, {i + 1})"


def _cast_sql(c: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DateType):
        return f"try_to_date({c}, 'yyyy-MM-dd')"
    return f"try_cast({c} AS {dtype.simpleString()})"


def row_reasons_sql(cells: str, spec: TableSpec) -> str:
    """The violations of one positional row as a SQL expression (one
    expression keeps plan building cheap for wide tables)."""
    checks: list[str] = []
    for i, col in enumerate(spec.columns):
        c = _cell_sql(cells, i)
        if col.required:
            checks.append(f"CASE WHEN {c} IS NULL THEN 'null:{col.name}' END")
        if not isinstance(col.dtype, T.StringType):
            checks.append(f"CASE WHEN {c} IS NOT NULL AND {_cast_sql(c, col.dtype)} IS NULL THEN 'type:{col.name}' END")
        if col.max_len is not None:
            checks.append(f"CASE WHEN length({c}) > {col.max_len} THEN 'length:{col.name}' END")
    detail = f"array_sort(array_distinct(array_compact(array({', '.join(checks)}))))"
    return f"CASE WHEN size({cells}) != {len(spec.columns)} THEN array('width') ELSE {detail} END"


def row_reasons(cells: str, spec: TableSpec) -> Column:
    """Sorted, distinct violations of one positional row against ``spec``;
    an empty array when the row is valid. A wrong width is the only reason
    given for such a row."""
    return F.expr(row_reasons_sql(cells, spec))


def bind(cells: str, spec: TableSpec) -> list[Column]:
    """The typed data columns of ``spec`` bound from positional cells."""
    return [
        F.expr(f"{_cast_sql(_cell_sql(cells, i), col.dtype)} AS `{col.name}`") for i, col in enumerate(spec.columns)
    ]


def split_valid(rows: DataFrame, spec: TableSpec, required: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reasons``) of a frame with ``cells``.
    The columns ``required``, which stand beside the cells, must not be NULL
    either."""
    reasons = row_reasons("cells", spec)
    if required:
        missing = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in required]
        reasons = F.array_sort(F.concat(reasons, F.array_compact(F.array(*missing))))
    checked = rows.withColumn("reasons", reasons)
    valid = checked.filter(F.size("reasons") == 0).drop("reasons")
    rejected = checked.filter(F.size("reasons") > 0)
    return valid, rejected


class RejectedRows(ValueError):
    """Raised in strict mode when a batch holds rows that break the rules."""


def enforce(rows: DataFrame, spec: TableSpec, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) rows; with ``strict`` a single bad row fails the
    whole batch, as a database constraint would."""
    valid, rejected = split_valid(rows, spec)
    if strict:
        bad = rejected.select("reasons").limit(1).collect()
        if bad:
            raise RejectedRows(f"{spec.name}: rows break the table rules, first reasons {bad[0]['reasons']}")
    return valid, rejected
