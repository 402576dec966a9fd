"""Declared schemas, keys and column rules of every table the jobs read or write.

Tables are read with these schemas rather than inferred ones, so a file with a
drifted type fails loudly instead of silently changing a job's result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampNTZType()
DEC = T.DecimalType(38, 10)
MONEY = T.DecimalType(19, 2)
BIN = T.BinaryType()
AUDIT = [("sys_created", TS), ("sys_updated", TS)]


def struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class Column:
    """One data column bound by position from a response row."""

    name: str
    dtype: T.DataType
    required: bool = False
    max_len: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: tuple[str, ...]
    columns: tuple[Column, ...]
    audit: bool = True
    extra: tuple[tuple[str, T.DataType], ...] = field(default_factory=tuple)

    @property
    def data_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        cols = [(c.name, c.dtype) for c in self.columns] + list(self.extra)
        return struct(cols + (AUDIT if self.audit else []))


# Listing columns in response cell order, with their limits.
SECURITIES = TableSpec(
    "securities_dict",
    ("secid",),
    (
        Column("secid", S, True, 51),
        Column("shortname", S, False, 189),
        Column("regnumber", S, False, 189),
        Column("name", S, False, 765),
        Column("isin", S, False, 51),
        Column("is_traded", I),
        Column("emitent_id", I),
        Column("emitent_title", S, False, 765),
        Column("emitent_inn", S, False, 30),
        Column("emitent_okpo", S, False, 24),
        Column("type", S, False, 93),
        Column("group", S, False, 93),
        Column("primary_boardid", S, False, 12),
        Column("marketprice_boardid", S, False, 12),
    ),
)

# Daily bar columns in response cell order, with their rules.
HISTORY = TableSpec(
    "securities_hist",
    ("tradedate", "secid", "boardid"),
    (
        Column("boardid", S, True, 12),
        Column("tradedate", D, True),
        Column("shortname", S, True, 189),
        Column("secid", S, True, 51),
        Column("numtrades", DEC),
        Column("value", DEC, True),
        Column("open", DEC),
        Column("low", DEC),
        Column("high", DEC),
        Column("legalcloseprice", DEC),
        Column("waprice", DEC),
        Column("close", DEC),
        Column("volume", DEC),
        Column("marketprice2", DEC),
        Column("marketprice3", DEC),
        Column("admittedquote", DEC),
        Column("mp2valtrd", DEC),
        Column("marketprice3tradesvalue", DEC),
        Column("admittedvalue", DEC),
        Column("waval", DEC),
        Column("tradingsession", I),
        Column("currencyid", S, False, 9),
        Column("trendclspr", DEC),
        Column("trade_session_date", D),
    ),
)

# Dictionary tables; cells bind in this order, parent names come from the request.
SECURITY_TYPES = TableSpec(
    "securitytypes", ("id",), (Column("id", I, True), Column("name", S, True), Column("title", S))
)
SECURITY_GROUPS = TableSpec(
    "securitygroups",
    ("id",),
    (Column("id", I, True), Column("name", S, True), Column("title", S), Column("is_hidden", T.ShortType())),
)
ENGINES = TableSpec("engines", ("id",), (Column("id", I, True), Column("name", S, True), Column("title", S)))
MARKETS = TableSpec(
    "markets", ("engine", "id"), (Column("id", I, True), Column("name", S, True), Column("title", S))
)
BOARDS = TableSpec(
    "boards",
    ("engine", "market", "id"),
    (
        Column("id", I, True),
        Column("board_group_id", I, True),
        Column("boardid", S),
        Column("title", S),
        Column("is_traded", I, True),
    ),
)
DICTIONARIES = {t.name: t for t in (SECURITY_TYPES, SECURITY_GROUPS, ENGINES, MARKETS, BOARDS)}

FINAM_DATA = struct(
    [("secid", S), ("dividends_html", BIN), ("news_html", BIN), ("error_message", S), ("dividends_flag", B)] + AUDIT
)
FINAM_DIVS = struct(
    [("secid", S), ("dividend_record_date", D), ("dividend_value", MONEY), ("rate", T.FloatType())] + AUDIT
)
TASK_STATUS = struct(
    [("task_id", S), ("parent_task_id", S), ("status", S), ("error_message", S), ("retry_count", I)] + AUDIT
)
TASK_DETAILS = struct([("task_id", S), ("topic", S), ("message_id", S), ("message", S), ("header", S)] + AUDIT)

# Landing tables: recorded responses, fetched pages and service logs.
LISTING_PAGES = struct(
    [
        ("request_id", S), ("load_id", L), ("start", L), ("page_limit", I), ("url", S),
        ("body", S), ("error", S), ("fetched_at", TS),
    ]
)
SOURCES: dict[str, T.StructType] = {
    "ref_pages": struct(
        [
            ("request_id", S), ("load_id", L), ("root", S), ("url", S), ("engine", S), ("market", S),
            ("body", S), ("error", S), ("fetched_at", TS),
        ]
    ),
    "security_pages": LISTING_PAGES,
    "open_listing_pages": LISTING_PAGES,
    "history_pages": struct(
        [
            ("request_id", S), ("load_id", L), ("engine", S), ("market", S), ("trade_date", S), ("root", S),
            ("start", L), ("page_limit", I), ("url", S), ("body", S), ("error", S), ("fetched_at", TS),
        ]
    ),
    "dividend_pages": struct(
        [("fetch_id", S), ("secid", S), ("url", S), ("html", S), ("fetch_error", S), ("fetched_at", TS)]
    ),
    "task_messages": struct(
        [("message_id", S), ("topic", S), ("header", S), ("message", S), ("published_at", TS)]
    ),
    "task_events": struct(
        [
            ("seq", L), ("task_id", S), ("parent_task_id", S), ("master_task_id", S), ("event", S),
            ("success", B), ("end_flag", B), ("error_message", S), ("message_id", S), ("ts", TS),
        ]
    ),
    "deliveries": struct(
        [("topic", S), ("consumer_group", S), ("message_id", S), ("kind", S), ("ts", TS)]
    ),
    "spawned_tasks": struct(
        [
            ("spawn_seq", L), ("child_task_id", S), ("parent_task_id", S), ("master_task_id", S),
            ("child_type", S), ("message", S), ("spawned_at", TS),
        ]
    ),
    "securities_hist": HISTORY.schema,
    "securities_dict": SECURITIES.schema,
    "finam_data": FINAM_DATA,
    "finam_divs": FINAM_DIVS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landing or stored table from ``root`` with its declared schema."""
    return spark.read.schema(SOURCES[name]).parquet(table_path(root, name))
