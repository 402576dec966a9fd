"""Dividend jobs: screen the worklist, parse fetched pages, merge dividends
and archive each page outcome.

Pages are parsed once per run (the only Python stage); both the dividend
merge and the worklist archive read that one parsed result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import dividends as divs
from tradelake.operators.html import classify, parse_pages
from tradelake.operators.ledger import spawn_children, subtask_envelopes
from tradelake.operators.screens import MAIN_BOARD_SHARES, Screen
from tradelake.operators.upsert import latest_per_key
from tradelake.plans.securities import latest_fetch_time
from tradelake.plans.store import write_quarantine, write_table
from tradelake.session import cut_lineage, new_run_dir
from tradelake.tables import read_table

# Where a security's dividends page lives; the code is lower-cased.
PAGE_URL_PREFIX = "https://quotes.invalid/quote/exch/"
PAGE_URL_SUFFIX = "/dividends/"


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "dividend_pages")
    return divs.dividend_typing(divs.html_table_rows(divs.classified_pages(pages)))


def page_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and exact error text of every fetched dividends page."""
    return divs.page_classify(divs.classified_pages(read_table(spark, data_dir, "dividend_pages")))


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text nodes of each dividend table row of every parseable page."""
    rows = divs.html_table_rows(divs.classified_pages(read_table(spark, data_dir, "dividend_pages")))
    return rows.select("fetch_id", "secid", "row_pos", "nodes")


def dividend_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed dividend rows, with a reject reason for rows that do not convert."""
    return typed_rows(spark, data_dir).select(
        "fetch_id", "row_pos", "secid", "dividend_record_date", "dividend_value", "rate", "reject_reason"
    )


def dividend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dividend per key, the last accepted row giving the rate."""
    return divs.dividend_dedup(divs.accepted(typed_rows(spark, data_dir)))


def dividend_upsert(spark: SparkSession, data_dir: str, batch_ts: dt.datetime | None = None) -> DataFrame:
    """finam_divs after one merge of all accepted, deduplicated dividends."""
    pages = read_table(spark, data_dir, "dividend_pages")
    ts = batch_ts or latest_fetch_time(pages)
    source = divs.dividend_dedup(divs.accepted(typed_rows(spark, data_dir)))
    return divs.dividend_upsert(read_table(spark, data_dir, "finam_divs"), source, ts)


def page_archive(spark: SparkSession, data_dir: str, batch_ts: dt.datetime | None = None) -> DataFrame:
    """The worklist after archiving each secid's last page outcome."""
    pages = read_table(spark, data_dir, "dividend_pages")
    ts = batch_ts or latest_fetch_time(pages)
    return divs.page_archive(read_table(spark, data_dir, "finam_data"), divs.classified_pages(pages), pages, ts)


def load_dividends_frames(
    pages: DataFrame, stored_divs: DataFrame, worklist: DataFrame, batch_ts: dt.datetime
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new finam_divs, new finam_data, rejected rows) of one run.

    The parse result is materialised once and read by both merges.
    """
    classified = cut_lineage(divs.classified_pages(pages))
    typed = divs.dividend_typing(divs.html_table_rows(classified))
    new_divs = divs.dividend_upsert(stored_divs, divs.dividend_dedup(divs.accepted(typed)), batch_ts)
    new_worklist = divs.page_archive(worklist, classified, pages, batch_ts)
    rejected = typed.filter(F.col("reject_reason").isNotNull())
    return new_divs, new_worklist, rejected


def load_dividends(spark: SparkSession, data_dir: str, batch_ts: dt.datetime | None = None) -> DataFrame:
    """Parse every fetched page, merge its dividends, archive every outcome in
    the worklist (never adding rows), and quarantine rejected rows. A failed
    page adds nothing, so earlier dividends stay."""
    pages = read_table(spark, data_dir, "dividend_pages")
    ts = batch_ts or latest_fetch_time(pages)
    new_divs, new_worklist, rejected = load_dividends_frames(
        pages, read_table(spark, data_dir, "finam_divs"), read_table(spark, data_dir, "finam_data"), ts
    )
    out = new_run_dir(spark, "load_dividends")
    write_quarantine(rejected, f"{out}/quarantine/finam_divs")
    write_table(new_worklist, f"{out}/finam_data")
    write_table(new_divs, f"{out}/finam_divs")
    return spark.read.parquet(f"{out}/finam_divs")


PAGE_SCAN_SQL = """
with ranked as (
  select p.*, row_number() over (partition by secid order by fetched_at desc, fetch_id desc) as rn
  from dividend_pages p
)
select w.secid, r.fetch_id, r.url,
       'https://quotes.invalid/quote/exch/' || lower(w.secid) || '/dividends/' as expected_url,
       r.html, r.fetch_error, r.fetch_id is not null as fetched
from (select distinct secid from finam_data) w
left join ranked r on r.secid = w.secid and r.rn = 1
"""


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each worklist security with its most recent fetched page, if any."""
    worklist = read_table(spark, data_dir, "finam_data").select("secid").distinct()
    pages = read_table(spark, data_dir, "dividend_pages")
    last = latest_per_key(
        pages.select("secid", "fetched_at", "fetch_id"), ["secid"], [F.col("fetched_at"), F.col("fetch_id")]
    ).select("secid", "fetch_id")
    # Page text takes part in one join only, after all others.
    chosen = worklist.join(last, "secid", "left")
    return chosen.join(pages.select("fetch_id", "url", "html", "fetch_error"), "fetch_id", "left").select(
        "secid",
        "fetch_id",
        "url",
        F.concat(F.lit(PAGE_URL_PREFIX), F.lower("secid"), F.lit(PAGE_URL_SUFFIX)).alias("expected_url"),
        "html",
        "fetch_error",
        F.col("fetch_id").isNotNull().alias("fetched"),
    )


def archived_pages(worklist: DataFrame) -> DataFrame:
    """Pages archived in the worklist, decoded from base64 text to UTF-8;
    rows whose bytes do not decode are left out."""
    raw = F.try_to_binary(F.col("dividends_html").cast("string"), F.lit("base64"))
    text = raw.cast("string")
    return (
        worklist.filter(F.col("dividends_html").isNotNull())
        .select("secid", text.alias("html"))
        .filter(F.col("html").isNotNull() & F.is_valid_utf8("html"))
    )


def reparse_archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividends re-extracted from the archived pages, without fetching."""
    pages = archived_pages(read_table(spark, data_dir, "finam_data")).withColumn(
        "html_present", F.lit(True)
    ).withColumn("fetch_error", F.lit(None).cast("string"))
    classified = classify(parse_pages(pages, "html", ("secid", "fetch_error", "html_present")))
    rows = classified.filter(F.col("outcome") == "parsed").select(
        "secid", F.posexplode("table_rows").alias("row_pos", "nodes")
    )
    typed = divs.accepted(divs.dividend_typing(rows))
    return divs.dividend_dedup(typed, [F.col("row_pos")])


def worklist_reset(
    spark: SparkSession, data_dir: str, batch_ts: dt.datetime | None = None, screen: Screen = MAIN_BOARD_SHARES
) -> DataFrame:
    """Insert or reset the screened securities in the worklist, write it, and
    report which keys were inserted and which reset."""
    securities = read_table(spark, data_dir, "securities_dict")
    worklist = read_table(spark, data_dir, "finam_data")
    ts = batch_ts or latest_fetch_time(worklist, "sys_created")
    new_worklist, actions = divs.worklist_reset(securities, worklist, ts, screen)
    out = new_run_dir(spark, "worklist_reset")
    write_table(new_worklist, f"{out}/finam_data")
    return actions


def prepare_dividends(
    spark: SparkSession,
    data_dir: str,
    batch_ts: dt.datetime | None = None,
    screen: Screen = MAIN_BOARD_SHARES,
    truncate: bool = False,
    parent_task_id: str | None = None,
) -> DataFrame:
    """Screen securities, reset their worklist rows (inserting new ones), and
    emit one page task per screened security to the work topic and ledger.
    Stored dividends are never touched, even with ``truncate``. The tasks
    belong to ``parent_task_id``, by default one parent per ``batch_ts``."""
    securities = read_table(spark, data_dir, "securities_dict")
    worklist = read_table(spark, data_dir, "finam_data")
    ts = batch_ts or latest_fetch_time(worklist, "sys_created")
    new_worklist, actions = divs.worklist_reset(securities, worklist, ts, screen, truncate)
    out = new_run_dir(spark, "prepare_dividends")
    write_table(new_worklist, f"{out}/finam_data")
    children = spawn_children(
        actions.select(F.lit(parent_task_id or f"prepare-dividends-{ts}").alias("parent_task_id"), F.col("secid").alias("child_key")),
        "FinamSecDiv",
        F.to_json(F.struct(F.col("child_key").alias("secid"))),
    )
    children.write.mode("overwrite").parquet(f"{out}/task_status")
    subtask_envelopes(children, F.unix_millis(F.lit(str(ts)).cast("timestamp"))).write.mode("overwrite").parquet(f"{out}/tasks_topic")
    return spark.read.parquet(f"{out}/finam_data")
