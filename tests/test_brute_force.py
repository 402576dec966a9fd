"""Queries without a SQL statement, checked against plain-Python versions
over the stored test tables, and an archive round trip."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from tradelake.plans import dividends, ledger, reports, securities

SCALES = ["sf0.01", "odd"]


def table(data_root, scale, name) -> pd.DataFrame:
    return pd.read_parquet(f"{data_root}/{scale}/{name}.parquet")


def parse_block(body, root):
    """(status, rows) of one body, numbers kept as written."""
    if body is None:
        return "failed", None
    try:
        doc = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return "failed", None
    block = doc.get(root) if isinstance(doc, dict) else None
    data = block.get("data") if isinstance(block, dict) else None
    if not isinstance(data, list):
        return "failed", None
    cells = [[None if c is None else (json.dumps(c) if isinstance(c, bool) else c) for c in row] for row in data]
    cells = [[("true" if c == "true" else c) for c in row] for row in cells]
    return ("empty" if not cells else "ok"), cells


def replay_listing(pages: pd.DataFrame, page_size=100, width=4):
    out = {}
    for load_id, grp in pages.drop_duplicates("request_id").groupby("load_id"):
        by_start = {}
        for r in grp.itertuples():
            status, rows = parse_block(r.body, "securities") if r.error is None else ("failed", None)
            by_start.setdefault(r.start, []).append((status, rows, r.error))
        wave, pages_kept, rows_kept = 0, 0, 0
        while True:
            starts = [wave * page_size * width + page_size * i for i in range(width)]
            seen = [by_start.get(s) for s in starts]
            responses = [x for s in seen if s for x in s]
            pages_kept += sum(1 for s in seen if s)
            rows_kept += sum(len(x[1]) for x in responses if x[0] != "failed")
            failed = [x for s, resp in zip(starts, seen) if resp for x in resp if x[0] == "failed"]
            missing = any(s is None for s in seen)
            ended = any(x[0] == "empty" for x in responses)
            if failed or missing:
                out[load_id] = (wave + 1, pages_kept, rows_kept, ended, True, failed[0][2] if failed else None)
                break
            if ended:
                out[load_id] = (wave + 1, pages_kept, rows_kept, True, False, None)
                break
            wave += 1
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_offset_paged_scan_matches_a_replay(spark, data_root, scale):
    expected = replay_listing(table(data_root, scale, "security_pages"))
    got = {
        r["load_id"]: (r["waves"], r["pages"], r["rows"], r["ended"], r["failed"], r["error_message"])
        for r in securities.offset_paged_scan(spark, f"{data_root}/{scale}").collect()
    }
    assert got == expected


def sequential_state(events: pd.DataFrame):
    """Apply events one by one in seq order."""
    events = events.drop_duplicates("seq").sort_values("seq")
    parent = events.dropna(subset=["parent_task_id"]).groupby("task_id").parent_task_id.max().to_dict()
    state = {t: [None, None, None, None] for t in events.task_id.unique()}  # status, error, message_id, last_seq
    for e in events.itertuples():
        s = state[e.task_id]
        if e.event in ("registered", "picked"):
            s[2] = e.message_id
        new = {"registered": "NEW", "spawned": "NEW", "picked": "PROGRESS", "failed": "ERROR"}.get(e.event)
        if e.event == "succeeded":
            end = bool(e.end_flag) if pd.notna(e.end_flag) else False
            new = "SPAWN SUBTASKS" if not end and parent.get(e.task_id) is None else "DONE"
            if end and pd.notna(e.master_task_id) and e.master_task_id in state:
                m = state[e.master_task_id]
                m[0], m[1], m[3] = "DONE", None, e.seq
        if new is not None:
            s[0], s[1], s[3] = new, (e.error_message if new == "ERROR" else None), e.seq
    return {t: (parent.get(t), *v) for t, v in state.items()}


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_task_state_matches_a_sequential_replay(spark, data_root, scale):
    expected = sequential_state(table(data_root, scale, "task_events"))
    got = {
        r["task_id"]: (r["parent_task_id"], r["status"], r["error_message"], r["message_id"], r["last_seq"])
        for r in ledger.task_state(spark, f"{data_root}/{scale}").collect()
    }
    assert got == expected


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_lineage_matches_walking_parents(spark, data_root, scale):
    events = table(data_root, scale, "task_events").drop_duplicates("seq")
    links = events.dropna(subset=["parent_task_id"]).groupby("task_id").parent_task_id.unique().to_dict()
    expected = {}
    for task in events.task_id.unique():
        parents = links.get(task)
        direct = parents[0] if parents is not None and len(parents) == 1 else None
        node, depth, seen = task, 0, set()
        while True:
            ps = links.get(node)
            if ps is None:
                root = None if depth == 0 else node
                break
            if len(ps) > 1 or node in seen:
                root, depth = None, None
                break
            seen.add(node)
            node, depth = ps[0], depth + 1
        expected[task] = (direct, root, depth)
    got = {
        r["task_id"]: (r["parent_task_id"], r["root_task_id"], r["depth"])
        for r in ledger.task_lineage(spark, f"{data_root}/{scale}").collect()
    }
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_archive_then_reparse_gives_the_last_pages_dividends(spark, data_root, scale, tmp_path):
    d = f"{data_root}/{scale}"
    archived = dividends.page_archive(spark, d)
    archived.write.parquet(str(tmp_path / "finam_data.parquet"))
    reparsed = dividends.reparse_archived_pages(spark, str(tmp_path))
    pages = table(data_root, scale, "dividend_pages")
    worklist = set(table(data_root, scale, "finam_data").secid)
    last = pages.sort_values(["fetched_at", "fetch_id"]).groupby("secid").tail(1)
    last = last[last.secid.isin(worklist) & last.html.notna()]
    fetch_ids = set(last.fetch_id)
    typed = dividends.typed_rows(spark, d).filter("reject_reason is null").toPandas()
    typed = typed[typed.fetch_id.isin(fetch_ids)].sort_values("row_pos").groupby(
        ["secid", "dividend_record_date", "dividend_value"], as_index=False
    ).last()
    direct = {(r.secid, r.dividend_record_date, r.dividend_value, None if pd.isna(r.rate) else r.rate) for r in typed.itertuples()}
    got = {(r["secid"], r["dividend_record_date"], r["dividend_value"], r["rate"]) for r in reparsed.collect()}
    assert got == direct


def history_by_hand(pages: pd.DataFrame, stored: pd.DataFrame):
    """The history load by hand: complete days only, rows checked by the
    table's rules, the latest load then the last (start, pos) per key, merged
    over the stored rows."""
    import datetime as dt
    import re
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    from tradelake.tables import HISTORY

    pages = pages.drop_duplicates("request_id")
    decoded = {}
    for r in pages.itertuples():
        decoded[r.request_id] = parse_block(r.body, r.root) if r.error is None else ("failed", None)
    load_order = pages.groupby("load_id").fetched_at.min().to_dict()

    def as_decimal(text):
        try:
            value = Decimal(text)
        except (InvalidOperation, TypeError):
            return None
        return value.quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP) if value.is_finite() else None

    def as_date(text):
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None

    def as_int(text):
        return int(text) if re.fullmatch(r"[+-]?\d+", text.strip()) else None

    winners = {}
    for (load_id, day), grp in pages.groupby(["load_id", "trade_date"]):
        statuses = [decoded[r] for r in grp.request_id]
        if any(s[0] == "failed" for s in statuses):
            continue
        probes = grp[grp.root == "history.cursor"]
        if probes.empty:
            continue
        rows0 = decoded[probes.request_id.iloc[0]][1]
        if not rows0:
            continue
        total = int(rows0[0][1])
        hist = grp[grp.root == "history"]
        if not set(range(0, total + 1, 100)) <= set(hist.start.dropna().astype(int)):
            continue
        for r in hist.itertuples():
            for pos, cells in enumerate(decoded[r.request_id][1]):
                if len(cells) != len(HISTORY.columns):
                    continue
                typed, ok = {}, True
                for col, cell in zip(HISTORY.columns, cells):
                    if cell is None:
                        ok &= not col.required
                        typed[col.name] = None
                        continue
                    kind = col.dtype.simpleString()
                    value = {"date": as_date, "int": as_int}.get(kind, as_decimal if kind.startswith("decimal") else str)(cell)
                    ok &= value is not None and (col.max_len is None or len(cell) <= col.max_len)
                    typed[col.name] = value
                if not ok:
                    continue
                key = (typed["tradedate"], typed["secid"], typed["boardid"])
                order = (load_order[load_id], load_id, r.start, pos)
                if key not in winners or winners[key][0] < order:
                    winners[key] = (order, typed)
    names = [c.name for c in HISTORY.columns]
    result = {}
    for row in stored[names].itertuples(index=False):
        values = dict(zip(names, row))
        result[(values["tradedate"], values["secid"], values["boardid"])] = values
    for key, (_, typed) in winners.items():
        result[key] = typed
    return result


def normal_row(values):
    out = []
    for v in values:
        if v is None or (isinstance(v, float) and pd.isna(v)):
            out.append(None)
        elif hasattr(v, "normalize"):
            out.append(v.normalize())
        else:
            out.append(v)
    return tuple(out)


def securities_by_hand(pages: pd.DataFrame, stored: pd.DataFrame):
    """Complete listing loads applied one after another onto the stored table."""
    import re

    from tradelake.tables import SECURITIES

    names = [c.name for c in SECURITIES.columns]
    ts = pages.fetched_at.max().to_pydatetime()
    scans = replay_listing(pages)
    pages = pages.drop_duplicates("request_id")
    table_rows = {r.secid: dict(r._asdict()) for r in stored.astype(object).where(stored.notna(), None).itertuples(index=False)}
    loads = sorted(pages.groupby("load_id").fetched_at.min().items(), key=lambda x: (x[1], x[0]))
    for load_id, _ in loads:
        waves, _, _, ended, failed, _ = scans[load_id]
        if not ended or failed:
            continue
        grp = pages[(pages.load_id == load_id) & (pages.start < waves * 400)].sort_values("start")
        best = {}
        for r in grp.itertuples():
            if r.error is not None:
                continue
            status, rows = parse_block(r.body, "securities")
            for pos, cells in enumerate(rows or []):
                if len(cells) != 14 or cells[0] is None:
                    continue
                ok = all(
                    c is None
                    or ((col.max_len is None or len(c) <= col.max_len) and (col.dtype.simpleString() != "int" or re.fullmatch(r"[+-]?\d+", c.strip())))
                    for col, c in zip(SECURITIES.columns, cells)
                )
                if ok:
                    best[cells[0]] = [int(c) if col.dtype.simpleString() == "int" and c is not None else c for col, c in zip(SECURITIES.columns, cells)]
        for secid, cells in best.items():
            old = table_rows.get(secid)
            row = dict(zip(names, cells))
            row["sys_created"] = old["sys_created"] if old else ts
            row["sys_updated"] = ts if old else None
            table_rows[secid] = row
    return {tuple(v[n] for n in names + ["sys_created", "sys_updated"]) for v in table_rows.values()}


@pytest.mark.parametrize("scale", SCALES)
def test_load_securities_matches_loads_applied_in_order(spark, data_root, scale):
    pages = table(data_root, scale, "security_pages")
    stored = table(data_root, scale, "securities_dict")
    expected = {tuple(None if (isinstance(v, float) and pd.isna(v)) else (v.to_pydatetime() if hasattr(v, "to_pydatetime") else v) for v in row) for row in securities_by_hand(pages, stored)}
    got = {tuple(r) for r in securities.load_securities(spark, f"{data_root}/{scale}").collect()}
    assert got == expected


def dictionary_rows(ref: pd.DataFrame):
    """Per response: (row, failed, rows) with cells as text."""
    out = []
    for r in ref.drop_duplicates("request_id").itertuples():
        status, rows = parse_block(r.body, r.root) if r.error is None else ("failed", None)
        out.append((r, status == "failed", rows or []))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_table_scan_rows_round_trip(spark, data_root, scale):
    stored = table(data_root, scale, "securities_dict")
    got = {r["secid"]: json.loads(r["row_json"]) for r in reports.table_scan(spark, f"{data_root}/{scale}").collect()}
    assert len(got) == len(stored)
    for row in stored.to_dict("records"):
        doc = got[row["secid"]]
        assert set(doc) == set(stored.columns)
        for col, value in row.items():
            if value is None or (isinstance(value, float) and pd.isna(value)) or value is pd.NaT:
                assert doc[col] is None
            elif hasattr(value, "isoformat"):
                assert doc[col] == value.to_pydatetime().isoformat()
            else:
                assert doc[col] == value


@pytest.mark.parametrize("scale", SCALES)
def test_page_union_matches_python(spark, data_root, scale):
    pages = table(data_root, scale, "security_pages").drop_duplicates("request_id")
    expected = set()
    for r in pages.itertuples():
        status, rows = parse_block(r.body, "securities") if r.error is None else ("failed", None)
        if status != "failed":
            expected |= {(r.load_id, r.start, i, row[0] if row else None, len(row)) for i, row in enumerate(rows)}
    got = {tuple(r) for r in securities.page_union(spark, f"{data_root}/{scale}").collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_ledger_reports_match_a_sequential_replay(spark, data_root, scale):
    events = table(data_root, scale, "task_events")
    state = sequential_state(events)
    unique = events.drop_duplicates("seq")
    # Root progress.
    members = unique.dropna(subset=["master_task_id"]).groupby("master_task_id").task_id.unique().to_dict()
    expected = {}
    for task, (parent, status, *_rest) in state.items():
        if parent is not None:
            continue
        kids = members.get(task, [])
        statuses = [state.get(k, (None, None))[1] for k in kids]
        done = sum(s == "DONE" for s in statuses)
        errors = sum(s == "ERROR" for s in statuses)
        expected[task] = (status, len(kids), done, errors, len(kids) - done - errors, len(kids) > 0 and done == len(kids))
    got = {r["root_task_id"]: tuple(r)[1:] for r in ledger.master_status(spark, f"{data_root}/{scale}").collect()}
    assert got == expected
    # Stalled tasks.
    now = unique.ts.max()
    ts_of = unique.set_index("seq").ts.to_dict()
    expected_stalled = {
        t: (v[1], int((now - ts_of[v[4]]).total_seconds() // 1))
        for t, v in state.items() if v[1] in ("NEW", "PROGRESS")
    }
    got_stalled = {r["task_id"]: (r["status"], r["stalled_seconds"]) for r in ledger.stalled_tasks(spark, f"{data_root}/{scale}").collect()}
    assert got_stalled == expected_stalled
    # Append collisions.
    registered = set(unique[unique.event == "registered"].task_id)
    spawned = unique[unique.event == "spawned"].groupby("task_id").parent_task_id.nunique().to_dict()
    expected_append = {t: (t in registered or n > 1) for t, n in spawned.items()}
    got_append = {r["task_id"]: r["collision"] for r in ledger.append_unique(spark, f"{data_root}/{scale}").collect()}
    assert got_append == expected_append


@pytest.mark.parametrize("scale", SCALES)
def test_task_lookup_matches_python(spark, data_root, scale):
    state = sequential_state(table(data_root, scale, "task_events"))
    messages = table(data_root, scale, "task_messages")
    details = {}
    for r in messages.itertuples():
        try:
            header = json.loads(r.header)
        except ValueError:
            continue
        task = header.get("id") if isinstance(header, dict) else None
        if task is None:
            continue
        order = (r.published_at, tuple(int(x) for x in r.message_id.split("-")))
        first, last = details.get(task, (None, None))
        if first is None or order < first[0]:
            first = (order, header.get("type"), r.message)
        if last is None or order > last[0]:
            last = (order, r.topic, r.message_id)
        details[task] = (first, last)
    expected = {}
    for task, (parent, status, error, *_rest) in state.items():
        first, last = details.get(task, (None, None))
        expected[task] = (parent, status, error, first[1] if first else None, first[2] if first else None,
                          last[1] if last else None, last[2] if last else None)
    got = {r["task_id"]: tuple(r)[1:] for r in ledger.task_lookup(spark, f"{data_root}/{scale}").collect()}
    assert got == expected
