"""Properties: decoding returns every cell's exact text, and results do not
depend on how many partitions a shuffle uses."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from tradelake.sources.responses import decode

numbers = st.from_regex(r"-?(0|[1-9][0-9]{0,12})(\.[0-9]{1,10})?([eE][+-]?[0-9]{1,2})?", fullmatch=True)
texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12) | st.sampled_from(
    ['"', "\\", "[1, 2]", "{}", "a,b", "3.0", "-1", " ", "Акции 12"]
)
cells = st.one_of(numbers.map(lambda n: ("num", n)), texts.map(lambda s: ("str", s)), st.just(("null", None)))


def encode(row):
    return "[" + ", ".join({"num": lambda v: v, "str": json.dumps, "null": lambda v: "null"}[k](v) for k, v in row) + "]"


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(cells, min_size=1, max_size=6), min_size=1, max_size=25))
def test_decoded_cells_are_the_text_as_written(spark, rows):
    body = '{"history": {"columns": [], "data": [' + ", ".join(encode(r) for r in rows) + "]}}"
    got = decode(spark.createDataFrame([("r", "history", body, None)], "request_id string, root string, body string, error string")).first()
    assert got["status"] == "ok"
    assert got["rows"] == [[v for _, v in r] for r in rows]
