"""Property tests of the line rules on generated lines.

Lines are assembled from made-up tokens, including odd brackets, missing
colons, empty tokens from doubled spaces, trailing spaces, huge and
non-digit epochs, and null values.  Spark's verdict must equal a plain
Python statement of the same positional rules, and the counters must add
up: the day counters sum to the total, which is the number of accepted
records.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dnsflow.operators import lines as ops
from dnsflow.operators.aggregate import counter_rows

SCHEMA = "src_partition INT, src_offset BIGINT, ingest_time TIMESTAMP, msg_key STRING, value STRING"
MAX_EPOCH = 253402214399  # 9999-12-31 23:59:59 UTC, the last second with a four-digit year

EPOCHS = ["[1541570446]", "(1700000000)", "[0]", "[]", "[n/a]", "[99999999999999999999]",
          "[253402214400]", "[-5]", "[+5]", "[ 12]", "x", "[1e3]", "[１２]"]
DAEMONS = ["resolver[812:0]", "", "r"]
LEVELS = ["info:", "info!", "info", "notice:", "", "INFO:", "infox"]
CLIENTS = ["192.0.2.10", "", "2001:db8::1", "start"]
NAMES = ["www.example.com.", ".", "", "x", "example.net", "ü.example."]
TYPES = ["A", "AAAA", "MX", "", "a"]
TAILS = ["IN", "", "IN extra"]


@st.composite
def line(draw):
    if draw(st.integers(0, 19)) == 0:
        return None
    parts = [draw(st.sampled_from(p)) for p in (EPOCHS, DAEMONS, LEVELS, CLIENTS, NAMES, TYPES, TAILS)]
    n = draw(st.integers(1, len(parts)))
    seps = [draw(st.sampled_from([" ", " ", " ", "  "])) for _ in range(n - 1)]
    text = parts[0]
    for sep, part in zip(seps, parts[1:n]):
        text += sep + part
    return text + draw(st.sampled_from(["", "", " ", "   "]))


def status_by_hand(value):
    t = (value or "").rstrip(" ").split(" ")
    if len(t) < 3:
        return "too_few_tokens"
    level = t[2][:-1] if len(t[2]) > 1 else ""
    if len(t[2]) == 0 or level != "info":
        return "not_info"
    if len(t) < 6:
        return "too_few_tokens"
    epoch = t[0][1:-1] if len(t[0]) > 2 else ""
    if not re.fullmatch(r"[0-9]+", epoch) or int(epoch) > MAX_EPOCH:
        return "bad_epoch"
    if len(t[4]) == 0:
        return "empty_name"
    return "ok"


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line(), min_size=1, max_size=40))
def test_status_and_counters(spark, values):
    at = dt.datetime(2020, 1, 1)
    # Every record appears twice: copies of one record must count once.
    rows = [(0, i, at, None, v) for i, v in enumerate(values)] * 2
    recs = spark.createDataFrame(rows, SCHEMA)
    got = {r.src_offset: r.status for r in ops.line_status(recs).collect()}
    assert got == {i: status_by_hand(v) for i, v in enumerate(values)}

    events = ops.accepted_lines(recs).dropDuplicates(["src_partition", "src_offset"]).select("day")
    counters = {r.counter_key: r.n for r in counter_rows(events).collect()}
    n_ok = sum(1 for v in values if status_by_hand(v) == "ok")
    assert counters.get("dns:total", 0) == n_ok
    assert sum(n for k, n in counters.items() if k != "dns:total") == n_ok
