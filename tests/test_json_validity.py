"""What counts as one JSON object, in all three kinds of envelope."""

from __future__ import annotations

import pytest

from dnsflow.operators import envelopes as env

# Made-up envelopes, without their closing brace.
KEYED = '{"rowKey":"k","message":"first"'
SHIPPER = '{"@timestamp":"t","msgType":"dns","syslog_hostname":"h","message":"first of four words"'
WRAPPED = '{"message":"first"'


@pytest.mark.parametrize("start,read,message", [
    (KEYED, env.with_keyed_status, "message"),
    (SHIPPER, env.with_shipper_status, "message"),
    (WRAPPED, lambda df: env.with_unwrapped_line(df).withColumnRenamed("envelope_status", "status"), "line"),
])
def test_text_after_the_object_and_repeated_keys(spark, start, read, message):
    last = "last of four words"
    values = {
        start + "}": "ok", start + "} \n": "ok", start + f',"message":"{last}"}}': "ok",
        start + "} x": "bad_json", start + '},"end"] junk': "bad_json", start + "}]": "bad_json",
        start + "},{}": "bad_json", start + "}{}": "bad_json", start: "bad_json",
    }
    rows = [(0, k, value) for k, value in enumerate(values)]
    found = read(spark.createDataFrame(rows, "src_partition INT, src_offset BIGINT, value STRING")).collect()
    assert {r.value: r.status for r in found} == values
    assert next(r[message] for r in found if last in r.value) == last
