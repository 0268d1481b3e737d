"""Linking of tool calls. All chats, tools and results are made up for the tests."""

import json

from dealerlake.llm.tool_calls import link_calls

SCHEMAS = {"add": {"required": ["a"], "properties": {"a": {"type": "integer"}, "b": {"type": "integer"}, "unit": {"type": "string", "enum": ["km", "mi"]}}}}
USE = lambda i: {"$result": i}


def test_order_problems_and_canonical_json(spark):
    calls = [
        (1, "x", "add", {"b": 2, "a": 1}, 1, None), (1, "y", "add", {"a": USE("x")}, 2, None), (1, "z", "add", {"a": USE("y"), "b": USE("x")}, 3, None),
        (2, "x", "add", {"a": USE("x")}, None, "circular use"), (2, "p", "add", {"a": USE("q")}, None, "circular use"), (2, "q", "add", {"a": USE("p")}, None, "circular use"),
        (3, "a", "add", {"b": 1}, 1, "missing argument"), (3, "b", "sub", {}, 1, "unknown tool"), (3, "c", "add", {"a": "1"}, 1, "wrong type"),
        (3, "d", "add", {"a": True}, 1, "wrong type"), (3, "e", "add", {"a": 1, "unit": "m"}, 1, "not allowed"), (3, "f", "add", {"a": 1, "k": 0}, 1, "unknown argument"),
        (3, "g", "add", {"a": USE("none")}, None, "unknown call used"), (3, "h", "add", {"a": 5}, 1, "no result"),
        (4, "i", "add", {"a": 1}, 1, "repeated id"), (4, "i", "add", {"a": 2}, 1, "repeated id"), (4, "é\"", "add", {"a": 1}, 1, None),
    ]
    rows = [(c, i, n, json.dumps(a, indent=1)) for c, i, n, a, _, _ in calls]
    rows += [(5, "j", "add", "{broken"), (5, "k", "add", None), (None, "l", "add", "{}"), (6, None, "add", "{}"), rows[0]]
    results = [(c, i, "done \"é\"\n") for c, i, *_ in rows if i != "h"] + [(1, "x", "zz"), (9, "x", "stray"), (None, None, None)]
    got = link_calls(spark.createDataFrame(rows, "conv_id long, call_id string, name string, arguments string"), spark.createDataFrame(results, "conv_id long, call_id string, content string"), SCHEMAS).collect()
    want = [(c, i, s, p) for c, i, _, _, s, p in calls] + [(5, "j", 1, "not a JSON object"), (5, "k", 1, "not a JSON object")]
    assert sorted(((r.conv_id, r.call_id, r.step, r.problem) for r in got), key=str) == sorted(want, key=str)
    for r in got:
        value = json.loads(r.message)
        assert value["id"] == r.call_id and r.message == json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_no_calls(spark):
    calls = spark.createDataFrame([], "conv_id long, call_id string, name string, arguments string")
    assert link_calls(calls, calls.selectExpr("conv_id", "call_id", "name as content"), SCHEMAS).count() == 0
