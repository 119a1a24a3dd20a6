import datetime as dt
import decimal
import json
import re
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from reelbook.functions.json import clean_line
from reelbook.sources import landed, tables

# Made-up landed lines for the tests; ids and devices are invented.
SPIN_CASES = [
    ("﻿{\"id\":1,\"EvtDatetime\":\"2022-11-14 00:00:45.9250000\",\"play\":{\"bet\":0,\"win\":5.5},"
     "\"altId\":{\"supId\":\"S\",\"socId\":\"C\"},\"device\":{\"id\":\"d\",\"type\":{\"OS\":\"iOS\"},"
     "\"platform\":\"ios\"}}", None),
    ("{\"id\": 2, \"EvtDatetime\": \"2022-11-14T01:02:03.123\", \"play\": {\"bet\": 10}, "
     "\"altId\": {}, \"device\": {\"id\": \"d\", \"type\": {\"Model\": null}}}", None),
    ("{\"id\":3,\"EvtDatetime\":\"2022-11-14 01:02:03\",\"play\":{},\"altId\":{},"
     "\"device\":{\"type\":{\"OS\":\"android\",\"Model\":\"Ünø\"},\"platform\":null}}", None),
    ("{\"id\":4,\"EvtDatetime\":\"2022-11-14 01:02:03\",\"altId\":{},\"device\":{\"type\":{}}}",
     "missing_object"),
    ("{\"id\":5,\"EvtDatetime\":\"2022-11-14 01:02:03\",\"play\":{},\"altId\":{},\"device\":{}}",
     "missing_object"),
    ("{\"id\":6,\"EvtDatetime\":\"14/11/2022\",\"play\":{},\"altId\":{},\"device\":{\"type\":{}}}",
     "bad_time"),
    ("{\"id\":7,\"play\":{},\"altId\":{},\"device\":{\"type\":{}}}", "bad_time"),
    ("{\"id\":8,\"EvtDatetime\":\"2022-11-14 01:02", "not_json"),
    ("  ", "not_json"),
]

LOGIN_CASES = [
    ("﻿{\"id\":1,\"LoginDate\":\"2019-12-13\",\"InstallDate\":\"2019-12-13T00:26:00\","
     "\"Revenue\":31.9899997711181641}", None),
    ("{\"id\":2,\"LoginDate\":\"2019-12-13\",\"InstallDate\":\"2019-12-12 23:59:59\"}", None),
    ("{\"id\":3,\"LoginDate\":\"2019-12-13\",\"InstallDate\":\"2019-12-12\",\"Revenue\":1}", "bad_date"),
    ("{\"id\":4,\"LoginDate\":\"2019-13-13\",\"InstallDate\":\"2019-12-12T00:00:00\"}", "bad_date"),
    ("{\"id\":5,\"LoginDate\":\"2019-12-13\",\"Install", "not_json"),
]


def _lines(spark, cases, name):
    rows = [(name, i, text) for i, (text, _) in enumerate(cases)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_spin_line_checks_by_hand(spark):
    parsed = landed.parse_spin_lines(_lines(spark, SPIN_CASES, "EventData/Events_20221114.jsn"))
    got = {r.line_no: r for r in parsed.collect()}
    for i, (_, reason) in enumerate(SPIN_CASES):
        assert got[i].reason == reason, (i, got[i].reason)
    first = got[0]
    assert first.datafile_date == "20221114"
    assert first.event_time == dt.datetime(2022, 11, 14, 0, 0, 45)
    assert first.play_win == decimal.Decimal("5.50000")
    assert first.device_id_type_model == "" and first.device_platform == "ios"
    second = got[1]
    assert second.event_time == dt.datetime(2022, 11, 14, 1, 2, 3)
    assert second.play_win is None and second.play_bet == 10
    assert second.device_id_type_model is None and second.device_id_type_os is None
    assert second.device_platform == ""
    third = got[2]
    assert third.device_id_type_model == "Ünø" and third.device_platform is None
    assert third.device_id_type_os == "android"


def test_login_line_checks_by_hand(spark):
    parsed = landed.parse_login_lines(_lines(spark, LOGIN_CASES, "PlayerData/Players_20191214.jsn"))
    got = {r.line_no: r for r in parsed.collect()}
    for i, (_, reason) in enumerate(LOGIN_CASES):
        assert got[i].reason == reason, (i, got[i].reason)
    assert got[0].revenue == decimal.Decimal("31.990000")
    assert got[0].login_date == dt.datetime(2019, 12, 13)
    assert got[0].install_date == dt.datetime(2019, 12, 13, 0, 26)
    assert got[1].revenue is None and got[1].install_date == dt.datetime(2019, 12, 12, 23, 59, 59)


def _python_spin_reason(line):
    text = line.lstrip("﻿").strip()
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    dev = obj.get("device")
    parts = [obj.get("play"), obj.get("altId"), dev, dev.get("type") if isinstance(dev, dict) else None]
    if not all(isinstance(p, dict) for p in parts):
        return "missing_object"
    evt = obj.get("EvtDatetime")
    if not isinstance(evt, str) or not re.match(landed.DATETIME_PATTERN, evt):
        return "bad_time"
    try:
        dt.datetime.strptime(evt[:10] + " " + evt[11:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "bad_time"
    return None


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_spin_rejects_match_python_parser(spark, request, folder):
    base = request.getfixturevalue(folder)
    lines = tables.spin_lines(spark, base)
    want = [(r.file_name, r.line_no, _python_spin_reason(r.line)) for r in lines.collect()]
    want = [w for w in want if w[2] is not None]
    got = spark_rows(landed.rejects(landed.parse_spin_lines(lines)))
    assert_same_rows(got, want)


def test_one_object_per_line_and_keys_of_their_own_object(spark):
    """Made-up lines: text after the object, two objects, and a ``platform`` key elsewhere."""
    body = ('{"id":1,"EvtDatetime":"2022-11-14 00:00:01","play":{"bet":1,"win":1,"platform":"x"},'
            '"altId":{},"device":{"id":"d","type":{"OS":"a"}}}')
    lines = spark.createDataFrame([("EventData/Events_20221114.jsn", i, t) for i, t in enumerate(
        [body, body + " trailing", body + body, body + "," + body])], "file_name string, line_no long, line string")
    got = {r.line_no: r for r in landed.parse_spin_lines(lines).collect()}
    assert [got[i].reason for i in range(4)] == [None, "not_json", "not_json", "not_json"]
    assert got[0].device_platform == "" and got[0].device_id_type_model == ""


def test_filtered_lines_are_parsed_once(spark):
    lines = spark.createDataFrame([("EventData/Events_20240101.jsn", 1, "{}")], "file_name string, line_no long, line string")
    for parse in (landed.parse_spin_lines, landed.parse_login_lines):
        for kept in ("reason IS NULL", "reason IS NOT NULL"):
            plan = parse(lines).filter(kept)._jdf.queryExecution().executedPlan().toString()
            assert plan.count("from_json") == 1


def test_lines_lose_the_white_space_and_mark_around_them(spark):
    """Texts made up for the test."""
    texts = {" \t\ufeff {a b}\r\n": "{a b}", "\ufeff\ufeff\x0b\f{}\x0b\f": "{}", "{}\ufeff": "{}\ufeff", " \ufeff ": "",
             "\u00a0{}\u00a0": "\u00a0{}\u00a0", "": ""}
    found = spark.createDataFrame([(t,) for t in texts], "line string").select("line", clean_line(F.col("line"))).collect()
    assert dict(map(tuple, found)) == texts
