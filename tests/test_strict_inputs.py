"""Staged log lines with one half empty, and text that only looks like numbers or JSON objects."""

import pytest

from weft.functions.text import is_json_object, read_double
from weft.plans import weblogs

GOOD = '1.2.3.4 - - [03/Mar/2025:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "agent"'


@pytest.mark.parametrize("lines, valid", [([GOOD], 1), (["malformed"], 0), ([GOOD, "malformed"], 1), ([], 0)])
def test_either_half_of_the_staged_lines_may_be_empty(spark, tmp_path, lines, valid):
    rows = spark.createDataFrame([*enumerate(lines)], "line_id long, line string").selectExpr(
        "line_id", "timestamp'2025-03-03 10:00:01' AS arrived_at", "line")
    rows.write.parquet(f"{tmp_path}/access_lines.parquet")
    assert weblogs.parse_access_lines(spark, str(tmp_path)).count() == valid
    assert weblogs.access_line_rejects(spark, str(tmp_path)).count() == len(lines) - valid


def test_json_objects_and_numbers_are_read_strictly(spark):
    good = ['{"a":1}', ' {"a":{"b":2}} ', "{}", '\n{"a":"it\'s","b":[null,{"c":"\\t"}]}\t', '{"a":1,"a":2}']
    bad = ['{"a":1} x', 'x {"a":1}', '{"a":1}{"b":2}', '{"a":1},"b":{"c":1}', '{"a":1},"v":{"c":1}', "[1]", "3", "null", "", '{"a":', None,
           "{'a':1}", '{"a":\'b\'}', '{"a":{"b":[\'c\']}}', '{"a":"b\tc"}', '{"a\n":1}', '{"a":NaN}', "{a:1}", '{"a":1,}', '{"a":01}']
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = {r[0]: r[1] for r in df.select("t", is_json_object(df.t)).collect()}
    assert [t for t in got if got[t]] == good and not any(got[t] for t in bad)
    df = spark.createDataFrame([(t,) for t in ("41", "4.5", "-1e3", "41d", "NaN", "Infinity", "1e400", "", None)], "t string")
    assert [r[0] for r in df.select(read_double(df.t)).collect()] == [41.0, 4.5, -1000.0] + [None] * 6
