"""Sorting inbox lines into records and malformed lines.  The lines are made up for the test."""

from qalam.streaming.inbox import with_parsed

GOOD = {
    '{"abstract_text":"a","label":1}': ("a", 1),
    '  {"abstract_text":"a"}': ("a", None),
    '{"abstract_text":"a","label":"x"}': ("a", None),
    '{"abstract_text":"a","label":1.5}': ("a", None),
    '{"abstract_text":"a","label":99999999999}': ("a", None),
    '{"label":0,"more":[1,{"b":2}],"abstract_text":null}': (None, 0),
    "{}": (None, None),
}
BAD = ['{"abstract_text":"a"', '{"abstract_text":"a"} junk', '{"abstract_text":"a"}]', "{'abstract_text':'a'}",
       '{"abstract_text":"a"}{"abstract_text":"b"}', '{"abstract_text":"a"},{"abstract_text":"b"}', "[1]", "1", '"a"', "null", " "]


def test_lines(spark):
    lines = spark.createDataFrame([(line,) for line in [*GOOD, *BAD, ""]], "raw_line string")
    found = {r.raw_line: r for r in with_parsed(lines).collect()}
    assert {line: (found[line].record.abstract_text, found[line].record.label) for line in GOOD} == GOOD
    assert {found[line].kind for line in GOOD} == {"record"}
    assert {line: found[line].kind for line in BAD} == dict.fromkeys(BAD, "malformed")
    assert found[""].kind == "empty"
