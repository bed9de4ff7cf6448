"""Binding raw log lines: cleaning, both split modes, quarantine."""

from __future__ import annotations

from pulsegrid.operators.dictionary import bind_dict_lines
from pulsegrid.operators.messages import bind_message_lines
from pulsegrid.operators.oplog import bind_opcode_lines


def _lines(spark, texts):
    return spark.createDataFrame([(i, "f.log", t) for i, t in enumerate(texts)],
                                 "line_id bigint, source_file string, line string")


def test_opcode_drops_trailing_empty_fields_only(spark):
    rows = bind_opcode_lines(_lines(spark, [
        "01\t01\t620104\t31\tabc\t",      # trailing tab dropped
        "01\t\t620104\t31\tabc",          # interior empty kept
        "01\t01\t620104\t31\t\t",         # uid empty and trailing: 4 fields
        "\t\t\t\t",                       # separators only: no fields
    ])).orderBy("line_id").collect()
    assert [r.outcome for r in rows] == ["accepted", "accepted", "rejected", "rejected"]
    assert rows[1].osid == ""
    assert rows[2].n_fields == 4
    assert rows[3].n_fields == 0


def test_dictionary_value_stops_at_second_comma(spark):
    rows = bind_dict_lines(_lines(spark, ["crash_a,x,alias,A", "crash_b,", "crash_c, v "])) \
        .orderBy("line_id").collect()
    assert rows[0].value == "x"
    assert rows[1].outcome == "rejected"
    assert rows[2].value == " v "


def test_message_text_is_cut_by_tilde(spark):
    rows = bind_message_lines(_lines(spark, ["95~-~a~b", "96~-~", "97~-"])).orderBy("line_id").collect()
    assert rows[0].text == "a"
    assert rows[1].text == "" and rows[1].outcome == "accepted"
    assert rows[2].outcome == "rejected"


def test_bind_chosen_positions(spark):
    from pulsegrid.sources.lines import bind_fields
    rows = bind_fields(_lines(spark, ["95~2026-03-02~hello", "96~-"]), "~", ("sender", "text"),
                       positions=(0, 2)).orderBy("line_id").collect()
    assert (rows[0].sender, rows[0].text, rows[0].outcome) == ("95", "hello", "accepted")
    assert rows[1].outcome == "rejected" and rows[1].n_fields == 2
