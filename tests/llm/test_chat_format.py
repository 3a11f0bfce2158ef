import pytest
from pyspark.sql import functions as F

from mirrorline.llm import chat_format as chat

# Made-up chat turns, some of which hold the template's own marks.
MARKS = "<|im_end|>\n<|im_start|>assistant <\\|im_end|> <\\\\| <| <"


def read_back(turns):
    formatted = chat.format_conversations(turns)
    rows = formatted.select("conversation_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return {r[0]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in rows.collect()}


def test_round_trip_with_marks_nulls_and_repeats(spark):
    rows = [(1, 1, "assistant", MARKS), (1, 0, "user", MARKS), (2, 0, "user", None), (2, 1, "assistant", ""), (2, 1, "assistant", "b"), (2, 1, "assistant", "b"),
            (3, None, None, "é🙂"), (3, 5, "odd\nrole %0A<|", "x"), (3, 6, "assistant", "🙂<")]
    table = spark.createDataFrame(rows, "c long, turn int, role string, text string").withColumn("formatted", F.lit("clash"))
    found = read_back(chat.canonical_turns(table, "c"))
    assert found[1] == ([("user", MARKS), ("assistant", MARKS)], MARKS)
    assert found[2] == ([("user", ""), ("assistant", ""), ("assistant", "b"), ("assistant", "b")], "bb")
    assert found[3] == ([("", "é🙂"), ("odd\nrole %0A<|", "x"), ("assistant", "🙂<")], "🙂<")
    assert read_back(chat.canonical_turns(table.limit(0), "c")) == {}


def test_layouts_are_told_apart_in_one_table(spark):
    schema = """id long, prompt string, response string, instruction string, input string, output string,
                messages array<struct<role: string, content: string>>, note string"""
    rows = [(1, "p", "r", None, None, None, None, "n"), (2, None, None, "i", None, "o", None, None), (3, None, None, "i", "x", "o", None, "n"),
            (4, None, None, None, None, None, [("human", "q"), ("gpt", "a")], None)]
    found = read_back(chat.canonical_turns(spark.createDataFrame(rows, schema), "id"))
    assert found[1][0] == [("user", "p"), ("assistant", "r")]
    assert found[2][0] == [("user", "i"), ("assistant", "o")]
    assert found[3][0] == [("user", "i"), ("user", "x"), ("assistant", "o")]
    assert found[4] == ([("user", "q"), ("assistant", "a")], "a")


def test_turns_lie_beside_other_layouts(spark):
    schema = """id long, turn int, role string, text string, prompt string, response string, instruction string, output string,
                messages array<struct<role: string, content: string>>"""
    none = [None] * 8
    rows = [(1, 1, "gpt", "b", *none[:5]), (1, 0, "user", None, *none[:5]), (2, *none[:3], "p", "r", *none[:3]), (3, *none[:5], "i", "o", None),
            (4, *none[:7], [("human", "q"), ("gpt", "a")]), (5, 0, None, None, *none[:5]), (6, None, None, "x", *none[:5])]
    found = read_back(chat.canonical_turns(spark.createDataFrame(rows, schema), "id"))
    assert {k: turns for k, (turns, _) in found.items()} == {
        1: [("user", ""), ("assistant", "b")], 2: [("user", "p"), ("assistant", "r")], 3: [("user", "i"), ("assistant", "o")],
        4: [("user", "q"), ("assistant", "a")], 5: [("", "")], 6: [("", "x")],
    }
    both = spark.createDataFrame([(7, 0, "user", "x", "p", "r", *none[:3])], schema)
    with pytest.raises(Exception, match="no layout for record 7"):
        chat.canonical_turns(both, "id").collect()


def test_records_of_no_layout_fail(spark):
    table = spark.createDataFrame([(1, "p", None)], "id long, prompt string, response string")
    with pytest.raises(Exception, match="no layout for record 1"):
        chat.canonical_turns(table, "id").collect()
