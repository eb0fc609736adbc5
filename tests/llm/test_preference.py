"""Formatted pairs, taken apart again. The conversations are made up for the test."""

from utxolake.llm.preference import conversations_of, format_pairs

ASK, OLD, NEW = (0, "user", "Hi"), (1, "assistant", "Hello é"), (1, "assistant", "Go away")
PAIR = "id int, chosen array<struct<turn: bigint, role: string, text: string>>, rejected array<struct<turn: bigint, role: string, text: string>>"


def test_prompt_and_masked_completions(spark):
    more = (2, "user", "Bye")
    got = {r["id"]: r for r in format_pairs(spark.createDataFrame([
        (1, [ASK, OLD, more], [ASK, NEW]), (2, [ASK, OLD], [ASK, OLD]), (3, None, [NEW]), (4, [ASK], [ASK, (1, None, None)]), (5, [], [])], PAIR)).collect()}
    r = got[1]
    assert r["prompt"] == "<|user|>\nHi<|end|>\n" and r["prompt_turns"] == 1
    assert r["chosen"] == "<|assistant|>\nHello é<|end|>\n<|user|>\nBye<|end|>\n"
    assert [r["chosen"][a:b] for a, b in r["chosen_spans"]] == ["Hello é<|end|>"]
    assert [r["rejected"][a:b] for a, b in r["rejected_spans"]] == ["Go away<|end|>"]
    assert (got[2]["chosen"], got[2]["rejected"], got[2]["prompt_turns"]) == ("", "", 2)
    assert (got[3]["prompt"], got[3]["chosen"], got[3]["chosen_spans"]) == ("", "", [])
    assert got[4]["chosen"] == "" and got[4]["rejected"] == "<|unknown|>\n<|end|>\n"
    assert got[5]["prompt"] == ""


def test_turns_are_ordered_and_repeats_dropped(spark):
    turns = spark.createDataFrame([(1, *OLD, 1), (1, *ASK, 2), (1, *OLD, 3), (None, *ASK, 4)], "conv_id long, turn int, role string, text string, turns int")
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in conversations_of(turns).collect()}
    assert got == {1: [ASK, OLD], None: [ASK]}
    assert format_pairs(spark.createDataFrame([], PAIR)).count() == 0
