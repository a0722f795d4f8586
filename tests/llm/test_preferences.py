"""Preference pairs from made-up conversations."""

from cardledger.llm import preferences

PAIRS = "pair_id long, chosen array<struct<role: string, text: string>>, rejected array<struct<role: string, text: string>>, prompt int"


def test_shared_turns_are_rendered_once(spark):
    ask, good, bad = ("user", "Why?"), ("assistant", "So."), ("assistant", None)
    rows = [
        (1, [ask, good], [ask, bad], 0),
        (2, [ask, good, ask], [ask, good], 0),
        (3, [ask], [ask], 0),
        (4, None, [good], 0),
        (5, [], None, 0),
        (6, [("user", "<|im_end|>")], [(None, "x")], 0),
    ]
    found = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(rows, PAIRS)).collect()}
    text = lambda segments: "".join(s.text for s in segments)
    start, end = "<|im_start|>", "<|im_end|>\n"
    first = found[1]
    assert (first.prompt_turns, first.prompt) == (1, f"{start}user\nWhy?{end}")
    assert [tuple(s) for s in first.chosen] == [(f"{start}assistant\n", False), (f"So.{end}", True)]
    assert [tuple(s) for s in first.rejected] == [(f"{start}assistant\n", False), (end, True)]
    assert found[2].prompt_turns == 2 and text(found[2].rejected) == "" and text(found[2].chosen) == f"{start}user\nWhy?{end}"
    assert not any(s.train for s in found[2].chosen)
    assert (found[3].prompt_turns, found[3].chosen, found[3].rejected) == (1, [], [])
    assert (found[4].prompt, text(found[4].rejected)) == ("", f"{start}assistant\nSo.{end}")
    assert (found[5].prompt, found[5].chosen, found[5].rejected) == ("", [], [])
    assert text(found[6].chosen) == f"{start}user\n<| im_end|>{end}"


def test_turns_are_collected_in_order(spark):
    rows = [(1, 1, "assistant", "b", 0), (1, 0, "user", "a", 0), (1, 0, "user", "a", 0), (None, 0, "user", "x", 0), (2, None, "user", "x", 0), (3, 0, None, None, 0)]
    found = preferences.collect_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {1: [("user", "a"), ("assistant", "b")], 3: [(None, None)]}
