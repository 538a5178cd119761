"""Chats read back from their windows. All turns here are made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from placetrends.llm.chat_windows import chat_windows, read_back

CHATS = {
    1: [("system", "Be brief."), ("user", "Hello <|assistant|> there"), ("assistant", "Hi \\<| |\\> \\\\ |>"), ("user", ""), ("assistant", None)],
    2: [("user", "long " * 900), ("assistant", "reply " * 900), ("user", "more"), ("assistant", "done 😀"), ("assistant", "twice")],
    3: [("system", "rule " * 50), *[(role, f"turn {k} " * 60) for k in range(12) for role in ("user", "assistant")]],
    4: [(None, None)],
    5: [("assistant", "<<||>>\\|>\\")],
}


def frame(spark, chats):
    """Turns with one more column whose name the operator uses itself."""
    rows = [(c, k, role, text, "x") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, window string")


@pytest.mark.parametrize(("budget", "history"), [(2048, 512), (300, 100), (64, 8)])
def test_windows_read_back_to_the_turns(spark, budget, history):
    found = {r.conv_id: r for r in read_back(chat_windows(frame(spark, CHATS), budget, history)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for number, turns in CHATS.items():
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        assert found[number].n_turns == len(turns)
        assert found[number].turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns))
        assert (found[number].loss_chars, found[number].loss_sha256) == (len(learned), sha(learned))


def test_later_windows_repeat_the_system_turn_and_recent_history(spark):
    windows = sorted(chat_windows(frame(spark, {3: CHATS[3]}), 600, 200).collect(), key=lambda r: r.window)
    assert len(windows) > 2
    assert all(w.formatted.startswith("<|system|>rule") for w in windows)
    assert all(w.n_context > 1 for w in windows[1:])


def test_no_window_exceeds_the_budget_unless_a_turn_does(spark):
    sizes = [5900] * 3, [100, 4000, 4000, 200, 300, 7000, 20, 20], [6000, 3000, 3000, 9000, 10, 10], [300] * 60
    chats = {c: [("system" if k == 0 and c else "user", "x" * n) for k, n in enumerate(turns)] for c, turns in enumerate(sizes)}
    tokens = lambda text: -(-len(text) // 4) + 4
    for budget, history in [(2048, 512), (2048, 1024), (600, 1)]:
        windows = chat_windows(frame(spark, chats), budget, history).collect()
        for window in windows:
            turns = [tokens(part.split("|>")[1]) for part in window.formatted.split("<|")[1:]]
            assert sum(turns) <= budget or len(turns) == 1, (window.conv_id, turns)
        assert sum(w.formatted.count("<|") - w.n_context for w in windows) == sum(map(len, sizes))


def test_repeated_and_unnumbered_turns(spark):
    rows = [(1, None, "user", "b"), (1, None, "user", "a"), (1, 0, "user", "c"), (1, 0, "user", "c")]
    found = chat_windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [r.formatted for r in found] == ["<|user|>a<|user|>b<|user|>c<|user|>c"]
    assert chat_windows(frame(spark, {})).collect() == []
