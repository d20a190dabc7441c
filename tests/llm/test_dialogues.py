"""Dialogues from every side, against a direct rendering.  All chat turns are made up for the test."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from partwise.llm.dialogues import perspectives
from partwise.llm.queries import dialogue_perspectives

COLUMNS = "conv_id long, turn long, role string, text string"
ROWS = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 70, "ann", None),
        (1, None, "c|d e", "late"), (2, None, None, "x"), (None, 0, "ann", "y"), (3, 0, "system", "alone"), (1, 2, "bob", "Hello"),
        *[(4, i, "ann" if i % 2 else "bob", f"turn {i}") for i in range(200)], (4, -1, "system", "Two friends.")]


def rendered(rows):
    """Each dialogue's text and trained messages, by dialogue and speaker."""
    dialogues, out = defaultdict(list), {}
    for conv, turn, role, text in rows:
        dialogues[conv].append((turn is None, turn or 0, role or "unknown", (text or "").replace("<|", "< |")))
    for conv, turns in dialogues.items():
        for speaker in {t[2] for t in turns} - {"system"}:
            text, trained = "", []
            for *_, role, said in sorted(turns):
                name = re.sub(r"[\s<|>]", "_", role)
                kind = "assistant" if role == speaker else name if role == "system" else f"user name={name}"
                text += f"<|im_start|>{kind}\n{said}<|im_end|>\n"
                if role == speaker:
                    trained.append((len(text) - len(said) - 11, len(text)))
            out[conv, speaker] = (len(turns), text, trained)
    return out


def found(df):
    return {(r.conv_id, r.speaker): (r.n_turns, r.text, [tuple(s) for s in r.trained]) for r in df.collect()}


def test_whole_dialogues_from_every_side(spark):
    df = perspectives(spark.createDataFrame(ROWS, COLUMNS).repartition(3))
    assert df.count() == len(rendered(ROWS)) and found(df) == rendered(ROWS)


def test_registered_job_equals_direct_rendering(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert found(dialogue_perspectives(spark, odd)) == rendered(rows)


@pytest.mark.parametrize("size", [64, 7])
def test_parts_repeat_the_context(spark, size):
    got = perspectives(spark.createDataFrame(ROWS, COLUMNS).where("conv_id = 4"), turns_per_part=size).where("part >= 0").collect()
    assert len(got) == 2 * -(-200 // size)
    for r in got:
        turns = range(r.part * size, min(200, r.part * size + size))
        assert re.findall(r"turn (\d+)", r.text) == [str(i) for i in turns]
        assert r.text.startswith("<|im_start|>system\nTwo friends.") and r.n_turns == len(turns) + 1
        assert [r.text[s.start:s.end] for s in r.trained] == [
            f"turn {i}<|im_end|>\n" for i in turns if (i % 2 == 1) == (r.speaker == "ann")]


def test_empty_table(spark):
    assert perspectives(spark.createDataFrame([], COLUMNS)).count() == 0
