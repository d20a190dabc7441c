"""Documents built for the tests: invented words, with copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "ba", "du") for b in ("n", "rel", "st", "va", "mor", "x", "pi")]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + (rng.choice("abcdefgh") * rng.randint(0, 2)) for _ in range(words))


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """(doc_id, text, source) rows: exact and near copies, a passage many rows share, odd texts."""
    rng = random.Random(3)
    shared = sentence(rng, 40)
    base = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    texts = base + base[:15] + [t + " tail" for t in base[:10]]
    texts += [f"{sentence(rng, 12)} {shared} {sentence(rng, 9)}" for _ in range(25)]
    texts += [None, "", " ", "é" * 130, "a" * 500, "ab" * 300, "x\u0000y" * 90, sentence(rng, 4000), "word"]
    return [(i, t, rng.choice(["a", "a", "b", "ü", None])) for i, t in enumerate(texts)]
