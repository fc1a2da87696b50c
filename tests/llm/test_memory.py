"""Remembered results stay within their bound, and frequent ones stay longest."""

from __future__ import annotations

from cartwheel.llm.memory import Memory


def test_frequent_entries_survive():
    asked = []
    memory = Memory(lambda k: asked.append(k) or k * 2, lambda k, v: 1, limit=10)
    for i in range(1000):
        assert memory["often"] == "oftenoften" and memory[str(i)] == str(i) * 2
        assert len(memory) + len(memory.older) <= 22
    assert asked.count("often") == 1 and len(asked) == 1001
