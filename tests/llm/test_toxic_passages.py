"""Maximal scoring segments against their definition, and the time that long texts take."""

from __future__ import annotations

import random
import time

from flowforest.llm.toxicity import ORDINARY_WORD, ToxicityModel


def maximal_segments(scores: list[float]) -> list[tuple[int, int]]:
    """Take the best segment, the shortest of equals, then do the same on either side."""
    best, place = 0.0, None
    for start in range(len(scores)):
        total = 0.0
        for end in range(start, len(scores)):
            total += scores[end]
            if total > best + 1e-9:
                best, place = total, (start, end + 1)
    if place is None:
        return []
    start, end = place
    after = [(end + a, end + b) for a, b in maximal_segments(scores[end:])]
    return [*maximal_segments(scores[:start]), place, *after]


def test_segments_match_their_definition():
    draw = random.Random(9)
    for _ in range(300):
        tokens = {f"w{i}": draw.uniform(0.1, 3) for i in range(5)}
        words = draw.choices([*tokens, "x", "y", "z"], k=draw.randint(0, 25))
        n, found = ToxicityModel(tokens).segments(" ".join(words))
        assert n == len(words)
        assert [segment[:2] for segment in found] == maximal_segments([tokens.get(word, ORDINARY_WORD) for word in words])


def test_time_grows_with_the_length_only():
    """Ever higher segments that never merge made each word look back over all of them."""
    model = ToxicityModel({"bad": 0.5})

    def seconds(repeats: int) -> float:
        text = "bad fine " * repeats
        start = time.perf_counter()
        model.segments(text)
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(80_000) < 4 * max(seconds(40_000), 0.05)
