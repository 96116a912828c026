"""Reading texts inside Spark tasks with bounded memory."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

SPACE = re.compile(r"[ \t\n\r\f\v]")
PART_CHARS = 1 << 20


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text into parts of about ``size`` characters, only ever at ASCII white space."""
    start = 0
    while len(text) - start > size:
        space = SPACE.search(text, start + size)
        if space is None:
            break
        yield text[start : space.start()]
        start = space.start()
    yield text[start:]


def portions(texts: Iterable[str | None], size: int = PART_CHARS) -> Iterator[list[tuple[int, str]]]:
    """Group texts into lists of (row, part of its text) of about ``size`` characters each.

    Short texts share a portion, long ones are spread over several, so the work arrays of a
    task stay small whatever the batch holds. Null texts are left out.
    """
    held: list[tuple[int, str]] = []
    chars = 0
    for row, text in enumerate(texts):
        for part in parts(text, size) if text is not None else ():
            held.append((row, part))
            chars += len(part)
            if chars >= size:
                yield held
                held, chars = [], 0
    if held:
        yield held


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
