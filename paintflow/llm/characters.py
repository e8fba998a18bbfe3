"""Convert texts to code point arrays for vectorized character classification by table lookup."""

import sys

import numpy as np

from paintflow.llm.hashing import lengths_to_bounds


def to_code_points(texts: list[str], gap: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with ``gap`` around each text, and the start offsets."""
    joined = gap.join(["", *texts, ""])
    starts = lengths_to_bounds(len(text) + len(gap) for text in texts) + len(gap)
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), starts


def all_characters() -> np.ndarray:
    """Return every Unicode code point, in order, as a single-character string."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
