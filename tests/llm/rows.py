"""Small made-up tables for the operators' tests."""

import random

SCHEMA = "doc_id long, text string, source string, extra string, size string"
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "l", "s", "")]


def prose(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) for _ in range(count)]


def odd_rows() -> list[tuple]:
    """Nulls, empty and blank texts, repeated rows, a long text, and columns
    whose names an operator might use itself."""
    same = " ".join(prose(1, 40))
    long_text = "\n".join(" ".join(prose(k, 200)) for k in range(60))
    return [
        (1, same, "a", "x", None),
        (1, same, "a", "x", None),
        (2, same, None, None, "s"),
        (3, None, "a", None, None),
        (4, "", "b", None, None),
        (5, " \n\t", None, "y", None),
        (6, "one", "b", None, None),
        (7, long_text, "c", None, None),
        (None, "no id here, but words", "c", None, None),
        (8, "x" * 5_000, "c", None, None),
    ]
