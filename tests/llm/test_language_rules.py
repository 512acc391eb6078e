"""Counting rules and distances compared with plain Python on small texts."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from orbitlake.llm import language_rules as rules
from tests.llm.rows import prose

SCHEMA = "doc_id long, text string, lang string, n_words string, _text string"
SPACE = " \t\n\v\f\r"


def counted(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def documents() -> list[tuple]:
    """Made-up prose in a made-up language, with junk and odd rows."""
    usual = ["the", "of", "and"]
    rows = []
    for i in range(60):
        words = prose(i, 120)
        words[::3] = [usual[k % 3] for k in range(len(words[::3]))]
        text = "\n".join(" ".join(words[k : k + 12]).capitalize() + "." for k in range(0, 120, 12))
        rows.append((i, text, "xx"))
    clean = rows[0][1]
    odd = [
        None,
        "",
        " \t\n ",
        "one two",
        "a b c a b c",
        "a a a a a",
        "x y z " * 40,
        clean + "\n" + clean,
        "é ö € 😀 " * 30,
        "line one here\n\nline one here\n line one here\nend",
        clean.upper(),
        re.sub(r"\w+", lambda m: m[0] + "%%%", clean),
        " ".join(prose(5, 3_000)),
    ]
    rows += [(100 + i, text, "xx") for i, text in enumerate(odd)]
    rows += [(200, clean, None), (200, clean, None), (201, clean, "yy"), (None, clean, "xx")]
    return [(*r, "extra", None) for r in rows]


def test_counts_equal_plain_python(spark):
    rows = documents()
    out = rules.judged(spark.createDataFrame(rows, SCHEMA))
    got = sorted((tuple(r[:7]) for r in out.collect()), key=str)
    assert got == sorted(((r[0], *counted(r[1])) for r in rows), key=str)


def test_junk_goes_and_prose_stays(spark):
    out = {r["doc_id"]: r for r in rules.judged(spark.createDataFrame(documents(), SCHEMA)).collect()}
    assert all(out[i]["kept"] for i in range(60))
    capitals, symbols = out[110], out[111]
    assert not capitals["base_failed"] and not capitals["kept"]
    assert not symbols["base_failed"] and not symbols["kept"]
    # Without a language there is nothing to compare with.
    assert out[200]["kept"] and out[200]["char_distance"] is None


def test_distance(spark):
    def expected(p, q):
        p, q = [x / sum(p) for x in p], [x / sum(q) for x in q]
        half = lambda a, b: sum(x * math.log2(2 * x / (x + y)) for x, y in zip(a, b) if x)
        return math.sqrt(max((half(p, q) + half(q, p)) / 2, 0))

    pairs = [([1.0, 0.0], [0.0, 1.0]), ([0.2, 0.3, 0.5], [0.2, 0.3, 0.5]), ([1.0, 2.0, 3.0], [3.0, 0.0, 1.0])]
    rows = spark.createDataFrame(pairs, "p array<double>, q array<double>")
    for r in rows.select("p", "q", rules.distance(F.col("p"), F.col("q")).alias("d")).collect():
        assert math.isclose(r["d"], expected(r["p"], r["q"]), abs_tol=1e-7)


def test_no_documents(spark):
    assert rules.judged(spark.createDataFrame([], SCHEMA)).count() == 0
