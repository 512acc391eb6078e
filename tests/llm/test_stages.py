"""Each pipeline stage on odd rows, with columns named like the operators' own."""

import pytest

import corpus_pipeline
from orbitlake.llm import near_duplicates
from tests.llm.rows import odd_rows, prose

CLASHING = ["_part", "_flags", "good", "quality_score", "_turns", "_maybe", "_digest", "carried0"]


def documents(spark, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
    full = [(r[0], r[1], None, r[2], len(r[1] or ""), *[f"{c}{r[0]}" for c in CLASHING]) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_returns_whole_rows(spark, name, stage):
    docs = documents(spark, odd_rows())
    given = {(r["doc_id"], *r[5:]) for r in docs.collect()}
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    rows = out.collect()
    assert rows and {(r["doc_id"], *r[5:]) for r in rows} <= given
    assert stage(spark, docs.limit(0), "").isEmpty()


def test_tokens_of_odd_rows(spark):
    name, stage = corpus_pipeline.STAGES[-1]
    docs = documents(spark, odd_rows())
    assert stage(spark, docs, "").count() == docs.count()
    assert stage(spark, docs.limit(0), "").isEmpty()


def test_length_of_shingles(spark):
    """Spread edits break more of the longer shingles, so those tell more texts apart."""
    base = prose(3, 120)
    edited = [w if i % 40 != 20 else "new" for i, w in enumerate(base)]
    rows = [(1, " ".join(base)), (2, " ".join(edited))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def alike(size):
        a, b = ({tuple(t.split()[i : i + size]) for i in range(121 - size)} for _, t in rows)
        return 100 * len(a & b) >= 80 * len(a | b)

    for size in (4, 5):
        found = near_duplicates.near_duplicates(docs, size)
        assert (found.where("kept").count() == 1) == alike(size)
        assert found.first()["n_shingles"] == 121 - size
    assert alike(4) and not alike(5)
