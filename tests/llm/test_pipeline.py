"""Pipeline stages on odd rows: none is lost, multiplied or overwritten. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

# Columns with names that the stages might use for themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, candidates string, live string, copies int, row string"
SECRET = "token=live98765432101234"


def prose(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(40, i) for i in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, prose(40, 100 + i)) for i in range(3)]
    rows += [(40, texts[3]), (41, texts[3] + " more"), (5, texts[5]), (42, None), (43, ""), (44, f"{texts[9]} {SECRET}"), (45, prose(40000, 7))]
    return spark.createDataFrame([(i, t, "en", "abc"[n % 3], 1, float(n), f"c{n}", "l", 7, "r") for n, (i, t) in enumerate(rows)], SCHEMA)


def told(frame):
    return sorted((r.candidates, r.doc_id, r.text, r.score, r.live, r.copies, r.row) for r in frame.collect())


def test_clean_documents_keep_their_columns(spark, docs):
    kept = told(pipeline.keep_clean(spark, docs, ""))
    assert set(kept) <= set(told(docs)) and len(kept) == len(set(kept))


def test_one_document_of_each_class_stays(spark, docs):
    kept = pipeline.keep_one_of_each(spark, docs, "").collect()
    assert {r.doc_id for r in kept} == {None, *range(30), 42, 45}
    assert len([r for r in kept if r.doc_id is None]) == 3 and len(kept) == 3 + 30 + 2


def test_redaction_changes_live_values_only(spark, docs):
    before, after = {r[0]: r for r in told(docs)}, {r[0]: r for r in told(pipeline.redact_credentials(spark, docs, ""))}
    assert before.keys() == after.keys()
    changed = [k for k in before if before[k] != after[k]]
    assert [before[k][1] for k in changed] == [44] and after[changed[0]][2].endswith("token=[credential]")


def test_mixing_takes_each_row_at_most_three_times(spark, docs):
    rows = told(pipeline.mix(spark, docs, ""))
    assert set(rows) <= set(told(docs)) and max(map(rows.count, set(rows))) <= 3


def test_stages_take_empty_tables(spark, docs):
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0, name
