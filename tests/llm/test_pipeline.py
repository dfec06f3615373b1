"""The corpus pipeline, all stages in a row, on made-up documents."""

import random

import pytest

import corpus_pipeline
from tests.llm.conftest import make_texts

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, folder, texts, labels):
    rows = [(k, t, "en", "ab"[k % 2], len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_good_documents_become_tokens(spark, tmp_path):
    r = random.Random(8)
    good = make_texts(seed=8, n=60)
    poor = ["".join(r.choices("#$%&*!?;=+ 0123456789", k=400)) for _ in range(60)]
    near = good[50].split(" ")
    near[len(near) // 2] = "changed"
    texts = [*good, *poor, " ".join(near), None, "", ("long " + good[0] + " ") * 3000]
    got = run(spark, tmp_path, texts, [(k, int(k < 60), 0) for k in range(120)])
    kept = {row.doc_id for row in got}
    assert len(kept & set(range(60))) >= 50 and not kept & set(range(60, 120)) and 120 not in kept
    assert all(row.n_tokens == len(row.ids) > 0 for row in got)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_nothing_to_encode(spark, tmp_path, texts):
    assert run(spark, tmp_path, texts, []) == []
