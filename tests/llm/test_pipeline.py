"""The stages of the corpus pipeline together, on documents made up for the test."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from shiftmetrics.llm.tokens import tokenizer_file


def test_stages_take_effect_on_all_that_is_left(spark, corpus, data_dir, tmp_path):
    good = corpus.where("length(text) > 600").orderBy("doc_id").limit(1).first().text
    secret = 'token = "abcdefghij012345"'
    extra = [(900_001, good, "new"), (900_002, good + " end", "new"), (900_003, None, None), (900_004, "", "new"), (900_005, "too short", "new"), (900_006, good[::-1] + " " + secret, "new")]
    own = spark.createDataFrame(extra, "doc_id long, text string, source string")
    docs = corpus.unionByName(own, allowMissingColumns=True).selectExpr("*", "7 as size", "'x' as secrets")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")

    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
        assert left.select("doc_id").exceptAll(before.select("doc_id")).join(before, "doc_id", "left_anti").count() == 0
    rows = left.collect()
    ids = {r.doc_id for r in rows}
    assert ids and not ids & {900_001, 900_002, 900_003, 900_004, 900_005}  # copies of an earlier text, and texts without enough words
    assert not any(secret in r.text for r in rows) and {(r.size, r.secrets) for r in rows} == {(7, "x")}

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    library = Tokenizer.from_file(tokenizer_file())
    texts = {r.doc_id: r.text for r in rows}
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in rows)
    assert all(np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_special_tokens=False).ids for r in found)
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert all(os.listdir(f"{root}/{f}") == ["4"] for f in os.listdir(root) if f.startswith("corpus-"))
