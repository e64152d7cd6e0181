"""A small table of documents with odd rows."""

import pytest

#: Made-up texts: null, empty, white space only, one word, repeated rows, no white space, other scripts.
ODD = [None, "", " \n\t ", "word", "word", "z" * 3000, "Ünïcode ẞ İ Σ 中文字   é\x1c x", "one two\n\n\none two\n\nthree"]


@pytest.fixture()
def odd_docs(spark):
    rows = [(i, text, "en", None if i % 3 == 0 else f"s{i % 3}", 0, "x", 1) for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, source string, n_chars long, spans string, size int")


@pytest.fixture(scope="session")
def corpus(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
