"""The corpus pipeline as a whole, on small invented documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_effect_and_keeps_clean_texts_whole(spark, tmp_path):
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 8))) for _ in range(3000)]
    clean = [" ".join(pick.choices(words, k=pick.randint(30, 200))) for _ in range(300)]
    secret = "password=Hunter2secret"  # made up for the test
    texts = clean + [clean[0] + " again", clean[1], clean[2] + " " + secret, "too short", None, "same words " * 50]
    rows = [(i, t, "ab"[i % 2], i, -i, False, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, row_id long, n_words long, "
                                            "kept boolean, size string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    documents.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns[:len(documents.columns)] == documents.columns
    found = encoded.collect()
    assert {r["n_words"] for r in found} <= {-r["doc_id"] for r in found} and {r["size"] for r in found} == {"x"}
    texts_left = {r["text"] for r in found}
    assert all(secret not in t for t in texts_left)
    # One of each group of copies stays, and every other clean text, as it was.
    assert texts_left - set(clean) <= {clean[0] + " again", clean[2] + " [SECRET]"}
    assert len(texts_left) == 300
    documents.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.read.parquet(f"{tmp_path}/labels.parquet").write.parquet(f"{tmp_path}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
