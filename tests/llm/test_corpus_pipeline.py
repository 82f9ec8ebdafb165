"""The pipeline on documents that the test builds."""

from __future__ import annotations

from corpus_pipeline import STAGES, run
from textrows import documents, prose


def test_stages_drop_mask_and_pack(spark, scratch_dir):
    clean = [prose(n, 120) for n in range(30)]
    letter = prose(77, 120) + "\nwrite to joe.doe@site.example or call"  # an address made up for the test
    junk = prose(78, 120).replace(" ", " $$% ### ")
    documents(spark, [*clean, clean[4], letter, junk, None, ""]).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(n, 1, 0) for n in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == columns
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {*range(30), 31}
    assert "<email>" in left[31].text and left[31].n_chars == len(left[31].text)
    assert {r.doc_id for r in run(spark, scratch_dir).collect()} == set(left)
