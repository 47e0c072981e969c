"""Test that each corpus pipeline stage processes the output of the previous stage."""

from pathlib import Path

import pandas as pd

import corpus_pipeline


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(
    spark, medium_dir, monkeypatch
):
    stage_outputs = []
    original_materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_outputs.append(original_materialize(df)) or stage_outputs[-1],
    )
    tokens = corpus_pipeline.run(spark, medium_dir).toPandas()
    raw, labels = (
        pd.read_parquet(Path(medium_dir, f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    non_toxic, deduplicated, mixed = (df.toPandas() for df in stage_outputs[:-1])
    for before, after in (
        (raw, non_toxic),
        (non_toxic, deduplicated),
        (deduplicated, mixed),
    ):
        assert list(after) == list(raw) and after.doc_id.is_unique
        assert len(before) / 2 < len(after) == len(after.merge(before)) < len(before)
    retention_by_label = (
        labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    )
    assert retention_by_label[0] > 0.98 and retention_by_label[1] < 0.1
    assert deduplicated.text.is_unique and not non_toxic.text.is_unique
    assert sorted(tokens.doc_id) == sorted(mixed.doc_id) and tokens.restored.all()
