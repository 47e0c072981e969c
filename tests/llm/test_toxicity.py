"""Test the toxicity classifier on held-out texts. The insults are synthetic test data."""

from pathlib import Path
from random import Random
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from creditloom.llm.queries import toxicity_scores
from creditloom.llm.subwords import build_subword_bags
from creditloom.llm.toxicity import fit_toxicity
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_words
from tests.support.plans import plan_of

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blockhead", "nincompoop", "dunderhead", "scoundrel"]
MISSPELLED_INSULTS = ["BL0CKHEAD!", "nincompooop", "dunderhed", "sc0undrels"]


def make_text_with_insults(rng, insults):
    words = generate_words(rng, rng.randint(10, 150)) + rng.sample(
        insults, min(len(insults), 3)
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def classifier(spark):
    rng = Random(0)
    rows = [
        (doc_id, make_text_with_insults(rng, INSULTS if doc_id % 8 == 0 else []))
        for doc_id in range(100, 700)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows]
    labels += [
        labels[0],
        (104, 0),
        (105, None),
        (106, 7),
        (None, 1),
        (9999, 1),
        (-3, 0),
        (-2, 0),
        (2, 0),
    ]
    return fit_toxicity(
        make_documents(spark, rows + make_edge_case_rows()),
        make_documents(spark, labels, LABEL_SCHEMA),
        rows_per_class=300,
    )


def test_flags_unseen_misspellings_but_not_clean_texts(classifier):
    rng = Random(1)
    toxic_texts, clean_texts = (
        pa.array([make_text_with_insults(rng, insults) for _ in range(100)])
        for insults in (MISSPELLED_INSULTS, [])
    )
    assert (classifier.model.score(toxic_texts) >= 0.5).mean() >= 0.95
    assert classifier.model.score(clean_texts).max() < 0.5


def test_learns_hundreds_of_distinct_insults(spark):
    rng = Random(3)
    insults = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(400)]
    texts = [make_text_with_insults(rng, [insult]) for insult in insults * 6] + [
        make_text_with_insults(rng, []) for _ in range(6000)
    ]
    labels_df = make_documents(
        spark,
        [(doc_id, int(doc_id < 2400)) for doc_id in range(len(texts))],
        LABEL_SCHEMA,
    )
    model = fit_toxicity(make_documents(spark, enumerate(texts)), labels_df).model
    for words in (insults, [f"{insult}s" for insult in insults]):
        assert (
            model.score(
                pa.array([make_text_with_insults(rng, [word]) for word in words])
            )
            >= 0.5
        ).mean() >= 0.95
    assert (
        model.score(
            pa.array([make_text_with_insults(rng, []) for _ in range(200)])
        ).max()
        < 0.5
    )


def test_score_matches_softmax_of_mean_embedding_logits(classifier):
    model = classifier.model
    text = pa.array(["w1 blockhead w2"])
    bag = build_subword_bags(text, model.keys)
    exp_logits = np.exp(
        bag.shares @ model.vectors[bag.subwords] @ model.weights + model.bias
    )
    assert model.score(text) == pytest.approx([exp_logits[1] / exp_logits.sum()])


def test_filter_scores_full_text_and_keeps_edge_case_rows(spark, classifier):
    text_with_toxic_suffix = " ".join(generate_words(Random(2), 30_000) + INSULTS * 200)
    docs_df = make_documents(
        spark,
        [
            *make_edge_case_rows(),
            (50, text_with_toxic_suffix),
            (None, "you blockhead, you scoundrel"),
        ],
    )
    filtered_df = classifier.drop_toxic(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and plan_of(filtered_df).count(") ArrowEvalPython") == 1
    )
    assert sorted(
        map(str, map(tuple, filtered_df.select("doc_id", "text").collect()))
    ) == sorted(map(str, make_edge_case_rows()))
    assert classifier.drop_toxic(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "n_kept"),
    [([], 3), ([(0, 0), (1, 0)], 3), ([(0, 1), (1, 1), (2, 1)], 0)],
)
def test_training_handles_empty_or_single_class_labels(spark, labels, n_kept):
    docs_df = make_documents(spark, enumerate(["some text", "", None]))
    assert (
        fit_toxicity(docs_df, make_documents(spark, labels, LABEL_SCHEMA))
        .drop_toxic(docs_df)
        .count()
        == n_kept
    )


def test_held_out_recall_and_false_positive_rate(spark, medium_dir):
    scores = toxicity_scores(spark, medium_dir).toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(Path(medium_dir, "labels.parquet"))
    )
    positive_rate_by_label = held_out.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] >= 0.8 and positive_rate_by_label[0] <= 0.03
