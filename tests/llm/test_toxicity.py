"""The subword classifier, on held-out texts. The insults are made up for the tests."""

import random

import pytest

from tallyport.llm import toxicity
from tallyport.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tallyport.sources.memory import from_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import bag

INSULTS = ["grumbleworm", "sludgehead", "blitherfool"]


def generate_toxic_text(seed, insults=INSULTS):
    return f"{generate_text(seed, 100)} {' '.join(random.Random(seed).choices(insults, k=3))}"


def create_labels_df(spark, rows):
    return from_rows(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 100))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (900, None),
        (0, 0),
        (999, 1),
    ]
    return create_documents_df(spark, [*rows, *EDGE_CASE_ROWS]), create_labels_df(
        spark, labels
    )


@pytest.fixture(scope="module")
def model(training):
    docs, labels = training
    return fit_toxicity(
        add_conflicting_columns(docs, "toxic hash size"),
        add_conflicting_columns(labels, "text"),
    )


def test_classifies_held_out_texts_and_unseen_misspellings(spark, model):
    misspellings = ["GRUMBLEWORRM!", "sludgeheads", "blytherfool"]
    rows = [
        (category, text)
        for seed in range(1000, 1030)
        for category, text in enumerate(
            [
                generate_text(seed),
                generate_toxic_text(seed),
                generate_toxic_text(seed, misspellings),
            ]
        )
    ]
    predictions = bag(
        score_toxicity(create_documents_df(spark, rows), model), "doc_id", "predicted"
    )
    assert predictions == {(0, 0): 30, (1, 1): 30, (2, 1): 30}


def test_detects_toxicity_at_end_of_long_text(spark, model):
    text = f"{generate_text(1, 20_000)} {' '.join(INSULTS * 300)}"
    assert (
        score_toxicity(create_documents_df(spark, [(1, text)]), model).first().predicted
        == 1
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = add_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, generate_toxic_text(1))]),
        "score predicted",
    )
    scores = [(row.text, row.score) for row in score_toxicity(docs, model).collect()]
    assert len(scores) == 11
    assert all(0 <= score == dict(scores)[text] <= 1 for text, score in scores)
    assert dict(scores)[None] == dict(scores)[""]
    assert bag(drop_toxic(docs, model)) == bag(docs.filter("not doc_id <=> 1"))


def test_training_sample_respects_count_and_byte_limits(training, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda texts, labels: (texts.to_pylist(), labels)
    )
    texts, labels = fit_toxicity(*training, max_texts=20)
    assert len(texts) == 20 and labels.sum() == 10
    texts, _ = fit_toxicity(*training, max_bytes=5000)
    assert 0 < sum(map(len, texts)) <= 5000


@pytest.mark.parametrize("labels", [[], [(904, 0)]], ids=["no label", "no toxic label"])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, labels):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    assert drop_toxic(
        docs, fit_toxicity(docs, create_labels_df(spark, labels))
    ).count() == len(EDGE_CASE_ROWS)


def test_empty_input_returns_no_scores(spark, training):
    docs = create_documents_df(spark, [])
    assert score_toxicity(docs, fit_toxicity(docs, training[1])).isEmpty()
