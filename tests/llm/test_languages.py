"""Tests for mixed-language identification on held-out texts in synthetic languages."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyport.llm.languages import (
    estimate_shares,
    fit_language_model,
    identify_languages,
)
from tallyport.sources.memory import from_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import bag, make_bag


def create_labelled_df(spark, rows):
    return from_rows(spark, rows, "text string, lang string").coalesce(3)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 100, language), language)
        for language in SYLLABLES
        for n in range(10)
    ]
    return fit_language_model(
        create_labelled_df(spark, [*rows, (None, "silent"), (generate_text(1), None)])
    )


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(0).random((200, 2)) ** 4
    grid = np.linspace(0, 1, 1001)
    best_share = grid[
        np.argmax([np.log(likelihoods @ [share, 1 - share]).sum() for share in grid])
    ]
    assert estimate_shares(likelihoods, np.ones(200))[0] == pytest.approx(
        best_share, abs=0.01
    )


@pytest.mark.parametrize(
    ("lengths", "shares"),
    [
        ({"south": 5}, {"south": 1}),
        ({"north": 199, "east": 1}, {"north": 1}),
        ({"north": 60, "east": 140}, {"east": 0.7, "north": 0.3}),
        (
            {"north": 40, "south": 100, "east": 60},
            {"south": 0.5, "east": 0.3, "north": 0.2},
        ),
    ],
)
def test_identifies_languages_and_their_shares(spark, model, lengths, shares):
    text = "\n".join(
        generate_text(99, length, language) for language, length in lengths.items()
    )
    row = identify_languages(create_documents_df(spark, [(1, text)]), model).first()
    assert dict(row.languages) == pytest.approx(shares, abs=0.1)
    assert row.lang_pred == next(iter(shares))
    assert row.score == pytest.approx(row.languages[0].share, abs=0.01)


def test_returns_prediction_for_every_edge_case_row(spark, model):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, "12 ?!")]),
        "lang score languages",
    )
    rows = identify_languages(docs_df, model).collect()
    assert model.languages == sorted(SYLLABLES) and len(rows) == 11
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES) == has_letter == (0 < row.score <= 1)
        assert has_letter or (row.lang_pred, row.score, row.languages) == ("und", 0, [])


def test_tie_is_broken_alphabetically_with_half_score(spark):
    tied_model = fit_language_model(
        create_labelled_df(spark, [(generate_text(1), "b"), (generate_text(1), "a")])
    )
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, generate_text(2))]), tied_model
    )
    assert bag(predictions_df, "lang_pred", "score") == make_bag(("a", 0.5))


def test_handles_empty_training_data_or_input(spark, model):
    empty_model = fit_language_model(create_labelled_df(spark, []))
    assert (
        identify_languages(create_documents_df(spark, [(1, "a")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


def test_fit_raises_when_max_languages_is_exceeded(spark):
    docs_df = spark.range(5).select(lit("a").alias("text"), col("id").alias("lang"))
    with pytest.raises(ValueError, match="more than 4 languages"):
        fit_language_model(docs_df, max_languages=4)
