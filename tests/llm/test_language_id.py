"""Tests for language identification, using three synthetic languages."""

import pytest

from quarterwatt.llm.language_id import identify_languages, train_language_profiles
from tests.llm.corpus import TextGenerator, documents, sort_by_doc_id, table

LABELLED_SCHEMA = "text string, lang string"
LANGUAGES = {
    "aa": TextGenerator(1, "th er on an re he in ed"),
    "bb": TextGenerator(2, "en er sch ung ei ü ge be"),
    "cc": TextGenerator(3, "que ou on é ai eau le re"),
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (generator.text(200), lang)
        for lang, generator in LANGUAGES.items()
        for _ in range(20)
    ]
    rows += [(None, "aa"), ("unlabelled", None), ("123", "digits only")]
    return train_language_profiles(table(spark, LABELLED_SCHEMA, rows))


def run_language_id(spark, texts, profiles):
    return sort_by_doc_id(
        identify_languages(documents(spark, texts, "score", "lang"), profiles)
    )


def test_identifies_language_of_unseen_short_texts(spark, profiles):
    labels = list(LANGUAGES) * 100
    rows = run_language_id(
        spark, [LANGUAGES[lang].text(8).title() for lang in labels], profiles
    )
    assert profiles.languages == list(LANGUAGES)
    assert sum(row.lang_pred == lang for row, lang in zip(rows, labels)) >= 297


def test_estimates_language_proportions_and_ignores_single_foreign_word(
    spark, profiles
):
    a, b, c = LANGUAGES.values()
    texts = [
        f"{a.text(150)} {c.text(350)}",
        f"{b.text(500)}\n{a.text(300)}\n{c.text(200)}",
        f"{a.text(400)} schungü",
        f"{a.text(40_000)} {b.text(160_000)}",
    ]
    expected = [{"cc": 0.7, "aa": 0.3}, {"bb": 0.5, "aa": 0.3, "cc": 0.2}, {"aa": 1}]
    expected.append({"bb": 0.8, "aa": 0.2})
    for row, proportions in zip(
        run_language_id(spark, texts, profiles), expected, strict=True
    ):
        assert [language.lang for language in row.languages] == list(proportions)
        assert dict(row.languages) == pytest.approx(proportions, abs=0.04)
        assert (row.lang_pred, row.score) == row.languages[0]


def test_texts_without_letters_are_undetermined_and_unseen_script_scores_zero(
    spark, profiles
):
    *non_alpha_rows, unseen_script_row = run_language_id(
        spark, [None, "", " \n", "1 ² 😀 _", "это текст"], profiles
    )
    assert {(row.lang_pred, row.score, *row.languages) for row in non_alpha_rows} == {
        ("und", 0.0)
    }
    assert unseen_script_row.lang_pred in LANGUAGES
    assert (unseen_script_row.score, dict(unseen_script_row.languages)) == (
        0.0,
        {"und": 1.0},
    )


def test_prediction_is_independent_of_adjacent_rows(spark, profiles):
    rows = run_language_id(
        spark, ["on re er", "eau", "on re er", "sch", "on re er"], profiles
    )
    assert rows[0][2:] == rows[2][2:] == rows[4][2:]


def test_breaks_ties_between_identical_profiles_alphabetically(spark):
    identical_profiles = train_language_profiles(
        table(spark, LABELLED_SCHEMA, [("same words", "y"), ("same words", "x")])
    )
    (row,) = run_language_id(spark, ["same"], identical_profiles)
    assert (row.lang_pred, row.score) == ("x", 1.0)


def test_empty_tables_and_too_many_labels(spark, profiles):
    (row,) = run_language_id(
        spark, ["words"], train_language_profiles(table(spark, LABELLED_SCHEMA, []))
    )
    assert (row.lang_pred, row.score) == ("und", 0.0)
    assert run_language_id(spark, [], profiles) == []
    with pytest.raises(ValueError, match="more than 1 language"):
        train_language_profiles(
            table(spark, LABELLED_SCHEMA, [("a", "x"), ("b", "y")]), max_languages=1
        )
