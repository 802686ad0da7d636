import random

from revloom.llm.language_id import identify_language, train_language_profiles
from tests.llm.corpora import to_multiset, random_text, table

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "né"),
    "bb": ("ka", "sch", "ung", "ü"),
    "cc": ("да", "ко", "ны", "ри"),
}


def test_classifies_held_out_text_unseen_words_and_edge_cases(spark):
    rng = random.Random(14)
    labels = rng.choices(list(SYLLABLES), (20, 3, 2), k=150)
    training_rows = [
        (doc_id, random_text(rng, 40, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(labels)
    ]
    # Include a loanword that is spelled like `bb` but labelled `aa` in the training data.
    training_rows += [
        (None, "schungschungschung " * 5, "aa"),
        (201, None, "dd"),
        (202, "lomi", None),
        training_rows[0],
    ]
    profiles = train_language_profiles(
        table(spark, training_rows, LABELLED_DOCUMENT_SCHEMA)
    )
    assert profiles.names == ["aa", "bb", "cc"]

    cases = [
        (random_text(rng, 8, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    ]
    cases += [
        ("schungschungschung", "aa"),
        ("ungschungschungschü", "bb"),
        ("КОКОКОКОКОКОКО!", "cc"),
        ("xxüxx", "bb"),
    ]
    cases += [
        (
            random_text(rng, 50, SYLLABLES["aa"])
            + " "
            + random_text(rng, 30_000, SYLLABLES["bb"]),
            "bb",
        )
    ]
    cases += [
        (None, "und"),
        ("", "und"),
        ("12 + 3 = 15 😀 …", "und"),
        ("漢字", "aa"),
        ("漢字", "aa"),
    ]
    predictions = identify_language(
        table(
            spark, [(None, text, "zz") for text, _ in cases], LABELLED_DOCUMENT_SCHEMA
        ),
        profiles,
    ).collect()
    assert to_multiset((row.text, row.lang_pred) for row in predictions) == to_multiset(
        cases
    )
    scores = {row.text: row.score for row in predictions}
    assert (
        scores[None] == 0 and scores["漢字"] == 1 / 3 and 0.9 < scores[cases[0][0]] <= 1
    )


def test_empty_profiles_predict_undetermined_language(spark):
    profiles = train_language_profiles(table(spark, [], LABELLED_DOCUMENT_SCHEMA))
    assert to_multiset(
        identify_language(table(spark, [(1, "words")]), profiles), "lang_pred", "score"
    ) == to_multiset([("und", 0.0)])
    assert identify_language(table(spark, []), profiles).collect() == []
