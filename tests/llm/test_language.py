"""Tests for language identification with individual and conflicting signals. All pages are synthetic."""

import pytest
from pyspark.sql.functions import lit

from metricboard.llm.language import identify_languages, train_language_model
from tests.samples import make_df

TEXTS = {
    "en": "The weather was fine, and they walked through the old town with their children in the evening.",
    "de": "Das Wetter war schön, und sie gingen am Abend mit ihren Kindern durch die alte Stadt.",
    "fr": "Il faisait beau, et le soir ils se promenaient dans la vieille ville avec leurs enfants.",
}


def page(text="", declared_lang=None):
    return f"<html{f' lang={declared_lang!r}' if declared_lang else ''}><body><p>{text}</p></body></html>"


def run_language_identification(spark, model, rows):
    pages = make_df(spark, rows, "page_id string, url string, html string").repartition(
        3
    )
    colliding_columns = {
        name: lit("x") for name in ("host", "text", "lang", "votes", "declared")
    }
    return identify_languages(pages.withColumns(colliding_columns), model).collect()


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *TEXTS.items(),
        ("EN-gb", TEXTS["en"]),
        (None, "text"),
        ("es", None),
        ("??", "text"),
    ]
    return train_language_model(make_df(spark, rows, "lang string, text string"))


@pytest.fixture(scope="module")
def verdicts(spark, model):
    correctly_declared = [
        (None, f"http://{lang}{n}.com/", page(text, lang))
        for lang, text in TEXTS.items()
        for n in range(10)
    ]
    extra_english = [
        (None, f"http://english{n}.com/", page(TEXTS["en"], "en")) for n in range(40)
    ]
    french_host_rows = [
        (None, "https://www.journal.example.org/a", page(TEXTS["fr"]))
    ] * 15
    german_host_rows = [(None, "https://zeitung.example.org/a", page(TEXTS["de"]))] * 6
    boilerplate = f"<script>{TEXTS['en'] * 3}</script><nav>{TEXTS['en'] * 3}</nav><!-- {TEXTS['en'] * 3} -->"
    cases = [
        ("text", "http://english1.com", page(boilerplate + TEXTS["de"], "fr")),
        ("long text", None, page(TEXTS["en"] * 2000 + TEXTS["fr"] * 5000)),
        ("markup", "http://new.com", page("2024", "DE-at")),
        (
            "header",
            "http://new.com",
            '<meta content="fr" http-equiv="Content-Language">',
        ),
        ("unknown markup", "http://new.com", page("", "ja")),
        ("suffix", "http://user@neu.de:80/x.fr", page()),
        ("host", "HTTP://Zeitung.Example.org./b", page()),
        ("domain", "https://forum.example.org", page()),
        ("nothing", None, None),
    ]
    rows = run_language_identification(
        spark,
        model,
        [
            *correctly_declared,
            *extra_english,
            *french_host_rows,
            *german_host_rows,
            *cases,
        ],
    )
    assert len(rows) == 100 and all(1 / 3 <= row.confidence <= 1 for row in rows)
    return {row.page_id: row for row in rows}


@pytest.mark.parametrize(
    ("case", "language"),
    {
        "text": "de",
        "long text": "fr",
        "markup": "de",
        "header": "fr",
        "unknown markup": "en",
        "suffix": "de",
        "host": "de",
        "domain": "fr",
        "nothing": "en",
    }.items(),
)
def test_strongest_signal_determines_language(verdicts, case, language):
    assert verdicts[case].lang == language


def test_output_includes_language_signals(model, verdicts):
    assert model.languages == ("de", "en", "fr")
    assert verdicts["text"][3:] == ("de", "fr", "english1.com") and verdicts["nothing"][
        3:
    ] == (None, None, "")


def test_host_signal_overrides_language_declared_by_all_pages(spark, model):
    rows = [
        (None, f"http://{lang}.com", page(text, "en")) for lang, text in TEXTS.items()
    ] * 40
    rows.append(("blank", "http://de.com", page("", "en")))
    (blank_page,) = (
        row for row in run_language_identification(spark, model, rows) if row.page_id
    )
    assert blank_page.lang == "de"


def test_empty_inputs(spark, model):
    assert run_language_identification(spark, model, []) == []
    empty_model = train_language_model(make_df(spark, [], "lang string, text string"))
    assert (
        run_language_identification(
            spark, empty_model, [("1", "http://a.de", page(TEXTS["de"], "de"))]
        )[0].lang
        == "und"
    )
