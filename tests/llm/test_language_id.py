import random

import pytest

from feedlens.llm import pages
from feedlens.llm.language_id import UNDETERMINED, identify_languages, train_text_model
from tests.llm.corpora import documents

# All pages and URLs in this module are synthetic test data.
WORDS_BY_LANGUAGE = {
    "de": "der die und nicht schön über zwischen gehen hotel".split(),
    "en": "the and with which through would house going hotel".split(),
    "fr": "les une avec être où beaucoup maison aller hotel".split(),
}
PAGES_SCHEMA = "page_id long, url string, html string"
SHARED_WORD = "hotel"


def generate_sentence(lang: str, seed: int = 0, words: int = 30) -> str:
    return " ".join(random.Random(seed).choices(WORDS_BY_LANGUAGE[lang], k=words))


def make_html_page(text: str, declared_lang: str | None = None) -> str:
    attribute = f' lang="{declared_lang}"' if declared_lang else ""
    return f"<html{attribute}><script>the = with('</p>')</script><p>{text}</p></html>"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_sentence(lang, seed), lang.upper())
        for lang in WORDS_BY_LANGUAGE
        for seed in range(40)
    ]
    rows += [(None, "en"), ("", "fr-CA"), ("text", None), ("text", "unknown")]
    return train_text_model(documents(spark, rows, "text string, lang string"))


def predict_page_languages(spark, model, rows) -> dict:
    predictions = identify_languages(
        documents(spark, rows, PAGES_SCHEMA), model
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 < row.probability <= 1 for row in predictions
    )
    return {row.page_id: row for row in predictions}


def make_crawl_rows(get_declared_lang=lambda lang: lang) -> list[tuple]:
    hosts = {"en": "a.example.com", "de": "www.haus.com", "fr": "b.example.com"}
    langs = ["en"] * 30 + ["de"] * 20 + ["fr"] * 20
    return [
        (
            100 + i,
            f"https://{hosts[lang]}/{i}",
            make_html_page(generate_sentence(lang, i), get_declared_lang(lang)),
        )
        for i, lang in enumerate(langs)
    ]


def test_each_metadata_signal_resolves_ambiguous_text(spark, model):
    cases = [
        ("fr", "http://new.org/", make_html_page(SHARED_WORD, "fr-FR")),
        ("de", "http://new.de/", make_html_page(SHARED_WORD)),
        ("fr", "http://b.example.com/", make_html_page(SHARED_WORD)),
        ("de", "http://shop.haus.com/", make_html_page(SHARED_WORD)),
        ("en", "http://www.haus.com/", make_html_page(generate_sentence("en"), "de")),
        ("en", None, None),
        ("en", "", ""),
        (
            "de",
            "no address",
            make_html_page(generate_sentence("de", words=200_000), "xx"),
        ),
    ]
    rows = [(i, url, html) for i, (_, url, html) in enumerate(cases)]
    predictions = predict_page_languages(
        spark, model, [*make_crawl_rows(), *rows, rows[0], (None, None, "<p")]
    )
    assert model.languages == ("de", "en", "fr")
    assert [predictions[i].lang for i in range(len(cases))] == [
        lang for lang, *_ in cases
    ]
    assert predictions[5].text_lang is None and predictions[4].text_lang == "en"


def test_language_declared_by_every_page_is_downweighted(spark, model):
    ambiguous_page = (1, "http://www.haus.com/", make_html_page(SHARED_WORD, "en"))
    baseline = predict_page_languages(
        spark, model, [*make_crawl_rows(), ambiguous_page]
    )[1]
    templated = predict_page_languages(
        spark, model, [*make_crawl_rows(lambda _: "en"), ambiguous_page]
    )[1]
    assert templated.lang == "de" and templated.probability > baseline.probability


def test_handles_empty_input_and_ties(spark, model):
    assert predict_page_languages(spark, model, []) == {}
    assert predict_page_languages(spark, model, [(1, None, None)])[1].lang == "de"
    untrained = train_text_model(documents(spark, [], "text string, lang string"))
    assert (
        predict_page_languages(
            spark, untrained, [(1, "http://a.de", make_html_page("der"))]
        )[1].lang
        == UNDETERMINED
    )


def test_extracts_url_parts_declared_language_and_visible_text(spark):
    html = "<META content='pt-BR' http-equiv=Content-Language>a &amp; b<!-- c --> 1 < 2<style>d"
    rows = [
        ("HTTPS://me@Www.Shop.co.uk:80/a.b", html),
        ("//localhost", "<html data-lang=de>"),
    ]
    host = pages.host("url")
    columns = (
        host,
        pages.domain(host),
        pages.suffix(host),
        pages.declared_language("html"),
    )
    pages_df = spark.createDataFrame(rows, "url string, html string")
    actual = pages_df.select(*columns, pages.visible_text("html")).collect()
    assert [(*row[:4], row[4].split()) for row in actual] == [
        ("www.shop.co.uk", "shop.co.uk", "uk", "pt", ["a", "b", "1", "<", "2"]),
        ("localhost", "localhost", "localhost", None, []),
    ]
