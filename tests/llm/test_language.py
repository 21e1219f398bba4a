"""All pages and URLs in this module are synthetic test data."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import sorted_rows
from tests.llm.corpora import create_df, with_conflicting_columns
from touchline.llm.language import TextModel, identify_languages
from touchline.llm.queries import page_languages, table

PAGES_SCHEMA = "page_id long, url string, html string"
LABELLED_SCHEMA = "lang string, text string"
ENGLISH = "the weather is nice and we think that they should walk through the woods"
FRENCH = "le temps est beau et nous pensons qu'ils devraient se promener à la forêt"
GERMAN = "das Wetter ist schön und wir finden dass sie durch den Wald gehen sollten"
ITALIAN = "oggi il tempo è bello e pensiamo che dovrebbero fare una passeggiata nel bosco con gli amici"
JAPANESE = "今日は天気が良いので、森の中を散歩したほうがいいと思います。"
RUSSIAN = "сегодня хорошая погода, и мы думаем, что им стоит погулять в лесу"


@pytest.fixture(scope="module")
def model(spark) -> TextModel:
    docs = [
        ("en", ENGLISH),
        ("FR-ca", FRENCH),
        ("de", GERMAN),
        (None, "x"),
        ("unknown", "x"),
        ("it", None),
    ]
    return TextModel.fit(
        with_conflicting_columns(create_df(spark, docs, LABELLED_SCHEMA))
    )


def test_accuracy_on_held_out_documents_and_sample_pages(spark, samples):
    data_dir = str(samples / "sf0.01")
    docs_df = table(spark, data_dir, "documents")
    held_out_df = docs_df.filter("doc_id % 3 = 0").selectExpr(
        "lang AS page_id", "string(NULL) AS url", "text AS html"
    )
    result_df = identify_languages(
        held_out_df, TextModel.fit(docs_df.filter("doc_id % 3 != 0"))
    )
    assert result_df.agg(F.avg(F.expr("int(lang = page_id)"))).first()[0] > 0.97
    assert (
        page_languages(spark, data_dir)
        .agg(F.avg(F.expr("int(lang = declared_lang)")))
        .first()[0]
        > 0.9
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    hosts = [
        ("a.one.test", "fr", FRENCH, 20),
        ("b.one.test", "de", GERMAN, 10),
        ("two.test", "en", ENGLISH, 40),
    ]
    crawl = [
        (None, f"http://{host}/", f"<html lang={code}>{text}")
        for host, code, text, n in hosts
        for _ in range(n)
    ]
    cases = [
        ("http://b.one.test/", "123", "de"),
        ("https://user@NEW.one.test:80/", None, "fr"),
        ("http://new.test/", "", "en"),
        ("http://new.example.de/", "", "de"),
        (None, "<HTML class=x LANG='de-AT'>", "de"),
        (None, '<meta content="fr" http-equiv="Content-Language">', "fr"),
        (
            "http://a.one.test/",
            f"<html lang=fr><script>{FRENCH * 9}</script><!-- {FRENCH} --><p>{GERMAN}",
            "de",
        ),
        (None, "sch&ouml;n sch&#246;n", "de"),
        (None, ENGLISH * 40_000, "en"),
        (None, None, "und"),
    ]
    pages_df = create_df(
        spark,
        crawl + [(i, url, html) for i, (url, html, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    actual = sorted_rows(
        identify_languages(with_conflicting_columns(pages_df), model),
        "page_id",
        "lang",
        "confidence",
    )
    assert model.languages == ("de", "en", "fr") and len(actual) == len(crawl) + len(
        cases
    )
    assert [lang for _, lang, _ in actual[: len(cases)]] == [lang for *_, lang in cases]
    assert all(0 <= confidence <= 1 for *_, confidence in actual)


def test_page_is_excluded_from_its_own_prior_and_ties_resolve_to_first_language(
    spark, model
):
    result_df = identify_languages(
        create_df(spark, [(1, "http://a.test/", None)], PAGES_SCHEMA), model
    )
    assert sorted_rows(result_df, "lang", "confidence") == [
        ("de", pytest.approx(1 / 4))
    ]
    single_page_dfs = [
        create_df(spark, [(1, url, "we")], PAGES_SCHEMA) for url in ("//a.test", None)
    ]
    with_host, without_host = (
        identify_languages(page_df, model).first().confidence
        for page_df in single_page_dfs
    )
    assert with_host == pytest.approx(without_host) and with_host < 0.99


def test_unseen_languages_use_page_metadata_or_are_undetermined(spark, samples):
    data_dir = str(samples / "sf0.01")
    cases = [
        ("http://a.example.jp/", f"<html lang=ja>{JAPANESE}", "ja", 0.96),
        ("http://a.example.ru/", RUSSIAN, "ru", 0.8),
        ("http://a.example.ru/", f"<html lang=it>{ITALIAN}", "it", 0.8),
        ("http://b.test/", ITALIAN, "und", 1),
        ("http://a.example.de/", f"<html lang=en>{JAPANESE}", "und", 1),
    ]
    cases_df = create_df(
        spark,
        [(i - 9, url, html) for i, (url, html, *_) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    result_df = identify_languages(
        table(spark, data_dir, "pages").union(cases_df),
        TextModel.fit(table(spark, data_dir, "documents")),
    )
    assert [
        row[1:]
        for row in sorted_rows(
            result_df.filter("page_id < 0"), "page_id", "lang", "confidence"
        )
    ] == [(lang, pytest.approx(confidence, abs=0.01)) for *_, lang, confidence in cases]


def reference_trigram_counts(text: str) -> Counter:
    padded = [
        b" " + word + b" "
        for word in re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
    ]
    trigrams = (word[i : i + 3] for word in padded for i in range(len(word) - 2))
    return Counter(
        int.from_bytes(trigram) * 0x9E3779B1 % 2**32 >> 16 for trigram in trigrams
    )


def plain_vote(text: str) -> np.ndarray:
    train_counts = [
        reference_trigram_counts(train_text) for train_text in (GERMAN, ENGLISH, FRENCH)
    ]
    likelihoods = np.ones(4)
    for bucket in reference_trigram_counts(text).elements():
        probs = np.array([counts[bucket] / counts.total() for counts in train_counts])
        background_prob = probs.mean() / 2 + 2**-17
        likelihoods *= np.append(
            0.99 * probs + 0.01 * background_prob, background_prob
        ) ** (1 / 3)
    return likelihoods / likelihoods.sum() * bool(text)


def test_posteriors_match_reference_implementation(spark, model):
    rng = random.Random(5)
    languages = ["de", "en", "fr", "und"]
    texts = ["", "", "we", "le", "sie", "the forêt", "森", "bosco"]
    crawl = [
        (
            (rng.choice("ab"), rng.choice("xy"), rng.choice(["de", "jp", "test"])),
            rng.choice(["", "en", "fr", "ja"]),
        )
        for _ in range(120)
    ]
    page_texts = [rng.choice(texts) for _ in crawl]
    votes = list(map(plain_vote, page_texts))

    def estimate_prior(page_id: int, key_fn, parent_prior: np.ndarray) -> np.ndarray:
        group_votes = [
            vote
            for other_id, vote in enumerate(votes)
            if other_id != page_id
            and key_fn(*crawl[other_id]) == key_fn(*crawl[page_id])
        ]
        return (sum(group_votes) + 5 * parent_prior) / (np.sum(group_votes) + 5)

    expected = []
    for page_id, (host, declared_lang) in enumerate(crawl):
        global_prior, tld_lang = estimate_prior(
            page_id, lambda *_: 0, np.full(4, 0.25)
        ), {"de": "de", "jp": "ja"}.get(host[2])
        host_prior, declared_prior = (
            (
                0.2 * global_prior
                + 0.8 * np.eye(4)[languages.index(code) if code in languages else 3]
                if code
                else global_prior
            )
            for code in (tld_lang, declared_lang)
        )
        for n_labels in (1, 2, 3):
            host_prior = estimate_prior(
                page_id, lambda host, _: host[-n_labels:], host_prior
            )
        declared_prior = (
            estimate_prior(page_id, lambda _, code: code, declared_prior)
            if declared_lang
            else global_prior
        )
        posterior = (
            host_prior
            * declared_prior
            / global_prior
            * (votes[page_id] if page_texts[page_id] else 1)
        )
        n_ja_signals = [declared_lang, tld_lang].count("ja") * (posterior.argmax() == 3)
        confidence = posterior.max() / posterior.sum() * [1, 0.8, 0.96][n_ja_signals]
        expected.append(
            (
                page_id,
                "ja" if n_ja_signals else languages[posterior.argmax()],
                pytest.approx(confidence, abs=1e-5),
            )
        )

    pages = [
        (i, f"//{'.'.join(host)}/", f"<html lang='{code}'>{page_texts[i]}")
        for i, (host, code) in enumerate(crawl)
    ]
    actual = identify_languages(create_df(spark, pages, PAGES_SCHEMA), model).toArrow()
    assert sorted_rows(actual, "page_id", "lang", "confidence") == expected
    assert any(
        lang != text_lang and text_lang in model.languages
        for lang, text_lang in sorted_rows(actual, "lang", "text_lang")
    )


def test_empty_tables(spark, model):
    assert (
        sorted_rows(identify_languages(create_df(spark, [], PAGES_SCHEMA), model)) == []
    )
    result_df = identify_languages(
        create_df(spark, [(1, None, ENGLISH)], PAGES_SCHEMA),
        TextModel.fit(create_df(spark, [], LABELLED_SCHEMA)),
    )
    assert sorted_rows(result_df, "lang", "confidence") == [("und", 0.0)]
