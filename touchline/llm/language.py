"""Identify the language of web pages by combining text, declared language and URL evidence with Bayes' rule.

    P(language | page) ~ P(text | language) * P(declared | language) * P(language | suffix, site, host)

The text model is trained on labelled documents. The other two factors, the reliability of a declared language and each
host's language distribution, are estimated by aggregating text predictions over the input pages. Estimates are smoothed
hierarchically: host towards site, site towards domain suffix, and suffix towards the whole crawl. They are computed
leave-one-out, so no page contributes to its own prior.

An extra *other* class covers languages outside the training set. Its text model is an equal mixture of the average
trained model and a uniform distribution, so it wins when much of a text is unlikely under every trained language. Only
a declaration or a domain suffix can resolve it to a language code.
"""

import html
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import split_at_whitespace, split_text_batches, to_utf8_bytes
from touchline.llm.staging import stage
from touchline.operators.skew import skew_join

UNDETERMINED_LANGUAGE = "und"

# National top-level domains, grouped by primary language.
SUFFIX_LANGUAGES = {
    "de": "at de",
    "en": "au gov ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

# Prior probability that a domain suffix or declaration gives the correct language, before updating on the pages.
INITIAL_TRUST = 0.8

# Assumed fraction of an unknown language's trigrams that are distributed like those of the trained languages.
MIN_KNOWN_TRIGRAM_SHARE = 0.5

# Byte trigrams are hashed into 2**16 buckets. With two-letter codes, this caps the model size at 677 * 256 KB.
_HASH_BUCKET_BITS = 16

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()
_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)|[a-z/!?][^>]*+>?)"
)
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?+(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_SITE_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.\d][^.]*))$"
_SUFFIX_PATTERN = r"\.([^.\d][^.]*)$"


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes over byte trigrams: log probabilities per hash bucket, with a column per language plus one for *other*."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, smoothing: float = 0.01) -> "TextModel":
        """Fit on the trigram counts of all rows whose ``lang`` is a two-letter code, with an optional region.

        Each language is interpolated with the *other* model at weight ``smoothing``, so a foreign quote cannot rule a
        language out. Null and empty texts contribute nothing, and duplicate rows are counted each time. Empty input
        yields a model with no languages.
        """
        lang_code = F.regexp_extract(F.lower("lang"), r"^([a-z]{2})(?:[-_]|$)", 1)
        labelled = docs.select(lang_code.alias("lang"), "text").filter("lang != ''")
        partial_counts = labelled.mapInArrow(
            _count_trigram_buckets, "lang string, cell long, n long"
        )
        counts = (
            partial_counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
        )
        languages, lang_indices = np.unique(
            counts["lang"].to_numpy(), return_inverse=True
        )
        probs = np.zeros((2**_HASH_BUCKET_BITS, len(languages)))
        probs[counts["cell"].to_numpy(), lang_indices] = counts["n"].to_numpy()
        probs /= probs.sum(axis=0)
        mean_probs = probs.sum(axis=1, keepdims=True) / max(1, len(languages))
        other_probs = MIN_KNOWN_TRIGRAM_SHARE * mean_probs + (
            1 - MIN_KNOWN_TRIGRAM_SHARE
        ) / len(probs)
        smoothed_probs = np.hstack(
            [(1 - smoothing) * probs + smoothing * other_probs, other_probs]
        )
        return cls(tuple(languages), np.log(smoothed_probs).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: TextModel, prior_pages: float = 5.0
) -> DataFrame:
    """Predict ``lang`` and its probability, ``confidence``, for each row of ``page_id``, ``url`` and ``html``.

    Also returns ``text_lang`` (the text-only prediction), ``declared_lang`` and ``host``. Each estimate is smoothed
    towards the next broader level with a pseudo-count of ``prior_pages``.

    A page classified as none of the model's languages falls back to its declared code, then to its suffix's code,
    skipping codes the model knows; the confidence is discounted for the chance that the code is wrong. If neither
    applies, the language is ``und``.

    Missing evidence is ignored: a page without text is classified from the remaining signals, and a page without a
    parsable URL uses the crawl-wide prior. A page with no evidence is ``und`` with confidence 0, as is every page if
    the model has no languages. Ties are broken alphabetically. Texts are never truncated. Every row is counted and
    returned, including those with null or duplicate ids. Other columns are ignored, and empty input yields no rows.
    """
    evidence = _extract_page_evidence(pages, model)
    metadata_exprs = [
        "nullif(declared, '') AS declared_lang",
        "nullif(host, '') AS host",
    ]
    if not model.languages:
        return evidence.selectExpr(
            "page_id",
            f"'{UNDETERMINED_LANGUAGE}' AS lang",
            "0D AS confidence",
            "string(NULL) AS text_lang",
            *metadata_exprs,
        )
    n_classes = len(model.languages) + 1
    model_langs_sql = ", ".join(map(repr, model.languages))
    languages_sql = f"array({model_langs_sql}, '{UNDETERMINED_LANGUAGE}')"

    def smoothed_distribution_sql(votes: str, prior: str) -> str:
        """Build SQL for a group's leave-one-out language distribution, smoothed towards ``prior``."""
        leave_one_out_votes = (
            f"zip_with({votes}, vote, (total, own) -> greatest(total - own, 0D))"
        )
        return _normalize_weights_sql(
            f"zip_with({leave_one_out_votes}, {prior}, (votes, share) -> votes + {prior_pages}D * share)"
        )

    def hint_prior_sql(code: str) -> str:
        trust = f"if({code} != '', {INITIAL_TRUST}D, 0D)"
        hinted_lang = (
            f"if({code} IN ({model_langs_sql}), {code}, '{UNDETERMINED_LANGUAGE}')"
        )
        return f"zip_with({languages_sql}, crawl, (name, share) -> if(name = {hinted_lang}, {trust}, 0D) + (1 - {trust}) * share)"

    def argmax_language_sql(probs: str) -> str:
        return f"element_at({languages_sql}, int(array_position({probs}, array_max({probs}))))"

    suffix_map_entries = [
        f"'{suffix}', '{code}'"
        for code, suffixes in SUFFIX_LANGUAGES.items()
        for suffix in suffixes.split()
    ]
    column_exprs = {
        "crawl": smoothed_distribution_sql(
            "crawl_votes", f"array_repeat({1 / n_classes}D, {n_classes})"
        ),
        "suffix_lang": f"try_element_at(map({', '.join(suffix_map_entries)}), suffix)",
        "by_suffix": smoothed_distribution_sql(
            "suffix_votes", hint_prior_sql("suffix_lang")
        ),
        "by_site": smoothed_distribution_sql("site_votes", "by_suffix"),
        "by_host": f"if(host = '', crawl, {smoothed_distribution_sql('host_votes', 'by_site')})",
        "by_declared": f"if(declared = '', crawl, {smoothed_distribution_sql('declared_votes', hint_prior_sql('declared'))})",
        # P(declared | language) is proportional to P(language | declared) / P(language).
        "unread": "zip_with(by_host, zip_with(by_declared, crawl, (a, b) -> a / b), (a, b) -> a * b)",
        "posterior": _normalize_weights_sql(
            "zip_with(unread, vote, (a, b) -> if(has_text, a * b, a))"
        ),
        "likeliest": argmax_language_sql("posterior"),
        "other_names": f"""filter(array(declared, suffix_lang),
            code -> likeliest = '{UNDETERMINED_LANGUAGE}' AND code NOT IN ('', {model_langs_sql}))""",
        "witnesses": "size(filter(other_names, code -> code = other_names[0]))",
        "rightly_named": f"if(witnesses = 0, 1D, 1 - pow(1 - {INITIAL_TRUST}D, witnesses))",
    }
    scored = _with_group_votes(stage(evidence), n_classes)
    for name, sql in column_exprs.items():
        scored = scored.withColumn(name, F.expr(sql))
    has_evidence = "(has_text OR declared != '' OR host != '')"
    return scored.selectExpr(
        "page_id",
        f"if({has_evidence}, coalesce(get(other_names, 0), likeliest), '{UNDETERMINED_LANGUAGE}') AS lang",
        f"if({has_evidence}, array_max(posterior) * rightly_named, 0D) AS confidence",
        f"if(has_text, {argmax_language_sql('vote')}, NULL) AS text_lang",
        *metadata_exprs,
    )


def _normalize_weights_sql(weights: str) -> str:
    normalized_sql = "aggregate(parts, 0D, (whole, part) -> whole + part, whole -> transform(parts, part -> part / whole))"
    return f"transform(array({weights}), parts -> {normalized_sql})[0]"


def _with_group_votes(evidence: DataFrame, n_languages: int) -> DataFrame:
    """Add the vote totals for each page's host, site, suffix and declared language, and for the whole crawl."""

    def sum_votes(
        df: DataFrame, input_col: str, output_col: str, *keys: str
    ) -> DataFrame:
        sums = ", ".join(
            f"coalesce(sum({input_col}[{i}]), 0D)" for i in range(n_languages)
        )
        return df.groupBy(*keys).agg(F.expr(f"array({sums})").alias(output_col))

    host_votes = stage(
        sum_votes(evidence, "vote", "host_votes", "suffix", "site", "host")
    )
    crawl_votes = sum_votes(host_votes, "host_votes", "votes").first().votes
    group_votes = skew_join(
        host_votes, sum_votes(host_votes, "host_votes", "site_votes", "site"), ["site"]
    )
    group_votes = skew_join(
        group_votes,
        sum_votes(host_votes, "host_votes", "suffix_votes", "suffix"),
        ["suffix"],
    ).drop("site", "suffix")
    # Small enough to broadcast: at most one row per two-letter code.
    declared_votes = F.broadcast(
        sum_votes(evidence, "vote", "declared_votes", "declared")
    )
    return (
        skew_join(evidence, group_votes, ["host"])
        .join(declared_votes, "declared")
        .withColumn("crawl_votes", F.lit(crawl_votes))
    )


def _extract_page_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract per-page features. ``vote`` holds the text likelihoods normalized to sum to 1, or zeros if there is no text."""
    log_probs_broadcast = pages.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    @F.arrow_udf("array<double>")
    def compute_text_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_text_vote(text, log_probs_broadcast.value)
                for text in to_utf8_bytes(texts)
            ],
            pa.list_(pa.float64()),
        )

    declarations = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    ]
    return pages.select(
        "page_id",
        F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), _HOST_PATTERN, 1).alias(
            "host"
        ),
        F.lower(F.coalesce(*declarations, F.lit(""))).alias("declared"),
        compute_text_votes(F.regexp_replace("html", _MARKUP_PATTERN, " ")).alias(
            "vote"
        ),
    ).withColumns(
        {
            "site": F.coalesce(
                F.nullif(F.regexp_extract("host", _SITE_PATTERN, 1), F.lit("")), "host"
            ),
            "suffix": F.regexp_extract("host", _SUFFIX_PATTERN, 1),
            "has_text": F.array_max("vote") > 0,
        }
    )


def _hash_trigrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all trigrams whose middle byte is a letter. Non-letters are treated as spaces."""
    for chunk in split_at_whitespace(text.translate(_NORMALIZATION_TABLE)):
        data = np.frombuffer(b" " + chunk + b" ", np.uint8).astype(np.uint32)
        trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[
            data[1:-1] != ord(" ")
        ]
        yield trigrams * np.uint32(0x9E3779B1) >> (32 - _HASH_BUCKET_BITS)


def _count_trigram_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = {}
    for batch in split_text_batches(batches):
        texts_by_language = {}
        for language, text in zip(
            batch["lang"].to_pylist(), to_utf8_bytes(batch["text"])
        ):
            texts_by_language.setdefault(language, []).append(text)
        for language, texts in texts_by_language.items():
            for buckets in _hash_trigrams(b" ".join(texts)):
                counts[language] = counts.get(language, 0) + np.bincount(
                    buckets, minlength=2**_HASH_BUCKET_BITS
                )
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "cell": buckets,
                "n": bucket_counts[buckets],
            }
        )


def _compute_text_vote(text: bytes, log_probabilities: np.ndarray) -> np.ndarray:
    if b"&" in text:
        text = html.unescape(text.decode(errors="replace")).encode(errors="replace")
    # Each byte appears in three trigrams, so divide by 3 to avoid triple-counting its evidence.
    scores = (
        sum(
            log_probabilities.take(buckets, axis=0).sum(axis=0, dtype=float)
            for buckets in _hash_trigrams(text)
        )
        / 3
    )
    if not scores.any():
        return scores
    likelihoods = np.exp(scores - scores.max())
    return likelihoods / likelihoods.sum()
