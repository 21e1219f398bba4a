"""Dense text features for toxicity prediction. All features are computed over the full text."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import (
    run_start_mask,
    chunk_texts_by_bytes,
    split_text_batches,
    to_utf8_bytes,
)

# Generic English seed lists. Corpus-specific abusive terms, in any language, are learned from labels.
INSULTS = (
    "asshole bastard bitch coward creep cretin dumb dumbass fool freak idiot idiots imbecile jerk liar loser losers "
    "moron morons stupid ugly useless"
).split()
PROFANITY = "arse ass bullshit crap damn dick fuck fucked fucker fucking piss prick shit shitty wanker".split()
THREATS = "behead choke destroy hang hurt kill murder punch shoot slaughter stab strangle torture".split()

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself u ur tu toi ton tes vous votre du dich dir dein deine euch tú usted ustedes vosotros"
).split()

# Characters substituted for letters to evade word filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# A lexicon entry is a word, or a stem of one of these lengths followed by ``*``.
STEM_LENGTHS = (4, 5, 6, 7)

# An abusive word counts as addressed to someone if it is within this many words of a second-person pronoun.
MAX_PRONOUN_DISTANCE = 3

FEATURE_NAMES = (
    "words",
    "insult_density",
    "profanity_density",
    "threat_density",
    "decisive_density",
    "suggestive_density",
    "abusive_density",
    "abusive_words",
    "distinct_abusive_words",
    "second_person_density",
    "second_person_proximity",
    "addressed_density",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_abuse_density",
)

# Punctuation that always separates words. Other symbols may be part of an obfuscated word.
_SEPARATORS = b",;:?\"'`()[]{}<>/\\|="
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class Lexicon:
    """Learned entries: all that correlate with toxicity (``suggestive``) and a few that cover the toxic examples (``decisive``)."""

    decisive: Sequence[str] = ()
    suggestive: Sequence[str] = ()


def extract_features(text: Column, lexicon: Lexicon) -> Column:
    """Return the text's feature vector in ``FEATURE_NAMES`` order. Null or empty texts produce all zeros."""

    @F.arrow_udf("array<double>")
    def toxicity_features(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [
                _compute_feature_matrix(to_utf8_bytes(texts[bounds]), lexicon)
                for bounds in chunk_texts_by_bytes(texts)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURE_NAMES),
            values.ravel(),
        )

    # Mark as nondeterministic so the optimizer does not inline the UDF into every tree split when filtering on the score.
    return toxicity_features.asNondeterministic()(text)


def explode_candidate_entries(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per distinct candidate lexicon ``entry`` (word or stem), keeping the other columns."""

    def extract_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            vocabulary, word_ids, row_ids = _split(to_utf8_bytes(batch["text"]))
            entries = _words_and_stems(_deobfuscate(vocabulary)[0]).dictionary_encode()
            entry_ids = (
                entries.indices.fill_null(-1)
                .to_numpy()
                .reshape(len(STEM_LENGTHS) + 1, -1)[:, word_ids]
            )
            packed_pairs = _deduplicate_sorted(
                ((row_ids << 32) + entry_ids)[entry_ids >= 0]
            )
            other_columns = batch.drop_columns("text").take(packed_pairs >> 32)
            yield other_columns.append_column(
                "entry", entries.dictionary.take(packed_pairs & 0xFFFFFFFF)
            )

    return df.mapInArrow(
        extract_entries, df.withColumn("entry", F.col("text")).drop("text").schema
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _split(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words. Return the vocabulary and, for each occurrence in order, its vocabulary and text indices."""
    word_lists = pc.ascii_split_whitespace(
        pa.array(
            [
                text.translate(_SEPARATORS_TO_SPACES).decode(errors="replace")
                for text in texts
            ]
        )
    )
    is_word = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().filter(is_word).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def _deobfuscate(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the normalized lowercase words and a mask of those that were obfuscated (``f00l``, ``f.o.o.l``, ``fffool``)."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), ".!-_*#%&+~^«»“”„‘’¡¿…")
    has_non_alpha = pc.invert(pc.utf8_is_alpha(trimmed))
    decoded = non_alpha_words = trimmed.filter(has_non_alpha)
    for symbol, letter in LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    decoded = pc.replace_substring_regex(decoded, r"[^\pL\pM]", "")
    normalized = pc.replace_with_mask(
        trimmed,
        has_non_alpha,
        pc.if_else(
            pc.match_substring_regex(non_alpha_words, r"\pL"), decoded, non_alpha_words
        ),
    )

    is_elongated = pc.match_substring_regex(
        normalized, "|".join(3 * letter for letter in ascii_lowercase)
    )
    collapsed = normalized.filter(is_elongated)
    for letter in ascii_lowercase:
        collapsed = pc.replace_substring_regex(collapsed, f"{letter}{{3,}}", letter)
    normalized = pc.replace_with_mask(normalized, is_elongated, collapsed)
    return normalized, _to_numpy_mask(pc.not_equal(normalized, trimmed))


def _words_and_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length, with nulls where a word is too short."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, size), "*", "")
        for size in STEM_LENGTHS
    ]
    entry_groups = zip((1, *STEM_LENGTHS), [words, *stems])
    return pa.concat_arrays(
        [
            pc.if_else(pc.greater_equal(lengths, size), entries, None)
            for size, entries in entry_groups
        ]
    )


def _compute_feature_matrix(texts: list[bytes], lexicon: Lexicon) -> np.ndarray:
    vocabulary, word_ids, row_ids = _split(texts)
    normalized, is_obfuscated = _deobfuscate(vocabulary)
    entries = _words_and_stems(normalized)

    def match_terms(
        terms: Sequence[str], candidates: pa.Array = normalized
    ) -> np.ndarray:
        is_match = _to_numpy_mask(pc.is_in(candidates, pa.array(terms, pa.string())))
        return is_match.reshape(-1, max(1, len(normalized))).any(axis=0)[word_ids]

    def count_per_text(selection: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids[selection], minlength=len(texts))

    def compute_byte_fraction(chars: str) -> list[float]:
        return [
            1 - len(text.translate(None, chars.encode())) / len(text) if text else 0.0
            for text in texts
        ]

    lexicon_masks = [
        match_terms(INSULTS),
        match_terms(PROFANITY),
        match_terms(THREATS),
        match_terms(lexicon.decisive, entries),
    ]
    abusive_idx = np.flatnonzero(np.any(lexicon_masks, axis=0))
    pronoun_idx = np.flatnonzero(match_terms(SECOND_PERSON_PRONOUNS))
    distance = _distance_to_nearest(abusive_idx, pronoun_idx, row_ids)
    proximity = np.zeros(len(texts))
    np.maximum.at(proximity, row_ids[abusive_idx], 1 / np.maximum(distance, 1))

    n_words = np.bincount(row_ids, minlength=len(texts))
    inv_n_words = 1 / np.maximum(n_words, 1)
    columns = [
        n_words,
        *[
            count_per_text(hits) * inv_n_words
            for hits in (
                *lexicon_masks,
                match_terms(lexicon.suggestive, entries),
                abusive_idx,
            )
        ],
        count_per_text(abusive_idx),
        np.bincount(
            _deduplicate_sorted((row_ids[abusive_idx] << 32) + word_ids[abusive_idx])
            >> 32,
            minlength=len(texts),
        ),
        count_per_text(pronoun_idx) * inv_n_words,
        proximity,
        count_per_text(abusive_idx[distance <= MAX_PRONOUN_DISTANCE]) * inv_n_words,
        compute_byte_fraction(ascii_uppercase),
        count_per_text(
            _to_numpy_mask(
                pc.and_(
                    pc.utf8_is_upper(vocabulary),
                    pc.greater(pc.utf8_length(normalized), 1),
                )
            )[word_ids]
        )
        * inv_n_words,
        compute_byte_fraction(punctuation),
        compute_byte_fraction("!?"),
        count_per_text(is_obfuscated[word_ids]) * inv_n_words,
        count_per_text(abusive_idx[is_obfuscated[word_ids[abusive_idx]]]) * inv_n_words,
    ]
    return np.stack(columns, axis=1, dtype=float)


def _distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text, or infinity if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    next_idx = np.searchsorted(targets, positions)
    neighbours = targets[np.clip([next_idx - 1, next_idx], 0, len(targets) - 1)]
    return np.where(
        row_ids[neighbours] == row_ids[positions],
        np.abs(neighbours - positions),
        np.inf,
    ).min(axis=0)
