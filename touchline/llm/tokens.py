"""Texts to token ids, with a tokenizer file of the ``tokenizers`` library."""

import os
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from touchline.llm.batches import offsets

# Ids are handed on as bytes, in the layout that training code maps into memory.
ID_TYPE = np.dtype("<u4")

# Bytes of text to encode at a time. The more there is, the smaller the share of its words that are distinct.
ENCODE_BYTES = 32 * 2**20

_WORDS_PER_CALL = 100
_CLOSING_PUNCTUATION = ".,;:!?"

# No Unicode normalisation merges two Latin letters, so a tokenizer spells each the same way in any word.
_LATIN_LETTERS = [chr(code) for code in range(0x250) if chr(code).isalpha()]

# Cases in which a tokenizer may look beyond a word: spacing, case, punctuation, digits and combining marks.
_PROBE_TEXT = "  It's the Tokenizer's  turn,\tisn't it?!\n\nYes... 3.14, e\u0301té \u0301x ΟΔΟΣ a\u00a0b. (end); 日本語."


def build_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """A function from texts to the bytes of their ids, without special tokens, for the JSON of a tokenizer.

    A tokenizer that marks word ends and drops white space gives a word the same ids wherever it stands. Each distinct
    word is then encoded once, which is several times faster. Any other tokenizer gets whole texts.
    """
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    whole = partial(_encode_full_texts, tokenizer)
    probe = pa.array([_PROBE_TEXT])
    if not (
        getattr(tokenizer.model, "end_of_word_suffix", None)
        and tokenizer.normalizer
        and tokenizer.pre_tokenizer
    ):
        return whole
    by_word = _WordEncoder(tokenizer)
    return by_word if by_word(probe) == whole(probe) else whole


def _encode_to_ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encoded = [
        np.array(_encode_to_ids(tokenizer, text), ID_TYPE).tobytes()
        for text in texts.to_pylist()
    ]
    return pa.array(encoded, pa.large_binary())


def _concat_segments(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The concatenation of the binary ``parts`` between each two bounds."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(bounds, parts), pa.scalar(b"", parts.type)
    )


def _encode_deduplicated(
    encode: Callable[[pa.Array], pa.Array], words: pa.Array
) -> pa.Array:
    numbered = words.dictionary_encode()
    return encode(numbered.dictionary).take(numbered.indices)


class _WordEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.spelling = tokenizer, {}
        for letter in _LATIN_LETTERS:
            split = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(f"a{letter}a")
            )
            if len(split) == 1:
                self.spelling[ord(letter)] = split[0][0][1:-1]
        # Words of those letters need neither normalising nor splitting, which take half of the time.
        self.model_only = Tokenizer(tokenizer.model)
        self.model_only.pre_tokenizer = WhitespaceSplit()
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [number for token, number in vocabulary.items() if token.endswith(suffix)]
        ] = True

    def __call__(self, texts: pa.Array) -> pa.Array:
        split = pc.ascii_split_whitespace(texts)
        return _concat_segments(
            _encode_deduplicated(self._encode_words, split.flatten()),
            offsets(pc.list_value_length(split).to_numpy()),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """A word is plain letters and closing punctuation, which are encoded apart, or else is left as it is."""
        pattern = f"^(?P<letters>[{''.join(map(chr, self.spelling))}]+)(?P<marks>[{_CLOSING_PUNCTUATION}]*)$"
        letters, marks = pc.extract_regex(words, pattern).flatten()
        first = _encode_deduplicated(self._encode_letters, letters).fill_null(b"")
        rest = _encode_deduplicated(
            partial(_encode_full_texts, self.tokenizer), pc.coalesce(marks, words)
        )
        return pc.binary_join_element_wise(first, rest, pa.scalar(b"", rest.type))

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        spelled = (
            " ".join(words.to_numpy(zero_copy_only=False))
            .translate(self.spelling)
            .split()
        )
        return _encode_deduplicated(
            self._encode_spelled, pa.array(spelled, pa.string())
        )

    def _encode_spelled(self, words: pa.Array) -> pa.Array:
        words = words.to_numpy(zero_copy_only=False)
        lines = (
            " ".join(words[at : at + _WORDS_PER_CALL])
            for at in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(
                _encode_to_ids(self.model_only, line) for line in lines
            ),
            ID_TYPE,
        )
        bounds = (
            np.append(0, np.flatnonzero(self.ends_word[ids]) + 1) * ID_TYPE.itemsize
        )
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(words),
            [None, pa.py_buffer(bounds), pa.py_buffer(ids)],
        )
