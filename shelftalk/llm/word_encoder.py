"""Batch text encoding with a word-level cache, so the tokenizer processes each distinct word only once.

Two optimizations are used, each only if the tokenizer is found to support it. If whitespace only separates words, texts
are split into words. If the tokenizer also folds case and splits letters from punctuation, ``Word,`` and ``word.``
share the cache entry ``word``, and such a normalized word is passed directly to the tokenizer's model.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelftalk.llm.arrays import sizes_to_offsets, to_utf8_bytes

# Latin-1 letters, which remain letters under any normalization, and the trailing punctuation that may be split off.
_LETTERS = "".join(
    letter for letter in map(chr, [*range(128), *range(192, 256)]) if letter.isalpha()
)
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'
# A rare token used as a delimiter, so that many words can be encoded in one tokenizer call.
_SEPARATOR = "`"
_WORDS_PER_CALL = 64
_NORMALIZED_WORD_BATCH_SIZE = 2048
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class WordEncoder:
    """Encode texts as token ids without adding special tokens. The cache is cleared when it exceeds ``capacity`` words."""

    def __init__(self, tokenizer: Tokenizer, capacity: int = 500_000):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._capacity = capacity
        first_ids, second_ids, joined_ids, self._separator = self._tokenize(
            ["a", "b.", " a \t\n\v\f\r b. ", _SEPARATOR]
        )
        self._splits_at_spaces = (
            first_ids + second_ids == joined_ids and len(self._separator) == 1
        )
        self._spelling = _build_letter_mapping(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        if not self._splits_at_spaces:
            return pa.array(self._tokenize(_decode_utf8(texts)), _TOKEN_IDS_TYPE)
        if self._spelling is None:
            return _encode_by_word(texts, self._look_up)
        return _encode_by_word(
            texts, lambda words: _encode_by_word(_normalize_words(words), self._look_up)
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. The cache is stored in Arrow, which is far smaller than Python objects."""
        if len(self._words) > self._capacity:
            self._forget()
        words = words.cast(pa.string())
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        is_normalized = pc.match_substring_regex(
            words.take(misses), f"^[{_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        is_normalized &= self._spelling is not None
        for positions, tokenize_batch, batch_size in (
            (misses[is_normalized], self._segment_bare, _NORMALIZED_WORD_BATCH_SIZE),
            (misses[~is_normalized], self._segment_separated, _WORDS_PER_CALL),
        ):
            if len(positions):
                cache_indices[positions] = len(self._words) + np.arange(len(positions))
                self._learn(words.take(positions), tokenize_batch, batch_size)
        return self._ids.take(cache_indices)

    def _learn(
        self,
        words: pa.Array,
        tokenize_batch: Callable[[list[str]], tuple],
        batch_size: int,
    ) -> None:
        starts = range(0, len(words), batch_size)
        ids, counts = zip(
            *(
                tokenize_batch(_decode_utf8(words[start : start + batch_size]))
                for start in starts
            ),
            strict=True,
        )
        new_ids = pa.ListArray.from_arrays(
            sizes_to_offsets(np.concatenate(counts)), np.concatenate(ids)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, new_ids])

    def _segment_bare(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize normalized words, returning the flattened token ids and the token count per word."""
        ids, counts = [], []
        for tokens in map(
            self._tokenizer.model.tokenize,
            " ".join(words).translate(self._spelling).split(" "),
        ):
            ids += [token.id for token in tokens]
            counts.append(len(tokens))
        return np.array(ids, np.int32), np.array(counts)

    def _segment_separated(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize arbitrary words, returning the flattened token ids and the token count per word."""
        joined_ids = np.array(
            self._tokenize([f" {_SEPARATOR} ".join([*words, ""])])[0], np.int32
        )
        separator_positions = np.flatnonzero(joined_ids == self._separator[0])
        if len(separator_positions) == len(words):
            return (
                np.delete(joined_ids, separator_positions),
                np.diff(separator_positions, prepend=-1) - 1,
            )
        ids_per_word = pa.array(self._tokenize(words), _TOKEN_IDS_TYPE)
        return ids_per_word.values.to_numpy(), np.diff(ids_per_word.offsets)

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _decode_utf8(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct word once, then concatenate the token ids for each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids_per_word = encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(words.offsets), ids_per_word.values
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase alphabetic words and insert a space before their trailing punctuation. Other words are unchanged."""
    is_alphabetic = pc.match_substring_regex(
        words, f"^[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"
    )
    alphabetic = words.filter(is_alphabetic)
    parts = pc.utf8_lower(
        pc.ascii_rtrim(alphabetic, _TRAILING_PUNCTUATION)
    ), pc.utf8_ltrim(alphabetic, _LETTERS)
    return pc.replace_with_mask(
        words,
        is_alphabetic,
        pc.binary_join_element_wise(*parts, pa.scalar(" ", words.type)),
    )


def _build_letter_mapping(tokenizer: Tokenizer) -> list[str] | None:
    """Map each letter's code point to the form the model receives. Return None if normalizing words could change an id."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        normalizer is None
        or pre_tokenizer is None
        or not all(
            token.strip(_LETTERS + _TRAILING_PUNCTUATION) for token in added_tokens
        )
    ):
        return None

    def pre_tokenize(text: str) -> list[str]:
        return [
            part
            for part, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text)
            )
        ]

    mapping = [
        "".join(pre_tokenize(char)) if char in _LETTERS else char
        for char in map(chr, range(256))
    ]
    samples = [
        f"{letter}a{letter}{punctuation}"
        for letter in _LETTERS
        for punctuation in _TRAILING_PUNCTUATION
    ]
    fast_path_words = (
        " ".join(_decode_utf8(_normalize_words(pa.array(samples))))
        .translate(mapping)
        .split(" ")
    )
    return mapping if pre_tokenize(" ".join(samples)) == fast_path_words else None
