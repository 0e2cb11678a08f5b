"""Batch text encoding with the tokenizers library, cached so that each distinct word is encoded only once."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hearthroll.llm.arrays import to_python_list, unflatten_bytes, flatten_bytes
from hearthroll.llm.tasks import WordCache

TOKEN_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256


def _packed(ids: list[list[int]]) -> pa.Array:
    lists = pa.array(ids, pa.large_list(pa.uint32()))
    return unflatten_bytes(
        lists.values.to_numpy().astype(TOKEN_DTYPE),
        lists.offsets.to_numpy() * TOKEN_DTYPE.itemsize,
    )


def _preserves_plain_words(tokenizer: Tokenizer) -> bool:
    """Return whether words containing only a-z reach the tokenizer's model unchanged."""
    word = string.ascii_lowercase
    normalized = (
        tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
    )
    pieces = (
        tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        if tokenizer.pre_tokenizer
        else []
    )
    has_added_words = any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return [piece for piece, _ in pieces] == [word] and not has_added_words


class TextEncoder:
    """Encodes full texts without special tokens. ``by_word`` is only valid for tokenizers that discard whitespace."""

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        if by_word:
            # Words never contain newlines, so a newline token can delimit the words batched into one call.
            self._tokenizer.add_special_tokens(["\n"])
            use_fast_path = _preserves_plain_words(self._tokenizer)
            self._memo = WordCache(
                self._sort_out_words if use_fast_path else self._encode_words
            )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        batches = (
            to_python_list(words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.array(
            [
                token
                for batch in batches
                for token in self._ids("\n".join([*batch, ""]))
            ],
            TOKEN_DTYPE,
        )
        is_separator = ids == self._tokenizer.token_to_id("\n")
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return unflatten_bytes(
            ids[~is_separator], np.concatenate([[0], ends]) * TOKEN_DTYPE.itemsize
        )

    def _sort_out_words(self, words: pa.Array) -> pa.Array:
        """Encode words, passing a-z words directly to the model. Preprocessing them is a no-op and twice as slow."""
        is_plain = pc.match_substring_regex(words, r"\A[a-z]+\z")
        tokenize = self._tokenizer.model.tokenize
        plain_ids = _packed(
            [
                [token.id for token in tokenize(word)]
                for word in to_python_list(words.filter(is_plain))
            ]
        )
        other_ids = self._encode_words(words.filter(pc.invert(is_plain)))
        return pa.concat_arrays([other_ids, plain_ids]).take(
            pc.sort_indices(pc.sort_indices(is_plain))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._memo is None:
            packed = _packed(list(map(self._ids, to_python_list(texts))))
            bounds = slice(None)
        else:
            words = pc.ascii_split_whitespace(texts)
            dict_array = words.flatten().dictionary_encode()
            packed = self._memo(dict_array.dictionary).take(dict_array.indices)
            bounds = words.offsets.to_numpy()
        data, offsets = flatten_bytes(packed)
        return data.view(TOKEN_DTYPE), offsets[bounds] // TOKEN_DTYPE.itemsize
