"""Text tokenization using a Hugging Face ``tokenizers`` definition file."""

import os
import string
import zlib
from array import array
from collections.abc import Callable
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from courselake.llm.batches import binary_to_numpy, list_column, numbers

_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 48
_TEXTS_PER_CALL = 256
_WHITESPACE_PROBE = "It's  a\ttest,\n of 12\r\nspaces \x0b é \x0c ! ! New York "
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


def tokenizer_file(name: str) -> str:
    """Return the path of a tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes each text as ``tokenizers`` does without adding special tokens, then adds ``end_id``.

    The tokenizer definition is broadcast, so executors do not need access to the file. If the
    tokenizer ignores whitespace, each worker encodes word by word and caches the token ids.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load(definition)
        encoded_text, *encoded_words = _encode(
            tokenizer, [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._by_words = encoded_text == b"".join(encoded_words) and all(
            len(t.split()) == 1 for t in added_tokens
        )
        self._end_id = end_id
        self._per_worker = spark.sparkContext.broadcast({"definition": definition})
        self.largest_id = max(chain(tokenizer.get_vocab().values(), [end_id]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        state = self._per_worker.value
        if "encode" not in state:
            # Disable tokenizer parallelism because Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = _load(state["definition"])
            state["encode"] = (
                _WordEncoder(tokenizer)
                if self._by_words
                else partial(_whole, tokenizer)
            )
        data, offsets = state["encode"](texts)
        token_ids = data.view(np.uint32)
        offsets = offsets // 4
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


def id_columns(token_ids: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Build the ``ids`` list column and ``ids_crc32``, each list's CRC32 as little-endian int32."""
    token_ids = token_ids.astype("<i4")
    checksums = [
        zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets.tolist())
    ]
    return {
        "ids_crc32": pa.array(checksums, pa.int64()),
        "ids": list_column(token_ids, offsets),
    }


def _load(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    """Encode each text as packed 32-bit ids, in batches because ``Encoding`` objects are large."""
    return [
        array("I", encoding.ids).tobytes()
        for start in range(0, len(texts), _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        )
    ]


def _whole(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return binary_to_numpy(pa.array(_encode(tokenizer, texts.to_pylist()), pa.binary()))


class _WordEncoder:
    """Encodes texts word by word with caching, for tokenizers that ignore whitespace.

    Most words are Latin letters with optional trailing punctuation. The tokenizer is probed once
    for how it normalizes each letter and which punctuation it splits from a word. The letters of
    such words are then passed directly to the model, so ``Word,`` and ``word.`` share a cache entry
    if the tokenizer is uncased. Other words and the punctuation use the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        def pre_tokenize(text: str) -> list[str]:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            pre_tokenizer = tokenizer.pre_tokenizer
            return (
                [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else []
            )

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._spellings = {
            ord(letter): normalized[0]
            for letter in _LATIN_LETTERS
            if not any(token[0].isalpha() for token in added_tokens)
            and len(normalized := pre_tokenize(letter)) == 1
            and pre_tokenize(f"{letter}a{letter}a{letter}")
            == ["a".join(normalized * 3)]
        }
        self._letters = "".join(map(chr, self._spellings))
        self._ignores_case = all(
            self._spellings.get(ord(letter)) == letter.lower()
            for letter in string.ascii_letters
        )
        self._closers = "".join(
            char
            for char in string.punctuation
            if pre_tokenize(f"a{char}") == ["a", char]
        )
        self._model = Tokenizer(tokenizer.model)
        self._tokenizer = tokenizer
        self._known_stems, self._known_others = {}, {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        stems = pc.ascii_rtrim(words.dictionary, self._closers)
        suffixes = pc.utf8_ltrim(words.dictionary, self._letters)
        use_fast_path = pc.equal(pc.ascii_rtrim(suffixes, self._closers), "")
        stems = pc.if_else(
            use_fast_path, pc.ascii_lower(stems) if self._ignores_case else stems, ""
        )
        remainders = pc.if_else(use_fast_path, suffixes, words.dictionary)
        encoded = pc.binary_join_element_wise(
            self._recall(stems, self._known_stems, self._encode_stems),
            self._recall(
                remainders, self._known_others, partial(_encode, self._tokenizer)
            ),
            b"",
        )
        data, word_offsets = binary_to_numpy(encoded.take(words.indices))
        return data, word_offsets[numbers(word_lists.offsets)]

    def _encode_stems(self, stems: list[str]) -> list[bytes]:
        return _encode(self._model, [stem.translate(self._spellings) for stem in stems])

    def _recall(
        self, words: pa.Array, cache: dict[bytes, bytes], encode: Callable
    ) -> pa.Array:
        words = words.dictionary_encode()
        keys = numbers(words.dictionary.cast(pa.binary()))
        encoded = pa.array(list(map(cache.get, keys)), pa.binary())
        is_cache_miss = encoded.is_null()
        new_ids = encode(numbers(words.dictionary.filter(is_cache_miss)).tolist())
        if len(self._known_stems) + len(self._known_others) < _MAX_CACHED_WORDS:
            new_entries = zip(keys[numbers(is_cache_miss)], new_ids)
            cache.update(
                entry
                for entry in new_entries
                if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        encoded = pc.replace_with_mask(
            encoded, is_cache_miss, pa.array(new_ids, pa.binary())
        )
        return encoded.take(words.indices)
