"""Encode full texts as token ids using a tokenizer file from the `tokenizers` library."""

import struct
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from doorstep.llm.tasks import map_texts

ID_BYTES = 4
"""Token ids are stored as contiguous little-endian unsigned 32-bit integers."""

CHUNK_CHARS = 5_000_000
"""Target characters per chunk. A chunk's distinct words are looked up in one batch."""

_CACHE_BYTES = 24 << 20
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(0xC0, 0x100)])))
_PLAIN_WORD = f"^[{_LETTERS}]+$"
_PUNCTUATION = '.,:;!?")*#$%&'
_PROBE_TEXT = f"It's  a Probe, (of 2024)!?\n\nNaïve\tcafés. <|endoftext|> 東京 {_LETTERS}{_PUNCTUATION} "


class Encoder:
    """Text encoder that caches token ids per word when the tokenizer allows it.

    Most words in a corpus repeat, so caching is many times faster than encoding each text from
    scratch. It requires a tokenizer that discards whitespace and encodes words independently. If a
    probe text shows otherwise, the encoder falls back to encoding full texts.
    """

    def __init__(self, path: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end = _pack_ids([end_id])
        self.spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }
        self.folds_case = ascii_uppercase.translate(self.spelling) == ascii_lowercase
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.binary())
        self.by_word = self._word_by_word([_PROBE_TEXT]).to_pylist() == [
            self._whole(_PROBE_TEXT)
        ]

    def encode(self, texts: list[str]) -> pa.Array:
        """Return each text's packed token ids, followed by the end-of-text id."""
        ids = (
            self._word_by_word(texts)
            if self.by_word
            else pa.array(map(self._whole, texts))
        )
        return pc.binary_join_element_wise(ids, self.end, b"")

    def _word_by_word(self, texts: list[str]) -> pa.Array:
        """Encode texts through the word cache.

        Alphabetic words are cached separately from their trailing punctuation, and in lowercase if
        the tokenizer folds case.
        """
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        stripped = pc.ascii_rtrim(dict_encoded.dictionary, _PUNCTUATION)
        is_alpha = pc.match_substring_regex(stripped, _PLAIN_WORD)
        base_words = pc.if_else(
            is_alpha, pc.ascii_lower(stripped) if self.folds_case else stripped, words
        )
        suffixes = pc.if_else(is_alpha, pc.utf8_ltrim(words, _LETTERS), "")
        ids = self._remembered(pa.concat_arrays([base_words, suffixes]))
        ids = pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")
        return pc.binary_join(
            pa.ListArray.from_arrays(
                word_lists.offsets, ids.take(dict_encoded.indices)
            ),
            b"",
        )

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Look up each word's token ids, calling the tokenizer only on cache misses."""
        if self.known_words.nbytes + self.known_ids.nbytes > _CACHE_BYTES:
            self.known_words, self.known_ids = self.known_words[:0], self.known_ids[:0]
        num_cached = len(self.known_words)
        dict_encoded = pa.concat_arrays([self.known_words, words]).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:]
        tokenize_word = self.tokenizer.model.tokenize

        def encode_word(word: str, is_alpha: bool) -> bytes:
            if not is_alpha:
                return self._whole(word)
            return _pack_ids(
                [token.id for token in tokenize_word(word.translate(self.spelling))]
            )

        columns = (new_words, pc.match_substring_regex(new_words, _PLAIN_WORD))
        new_ids = map(
            encode_word, *(column.to_numpy(zero_copy_only=False) for column in columns)
        )
        self.known_words = dict_encoded.dictionary
        self.known_ids = pa.concat_arrays(
            [self.known_ids, pa.array(new_ids, pa.binary())]
        )
        return self.known_ids.take(dict_encoded.indices[num_cached:])

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _as_the_model_sees(self, letter: str) -> str:
        if normalizer := self.tokenizer.normalizer:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer := self.tokenizer.pre_tokenizer:
            letter = "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
        return letter


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return each row's `doc_id` and `ids`, the token ids of its text followed by `end_id`.

    A null or empty text yields only `end_id`. The tokenizer is loaded on the driver and broadcast,
    so executors do not need a copy of the file.
    """
    encoder = Encoder(tokenizer_path, end_id)
    ids = map_texts(documents.sparkSession, encoder.encode, "binary", CHUNK_CHARS)
    return documents.select("doc_id", ids.alias("ids"))


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
