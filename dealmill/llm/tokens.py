"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
import string
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from dealmill.llm.batches import (
    iter_chunk_slices,
    strings_from_buffer,
    ship_package,
    utf8_bytes,
    sanitize_utf8,
)

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_CHUNK_BYTES = 4 << 20
_REMEMBERED_BYTES = 48 << 20
# The library's encodings use about 100 times as much memory as their input text.
_LIBRARY_CHUNK_BYTES = 64 << 10

# Pipeline steps, in tokenizer file format, that keep a word's tokens independent of its neighbours.
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_LEVEL_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
# The steps above map words made of these letters character by character, and never split them.
_LATIN1_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    postprocess: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
    schema: str = "doc_id long, ids array<int>",
    spell_out_specials: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text plus ``end_id``, preserving row order.

    A null text is encoded as an empty string. No other special tokens are added. The tokenizer file is
    read on the driver and broadcast to the executors.

    Args:
        postprocess: Transforms each partition's batches to ``schema`` in the Python worker, which
            avoids a second round trip of the ids between the JVM and Python.
        spell_out_specials: Encode special token strings in a text as ordinary text, so that a document
            can't inject them. By default they are encoded as special tokens, as in the library.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_worker_encoder(definition.value, spell_out_specials)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                ids, offsets = flatten_token_ids(encoder.encode(batch["text"][chunk]))
                with_eos = pa.ListArray.from_arrays(
                    offsets + np.arange(len(offsets)),
                    np.insert(ids, offsets[1:], end_id),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "ids": with_eos}
                )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        lambda batches: postprocess(encode_batches(batches)), schema
    )


def checksums(lists: pa.Array) -> pa.Array:
    """Return the unsigned CRC-32 of each list of ids, serialized as little-endian 32-bit integers."""
    ids, offsets = flatten_token_ids(lists)
    return pa.array(
        [zlib.crc32(ids[start:end].astype("<u4")) for start, end in pairwise(offsets)],
        pa.int64(),
    )


def ids_checksum(spark: SparkSession, ids: str = "ids") -> Column:
    """Apply ``checksums`` to a column of token ids."""
    ship_package(spark)
    return arrow_udf(checksums, "long")(ids)


def flatten_token_ids(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ids of all lists and the offsets that delimit each list."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


class CachingEncoder:
    """Encoder that produces the same ids as the library, caching them per word when the tokenizer allows it."""

    def __init__(self, definition: str, spell_out_specials: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = spell_out_specials
        special_tokens = (
            ()
            if spell_out_specials
            else self._tokenizer.get_added_tokens_decoder().values()
        )
        self._special_names = "|".join(
            re.escape(token.content) for token in special_tokens
        )
        self.is_wordwise = _supports_word_caching(json.loads(definition))
        self._spelling = self._plain_spelling() if self.is_wordwise else {}
        self._remembered = self._table_of(pa.array([], pa.string()))

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self.is_wordwise:
            return self._ask_library(texts)
        if self._special_names:
            # Special tokens span several words, and a lowercasing tokenizer matches them case-insensitively.
            has_special = pc.match_substring_regex(
                texts, self._special_names, ignore_case=True
            )
            if has_special.true_count:
                plain_texts = texts.filter(pc.invert(has_special))
                special_texts = texts.filter(has_special)
                encoded = pa.concat_arrays(
                    [
                        self._encode_by_word(plain_texts),
                        self._ask_library(special_texts),
                    ]
                )
                return encoded.take(
                    pc.rank(has_special, tiebreaker="first").to_numpy() - 1
                )
        return self._encode_by_word(texts)

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words, offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_hits = self._remembered.filter(pc.is_in(self._remembered["word"], words))
        new_entries = self._table_of(
            words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        )
        lookup = pa.concat_tables([cache_hits, new_entries])
        # When the cache is full, evict the newer half, since most common words are seen early.
        has_capacity = self._remembered.nbytes < _REMEMBERED_BYTES
        retained_entries = (
            self._remembered
            if has_capacity
            else self._remembered[: len(self._remembered) // 2]
        )
        self._remembered = pa.concat_tables(
            [retained_entries, new_entries]
        ).combine_chunks()
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def _table_of(self, words: pa.Array) -> pa.Table:
        """Build a word-to-ids table. Words of Latin-1 letters go directly to the model, which is three times faster."""
        is_latin1 = pc.match_substring_regex(words, f"^ ?[{_LATIN1_LETTERS}]+$")
        latin1 = words.filter(is_latin1)
        others = words.filter(pc.invert(is_latin1))
        model = self._tokenizer.model
        normalized = (
            word.translate(self._spelling)
            for word in latin1.to_numpy(zero_copy_only=False)
        )
        ids = pa.array(
            ([token.id for token in model.tokenize(word)] for word in normalized),
            _TOKEN_IDS_TYPE,
            size=len(latin1),
        )
        columns = {"word": [latin1, others], "ids": [ids, self._ask_library(others)]}
        return pa.table(
            {name: pa.concat_arrays(parts) for name, parts in columns.items()}
        )

    def _plain_spelling(self) -> dict[int, str]:
        """Map each Latin-1 letter, and a leading space, to its normalized and pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            ((piece, _),) = pre_tokenizer.pre_tokenize_str(
                text if normalizer is None else normalizer.normalize_str(text)
            )
            return piece

        letters = {ord(letter): preprocess(letter) for letter in _LATIN1_LETTERS}
        return {**letters, ord(" "): preprocess(" a").removesuffix("a")}

    def _ask_library(self, texts: pa.Array) -> pa.Array:
        def encode_chunk(chunk: slice) -> pa.Array:
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

        return pa.concat_arrays(
            [
                encode_chunk(chunk)
                for chunk in iter_chunk_slices(texts, _LIBRARY_CHUNK_BYTES)
            ]
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, spell_out_specials: bool) -> CachingEncoder:
    """Return this Python worker's shared encoder, so that its word cache is reused across tasks.

    Tokenizer parallelism is disabled because Spark already uses every core.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return CachingEncoder(definition, spell_out_specials)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at boundaries common to all ``_WORD_PRE_TOKENIZERS`` and return the words and per-text word offsets."""
    data, offsets = utf8_bytes(texts)
    is_ascii = data < 0x80
    is_newline = data == ord("\n")
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # U+00C0 to U+00FF are two-byte sequences starting with C3. All are letters except U+00D7 and U+00F7.
    accented = np.flatnonzero(data == 0xC3)
    accented = accented[~np.isin(data[accented + 1], (0x97, 0xB7))]
    is_letter[accented] = is_letter[accented + 1] = True
    is_visible = is_letter | (is_ascii & (data > ord(" ")))
    # No other two-byte character from U+00C0 upward is whitespace either.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_newline | (data == ord(" ")))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (is_ascii & ~is_letter)[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1])
    return strings_from_buffer(data, starts), np.searchsorted(starts, offsets)


def _supports_word_caching(definition: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = definition.get(stage)
        return step.get(sequence_key, [step]) if step else []

    def all_allowed(steps: list[dict], allowed: tuple[dict, ...]) -> bool:
        return all(
            any(spec.items() <= step.items() for spec in allowed) for step in steps
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and all_allowed(get_steps("normalizer", "normalizers"), _WORD_LEVEL_NORMALIZERS)
        and all_allowed(pre_tokenizers[:1], _WORD_PRE_TOKENIZERS)
        and all_allowed(pre_tokenizers[1:], _BYTE_LEVEL_PRE_TOKENIZERS)
        and all(token["special"] for token in definition.get("added_tokens", ()))
        and not definition["model"].get("dropout")
    )
