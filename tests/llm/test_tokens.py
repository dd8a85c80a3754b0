import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dealmill.llm import tokens
from dealmill.llm.queries import (
    PACKING_TOKENIZER,
    STORE_TOKENIZER,
    resolve_tokenizer_path,
)
from tests.llm import brute_force

# Fragments that could make a word's tokenization depend on adjacent words.
TEXT_FRAGMENTS = [
    *"ab zsZéÉßÿµ.,'\n\r\t!1ΣİÅ×😀日\u0301\u0338\xa0\x85\u2028\u200b\x1c\0",
    *("  ", "'s", "'ll", "<|endoftext|>", "<|StartOfText|>", "the", ". ", "\n\n"),
]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORE_TOKENIZER])
@pytest.mark.parametrize("remembered_bytes", [100, 1 << 20])
def test_per_word_encoding_matches_full_text_encoding(
    monkeypatch, name, remembered_bytes
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", remembered_bytes)
    encoder = tokens.CachingEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(12_000)
    ]
    batches = (
        pa.array(texts[start : start + 3000]) for start in range(0, len(texts), 3000)
    )
    encoded = [
        [*ids, 0] for batch in batches for ids in encoder.encode(batch).to_pylist()
    ]
    assert encoder.is_wordwise and encoded == brute_force.token_ids(
        resolve_tokenizer_path(name), texts, 0
    )


def test_unknown_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(
        Path(resolve_tokenizer_path(STORE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    encoder = tokens.CachingEncoder(json.dumps(config))
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    assert not encoder.is_wordwise
    assert encoder.encode(pa.array(["a b", ""])).to_pylist() == [
        reference_tokenizer.encode("c").ids,
        [],
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORE_TOKENIZER])
def test_special_token_maps_to_its_id_unless_encoded_as_plain_text(name):
    config_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    texts = pa.array(["a <|endoftext|> b"])
    reference_tokenizer = Tokenizer.from_str(config_json)
    (default_ids,), (plain_text_ids,) = (
        tokens.CachingEncoder(config_json, as_text).encode(texts).to_pylist()
        for as_text in (False, True)
    )
    assert (
        default_ids
        == reference_tokenizer.encode(texts[0].as_py(), add_special_tokens=False).ids
    )
    assert reference_tokenizer.token_to_id("<|endoftext|>") in set(default_ids) - set(
        plain_text_ids
    )
