"""Encode text to the same ids as the ``tokenizers`` library, caching results per word."""

import json
import os
import re
import string
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from demandlab.llm.tasks import cache_per_worker
from demandlab.llm.words import VISIBLE_BYTES, Sequences, WordCache, build_split_table

CACHED_WORDS = 700_000

# Normalizer and pre-tokenizer steps for two families of byte-level tokenizers. Both always split at
# whitespace that follows a visible character, and at a symbol that follows a letter.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_LATIN_WORD_PATTERN = re.compile(r"[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Byte-level vocabularies map spaces and non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
]
_BYTE_TO_CODEPOINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def read_vocabulary(vocabulary: str) -> bytes:
    """Read a vocabulary file, resolving relative paths against ``TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), vocabulary).read_bytes()


class Encoder:
    """A tokenizer wrapper that does not add special tokens, truncate or pad."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._line_break = self.with_offsets("\n").ids

        config = json.loads(tokenizer_json)
        added_tokens = config["added_tokens"]
        self.longest_special = max(
            (len(token["content"]) for token in added_tokens), default=0
        )
        steps = _flatten_steps(config["normalizer"]) + _flatten_steps(
            config["pre_tokenizer"]
        )
        self._is_bare = steps == _WORD_LEVEL_STEPS
        self._cache = None
        if steps in (_BYTE_LEVEL_STEPS, _WORD_LEVEL_STEPS) and all(
            map(_is_literal_token, added_tokens)
        ):
            split_table = build_split_table(VISIBLE_BYTES, b" \n")
            split_table |= build_split_table(
                string.ascii_letters.encode(), string.punctuation.encode()
            )
            for token in added_tokens:
                for pair in pairwise(token["content"].encode()):
                    split_table[pair] = False
            encode_words = partial(map, self._encode_word)
            self._cache = WordCache(
                encode_words, split_table, pa.uint32(), CACHED_WORDS
            )

    def with_offsets(self, text: str) -> Encoding:
        """Encode a single text, including each token's character offsets."""
        return self._tokenizer.encode(text, add_special_tokens=False)

    def encode(self, texts: pa.Array) -> Sequences:
        """Return each text's token ids, using the word cache when it is known to be equivalent."""
        if self._cache:
            return self._cache.encode(texts)
        ids_per_text = [self.with_offsets(text or "").ids for text in texts.to_pylist()]
        ids = pa.array(ids_per_text, pa.large_list(pa.uint32()))
        return Sequences(np.asarray(ids.flatten()), np.asarray(ids.offsets))

    def _encode_word(self, word: str) -> list[int]:
        """Encode a word. Runs of Latin letters skip the pre-tokenizer, which never splits them."""
        if not _LATIN_WORD_PATTERN.fullmatch(word):
            return self.with_offsets(word).ids
        if word[0] == "\n":
            return self._line_break + self._encode_word(word[1:])
        if self._is_bare:
            word = word.lstrip().lower()
        byte_level_word = word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
        return [token.id for token in self._model.tokenize(byte_level_word)]


def broadcast_encoder(spark: SparkSession, vocabulary: str) -> Callable[[], Encoder]:
    """Broadcast a ``tokenizers`` file and return a function that tasks call to get its encoder."""
    return cache_per_worker(spark, partial(Encoder, read_vocabulary(vocabulary)))


def _is_literal_token(token: dict) -> bool:
    """Return whether an added token is always matched literally and never inside a word."""
    flags = ("lstrip", "rstrip", "single_word", "normalized")
    return token["content"][0] in string.punctuation and not any(
        token[flag] for flag in flags
    )


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    if step["type"] == "Sequence":
        children = step.get("normalizers", []) + step.get("pretokenizers", [])
        return [leaf for child in children for leaf in _flatten_steps(child)]
    return [{name: value for name, value in step.items() if name != "trim_offsets"}]
