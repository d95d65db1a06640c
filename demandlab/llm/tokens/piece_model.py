"""SentencePiece model wrapper that exposes pieces, scores and allowed transitions."""

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from demandlab.llm.tasks import to_binary_array, flatten_text_bytes
from demandlab.llm.words import VISIBLE_BYTES, Sequences, WordCache, build_split_table

CACHED_WORDS = 500_000
_PAIR_CACHE_SIZE = 100_000
_SPACE_MARK = "▁"
_NEVER_MATCH_PATTERN = "(?!)"

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER = 1, 2
_PIECE_TYPE, _NORMAL, _USER_DEFINED, _UNUSED, _BYTE = 3, 1, 4, 5, 6
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
# Append to a serialized model to disable its character map, dummy prefix and whitespace trimming.
_NO_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceModel:
    """A unigram or BPE model, with the SentencePiece whitespace marker mapped to a space.

    Both model types tokenize by finding a best path through the lattice. A unigram model sums the
    piece scores. The BPE result is the only path on which every adjacent pair of pieces encodes to
    the same pair in isolation (Berglund and van der Merwe, 2023), so those transitions score 0 and
    all others are disallowed. A BPE model may also have user-defined symbols, such as chat markers,
    which are matched whole and never merged.
    """

    def __init__(self, content: bytes):
        self._library = SentencePieceProcessor(model_proto=content)
        self._verbatim = SentencePieceProcessor(model_proto=content + _NO_NORMALIZER)
        fields = list(_fields(content))
        model_type = dict(_fields(dict(fields).get(_TRAINER, b""))).get(
            _MODEL_TYPE, _UNIGRAM
        )
        entries = [
            dict(_fields(entry)) for number, entry in fields if number == _PIECES
        ]
        types = [entry.get(_PIECE_TYPE, _NORMAL) for entry in entries]
        if model_type not in (_UNIGRAM, _BPE) or _UNUSED in types:
            raise ValueError("The model must be unigram or BPE, without unused pieces")
        if model_type == _UNIGRAM and _USER_DEFINED in types:
            raise ValueError("Only a BPE model may have user-defined symbols")

        pieces = map(self._library.id_to_piece, range(len(types)))
        texts = [piece.replace(_SPACE_MARK, " ") for piece in pieces]
        self._symbols = {
            text: i for i, text in enumerate(texts) if types[i] == _USER_DEFINED
        }
        longest_first = sorted(self._symbols, key=len, reverse=True)
        self._any_symbol = re.compile(
            "|".join(map(re.escape, longest_first)) or _NEVER_MATCH_PATTERN
        )
        self._ids = {text: i for i, text in enumerate(texts) if types[i] == _NORMAL}
        self._ids |= self._symbols
        self._is_bpe = model_type == _BPE
        self._has_bytes = _BYTE in types
        self._scores = {
            text: self._library.get_score(i) for text, i in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - 10
        self.longest = max(map(len, self._ids))
        self.step_score = lru_cache(_PAIR_CACHE_SIZE)(self._step_score)

        delimiters = "".join(filter(self._starts_afresh, " \n"))
        self.word_starts = (
            f"(?<=[^\\x00- ])[{delimiters}]" if delimiters else _NEVER_MATCH_PATTERN
        )
        encode_words = partial(self._verbatim.encode, num_threads=1)
        split_table = build_split_table(VISIBLE_BYTES, delimiters.encode())
        self._words = WordCache(encode_words, split_table, pa.int32(), CACHED_WORDS)

        self._is_literal = np.isin(types, (_NORMAL, _BYTE))
        self._is_normal = np.equal(types, _NORMAL)
        self._spellings = pa.array(map(_spell, texts, types))

    def normalize(self, text: str | None) -> str:
        """Apply the model's normalization, which may add a leading space."""
        return self._library.normalize(text or "").replace(_SPACE_MARK, " ")

    def encode_words(self, normalized: list[str]) -> Sequences:
        """Encode normalized texts that start and end on piece boundaries."""
        return self._words.encode(pa.array(normalized, pa.large_string()))

    def piece_ends(self, text: str, start: int) -> list[int]:
        """Return the end offsets of candidate pieces at ``start``, with ``2 * longest`` lookahead.

        If user-defined symbols match at ``start``, the longest is the only candidate. No other
        piece may cover the start of a symbol. A single character is a piece even if it is unknown.
        """
        symbol = self._any_symbol.search(text, start, start + 2 * self.longest)
        if symbol and symbol.start() == start:
            return [symbol.end()]
        max_end = min(start + self.longest, symbol.start() if symbol else len(text))
        ends = (
            end for end in range(start + 2, max_end + 1) if text[start:end] in self._ids
        )
        return [start + 1, *ends]

    def ids_of(self, previous: str, piece: str) -> list[int]:
        """Return a piece's ids. Unknown characters use byte fallback or one unknown id per run."""
        if piece in self._ids:
            return [self._ids[piece]]
        continues_run = previous and previous not in self._ids and not self._has_bytes
        return [] if continues_run else self._verbatim.encode(piece)

    def decode(self, ids: Sequences) -> Iterator[str]:
        """Decode by concatenating piece bytes, falling back to SentencePiece for special cases."""
        data, offsets = flatten_text_bytes(self._spellings.take(ids.values))
        for seq, content in zip(
            ids.each(), to_binary_array(data, offsets[ids.borders]).to_pylist()
        ):
            text = content.decode(errors="replace")
            head = seq[:2]
            prefix = b"".join(self._spellings[i].as_py() for i in head).decode(
                errors="replace"
            )
            is_plain = (
                prefix.strip()
                and self._is_normal[head].all()
                and self._is_literal[seq].all()
            )
            if is_plain and "\N{REPLACEMENT CHARACTER}" not in text:
                yield self._library.decode(head.tolist()) + text[len(prefix) :]
            else:
                yield self._library.decode(seq.tolist()) if len(seq) else ""

    def _step_score(self, previous: str, piece: str) -> float:
        if not self._is_bpe:
            return self._scores.get(piece, self._unknown_score)
        if previous in self._symbols or piece in self._symbols:
            return 0.0
        expected = (self.ids_of("", previous) if previous else []) + self.ids_of(
            previous, piece
        )
        return 0.0 if self._verbatim.encode(previous + piece) == expected else -np.inf

    def _starts_afresh(self, delimiter: str) -> bool:
        pairs = (
            pair
            for text in self._ids
            if delimiter in text[1:]
            for pair in zip(text, text[1:])
        )
        is_spanned = any(left > " " and right == delimiter for left, right in pairs)
        return not is_spanned and (self._has_bytes or delimiter in self._ids)


def _spell(text: str, piece_type: int) -> bytes:
    """Return a piece's bytes, parsing byte pieces from their hex notation, e.g. <0x0A>."""
    return bytes.fromhex(text[3:5]) if piece_type == _BYTE else text.encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each top-level field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value, shift, has_more = 0, 0, True
        while has_more:
            has_more, bits = divmod(message[pos], 0x80)
            value, shift, pos = value | bits << shift, shift + 7, pos + 1
        return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + size]
            pos += size
