"""Exact byte-level BPE ids for many texts, encoding each distinct word once.

Such a tokenizer splits a text into pre-tokens and encodes each on its own. Two places are a boundary
between pre-tokens whatever surrounds them: before ASCII white space that follows a visible character, and
before a comma or full stop that follows an ASCII letter. The units between these cuts can be encoded apart,
and since most of them are common words, they can be remembered.
"""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardlight.llm.batches import offsets

_REMEMBERED_BYTES = 48 << 20
_UNITS_PER_CALL = 256

# Latin, Greek or Cyrillic letters with an optional leading space. A match is one pre-token and needs no splitting.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-žα-ωА-я]+$"

# Byte-level vocabularies map printable bytes to their Latin-1 character and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    code for code in range(256) if code == 0x20 or not chr(code).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(code) if code in _NON_PRINTABLE_BYTES else code
    for code in range(256)
]


class EncodedBatch(NamedTuple):
    """Concatenated token ids for a batch of texts. Each `_bounds` array holds start offsets followed by the total."""

    ids: np.ndarray
    text_bounds: np.ndarray
    byte_bounds: np.ndarray
    id_bounds: np.ndarray


def find_safe_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the offsets in `data`, including its end, whose adjacent characters guarantee a boundary."""
    codes = np.frombuffer(bytes(3) + data + b"\0", np.uint8)
    third_last = codes[:-3]
    second_last = codes[1:-2]
    last = codes[2:-1]
    following = codes[3:]
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    after_visible = (
        (last > 0x20) & (second_last != 0xC2) & (third_last - np.uint8(0xE1) > 2)
    )
    after_letter = (last | 0x20) - np.uint8(ord("a")) < 26
    before_space = (following == 0x20) | (following - np.uint8(0x09) < 5)
    return (after_visible & before_space) | (
        after_letter & ((following == ord(",")) | (following == ord(".")))
    )


class Encoder:
    """A byte-level BPE tokenizer with a bounded memory of the units it has encoded.

    `path` is a `tokenizers` JSON file, by default `byte_bpe_50k.json` in the folder that TOKENIZER_DIR
    names. It is read when the encoder is made, so executors need no copy. A special token's string in a
    text gets that token's id, unless `specials_as_text` is set. Broadcast the encoder, and each Python
    worker keeps one memory across its tasks.
    """

    def __init__(self, path: str | None = None, specials_as_text: bool = False):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        ).read_text("utf-8")
        self._specials_as_text = specials_as_text
        self._units = pa.array([], pa.large_string())
        self._unit_ids = pa.array([], pa.list_(pa.uint32()))
        if not _supports_safe_boundaries(json.loads(self._definition)):
            raise ValueError(
                "The tokenizer must be byte-level BPE with the standard split and no normalizer."
            )

    def count(self, text: str) -> int:
        """Return the token count of a single short text."""
        return len(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        )

    def encode(self, texts: list[bytes]) -> EncodedBatch:
        """Return all token ids, the unit offset of each text, and the byte and token offsets of each unit."""
        data = b"".join(texts)
        text_starts = offsets([len(text) for text in texts])
        is_boundary = find_safe_boundaries(data)
        is_boundary[text_starts] = True
        byte_bounds = np.flatnonzero(is_boundary)
        units = pa.LargeStringArray.from_buffers(
            len(byte_bounds) - 1, pa.py_buffer(byte_bounds), pa.py_buffer(data)
        )
        dict_encoded = units.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        text_bounds = np.searchsorted(byte_bounds, text_starts)
        return EncodedBatch(
            ids.values.to_numpy(), text_bounds, byte_bounds, ids.offsets.to_numpy()
        )

    def _look_up(self, units: pa.Array) -> pa.ListArray:
        """Return token ids for distinct units. The cache never evicts, since common words appear before it fills."""
        matches = pc.index_in(self._units, units).fill_null(-1).to_numpy()
        cache_indices = np.full(len(units), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            units.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        new_units, cache_indices[misses] = units.take(misses), len(
            self._units
        ) + np.arange(len(misses))

        ids = np.fromiter(
            chain(
                self._word_ids(new_units[: is_plain.sum()]),
                self._other_ids(new_units[is_plain.sum() :]),
            ),
            np.uint32,
        )
        bounds = np.searchsorted(
            offsets(self._token_bytes[ids]),
            offsets(pc.binary_length(new_units).to_numpy()),
        )
        unit_ids = pa.concat_arrays(
            [self._unit_ids, pa.ListArray.from_arrays(bounds.astype(np.int32), ids)]
        )
        if self._units.nbytes + new_units.nbytes + unit_ids.nbytes <= _REMEMBERED_BYTES:
            self._units, self._unit_ids = (
                pa.concat_arrays([self._units, new_units]),
                unit_ids,
            )
        return unit_ids.take(cache_indices)

    def _word_ids(self, words: pa.Array) -> list[int]:
        """Encode plain words directly with the BPE model, which takes a third of the time of the full tokenizer."""
        tokenize = self._tokenizer.model.tokenize
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return [
            token.id
            for word in word_bytes
            for token in tokenize(word.decode("latin-1").translate(_BYTE_TO_CODE_POINT))
        ]

    def _other_ids(self, units: pa.Array) -> Iterator[int]:
        for start in range(0, len(units), _UNITS_PER_CALL):
            batch = (
                units.slice(start, _UNITS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            yield from self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. The vocabulary represents every byte as one character."""
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _supports_safe_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_is_safe_added_token, config["added_tokens"]))
    )


def _is_safe_added_token(added_token: dict) -> bool:
    """Check that an added token matches in any context and cannot span a safe boundary or occur in a plain word."""
    content = added_token["content"]
    needs_context = any(
        added_token[option] for option in ("lstrip", "rstrip", "single_word")
    )
    return not (
        needs_context
        or find_safe_boundaries(content.encode()).any()
        or f"{content.removeprefix(' ')}a".isalpha()
    )
