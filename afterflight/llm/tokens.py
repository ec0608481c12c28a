"""Tokenise whole texts, producing exactly the ids that the ``tokenizers`` library gives for a tokenizer file.

A byte-level BPE never merges across the space before a word, and most words in a batch are duplicates. For such
vocabularies each distinct word is therefore encoded once. Words in long-established scripts are encoded with
``tiktoken``, which applies the same merges several times faster. Any other tokenizer encodes the texts directly.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from afterflight.llm.arrays import slice_batches, pack_binary_column, unpack_column
from afterflight.llm.corpus import select_id_and_text
from afterflight.plans.shipping import ship_package

# Larger batches have a higher share of duplicate words, but encoding needs many times the batch size in memory.
_BATCH_BYTES = 3 * 1024 * 1024
# The pre-tokenisation regex that a byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that a byte-level vocabulary maps to themselves; the rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Beyond U+07FF the two libraries may follow different Unicode versions.
_HIGH_CODE_POINT_PATTERN = r"[^\x{0}-\x{7FF}]"
# The ``tiktoken`` regex engine overflows its stack on very long words.
_LONG_WORD_BYTES = 1000
_SEPARATOR = "\uffff"


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Pass a tokenizer file, or set TOKENIZER_DIR to the folder with byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TokenEncoder:
    """Encodes batches of texts using a JSON tokenizer ``definition``, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        config = json.loads(definition)
        is_plain = _is_plain_byte_bpe(config)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = (
            config["model"]["vocab"] if is_plain else self._tokenizer.get_vocab()
        )
        self.n_ids = max((vocabulary | added_tokens).values()) + 1
        self.id_type = np.uint16 if self.n_ids <= 2**16 else np.uint32
        self._is_plain = is_plain
        self._unusual = "|".join(
            [_HIGH_CODE_POINT_PATTERN, *map(re.escape, added_tokens)]
        )
        self._begins_word = np.ones(256, dtype=bool)
        self._begins_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return _merger(json.loads(self._definition)["model"]["vocab"], self.n_ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        if not self._is_plain:
            return unpack_column(self._by_tokenizer(texts), self.id_type)
        data, text_offsets = unpack_column(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        space_indices = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[space_indices] = self._begins_word[data[1:][space_indices]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            pack_binary_column(data, boundaries).view(pa.string()).dictionary_encode()
        )
        ids, word_offsets = unpack_column(
            self._encode_words(words.dictionary).take(words.indices), self.id_type
        )
        return ids, word_offsets[boundaries.searchsorted(text_offsets)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_long = pc.greater(pc.binary_length(words), _LONG_WORD_BYTES)
        needs_fallback = pc.or_(is_long, pc.match_substring_regex(words, self._unusual))
        joined = str(
            unpack_column(
                pc.binary_join_element_wise(
                    pc.if_else(needs_fallback, "", words), "", _SEPARATOR
                )
            )[0],
            "utf-8",
        )
        ids = self._merger.encode_to_numpy(joined, allowed_special="all")
        is_separator = ids == self.n_ids
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        fast_path_ids = pack_binary_column(
            ids[~is_separator].astype(self.id_type), np.append(0, ends)
        )
        return pc.replace_with_mask(
            fast_path_ids,
            needs_fallback,
            self._by_tokenizer(words.filter(needs_fallback)),
        )

    def _by_tokenizer(self, texts: pa.Array) -> pa.Array:
        encoded = []
        for batch in slice_batches([pa.record_batch({"text": texts})], "text"):
            encodings = self._tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            encoded += [
                np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
            ]
        return pa.array(encoded, pa.binary())


@lru_cache(maxsize=2)
def encoder_for(definition: str) -> TokenEncoder:
    """Return the encoder for a tokenizer definition, cached per process."""
    return TokenEncoder(definition)


def tokenise(
    docs: DataFrame, tokenizer_file: str, end_id: int
) -> tuple[DataFrame, TokenEncoder]:
    """Return a DataFrame of ``doc_id`` and token ``ids``, along with the encoder used.

    Each row's ids end with ``end_id`` and are packed as the encoder's ``id_type``. The tokenizer file is read on the
    driver and broadcast, so executors do not need access to it.
    """
    ship_package(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = encoder_for(definition)
    if not 0 <= end_id < encoder.n_ids:
        raise ValueError(f"The tokenizer has no id {end_id}")
    encode = partial(
        _encode_batches, docs.sparkSession.sparkContext.broadcast(definition), end_id
    )
    return (
        select_id_and_text(docs).mapInArrow(encode, "doc_id bigint, ids binary"),
        encoder,
    )


def _encode_batches(
    definition: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _BATCH_BYTES):
        ids, offsets = encoder_for(definition.value).encode(batch["text"])
        terminated_ids = pack_binary_column(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer only splits on the standard pattern and then applies merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in config["added_tokens"]
    ]
    if (
        any(unsupported_options)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _merger(vocabulary: dict[str, int], separator_id: int) -> tiktoken.Encoding:
    code_point_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
    )
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    special_tokens = {_SEPARATOR: separator_id}
    return tiktoken.Encoding(
        "words",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
