"""Encode full texts as token ids and character spans, using a ``tokenizers`` definition file."""

import json
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level pre-tokenizer's split pattern, and the bytes it maps to their own code points.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file and return a factory that builds its ``Encoder`` inside a task.

    Defaults to ``byte_bpe_50k.json`` in the directory given by ``TOKENIZER_DIR``.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))
    return lambda: Encoder(definition.value)


class Encoder:
    """Equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Plain byte-level BPE vocabularies use tiktoken, which is about four times as fast.
    Other tokenizers, and any text that tiktoken rejects, fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._fast = None
        spec = json.loads(definition)
        if not _is_plain_byte_level(spec):
            return
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in added
        }
        self._fast = tiktoken.Encoding(
            "byte_level",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added,
        )

    def ids(self, text: str) -> np.ndarray:
        if self._fast is not None:
            try:
                return self._fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # tiktoken's regex overflows its stack on a run of a million same-class characters.
                pass
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, dtype=np.uint32
        )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. Tokens may share a character."""
        if self._fast is None:
            offsets = self._general.encode(text, add_special_tokens=False).offsets
            return tuple(np.array(offsets, dtype=np.int64).reshape(-1, 2).T)
        ids = self.ids(text)
        chars_started, chars_spanned = self._characters
        ends = np.cumsum(chars_started[ids])
        return ends - chars_spanned[ids], ends

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the characters that start in and that overlap each token, indexed by id."""
        tokens = self._fast.decode_tokens_bytes(range(self._fast.n_vocab))
        byte_offsets = np.cumsum([0, *map(len, tokens[:-1])])
        is_lead_byte = np.frombuffer(b"".join(tokens), dtype=np.uint8) & 0xC0 != 0x80
        chars_started = np.add.reduceat(is_lead_byte.astype(np.int64), byte_offsets)
        return chars_started, chars_started + ~is_lead_byte[byte_offsets]


def _is_plain_byte_level(spec: dict) -> bool:
    """Check whether the tokenizer only splits on the byte-level pattern and merges in id order."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported_options = [
        spec.get("normalizer"),
        spec.get("post_processor"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            t[key]
            for t in spec["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    return not any(unsupported_options) and merged_ids == list(
        range(256, 256 + len(merged_ids))
    )
