"""Encode batches of text as token ids using a `tokenizers` file."""

import json
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tillwatch.llm.support import arrays

# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Up to the end of the Cyrillic block, all current Unicode versions classify letters and digits identically.
_LAST_STABLE_CHARACTER = "\u04ff"


def read_tokenizer_file(name: str, directory: str | None = None) -> str:
    """Read the tokenizer file `name` from `directory`, which defaults to $TOKENIZER_DIR."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name), encoding="utf-8"
    ) as file:
        return file.read()


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (pre_tokenizer.get("type"), model.get("type")) != (
        "ByteLevel",
        "BPE",
    ) or not pre_tokenizer.get("use_regex", True):
        return False
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        model.get("dropout"),
    ]
    unsupported_options += [
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
    ]
    return not any(
        unsupported_options
        + [
            token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        ]
    )


def _merge_ranks(model: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if a byte token is missing or ids are not in merge order."""
    merged_tokens = [
        merge.replace(" ", "") if isinstance(merge, str) else "".join(merge)
        for merge in model["merges"]
    ]
    # Byte-level vocabularies map printable bytes to themselves, and the rest to code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    vocab = model["vocab"]
    if char_to_byte.keys() - vocab.keys() or any(
        vocab[prev] >= vocab[curr]
        for prev, curr in zip(merged_tokens, merged_tokens[1:])
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }


class Encoder:
    """A batch encoder matching `tokenizers` output, without added special tokens, padding or truncation.

    A plain byte-level BPE never merges a word with the space after it. For these tokenizers, each
    distinct word in a batch is encoded once, and ordinary words use `tiktoken` with the same merges,
    which is about ten times as fast. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._ranks = (
            _merge_ranks(config["model"]) if _is_plain_byte_level(config) else None
        )
        self._added = [token["content"] for token in config["added_tokens"]]
        self._tokenizer = self._merger = None
        self.largest_id = max(Tokenizer.from_str(tokenizer_json).get_vocab().values())

    def _encode_text(self, text: str) -> list[int]:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        if self._merger is None:
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_BYTE_LEVEL_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        needs_fallback = re.compile(
            "|".join([f"[^\\0-{_LAST_STABLE_CHARACTER}]", *map(re.escape, self._added)])
        ).search
        return [
            (
                self._encode_text(word)
                if needs_fallback(word)
                else self._merger.encode_ordinary(word)
            )
            for word in words
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text. `texts` must be non-null, valid UTF-8."""
        if self._ranks is None:
            encoded = pa.array(
                [self._encode_text(text) for text in texts.to_pylist()],
                pa.list_(pa.uint32()),
            )
            return (
                encoded.flatten().to_numpy(),
                encoded.value_lengths().to_numpy().astype(np.int64),
            )
        data, offsets = arrays.byte_view(texts)
        # Split before each space that follows visible ASCII or a non-whitespace two-byte character.
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        ends_word = ((data[1:-1] > 0x20) & (data[1:-1] < 0x7F)) | (
            (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        )
        is_boundary[2:-1], is_boundary[offsets] = ends_word & (data[2:] == 0x20), True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.binary_column(data, np.diff(boundaries)).dictionary_encode()
        distinct_words = (
            words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        encoded = pa.array(
            self._encode_words(distinct_words), pa.list_(pa.uint32())
        ).take(words.indices)
        token_offsets = arrays.lengths_to_offsets(encoded.value_lengths().to_numpy())
        return encoded.flatten().to_numpy(), np.diff(
            token_offsets[boundaries.searchsorted(offsets)]
        )
