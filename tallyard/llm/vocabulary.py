"""Tokenizer file lookup, and a byte-level BPE tokenizer loaded from ``tokenizer.json``."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import tiktoken

# The characters with the Unicode property White_Space.
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
_SPACE_RUN = re.compile(f"[{_WHITE_SPACE}][{_WHITE_SPACE}]+")

# The byte-level pre-tokenizer pattern, without the lookahead that leaves the last character of a
# whitespace run for the next word. Texts are split there instead, which avoids backtracking.
_PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


class ByteVocabulary:
    """Byte-level BPE that matches the ``tokenizers`` ids, using tiktoken's faster merge loop."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        _require_plain_byte_level(spec)
        char_to_byte = _byte_alphabet()
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {
            bytes(map(char_to_byte.__getitem__, token)): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in added_tokens
        }
        self._added = added_tokens
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._merger = tiktoken.Encoding(
            "bytes",
            pat_str=_PRE_TOKEN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        pieces = self._merger.decode_tokens_bytes(range(self._merger.n_vocab))
        space_last_bytes = {character.encode()[-1] for character in _WHITE_SPACE}
        self.byte_lengths = np.array([len(piece) for piece in pieces])
        self._opens_with_space = np.array([piece[:1].isspace() for piece in pieces])
        self._ends_in_word = np.array(
            [piece[-1] not in space_last_bytes for piece in pieces]
        )

    def encode(self, content: bytes) -> np.ndarray:
        """Encode complete UTF-8 characters as token ids. Added tokens map to their own ids."""
        parts = self._encode_parts(content.decode(errors="replace"))
        return np.concatenate(list(parts), dtype=np.int32, casting="unsafe")

    def decode(self, ids: np.ndarray) -> bytes:
        return self._merger.decode_bytes(ids.tolist())

    def word_starts(self, ids: np.ndarray) -> np.ndarray:
        """Return the indices in ``ids`` where whitespace follows a word, plus both endpoints.

        No pre-token spans these boundaries, so the text on each side is encoded independently.
        """
        is_start = np.ones(len(ids) + 1, bool)
        is_start[1:-1] = self._ends_in_word[ids[:-1]] & self._opens_with_space[ids[1:]]
        return np.flatnonzero(is_start)

    def _encode_parts(self, text: str) -> Iterator[np.ndarray]:
        for index, part in enumerate(self._added_token.split(text)):
            if index % 2:
                yield np.array([self._added[part]])
                continue
            splits = [
                run.end() - 1
                for run in _SPACE_RUN.finditer(part)
                if run.end() < len(part)
            ]
            for start, end in zip([0, *splits], [*splits, len(part)], strict=True):
                yield self._merger.encode_to_numpy(
                    part[start:end], disallowed_special=()
                )


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    merges = ["".join(pair).replace(" ", "") for pair in model.get("merges", [])]
    is_supported = (
        model["type"] == "BPE"
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
        and not any(set(t["content"]) & set(_WHITE_SPACE) for t in spec["added_tokens"])
        and merges == sorted(merges, key=model["vocab"].get)
    )
    if not is_supported:
        raise ValueError(
            "the tokenizer must be a plain byte-level BPE with ids in merge order"
        )


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes.

    Printable bytes represent themselves; the rest use code points starting at U+0100.
    """
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }
