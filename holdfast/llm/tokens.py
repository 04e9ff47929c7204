"""Batched byte-level BPE tokenization.

Produces the same token ids as the ``tokenizers`` library for the same file, several times faster: texts
are split at boundaries no token can cross, each distinct chunk in a batch is encoded only once, and
``tiktoken`` applies the merges.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from holdfast.llm.arrays import RaggedArray

# The pre-tokenization regex that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Texts are always split at the space in this sequence, so it cannot occur within a chunk.
SEPARATOR = "\x7f \x7f"
# Bytes that represent themselves in a vocabulary file; the rest map to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer. A special token's literal text in the input is encoded as that token."""

    ranks: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Load a plain byte-level BPE tokenizer from a JSON file. Token ids must follow merge order."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pre_tokenizer = config["pre_tokenizer"] or {}
        vocab = config["model"]["vocab"]
        required_settings = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        if (
            config["normalizer"]
            or not required_settings.items() <= pre_tokenizer.items()
            or " " in "".join(special_tokens)
        ):
            raise ValueError(f"{path} is no plain byte-level BPE")
        merge_ids = [
            vocab["".join(merge).replace(" ", "")]
            for merge in config["model"]["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(f"the ids in {path} do not follow the order of its merges")
        non_printable_bytes = [
            byte for byte in range(256) if byte not in PRINTABLE_BYTES
        ]
        codepoint_to_byte = dict(enumerate(non_printable_bytes, 0x100))
        regular_tokens = (
            (token, token_id)
            for token, token_id in vocab.items()
            if token not in special_tokens
        )
        return cls(
            {
                token.translate(codepoint_to_byte).encode("latin-1"): token_id
                for token, token_id in regular_tokens
            },
            special_tokens,
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        separator_id = max(*self.ranks.values(), *self.special.values()) + 1
        special_tokens = {**self.special, SEPARATOR: separator_id}
        return tiktoken.Encoding(
            "",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each UTF-8 text as uint32 token ids. Invalid byte sequences are replaced with U+FFFD."""
        data = RaggedArray.of_bytes(texts)
        is_visible = (data.values > 0x20) & (data.values < 0x80)
        is_boundary = np.zeros(len(data.values) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & (data.values[1:] == 0x20)
        is_boundary[data.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = RaggedArray(data.values, boundaries).to_bytes().dictionary_encode()
        chunk_tokens = RaggedArray.of_lists(
            self._merge(chunks.dictionary).to_lists().take(chunks.indices)
        )
        return RaggedArray(
            chunk_tokens.values,
            chunk_tokens.offsets[np.searchsorted(boundaries, data.offsets)],
        )

    def _merge(self, chunks: pa.Array) -> RaggedArray:
        delimited_chunks = pc.binary_join_element_wise(chunks, b"", SEPARATOR.encode())
        text = (
            RaggedArray.of_bytes(delimited_chunks)
            .values.tobytes()
            .decode(errors="replace")
        )
        token_ids = self._encoding.encode_to_numpy(text, allowed_special="all")
        is_separator = token_ids == self._encoding.encode_single_token(SEPARATOR)
        return RaggedArray(
            token_ids, np.append(0, np.flatnonzero(is_separator) + 1)
        ).where(~is_separator)
