"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
WORDS_PER_CALL = 128

# Regex used by the byte-level pre-tokenizer.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches anything outside Latin, Greek, Cyrillic, general punctuation, kana, common Han characters and Hangul.
_UNSUPPORTED_CHARS = re.compile(r"[^\x00-ӿ - 　-ヿ一-龥가-힣]")


def get_default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class TokenEncoder:
    """Encodes each text without adding special tokens, then appends `end_id`.

    Standard byte-level BPE always splits before a space that is followed by a non-whitespace character.
    With such a tokenizer, each distinct word in a batch is encoded once and `tiktoken` runs the merges.
    This produces the same ids several times faster.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._id_type = np.dtype(
            "<u2" if max(len(self._token_bytes) - 1, end_id) < 2**16 else "<u4"
        )
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_rank = _to_tiktoken_encoding(self._tokenizer)

        # Lookup table by byte value: whether a preceding space is guaranteed to start a word.
        self._begins_word = np.zeros(256, bool)
        if self._by_rank:
            self._begins_word[0x21:] = True
            # Exclude the lead bytes of Unicode whitespace and of added tokens, which are split out first.
            self._begins_word[
                [0xC2, 0xE1, 0xE2, 0xE3, *(ord(token[0]) for token in self._added)]
            ] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. Nulls are treated as empty."""
        data, text_offsets = _get_utf8_buffers(texts.fill_null(""))
        word_offsets = self._cuts(data, text_offsets)
        words = pa.Array.from_buffers(
            pa.string(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.insert(
            ids.values.to_numpy(), token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(data[1:])] = (data[:-1] == 0x20) & self._begins_word[data[1:]]
        # Don't split on a text's trailing space, since the next byte belongs to another text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary).astype(np.int32)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated chunks, then split the ids per word using the tokens' byte lengths."""
        data, byte_offsets = _get_utf8_buffers(words)
        starts = byte_offsets[:-1]
        has_leading_space = (np.diff(byte_offsets) > 1) & (data[starts] == 0x20)
        can_concatenate = (
            has_leading_space & self._begins_word[data.take(starts + 1, mode="clip")]
        )
        can_concatenate[::WORDS_PER_CALL] = False
        id_chunks = [np.empty(0, self._id_type)]
        token_offsets = np.zeros(len(byte_offsets), np.int32)
        for start, end in pairwise(
            [*np.flatnonzero(~can_concatenate).tolist(), len(words)]
        ):
            id_chunks.append(
                self._ids(
                    data[byte_offsets[start] : byte_offsets[end]].tobytes().decode()
                )
            )
            if end - start > 1:
                token_byte_ends = byte_offsets[start] + np.cumsum(
                    self._token_bytes[id_chunks[-1]]
                )
                token_offsets[start + 1 : end] = token_offsets[start] + np.searchsorted(
                    token_byte_ends, byte_offsets[start + 1 : end], "right"
                )
            token_offsets[end] = token_offsets[start] + len(id_chunks[-1])
        return pa.ListArray.from_arrays(token_offsets, np.concatenate(id_chunks))

    def _ids(self, text: str) -> np.ndarray:
        # The two libraries may use different Unicode versions and so classify newer characters differently.
        if (
            self._by_rank
            and not _UNSUPPORTED_CHARS.search(text)
            and not any(token in text for token in self._added)
        ):
            return self._by_rank.encode_to_numpy(text).astype(self._id_type)
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self._id_type,
        )


def _to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Convert the tokenizer to a `tiktoken` encoding, or return None if it is not standard byte-level BPE.

    Merging by the rank of the merged token is equivalent to applying a merge list when the ids follow
    the list's order and every token encodes to itself.
    """
    config = json.loads(tokenizer.to_str())
    alphabet = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    model = config["model"]
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = config["added_tokens"]
    tokens = [*map(chr, alphabet), *map("".join, model.get("merges", ()))]
    is_compatible = (
        model["type"] == "BPE"
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space or config["normalizer"] or model["dropout"]
        )
        and all(re.fullmatch("[!-~]+", token["content"]) for token in added_tokens)
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and all(
            [subword.value for subword in tokenizer.model.tokenize(token)] == [token]
            for token in tokens
        )
        and all(
            model["vocab"][prev_token] < model["vocab"][next_token]
            for prev_token, next_token in pairwise(tokens[256:])
        )
    )
    if not is_compatible:
        return None
    # Byte-level BPE maps printable bytes to themselves and the rest, in order, to code points from 256 up.
    code_point_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in alphabet), start=256)
    )
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated UTF-8 bytes, along with their offsets."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
