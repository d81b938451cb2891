"""Batch tokenization using a tokenizer definition from the `tokenizers` library."""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from soilbreath.llm.arrays import (
    concatenated_ranges,
    iter_values,
    iter_chunks,
    lengths_to_offsets,
)
from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

TOKEN_TYPE = np.dtype("<u4")
_WORDS_PER_CALL = 512
# The byte-level BPE pre-tokenization regex, and the bytes its vocabularies map to themselves.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Regex engines built on different Unicode versions may disagree on how to classify characters
# outside Latin, Greek, Cyrillic, punctuation and common Han.
_UNSTABLE_CHARACTER_PATTERN = r"[^\x00-\u052f\u2000-\u205f\u4e00-\u9fa5]"
_SEPARATOR = "\U0010ffff"


class BatchEncoder:
    """Encodes batches to the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level BPE never merges across word boundaries, so with these tokenizers each distinct word
    in a batch is encoded only once. Where possible, words are encoded with the same merges in
    `tiktoken`, which is much faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _preserves_word_boundaries(config)
        self._by_rank = (
            _to_tiktoken_encoding(config["model"]) if self._by_word else None
        )
        added_token_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._needs_tokenizer = re.compile(
            "|".join([_UNSTABLE_CHARACTER_PATTERN, *added_token_patterns])
        ).search
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Texts must be valid UTF-8 bytes."""
        if self._by_word and len(texts):
            return self._encode_by_word(texts)
        return (self._ids(text.decode()) for text in iter_values(texts))

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        word_chunks, text_starts_by_chunk = zip(
            *map(_split_words, iter_chunks(iter_values(texts)))
        )
        encoded_chunks = pa.chunked_array(word_chunks).dictionary_encode().chunks
        del word_chunks
        ids, word_offsets = self._encode_words(encoded_chunks[0].dictionary)
        for chunk, text_starts in zip(
            encoded_chunks, text_starts_by_chunk, strict=True
        ):
            word_indices = chunk.indices.to_numpy()
            starts = word_offsets[word_indices]
            lengths = word_offsets[word_indices + 1] - starts
            chunk_ids = ids[concatenated_ranges(starts, lengths)]
            yield from np.split(chunk_ids, lengths_to_offsets(lengths)[text_starts[1:]])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words, and each word's offset into them."""
        ids, token_counts = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            ids.append(self._word_ids(batch))
            word_starts = lengths_to_offsets([len(word) for word in batch])
            token_starts = lengths_to_offsets(self._token_bytes[ids[-1]])
            token_counts.append(np.diff(np.searchsorted(token_starts, word_starts)))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(token_counts))

    def _word_ids(self, words: np.ndarray) -> np.ndarray:
        if not self._by_rank or self._needs_tokenizer(b"".join(words).decode()):
            return self._ids([word.decode() for word in words])
        delimited_text = _SEPARATOR.encode().join(words).decode()
        ids = self._by_rank.encode_to_numpy(delimited_text, allowed_special="all")
        return ids[ids != self._by_rank.max_token_value]

    def _ids(self, text: str | list[str]) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_TYPE)


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["model"].get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and not config["model"].get("end_of_word_suffix")
        and not config["model"].get("continuing_subword_prefix")
        and all(_is_plain_added_token(token) for token in config["added_tokens"])
    )


def _to_tiktoken_encoding(model: dict) -> tiktoken.Encoding | None:
    """Convert a BPE model to `tiktoken`, or return None if its ids are not in merge order."""
    vocabulary = model["vocab"]
    merge_ids = [vocabulary["".join(pair).replace(" ", "")] for pair in model["merges"]]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return None
    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = dict(enumerate(unprintable_bytes, 256))
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if rank < 256 + len(merge_ids)
    }
    return tiktoken.Encoding(
        "",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={_SEPARATOR: len(ranks)},
    )


def _is_plain_added_token(token: dict) -> bool:
    is_visible_ascii = all("!" <= character <= "~" for character in token["content"])
    return is_visible_ascii and not (token["lstrip"] or token["rstrip"])


def _split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the texts' words, including leading spaces, and the index of each text's first word.

    A space next to a visible ASCII character always starts a token, regardless of other context.
    A trailing empty word is appended so that the result is never empty.
    """
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    text_starts = lengths_to_offsets([len(text) for text in texts])
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-2] = (data[1:-1] == 0x20) & (
        is_visible_ascii[:-2] | is_visible_ascii[2:]
    )
    is_word_start[text_starts] = True
    word_offsets = np.append(np.flatnonzero(is_word_start), len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(word_offsets, text_starts[:-1])
