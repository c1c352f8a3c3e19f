"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

import os
import re
from collections.abc import Sequence
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from fitloom.llm.text_arrays import (
    SPACE,
    WHITE_SPACE,
    TokenizedTexts,
    lengths_to_offsets,
)
from fitloom.operators.batches import register_pickle_by_value

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Size of the per-task word cache: 2**SLOT_BITS slots (32 MB) and up to MAX_KNOWN_IDS token ids (24 MB).
SLOT_BITS = 21
MAX_KNOWN_IDS = 6 * 2**20
CACHE_SLOT_DTYPE = np.dtype([("hash", "u8"), ("first", "i4"), ("count", "i4")])

WORDS_PER_CALL = 256
WORD_SEPARATOR = b"~"
IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
PROBE_WORDS = (
    "It's",
    "A",
    "café,",
    "12",
    "34",
    "--",
    "?",
    "\u0301x",
    "'s",
    "new",
    "york.",
    "e.g.,",
    "so,",
    "~",
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition. Defaults to the word-level tokenizer in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class TextEncoder:
    """Encodes texts as uint32 token ids, without special tokens, padding or truncation.

    If no token spans whitespace or joins a letter to a period or comma, a text's ids are the concatenation of its
    words' ids. Each distinct word is then encoded once and cached by hash, which is several times faster. Probe texts
    determine whether the tokenizer supports this (``goes_by_words``); otherwise texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._slots = np.zeros(2**SLOT_BITS, CACHE_SLOT_DTYPE)
        self._known_ids = np.empty(MAX_KNOWN_IDS, "<u4")
        self._n_known = 0
        self._divider = self._encode(WORD_SEPARATOR)

        probes = [
            bytes([space]).join([b"", *map(str.encode, PROBE_WORDS), b"", b""])
            for space in WHITE_SPACE
        ]
        added_token_text = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self.goes_by_words = (
            len(self._divider) == 1
            and not re.search(r"[\s.,]", added_token_text)
            and all(
                map(np.array_equal, self._by_words(probes), map(self._encode, probes))
            )
        )

    def __call__(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        return (
            self._by_words(texts)
            if self.goes_by_words
            else list(map(self._encode, texts))
        )

    def _encode(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _by_words(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        if self._n_known > MAX_KNOWN_IDS:
            self._slots[:], self._n_known = 0, 0
        words = TokenizedTexts(
            _separate_punctuation(texts), WHITE_SPACE, keep_case=True
        )
        hashes = words.hashes()
        slot_indices = (hashes >> (64 - SLOT_BITS)).view(np.int64)
        entries = self._slots.take(slot_indices)
        if len(misses := (entries["hash"] != hashes).nonzero()[0]):
            _, unique_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[unique_indices]
            spans = zip(
                words.starts[unique_misses].tolist(), words.ends[unique_misses].tolist()
            )
            new_entries = self._learn(
                hashes[unique_misses], [words.data[start:end] for start, end in spans]
            )
            self._slots[slot_indices[unique_misses]], entries[misses] = (
                new_entries,
                new_entries.take(inverse),
            )
        offsets = lengths_to_offsets(entries["count"])
        ids = self._known_ids.take(
            (entries["first"] - offsets[:-1]).repeat(entries["count"])
            + np.arange(offsets[-1])
        )
        return [
            ids[start:end] for start, end in pairwise(offsets[words.bounds].tolist())
        ]

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Encode the words, append their token ids to the cache, and return a cache entry for each word."""
        ids, counts = map(
            np.concatenate,
            zip(*map(self._encode_words, batched(words, WORDS_PER_CALL))),
        )
        start, self._n_known = self._n_known, self._n_known + len(ids)
        if self._n_known > len(self._known_ids):
            self._known_ids.resize(self._n_known, refcheck=False)
        self._known_ids[start : self._n_known] = ids
        return np.rec.fromarrays(
            [hashes, start + lengths_to_offsets(counts)[:-1], counts], CACHE_SLOT_DTYPE
        )

    def _encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, Sequence[int]]:
        """Return the concatenated token ids and the token count of each word.

        Uses a single tokenizer call, falling back to one call per word if any word contains the separator token.
        """
        ids = self._encode((b" %b " % WORD_SEPARATOR).join(words))
        separator_indices = (ids == self._divider).nonzero()[0]
        if len(separator_indices) == len(words) - 1:
            return (
                np.delete(ids, separator_indices),
                np.diff(separator_indices, prepend=-1, append=len(ids)) - 1,
            )
        ids_per_word = list(map(self._encode, words))
        return np.concatenate(ids_per_word), list(map(len, ids_per_word))


def _separate_punctuation(texts: Sequence[bytes]) -> list[bytes]:
    """Insert a space between a letter and a following period or comma to avoid caching punctuated word variants."""
    data = np.frombuffer(b"\xff".join(texts), np.uint8)
    punct_idx = ((data[1:] == ord(".")) | (data[1:] == ord(","))).nonzero()[0] + 1
    punct_idx = punct_idx[IS_LETTER[data[punct_idx - 1]]]
    spaced = np.insert(data, punct_idx, SPACE).tobytes()
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    return [
        spaced[start : end - 1]
        for start, end in pairwise((offsets + punct_idx.searchsorted(offsets)).tolist())
    ]


register_pickle_by_value(__name__)
