"""Tokenizer files, and where a text may be cut without changing its tokens.

The parts between such cuts are pre-tokens. Most of them recur, so encoding each one once is several
times faster than encoding whole texts, and gives the same ids. A tokenizer for which no cut can be
shown to be safe gets whole texts as its pre-tokens.
"""

import json
import os
from collections.abc import Iterable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from cartpulse.llm.arrays import to_list_array, sizes_to_offsets
from cartpulse.llm.texts import concat_utf8, split_at_offsets

ID_BYTES = 4

_SPACE = ord(" ")

# The first bytes of all white space characters beyond ASCII.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"

# How sentencepiece spells a space.
_WORD_BOUNDARY_MARKER = "▁"

_PRE_TOKENS_PER_CALL = 64

_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHED_LENGTH = 64


def _split_pre_tokens(
    data: bytes, offsets: np.ndarray, cuts: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = begins[cuts] = True
    edges = np.flatnonzero(begins)
    return split_at_offsets(data, edges), np.searchsorted(edges, offsets)


def _is_byte_lossless(model: dict) -> bool:
    """Whether a model's tokens always add up to exactly the bytes that it was given."""
    if model.get("type") != "BPE" or model.get("dropout"):
        return False
    affixed = model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
    alphabet = tokenizers.pre_tokenizers.ByteLevel.alphabet()
    return not affixed and all(byte in model["vocab"] for byte in alphabet)


def _to_list(strings: pa.Array) -> list:
    return strings.to_numpy(zero_copy_only=False).tolist()


def _flatten_ids(id_lists: Iterable[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(id_lists), "<u4")


class JsonVocabulary:
    """A file of the `tokenizers` library. Special strings inside a text keep their special ids."""

    def __init__(self, content: bytes):
        self.content = content
        spec = json.loads(content)
        splitter = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        self.cuts_at_spaces = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter["add_prefix_space"]
            and not spec["normalizer"]
            and _is_byte_lossless(spec["model"])
            and not any(
                " " in one["content"] or one["lstrip"] or one["rstrip"] for one in added
            )
        )
        self.added_leads = bytes(one["content"].encode()[0] for one in added)

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self.content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """How many bytes each id stands for. Byte-level entries spell a byte as one character."""
        entries = self._tokenizer.get_vocab()
        sizes = np.zeros(max(entries.values()) + 1, np.int64)
        sizes[list(entries.values())] = list(map(len, entries))
        for entry, added in self._tokenizer.get_added_tokens_decoder().items():
            sizes[entry] = len(added.content.encode())
        return sizes

    def _is_cut(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The byte-level pattern restarts at a space, unless a blank or an added token follows."""
        starts_word = np.full(256, self.cuts_at_spaces)
        starts_word[[*range(_SPACE + 1), *_WIDE_SPACE_LEADS, *self.added_leads]] = False
        return (codes[at] == _SPACE) & starts_word[codes[at + 1]]

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """All pre-tokens, and where each text's begin."""
        data, offsets = concat_utf8(texts)
        codes = np.frombuffer(data, np.uint8)
        spaces = np.flatnonzero(codes[:-1] == _SPACE)
        return _split_pre_tokens(data, offsets, spaces[self._is_cut(codes, spaces)])

    def _encode_each(self, texts: pa.StringArray) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            _to_list(texts), add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def encode(self, pre_tokens: pa.StringArray) -> pa.ListArray:
        """The ids of each pre-token.

        A call costs the library more than a word does. So pre-tokens are strung together wherever
        they could be cut apart again, and their ids are told apart by the bytes that they cover.
        """
        if not self.cuts_at_spaces:
            return pa.array(self._encode_each(pre_tokens), pa.list_(pa.uint32()))
        data, offsets = concat_utf8(pre_tokens)
        joins = self._is_cut(np.frombuffer(data + bytes(2), np.uint8), offsets)
        joins[:-1] &= np.diff(offsets) > 1
        joins[::_PRE_TOKENS_PER_CALL] = False
        ids = _flatten_ids(self._encode_each(split_at_offsets(data, offsets[~joins])))
        return to_list_array(
            ids,
            np.diff(np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)),
        )

    def strings(self) -> list[str]:
        """The text of the vocabulary's entries."""
        entries = [[entry] for entry in range(self._tokenizer.get_vocab_size())]
        return self._tokenizer.decode_batch(entries, skip_special_tokens=False)


class PieceVocabulary:
    """A model of the `sentencepiece` library.

    Every pre-token begins with one extra space, which stands for the mark that the model puts
    before whatever it encodes.
    """

    def __init__(self, content: bytes):
        self.content = content
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        # A model that rewrites any character could make a space of it, or drop it beside one.
        probe = "  ".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x10000)]))
        rewrites = model.normalize(probe) != f" {probe}".replace(
            " ", _WORD_BOUNDARY_MARKER
        )
        pieces = model.id_to_piece(list(range(model.vocab_size())))
        self.cuts_at_spaces = not (
            rewrites
            or any(
                _WORD_BOUNDARY_MARKER in one.lstrip(_WORD_BOUNDARY_MARKER)
                for one in pieces
            )
        )

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """All pre-tokens, and where each text's begin.

        No piece has a mark after another character, so no merge crosses the start of a run of
        spaces. A text's last byte is not cut off, since the model encodes nothing as no token.
        """
        data, offsets = concat_utf8(texts, b" ")
        codes = np.frombuffer(data, np.uint8)
        safe = (codes == _SPACE) & self.cuts_at_spaces
        safe[1:] &= (codes[:-1] != _SPACE) & (
            codes[:-1] != _WORD_BOUNDARY_MARKER.encode()[-1]
        )
        safe[offsets[1:] - 1] = False
        return _split_pre_tokens(data, offsets, np.flatnonzero(safe))

    def encode(self, pre_tokens: pa.StringArray) -> pa.ListArray:
        """The ids of each pre-token."""
        unmarked = _to_list(pc.utf8_slice_codeunits(pre_tokens, 1))
        return pa.array(
            self._model.encode(unmarked, num_threads=1), pa.list_(pa.uint32())
        )

    def strings(self) -> list[str]:
        """The text of the vocabulary's entries that can be a pre-token."""
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        return [
            piece.replace(_WORD_BOUNDARY_MARKER, " ")
            for piece in pieces
            if piece.startswith(_WORD_BOUNDARY_MARKER)
        ]


Vocabulary = JsonVocabulary | PieceVocabulary


def read_vocabulary(path: str) -> Vocabulary:
    """Read a `.json` or `.model` file. Its content goes to the tasks, which need no copy of it."""
    kind = PieceVocabulary if path.endswith(".model") else JsonVocabulary
    return kind(Path(path).read_bytes())


class CachingEncoder:
    """Runs a vocabulary's merges, and remembers the outcome for a bounded number of pre-tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def ids(self, pre_tokens: pa.StringArray) -> pa.BinaryArray:
        """The ids of each pre-token, as little-endian unsigned 32-bit integers."""
        if len(self.known) > _MAX_CACHE_ENTRIES:
            self.known.clear()
        found = pa.array(list(map(self.known.get, _to_list(pre_tokens))), pa.binary())
        new = pre_tokens.filter(found.is_null())
        encoded = self.vocabulary.encode(new)
        data = encoded.flatten().to_numpy().astype("<u4").tobytes()
        ids = split_at_offsets(data, ID_BYTES * encoded.offsets.to_numpy()).view(
            pa.binary()
        )
        is_short = pc.binary_length(new).to_numpy() <= _MAX_CACHED_LENGTH
        self.known.update(
            zip(_to_list(new.filter(is_short)), _to_list(ids.filter(is_short)))
        )
        return pc.replace_with_mask(found, found.is_null(), ids)
