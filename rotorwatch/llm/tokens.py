"""Encode texts as token ids with a `tokenizers` file, caching by word if the result is the same."""

import json
import struct

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rotorwatch.llm.arrays import Words

ID_BYTES = 4
REMEMBERED_BYTES = 24 << 20

_LOT_BYTES = 256 << 10
_REMEMBERED = pa.schema({"word": pa.string(), "ids": pa.binary()})
_SIGNS = ".,;:!?"

# Preprocessing used by word-level BPE tokenizers: normalise, lowercase, and split into letter runs,
# single digits and symbol runs. With this configuration, each word can be encoded independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORDWISE_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def id_bytes(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes text using a JSON tokenizer definition, without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = (
            _WordIdCache(self._tokenizer)
            if _supports_per_word_encoding(json.loads(definition))
            else None
        )

    def encode(self, text: bytes) -> bytes:
        """Return the token ids of a UTF-8 text, packed with `id_bytes`."""
        return self.encode_all(pa.array([text], pa.string()))[0]

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text in a block, packed with `id_bytes`."""
        if self._words is None:
            return [
                _encode_full_text(self._tokenizer, text) for text in texts.to_pylist()
            ]
        words = Words.of(texts)
        dict_encoded = words.spelled().dictionary_encode()
        ids = self._words.of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()


class _WordIdCache:
    """FIFO cache of token ids by word, limited to `REMEMBERED_BYTES`.

    The cache outlives the task, so it uses Arrow arrays, which need far less memory than a dict.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._lots: list[pa.RecordBatch] = []

    def of(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids, looking up letters and trailing punctuation separately."""
        stems = pc.ascii_rtrim(words, _SIGNS)
        # Outside Latin-1, normalising the last letter can leave a mark that joins the punctuation.
        ends_in_latin1 = pc.less_equal(pc.utf8_slice_codeunits(stems, -1), "\xff")
        can_split = pc.and_(pc.utf8_is_alpha(stems), ends_in_latin1)
        punctuation = pc.replace_substring_regex(words, f"^[^{_SIGNS}]+", "")
        stems_and_suffixes = [
            pc.if_else(can_split, pc.ascii_lower(stems), words),
            pc.if_else(can_split, punctuation, ""),
        ]
        parts = pa.concat_arrays(stems_and_suffixes).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        cached = pa.Table.from_batches(self._lots, _REMEMBERED)
        cached = cached.filter(pc.is_in(cached["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, cached["word"])))
        batch = pa.record_batch(
            [misses, list(map(self._encode, misses.to_pylist()))], schema=_REMEMBERED
        )
        self._remember(batch)
        cached = pa.Table.from_batches([*cached.to_batches(), batch])
        return cached["ids"].take(pc.index_in(words, cached["word"])).combine_chunks()

    def _remember(self, batch: pa.RecordBatch) -> None:
        if self._lots and self._lots[-1].nbytes < _LOT_BYTES:
            batch = pa.concat_batches([self._lots.pop(), batch])
        self._lots.append(batch)
        while (
            sum(cached_batch.nbytes for cached_batch in self._lots) > REMEMBERED_BYTES
        ):
            del self._lots[0]

    def _encode(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return id_bytes([token.id for token in self._model.tokenize(word)])
        return _encode_full_text(self._tokenizer, word)


def _encode_full_text(tokenizer: Tokenizer, text: str) -> bytes:
    return id_bytes(tokenizer.encode(text, add_special_tokens=False).ids)


def _supports_per_word_encoding(definition: dict) -> bool:
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and all("<" in token and token.split() == [token] for token in added_tokens)
    )
