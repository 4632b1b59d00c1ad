"""Count and encode tokens with a ``tokenizers`` or ``sentencepiece`` vocabulary file.

Texts are split at boundaries the tokenizer cannot merge across: before ASCII whitespace that
follows non-whitespace. A text's token ids are then the concatenated ids of its segments. The
tokenizer never receives a long text at once and encodes each distinct segment only once per worker,
which is several times faster than encoding whole texts. Texts are not split unless that is known to
be safe for the tokenizer, and a run without whitespace is always encoded whole.
"""

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from pricelake.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    slice_by_bytes,
    to_byte_buffer,
    map_texts,
    lengths_to_offsets,
    segment_sums,
)
from pricelake.llm.corpus import text_or_empty

ENCODING_BATCH_BYTES = 4 * 2**20

_MEMO_BYTES = 48 * 2**20
_LIBRARY_BATCH_BYTES = 2**16

_ASCII_SPACES = b" \t\n\v\f\r"
_UNICODE_SPACES = [chr(code) for code in range(0x80, 0x3001) if chr(code).isspace()]
# Whitespace in older Unicode versions, and the SentencePiece space marker.
_UNICODE_SPACES += ["\N{MONGOLIAN VOWEL SEPARATOR}", "▁"]

# Tokenizer pipeline steps that process each side of a segment boundary independently.
_LOCAL_STEPS = {"NFC", "NFD", "Lowercase", "ByteLevel", "Digits", "Punctuation"}
_SPACE_COLLAPSING = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Leading pre-tokenizers that always split at a segment boundary.
_SPLITTING_STEPS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = ENCODING_BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without a shuffle.

    No special tokens are added, and nothing is truncated or padded. Special token strings within a
    text are counted as the library encodes them. Null and empty texts have no tokens.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.get().lengths(texts))

    return docs.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        map_texts(text_or_empty(), count_batch_tokens, "long", batch_bytes).alias(
            "n_tokens"
        ),
    )


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> WorkerSingleton:
    """Create a per-worker ``Encoder``. The file is broadcast, so executors need no local copy."""
    path = Path(tokenizer_path)
    if path.suffix not in _TOKENIZERS_BY_EXTENSION:
        raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")
    return WorkerSingleton(spark, Encoder, path.suffix, path.read_bytes())


class Encoder:
    """Encodes batches of texts segment by segment, with a bounded cache of encoded segments."""

    def __init__(self, suffix: str, definition: bytes):
        self._library = _TOKENIZERS_BY_EXTENSION[suffix](definition)
        self._segments = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return self._look_up(texts)[1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        cache_indices, lengths = self._look_up(texts)
        return self._ids.take(cache_indices).flatten().to_numpy(), lengths

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        segments, offsets = split_segments(
            self._library.prepare(texts), self._library.cut_before
        )
        dict_encoded = segments.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        return cache_indices, segment_sums(
            self._ids.value_lengths().to_numpy()[cache_indices], offsets
        )

    def _remember(self, unique_segments: pa.Array) -> np.ndarray:
        """Cache segments and return their indices. A full cache first evicts all other segments."""
        batch_indices = (
            pc.index_in(self._segments, unique_segments).fill_null(-1).to_numpy()
        )
        if self._segments.nbytes + self._ids.nbytes > _MEMO_BYTES:
            in_use = batch_indices >= 0
            self._segments, self._ids = self._segments.filter(in_use), self._ids.filter(
                in_use
            )
            batch_indices = batch_indices[in_use]
        cache_indices = np.full(len(unique_segments), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached = unique_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(
            len(uncached)
        )
        encoded = (
            self._encode(uncached[rows])
            for rows in slice_by_bytes(uncached, _LIBRARY_BATCH_BYTES)
        )
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._segments = pa.concat_arrays([self._segments, uncached])
        pa.default_memory_pool().release_unused()
        return cache_indices

    def _encode(self, segments: pa.Array) -> pa.Array:
        raw = segments.to_numpy(zero_copy_only=False)
        token_ids = self._library.encode(
            [segment.decode(errors="replace") for segment in raw]
        )
        offsets = lengths_to_offsets(np.fromiter(map(len, token_ids), np.int64)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(token_ids), np.uint32)
        )


def split_segments(texts: pa.Array, delimiters: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each delimiter byte that does not follow ASCII or Unicode whitespace.

    Returns the segments of all texts and each text's offset into those segments.
    """
    data, offsets = to_byte_buffer(texts)
    splits = np.flatnonzero((data[1:] <= 0x20) & (data[:-1] > 0x20)) + 1
    splits = splits[np.isin(np.arange(256), list(delimiters))[data[splits]]]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[splits] = True
    # Checking only the last two bytes is safe: a false whitespace match just skips a split.
    after_multibyte = splits[data[splits - 1] >= 0x80]
    space_suffixes = [
        int.from_bytes(space.encode()[-2:], "big") for space in _UNICODE_SPACES
    ]
    is_start[
        after_multibyte[
            np.isin(
                data[after_multibyte - 2].astype(int) << 8 | data[after_multibyte - 1],
                space_suffixes,
            )
        ]
    ] = False
    is_start[offsets] = True
    bounds = np.flatnonzero(is_start)
    return to_binary_array(data, bounds), np.searchsorted(bounds, offsets)


class _JsonTokenizer:
    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.cut_before = (
            _ASCII_SPACES if self._splits_at_spaces(json.loads(definition)) else b""
        )

    def prepare(self, texts: pa.Array) -> pa.Array:
        return texts

    def encode(self, segments: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            segments, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    @staticmethod
    def _splits_at_spaces(definition: dict) -> bool:
        def get_steps(stage: str, sequence_key: str) -> list[dict]:
            config = definition.get(stage)
            return config.get(sequence_key, [config]) if config else []

        first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [
            {}
        ]
        normalizers = [
            step
            for step in get_steps("normalizer", "normalizers")
            if step != _SPACE_COLLAPSING
        ]
        return (
            any(step.items() <= first_step.items() for step in _SPLITTING_STEPS)
            and all(step["type"] in _LOCAL_STEPS for step in remaining_steps)
            and all(
                step["type"] in _LOCAL_STEPS - {"ByteLevel"} for step in normalizers
            )
            and not any(
                token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
                for token in definition.get("added_tokens", [])
            )
        )


class _SentencePieceTokenizer:
    """Adapts SentencePiece to encode texts segment by segment.

    SentencePiece prepends a space to every input, which is only correct for a text's first segment.
    Instead, this class adds that space to each text, then encodes each segment after a dummy prefix
    whose tokens are dropped.
    """

    def __init__(self, definition: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        adds_space = self._model.encode("a", out_type=str)[0].startswith("▁")
        can_split = adds_space and not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.cut_before, self._anchor = (b" ", "a") if can_split else (b"", "")

    def prepare(self, texts: pa.Array) -> pa.Array:
        prefixed = pc.binary_replace_slice(texts, 0, 0, self.cut_before)
        return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)

    def encode(self, segments: list[str]) -> list[list[int]]:
        prefix_length = len(self._model.encode(self._anchor))
        prefixed = [self._anchor + segment for segment in segments]
        return [
            ids[prefix_length:] for ids in self._model.encode(prefixed, num_threads=1)
        ]


_TOKENIZERS_BY_EXTENSION = {".json": _JsonTokenizer, ".model": _SentencePieceTokenizer}
