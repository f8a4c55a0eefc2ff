"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from forecourt.llm.arrays import Ragged, chunk_by_weight, concat_ranges
from forecourt.llm.corpus import frugal, valid_utf8_text, with_identity
from forecourt.llm.texts import WHITE_SPACE, text_blocks

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_BLOCK_BYTES = 1 << 22
_ENCODED_BYTES = 1 << 16
_CACHE_BYTES = 1 << 25
# A plain word is a stem of Latin-1 letters with optional trailing punctuation.
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
_LETTERS = _CAPITALS + _CAPITALS.lower() + "ßÿ"
_PUNCTUATION = ".,;:!?"


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each row, append `end_id` and return chunks as (doc_id, piece, start, length, ids).

    Only documents longer than `max_tokens` are split, into full chunks and a remainder. `ids` holds
    little-endian unsigned integers of `id_bytes` bytes each. Null or empty text produces only the
    end token, and duplicate rows each produce their own chunks. The `tokenizers` file is read on
    the driver and broadcast to the executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = f"<u{id_bytes}"
    if (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        > np.iinfo(id_type).max
    ):
        raise ValueError(f"The tokenizer's ids do not fit into {id_bytes} bytes.")
    # Workers reuse broadcast values, so the encoder's word cache persists across tasks.
    encoder = docs.sparkSession.sparkContext.broadcast(_Encoder(tokenizer_json))

    @frugal
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in text_blocks(batches, _BLOCK_BYTES):
            tokens = encoder.value.encode(rows["text"])
            ids = np.insert(tokens.values, tokens.offsets[1:], end_id)
            sizes = tokens.counts + 1
            counts = -(-sizes // max_tokens)
            row_idx = np.repeat(np.arange(len(rows)), counts)
            chunk_idx = concat_ranges(0, counts)
            lengths = np.minimum(sizes[row_idx] - chunk_idx * max_tokens, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_tokens,
                    "length": lengths,
                    "ids": Ragged.from_counts(
                        ids.astype(id_type, copy=False), lengths
                    ).to_binary(),
                }
            )

    return (
        with_identity(docs)
        .select("doc_id", valid_utf8_text())
        .mapInArrow(tokenize_batches, _CHUNK_SCHEMA)
    )


class _Encoder:
    """Encodes each distinct word once if the tokenizer drops whitespace, otherwise whole texts.

    If the tokenizer also lowercases and splits letters from `_PUNCTUATION`, words like "Word," and
    "word." are assembled from the token ids of their stem and punctuation. Encoding a new stem
    then requires only the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._tokenizer: Tokenizer | None = None
        self._for_stems: Tokenizer | None = None
        self._by_word = False
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids, without adding special tokens."""
        if self._tokenizer is None:
            self._load()
        if not self._by_word:
            return Ragged.from_lists(_tokenize(self._tokenizer, texts))
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        ids = Ragged.from_lists(
            self._encode_words(encoded.dictionary).take(encoded.indices)
        )
        return Ragged(ids.values, ids.offsets[words.offsets.to_numpy()])

    def _load(self) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        words = ["Déjà", "it's", "12", "34", "(a)", "", "...", "z"]
        per_word_ids = _tokenize(self._tokenizer, pa.array(words)).flatten().to_pylist()
        joined_ids = _tokenize(
            self._tokenizer, pa.array([sep.join(words) for sep in WHITE_SPACE])
        )
        self._by_word = all(ids == per_word_ids for ids in joined_ids.to_pylist())
        self._for_stems = _stem_tokenizer(self._tokenizer)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words, handling stems and punctuation separately where possible."""
        if self._for_stems is None:
            return self._look_up(words)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        is_plain = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        encoded = pa.concat_arrays(
            [stems, pc.if_else(is_plain, suffixes, "")]
        ).dictionary_encode()
        interleaved_idx = encoded.indices.to_numpy().reshape(2, -1).ravel("F")
        ids = Ragged.from_lists(self._look_up(encoded.dictionary).take(interleaved_idx))
        return Ragged(ids.values, ids.offsets[::2]).to_lists()

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, caching new words until the cache is full."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(positions >= 0)
        is_new = np.ones(len(words), bool)
        is_new[positions[cache_hits]] = False
        is_stem = np.zeros(len(words), bool)
        if self._for_stems is not None:
            is_stem = pc.equal(pc.utf8_ltrim(words, _LETTERS), "").to_numpy(
                zero_copy_only=False
            )
        stem_idx = np.flatnonzero(is_new & is_stem)
        other_idx = np.flatnonzero(is_new & ~is_stem)
        new_idx = np.concatenate((stem_idx, other_idx))
        new_ids = [
            _tokenize(self._for_stems, words.take(stem_idx)),
            _tokenize(self._tokenizer, words.take(other_idx)),
        ]
        ids = pa.concat_arrays([self._ids.take(cache_hits), *new_ids])
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words = pa.concat_arrays(
                [self._words, words.take(new_idx).cast(pa.string())]
            )
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return ids.take(np.argsort(np.concatenate((positions[cache_hits], new_idx))))


def _stem_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Build a minimal tokenizer for stems from the same model, or return None if unsupported.

    Requires that preprocessing only lowercases a plain word and splits it after its stem.
    """
    normalizer = tokenizer.normalizer
    splitter = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    looks_plain = (
        not token.content.strip(_LETTERS + _PUNCTUATION) for token in added_tokens
    )
    if normalizer is None or splitter is None or any(looks_plain):
        return None

    def split(text: str) -> list[str]:
        return [
            part
            for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))
        ]

    stem_tokenizer = Tokenizer(tokenizer.model)
    stem_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    ((stem, _),) = stem_tokenizer.pre_tokenizer.pre_tokenize_str(_LETTERS.lower())
    suffixes = ("", *_PUNCTUATION, _PUNCTUATION)
    return (
        stem_tokenizer
        if all(split(_LETTERS + s) == [stem, *split(s)] for s in suffixes)
        else None
    )


def _tokenize(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    parts = [pa.array([], pa.list_(pa.uint32()))]
    for start, stop in chunk_by_weight(
        pc.binary_length(texts).to_numpy() + 32, _ENCODED_BYTES
    ):
        batch = texts[start:stop].to_numpy(zero_copy_only=False).tolist()
        ids = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        parts.append(pa.array(ids, parts[0].type))
    return pa.concat_arrays(parts)
