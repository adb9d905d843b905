"""Tokenize text inside Spark tasks."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tillwatch.llm.batches import (
    to_binary_array,
    blocks,
    lengths_to_offsets,
    iter_document_chunks,
    to_byte_buffer,
    split_words,
)

# Size limit of each Python worker's word cache. Once it is full, new words are encoded every time.
REMEMBERED_BYTES = 48 << 20

_CHUNK_BYTES = 6 << 20
_WORDS_PER_CALL = 512
_WORD_SEPARATOR = " \x01 "
# Latin-1 letters, which are unchanged by Unicode normalisation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})


class EncodedDocuments(NamedTuple):
    """Token ids for a batch of documents, where document i is ``ids[bounds[i]:bounds[i + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


class Encoder:
    """Encode documents with any ``tokenizers`` file, appending ``end_id`` to each document.

    The tokenizer is broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        self.end_id = end_id
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedDocuments]:
        """Encode batches of ``doc_id`` and non-null ``text``, a few megabytes at a time."""
        for chunk in iter_document_chunks(batches, _CHUNK_BYTES):
            ids, offsets = self._encode_texts(chunk["text"])
            terminated_ids = np.insert(ids, offsets[1:], self.end_id)
            yield EncodedDocuments(
                chunk["doc_id"], terminated_ids, offsets + np.arange(len(offsets))
            )

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(self._tokenizer.value, text) for text in texts.to_pylist()]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _ids(self, tokenizer: Tokenizer, text: str) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, self.id_type)


class WordEncoder(Encoder):
    """A caching encoder for byte-level BPE tokenizers with an end-of-word suffix, such as CLIP's.

    Produces the same ids as ``Encoder``, many times faster. These tokenizers lower-case their input
    and never merge across whitespace or between letters and punctuation, so each distinct word only
    needs to be encoded once.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        super().__init__(spark, path, end_id)
        model = self._tokenizer.value.model
        vocab = self._tokenizer.value.get_vocab()
        suffix = getattr(model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError(f"the tokenizer at {path} does not mark the ends of words")
        bpe_tokenizer = Tokenizer(model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        bpe_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        self._bare = spark.sparkContext.broadcast(bpe_tokenizer)
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[[vocab[token] for token in vocab if token.endswith(suffix)]] = (
            True
        )
        # Workers retain broadcast values between tasks, so this acts as a per-worker word cache.
        self._memory = spark.sparkContext.broadcast(
            {"words": _WORD_IDS_SCHEMA.empty_table()}
        )

        probe = pa.array([f" {_LETTERS}{string.punctuation}\t\nIt's Word, 42  word."])
        if not np.array_equal(
            self._encode_texts(probe)[0], super()._encode_texts(probe)[0]
        ):
            raise ValueError(f"the tokenizer at {path} cannot be applied word by word")

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        suffixes = pc.utf8_ltrim(words.distinct, _LETTERS)
        is_splittable = pc.equal(pc.ascii_ltrim(suffixes, string.punctuation), "")
        letters = pc.utf8_lower(pc.ascii_rtrim(words.distinct, string.punctuation))
        segments = [
            pc.if_else(is_splittable, letters, words.distinct),
            pc.if_else(is_splittable, suffixes, ""),
        ]
        parts = pa.concat_arrays(segments).dictionary_encode()

        part_ids = self._recall(parts.dictionary).take(parts.indices)
        word_ids = pc.binary_join_element_wise(
            part_ids[: len(suffixes)], part_ids[len(suffixes) :], b""
        )
        data, word_offsets = to_byte_buffer(word_ids.take(words.codes))
        return (
            data.view(self.id_type),
            word_offsets[words.bounds] // self.id_type.itemsize,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids as a binary value, encoding only cache misses."""
        cache = self._memory.value["words"]
        cache_hits = pc.index_in(cache["word"], words)
        positions = [cache_hits.drop_null().to_numpy()]
        ids = cache["ids"].filter(cache_hits.is_valid()).chunks

        is_miss = np.bincount(positions[0], minlength=len(words)) == 0
        is_alpha = pc.and_(
            pc.equal(pc.utf8_ltrim(words, _LETTERS), ""), pc.not_equal(words, "")
        )
        for letters_only, encode in (
            (True, self._encode_letters),
            (False, self._encode_others),
        ):
            positions.append(
                np.flatnonzero(is_miss & (np.asarray(is_alpha) == letters_only))
            )
            ids.append(
                _encode_in_batches(encode, new_words := words.take(positions[-1]))
            )
            if cache.get_total_buffer_size() < REMEMBERED_BYTES and len(new_words):
                cache = pa.concat_tables(
                    [cache, pa.table({"word": new_words, "ids": ids[-1]})]
                )
        self._memory.value["words"] = cache
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(positions)))

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        """Encode lower-case alphabetic words with BPE merges only, splitting at end-of-word ids."""
        ids = self._ids(self._bare.value, _join_with_terminator(words, " "))
        return to_binary_array(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )

    def _encode_others(self, words: pa.Array) -> pa.Array:
        """Encode all words in one tokenizer call, with a separator after each word.

        Falls back to one call per word if the separator is ambiguous.
        """
        separator_ids = self._ids(self._tokenizer.value, _WORD_SEPARATOR)
        ids = self._ids(
            self._tokenizer.value, _join_with_terminator(words, _WORD_SEPARATOR)
        )
        word_ends = (
            np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else []
        )
        if len(word_ends) != len(words):
            return to_binary_array(*super()._encode_texts(words))
        return to_binary_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )


def _encode_in_batches(
    encode: Callable[[pa.Array], pa.Array], words: pa.Array
) -> pa.Array:
    encoded = [encode(words[block]) for block in blocks(len(words), _WORDS_PER_CALL)]
    return pa.chunked_array(encoded, pa.binary()).combine_chunks()


def _join_with_terminator(words: pa.Array, terminator: str) -> str:
    return (
        to_byte_buffer(pc.binary_join_element_wise(words, "", terminator))[0]
        .tobytes()
        .decode()
    )
