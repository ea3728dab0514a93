"""Tokenize whole documents and split their token ids into pieces that fit a training sequence."""

import os
import re
import struct
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from string import ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from coursemart.llm.frames import limit_arrow_batch_size, to_utf8

ID_BYTES = 4

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, salt long, ids binary"
)
_PIECE_TYPES = (*[pa.int64()] * 5, pa.binary())
_PIECES_PER_BATCH = 250

_REMEMBERED_BYTES = 10 << 20
_MAX_CACHED_WORD_LENGTH = 32
_LATIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_LATIN_WORD = re.compile(f"{_LATIN_LETTER}+")
_LETTER_AND_PUNCTUATION = rf"({_LATIN_LETTER})([!-/:-@\[-`{{-~])"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian uint32 values, the storage format used by all tables."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes UTF-8 text as packed token ids, without truncating or adding special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of each text. Texts must be non-null."""
        return pa.array([self.encode_one(text.as_py()) for text in texts], pa.binary())

    def encode_one(self, text: bytes) -> bytes:
        """Encode a single text, decoding invalid UTF-8 bytes as replacement characters."""
        decoded = text.decode(errors="replace")
        return pack_ids(self.tokenizer.encode(decoded, add_special_tokens=False).ids)


class CachedWordEncoder:
    """Produces the same token ids as `TextEncoder` several times faster by caching them per word.

    Requires a tokenizer that drops whitespace and encodes each run of letters independently. Arrow
    splits a batch into words and looks them up in a bounded cache, so Python only handles cache
    misses. Words are lowercased and split from trailing punctuation before caching where that does
    not affect tokenization, unless they contain a special token.
    """

    def __init__(self, definition: str):
        self._whole = TextEncoder(definition)
        self._tokenizer = tokenizer = self._whole.tokenizer
        self._model = tokenizer.model
        letters = filter(_LATIN_WORD.match, map(chr, range(256)))
        self._spelling = {ord(letter): self._spell(letter) for letter in letters}
        self._ignores_case = self._normal(ascii_uppercase) == ascii_uppercase.lower()
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._remembered = pa.schema(
            {"word": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of each text. Texts must be non-null."""
        ids = _encode_by_word(
            texts, lambda words: _encode_by_word(self._plain(words), self._look_up)
        )
        pa.default_memory_pool().release_unused()
        return ids

    def _plain(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Lowercase for uncased tokenizers and separate letters from trailing punctuation."""
        original = words.view(pa.string())
        case_folded = pc.ascii_lower(original) if self._ignores_case else original
        normalized = pc.replace_substring_regex(
            case_folded, _LETTER_AND_PUNCTUATION, r"\1 \2"
        )
        for token in self._special:
            normalized = pc.if_else(
                pc.match_substring(original, token, ignore_case=True),
                original,
                normalized,
            )
        return normalized.view(pa.binary())

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Look up token ids for distinct words, encoding misses and caching them if space allows."""
        hits = self._remembered.filter(pc.is_in(self._remembered["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        ids = list(map(self._encode_word, misses.to_numpy(zero_copy_only=False)))
        new_entries = pa.table([misses, ids], schema=hits.schema)
        if self._remembered.nbytes < _REMEMBERED_BYTES:
            is_cacheable = pc.less_equal(
                pc.binary_length(misses), _MAX_CACHED_WORD_LENGTH
            )
            self._remembered = pa.concat_tables(
                [self._remembered, new_entries.filter(is_cacheable)]
            )
        lookup = pa.concat_tables([hits, new_entries])
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def _encode_word(self, word: bytes) -> bytes:
        """Encode a word. All-Latin words are normalized and passed straight to the model."""
        text = word.decode(errors="replace")
        if not _LATIN_WORD.fullmatch(text):
            return self._whole.encode_one(word)
        tokens = self._model.tokenize(text.translate(self._spelling))
        return pack_ids([token.id for token in tokens])

    def _normal(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _spell(self, letter: str) -> str:
        parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(self._normal(letter))
        return "".join(part for part, _ in parts)


def encode_deduplicated(
    encoder: TextEncoder | CachedWordEncoder, texts: pa.BinaryArray
) -> pa.BinaryArray:
    """Return each text's token ids, encoding duplicates (e.g. from an upsampled mix) only once."""
    distinct = texts.dictionary_encode()
    return encoder.encode(distinct.dictionary).take(distinct.indices)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into pieces of up to ``max_length`` ids.

    Each piece has its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, and the packed ``ids``. ``salt`` counts from 0 to distinguish duplicate document ids
    within an Arrow batch. ``by_word`` selects `CachedWordEncoder`. The tokenizer is broadcast, so
    executors do not need access to ``tokenizer_file``.

    A null or empty text yields only ``end_id``, and long texts are never truncated. Every row is a
    separate document, even if its id is null or duplicated. Other columns are dropped.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    packed_end_id = pack_ids([end_id])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = (CachedWordEncoder if by_word else TextEncoder)(
                worker_state["definition"]
            )
        for batch in batches:
            pieces, doc_id_counts = [], Counter()
            encoded = encode_deduplicated(
                worker_state["encoder"], batch["text"].cast(pa.binary())
            )
            for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids = text_ids.as_py() + packed_end_id
                num_tokens = len(ids) // ID_BYTES
                for start in range(0, num_tokens, max_length):
                    length = min(max_length, num_tokens - start)
                    piece_ids = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    pieces.append(
                        (
                            doc_id,
                            start,
                            length,
                            num_tokens,
                            doc_id_counts[doc_id],
                            piece_ids,
                        )
                    )
                doc_id_counts[doc_id] += 1
                if len(pieces) >= _PIECES_PER_BATCH:
                    yield _build_piece_batch(pieces)
                    pieces = []
            if pieces:
                yield _build_piece_batch(pieces)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), to_utf8("text").alias("text")
    )
    return limit_arrow_batch_size(texts).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _encode_by_word(
    texts: pa.BinaryArray, encode: Callable[[pa.BinaryArray], pa.BinaryArray]
) -> pa.BinaryArray:
    """Concatenate the token ids of each text's words, encoding each distinct word only once."""
    words = pc.ascii_split_whitespace(texts.view(pa.string()))
    offsets = words.offsets
    words = words.values.view(pa.binary()).dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")


def _build_piece_batch(pieces: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in _PIECE_SCHEMA.split(",")]
    return pa.record_batch(list(map(pa.array, zip(*pieces), _PIECE_TYPES)), names=names)
