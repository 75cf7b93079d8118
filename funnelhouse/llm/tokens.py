"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from funnelhouse.llm.arrays import counts_to_offsets, pack, unpack
from funnelhouse.llm.tasks import iter_text_batches, make_text_udf
from funnelhouse.llm.words import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Size limit for each worker's LRU cache of words and their token ids.
CACHE_BYTES = 48 << 20

_BATCH_BYTES = 4 << 20
_ENCODE_BYTES = 64 << 10


def tokenize_pieces(
    docs: DataFrame,
    piece_tokens: int,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_id` and split the result into pieces of `piece_tokens` tokens.

    Returns `doc_id`, `piece` (from 0), `start`, `length` and `ids` (little-endian 32-bit integers).
    The last piece may be shorter. A null or empty text produces one piece containing only `eos_id`,
    and duplicate rows produce duplicate pieces. The tokenizer is a local `tokenizers` JSON file,
    by default `DEFAULT_TOKENIZER` in the TOKENIZER_DIR directory. Does not shuffle.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def encode(texts: pa.Array) -> pa.Array:
        eos_bytes = np.array(eos_id, TOKEN_ID_DTYPE).tobytes()
        return pc.binary_join_element_wise(
            _get_encoder(definition.value).encode(texts), eos_bytes, b""
        )

    encode_udf = make_text_udf(docs.sparkSession, encode, "binary", _BATCH_BYTES)
    step = piece_tokens * TOKEN_ID_DTYPE.itemsize
    pieces_expr = f"transform(sequence(1, length(ids), {step}), first -> substring(ids, first, {step}))"
    encoded = docs.select("doc_id", encode_udf("text").alias("ids"))
    return encoded.selectExpr(
        "doc_id", f"posexplode({pieces_expr}) AS (piece, ids)"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {piece_tokens:d}L AS start",
        f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS length",
        "ids",
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per distinct word if the tokenizer discards whitespace.

    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, memo_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo_bytes = memo_bytes
        self._words = self._ids = pa.array([], pa.binary())
        sample = " It is,  as\tof\n\n12 May's\rend\v.\fa "
        text_ids, *word_ids = self._encode_each(
            pa.array([sample, *sample.split()])
        ).to_pylist()
        self.drops_white_space = text_ids == b"".join(word_ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed into one binary value."""
        if not self.drops_white_space:
            return self._encode_each(texts)
        words = split_words(texts)
        vocabulary = pc.binary_slice(words.vocabulary, 0, -1)
        ids, offsets = unpack(
            self._recall(vocabulary).take(words.codes), TOKEN_ID_DTYPE
        )
        return pack(ids, offsets[words.firsts])

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        """Return token ids for distinct words and move those words to the front of the LRU cache."""
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        is_hit = vocab_indices >= 0
        is_miss = np.ones(len(vocabulary), bool)
        is_miss[vocab_indices[is_hit]] = False
        id_arrays = [
            self._ids.filter(is_hit),
            self._encode_each(vocabulary.filter(is_miss)),
        ]
        positions = np.concatenate([vocab_indices[is_hit], np.flatnonzero(is_miss)])
        ids = pa.concat_arrays(id_arrays).take(np.argsort(positions))

        self._words = pa.concat_arrays([vocabulary, self._words.filter(~is_hit)])
        self._ids = pa.concat_arrays([ids, self._ids.filter(~is_hit)])
        while self._words.nbytes + self._ids.nbytes > self._memo_bytes:
            n_retained = len(self._words) * 9 // 10
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return ids

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for batch in iter_text_batches(
            texts.cast(pa.binary()).fill_null(b""), _ENCODE_BYTES
        ):
            strings = [
                t.decode(errors="replace") for t in batch.to_numpy(zero_copy_only=False)
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            lengths = pc.list_value_length(ids).to_numpy()
            encoded.append(
                pack(
                    ids.flatten().to_numpy().astype(TOKEN_ID_DTYPE),
                    counts_to_offsets(lengths),
                )
            )
        return pa.concat_arrays(encoded)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
