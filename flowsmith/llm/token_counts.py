"""Token counts by a SentencePiece model, without merging whole-token words.

Most words of a corpus are themselves entries of the vocabulary.  Which entries
encode alone as exactly one token is established once per worker from the
vocabulary; such words count as one token each.  Every other distinct word of a
batch goes through the model once, however often it occurs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from flowsmith.llm.texts import arrow_function, binary_array, space_cuts, text_slices

#: Bytes of text whose distinct words are merged together.
MERGE_BYTES = 4 << 20


@lru_cache(maxsize=2)
def load_model(model_path: str):
    """The model and the words that it encodes as exactly one token."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any("▁" in piece.lstrip("▁") for piece in pieces):
        raise ValueError("the model has tokens that span a space, so words can't be counted alone")
    words = [piece[1:] for piece in pieces if piece.startswith("▁") and len(piece) > 1]
    alone = [w for w, ids in zip(words, model.encode(words, num_threads=1), strict=True) if len(ids) == 1]
    return model, pa.array(alone, pa.large_string())


def count_tokens(texts: pa.Array, model_path: str) -> np.ndarray:
    """Tokens of each text, as the model's ``encode`` gives them without begin or end marks."""
    model, alone = load_model(model_path)
    counts = [np.zeros(0, np.int64)]
    # The model puts a space before each text; with it every piece starts with one.
    for data, offsets in text_slices(texts, before=" ", max_bytes=MERGE_BYTES):
        cuts, first = space_cuts(data, offsets)
        pieces = binary_array(data, cuts, pa.large_string()).dictionary_encode()
        distinct = pc.utf8_slice_codeunits(pieces.dictionary, 1)
        tokens = np.ones(len(distinct), np.int64)
        rest = np.flatnonzero(~np.asarray(pc.is_in(distinct, value_set=alone)))
        merged = model.encode(distinct.take(pa.array(rest)).to_pylist(), num_threads=1)
        tokens[rest] = np.fromiter(map(len, merged), np.int64, len(rest))
        total = np.concatenate([[0], np.cumsum(tokens[np.asarray(pieces.indices)])])
        counts.append(total[first[1:]] - total[first[:-1]])
    return np.concatenate(counts)


def token_count(text: Column, model_path: str) -> Column:
    """Tokens of a text column; 0 for null and empty texts.

    ``model_path`` is a SentencePiece model file that every executor can open.
    Repeated texts are counted each time; strings such as ``</s>`` inside a text
    are ordinary text.
    """
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(texts, model_path))

    return arrow_function(count, "long")(text)
