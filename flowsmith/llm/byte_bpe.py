"""Token ids of texts by a byte-level BPE tokenizer file, one merge per distinct word."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from flowsmith.llm.texts import binary_array, space_cuts, text_slices

#: Bytes of text whose distinct words are merged together.
MERGE_BYTES = 4 << 20

#: The pre-token pattern of byte-level BPE tokenizers with ``use_regex``.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, and its byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_encoder(tokenizer_path: str):
    """The encoder for a tokenizer file, and its special strings."""
    import tiktoken

    with open(tokenizer_path, encoding="utf-8") as f:
        spec = json.load(f)
    pre = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space"):
        raise ValueError("not a plain byte-level BPE tokenizer")
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in piece): i for piece, i in spec["model"]["vocab"].items()
             if piece not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens=special), list(special)


def encode_texts(texts: pa.Array, tokenizer_path: str) -> Iterator[np.ndarray]:
    """The ids of each text in turn; special strings inside a text get their own ids."""
    encoder, special = load_encoder(tokenizer_path)
    for data, offsets in text_slices(texts, max_bytes=MERGE_BYTES):
        cuts, first = space_cuts(data, offsets)
        pieces = binary_array(data, cuts, pa.large_string()).dictionary_encode()
        merged = [encoder.encode(p, allowed_special="all") if any(s in p for s in special)
                  else encoder.encode_ordinary(p) for p in pieces.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, merged), np.int64, len(merged))
        flat = np.fromiter(chain.from_iterable(merged), np.uint32, int(sizes.sum()))
        del merged
        starts = np.cumsum(sizes) - sizes
        which = np.asarray(pieces.indices)
        counts = sizes[which]
        before = np.concatenate([[0], np.cumsum(counts)])
        small = np.int32 if before[-1] < 2**31 else np.int64
        at = np.repeat((starts[which] - before[:-1]).astype(small), counts)
        at += np.arange(before[-1], dtype=small)
        ids = flat[at]
        bounds = before[first]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield ids[a:b]
