"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text before single spaces, so what lies between two such
cuts, mostly a word, is aligned by itself, and once for all its occurrences in a
batch.  The two token lists of all distinct words are merged in lockstep: one
state vector holds every word's position in both lists, each step links the
tokens at these positions and moves on the one that ends first, or both where
they end together, which cuts the word into groups.  Finished words leave the
vector.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.llm.byte_bpe import load_encoder
from flowsmith.llm.tables import BROADCAST_ROWS, stored
from flowsmith.llm.texts import arrow_function, binary_array, segment_sums, space_cuts, text_slices

#: Bytes of text whose distinct words are aligned together.
ALIGN_BYTES = 2 << 20
#: A longer list of tokens is entered at several places at once.
LANE_TOKENS = 1024

ALIGNED = ("struct<n_a:long,n_b:long,n_groups:long,n_links:long,groups:string,"
           "links:array<struct<a:int,b:int,n:int>>>")


@lru_cache(maxsize=2)
def load_pieces(model_path: str):
    """A SentencePiece model and the bytes of each of its tokens."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return model, pieces


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and the number of ids before each list (one more than lists)."""
    first = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    return np.fromiter(chain.from_iterable(lists), np.int64, int(first[-1])), first


def lockstep(ends_a: np.ndarray, first_a: np.ndarray, ends_b: np.ndarray, first_b: np.ndarray,
             lane_tokens: int = LANE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between overlapping tokens of two lists that cover the same bytes.

    The ends are byte offsets in one buffer, so they grow through all words;
    ``first_a`` and ``first_b`` hold the tokens before each word.  Returns each
    link's position in both lists and whether both tokens end there, in order.
    """
    # A lane starts at a word's first token and at every so many tokens after it.
    within = np.arange(len(ends_a)) - np.repeat(first_a[:-1], np.diff(first_a))
    a = np.flatnonzero(within % lane_tokens == 0)
    stop = np.append(a[1:], len(ends_a))
    begins = np.where(a > 0, ends_a[a - 1], 0)
    b = np.searchsorted(ends_b, begins, "right")
    links = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))]
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        links.append((a, b, end_a == end_b))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    a, b, cut = (np.concatenate(x) for x in zip(*links, strict=True))
    order = np.argsort(a + b, kind="stable")
    return a[order], b[order], cut[order]


def _joined(values: pa.Array, offsets: np.ndarray, by: str) -> pa.Array:
    """The strings between consecutive offsets, joined."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values), pa.scalar(by, values.type))


def align_texts(texts: pa.Array, bpe_path: str, model_path: str) -> pa.Array:
    """What ``ALIGNED`` describes for each text; see :func:`aligned`."""
    encoder, _ = load_encoder(bpe_path)
    model, piece_bytes = load_pieces(model_path)
    sizes_a = np.array([len(encoder.decode_single_token_bytes(i)) for i in range(encoder.n_vocab)])
    sizes_b = np.array([len(p) for p in piece_bytes])
    out = []
    for data, offsets in text_slices(texts, before=" ", max_bytes=ALIGN_BYTES):
        cuts, first = space_cuts(data, offsets)
        words = binary_array(data, cuts, pa.large_string()).dictionary_encode()
        which, distinct = np.asarray(words.indices), words.dictionary.to_pylist()
        ids_b = model.encode([w[1:] for w in distinct], num_threads=1)
        # A character that the model rewrites leaves its text without tokens.
        same = np.array([b"".join([piece_bytes[i] for i in ids]) == w.encode()
                         for w, ids in zip(distinct, ids_b, strict=True)], bool)
        a, first_a = _flat([encoder.encode_ordinary(w) if ok else [] for w, ok in zip(distinct, same, strict=True)])
        b, first_b = _flat([ids if ok else [] for ids, ok in zip(ids_b, same, strict=True)])
        at_a, at_b, cut = lockstep(np.cumsum(sizes_a[a]), first_a, np.cumsum(sizes_b[b]), first_b)
        # Per distinct word: its groups as text, and its links.
        ends = np.flatnonzero(cut)
        side = lambda ids, at: _joined(pa.array(ids).cast(pa.large_string()), np.append(0, at[ends] + 1), ",")
        groups = pc.binary_join_element_wise(side(a, at_a), side(b, at_b), pa.scalar("|", pa.large_string()))
        first_link = np.searchsorted(at_a, first_a)
        first_group = np.searchsorted(ends, first_link)
        word_groups = _joined(groups, first_group, ";")
        # Per text: only texts whose every word has tokens; one of nothing but the added space has none.
        whole = (segment_sums(~same[which], first) == 0) & (np.diff(offsets) > 1)
        keep = np.repeat(whole, np.diff(first))
        which, first = which[keep], np.concatenate([[0], np.cumsum(np.where(whole, np.diff(first), 0))])
        total = lambda firsts: pa.array(segment_sums(np.diff(firsts)[which], first))
        links = _text_links(which, first, first_link, a[at_a], b[at_b])
        out.append(pa.StructArray.from_arrays(
            [total(first_a), total(first_b), total(first_group), total(first_link),
             _joined(word_groups.take(pa.array(which)), first, ";").cast(pa.string()), links],
            ["n_a", "n_b", "n_groups", "n_links", "groups", "links"]))
    return pa.concat_arrays(out) if out else None


def _text_links(which: np.ndarray, first: np.ndarray, first_link: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Array:
    """How often each text links each pair of ids, from its words' links."""
    pairs, code = np.unique(a << 32 | b, return_inverse=True)
    counts = np.diff(first_link)[which]
    at = np.repeat(first_link[which] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    text = np.repeat(np.repeat(np.arange(len(first) - 1), np.diff(first)), counts)
    found, n = np.unique(text * max(len(pairs), 1) + code[at], return_counts=True)
    text, pair = found // max(len(pairs), 1), pairs[found % max(len(pairs), 1)] if len(pairs) else found
    rows = pa.StructArray.from_arrays([pa.array(pair >> 32, pa.int32()), pa.array(pair & 0xFFFFFFFF, pa.int32()),
                                       pa.array(n, pa.int32())], ["a", "b", "n"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(first))), pa.int32()), rows)


def aligned(text: Column, bpe_path: str, model_path: str) -> Column:
    """The two tokenizers' tokens of a text (``ALIGNED``), linked where their bytes overlap.

    ``a`` is a byte-level BPE file that reads the text behind a space, ``b`` a
    SentencePiece model, which adds that space itself.  ``groups`` names the ids
    between common ends as ``a1,a2|b1;a3|b2,b3``; ``links`` counts the text's links
    by pair of ids.  Null and empty texts, and texts that the model's tokens
    don't give back byte by byte, have no tokens.  Special strings inside a text
    are ordinary text.
    """
    def align(texts: pa.Array) -> pa.Array:
        made = align_texts(texts, bpe_path, model_path)
        return pa.array([], pa.struct([])) if made is None else made

    return arrow_function(align, ALIGNED)(text)


def link_counts(links: DataFrame) -> DataFrame:
    """``(a, b, count, best)``: documents that link each pair, and whether no pair of ``a`` has more."""
    counts = stored(links.groupBy("a", "b").agg(F.count("*").alias("count")))
    most = F.max("count").over(Window.partitionBy("a"))
    return stored(counts.withColumn("best", F.col("count") == most))


def with_counts(links: DataFrame, counts: DataFrame) -> DataFrame:
    """``links`` with their pair's count and mark.

    The most frequent pairs, a fixed number, are sent to every executor; what
    few links have rarer pairs are shuffled, so no pair makes a partition hot.
    """
    if counts.count() <= BROADCAST_ROWS:
        return links.join(F.broadcast(counts), ["a", "b"])
    frequent = stored(counts.orderBy(F.desc("count"), "a", "b").limit(BROADCAST_ROWS))
    rare = counts.join(F.broadcast(frequent.select("a", "b")), ["a", "b"], "left_anti")
    found = links.join(F.broadcast(frequent), ["a", "b"], "left")
    rest = found.filter("count is null").drop("count", "best").join(rare, ["a", "b"])
    return found.filter("count is not null").unionByName(rest)


def align_documents(docs: DataFrame, bpe_path: str, model_path: str) -> DataFrame:
    """How well two tokenizers agree on each row of ``docs`` (doc_id, text), judged by all rows.

    Returns doc_id, n_a, n_b, n_groups, n_links, groups_sha256 (empty without
    tokens), n_best (links whose pair is the most frequent of its ``a`` token, by
    documents that hold it) and count_sum (those frequencies, added over the
    links).  Repeated rows count as documents of their own.
    """
    made = docs.select("doc_id", aligned(F.col("text"), bpe_path, model_path).alias("t"))
    rows = stored(made.select(
        "doc_id", "t.n_a", "t.n_b", "t.n_groups", "t.n_links", "t.links",
        F.when(F.col("t.n_a") > 0, F.sha2("t.groups", 256)).otherwise("").alias("groups_sha256"))
        .withColumn("row", F.monotonically_increasing_id()))
    links = rows.select("row", F.inline("links"))
    judged = with_counts(links, link_counts(links.select("a", "b")))
    sums = judged.groupBy(F.col("row").alias("of")).agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count") * F.col("n")).alias("count_sum"))
    return rows.join(sums, rows["row"] == sums["of"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0).cast("long")).alias("n_best"),
        F.coalesce("count_sum", F.lit(0).cast("long")).alias("count_sum"), "groups_sha256")
