"""Near-duplicates by SimHash fingerprints that differ in few bits.

Fingerprints are split into blocks.  Two that differ in at most ``max_bits``
bits agree in all but that many blocks, so they share a combination of the
other blocks; fingerprints are joined on such combinations and their distance
is then verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.llm.components import connected_components
from flowsmith.llm.tables import stored, text_key
from flowsmith.llm.texts import arrow_function, spaced_words, text_slices

#: Words in a shingle, and bits in which linked fingerprints differ at most.
SHINGLE_WORDS, MAX_BITS = 3, 2
#: Blocks of 16 bits; with two bits apart, two of the four agree.
BLOCKS, BLOCK_BITS = 4, 16
#: Distinct fingerprints that share blocks and are still compared pair by pair.
PAIRWISE_LIMIT = 64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The bits set in over half of each segment's hashes; zero for an empty one."""
    sizes = np.diff(first)
    full = np.flatnonzero(sizes)
    out = np.zeros(len(sizes), np.uint64)
    if not len(full):
        return out
    # Eight counters fit a word; 255 hashes are added before one can overflow.
    runs = -(-sizes[full] // 255)
    run_first = np.cumsum(runs) - runs
    run_starts = (np.repeat(first[:-1][full], runs)
                  + 255 * (np.arange(runs.sum()) - np.repeat(run_first, runs)))
    for k in range(8):
        lanes = (hashes >> np.uint64(k)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, run_starts).view(np.uint8).reshape(-1, 8)
        counts = np.add.reduceat(sums.astype(np.int64), run_first, axis=0)
        for byte in range(8):
            bit = (2 * counts[:, byte] > sizes[full]).astype(np.uint64)
            out[full] |= bit << np.uint64(8 * byte + k)
    return out


def fingerprint_texts(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text's word shingles, hashed by XXH64 with seed 42."""
    out = [np.zeros(0, np.uint64)]
    digest = xxhash.xxh64_intdigest
    for data, offsets in text_slices(texts, after="\n"):
        words, bounds, first = spaced_words(LOWER[data], offsets)
        n_words = np.diff(first)
        n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
        starts = np.concatenate([[0], np.cumsum(n_shingles)])
        word = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], n_shingles)
        stop = np.minimum(word + shingle_words, np.repeat(first[1:], n_shingles))
        text = words.tobytes()
        hashes = np.fromiter((digest(text[a:b], 42) for a, b in
                              zip(bounds[word].tolist(), (bounds[stop] - 1).tolist(), strict=True)),
                             np.uint64, len(word))
        out.append(_majority(hashes, starts))
    return np.concatenate(out)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit number; 0 without words."""
    def signed(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprint_texts(texts, shingle_words).view(np.int64))

    return arrow_function(signed, "long")(text)


def close_pairs(prints: DataFrame, pairwise_limit: int = PAIRWISE_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that join all of the distinct ``prints`` within two bits.

    Fingerprints that share two of the four blocks are compared pair by pair.
    Where more than ``pairwise_limit`` share them, as in a large family of near
    copies, their one-bit variants meet instead: two fingerprints within two
    bits have such a variant in common, and at most 65 fingerprints have any one
    in common.  Linking those to their least member keeps every component whole
    without all pairs.
    """
    block = lambda i: F.shiftrightunsigned("print", BLOCK_BITS * i).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    keys = [F.struct(F.lit(n).alias("pair"), (F.shiftleft(block(i), BLOCK_BITS) + block(j)).alias("blocks"))
            for n, (i, j) in enumerate(combinations(range(BLOCKS), BLOCKS - MAX_BITS))]
    keyed = stored(prints.select("print", F.explode(F.array(*keys)).alias("k")).select("print", "k.*"))
    sizes = keyed.groupBy("pair", "blocks").count().filter("count > 1")
    shared = stored(keyed.join(sizes, ["pair", "blocks"]))
    few = shared.filter(F.col("count") <= pairwise_limit)
    near = lambda x, y: F.bit_count(x.bitwiseXOR(y)) <= MAX_BITS
    left = few.select("pair", "blocks", F.col("print").alias("a"))
    right = few.select("pair", "blocks", F.col("print").alias("b"))
    pairs = left.join(right, (left["pair"] == right["pair"]) & (left["blocks"] == right["blocks"])
                      & (left["a"] < right["b"]) & near(left["a"], right["b"])).select("a", "b")
    many = shared.filter(F.col("count") > pairwise_limit).select("print").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)])
    variants = many.select("print", F.explode(flips).alias("flip")).select(
        F.col("print").alias("a"), F.col("print").bitwiseXOR(F.col("flip")).alias("variant"))
    met = variants.withColumn("b", F.min("a").over(Window.partitionBy("variant")))
    return pairs.unionByName(met.filter((F.col("a") != F.col("b")) & near(F.col("a"), F.col("b"))).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and component of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id that links reach, the row's own included;
    null only where no row of the component has an id.  ``kept`` is true for one
    row of each component, that with the smallest id.  Null texts and texts
    without words have fingerprint zero and are linked like any other.
    """
    rows = stored(docs.select("doc_id", text_key().alias("text_key"),
                              fingerprint(F.col("text"), shingle_words).alias("print"))
                  .withColumn("row", F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    prints = stored(rows.groupBy("print").agg(first))
    roots = connected_components(close_pairs(prints.select("print")))
    members = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    heads = members.groupBy("root").agg(F.min("first").alias("head"))
    found = members.join(heads, "root").select(F.col("print").alias("of"), "head")
    return rows.join(found, rows["print"] == found["of"]).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"), (F.col("row") == F.col("head.row")).alias("kept"), "text_key")
