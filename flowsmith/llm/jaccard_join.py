"""Near-duplicates by the Jaccard similarity of their word shingles, without missing a link.

Each document's distinct shingles are hashed into groups.  Two similar documents
differ in few shingles, so of a few more groups at least one holds the same
shingles in both; documents meet in blocks by the content of such groups.

A phrase that many texts share puts them in one block, though they have little else
in common.  So each set also has parity bits: every shingle flips one of them, and
two sets differ in at least as many shingles as bits.  This passes over nearly all
unrelated pairs of a block, before any text is sent.  What may be linked forms
clusters.  A cluster's documents are points, by how many shingles fall into each of 64 groups,
in an R-tree: the smaller of two counts, summed over the groups, bounds what two
documents share, and whole boxes of points are passed over by it.  What is left
is verified on the shingles themselves.

Each cluster is searched as a whole, so a pair is compared once.  The
tree passes over what is already connected, so a large family of copies takes few
comparisons and gives a link for each document, not for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsmith.llm.components import connected_components
from flowsmith.llm.simhash import LOWER
from flowsmith.llm.tables import small_side, stored, text_key
from flowsmith.llm.texts import arrow_function, binary_array, segment_sums, spaced_words, text_slices
from flowsmith.session import ship_package

#: Words in a shingle, and the percentage of all shingles that linked documents share.
SHINGLE_WORDS, SHARE = 4, 85
#: Coordinates of a point, and children of a node of the tree.
COORDINATES, FAN_OUT = 64, 16
#: Sets of one large cluster that are dealt to a part; every two parts are searched together.
PART_ROWS = 16_384
#: Most parity bits of a set, a power of two; they tell sets of up to three times as many shingles apart.
PARITY_BITS = 4_096


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; equal numbers stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted 64-bit hashes of each text's distinct shingles, and the hashes before each text."""
    for data, offsets in text_slices(texts, after="\n"):
        buffer, bounds, first = spaced_words(LOWER[data], offsets)
        words = binary_array(buffer, bounds).dictionary_encode()
        known = np.fromiter(map(xxhash.xxh64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
        word = np.append(known[np.asarray(words.indices)], np.zeros(shingle_words, np.uint64))
        n_words = np.diff(first)
        sizes = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
        text = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(text)) + np.repeat(first[:-1] - (np.cumsum(sizes) - sizes), sizes)
        hashes = np.zeros(len(text), np.uint64)
        for k in range(shingle_words):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < first[1:][text], word[at + k], 0).astype(np.uint64)
        hashes = _mixed(hashes)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(text), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        yield hashes[new], np.searchsorted(text[new], np.arange(len(sizes) + 1))


def _size_classes(share: int) -> np.ndarray:
    """Smallest set of each size class; smaller sets are only linked when equal."""
    sizes = [-(-share // (100 - share))]
    while sizes[-1] < 1 << 40:
        sizes.append(int(sizes[-1] * (100 / share) ** 3) + 1)
    return np.array(sizes)


def block_keys(hashes: np.ndarray, first: np.ndarray, share: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which linked sets have one in common, and the sets that they belong to.

    Linked sets differ in at most ``lost`` shingles, counted from the smaller one's
    size.  Its class fixes the number of groups.  A set gives the content of its
    first ``lost + 1`` groups that aren't empty: at most ``lost`` of them differ.  A
    set without so many gives them all, and one key that such sets share.
    """
    sizes, classes = np.diff(first), _size_classes(share)
    lost = lambda n: n * (100 - share) // share
    own = np.searchsorted(classes, sizes, "right") - 1
    below = np.searchsorted(classes, -(-sizes * share // 100), "right") - 1
    content = _mixed(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    keys, owners = [], []
    for size_class, applies in ((own, own >= 0), (below, (below >= 0) & (below < own))):
        last = classes[np.clip(size_class, 0, None) + 1] - 1
        wanted = np.where(applies, lost(np.minimum(sizes, last)) + 1, 0)
        groups = (lost(last) + 1) * 115 // 100 + 3
        chosen = np.flatnonzero(np.repeat(applies, sizes))
        if not len(chosen):
            continue
        owner = np.repeat(np.arange(len(sizes)), sizes)[chosen]
        # Sets are sorted by hash, so a group's members are neighbours.
        group = (hashes[chosen] >> np.uint64(32)) * groups[owner].astype(np.uint64) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (owner[1:] != owner[:-1])))
        sums = np.add.reduceat(content[chosen], starts)
        owner, group = owner[starts], group[starts]
        first_group = np.searchsorted(owner, np.arange(len(sizes) + 1))
        kept = np.arange(len(owner)) - first_group[owner] < wanted[owner]
        salt = size_class.astype(np.uint64) << np.uint64(40)
        few = np.flatnonzero(np.diff(first_group) < wanted)
        keys += [_mixed(sums + _mixed(group + salt[owner]))[kept], _mixed(~salt[few])]
        owners += [owner[kept], few]
    return (np.concatenate(keys), np.concatenate(owners)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def set_ids(hashes: np.ndarray, first: np.ndarray) -> pa.Array:
    """One 64-bit number for each set, whatever its size."""
    total = segment_sums(_mixed(hashes + np.uint64(1)).view(np.int64), first)
    return pa.array(_mixed((total + np.diff(first)).view(np.uint64)).view(np.int64))


def parity_bits(hashes: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each set, bits that every shingle flips one of: a power of two, at least its size up to the limit."""
    sizes = np.diff(first)
    widths = 1 << np.ceil(np.log2(np.clip(sizes, 64, PARITY_BITS))).astype(np.int64)
    bounds = np.append(0, np.cumsum(widths))
    at = np.repeat(bounds[:-1], sizes) + (hashes & np.repeat(widths - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(at, minlength=bounds[-1]) & 1).astype(np.uint8)
    return binary_array(np.packbits(odd, bitorder="little"), bounds // 8).cast(pa.binary())


def set_marks(text: Column, shingle_words: int, share: int) -> Column:
    """``struct<n, set_id, keys, bits>``: size and 64-bit hash of a text's shingle set, its blocks and parity bits."""
    def mark(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("n", pa.int64()), ("set_id", pa.int64()), ("keys", pa.list_(pa.int64())), ("bits", pa.binary())])
        out = [pa.array([], kind)]
        for hashes, first in shingle_sets(texts, shingle_words):
            sizes = np.diff(first)
            keys, owners = block_keys(hashes, first, share)
            order = np.argsort(owners, kind="stable")
            bounds = np.searchsorted(owners[order], np.arange(len(sizes) + 1))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys[order].view(np.int64)))
            out.append(pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), set_ids(hashes, first), lists, parity_bits(hashes, first)], fields=list(kind)))
        return pa.concat_arrays(out)

    return arrow_function(mark, "struct<n:long,set_id:long,keys:array<long>,bits:binary>")(text)


def possible_links(sizes: np.ndarray, bits: list[np.ndarray], share: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pairs ``(i, others)`` that connect all sets of a block whose parity bits allow a link."""
    width = min(map(len, bits))
    # Halves laid over each other are the bits of half the width.
    bits = np.stack([np.bitwise_xor.reduce(b.reshape(-1, width)) for b in bits])
    left, reached = np.arange(len(sizes)), []
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
        i = reached.pop()
        differ = np.bitwise_count(bits[left] ^ bits[i]).sum(1, dtype=np.int64)
        near = differ * (100 + share) <= (sizes[left] + sizes[i]) * (100 - share)
        if near.any():
            yield i, left[near]
            reached += left[near].tolist()
            left = left[~near]


def _block_links(members: DataFrame, share: int) -> DataFrame:
    """Pairs ``(a, b)`` that connect what may be linked within the blocks of ``members`` (key, set_id, n, bits)."""
    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key").combine_chunks()
        keys, ids, sizes = (np.asarray(rows[c]) for c in ("key", "set_id", "n"))
        bits = [np.frombuffer(b.as_buffer(), np.uint64) for b in rows["bits"]]
        bounds = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys)).tolist()
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, end in zip(bounds, bounds[1:]):
            for i, others in possible_links(sizes[start:end], bits[start:end], share):
                a.append(np.full(len(others), ids[start + i]))
                b.append(ids[start + others])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    ship_package(members.sparkSession)
    dealt = members.select("key", "set_id", "n", "bits", F.pmod(F.xxhash64("key"), F.lit(tasks)).alias("task"))
    return dealt.groupBy("task").applyInArrow(search, "a long, b long")


def set_points(text: Column, shingle_words: int) -> Column:
    """``struct<set_id, shingles, counts>``: a text's shingle set, and its point in the tree."""
    def point(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("set_id", pa.int64()), ("shingles", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32()))])
        out = [pa.array([], kind)]
        for hashes, first in shingle_sets(texts, shingle_words):
            n = len(first) - 1
            cell = np.repeat(np.arange(n), np.diff(first)) * COORDINATES + (hashes % np.uint64(COORDINATES)).astype(np.int64)
            counts = np.bincount(cell, minlength=n * COORDINATES).astype(np.int32)
            out.append(pa.StructArray.from_arrays(
                [set_ids(hashes, first), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * COORDINATES, pa.int32()), pa.array(counts))],
                fields=list(kind)))
        return pa.concat_arrays(out)

    return arrow_function(point, "struct<set_id:long,shingles:array<long>,counts:array<int>>")(text)


class CountTree:
    """R-trees over count vectors, one for each cluster, that are built and searched together.

    Points are sorted by cluster and size (``order``); every ``FAN_OUT`` neighbours
    of a cluster have a common box, and so on up to one box per cluster.
    """

    def __init__(self, cluster: np.ndarray, counts: np.ndarray):
        self.order = np.lexsort((counts.sum(1), cluster))
        counts, cluster = counts[self.order], cluster[self.order]
        sizes = counts.sum(1, dtype=np.int64)
        # Per level: highest counts, least and greatest size, and first children.
        self.levels = [(counts, sizes, sizes, None)]
        while (cluster[1:] == cluster[:-1]).any():
            first = np.flatnonzero(np.append(True, cluster[1:] != cluster[:-1]))
            within = np.arange(len(cluster)) - np.repeat(first, np.diff(np.append(first, len(cluster))))
            starts = np.flatnonzero(within % FAN_OUT == 0)
            high, low_n, high_n, _ = self.levels[-1]
            self.levels.append((np.maximum.reduceat(high, starts), np.minimum.reduceat(low_n, starts),
                                np.maximum.reduceat(high_n, starts), np.append(starts, len(cluster))))
            cluster = cluster[starts]
        self.root = np.arange(len(sizes))
        for level in self.levels[1:]:
            self.root = np.searchsorted(level[3], self.root, "right") - 1

    def pairs(self, labels: np.ndarray, share: int, step: int = 1 << 14) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Points of one cluster with different labels whose bound allows a link.

        The caller may merge labels between two results; what has one label then
        is passed over.
        """
        for start in range(0, len(self.root), 512):
            boxes = [(labels, labels)]
            for level in self.levels[1:]:
                low, high = boxes[-1]
                boxes.append((np.minimum.reduceat(low, level[3][:-1]), np.maximum.reduceat(high, level[3][:-1])))
            point = np.arange(start, min(start + 512, len(self.root)))
            yield from self._descend(point, self.root[point], len(self.levels) - 1, boxes, share, step)

    def _descend(self, point, node, level, boxes, share, step):
        counts, sizes, *_ = self.levels[0]
        high, low_n, high_n, children = self.levels[level]
        for a in range(0, len(point), step):
            p, v = point[a:a + step], node[a:a + step]
            n, label = sizes[p], boxes[0][0][p]
            possible = (high_n[v] * 100 >= share * n) & (low_n[v] * share <= 100 * n)
            possible &= (boxes[level][0][v] != label) | (boxes[level][1][v] != label)
            if level == 0:
                possible &= p < v
            p, v, n = p[possible], v[possible], n[possible]
            shared = np.minimum(counts[p], high[v]).sum(1, dtype=np.int64)
            possible = shared * (100 + share) >= share * (n + np.maximum(low_n[v], -(-n * share // 100)))
            p, v = p[possible], v[possible]
            if level == 0:
                yield p, v
            elif len(p):
                n_children = children[v + 1] - children[v]
                below = np.repeat(children[v] - (np.cumsum(n_children) - n_children), n_children)
                yield from self._descend(np.repeat(p, n_children), below + np.arange(len(below)), level - 1, boxes,
                                         share, step)


def spanning_links(ids: np.ndarray, clusters: np.ndarray, sets: list[np.ndarray], counts: np.ndarray,
                   share: int) -> list[tuple[int, int]]:
    """Links that connect all sets which links connect, fewer than there are sets."""
    tree = CountTree(clusters, counts)
    labels, links = np.arange(len(ids)), []
    ids, sets = ids[tree.order], [sets[i] for i in tree.order]
    for a, b in tree.pairs(labels, share):
        for i, j in zip(a.tolist(), b.tolist(), strict=True):
            if labels[i] != labels[j]:
                x, y = sets[i], sets[j]
                at = np.searchsorted(x, y)
                shared = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                if shared * (100 + share) >= share * (len(x) + len(y)):
                    links.append((int(ids[i]), int(ids[j])))
                    labels[labels == labels[j]] = labels[i]
    return links


def _cluster_links(points: DataFrame, share: int) -> DataFrame:
    """Links ``(a, b)`` within the cells of ``points`` (cell, p: set_id, shingles, counts)."""
    def search(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, cells = np.asarray(rows["set_id"]), np.asarray(rows["cell"])
        # A text that was repeated in the table is there as often.
        _, once = np.unique(np.stack([ids, cells], 1), axis=0, return_index=True)
        lists = rows["shingles"].combine_chunks()
        bounds, values = np.asarray(lists.offsets), np.asarray(lists.values).view(np.uint64)
        counts = np.asarray(rows["counts"].combine_chunks().flatten()).reshape(-1, COORDINATES)
        sets = [values[bounds[i]:bounds[i + 1]] for i in once.tolist()]
        links = np.array(spanning_links(ids[once], cells[once], sets, counts[once], share), np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    ship_package(points.sparkSession)
    dealt = points.select("cell", "p.*").withColumn("task", F.pmod(F.xxhash64("cell"), F.lit(tasks)))
    return dealt.groupBy("task").applyInArrow(search, "a long, b long")


def linked_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, share: int = SHARE) -> DataFrame:
    """Shingle count and component of every row of ``docs`` (doc_id, text).

    Rows are linked when ``share`` percent or more of the shingles that either
    has are in both.  Words are lower-cased in A-Z; a text of fewer words than a
    shingle is one shingle.  ``component_id`` is the smallest id that links reach,
    the row's own included, null only where no row of the component has an id.
    Null texts and texts without words are linked with nothing.  Repeated rows
    are each returned.  Shingles and sets are told apart by 64-bit hashes.
    """
    marks = docs.select("doc_id", text_key().alias("text_key"), set_marks(F.col("text"), shingle_words, share).alias("m"))
    rows = stored(marks.select("doc_id", "text_key", "m.*").withColumn("row", F.monotonically_increasing_id()))
    filled = rows.filter("n > 0")
    heads = stored(filled.groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")).alias("first"),
        F.min("row").alias("row"), F.count("*").alias("n")))
    # Of equal sets, one row stands for all.
    copies = filled.join(heads.filter("n > 1").select("set_id", F.col("row").alias("kept")), "set_id").filter("row != kept")
    single = filled.join(small_side(stored(copies.select("row"))), "row", "left_anti")
    keyed = single.select("set_id", F.explode("keys").alias("key"))
    blocks = stored(keyed.groupBy("key").count().filter("count > 1").select("key"))
    # Blocks grow with the corpus, so both sides are shuffled, whatever the size.
    members = stored(keyed.join(blocks.hint("shuffle_hash"), "key"))
    # Similar texts share many blocks; of blocks with the same sets, one is enough.
    same = [F.bit_xor(F.xxhash64("set_id")).alias("x"), F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("y"), F.count("*").alias("c")]
    chosen = members.groupBy("key").agg(*same).groupBy("x", "y", "c").agg(F.min("key").alias("key")).select("key")
    met = members.join(chosen.hint("shuffle_hash"), "key").join(
        single.select(F.col("set_id").alias("of"), F.col("n"), "bits").hint("shuffle_hash"), F.col("set_id") == F.col("of"))
    clusters = connected_components(_block_links(met, share))
    parts = clusters.groupBy(F.col("root").alias("cluster")).agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (other != F.col("part")) | (F.col("parts") == 1))
    cells = F.transform(others, lambda other: F.xxhash64("root", F.least("part", other), F.greatest("part", other)))
    dealt = clusters.join(parts, clusters["root"] == parts["cluster"]).withColumn("part", part).select(
        "node", cells.alias("cells"))
    wanted = small_side(stored(single.join(dealt, single["set_id"] == dealt["node"]).select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "cells")))
    texts = docs.select("doc_id", "text", text_key().alias("text_key")).join(
        wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    points = texts.select("cells", set_points(F.col("text"), shingle_words).alias("p")).select(
        F.explode("cells").alias("cell"), "p")
    roots = connected_components(_cluster_links(points, share))
    whole = heads.join(roots, heads["set_id"] == roots["node"], "left").select(
        "set_id", "first", F.coalesce("root", "set_id").alias("root"))
    least = whole.groupBy("root").agg(F.min("first").alias("head"))
    named = whole.join(least, "root").select(F.col("set_id").alias("of"), F.col("head.doc_id").alias("component_id"))
    linked = filled.select("doc_id", "n", "set_id").join(named, F.col("set_id") == F.col("of")).select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id")
    return linked.unionByName(rows.filter("n = 0").select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))
