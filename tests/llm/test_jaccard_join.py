"""The Jaccard join against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa

from flowsmith.llm import jaccard_join
from flowsmith.llm.jaccard_join import block_keys, linked_documents, shingle_sets


def plain_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def linked(x, y):
    return bool(x) and bool(y) and 100 * len(x & y) >= 85 * len(x | y)


def plain_components(ids, texts):
    sets = [plain_set(t) for t in texts]
    root = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if root[i] != root[j] and linked(x, sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    known = lambda r: [i for i, q in zip(ids, root, strict=True) if q == r and i is not None]
    return [(i, len(s), min(known(r), default=None)) for i, s, r in zip(ids, sets, root, strict=True)]


def families(n, seed):
    """Made-up texts: copies with a few words changed, dropped or added, some with a shared passage."""
    draw = random.Random(seed)
    passage = [f"p{i}" for i in range(60)]
    out = []
    for _ in range(n):
        base = [f"w{draw.randrange(4000)}" for _ in range(draw.choice([3, 6, 9, 12, 20, 45, 150, 600]))]
        if draw.random() < 0.4:
            base[3:3] = passage
        for _ in range(draw.choice([1, 2, 5, 12])):
            copy = list(base)
            for _ in range(draw.randrange(0, 2 + len(base) // 40)):
                at = draw.randrange(len(copy))
                copy[at:at + draw.randrange(2)] = [f"n{draw.randrange(10**6)}"] * draw.randrange(2)
            out.append(" ".join(copy))
    return out


def test_linked_sets_share_a_block():
    sets = list(shingle_sets(pa.array(families(200, 1)), 4))
    assert len(sets) == 1
    hashes, first = sets[0]
    keys, owners = block_keys(hashes, first, 85)
    of = [set(keys[owners == i].tolist()) for i in range(len(first) - 1)]
    items = [set(hashes[a:b].tolist()) for a, b in zip(first[:-1], first[1:], strict=True)]
    n = 0
    for i, x in enumerate(items):
        for j in range(i):
            if x != items[j] and linked(x, items[j]):
                n += 1
                assert of[i] & of[j]
    assert n > 100


def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    # Small parts, so that clusters are split too.
    monkeypatch.setattr(jaccard_join, "PART_ROWS", 8)
    texts = [None, "", " \t\n", "one two", "One TWO", "one two three", *families(120, 2)]
    ids = [*range(len(texts)), None, None, 3, 3]
    texts += [texts[9], None, "one two", "one two"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, n int")
    got = [tuple(r) for r in linked_documents(docs).collect()]
    assert sorted(got, key=repr) == sorted(plain_components(ids, texts), key=repr)
    assert linked_documents(docs.limit(0)).collect() == []


def test_tree_passes_over_nothing_that_may_be_linked():
    draw = np.random.default_rng(4)
    counts = draw.poisson(4, (300, jaccard_join.COORDINATES)).astype(np.int32)
    counts[150:] = counts[:150] + (draw.random((150, jaccard_join.COORDINATES)) < 0.1)
    cluster, label = draw.integers(0, 3, 300), draw.integers(0, 40, 300)
    tree = jaccard_join.CountTree(cluster, counts)
    found = {tuple(sorted(p)) for a, b in tree.pairs(label[tree.order], 85)
             for p in zip(tree.order[a].tolist(), tree.order[b].tolist(), strict=True)}
    sizes = counts.sum(1)
    wanted = {(i, j) for i in range(300) for j in range(i + 1, 300) if cluster[i] == cluster[j] and label[i] != label[j]
              and np.minimum(counts[i], counts[j]).sum() * 185 >= 85 * (sizes[i] + sizes[j])}
    assert found == wanted and wanted


def test_parity_bits_keep_every_link():
    # Sets on both sides of a change of width, so that some are folded.
    hashes, first = next(iter(shingle_sets(pa.array(families(200, 3)), 4)))
    sets = [set(hashes[a:b].tolist()) for a, b in zip(first[:-1], first[1:], strict=True)]
    bits = [np.frombuffer(b.as_buffer(), np.uint64) for b in jaccard_join.parity_bits(hashes, first)]
    assert len({len(b) for b in bits}) > 1
    root = list(range(len(sets)))
    for i, others in jaccard_join.possible_links(np.diff(first), bits, 85):
        for j in others.tolist():
            old, new = root[j], root[i]
            root = [new if r == old else r for r in root]
    assert all(root[i] == root[j] for i, x in enumerate(sets) for j, y in enumerate(sets[:i]) if linked(x, y))


def test_a_shared_passage_alone_sends_no_texts(spark, monkeypatch):
    # Made-up texts of one passage each, then words of their own.
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [f"{passage} " + " ".join(f"w{t}x{i}" for i in range(200)) for t in range(80)]
    texts.append(texts[0] + " more")
    sent, search = [], jaccard_join._cluster_links

    def counted(points, share):
        sent.append(points.count())
        return search(points, share)

    monkeypatch.setattr(jaccard_join, "_cluster_links", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in linked_documents(docs).collect()}
    assert got == {i: i for i in range(80)} | {80: 0}
    assert sent == [2]
