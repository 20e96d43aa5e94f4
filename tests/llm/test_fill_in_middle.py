"""Fill-in-the-middle texts against a plain version, and the rank index against a list of offsets."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from flowsmith.llm.fill_in_middle import RankIndex, fill_in_middle, restored


def plain_version(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts(n, seed=5):
    """Made-up texts in which characters of one to four bytes alternate in runs."""
    draw = random.Random(seed)
    letters = ["ab c\n", "éß", "日本語", "\U0001f642\U0001f680", "<>PSM"]
    return ["".join("".join(draw.choices(draw.choice(letters), k=draw.randrange(1, 400)))
                    for _ in range(draw.randrange(0, 12))) for _ in range(n)]


def test_index_finds_every_boundary():
    for text in [*odd_texts(40), "", "x" * 300_000, "x" * 500 + "\U0001f642" * 100_000 + "é" * 700]:
        data = np.frombuffer(text.encode(), np.uint8)
        index = RankIndex(data)
        wanted = np.concatenate([[0], np.cumsum([len(c.encode()) for c in text], dtype=np.int64)])
        assert (index.offsets(np.arange(len(text) + 1)) == wanted).all()
    assert len(index.first) < 20


def test_outputs_equal_a_plain_version(spark):
    texts = [None, "", "a", "<P>", "a<S>b", "<<P", "P>x<", "\U0001f642", "long text " * 300_000, *odd_texts(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "again", "x"), (3, "again", "x"), (None, "no id", None)]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string"))
    made = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    got = sorted((repr(r["doc_id"]), r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["back"])
                 for r in made)
    wanted = sorted((repr(i), *plain_version(i, t), t or "") for i, t, _ in rows)
    assert [g[0:3] + g[5:] for g in got] == [w[0:3] + w[5:] for w in wanted]
    assert [g[3:5] for g in got] == [w[3:5] for w in wanted]
    assert {g[2] for g in got} == {"plain", "psm", "spm"}
