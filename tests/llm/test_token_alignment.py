"""Token alignment against a plain version that uses the tokenizers' own libraries."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from flowsmith.llm import token_alignment
from test_fill_in_middle import odd_texts


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_tokens(text, files):
    """``[(id, start, end)]`` by both libraries; nothing where the bytes differ."""
    import sentencepiece
    from tokenizers import Tokenizer

    bpe = Tokenizer.from_file(files[0])
    bpe.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    whole, out = b" " + (text or "").encode(), []
    ids = bpe.encode(" " + (text or ""), add_special_tokens=False).ids
    pieces = [bytes(letters[c] for c in bpe.id_to_token(i)) for i in ids]
    other = model.encode(text or "")
    others = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in zip(other, model.id_to_piece(other), strict=True)]
    for numbers, found in ((ids, pieces), (other, others)):
        if not text or b"".join(found) != whole:
            return [], []
        ends = np.cumsum([len(p) for p in found]).tolist()
        out.append([(i, e - len(p), e) for i, p, e in zip(numbers, found, ends, strict=True)])
    return out


def plain_version(texts, files):
    tokens = [plain_tokens(t, files) for t in texts]
    links = [[(a, b) for a, s, e in x for b, u, v in y if s < v and u < e] for x, y in tokens]
    counts = Counter(pair for found in links for pair in set(found))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    for (x, y), found in zip(tokens, links, strict=True):
        cuts = sorted({e for *_, e in x} & {e for *_, e in y})
        spans = list(zip([0, *cuts], cuts, strict=False))
        inside = lambda side, s, e: ",".join(str(i) for i, u, v in side if s <= u and v <= e)
        groups = ";".join(f"{inside(x, *span)}|{inside(y, *span)}" for span in spans)
        yield (len(x), len(y), len(spans), len(found), sum(counts[p] == best[p[0]] for p in found),
               sum(counts[p] for p in found), hashlib.sha256(groups.encode()).hexdigest() if x else "")


def test_documents_equal_a_plain_version(spark, files, monkeypatch):
    words = "the river runs past an old mill, isn't it? <|endoftext|> </s> don't  stop"
    texts = [None, "", " ", "  two", "end ", words, words, words.upper(), "a▁b", "one▁", "\0 zero", "  x",
             "日本語のテキスト " * 30, "no" * 900, " " * 300, "x\n\n\n y\t\t z", *[t[:400] for t in odd_texts(60, 9)]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "mill", 1), (5, words, 1)],
                                 "doc_id long, text string, links int")
    texts += ["mill", words]
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    wanted = sorted(plain_version(texts, files))
    for most in (token_alignment.BROADCAST_ROWS, 20):
        monkeypatch.setattr(token_alignment, "BROADCAST_ROWS", most)
        made = token_alignment.align_documents(docs, *files)
        assert sorted(tuple(r[c] for c in columns) for r in made.collect()) == wanted
    empty = token_alignment.align_documents(docs.limit(0), *files)
    assert empty.collect() == []


def test_lanes_give_the_links_of_one_pass():
    draw = np.random.default_rng(3)
    ends = [np.append(np.sort(draw.choice(np.arange(1, 5000), 900, False)), 5000) for _ in range(2)]
    first = [np.array([0, 0, np.searchsorted(e, 5000) + 1]) for e in ends]
    whole = token_alignment.lockstep(ends[0], first[0], ends[1], first[1], 10_000)
    for lane in (1, 7, 64):
        parts = token_alignment.lockstep(ends[0], first[0], ends[1], first[1], lane)
        linked = {(a, b) for a, b in zip(*parts[:2], strict=True)}
        assert linked == {(a, b) for a, b in zip(*whole[:2], strict=True)}
