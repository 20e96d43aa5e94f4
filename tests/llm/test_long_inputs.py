"""Very long texts and conversations: results against plain Python, at sizes where quadratic steps would hang."""

import base64
import hashlib
import random
import re

from pyspark.sql import functions as F

from flowsmith.llm import arrays, chat, licenses, secret_scan


def secrets_in(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    text = F.col("text")
    base = df.select("doc_id", "text", secret_scan.pattern_spans(text).alias("base"))
    rows = base.select("doc_id", "base", secret_scan.entropy_spans(text, F.col("base")).alias("more")).orderBy("doc_id")
    spans = lambda found: [(s["kind"], s["start"], s["end"]) for s in found]
    return [(spans(r["base"]), spans(r["more"])) for r in rows.collect()]


def test_running_totals_and_cuts(spark):
    numbers = [[], [5], [3, -1, 4, 1, 5, 9, 2, 6], list(range(1000))]
    text = "é\U0001f642\na" * 700
    df = spark.createDataFrame([(n, text) for n in numbers], "n array<int>, text string")
    for r in df.select("n", arrays.running_sum(F.col("n")).alias("sums")).collect():
        assert r["sums"] == [sum(r["n"][:i + 1]) for i in range(len(r["n"]))]
    for start, end in [(0, 0), (0, 5), (511, 513), (512, 1024), (100, 2700), (2800, 2800)]:
        got = df.select(arrays.cut(arrays.text_blocks(F.col("text")), F.lit(start), F.lit(end)).alias("part")).first()
        assert got["part"] == text[start:end]


def test_conversation_of_many_turns(spark):
    n = 30_000
    turns = spark.range(n).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
        .alias("role"), F.concat(F.lit("<|end|> é "), F.col("id").cast("string")).alias("text"))
    got = chat.conversation_digests(turns).first()
    said = "".join(f"{'assistant' if i % 2 else 'user'}\n<|end|> é {i}\n" for i in range(n))
    trained = "".join(f"<|end|> é {i}" for i in range(1, n, 2))
    assert got["n_turns"] == n and got["loss_chars"] == len(trained)
    assert got["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert got["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string, formatted string, pieces int")
    assert chat.conversation_digests(turns).count() == 0


def test_long_encoded_text_and_many_checksums(spark):
    made = random.Random(3)
    image = base64.b64encode(made.randbytes(900_000)).decode()
    key = "q7Zp2LxV9sKd4TnB8mWc"  # made up for the test
    sums = [f"{made.getrandbits(128):032x}  part{i}.bin" for i in range(20_000)]
    listed = "\n".join([*sums, key])
    expected = [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]{32,}", listed)]
    image_spans, listed_spans = secrets_in(spark, [f"é {image}", listed])
    assert image_spans == ([], [("entropy", 2, 2 + len(image))])
    assert listed_spans == (expected, [("entropy", len(listed) - len(key), len(listed))])


def test_named_secrets_match_a_plain_search(spark):
    # Made-up fragments of credentials, joined at random.
    parts = ["password", "TOKEN", "api_key", "apikey", '"', "'", " ", "=", ":", "AKIA", "ABCDEFGH12345678", "0f" * 16, "abc", "é",
             "\n", "a1.b2/c3", "-"]
    made = random.Random(5)
    texts = ["".join(made.choices(parts, k=40)) for _ in range(300)]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    plain = []
    for text in texts:
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        plain.append([(kind, start, end) for start, _, kind, end in sorted(found)])
    assert [base for base, _ in secrets_in(spark, texts)] == plain


def test_many_notices_in_one_text(spark):
    notices = dict(reversed(licenses.TEMPLATES))
    between = " ".join(f"w{i}" for i in range(60))
    text = f" {between} ".join(notices[name] for _ in range(60) for name in notices)
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert {r["license"] for r in licenses.license_notices(df).collect()} == set(notices)


def test_licenses_in_other_wordings(spark):
    texts = {
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at the address below.": {"EPL-2.0"},
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": {"ISC"},
        "This project is licensed under the MIT License - see the file for details.": {"MIT"},
        "Text: licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA-4.0"},
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, in any form": {"Unlicense"},
        "Anyone is free to read this in the public domain.": set()}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [set() for _ in texts]
    for r in licenses.license_notices(df).collect():
        got[r["doc_id"]].add(r["license"])
    assert got == list(texts.values())
