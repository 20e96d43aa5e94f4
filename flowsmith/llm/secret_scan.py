"""Secrets in texts: named patterns, and strings of high entropy.

Everything is a column expression.  Besides the patterns, long runs of key
characters are candidates; a window slides over each, its character counts are
updated by the character that enters and the one that leaves, and a candidate
whose Shannon entropy gets high enough for its character class is a secret.
Named secrets and harmless parts, such as dates, are cut out of a candidate
first, so they don't hide a key that stands beside them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsmith.llm.arrays import BLOCK, cut, once, running, running_sum, text_blocks

#: Pattern and smallest length of each kind; the length is that of group 2 for
#: assignments, else of the whole match.
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8)
ACCESS = (r"AKIA[A-Z0-9]+", 0, 16)
HEX = (r"[0-9a-f]{32,}", 0, 32)
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}

#: Runs of key characters long enough for one window.
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Character classes with the bits per character that a window must reach.  A
#: candidate belongs to the first class that matches it whole; runs of only
#: digits, or of letters of one case, belong to none.
CLASSES = [(r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 2.8),
           (r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_=-]+$", 3.5),
           (r"^(?=.*[a-z])(?=.*[A-Z])[A-Za-z+/_=-]+$", 3.5)]
#: Parts of candidates that are no secrets: UUIDs, dates, and runs of letters and
#: digits that hold a placeholder.
ALLOWED = (r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])"
           r"|(?<![0-9])\d{4}-\d\d-\d\d(?![0-9])"
           r"|(?<![0-9A-Za-z])[0-9A-Za-z]*?(?i:example|sample|placeholder|dummy|x{6}|0{8}|1234567)[0-9A-Za-z]*")
#: What words and paths of words don't have: one or two small letters between
#: capitals, a plus sign, and digits other than up to four at the end of a path.
UNLIKE_WORDS = r"[A-Z][a-z]{1,2}[A-Z]|\+|[0-9][^0-9]|[0-9]{5}|^[^A-Za-z0-9]*[A-Za-z]*[0-9]+$"

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def matches_of(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches: start, end, match, value (that of ``group``) and gap.

    The gap is the text since the match before.  A last element without a match
    holds the text after all matches.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    width = lambda part: F.coalesce(F.length(part["match"]), F.lit(0))
    return once(parts, lambda found: F.zip_with(
        found, running_sum(F.transform(found, lambda p: F.length(p["gap"]) + width(p))),
        lambda p, end: p.withField("start", end - width(p)).withField("end", end)))


def spans_of(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Code point spans of all matches, without those too short."""
    found = F.filter(matches_of(text, pattern, group), lambda m: F.length(m["value"]) >= least)
    return F.when(text.rlike(pattern), F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")))
    ).otherwise(F.array().cast(SPANS))


def window_blocks(value: Column, window: int) -> Column:
    """Pieces of ``value`` that overlap so far that each window lies in one of them."""
    return F.regexp_extract_all(value, F.lit(f"(?=(.{{1,{BLOCK + window - 1}}})).{{1,{BLOCK}}}"), F.lit(1))


def block_entropy(block: Column, window: int) -> Column:
    """The highest entropy of any window of a short string, from counts updated by each character."""
    weight = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def update(done: Column, code: Column, by: int) -> Column:
        now = F.element_at(done["counts"], code + 1)
        counts = F.concat(F.slice(done["counts"], F.lit(1), code), F.array(now + by),
                          F.slice(done["counts"], code + 2, F.lit(128)))
        return F.struct((done["at"] + F.lit(by > 0).cast("int")).alias("at"), counts.alias("counts"),
                        (done["total"] + weight(now + by) - weight(now)).alias("total"), done["peak"].alias("peak"))

    def peaks(codes: Column) -> Column:
        def step(done: Column, code: Column) -> Column:
            left = F.when(done["at"] >= window, once(done, lambda d: update(
                d, F.get(codes, d["at"] - window), -1))).otherwise(done)
            return once(once(left, lambda d: update(d, code, 1)), lambda d: d.withField("peak", F.when(
                d["at"] >= window, F.greatest(d["peak"], math.log2(window) - d["total"] / window)).otherwise(d["peak"])))

        start = F.struct(F.lit(0).alias("at"), F.array_repeat(F.lit(0), 128).alias("counts"),
                         F.lit(0.0).alias("total"), F.lit(0.0).alias("peak"))
        return F.aggregate(codes, start, step, lambda d: d["peak"])

    return once(F.transform(F.split(block, ""), F.ascii), peaks)


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters.

    Values shorter than the window have none (0).  Characters must be ASCII.
    """
    return F.coalesce(F.array_max(F.transform(window_blocks(value, window), lambda b: block_entropy(b, window))), F.lit(0.0))


def is_random(value: Column) -> Column:
    """Whether a candidate reaches the entropy of its class and doesn't look like words."""
    enough = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        enough = F.when(value.rlike(pattern), F.lit(bits)).otherwise(enough)
    return F.when(enough.isNull() | ~value.rlike(UNLIKE_WORDS), False).otherwise(
        once(enough, lambda least: F.exists(window_blocks(value, WINDOW), lambda b: block_entropy(b, WINDOW) >= least)))


def pattern_spans(text: Column) -> Column:
    """Spans of all named patterns, by start and then kind."""
    return F.array_sort(F.concat(*[spans_of(text, kind, rank, *rule)
                                   for rank, (kind, rule) in enumerate(KINDS.items())]))


def texts_outside(text: Column, found: Column) -> Column:
    """``start`` and ``text`` of the parts in none of the sorted spans ``found`` and long enough for one window."""
    starts = F.concat(F.array(F.lit(0)), running(F.transform(found, lambda s: s["end"]), F.greatest))
    ends = F.concat(F.transform(found, lambda s: s["start"]), F.array(F.length(text)))
    gaps = F.filter(F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))),
                    lambda g: g["end"] - g["start"] >= WINDOW)
    part = lambda start, value: F.struct(start.alias("start"), value.alias("text"))
    return F.when(F.size(found) == 0, F.array(part(F.lit(0), text))).otherwise(once(
        text_blocks(text), lambda blocks: F.transform(gaps, lambda g: part(g["start"], cut(blocks, g["start"], g["end"])))))


def entropy_spans(text: Column, found: Column) -> Column:
    """Runs of high entropy outside the spans already ``found`` and the allowed parts."""
    none = F.array().cast(SPANS)

    def keys(value: Column, start: Column) -> Column:
        apart = F.filter(matches_of(value, ALLOWED), lambda m: (F.length(m["gap"]) >= WINDOW) & is_random(m["gap"]))
        return F.transform(apart, lambda m: F.struct(
            (start + m["start"] - F.length(m["gap"])).alias("start"), F.lit(len(KINDS)).alias("rank"),
            F.lit("entropy").alias("kind"), (start + m["start"]).alias("end")))

    def scored(part: Column) -> Column:
        candidates = F.filter(matches_of(part["text"], CANDIDATE), lambda m: m["match"].isNotNull())
        return F.when(part["text"].rlike(CANDIDATE), F.flatten(F.transform(
            candidates, lambda m: keys(m["match"], part["start"] + m["start"])))).otherwise(none)

    return F.flatten(F.transform(texts_outside(text, found), scored))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas; empty without spans."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
