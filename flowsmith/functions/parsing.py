"""Column expressions for reading packet log lines.

A well-formed line is ``PROTOCOL SRC_IP SRC_PORT DST_IP DST_PORT``.  Fields
are positional: trailing U+0020 spaces are dropped, then the line is cut at
every single U+0020, so inner empty tokens stay and a doubled or leading space
shifts the fields.  Tokens are kept as
exact strings: ``080`` and ``80`` are different ports, ``tcp`` and ``TCP``
different protocols, and tabs or carriage returns stay inside their token.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The four tokens that identify a directional flow, in key order.
FLOW_KEY = ["src_ip", "src_port", "dst_ip", "dst_port"]

#: Token positions of a packet line, in line order.
PACKET_FIELDS = ["protocol", "src_ip", "src_port", "dst_ip", "dst_port"]

#: Reasons a line is set aside instead of becoming a packet.
NULL_LINE = "null_line"
SHORT_LINE = "short_line"


def trimmed(line: Column) -> Column:
    """The line without trailing U+0020 spaces (tabs and CR are kept)."""
    return F.rtrim(line)


def tokens(line: Column) -> Column:
    """Array of tokens: split at every single space after dropping trailing spaces."""
    return F.split(trimmed(line), " ", -1)


def token_count(line: Column) -> Column:
    """Number of tokens under the splitting rule; 0 for an empty or null line."""
    t = trimmed(line)
    return (F.when(line.isNull() | (F.length(t) == 0), F.lit(0))
            .otherwise(F.size(F.split(t, " ", -1)))).cast("bigint")


def _leading_tokens(line: Column) -> Column:
    """The tokens up to the last packet field; what follows them stays in one piece."""
    return F.split(trimmed(line), " ", len(PACKET_FIELDS) + 1)


def is_valid_line(line: Column) -> Column:
    """True when the line yields at least five tokens."""
    return F.get(_leading_tokens(line), len(PACKET_FIELDS) - 1).isNotNull()


def reject_reason(line: Column) -> Column:
    """Why a line cannot become a packet, or null for a valid line."""
    return (F.when(line.isNull(), F.lit(NULL_LINE))
            .when(token_count(line) < 5, F.lit(SHORT_LINE)))


def packet_fields(line: Column) -> list[Column]:
    """The five positional fields of a packet line, named ``PACKET_FIELDS``.

    ``get`` returns null past the end of the array, so the expressions are
    safe even if evaluated on a short line.
    """
    t = _leading_tokens(line)
    return [F.get(t, i).alias(name) for i, name in enumerate(PACKET_FIELDS)]


def flow_id(prefix: str = "") -> Column:
    """The flow's four key tokens joined with commas, in key order.

    Key tokens of a valid packet are never null, so ``concat_ws`` cannot skip
    a field and two different flows cannot share an id.
    """
    return F.concat_ws(",", *[F.col(prefix + c) for c in FLOW_KEY])


def event_time(ts: Column, received_at: Column) -> Column:
    """Capture time, or the collector's receive time when the clock is missing."""
    return F.coalesce(ts, received_at)


def micros(ts: Column) -> Column:
    """Microseconds since the Unix epoch; independent of the session time zone."""
    return F.unix_micros(ts)


def window_start_micros(ts: Column, width_us: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``width_us`` holding ``ts``."""
    us = micros(ts)
    return us - F.pmod(us, F.lit(width_us))
