"""Plain sequential versions of the stateful operators, for comparison in tests.

They walk packets one at a time exactly as the rules are stated and hold all
state in dictionaries.  Fine for a few hundred thousand packets in a test.
"""

from __future__ import annotations

INF = None


def export_loop(packets, timeout_us=None, threshold=None, include_open=False):
    """Run the export rules over ``packets``.

    ``packets`` is an iterable of ``(seq, ts_us, key)`` in ``seq`` order.
    Returns a list of ``(key, reason, packet_count, last_seen_us, seq, export_seq)``.
    """
    counts = {}
    pending = {}  # key -> (count, ts_us, seq)
    out = []
    for seq, ts, key in packets:
        expired = []
        if timeout_us is not None:
            expired = [k for k, (_, t, _) in pending.items() if ts - t > timeout_us]
        counts[key] = counts.get(key, 0) + 1
        own_old = None
        if key in pending and key in expired:
            own_old = pending[key]
        pending[key] = (counts[key], ts, seq)
        if threshold is not None and len(pending) >= threshold:
            for k, (c, t, s) in sorted(pending.items(), key=lambda kv: kv[1][2]):
                out.append((k, "reach_N", c, t, s, seq))
            pending.clear()
            continue
        for k in expired:
            if k == key:
                c, t, s = own_old
            else:
                c, t, s = pending.pop(k)
            out.append((k, "timeout", c, t, s, seq))
    if include_open:
        for k, (c, t, s) in pending.items():
            out.append((k, "open", c, t, s, None))
    return out
