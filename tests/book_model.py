"""A plain sequential order book, written independently of the Spark jobs.

It applies one book's normalised events in sequence order and records the
level changes, the best quotes after each event and the emitted L1 quotes.
"""

from __future__ import annotations


def apply_book(events):
    """``events``: (seq, op, order_id, side, price, qty) in sequence order."""
    orders = {}
    depth = {"BUY": {}, "SELL": {}}
    deltas, tops, quotes = [], [], []
    last = None
    for seq, op, oid, side, price, qty in events:
        key = (side, oid)
        change = {}
        if op in ("ADD", "UPDATE"):
            if key in orders:
                p0, q0 = orders[key]
                change[p0] = change.get(p0, 0) - q0
            orders[key] = (price, qty)
            change[price] = change.get(price, 0) + qty
        elif op == "DELETE":
            p0, q0 = orders.pop(key)
            change[p0] = change.get(p0, 0) - q0
        else:
            p0, q0 = orders[key]
            orders[key] = (price, q0 - qty)
            change[price] = change.get(price, 0) - qty
        for p, d in change.items():
            if d:
                levels = depth[side]
                levels[p] = levels.get(p, 0) + d
                deltas.append((seq, side, p, d, levels[p]))
        bids = [p for p, d in depth["BUY"].items() if d != 0]
        asks = [p for p, d in depth["SELL"].items() if d != 0]
        bid = max(bids) if bids else None
        ask = min(asks) if asks else None
        top = (seq, bid, depth["BUY"][bid] if bid is not None else None,
               ask, depth["SELL"][ask] if ask is not None else None)
        tops.append(top)
        if bid is not None and ask is not None:
            q = (bid, ask, top[2], top[4])
            if q != last:
                quotes.append((seq,) + q)
                last = q
    return deltas, tops, quotes, orders, depth
