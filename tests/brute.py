"""Plain-Python versions of the jobs, used as test oracles on small data."""

import datetime as dt
import math
from collections import defaultdict

import regex

TOKEN = regex.compile(r"\p{Han}|[\p{L}\p{N}--\p{Han}]+", flags=regex.V1)
LOCAL = dt.timezone(dt.timedelta(hours=8))


def tokens(text):
    return TOKEN.findall(text.lower()) if text is not None else []


def bm25(docs, keyword, k1=1.2, b=0.75):
    """docs: {id: text}. Returns {id: score rounded to 6} for matching documents."""
    kw = list(dict.fromkeys(tokens(keyword)))
    toks = {i: tokens(t) for i, t in docs.items()}
    n_docs = len(docs)
    avgdl = sum(len(t) for t in toks.values()) / n_docs if n_docs else 0.0
    df = {t: sum(1 for tt in toks.values() if t in tt) for t in kw}
    out = {}
    for i, tt in toks.items():
        hit = [t for t in kw if t in tt]
        if not hit:
            continue
        s = 0.0
        for t in hit:
            tf = tt.count(t)
            idf = math.log(1 + (n_docs - df[t] + 0.5) / (df[t] + 0.5))
            s += idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(tt) / avgdl))
        out[i] = round(s, 6)
    return out


def windows(events, window_ms=300_000, slide_ms=10_000):
    """events: (mid, uid, evid, itemid, ts). Returns {(ws, mid): {uid: [event, ...]}}."""
    w = defaultdict(lambda: defaultdict(list))
    for e in events:
        first = e[4] // slide_ms * slide_ms
        for ws in range(first - window_ms + slide_ms, first + 1, slide_ms):
            w[(ws, e[0])][e[1]].append(e)
    return w


def alerts(events, strict=False, min_claimants=3, window_ms=300_000, slide_ms=10_000):
    """{(ws, mid): (uids, item_ids, events)} under the default or strict rule."""
    out = {}
    for (ws, mid), per_uid in windows(events, window_ms, slide_ms).items():
        claim = {u for u, evs in per_uid.items() if any(e[2] == "coupon" for e in evs)}
        if len(claim) < min_claimants:
            continue
        if strict:
            if claim != set(per_uid) or any(e[2] == "clickItem" for evs in per_uid.values() for e in evs):
                continue
        elif any(e[2] == "clickItem" for u in claim for e in per_uid[u]):
            continue
        evs = sorted((e for u in claim for e in per_uid[u]), key=lambda e: (e[4], e[1], e[2]))
        items = sorted({e[3] for e in evs if e[2] == "coupon" and e[3] is not None})
        out[(ws, mid)] = (sorted(claim), items, [e[2] for e in evs])
    return out


def alert_id(mid, end_ms):
    t = dt.datetime.fromtimestamp(end_ms / 1000, LOCAL)
    return f"{mid}_{t:%Y-%m-%d %H:%M}"


def throttled(found, window_ms=300_000):
    best = {}
    for (ws, mid), doc in found.items():
        key = alert_id(mid, ws + window_ms)
        if key not in best or best[key][0] < ws:
            best[key] = (ws, mid, doc)
    return best


def components(edges):
    """edges: (uid, mid). Returns {uid: smallest uid of its component}."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_mid = defaultdict(list)
    for u, m in edges:
        find(u)
        by_mid[m].append(u)
    for us in by_mid.values():
        for u in us[1:]:
            a, b = find(us[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {u: find(u) for u in parent}
