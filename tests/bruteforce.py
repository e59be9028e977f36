"""Straightforward row-at-a-time Python versions of the per-line rules and of both
attribution rules, used only as an independent check of the Spark jobs on small tables."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from urllib.parse import unquote

OWNED = "shop.example"
PARAMS = ("q", "p", "query", "search", "qs", "text", "keyword")
REQUIRED = ("hit_time_gmt", "date_time", "user_agent", "ip", "event_list", "product_list", "referrer")

_AUTH = re.compile(r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)")
_QUERY = re.compile(r"^[^?#]*\?([^#]*)")
_NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_EPOCH = re.compile(r"[+-]?[0-9]{1,18}")
_DT = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")


def clean(v):
    if v is None:
        return None
    s = v.strip()
    return s or None


def _prepared(ref):
    r = clean(ref)
    if r is None:
        return None
    r = r.replace("\t", "").replace("\r", "").replace("\n", "")
    return r or None


def _authority(r):
    m = _AUTH.match(r)
    return m.group(1) if m else None


def _brackets_ok(auth):
    if auth is None:
        return True
    lo, lc = auth.rfind("["), auth.rfind("]")
    fo, fc = auth.find("["), auth.find("]")
    if lo >= 0 and lc < lo:
        return False
    if fc >= 0 and (fo < 0 or fo > fc):
        return False
    return True


def domain(ref):
    r = _prepared(ref)
    if r is None:
        return None
    auth = _authority(r)
    if not auth or not _brackets_ok(auth):
        return None
    return auth.lower().replace("www.", "", 1)


def external(ref):
    r = _prepared(ref)
    d = domain(ref)
    return d is not None and OWNED not in _authority(r).lower()


def _decode(s):
    return unquote(s.replace("+", " "), errors="replace")


def keyword_and_param(ref):
    r = _prepared(ref)
    if r is None or not _brackets_ok(_authority(r)):
        return None, None
    m = _QUERY.match(r)
    if not m:
        return None, None
    first = {}
    for piece in m.group(1).split("&"):
        if "=" not in piece:
            continue
        name, value = piece.split("=", 1)
        if not value:
            continue
        first.setdefault(_decode(name), value)
    for p in PARAMS:
        if p in first:
            kw = _decode(first[p]).strip().lower()
            if kw:
                return kw, p
    return None, None


def touch(ref):
    d = domain(ref)
    kw, _ = keyword_and_param(ref)
    if d is not None and external(ref) and kw is not None:
        return d, kw
    return None


def is_purchase(event_list):
    return event_list is not None and any(x.strip() == "1" for x in event_list.split(","))


def price(field):
    if field is None:
        return None
    f = field.strip()
    if not _NUM.fullmatch(f):
        return None
    try:
        v = Decimal(f)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 12 else None


def revenue(product_list):
    total = Decimal(0)
    for item in (product_list or "").split(","):
        fields = item.split(";")
        if len(fields) >= 4:
            v = price(fields[3])
            if v is not None:
                total += v
    return total.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def hit_time(v):
    s = v.strip() if v is not None else None
    return int(s) if s and _EPOCH.fullmatch(s) else None


def event_date_time(v):
    s = v.strip() if v is not None else None
    m = _DT.fullmatch(s) if s else None
    if not m:
        return None
    try:
        return datetime(*[int(g) for g in m.groups()])
    except ValueError:
        return None


def enrich(rows):
    """rows: dicts with hit_seq and the seven fields. Returns dicts of typed fields."""
    out = []
    for r in rows:
        ip, ua = clean(r["ip"]), clean(r["user_agent"])
        t = touch(r["referrer"])
        out.append(
            {
                "hit_seq": r["hit_seq"],
                "ip": ip,
                "user_agent": ua,
                "identified": ip is not None and ua is not None,
                "hit_time": hit_time(r["hit_time_gmt"]),
                "event_date_time": event_date_time(r["date_time"]),
                "is_purchase": is_purchase(r["event_list"]),
                "revenue": revenue(r["product_list"]),
                "search_domain": t[0] if t else None,
                "search_keyword": t[1] if t else None,
            }
        )
    return out


def attribute_sequence(enriched):
    """{hit_seq: (touch_seq, domain, keyword, revenue)} in line order."""
    last, out = {}, {}
    for e in sorted(enriched, key=lambda x: x["hit_seq"]):
        if not e["identified"]:
            continue
        v = (e["ip"], e["user_agent"])
        if e["search_domain"] is not None:
            last[v] = (e["hit_seq"], e["search_domain"], e["search_keyword"])
        if e["is_purchase"] and e["revenue"] > 0 and v in last:
            out[e["hit_seq"]] = (*last[v], e["revenue"])
    return out


def attribute_event_time(enriched):
    """{hit_seq: (touch_seq, domain, keyword, revenue)}: greatest earlier (time, seq)."""
    touches = {}
    for e in enriched:
        if e["identified"] and e["search_domain"] is not None and e["hit_time"] is not None:
            touches.setdefault((e["ip"], e["user_agent"]), []).append(e)
    out = {}
    for e in enriched:
        if not (e["identified"] and e["is_purchase"] and e["revenue"] > 0 and e["hit_time"] is not None):
            continue
        cands = [t for t in touches.get((e["ip"], e["user_agent"]), []) if t["hit_time"] < e["hit_time"]]
        if cands:
            best = max(cands, key=lambda t: (t["hit_time"], t["hit_seq"]))
            out[e["hit_seq"]] = (best["hit_seq"], best["search_domain"], best["search_keyword"], e["revenue"])
    return out


def report(credits):
    """{(domain, keyword): revenue rounded to cents} from credits."""
    sums = {}
    for _, d, k, rev in credits.values():
        sums[(d, k)] = sums.get((d, k), Decimal(0)) + rev
    return {key: v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for key, v in sums.items()}
