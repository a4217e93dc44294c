"""Plain-Python models of the catalogue and click rules, used as test oracles.

They work one message at a time on small inputs, with no Spark, so they are an
independent statement of what each query must return.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

TIME_SPENT = re.compile(r"[+-]?[0-9]+")


def _reject_constant(name):
    raise ValueError(name)


def _last_wins(pairs):
    return dict(pairs)


def decode(value, product=False):
    """(reason, doc) for one message body; reason is None when valid."""
    if value is None:
        return "null", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        doc = json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_last_wins)
    except (ValueError, RecursionError):
        return "bad_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    ident = doc.get("id")
    if isinstance(ident, bool) or not isinstance(ident, (str, int, float)):
        return "bad_id", None
    if product:
        if "parentIds" not in doc:
            return "no_parent_ids", None
        if isinstance(doc["parentIds"], dict):
            return "bad_parent_ids", None
    return None, doc


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def latest_nodes(node_rows):
    """node_rows: iterable of (seq, ts, value) -> {id: (seq, ts, parent_id, doc)}."""
    out = {}
    for seq, ts, value in sorted(node_rows, key=lambda r: r[0]):
        reason, doc = decode(value)
        if reason:
            continue
        out[text(doc["id"])] = (seq, ts, text(doc.get("parentId")), doc)
    return out


def resolve(nodes):
    """{id: (seq, ts, parent, doc)} -> {id: dict(root_id, depth, path, resolved_seq, chain)}."""
    done = {}

    def visit(i, stack):
        if i in done:
            return done[i]
        if i in stack:
            return None
        seq, _, parent, doc = nodes[i]
        if parent is None:
            done[i] = dict(path=[i], resolved_seq=seq, chain=doc)
            return done[i]
        if parent not in nodes:
            return None
        up = visit(parent, stack | {i})
        if up is None:
            return None
        chain = dict(doc)
        chain["parent"] = up["chain"]
        done[i] = dict(path=up["path"] + [i], resolved_seq=max(seq, up["resolved_seq"]), chain=chain)
        return done[i]

    for i in nodes:
        visit(i, frozenset())
    for i, r in done.items():
        r["root_id"] = r["path"][0]
        r["depth"] = len(r["path"]) - 1
    return done


def pending(nodes, resolved):
    """{id: (reason, blocking_id)} for unresolved nodes."""
    out = {}
    for i in nodes:
        if i in resolved:
            continue
        seen, order, cur = set(), [], i
        while True:
            if cur not in nodes:
                out[i] = ("missing", cur)
                break
            if cur in seen:
                cyc = order[order.index(cur):]
                out[i] = ("cycle", min(cyc))
                break
            seen.add(cur)
            order.append(cur)
            cur = nodes[cur][2]
    return out


def edges(product_rows):
    """[(seq, pos, product_id, parent_id, doc)] for valid products."""
    out = []
    for seq, _, value in sorted(product_rows, key=lambda r: r[0]):
        reason, doc = decode(value, product=True)
        if reason:
            continue
        pids = doc.get("parentIds")
        if not isinstance(pids, list):
            continue
        for pos, p in enumerate(pids):
            out.append((seq, pos, text(doc["id"]), "null" if p is None else text(p), doc))
    return out


def enriched(edge_rows, resolved):
    """{(seq, pos): value_doc} for every edge."""
    out = {}
    for seq, pos, _, parent, doc in edge_rows:
        v = dict(doc)
        v["parents"] = resolved[parent]["chain"] if parent in resolved else None
        out[(seq, pos)] = v
    return out


def click_fields(value):
    """Parsed click fields, or (None, reason)."""
    parts = value.split(",")
    if len(parts) < 6:
        return None, "few_fields"
    t = parts[5]
    if not TIME_SPENT.fullmatch(t) or not (-(2**31) <= int(t) < 2**31):
        return None, "bad_time_spent"
    return parts[:5] + [int(t)], None
