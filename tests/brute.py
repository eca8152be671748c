"""Plain-Python versions of the ranking and view jobs, used to check the Spark plans.

They read the same Parquet tables with pyarrow and compute every result
row by row, the slow obvious way.
"""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pyarrow.parquet as pq


def rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _int_text(s):
    if s is None:
        return None
    s = s.strip()
    return int(s) if re.fullmatch(r"[+-]?[0-9]{1,18}", s) else None


def page_records(data_dir: str) -> list[tuple]:
    out = []
    for r in rows(data_dir, "dump_pages"):
        x = r["xml"]
        i = x.find("<page>")
        if i < 0:
            continue
        try:
            e = ET.fromstring(x[i:])
        except ET.ParseError:
            continue
        pid, ns = e.find("id"), e.find("ns")
        if pid is None or ns is None or _int_text(pid.text) is None or _int_text(ns.text) is None:
            continue
        title = e.find("title")
        redirect = e.find("redirect")
        revs = e.findall("revision")
        rev_id = text = None
        if revs:
            rid = revs[0].find("id")
            rev_id = _int_text(rid.text) if rid is not None else None
            t = revs[0].find("text")
            text = t.text if t is not None and t.text else None
        out.append((r["rec_id"], _int_text(pid.text), _int_text(ns.text),
                    title.text.strip() if title is not None and title.text else title.text if title is not None else None,
                    redirect.get("title") if redirect is not None else None, rev_id, text))
    return out


def namespace_names(data_dir: str) -> dict[int, str]:
    latest = max(rows(data_dir, "siteinfo"), key=lambda r: r["fetched_at"])
    spaces = json.loads(latest["body"])["query"]["namespaces"]
    return {int(k): v.get("*") for k, v in spaces.items()}


_TUPLE = re.compile(r"\((-?\d+),(-?\d+),'((?:[^'\\]|\\.)*)','((?:[^'\\]|\\.)*)','((?:[^'\\]|\\.)*)'\)")


def redirects(data_dir: str) -> list[tuple]:
    out = []
    for r in rows(data_dir, "redirect_sql"):
        if not r["line"].startswith("INSERT INTO `redirect` VALUES"):
            continue
        for m in _TUPLE.finditer(r["line"]):
            ns = int(m.group(2))
            if ns == 0:
                out.append((int(m.group(1)), re.sub(r"\\(.)", r"\1", m.group(3)), ns))
    return out


def links_ns0(data_dir: str) -> list[tuple]:
    names = {n for n in namespace_names(data_dir).values() if n}
    out = []
    for r in rows(data_dir, "pagelinks"):
        if r["pl_namespace"] != 0:
            continue
        t = r["pl_title"]
        if t is not None and ":" in t and t.split(":", 1)[0].replace("_", " ") in names:
            continue
        out.append((r["pl_from"], t, 0))
    return out


def ranking_chain(data_dir: str) -> dict:
    pages = page_records(data_dir)
    rd = redirects(data_dir)
    rd_ids = {f for f, _, _ in rd}
    pages_ns0 = [(p[1], p[3]) for p in pages if p[2] == 0]
    articles = [a for a in pages_ns0 if a[0] not in rd_ids]
    links = [l for l in links_ns0(data_dir) if l[0] not in rd_ids]
    title_id: dict[str, int] = {}
    for pid, title in articles:
        title_id[title] = max(pid, title_id.get(title, pid))
    edges = []
    for f, t, _ in links:
        if f is None or t is None or t == "":
            continue
        key = t.replace("_", " ")
        if key in title_id:
            edges.append((f, title_id[key]))
    return {"pages": pages, "redirects": rd, "articles": articles, "links": links, "edges": edges}


def pagerank(edges: list[tuple], rounds: int = 10, damping: float = 0.85,
             include_targets: bool = False) -> list[dict[int, float]]:
    out_links = defaultdict(list)
    for s, d in edges:
        out_links[s].append(d)
    nodes = set(out_links)
    if include_targets:
        nodes |= {d for _, d in edges}
    ranks = {v: 1.0 for v in nodes}
    history = [ranks]
    for _ in range(rounds):
        received = defaultdict(float)
        for s, targets in out_links.items():
            share = ranks[s] / len(targets)
            for d in targets:
                received[d] += share
        ranks = {v: (1 - damping) + damping * received.get(v, 0.0) for v in nodes}
        history.append(ranks)
    return history


def view_totals(data_dir: str, project: str | None = None, dedup: bool = False) -> dict[str, int]:
    totals: dict[str, int] = defaultdict(int)
    seen = set()
    for r in rows(data_dir, "view_log"):
        if dedup:
            key = (r["file_hour"], r["line"])
            if key in seen:
                continue
            seen.add(key)
        f = r["line"].split(" ")
        if len(f) < 3 or f[1] == "" or not re.fullmatch(r"[0-9]+", f[2]):
            continue
        if project is not None and f[0] != project:
            continue
        totals[f[1]] += int(f[2])
    return dict(totals)
