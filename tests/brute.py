"""Plain-Python statements of the catalog rules, used as test oracles.

They run row by row on small inputs and share no code with the library.
"""

from __future__ import annotations

import unicodedata
from urllib.parse import quote

import pyarrow.parquet as pq

EXTRA_WS = {"\t", "\n", "\x0b", "\x0c", "\r", " ", " ", "﻿"}


def _is_ws(ch: str) -> bool:
    return ch in EXTRA_WS or unicodedata.category(ch) == "Zs"


def js_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and _is_ws(s[i]):
        i += 1
    while j > i and _is_ws(s[j - 1]):
        j -= 1
    return s[i:j]


def matches(a: dict, lowered: str) -> bool:
    if lowered == "":
        return True
    if a["title"] is not None and lowered in a["title"].lower():
        return True
    if a["summary"] is not None and lowered in a["summary"].lower():
        return True
    return any(t is not None and lowered in t.lower() for t in (a["tags"] or []))


def is_valid(c: dict) -> bool:
    if any(c[k] is None for k in ("course_pos", "id", "code", "name", "summary", "assignments")):
        return False
    for a in c["assignments"]:
        if a is None or a["id"] is None or a["title"] is None:
            return False
        if a["preview"] is not None and a["preview"]["path"] is None:
            return False
    return True


def load_courses(folder: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/courses.parquet").to_pylist()
    return sorted((c for c in rows if is_valid(c)), key=lambda c: c["course_pos"])


def load_actions(folder: str) -> dict[int, list[tuple]]:
    rows = pq.read_table(f"{folder}/interactions.parquet").to_pylist()
    sessions: dict[int, dict[int, tuple]] = {}
    for r in rows:
        sessions.setdefault(r["session_id"], {})[r["seq"]] = (r["action"], r["arg"])
    return {s: [(seq,) + acts[seq] for seq in sorted(acts)] for s, acts in sessions.items()}


def replay(courses: list[dict], sessions: dict[int, list[tuple]]) -> set[tuple]:
    """Per-action states, as a set of output tuples."""
    first = courses[0] if courses else None
    by_id: dict[str, dict] = {}
    for c in courses:
        by_id.setdefault(c["id"], c)

    def match_ids(course, term):
        if course is None:
            return []
        low = term.lower()
        return [a["id"] for a in course["assignments"] if matches(a, low)]

    out = set()
    for sid, acts in sessions.items():
        course = first
        term = ""
        sel = first["assignments"][0]["id"] if first and first["assignments"] else None
        for seq, action, arg in acts:
            if arg is not None and action == "select_course":
                course = by_id.get(arg, first)
                term = ""
                sel = course["assignments"][0]["id"] if course["assignments"] else None
            elif arg is not None and action == "search":
                term = js_trim(arg)
                m = match_ids(course, term)
                if m and sel not in m:
                    sel = m[0]
            elif arg is not None and action == "select_assignment":
                m = match_ids(course, term)
                if arg.isascii() and arg.isdigit() and int(arg) < len(m):
                    sel = m[int(arg)]
            m = match_ids(course, term)
            status = "ok" if m else ("no_results" if term != "" else "no_assignments")
            out.add((sid, seq, course["course_pos"] if course else None,
                     course["id"] if course else None, term, sel,
                     sel if status == "ok" else None, status))
    return out


def encode_uri(path: str) -> str:
    return quote(path, safe="-_.!~*'();,/?:@&=+$#")


def replay_rows(folder: str) -> set[tuple]:
    return replay(load_courses(folder), load_actions(folder))


def action_rows(folder: str) -> dict[tuple, dict]:
    """Distinct actions keyed by (session_id, seq)."""
    out = {}
    for r in pq.read_table(f"{folder}/interactions.parquet").to_pylist():
        out[(r["session_id"], r["seq"])] = r
    return out


def all_assignments(courses: list[dict]) -> list[tuple[int, int, dict]]:
    return [(c["course_pos"], i, a) for c in courses for i, a in enumerate(c["assignments"])]


def decode_whatwg(content: bytes) -> str:
    if content.startswith(b"\xef\xbb\xbf"):
        content = content[3:]
    return content.decode("utf-8", errors="replace")
