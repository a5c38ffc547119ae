"""Plain single-machine versions of what the corpus operators compute, for comparison."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return _WORD.findall(text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def warc_rows(pages: list[tuple[int, str | None]]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for page_id, html in pages:
        groups[html or ""].append(page_id)
    out = {}
    for page_id, html in pages:
        data = (html or "").encode()
        top = max(groups[html or ""])
        out[page_id] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                        "response" if page_id == top else "revisit", None if page_id == top else top)
    return out


def quality(text: str | None) -> tuple[int, int, int, int, int]:
    w = words(text)
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if _WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = defaultdict(list)
    for i in range(len(w) - 2):
        windows[tuple(w[i:i + 3])].append(i)
    covered = {i + j for places in windows.values() if len(places) > 1 for i in places for j in range(3)}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(covered))


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for order, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def removed_bytes(docs: dict[int, str | None], size: int) -> dict[int, tuple[int, int, int, str]]:
    first: dict[bytes, int] = {}
    data = {i: (t or "").encode() for i, t in docs.items()}
    out = {}
    for i in sorted(data):
        text = data[i]
        gone = bytearray(len(text))
        for p in range(len(text) - size + 1):
            if first.get(text[p:p + size], i) < i:
                gone[p:p + size] = b"\1" * size
        for p in range(len(text) - size + 1):
            first.setdefault(text[p:p + size], i)
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def components(docs: dict[int, str | None], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in docs.items():
        w = words(lower(text))
        sets[i] = {tuple(w[j:j + width]) for j in range(max(len(w) - width + 1, 1))} if w else set()
    root = {i: i for i in docs}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(docs)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and sets[y] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]):
                a, b = sorted((find(x), find(y)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Trie nodes of whole conversations, given as (role, text) turns."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((conv, len(turns)))
    totals, below = {}, defaultdict(list)
    for node in sorted(members, key=len, reverse=True):
        kids, n = below[node], len(members[node])
        totals[node] = (len(kids), sum(k[1] for k in kids) or 1,
                        sum(k[2] for k in kids) + (n - 1) * (len(node[-1][1].encode()) if node else 0))
        if node:
            below[node[:-1]].append(totals[node])
    return {(m[0][0], len(node), members[node[:-1]][0][0] if node else None, len(m), *totals[node],
             hashlib.sha256(",".join(str(c) for c, size in m if size == len(node)).encode()).hexdigest())
            for node, m in members.items()}


def ordered_turns(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Turns of (conv_id, turn, role, text) rows by turn, missing ones first; ties by role and text."""
    out = defaultdict(list)
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        out[conv].append((role or "", text or ""))
    return dict(out)


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def variants(counts: dict[str, int]) -> dict[str, tuple]:
    """(form, root, n, n_near, form_n) of every word."""
    forms, out = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        out[word] = len(near)
    for word, n_near in out.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        out[word] = (form, root, counts[word], n_near, counts[form] if form else None)
    return out
