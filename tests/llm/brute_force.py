"""Plain restatements of the corpus operators for small tables."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def shingles(text: str | None, size: int) -> frozenset:
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(found) < size:
        return frozenset([found])
    return frozenset(found[i:i + size] for i in range(len(found) - size + 1))


def groups(rows: list[tuple[int, str | None]], size: int, percent: int) -> dict[int, int]:
    """The smallest document that each one reaches over links."""
    sets = [(doc, shingles(text, size)) for doc, text in rows]
    reached = {doc: doc for doc, _ in sets}
    links = [(a, b) for a, x in sets for b, y in sets
             if a < b and x and y and 100 * len(x & y) >= percent * len(x | y)]
    for _ in sets:
        for a, b in links:
            reached[a] = reached[b] = min(reached[a], reached[b])
    return reached


def removed(rows: list[tuple[int, str | None]], units: Callable, length: int) -> list[list[bool]]:
    """Which units of each text lie in a window that starts in an earlier document."""
    cut = [(doc, units(text)) for doc, text in rows]
    first: dict = {}
    for doc, own in cut:
        for i in range(len(own) - length + 1):
            first[own[i:i + length]] = min(doc, first.get(own[i:i + length], doc))
    out = []
    for doc, own in cut:
        gone = [False] * len(own)
        for i in range(len(own) - length + 1):
            if first[own[i:i + length]] < doc:
                gone[i:i + length] = [True] * length
        out.append(gone)
    return out


def infilled(doc: int, text: str | None) -> tuple:
    """Lines, form, prefix and middle lengths and rearranged text of a document."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc}".encode()).hexdigest()
    one, two, _, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if order % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def repair(rows: list[tuple[int | None, str, str]]) -> tuple:
    """Counts, cost, edits and repaired transcript of a conversation whose
    (turn, role, text) rows are in order, by trying all edits."""
    faults, seen = [], set()
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    # Cheapest way to every list of role initials, told apart by their grammar alone.
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    names = {"u": "user", "a": "assistant"}
    ways: dict[str, tuple] = {"": (0, "", ())}

    def offer(into: dict, state: str | None, way: tuple) -> None:
        if state is not None and (state not in into or way[:2] < into[state][:2]):
            into[state] = way

    def insert() -> None:
        for _ in range(3):
            for state, (cost, edits, out) in list(ways.items()):
                for role, name in names.items():
                    offer(ways, follows.get((state, role)), (cost + 5, edits + "I", (*out, f"{name}:")))

    for (_, role, text), fault in zip(rows, faults, strict=True):
        insert()
        new: dict[str, tuple] = {}
        for state, (cost, edits, out) in ways.items():
            offer(new, state, (cost + 2, edits + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            cost += 5 * (fault == "truncated")
            offer(new, follows.get((state, role[:1])), (cost, edits + "K", (*out, f"{role}:{text}")))
            for initial, name in names.items():
                offer(new, follows.get((state, initial)), (cost + 1, edits + "R", (*out, f"{name}:{text}")))
        ways = new
    insert()
    cost, edits, out = min((w for state, w in ways.items() if state in ("", "a")), key=lambda w: w[:2])
    turns = {turn for turn, _, _ in rows if turn is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def private_data(text: str | None) -> list[str]:
    """Spans of personal data that follow the strict rules."""
    found = []
    for kind, pattern, check in (
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(x) <= 255 for x in m.split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 13 <= len(d) <= 19 and _luhn(d)),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15)):
        found += [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "")
                  if check(m[0], re.sub("[^0-9]", "", m[0]))]
    return found
