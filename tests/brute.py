"""Plain-Python restatements of the run-cleaning rules, row by row, used as
brute-force checks of the Spark column expressions."""

from __future__ import annotations

import re

from taktline.profiles import REASON_HEADINGS

def full_reasons(text, dept):
    """[(category, text)] reading each heading up to the next heading label."""
    if text is None:
        return []
    headings = REASON_HEADINGS[dept]
    out = []
    for i, h in enumerate(headings):
        start = text.find(h.label)
        if start < 0:
            continue
        rest = text[start + len(h.label):]
        cut = len(rest)
        for later in headings[i + 1:]:
            j = rest.find(later.label)
            if 0 <= j < cut:
                cut = j
        body = re.sub(r"\r\n|\r|\n", " ", rest[:cut]).strip()
        if body:
            out.append((h.category, body))
    return out


def work_order(text, dept):
    if text is None:
        return ""
    if dept == "SMT":
        text = re.sub(r"^['\"]+", "", text)
        return re.sub(r"\.0$", "", text)
    if dept == "EOL":
        text = re.sub(r"^['\"]", "", text)
        return re.sub(r"\.0$", "", text)
    text = text.replace("'", "").replace('"', "")
    return re.sub(r"^([+-]?\d+)\.\d*$", r"\1", text)
