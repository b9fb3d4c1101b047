"""Small pure-Python versions of job rules, written from their specifications, for comparison."""

from __future__ import annotations

import re


def py_strip(s: str) -> str:
    return s.strip()


def _cjk(ch: str) -> bool:
    return "\u4e00" <= ch <= "\u9fff"


def reflow(text: str) -> str:
    text = text.strip().replace("-\n", "")
    lines = text.split("\n")
    out = []
    for i in range(len(lines) - 1):
        s, t = lines[i].strip(), lines[i + 1].strip()
        if not s:
            out.append("\n")
        elif not t:
            out.append(s + "\n")
        elif _cjk(s[-1]) and _cjk(t[0]):
            out.append(s)
        else:
            out.append(s + " ")
    if lines and lines[-1].strip():
        out.append(lines[-1].strip())
    return "".join(out)


def table_markdown(text: str) -> str:
    fragments = re.findall(r"<table.*?>.*?</table>", text, flags=re.DOTALL)
    if fragments:
        return "\n".join(re.sub(r"^<table[^>]*>", "<table>", f) for f in fragments)
    rows = [line.split() for line in text.split("\n") if line.strip()]
    n = max((len(r) for r in rows), default=0)
    lines = ["| " + " | ".join(r + [""] * (n - len(r))) + " |" for r in rows]
    sep = "| " + " | ".join(["---"] * n) + " |"
    return "\n".join(lines[:1] + [sep] + lines[1:])


def content_box(data: bytes, w: int, h: int, level: int = 200):
    px = [[data[y * w + x] for x in range(w)] for y in range(h)]
    lo = min(min(r) for r in px)
    hi = max(max(r) for r in px)
    if lo == hi:
        return (0, 0, w, h)
    pts = [(x, y) for y in range(h) for x in range(w) if (px[y][x] - lo) * 255.0 / (hi - lo) < level]
    if not pts:
        return (0, 0, w, h)
    return (min(p[0] for p in pts), min(p[1] for p in pts), max(p[0] for p in pts) + 1, max(p[1] for p in pts) + 1)


def suppress(rows: list[tuple]) -> list[tuple]:
    """rows: (query_idx, score, x1, y1, x2, y2); survivors in score order."""
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    kept = []
    for r in order:
        area = (r[4] - r[2]) * (r[5] - r[3])
        hit = False
        for k in kept:
            iw = min(r[4], k[4]) - max(r[2], k[2])
            ih = min(r[5], k[5]) - max(r[3], k[3])
            inter = iw * ih if iw > 0 and ih > 0 else 0.0
            if area > 0 and inter / area >= 0.5:
                hit = True
                break
        if not hit:
            kept.append(r)
    return kept
