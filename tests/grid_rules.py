"""A plain-Python statement of the grid recovery rules, applied grid by grid.

It is slow and single-machine on purpose: it is the brute-force version the
distributed job is compared with.
"""

from __future__ import annotations

import math
import re

EDGE = re.compile(r"^\s+|\s+$", re.ASCII)


def trim(t):
    return None if t is None else EDGE.sub("", t)


def clean(cell):
    text, num = cell
    t = trim(text)
    if t is None or t == "":
        return (None, None)
    if t == "-":
        return (None, 0.0)
    if re.fullmatch(r"[0-9]+", t.replace(",", "").replace(".", "")):
        try:
            return (None, float(t.replace(",", "")))
        except ValueError:
            pass
    return (t, None)


def blank(cell):
    text, num = cell
    no_num = num is None or (isinstance(num, float) and math.isnan(num))
    return no_num and (text is None or trim(text) == "")


def number_like(cell):
    text, num = cell
    if blank(cell):
        return False
    has_num = num is not None and not math.isnan(num)
    return has_num or (text is not None and re.search(r"[0-9]", text) is not None)


def is_data(cells):
    return sum(1 for c in cells if number_like(c)) >= 2


def recover_grid(rows, ext):
    """rows: list of (row_idx, cells) in row_idx order. Returns a dict of stage results."""
    if ext == "csv":
        rows = [(r, [clean(c) for c in cells]) for r, cells in rows]
    out = {"block": None}
    best = None
    run = []

    def close(run):
        nonlocal best
        start = next((i for i, (_, cells) in enumerate(run) if any(c[0] is not None for c in cells)), None)
        if start is None:
            return
        block = run[start:]
        if len(block) < 2:
            return
        if best is None or len(block) > len(best):
            best = block

    for r, cells in rows:
        if any(not blank(c) for c in cells):
            run.append((r, cells))
        else:
            close(run)
            run = []
    close(run)
    if best is None:
        return out
    cols = [j for _, cells in best for j, c in enumerate(cells) if not blank(c)]
    first_col, last_col = min(cols), max(cols)
    out["block"] = (best[0][0], best[-1][0], len(best), first_col, last_col)
    width = last_col - first_col + 1
    cut = [(r, cells[first_col:last_col + 1]) for r, cells in best]

    def all_text(cells):
        return len(cells) == width and all(
            c[0] is not None and not blank(c) and not number_like(c) for c in cells
        )

    n = len(cut)
    data = [is_data(c) for _, c in cut]
    if n < 2 or (data[0] and data[1]):
        depth = 1
    else:
        start = 2 if data[0] else 0
        depth = 0
        for k in range(start, n):
            if data[k]:
                depth = k
                break
            if all_text(cut[k][1]):
                depth = k + 1
                break
    out["depth"] = depth
    if depth < 1:
        return out

    def value(c):
        if c is None or blank(c):
            return None
        t = trim(c[0]) if c[0] is not None else None
        if t:
            return t
        num = c[1]
        return str(int(num)) if num == math.floor(num) else str(num)

    heads = [cells for _, cells in cut[:depth]]
    names = []
    for j in range(width):
        levels = [value(h[j]) if j < len(h) else None for h in heads]
        if depth >= 2:
            filled = []
            above = None
            for i, v in enumerate(levels):
                if i < depth - 1:
                    if v is None:
                        v = above if above is not None else f"Columna_{j}"
                    above = v
                filled.append(v)
            levels = filled
        name = "_".join(v for v in levels if v)
        names.append(name if name else f"Columna_{j}")
    out["flat"] = names
    seen, final = set(), []
    for nm in names:
        chosen = nm
        if nm.lower() in seen:
            k = 1
            while f"{nm}_{k}".lower() in seen:
                k += 1
            chosen = f"{nm}_{k}"
        seen.add(chosen.lower())
        final.append(chosen)
    out["names"] = final
    body = cut[depth:]
    out["body"] = [
        (r, j, final[j], cells[j][0] if j < len(cells) else None, cells[j][1] if j < len(cells) else None)
        for r, cells in body
        for j in range(width)
    ]
    return out


def recover_all(pdf):
    """pdf: pandas frame of grid_rows. Returns {(doc_id, table_idx): stages}."""
    result = {}
    for (doc, table), g in pdf.groupby(["doc_id", "table_idx"]):
        g = g.sort_values("row_idx")
        ext = g["ext"].iloc[0]
        rows = [
            (int(r), [(c["text"], None if c["num"] is None else float(c["num"])) for c in cells])
            for r, cells in zip(g["row_idx"], g["cells"])
        ]
        result[(int(doc), int(table))] = recover_grid(rows, ext)
    return result
