"""Plain pandas versions of the jobs, for checking the Spark plans on small tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

LISTS = {"region": ("STD_MBD_ToolOutput", "STD_MBD_SF"),
         "urbanity": ("Urbanity_ToolOutput", "Urbanity_SF"),
         "outlet_type": ("Oulet_Type_Name_ToolOutput", "Oulet_Type_Name_SF")}


def _none(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    return v


def crosswalks(code_map: pd.DataFrame) -> dict[str, dict]:
    """code -> list of labels, per crosswalk, padding skipped."""
    out = {}
    for name, (code, label) in LISTS.items():
        entries: dict = {}
        for c, l in zip(code_map[code], code_map[label]):
            c, l = _none(c), _none(l)
            if c is None and l is None:
                continue
            entries.setdefault(c, []).append(l)
        out[name] = entries
    return out


def prefix(stratum):
    s = "nan" if _none(stratum) is None else stratum
    return s.split("-", 1)[0]


def standardised_rows(survey: pd.DataFrame, code_map: pd.DataFrame) -> list[dict]:
    """Each survey row once per crosswalk match, with CELLNAME and rounded estimate."""
    xw = crosswalks(code_map)
    rows = []
    for r in survey.to_dict("records"):
        u = _none(r["UNIVERSE"])
        est = None if u is None else float(np.round(u))
        for region in xw["region"].get(_none(r["GEO_CODE"]), [None]):
            for urb in xw["urbanity"].get(prefix(r["PSU_STRATUM"]), [None]):
                for out in xw["outlet_type"].get(_none(r["OUTTYPENM"]), [None]):
                    parts = (region, urb, out)
                    cell = None if any(p is None for p in parts) else " ".join(parts)
                    rows.append({**r, "CELLNAME": cell, "EST": est})
    return rows


def cell_totals(rows: list[dict]) -> dict[str, tuple]:
    acc: dict = {}
    for r in rows:
        if r["CELLNAME"] is None:
            continue
        t = acc.setdefault(r["CELLNAME"], [0.0, None, None])
        if r["EST"] is not None:
            t[0] += r["EST"]
        for i, flag in ((1, "BEV_HAND"), (2, "CIG_HAND")):
            if _none(r[flag]) == 1:
                t[i] = (t[i] or 0.0) + (r["EST"] or 0.0)
    return {k: tuple(v) for k, v in acc.items()}


def version_key(r):
    ts = _none(r["SUBMITTED_AT"])
    u = _none(r["UNIVERSE"])
    return (ts is not None, ts or pd.Timestamp(0), u is not None, u if u is not None else 0.0)


def latest_versions(survey: pd.DataFrame) -> tuple[dict, set]:
    """RECORD_ID -> its current row, and the ids whose top versions tie."""
    best: dict = {}
    tied: set = set()
    for r in survey.to_dict("records"):
        k = r["RECORD_ID"]
        if k not in best or version_key(r) > version_key(best[k]):
            best[k] = r
            tied.discard(k)
        elif version_key(r) == version_key(best[k]) and not same_row(r, best[k]):
            tied.add(k)
    return best, tied


def same_row(a, b):
    return all(_none(a[c]) == _none(b[c]) for c in a)
