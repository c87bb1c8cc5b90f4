"""A plain-Python reading of landed feed pages, used to check the Spark feed jobs.

It follows the written rules directly on pandas rows and the standard json module, so it
shares no code with the library.
"""

from __future__ import annotations

import json
import re

import pandas as pd

FIELD_KEYS = [("title", "title"), ("company", "company"), ("date", "updated"), ("url", "link"),
              ("description", "snippet"), ("salary", "salary"), ("source", "source"), ("type", "type")]


def _text(job: dict, key: str):
    if key not in job:
        return ""
    value = job[key]
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value)


def id_verdict(job: dict):
    if "id" not in job:
        return "absent", None
    value = job["id"]
    if value is None:
        return "null", None
    if isinstance(value, bool):
        return "invalid", None
    if isinstance(value, str):
        if value == "":
            return "empty", None
        if not re.fullmatch(r"-?[0-9]+", value):
            return "invalid", None
        value = int(value)
    elif not isinstance(value, int):
        return "invalid", None
    if not -(2 ** 63) <= value < 2 ** 63:
        return "invalid", None
    if value == 0:
        return "zero", None
    return "usable", value


def read_runs(pages: pd.DataFrame):
    """Yield (run summary dict, kept job elements) per (crawl, location)."""
    starts = pages.groupby("crawl_id")["fetched_at"].min().to_dict()
    for (crawl, location), run in pages.groupby(["crawl_id", "location"]):
        best = {}
        for row in run.itertuples():
            key = row.page
            rank = (row.fetched_at, row.body is not None, row.body or "")
            if key not in best or rank < best[key][0]:
                best[key] = (rank, row)
        stop = None
        parsed = {}
        for page in sorted(best):
            row = best[page][1]
            doc = None
            if row.body is not None:
                try:
                    doc = json.loads(row.body)
                except ValueError:
                    doc = None
            jobs = doc.get("jobs") if isinstance(doc, dict) else None
            parsed[page] = (row, jobs if isinstance(jobs, list) else None)
            if stop is None:
                if row.status != 200:
                    stop = (page, "status", row.status)
                elif not isinstance(doc, dict):
                    stop = (page, "malformed", row.status)
                elif not jobs:
                    stop = (page, "empty", row.status)
        elements = []
        for page in sorted(parsed):
            row, jobs = parsed[page]
            if stop is not None and page >= stop[0]:
                continue
            for pos, job in enumerate(jobs or []):
                job = job if isinstance(job, dict) else {}
                reason, value = id_verdict(job)
                rec = {"crawl_id": crawl, "location_order": row.location_order, "page": page, "position": pos,
                       "reason": reason, "id": value, "location": location,
                       "order": (starts[crawl], crawl, row.location_order, page, pos)}
                for field, key in FIELD_KEYS:
                    rec[field] = _text(job, key)
                elements.append(rec)
        summary = {
            "crawl_id": crawl, "location": location,
            "pages_landed": len(best),
            "pages_kept": sum(1 for p in best if stop is None or p < stop[0]),
            "jobs_kept": len(elements),
            "stop_page": stop[0] if stop else None,
            "stop_reason": stop[1] if stop else None,
            "stop_status": stop[2] if stop else None,
            "pages_after_stop": sum(1 for p in best if stop is not None and p > stop[0]),
        }
        yield summary, elements


def first_sightings(pages: pd.DataFrame) -> dict:
    firsts = {}
    for _, elements in read_runs(pages):
        for rec in elements:
            if rec["reason"] != "usable":
                continue
            cur = firsts.get(rec["id"])
            if cur is None or rec["order"] < cur["order"]:
                firsts[rec["id"]] = {**rec, "sightings": (cur or {}).get("sightings", 0)}
            firsts[rec["id"]]["sightings"] += 1
    return firsts
