"""A plain-Python reading of the raw résumé CSV rows and of the daily report over them.

It follows the written rules with pandas and ``ast`` directly and shares no code with the
library: list cells decode with ``ast.literal_eval``, sections zip by position (the longest
list sets the length), and each report counts, ranks by count then label (null first), keeps
five and drops the null label.
"""

from __future__ import annotations

import ast
from collections import Counter
from itertools import zip_longest

NA = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
      "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def _list(cell):
    if cell is None or cell in NA:
        return None
    try:
        value = ast.literal_eval(cell)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    return value if isinstance(value, list) else None


def _text(v):
    return None if v is None else (v if isinstance(v, str) else str(v))


def skills(cell):
    if cell is None or cell in NA:
        return None
    value = _list(cell)
    if value is None:
        return [cell]
    if value == [None]:
        return None
    return [_text(v) for v in value]


def section(row, columns):
    lists = [_list(row[c]) or [] for c in columns]
    return [dict(zip(columns, [_text(v) for v in items])) for items in zip_longest(*lists)]


def _top(counter: Counter, n: int = 5):
    ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))
    return [(label, count) for label, count in ranked[:n] if label is not None]


def report(frame) -> set[tuple]:
    skill_c, lang_c, major_c, degree_c, english_c = Counter(), Counter(), Counter(), Counter(), Counter()
    for _, row in frame.iterrows():
        for s in skills(row["skills"]) or []:
            skill_c[s] += 1
        for e in section(row, ["degree_names", "major_field_of_studies"]):
            degree_c[e["degree_names"]] += 1
            major_c[e["major_field_of_studies"]] += 1
        for e in section(row, ["languages", "proficiency_levels"]):
            lang_c[e["languages"]] += 1
            if e["languages"] == "English":
                english_c[e["proficiency_levels"]] += 1
    rows = set()
    for name, counter in [("top_skills", skill_c), ("top_languages", lang_c), ("top_majors", major_c),
                          ("top_degrees", degree_c)]:
        rows |= {(name, label, count) for label, count in _top(counter)}
    rows |= {("english_proficiency", label, count) for label, count in english_c.items() if label is not None}
    return rows
