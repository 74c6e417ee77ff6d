"""Suggested corrections and undeclared links against comparing everything with everything."""

from __future__ import annotations

import random
from collections import defaultdict
from graphmill.plans import workbook_jobs
from graphmill.plans.inputs import records


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _edited(text, rng):
    for _ in range(rng.randrange(4)):
        i = rng.randrange(len(text) + 1)
        text = text[:i] + rng.choice(["", "é", "7"]) + text[i + rng.randrange(2) :]
    return text


def test_undeclared_links_match_brute_force(spark, small_dir):
    plain = {
        (r["source"], r["sheet"], r["col"])
        for r in workbook_jobs.enriched_catalogs(spark, small_dir).collect() if r["value_class"] is None and r["col"] != "CODE"
    }
    values, keys = defaultdict(set), defaultdict(set)
    for r in records(spark, small_dir).collect():
        for col, texts in r["fields"].items():
            texts = {t for t in texts if t}
            if col == "CODE":
                keys[r["sheet"]] |= texts
            elif (r["source"], r["sheet"], col) in plain:
                values[r["source"], r["sheet"], col] |= texts
    expected = {(*c, target, len(v), len(v & k)) for c, v in values.items() for target, k in keys.items() if v & k}
    found = [tuple(r) for r in workbook_jobs.find_undeclared_links(spark, small_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
