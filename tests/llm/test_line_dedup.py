"""Shared lines against a plain version, on made-up texts with odd rows."""

from __future__ import annotations

import random
from collections import defaultdict

from content_lake.llm import line_dedup

BLANKS = " \t\n\x0b\f\r"


def plain_key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def test_shared_lines_go_everywhere_but_in_the_last_document(spark):
    rng, rows = random.Random(1), []
    # made-up lines: some differ in case, blanks or accents only, some are just too short
    common = [f"Subscribe to newsletter number {i}" for i in range(8)] + ["É" * 19, "É" * 20, "é" * 20, "x" * 19, "\xa0" + "y" * 19]
    for i in range(300):
        lines = [rng.choice(["", "  ", "\t"]) + rng.choice([str, str.upper])(rng.choice(common)) + rng.choice(["", " \r"]) for _ in range(rng.randrange(6))]
        rows.append((i, "\n".join(lines + [f"only here {i} " * 3] * rng.randrange(3))))
    rows += [(400, None), (401, ""), (402, "\n\n"), (403, f"{common[0]}\n" * 50_000 + "end"), (404, common[1]), (404, common[1]), (None, common[0])]
    documents = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, line string").repartition(6)
    got = sorted(map(tuple, line_dedup.without_shared_lines(documents).collect()), key=repr)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(plain_key(line)) >= 20:
                holders[plain_key(line)].add(i)
    expected = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if i is None or len(holders[plain_key(x)]) < 3 or max(holders[plain_key(x)]) == i]
        expected.append((i, len(lines), len(lines) - len(left), "\n".join(left)))
    assert got == sorted(expected, key=repr)
    assert sum(r[2] for r in got) > 100
    assert line_dedup.without_shared_lines(documents.limit(0)).count() == 0
