"""Scanning texts for licences with ordered signature rules."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from content_lake.sources.tables import read_table

# Phrases that are reported wherever their words stand, with the label each gives
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
PHRASE_SCORE = 0.5

# Words are matched on text in which every word is lower-case and set apart by one blank
KEEP = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
LICENCE = r"licen[cs]ed?"

# Licence families: label, pattern of the name, keywords of which a text must hold one, versions (empty: unversioned)
FAMILIES = [
    ("gpl", rf"(?:gnu )?(?:gpl|general public {LICENCE})", "gpl|general public", ("1", "2", "3")),
    ("lgpl", rf"(?:gnu )?(?:lgpl|(?:lesser|library) general public {LICENCE})", "lgpl|general public", ("2", "2 1", "3")),
    ("agpl", rf"(?:gnu )?(?:agpl|affero general public {LICENCE})", "agpl|affero", ("1", "3")),
    ("gfdl", rf"(?:gnu )?(?:gfdl|free documentation {LICENCE})", "gfdl|free documentation", ("1 1", "1 2", "1 3")),
    ("cc-by", r"(?:creative commons|cc) (?:by|attribution)", "creative commons|cc ", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", r"(?:creative commons|cc) (?:by|attribution) (?:sa|share ?alike)", "creative commons|cc ", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", r"(?:creative commons|cc) (?:by|attribution) (?:nc|non ?commercial)", "creative commons|cc ", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", r"(?:creative commons|cc) (?:by|attribution) (?:nd|no ?deriv(?:ative)?s?)", "creative commons|cc ", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-sa", r"(?:creative commons|cc) (?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)", "creative commons|cc ", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-nd", r"(?:creative commons|cc) (?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s?)", "creative commons|cc ", ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc0", r"(?:creative commons|cc) ?(?:0|zero)", "creative commons|cc |cc0|cczero", ("1 0",)),
    ("apache", rf"apache(?: software)?(?: {LICENCE})?", "apache", ("1 0", "1 1", "2 0")),
    ("mpl", rf"(?:mpl|mozilla public {LICENCE})", "mpl|mozilla public", ("1 0", "1 1", "2 0")),
    ("epl", rf"(?:epl|eclipse public {LICENCE})", "epl|eclipse public", ("1 0", "2 0")),
    ("eupl", rf"(?:eupl|european union public {LICENCE})", "eupl|european union public", ("1 1", "1 2")),
    ("cddl", rf"(?:cddl|common development and distribution {LICENCE})", "cddl|common development", ("1 0", "1 1")),
    ("osl", rf"open software {LICENCE}", "open software", ("1 0", "2 0", "2 1", "3 0")),
    ("afl", rf"academic free {LICENCE}", "academic free", ("1 1", "2 0", "2 1", "3 0")),
    ("artistic", rf"artistic {LICENCE}", "artistic", ("1 0", "2 0")),
    ("ofl", rf"(?:sil )?open font {LICENCE}", "open font", ("1 0", "1 1")),
    ("odbl", rf"(?:odbl|open database {LICENCE})", "odbl|open database", ("1 0",)),
    ("ms-pl", rf"microsoft public {LICENCE}", "microsoft public", ()),
    ("boost", rf"boost software {LICENCE}", "boost", ("1 0",)),
    ("mit", rf"(?:mit|expat) {LICENCE}", "mit licen|expat licen", ()),
    ("isc", rf"isc {LICENCE}", "isc licen", ()),
    ("bsd-2-clause", rf"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: {LICENCE})?", "bsd", ()),
    ("bsd-3-clause", rf"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: {LICENCE})?", "bsd", ()),
    ("bsd", rf"bsd(?: style)? {LICENCE}", "bsd", ()),
    ("zlib", rf"zlib(?: libpng)? {LICENCE}", "zlib", ()),
    ("unlicense", r"(?:the unlicense|unlicense org)", "unlicense", ()),
    ("wtfpl", rf"(?:wtfpl|do what the fuck you want to public {LICENCE})", "wtfpl|what the fuck", ()),
    ("public-domain", r"(?:dedicated to|released into|placed in) the public domain", "public domain", ()),
    ("proprietary", r"(?:proprietary and confidential|unauthori[sz]ed copying of this file)", "proprietary|unauthori", ()),
]
# Names that also mean other things: without a licensing verb they must say that they are licences
STATED = {
    "apache": rf"apache(?: software)? {LICENCE}", "mpl": rf"(?:mpl|mozilla public) {LICENCE}", "epl": rf"(?:epl|eclipse public) {LICENCE}",
}
# How a licence is stated, from the most to the least binding: prefix, priority, score
FORMS = [
    (r"spdx licen[cs]e identifier ", 3, 1.0),
    (r"(?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?", 2, 0.95),
    (r"", 1, 0.8),
]
# SPDX identifiers that differ from the names above
SPDX = {
    "mit": "mit", "mit-0": "mit 0", "isc": "isc", "zlib": "zlib", "ofl-1.0": "ofl 1 0", "ofl-1.1": "ofl 1 1", "artistic-1.0": "artistic 1 0",
    "artistic-2.0": "artistic 2 0", "boost-1.0": "bsl 1 0", "ms-pl": "ms pl", "unlicense": "unlicense", "0bsd": "0bsd", "osl-3.0": "osl 3 0",
    "afl-3.0": "afl 3 0", "python-2.0": "python 2 0", "postgresql": "postgresql", "ncsa": "ncsa", "cecill-2.1": "cecill 2 1",
}
GRANT = "permission is hereby granted free of charge"
PUBLISHED = "general public license as published by the free software foundation either version"
GNU = [("gpl", "", "123"), ("lgpl", "(?:lesser |library )", "23"), ("agpl", "affero ", "3")]
# Words of licence texts and standard notices: label, pattern, keyword that every match holds
NOTICES = [
    ("mit", rf"{GRANT}(?! to any person or organization)(?! to any person obtaining a copy of the font software)", GRANT),
    ("boost-1.0", f"{GRANT} to any person or organization", GRANT),
    ("ofl", f"{GRANT} to any person obtaining a copy of the font software", GRANT),
    ("isc", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", "will the authors be held liable"),
    ("apache-2.0", "apache(?: version)? 2 0", "apache"),
    ("mpl-2.0", "mpl(?: version)? 2 0", "mpl"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    *[(f"{label}-{v}", f"gnu {name}{PUBLISHED} {v}(?: 0)?", "as published by the free software") for label, name, versions in GNU for v in versions],
]
CC_KINDS = ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
# Addresses of licences: label, pattern, keyword
LINKS = [
    *[(f"cc-{kind}-{v}", f"creativecommons org licenses {kind} {v}".replace("-", " ").replace(".", " "), "creativecommons org")
      for kind in CC_KINDS for v in ("1.0", "2.0", "2.5", "3.0", "4.0")],
    *[(f"cc-{kind}", f"creativecommons org licenses {kind}".replace("-", " ") + "(?! (?:sa|nc|nd|[0-9]) )", "creativecommons org") for kind in CC_KINDS],
    ("cc0-1.0", "creativecommons org publicdomain zero 1 0", "creativecommons org"),
    ("apache-2.0", "apache org licenses license 2 0", "apache org"),
    ("mpl-2.0", "mozilla org mpl 2 0", "mozilla org"),
    *[(f"{label}-{v}", f"gnu org licenses (?:old licenses )?{label} {v}(?: 0)?", "gnu org") for label, _, versions in GNU for v in versions],
    *[(label, f"opensource org licenses? {label}".replace("-", " ").replace(".", " "), "opensource org")
      for label in ("mit", "isc", "zlib", "bsd-2-clause", "bsd-3-clause", "apache-2.0")],
]


class Signature(NamedTuple):
    label: str
    pattern: re.Pattern
    keywords: tuple[bytes, ...]
    priority: int
    score: float


def signatures() -> list[Signature]:
    """Every family, form and version, identifier, notice and address as one rule, the most binding and specific first."""
    spdx = [(label, rf"spdx {LICENCE} identifier {name}", "spdx licen") for label, name in SPDX.items()]
    rules = [
        Signature(label, re.compile(rf"(?<= ){pattern}(?= )".encode()), (keyword.encode(),), priority, score)
        for texts, priority, score in ((spdx, 7, 1.0), (NOTICES, 5, 0.95), (LINKS, 5, 0.9)) for label, pattern, keyword in texts
    ]
    for label, name, keywords, versions in FAMILIES:
        for prefix, priority, score in FORMS:
            for version in (*versions, None):
                end = "" if version is None else rf"(?: {LICENCE})?(?: version| v)? ?v?{version.removesuffix(' 0')}(?: 0)?"
                full = label if version is None else f"{label}-{version.replace(' ', '.')}"
                stated = name if prefix else STATED.get(label, name)
                pattern = re.compile(rf"(?<= ){prefix}{stated}{end}(?= )".encode())
                rules.append(Signature(full, pattern, tuple(keywords.encode().split(b"|")), 2 * priority + (version is not None), score))
    return sorted(rules, key=lambda r: -r.priority)


class Covered:
    """Places taken so far, of which only those that lie in no other are kept, in order."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def take(self, start: int, end: int) -> bool:
        """Take a place unless it lies in one taken before. As none holds another, ends rise with starts."""
        last = bisect_right(self.starts, start)
        if last and self.ends[last - 1] >= end:
            return False
        inner = slice(bisect_left(self.starts, start), bisect_right(self.ends, end))
        self.starts[inner], self.ends[inner] = [start], [end]
        return True


def detections(words: bytes, rules: list[Signature]) -> list[tuple[int, int, Signature]]:
    """Places where a rule matches, but for those inside a place of equal or higher priority."""
    covered = Covered()
    held = {k: k in words for k in {k for r in rules for k in r.keywords}}
    found = [(m.start(), m.end(), r) for r in rules if any(map(held.get, r.keywords)) for m in r.pattern.finditer(words)]
    found.sort(key=lambda d: (-d[2].priority, d[0] - d[1], d[0]))
    return [place for place in found if covered.take(*place[:2])]


def scan(text: str | None, rules: list[Signature]) -> tuple:
    """Words, places of PHRASES (count, first, last), their labels, all labels and the best score of a text."""
    tokens = (text or "").encode("utf-8").lower().translate(KEEP).split()
    words = b" " + b" ".join(tokens) + b" "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        sought, at = f" {phrase} ".encode(), -1
        while (at := words.find(sought, at + 1)) >= 0:
            places.append(at)
            base.add(label)
    found = detections(words, rules)
    index = lambda at: words.count(b" ", 0, at)
    labels = base | {rule.label for _, _, rule in found}
    return (
        len(tokens), len(places), index(min(places)) if places else None, index(max(places)) if places else None,
        ",".join(sorted(base)), ",".join(sorted(labels)),
        max([PHRASE_SCORE * bool(base), *(rule.score for _, _, rule in found)]),
    )


RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scanned(documents: DataFrame) -> DataFrame:
    """doc_id with the licences found in its whole text; null and empty texts have none (score 0)."""

    @F.pandas_udf(RESULT)
    def scan_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rules, columns = signatures(), [c.split()[0] for c in RESULT.split(", ")]
        for texts in batches:
            yield pd.DataFrame([scan(t, rules) for t in texts], columns=columns).astype({"first_word": "Int64", "last_word": "Int64"})

    return documents.select("doc_id", scan_texts("text").alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in every document."""
    return scanned(read_table(spark, data_dir, "documents"))
