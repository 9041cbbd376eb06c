"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from content_lake.llm import (
    binary_search, licenses, sharding, url_filter, warc,
)
from content_lake.session import new_run_dir

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = {
    "en": "the quick brown fox jumps over lazy dogs while children watch from their wooden house".split(),
    "de": "der schnelle braune Fuchs springt über faule Hunde während Kinder aus dem Haus schauen".split(),
    "fr": "le rapide renard brun saute par-dessus des chiens paresseux pendant que les enfants regardent".split(),
    "es": "el rápido zorro marrón salta sobre los perros perezosos mientras los niños miran desde casa".split(),
}


def make_documents() -> list[tuple]:
    """Made-up prose in four languages, with copies, near copies, nulls, empty, very long and repeated rows."""
    rng, rows = random.Random(1), []
    for i in range(160):
        lang = list(WORDS)[i % 4]
        text = " ".join(rng.choices(WORDS[lang], k=rng.randint(5, 300)))
        rows.append((i, text, lang, "big" if i % 3 == 0 else f"s{i % 7}", len(text)))
    rows += [(200 + i, rows[0][1], "en", "big", 1) for i in range(40)]
    rows += [(250, rows[4][1] + " once", "en", None, 1), (251, None, None, None, None), (252, "", "en", "s1", 0), (253, " \n\t ", None, "s1", 3)]
    rows += [(254, "word Long\n" * 60_000, "en", "s2", 600_000), (254, "word Long\n" * 60_000, "en", "s2", 600_000), (255, "12 34 !?", "en", "ß", 8)]
    return rows


@pytest.fixture(scope="module")
def rows():
    return make_documents()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def folder_with(spark, **tables) -> str:
    folder = new_run_dir(spark, "test-tables")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_shards_are_even_and_gapless(spark, documents, rows, nothing):
    got = sharding.document_shards(spark, folder_with(spark, documents=documents.withColumnRenamed("n_chars", "size")), 8).collect()
    size = {d: len((t or "").encode()) + 16 for d, t, *_ in rows}
    assert sorted(r["doc_id"] for r in got) == sorted(r[0] for r in rows)
    assert all(r["size"] == size[r["doc_id"]] for r in got)
    texts = {d: t for d, t, *_ in rows}
    assert all(r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in got)
    shards, mean = defaultdict(list), sum(r["size"] for r in got) / 8
    for r in got:
        shards[r["shard"]].append(r)
    for part in shards.values():
        assert sorted(r["slot"] for r in part) == list(range(len(part)))
        assert sum(r["size"] for r in part) <= mean + max(size.values())
    assert sharding.document_shards(spark, folder_with(spark, documents=nothing)).count() == 0


def test_license_rules():
    rules = licenses.signatures()
    scan = lambda text: licenses.scan(text, rules)
    assert scan("Licensed under CC BY-NC 4.0.")[1:6] == (1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0")
    assert scan("GNU General Public License, version 3. All rights reserved.")[4:6] == ("gpl,reserved", "gpl,gpl-3,reserved")
    assert scan("Apache License, Version 2.0")[5] == "apache-2.0"
    assert scan("SPDX-License-Identifier: MIT License")[6] == 1.0
    assert scan("a place nearby, by cc bytes") == (6, 0, None, None, "", "", 0.0)
    assert scan(None) == scan("") == (0, 0, None, None, "", "", 0.0)
    assert scan("cc by " * 3)[1:4] == (3, 0, 4)


@pytest.mark.parametrize("text, label", [
    ("// SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: ISC", "isc"), ("SPDX-License-Identifier: Zlib", "zlib"),
    ("SPDX-License-Identifier: OFL-1.1", "ofl-1.1"), ("SPDX-License-Identifier: Artistic-2.0", "artistic-2.0"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy", "boost-1.0"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("GNU General Public License as published by the Free Software Foundation, either version 3 of the License", "gpl,gpl-3"),
    ("https://creativecommons.org/licenses/by-nc-sa/4.0/", "cc-by-nc-sa-4.0"), ("http://creativecommons.org/licenses/by/3.0/deed.de", "cc-by-3.0"),
    ("https://www.apache.org/licenses/LICENSE-2.0", "apache-2.0"), ("https://opensource.org/licenses/MIT", "mit"),
])
def test_real_licence_notices(text, label):
    rules = licenses.signatures()
    assert licenses.scan(text, rules)[5] == label
    assert licenses.scan(text, rules) == licenses.scan(text, [r._replace(keywords=(b"",)) for r in rules])


@pytest.mark.parametrize("text, label", [
    ("The Apache helicopter landed", ""), ("Arsenal won the EPL title after a 2-0 win", ""), ("the MPL in physics", ""), ("EPL 1-0", ""),
    ("We ran Apache Spark on ten machines, released by Apache", ""), ("MIT licensed", "mit"), ("It is released under Apache", "apache"),
    ("Apache licensed code", "apache"), ("MPL 2.0", "mpl-2.0"), ("under the Eclipse Public License 2.0", "epl-2.0"), ("a student at MIT", ""),
])
def test_names_alone_are_no_licence(text, label):
    assert licenses.scan(text, licenses.signatures())[5] == label


def test_licences_of_a_table(spark, documents, rows, nothing):
    # made-up notices between the plain texts of the other tests
    table = documents.unionByName(spark.createDataFrame([(900, "x " * 300_000 + "MIT licensed", None, None, None)], DOCUMENT)).withColumn("labels", F.lit("own"))
    got = {r["doc_id"]: r for r in licenses.scanned(table).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        assert got[doc_id]["n_words"] == len(words) and got[doc_id]["n_base"] == 0 and got[doc_id]["labels"] == ""
    assert (got[900]["n_words"], got[900]["labels"]) == (300_002, "mit")
    assert licenses.scanned(nothing).count() == 0


def test_licence_keywords_never_hide_a_match():
    rules = licenses.signatures()
    unfiltered = [r._replace(keywords=(b"",)) for r in rules]
    assert licenses.scan("Released under CC0 1.0", rules)[5] == "cc0-1.0"
    names = ["CC0", "CCZero", "CC BY-SA 4.0", "GNU GPL v2", "MIT License", "Expat licence", "ISC license", "AGPL-3.0", "new BSD", "zlib/libpng License",
             "Boost Software License", "SIL Open Font License 1.1", "WTFPL", "unlicense.org", "placed in the public domain", "Unauthorised copying of this file"]
    for name in names:
        assert licenses.scan(name, rules) == licenses.scan(name, unfiltered) and licenses.scan(name, rules)[6] > 0


PAGES = [(i, f"https://A{i % 9}.Spam-Farm.example.net/x" if i % 4 == 0 else f"http://h{i % 11}.example.com/{'de' if i % 3 else 'fr'}/{i}?q", f"<p>{i % 30}</p>") for i in range(120)]
PAGES += [(500, None, None), (501, "no scheme", ""), (502, "x://example.org/en/12#a", "é" * 3_000_000), (502, "x://example.org/en/12#a", "é" * 3_000_000)]


def test_url_verdicts(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    exact = url_filter.judged(pages).collect()
    joined = url_filter.judged(pages, most_bytes=0).collect()  # no room for a filter: the list is joined
    assert sorted(exact, key=repr) == sorted(joined, key=repr) and len(exact) == len(PAGES)
    got = {r["page_id"]: tuple(r)[1:] for r in exact}
    assert got[0] == ("a0.spam-farm.example.net", "/x", None, "block")
    assert got[1] == ("h1.example.com", "/de/1", "com/de/", "block") and got[3][2:] == ("com/fr/", "allow")
    assert got[500] == got[501] == ("", "", None, "allow") and got[502][2:] == ("example.org/en/1", "block")
    assert url_filter.judged(pages.limit(0)).count() == 0
    listed = spark.createDataFrame([("H1.example.com",), ("h1.example.com",), ("elsewhere.org",)], "host string")
    named = {r["page_id"]: r["verdict"] for r in url_filter.judged(pages, listed, rules=()).collect()}
    assert {i for i, v in named.items() if v == "block"} == {i for i in range(120) if i % 4 and i % 11 == 1}


def test_host_names_tell_by_their_words(spark):
    # made-up host names
    hosts = {"best-casino.example.org": True, "free-bets.example.net": True, "adult-education.example.org": False, "windows.example.org": False,
             "online.example.com": False, "cheap.pills.example.com": True, "": False, "track-and-field.example.org": False}
    table = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r["host"]: r["s"] for r in table.select("host", url_filter.suspect(F.col("host")).alias("s")).collect()} == hosts


def test_filter_levels_are_exact_for_their_universe(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    levels = url_filter.cascade(keys)
    assert len(levels) > 1
    assert keys.where(url_filter.member(spark, levels, F.col("key")) != F.col("listed")).count() == 0


def test_archives_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    folder = new_run_dir(spark, "test-warc")
    chunks = warc.read_archives(warc.write_archives(warc.payload_chunks(pages), folder), folder).collect()
    payload, first = {i: (html or "").encode() for i, _, html in PAGES}, {}
    for i, data in payload.items():
        first[data] = min(first.get(data, i), i)
    assert sum(r["last"] for r in chunks) == len(PAGES)
    bodies = defaultdict(bytes)
    for r in sorted((r for r in chunks if r["page_id"] != 502), key=lambda r: r["chunk"]):
        bodies[r["page_id"]] += r["data"] or b""
    for r in chunks:
        data = payload[r["page_id"]]
        if r["last"]:
            assert r["digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode() and r["payload_bytes"] == len(data)
        assert r["refers_to"] == (None if first[data] == r["page_id"] else first[data])
        assert r["record_type"] == ("response" if r["refers_to"] is None else "revisit")
        assert r["data"] is None or len(r["data"]) <= warc.CHUNK
    assert all(body == payload[i] for i, body in bodies.items() if first[payload[i]] == i)


def test_nearest_codes_match_brute_force(spark):
    rng = random.Random(9)
    codes = [(i, rng.getrandbits(63)) for i in range(700)] + [(1000 + i, 77) for i in range(50)] + [(None, 5), (9999, None)]
    table = spark.createDataFrame(codes, "id long, code long")
    got = defaultdict(list)
    for r in binary_search.nearest_codes(table, table.where("id % 100 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["distance"], r["neighbour_id"]))
    known = {i: c for i, c in codes if i is not None and c is not None}
    assert got == {q: sorted(((known[q] ^ c).bit_count(), i) for i, c in known.items())[:5] for q in known if q % 100 == 0}


def test_licence_places_inside_earlier_ones_are_left_out():
    rng = random.Random(5)
    for _ in range(500):
        covered, taken = licenses.Covered(), []
        for start, length in [(rng.randrange(20), rng.randrange(1, 8)) for _ in range(12)]:
            place = (start, start + length)
            inside = any(a <= place[0] and place[1] <= b for a, b in taken)
            assert covered.take(*place) == (not inside)
            taken += [] if inside else [place]
