"""License scan, ranked search and source audit against plain loops over small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from postwave.llm.license_scan import scan_licenses
from postwave.llm.ranked_search import ranked_search
from postwave.llm.source_divergence import source_divergence

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_words string, key string, "
          "score string, term string")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
           "mit license": "mit"}
VOCABULARY = ("the cat Dog house ÉTÉ été gnu general public license apache MIT cc by 4 x2 日本 "
              "straße İx ok").split()


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(11)
    rows = []
    for i in range(150):
        text = "".join(r.choice(VOCABULARY) + r.choice([" ", "  ", "-", ", ", "\n"])
                       for _ in range(r.randrange(0, 60)))
        rows.append((i, text, r.choice(["en", "de", None]), r.choice(["a", "b", "c", None])))
    rows += [(200 + i, rows[7][1], "en", "a") for i in range(20)]
    rows += [(300, None, None, None), (301, "", "en", "silent"), (302, "... 12", "fr", "alone"),
             (303, "cc by " * 30_000, "en", "b"), (304, "CC\tBY_cc by", "en", "b"),
             (305, "Sold under the popular Apache License, version 2.0; licensed under the well "
                   "known Apache License version 2.0", "en", "c")]
    clash = ("x", None, "y", "z")
    return spark.createDataFrame([(*row, *clash) for row in rows], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_license_places_equal_a_plain_search(docs, empty):
    results = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(results) == docs.count()
    for doc in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(doc.text or ""))
        places, labels = [], set()
        for phrase, label in PHRASES.items():
            own = phrase.split()
            found = [i for i in range(len(words)) if words[i:i + len(own)] == own]
            places += found
            labels |= {label} if found else set()
        got = results[doc.doc_id]
        assert (got.n_words, got.n_base) == (len(words), len(places))
        assert (got.first_word, got.last_word) == (
            (min(places), max(places)) if places else (None, None))
        assert got.base_labels == ",".join(sorted(labels))
        assert labels <= set(got.labels.split(",")) and 0 <= got.score <= 1
        assert (got.score > 0) == (got.labels != "")
        assert (got.term, got.key) == ("z", None)
    assert scan_licenses(empty).count() == 0


def test_notice_with_an_inserted_or_changed_word(spark):
    made_up = [
        (1, "x Licensed under the popular Apache License, Version 2.0. y", "apache,apache-2.0"),
        (2, "Permission is hereby given, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files", "mit"),
        (3, "licensed under terms that an apache wrote in version 2 0", ""),
        (4, "Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc")]
    docs = spark.createDataFrame([(i, t) for i, t, _ in made_up], "doc_id bigint, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == {
        i: labels for i, _, labels in made_up}


def plain_ranking(docs, queries, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
    counted = [(d.doc_id, Counter(terms(d.text))) for d in docs]
    documents = sum(bool(c) for _, c in counted)
    words = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    rows = []
    for query, text in queries:
        scored = []
        for doc, c in counted:
            m = 50 + (50 * c.total() * documents) // words
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, doc))
        rows += [(query, rank, doc, -score) for rank, (score, doc)
                 in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def test_ranking_equals_a_plain_ranking(spark, docs, empty, monkeypatch):
    monkeypatch.setattr("postwave.llm.ranked_search.QUERIES_AT_ONCE", 3)
    asked = [(1, "Cat, CAT été 日本"), (2, None), (3, "..."), (4, "unheard of"), (5, "gnu by x2"),
             (6, "İx"), (7, " ".join(VOCABULARY))]
    queries = spark.createDataFrame(asked, "item_id bigint, text string")
    for k in (3, 50):
        got = sorted(map(tuple, ranked_search(docs, queries, k).collect()))
        assert got == plain_ranking(docs.collect(), asked, k)
    assert ranked_search(empty, queries).count() == 0
    assert ranked_search(docs, queries.limit(0)).count() == 0


def plain_audit(docs):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for d in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(d.text or ""))
        counts[d.lang or "", d.source or ""].update(terms)
        held[d.lang or ""].update(set(terms))
    rows = []
    for lang, documents in held.items():
        kept = [t for t, n in documents.items() if n >= 3]
        own = {s: c for (of, s), c in counts.items() if of == lang}

        def smoothed(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + (10**9 * (c[t] + 1)) // (total + len(kept)) for t in kept}
        p = {s: smoothed(c) for s, c in own.items()}
        whole = smoothed(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept), o)
                     for o in own if o != s]
            typical = [(-((p[s][t] - whole[t])**2 // whole[t]), t) for t in kept
                       if own[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", typical)):
                ordered = sorted(found, key=lambda x: (x[0], x[1].encode()))
                rows += [(lang, s, part, item, -value, rank) for rank, (value, item)
                         in enumerate(ordered, 1) if part == "pair" or rank <= 200]
    return sorted(rows)


def test_source_audit_equals_plain_counts(docs, empty):
    assert sorted(map(tuple, source_divergence(docs).collect())) == plain_audit(docs.collect())
    assert source_divergence(empty).count() == 0
