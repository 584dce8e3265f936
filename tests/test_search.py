"""Term table, document frequencies and ranked search against DuckDB SQL and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import plain
from oracle import assert_same, duck
from postwave import jobs
from postwave.operators import search
from postwave.schemas import LAKE_NAMES, LAKE_SCHEMA


@pytest.mark.parametrize("name,sql", [
    ("search_index_load", search.SEARCH_INDEX_SQL),
    ("term_document_frequency", search.TERM_DOCUMENT_FREQUENCY_SQL),
    ("post_search", search.POST_SEARCH_SQL),
])
def test_against_sql(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), sql)


def _lake(spark, rows):
    base = spark.createDataFrame(rows, "URL string, TITLE string, TEXT string")
    fill = [F.lit(None).cast(f.dataType).alias(f.name) for f in LAKE_SCHEMA
            if f.name not in base.columns]
    return base.select(*base.columns, *fill).select(*LAKE_NAMES)


def test_index_takes_the_largest_version_count(spark):
    # Made-up posts: two versions of one URL, a repeat sighting and a null URL.
    lake = _lake(spark, [("u1", "Cat cat", "dog"), ("u1", "Cat cat", "dog"),
                         ("u1", "cat", "cat cat_dog"), ("u2", None, "Dög 42x"),
                         (None, "cat", "cat")])
    got = {(r.term, r.url): r.tf for r in search.search_index(lake).collect()}
    assert got == {("cat", "u1"): 3, ("dog", "u1"): 1, ("dög", "u2"): 1, ("42x", "u2"): 1}
    assert plain.terms_of("cat cat_dog") == ["cat", "cat", "dog"]


def test_search_ignores_case_repeats_and_punctuation(spark):
    lake = _lake(spark, [("u1", "red apple", "apple"), ("u2", "Red", "apple pie"),
                         ("u3", "green", "apple")])
    index = search.search_index(lake)
    reqs = spark.createDataFrame(
        [(1, "apple red", None), (2, "  RED, apple? apple", None), (3, "red apple", 1),
         (4, "", 5), (5, "?!", 5), (6, "nothing", 5), (7, "apple", 0)],
        "request_id bigint, query string, k int")
    got = {}
    for r in search.post_search(reqs, index).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.url, r.score))
    assert got[1] == [(1, "u1", 3), (2, "u2", 2)]
    assert got[2] == got[1]
    assert got[3] == [(1, "u1", 3)]
    assert set(got) == {1, 2, 3}
