"""License mentions in documents, found by votes of shared word runs.

Every run of a few words of a document is hashed and joined to the places where license
templates hold the same run.  A hit votes for a diagonal: the document position at which the
template would begin.  A template that stands word for word in a text has all its votes on one
diagonal; inserted or missing words move the later votes to a neighbouring one, so neighbouring
diagonals are merged before the span is verified.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwave.functions.text import ascii_lower
from postwave.llm.columns import set_aside

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words of a template are the bits of a long.
MOST_WORDS = 63


@dataclass(frozen=True)
class Template:
    """A license text in lower-case words; ``exact`` ones count only word for word."""
    label: str
    text: str
    exact: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


# Short names of licenses, which count only word for word.
PHRASES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
)
# Usual notices, which also count with a few words changed.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification "
             "are permitted provided that the following conditions are met"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 "
             "international license"),
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under "
             "the terms of the gnu general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of "
             "this software and associated documentation files"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public "
             "license v 2 0"),
)
PHRASE_GRAM, NOTICE_GRAM = 2, 3
# Diagonals at most so many words apart belong to one copy of a notice.
SLACK = 3
LEAST_LIKENESS = 0.8
RESULTS = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def _template_runs(spark, templates: Sequence[Template]) -> DataFrame:
    """One row per word run of each template: its hash, words and place."""
    rows = []
    for number, template in enumerate(templates):
        words, gram = template.words, PHRASE_GRAM if template.exact else NOTICE_GRAM
        if not gram <= len(words) <= MOST_WORDS:
            raise ValueError(f"a template needs {gram} to {MOST_WORDS} words: {template.text}")
        rows += [(number, template.label, template.exact, len(words), gram, at,
                  " ".join(words[at:at + gram]), ((1 << gram) - 1) << at)
                 for at in range(len(words) - gram + 1)]
    table = spark.createDataFrame(rows, (
        "template int, label string, exact boolean, words int, gram int, at int, run string, "
        "covers bigint"))
    return table.withColumn("hash", F.xxhash64("run"))


def _run(words: str, place: str, gram: int) -> Column:
    """The ``gram`` words from ``place`` on, joined by spaces; null past the end."""
    rest = [F.get(words, F.col(place) + i) for i in range(gram)]
    return F.when(rest[-1].isNotNull(), F.concat_ws(" ", *rest))


def license_spans(texts: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """Verified places of templates in each different text.

    ``texts`` has ``key``, which tells texts apart, and ``words``.  Copies of a text vote for
    the same diagonals, so they count once.  Returned: ``key``, ``label``, ``exact``, ``start``
    (the first matching word) and ``likeness``, the share of the words that match.
    """
    runs = _template_runs(texts.sparkSession, templates)
    placed = texts.select("key", "words", F.posexplode("words").alias("place", "_word"))
    hashed = placed.select("key", "place", F.explode(F.array(
        *[_run("words", "place", g) for g in (PHRASE_GRAM, NOTICE_GRAM)])).alias("said")).select(
            "*", F.xxhash64("said").alias("hash"))
    # The templates are a short list given by the caller, whatever the documents' number.
    votes = hashed.join(F.broadcast(runs), "hash").where("said = run")
    diagonals = votes.groupBy("key", "template", "label", "exact", "words",
                              (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.bit_or("covers").alias("covered"), F.min("place").alias("start"),
        F.max(F.col("place") + F.col("gram")).alias("stop"))
    along = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(along) > SLACK, F.lit(True))
    merged = (diagonals.withColumn("_new", apart.cast("int"))
              .withColumn("copy", F.sum("_new").over(along))
              .groupBy("key", "template", "label", "exact", "words", "copy").agg(
                  F.bit_or("covered").alias("covered"), F.min("start").alias("start"),
                  F.max("stop").alias("stop")))
    span = F.greatest("words", F.col("stop") - F.col("start"))
    return merged.select(
        "key", "label", "exact", "start", (F.bit_count("covered") / span).alias("likeness")
    ).where(F.col("likeness") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_LIKENESS))


def scan_licenses(docs: DataFrame, text: str = "text",
                  templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """Every document with the licenses that its whole text names.

    Added columns: ``n_words``; ``n_base``, the places where an exact template stands, and
    ``first_word`` and ``last_word``, the smallest and largest word at which one begins (from 0,
    null without any); ``base_labels`` of the exact templates and ``labels`` of all, each
    distinct, sorted and joined by commas; and ``score``, the best likeness, 0 without a label.
    They replace columns of the same names.  Null counts as an empty text, which has no words;
    repeated rows stay, each with the same result; other columns may be null.
    """
    renamed, inside, back = set_aside(docs, RESULTS)
    content = F.coalesce(F.col(inside[text]), F.lit(""))
    words = F.regexp_extract_all(ascii_lower(content), F.lit(WORD), F.lit(0))
    spans = license_spans(renamed.select(F.sha2(content, 256).alias("key"), words.alias("words")),
                          templates)
    found = spans.groupBy("key").agg(
        F.count(F.when(F.col("exact"), 1)).alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",")
        .alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("likeness").alias("score"))
    counted = renamed.select("*", F.sha2(content, 256).alias("key"),
                             F.regexp_count(ascii_lower(content), F.lit(WORD)).cast("long")
                             .alias("n_words"))
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return counted.join(found, "key", "left").select(
        *back, *[F.coalesce(F.col(c), F.lit(none[c])).alias(c) if c in none else F.col(c)
                 for c in RESULTS])
