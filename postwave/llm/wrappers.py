"""Main text of web pages by wrappers induced from pages of the same host.

The outlines of a host's pages are aligned with its most common outline by simple tree
matching; nodes that it lacks are compared within their own layout.  A node that holds the same
text on all of the host's pages is template, inside an article too; a node whose text varies is a
content slot.  Menus, adverts and the like vary as well, so they are told apart by their elements
and names before the alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postwave.llm.html_outline import match_trees, numbered, read_page
from postwave.session import reliable_checkpoint

# Fewer different pages than this can't tell template from content.
LEAST_PAGES = 3
# A template text is a minor part of some page; the body of an article that a host repeats with
# other titles is the larger part of all of them.
MOST_SHARE = 1 / 2
# Pages of one host and layout are joined to their wrapper in so many parts.
SALTS = 32


NODES = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.int64()), ("share", pa.float64())]))


def host_of(url: Column) -> Column:
    """The lower-case host of an address; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][^:/]*://([^/?#]*)", 1))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Host, outline, and per node with text its number, a hash of its text and the text's share."""
    for batch in batches:
        outlines, nodes, page = [], [], []
        for html in batch.column("html").to_pylist():
            root, pieces = read_page(html or "")
            outlines.append(numbered(root))
            texts: dict[int, list[str]] = {}
            for node, text in pieces:
                texts.setdefault(node.number, []).append(text)
            inside = {n.number for n, _ in pieces if n.article}
            length = {n: sum(map(len, t)) for n, t in texts.items()}
            whole = sum(length.values()), sum(length[n] for n in inside)
            nodes.append([{"node": n, "text": _signed(xxh64_intdigest(" ".join(t))),
                           "share": length[n] / whole[n in inside]} for n, t in texts.items()])
            page.append(_signed(xxh64_intdigest(" ".join(t for _, t in pieces))))
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(outlines, pa.string()), pa.array(page, pa.int64()),
             pa.array(nodes, NODES)],
            ["host", "outline", "page_text", "nodes"])


def _alignments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("outline").to_pylist(), batch.column("reference").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), batch.column("outline"),
             pa.array([match_trees(a, b) for a, b in pairs], pa.list_(pa.int32()))],
            ["host", "outline", "aligned"])


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Per ``host`` and ``outline`` the numbers of its ``template`` nodes.

    ``pages`` needs ``host`` and ``html``.  All pages count, first summed up per outline, so a
    large host never meets in one task.  Copies of a page count once.  Outlines without template
    nodes have no row.
    """
    read = pages.select("host", "html").mapInArrow(
        _outlines, "host string, outline string, page_text bigint, "
                   "nodes array<struct<node int, text bigint, share double>>")
    # Stored, because what follows needs it several times.
    summed = reliable_checkpoint(
        read.select("host", "outline", "page_text", F.explode("nodes").alias("n"))
        .groupBy("host", "outline", F.col("n.node").alias("node"))
        .agg(F.min("n.text").alias("least"), F.max("n.text").alias("most"),
             F.min("n.share").alias("share"), F.count("*").alias("pages"),
             F.approx_count_distinct("page_text", 0.05).alias("different")))
    outlines = summed.groupBy("host", "outline").agg(F.max("pages").alias("pages"))
    common = outlines.groupBy("host").agg(F.max_by(
        "outline", F.struct("pages", "outline")).alias("reference"))
    aligned = (outlines.join(common, "host").select("host", "outline", "reference")
               .mapInArrow(_alignments, "host string, outline string, aligned array<int>"))
    placed = (summed.join(aligned, ["host", "outline"])
              .withColumn("_at", F.element_at("aligned", F.col("node") + 1))
              .withColumn("slot", F.when(F.col("_at") >= 0, F.col("_at").cast("string")).otherwise(
                  F.concat_ws(":", F.xxhash64("outline"), "node"))))
    constant = (placed.groupBy("host", "slot")
                .agg(F.min("least").alias("_a"), F.max("most").alias("_b"),
                     F.sum("different").alias("_n"), F.min("share").alias("_share"))
                .where((F.col("_a") == F.col("_b")) & (F.col("_n") >= LEAST_PAGES)
                       & (F.col("_share") <= MOST_SHARE))
                .select("host", "slot"))
    return (placed.join(constant, ["host", "slot"])
            .groupBy("host", "outline").agg(F.collect_set("node").alias("template")))


def _texts(kept: list[str]):
    kind = pa.list_(pa.struct([("node", pa.int32()), ("article", pa.bool_()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outlines, found = [], []
            for html in batch.column("html").to_pylist():
                root, pieces = read_page(html or "")
                outlines.append(numbered(root))
                found.append([{"node": n.number, "article": n.article, "text": t}
                              for n, t in pieces])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), batch.column("_host"),
                 pa.array(outlines, pa.string()), pa.array(found, kind)],
                [*kept, "_host", "_outline", "_pieces"])
    return run


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` and ``text``: each page's main text, its blocks joined by a space.

    ``pages`` needs ``url`` and ``html``; other columns are ignored.  Text of the host's
    template is left out, and where the page has an article element with text, so is all
    outside it.  A null or empty page gives an empty text; pages without a host form one
    group; repeated rows stay.
    """
    host = host_of(F.col("url"))
    wrappers = induce_wrappers(pages.select(host.alias("host"), "html")).select(
        F.col("host").alias("_host"), F.col("outline").alias("_outline"), "template",
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                        for f in pages.select(*keep).schema.fields)
    columns_read = dict.fromkeys([*keep, "html"])
    read = pages.select(*columns_read, host.alias("_host")).mapInArrow(
        _texts(list(keep)), f"{columns}, _host string, _outline string, "
        "_pieces array<struct<node int, article boolean, text string>>")
    own = F.exists("_pieces", lambda p: p["article"])
    slots = F.filter("_pieces", lambda p: (p["article"] | ~F.col("_own")) & (
        F.col("template").isNull() | ~F.array_contains("template", p["node"])))
    salted = read.withColumn("_own", own).withColumn(
        "_salt", F.pmod(F.xxhash64("_pieces"), F.lit(SALTS)).cast("int"))
    return salted.join(wrappers, ["_host", "_outline", "_salt"], "left").select(
        *keep, F.array_join(F.transform(slots, lambda p: p["text"]), " ").alias("text"))
