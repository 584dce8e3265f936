"""Text preparation operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from postwave.llm.components import connected_components
from postwave.llm.html_outline import match_trees, read_page
from postwave.llm.jobs import piece_model
from postwave.llm.language_id import identify_languages, learn_languages
from postwave.llm.linear import linear
from postwave.llm.mixing import mix_sources, mixed_documents
from postwave.llm.quality import content_view, learn_quality, score_quality
from postwave.llm.resharding import (cheapest_transfers, equal_capacities, reshard,
                                     rewrite_shards)
from postwave.llm.sentencepiece_codec import PieceCodec, decode_documents, encode_documents
from postwave.llm.simhash import near_duplicate_groups, simhash, without_near_duplicates
from postwave.llm.text_arrays import code_points
from postwave.llm.threshold_search import scaled_vectors, top_k
from postwave.llm.web_archives import arc_records, convert_to_warc, key_of_record_id, read_warc
from postwave.llm.winnowing import (GRAM, WINDOW, _rolling_hashes, hex_texts, likeness, winnow,
                                     with_fingerprints)
from postwave.llm.wrappers import extract_main_text
from postwave.session import fresh_folder

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "ids string, size string, host string, component string")
ENGLISH = "the cat and the dog went with her to that house because they were there".split()
GERMAN = "der hund und die katze gingen nicht mit ihr zu dem haus weil sie schon dort waren".split()


def make_docs(spark, n=120):
    """Made-up texts: two languages, copies, near copies, blanks, nulls and one long text."""
    r = random.Random(4)
    rows = []
    for i in range(n):
        words = ENGLISH if i % 3 else GERMAN
        text = " ".join(r.choice(words) for _ in range(r.randrange(20, 200)))
        rows.append([i, text, "en" if i % 3 else "de", f"s{i % 4}"])
    for i in range(0, 40, 4):
        rows.append([n + i, rows[i][1], rows[i][2], "s0"])
        rows.append([n + i + 1, rows[i][1] + " end", rows[i][2], None])
    rows += [[900, None, None, None], [901, "", "en", "s1"], [902, " \n\t ", "en", "s1"],
             [903, "12 34 !", None, "s2"], [904, "word " * 60_000, "en", "s3"], [905, "é\x00日😀", "de", ""]]
    clash = ["x", None, "y", "z"]
    return spark.createDataFrame(
        [(*row, None if row[1] is None else len(row[1]), *clash) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return make_docs(spark).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_piece_ids_equal_the_library(docs, empty):
    model = piece_model()
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    encoded = encode_documents(docs, model)
    for r in decode_documents(encoded, model).collect():
        ids = library.encode(texts[r.doc_id])
        assert r.ids == ids
        assert r.decoded == library.decode(ids)
    assert encode_documents(empty, model).count() == 0


def test_piece_ids_of_runs_equal_the_library():
    model = piece_model()
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    r = random.Random(8)
    texts = [pad.format(ch * n) for ch in " \t\n.-=*#0aeétx日" for n in range(1, 301)
             for pad in ("{}", "word{}next")]
    texts += ["".join(r.choice([" ", "  ", "a", "the", "=", "\n", "é", "    "])
                      for _ in range(r.randrange(60))) for _ in range(3000)]
    texts.append("x" + " " * 100_000 + "y")
    ids, lengths = PieceCodec(model).encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == library.encode(texts)


def test_mix_reaches_its_targets(docs, empty):
    rows = mix_sources(docs, block_words=16).collect()
    assert len(rows) == docs.count()
    by_source = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        by_source.setdefault(r.source, []).append(r)
    total = sum(r.size for r in rows)
    targets = {s: v[0].target for s, v in by_source.items()}
    for source, found in by_source.items():
        assert abs(sum(r.taken for r in found) - targets[source]) <= 1
        assert targets[source] <= 2 * sum(r.size for r in found)
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    again = mix_sources(docs.repartition(7), block_words=16).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)
    assert mix_sources(empty).count() == 0
    assert mixed_documents(docs).columns == docs.columns


def test_winnowing_finds_shared_passages(docs, empty):
    r = random.Random(1)
    letters = "abcdefghij "
    shared = "".join(r.choice(letters) for _ in range(GRAM + WINDOW - 1))
    for _ in range(30):
        a, b = ("".join(r.choice(letters) for _ in range(r.randrange(300))) for _ in range(2))
        hashes, _, counts = winnow([a + shared + b, b + shared + a])
        assert set(hashes[:counts[0]].tolist()) & set(hashes[counts[0]:].tolist())
    found = with_fingerprints(docs, {"text": "one"}, ["doc_id", "text"])
    same = found.select("text", "one", F.col("one").alias("two")).where(likeness("one", "two") != 1)
    assert same.count() == 0
    assert found.groupBy("text").agg(F.count_distinct("one").alias("n")).where("n > 1").count() == 0
    assert with_fingerprints(empty, {"text": "one"}).count() == 0


def plain_winnow(hashes):
    """Kept places by the definition: every window's smallest hash, the rightmost on ties."""
    kept = []
    for start in range(1 - WINDOW, len(hashes)) if hashes else ():
        window = range(max(start, 0), min(start + WINDOW, len(hashes)))
        place = min(window, key=lambda i: (hashes[i], -i))
        if not kept or kept[-1] != place:
            kept.append(place)
    return kept


def test_winnowing_equals_a_plain_loop():
    r = random.Random(9)
    texts = ["".join(r.choice("ab 日😀") for _ in range(r.randrange(200))) for _ in range(60)]
    texts += ["", "a", "a" * 500, "ab" * 300, "\0" * 40]
    hashes, places, counts = winnow(texts)
    digits, ends = hex_texts(hashes, counts).to_pylist(), counts.cumsum()
    for text, end, count, written in zip(texts, ends, counts, digits):
        filled = text.ljust(GRAM, "\0") if text else ""
        grams = [filled[i:i + GRAM] for i in range(len(filled) - GRAM + 1)]
        own = [int(_rolling_hashes(code_points([g])[0], GRAM)[0]) for g in grams]
        kept = plain_winnow(own)
        assert places[end - count:end].tolist() == kept
        assert written == "".join(f"{own[i]:08x}" for i in kept)


def test_short_edited_texts_stay_alike():
    # Made-up lines whose last quarter is replaced.
    r = random.Random(6)
    for size in range(24, 200, 4):
        text, other = ("".join(r.choice("abcdefghijklmnop ") for _ in range(size)) for _ in range(2))
        hashes, _, counts = winnow([text, text[:size - size // 4] + other[:size // 4]])
        own, edited = set(hashes[:counts[0]].tolist()), set(hashes[counts[0]:].tolist())
        assert len(own) >= 4 and len(own & edited) / len(own | edited) > 0.2


def test_near_copies_equal_brute_force(docs, empty):
    prints = {i: simhash(t or "", 3) & (2**64 - 1)
              for i, t in ((d.doc_id, d.text) for d in docs.collect())}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    found = near_duplicate_groups(docs).collect()
    assert {d.doc_id: d.component_id for d in found} == group
    assert {d.doc_id: int(d.fingerprint, 16) for d in found} == prints
    left = {d.doc_id for d in without_near_duplicates(docs).collect()}
    assert left == {i for i, g in group.items() if i == g}
    assert near_duplicate_groups(empty).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(60)] + [(200, 200 + i) for i in range(1, 50)] + [(7, 7)]
    found = {r.node: r.component for r in
             connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, **{200 + i: 200 for i in range(1, 50)}}


def test_top_k_equals_brute_force(spark):
    r = np.random.default_rng(3)
    rows = [(i, (r.normal(size=12) * (i % 5 != 1)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[5][1]) for i in range(8)]
    rows += [(400, None), (401, [1.0, None]), (402, [float("nan")] * 12), (403, [float("inf")] * 12)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    vectors = scaled_vectors(df)
    found = {(x.query_id, x["rank"]): (x.vec_id, x.score)
             for x in top_k(vectors, vectors.where("vec_id % 10 = 0"), 4).collect()}
    grid = np.floor(np.array([v for _, v in rows[:308]]) * 256).astype(int)
    for q in range(0, 308, 10):
        scores = grid @ grid[q]
        best = [i for i in np.lexsort((np.arange(308), -scores)) if i != q][:4]
        assert [found[q, k + 1] for k in range(4)] == [(i, scores[i]) for i in best]
    assert top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_language_of_held_out_documents(docs, empty):
    model = learn_languages(docs.where("doc_id % 5 != 0"))
    found = identify_languages(docs.where("doc_id % 5 = 0 or doc_id >= 900"), model).collect()
    for r in found:
        if r.doc_id in (900, 901, 902, 903):
            assert (r.lang_pred, r.lang_score) == ("und", 0)
        elif r.doc_id < 900:
            assert r.lang_pred == r.lang
        assert 0 <= r.lang_score <= 1
    assert learn_languages(empty) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}


def test_unknown_languages_and_gibberish_are_dropped(spark, docs):
    # Made-up gibberish, and sentences in languages that no document states.
    r = random.Random(2)
    foreign = ["".join(r.choice("abcdefghijklmnopqrstuvwxyz   ") for _ in range(400)),
               "kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan " * 2,
               "все люди рождаются свободными и равными в своем достоинстве и правах " * 2]
    more = spark.createDataFrame([(2000 + i, t) for i, t in enumerate(foreign)],
                                 "doc_id bigint, text string")
    clean = docs.where("doc_id < 900")
    left = keep_known_languages(spark, clean.unionByName(more, allowMissingColumns=True), "")
    assert {x.doc_id for x in left.collect()} == {x.doc_id for x in clean.collect()}


def test_documents_without_any_stated_language_stay(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    left = keep_known_languages(spark, unlabelled, "")
    assert left.columns == docs.columns
    lost = {r.doc_id for r in docs.collect()} - {r.doc_id for r in left.collect()}
    assert lost == {900, 901, 902, 903}


def test_quality_tells_junk_from_prose(spark, docs, empty):
    # Made-up junk: every third document's words are wrapped in symbols.
    marked = docs.where("doc_id < 120").withColumn("text", F.when(
        F.col("doc_id") % 3 == 0, F.regexp_replace("text", " ", "%%% ## ")).otherwise(F.col("text")))
    labels = marked.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = learn_quality(marked, labels.where("doc_id % 4 != 0"))
    scored = score_quality(marked, model).join(labels, "doc_id").where("doc_id % 4 = 0")
    assert scored.where("(quality_score >= 0.5) != (quality = 1)").count() == 0
    assert learn_quality(empty, labels) is None
    assert score_quality(docs, None).where("quality_score is not null").count() == 0
    assert score_quality(docs, model).where("quality_score is null").count() == 0


def test_quality_finds_a_rare_kind_of_junk(spark):
    # Made-up documents: symbols mark the labelled junk; twelve of 10,000 documents are full of
    # tildes, which no labelled document holds, and most of these come from a bad source.
    r = random.Random(3)
    rows, labels = [], []
    for i in range(10_000):
        bad_source, rare = i % 5 == 0, i % 833 == 0
        source = "spam" if bad_source or rare and i % 3 else f"s{i % 7}"
        words = [r.choice(ENGLISH) for _ in range(r.randrange(20, 60))]
        text = " ~~~~ ".join(words) if rare else " %% # ".join(words) if source == "spam" else " ".join(words)
        rows.append((i, text, "en", source, len(text)))
        if i % 4 == 1 and not rare:
            labels.append((i, int(source != "spam")))
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, n_chars int")
    model = learn_quality(docs, spark.createDataFrame(labels, "doc_id int, quality int"))
    # The content classifier has learned the kind from the other one.
    assert (linear(content_view([t for _, t, *_ in rows if "~~" in t]), model.content) < 0).all()
    clean = docs.where("source <> 'spam' and text not like '%~~%'")
    assert score_quality(clean, model).where("quality_score < 0.5").count() == 0


def test_quality_with_clashing_columns(docs):
    clash = docs.select("*", F.lit("x").alias("_size"), F.lit("y").alias("score"), F.lit(1).alias("in0"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scored = score_quality(clash, learn_quality(clash, labels))
    assert scored.columns == [*clash.columns, "quality_score"]
    assert scored.where("_size = 'x' and score = 'y' and in0 = 1").count() == docs.count()


def test_mixed_documents_keep_clashing_columns(docs):
    names = ["_id", "_copy", "_copies", "copies", "text_hash", "in0"]
    clash = docs.where("doc_id <> 904").select("*", *[F.lit(n).alias(n) for n in names])
    mixed = mixed_documents(clash, block_words=16)
    assert mixed.columns == clash.columns and mixed.count() > 0
    assert mixed.where(" or ".join(f"{n} <> '{n}'" for n in names)).count() == 0


def test_archived_page_without_an_address():
    body = b"HTTP/1.1 200 OK\r\n\r\nhello"
    archive = b" 0.0.0.0 20240101000000 text/html %d\n%s\n" % (len(body), body)
    (header, content), = arc_records(archive)
    assert (header["URL"], header["IP-address"], header["Archive-date"]) == (
        "", "0.0.0.0", "20240101000000") and content == body


def test_resharding_moves_the_fewest_bytes(docs, empty):
    sizes, room = [100, 40, 10, 0], equal_capacities(150, 4)
    flow = cheapest_transfers(sizes, room)
    assert [sum(x) for x in flow] == sizes and [sum(x) for x in zip(*flow)] == room
    moved = sum(x for i, row in enumerate(flow) for j, x in enumerate(row) if i != j)
    assert moved == sum(max(s - r, 0) for s, r in zip(sizes, room))
    old = docs.where("doc_id != 904").withColumn("old_shard", (F.col("doc_id") % 3).cast("int"))
    rows = reshard(old, 5).collect()
    assert len(rows) == old.count()
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    held = [sum(r["size"] for r in rows if r.shard == s) for s in range(5)]
    assert max(held) - min(held) < 2 * max(r["size"] for r in rows)
    assert reshard(empty.withColumn("old_shard", F.lit(0)), 3).count() == 0


def test_affected_shards_are_stored_whole(spark, docs, empty):
    # Made-up repeats: document 7 comes twice, told apart only by its row number.
    old = docs.where("doc_id < 100").unionByName(docs.where("doc_id = 7")).unionByName(
        docs.where("doc_id >= 900 and doc_id != 904")).withColumn("row", F.monotonically_increasing_id())
    old = old.withColumn("old_shard", (F.col("doc_id") % 3).cast("int")).cache()
    folder = fresh_folder(spark, "shards-test")
    found = rewrite_shards(old, 5, folder, "row").collect()
    stored = spark.read.parquet(folder)
    key = ["doc_id", "text", "lang", "source", "size"]
    assert sorted(map(str, stored.select(key).collect())) == sorted(map(str, old.select(key).collect()))
    assert sorted((int(r.shard), r.slot) for r in stored.collect()) == sorted(
        (r.shard, r.slot) for r in found)
    for shard in range(5):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and slots
    even = spark.createDataFrame([(i, "same", i, i % 2 + 2 * (i > 7)) for i in range(12)],
                                 "doc_id int, text string, row int, old_shard int")
    folder = fresh_folder(spark, "shards-test")
    found = rewrite_shards(even, 4, folder, "row").collect()
    assert sorted(r.shard for r in found) == sorted([0, 1, 2, 3] * 3)
    assert rewrite_shards(empty.withColumn("row", F.lit(0)).withColumn("old_shard", F.lit(0)), 3,
                          fresh_folder(spark, "shards-test"), "row").count() == 0
    assert all(r.shard == r.old_shard for r in rewrite_shards(
        even.withColumn("old_shard", F.col("doc_id") % 4), 4, fresh_folder(spark, "shards-test"),
        "row").collect())


def test_main_text_of_odd_pages(spark):
    # Made-up pages; hosts without an article element need the induced template.
    plain = [(i, f"http://a.org/{i}", f"<body><div>Site name</div><nav>Menu {i}</nav><div class=t>"
              f"<p>Story {i} &amp;\n more<p>And <b>end</b>.</div><div>All rights</div>") for i in range(6)]
    odd = [(10, "http://b.org", "<article><h1>T</h1><script>var a='</p>'</script><p>x<aside>no</aside>"
            "<section class='comments'>hi</section></article><footer>f</footer>"),
           (11, None, None), (12, "", ""), (13, "b", "just text <a href='x"), (14, "c", "<" * 5000)]
    df = spark.createDataFrame(plain + odd, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert all(found[i] == f"Story {i} & more And end." for i in range(6))
    assert (found[10], found[11], found[12], found[13]) == ("T x", "", "", "just text")
    assert match_trees("0 a\n1 b\n1 d", "0 a\n1 x\n1 b\n1 d") == [0, 2, 3]
    assert extract_main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    "<body class='no-sidebar'><article>{}</article>", "<body class='sidebar'><article>{}</article>",
    "<div class='content has-sidebar'><p>{}</p></div>", "<article class='post comments-open'>{}</article>",
    "<div class='widget'><div><main>{}</main></div>more</div>", "<article class='related'>{}</article>",
    "<article>{}</article><div class='comments'><article>reply</article></div>",
    "<article>{}<article class='comment'>reply</article></article>"])
def test_names_never_hide_the_article(page):
    # Made-up pages.
    _, pieces = read_page(page.format("Whole story"))
    assert [text for _, text in pieces] == ["Whole story"]


def test_arc_archives_survive_the_conversion(spark):
    # Made-up archives of both versions; the payloads hold line ends and header look-alikes.
    v1 = b"1 0 t\nURL IP-address Archive-date Content-type Archive-length\n"
    v2 = (b"2 0 t\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset "
          b"Filename Archive-length\n")
    long, short = b"WARC/1.1\r\n\r\nx" * 30, b"tiny"

    def archive(version, payload, fields=b""):
        body = b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\n" + payload
        return (b"filedesc://t 0.0.0.0 20200102030405 text/plain %d\n%s\n" % (len(version), version)
                + b"http://a.org/x y 1.2.3.4 20200102030405 text/html %s%d\n%s\n"
                % (fields, len(body), body))

    more = b"200 - - 0 t.arc "
    rows = [(5, archive(v1, long)), (3, archive(v2, long, more)), (1, archive(v1, short)),
            (2, archive(v1, short)), (8, archive(v1, b"")), (9, None), (10, b"broken")]
    assert next(arc_records(rows[1][1]))[0]["URL"] == "http://a.org/x y"
    folder = fresh_folder(spark, "warc-test")
    convert_to_warc(spark.createDataFrame(rows, "page bigint, archive binary"), "page", folder)
    found = {r.page: r for r in read_warc(spark, folder).withColumn(
        "page", key_of_record_id("record_id")).withColumn("to", key_of_record_id("refers_to")).collect()}
    assert set(found) == {1, 2, 3, 5, 8}
    assert {k for k, r in found.items() if r.record_type == "revisit"} == {5}
    assert found[5]["to"] == 3 and found[5].date == "2020-01-02T03:04:05Z"
    assert all(r.intact for r in found.values())
    for page, payload in ((5, long), (3, long), (1, short), (8, b"")):
        assert (found[page].payload_bytes, found[page].payload_digest) == (
            len(payload), hashlib.sha256(payload).hexdigest())
