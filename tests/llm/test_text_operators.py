"""Text operators against plain versions, on rows that the tests invent, odd ones included."""

from __future__ import annotations

import os
import re
import time

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from pedalstat.llm import jobs, mixing, personal_data, quality, simhash
from pedalstat.llm.licenses import PASSAGES, scan_licenses
from pedalstat.llm.pieces import PieceEncoder, coded_column, decoded_column
from pedalstat.llm.url_filter import UrlRule, judge_pages
from tests.llm.odd_rows import documents, odd_texts


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


# Personal data. All names and numbers below are made up for the test.

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


@pytest.mark.parametrize("seed", range(5))
def test_plain_spans_equal_plain_patterns_on_random_text(seed):
    pick = np.random.default_rng(seed)
    text = "".join(pick.choice(list("ab1290.@-+ ()_é"), 4000))
    expected = [("email", *m.span()) for m in EMAIL.finditer(text)]
    expected += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) < 256 for p in m.group().split("."))]
    expected += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m.group()) <= 15]
    found = [tuple(s) for s in personal_data.plain_spans(text) if s.kind != "card"]
    assert sorted(found) == sorted(expected) and expected


def test_cards_need_their_check_digit():
    text = "4111 1111 1111 1111, 4111-1111-1111-1112 and 41111111111111111111111"
    assert [tuple(s) for s in personal_data.plain_spans(text)] == [("card", 0, 19)]


def test_context_finds_what_has_no_plain_form_and_masks_it(spark):
    rows = [(200 + i, f"word{i} x y write to ann{i}@mail.example.org today") for i in range(30)]
    rows += [(100, "please write to bob7@intranet today"), (101, "they count 42 apples"), *odd_texts()[:4]]
    docs = documents(spark, rows)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [tuple(s) for s in found[100].learned] == [("email", 16, 29)]
    assert not found[101].learned and not found[101].plain and not found[1].plain
    masked = by_id(personal_data.mask_personal_data(docs))
    assert masked[100].text == "please write to <EMAIL> today" and masked[100].n_chars == 29
    assert masked[1].text is None and masked[3].text == " \n\t " and masked[4].label == "x"
    assert personal_data.mask_personal_data(docs).columns == docs.columns


def test_context_finds_numbers_in_groups_whole(spark):
    numbers = ["0171 555 1234", "(0171) 555-1234", "0171 - 555 1234"]  # made up, like those below
    rows = [(200 + i, f"word{i} x y please call +44 20 7946 {1000 + i} today") for i in range(60)]
    rows += [(i, f"so please call {n} today") for i, n in enumerate(numbers)] + [(100, "they count 42 apples")]
    masked = by_id(personal_data.mask_personal_data(documents(spark, rows)))
    assert {masked[i].text for i in range(len(numbers))} == {"so please call <PHONE> today"}
    assert masked[100].text == "they count 42 apples"
    table = " ".join(map(str, range(1000)))
    assert len(personal_data.instances(table, [])) == 1000


def test_context_follows_chains_to_their_end(spark):
    # Each pattern becomes good only once the instances that it shares with the one before are likely.
    steps = range(6)
    rows = [(f"seed{k}_{i}", "email", [f"p{k}"]) for k in steps for i in range(100 if k else 200)]
    rows += [(f"new{k}_{i}", None, [f"p{k}", f"p{k + 1}"] if k < 5 else [f"p{k}"]) for k in steps for i in range(20)]
    found = spark.createDataFrame([(r,) for r in rows], "instance struct<value:string,kind:string,patterns:array<string>>")
    assert {r.value for r in personal_data.discovered(found).collect()} == {r[0] for r in rows if r[1] is None}


def test_personal_data_of_odd_and_no_rows(spark):
    assert personal_data.find_personal_data(documents(spark, odd_texts())).count() == len(odd_texts())
    assert personal_data.mask_personal_data(documents(spark, odd_texts()).where("false")).count() == 0


# Near-duplicates.


def plain_fingerprint(text):
    words = re.findall(rb"[^ \t\n\v\f\r]+", (text or "").encode().lower())
    hashes = [xxhash.xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest() for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark):
    long = [f"w{i}" for i in range(3000)]
    rows = odd_texts() + [(20, " ".join(long)), (21, " ".join([*long, "more"])), (22, "A b C d"), (23, "a B c D")]
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    assert sorted(r.fingerprint % (1 << 64) for r in found) == sorted(plain_fingerprint(t) for _, t, *_ in rows)
    groups = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[23] == 22 and groups[21] == 20
    assert len(found) == len(rows)


def test_links_join_all_values_within_two_bits(spark):
    pick = np.random.default_rng(1)
    base = [int(x) for x in pick.integers(-(1 << 62), 1 << 62, 20)]
    values = {b ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in pick.integers(0, 63, (12, 2))} | set(base)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.fingerprint_links(prints, 2)
    groups = simhash.connected_components(links).collect()
    lowest = {v: v for v in values}
    for _ in values:
        lowest = {v: min(lowest[o] for o in values if (v ^ o).bit_count() <= 2) for v in values}
    assert {**{v: v for v in values}, **{r.node: r.component for r in groups}} == lowest


def test_one_of_each_group_stays(spark):
    docs = documents(spark, odd_texts())
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(5) == 1 and 2 not in ids and 3 not in ids and 1 in ids and 4 in ids
    assert ids.count(6) == 2 and None not in ids
    more = documents(spark, [*odd_texts(), (0, "and an id again"), (None, "no id but a text of its own")])
    texts = [(r.doc_id, r.text) for r in simhash.first_of_each_group(more).collect() if r.doc_id in (0, 6, None)]
    assert sorted(texts, key=str) == [(0, "and an id again"), (6, "other words here"), (None, "no id but a text of its own")]
    assert simhash.first_of_each_group(docs.where("false")).count() == 0


# Quality.


def test_quality_of_held_out_and_odd_texts(spark):
    pick = np.random.default_rng(2)
    prose = lambda: " ".join(pick.choice(["the", "river", "ran", "over", "stones,", "and", "birds.", "sang", "softly"], 80))
    rows = [(i, prose() if i % 3 else f"{prose().split()[0]} " * 60) for i in range(300)] + [(1000, None), (1001, ""), (None, "x")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(3, 0), (None, 1)], "doc_id long, quality int")
    docs = documents(spark, rows)
    scores = quality.score_quality(docs, labels).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    right = [(r.score >= quality.GOOD) == (r.doc_id % 3 > 0) for r in scores if r.doc_id is not None and 150 <= r.doc_id < 300]
    assert np.mean(right) > 0.95
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns and 190 <= kept.count() <= 205
    assert {r.score for r in quality.score_quality(docs, labels.where("quality = 1")).collect()} == {1.0}
    assert quality.score_quality(docs.where("false"), labels).count() == 0


# Pieces.


def test_pieces_equal_the_library(spark):
    model = jobs.piece_model(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [t for _, t, *_ in odd_texts()] + ["  two  spaces ", "▁▁x", "a" * 5000, "日本 語\n\nnew lines", " ", "naïve café №5"]
    docs = documents(spark, list(enumerate(texts)))
    coded = docs.select("doc_id", coded_column("text", model).alias("coded")).select("doc_id", "coded.*", decoded_column("coded.ids", model).alias("again"))
    for row in coded.collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert row.ids == ids and row.decoded == (library.decode(ids) if ids else "") == row.again
    pick = np.random.default_rng(3)
    random = ["".join(pick.choice(list("the ar in▁ on.,é\n"), 60)) for _ in range(300)]
    assert [i.tolist() for i in PieceEncoder(model).encode_batch(random)] == library.encode(random)


# Mixing.


def test_mix_reaches_its_limits_and_loses_no_document(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 10 else "small") for i in range(4000)] + [(9001, None, None), (9002, "", "none")]
    docs = documents(spark, rows)
    drawn = mixing.mix_sources(docs, most_repeats=2.0).groupBy("doc_id", "source").count().collect()
    assert len(drawn) == len(rows) and {r["count"] for r in drawn if r.source == "big"} == {1}
    words = {i: 1 + i % 7 for i in range(4000)}
    total = sum(words[r.doc_id] * r["count"] for r in drawn if r.source == "small")
    assert abs(total - 2 * sum(w for i, w in words.items() if i % 10 == 0)) <= 7
    assert mixing.mix_sources(docs.where("false"), most_repeats=2.0).count() == 0


def test_exponent_reaches_the_entropy(spark):
    sources = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, words long")
    power, _ = mixing.exponent(sources, entropy=1.0)
    weights = np.array([0.9, 0.09, 0.01]) ** power
    weights /= weights.sum()
    assert abs(-(weights * np.log(weights)).sum() - 1.0) < 1e-4


def test_a_budget_is_met_to_a_document(spark):
    docs = documents(spark, [(i, "w " * (1 + i % 5), f"s{i % 2}") for i in range(1000)])
    counted = mixing.mix_sources(docs, budget=1500).select(mixing.word_count("text").alias("n"))
    assert 1490 <= counted.agg(F.sum("n")).first()[0] <= 1501


# Licences and pages.


def test_licenses(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of THIS software and associated extra documentation files"
    full = mit + " (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish"
    rows = odd_texts() + [(30, "x Apache License y apache-license GENERAL public License"), (31, full), (32, "permission is granted to walk the dog")]
    found = {(r.doc_id, r.n_words): r for r in scan_licenses(documents(spark, rows)).collect()}
    assert len(found) == len({(i, t) for i, t, *_ in rows})
    named = next(r for r in found.values() if r.doc_id == 30)
    assert (named.n_base, named.first_word, named.last_word, named.base_labels) == (3, 1, 6, "apache,gpl")
    assert next(r for r in found.values() if r.doc_id == 31).labels == "mit"
    assert next(r for r in found.values() if r.doc_id == 32).labels == ""
    assert found[1, 0].first_word is None
    assert scan_licenses(documents(spark, rows).where("false")).count() == 0


def test_each_passage_alone_tells_its_licence(spark):
    passages = [(label, text) for label, texts in PASSAGES.items() for text in texts]
    rows = [(i, f"Some words before it. {text} and some after it.") for i, (_, text) in enumerate(passages)]
    found = by_id(scan_licenses(documents(spark, rows)))
    assert {i: found[i].labels for i in found} == {i: label for i, (label, _) in enumerate(passages)}


def test_pages(spark):
    canonical = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://a.example.com/en/x", None, "block"),
        (2, "http://mirror.example.org/p?utm_source=f#top", canonical.format("https://a.example.com/en/x/"), "block"),
        (3, "http://third.example.org/", '<meta http-equiv="refresh" content="0; url=http://mirror.example.org/p">', "block"),
        (4, "HTTP://WWW.Example.COM/en/x?y", canonical.format("http://a.example.com/en/x2"), "allow"),
        (5, "http://fourth.example.org/z", canonical.format("http://www.example.com/en/x?y"), "allow"),
        (6, None, canonical.format("/q"), "allow"),
        (7, "no address", "", "allow"),
        (7, "no address", "", "allow"),
        (8, "https://net/fr/", None, "block"),
    ]
    pages = spark.createDataFrame([(*r[:3], "x") for r in rows], "page_id long, url string, html string, address string")
    found = judge_pages(pages, jobs.URL_RULES).collect()
    assert sorted((r.page_id, r.verdict) for r in found) == [(r[0], r[3]) for r in rows]
    hosts = {r.page_id: (r.host, r.path, r.rule) for r in found}
    assert hosts[4] == ("www.example.com", "/en/x", "www.example.com/en/") and hosts[6] == ("", "", None)
    assert judge_pages(pages.where("false"), jobs.URL_RULES).count() == 0


def test_tags_left_open_cost_no_more_than_text(spark):
    page = "<link rel=" * 100_000 + '<link title="a"\nREL=canonical href="http://www.example.com/en/x">'
    pages = spark.createDataFrame([(1, "http://a.example.com/en/y", page), (2, "http://x.net/fr/", "<meta " * 170_000)], "page_id long, url string, html string")
    began = time.monotonic()
    assert {r.page_id: r.verdict for r in judge_pages(pages, [*jobs.URL_RULES[2:], UrlRule(False, "x.net")]).collect()} == {1: "allow", 2: "block"}
    assert time.monotonic() - began < 60  # such a page took a task many minutes when each open tag read the rest of it


@pytest.mark.parametrize("step", [simhash.first_of_each_group, personal_data.mask_personal_data])
def test_documents_that_stay_as_they_are_are_not_shuffled(spark, step):
    words = F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: F.translate(F.md5(F.concat_ws("-", "id", i)), "0123456789", "ghijklmnop"))
    docs = spark.range(0, 100, 1, 5).select(F.col("id").alias("doc_id"), F.concat_ws(" ", words).alias("text"), F.lit(1).alias("n_chars"))
    where = lambda df: {r[0]: r[1] for r in df.select("doc_id", F.spark_partition_id()).collect()}
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert where(step(docs)) == where(docs)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
