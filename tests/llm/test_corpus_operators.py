"""The corpus operators against brute force and round trips, on small tables with odd rows."""

from __future__ import annotations

import base64
import gzip
import re
import zlib
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tessera.llm import simple8b
from tessera.llm.components import connected_components
from tessera.llm.decontamination import drop_contaminated, find_benchmark_passages
from tessera.llm.grading import grade_documents, train_grades
from tessera.llm.html_text import extract_pages, main_text
from tessera.llm.licences import FEATURES, find_licences, terms, train_licences
from tessera.llm.near_duplicates import Similarity, drop_near_duplicates, near_duplicate_groups
from tessera.llm.outliers import document_quality, drop_outliers
from tessera.llm.packing import cut_lengths, pack_documents
from tessera.llm.secrets import find_secrets, redact_secrets, redacted, scan_secrets
from tessera.llm.shuffling import shuffle_into_shards
from tessera.llm.token_files import read_token_files, write_token_files
from tessera.llm.tokens import default_tokenizer
from tessera.session import fresh_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words string"
WORDS = "the river bends past old mills where quiet herons wait among reeds until evening light fades over distant hills".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# made up for the tests: copies, near copies, a credential, junk, blank and very long texts, and column names
# that the operators use themselves
TEXTS = [
    prose(1, 80), prose(1, 80), prose(1, 80) + " indeed", prose(2, 60).upper(), None, "", " \n\t", "one two", "One TWO",
    'x token = "abcdef123456" y', "#" * 500, "a b c d e " * 40, prose(3, 30_000), "é ü ß ñ " * 9, "<|endoftext|> it's.",
]
ROWS = [(i, text, "en" if i % 3 else None, "s" if i % 4 else None, 1, "x", "y") for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], None, None, 1, "x", "y"), (None, "no id", None, None, 1, "x", "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_ids(text: str | None, end: int) -> list[int]:
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids, end]


def test_simple8b_round_trip():
    rng = np.random.default_rng(0)
    cases = [np.zeros(0), np.zeros(1000), rng.integers(0, 49408, 3000), rng.integers(0, 2, 700), np.array([1, 2**60, 5, 2**63, 0]), 2 ** rng.integers(0, 60, 900)]
    cases = [c.astype(np.uint64) for c in cases]
    records = simple8b.encode(np.concatenate(cases), np.array([len(c) for c in cases]))
    for ids, record in zip(cases, records):
        assert (simple8b.decode(record) == ids).all() and len(simple8b.decode(record)) == len(ids)
    assert (simple8b.decode_block(records[2], 3) == cases[2][768:1024]).all()
    assert (simple8b.decode_block(records[4], 0) == cases[4]).all()


def test_token_files_round_trip(spark, docs, empty):
    for table in (docs, empty):
        path = fresh_path(spark, "token_files")
        write_token_files(table, path, default_tokenizer(), 1)
        got = sorted(read_token_files(spark, path, fresh_path(spark, "starts")).collect(), key=lambda r: r["start"])
        assert [r["doc_id"] for r in got] == sorted((r["doc_id"] for r in table.collect()), key=lambda i: -1 if i is None else i)
        start, texts = 0, {r[0]: r[1] for r in ROWS}
        for row in got:
            ids = np.frombuffer(row["tokens"], "<u4").tolist()
            assert row["start"] == start and ids == expected_ids(texts[row["doc_id"]], 1)
            start += len(ids)


def test_packing_is_whole_and_tight(docs, empty):
    pieces = pack_documents(docs, default_tokenizer(), 2, capacity=64).toPandas()
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        lengths = sequence["tokens"].map(len).to_numpy() // 4
        assert (sequence["offset"].to_numpy() == np.cumsum(lengths) - lengths).all() and lengths.sum() <= 64
    for doc_id, text in [(r[0], r[1]) for r in ROWS if r[0]]:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own["tokens"]), "<u4").tolist()
        assert ids == expected_ids(text, 2) and (own["doc_tokens"] == len(ids)).all()
    assert pack_documents(empty, default_tokenizer(), 2).count() == 0
    assert all(sum(cut_lengths(n, 4096)) == n for n in range(1, 9000, 7))


def test_near_duplicates_equal_brute_force(spark, docs, empty):
    rng = np.random.default_rng(5)
    texts = []
    for group in range(12):
        base = [f"w{group}x{i}" for i in range(int(rng.integers(20, 200)))]
        for _ in range(12):  # copies with more and less change, around the threshold
            changed = [f"n{rng.integers(1 << 40)}" if rng.random() < rng.choice([0, 0.01, 0.03, 0.06]) else w for w in base]
            texts.append(" ".join(changed))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    similarity = Similarity(shingle_words=4, block_shingles=700)  # blocks small enough to be cut
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(table, similarity).collect()}
    sets = [set(zip(*[words_of(t)[k:] for k in range(4)])) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}

    odd = {(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicate_groups(docs).collect()}
    assert {(0, 0, True), (1, 0, False), (2, 0, False), (4, 4, True), (5, 5, True), (6, 6, True), (7, 7, True), (8, 7, False)} <= odd
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == [0, 3, 4, 5, 6, 7, 9, 10, 11, 12, 13, 14]
    assert near_duplicate_groups(empty).count() == 0


def test_near_duplicates_are_dropped_by_row(spark):
    a, b, c, d = (prose(i, 80) for i in range(20, 24))
    rows = [(1, a), (None, a + " indeed"), (None, b), (None, b), (None, c), (5, a + " so"), (5, d), (7, d + " too"), (None, ""), (None, ""), (8, ""), (8, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (None, b), (None, c), (5, d), (None, ""), (None, ""), (8, "")])


def test_components_of_chains(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "node long, root long")
    assert {(r["node"], r["root"]) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_benchmark_passages_equal_brute_force(spark, docs, empty):
    items = [("a", prose(1, 80)), ("b", "One, two!"), ("c", None), ("d", "..."), ("a", prose(3, 14)), ("e", "ñ")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(i, split(t)[k : k + 10]) for i, t in items for k in range(max(1, len(split(t)) - 9)) if split(t)]
    wanted = []
    for row in ROWS:
        words, hit, found = split(row[1]), set(), set()
        if len(words) < 1000:
            for item, window in windows:
                for k in range(len(words) - len(window) + 1):
                    if words[k : k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        found.add(item)
            wanted.append((str(row[0]), len(words), len(hit), sorted(found)))
    for size in (4 << 20, 100):  # one block of items, and several
        got = [(str(r["doc_id"]), r["hits"]["n_words"], sum(s["end"] - s["start"] for s in r["hits"]["spans"]), r["hits"]["items"]) for r in find_benchmark_passages(docs, benchmark, block_bytes=size).collect() if r["doc_id"] != 12]
        assert sorted(got) == sorted(wanted)
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and not {0, 1, 2, 7, 8} & {r["doc_id"] for r in clean.collect()}
    assert find_benchmark_passages(empty, benchmark).count() == 0
    assert all(not r["hits"]["items"] for r in find_benchmark_passages(docs, benchmark.filter("false")).collect())


def test_secrets_in_nested_encodings(docs, empty):
    secret = 'password: "hunter2hunter2"'  # made up for the test
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    for text in (secret, base64.b64encode(secret.encode()).decode(), quote(packed, safe=""), base64.b64encode(quote(packed).encode()).decode(), "".join(f"\\u{ord(c):04x}" for c in secret), base64.b64encode(zlib.compress(secret.encode())).decode()):
        found = [s for s in find_secrets(f"é {text} z") if s.kind == "assign"]
        assert len(found) == 1 and found[0].start == 2 and found[0].end >= 2 + len(text) - 3
        assert "hunter2" not in redacted(f"é {text} z", found)
    assert find_secrets("secret: token = abcdefgh") == []  # the short first value uses up its text
    assert find_secrets("%25" * 50) == [] and find_secrets(None) == []
    assert {r["doc_id"] for r in scan_secrets(docs).collect() if r["secrets"]} == {9}
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == len(ROWS) and clean.filter("text like '%abcdef123456%'").count() == 0
    assert scan_secrets(empty).count() == 0


def test_secrets_at_every_place():
    coded = base64.b64encode(b"password: hunter2hunter2").decode()  # made up for the test
    text = f"one {coded} two {coded} three"
    found = find_secrets(text)
    assert [(s.start, s.end) for s in found] == [(m.start(), m.end()) for m in re.finditer(re.escape(coded), text)]
    assert redacted(text, found) == "one [assign removed] two [assign removed] three"


def test_secrets_in_wrapped_compressed_and_unclean_data():
    secret = "password: hunter2hunter2"  # made up for the test
    noise = np.random.default_rng(1).bytes(300).hex(" ", 2)
    coded = lambda data: base64.b64encode(data).decode()
    for data in (f"\u00a0{secret}\u200b".encode(), f"\0{secret}".encode(), secret.encode("utf-16"), secret.encode("utf-16-be"), gzip.compress(zlib.compress(secret.encode())), gzip.compress(b" " * (1 << 25) + secret.encode())):
        assert any(s.value == secret for s in find_secrets(f"see {coded(data)} there")), data[:40]
    for data in (f"{noise} {secret} {noise}".encode(), gzip.compress(f"{noise} {secret}".encode())):
        for end in ("\n", "\r\n  ", "\\n"):
            lines = re.findall(".{1,76}", coded(data))
            text = f"The key\n{end.join(lines)}\nThe end"
            found = find_secrets(text)
            assert any(s.value == secret for s in found)
            clean = redacted(text, found)
            assert clean.startswith("The key\n") and clean.endswith("\nThe end") and not any(s.value == secret for s in find_secrets(clean))


def test_text_statistics_and_outliers(spark, docs, empty):
    for row in document_quality(docs).filter("doc_id <> 12").collect():
        text = TEXTS[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert tuple(row["statistics"]) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), 0, len(repeated))
        assert row["base_failed"] == (len(words) < 10 or 5 * len(repeated) > len(words))
    many = [(i, prose(i, 60 + i % 50) if i % 20 else " ".join(w + "%%%" for w in prose(i, 60).split()), "en", "hot" if i % 2 else f"s{i % 40}") for i in range(800)]
    judged = document_quality(spark.createDataFrame(many, "doc_id long, text string, lang string, source string")).filter("not base_failed")
    assert judged.filter("kept = (doc_id % 20 = 0)").count() == 0
    assert drop_outliers(docs).columns == docs.columns and document_quality(empty).count() == 0


def test_outliers_of_small_tables_and_sources(spark):
    # made up for the test: ordinary texts, a source with longer words, and texts with many symbols
    plain = [prose(i, 60 + i % 50) for i in range(160)]
    long = [" ".join(w + "ungen" for w in text.split()) for text in plain[:80]]
    noisy = [" ".join(w + "%%%" for w in text.split()) for text in plain[:4]]
    rows = [(t, "en", f"s{i % 4}") for i, t in enumerate(plain)] + [(t, "en", "long") for t in long] + [(t, "en", "long") for t in noisy]
    for some in (rows, rows[:60] + rows[-1:]):
        judged = document_quality(spark.createDataFrame([(i, *row) for i, row in enumerate(some)], "doc_id long, text string, lang string, source string"))
        judged = judged.filter("not base_failed").select("doc_id", "kept", "distance").collect()
        assert all(r["kept"] == ("%%%" not in some[r["doc_id"]][0]) and r["distance"] is not None for r in judged)


def test_main_text_of_pages(spark):
    body = "<p>Caf&eacute;  con\n<b>lec</b>he &amp; pan.</p><p>No.<br>Si</p>" + f"<p>{prose(1, 60)}</p>"
    page = f"<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav><div class='cookie-notice'>{prose(2, 90)}</div><article><h1>Title</h1>{body}<form>Name</form></article><section id=comments>{prose(4, 30)}</section><footer>(c)"
    assert main_text(page) == f"Title Café con leche & pan. No. Si {prose(1, 60)}"
    assert main_text(f"<div class=sidebar>{prose(2, 50)}</div><div><h1>A</h1><p>{prose(1, 40)}<p>End</div>") == f"A {prose(1, 40)} End"
    assert [main_text(x) for x in (None, "", "<nav>x</nav>", "</p></div>", "plain")] == ["", "", "", "", "plain"]
    pages = spark.createDataFrame([(1, "u", page, "x"), (1, "u", page, "x"), (None, None, None, None)], "page_id long, url string, html string, text string")
    assert [r["text"] == "" for r in extract_pages(pages).orderBy("page_id").collect()] == [True, False, False]


def test_main_text_in_several_elements_and_named_wrappers():
    one, two, side = prose(1, 170), prose(2, 30), prose(3, 40)
    assert main_text(f"<body><div><p>{one}</div><div><p>{two}</div></body>") == f"{one} {two}"
    assert main_text(f"<body><div><h1>Title</h1><div><p>{one}</p><p>{two}</p></div></div></body>") == f"Title {one} {two}"
    for name in ("has-sidebar", "content-sidebar-wrap"):
        for tag in ("article", "main", "div"):
            assert main_text(f"<div class='{name}'><{tag}><p>{one}</p><p>{two}</p></{tag}><div class=sidebar>{side}</div></div>") == f"{one} {two}"
    widget = lambda kind, text: f"<div class='elementor-widget elementor-widget-{kind}'>{text}</div>"
    assert main_text(widget("heading", "<h1>Title</h1>") + widget("text", f"<p>{one}</p>") + widget("text", f"<p>{two}</p>")) == f"Title {one} {two}"


def test_shuffle_gives_exact_shards(docs, empty):
    for shards in (1, 4, 40):
        dealt = shuffle_into_shards(docs, shards).toPandas()
        sizes = dealt.groupby("shard").size().reindex(range(shards), fill_value=0)
        assert len(dealt) == len(ROWS) and sizes.max() - sizes.min() <= 1
        assert all(sorted(own) == list(range(len(own))) for _, own in dealt.groupby("shard")["slot"])
    assert Counter(r["row"]["doc_id"] for r in shuffle_into_shards(docs, 4).collect()) == Counter(r[0] for r in ROWS)
    assert shuffle_into_shards(empty, 4).count() == 0


def test_grades_on_held_out_documents(spark, docs, empty):
    rng = np.random.default_rng(2)
    # made up for the test: the worst texts hold one of two words, the middling ones symbols
    text = lambda i: " ".join([*rng.choice(WORDS, 60), *[["awful", "dreadful"][i % 2], "| ||| |", ""][i % 3 : i % 3 + 1]])
    table = spark.createDataFrame([(i, text(i)) for i in range(900)], "doc_id long, text string")
    model = train_grades(table, table.filter("doc_id < 600").select("doc_id", (F.col("doc_id") % 3).alias("grade")))
    held = grade_documents(table.filter("doc_id >= 600"), model, least_grade=2)
    assert held.filter("kept = (doc_id % 3 = 2)").count() >= 285
    assert held.filter("round(expected_grade) = doc_id % 3").count() >= 270
    assert grade_documents(docs, model, 2).count() == len(ROWS) and grade_documents(empty, model, 2).count() == 0
    assert grade_documents(docs, train_grades(docs, table.filter("false").select("doc_id", F.lit(1).alias("grade"))), 1).filter("kept").count() == 0


def test_licence_notices(spark, docs, empty):
    notices = {1: "Released under the MIT License.", 2: "Licensed under the Apache License, Version 2.0.", 3: "This work is licensed under the GNU General Public License, version 3."}
    table = spark.createDataFrame([(i, prose(i, 40) + "\n" + notices.get(i % 10, prose(-i % 99, 20))) for i in range(300)], "doc_id long, text string")
    model = train_licences(table)
    found = {(r["doc_id"], r["paragraph"], r["family"]) for r in find_licences(table, model).collect()}
    assert found == {(i, 0, {1: "mit", 2: "apache-2.0", 3: "gpl-3.0"}[i % 10]) for i in range(300) if i % 10 in notices}
    assert find_licences(docs, model).count() == 0 and find_licences(empty, model).count() == 0


def test_licences_are_learned_from_every_passage(spark):
    # one document; all its paragraphs use words of notices in another sense
    texts = [f"{prose(i, 12)} the bar is licensed under the county rules {prose(1000 + i, 12)}" for i in range(1, 121)]
    model = train_licences(spark.createDataFrame([(1, "\n\n".join(texts))], "doc_id long, text string"))
    passages = spark.createDataFrame([(text,) for text in texts], "text string").withColumn("terms", F.filter(terms(F.col("text")), lambda term: term.isin(model.vocabulary)))
    ordinary = model.classifier.transform(HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(passages))
    assert ordinary.filter(F.get(vector_to_array("probability"), F.lit(0)) > 0.9).count() == len(texts)


def test_licence_notices_in_other_words(spark):
    notices = {
        "lgpl-2.1": "This library is distributed under the GNU Lesser General Public License, version 2.1 or later.",
        "lgpl-3.0": "You can use the package under LGPL-3.0 terms.",
        "agpl-3.0": "The server is available under the GNU Affero General Public License, version 3.",
        "gpl-2.0": "The driver is free software, released under the GNU General Public License version 2 only.",
        "gpl-3.0": "Our tools are published under the GNU GPL v3.",
        "isc": "The parser is provided under the ISC License by its authors.",
        "epl-2.0": "All content here is offered under the Eclipse Public License 2.0.",
        "unlicense": "The scripts are free and unencumbered software, released into the public domain.",
        "mit": "The code of the site is available under the MIT license.",
    }
    rows = [(i, prose(i, 40)) for i in range(200)] + [(1000 + i, text) for i, text in enumerate(notices.values())]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["family"]) for r in find_licences(table, train_licences(table)).collect()}
    assert found == {(1000 + i, family) for i, family in enumerate(notices)}


def test_wrapped_licence_notices_and_mere_mentions(spark):
    notices = {
        "bsd": "# Redistribution and use in source and binary\n# forms, with or without modification, are\n# permitted provided that the conditions are met:",
        "apache-2.0": " * Licensed under the Apache License, Version\n * 2.0 (the License); you may not use this file\n * except in compliance with the License.",
        "gpl-2.0": "// it under the terms of the GNU General Public\n// License as published by the Free Software\n// Foundation; either version 2 of the License, or\n// any later version.",
        "mit": prose(5, 3000) + "\nReleased under the\nMIT License\n" + prose(6, 3000),
    }
    mentions = [
        "We will not release this under the MIT License.", "The MIT License is short and many people like it.", "She wrote a blog post about the Apache License 2.0 last year.",
        "Nobody would license a novel under the GNU General Public License version 3.", "Their lawyers compared the Mozilla Public License 2.0 with ours.",
        "The talk explains how the GNU GPL came about.",
    ]
    rows = [(i, prose(i, 40)) for i in range(200)] + [(1000 + i, text) for i, text in enumerate([*notices.values(), *mentions])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r["doc_id"], r["family"]) for r in find_licences(table, train_licences(table)).collect()]
    assert sorted(found) == [(1000 + i, family) for i, family in enumerate(notices)]


def test_broken_and_deep_pages_have_texts():
    # made-up markup that browsers accept
    assert main_text("<p>a<![foo[x]]>b</p><p>more text <![endif]-->here") == "ab more text here"
    assert main_text("<div>" * 3000 + "deep text") == "deep text"
    assert len(main_text("".join(f"<font class=ad>word{i} " for i in range(9000)))) > 9000
    rng = np.random.default_rng(2)
    bits = ["<![", "<!--", "-->", "]]>", "<", "</", "<div", "<p>", "<script>", "</script>", '"', "=", "&#", "&#99999999;", "text ", "<?php", "<![CDATA[", "<!doctype", "<article>", "\0", "<td>", "<title>", "<textarea>"]
    for _ in range(2000):
        assert isinstance(main_text("".join(rng.choice(bits, rng.integers(1, 25)))), str)


def test_secrets_in_very_deep_escapes():
    for escape in ("%" + "25" * 3000 + "74", "\\" + "u005c" * 3000 + "u0074"):  # a made-up credential, its first letter escaped 3000 times
        text = f"x {escape}oken=abcdef123456 y"
        assert ("assign", 2, len(text) - 2) in [(s.kind, s.start, s.end) for s in find_secrets(text)]


def test_benchmark_items_without_id(spark):
    passage = prose(40, 12)
    docs = spark.createDataFrame([(1, f"so {passage} so"), (2, prose(41, 30))], "doc_id long, text string")
    items = spark.createDataFrame([(None, passage), ("b", passage), (None, None)], "item_id string, text string")
    hits = {r.doc_id: r.hits for r in find_benchmark_passages(docs, items).collect()}
    assert hits[1]["items"] == ["", "b"] and hits[2]["items"] == []
    assert [r.doc_id for r in drop_contaminated(docs, items).collect()] == [2]
