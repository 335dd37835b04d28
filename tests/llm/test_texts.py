"""Text operators against brute force, on small rows made up for these tests."""

import hashlib
import os
from collections import Counter, defaultdict
from functools import reduce
from itertools import product

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshop.llm import (bpe, decontaminate, fertility, language, licenses, line_spread, passages,
                          quality_gam, resharding, simhash)
from reelshop.llm.components import components

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id bigint, text string, lang string, source string, row_key string, shard int, start int"


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghilmnoprstu"), rng.integers(2, 9))) for _ in range(n))


def table(spark, texts):
    """Rows with odd neighbours: extra columns whose names operators also use, and NULLs."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", f"s{i % 7}", "x", 3, None)
                                  for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """NULL, empty, blank and very long texts, ties, and a repeated row with a NULL id."""
    base = words(1, 60)
    rows = [None, "", " \n ", base, base, base + " end", words(2, 30_000), "a", "Ünï çødé x  y\t\n z "]
    docs = table(spark, rows)
    return docs.union(docs.where("doc_id = 3")).union(
        spark.createDataFrame([(None, base, None, None, None, None, None)], SCHEMA))


def operators(docs):
    bench = docs.selectExpr("doc_id AS item_id", "text").where("item_id = 3")
    found = {
        "simhash": simhash.near_duplicates(docs), "one per group": simhash.keep_one_per_group(docs),
        "lines": line_spread.remove_boilerplate(docs), "leaks": decontaminate.find_leaks(docs, bench),
        "clean": decontaminate.keep_uncontaminated(docs, bench), "passages": passages.repeated_passages(docs),
        "cut": passages.remove_passages(docs, passages.repeated_passages(docs)),
        "licenses": licenses.find_licenses(docs, licenses.notices(docs.sparkSession)),
        "shards": resharding.place(docs, "source", 4),
        "quality": quality_gam.score_texts(docs, quality_gam.fit(np.zeros((0, 14)), np.zeros(0))),
        "language": language.predict_languages(docs, language.fit(np.zeros((0, language.WIDTH)), [])),
    }
    if TOKENIZERS:
        found["rules"] = fertility.judge(docs, f"{TOKENIZERS}/piece_bpe_32k.model")
        found["ids"] = bpe.encode(docs, bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken"))
    return found


def test_odd_rows_have_a_defined_result(odd):
    n = odd.count()
    counts = {name: df.count() for name, df in operators(odd).items()}
    for name in ("simhash", "lines", "cut", "shards", "quality", "language"):
        assert counts[name] == n, name
    assert counts.get("rules", n) == counts.get("ids", n) == n
    assert counts["clean"] == n - 5  # the item itself, its copies and the text that goes on after it
    assert counts["licenses"] == 0


def test_empty_tables_give_no_rows(odd):
    for name, df in operators(odd.where("false")).items():
        assert df.count() == 0, name


def test_fingerprint_follows_its_definition():
    text = "The Quick brown\nfox jumps  over"
    tokens = ["the", "quick", "brown", "fox jumps", "over"]
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i:i + 3]).encode(), seed=42) for i in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("One two") == simhash.fingerprint("one  TWO") != 0
    assert simhash.fingerprint(" \n") == simhash.fingerprint(None) == 0


@pytest.mark.parametrize("leaf_rows", [1024, 4])
def test_trie_join_connects_what_brute_force_links(spark, leaf_rows):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = {int(c) for c in centres} | {
        int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 64, (6, 2))}
    prints |= {i for i in range(60)}  # one dense corner of the trie
    signed = sorted(int(np.uint64(p).astype(np.int64)) for p in prints)
    links = simhash.fingerprint_links(
        spark.createDataFrame([(p,) for p in signed + signed[:9]], "fingerprint bigint"), 2, leaf_rows)
    got = {r.node: r.root for r in components(links).collect()}
    values = np.array(signed).view(np.uint64)
    root = {p: p for p in signed}
    changed = True
    while changed:
        changed = False
        for p, v in zip(signed, values):
            near = [signed[j] for j in np.flatnonzero(np.bitwise_count(values ^ v) <= 2)]
            low = min(root[q] for q in near)
            changed |= low < root[p]
            root[p] = min(low, root[p])
    assert {p: got.get(p, p) for p in signed} == root


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b")
    assert {r.root for r in components(chain).collect()} == {0}
    assert components(chain).count() == 200


@needs_tokenizers
def test_token_ids_equal_the_library_and_decode_to_the_text(spark, odd):
    ranks = bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["a\n \n b", "it's  two", "x \0y", " lead", "tail ", "\x1c \x85x", "日本 語", "a　 b"]
    docs = odd.select("doc_id", "text").union(table(spark, texts).selectExpr("doc_id + 100", "text"))
    got = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    want = Counter((r.doc_id, tuple(library.encode_ordinary(r.text or "")), (r.text or "").encode())
                   for r in docs.collect())
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == want


def test_repeated_words_by_hand():
    numbers = [0, 1, 2, 3, 4, 9, 0, 1, 2, 3, 4, 5, 5, 5]
    windows = [tuple(numbers[i:i + 5]) for i in range(len(numbers) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    assert fertility.repeated_words(np.array(numbers)) == len(inside) == 10
    assert fertility.repeated_words(np.array([1, 1, 1])) == 0


@needs_tokenizers
def test_noise_falls_outside_the_band_of_its_language(spark):
    clean = [words(i, 120) for i in range(150)]
    noise = [" ".join(w.upper() + "!!###" for w in words(i, 120).split()) for i in range(5)]
    rows = fertility.judge(table(spark, clean + noise + ["one two"]), f"{TOKENIZERS}/piece_bpe_32k.model").collect()
    kept = {r.doc_id: r.kept for r in rows}
    assert sum(kept[i] for i in range(150)) >= 148
    assert not any(kept[i] for i in range(150, 156))


@needs_tokenizers
def test_rare_languages_are_not_held_to_the_band_of_others(spark):
    # Georgian letters in made-up words; the symbols stand for junk of no script.
    georgian = [words(900 + i, 120).translate({c: c - ord("a") + 0x10D0 for c in range(97, 123)}) for i in range(5)]
    junk = " ".join("#*$%"[i % 4] * (1 + i * i % 9) for i in range(120))
    docs = table(spark, [words(i, 120) for i in range(150)] + georgian + [junk]).selectExpr(
        "doc_id", "text", "CASE WHEN doc_id < 150 THEN 'en' ELSE 'xx' END AS lang")
    kept = {r.doc_id: r.kept for r in fertility.judge(docs, f"{TOKENIZERS}/piece_bpe_32k.model").collect()}
    assert all(kept[i] for i in range(150, 155)) and not kept[155]


def test_boilerplate_goes_and_copies_stay(spark):
    shared, copied = "Sign up for our weekly letter", "\n".join(words(900 + i, 9) for i in range(5))
    texts = [f"{words(i, 12)}\n{shared}\n{words(i + 500, 12)}" for i in range(40)] + [copied] * 20
    got = {r.doc_id: r.text for r in line_spread.remove_boilerplate(table(spark, texts), least_sites=5).collect()}
    sites = defaultdict(set)
    for i, t in enumerate(texts):
        for line in set(t.split("\n")):
            sites[line].add(i % 7)
    for i, t in enumerate(texts):
        want = t if i >= 40 else "\n".join(x for x in t.split("\n") if len(sites[x]) < 5)
        assert got[i] == want
    assert shared not in got[0]


def test_boilerplate_that_ranks_lowest_in_every_page_goes(spark):
    # With 40 templates, some rank below nearly all lines of their pages; blank lines do too.
    templates = [f"Template line {words(i, 4)}" for i in range(40)]
    pages = [f"{words(1000 + i, 12)}\n\n{templates[i // 20]}\nHome" for i in range(800)]
    got = line_spread.remove_boilerplate(table(spark, pages), least_sites=7).collect()
    assert {r.doc_id: r.text for r in got} == {i: f"{words(1000 + i, 12)}\n\nHome" for i in range(800)}


def test_edited_items_are_found_and_measured(spark):
    rng = np.random.default_rng(1)
    items = [(i, words(i, 40)) for i in range(30)]
    edits = [decontaminate.edited(t.encode(), i % 12, rng).decode() for i, t in items]
    docs = table(spark, [f"{words(i + 99, 50)} {e.upper()}\n{words(i + 999, 50)}" for i, e in enumerate(edits)]
                 + [words(5000 + i, 200) for i in range(30)])
    rows = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert all(r.doc_id == r.item_id and r.edits <= r.doc_id % 12 for r in rows)
    assert len(rows) >= 29


def test_items_without_blanks_and_long_items_are_found(spark):
    rng = np.random.default_rng(9)
    # Random letters made up for the test stand for Chinese, Thai and Japanese text.
    scripts = [(0x4E00, 0x9000, 50), (0xE01, 0xE2E, 120), (0x3041, 0x3096, 60)]
    dense = ["".join(map(chr, rng.integers(*limits))) for limits in scripts for _ in range(2)]
    changed = [text[:20] + "x" + text[21:] for text in dense]
    book = words(90, 18_000)
    items = [*enumerate([*dense, book]), (99, "too short")]
    clean = ["".join(map(chr, rng.integers(low, high, 3000))) for low, high, _ in scripts]
    docs = table(spark, [f"{clean[i // 2]}{text}{clean[i // 2][:90]}" for i, text in enumerate(changed)]
                 + [f"{words(91, 40)} {book}", book[5000:9000], *clean, words(92, 3000), "too short"])
    with pytest.warns(UserWarning, match="1 benchmark items"):
        found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(7)} | {(7, 6)}
    assert all(0 < r.edits <= 3 for r in found if r.item_id < 6)


def test_recall_holds_through_the_whole_search():
    rng = np.random.default_rng(12)
    for n in (8, 40):
        items = [(i, words(1000 * n + i, n)) for i in range(150)]
        known = decontaminate.Benchmark(items, 0.1, 0.99)
        copies = [words(i, 30).encode() + b" " + decontaminate.edited(t, int(k), rng) + b" " + words(i + 500, 30).encode()
                  for i, (t, k) in enumerate(zip(known.texts, known.edits))]
        found = known.leaks([c.decode() for c in copies])
        assert len({i for i, item, *_ in found if i == item}) >= 0.95 * len(items)


def test_recall_out_of_reach_is_an_error():
    with pytest.raises(ValueError, match="lower recall"):
        decontaminate.Benchmark([(i, words(i, 10)) for i in range(5)], 0.1, 1.01)


def test_edit_distance_against_the_plain_recurrence():
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)
    for seed in range(30):
        a, b = words(seed, 3).encode(), words(seed + 50, 6).encode() + words(seed, 3).encode()[2:]
        assert decontaminate.edit_distance_within(a, b) == plain(a, b)


def test_later_copies_of_a_passage_are_cut(spark):
    passage = "Once " + words(7, 30) + ". Then " + words(8, 30) + "."
    texts = [f"{words(20 + i, 30)} {passage}\nAfter {words(40 + i, 30)}" for i in range(3)] + ["Only me. " + words(60, 40)]
    docs = table(spark, texts)
    found = passages.repeated_passages(docs)
    assert {(r.doc_id, texts[r.doc_id][r.start:r.end], r.first_doc_id) for r in found.collect()} == {
        (1, passage, 0), (2, passage, 0)}
    cut = {r.doc_id: r.text for r in passages.remove_passages(docs, found).collect()}
    assert cut == {i: t if i in (0, 3) else t.replace(passage, "") for i, t in enumerate(texts)}


def test_passages_without_capitals_or_blanks_are_found(spark):
    rng = np.random.default_rng(5)
    # Random letters made up for the test stand for Chinese text.
    han = ["".join(map(chr, rng.integers(0x4E00, 0x9000, 150))) for _ in range(3)]
    low = words(70, 60)
    texts = [f"{words(71, 20)} {low} {words(72, 20)}", f"{words(73, 20)} {low} {words(74, 20)}",
             han[0] + han[1], han[2] + han[1]]
    found = {r.doc_id: texts[r.doc_id][r.start:r.end] for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert set(found) == {1, 3}
    assert found[1] in low and len(found[1].split()) > 35 and found[3] in han[1] and len(found[3]) > 120


def test_known_words_in_a_new_order_are_no_passage(spark):
    names = words(80, 60).title().split()
    texts = [" ".join(names), " ".join(names[::-1]), " ".join(names)]
    found = passages.repeated_passages(table(spark, texts)).collect()
    assert [(r.doc_id, r.start, r.end) for r in found] == [(2, 0, len(texts[0]))]


def test_license_notices_are_found_with_their_share(spark):
    (_, apache), mit = licenses.NOTICES[0], licenses.NOTICES[9][1]
    nearly = mit.replace("restriction", "limit")
    docs = table(spark, [f"{words(1, 40)}\n{apache}\n{words(2, 9)}", f"{words(3, 40)} {nearly.upper()}", words(4, 90),
                         "the license of the software was discussed at length by the people who wrote it"])
    rows = {(r.doc_id, r.license_id): r for r in licenses.find_licenses(docs, licenses.notices(spark)).collect()}
    assert set(rows) == {(0, "Apache-2.0"), (1, "MIT")}
    assert rows[0, "Apache-2.0"].share == 1 and rows[0, "Apache-2.0"].first_shingle == 40
    assert 0.8 <= rows[1, "MIT"].share < 1


def test_sibling_licenses_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
           "{}General Public License as published by the Free Software Foundation; either version {} of the "
           "License, or (at your option) any later version.")
    bsd = licenses.NOTICES[2][1] + (" Redistributions in binary form must reproduce the above copyright notice. ")
    third = "Neither the name of the owner may be used to endorse or promote products. "
    texts = {"GPL-2.0": gnu.format("", 2), "GPL-3.0": gnu.format("", 3), "LGPL-2.1": gnu.format("Lesser ", "2.1"),
             "LGPL-3.0": gnu.format("Lesser ", 3), "AGPL-3.0": gnu.format("Affero ", 3),
             "BSD-2-Clause": bsd, "BSD-3-Clause": bsd + third, "BSD": licenses.NOTICES[2][1]}
    short = "This work is licensed under the GNU General Public License, version 2."
    docs = table(spark, [f"{words(i, 30)} {t} {words(i + 50, 30)}" for i, t in enumerate([*texts.values(), short])])
    rows = licenses.find_licenses(docs, licenses.notices(spark)).collect()
    assert sorted((r.doc_id, r.license_id) for r in rows) == list(enumerate([*texts, "GPL-2.0"]))


def test_verbatim_licenses_are_found(spark):
    # The openings of the published license texts.
    texts = {
        "MIT": "MIT License\n\nCopyright (c) 2020 A. Nyone\n\nPermission is hereby granted, free of charge, to any person "
               "obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the "
               "Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, "
               "distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is "
               "furnished to do so, subject to the following conditions:",
        "ISC": "ISC License\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without "
               "fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc. "
                   "<https://fsf.org/>\n Everyone is permitted to copy and distribute verbatim copies",
        "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n This version of the GNU Lesser General "
                    "Public License incorporates the terms and conditions of version 3 of the GNU General Public License",
        "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\n Copyright (C) 2007",
        "GPL-2.0": "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation",
        "Apache-2.0": "Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n TERMS AND CONDITIONS",
        "MPL-2.0": "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions\n--------------",
    }
    many = "\n".join([texts["ISC"], words(5, 20)] * 700)
    docs = (table(spark, [*texts.values(), many]).withColumn("windows", F.lit(1)).withColumn("a.b", F.lit(2)))
    rows = licenses.find_licenses(docs, licenses.notices(spark)).collect()
    assert sorted((r.doc_id, r.license_id) for r in rows) == list(enumerate([*texts, "ISC"]))


def test_cleaned_texts_keep_columns_of_any_name(spark):
    page = "\n".join([words(3, 12), "Sign up for our weekly letter"])
    docs = table(spark, [page] * 30).withColumn("_drop", F.lit(1)).withColumn("_spans", F.lit(1)).withColumn("a.b", F.lit(2))
    assert line_spread.remove_boilerplate(docs, least_sites=5).columns == docs.columns
    cut = passages.remove_passages(docs, passages.repeated_passages(docs, 5))
    assert cut.columns == docs.columns and {r["a.b"] for r in cut.collect()} == {2}


def test_flow_moves_no_more_than_any_other():
    def least_moved(sizes, room, home):
        """The fewest units moved by any way to send all of ``sizes`` into ``room``."""
        if not sizes:
            return 0
        shares = [x for x in product(*(range(min(sizes[0], r) + 1) for r in room)) if sum(x) == sizes[0]]
        return min(sum(n for new, n in enumerate(x) if new != home[0])
                   + least_moved(sizes[1:], [r - n for r, n in zip(room, x)], home[1:]) for x in shares)

    rng = np.random.default_rng(12)
    for _ in range(40):
        sizes = [int(x) for x in rng.integers(0, 5, 4)]
        room = np.bincount(rng.integers(0, 3, sum(sizes)), minlength=3).tolist()
        home = [int(x) for x in rng.permutation(3)] + [None]
        flow = resharding.cheapest_flow(sizes, room, home)
        assert [sum(b for o, _, b in flow if o == i) for i in range(4)] == sizes
        assert sum(b for o, n, b in flow if n != home[o]) == least_moved(sizes, room, home)


def test_repeated_rows_are_rewritten_once_each(spark, tmp_path):
    docs = table(spark, ["same text"] * 3).drop("shard").withColumn("doc_id", F.lit(1)).withColumn("source", F.lit("x"))
    docs = reduce(DataFrame.union, [docs] * 10).union(docs.withColumn("doc_id", F.lit(None).cast("int")))
    placed = resharding.place(docs, "source", 4).cache()
    out = spark.read.parquet(resharding.rewrite(docs, "source", placed, str(tmp_path / "out")))
    assert Counter((r.doc_id, r.shard) for r in out.collect()) == Counter((r.doc_id, r.shard) for r in placed.collect())


def test_resharding_stores_every_document_where_it_says(spark, tmp_path):
    docs = table(spark, [None, "", *(words(i, 5 + i % 90) for i in range(300))]).drop("shard")
    found = resharding.reshard(docs, "source", 4, str(tmp_path / "out")).collect()
    stored = spark.read.parquet(str(tmp_path / "out")).collect()
    assert len(found) == 302 and {r.shard for r in stored} == {0, 1, 2, 3}
    assert {(r.doc_id, r.shard, r.slot, r["size"]) for r in found} == {
        (r.doc_id, r.shard, r.slot, len((r.text or "").encode()) + 1) for r in stored}


def test_flow_keeps_as_many_bytes_as_any_flow_can():
    sizes, room, home = [50, 10, 30, 7], [30, 30, 37], [0, 1, 2, None]
    flow = resharding.cheapest_flow(sizes, room, home)
    assert [sum(b for o, _, b in flow if o == i) for i in range(4)] == sizes
    assert [sum(b for _, n, b in flow if n == i) for i in range(3)] == room
    assert sum(b for o, n, b in flow if n == home[o]) == 30 + 10 + 30


def test_shards_are_even_gapless_and_rewritten(spark, tmp_path):
    docs = table(spark, [words(i, 5 + i % 90) for i in range(600)]).drop("shard")
    placed = resharding.place(docs, "source", 5).cache()
    rows = placed.collect()
    by = defaultdict(list)
    for r in rows:
        by[r.shard].append(r)
    sizes = [sum(r["size"] for r in x) for x in by.values()]
    assert len(by) == 5 and max(sizes) < 1.02 * min(sizes)
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by.values())
    out = spark.read.parquet(resharding.rewrite(docs, "source", placed, str(tmp_path / "out")))
    assert sorted((r.doc_id, r.shard) for r in out.collect()) == sorted((r.doc_id, r.shard) for r in rows)


def test_distinct_words_are_counted_to_the_end_of_the_text():
    text = " ".join([*map(str, range(200)), *["same"] * 150])
    at = quality_gam.FEATURES.index("distinct_words")
    assert quality_gam.features(text)[at] == pytest.approx((1 + 51 / 200) / 2)


def test_quality_model_learns_single_and_paired_features():
    rng = np.random.default_rng(2)
    values = rng.random((4000, 4))
    good = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality_gam.fit(values[:3000], good[:3000])
    assert (0, 1) in model.pairs
    assert ((model.score(values[3000:]) > 0.5) == good[3000:]).mean() > 0.93


def test_languages_are_told_apart_on_held_out_texts():
    # Word stems made up for the test; two languages share a family.
    stems = {"en": "th wh ing ed", "de": "sch ung ein ich", "fr": "eau oux ent que"}
    rng = np.random.default_rng(3)

    def text(lang):
        return " ".join("".join(rng.choice(stems[lang].split(), 2)) + words(int(rng.integers(1e6)), 1)[:2]
                        for _ in range(30))

    train = [(lang, text(lang)) for lang in stems for _ in range(60)]
    model = language.fit(np.array([language.trigrams(t) for _, t in train]), [lang for lang, _ in train])
    assert model.families.classes == ["germanic", "romance"]
    assert np.mean([model.predict(text(lang))[0] == lang for lang in stems for _ in range(40)]) > 0.97
    assert model.predict("12 % ² ½") == ("und", 0.0)


def test_digests_are_those_of_the_decimal_ids(spark):
    from reelshop.llm.queries import token_digests
    row = token_digests(spark.createDataFrame([(1, [5, 12], b"ab")], "doc_id int, ids array<int>, decoded binary")).first()
    assert row.ids_sha256 == hashlib.sha256(b"5,12").hexdigest() and row.n_tokens == 2


def test_passages_equal_a_search_of_all_word_runs(spark):
    """Every long run that an earlier text has is found, and nothing that no earlier text has."""
    rng = np.random.default_rng(9)
    texts = []
    for i in range(60):
        parts = [words(3000 + i, int(rng.integers(5, 80)))]
        for _ in range(int(rng.integers(0, 3)) if texts else 0):
            source = texts[int(rng.integers(len(texts)))].split()
            at = int(rng.integers(0, max(1, len(source) - 60)))
            parts += [" ".join(source[at:at + int(rng.integers(10, 90))]), words(4000 + 10 * i + len(parts), 12)]
        if i % 9 == 0:
            parts.append(parts[0])  # a repeat inside one text
        texts.append("\n".join(parts) if i % 4 == 0 else " ".join(parts))
    found = defaultdict(set)
    for r in passages.repeated_passages(table(spark, texts)).collect():
        before, inside = len(texts[r.doc_id][:r.start].split()), len(texts[r.doc_id][r.start:r.end].split())
        found[r.doc_id] |= set(range(before, before + inside))
    seen, couples = set(), set()
    for i, text in enumerate(texts):
        tokens = text.split()
        old = np.zeros(len(tokens), bool)  # words of runs of 50 that stood together before
        for at in range(len(tokens) - 49):
            run = tuple(tokens[at:at + 50])
            if run in seen:
                old[at:at + 50] = True
            seen.add(run)
        for at in found[i]:
            assert tuple(tokens[at:at + 2]) in couples or at + 1 not in found[i] or tokens.index(tokens[at]) < at
        couples |= set(zip(tokens, tokens[1:]))
        begins = np.flatnonzero(old & ~np.append(False, old[:-1]))
        ends = np.flatnonzero(old & ~np.append(old[1:], False)) + 1
        for b, e in zip(begins, ends):  # up to a unit at either end may be cut off
            assert len(found[i] & set(range(b, e))) >= max(25, e - b - 45), (i, b, e)
    assert sum(map(len, found.values())) > 500
