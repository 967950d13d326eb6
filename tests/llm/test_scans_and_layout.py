"""Toxicity, languages, secrets, licences, shards and packing: planted cases, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linecraft.llm import language_id, licenses, packing, secret_scan, sharding, toxicity
from tests.llm.corpora import documents, prose


def test_automaton_finds_misspelt_terms():
    automaton = toxicity.LexiconAutomaton(["villain", "rat", "scoundrel", "good-for-nothing"])
    assert automaton.nearest("villain") == (0, "villain")
    assert [automaton.nearest(w) for w in ("vilain", "villlain", "vi1lain")] == [(1, "villain")] * 3
    assert automaton.nearest("good4nothing") is None and automaton.nearest("cat") is None
    assert automaton.nearest("rat") == (0, "rat") and automaton.nearest("") is None


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    pick = random.Random(2)
    word = lambda: "".join(pick.choice("abc") for _ in range(pick.randint(1, 11)))
    terms = {word() for _ in range(25)}
    automaton = toxicity.LexiconAutomaton(terms)
    for w in (word() for _ in range(800)):
        near = [(d, t) for t in terms if (d := _distance(w, t)) <= toxicity.allowed_errors(t)]
        assert automaton.nearest(w) == min(near, default=None)


def test_quoted_terms_weigh_less(spark):
    model = toxicity.ToxicityModel(("villain",))
    texts = ["you villain", 'he wrote "villain" to her', None, "", "villian"]
    scores = [r[0] for r in documents(spark, texts).orderBy("doc_id").select(toxicity.toxicity_score(F.col("text"), model)).collect()]
    assert scores[0] > scores[1] > scores[2] == scores[3] and all(0 <= s <= 1 for s in scores)


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in rows}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.85 and n.get((0, 1), 0) / n[0, 0] < 0.03


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "text string, toxic int")
    assert toxicity.learn_toxicity(none) == toxicity.ToxicityModel()


def test_languages_of_held_out_documents(spark, sf_mid):
    known = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, sf_mid).join(known, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_language_of_texts_without_letters_and_without_a_model(spark):
    rows = spark.createDataFrame([("the cat sat", "en"), ("die Katze", "de"), (None, "en"), ("x", None)], "text string, lang string")
    model = language_id.learn_languages(rows)
    assert model.predict([None, "", "12 34!", "katze die", "a"])["lang_pred"].tolist()[:4] == ["und", "und", "und", "de"]
    assert language_id.learn_languages(rows.where("false")).predict(["text"])["lang_pred"].tolist() == ["und"]
    assert model.predict(["the " * 600_000])["lang_pred"].tolist() == ["en"]


# All credentials below are made up for these tests.
@pytest.mark.parametrize("text, spans", [
    ('API_KEY = "abcdef1"', [("assign", 0, 18)]),
    ("secret=token:abcdefgh", []),
    ("token=abc", []),
    ("é AKIA" + "B2" * 8, [("access", 2, 22)]),
    ("password=" + "0a" * 12, [("assign", 0, 33), ("hex", 9, 33)]),
    ("toKen=abcdefgh", []),
])
def test_pattern_spans(text, spans):
    assert secret_scan.pattern_spans(text) == spans


def test_network_finds_secrets_without_a_keyword(spark):
    pick = random.Random(3)
    digits = lambda chars, n: "".join(pick.choice(chars) for _ in range(n))
    texts = [f"{prose(i, 8)} password={digits('0123456789abcdef', 20)} end" for i in range(150)]
    texts += [f"{prose(i, 8)} 10.20.{i}.{digits('123456789', 6)} end" for i in range(150)]
    network = secret_scan.learn_secrets(documents(spark, texts))
    asked = [f"see {digits('0123456789abcdef', 20)} there", "see 10.20.7.123456 there", None, ""]
    rows = documents(spark, asked).orderBy("doc_id").select(secret_scan.find_secrets(F.col("text"), network)).collect()
    assert [[s.kind for s in r[0]] for r in rows] == [["learned"], [], [], []]
    assert secret_scan.learn_secrets(documents(spark, ["no findings"])) is None


def test_network_reads_long_candidates_to_their_end(spark):
    pick = random.Random(4)
    key = lambda n=20: "".join(pick.choice("0123456789abcdef") for _ in range(n))
    path = "//hooks.example.com/services/incoming/messages/of/the/team/room-1/"
    pages = ("summary/of/the/week", "minutes.of.the.meeting", "photos/summer/lake")
    texts = [f"{prose(i, 8)} password={key()} end" for i in range(150)]
    texts += [f"{prose(i, 8)} https:{path}{pages[i % 3]}/{prose(i, 1)} end" for i in range(150)]
    texts += [f"{prose(i, 8)} https:{path}{key(26)} end" for i in range(100)]
    network = secret_scan.learn_secrets(documents(spark, texts))
    asked = [f"see https:{path * n}{key()} there" for n in (1, 40) for _ in range(30)] + [f"see https:{path * n}{p} there" for n in (1, 40) for p in pages]
    rows = documents(spark, asked).orderBy("doc_id").select(secret_scan.find_secrets(F.col("text"), network)).collect()
    found = [len(r[0]) for r in rows]
    assert min(sum(found[:30]), sum(found[30:60])) > 15 and sum(found[60:]) == 0


def test_licences_by_similarity(spark):
    texts = [f"{prose(1, 9)}\nReleased under the MIT License.", "released UNDER the mit license", None, "", prose(2, 5000),
             f"{prose(3, 9)}. This work is licensed under the GNU General Public License, version 3."]
    rows = documents(spark, texts).orderBy("doc_id").select(licenses.find_licenses(F.col("text"))).collect()
    assert [[(s.license, s.line) for s in r[0]] for r in rows] == [[("MIT", 1)], [("MIT", 0)], [], [], [], [("GPL-3.0", 0)]]


def test_licence_texts_and_notices_over_several_lines(spark):
    full = dict(licenses.license_templates())
    wrapped = "/*\n * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as\n" \
              " * published by the Free Software Foundation; either version 2 of the\n * License, or (at your option) any later version.\n */"
    texts = ["Licensed under the MIT License.", f"MIT License\n\nCopyright (c) 2020 A. Person\n\n{full['MIT']}", " ".join(full["MIT"].split()),
             f"{prose(1, 300)}\n{full['BSD-2-Clause']}\n{full['BSD-3-Clause']}{prose(2, 300)}", wrapped, full["GPL-3.0"], full["AGPL-3.0"],
             "Licensed under the Apache License, Version 1.1."]
    rows = documents(spark, texts).orderBy("doc_id").select(licenses.find_licenses(F.col("text"))).collect()
    assert [[(s.license, s.line) for s in r[0]] for r in rows] == [
        [("MIT", 0)], [("MIT", 4)], [("MIT", 0)], [("BSD-2-Clause", 1), ("BSD-3-Clause", 2 + full["BSD-2-Clause"].count("\n"))],
        [("GPL-2.0", 1)], [("GPL-3.0", 0)], [("AGPL-3.0", 0)], []]


def test_shards_fit_even_with_one_hot_key(spark):
    texts = [(i, "x" * 50) for i in range(300)] + [(7, "y" * 50)] * 200 + [(1000, "z" * 3000), (1001, None), (None, "n")]
    rows = sharding.assign_shards(documents(spark, texts), 2000).collect()
    sizes = defaultdict(list)
    for r in rows:
        sizes[r.shard].append(r.n_bytes)
    assert len(rows) == len(texts)
    assert all(sum(s) <= 2000 or len(s) == 1 for s in sizes.values())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert sharding.assign_shards(documents(spark, texts), 10**9).select("shard").distinct().collect() == [("",)]
    assert sharding.assign_shards(documents(spark, texts).where("false")).count() == 0


@pytest.mark.parametrize("seed", range(12))
def test_packing_plans_have_no_gap_and_no_overlap(seed):
    pick = random.Random(seed)
    capacity = pick.choice([8, 64, 2048])
    counts = {pick.randint(1, capacity): pick.choice([1, 3, 50, 1000]) for _ in range(pick.choice([1, 3, 30, 400]))}
    plan = packing.plan_packing(counts, capacity, pick.choice([1, 5, 200]))
    placed, sequences = Counter(), defaultdict(list)
    for length, _, count, sequence, offset in plan.places.itertuples(index=False):
        placed[length] += count
        for i in range(count):
            sequences[sequence + i].append((offset, length))
    assert placed == Counter(counts) and len(sequences) == plan.sequences
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity


def test_packed_ids_are_the_tokenizer_s(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "  a  b \n c\n\n d\x85", "it's 12 漢字 🎉", prose(1, 3000), *[prose(i, 40) for i in range(30)]]
    rows = packing.pack_documents(documents(spark, texts), tokens=256).orderBy("doc_id", "piece").collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for number, r in enumerate(pieces[doc_id]):
            assert (r.piece, r.start, r.ids_crc32) == (number, at, zlib.crc32(ids[at:at + r.length].tobytes()))
            assert number == 0 or r.length == 256
            at += r.length
        assert at == len(ids)
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)


def test_packed_ids_of_special_tokens_and_long_blanks():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain, encode = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), packing.text_encoder(folder)
    for text in ("end<|endoftext|> next <|endoftext|><|endoftext|>", "a <|endoftext| >", "x" + " " * 2_000_000 + "y", "\n" * 150_000):
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_insult_between_two_quotations_is_not_quoted():
    # Made-up insult.
    model = toxicity.ToxicityModel(terms=("villain",))
    assert toxicity.hit_sums('"hi" you villain and "bye"', model) == (1.0, 0.0)
    assert toxicity.hit_sums('"hi" and "you villain" too', model) == (0.0, 1.0)
    assert toxicity.hit_sums('one " mark\nyou villain "', model) == (1.0, 0.0)


def test_numerals_are_no_letters():
    assert not any(map(language_id.has_letter, ("½ ² Ⅷ 12 _", "", "!?")))
    assert language_id.has_letter("½ é")
