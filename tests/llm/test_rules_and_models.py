"""Quality rules by brute force, licences on a small tree, classifiers by
held-out accuracy.  All rows are invented."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from bourse.llm import language, licenses, quality, toxicity
from tests.llm.conftest import TEXTS


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    again = {k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(again))


def test_quality_counts_and_outliers(spark, odd_docs, no_docs):
    got = quality.quality_verdicts(odd_docs).collect()
    assert sorted(tuple(r)[1:6] for r in got) == sorted(counts(t) for _, t in TEXTS)
    assert quality.keep_good(odd_docs).schema == odd_docs.schema
    assert quality.quality_verdicts(no_docs).count() == 0
    texts = [" ".join(f"word{i}x{k}" for k in range(30)) for i in range(200)]
    texts[7] = texts[7].replace(" ", " | ")
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in quality.quality_verdicts(docs).where("not kept").collect()] == [7]


def test_junk_does_not_set_its_own_limit(spark):
    # The junk is made up for the test: words between symbols.
    rows = [(i, " ".join(f"word{i}x{k}" for k in range(30)), "en", "good") for i in range(200)]
    rows += [(i, " ".join(f"word{i}x{k}" for k in range(30)), "en", "mixed") for i in range(200, 220)]
    rows += [(i, " ### ".join(f"w{i}x{k}" for k in range(30)), "en", "mixed") for i in range(220, 230)]
    rows += [(230, " ### ".join(f"w{k}" for k in range(30)), "en", "single"), (231, " $$$ ".join(f"v{k}" for k in range(30)), "de", None)]
    rows += [(i, " ".join(chr(0x4E00 + i + k) * 40 for k in range(12)), "zh", "good") for i in range(300, 305)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = quality.quality_verdicts(docs).where("not kept and not base_failed").collect()
    assert sorted(r.doc_id for r in got) == list(range(220, 232))


def test_licences_come_from_the_nearest_directory(spark):
    files = spark.createDataFrame([
        (1, "a/LICENSE", "Licensed under the Apache License, Version 2.0."), (2, "a/b/x.txt", "no notice"),
        (3, "a/c/LICENSE.md", "intro\nReleased under the MIT License."), (4, "a/c/d/y.txt", None),
        (5, "a/c/z.txt", "licensed under the GNU General Public License, version 3."), (6, "q/w.txt", "text"),
        (7, None, "text"), (7, None, "text")], "doc_id long, path string, text string")
    got = {r.doc_id: (r.license, r.found_in) for r in licenses.scan_licenses(files).collect()}
    assert got == {1: ("Apache-2.0", "a/LICENSE"), 2: ("Apache-2.0", "a"), 3: ("MIT", "a/c/LICENSE.md"),
                   4: ("MIT", "a/c"), 5: ("GPL-3.0", "a/c/z.txt"), 6: (None, None), 7: (None, None)}
    assert licenses.scan_licenses(files.where("false")).count() == 0


def test_licence_at_the_root_of_relative_paths(spark):
    files = spark.createDataFrame([
        (1, "LICENSE", "Released under the MIT License."), (2, "src/x.py", "x"), (3, "src/a/b.py", "x"), (4, "y.py", "x"),
        (5, "s3://store/z.py", "x")], "doc_id long, path string, text string")
    got = {r.doc_id: (r.license, r.found_in) for r in licenses.scan_licenses(files).collect()}
    assert got == {1: ("MIT", "LICENSE"), 2: ("MIT", ""), 3: ("MIT", ""), 4: ("MIT", ""), 5: (None, None)}


def test_licences_of_standard_headers_and_texts(spark):
    full = dict(x for x in licenses.templates() if len(x[1]) > 700 and "<https" not in x[1][-40:])
    gpl = (licenses.GNU_GRANT + "\n\n" + licenses.GNU_REST).format("", "3").replace(", ", ",\n")
    mit = full["MIT"].replace("<year> <copyright holders>", "2015 Jane Doe")
    bsd = full["BSD-2-Clause"].replace("<year>, <copyright holders>", "2010, Jane Doe")
    prose = "The board spoke of the licence for the hall, and of the copyright of the mural, for most of the evening."
    cases = [
        ("a/1.c", "// SPDX-License-Identifier: MIT\nint x;", "MIT"), ("a/2.py", "# SPDX-License-Identifier: apache-2.0", "Apache-2.0"),
        ("a/3.c", "/* SPDX-License-Identifier: (GPL-2.0-or-later OR MIT) */", "GPL-2.0 OR MIT"),
        ("a/4.py", "#!/bin/python\n# A tool.\n# Copyright (C) 2012 Jane Doe\n#\n# " + gpl.replace("\n", "\n# ") + "\nimport os", "GPL-3.0"),
        ("a/5.c", "/*\n" + mit + "*/\nint main() {}", "MIT"),
        ("a/6.js", "/* " + dict(licenses.HEADERS)["MPL-2.0"].replace(". ", ".\n * ") + " */\nlet x", "MPL-2.0"),
        ("a/7.txt", prose, None), ("b/LICENSE", bsd, "BSD-2-Clause"), ("b/x.c", "int y;", "BSD-2-Clause"),
        ("b/y.go", "// Copyright 2009 Jane Doe. All rights reserved.\n// Use is governed by a license found in the LICENSE file.",
         "BSD-2-Clause"),
        ("b/z.c", "// Copyright 2009 Jane Doe. All rights reserved.", "proprietary"),
        *[(f"full/{name}/COPYING", text, name) for name, text in full.items()]]
    files = spark.createDataFrame([(i, p, t) for i, (p, t, _) in enumerate(cases)], "doc_id long, path string, text string")
    got = {r.path: r.license for r in licenses.scan_licenses(files).collect()}
    assert got == {p: want for p, _, want in cases}


def test_toxicity_is_learned_and_located(spark, odd_docs):
    rng = random.Random(1)
    clean = [f"word{i}" for i in range(60)]
    rows = []
    for i in range(900):
        sentences = [" ".join(rng.choices(clean, k=8)) for _ in range(rng.randint(1, 9))]
        if i % 5 == 0:
            sentences[0] += " " + rng.choice(["nastyish", "nastyful", "vile"])
        rows.append((i, ". ".join(sentences) + ".", int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_on_labels(table, table.select("doc_id", "toxic"), F.col("doc_id") < 700)
    held = toxicity.score_documents(table.where("doc_id >= 700"), model).collect()
    assert sum((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in held) >= 0.97 * len(held)
    assert all(re.search("nasty|vile", s) for r in held if r.score >= 0.5 for s in r.offending)
    assert toxicity.score_documents(odd_docs, model).count() == len(TEXTS)
    none = toxicity.fit_on_labels(table, table.select("doc_id", "toxic").where("false"), F.lit(True))
    assert toxicity.score_documents(table, none).agg(F.max("score")).first()[0] < 0.01


def test_repeated_words_count_once_in_a_sentence(spark):
    model = toxicity.Model(-4.0, {"vile": 8.0, "calm": -0.5, "warm": 0.5})
    docs = spark.createDataFrame([(1, "calm " * 20_000 + "vile"), (2, "warm " * 20_000)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert got[1] > 0.9 and got[2] < 0.1


def test_languages(spark, odd_docs, no_docs):
    rng = random.Random(3)
    letters = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["ção", "es", "que"]}
    rows = [(i, " ".join("".join(rng.choices(letters[x], k=3)) for _ in range(20)), x)
            for i, x in enumerate(rng.choices(sorted(letters), k=400))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_on_documents(table, F.col("doc_id") < 300)
    held = language.predict_languages(table.where("doc_id >= 300"), model).join(table, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in held) >= 0.98 * len(held)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(odd_docs, model).collect()}
    assert got[3] == got[4] == got[5] == ("und", 0.0) and got[1][0] in letters
    assert language.fit_on_documents(no_docs, F.lit(True)).languages == []
    assert language.predict_languages(table, language.fit([], [])).where("lang_pred <> 'und'").count() == 0


def test_the_sample_is_the_same_whatever_a_language_holds(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'a', if(id % 100 = 1, 'b', 'c')) AS lang")
    got = {(r.lang, r.doc_id) for r in language.pick_documents(docs, 500).collect()}
    rows = docs.withColumn("h", F.xxhash64("doc_id")).collect()
    want = {(name, r.doc_id) for name in "abc" for r in sorted((r for r in rows if r.lang == name), key=lambda r: r.h)[:500]}
    assert got == want
