import numpy as np
from pyspark.sql import functions as F

from costlake.llm.html_text import blocks, extract_text, shared_tokens
from costlake.llm.licence_scan import licence_texts, scan_licences


def test_shared_runs_match_brute_force():
    pick = np.random.default_rng(1)
    for length in (1, 2, 3, 5):
        for n in (0, 1, 7, 60):
            tokens, pages = pick.integers(0, 3, n), np.sort(pick.integers(0, 6, n))
            runs = {}
            for i in range(n - length + 1):
                if pages[i] == pages[i + length - 1]:
                    runs.setdefault(tuple(tokens[i:i + length]), []).append(i)
            expected = {i + k for at in runs.values() if len({pages[i] for i in at}) > 1 for i in at for k in range(length)}
            assert set(np.flatnonzero(shared_tokens(tokens, pages, length))) == expected


def test_article_without_its_surroundings(spark):
    # Made-up pages: sloppy markup, references, and an article that two pages share.
    article = ("<article class=x><header><h1>A &amp; B</h1></header><p>One <b>bo</b><!-- no -->l<script>1</script>d\n line<p>5 &lt; 6 &nbsp; 7 < 8<div class='ad box'>Buy</div>"
               "<ul><li>x<li>y</ul><section id=comments><p>First!</section><form>Mail<input></form></article>")
    page = f"<!DOCTYPE html><title>T</title><script>var t='<p>no</p>'</script><nav><a>Home</a></nav><!-- <p>no -->{article}<footer>&copy; me</footer>"
    rows = [(1, "http://a.b/1", page), (2, "http://a.b/2", page), (3, None, None), (4, "x", ""), (5, "http://a.b/3", page[:page.index("<ul>")] + "<p")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "A & B\nOne bold line\n5 < 6 7 < 8"
    assert got == {1: text + "\nx\ny", 2: text + "\nx\ny", 3: "", 4: "", 5: text}


def test_loose_blocks_stay_if_unique_on_their_host(spark):
    same = "<div>All rights reserved by the owner of this site</div>"
    rows = [(i, f"http://h/{i}", f"{same}<div>Story number {i} of {' '.join(str(i * 100 + k) for k in range(9))}</div>") for i in range(4)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), group_chars=10 ** 6).collect()
    assert all(r.text.startswith("Story number") and "\n" not in r.text for r in got) and len(got) == 4


def test_host_size_does_not_change_texts(spark):
    # Made-up pages: pairs share a notice, which mostly falls into different groups of a large host.
    notice = lambda n: f"<div>{' '.join(f'notice{n}x{k}' for k in range(8))}</div>"
    rows = [(i, f"http://h/{i}", f"{notice(i // 2)}<div>{' '.join(f'story{i}x{k}' for k in range(9))}</div>") for i in range(60)]
    rows += [(60, "http://h/60", f"<article>A</article>{notice(99)}"), (61, "http://h/61", f"{notice(99)}<div>B</div>"), (62, "http://h/62", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    small, large = ({r.page_id: r.text for r in extract_text(pages, group_chars=size).collect()} for size in (10 ** 6, 500))
    assert small == large and len(large) == 63 and not any("notice" in text for text in large.values())


def test_all_pages_give_their_article(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    joined = extract_text(pages, group_chars=50_000).join(pages.select("page_id", "html"), "page_id").collect()
    assert len(joined) == pages.count()
    for r in joined:
        assert r.text == "\n".join(t for role, t in blocks(r.html) if role == "main") and r.text


def test_licences_come_from_notices_and_directories(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    rows = [(1, "a/LICENSE", mit), (2, "a/b/c/x.py", "print"), (3, "a/b/COPYING.txt", f"Hello\n{gpl}"), (4, "a/y.py", None), (5, "z/q", ""),
            (6, "a/b/d/own", f"text\n# {mit}\nmore"), (7, None, gpl), (8, None, None), (9, "top", "x"), (2, "a/b/c/x.py", "print")]
    df = spark.createDataFrame(rows, "doc_id long, path string, text string").withColumn("licence", F.lit("clash"))
    got = {(r.doc_id, r.licence, r.licence_path) for r in scan_licences(df).collect()}
    assert got == {(1, "MIT", "a/LICENSE"), (2, "GPL-3.0", "a/b/COPYING.txt"), (3, "GPL-3.0", "a/b/COPYING.txt"), (4, "MIT", "a/LICENSE"),
                   (5, None, None), (6, "MIT", "a/b/d/own"), (7, "GPL-3.0", None), (8, None, None), (9, None, None)}
    assert scan_licences(df).count() == len(rows) and scan_licences(df.limit(0)).collect() == []


def test_licences_come_from_full_texts_headers_and_tags(spark):
    full = {name: texts[0] for name, texts in licence_texts().items()}
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY"""
    marked = "# Copyright (C) 2020 Some One\n" + "\n".join(f"# {line}" for line in gpl.split("\n"))
    # The holders are made up for the test.
    mit = full["MIT"].replace("MIT License\n", "Copyright (c) 2020 Some One and a long list of others\n")
    files = {f"{name}/LICENSE": (text, name) for name, text in full.items()} | {
        "MIT/deep/x.py": ("print(1)", "MIT"), "Apache-2.0/y.py": (None, "Apache-2.0"), "h/mit.c": (f"/*\n{mit}*/\nint x;\n" + "int y = f(x);\n" * 99, "MIT"),
        "h/a.py": (f"{marked}\nimport os\n" + "x = call(y)\n" * 99, "GPL-3.0"), "h/b.c": (f"/* {gpl} */\nint main() {{}}", "GPL-3.0"),
        "h/c.c": ("// SPDX-License-Identifier: MIT\nint x;", "MIT"), "h/d.c": ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
        "h/e": (full["GPL-3.0"][:300], "GPL-3.0"), "h/f": ("The licence of this program is none of the user's business, or so it says.\n" * 9, None)}
    df = spark.createDataFrame([(i, path, text) for i, (path, (text, _)) in enumerate(files.items())], "doc_id long, path string, text string")
    assert {r.path: r.licence for r in scan_licences(df).collect()} == {path: name for path, (_, name) in files.items()}
