"""Line cleaning, URL rules and licence scans on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter

from orderlake.llm.licenses import full_texts, scan_licenses
from orderlake.llm.quality import clean_lines
from orderlake.llm.urls import ALLOW, BLOCK, HOST_WORDS, content_rules, host_rule, judge_urls, listed_sites, read_site_rules

PROSE = " ".join(f"word{i} follows" for i in range(40)) + "."


def _repeated(words: list[str]) -> int:
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    return len({j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)})


def test_measures_and_verdicts(spark):
    texts = [None, "", " \n", PROSE, PROSE + "\n" + PROSE, "a b c a b c x", "NOW!! BUY!! " * 40, f"Home | News | Shop | Help\n{PROSE}"]
    texts += [" ".join(f"w{i % 97} w{i % 89}" for i in range(400)), "We uses cookies here\n" * 3 + PROSE]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    got = {r.doc_id: r for r in clean_lines(rows).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == _repeated(words)
        assert r.base_failed == (len(words) < 50 or 2 * _repeated(words) > len(words))
    assert got[3].kept and not got[6].kept and not got[0].kept
    assert got[7].clean_text == got[9].clean_text == PROSE


def test_url_rules(spark):
    sites = listed_sites(spark, {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK})
    cases = {
        "https://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", ALLOW),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, ALLOW),
        "http://www.example.com/de/1#a": ("www.example.com", "/de/1", "example.com/de/", BLOCK),
        "http://casino-win.example.org": ("casino-win.example.org", "", None, BLOCK),
        "http://net": ("net", "", None, ALLOW),
        "no address": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(rows, sites.unionByName(content_rules(spark))).collect()}
    assert got == cases


def test_looked_up_rules_equal_all_rules(spark):
    # Made-up hosts: every pair of words, in both orders, joined and apart, alone and inside longer names.
    hosts = {"freebets.example.org", "cheappills.example.org", "casinowin.example.org", "casino.example.org", "mycasinowin.org"}
    for word, others in HOST_WORDS.items():
        others = {re.sub(r".\?$", end, o) if o.endswith("?") else o.replace("x+", x) for o in others.split("|") for x in ("x", "xxxx") for end in ("", "s")}
        for one, two in [(word, o) for o in others] + [(o, word) for o in others] + [(word, f"{o}z") for o in others]:
            hosts |= {f"{before}{one}{mark}{two}.example.org" for mark in ("", "-", "_", ".", "--") for before in ("", "a-", "a")}
    site = "xxx.example.net/axx/"
    patterns = [host_rule(word, others)[0] for word, others in HOST_WORDS.items()]
    cases = {f"http://{h}/a/casinowin": any(re.search(p, f"{h}/a/casinowin") for p in patterns) for h in hosts}
    assert cases["http://freebets.example.org/a/casinowin"] and not cases["http://mycasinowin.org/a/casinowin"]
    rows = spark.createDataFrame([(u,) for u in [*cases, "http://xxx.example.net/axx/1"]], "url string")
    got = {r.url: (r.rule, r.verdict) for r in judge_urls(rows, listed_sites(spark, {site: ALLOW}).unionByName(content_rules(spark))).collect()}
    assert got.pop("http://xxx.example.net/axx/1") == (site, ALLOW)
    assert got == {u: (None, BLOCK if blocked else ALLOW) for u, blocked in cases.items()}


def test_a_hundred_thousand_rules_from_a_file(spark, tmp_path):
    # Made-up sites, some with signs that mean something in patterns, one without any token.
    sites = [f"site{i}.example.com/{'a+b/' if i % 3 else ''}" for i in range(100_000)] + ["example.com/", "q.example.com/\\E(", "é/"]
    (tmp_path / "rules.csv").write_text("".join(f"{ALLOW if s == 'example.com/' else BLOCK},{s}\n" for s in sites))
    cases = {
        "http://w.site99999.example.com/x": "site99999.example.com/",
        "http://site4.example.com/a+b/c": "site4.example.com/a+b/",
        "http://site4.example.com/aab/c": "example.com/",
        "http://q.example.com/\\E(1": "q.example.com/\\E(",
        "http://é/1": "é/",
        "http://other.org/": None,
    }
    rows = spark.createDataFrame([(u,) for u in cases] * 30 + [(None,)] * 200, "url string")
    judged = judge_urls(rows, read_site_rules(spark, str(tmp_path / "rules.csv")))
    assert "site99999" not in judged._jdf.queryExecution().toString()
    got = judged.collect()
    assert len(got) == 380 and {(r.url, r.rule) for r in got} == set(cases.items()) | {(None, None)}
    assert {r.rule for r in got if r.verdict == BLOCK} == set(cases.values()) - {None, "example.com/"}


def test_licences_are_found_and_inherited(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c/x.txt", "nothing"),
        ("a/b/y.txt", "text\nLicensed under the Apache License, Version 2.0."),
        ("a/b/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/d/e/z.txt", None),
        ("q/z.txt", "a driving license is needed here to take part in the long race"),
        (None, "Released under the MIT License."),
    ]
    got = {r.path: (r.license, r.license_from) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/b/c/x.txt": ("MIT", "a"),
        "a/b/y.txt": ("Apache-2.0", "a/b/y.txt"),
        "a/b/d/COPYING": ("GPL-3.0", "a/b/d/COPYING"),
        "a/b/d/e/z.txt": ("GPL-3.0", "a/b/d"),
        "q/z.txt": (None, None),
        None: (None, None),
    }


def test_licence_texts_and_wrapped_headers(spark):
    # Made-up holders and files around real licence wording.
    holder = "Copyright (c) 2015, Jane Roe. All rights reserved.\n"
    texts = dict(full_texts())
    body = {name: texts[name][texts[name].index(start) :] for name, start in (("MIT", "Permission"), ("BSD-3-Clause", "Redistribution"))}
    files = {f"{name}/LICENSE": (text, name) for name, text in texts.items()}
    files |= {f"titleless-{name}/COPYING": (holder + text, name) for name, text in body.items()}
    files["bsd/LICENSE.txt"] = ("BSD 3-Clause License\n\n" + holder + "\n" + body["BSD-3-Clause"], "BSD-3-Clause")
    files["x/bsd.c"] = (f"// {holder}// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.\nint x;", "BSD-3-Clause")
    files["x/mpl.c"] = ("/* This Source Code Form is subject to the terms of the Mozilla\n * Public License, v. 2.0. If a copy was not given, get one. */", "MPL-2.0")
    gnu = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
    files["x/gpl.py"] = (gnu + "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n", "GPL-3.0")
    files["x/own.c"] = (holder, "proprietary")
    prose = "The river is wide and the people of the town go to the market in the morning, as they have a license to sell. " * 30
    files["y/LICENSE"] = (prose, None)
    rows = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(rows).collect()} == {path: name for path, (_, name) in files.items()}
