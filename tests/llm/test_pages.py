"""Page extraction, URL rules and licences on small made-up inputs."""

import math
import random
import time
from collections import Counter

from sentiloom.llm import license_texts, licenses, pages, urls

ARTICLE = "<h1>Title</h1><p>First &amp; <b>bold</b>ly<br>said.<p>Second\n  part &eacute;nd of a rather long text.</p>"
PAGE = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class=has-sidebar><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><div class=\"post post-17\">" + ARTICLE + "<form>Mail<input></form></div>"
        "<script>var x='<p>no</p>';</script><div id=comments><p>A reader says a lot of things here, at length, again and again</p></div>"
        "<footer>&copy; us</footer></body></html>")
TEXT = "Title First & boldly said. Second part énd of a rather long text."


def test_main_text(spark):
    short = PAGE.replace(ARTICLE, "<p>Few.</p>").replace("post-17", "post-18").replace("<footer>", "<div>Other words outside of the article</div><footer>")
    html = [PAGE, PAGE.replace("post-17", "post-3"), PAGE[:PAGE.index("<footer>") + 12], short, "", None, "plain words"]
    rows = [(i, f"http://h.example/{i}", page, "x") for i, page in enumerate(html)] + [(9, None, PAGE, "x")]
    out = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert {r["page_id"]: r["text"] for r in out.collect()} == {
        0: TEXT, 1: TEXT, 2: TEXT, 3: "Few.", 4: "", 5: "", 6: "plain words", 9: TEXT}
    assert pages.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_title_lead_and_all_sections_are_kept(spark):
    long, short = "Long text. " * 200, "Short text. " * 20
    head = "<h1>Title</h1><p>Lead</p>"
    html = [f"<body><article>{head}<div class=content>{long}</div></article></body>",
            f"<body><div class=post>{head}<div class=content>{long}</div></div></body>",
            f"<body>{head}<div class=content>{long}</div></body>",
            f"<body><article>{head}<section class=a>{long}</section><section class=b>{short}</section></article></body>",
            f"<body><main>{head}<div class=a>{long}</div></main><div class=more>Other words</div></body>",
            f"<body><div class=content>{head}{long}</div><div class=more><a href=/>Another page</a></div></body>"]
    rows = [(i, f"http://h{i}.example/", page) for i, page in enumerate(html)]
    out = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    whole = f"Title Lead {long}".strip()
    assert {r["page_id"]: r["text"] for r in out.collect()} == dict(enumerate(
        [whole, whole, whole, f"{whole} {short}".strip(), whole, whole]))


def test_wrappers_named_like_surroundings_keep_the_article():
    article, around = "<h1>Title</h1><p>" + "Long text. " * 30 + "</p>", "<div id=comments>" + "A reader writes. " * 99 + "</div>"
    for wrapper in ("<form>%s</form>", "<div class='container has-sidebar'><article>%s</article></div>", "<div class='page with-header'>%s</div>",
                    "<div class=search-results><article>%s</article><div class=sidebar>Other words</div></div>"):
        page = f"<body><nav><a href=/>Home</a></nav>{wrapper % article}{around}</body>"
        assert pages.extract(page, None) == "Title " + ("Long text. " * 30).strip()
        assert pages.extract(page, pages.best_path(page)[0]) == "Title " + ("Long text. " * 30).strip()


def test_time_grows_with_the_length_of_broken_pages():
    for part in ("<div>", '<p "', "<b>", "</i><div>", "<a ='", "<div class='a' ", "<b><p></p>"):
        seconds = []
        for copies in (20_000, 160_000):
            begin = time.process_time()
            pages.extract(part * copies + "text", None)
            seconds.append(time.process_time() - begin)
        assert seconds[1] < 30 * seconds[0] + 0.5, part  # eight times the length; 64 times would be its square


RULES = {"org/": "allow", "a.org/x": "block", "a.org/xy": "allow", "com/": "block"}


def test_rules(spark):
    cases = {"http://B.a.ORG/xz?q#f": ("b.a.org", "/xz", "a.org/x"), "https://a.org/xyz": ("a.org", "/xyz", "a.org/xy"),
             "http://notorg/": ("notorg", "/", None), "http://q.org": ("q.org", "", None), "no scheme.com/": ("", "", None),
             "http://com?x=/y": ("com", "", None), None: ("", "", None), "": ("", "", None), "http://c.com/": ("c.com", "/", "com/")}
    frame = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    out = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in urls.judge_urls(frame, RULES).collect()}
    assert list(out[i] for i in range(len(cases))) == list(cases.values())
    assert urls.judge_urls(frame.limit(0), RULES).count() == 0


def test_model_tells_held_out_urls_apart(spark):
    rng = random.Random(1)

    def url(good, host):
        words = ["news", "story", "science"] if good else ["casino", "win", "pills"]
        return f"http://{host}/{rng.choice(words)}-{rng.choice(words)}-{rng.randint(1, 999)}"

    rows = [url(True, "h.org") for _ in range(300)] + [url(False, "h.com") for _ in range(300)]
    rows += [url(i % 2 == 0, "h.net") for i in range(200)]
    frame = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    judged = urls.judge_urls(frame, {"org/": "allow", "com/": "block"}).where("rule is null").collect()
    right = sum((r["verdict"] == "allow") == (r["page_id"] % 2 == 0) for r in judged)
    assert len(judged) == 200 and right > 180


def test_words_decide_and_not_what_the_rules_look_at(spark):
    rng = random.Random(4)

    def path(words):
        return "-".join(rng.choices(words, k=3)) + f"-{rng.randint(1, 999)}"

    good, bad = ["news", "story", "science"], ["casino", "win", "pills"]
    rows = [f"http://h{i % 9}.good.org/{path(good)}" for i in range(300)] + [f"http://h{i % 9}.bad.com/fr/{path(bad)}" for i in range(300)]
    rows += [f"http://other.com/fr/{path(good)}" for _ in range(50)] + [f"http://other.org/{path(bad)}" for _ in range(50)]
    frame = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(rows)], "page_id long, url string, rule string, score string")
    judged = urls.judge_urls(frame, {"good.org/": "allow", "bad.com/fr/": "block"}).where("rule is null").collect()
    assert len(judged) == 100 and sum((r["verdict"] == "allow") == (r["page_id"] < 650) for r in judged) > 95


def test_scores_come_from_exact_counts(spark):
    rng = random.Random(3)
    labelled = [f"http://h.{end}/" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=80)) for end in ("org", "com") for _ in range(1500)]
    asked = ["http://h.net/" + url[13:40] for url in labelled[::300]]
    counts = {".org": Counter(), ".com": Counter()}
    for url in labelled:
        padded = "\0" * 5 + url[13:] + "\n"  # without scheme, host and the rule's slash
        for i in range(5, len(padded)):
            for order in range(6):
                counts[url[8:12]].update([padded[i - order:i + 1], (padded[i - order:i],)])

    def chance(count, gram):
        lower = chance(count, gram[1:]) if len(gram) > 1 else 1 / 256
        return (count[gram] + 4 * lower) / (count[gram[:-1],] + 4)

    frame = spark.createDataFrame(list(enumerate(asked + labelled)), "page_id long, url string")
    got = {r["page_id"]: r["score"] for r in urls.judge_urls(frame, {"org/": "allow", "com/": "block"}).where("rule is null").collect()}
    assert len(got) == len(asked)
    for i, url in enumerate(asked):
        padded = "\0" * 5 + url[13:] + "\n"
        logs = [math.log(chance(counts[".org"], g) / chance(counts[".com"], g)) for g in (padded[j - 5:j + 1] for j in range(5, len(padded)))]
        assert abs(got[i] - sum(logs) / len(logs)) < 1e-9


def test_licenses_are_found_or_inherited(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "some words"), (3, "a/b/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
            (4, "a/y.py", "words\nLicensed under the Apache License, Version 2.0.\nmore"), (5, "z/q.py", None), (6, None, ""), (7, "top.py", "a licence to kill")]
    out = {r["doc_id"]: (r["license"], r["origin"]) for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert out == {1: ("MIT", "own"), 2: ("CC-BY-NC-4.0", "inherited"), 3: ("CC-BY-NC-4.0", "own"), 4: ("Apache-2.0", "own"),
                   5: (None, None), 6: (None, None), 7: (None, None)}
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0


def test_versions_and_variants_are_told_apart():
    matcher = licenses.Matcher({}, 100, license_texts.LICENSES, 0.8)
    bsd = """Copyright (c) 2019, Somebody. All rights reserved.
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
           following disclaimer in the documentation and/or other materials provided with the distribution.
        %s
        THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES"""
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products."
    cases = {
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-XY 5.0": None,
        "GNU General Public License, version 2": "GPL-2.0", "GNU General Public License, version 4": None,
        "# GNU Lesser\n# General Public License v3": "LGPL-3.0",
        "x=1;" * 200 + "/* Released under the MIT license */" + "y=2;" * 200: "MIT", bsd % "": "BSD-2-Clause", bsd % third: "BSD-3-Clause",
        "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation": "GPL-2.0",
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Use the GNU Lesser General Public License instead.": "GPL-3.0",
        "Copyright 2020 Somebody. All rights reserved.": "proprietary", "A licence to kill": None, "": None,
        "licensed under GPLv3": "GPL-3.0", "licensed under the LGPLv2.1": "LGPL-2.1", "licensed under GPLv4": None,
        "GNU LIBRARY GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n It goes with version 2 of the ordinary GPL.": "LGPL-2.0",
        "MOZILLA PUBLIC LICENSE\n Version 1.1\n ---\n Copyright Somebody. All Rights Reserved.": "MPL-1.1",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\n"
        "THE SOFTWARE IS PROVIDED \"AS IS\"": "0BSD"}
    assert {text: matcher.best(text)[1] for text in cases} == cases


def test_short_names_are_taken_exactly():
    # In German files "mit" is a common word and weighs next to nothing.
    matcher = licenses.Matcher({"mit": 990, "isc": 990}, 1000, license_texts.LICENSES, 0.8)
    line = "/* SPDX-License-Identifier: %s */ int x;"
    for name in license_texts.LICENSES:
        if name != "proprietary":
            assert matcher.best(line % name)[1] == name
    cases = {"GPL-2.0-only": "GPL-2.0", "LGPL-2.1-or-later": "LGPL-2.1", "Apache-2.0 WITH LLVM-exception": "Apache-2.0",
             "MPL-3.0": None, "Beerware": None, "GPL-4.0": None, "": None}
    assert {name: matcher.best(line % name)[1] for name in cases} == cases
