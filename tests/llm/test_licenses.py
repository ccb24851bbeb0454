import random
import re

from ledgerlake.llm import licenses
from ledgerlake.llm.licenses import NOTICES, PHRASES

TEXTS = [None, "", "...", "MIT License", "mit license mit license, MIT-License", "gnu general public GNU General Public License",
         "This is CC BY-NC 4.0; cc, by", "Licensed under the very Apache License, Version 2.0", "apache licenses",
         "été mit license été", "mit", "x " * 30_000 + "apache license"]


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = sorted((i, t.label) for t in PHRASES for i in range(len(words)) if words[i:i + len(t.text.split())] == t.text.split())
    return len(words), places


def scanned(spark, texts, **settings):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in licenses.scan(rows, **settings).collect()}


def test_phrases_match_plain_loops(spark):
    rng = random.Random(5)
    some = ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "License\n", "x"]
    texts = TEXTS + [" ".join(rng.choice(some) for _ in range(rng.randrange(80))) for _ in range(60)]
    got = scanned(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert (got[i].n_words, sorted((f.start, f.label) for f in got[i].findings if f.phrase)) == brute(text)


def test_notices_may_differ_by_a_word(spark):
    notice = next(t.text for t in NOTICES if t.label == "bsd")
    words = notice.split()
    near = " ".join(words[:8] + ["duly"] + words[8:])
    got = scanned(spark, ["intro " + notice, near, " ".join(words[:9]), " ".join(reversed(words))])
    assert [[(f.label, f.start) for f in got[i].findings] for i in range(4)] == [[("bsd", 1)], [("bsd", 0)], [], []]
    assert got[0].findings[0].score == 1.0 and 0.8 <= got[1].findings[0].score < 1


def test_short_notices_may_differ_by_a_word_but_not_in_their_license(spark):
    texts = {
        "Licensed under a CC BY-NC 4.0 license": ["cc-by-nc-4.0"],
        "Licensed under Apache License, Version 2.0": ["apache-2.0"],
        "licensed under the Apache License 2.0": ["apache-2.0"],
        "Licensed under the CC BY 4.0": ["cc-by-4.0"],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-4.0", "cc-by-sa-4.0"],
        "Licensed under CC BY-ND 4.0": [],
        "released under the permissive MIT License": ["mit"],
        "released under the ISC License": [],
        "licensed under the GNU General Public License, version 3": ["gpl-3.0"],
        "licensed under GNU General Public License, version 3": ["gpl-3.0"],
        "licensed under the GNU General Public License, version 2": [],
        "licensed under the GNU Lesser General Public License, version 3": [],
        "under the terms of the public": [],
    }
    got = scanned(spark, list(texts))
    assert {t: sorted(f.label for f in got[i].findings if not f.phrase) for i, t in enumerate(texts)} == texts


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "mit license", 0), (1, "mit license", 0), (None, "cc by", 1)], "doc_id long, text string, row int")
    assert [len(r.findings) for r in licenses.scan(rows).collect()] == [1, 1, 1]
    assert licenses.scan(rows.limit(0)).count() == 0
