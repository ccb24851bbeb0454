"""All names, numbers and addresses here are made up for the tests."""

import random
import re

from ledgerlake.llm import jobs, pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            check = sum(sum(divmod(d * 2, 10)) if i % 2 else d for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 13 <= len(digits) <= 19 and check % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((k, *m.span()))
    return found


def test_fixed_patterns_match_plain_regular_expressions():
    rng = random.Random(11)
    parts = ["a@b.c", "@", ".", "x", " ", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (743) 555-3824", "-", "7", "00", "_@x-y.org", "é", "\n", "+", "255"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert sorted(pii.fixed_spans(text)) == sorted(plain_spans(text)), text


def test_very_long_words_take_no_longer_than_others():
    assert pii.fixed_spans("a" * 2_000_000 + " " + "7" * 2_000_000 + "@" * 1000) == []
    assert pii.fixed_spans("0" * 5000 + "1.2.3.4") == [(1, 0, 5007)]


def _texts():
    rng = random.Random(2)
    seeds = [f"Call me, phone: +1 (743) 555-{i:04d} or write." for i in range(30)]
    unseen = [f"Or phone: 0743 555 {rng.randrange(10**4):04d} today." for _ in range(5)]
    plain = [f"The price of the item was 1{rng.randrange(10**7):07d} then." for _ in range(5)] + ["The word was said. " * 20] * 5
    return seeds, unseen, plain


def test_contexts_of_known_numbers_reveal_others(spark):
    seeds, unseen, plain = _texts()
    rows = spark.createDataFrame(list(enumerate(seeds + unseen + plain)), "doc_id long, text string")
    got = {r.doc_id: r for r in pii.find(rows).collect()}
    for i, text in enumerate(seeds + unseen + plain):
        words = {text[f.start:f.end] for f in got[i].found}
        assert len(got[i].fixed) == (i < 30)
        assert len(words) == (i < 35), text
    assert all(got[i].found[0].kind == 3 for i in range(35))


def test_contexts_written_against_numbers_reveal_others(spark):
    seeds = [f"Call me, tel:+1 (743) 555-{i:04d} or write." for i in range(30)]
    unseen = ["Or tel:0743 555 1234 today.", "Or Tel:(0743) 555 1235 today."]
    plain = [f"It is item:{i}, no item:1234567{i} here." for i in range(5)]
    rows = spark.createDataFrame(list(enumerate(seeds + unseen + plain)), "doc_id long, text string")
    got = {r.doc_id: r.found for r in pii.find(rows).collect()}
    assert [len(got[i]) for i in range(37)] == [1] * 32 + [0] * 5
    assert [t[f.start:f.end] for i, t in enumerate(unseen, 30) for f in got[i]] == ["0743 555 1234", "(0743) 555 1235"]


def test_words_further_off_and_behind_numbers_reveal_them(spark):
    seeds = [f"{i} {word} phone: +1 (743) 555-{i:04d}" for i, word in enumerate("north south east west upper lower".split() * 5)]
    unseen = ["phone 0743 555 1234", "my phone number is 0743 555 1235", "0743 555 1236 is my phone number"]
    plain = ["parcel 0743 555 1237 was sent", "0743 555 1238", "The phone rang. " + "It was late then. " * 3 + "0743 555 1239"]
    rows = spark.createDataFrame(list(enumerate(seeds + unseen + plain)), "doc_id long, text string")
    got = {r.doc_id: len(r.found) for r in pii.find(rows).collect()}
    assert [got[i] for i in range(36)] == [1] * 33 + [0] * 3


def test_contexts_hold_whole_words_only():
    text = "x" * 50 + " Tel:_No 0743 555 1234, or " + "y" * 50
    start = text.index("0743")
    assert pii.context(text, start, start + 13) == ["no", "or", "tel"]
    assert pii.context("0743", 0, 4) == []


def test_uses_of_words_ignore_case(spark):
    rows = spark.createDataFrame([("tel: Tel:0743 (tel:+44 a1b2 \u00c9t\u00e9",), (None,)], "text string")
    assert {r.cue: r.n for r in pii.word_uses(rows, "text").collect()} == {"tel": 3, "a": 1, "b": 1, "\u00e9t\u00e9": 1}


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, "mail a@b.org or c@d.org.", 5), (1, "mail a@b.org or c@d.org.", 6), (None, None, 7), (2, "", 8), (3, "é 10.0.0.1", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    got = sorted(map(tuple, pii.redact(docs).collect()), key=lambda r: r[2])
    want = "mail <email> or <email>."
    assert got == [(1, want, 5), (1, want, 6), (None, None, 7), (2, "", 8), (3, "é <ip>", 9)]
    assert pii.redact(docs.limit(0)).count() == pii.find(docs.limit(0)).count() == 0


def test_findings_are_counted_by_kind(spark, tmp_path):
    texts = ["10.0.0.1 and 10.0.0.2", "4111 1111 1111 1111", "+1 (743) 555-3824, a@b.org, c@d.org, e@f.org", "none", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in jobs.personal_data(spark, str(tmp_path)).collect()}
    assert got == {0: (0, 2, 0, 0), 1: (0, 0, 1, 0), 2: (3, 0, 0, 1), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0)}
