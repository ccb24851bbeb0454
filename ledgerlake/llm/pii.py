"""Personal data: fixed patterns, and identifiers that their contexts give away.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone numbers. These
are the seeds of a bootstrap for numbers in other spellings:

1. Every word close to a seed, such as ``phone`` in "my phone number is", is a pattern, and the identifier an instance.
   It may stand on either side. Unrecognised numbers are instances too.
2. Patterns and instances form a graph. A pattern's score is the summed score of its instances over all uses
   of its word in the corpus, so a common word scores near zero. An unrecognised instance gets the best score among its patterns.
   A few rounds spread the scores.
3. Unrecognised numbers near patterns of high confidence are findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can't begin within a run of digits: the run's start would have matched as well.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Numbers of at least seven digits in any spelling.
NUMBER = re.compile(r"(?<![0-9A-Za-z])[(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])")
# Words of contexts, and how many characters from a number they reach.
WORD = re.compile(r"[^\W\d_]+")
CONTEXT = 40
DIGITS_OF = {"card": (13, 19), "phone": (7, 15)}

FOUND = "array<struct<kind:int,start:long,end:long>>"
CUED = "array<struct<kind:int,start:long,end:long,cues:array<string>,value:string,seed:boolean>>"


@dataclass(frozen=True)
class Bootstrap:
    """``rounds`` of scoring, and the confidence and number of different seeds that a pattern needs."""

    rounds: int = 3
    confidence: float = 0.5
    seeds: int = 5


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from left to right, found from their ``@`` so that long words cost no more than others."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = LOCAL.match(text[free:at][::-1])
        after = DOMAIN.match(text, at + 1)
        if before and after:
            yield at - before.end(), after.end()
        free = after.end() if before and after else at + 1
        at = text.find("@", free)


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all matches of the fixed patterns, kinds in the order of ``KINDS``."""
    found = [(0, s, e) for s, e in emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) < 4 and int(p) <= 255 for p in parts):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def context(text: str, start: int, end: int) -> list[str]:
    """The different words that lie whole within ``CONTEXT`` characters of a number, in lower case."""
    first, last = max(0, start - CONTEXT), min(len(text), end + CONTEXT)
    found = set()
    # One character more on each side shows whether a word goes on there.
    for low, high in ((max(0, first - 1), start), (end, min(len(text), last + 1))):
        found |= {m[0].lower() for m in WORD.finditer(text, low, high) if m.start() >= first and m.end() <= last}
    return sorted(found)


def spans(text: str | None) -> tuple[list[tuple], list[tuple]]:
    """The fixed findings of a text, and all cued instances: findings as seeds, and other numbers."""
    text = text or ""
    fixed = fixed_spans(text)
    cued = [(k, s, e, context(text, s, e), re.sub(r"[^\w@]", "", text[s:e]).lower(), True) for k, s, e in fixed if KINDS[k] in DIGITS_OF]
    ends, taken = 0, sorted((s, e) for _, s, e in fixed)
    for m in NUMBER.finditer(text):
        while ends < len(taken) and taken[ends][1] <= m.start():
            ends += 1
        if ends < len(taken) and taken[ends][0] < m.end():
            continue
        digits = re.sub("[^0-9]", "", m[0])
        cued += [(k, *m.span(), context(text, *m.span()), digits, False) for k, kind in enumerate(KINDS)
                 if kind in DIGITS_OF and DIGITS_OF[kind][0] <= len(digits) <= DIGITS_OF[kind][1]]
    return fixed, cued


def trusted_patterns(cued: DataFrame, words: DataFrame, settings: Bootstrap) -> DataFrame:
    """``kind`` and ``cue`` of the patterns that the bootstrap trusts.

    ``cued`` has rows of ``kind, cue, value, seed``; ``words`` the number of uses ``n`` of each ``cue``. A cue has at least the
    uses that ``cued`` shows, also if ``words`` lacks it.
    """
    # Words near too few seeds can't become patterns.
    likely = cued.where("seed").select("kind", "cue", "value").distinct().groupBy("kind", "cue").count().where(
        F.col("count") >= settings.seeds).select("kind", "cue")
    graph = stored(cued.join(likely, ["kind", "cue"]).groupBy("kind", "cue", "value").agg(F.max("seed").alias("seed"), F.count("*").alias("uses"))
                   .join(words, "cue", "left"), "graph")
    scores = graph.where("seed").select("kind", "value").distinct().withColumn("score", F.lit(1.0))
    for turn in range(settings.rounds):
        patterns = graph.join(scores, ["kind", "value"], "left").groupBy("kind", "cue").agg(
            (F.sum(F.coalesce("score", F.lit(0.0)) * F.col("uses")) / F.greatest(F.max("n"), F.sum("uses"))).alias("trust"),
            F.count_if("seed").alias("seeds")).where(F.col("seeds") >= settings.seeds)
        if turn < settings.rounds - 1:
            scores = graph.join(patterns, ["kind", "cue"]).groupBy("kind", "value").agg(
                F.max(F.when(F.col("seed"), 1.0).otherwise(F.least("trust", F.lit(1.0)))).alias("score"))
            seeds = graph.where("seed").select("kind", "value", F.lit(1.0).alias("score"))
            scores = stored(scores.unionByName(seeds).groupBy("kind", "value").agg(F.max("score").alias("score")), "scores")
    return patterns.where(F.col("trust") >= settings.confidence).select("kind", "cue")


def word_uses(texts: DataFrame, text: str) -> DataFrame:
    """How often each word, a ``cue``, is used: ``n``."""
    words = F.regexp_extract_all(F.col(text), F.lit(r"\p{L}+"), F.lit(0))
    return texts.select(F.explode(words).alias("word")).groupBy("word").count().groupBy(F.lower("word").alias("cue")).agg(F.sum("count").alias("n"))


def find(docs: DataFrame, settings: Bootstrap = Bootstrap(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fixed`` and ``found`` for every row.

    Both are arrays of ``(kind, start, end)`` in code points, sorted, where ``kind`` is a place in ``KINDS``; ``found`` adds what the
    bootstrap discovered to ``fixed``. Null and empty texts have none; repeated rows are searched each for itself.
    """
    @F.pandas_udf(f"fixed {FOUND}, cued {CUED}")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ("kind", "start", "end", "cues", "value", "seed")
        for batch in batches:
            rows = [spans(t) for t in batch]
            yield pd.DataFrame({"fixed": [[dict(zip(names, x)) for x in a] for a, _ in rows],
                                "cued": [[dict(zip(names, x)) for x in b] for _, b in rows]})

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("_key"), search(F.col(text)).alias("x"))
    searched = stored(rows.select("row", "_key", "x.*"), "spans")
    cued = searched.select("row", F.inline("cued")).withColumn("cue", F.explode("cues")).drop("cues")
    trusted = trusted_patterns(cued, word_uses(docs, text), settings)
    more = cued.where("not seed").join(trusted, ["kind", "cue"]).groupBy("row", "start", "end").agg(F.min("kind").alias("kind")).groupBy(
        "row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    none = F.array().cast(FOUND)
    return searched.join(more, "row", "left").select(
        F.col("_key").alias(key), F.sort_array("fixed").alias("fixed"),
        F.sort_array(F.concat("fixed", F.coalesce("more", none))).alias("found"))


def listed(found: Column) -> Column:
    """``kind:start:end`` of every finding, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(found, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])))


def mask(text: Column, found: Column) -> Column:
    """``text`` with every finding replaced by its kind, as in ``<email>``; of overlapping findings the first is replaced."""
    @F.pandas_udf("string")
    def replace(texts: pd.Series, spans_: pd.Series) -> pd.Series:
        def one(value: str | None, places) -> str | None:
            parts, end = [], 0
            for s, e, k in sorted((p["start"], p["end"], p["kind"]) for p in (places if places is not None else [])):
                if s >= end:
                    parts += [value[end:s], f"<{KINDS[k]}>"]
                    end = e
            return value if value is None else "".join(parts) + value[end:]

        return pd.Series([one(t, p) for t, p in zip(texts, spans_)], dtype=object)

    return replace(text, found)


def redact(docs: DataFrame, settings: Bootstrap = Bootstrap(), text: str = "text") -> DataFrame:
    """All rows and columns, with the personal data in ``text`` masked.

    Findings are matched to rows by a digest of the text, so keys may be missing or repeated. Null texts stay null.
    """
    marked = docs.withColumn("_digest", F.md5(text))
    found = find(marked, settings, key="_digest", text=text).where(F.size("found") > 0).dropDuplicates(["_digest"])
    joined = marked.join(found.select("_digest", F.col("found").alias("_found")), "_digest", "left")
    masked = F.when(F.col("_found").isNull(), F.col(text)).otherwise(mask(F.col(text), F.col("_found")))
    return joined.select(*[masked.alias(c) if c == text else F.col(c) for c in docs.columns])
