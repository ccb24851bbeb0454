"""Conversations as training text, with a loss mask aligned to token offsets.

A whole conversation is rendered and encoded once. The spans of the assistant's texts and the
tokens' offsets are both sorted, so a binary search finds the tokens of each span.

A turn reads ``<turn:role>text</turn>`` and a line end. Within roles and texts, ``\\\\`` stands for a
backslash, and ``\\l`` and ``\\g`` for the angle brackets of anything that looks like a mark, so no text can open or close a turn.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

CONTROL = re.compile(r"\\|<(?=/?turn)")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
MEANING = {"\\": "\\", "l": "<", "g": ">"}
TURN = re.compile(r"<turn:([^>]*)>(.*?)</turn>\n", re.DOTALL)
HELD = 100
SPANS = "array<struct<start:int,end:int>>"
SCHEMA = f"text string, token_ids array<int>, loss_mask array<boolean>, loss_spans {SPANS}"


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else "\\l", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: MEANING[m[1]], text)


def render(turns: Iterable[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the assistant's texts in it."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = f"<turn:{escape(role or '').replace('>', chr(92) + 'g')}>", escape(text or "")
        if role == "assistant" and body:
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, "</turn>\n"]
        length += len(head) + len(body) + len(parts[-1])
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as they were before; nulls come back empty."""
    return [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(text)]


def masked(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> tuple[list[bool], list[tuple[int, int]]]:
    """Which tokens overlap a span, and the parts of the spans that tokens cover.

    Both lists are sorted. Tokens that share a character, as the bytes of one letter do, cover it once.
    """
    mask, covered = [False] * len(offsets), []
    starts, ends = [s for s, _ in offsets], [e for _, e in offsets]
    for start, end in spans:
        first = bisect_right(ends, start)
        last = bisect_left(starts, end)
        mask[first:last] = [True] * (last - first)
        at = start
        for s, e in offsets[first:last]:
            s, e = max(s, at), min(e, end)
            if s < e:
                if covered and covered[-1][1] == s and s > start:
                    covered[-1] = (covered[-1][0], e)
                else:
                    covered.append((s, e))
                at = e
    return mask, covered


def tokenizer_source(path: str) -> str:
    """The definition in a byte-level tokenizer file, which then travels to the executors with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _tokenizer(source: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(source)
    tokenizer.encode_special_tokens = True  # control tokens spelled out in a text stay text
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # white space belongs to its token
    return tokenizer


def format_conversations(conversations: DataFrame, tokenizer: str, key: str = "conv_id") -> DataFrame:
    """One row per conversation: ``key, text, token_ids, loss_mask, loss_spans``.

    ``conversations`` has ``turn, role, text`` for each turn; ``tokenizer`` is the definition of a byte-level tokenizer. Turns
    are ordered by number, those of equal or no number by role and text, without a number first. Repeated turns are kept. Null
    texts and roles count as empty; rows without a key are one conversation.
    """
    turns = conversations.select(F.col(key), F.struct("turn", "role", "text").alias("turn")).groupBy(key).agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _tokenizer(tokenizer)
        for batch in batches:
            # Token lists are large next to their texts, so few conversations are held at a time.
            for start in range(0, len(batch), HELD):
                rows = []
                for name, turns_ in batch.iloc[start:start + HELD].itertuples(index=False):
                    text, spans = render((t["role"], t["text"]) for t in turns_)
                    encoded = encoder.encode(text, add_special_tokens=False)
                    mask, covered = masked(encoded.offsets, spans)
                    rows.append((name, text, encoded.ids, mask, [{"start": s, "end": e} for s, e in covered]))
                yield pd.DataFrame(rows, columns=[key, "text", "token_ids", "loss_mask", "loss_spans"])

    kind = conversations.schema[key].dataType.simpleString()
    return turns.mapInPandas(encode, f"`{key}` {kind}, {SCHEMA}")


def loss_text(text: str, spans: Iterable) -> str:
    """What a model is trained to say: the text under the mask, as it was before formatting."""
    return "".join(_joined(text, spans))


def _joined(text: str, spans: Iterable) -> Iterator[str]:
    # Neighbouring spans are joined first, as an escape may lie across two tokens.
    start = end = 0
    for span in spans:
        if span["start"] != end:
            yield unescape(text[start:end])
            start = span["start"]
        end = span["end"]
    yield unescape(text[start:end])
