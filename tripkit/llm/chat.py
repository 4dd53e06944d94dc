"""Format conversations for training, with the spans that count towards the loss.

The template is a black box that renders a list of turns. Successive prefixes of a conversation are rendered and
each output is compared with the one before: what was added is the new turn's span, and an output that doesn't
start with the previous one shows a template that rewrites history. Where a turn's own text lies inside its span is
found by rendering the turn with two different one-letter texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
Turn = tuple[str, str]
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def escaped(text: str) -> str:
    """``text`` without control strings: a backslash more between each ``<`` and ``|`` that would open one."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between start and end marks, its role on the first line."""
    role = lambda r: escaped(r).replace("%", "%25").replace("\n", "%0A")
    return "".join(f"{START}{role(r)}\n{escaped(t)}{END}\n" for r, t in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` was given."""
    return [(unescaped(r.replace("%0A", "\n").replace("%25", "%")), unescaped(t)) for r, t in TURN.findall(formatted)]


def render_with_spans(template: Callable[[list[Turn]], str], turns: list[Turn],
                      trained: str = "assistant") -> tuple[str, list[tuple[int, int]], list[tuple[int, int]], int | None]:
    """(output, turn spans, loss spans, rewriting turn) of one conversation.

    The loss spans hold the texts of the ``trained`` role, without marks. If adding a turn changes earlier output,
    its index is returned as the rewriting turn and there are no spans, since none would stay true.
    """
    before, spans, loss, rewrites = template([]), [], [], None
    for k, (role, _) in enumerate(turns):
        out = template(turns[:k + 1])
        if rewrites is None and not out.startswith(before):
            rewrites = k
        spans.append((len(before), len(out)))
        if role == trained and rewrites is None:
            a, b = (template([*turns[:k], (role, probe)]) for probe in "ab")
            head = len(os.path.commonprefix((a, b)))
            loss.append((head, len(out) - (len(a) - head - 1)))
        before = out
    return (before, spans, loss, None) if rewrites is None else (before, [], [], rewrites)


def format_conversations(rows: DataFrame, template: Callable[[list[Turn]], str] = marked_turns) -> DataFrame:
    """(conv_id, formatted, turns, loss, rewrites) for every conversation in ``rows`` (conv_id, turn, role, text).

    ``turns`` and ``loss`` are spans in code points, end exclusive; ``rewrites`` is the first turn at which the
    template changed what it had rendered before, else null. Turns are ordered by number, missing numbers first;
    equal numbers are ordered by role, then text, and repeated rows are all kept. A null role or text is empty, each
    row without a conv_id is a conversation of one turn, other columns are ignored, and an empty table gives no rows.
    A conversation is one training example, so it is rendered in one task and has to fit there.
    """
    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        as_rows = lambda spans: [{"start": a, "end": b} for a, b in spans]
        for batch in batches:
            out = []
            for conv, said in zip(batch["conv_id"], batch["said"]):
                text, spans, loss, rewrites = render_with_spans(template, [(s["role"] or "", s["text"] or "") for s in said])
                out.append((conv, text, as_rows(spans), as_rows(loss), rewrites))
            yield pd.DataFrame(out, columns=["conv_id", "formatted", "turns", "loss", "rewrites"]).astype({"conv_id": "Int64", "rewrites": "Int64"})

    told = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", "role", "text").alias("turn"))
    grouped = told.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("said"))
    alone = told.where("conv_id is null").select("conv_id", F.array("turn").alias("said"))
    spans = "array<struct<start: long, end: long>>"
    return grouped.unionByName(alone).mapInPandas(render, f"conv_id long, formatted string, turns {spans}, loss {spans}, rewrites long")


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
    for batch in batches:
        out = []
        for conv, text, loss in zip(batch["conv_id"], batch["formatted"], batch["loss"]):
            turns = read_turns(text)
            trained = "".join(unescaped(text[s["start"]:s["end"]]) for s in loss)
            out.append((conv, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(trained), digest(trained), len(text)))
        yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]).astype({"conv_id": "Int64"})


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of the turns and of the loss text, read from the output of the default template."""
    return formatted.select("conv_id", "formatted", "loss").mapInPandas(
        _read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
