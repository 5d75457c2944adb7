"""Chat transcripts as training text with a loss mask, from a declarative template.

A finite-state machine walks the turns of each conversation.  It emits the text
segments that the template calls for, each with a flag that says whether the
model is trained on it, and notes the first turn that breaks the allowed order.
Such conversations are formatted like the others, so a caller can drop or keep them.

Control strings inside texts and role names are escaped, so a formatted
conversation reads back as exactly the turns that went in.  Null roles and null
texts are empty.  Turns that share a number are ordered by role and text.  A
conversation streams through its task turn by turn and is never held whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmodel.session import ship_package


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which roles are trained on, and which role may follow which.

    A turn is ``open`` + role name + ``colon`` + text + ``close``.  No control
    string may hold a backslash or end with its own beginning.
    """

    open: str = "### "
    colon: str = ": "
    close: str = " </turn>\n"
    names: Mapping[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"})
    trained: frozenset[str] = frozenset({"assistant"})
    # The state is the last role; "" is the start.
    follows: Mapping[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"}),
    })


# Marks a role name that the template does not list.
_OTHER = "="


def _escaper(*controls: str):
    found = re.compile(r"\\|(?=" + "|".join(map(re.escape, controls)) + ")")
    return lambda text: found.sub(lambda m: "\\" + m.group(), text)


def _until(text: str, start: int, control: str) -> tuple[str, int]:
    """The unescaped text from ``start`` to the next unescaped control string, and where that string ends."""
    stop = re.compile(r"\\.|" + re.escape(control), re.DOTALL)
    for m in stop.finditer(text, start):
        if m.group()[0] != "\\":
            return re.sub(r"\\(.)", r"\1", text[start : m.start()], flags=re.DOTALL), m.end()
    raise ValueError("a formatted turn has no end")


def _streamed(df: DataFrame, *order: str) -> DataFrame:
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """The segments of every conversation: ``conv_id``, ``segment`` (from 0), ``text``, ``loss``, ``in_order``.

    ``in_order`` turns false with the first turn whose role may not follow the last one.
    Segments stand in order within a conversation's partition.  Turns without a
    ``conv_id`` belong to no conversation and are left out.
    """
    template = template or ChatTemplate()
    ship_package(turns.sparkSession)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_text = _escaper(template.open, template.close)
        of_role = _escaper(template.colon, template.open, template.close)
        conv, state, number, in_order = object(), "", 0, True
        for batch in batches:
            rows = []
            for key, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                if key != conv:
                    conv, state, number, in_order = key, "", 0, True
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                name = template.names.get(role) or _OTHER + of_role(role)
                for part, loss in (
                    (template.open + name + template.colon, False), (of_text(text), role in template.trained), (template.close, False),
                ):
                    rows.append((key, number, part, loss, in_order))
                    number += 1
            yield pd.DataFrame(rows, columns=["conv_id", "segment", "text", "loss", "in_order"])

    clean = turns.select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"],
        *[F.coalesce(turns[c], F.lit("")).alias(c) for c in ("role", "text")],
    ).filter("conv_id is not null")
    ordered = _streamed(clean, "turn", "role", "text")
    return ordered.mapInPandas(emit, "conv_id long, segment long, text string, loss boolean, in_order boolean")


def read_turns(formatted: str, template: ChatTemplate | None = None) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation or of a run of whole turns."""
    template = template or ChatTemplate()
    roles = {name: role for role, name in template.names.items()}
    turns, at = [], 0
    while at < len(formatted):
        if not formatted.startswith(template.open, at):
            raise ValueError("a formatted turn does not start with the opening string")
        name, at = _until(formatted, at + len(template.open), template.colon)
        text, at = _until(formatted, at, template.close)
        turns.append((name[len(_OTHER):] if name.startswith(_OTHER) else roles[name], text))
    return turns


def conversation_digests(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Read formatted conversations back and digest their turns and their trained text.

    Works from the formatted segments alone.  Returns ``conv_id``, ``n_turns``,
    ``turns_sha256`` (role, line feed, text, line feed per turn), ``loss_chars``,
    ``loss_sha256`` (the unescaped text under the loss mask), ``formatted_chars``
    and ``in_order``.
    """
    template = template or ChatTemplate()
    ship_package(segments.sparkSession)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
        conv, n, turns, chars, trained, length, in_order, parts = None, 0, None, 0, None, 0, True, []
        for batch in batches:
            done = []
            for key, part, loss, valid in zip(batch["conv_id"], batch["text"], batch["loss"], batch["in_order"], strict=True):
                if key != conv:
                    if conv is not None:
                        done.append((conv, n, turns.hexdigest(), chars, trained.hexdigest(), length, in_order))
                    conv, n, chars, length, parts = key, 0, 0, 0, []
                    turns, trained = hashlib.sha256(), hashlib.sha256()
                in_order = valid
                length += len(part)
                parts.append(part)
                if loss:
                    text = _until(part + template.close, 0, template.close)[0]
                    chars += len(text)
                    trained.update(text.encode())
                if part == template.close:
                    for role, text in read_turns("".join(parts), template):
                        turns.update(f"{role}\n{text}\n".encode())
                        n += 1
                    parts = []
            yield pd.DataFrame(done, columns=names)
        if conv is not None:
            yield pd.DataFrame([(conv, n, turns.hexdigest(), chars, trained.hexdigest(), length, in_order)], columns=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    return segments.mapInPandas(digest, schema)
