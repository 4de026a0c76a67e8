"""Chat formatting with a grammar round trip.

Template: an assistant turn is a space, its text and `` </s>``; any other turn
is ``[INST] ``, the role, a line end, its text and `` [/INST]``.  Every
rendered turn is parsed again by a deterministic parser and compared with its
source.  Where they differ, because the text holds a control string, the text
is escaped and rendered anew until both are identical.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportsframe.llm.common import text_or_empty, text_slices

OPEN, CLOSE, STOP = "[INST]", "[/INST]", "</s>"
ASSISTANT = "assistant"
# A control string with the backslashes in front of it; one backslash or more makes it plain text.
CONTROL = re.compile(r"(?<!\\)(\\*)(\[INST\]|\[/INST\]|</s>)")

# A role stands on one line, so a line end in it is written as a backslash and an n.
_ROLE_ESCAPE = re.compile(r"\\([\\n])")


class Turn(NamedTuple):
    """A turn read back from rendered text; ``start`` and ``end`` bound its text there."""

    role: str
    text: str
    start: int
    end: int


def escape(text: str) -> str:
    """Put one more backslash before every control string."""
    return CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    """Take one backslash from every control string that has one."""
    return CONTROL.sub(lambda m: m[0][1:] if m[1] else m[0], text)


def frame(role: str, text: str) -> str:
    """The template's marks around a role and a text, both used as they are."""
    return f" {text} {STOP}" if role == ASSISTANT else f"{OPEN} {role}\n{text} {CLOSE}"


def parse(rendered: str) -> list[Turn]:
    """Read the turns of rendered text; raises ValueError where it breaks the grammar."""
    turns, at = [], 0
    while at < len(rendered):
        spoken = rendered.startswith(" ", at)
        if not spoken and not rendered.startswith(f"{OPEN} ", at):
            raise ValueError(f"no turn begins at {at}")
        body = at + (1 if spoken else len(OPEN) + 1)
        mark = next((m for m in CONTROL.finditer(rendered, body) if not m[1]), None)
        if mark is None or mark[2] != (STOP if spoken else CLOSE) or rendered[mark.start() - 1] != " ":
            raise ValueError(f"the turn at {at} does not end")
        start, role = body, ASSISTANT
        if not spoken:
            start = rendered.find("\n", body, mark.start()) + 1
            if not start:
                raise ValueError(f"the turn at {at} has no role")
            role = _ROLE_ESCAPE.sub(lambda m: "\n" if m[1] == "n" else "\\", unescape(rendered[body:start - 1]))
        end = mark.start() - 1
        if end < start:
            raise ValueError(f"the turn at {at} has no text")
        turns.append(Turn(role, unescape(rendered[start:end]), start, end))
        at = mark.end()
    return turns


def render(role: str, text: str) -> str:
    """The turn in the template, escaped only if reading it back needs that."""
    for name, body in ((role, text), (role, escape(text)), (_plain_role(role), escape(text))):
        out = frame(name, body)
        try:
            if [t[:2] for t in parse(out)] == [(role, text)]:
                return out
        except ValueError:
            continue
    raise ValueError(f"no escape makes role {role!r} readable")


def _plain_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def format_turns(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Each turn rendered: ``conv_id``, ``turn``, ``role``, ``rendered``.

    A conversation's training text is its turns' ``rendered`` in order of turn.
    Null roles and texts count as empty; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches):
            out = [render(r, t) for r, t in zip(b.column(2).to_pylist(), b.column(3).to_pylist())]
            yield pa.record_batch([*b.columns[:3], pa.array(out, pa.string())],
                                  names=["conv_id", "turn", "role", "rendered"])

    rows = conversations.select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        text_or_empty(role_col).alias("role"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(run, "conv_id long, turn long, role string, rendered string")


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of the rendered text finds per conversation.

    ``n_turns`` and ``turns_sha256`` cover roles and texts; ``loss_chars`` and
    ``loss_sha256`` the assistant's texts, which a model is trained on;
    ``formatted_chars`` is the length of the rendered text.  Turns are taken in
    order of turn, role and text, null turns first.  They are read one after
    the other, so a very long conversation needs no more memory than a short one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        open_row: list | None = None

        def closed(rows: list[list]) -> pa.RecordBatch:
            cols = zip(*[[r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]] for r in rows])
            return pa.record_batch([pa.array(c, t) for c, t in zip(cols, types)], names=names)

        for b in text_slices(batches, "rendered"):
            done = []
            for conv, rendered in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if open_row is None or open_row[0] != conv:
                    done += [open_row] if open_row else []
                    open_row = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for t in parse(rendered):
                    open_row[1] += 1
                    open_row[2].update(f"{t.role}\n{t.text}\n".encode())
                    if t.role == ASSISTANT:
                        open_row[3] += len(t.text)
                        open_row[4].update(t.text.encode())
                open_row[5] += len(rendered)
            if done:
                yield closed(done)
        if open_row:
            yield closed([open_row])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "rendered")
    return ordered.select("conv_id", "rendered").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")
