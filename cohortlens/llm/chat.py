"""Format conversations for training, with a loss flag on each piece of text."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

ROW_KINDS = "conv_id {id}, turn long, text string, loss boolean, in_order boolean"


class Template(NamedTuple):
    """How turns are marked, which roles are learned, and which role may follow which.

    ``follows[None]`` holds the roles that may begin. A role without an entry in
    ``opens`` is written after ``other``, as a JSON string and a line break.
    """

    opens: dict[str, str]
    other: str
    close: str
    controls: tuple[str, ...]
    learned: frozenset[str]
    follows: dict[str | None, frozenset[str]]


INSTRUCTIONS = Template(
    opens={"system": "<s>[SYS] ", "user": "<s>[INST] ", "assistant": "<s>[/INST] "},
    other="<s>[ROLE] ",
    close="</s>",
    controls=("<s>", "</s>", "[SYS]", "[INST]", "[/INST]", "[ROLE]"),
    learned=frozenset({"assistant"}),
    follows={
        None: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    },
)


class Escapes:
    r"""Make control strings in a text harmless, and take that back.

    A backslash goes after the first character of each, and one more where some
    stand there already: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` ``<\\/s>``.
    """

    def __init__(self, controls: tuple[str, ...]) -> None:
        forms = [(re.escape(c[0]), re.escape(c[1:])) for c in controls]
        self.found = re.compile("|".join(rf"{first}\\*{rest}" for first, rest in forms))
        self.escaped = re.compile("|".join(rf"{first}\\+{rest}" for first, rest in forms))

    def hide(self, text: str) -> str:
        return self.found.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    def show(self, text: str) -> str:
        return self.escaped.sub(lambda m: m[0][0] + m[0][2:], text)


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Turn rows (conv_id, turn, role, text) into text segments for training.

    Returns conv_id, turn, text, loss and in_order, three rows per turn: mark, text
    and end. ``loss`` is true on what the model is to learn. ``in_order`` is false
    on turns whose role may not follow the one before; they are formatted all the
    same, so that the caller decides. A conversation's segments lie next to each
    other, in order, in one partition, and joined they are its training text. It
    streams through its task, so it may be of any length.

    Null roles and texts count as empty. Turns with equal numbers go by role and
    text, repeated rows are repeated turns, and rows without conv_id make one
    conversation. Other columns are ignored.
    """
    escapes = Escapes(template.controls)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, begun = None, None, False
        for batch in batches:
            out: list[tuple] = []
            for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                role = role or ""
                if not begun or conv != conversation:
                    conversation, state, begun = conv, None, True
                valid = role in template.follows.get(state, ())
                state = role
                mark = template.opens.get(role) or template.other + escapes.hide(json.dumps(role)) + "\n"
                for piece, loss in ((mark, False), (escapes.hide(text or ""), role in template.learned),
                                    (template.close, False)):
                    out.append((conv, turn, piece, loss, valid))
            yield _batch(out, batch.schema.field(0).type)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return ordered.mapInArrow(segments, ROW_KINDS.format(id=turns.schema["conv_id"].dataType.simpleString()))


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = [id_type, pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["conv_id", "turn", "text", "loss", "in_order"])


class _Summary:
    """What is read back of one conversation, a turn at a time."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.n_turns, self.loss_chars, self.chars, self.valid = conv_id, 0, 0, 0, True
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learned.hexdigest(),
                self.chars, self.valid)


def read_back(segments: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Recover the turns from formatted text and return a checksum of each conversation.

    ``segments`` comes straight from ``format_conversations``. Roles and texts are
    parsed from the joined text by its marks alone; ``loss`` only tells what is
    learned.
    """
    escapes = Escapes(template.controls)
    roles = {mark: role for role, mark in template.opens.items()}
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]

    def parse(turn: str) -> tuple[str, str]:
        for mark, role in roles.items():
            if turn.startswith(mark):
                return role, escapes.show(turn[len(mark):-len(template.close)])
        role, _, text = turn[len(template.other):-len(template.close)].partition("\n")
        return json.loads(escapes.show(role)), escapes.show(text)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        current, pending, done = None, "", []
        for batch in batches:
            kinds[0] = batch.schema.field(0).type
            for conv, _, text, loss, in_order in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv:
                    done += [current.row()] if current else []
                    current = _Summary(conv)
                pending += text
                current.chars += len(text)
                current.valid &= in_order
                if loss:
                    shown = escapes.show(text)
                    current.loss_chars += len(shown)
                    current.learned.update(shown.encode())
                if pending.endswith(template.close):
                    role, said = parse(pending)
                    current.turns.update(f"{role}\n{said}\n".encode())
                    current.n_turns, pending = current.n_turns + 1, ""
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)
                done = []
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(current.row(), kinds)], names=names)

    kind = segments.schema["conv_id"].dataType.simpleString()
    return segments.mapInArrow(summaries, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                          "loss_sha256 string, formatted_chars long, valid boolean")
