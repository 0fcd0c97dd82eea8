"""Chat records of many layouts as one canonical training format.

A record's layout is known by its fingerprint: a hash of the nested field paths of its JSON object. The
fingerprint selects a declarative mapping to turns (role and text). Turns are written between control
strings; what looks like one inside a text is escaped, and can be restored exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


@dataclass(frozen=True)
class Turn:
    """Where a turn's text is, and its role: a fixed one or a path. `each` is a list whose elements are such turns."""

    text: str
    role: str = ""
    role_at: str = ""
    each: str = ""


@dataclass(frozen=True)
class Layout:
    """A record layout: the exact set of its field paths (`[]` for list elements) and its turns in order."""

    name: str
    fields: tuple[str, ...]
    turns: tuple[Turn, ...]


LAYOUTS = (
    Layout("message", ("role", "content"), (Turn("content", role_at="role"),)),
    Layout("messages", ("messages", "messages[].role", "messages[].content"), (Turn("content", role_at="role", each="messages"),)),
    Layout("speaker", ("from", "value"), (Turn("value", role_at="from"),)),
    Layout("speakers", ("conversations", "conversations[].from", "conversations[].value"), (Turn("value", role_at="from", each="conversations"),)),
    Layout("author", ("message", "message.author", "message.author.role", "message.content"), (Turn("message.content", role_at="message.author.role"),)),
    Layout("prompt", ("prompt",), (Turn("prompt", role="user"),)),
    Layout("completion", ("completion",), (Turn("completion", role="assistant"),)),
    Layout("prompt and completion", ("prompt", "completion"), (Turn("prompt", role="user"), Turn("completion", role="assistant"))),
    Layout("instruction", ("instruction", "output"), (Turn("instruction", role="user"), Turn("output", role="assistant"))),
    Layout("instruction with input", ("instruction", "input", "output"),
           (Turn("instruction", role="system"), Turn("input", role="user"), Turn("output", role="assistant"))),
)
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all fields of a JSON value; elements of a list share one path."""
    if isinstance(value, dict):
        here = {f"{at}.{k}" if at else k: v for k, v in value.items()}
        return set(here).union(*(field_paths(v, k) for k, v in here.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return set()


def fingerprint(paths: Iterator[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode("utf-8", "surrogatepass")).hexdigest()[:16]


def _at(value: object, path: str) -> object:
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def record_turns(record: object, layout: Layout) -> list[tuple[str, str]]:
    """Role and text of each turn of a record; null counts as empty."""
    found = []
    for turn in layout.turns:
        for part in (_at(record, turn.each) or []) if turn.each else [record]:
            role = turn.role or _text(_at(part, turn.role_at))
            found.append((ROLE_NAMES.get(role, role), _text(_at(part, turn.text))))
    return found


def escape(text: str) -> str:
    """Separates `<` from `|` by a backslash more than the text has there, so no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def restore(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and the start and length in it (code points) of what the loss is computed on: assistant texts."""
    head = "<|im_start|>" + escape(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n"
    body = escape(text)
    return head + body + "<|im_end|>\n", len(head), len(body) if role == "assistant" else 0


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    head, body = formatted.removeprefix("<|im_start|>").removesuffix("<|im_end|>\n").split("\n", 1)
    return restore(re.sub(r"\\(.)", lambda x: "\n" if x[1] == "n" else x[1], head)), restore(body)


_PLACE = "at long, step int"


def format_records(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per turn of `records` (conv_id, at: order in the conversation, record: JSON text).

    Returns conv_id, at, step (order inside the record), layout, formatted, loss_start and loss_length.
    Other columns are ignored. A record that is null, not JSON or of an unknown layout gives one row with
    a null layout and no formatted text, so nothing is lost unnoticed. Repeated records are kept.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {fingerprint(x.fields): x for x in layouts}
        for batch in batches:
            rows, source = [], []
            for i, raw in enumerate(batch.column("record").to_pylist()):
                try:
                    record = json.loads(raw or "")
                except ValueError:
                    record = None
                layout = known.get(fingerprint(field_paths(record)))
                turns = record_turns(record, layout) if layout else []
                rows += [(step, layout.name, *write_turn(*turn)) for step, turn in enumerate(turns)] or [(0, layout and layout.name, None, None, None)]
                source += [i] * (len(rows) - len(source))
            taken = batch.select(["conv_id", "at"]).take(pa.array(source, pa.int32()))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(taken.columns + [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
                                             ["conv_id", "at", "step", "layout", "formatted", "loss_start", "loss_length"])

    kind = records.schema["conv_id"].dataType.simpleString()
    return records.select("conv_id", F.col("at").cast("long").alias("at"), "record").mapInArrow(
        convert, f"conv_id {kind}, {_PLACE}, layout string, formatted string, loss_start long, loss_length long")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted turns back and sums up each conversation: n_turns, hashes of all turns and of the text under the loss.

    Turns arrive in order and pass one by one through running hashes, so a conversation of any length takes
    no more memory than its longest turn. A null conv_id is a conversation of its own. An empty table gives
    an empty result.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
        current, begun = None, False
        turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

        def summary() -> tuple:
            return current, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]

        for batch in batches:
            schema, done = pa.schema([("conv_id", batch.column("conv_id").type), *sums]), []
            for conversation, text, start, length in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_length"))):
                if not begun or conversation != current:
                    if begun:
                        done.append(summary())
                    current, begun = conversation, True
                    turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                if text is None:
                    continue
                role, said = read_turn(text)
                turns.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                learned = restore(text[start:start + length])
                loss.update(learned.encode("utf-8", "surrogatepass"))
                counts = [counts[0] + 1, counts[1] + len(learned), counts[2] + len(text)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)] if done else [pa.array([], f.type) for f in schema], schema=schema)
        if begun:
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(summary(), schema)], schema=schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step", "formatted")
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "formatted", "loss_start", "loss_length").mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
