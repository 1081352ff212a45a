"""Chat formatting with schema fingerprints.

Training chats come in many layouts. The set of field paths that a layout knows in a record is hashed, and the hash
selects a declarative mapping that says where the turns are; further fields do not matter. All layouts become the same
list of turns, which a template then marks up reversibly, with the spans that count for the loss.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Layouts: a list of messages (its field, the role and text fields in it), or fields that each hold one turn. A
#: system text may stand beside a list. Where a record has the fields of several layouts, the first one counts.
#: Fields after "may" can be absent. Fields with the same role are joined by an empty line.
LAYOUTS: dict[str, dict[str, Any]] = {
    "messages": {"list": "messages", "role": "role", "text": "content"},
    "conversations": {"list": "conversations", "role": "from", "text": "value"},
    "dialogue": {"list": "turns", "role": "role", "text": "text"},
    "instruction": {"fields": {"instruction": "user", "output": "assistant"}, "may": {"system": "system", "input": "user"}},
    "prompt_response": {"fields": {"prompt": "user", "response": "assistant"}, "may": {"system": "system"}},
    "prompt_completion": {"fields": {"prompt": "user", "completion": "assistant"}, "may": {"system": "system"}},
    "question_answer": {"fields": {"question": "user", "answer": "assistant"}, "may": {"context": "user"}},
}
#: Names of roles in the wild and the role they stand for; other names stay as they are.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
ORDER = ("system", "context", "instruction", "prompt", "question", "input", "output", "response", "completion", "answer")

RESULT = "struct<layout: string, turns: array<struct<role: string, text: string>>, formatted: string, loss: array<struct<start: long, end: long>>>"
RESULT_TYPE = pa.struct(
    [
        ("layout", pa.string()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ("formatted", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)


def paths(value: Any, at: str = "") -> set[str]:
    """Paths of the fields that hold a value, with [] for the members of a list."""
    if isinstance(value, dict):
        return set().union(*(paths(v, f"{at}.{k}") for k, v in value.items()))
    if isinstance(value, list):
        return {f"{at}[]"}.union(*(paths(v, f"{at}[]") for v in value))
    return set() if value is None else {at}


def fingerprint(found: set[str]) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def _mappings() -> dict[str, str]:
    known = {}
    for name, layout in LAYOUTS.items():
        if "list" in layout:
            top, inner = f".{layout['list']}[]", [layout["role"], layout["text"]]
            forms = [{top, *(f"{top}.{f}" for f in some), *system} for n in range(3) for some in combinations(inner, n) for system in ((), (".system",))]
        else:
            extra = layout["may"]
            forms = [{f".{f}" for f in (*layout["fields"], *some)} for n in range(len(extra) + 1) for some in combinations(extra, n)]
        known |= {fingerprint(form): name for form in forms}
    return known


MAPPINGS = _mappings()


def _values(layout: dict[str, Any]) -> tuple[str, ...]:
    """Paths of the fields that a layout reads a text from."""
    if "list" in layout:
        return (".system", *(f".{layout['list']}[].{layout[f]}" for f in ("role", "text")))
    return tuple(f".{f}" for f in (*layout["fields"], *layout["may"]))


@lru_cache(4096)
def layout_of(found: frozenset[str]) -> str | None:
    """The first layout whose mapping is selected by the paths it knows; what lies below a text's path counts too."""
    for name, layout in LAYOUTS.items():
        values = _values(layout)
        # A text may be a list of parts, whose own fields don't matter; a text with fields of its own is another layout.
        whole = {next((v for v in values if p.startswith(f"{v}[]")), p) for p in found}
        own = {p for p in whole if p in values or p.startswith(tuple(f"{v}." for v in values)) or p == f".{layout.get('list')}[]"}
        if MAPPINGS.get(fingerprint(own)) == name:
            return name
    return None


def text_of(value: Any) -> str:
    """A field's text: numbers and truth values as JSON writes them, and the texts of a list of parts one after the other."""
    if isinstance(value, str):
        return value
    if isinstance(value, list):
        return "".join(text_of(part.get("text") if isinstance(part, dict) else part) for part in value)
    return "" if value is None else json.dumps(value, ensure_ascii=False)


def _message(message: Any, place: int, layout: dict[str, Any]) -> tuple[str, str]:
    """Role and text of a list's member; in a list of plain texts, user and assistant take turns."""
    if not isinstance(message, dict):
        return ("user", "assistant")[place % 2], text_of(message)
    role = text_of(message.get(layout["role"]))
    return ROLES.get(role, role), text_of(message.get(layout["text"]))


def canonical(record: dict[str, Any]) -> tuple[str | None, list[tuple[str, str]]]:
    """Layout of a record and its turns as (role, text). An unknown layout gives None and no turns."""
    name = layout_of(frozenset(paths(record)))
    if name is None:
        return None, []
    layout = LAYOUTS[name]
    if "list" in layout:
        system = [("system", text_of(record["system"]))] if record.get("system") is not None else []
        return name, system + [_message(m, i, layout) for i, m in enumerate(record[layout["list"]]) if m is not None]
    roles, turns = layout["fields"] | layout["may"], []
    texts = {field: text_of(record.get(field)) for field in roles}
    for field in sorted((f for f in roles if f in layout["fields"] or texts[f]), key=ORDER.index):
        if turns and turns[-1][0] == roles[field]:
            turns[-1] = (roles[field], f"{turns[-1][1]}\n\n{texts[field]}")
        else:
            turns.append((roles[field], texts[field]))
    return name, turns


def escape(text: str) -> str:
    """Text in which no control string of the template is left; `unescape` gives it back."""
    return text.replace("\\", "\\\\").replace("###", "\\#\\#\\#").replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Formatted conversation and the spans of the assistant's texts in it."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"### {escape(role).replace(':', chr(92) + ':')}: ", escape(text)
        if role == "assistant":
            loss.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}</turn>\n")
        at += len(parts[-1])
    return "".join(parts), loss


def parse(formatted: str) -> list[tuple[str, str]]:
    """Turns of a formatted conversation."""
    heads = [(re.match(r"### ((?:[^\\:]|\\.)*): ", part, re.DOTALL), part) for part in formatted.split("</turn>\n")[:-1]]
    return [(unescape(m[1]), unescape(part[m.end() :])) for m, part in heads]


def format_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Add layout, turns, formatted and loss to `records`, whose JSON text is in `column`.

    Records that are null, not a JSON object or of an unknown layout get a null layout, no turns and an empty text.
    A null role or text counts as empty, and an empty field that can be absent as absent. Parts of a text without words,
    such as images, are left out. Columns with the names of the added ones are replaced.
    """

    @F.arrow_udf(RESULT)
    def work(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            try:
                record = json.loads(text or "null")
            except ValueError:
                record = None
            layout, turns = canonical(record) if isinstance(record, dict) else (None, [])
            formatted, loss = render(turns)
            rows.append({"layout": layout, "turns": [dict(zip(("role", "text"), t)) for t in turns], "formatted": formatted, "loss": [dict(zip(("start", "end"), s)) for s in loss]})
        return pa.array(rows, RESULT_TYPE)

    return records.withColumn("_chat", work(column)).select(*(c for c in records.columns if c not in RESULT_TYPE.names), "_chat.*")


def conversation_records(rows: DataFrame) -> DataFrame:
    """One JSON record of the dialogue layout per conversation, from rows (conv_id, turn, role, text).

    Turns are in order of `turn`, nulls first, and equal ones by role and text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    turns = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(F.to_json(F.struct(turns.alias("turns"))).alias("record"))


def digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what each formatted conversation holds, read back from its text.

    Gives conv_id, n_turns, turns_sha256 (role and text, each followed by a line break), loss_chars and loss_sha256
    (the assistant's texts, one after the other) and formatted_chars.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
        for batch in batches:
            rows = []
            for conv, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
                turns, heard = parse(text), "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
                rows.append((conv, len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(heard), digest(heard), len(text)))
            names = [f.split()[0] for f in schema.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if "sha" in n else pa.int64()) for n, c in zip(names, zip(*rows) if rows else [()] * 6)], names)

    return formatted.select(F.col("conv_id").cast("long"), "formatted", "loss").mapInArrow(work, schema)
