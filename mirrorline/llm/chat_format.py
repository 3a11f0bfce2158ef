"""Turn conversations of several layouts into one chat text with a mask of what to learn.

Each record's layout is recognised by a fingerprint: the hash of the field paths
that the record fills.  The fingerprint selects a declarative mapping to canonical turns,
so a table may hold prompt, instruction, message and turn records side by side.

A turn is written as ``<|im_start|>role``, a line break, its text and ``<|im_end|>``
with a line break.  Inside roles and texts a backslash after ``<`` keeps ``<|`` from
occurring, so only the template's own marks read as marks, and one backslash less gives the original back.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorline.llm.storage import quoted

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """How records that fill exactly ``paths`` become turns.

    ``turns`` pairs a role with a field, for one record of several texts.  ``messages`` names an
    array field and its role and text members.  ``turn`` names position, role and text fields, for one turn in each record.
    """

    paths: frozenset[str]
    turns: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None
    turn: tuple[str, str, str] | None = None


def _texts(*turns: tuple[str, str]) -> Layout:
    return Layout(frozenset(field for _, field in turns), turns=turns)


def _messages(array: str, role: str, text: str) -> Layout:
    return Layout(frozenset({f"{array}[].{role}", f"{array}[].{text}"}), messages=(array, role, text))


LAYOUTS = (
    Layout(frozenset({"turn", "role", "text"}), turn=("turn", "role", "text")),
    _messages("messages", "role", "content"),
    _messages("conversations", "from", "value"),
    _texts(("user", "prompt"), ("assistant", "response")),
    _texts(("user", "prompt"), ("assistant", "completion")),
    _texts(("user", "instruction"), ("assistant", "output")),
    _texts(("user", "instruction"), ("user", "input"), ("assistant", "output")),
    _texts(("system", "system"), ("user", "prompt"), ("assistant", "response")),
)
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def field_paths(schema: T.StructType) -> dict[str, Column]:
    """Every leaf path of a schema down to members of arrays, with whether a record fills its field."""
    found: dict[str, Column] = {}
    for field in schema.fields:
        column, kind = F.col(quoted(field.name)), field.dataType
        if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            found |= {f"{field.name}[].{member.name}": column.isNotNull() for member in kind.elementType.fields}
        elif isinstance(kind, T.StructType):
            found |= {f"{field.name}.{member.name}": column.getField(member.name).isNotNull() for member in kind.fields}
        else:
            found[field.name] = column.isNotNull()
    return found


def fingerprint(paths: Mapping[str, Column]) -> Column:
    """Hash of the filled paths, in alphabetical order."""
    filled = F.array(*[F.when(is_filled, F.lit(path)) for path, is_filled in sorted(paths.items())])
    return F.xxhash64(F.array_join(F.array_compact(filled), "\n"))


def _with_turn_fields(paths: Mapping[str, Column], layouts: Iterable[Layout]) -> dict[str, Column]:
    """Count all fields of a turn as filled, since a null role or text says nothing there.

    A record is a turn if it has a position, or if it fills no field of another layout.
    """
    filled = dict(paths)
    for layout in layouts:
        if layout.turn:
            others = [is_filled for path, is_filled in paths.items() if path not in layout.paths]
            is_turn = paths[layout.turn[0]] | ~reduce(Column.__or__, others, F.lit(False))
            filled |= {path: paths[path] | is_turn for path in layout.paths}
    return filled


def _turns(layout: Layout) -> Column:
    make = lambda position, role, text: F.struct(
        position.cast("long").alias("position"), role.cast("string").alias("role"), text.cast("string").alias("text")
    )
    if layout.turn:
        return F.array(make(*(F.col(quoted(field)) for field in layout.turn)))
    if layout.messages:
        array, role, text = layout.messages
        return F.transform(F.col(quoted(array)), lambda m, k: make(k, m.getField(role), m.getField(text)))
    return F.array(*[make(F.lit(k), F.lit(role), F.col(quoted(field))) for k, (role, field) in enumerate(layout.turns)])


def canonical_turns(records: DataFrame, id_column: str, layouts: Iterable[Layout] = LAYOUTS) -> DataFrame:
    """``(conversation_id, position, role, text)`` for each turn of all records.

    Only fields that some layout names count towards a record's fingerprint, so further columns
    don't matter.  Null roles and texts are empty.  A record that fills the
    fields of no layout makes the job fail, so none is lost.
    """
    paths = field_paths(records.schema)
    usable = [x for x in layouts if x.paths <= paths.keys()]
    names = F.lit(None)
    for name, meant in ROLE_NAMES.items():
        names = F.when(F.lower(F.col("role")) == name, meant).otherwise(names)
    role = F.coalesce(names, F.col("role"), F.lit("")).alias("role")
    text = F.coalesce("text", F.lit("")).alias("text")
    named = {p: c for p, c in paths.items() if any(p in x.paths for x in usable)}
    found = fingerprint(_with_turn_fields(named, usable)) if named else F.lit(0)
    turns = F.raise_error(F.concat(F.lit("no layout for record "), F.coalesce(F.col(quoted(id_column)).cast("string"), F.lit("null"))))
    for layout in usable:
        known = F.xxhash64(F.lit("\n".join(sorted(layout.paths))))
        turns = F.when(found == known, _turns(layout)).otherwise(turns)
    rows = records.select(F.col(quoted(id_column)).alias("conversation_id"), F.explode(turns).alias("turn"))
    rows = rows.select("conversation_id", "turn.position", "turn.role", "turn.text")
    return rows.select("conversation_id", "position", role, text)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conversation_id, formatted, loss_spans)`` for each conversation.

    ``loss_spans`` are (start, length) in code points of the assistant's texts, which a
    model learns to write.  Turns come by position; those that share one by role, then text.
    A conversation is one text, so it has to fit into a task; nothing else is gathered.
    """
    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    pieces = turns.select("conversation_id", "position", "role", "text", head.alias("head"), escape(F.col("text")).alias("body"))
    length = F.length("head") + F.length("body") + len(END) + 1
    order = Window.partitionBy("conversation_id").orderBy("position", "role", "text")
    placed = pieces.withColumn("number", F.row_number().over(order)).withColumn(
        "end", F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    start = (F.col("end") - len(END) - 1 - F.length("body")).alias("start")
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct(start, F.length("body").cast("long").alias("length")))
    piece = F.concat("head", "body", F.lit(END + "\n"))
    gathered = placed.groupBy("conversation_id").agg(
        F.array_sort(F.collect_list(F.struct("number", piece.alias("piece")))).getField("piece").alias("pieces"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"),
    )
    return gathered.select("conversation_id", F.array_join("pieces", "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(
        F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))),
        lambda p: F.struct(
            _unescape_role(F.substring_index(p, "\n", 1)).alias("role"),
            unescape(p.substr(F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(END) - 1)).alias("text"),
        ),
    )


def read_learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back from the formatted texts, and return sizes and digests of what was read."""
    formatted = format_conversations(canonical_turns(conversations, "conv_id"))
    read = formatted.select(
        F.col("conversation_id").alias("conv_id"),
        read_turns(F.col("formatted")).alias("turns"),
        read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
