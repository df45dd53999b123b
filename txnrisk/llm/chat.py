"""Formatting conversations of different layouts for training.

A record is a variant value (parsed JSON or a nested column).  The paths of
its nested fields are hashed, and the hash selects a declared mapping that
turns the record into canonical turns of role and text.  A template then
writes the turns as one string and says which parts the loss covers.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """How to read one layout of records.

    ``turns`` lists (role, field) for records that hold one exchange; a role
    met again adds to the turn before it.  For records with a list of turns,
    ``listed`` names the list, the role field and the text field.  Fields in
    ``optional`` may be missing.
    """

    turns: tuple[tuple[str, str], ...] = ()
    listed: tuple[str, str, str] | None = None
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        """The sorted field paths of each form that the layout takes."""
        if self.listed:
            top, role, text = self.listed
            return [f"{top}<{','.join(sorted((role, text)))}>"]
        fields = {f for _, f in self.turns}
        return [",".join(sorted(fields - {*gone})) for n in range(len(self.optional) + 1)
                for gone in combinations(self.optional, n)]

    def read(self, record: Column) -> Column:
        """The record's turns."""
        if self.listed:
            top, role, text = self.listed
            raw = F.variant_get(record, f"$.{top}", f"array<struct<{role}: string, {text}: string>>")
            return F.transform(raw, lambda t: _turn(t[role], t[text]))
        turns: list[tuple[str, list[Column]]] = []
        for role, field in self.turns:
            value = F.variant_get(record, f"$.{field}", "string")
            if turns and turns[-1][0] == role:
                turns[-1][1].append(value)
            else:
                turns.append((role, [value]))
        rows = [F.when(F.coalesce(*v).isNotNull(), _turn(F.lit(r), F.concat_ws("\n", *v))) for r, v in turns]
        return F.array_compact(F.array(*rows))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


LAYOUTS = (
    Layout(listed=("messages", "role", "content")),
    Layout(listed=("conversations", "from", "value")),
    Layout((("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=("system", "input")),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout((("system", "system"), ("user", "question"), ("assistant", "answer")), optional=("system",)),
)

#: Other names of roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(record: Column) -> Column:
    """The nested field names of a variant, sorted, without their types, as in
    ``messages<content,role>``; null for null."""
    schema = F.schema_of_variant(record)
    bare = F.regexp_replace(schema, "ARRAY<OBJECT<([^<>]*)>>", "<$1>")
    bare = F.regexp_replace(bare, ": (?=<)", "")
    bare = F.regexp_replace(bare, ": [A-Z]+(\\([0-9, ]*\\))?", "")
    return F.regexp_replace(F.regexp_replace(bare, "^OBJECT<(.*)>$", "$1"), ", ", ",")


def to_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Canonical turns of a variant record; null if no layout has its fields."""
    chosen = F.lit(None).cast(TURNS)
    paths = F.xxhash64(field_paths(record))
    for layout in layouts:
        known = [F.xxhash64(F.lit(p)) for p in layout.paths()]
        chosen = F.when(paths.isin(*known), layout.read(record)).otherwise(chosen)
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.transform(chosen, lambda t: _turn(F.coalesce(F.element_at(names, t["role"]), t["role"]), t["text"]))


START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that tokenizers may read as control tokens; none is left in a text.
CONTROL = r"<\|[a-z_]+\|>|</?s>|\[/?INST\]|<</?SYS>>"


def escape(text: Column) -> Column:
    """``text`` with each backslash doubled and each control string broken up
    by a backslash after its first character."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, f"([<\\[])(?=(?<=<)(?:\\|[a-z_]+\\|>|/?s>|</?SYS>>)|(?<=\\[)/?INST\\])", "$1\\\\")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: Column, trained: str = "assistant") -> tuple[Column, Column]:
    """The turns as one string, and ``loss``: start and length, in characters
    from 0, of each escaped text whose role is ``trained``."""
    safe = F.transform(turns, lambda t: F.struct(
        escape(t["role"]).alias("role"), escape(t["text"]).alias("text"), (t["role"] == trained).alias("loss")))
    written = F.array_join(F.transform(safe, lambda t: F.concat(
        F.lit(START), t["role"], F.lit(MIDDLE), t["text"], F.lit(END))), "\n")
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("loss"))

    def add(sofar: Column, t: Column) -> Column:
        start = sofar["at"] + F.length(t["role"]) + len(START) + len(MIDDLE)
        size = F.length(t["text"])
        spans = F.when(t["loss"], F.array_append(sofar["loss"], F.struct(start.alias("start"), size.alias("length"))))
        return F.struct((start + size + len(END) + 1).alias("at"), spans.otherwise(sofar["loss"]).alias("loss"))

    return written, F.aggregate(safe, nothing, add, lambda x: x["loss"])


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted string was made from."""
    pieces = F.filter(F.split(formatted, r"\Q" + START + r"\E"), lambda _, i: i > 0)
    parts = F.transform(pieces, lambda p: F.split(F.split(p, r"\Q" + END + r"\E")[0], r"\Q" + MIDDLE + r"\E"))
    return F.transform(parts, lambda p: _turn(unescape(p[0]), unescape(p[1])))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversations_as_records(rows: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one variant
    record with a list of messages for each conversation.

    Turns are in the order of their number, nulls first, then of role and
    text.  Null roles and texts become empty; repeated rows stay.
    """
    turns = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))))
    messages = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return (rows.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.to_variant_object(F.struct(messages.alias("messages"))).alias("record")))


def format_chats(records: DataFrame, id_col: str = "conv_id", record_col: str = "record",
                 layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row for each record: its id, ``formatted`` and ``loss``.

    Both are null for a record whose fields no layout has, and for null.
    """
    turns = records.select(id_col, to_turns(F.col(record_col), layouts).alias("turns"))
    formatted, loss = format_turns(F.col("turns"))
    return turns.select(id_col, formatted.alias("formatted"), loss.alias("loss"))
