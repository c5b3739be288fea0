"""Convert chat and instruction data of several layouts into one training format.

A table's layout is recognised by its schema fingerprint: a hash of its nested
field paths.  The fingerprint selects a declarative mapping that yields canonical
turns (conv_id, turn, role, text).  All steps are DataFrame expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audra.sources.tables import read_table

START, END = "<|im_start|>", "<|im_end|>"


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Every leaf of a schema as a path; ``[]`` marks the elements of an array."""
    if isinstance(kind, T.StructType):
        return [path for field in kind.fields for path in field_paths(field.dataType, f"{prefix}.{field.name}" if prefix else field.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _said(role: str, text: str) -> str:
    return f"named_struct('role', '{role}', 'text', {text})"


# Field paths of each known layout, and the expression for its turns: either an
# array of (role, text), or None where each row is one turn already.
LAYOUTS = {
    ("conv_id", "turn", "role", "text"): None,
    ("conv_id", "messages[].role", "messages[].content"): "transform(messages, m -> named_struct('role', m.role, 'text', m.content))",
    ("conv_id", "conversations[].from", "conversations[].value"): (
        "transform(conversations, m -> named_struct('role', CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END, 'text', m.value))"
    ),
    ("conv_id", "prompt", "response"): f"array({_said('user', 'prompt')}, {_said('assistant', 'response')})",
    ("conv_id", "prompt", "completion"): f"array({_said('user', 'prompt')}, {_said('assistant', 'completion')})",
    ("conv_id", "instruction", "output"): f"array({_said('user', 'instruction')}, {_said('assistant', 'output')})",
    ("conv_id", "instruction", "input", "output"): (
        "array(" + _said("user", "concat_ws('\\n\\n', instruction, nullif(input, ''))") + f", {_said('assistant', 'output')})"
    ),
}
MAPPINGS = {fingerprint(list(paths)): (paths, turns) for paths, turns in LAYOUTS.items()}


def canonical_turns(data: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) of a table in any known layout.

    Columns that no layout knows are ignored: the layout with the most field
    paths among the table's own is taken.  Raises ValueError where none fits.
    """
    paths = field_paths(data.schema)
    turns = MAPPINGS.get(fingerprint(paths))
    if turns is None:  # extra columns: fingerprint the known part
        known = max((known for known in LAYOUTS if set(known) <= set(paths)), key=len, default=None)
        if known is None:
            raise ValueError(f"no known chat layout has the fields {sorted(paths)}")
        turns = MAPPINGS[fingerprint(list(known))]
    if turns[1] is None:
        return data.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    said = data.select("conv_id", F.posexplode(F.expr(turns[1])).alias("turn", "said"))
    return said.select("conv_id", F.col("turn").cast("long").alias("turn"), "said.role", "said.text")


def escape(text: Column) -> Column:
    """``text`` without ``<|``: one more ``^`` goes between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\^*)\|", r"<^$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\^(\^*)\|", r"<$1|")


def format_chat(turns: DataFrame) -> DataFrame:
    """One training string per conversation.

    A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``; control strings inside roles
    and texts are escaped reversibly, and so is a line feed in a role.  Null roles and texts count as empty,
    turns follow ``turn`` (null first, then role and text on ties), repeated rows stay.
    Returns conv_id, formatted, and loss_spans: start and length, in code points from 0, of each assistant text.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("<|n|>"))
    text = escape(F.coalesce("text", F.lit("")))
    said = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
            text.alias("body"),
            F.char_length(text).alias("chars"),
        ).alias("said"),
    )
    rows = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    tail = len(END) + 1
    walked = F.aggregate(
        "said",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda state, x: F.struct(
            (state["at"] + F.char_length(x["head"]) + x["chars"] + F.lit(tail)).alias("at"),
            F.when(
                x["role"] == "assistant",
                F.concat(state["spans"], F.array(F.struct((state["at"] + F.char_length(x["head"])).alias("start"), x["chars"].alias("length")))),
            )
            .otherwise(state["spans"])
            .alias("spans"),
        ),
    )
    formatted = F.array_join(F.transform("said", lambda x: F.concat(x["head"], x["body"], F.lit(END + "\n"))), "")
    return rows.select("conv_id", formatted.alias("formatted"), walked["spans"].alias("loss_spans"))


def read_chat(chats: DataFrame) -> DataFrame:
    """Turns and loss text read back from :func:`format_chat`'s output: turns (role, text) and loss_texts."""
    pieces = F.filter(F.split("formatted", r"<\|im_start\|>"), lambda x: x != "")

    def turn(piece: Column) -> Column:
        cut = F.instr(piece, "\n")
        body = F.substring(piece, cut + 1, F.char_length(piece) - cut - len(END) - 1)
        return F.struct(unescape(F.replace(F.substring(piece, F.lit(1), cut - 1), F.lit("<|n|>"), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    loss = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return chats.select("*", F.transform(pieces, turn).alias("turns"), loss.alias("loss_texts"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back and describe what it holds."""
    read = read_chat(format_chat(canonical_turns(conversations)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
