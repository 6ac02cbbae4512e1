r"""Render conversations as training text that a deterministic parser reads back unchanged.

A turn is ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break. Content may not hold
``<|``, so no text can pose as a control string. Each conversation is first rendered as it is and parsed;
where the turns that come back differ from the source, its content is escaped and the result is parsed
again. Escaping adds one backslash inside ``<|``, ``<\|`` and so on, which reading takes away again; a line
break in a role is written ``<n|``.

Everything is a DataFrame expression; there is no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_TURNS = "array<struct<role:string,text:string>>"


def escape(content: Column) -> Column:
    return F.regexp_replace(content, r"<(\\*n?\|)", r"<\\$1")


def unescape(content: Column) -> Column:
    """Undo ``escape``; ``<n|`` without a backslash is a line break."""
    return F.regexp_replace(F.replace(content, F.lit("<n|"), F.lit("\n")), r"<\\(\\*n?\|)", "<$1")


def escaped_turns(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.struct(
        F.replace(escape(t["role"]), F.lit("\n"), F.lit("<n|")).alias("role"), escape(t["text"]).alias("text")))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(
        turns, lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(f"{END}\n"))), "")


def parsed(formatted: Column) -> Column:
    """The turns of a rendered conversation, or null where it breaks the grammar."""
    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)
    whole = F.slice(pieces, 1, F.size(pieces) - 1)
    contents = F.transform(whole, lambda p: F.substr(p, F.lit(len(START) + 1)))
    legal = F.forall(whole, lambda p: F.startswith(p, F.lit(START)) & F.contains(p, F.lit("\n"))) & ~F.exists(
        contents, lambda c: F.contains(c, F.lit("<|"))) & (F.element_at(pieces, -1) == "")
    return F.when(legal, F.transform(contents, lambda c: F.struct(
        unescape(F.substring_index(c, "\n", 1)).alias("role"),
        unescape(F.substr(c, F.instr(c, "\n") + 1)).alias("text"))))


def loss_spans(written: Column, role: str) -> Column:
    """Start (from 1) and length, in code points, of the texts of one role in a rendered conversation."""
    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + len(START) + F.char_length(turn["role"]) + 1
        size = F.char_length(turn["text"])
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct((begin + size + len(END) + 1).alias("at"),
                        F.when(turn["role"] == role, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    begin = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return F.aggregate(written, begin, step, lambda state: state["spans"])


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text",
                         learn_role: str = "assistant") -> DataFrame:
    """Per conversation: its id, ``formatted`` and ``loss_spans``, the stretches a model should learn.

    Rows are ordered by turn, then role and text; null turns come first. A null role or text is empty.
    Repeated rows are turns of their own. Rows with a null id form one conversation. Other columns are left out.
    The job fails if a conversation cannot be read back; the escaping rules that out.
    """
    grouped = turns.select(
        F.col(id_column).alias("id"), F.struct(
            F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"),
            F.coalesce(text_column, F.lit("")).alias("text")).alias("row")
    ).groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    source = grouped.select("id", F.transform("rows", lambda r: F.struct(r["role"], r["text"])).cast(_TURNS).alias("source"))
    plain = source.withColumn("plain", rendered(F.col("source")))
    kept = F.coalesce(parsed(F.col("plain")) == F.col("source"), F.lit(False))
    chosen = plain.withColumn("written", F.when(kept, F.col("source")).otherwise(escaped_turns(F.col("source"))))
    final = chosen.withColumn("formatted", rendered(F.col("written")))
    same = F.coalesce(parsed(F.col("formatted")) == F.col("source"), F.lit(False))
    return final.select(
        F.col("id").alias(id_column),
        F.when(same, F.col("formatted")).otherwise(
            F.raise_error(F.lit("a formatted conversation does not read back"))).alias("formatted"),
        loss_spans(F.col("written"), learn_role).alias("loss_spans"))


def read_back(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What a reader of ``format_conversations`` gets: ``turns`` and ``loss_text``, the text under the loss mask."""
    masked = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"], s["length"])))
    return formatted.select(id_column, "formatted", parsed(F.col("formatted")).alias("turns"),
                            F.array_join(masked, "").alias("loss_text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back, to compare with the source or between runs."""
    read = read_back(format_conversations(turns))
    spelt = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spelt, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
