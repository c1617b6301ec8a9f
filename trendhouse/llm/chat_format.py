"""Training examples from conversations: one for each assistant turn.

An example is a text and the span of it that is trained on. The text holds all
turns up to an assistant's, in a template; only that last reply is trainable. If
a conversation doesn't end with an assistant turn, one more example without a
trainable span holds all of its turns, so no turn is lost.

A turn is written as ``<|role|>``, a line break, the text, ``<|end|>`` and a line
break. Texts and roles get a backslash before each ``|`` or ``>`` that follows
``<`` or ``|``, or one of these and backslashes. So they can't contain a mark,
and reading takes one backslash away again.

Turns are ordered by number; those that share one, or have none, by role and
text. Missing roles and texts count as empty. Rows without a conversation id
form one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
#: Examples leave a task in batches of about so many characters.
BATCH_CHARS = 4_000_000


def escape(text: str) -> str:
    return re.sub(r"([<|])(\\*)(?=[|>])", r"\1\2\\", text)


def unescape(text: str) -> str:
    return re.sub(r"([<|])(\\*)\\(?=[|>])", r"\1\2", text)


def examples_of(turns: list[dict]) -> Iterator[tuple[str, int | None, int | None]]:
    """(text, start and end of what is trained on) for each assistant turn, and for turns that follow the last."""
    context, reached = "", True
    for turn in turns:
        head = f"<|{escape(turn['role'])}|>\n"
        text = escape(turn["text"])
        start = len(context) + len(head)
        context += f"{head}{text}<|end|>\n"
        reached = turn["role"] == ASSISTANT
        if reached:
            yield context, start, start + len(text)
    if not reached:
        yield context, None, None


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples of all conversations in ``turns`` (conv_id, turn, role, text).

    Rows are conv_id, example (from 0), text, train_from and train_to (places
    in the text; null if nothing is trained on). Those of one conversation
    follow each other. A conversation's own turns must fit into a task's
    memory; its examples, which repeat them, are made one after another.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for conversation in range(batch.num_rows):
                conv_id = batch["conv_id"][conversation].as_py()
                for number, example in enumerate(examples_of(batch["turns"][conversation].as_py())):
                    rows.append((conv_id, number, *example))
                    size += len(example[0])
                    if size >= BATCH_CHARS:
                        yield pack(rows)
                        rows, size = [], 0
            if rows:
                yield pack(rows)

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        conv_id, example, text, train_from, train_to = zip(*rows)
        return pa.record_batch({"conv_id": pa.array(conv_id), "example": pa.array(example, pa.int32()), "text": text,
                                "train_from": pa.array(train_from, pa.int32()), "train_to": pa.array(train_to, pa.int32())})

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .mapInArrow(expand, f"conv_id {id_type}, example int, text string, train_from int, train_to int"))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples, which must follow each other as :func:`format_conversations` leaves them.

    Returns for each conv_id: n_turns, turns_sha256 (of role, line break, text
    and line break of each turn), loss_chars and loss_sha256 (of all trainable
    text, unescaped), formatted_chars (of all examples) and n_examples.
    """
    id_type = examples.schema["conv_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[name].to_pylist() for name in ("conv_id", "text", "train_from", "train_to")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv_id, group in groupby(rows(batches), key=lambda row: row[0]):
            before, turns, loss = "", sha256(), sha256()
            n_turns = loss_chars = formatted = n_examples = 0
            for _, text, start, end in group:
                if not text.startswith(before):
                    raise ValueError(f"an example of conversation {conv_id} doesn't go on from the one before")
                for role, said in TURN.findall(text, len(before)):
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                    n_turns += 1
                if start is not None:
                    reply = unescape(text[start:end])
                    loss.update(reply.encode())
                    loss_chars += len(reply)
                formatted += len(text)
                n_examples += 1
                before = text
            found.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted, n_examples))
            if len(found) == 10_000:
                yield pack(found)
                found = []
        if found:
            yield pack(found)

    def pack(found: list[tuple]) -> pa.RecordBatch:
        names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_examples")
        return pa.record_batch(dict(zip(names, map(pa.array, zip(*found)))))

    return examples.mapInArrow(read, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long, n_examples long")
