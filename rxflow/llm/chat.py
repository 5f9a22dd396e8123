"""Chat records of any known layout as canonical turns, and turns as marked text with a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxflow.llm.texts import arrow_schema

C = F.col
START, END = "<|im_start|>", "<|im_end|>"
LEARNED = "assistant"
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}  # other names of the roles


@dataclass(frozen=True)
class Layout:
    """How records with these nested field paths become turns.

    ``turns`` pairs a role with the field that holds its text.  Where
    ``each`` names a list, a turn comes from each of its items, by the
    items' ``role`` and ``text`` fields.  Without either, a record is one
    turn with its own ``turn``, ``role`` and ``text``.
    """

    paths: tuple[str, ...]
    turns: tuple[tuple[str, str], ...] = ()
    each: str | None = None
    role: str = "role"
    text: str = "text"


LAYOUTS = (
    Layout(("turn", "role", "text")),
    Layout(("messages[].role", "messages[].content"), each="messages", text="content"),
    Layout(("conversations[].from", "conversations[].value"), each="conversations", role="from", text="value"),
    Layout(("prompt", "completion"), (("user", "prompt"), ("assistant", "completion"))),
    Layout(("prompt", "response"), (("user", "prompt"), ("assistant", "response"))),
    Layout(("system", "prompt", "response"), (("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout(("instruction", "output"), (("user", "instruction"), ("assistant", "output"))),
    Layout(("instruction", "input", "output"), (("system", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def field_paths(kind: T.DataType, at: str = "") -> list[str]:
    """Paths of all leaf fields; ``[]`` marks list items."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    return field_paths(kind.elementType, f"{at}[]") if isinstance(kind, T.ArrayType) else [at]


def schema_fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def fitting_layouts(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> list[Layout]:
    """The layouts of which the schema has all fields; other columns change nothing."""
    present = set(field_paths(schema))
    fits = [x for x in layouts if present.issuperset(x.paths)]
    if not fits:
        raise ValueError(f"no layout for fields {sorted(present)}")
    return fits


def layout_choices(layouts: list[Layout]) -> dict[str, int]:
    """Which layout (by its place) a record has, by the fingerprint of its filled fields.

    It is the layout with the most of these fields, then the one with the
    fewest others, then the first.  Every set of filled fields has an entry.
    """
    fields = _columns(layouts)

    def choice(filled: set[str]) -> int:
        return max(range(len(layouts)), key=lambda i: (len(filled.intersection(layouts[i].paths)), -len(layouts[i].paths), -i))

    shapes = [[p for c in chosen for p in fields[c]] for n in range(len(fields) + 1) for chosen in combinations(fields, n)]
    return {schema_fingerprint(shape): choice(set(shape)) for shape in shapes}


def _columns(layouts: list[Layout]) -> dict[str, list[str]]:
    """The columns that layouts read, with the field paths inside each."""
    fields: dict[str, list[str]] = {}
    for path in sorted({p for layout in layouts for p in layout.paths}):
        fields.setdefault(path.split("[]")[0], []).append(path)
    return fields


def _turns(layout: Layout) -> Column:
    """A record's turns by one layout, as a list of (turn, role, text)."""

    def turn(number: Column, role: Column, text: Column) -> Column:
        role = F.coalesce(role, F.lit(""))
        for name, meaning in ROLES.items() if layout.role == "from" else ():
            role = F.when(role == name, meaning).otherwise(role)
        return F.struct(number.cast("long").alias("turn"), role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    if layout.each:
        return F.transform(layout.each, lambda item, at: turn(at, item[layout.role], item[layout.text]))
    if layout.turns:
        return F.array(*[turn(F.lit(at), F.lit(role), C(field)) for at, (role, field) in enumerate(layout.turns)])
    return F.array(turn(C("turn"), C("role"), C("text")))


def canonical_turns(records: DataFrame, id_col: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(conv_id, turn, role, text) from records in any of ``layouts``.

    A table may mix layouts, with nulls in the columns that a record does not
    use: the fingerprint of a record's filled fields selects its layout (see
    ``layout_choices``).  Null roles and texts are empty; a record without a
    list has no turns.
    """
    fits = fitting_layouts(records.schema, layouts)
    conv_id = C(f"`{id_col}`").alias("conv_id")
    if len(fits) == 1:
        return records.select(conv_id, F.inline(_turns(fits[0])))
    filled = [F.when(C(column).isNotNull(), F.lit(path)) for path, column in sorted((p, c) for c, paths in _columns(fits).items() for p in paths)]
    shape = F.sha2(F.concat_ws("\n", *filled), 256)
    # As many rows as there are sets of the layouts' columns, whatever the number of records.
    choices = records.sparkSession.createDataFrame(list(layout_choices(fits).items()), "__shape string, __layout int")
    chosen = records.withColumn("__shape", shape).join(F.broadcast(choices), "__shape")
    turns = F.coalesce(*[F.when(C("__layout") == i, _turns(layout)) for i, layout in enumerate(fits)])
    return chosen.select(conv_id, F.inline(turns))


def escape(text: Column) -> Column:
    r"""No ``<|`` is left: a backslash more goes between ``<`` and ``|``, after any that are there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def format_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_length): each turn's part of its conversation's text.

    A conversation is the parts of its turns in order.  The loss mask covers
    what the assistant says, in characters of ``formatted``.
    """
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    learned = C("role") == LEARNED
    body = escape(C("text"))
    return turns.select(
        "conv_id",
        "turn",
        F.concat(head, body, F.lit(f"{END}\n")).alias("formatted"),
        F.when(learned, F.length(head)).otherwise(0).alias("loss_start"),
        F.when(learned, F.length(body)).otherwise(0).alias("loss_length"),
    )


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
PART = re.compile(re.escape(START) + r"([^\n]*)\n(.*)" + re.escape(END) + "\n", re.DOTALL)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned text, parsed from formatted conversations.

    Turns with one number follow each other in the order of ``formatted``.
    A conversation of any length is read turn by turn.
    """
    types = arrow_schema(formatted, DIGESTS)

    def run(batches):
        from urllib.parse import unquote_plus

        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, _, text, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != current:
                    if state:
                        done.append(_digests(current, state))
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, body = PART.fullmatch(text).groups()
                learned = unescape(text[start : start + length])
                state[0] += 1
                state[1].update(f"{unquote_plus(role)}\n{unescape(body)}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
            yield _rows(done, types)
        if state:
            yield _rows([_digests(current, state)], types)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(run, DIGESTS)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _digests(conv_id, state) -> tuple:
    turns, said, chars, learned, total = state
    return conv_id, turns, said.hexdigest(), chars, learned.hexdigest(), total


def _rows(rows: list[tuple], types: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, types)], schema=types)
