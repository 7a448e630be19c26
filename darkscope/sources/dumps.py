"""Parsing raw CSV export files of the forum crawl, stored one physical line per row.

A CSV record may span lines when a quoted field holds a line break, so where records start
depends on the quoting state at the start of each line. That state is found without
reading a file in one task:

1. For every line, a small helper runs the CSV quoting automaton twice, once starting
   outside and once inside a quoted field, giving the line's state transition. There are
   four transitions: keep, flip, always-out and always-in.
2. The state at the start of a line follows from the last always-out/always-in line before
   it and the number of flips since. Both are prefix scans, computed per block of lines
   with a window and then offset by a small table of block totals, so a file of any size is
   spread over many tasks.
3. Lines that start outside quotes start records; lines that start inside quotes continue
   the record of the last starting line (a second blocked scan over those lines only).
   Single-line records, by far the most common, are never grouped. A quote that is never closed
   would make one record of the rest of its file; its lines are rejected one by one instead.
4. The fields of each record are split by Python's ``csv`` module in Arrow batches.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from darkscope.functions.text import col_of

DUMP_HEADER = ("Forum Name", "Thread Title", "Username", "User Type", "Post Content", "datetime")
FIELD_COLUMNS = ("forum_name", "thread_title", "username", "user_type", "post_content", "datetime")
# Stands for a carriage return while a record is split, as the csv module would end the record
# there. Latin-1 text cannot hold this character.
RETURN_MARK = "\ue000"
# Field values read as missing, compared exactly.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")
LINE_BLOCK = 4096

_OUT, _IN = 0, 1


def _end_state(text: str, inside: bool) -> int:
    """Quoting state at the end of a line, from a given state at its start."""
    # States: 0 field start, 1 unquoted field, 2 quoted field, 3 quote seen in quoted field.
    state = 2 if inside else 0
    for ch in text:
        if state == 2:
            if ch == '"':
                state = 3
        elif state == 3:
            if ch == '"':
                state = 2
            elif ch == ",":
                state = 0
            else:
                state = 1
        elif ch == ",":
            state = 0
        elif state == 0 and ch == '"':
            state = 2
        else:
            state = 1
    return _IN if state == 2 else _OUT


@F.pandas_udf(T.StructType([T.StructField("from_out", T.IntegerType()),
                             T.StructField("from_in", T.IntegerType())]))
def line_transition(texts: pd.Series) -> pd.DataFrame:
    """End state of each line when it starts outside and inside a quoted field."""
    outs, ins = [], []
    for t in texts:
        if '"' not in t:
            outs.append(_OUT)
            ins.append(_IN)
        else:
            outs.append(_end_state(t, False))
            ins.append(_end_state(t, True))
    return pd.DataFrame({"from_out": outs, "from_in": ins})


@F.pandas_udf(T.ArrayType(T.StringType()))
def split_csv_record(records: pd.Series) -> pd.Series:
    """Fields of one CSV record (double quotes, doubled quote as a literal, no trimming)."""
    csv.field_size_limit(2**31 - 1)  # fields may be of any length
    out = []
    for r in records:
        rows = list(csv.reader(io.StringIO(r.replace("\r", RETURN_MARK), newline=""), strict=False))
        out.append([f.replace(RETURN_MARK, "\r") for f in rows[0]] if rows else [""])
    return pd.Series(out)


def exclusive_scan(df: DataFrame, part: str, order: str, block: str,
                   specs: list[tuple[str, str, Column]]) -> DataFrame:
    """Prefix aggregates over the rows strictly before each row, per ``part`` in ``order``.

    ``specs`` are ``(name, 'sum' | 'max' | 'later', value)``; ``later`` is the maximum over the rows
    strictly after each row. Each row's block is aggregated with a
    window; blocks are offset by an exclusive scan over the (much smaller) table of block
    totals. The block totals come from the same shuffled data, so the input is shuffled once.
    """
    agg = {"sum": F.sum, "max": F.max, "later": F.max}

    def frame(window, kind: str):
        if kind == "later":
            return window.rowsBetween(1, Window.unboundedFollowing)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    w_in = Window.partitionBy(part, block).orderBy(order)
    staged = df.select("*", *[value.alias(f"_v_{name}") for name, _, value in specs])
    within = staged.select("*", *[agg[kind](f"_v_{name}").over(frame(w_in, kind)).alias(f"_w_{name}")
                                  for name, kind, _ in specs])
    blocks = within.groupBy(part, block).agg(*[agg[kind](f"_v_{name}").alias(f"_b_{name}")
                                               for name, kind, _ in specs])
    w_b = Window.partitionBy(part).orderBy(block)
    offsets = blocks.select(part, block, *[agg[kind](f"_b_{name}").over(frame(w_b, kind)).alias(f"_o_{name}")
                                           for name, kind, _ in specs])
    out = within.join(offsets, [part, block], "left")
    cols = []
    for name, kind, _ in specs:
        if kind == "sum":
            cols.append((F.coalesce(f"_w_{name}", F.lit(0)) + F.coalesce(f"_o_{name}", F.lit(0)))
                        .alias(name))
        else:
            cols.append(F.greatest(f"_w_{name}", f"_o_{name}").alias(name))
    drop = [c for c in out.columns if c.startswith(("_v_", "_w_", "_o_"))]
    return out.select(*[c for c in out.columns if c not in drop], *cols)


def decode_lines(lines: DataFrame, block: Column) -> DataFrame:
    """``dump_id, line_no, _blk, text``: Latin-1 decoded, one trailing carriage return dropped."""
    text = F.regexp_replace(F.decode(F.col("line"), "ISO-8859-1"), r"\r\z", "")
    return lines.select("dump_id", "line_no", block.alias("_blk"), text.alias("text"))


def line_states(lines: DataFrame, block_size: int = LINE_BLOCK, block: Column | None = None) -> DataFrame:
    """Decoded lines with ``inside`` (the line starts within a quoted field), ``is_blank``,
    ``is_start`` (a record starts here), ``from_out`` (its end state when it starts out) and
    ``ends_in`` (it ends within a quoted field).

    Each task scans one block of lines: so many in a row, or those with an equal ``block``, which must
    rise with the line number.
    """
    block = F.floor(F.col("line_no") / block_size) if block is None else block
    df = decode_lines(lines, block).withColumn("_t", line_transition("text")) \
        .select("dump_id", "line_no", "_blk", "text", "_t.from_out", "_t.from_in")
    is_const = F.col("from_out") == F.col("from_in")
    is_flip = (F.col("from_out") == _IN) & (F.col("from_in") == _OUT)
    flips = exclusive_scan(df, "dump_id", "line_no", "_blk", [("_flips", "sum", is_flip.cast("long"))])
    # The last always-out/always-in line before each line, with the flips before it; the
    # second scan uses the same partitioning as the first, so it adds no shuffle.
    scanned = exclusive_scan(flips, "dump_id", "line_no", "_blk", [
        ("_last_const", "max", F.when(is_const, F.struct(F.col("line_no").alias("n"),
                                                          F.col("from_out").alias("s"),
                                                          F.col("_flips").alias("f")))),
    ])
    c = F.col("_last_const")
    base = F.coalesce(c["s"], F.lit(_OUT))
    since = F.col("_flips") - F.coalesce(c["f"], F.lit(0))
    inside = F.pmod(base + since, F.lit(2)) == _IN
    ends_in = F.when(inside, F.col("from_in")).otherwise(F.col("from_out")) == _IN
    out = scanned.select("dump_id", "line_no", "text", "from_out", "_blk", inside.alias("inside"),
                         ends_in.alias("ends_in"))
    return out.select("*", (~F.col("inside") & (F.col("text") == "")).alias("is_blank"),
                      (~F.col("inside") & (F.col("text") != "")).alias("is_start"))


def assemble_records(states: DataFrame) -> DataFrame:
    """``dump_id, first_line_no, record, closed``: the text of every record, lines joined by ``\\n``.

    Each line of a record whose quoted field never ends is a row of its own that is not ``closed``.
    """
    single = states.where(F.col("is_start") & (F.col("from_out") == _OUT)) \
        .select("dump_id", F.col("line_no").alias("first_line_no"), F.col("text").alias("record"), F.lit(True).alias("closed"))
    multi = states.where(F.col("inside") | (F.col("is_start") & (F.col("from_out") == _IN)))
    owned = exclusive_scan(multi, "dump_id", "line_no", "_blk", [
        ("_owner", "max", F.when(F.col("is_start"), F.col("line_no"))),
        ("_ended", "later", ~F.col("ends_in"))])
    # a record is closed if its line or a later one ends outside quotes; other lines stay single
    closed = ~F.col("ends_in") | F.coalesce("_ended", F.lit(False))
    owner = F.when(F.col("is_start") | ~closed, F.col("line_no")).otherwise(F.col("_owner"))
    grouped = (owned.select("dump_id", owner.alias("first_line_no"), "line_no", "text", closed.alias("closed"))
               .where(F.col("first_line_no").isNotNull())
               .groupBy("dump_id", "first_line_no", "closed")
               .agg(F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("_ls")))
    joined = grouped.select("dump_id", "first_line_no",
                            F.array_join(F.transform("_ls", lambda x: x["text"]), "\n").alias("record"),
                            "closed")
    return single.unionByName(joined)


def missing_to_null(field) -> Column:
    f = col_of(field)
    return F.when((f == "") | f.isin(list(MISSING_TOKENS)), F.lit(None).cast("string")).otherwise(f)


def parsed_records(lines: DataFrame, block_size: int = LINE_BLOCK,
                   block: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """All records split into fields (null for unclosed lines), and the line states they came from."""
    states = line_states(lines, block_size, block)
    records = assemble_records(states).withColumn("fields", F.when(F.col("closed"), split_csv_record("record")))
    return records, states


def header_problems(records: DataFrame) -> DataFrame:
    """Dumps whose first record is not the expected header."""
    header = F.lit(list(DUMP_HEADER))
    return (records.where(F.col("first_line_no") == 1)
            .where(~F.col("fields").eqNullSafe(header)).select("dump_id", "fields"))


def data_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("first_line_no") > 1) \
        .withColumn("n_fields", F.when(F.col("fields").isNotNull(), F.size("fields")))


def post_rows(records: DataFrame) -> DataFrame:
    """Output records (at most six fields), padded with nulls, missing tokens as null."""
    data = data_records(records).where(F.col("n_fields") <= len(DUMP_HEADER))
    return data.select("dump_id", F.col("first_line_no").cast("int").alias("first_line_no"),
                       *[missing_to_null(F.get(F.col("fields"), i)).alias(name)
                         for i, name in enumerate(FIELD_COLUMNS)])


def quarantined_rows(records: DataFrame) -> DataFrame:
    """Records with more than six fields: dump, first line and raw text.

    Lines of unclosed records follow one by one, without a number of fields.
    """
    return (data_records(records).where(F.col("fields").isNull() | (F.col("n_fields") > len(DUMP_HEADER)))
            .select("dump_id", F.col("first_line_no").alias("line_no"),
                    F.col("record").alias("raw_text"), "n_fields"))


def dump_quality(records: DataFrame, states: DataFrame) -> DataFrame:
    """Per dump: lines, records output, quarantined, padded, blank lines and null fields.

    ``quarantined`` counts records with too many fields, not the lines of unclosed ones.
    """
    width = len(DUMP_HEADER)
    data = data_records(records)
    fields_null = sum((F.get(F.col("fields"), i).isNotNull()
                       & ((F.get(F.col("fields"), i) == "")
                          | F.get(F.col("fields"), i).isin(list(MISSING_TOKENS)))).cast("long")
                      for i in range(width))
    per_rec = data.groupBy("dump_id").agg(
        F.count_if(F.col("n_fields") <= width).alias("records"),
        F.count_if(F.col("n_fields") > width).alias("quarantined"),
        F.count_if(F.col("n_fields") < width).alias("padded"),
        F.sum(F.when(F.col("n_fields") <= width, fields_null).otherwise(0)).alias("null_fields"))
    per_line = states.groupBy("dump_id").agg(F.count("*").alias("lines"),
                                             F.count_if("is_blank").alias("blank_lines"))
    out = per_line.join(per_rec, "dump_id", "left")
    return out.select("dump_id", "lines",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("records", "quarantined", "padded")],
                      F.col("blank_lines").cast("long").alias("blank_lines"),
                      F.coalesce("null_fields", F.lit(0)).cast("long").alias("null_fields"))
