"""Secrets in texts: known credential forms and stretches of high entropy."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets in order: name, pattern of a match, pattern that a match must also fulfil.
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     r"""^(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""),
    ("access", r"AKIA[A-Z0-9]+", r"^.{20}"),
    ("hex", r"[0-9a-f]{24,}", r"^.{24}"),
)
#: Strings that may be random: long runs of one word's characters with a letter and a digit.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Character classes of candidates, first fit: name, pattern, least entropy of a window in bits a character.
CLASSES = (("hex", r"^[0-9A-Fa-f]*$", 3.0), ("mixed", r"^.*$", 3.75))
WINDOW = 20
#: Harmless strings that look random: UUIDs, documented example keys and long runs of one character.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"[A-Za-z0-9+/]{30}EXAMPLEKEY", r"(?i:example)",
           r"(?<same>.)\k<same>{7,}")


def _places(text: Column, pattern: str, kind: str) -> Column:
    """Matches of ``pattern``, left to right: (kind, start, end, match), in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    empty = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)")

    def place(state: Column, i: Column) -> Column:
        start = state["at"] + F.length(F.get(gaps, i))
        end = start + F.length(F.get(found, i))
        row = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                       F.get(found, i).alias("value"))
        return F.struct(end.alias("at"), F.concat(state["rows"], F.array(row)).alias("rows"))

    rows = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("at"), empty.alias("rows")),
                       place, lambda s: s["rows"])
    return F.when(text.rlike(pattern), rows).otherwise(empty)


def _known(text: Column, rank: int) -> Column:
    """Spans of the known form at place ``rank`` of ``FORMS``."""
    kind, pattern, must = FORMS[rank]
    whole = F.filter(_places(text, pattern, kind), lambda x: x["value"].rlike(must))
    return F.transform(whole, lambda x: F.struct(
        x["start"].alias("start"), F.lit(rank).alias("rank"), x["kind"].alias("kind"), x["end"].alias("end")))


def _weight(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _dense_range(value: Column, least: Column, harmless: str) -> Column:
    """First start and last end of the windows of ``value`` with at least ``least`` bits a character.

    Windows that hold a match of ``harmless`` don't count.

    The sum of count * log2(count) over a window's characters gives its entropy.
    The window and its counts, a character each at the place of their code, are
    carried along, so moving on by one character changes two counts and two terms
    however long the string is.
    """
    zero = ord("0")

    def count(state: Column, char: Column) -> Column:
        return F.ascii(F.substring(state["counts"], F.ascii(char) + 1, F.lit(1))) - zero

    def put(counts: Column, char: Column, n: Column) -> Column:
        return F.overlay(counts, F.char(n + zero), F.ascii(char) + 1, F.lit(1))

    def step(state: Column, new: Column) -> Column:
        full = state["i"] >= WINDOW
        old = F.substring(state["window"], F.lit(1), F.lit(1))
        gone = F.when(full, count(state, old))
        before = count(state, new) - F.when(full & (old == new), 1).otherwise(0)
        total = (state["total"] - F.when(full, _weight(gone) - _weight(gone - 1)).otherwise(0.0)
                 + _weight(before + 1) - _weight(before))
        counts = put(F.when(full, put(state["counts"], old, gone - 1)).otherwise(state["counts"]), new, before + 1)
        window = F.concat(F.when(full, F.substring(state["window"], F.lit(2), F.lit(WINDOW))).otherwise(state["window"]), new)
        moved = F.struct((state["i"] + 1).alias("i"), window.alias("window"), counts.alias("counts"), total.alias("total"))

        def judge(x: Column) -> Column:
            dense = (x["i"] >= WINDOW) & (F.lit(WINDOW * math.log2(WINDOW)) - WINDOW * least >= x["total"] - 1e-9)
            return _with(F.when(dense, ~x["window"].rlike(harmless)).otherwise(False), lambda counted: F.struct(
                x["i"].alias("i"), x["window"].alias("window"), x["counts"].alias("counts"), x["total"].alias("total"),
                F.when(counted & state["first"].isNull(), x["i"] - WINDOW).otherwise(state["first"]).alias("first"),
                F.when(counted, x["i"]).otherwise(state["last"]).alias("last")))

        return _with(moved, judge)

    nothing = F.lit(None).cast("int")
    start = F.struct(F.lit(0).alias("i"), F.lit("").alias("window"), F.lit("0" * 128).alias("counts"), F.lit(0.0).alias("total"),
                     nothing.alias("first"), nothing.alias("last"))
    return F.aggregate(F.split(value, ""), start, step, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def known_spans(text: Column) -> Column:
    """Spans of the known forms, by start, then form: (start, rank, kind, end)."""
    return F.array_sort(F.concat(*[_known(text, rank) for rank in range(len(FORMS))]))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of ``spans``, so that all else keeps its place."""
    def step(state: Column, x: Column) -> Column:
        start = F.greatest(state["at"], x["start"])
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.concat(
            state["out"], F.substring(text, state["at"] + 1, start - state["at"]),
            F.repeat(F.lit(" "), F.greatest(x["end"] - start, F.lit(0)))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))).otherwise(text)


def _dense_spans(text: Column, allowed: Sequence[str]) -> Column:
    """Dense stretches of candidate strings, as spans of kind ``entropy``."""
    held = "|".join(f"(?:{p})" for p in allowed) or "(?!)"

    def dense(x: Column) -> Column:
        least = F.lit(None).cast("double")
        for _, pattern, bits in reversed(CLASSES):
            least = F.when(x["value"].rlike(pattern), F.lit(bits)).otherwise(least)
        # The class is found once, not at every step through the string.
        found = _with(least, lambda bits: _dense_range(x["value"], bits, held))
        return _with(found, lambda part: F.struct(
            (x["start"] + part["first"]).alias("start"), F.lit(len(FORMS)).alias("rank"), F.lit("entropy").alias("kind"),
            (x["start"] + part["last"]).alias("end")))

    harmless = "|".join(f"^(?:{p})$" for p in (r"[^0-9]*", r"[^A-Za-z]*", *allowed))
    suspect = F.filter(_places(text, CANDIDATE, "entropy"), lambda x: ~x["value"].rlike(harmless))
    return F.filter(F.transform(suspect, dense), lambda x: x["start"].isNotNull())


def find_secrets(docs: DataFrame, text_col: str = "text", out_col: str = "secrets",
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add ``out_col``, the spans (kind, start, end) of secrets in each whole text, by start, then kind.

    Positions count code points, the end is exclusive. Known forms come first;
    what they leave of the text is searched for candidate strings, whose dense
    stretches are added as kind ``entropy``. A candidate that is nothing but a
    match of an ``allowed`` pattern is left out; in others only the windows that
    hold a match don't count, so a secret beside one is found. The work grows
    with the length of a text, also for one unbroken string of megabytes.

    Every row is kept as it is, also repeated ones; a null text has no spans, and
    a column named ``out_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = f"known {uuid.uuid4().hex}"
    spans = F.concat(F.col(known), _dense_spans(_blanked(text, F.col(known)), allowed))
    plain = F.transform(F.array_sort(spans), lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return docs.withColumn(known, known_spans(text)).withColumn(out_col, plain).drop(known)


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each span replaced by ``mask``; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, x: Column) -> Column:
        fresh = x["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.when(fresh, F.concat(
            state["out"], F.substring(text, state["at"] + 1, x["start"] - state["at"]), F.lit(mask)))
            .otherwise(state["out"]).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))).otherwise(text)


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))
