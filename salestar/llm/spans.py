"""Positions of pattern matches in text, as column expressions.

Spark can replace or extract matches but not tell where they are.  Here each
match is fenced with a private-use character, the text is split there, and the
lengths of the pieces give the positions.  Positions count code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FENCE, STAND_IN = "\ue000", "\ue001"
SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"
CONTEXT = 40
# Pieces per chunk; even, so that every chunk begins with text between matches.
CHUNK = 256


def find(text: Column, pattern: str, kind: str) -> Column:
    """array<struct<kind,start,end,value,before>> of the leftmost non-overlapping matches, in order.

    before holds up to CONTEXT characters between the previous match and this one.
    text must not be NULL.  A text that itself holds the fence is searched with
    another private-use character in its place.
    """
    pieces = F.split(F.regexp_replace(F.replace(text, F.lit(FENCE), F.lit(STAND_IN)), f"({pattern})", f"{FENCE}$1{FENCE}"), FENCE)
    chunks = _once(pieces, lambda p: F.transform(F.sequence(F.lit(0), F.floor((F.size(p) - 1) / CHUNK).cast("int")), lambda c: F.slice(p, c * CHUNK + 1, CHUNK)))
    return _once(chunks, lambda c: F.flatten(F.zip_with(c, _starts(c), lambda chunk, at: _matches(chunk, at, kind))))


def _once(value: Column, use) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _starts(chunks: Column) -> Column:
    """Where each chunk of pieces begins in the text."""
    size = lambda chunk: F.aggregate(chunk, F.lit(0), lambda n, piece: n + F.length(piece))
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<int>)").alias("starts"))
    step = lambda seen, chunk: F.struct((seen["at"] + size(chunk)).alias("at"), F.concat(seen["starts"], F.array(seen["at"])).alias("starts"))
    return F.aggregate(chunks, start, step, lambda seen: seen["starts"])


def _matches(pieces: Column, at: Column, kind: str) -> Column:
    """The spans of every second piece; the first piece begins at `at`.

    Each span added copies those before it, so pieces come in chunks.
    """
    start = F.struct(at.alias("at"), F.lit(False).alias("match"), F.lit("").alias("before"), F.expr(f"CAST(array() AS array<{SPAN}>)").alias("found"))

    def step(seen: Column, piece: Column) -> Column:
        end = seen["at"] + F.length(piece)
        span = F.struct(
            F.lit(kind).alias("kind"),
            seen["at"].alias("start"),
            end.alias("end"),
            piece.alias("value"),
            seen["before"].alias("before"),
        )
        return F.struct(
            end.alias("at"),
            (~seen["match"]).alias("match"),
            F.substring(piece, -CONTEXT, CONTEXT).alias("before"),
            F.when(seen["match"], F.concat(seen["found"], F.array(span))).otherwise(seen["found"]).alias("found"),
        )

    return F.aggregate(pieces, start, step, lambda seen: seen["found"])


def written(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined in array order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def ordered(spans: Column, kinds: tuple[str, ...], by_kind: bool = False) -> Column:
    """Spans sorted by start, then by the kind's place in kinds; or by kind first."""
    place = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    key = lambda s: (place(s), s["start"]) if by_kind else (s["start"], place(s))

    def keyed(s: Column) -> Column:
        first, second = key(s)
        return F.struct(first.cast("int").alias("a"), second.cast("int").alias("b"), s["end"].alias("c"), s.alias("span"))

    return F.transform(F.array_sort(F.transform(spans, keyed)), lambda s: s["span"])


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
