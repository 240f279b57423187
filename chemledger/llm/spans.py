"""Character spans of regular expression matches, in built-in column expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Numbers summed in one go; keeps running sums over very many matches cheap.
_STEP = 128


def let(value: Column, body) -> Column:
    """``body`` of a value that is worked out only once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _scan(numbers: Column) -> Column:
    """Running sums with a leading 0; each step copies the list so far."""
    return F.aggregate(
        numbers,
        F.array(F.lit(0).cast("long")),
        lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)),
    )


def running_sums(numbers: Column) -> Column:
    """The sum up to and including each element of a non-empty array of longs."""
    starts = F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _STEP).cast("int"))
    scans = F.transform(starts, lambda k: _scan(F.slice(numbers, k * _STEP + 1, F.lit(_STEP))))

    def joined(parts: Column, bases: Column) -> Column:
        return F.flatten(F.transform(
            F.arrays_zip(parts.alias("sums"), F.slice(bases, 1, F.size(parts)).alias("base")),
            lambda p: F.transform(F.slice(p["sums"], 2, F.lit(_STEP)), lambda total: total + p["base"]),
        ))

    return let(scans, lambda parts: let(
        _scan(F.transform(parts, lambda part: F.element_at(part, -1))), lambda bases: joined(parts, bases)
    ))


def match_spans(text: Column, found: Column, pattern: str) -> Column:
    """Array of ``start, end, value, before`` for the non-empty matches of ``pattern``.

    ``found`` holds the matches, ``regexp_extract_all(text, pattern, 0)``, in a
    column of its own so they are searched for once. Offsets count code points,
    the end is exclusive. ``before`` is the text between this match and the last.
    """
    gaps = F.split(F.coalesce(text, F.lit("")), pattern, -1)
    pieces = F.transform(
        F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("before")),
        lambda m: F.struct(
            m["value"].alias("value"), m["before"].alias("before"),
            F.length(m["value"]).cast("long").alias("size"),
            (F.length(m["before"]) + F.length(m["value"])).cast("long").alias("step"),
        ),
    )

    def placed(parts: Column) -> Column:
        ends = running_sums(F.transform(parts, lambda p: p["step"]))
        return F.transform(
            F.arrays_zip(parts.alias("piece"), ends.alias("end")),
            lambda m: F.struct(
                (m["end"] - m["piece"]["size"]).alias("start"), m["end"].alias("end"),
                m["piece"]["value"].alias("value"), m["piece"]["before"].alias("before"),
            ),
        )

    nothing = F.array().cast("array<struct<start:bigint,end:bigint,value:string,before:string>>")
    return F.when(F.size(found) > 0, let(pieces, placed)).otherwise(nothing)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` by start, then by ``rank``, comma-joined."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])))
    return F.array_join(
        F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
