"""Column helpers for whole texts: words, match positions and masking.

Everything here is a built-in expression, so it runs inside the JVM and never
leaves the row it reads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\f\r"
SPAN = "struct<start:int,end:int,match:string>"
#: Elements that ``scan`` gathers at once.
SLICE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it many times in ``body``, lambdas included."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The runs of characters between white space; an empty array for null or blank text."""
    bare = F.btrim(text, F.lit(WHITESPACE))
    return F.when(F.length(bare) > 0, F.split(bare, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>"))


def scan(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The running results of ``step(result so far, element)``, one per element.

    Appending to an array copies it, so results are gathered in slices; twice
    the elements then take about twice the time.
    """
    last = lambda results: F.element_at(results, -1)

    def run(items: Column) -> Column:
        def one_slice(done: Column, i: Column) -> Column:
            return F.concat(done, F.array(F.aggregate(
                F.slice(items, i * SLICE + 1, F.lit(SLICE)), F.array(last(last(done))),
                lambda results, x: F.concat(results, F.array(step(last(results), x))))))

        slices = F.aggregate(F.sequence(F.lit(0), F.floor(F.size(items) / SLICE).cast("int")),
                             F.array(F.array(start)), one_slice)
        # every slice begins with the result before it
        return F.slice(F.flatten(F.transform(slices, lambda s, i: F.when(i > 0, F.slice(s, 2, SLICE)).otherwise(s))),
                       F.lit(2), F.size(items))

    return let(items, run)


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code point positions, end exclusive.

    The text between matches and the matches themselves add up to the text, so
    running sums of their lengths are the positions.
    """
    def place(found: Column) -> Column:
        ends = scan(F.zip_with(F.split(text, pattern, -1), found, lambda gap, match:
                               F.length(gap) + F.coalesce(F.length(match), F.lit(0))),
                    F.lit(0), lambda at, n: at + n)
        return F.zip_with(F.slice(ends, F.lit(1), F.size(found)), found, lambda end, match: F.struct(
            (end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")))

    return F.when(F.coalesce(F.regexp_like(text, F.lit(pattern)), F.lit(False)),
                  let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def _cut(text: Column, ranges: Column) -> Column:
    """The parts of the text from ``at`` to ``to``, for ordered ranges.

    Finding a position means reading all characters before it, so a slice of
    ranges is cut out of the text first.
    """
    def one_slice(i: Column) -> Column:
        return let(F.slice(ranges, i * SLICE + 1, F.lit(SLICE)), lambda part: let(
            F.struct(part[0]["at"].alias("at"), F.substring(
                text, part[0]["at"] + 1, F.element_at(part, -1)["to"] - part[0]["at"]).alias("text")),
            lambda held: F.transform(part, lambda x: F.substring(
                held["text"], x["at"] - held["at"] + 1, x["to"] - x["at"]))))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.floor((F.size(ranges) - 1) / SLICE).cast("int")), one_slice))


def masked(text: Column, spans: Column, mark: str) -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one mark."""
    def kept(order: Column) -> Column:
        covered = scan(order, F.lit(0), lambda end, s: F.greatest(end, s["end"]))
        between = F.zip_with(F.concat(F.array(F.lit(0)), covered), order, lambda at, s: F.struct(
            at.alias("at"), F.coalesce(s["start"], F.length(text)).alias("to")))
        return let(F.filter(between, lambda x: x["at"] <= x["to"]), lambda ranges: _cut(text, ranges))

    order = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"))))
    return F.when(F.size(spans) > 0, F.array_join(let(order, kept), mark)).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas, in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def sample(rows: DataFrame, text: str, n: int) -> DataFrame:
    """About ``n`` different rows, or all if there are fewer, chosen by a hash of their text.

    The choice is the same in every run, and copies of one text count once, so
    the sample stays small whatever is repeated.
    """
    total = max(rows.count(), 1)
    chosen = F.pmod(F.xxhash64(text, F.lit(7)), F.lit(1_000_000)) < int(min(1.0, n / total) * 1_000_000)
    return rows.where(chosen).distinct()
