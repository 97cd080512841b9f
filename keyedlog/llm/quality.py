"""Quality rules as a ledger: every rule once per document, policies afterwards.

``measures`` reads a text once; ``failures`` turns the measures into one bit
per rule.  The ledger keeps both, so a new policy, or the question what a rule
costs, is answered from the bits without reading any text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.text import WHITESPACE, let, words

SYMBOLS = "[#*$%&|<>]"
CAPITALS = r"\p{Lu}{2,}"
WINDOW = 8

#: Name and failing condition of each rule over ``measures``; the position is the bit.
#: Rules are only ever appended, so that stored bits keep their meaning.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "100 * n_symbols > 30 * n_words"),
    ("capitals", "100 * n_capitals > 50 * n_words"),
    ("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    ("word_length", "word_chars > 25 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(name for name, _ in RULES))


def _repeated_words(w: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur at least twice in the text."""
    pairs = F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b))
    windows = let(pairs, lambda p: F.slice(F.transform(p, lambda h, i: F.xxhash64(
        h, F.get(p, i + 2), F.get(p, i + 4), F.get(p, i + 6))), 1, F.size(p) - WINDOW + 1))

    def covered(hashes: Column) -> Column:
        keyed = F.array_sort(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(keyed, lambda s: let(
            F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.coalesce(
                a["h"] == b["h"], F.lit(False))),
            lambda same: F.zip_with(
                s, F.zip_with(same, F.concat(F.array(F.lit(False)), same), lambda a, b: a | b),
                lambda x, twice: F.when(twice, x["i"]))))
        ordered = F.array_sort(F.filter(starts, lambda i: i.isNotNull()))
        return let(ordered, lambda p: F.aggregate(
            F.zip_with(p, F.slice(p, 2, F.size(p)),
                       lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
            F.lit(0), lambda total, step: total + step))

    repeated = let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(w) > WINDOW, repeated).otherwise(0)


def measures(text: Column) -> Column:
    """Counts over one whole text: by word, by line, symbols and runs of capitals."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1),
                     lambda line: F.length(F.btrim(line, F.lit(WHITESPACE))) > 0)
    by_word = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    by_line = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(by_word.alias("words"), by_line.alias("lines"),
                    F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                    F.regexp_count(text, F.lit(CAPITALS)).cast("long").alias("n_capitals"))


def ledger(docs: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """The kept columns of every row, its measures and ``failed``, one bit per broken rule.

    Repeated rows stay repeated; null and empty texts have zero words and fail
    ``few_words``.  Columns other than ``keep`` are not read.
    """
    measured = docs.select(*keep, measures(F.col(text)).alias("measures"))
    bits = " + ".join(f"IF({rule}, {1 << bit}L, 0L)" for bit, (_, rule) in enumerate(RULES))
    return measured.select(
        *keep, "measures.words.*", "measures.lines.*", "measures.n_symbols", "measures.n_capitals").withColumn("failed", F.expr(bits))


def passes(policy: Policy, failed: str = "failed") -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that fail nothing else.

    The second figure is what dropping the rule would let back in.  Only one
    count per bit pattern leaves each task.
    """
    patterns = rows.groupBy(F.col("failed").bitwiseAND(
        F.lit(policy.mask).cast("long")).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, (name, _) in enumerate(RULES) if name in policy.rules])
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("bits", "n", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0))
                 .alias("failing_only_this")))
