"""Personal data: known formats, and the words that give a person away.

Masking an address is not enough when a word beside it appears nowhere else:
whoever knows the word knows the person.  Co-occurrence over the whole corpus
measures this.  For an entity ``e`` (one address, number or card) and a term
``t`` near it, ``PMI(t; e) / -log p(e)`` is the share of the entity's
information that the term discloses: 1 if the term only occurs with the entity,
0 if it says nothing.  Few texts prove little, so the probability of the entity
given the term is the lower end of its confidence interval.  Terms above a
threshold are generalised or removed wherever they stand, also in texts without
the entity.  Copies of a text count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.text import let, masked, match_spans
from keyedlog.session import work_location

_OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Pattern of each kind, in the order in which spans are listed.  Repetitions that cannot
#: give anything back are possessive, and a run is entered only at its start or where the
#: last match ended, so that long runs take linear time.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A cheap test that every text with a match passes.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
SPANS = "array<struct<start:int,end:int,kind:string,match:string>>"
#: Words that can give a person away.
TERM = r"\p{L}{3,}"
#: Up to eight words with what lies between them.
PASSAGE = r"\p{L}++(?:\P{L}++\p{L}++){0,7}+"
#: Characters read on either side of an entity.
NEARBY = 60
#: Standard deviations between an estimate and the lower end of its interval.
CONFIDENCE = 1.96
GENERALIZE = 0.6
REMOVE = 0.9
#: Size of the filter that words pass before they are compared with terms.
FILTER_BITS = 1 << 24


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.regexp_like(match, F.lit(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
    if kind == "card":
        digits = _digits(match)
        return F.when(F.length(digits).between(13, 19),
                      F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def find_formats(text: Column) -> Column:
    """Spans in a known format: array of (start, end, kind, match), by kind, then start.

    Positions are code points, end exclusive.  A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    found = []
    for kind, pattern in KINDS.items():
        spans = F.transform(
            F.filter(match_spans(text, pattern), lambda s: _valid(kind, s["match"])),
            lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                          F.lit(kind).alias("kind"), s["match"].alias("match")))
        found.append(F.when(F.regexp_like(text, F.lit(HINTS[kind])), spans)
                     .otherwise(F.array().cast(SPANS)))
    return F.concat(*found)


def _terms(text: Column, at: Column, end: Column) -> Column:
    """Lower-cased words of three letters or more in ``text[at:end]``, cut words left out."""
    part = F.substring(text, at + 1, end - at)
    whole = F.filter(match_spans(part, TERM), lambda s:
                     ((s["start"] > 0) | (at == 0))
                     & ((s["end"] < end - at) | (end == F.length(text))))
    return F.transform(whole, lambda s: F.lower(s["match"]))


def _around(text: Column, s: Column) -> Column:
    """The terms on both sides of an entity."""
    return F.array_distinct(F.concat(
        _terms(text, F.greatest(s["start"] - NEARBY, F.lit(0)), s["start"]),
        _terms(text, s["end"], F.least(s["end"] + NEARBY, F.length(text)))))


def _entity(s: Column) -> Column:
    value = F.when(s["kind"].isin("card", "phone"), _digits(s["match"])).otherwise(F.lower(s["match"]))
    return F.xxhash64(s["kind"], value)


def _among(terms: DataFrame) -> Column:
    """``FILTER_BITS`` bits as an array of longs, with one set for every term.

    The array has the same size however many terms there are, so every task can
    hold it; more terms only let more other words pass ``_passes``.  Use it in a
    condition: as a column, each row would hold a copy.
    """
    place = terms.select(_place(F.col("term")).alias("place"))
    masks = place.groupBy(F.shiftright("place", 6).alias("id")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("mask"))
    rows = terms.sparkSession.range(FILTER_BITS >> 6).join(masks, "id", "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("mask", F.lit(0).cast("long")).alias("mask"))))
    return rows.agg(F.transform(ordered, lambda x: x["mask"]).alias("bits")).scalar()


def _place(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(FILTER_BITS).cast("long"))


def _passes(bits: Column, term: Column) -> Column:
    """False for most words that are not among the terms that ``bits`` was made of."""
    place = _place(term)
    return F.getbit(F.get(bits, F.shiftright(place, 6).cast("int")), place.bitwiseAND(F.lit(63)).cast("int")) == 1


def _text_terms(text: Column) -> Column:
    """The different lower-cased words of a text; the text is named once, so it is split once."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))


def _at_least(part: Column, whole: Column) -> Column:
    """The lower end of Wilson's interval for a share of ``part`` in ``whole``."""
    z = CONFIDENCE ** 2
    p = part / whole
    return (p + z / (2 * whole) - CONFIDENCE * F.sqrt(
        p * (1 - p) / whole + z / (4 * whole * whole))) / (1 + z / whole)


def _disclosure(n_both: str, n_term: str) -> Column:
    known = F.log(F.col("n") / F.col("n_entity"))
    return F.try_divide(F.log(_at_least(F.col(n_both), F.col(n_term))) + known, known)


def candidate_terms(mentions: DataFrame, n: int) -> DataFrame:
    """(term, n_both, n_entity, n) of terms that may disclose an entity, for ``n`` different texts.

    A term stands in at least as many texts as it does near any entity, so that
    number gives an upper bound of its disclosure; few common words reach it.
    """
    near = mentions.select("hash", "entity", F.explode("near").alias("term")).distinct()
    pairs = near.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("n_both"))
    entities = (mentions.select("hash", "entity").distinct()
                .groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity")))
    least = near.select("hash", "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("n_near"))
    return (pairs.join(entities, "entity").join(least, "term").withColumn("n", F.lit(float(n)))
            .where(_disclosure("n_both", "n_near") >= GENERALIZE)
            .select("term", "n_both", "n_entity", "n").distinct())


def disclosing_terms(texts: DataFrame, candidates: DataFrame, copied: DataFrame) -> DataFrame:
    """(term, disclosure) of the candidates that disclose an entity, counted over all texts.

    Words of the texts whose hash is in ``copied`` leave their task with the
    hash, to count once; all others are summed where they are read.
    """
    copies = _among(copied.select(F.col("hash").alias("term")))
    known = texts.select(F.when(_passes(copies, F.col("hash")), F.col("hash")).alias("copied"), "text")
    held = known.select("copied", F.explode(_text_terms(F.col("text"))).alias("term")).where(
        _passes(_among(candidates), F.col("term")))
    once = F.when(F.col("copied").isNull(), F.col("n")).otherwise(1)
    frequency = (held.groupBy("term", "copied").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("term").agg(F.sum(once).alias("n_term")))
    return (candidates.join(frequency, "term").groupBy("term")
            .agg(F.max(_disclosure("n_both", "n_term")).alias("disclosure"))
            .where(F.col("disclosure") >= GENERALIZE))


def _marked(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(hash, terms) of texts with disclosing terms: every place where one stands, by start.

    To place a word, all words before it are measured, so only passages that hold a term are
    taken apart.  Their length is limited, as each is taken apart once for every such word.
    """
    among = _among(terms)
    holders = texts.select("hash", F.explode(_text_terms(F.col("text"))).alias("term")).where(
        _passes(among, F.col("term"))).select(F.col("hash").alias("term"))
    action = F.when(F.col("disclosure") >= REMOVE, "remove").otherwise("generalize")
    passages = texts.where(_passes(_among(holders), F.col("hash"))).select(
        "hash", F.explode(match_spans(F.col("text"), PASSAGE)).alias("passage")).select(
        "hash", "passage", F.explode(F.regexp_extract_all("passage.match", F.lit(TERM), F.lit(0))).alias("word")).where(
        _passes(among, F.lower("word")))
    at = F.col("passage.start")
    found = passages.select("hash", "passage", F.explode(match_spans(F.col("passage.match"), TERM)).alias("s")).select(
        "hash", (at + F.col("s.start")).alias("start"), (at + F.col("s.end")).alias("end"),
        F.lower("s.match").alias("term")).where(_passes(among, F.col("term"))).distinct()
    return found.join(terms, "term").groupBy("hash").agg(F.array_sort(F.collect_list(
        F.struct("start", "end", action.alias("kind")))).alias("terms"))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, ``formats`` (see ``find_formats``) and ``terms``.

    ``terms`` holds every occurrence of the words that disclose an entity, as
    (start, end, kind), where kind is ``remove`` or ``generalize``.  Repeated
    rows stay repeated; null keys and null texts keep their row, without terms
    for the null text.

    Texts are read three times but never shuffled or stored: copies are told by
    their hash, and only words that may disclose something leave their text.
    """
    spark = docs.sparkSession
    folder = work_location(spark, "personal-data")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Written first, so that Spark knows the size when it plans the next join."""
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    t = F.col("text")
    texts = docs.select(F.col(key).alias("key"), F.unhex(F.md5(text)).alias("hash"), F.col(text).alias("text"))
    described = F.transform(find_formats(t), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["match"].alias("match"),
        _entity(s).alias("entity"), _around(t, s).alias("near")))
    rows = stored(texts.select("key", "hash", described.alias("found")), "rows")
    texts = texts.select("hash", "text").where("text IS NOT NULL")
    n = rows.select("hash").dropna().distinct().count()
    mentions = rows.select("hash", F.explode("found").alias("s")).select("hash", "s.entity", "s.near")
    candidates = stored(candidate_terms(mentions, n), "candidates")
    copied = rows.dropna(subset="hash").groupBy("hash").count().where("count > 1")
    terms = stored(disclosing_terms(texts, candidates, copied), "terms")
    marked = stored(_marked(texts, terms), "marked")
    formats = F.transform("found", lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "kind", "match")]))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    return rows.join(marked, "hash", "left").select(
        F.col("key").alias(key), formats.alias("formats"), F.coalesce("terms", none).alias("terms"))


def sanitize(text: Column, formats: Column, terms: Column) -> Column:
    """The text with entities and disclosing terms masked by what they are."""
    spans = F.concat(*[F.transform(x, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"))) for x in (formats, terms)])
    return let(spans, lambda s: masked(text, s, "<personal>"))
