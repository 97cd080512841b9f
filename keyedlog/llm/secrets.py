"""Secret scan: known secret formats, and weak parts that complete a credential.

A credential often has several parts: an access identifier, a secret and the
endpoint it opens.  A user name, a bare random string or an address alone says
little, so these weak parts are reported only where a complementary part
stands in the same scope, a block of text without a blank line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyedlog.llm.text import let, masked, match_spans, scan

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
#: Kinds that are reported wherever they stand, in the order in which they are listed.
STRONG = ("assign", "access", "hex")
#: Pattern and role of each kind.
KINDS = {
    "assign": (ASSIGN, "secret"),
    "access": (r"AKIA[A-Z0-9]{16,}", "identifier"),
    "hex": (r"[0-9a-f]{24,}", "secret"),
    "user": (r"""(?<![A-Za-z0-9])(?i:user(?:name|_?id)?|login|client_?id|account)["']?\x20*[:=]"""
             r"""\x20*["']?[A-Za-z0-9+/_.@-]{3,}""", "identifier"),
    "random": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])"
               r"(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}+={0,2}+(?![A-Za-z0-9+/_=-])", "secret"),
    "endpoint": (r"(?<![A-Za-z0-9])[a-z][a-z0-9+]{1,20}://[A-Za-z0-9._~:@/?&=%-]{4,}", "endpoint"),
}
SCOPE_BREAK = r"\n[\x20\t\r]*\n"
#: A path of words also looks random, so in an address only a single random segment counts,
#: or what follows a colon or an equals sign.
SEGMENT = (r"(?:^|/)(?=[A-Za-z]*+[0-9])(?=[a-z0-9]*+[A-Z])(?=[A-Z0-9]*+[a-z])"
           r"[A-Za-z0-9]{20,}+(?:$|/)")


def _parts(text: Column) -> Column:
    found = []
    for rank, (kind, (pattern, role)) in enumerate(KINDS.items()):
        spans = match_spans(text, pattern)
        if kind == "assign":
            spans = F.filter(spans, lambda s: F.length(
                F.regexp_extract(s["match"], ASSIGN, 2)) >= 6)
        found.append(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), F.lit(role).alias("role"),
            (_value(text, s) if kind == "random" else F.lit(True)).alias("value"))))
    return F.concat(*found)


def _value(text: Column, s: Column) -> Column:
    """Whether a random string inside an address is more than a part of its path."""
    after = F.when(s["start"] > 0, F.substring(text, s["start"], F.lit(1))).otherwise("")
    return (after.isin(":", "=") & ~s["match"].startswith("//")) | F.regexp_like(s["match"], F.lit(SEGMENT))


def _apart(ordered: Column) -> Column:
    """The parts without random strings that belong to a named part or are a piece of an address."""
    def step(last: Column, p: Column) -> Column:
        end = lambda name, *kinds: F.when(p["kind"].isin(*kinds), p["end"]).otherwise(last[name]).alias(name)
        return F.struct(end("named", "assign", "user"), end("endpoint", "endpoint"))

    ends = scan(ordered, F.struct(F.lit(0).alias("named"), F.lit(0).alias("endpoint")), step)
    inside = lambda p, last: (p["kind"] == "random") & (
        (p["start"] < last["named"]) | ((p["start"] < last["endpoint"]) & ~p["value"]))
    kept = F.zip_with(ordered, ends, lambda p, last: F.when(~inside(p, last), p))
    return F.filter(kept, lambda p: p.isNotNull())


def _before(ordered: Column) -> Column:
    """For each part, where the last complementary part before it starts, or null.

    A pair needs a secret: an address beside a user name opens nothing.
    """
    none = F.lit(None).cast("int")
    secret = lambda p: p["role"] == "secret"
    starts = scan(ordered, F.struct(none.alias("secret"), none.alias("other")), lambda last, p: F.struct(
        F.when(secret(p), p["start"]).otherwise(last["secret"]).alias("secret"),
        F.when(secret(p), last["other"]).otherwise(p["start"]).alias("other")))
    return F.zip_with(ordered, starts, lambda p, last:
                      F.when(secret(p), last["other"]).otherwise(last["secret"]))


def _linked(parts: Column) -> Column:
    """Join each part with the nearest complementary one; drop weak parts without any."""

    def join(ordered: Column) -> Column:
        near = F.zip_with(_before(ordered), F.reverse(_before(F.reverse(ordered))),
                          lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        return F.zip_with(ordered, near, lambda p, o: F.struct(
            p["start"].alias("start"), p["end"].alias("end"), p["kind"].alias("kind"),
            F.when(o["b"].isNull() | (p["start"] - o["a"] <= o["b"] - p["start"]), o["a"])
            .otherwise(o["b"]).alias("partner")))

    joined = let(_apart(F.array_sort(parts)), join)
    return F.filter(joined, lambda p: p["kind"].isin(*STRONG) | p["partner"].isNotNull())


def find_secrets(text: Column) -> Column:
    """All secrets of a whole text: array of (start, end, kind, partner), by start.

    Positions are code points, end exclusive; ``partner`` is where the nearest
    complementary part starts, or null.  A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    # no pattern crosses a line break, so scopes can be scanned one by one
    starts = F.concat(F.array(F.lit(0)), F.transform(match_spans(text, SCOPE_BREAK), lambda s: s["end"]))
    scopes = F.zip_with(F.split(text, SCOPE_BREAK, -1), starts, lambda scope, at: F.struct(
        at.alias("at"), scope.alias("text")))
    found = F.flatten(F.transform(scopes, lambda s: F.transform(
        _linked(_parts(s["text"])), lambda p: F.struct(
            (p["start"] + s["at"]).alias("start"), (p["end"] + s["at"]).alias("end"),
            p["kind"].alias("kind"), (p["partner"] + s["at"]).alias("partner")))))
    # nothing is reported without a secret or an access identifier, which these patterns find
    any_part = "|".join(KINDS[kind][0] for kind in ("assign", "access", "hex", "random"))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,partner:int>>")
    return F.when(F.regexp_like(text, F.lit(any_part)), found).otherwise(none)


def redact(text: Column, mark: str = "<secret>") -> Column:
    """The text with every secret that ``find_secrets`` reports replaced by ``mark``."""
    return let(find_secrets(text), lambda found: masked(text, found, mark))
