"""Language identification for documents that may mix languages.

Each language has a model of character trigrams.  A document is a mixture: every
word comes from one of its languages, with unknown shares.  Expectation
maximisation estimates the shares from the words' likelihoods, and a penalised
likelihood decides how many languages the document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.arrow import small_batches
from keyedlog.llm.text import sample

BUCKETS = 1 << 15
#: Number of labelled documents that the models are learned from, chosen by a hash of their text.
SAMPLE = 4_000
ROUNDS = 8
#: Log likelihood that each further language must add, per logarithm of the number of words.
PENALTY = 3.0
RESULT = "struct<lang:string,score:double,languages:array<string>,shares:array<double>>"


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all texts, where each word's begin, and each text's number of words.

    A word is a run of letters between marks of its beginning and end; case is ignored.
    """
    joined = " \n ".join(t.lower().replace("\n", " ") for t in texts) + " "
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    known = np.unique(code)
    kinds = np.fromiter((chr(c).isalpha() for c in known), bool, len(known))
    letter = kinds[np.searchsorted(known, code)]
    text = np.cumsum(code == 10)
    code = np.where(letter, code, 32).astype(np.uint64)
    before = np.concatenate([[32], code[:-1]]).astype(np.uint64)
    after = np.concatenate([code[1:], [32]]).astype(np.uint64)
    gram = ((before * np.uint64(0x1F123BB5) + code) * np.uint64(0x9E3779B1) + after) \
        * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 15)
    start = letter & ~np.concatenate([[False], letter[:-1]])
    return gram[letter].astype(np.int64), np.flatnonzero(start[letter]), text[start]


@dataclass
class Models:
    """Log probabilities of trigram buckets, one column per language."""

    languages: list[str]
    logs: np.ndarray

    @classmethod
    def learn(cls, texts: list[str], languages: list[str]) -> Models:
        names = sorted(set(languages))
        counts = np.full((BUCKETS, len(names)), 0.1)
        for i, name in enumerate(names):
            own = [t for t, lang in zip(texts, languages, strict=True) if lang == name]
            counts[:, i] += np.bincount(_words(own)[0], minlength=BUCKETS)
        return cls(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))

    def shares(self, logs: np.ndarray, allowed: np.ndarray, text: np.ndarray, n: int
               ) -> tuple[np.ndarray, np.ndarray]:
        """Language shares and log likelihood of each text, with only some languages allowed."""
        share = allowed / np.maximum(allowed.sum(axis=1, keepdims=True), 1)
        size = np.maximum(np.bincount(text, minlength=n), 1)[:, None]
        top = logs.max(axis=1)
        likely = np.exp(logs - top[:, None])
        first = np.flatnonzero(np.diff(text, prepend=-1))
        for _ in range(ROUNDS):
            joint = share[text] * likely
            total = np.maximum(joint.sum(axis=1), 1e-30)
            share = np.zeros_like(share)
            share[text[first]] = np.add.reduceat(joint / total[:, None], first, axis=0)
            share /= size
        total = np.log(np.maximum((share[text] * likely).sum(axis=1), 1e-30)) + top
        return share, np.bincount(text, total, minlength=n)

    def infer(self, texts: list[str]) -> list[dict]:
        """The main language, its share, and all languages of each text with their shares."""
        n = len(texts)
        grams, starts, text = _words(texts)
        best = np.zeros((n, len(self.languages)))
        if len(starts) and self.languages:
            logs = np.add.reduceat(self.logs[grams], starts, axis=0).astype(np.float64)
            size = np.bincount(text, minlength=n)
            full, _ = self.shares(logs, np.ones_like(best), text, n)
            rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
            most = np.full(n, -np.inf)
            for k in range(1, len(self.languages) + 1):
                share, fit = self.shares(logs, (rank < k) * 1.0, text, n)
                fit = fit - PENALTY * (k - 1) * np.log(size + 1)
                better = fit > most
                best[better], most[better] = share[better], fit[better]
        out = []
        for share in best:
            order = [i for i in np.argsort(-share, kind="stable") if share[i] > 0]
            out.append({"lang": self.languages[order[0]] if order else "und",
                        "score": min(float(share[order[0]]), 1.0) if order else 0.0,
                        "languages": [self.languages[i] for i in order],
                        "shares": [float(share[i]) for i in order]})
        return out


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Models:
    """Models from a bounded sample of labelled rows; rows without text or language are left out."""
    known = labelled.select(F.col(text).alias("t"), F.col(lang).alias("l")).dropna()
    rows = sample(known, "t", SAMPLE).toPandas()
    return Models.learn(rows["t"].tolist(), rows["l"].tolist())


def _inferrer(models: Broadcast):
    @F.arrow_udf(RESULT)
    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()),
                          ("languages", pa.list_(pa.string())), ("shares", pa.list_(pa.float64()))])
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            out = [r for at in range(0, len(texts), 50) for r in models.value.infer(texts[at:at + 50])]
            yield pa.array(out, kind)

    return infer


def identify(docs: DataFrame, models: Models, text: str = "text") -> Column:
    """A column of language, score, and all languages with their shares.

    The language is ``und`` and the score 0 if the text is null or has no letter.
    """
    small_batches(docs)
    return _inferrer(docs.sparkSession.sparkContext.broadcast(models))(F.col(text))
