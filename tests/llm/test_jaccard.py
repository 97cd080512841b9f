"""Similar texts against a comparison of all pairs."""

import random
import re
from pathlib import Path

from pyspark.sql import functions as F

from keyedlog.llm import jaccard
from keyedlog.llm.graph import components
from keyedlog.session import checkpoint_root


def plain(rows, shingle=3, percent=90):
    """Shingle set sizes and smallest reachable ids, from all pairs."""
    sets = []
    for _, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(words[i:i + shingle]) for i in range(max(len(words) - shingle + 1, 1))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    where = {}
    for i, s in enumerate(sets):
        for g in s:
            where.setdefault(g, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for g in s for j in where[g] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(key, least.get(find(i), key))
    return sorted((key, len(sets[i]), least[find(i)]) for i, (key, _) in enumerate(rows))


def found(docs, **options):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in jaccard.link(docs, **options).collect())


def test_equals_all_pairs_over_a_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    assert found(docs) == plain([tuple(r) for r in docs.collect()])


def test_equals_all_pairs_in_families_of_copies(spark, monkeypatch):
    """Chains of edits: neighbours are linked, the ends of a chain are not."""
    monkeypatch.setattr(jaccard, "BLOCK", 7)
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(400)}"
    rows = [(-1, None), (-2, ""), (-3, " \n"), (-4, "Two Words"), (-5, "two  words\n"), (-6, "two")]
    passage = [word() for _ in range(60)]
    for family in range(12):
        text = [word() for _ in range(120)] + passage
        for copy in range(25):
            rows.append((family * 100 + copy, " ".join(text)))
            if copy % 3:
                text = list(text)
                for _ in range(rng.randrange(1, 4)):
                    text[rng.randrange(120)] = word()
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, r[0]) for r in rows], "doc_id long, text string, node long")
    assert found(docs) == plain(rows)
    assert found(docs, shingle=5, percent=80) == plain(rows, 5, 80)


def test_only_texts_of_like_size_stay_on_a_page(spark):
    rng = random.Random(2)
    rows = sorted({(n, rng.randrange(1, 400), rng.randrange(30)) for n in range(300)})
    fits = lambda a, b: 90 * max(a, b) <= 100 * min(a, b)
    want = {(a, b) for a, m, p in rows for b, n, q in rows if a < b and p == q and fits(m, n)}
    pages = {}
    for r in jaccard._by_size(spark.createDataFrame(rows, "node long, size long, page long"),
                              lambda a, b: 90 * F.greatest(a, b) <= 100 * F.least(a, b)).collect():
        pages.setdefault(r.page, []).append((r.node, r.size))
    got = {(a, b) for page in pages.values() for a, m in page for b, n in page if a < b and fits(m, n)}
    assert got == want
    assert {node for page in pages.values() for node, _ in page} == {node for pair in want for node in pair}


def test_only_the_table_behind_the_result_stays_stored(spark):
    shared = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(shared.glob("similar-texts-*/*"))
    rows = [(n, " ".join(f"w{k}" for k in range(n % 3, 60))) for n in range(9)] + [(9, "other words"), (10, None)]
    linked = jaccard.link(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {f.name for f in set(shared.glob("similar-texts-*/*")) - before} == {"rows"}
    for _ in range(2):
        assert sorted(tuple(r) for r in linked.collect()) == plain(rows)


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == []


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
