import math
import random
import re
from collections import Counter, defaultdict

from edupanel.llm import divergence as D

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows, min_documents, top_terms):
    """The definition, term by term over every pair."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source, text = lang or "", source or "", text or ""
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text)]
        uses[lang, source].update(found)
        docs[lang].update(set(found))
    out = []
    for lang in docs.keys() | {g[0] for g in uses}:
        kept = [t for t, n in docs[lang].items() if n >= min_documents]
        groups = {s: c for (g, s), c in uses.items() if g == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        each = {s: shares(c) for s, c in groups.items()}
        for s, p in each.items():
            apart = lambda q, t: (p[t] - q[t]) ** 2 // (p[t] + q[t])
            pairs = [(-sum(apart(q, t) for t in kept), o.encode(), o) for o, q in each.items() if o != s]
            terms = [(-apart(whole, t), t.encode(), t) for t in kept if groups[s][t] and p[t] > whole[t]]
            out += [(lang, s, "pair", o, -v, i) for i, (v, _, o) in enumerate(sorted(pairs), 1)]
            out += [(lang, s, "term", t, -v, i) for i, (v, _, t) in enumerate(sorted(terms)[:top_terms], 1)]
    return sorted(out)


def test_equals_the_definition(spark):
    chance = random.Random(3)
    words = ["a", "B", "été", "Ünit", "x1y", "longer", "don't", "z", "q-r", "日本", "und", "the"]
    made = []
    for _ in range(300):
        text = " ".join(chance.choices(words, [math.exp(-i / 4) for i in range(12)], k=chance.randrange(12)))
        made.append((chance.choice(["en", "de", None]), chance.choice(["s1", "s2", "s3", None, ""]), chance.choice([text, text, "the same B text", "", None])))
    made += [("fr", "only", "one text")] * 12 + [("it", "a", "x"), ("it", "b", None)]
    df = spark.createDataFrame([(*r, 1, "t") for r in made], "lang string, source string, text string, value int, term string")
    got = sorted(map(tuple, D.divergence(df, min_documents=5, top_terms=4).collect()))
    assert got == brute_force(made, 5, 4)


def test_empty_table(spark):
    assert D.divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_long_text_is_counted_in_blocks():
    text = "Wort, ähnlich\n" * 200_000
    assert D.count_terms(text.encode()) == {b"wort": 200_000, "ähnlich".encode(): 200_000}
