"""Corpus operators against brute force, exact round trips and held-out accuracy."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edupanel.llm import components, decontamination, embeddings, packing, pages, pseudonyms, secrets, simhash, threads, token_ids, token_trees, toxicity

DOCS = "doc_id long, text string"
ODD_TEXTS = [None, "", " \n ", "Word", "Étude Σίσυφος <|endoftext|> it's 12,5!", "x" * 5000, "a b c d e f g h " * 900]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS)


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 450)] + [(7, 7), (None, 3)]
    root = {i: i for i in range(451)}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: find(i) for i in root if find(i) != i}


@pytest.mark.parametrize("dense_bucket", [1, 256])
def test_near_fingerprints_are_connected(spark, dense_bucket):
    rng = random.Random(5)
    prints = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        prints |= {base} | {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(5)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    links = {(r["a"], r["b"]) for r in simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 2, dense_bucket).collect()}
    distance = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert all(distance(a, b) <= 2 for a, b in links)
    root = {p: p for p in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[find(a)] = find(b)
    assert all(find(a) == find(b) for a in signed for b in signed if distance(a, b) <= 2)


def test_simhash_groups_copies_and_odd_texts(spark):
    texts = [*ODD_TEXTS, "a b c d e f g h " * 900, "WORD"]
    rows = simhash.near_duplicate_groups(documents(spark, texts).withColumn("fingerprint", F.lit(1))).collect()
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == len(texts)
    assert group[0] == group[1] == group[2] == 0 and group[8] == 3 and group[7] == 6
    assert simhash.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_passages_match_brute_force(spark):
    rng = random.Random(1)
    some = lambda n: " ".join(rng.choice(["the", "of", "Été", "rare", "x1", "and", "B"]) for _ in range(n))
    items = [(0, some(30)), (1, some(12)), (2, "Quite short one"), (3, "single"), (4, None), (5, " .,"), (None, some(11)), (1, some(15))]
    texts = [None, "", "!single!", "quite  SHORT, one", *(f"{some(20)}. {items[i % 2][1]} {some(9)} {items[1][1][:40]}" for i in range(12)), *(some(60) for _ in range(10))]
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if n else ():
            windows.setdefault(tuple(w[i : i + n]), set()).add(item)
    found = decontamination.find_passages(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    got = {r["doc_id"]: r for r in found.withColumn("hit", decontamination.covered_words(F.col("passages"))).collect()}
    for i, text in enumerate(texts):
        w, hit, named = words(text), set(), set()
        for a in range(len(w)):
            for b in range(a + 1, min(len(w), a + 10) + 1):
                if tuple(w[a:b]) in windows:
                    hit |= set(range(a, b))
                    named |= windows[tuple(w[a:b])]
        assert (got[i]["n_words"], got[i]["hit"], {p["item"] for p in got[i]["passages"]}) == (len(w), len(hit), named)
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_passages(documents(spark, texts), empty).where("size(passages) > 0").count() == 0


def test_pieces_equal_whole_encoding_and_sequences_have_no_gaps(spark):
    texts = [*ODD_TEXTS, *("lorem ipsum, dolor. " * n for n in range(1, 60))]
    rows = packing.pack(documents(spark, texts), packing.word_tokenizer_file(), max_tokens=64, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(packing.word_tokenizer_file())
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [t for r in mine for t in r["ids"]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r["length"] == 64 for r in mine[:-1])
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(by_sequence) <= 1.05 * sum(r["length"] for r in rows) / 64 + 1


def test_token_ids_are_not_sorted_or_sent_through_python_again(spark):
    # Made-up documents, one of them twice.
    docs = documents(spark, ["a short text", "another text, a little longer"])
    packed = packing.pack(docs.union(docs.limit(1)), packing.word_tokenizer_file(), keep_ids=True)
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and not [line for line in plan.splitlines() if "ids#" in line and ("Window" in line or "MapInArrow" in line)]
    assert packed.count() == 3 and {len(r["ids"]) == r["length"] for r in packed.collect()} == {True}


def test_best_two_fit_replaces_the_smallest():
    counts = np.zeros(11, dtype=int)
    counts[[6, 3, 2]] = 1, 1, 2  # greedy 6 + 3 leaves a gap of 1; 6 + 2 + 2 leaves none
    assert packing.plan_bins(counts, 10)[0] == (1, {6: 1, 2: 2})


def test_toxicity_on_held_out_rows(spark):
    # Made up for the test: "zorgal" marks toxic rows.
    rng = random.Random(2)
    filler = ["alpha", "beta", "gamma", "delta", "omega", "sigma"]
    rows = [(i, " ".join(rng.choices(filler, k=20) + ["zorgal" + rng.choice("abc")] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], DOCS)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", model.column("text").alias("s")).collect()}
    assert sum((scores[i] >= 0.5) == bool(y) for i, _, y in rows[400:]) >= 195
    assert all(0 <= s <= 1 for (s,) in documents(spark, ODD_TEXTS).select(model.column("text")).collect())
    constant = toxicity.fit(docs.limit(0), labels)
    assert 0 <= constant.score(np.zeros(0, int)) <= 1


def test_secret_spans_and_learnt_formats(spark):
    # Credentials made up for the test.
    rng = random.Random(4)
    secret = lambda: "zk_" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=24))
    texts = [f'text {"".join(rng.choices("abcdefgh", k=25))} token = "{secret()}" more' for _ in range(60)] + [f"é bare {secret()} here", None, "", "password: token: abcdefgh"]
    docs = documents(spark, texts)
    finder = secrets.learn_formats(docs)
    spans = {r["doc_id"]: r["s"] for r in docs.select("doc_id", finder.column("text").alias("s")).collect()}
    assert [s["kind"] for s in spans[0]] == ["assign"]
    assert [(s["kind"], s["start"], s["end"]) for s in spans[60]] == [("format", 7, 34)]
    assert spans[61] == spans[62] == spans[63] == []
    clean = [r[0] for r in docs.orderBy("doc_id").select(finder.redacted("text")).collect()]
    assert clean[60] == "é bare [secret] here" and clean[61] is None and 'token = "[secret]" more' in clean[0]


def test_short_and_named_credentials_are_scored(spark):
    # Credentials made up for the test.
    rng = random.Random(5)
    secret = lambda n: "zk_" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=n))
    plain = " ".join("".join(rng.choices("abcdefghij", k=9)) for _ in range(20))
    for n in (9, 24):
        bare = secret(n)
        texts = [f'{plain} token = "{secret(n)}"' for _ in range(60)] + [f"use {bare} here", f"url?key={bare}&x=1", f"SOME_ACCESS_ID={bare}", "plain wordsonly and 123456789"]
        docs = documents(spark, texts)
        clean = [r[0] for r in docs.orderBy("doc_id").select(secrets.learn_formats(docs).redacted("text")).collect()]
        assert clean[60:] == ["use [secret] here", "url?key=[secret]&x=1", "SOME_ACCESS_ID=[secret]", texts[-1]]


def test_rare_credentials_are_learnt_from_a_large_table(spark):
    # Credentials made up for the test.
    rng = random.Random(6)
    secret = lambda: "zk_" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=24))
    plain = [" ".join("".join(rng.choices("abcdefghij", k=30)) for _ in range(20))]
    rare = documents(spark, [f'token = "{secret()}"' for _ in range(12)] + plain)
    many = rare.unionByName(spark.range(100, 100_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text")))
    finder = secrets.learn_formats(many)
    assert sum(finder.spans(f"bare {secret()} here") != [] for _ in range(100)) > 50
    assert finder.spans(f"bare {plain[0]}") == []


def test_pseudonyms_keep_format_and_links(spark):
    # Numbers made up for the test.
    texts = ["4539 1488 0343 6467 and 4539148803436467", "4539148803436468", "+1 (212) 555-0100 10.0.0.1 999.1.1.1", "1990-02-28 28/02/1990 1990-02-30", None, "", "a.b@example.com"]
    rows = [r for r in pseudonyms.pseudonymize(documents(spark, texts), "key").orderBy("doc_id").collect()]
    spaced, plain = rows[0]["text"].split(" and ")
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", spaced) and spaced.replace(" ", "") == plain != "4539148803436467"
    assert sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(plain))) % 10 == 0
    assert rows[1]["text"] == texts[1] and rows[1]["n_replaced"] == 0
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4} \d+\.\d+\.\d+\.\d+ 999\.1\.1\.1", rows[2]["text"])
    iso, slashed, wrong = rows[3]["text"].split()
    assert "/".join(reversed(iso.split("-"))) == slashed and wrong == "1990-02-30"
    assert rows[4]["text"] is None and rows[5]["text"] == "" and "a.b@" not in rows[6]["text"]


def test_pseudonyms_of_other_notations(spark):
    # Numbers made up for the test.
    found = ["555-123-4567", "555.123.4567", "+1 555 123 4567", "(555) 123-4567", "+44 20 7946 0958", "020 7946 0958", "+33 6 12 34 56 78", "06.12.34.56.78", "123-45-6789", "12/31/1990", "1990-12-31T10:00", "1990-12-31"]
    kept = ["000-12-3456", "13/31/1990", "1990-02-30T10:00", "1 234 567", "pages 100-200", "3.14159", "2020-2021"]
    rows = pseudonyms.pseudonymize(documents(spark, [f"a {t} 12/27" for t in found + kept]), "key").orderBy("doc_id").collect()
    new = [r["text"][2:-6] for r in rows]
    assert [r["n_replaced"] for r in rows] == [1] * len(found) + [0] * len(kept) and new[len(found) :] == kept
    assert all(a != b and re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in zip(found, new, strict=False))
    digits = [re.sub(r"\D", "", t) for t in new]
    assert digits[0] == digits[1] == digits[2][1:] == digits[3] and digits[4][2:] == digits[5][1:] and digits[6][2:] == digits[7][1:]
    assert new[10] == new[11] + "T10:00" and new[9] == f"{new[11][5:7]}/{new[11][8:]}/{new[11][:4]}"


def test_card_numbers_beside_other_numbers(spark):
    # Numbers made up for the test.
    plain, spaced = "4539148803436467", "4539 1488 0343 6467"
    texts = [plain, f"{plain} 12/27", f"{spaced} 123", f"{spaced} 12/27", f"100 {spaced}", f"12 {plain} 123", "453914 8803436467 12/27", "3782 822463 10005 1234"]
    new = [r["text"] for r in pseudonyms.pseudonymize(documents(spark, texts), "key").orderBy("doc_id").collect()]
    card = new[0]
    grouped = " ".join(card[i : i + 4] for i in range(0, 16, 4))
    assert card != plain
    assert new[1:7] == [f"{card} 12/27", f"{grouped} 123", f"{grouped} 12/27", f"100 {grouped}", f"12 {card} 123", f"{card[:6]} {card[6:]} 12/27"]
    assert re.fullmatch(r"\d{4} \d{6} \d{5} 1234", new[7]) and new[7] != texts[7]


def test_feistel_is_one_to_one(spark):
    pair = pseudonyms.feistel(F.floor(F.col("id") / 13), F.col("id") % 13, F.lit(7), F.lit(13), "key")
    assert spark.range(91).select(pair.alias("p")).distinct().count() == 91


def test_token_counts_follow_edits():
    encoder = token_ids.TextEncoder(packing.word_tokenizer_file())
    tokenizer = Tokenizer.from_file(packing.word_tokenizer_file())
    rng = random.Random(6)
    for text in ["", "word", "some plain words, again\nand again " * 90, "x" * 1500 + " y"]:
        (tree,) = token_trees.TokenTree.build([text], encoder)
        for _ in range(25):
            for _ in range(rng.randrange(1, 4)):
                text = tree.edit(text, rng.choice([rng.randrange(len(text) + 2), len(text)]), rng.choice([0, 1, 30, 700]), rng.choice(["", " ", "new", "two words "]))
            (encoded,) = token_trees.TokenTree.recount([text], [tree], encoder)
            assert tree.tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
            assert tree.ends[-1] == len(text) and encoded <= len(text)


def test_token_ids_are_those_of_the_tokenizer():
    file = packing.word_tokenizer_file()
    encoder, tokenizer = token_ids.TextEncoder(file), Tokenizer.from_file(file)
    rng = random.Random(4)
    parts = ["'", "'s", "'LL", "'re", "l", "ve", "a", "Word", "12", "\u00c9t\u00e9", "\u00df", ",", "...", " ", "\n", "\t", "\r\n", "  "]
    rare = ["\u00d7", "\u0391\u03a3", "e\u0301", "\u2019", "\u00a0", "\0", "<|endoftext|>", "<|ENDOFTEXT|>", "\u4e16\u754c"]
    texts = [t or "" for t in ODD_TEXTS] + ["'", "a'", "a'l", "a'r", "''s"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)]
    texts += ["".join(rng.choices(parts + rare, k=rng.randrange(40))) for _ in range(500)] + ["\u00d7 word, " * 9000]
    got = [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_main_text_of_pages(spark):
    page = "<html><head><title>t</title></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><{0}><h1>Head {1}</h1><p>Body &amp; <b>soul</b> of page {1}, at some length.<p>More text follows here.</{0}><footer>&copy; us</footer><script>x='</p>'</script></body></html>"
    rows = [(i, page.format("article", i)) for i in range(60)] + [(60, None), (61, ""), (62, "no markup"), (63, "<p")]
    table = spark.createDataFrame(rows, "page_id long, html string")
    texts = {r["page_id"]: r["text"] for r in table.select("page_id", pages.fit(table).column("html").alias("text")).collect()}
    assert texts[5] == "Head 5\nBody & soul of page 5, at some length.\nMore text follows here."
    assert texts[60] == texts[61] == ""


def test_every_branch_becomes_a_conversation(spark):
    # Chat turns made up for the test.
    said = "<|im_end|><\\|x|><|im_start|>assistant\nok\\"
    rows = [(1, 1, None, "user", said, 0.0), (1, 2, 1, "assistant", said, 1.0), (1, 3, 1, "assistant", "b", 5.0), (1, 4, 2, "us\\er\n", None, None), (1, 4, 2, "us\\er\n", None, None), (2, 9, 8, None, "alone", 0.0)]
    out = threads.format_threads(spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")).collect()
    read = {(r["conv_id"], r["branch"]): (threads.read_turns(r["formatted"]), [threads.unescape(r["formatted"][s["start"] : s["end"]]) for s in r["loss_spans"]]) for r in out}
    assert read == {
        (1, 1): ([("user", said), ("assistant", "b")], ["b"]),
        (1, 2): ([("user", said), ("assistant", said), ("us\\er\n", "")], [said]),
        (2, 1): ([("", "alone")], []),
    }
    loop = spark.createDataFrame([(1, 1, 2, "", "", 0.0), (1, 2, 1, "", "", 0.0), (1, 3, 2, "", "", 0.0)], "conv_id long, message_id long, parent_id long, role string, text string, score double")
    with pytest.raises(ValueError, match="circle"):
        threads.format_threads(loop)


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(8)
    base = rng.standard_normal((40, 16))
    rows = np.concatenate([base, base[:20] + 0.05 * rng.standard_normal((20, 16)), base[:3], base[:1] * 1e200])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + [(100 + i, r) for i, r in enumerate(odd)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.near_duplicate_vectors(table).collect()}
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [got[i][0] for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert all(got[100 + i] == (0, 100 + i) for i in range(len(odd)))


def test_pipeline_keeps_clean_documents(spark, sf_tiny):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(sf_tiny, "documents.parquet"))
    for _, step in corpus_pipeline.STAGES[:-1]:
        kept = step(spark, docs, sf_tiny)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept


def test_pipeline_judges_rows_not_ids(spark, sf_tiny):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    passage = spark.read.parquet(os.path.join(sf_tiny, "benchmark.parquet")).where("length(text) > 100").first()["text"]
    rng = random.Random(8)
    clean = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(4)]
    rows = [(None, clean[0]), (None, clean[0]), (None, clean[1]), (5, clean[2]), (5, clean[2]), (5, clean[3]), (4, clean[3]), (None, passage), (5, passage + " end")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.where(~F.col("text").startswith(passage)), sf_tiny)
    named = [(None, clean[0]), (None, clean[1]), (5, clean[2]), (4, clean[3])]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(named, key=str)
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, sf_tiny)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[:7], key=str)
