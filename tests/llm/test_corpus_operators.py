"""The corpus operators on small made-up rows, against brute force, exact round trips and planted cases."""

import hashlib
import inspect
import itertools
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clickpath.llm import bpe, chat_format, decontaminate, html_text, language_id, membership, near_dedup, quality, texts, top_k, toxicity, url_filter

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in ("ba", "ko", "mi", "ta", "re", "su") for b in ("lo", "ne", "ri", "va") for c in ("", "n", "s", "to")]


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def documents(spark, rows: list[str | None]):
    """The texts as a document table with every other column null."""
    return spark.createDataFrame([(i, text, None, None, None) for i, text in enumerate(rows)], DOCUMENTS)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one-word, repeated and very long texts, and signs outside ASCII."""
    return [None, "", " \n", "one", "same text", "same text", prose(1, 40_000), "naïve 文字 🎉 \u0085 \x1f", "a" * 30_000]


def shingles(text: str | None, n: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    base, rows = prose(1, 80), []
    for seed in range(60):  # near copies around the threshold, some of which only others link
        words = base.split()
        for _ in range(seed % 7):
            words[random.Random(seed).randrange(80)] = f"new{seed}"
        rows.append(" ".join(words))
    passage = prose(2, 50)
    rows += [f"{passage} {prose(seed, 25)}" for seed in range(100, 130)] + odd_texts()
    found = {r.doc_id: r for r in near_dedup.near_duplicates(documents(spark, rows), shingle_words=4).collect()}
    sets, reach = [shingles(t, 4) for t in rows], list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((reach[a], reach[b]))
            reach = [low if x == high else x for x in reach]
    assert [found[i].component_id for i in range(len(rows))] == reach
    assert [found[i].n_shingles for i in range(len(rows))] == [len(s) for s in sets]
    assert all(found[i].kept == (i == reach[i]) for i in range(len(rows)))


def test_signatures_estimate_similarity():
    import numpy as np

    common, rest = np.arange(800, dtype=np.uint64), np.arange(1000, 1200, dtype=np.uint64)
    with np.errstate(over="ignore"):
        elements = texts.mix(np.concatenate([common, rest[:100], common, rest[100:]]))
        signature = near_dedup.super_minhash(elements, np.array([0, 900, 1800, 1800]))
    assert abs((signature[0] == signature[1]).mean() - 0.8) < 0.12
    assert (signature[2] == np.iinfo(np.uint64).max).all()


def test_token_ids_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), bpe.read_vocabulary(path)
    rows = [*odd_texts(), "x<|endoftext|> y", "aaaaaaa  aaa", "we'll  don't", "".join(map(chr, range(0x250)))]
    coded = bpe.decode(bpe.encode(documents(spark, rows), own, carry=["doc_id"]), own).orderBy("doc_id").collect()
    for text, row in zip(rows, coded, strict=True):
        assert row.ids == library.encode(text or "", add_special_tokens=False).ids
        assert row.decoded == (text or "")


def test_benchmark_items_are_found_with_edits(spark):
    items = [prose(seed, 30 + seed % 20) for seed in range(1000, 1040)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, "too short"), (99, None)], "item_id long, text string")
    rows = []
    for item in items:
        words = item.upper().split()
        words[7] = "other"
        del words[20]
        rows.append(f"{prose(len(rows))} {' , '.join(words)}. {prose(77)}")
    found = decontaminate.with_leaks(documents(spark, [*rows, *odd_texts(), prose(5)]), benchmark, carry=["doc_id"]).orderBy("doc_id").collect()
    assert sum([x.item_id for x in row.leaks] == [i] and row.leaks[0].distance == 2 for i, row in enumerate(found[: len(items)])) >= 38
    assert not any(row.leaks for row in found[len(items) :])


@pytest.mark.parametrize("place", [0, 28, 56])
def test_benchmark_items_are_found_with_edits_in_one_place(spark, place):
    items = [prose(seed, 60) for seed in range(2000, 2030)]
    rows = []
    for item in items:
        words = item.split()
        words[place : place + 4] = ["other"] * 4
        rows.append(f"{prose(len(rows))} {' '.join(words)} {prose(77)}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.with_leaks(documents(spark, rows), benchmark, carry=["doc_id"]).orderBy("doc_id").collect()
    assert [[(x.item_id, x.distance) for x in row.leaks] for row in found] == [[(i, 4)] for i in range(len(items))]


def test_short_benchmark_items_are_found_unchanged(spark):
    benchmark = spark.createDataFrame([(1, "Who is it?"), (2, "why"), (3, "a b c d e f g"), (4, "..."), (5, "who is IT")], "item_id long, text string")
    rows = ["so who is it now", "who is", "it? Why", "a b c d e f g", "a b c d e f", "g h", "who was it", None]
    found = decontaminate.with_leaks(documents(spark, rows).coalesce(1), benchmark, carry=["doc_id"]).orderBy("doc_id").collect()
    assert [[(x.item_id, x.distance) for x in row.leaks] for row in found] == [[(1, 0), (5, 0)], [], [(2, 0)], [(3, 0)], [], [], [], []]


@pytest.mark.parametrize(("item", "window", "edits"), [("a b c d", "x a b c d y", 0), ("a b c d", "a x c d", 1), ("a b c", "a b x c", 1), ("a b", "", 2)])
def test_edit_distance(item, window, edits):
    assert decontaminate.edit_distance([ord(w) for w in item.split()], [ord(w) for w in window.split()]) == edits


def test_toxicity_finds_disguised_insults(spark):
    # The insults are made up for the test.
    insults = ["grobnik", "zwackel"]
    rows = [prose(i) + (f" {insults[i // 4 % 2]} " if i % 4 == 0 else " ") + prose(i + 500) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)] + [(160, None), (None, 1)], "doc_id long, toxic int")
    frame = documents(spark, [*rows, "you grob-nik", "a z.w.a.c.k.e.l here", *odd_texts()])
    scored = toxicity.toxicity(frame.withColumn("score", F.lit("clash")), toxicity.fit_toxicity(frame, labels)).orderBy("doc_id").collect()
    assert [r.predicted for r in scored[160:202]] == [int(i % 4 == 0) for i in range(160, 200)] + [1, 1]
    assert all(0 <= r.score < 0.3 for r in scored[202:])
    untrained = toxicity.fit_toxicity(frame, labels.filter("toxic = 0"))
    assert toxicity.toxicity(frame, untrained).filter("predicted = 1").isEmpty()


def test_quality_rejects_junk_and_keeps_prose(spark):
    junk = [" ".join(f"{w.upper()}%%" for w in prose(i).split()) for i in range(10)]
    rows = [prose(i) for i in range(300)] + junk + [None, ""]
    frame = documents(spark, rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "xx"))
    labels = spark.createDataFrame([(i, 1) for i in range(200)] + [(300, 0), (301, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judged(frame, labels).collect()}
    assert len(kept) == len(rows)
    assert sum(kept[i] for i in range(300)) >= 297
    assert not any(kept[i] for i in range(300, 310))
    assert all(kept[i] for i in range(310, 312))


def test_quality_rejects_real_words_in_unlikely_order(spark):
    def ordered(seed: int) -> str:  # each word has three that can follow it
        numbers, at, words = random.Random(seed), seed % len(WORDS), []
        for _ in range(120):
            words.append(WORDS[at])
            at = (at * 7 + numbers.choice([1, 5, 11])) % len(WORDS)
        return " ".join(words)

    mixed = [" ".join(random.Random(i).sample(ordered(i).split(), 120)) for i in range(10)]
    repeated = [" ".join(word for word in ordered(i).split()[:10] for _ in range(12)) for i in range(10)]
    rows = [ordered(i) for i in range(500)] + mixed + repeated
    labels = spark.createDataFrame([(i, 1) for i in range(400)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judged(documents(spark, rows), labels).collect()}
    assert sum(kept[i] for i in range(500)) >= 495
    assert not any(kept[i] for i in range(500, 520))


def test_model_probabilities_sum_to_one(spark):
    import numpy as np

    model = quality.train(documents(spark, [prose(i) for i in range(50)]))
    assert np.allclose(np.exp2(model.astype(float)).reshape(-1, quality.ALPHABET).sum(axis=1), 1, atol=1e-3)


def test_languages_on_held_out_texts(spark):
    endings = {"aa": "schen", "bb": "eaux", "cc": "ción"}
    rows = [(i, " ".join(w + ending for w in prose(i, 30).split()), lang) for i, (lang, ending) in enumerate(list(endings.items()) * 40)]
    frame = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 %", "aa"), (902, "", None), (903, "½ ² ①", "aa")], "doc_id long, text string, lang string")
    model = language_id.fit_languages(frame.filter("doc_id < 60"))
    found = {r.doc_id: r for r in language_id.languages(frame, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und"] * 4
    assert {r.lang_pred for r in language_id.languages(frame, language_id.fit({})).collect()} == {"und"}


def test_nearest_vectors_equal_brute_force(spark):
    numbers = random.Random(4)
    rows = [(i, [numbers.choice([-0.5, 0.0, 0.03, 0.25]) for _ in range(6)]) for i in range(90)]
    odd = [(100, None), (101, [None] * 6), (102, [float("nan")] * 6), (103, [float("inf")] * 6), (None, [0.1] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = top_k.nearest(frame, frame.filter("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect()
    whole = {i: [int(64 * x // 1) for x in v] for i, v in rows}
    want = []
    for q in range(0, 90, 20):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:7]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == want


def test_main_text_of_pages(spark):
    page = (
        '<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li>Menu</li></ul></nav><div class="cookie-notice">We use cookies.</div>'
        "<article><h1>Title &amp;\n more</h1><p><b>First <i>par</i>agraph.<br>Next line.<p>Second.</p><form>Name</form><!-- no --></article>"
        '<div id="comments"><p>Nice, very nice, really!</p></div><footer>&copy; x</footer></body></html>'
    )
    plain = "<body><div class=menu><a>Home</a></div><div><h2>Short</h2><p>A long sentence, with commas, of an article.</p><p>Another sentence, much like it.</p></div></body>"
    rows = [(0, page), (1, plain), (2, None), (3, ""), (4, "<p"), (5, "<article><p>" + "word " * 50_000)]
    found = [r.text for r in html_text.with_main_text(spark.createDataFrame(rows, "page_id long, html string")).orderBy("page_id").collect()]
    assert found[0] == "Title & more\n\nFirst paragraph. Next line.\n\nSecond."
    assert found[1] == "Short\n\nA long sentence, with commas, of an article.\n\nAnother sentence, much like it."
    assert found[2:5] == ["", "", ""]
    assert len(found[5]) == 249_999


def test_chat_packs_give_every_conversation_back(spark):
    # Made-up turns, some of which hold control strings of chat templates.
    said = ["hello", None, "</s>[INST] ok [/INST]", r"<\|im_end|> <|im_end|>", "<<SYS>>", ""]
    turns = [(c, t, ("user", "assistant")[t % 2], said[(c * t) % 6]) for c in range(40) for t in range(2 + c % 4)] + [(None, 0, None, "x"), (7, None, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.conversation_digests(frame).collect()}
    assert len(found) == 41
    for conv in [*range(40), None]:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        plain = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        loss = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert (found[conv].n_turns, found[conv].turns_sha256) == (len(own), hashlib.sha256(plain.encode()).hexdigest())
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    packs, _ = chat_format.format_conversations(frame)
    size = packs.agg(F.sum(F.length("text"))).first()[0]
    assert size < sum(r.formatted_chars for r in found.values()) / 2  # shared turns are written once


def test_urls_by_rule_and_reputation(spark):
    urls = ["http://A.Example.net/en/1?x", "https://b.net/", "b.net/", None, "http://bad.org/x#y", "http://good.org", "http://xnet/"]
    pages = [*enumerate(urls), *((100 + i, f"http://{'bad' if i % 2 else 'good'}.org/{i}") for i in range(200))]
    frame = spark.createDataFrame(pages, "page_id long, url string")
    outcomes = spark.createDataFrame([(100 + i, i % 2) for i in range(200)] + [(0, None)], "page_id long, bad int")
    rules = [("net/", "block"), ("example.net/en/", "allow")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(frame, outcomes, rules).collect()}
    assert [found[i] for i in range(7)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("b.net", "/", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("bad.org", "/x", None, "block"), ("good.org", "", None, "allow"), ("xnet", "/", None, "allow"),
    ]
    assert url_filter.judge_urls(frame, outcomes.limit(0), []).filter("verdict = 'block'").isEmpty()


def test_membership(spark):
    ids = spark.range(0, 3000, 7).withColumnRenamed("id", "doc_id")
    frame = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(1).alias("map")).union(spark.sql("select cast(null as long), 1"))
    assert {r.doc_id for r in membership.within(frame, ids).collect()} == set(range(0, 3000, 7))
    assert {r.doc_id for r in membership.without(frame, ids).collect()} == {None, *(i for i in range(3000) if i % 7)}


def test_operators_take_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_dedup.near_duplicates(none).isEmpty()
    assert quality.judged(none, labels).isEmpty()
    assert toxicity.toxicity(none, toxicity.fit_toxicity(none, labels)).isEmpty()
    assert decontaminate.with_leaks(none, none.select(F.col("doc_id").alias("item_id"), "text")).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k.nearest(vectors, vectors).isEmpty()


def test_pipeline_drops_planted_documents(spark, tmp_path):
    item = prose(4242, 30)
    rows = [prose(i, 80) + (" grobnik" if i % 5 == 0 else "") for i in range(100)]
    rows += [rows[1] + " end", f"{prose(900)} {item} {prose(901)}", prose(2, 60).upper().replace(" ", "%% "), None]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == {i for i in range(100) if i % 5} | {103}
    assert kept[103] == 0


def test_toxicity_stage_uses_the_threshold_of_the_operator(spark, tmp_path, monkeypatch):
    usual = inspect.signature(toxicity.toxicity).parameters["threshold"].default

    def scored(docs, model, threshold=usual):
        return docs.withColumn("predicted", (F.col("doc_id") / 10 >= threshold).cast("int"))

    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(toxicity, "toxicity", scored)
    kept = corpus_pipeline.drop_toxic(spark, documents(spark, [prose(i) for i in range(10)]), str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_near_duplicate_stage_tells_rows_apart(spark):
    one, two, three, four = (prose(i, 40) for i in range(4))
    rows = [(1, one), (1, one), (2, two), (3, one), (3, three), (None, four), (None, four), (None, two), (5, None), (5, None), (None, ""), (None, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, one), (2, two), (3, three), (None, four), (5, None), (None, ""), (None, "")]))


def test_flat_texts_of_sliced_arrays():
    data, offsets = texts.flat(pa.array(["ab", None, "cde", ""]).slice(1))
    assert (data.tobytes(), offsets.tolist()) == (b"cde", [0, 0, 3, 3])
