import math
import random
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logloom.llm import language_model, personal_data, toxicity, url_filter
from tests.helpers import collect


def test_urls(spark):
    urls = [None, "", "no scheme", "http://A.NET", "http://a.Net/x://y?q", "ftp://x.example.net/en/?a#b",
            "a://b://c/d", "http://org/fr/é\nx", "://notnet/en/", "https://example.com/de/1",
            "https://example.com/de/1"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(pages).collect()}
    assert got == {
        0: ("", "", None), 1: ("", "", None), 2: ("", "", None), 3: ("a.net", "", None),
        4: ("a.net", "/x://y", "net/"), 5: ("x.example.net", "/en/", "example.net/en/"),
        6: ("b:", "//c/d", None), 7: ("org", "/fr/é\nx", "org/fr/"), 8: ("notnet", "/en/", None),
        9: ("example.com", "/de/1", "example.com/de/"), 10: ("example.com", "/de/1", "example.com/de/")}
    assert url_filter.judge_urls(pages.where("page_id < 0")).count() == 0


def test_url_classifier_on_held_out_urls(spark):
    rows = [(i, f"http://{'casino' if i % 2 else 'school'}{i}.example/p{i}", "block" if i % 2 else "allow")
            for i in range(300)]
    table = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    judged = url_filter.judge_urls(table.where("page_id >= 200"), [], table.where("page_id < 200"))
    assert judged.join(table.select("page_id", F.col("verdict").alias("label")), "page_id").where(
        "verdict = label").count() >= 95


def test_url_classifier_learns_beside_often_repeated_urls(spark):
    rows = [(i, f"http://{'casino' if i % 2 else 'school'}{i}.example/p{i}", "block" if i % 2 else "allow")
            for i in range(300)]
    table = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    labelled = table.where("page_id < 200").select("url", "verdict")
    first = labelled.orderBy(F.xxhash64("url")).limit(1)
    copies = first.crossJoin(spark.range(url_filter.TRAINING_ROWS))
    same_page = copies.select(F.concat("url", F.lit("?visit="), "id"), "verdict")
    for repeated in copies.drop("id"), same_page:
        judged = url_filter.judge_urls(table.where("page_id >= 200"), [], labelled.union(repeated))
        assert judged.join(table.select("page_id", F.col("verdict").alias("label")), "page_id").where(
            "verdict = label").count() >= 95


def test_personal_data(spark, odd_documents):
    # Addresses and numbers are made up for the test.
    text = ("write to a.b@mail.example, call +1 (456) 555-2186 or 456-555-2186, "
            "from 10.0.0.255 not 10.0.0.256; order 998-555-2177; card 4111 1111 1111 1111")
    docs = spark.createDataFrame([(1, text)] * 30, "doc_id long, text string")
    field = personal_data.train(docs)
    found = [(personal_data.KINDS[k], text[a:b], p) for k, a, b, p in personal_data.find_spans(text, field)]
    assert found == [("email", "a.b@mail.example", True), ("phone", "+1 (456) 555-2186", True),
                     ("phone", "456-555-2186", False), ("ip", "10.0.0.255", True),
                     ("card", "4111 1111 1111 1111", True)]
    spans = personal_data.personal_data(spark, field)
    clean = docs.limit(1).select(personal_data.redacted(F.col("text"), spans("text"))).first()[0]
    assert clean.startswith("write to [email], call [phone] or [phone], from [ip] not 10.0.0.256;")
    assert odd_documents.select(spans("text").alias("s")).where("size(s) > 0").count() == 0
    assert personal_data.find_spans(text, personal_data.train(docs.limit(0)))


def toxic_rows(count):
    draw = random.Random(4)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    for i in range(count):
        text = draw.choices(words, k=30)
        if i % 4 == 0:  # insults more often aim at one group, as in biased labels
            text += [draw.choice(["idiot", "scum", "moron"]), draw.choice(["women"] * 9 + ["men"])]
        elif i % 4 == 1:
            text += [draw.choice(["women"] + ["men"] * 9)]
        yield i, " ".join(text), int(i % 4 == 0)


def test_toxicity_ignores_which_group_is_named(spark, odd_documents):
    rows = spark.createDataFrame(list(toxic_rows(800)), "doc_id long, text string, toxic int")
    docs, labels = rows.drop("toxic"), rows.select("doc_id", "toxic").where("doc_id < 600")
    model = toxicity.train(docs, labels)
    score = toxicity.toxicity(spark, model)
    right = rows.where("doc_id >= 600").where((score("text") >= 0.7) == (F.col("toxic") == 1)).count()
    assert right >= 195
    texts = spark.createDataFrame([("the women",), ("the men",)], "text string")
    women, men = [r[0] for r in texts.select(score("text")).collect()]
    assert abs(women - men) < 0.05
    scores = [r[0] for r in odd_documents.select(score("text")).collect()]
    assert len(scores) == 12 and all(0 <= s < 0.7 for s in scores)
    nothing = toxicity.toxicity(spark, toxicity.train(docs, labels.limit(0)))
    assert docs.limit(1).select(nothing("text")).first()[0] == 0.5


def test_words_are_runs_of_letters_in_every_script():
    characters = [chr(code) for code in range(sys.maxunicode + 1)]
    text = "".join(f"a{character}b " for character in characters)
    assert toxicity.different_words(text) == set(re.findall(r"[^\W\d_]+", text.lower()))
    assert toxicity.different_words("Don't  stop_2day\u00a0ΟΔΟΣ café") == {
        "don", "t", "stop", "day", "οδος", "café"}
    assert toxicity.different_words(None) == toxicity.different_words(" 12\n") == set()


def test_words_have_only_features_that_the_model_knows():
    known = toxicity.WordFeatures(toxicity.ToxicityModel(0.0, {"ugly": 1.0, "ugli*": 1.0, "uglies*": 1.0, "so": 1.0}))
    found = {word: known[word] for word in ("ugly", "ugliest", "uglier", "ugli", "so", "some", "s", "")}
    assert found == {"ugly": ("ugly",), "ugliest": ("ugli*", "uglies*"), "uglier": ("ugli*",), "ugli": (),
                     "so": ("so",), "some": (), "s": (), "": ()}


def test_tokens_of_learned_texts_are_not_shuffled_to_score_their_words(spark, documents, monkeypatch):
    texts = ["a b c", "a b c", "", None, "b a", "c c new a", "a b c a"]
    docs = documents(texts).select(F.xxhash64("text").alias("row"), (F.col("doc_id") < 5).alias("learned"),
                                   language_model.token_hashes(F.col("text")).alias("tokens"))
    model = language_model.train(docs.where("learned"))
    score_words, plans = language_model.score_words, []

    def planned(texts, *others):
        plans.append(texts._jdf.queryExecution().sparkPlan().toString())
        return score_words(texts, *others)

    monkeypatch.setattr(language_model, "score_words", planned)
    plain = language_model.score_texts(docs, model)
    assert collect(language_model.score_texts(docs, model, learned=F.col("learned"))) == collect(plain)
    learned = docs.where("learned")
    assert collect(language_model.score_texts(learned, model, learned=F.lit(True))) == collect(
        language_model.score_texts(learned, model))
    assert ["Join" in plan for plan in plans] == [True, True, False, True]


def test_language_model_is_normalised_and_beats_single_words(spark, documents, odd_documents):
    draw = random.Random(5)
    texts = []
    for _ in range(400):
        word, text = "a", []
        for _ in range(30):
            word = draw.choice({"a": "bc", "b": "cd", "c": "da"}.get(word, "ab"))
            text.append(word)
        texts.append(" ".join(text))
    tokens = language_model.token_hashes(F.col("text")).alias("tokens")
    docs = documents(texts).select(F.col("doc_id").alias("row"), tokens)
    model = language_model.train(docs.where("row < 300"))
    words = {r.word: r for r in model.words.collect()}
    gains: dict[int, dict[int, float]] = {}
    for r in model.bigrams.collect():
        gains.setdefault(r.previous, {})[r.word] = r.gain
    for previous, gain in gains.items():
        backoff = words[previous].log_backoff
        total = 10 ** (model.log_unknown + backoff) + sum(
            10 ** (r.log_p + backoff + gain.get(w, 0.0)) for w, r in words.items())
        assert total == pytest.approx(1)
    held = language_model.score_texts(docs.where("row >= 300"), model).agg(
        F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert held[2] == 3100 and held[0] > 0.75 * held[1]
    # Repeated rows add up, in however many parts the model is looked up.
    scores = "row", "n_tokens", "n_known", "score"
    once = language_model.score_texts(docs, model).select(*scores).orderBy("row").toPandas()
    twice = language_model.score_texts(docs.union(docs), model, parts=7).select(*scores).orderBy("row").toPandas()
    assert twice["row"].equals(once["row"])
    assert (twice - 2 * once).drop(columns="row").abs().to_numpy().max() < 1e-9

    counts = Counter(w for text in texts[:300] for w in [*text.split(), ""])
    total = sum(counts.values())
    by_hand = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                  for w in ["a", "new", ""])
    odd = documents(["A\tnew", None]).select(F.col("doc_id").alias("row"), tokens)
    first, second = language_model.score_texts(odd, model).orderBy("row").collect()
    assert first.base_score == pytest.approx(by_hand) and (first.n_tokens, first.n_known) == (3, 2)
    assert (second.n_tokens, second.n_known) == (1, 1)
    empty = language_model.train(docs.limit(0))
    assert language_model.score_texts(docs, empty).count() == 400


def test_language_model_uses_word_pairs_seen_once(spark, documents):
    docs = documents(["a b", "a b", "a c"]).select(
        F.col("doc_id").alias("row"), language_model.token_hashes(F.col("text")).alias("tokens"))
    model = language_model.train(docs)
    assert sorted(r["count"] for r in model.bigrams.collect()) == [1, 1, 2, 2, 3]
    # Half a count is taken off "a" at the start, "c" after "a" and the end after "c".
    scores = {r.row: r.score for r in language_model.score_texts(docs, model).collect()}
    assert scores[2] == pytest.approx(math.log10(2.5 / 3.5 * 0.5 / 3.5 * 0.5 / 1.5))


def test_language_model_is_the_same_with_few_words_known_to_all_tasks(spark, documents, monkeypatch):
    texts = [" ".join(f"w{i * j % 97}" for j in range(i % 23)) for i in range(60)]
    docs = documents(texts).select(language_model.token_hashes(F.col("text")).alias("tokens"))
    unigrams = docs.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count("*").alias("count"))
    least = language_model.least_frequent_count(unigrams, 40)
    assert least > 1 and 0 < unigrams.where(F.col("count") >= least).count() <= 40
    assert language_model.least_frequent_count(unigrams, unigrams.count()) == 1

    def gains():
        found = language_model.train(docs).bigrams.toPandas().sort_values(["previous", "word"], ignore_index=True)
        return found[["previous", "word", "count", "gain"]]

    whole = gains()
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 40)
    pd.testing.assert_frame_equal(whole, gains())


def test_language_model_looks_bigrams_up_in_packed_keys(spark, documents):
    texts = [" ".join(f"w{i * j % 31}" for j in range(i % 17)) for i in range(40)]
    docs = documents(texts).select(F.col("doc_id").alias("row"),
                                   language_model.token_hashes(F.col("text")).alias("tokens"))
    model = language_model.train(docs.where("row % 3 > 0"), parts=3)
    words = {r.word: r for r in model.words.collect()}
    gains = {(r.previous, r.word): r.gain for r in model.bigrams.collect()}
    scores = {r.row: r.score for r in language_model.score_texts(docs, model, parts=5).collect()}
    for row, tokens in docs.collect():
        by_hand = sum((words[w].log_p if w in words else model.log_unknown)
                      + (words[previous].log_backoff if previous in words else 0.0)
                      + gains.get((previous, w), 0.0) for previous, w in zip([tokens[-1], *tokens], tokens))
        assert scores[row] == pytest.approx(by_hand)

    keys = np.sort(np.random.default_rng(3).integers(0, 2**64, 100_000, dtype=np.uint64))
    data = language_model.packed(keys)
    assert (language_model.unpacked(data) == keys).all()
    assert len(zlib.compress(data)) < 6.5 * len(keys) < len(zlib.compress(keys.tobytes()))
