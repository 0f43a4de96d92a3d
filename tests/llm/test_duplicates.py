import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from logloom.llm import repeats
from logloom.llm.components import connected_components
from logloom.llm.simhash import near_duplicates, near_links, text_fingerprint, without_near_duplicates


def test_fingerprint_by_hand():
    words = "Alpha beta GAMMA delta epsilon".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(3)]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert text_fingerprint("Alpha  beta\tGAMMA delta\nepsilon ", 3) % 2**64 == bits
    assert text_fingerprint("Two words", 3) % 2**64 == xxhash.xxh64_intdigest(b"two words", 42)


@pytest.mark.parametrize("bits", [1, 3, 5])
def test_links_connect_what_comparing_all_connects(spark, bits):
    draw = np.random.default_rng(bits)
    centers = draw.integers(-2**63, 2**63, 12)
    values = {int(c) for c in centers}
    for center in centers:  # near copies, some of them chains of several steps
        for _ in range(25):
            value = int(center)
            for bit in draw.integers(0, 64, draw.integers(0, 7)):
                value ^= -(1 << 63) if bit == 63 else 1 << int(bit)
            values.add(value)
    values = sorted(values)
    group = {v: v for v in values}
    for _ in values:
        new = {v: min(group[w] for w in values if ((v ^ w) % 2**64).bit_count() <= bits) for v in values}
        if new == group:
            break
        group = new
    links = near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), bits)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: roots.get(v, v) for v in values} == group


def test_components_of_long_chain_and_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 300)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == (
        {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 300)]})


def test_near_duplicates_of_odd_documents(odd_documents):
    found = near_duplicates(odd_documents).collect()
    groups = Counter(row.component_id for row in found)
    assert len(found) == 12 and groups[0] == 3 and groups[8] == 2 and groups[3] == 2 and groups[4] == 2
    kept = without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)
    assert without_near_duplicates(odd_documents.where(F.lit(False))).count() == 0


def brute_force(texts, length, keep_first):
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    seen, kept = set(), []
    for text in texts:
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            string = text[i:i + length]
            if string in seen if keep_first else counts[string] > 1:
                removed[i:i + length] = True
            seen.add(string)
        kept.append((bytes(np.frombuffer(text, np.uint8)[~removed]),
                     int((np.diff(removed.astype(int), prepend=0) == 1).sum())))
    return kept


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("runs_in_one_task", [4000, 2])
def test_repeats_equal_comparing_all_strings(documents, monkeypatch, keep_first, runs_in_one_task):
    monkeypatch.setattr(repeats, "RUNS_IN_ONE_TASK", runs_in_one_task)
    draw = np.random.default_rng(0)
    words = ["alpha", "beta", "é", "the", "of"]
    passages = [" ".join(draw.choice(words, 30)) for _ in range(3)]
    texts = [" ".join(draw.choice(words, draw.integers(0, 40))) + passages[i % 3][draw.integers(0, 60):]
             + " ".join(draw.choice(words, draw.integers(0, 40))) for i in range(40)]
    texts += ["a" * 300, "ab" * 90, "", None, texts[0]]
    found = repeats.without_repeats(documents(texts), 40, keep_first).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.removed_spans) for r in found] == brute_force(
        [(t or "").encode() for t in texts], 40, keep_first)


def test_repeats_in_odd_documents(odd_documents):
    found = repeats.without_repeats(odd_documents)
    assert found.count() == 12
    # Every string of 400 letters but the first has an earlier copy one letter ahead.
    assert [bytes(r.kept) for r in found.where("doc_id = 6").collect()] == [b"a"]
    assert repeats.without_repeats(odd_documents.where(F.lit(False))).count() == 0


def test_search_for_repeats_leaves_no_shuffle_files(spark, documents):
    def shuffle_files():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", blocks.getAllFiles().mkString(" ")))

    passage = " ".join(map(str, range(100)))
    docs = documents([f"{i} {passage} {i * i}" for i in range(20)])
    before = shuffle_files()
    assert repeats.repeated_spans(docs, 40).columns == ["doc_id", "text_hash", "spans"]
    assert not shuffle_files() - before
