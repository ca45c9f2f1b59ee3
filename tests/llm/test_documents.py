"""Corpus operators against plain computations on small made-up documents."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trafficlab.llm import (components, decontamination, language, lines, neighbours, personal_data, pieces, repeats,
                            similar, token_counts, token_store)
from trafficlab.llm.corpus import tokenizer_path

SCHEMA = "doc_id long, text string"
ODD = {9001: None, 9002: "", 9003: " \n\t", 9004: "a", 9005: "é\x00\U0001d4b3 " * 40, 9006: "word " * 30_000}


def table(spark, docs):
    """The documents with a row that has no id and an extra column whose name an operator might use."""
    rows = [*docs.items(), (None, "a row without an id")]
    return spark.createDataFrame(rows, SCHEMA).withColumn("n", F.lit("kept")).repartition(4)


def prose(rng, count, letters="abcdeé"):
    return [("".join(rng.choice(letters) for _ in range(rng.randint(1, 6)))) for _ in range(count)]


def definition(name):
    with open(tokenizer_path(name), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def mixed():
    rng = random.Random(4)
    passages = [" ".join(prose(rng, 60)) for _ in range(4)]
    docs = {i: rng.choice([" ", "\n", "  "]).join(
        rng.choice(passages) if rng.random() < 0.4 else " ".join(prose(rng, rng.randint(1, 50))).capitalize() + "."
        for _ in range(rng.randint(1, 4))) for i in range(60)}
    docs[70] = docs[3]
    return docs | ODD


def test_repeated_strings_are_removed(spark, mixed):
    length, seen, want = 200, Counter(), {}
    data = {i: (text or "").encode() for i, text in mixed.items()}
    for text in data.values():
        seen.update(text[i:i + length] for i in range(len(text) - length + 1))
    for i, text in data.items():
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        want[i] = (len(text), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(text, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in repeats.without_repeats(table(spark, mixed), length).collect()}
    assert got == want
    spans = repeats.repeated_spans(table(spark, mixed), length, max_blocks=2)   # most anchors go window by window
    covered = {i: set() for i in data}
    for r in spans.collect():
        covered[r.doc_id].update(range(r.start, r.start + r.size))
    assert {i: len(c) for i, c in covered.items()} == {i: w[1] for i, w in want.items()}


def test_suffix_intervals_are_maximal_repeats():
    text, ends, order, common = repeats.suffix_array([b"xabcdy", b"zabcdw", b"qbcdr"])
    found = {(bytes(int(c) - 1 for c in text[order[a]:order[a] + d]), b - a + 1)
             for a, b, d in repeats.maximal_repeats(text, order, common, 2)}
    assert found == {(b"abcd", 2), (b"bcd", 3)}


def test_texts_are_cut_in_small_slices_like_alone():
    rng = random.Random(6)
    texts = pa.record_batch({"doc_id": list(range(900)), "text": [" ".join(prose(rng, rng.randint(0, 120))) for _ in range(900)]})
    assert max(len(part[1]) for part in repeats._pieces(iter([texts]), 200)) <= repeats.TEXT_BYTES < texts.nbytes
    blocks = lambda batches: [row for batch in repeats._cut(200)(iter(batches)) for row in batch.to_pylist()]
    assert blocks([texts]) == blocks(texts.slice(i, 1) for i in range(900)) != []


def test_suffix_array_equals_sorted_suffixes():
    rng = random.Random(5)
    blocks = [bytes(rng.choice(b"ab\0\xff") for _ in range(rng.randint(1, 90))) * rng.randint(1, 3) for _ in range(12)]
    blocks += blocks[:3]
    for shortest in (0, 1, 40):
        text, ends, order, common = repeats.suffix_array(blocks, shortest)
        suffixes = [tuple(text[i:ends[i]]) for i in order]
        assert suffixes == sorted(tuple(text[i:ends[i]]) for i in range(len(text)) if ends[i] - i >= shortest)
        for a, b, shared in zip(suffixes, suffixes[1:], common[1:]):
            assert a[:shared] == b[:shared] and (shared == min(len(a), len(b)) or a[shared] != b[shared])


@pytest.mark.parametrize("chunk", [similar.CHUNK_SHINGLES, 500])
def test_similar_documents_form_groups(spark, chunk):
    rng = random.Random(3)
    licence, docs = prose(rng, 40), {}
    bases = [prose(rng, rng.randint(3, 120)) for _ in range(15)]
    for i in range(200):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 5)):
            at = rng.randrange(len(words))
            words[at:at + 1] = prose(rng, rng.randint(1, 2))
        docs[i] = rng.choice([" ", "\n"]).join(words + licence * (rng.random() < 0.3))
    docs |= ODD | {300: "A b", 301: "a B", 302: docs[5]}
    sets = {}
    for i, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in docs}
    for a in sorted(docs):
        for b in sorted(docs):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(
        table(spark, docs), partial(similar.links, chunk_shingles=chunk)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in docs}


def test_connected_groups_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80)], "a long, b long")
    got = {r.doc_id: r.component for r in components.connected_groups(links, "a", "b").collect()}
    assert got == {i: 1 for i in range(1, 41)} | {80: 80, 90: 80}


def test_repeated_lines_within_one_word(spark):
    rng = random.Random(2)
    bases = [prose(rng, rng.choice([1, 3, 9, 10, 11, 17, 30])) for _ in range(25)]

    def line():
        words, kind = list(rng.choice(bases)), rng.random()
        at = rng.randrange(len(words))
        words[at:at + (kind < 0.3)] = prose(rng, 1) if kind < 0.4 and kind > 0.1 else []
        return rng.choice(["", " "]) + " ".join(words)

    def near(a, b):
        a, b = (a, b) if len(a) >= len(b) else (b, a)
        if a == b or len(a) - len(b) > 1 or len(b) < 10:
            return a == b
        at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
        return a[at + 1:] == b[at + (len(a) == len(b)):]

    docs = {i: "\n".join(line() for _ in range(rng.randint(0, 6))) for i in range(100)} | {500: None, 501: "\n \n"}
    seen, want = [], {}
    for i in sorted(docs):
        for n, text in enumerate((docs[i] or "").split("\n")):
            if words := text.strip(" "):
                if any(near(words.split(" "), other) for other in seen):
                    want.setdefault(i, []).append(n)
                seen.append(words.split(" "))
    assert {r.doc_id: list(r.repeats) for r in lines.repeated_lines(table(spark, docs)).collect()} == want
    kept = {r.doc_id: r.text for r in lines.without_repeated_lines(table(spark, docs)).collect()}
    assert kept[500] is None and sum(len(t.split("\n")) for i, t in kept.items() if t and i in want) < 600


def test_benchmark_items_inside_long_documents(spark):
    rng = random.Random(8)
    items = {i: " ".join(prose(rng, 30)) for i in range(20)} | {50: None, 51: "too short"}
    docs = {i: " ".join(prose(rng, 3000)) for i in range(30)} | ODD
    docs[3] += " " + items[7].upper()
    docs[4] += " " + " ".join(items[9].split(" ")[:26])           # 22 of 26 shingles
    docs[5] += " " + " ".join(items[9].split(" ")[:12])           # too little of it
    found = decontamination.leaked_items(table(spark, docs), spark.createDataFrame(list(items.items()),
                                                                                  "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(3, 7), (4, 9)}


def test_benchmark_items_of_any_length_equal_brute_force(spark):
    rng = random.Random(12)
    items = {i: prose(rng, rng.choice([1, 2, 3, 4, 5, 6, 9, 20, 40])) for i in range(60)} | {70: []}
    docs = {}
    for i in range(150):
        words = prose(rng, rng.randint(0, 80))
        for _ in range(rng.randint(0, 2)):
            part = list(items[rng.randrange(60)])
            for _ in range(rng.randint(0, 2)):
                part[rng.randrange(len(part))] = "xx"
            at = rng.randint(0, len(words))
            words[at:at] = part
        docs[i] = rng.choice([" ", ", ", "\n"]).join(words)

    def runs(words, length):
        return {tuple(words[k:k + length]) for k in range(len(words) - length + 1)}

    want = {}
    for i, text in docs.items():
        words = re.findall(r"\w+", text)
        for item, own in items.items():
            length = min(len(own), 5)
            parts = runs(own, length) if own else set()
            share = len(parts & runs(words, length)) / max(len(parts), 1)
            if share >= 0.75:
                want[i, item] = pytest.approx(share)
    rows = [(i, " ".join(words).upper()) for i, words in items.items()] + [(3, " ".join(items[3])), (80, None)]
    found = decontamination.leaked_items(table(spark, docs | ODD), spark.createDataFrame(rows, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.containment for r in found.where("doc_id < 9000").collect()}
    assert got == want and any(len(items[item]) < 5 for _, item in want)


def test_token_store_gives_the_ids_back(spark, mixed, fresh_dir):
    path, json = os.path.join(fresh_dir, "store"), definition("word_bpe_49k.json")
    token_store.write_store(table(spark, mixed), path, json, end_id=2)
    library, start = Tokenizer.from_str(json), 0
    got = {r.doc_id: r for r in token_store.read_store(spark, path).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_store.read_store(spark, path, digest_only=True).collect()}
    for i in sorted(mixed):
        ids = library.encode(mixed[i] or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, list(got[i].ids)) == (start, ids)
        assert sums[i] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert [r.doc_id for r in token_store.read_store(spark, path, [7]).collect()] == [7]


def test_token_counts_equal_the_library(spark, mixed):
    json = definition("byte_bpe_50k.json")
    docs = mixed | {600: "<|endoftext|> it's  12,5\n\n  end ", 601: "x<|endoftext|>"}
    library = Tokenizer.from_str(json)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table(spark, docs), json).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                   for i, t in docs.items()}


def test_pieces_decode_to_the_same_text(spark, mixed):
    docs = mixed | {700: "▁ mark and  spaces "}
    got = pieces.encode_documents(table(spark, docs), tokenizer_path("piece_bpe_32k.model")).collect()
    assert {r.doc_id for r in got} == set(docs) and all(r.exact for r in got)


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    model = language.train(docs)
    odd = {r.doc_id: r.lang_pred for r in language.identify(table(spark, ODD | {1: "12 345"}), model).collect()}
    assert [odd[i] for i in (9001, 9002, 9003, 1)] == ["und"] * 4


def test_documents_in_other_languages_go(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    other = {-1: "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
             -2: "Все люди рождаются свободными и равными в своем достоинстве и правах.", -3: "12 345"}
    mixed = docs.unionByName(spark.createDataFrame(list(other.items()), SCHEMA).withColumn("lang", F.lit(None)))
    kept = {r.doc_id for r in language.in_known_languages(mixed).select("doc_id").collect()}
    assert kept == {r.doc_id for r in docs.where(F.col("text").rlike(r"\p{L}")).select("doc_id").collect()}


def test_a_text_is_judged_in_the_language_of_its_codeword(spark):
    # Made-up languages that share their letters and differ in their numbers.
    rows = [(i, ("lorem ipsum 1111 2222", "dolor amet 3333 4444")[i % 2], "xy"[i % 2]) for i in range(80)]
    rows += [(100, "ipsum" + " 3333 4444" * 5, None), (101, "dolor" + " 1111 2222" * 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs)
    given = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert (given[100], given[101]) == ("y", "x")
    assert {r.doc_id: model.languages[r.best] for r in language.surprises(docs, model).collect()} == given


def test_a_wrong_label_does_not_admit_other_languages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    # Polish and Russian sentences, one of them labelled as Spanish and kept out of training.
    wrong = next(i for i in range(-1, -99, -1) if zlib.crc32(str(i).encode()) % 4 == 2)
    other = [(wrong, "Все люди рождаются свободными и равными в своем достоинстве и правах.", "es"),
             (-100, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.", None),
             (-101, "Они наделены разумом и совестью и должны поступать в отношении друг друга в духе братства.", None)]
    mixed = docs.unionByName(spark.createDataFrame(other, docs.schema))
    kept = {r.doc_id for r in language.in_known_languages(mixed).select("doc_id").collect()}
    assert kept == {r.doc_id for r in docs.where(F.col("text").rlike(r"\p{L}")).select("doc_id").collect()}


def test_without_labels_every_text_with_a_letter_stays(spark, mixed):
    docs = table(spark, mixed).withColumn("lang", F.lit(None).cast("string"))
    kept = language.in_known_languages(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in mixed.items() if re.search(r"[^\W\d_]", t or "")}


def test_training_sample_is_bounded_and_balanced(spark, monkeypatch):
    monkeypatch.setattr(language, "TEXTS_PER_LANGUAGE", 200)
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
                                      F.when(F.col("id") % 50 == 0, "rare").otherwise("usual").alias("lang"))
    sizes = {r.lang: r["count"] for r in language.training_texts(docs.union(docs)).groupBy("lang").count().collect()}
    assert sizes["usual"] == 200 and 150 < sizes["rare"] <= 200


def test_nearest_neighbours_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 32)) + 2 * rng.standard_normal((20, 32))[rng.integers(0, 20, 3000)]
    vectors[40:60] = vectors[40]                                     # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5020, [0.0] * 32), (5040, [float("nan")] * 32), (5060, [None] * 32)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                             F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
    assert set(found) == set(range(0, 3000, 20)) and all(len(ids) == 20 for ids in found.values())
    hits = 0
    for query, ids in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(3000), -scores))[:20].tolist()))
    assert hits / (20 * len(found)) > 0.9


def test_few_vectors_of_a_block_are_multiplied_exactly(monkeypatch):
    rng = np.random.default_rng(2)
    vectors, ids = rng.integers(-3, 4, (4000, 24)).astype(float), rng.permutation(4000)     # many equal products
    vectors[100:140] = vectors[100]
    pairs, products = [], neighbours.exact_products
    monkeypatch.setattr(neighbours, "exact_products", lambda *args: pairs.append(len(args[1])) or products(*args))
    longest = float(np.sqrt((vectors**2).sum(1).max()))
    found, scores = neighbours.search_block(ids, vectors, ids[:300], vectors[:300], longest, 20, 0.0)
    every = vectors[:300] @ vectors.T
    every[np.arange(300), np.arange(300)] = -np.inf
    order = np.lexsort((np.broadcast_to(ids, every.shape), -every), axis=1)[:, :20]
    assert (found == ids[order]).all() and (scores == np.take_along_axis(every, order, 1)).all()
    assert sum(pairs) < every.size / 10


def test_vectors_are_not_shuffled_to_measure_them(spark):
    rows = [(1, [3.0, 4.0]), (1, [3.0, 4.0]), (2, [0.0, 1.0]), (4, [1.0])]
    got = neighbours.extent(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 2 == 0)
    assert tuple(got.first()) == (3, 5.0, 2)
    assert "first(embedding" not in got._jdf.queryExecution().executedPlan().toString()


def test_blocks_with_fewer_vectors_than_wanted():
    vectors, ids = np.array([[1.0, 0], [0, 2], [1, 0]]), np.array([7, 5, 3])
    found, scores = neighbours.search_block(ids, vectors, ids, vectors, 2.0, 3, 0.03)
    assert found[:, :2].tolist() == [[3, 5], [3, 7], [7, 5]]
    assert scores.tolist() == [[1, 0, -np.inf], [0, 0, -np.inf], [1, 0, -np.inf]]


def test_personal_data_by_pattern_and_by_company(spark):
    digits = lambda v: re.sub("[^0-9]", "", v)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) < 256 for x in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15)]
    # Made-up fragments of personal data, joined at random.
    parts = ["a@b.c", "_d@e.f", "1.2.3.4", ".5.6.7.8", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1111",
             " +49 (30) 123-456 78", "+1", "..", "é", "\U0001d4b3", "\x01", "\x02", " ", "-", "12", "0", "@", "\n", "5"]
    rng = random.Random(5)
    docs = {i: "".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for i in range(800)} | ODD
    want = {i: sorted((m.start(), rank, m.end()) for rank, (_, pattern, valid) in enumerate(kinds)
                      for m in re.finditer(pattern, t or "") if valid(m.group())) for i, t in docs.items()}
    got = {r.doc_id: [(e.start, e.rank, e.end) for e in r.entities]
           for r in personal_data.personal_spans(table(spark, docs)).collect()}
    assert got == want
    # Made-up contacts: one surname stands beside one address only, "Call" beside all of them.
    names = ["Kowalski", "Okafor", "Lindqvist"]
    letters = {i: f"Call {names[i % 3]} at box{i % 3}@mail.test today" for i in range(12)}
    letters |= {i: f"Call back about number {i}" for i in range(20, 60)}
    clean = {r.doc_id: r.text for r in personal_data.sanitised(table(spark, letters)).collect()}
    assert clean[0] == "Call  at [email] today" and clean[20] == letters[20]


def test_revealing_words_far_from_the_entity(spark):
    # Made-up letters: the surname stands in greeting and signature, the address in between.
    filler = "we write about the order " * 10
    letters = {i: f"Dear Kowalski, {filler} box0@mail.test {filler} Yours, Kowalski." for i in range(6)}
    letters |= {i: f"Dear reader, {filler}. Yours, the shop" for i in range(20, 80)}
    clean = {r.doc_id: r.text for r in personal_data.sanitised(table(spark, letters)).collect()}
    assert clean[0] == letters[0].replace("Kowalski", "").replace("box0@mail.test", "[email]")
    assert clean[20] == letters[20]


def test_revealing_words_at_both_ends_of_a_text(spark):
    # Made-up contacts: the surname is the first or the last word.
    letters = {i: "Kowalski: box0@mail.test" if i % 2 else "box0@mail.test Kowalski" for i in range(6)}
    letters |= {i: f"Call back about number {i}" for i in range(20, 80)}
    clean = {r.doc_id: r.text for r in personal_data.sanitised(table(spark, letters)).collect()}
    assert (clean[0], clean[1], clean[20]) == ("[email] ", ": [email]", letters[20])


def test_revealing_words_of_an_entity_in_one_document(spark):
    # Made-up contacts: every surname and address stands in one or two documents.
    letters = {1: "Call Kowalski at box1@mail.test", 2: "Call Okafor at box2@mail.test", 3: "Okafor has box2@mail.test"}
    letters |= {i: f"Call back, he has number {i}" for i in range(20, 80)}
    clean = {r.doc_id: r.text for r in personal_data.sanitised(table(spark, letters)).collect()}
    assert [clean[i] for i in (1, 2, 3, 20)] == ["Call  at [email]", "Call  at [email]", " has [email]", letters[20]]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA + ", lang string")
    for result in (repeats.without_repeats(none), similar.similar_groups(none), lines.repeated_lines(none),
                   personal_data.personal_spans(none), language.identify(none, language.train(none)),
                   token_counts.count_tokens(none, definition("byte_bpe_50k.json")),
                   decontamination.leaked_items(none, spark.createDataFrame([], "item_id long, text string")),
                   neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
                   pieces.encode_documents(none, tokenizer_path("piece_bpe_32k.model"))):
        assert result.count() == 0


def test_columns_with_any_name_stay(spark):
    rows = [(1, "the same line\nanother", 5, "a", 7), (2, "the same line\nmore", 6, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeats int, Spans string, surprise int")
    want = [(1, "the same line\nanother", 5, "a", 7), (2, "more", 6, None, 8)]
    assert sorted(map(tuple, lines.without_repeated_lines(docs).collect())) == want
    assert sorted(map(tuple, personal_data.sanitised(docs).collect())) == rows
    assert language.in_known_languages(docs.withColumn("lang", F.lit("en"))).drop("lang").columns == docs.columns
