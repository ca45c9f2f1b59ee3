"""Fill-in-the-middle examples against a direct computation per text."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from trafficlab.llm.infilling import infilling_examples, restored_text


def expected(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_the_direct_computation(spark):
    rng = random.Random(5)
    alphabet = ["ab", "Zq", " ", "\n", "é", "\U0001d4b3", "中", "7", "<", "P", "S>", ">", "M", "\x00", "\r\n", "\\0"]
    docs = {i: "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 9, 60]))) for i in range(600)}
    docs |= {-5: None, 2**62: "", 7001: "word, " * 500_000, 7002: "<M>", 7003: "a<P", 7004: "x" * 100_000}
    table = spark.createDataFrame([*docs.items(), (None, "a row without an id")], "doc_id long, text string")
    table = table.withColumn("form", F.lit("clash")).withColumn("n", F.lit(0)).repartition(3)
    got = infilling_examples(table).withColumn("restored", restored_text("text", "form")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: expected(i, text) for i, text in docs.items()}
    assert {r.doc_id: r.restored for r in got} == {i: text or "" for i, text in docs.items()}
    assert {"plain", "psm", "spm"} == {r.form for r in got if r.n > 5}


def test_repeated_rows_and_an_empty_table(spark):
    table = spark.createDataFrame([(1, "one two three")] * 2, "doc_id long, text string")
    assert len({tuple(r) for r in infilling_examples(table).collect()}) == 1
    assert infilling_examples(table).count() == 2
    assert infilling_examples(table.where("false")).count() == 0


def test_shares_of_the_forms_are_parameters(spark):
    table = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("some words here").alias("text"))
    forms = lambda **given: {r.form for r in infilling_examples(table, **given).collect()}
    assert forms(plain_percent=100) == {"plain"}
    assert forms(plain_percent=0, spm_percent=100) == {"spm"}
    assert forms(plain_percent=0, spm_percent=0, seed=9) == {"psm"}
