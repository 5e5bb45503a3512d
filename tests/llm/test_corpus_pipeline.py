"""Each stage of the corpus pipeline keeps what it should. All texts and addresses are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

#: Columns whose names the stages also use for their own results.
CLASHING = ["toxicity", "found", "found_before", "masked_text", "Found_2"]
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


@pytest.fixture
def root(spark, tmp_path):
    """Labels and a benchmark for the made-up documents."""
    rng = random.Random(4)
    item = " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=14))
    spark.createDataFrame([("item", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    return str(tmp_path), item


def table(spark, texts):
    docs = spark.createDataFrame([(i, None, "en", len(t or ""), t) for i, t in texts],
                                 "doc_id long, source string, lang string, n_chars long, text string")
    return docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in CLASHING})


def run(spark, stage, texts, root):
    """Texts that a stage keeps, by id; all other columns must come through unchanged."""
    docs = table(spark, texts)
    out = dict(pipeline.STAGES)[stage](spark, docs, root)
    assert out.columns == COLUMNS + CLASHING and out.dtypes == docs.dtypes
    rows = out.collect()
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING)
    assert all(r.n_chars == len(r.text or "") for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_toxic_documents_go(spark, root):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(300)]
    texts = [(i, " ".join(rng.sample(words, 20) + ["rotten"] * (i % 2 == 0))) for i in range(300)]
    kept = run(spark, "toxicity", [*texts, (1001, None), (1003, "")], root[0])
    assert sum(i % 2 for i in kept if i < 1000) >= 148 and sum(i % 2 == 0 for i in kept) <= 2


def test_one_document_of_each_group_stays(spark, root):
    rng = random.Random(6)
    long = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    texts = [(5, " ".join(long)), (3, " ".join(long[:-2])), (9, " ".join(long)), (7, "apart"), (8, None), (10, None), (11, "")]
    assert run(spark, "near_duplicates", texts, root[0]) == {i: t for i, t in texts if i not in (5, 9)}


def test_documents_with_benchmark_passages_go(spark, root):
    folder, item = root
    texts = [(1, f"before {item} after"), (2, item[:17]), (3, None), (4, "")]
    assert run(spark, "benchmark_decontamination", texts, folder) == dict(texts[1:])


def test_personal_data_is_masked(spark, root):
    texts = [(1, "to jane@example.org now"), (2, None), (3, ""), (4, "clean")]
    assert run(spark, "personal_data", texts, root[0]) == {1: "to <email> now", 2: None, 3: "", 4: "clean"}


def test_packing_takes_all_documents(spark, root):
    docs = table(spark, [(1, "some text"), (2, None), (3, "")])
    packed = dict(pipeline.STAGES)["packing"](spark, docs, root[0])
    assert {r.doc_id for r in packed.collect()} == {1, 2, 3}
