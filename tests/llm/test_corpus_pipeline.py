"""The pipeline on small tables. All texts, credentials and insults below are made up for these tests."""

import os
import random

import pytest

import corpus_pipeline
from wirewatch.llm import pieces

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0-199 with every fourth one toxic, then a copy, a benchmark item, a secret and odd rows."""
    draw = random.Random(9)
    words = ["".join(draw.choice("aeioubcdst") for _ in range(draw.randint(3, 8))) for _ in range(500)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    texts = [prose(40) + (" you are a stupid worthless zorgblat !!" if i % 4 == 0 else "") for i in range(200)]
    item = prose(30)
    texts += [texts[1] + "", f"{prose(20)} {item} {prose(20)}", f"{prose(30)} password = QWERTYuiop1234 {prose(5)}", None, "", prose(20_000)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)], DOCS)
    docs.write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 160)], "doc_id long, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path


def test_every_stage_takes_effect(spark, folder):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    clean = {i for i in range(200) if i % 4}
    assert set(got) == clean | {202, 203, 205}  # 203 and 204 are both empty
    vocabulary = pieces.piece_bytes(pieces.read_vocabulary(pieces.default_model()))
    text = pieces.decode_ids(got[202].ids, vocabulary)
    assert "<secret>" in text and "QWERTY" not in text
    assert got[203].n_tokens == 0 and got[205].exact


def test_stages_keep_the_columns_and_take_empty_tables(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).selectExpr("*", "1 as score", "'x' as _row")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
