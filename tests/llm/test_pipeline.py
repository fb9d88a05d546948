"""The whole pipeline on a small table in which every stage has something to do."""

import random
import zlib
from pathlib import Path

import corpus_pipeline
import pyarrow.dataset
import pytest

from sweetledger.llm.shared import with_file_row

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up abusive words, so that toxic texts can be told apart.
ABUSE = ["grobnik", "vleerk", "shtumpf", "krazzle"]


def sentence(rng, many=60, words=2000):
    return " ".join(f"word{rng.randrange(words)}" for _ in range(many))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: sentence(rng) for i in range(300)}
    toxic = {i: f"{sentence(rng, 30)} {' '.join(rng.choices(ABUSE, k=12))} {sentence(rng, 20)}" for i in range(300, 420)}
    copies = {500: texts[7], 501: texts[7].upper(), 502: texts[8]}
    long = sentence(rng, 3000)
    near = {510: long, 511: long + " end"}
    odd = {520: None, 521: "", 522: " \n"}
    every = texts | toxic | copies | near | odd
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 2}", len(t or "")) for i, t in every.items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in every if i < 420]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{folder}/labels.parquet")
    return folder, every, toxic


def test_each_stage_takes_effect(spark, corpus):
    folder, every, toxic = corpus
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {p.doc_id for p in pieces}
    assert len(kept & set(toxic)) <= 6  # found without their labels, one in three of which is never shown
    assert not kept & {7, 8} and kept & {500, 501, 502} <= {501, 502}  # the last of equal texts stays
    assert len(kept & {510, 511}) <= 1
    assert kept <= set(every)
    sources = {i % 2 for i in kept if i % 7}
    assert sources == {0, 1}
    # Sequences are full but for the last, and gapless.
    by_sequence = {}
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for number, parts in by_sequence.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 4096 or number == max(by_sequence)


def test_texts_are_stored_once_for_each_stage(spark, corpus):
    shared = Path((spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")).removeprefix("file:"))
    before = set(shared.iterdir())
    corpus_pipeline.run(spark, corpus[0])
    written = [path for path in set(shared.iterdir()) - before if [*path.glob("*.parquet")]]
    with_text = [path.name for path in written if "text" in pyarrow.dataset.dataset([*map(str, path.glob("*.parquet"))]).schema.names]
    assert len(with_text) == len(corpus_pipeline.STAGES) - 1, with_text


def test_file_rows_are_unique_and_lasting(spark, tmp_path):
    path = f"{tmp_path}/a b%20c"  # a name that URLs write otherwise
    spark.range(1000).selectExpr("id", "id % 2 as half", "id as `a.b`").repartition(5).write.partitionBy("half").parquet(path)
    table = spark.read.parquet(path).filter("id >= 10")
    numbered = with_file_row(table, "row")
    assert numbered.columns == [*table.columns, "row"]
    found = {r.id: r.row for r in numbered.collect()}
    assert len(found) == len(set(found.values())) == 990
    small_splits = spark.newSession()
    small_splits.conf.set("spark.sql.files.maxPartitionBytes", "500")
    again = with_file_row(small_splits.read.parquet(path), "row").filter("id >= 10")
    assert {r.id: r.row for r in again.collect()} == found


def test_no_documents_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
