"""The corpus pipeline on small rows: toxic texts and near-copies go, clean ones are mixed and encoded."""

import os
import random

import sentencepiece

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, copies string, _copy int, _id int, _row int, toxicity string, component_id int, node int, fingerprint string, size int, ids int"
EXTRA = ("c", 1, 2, 3, "t", 4, 5, "f", 6, 7)


def _tables(spark, folder):
    picks = random.Random(8)
    rows, labels = [], []
    for i in range(400):
        words = [f"w{picks.randint(0, 5000)}" for _ in range(60)]
        if i % 5 == 0:
            # Made-up insults.
            words[picks.randint(0, 29)], words[picks.randint(30, 59)] = "grobnik", "snarfels"
        rows.append((i, " ".join(words), [None, "a", "b", "c"][i % 4], *EXTRA))
        labels.append((i, int(i % 5 == 0)))
    rows += [(1000 + i, rows[1][1], "a", *EXTRA) for i in range(20)]
    rows += [(2000, None, None, *[None] * 10), (2001, "", "a", *EXTRA), (None, "a text without an id", "b", *EXTRA)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_takes_effect_and_keeps_the_columns(spark, tmp_path):
    _tables(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        result, columns = stage(spark, docs, str(tmp_path)), docs.columns
        assert result.columns == columns
        result.write.parquet(f"{tmp_path}/stage{number}")
        docs = spark.read.parquet(f"{tmp_path}/stage{number}")
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    clean = {i for i in range(400) if i % 5}
    assert set(kept["toxicity"]) == clean | set(range(1000, 1020)) | {2000, 2001, None}
    # The null and the empty text are copies of each other.
    assert sorted(map(str, kept["near_copies"])) == sorted(map(str, clean | {2000, None}))
    assert set(kept["source_mix"]) <= set(kept["near_copies"])
    assert max(map(kept["source_mix"].count, set(kept["source_mix"]))) == 2
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = sorted([*library.encode(r.text or ""), library.eos_id()] for r in docs.collect())
    assert sorted(r.ids for r in corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()) == texts


def test_empty_documents_give_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
