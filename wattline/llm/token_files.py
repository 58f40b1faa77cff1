"""Token ids in flat binary files that training jobs memory-map.

A store is a folder of parts.  Each part holds three flat little-endian files: ``ids`` (16-bit
unsigned if the vocabulary fits, else 32-bit), ``ends`` (64-bit: ids in the part up to the end
of each document) and ``docs`` (64-bit document ids).  A small Parquet index lists the parts
in document order with their base, the number of ids in all parts before them.  Document i of a part
therefore starts at base + ends[i - 1].
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.arrays import WordTable
from wattline.session import new_work_dir

#: Unicode white space, which the tokenizer's split pattern keeps apart from other characters.
SPACE = "\t-\r \x85\xa0  -     　"
#: Stands for a missing document id in the ``docs`` file.
NO_ID = np.iinfo(np.int64).min
INDEX = "part int, path string, documents long, ids long, width int"


class _Words(WordTable):
    """Ids of words with the white space before them.

    The byte-level tokenizer never joins characters over the start of white space, so the ids
    of a text are those of its words, each with the white space before it.  A word after a
    single space is held as a plain string without it, one after a single line end as a plain
    string with it, any other as a tuple of its text.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.wide = re.compile(f"[{SPACE}][{SPACE}]|[{SPACE}]$").search
        self.words = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
        super().__init__(self.encode_words)

    def split(self, text: str) -> list:
        if self.wide(text):
            return [(w,) for w in self.words(text)]
        first, *rest = text.replace("\n", " \n").split(" ")
        return [(first,), *rest] if first else rest

    def encode_words(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        texts = [w[0] if type(w) is tuple else w if w[0] == "\n" else " " + w for w in words]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, int(lengths.sum())), lengths


@lru_cache(maxsize=1)
def word_table(tokenizer_file: str) -> _Words:
    """The worker's own table of encoded words."""
    return _Words(tokenizer_file)


def _write_parts(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, width: int, folder: str) -> Iterator[pa.RecordBatch]:
    """Encode one partition's documents in order into a part of its own name; yield its index row.

    A repeated attempt of the task writes other files, and only the attempt whose index row
    is kept counts.
    """
    from pyspark import TaskContext

    words, files, total, documents = None, None, 0, 0
    number = TaskContext.get().partitionId()
    for batch in batches:
        for cut in range(0, batch.num_rows, 500):
            if files is None:
                store, root = arrow_fs.FileSystem.from_uri(folder)
                store.create_dir(root)
                name = f"part-{number:05d}-{uuid.uuid4().hex}"
                words = word_table(tokenizer_file)
                files = [store.open_output_stream(f"{root}/{name}.{kind}") for kind in ("ids", "ends", "docs")]
            rows = batch.slice(cut, 500)
            ids, lengths = words.of_texts((t or "" for t in rows["text"].to_pylist()), words.split)
            ends = np.cumsum(lengths)
            ids = np.insert(ids, ends, end_id).astype(f"<u{width}")
            ends = total + ends + np.arange(1, len(ends) + 1)
            docs = rows["doc_id"].fill_null(NO_ID).to_numpy()
            for file, array in zip(files, (ids, ends.astype("<u8"), docs.astype("<i8")), strict=True):
                file.write(array.tobytes())
            total, documents = total + len(ids), documents + len(docs)
    if files:
        for file in files:
            file.close()
        yield pa.RecordBatch.from_pylist([{"part": number, "path": f"{folder}/{name}", "documents": documents, "ids": total, "width": width}], pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64()), ("width", pa.int32())]))


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0, vocabulary: int = 50_257) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text, any others) to ``folder``, in ascending doc_id order.

    ``end_id`` follows each document.  A null text counts as empty: its document is one end id.
    Rows that repeat a doc_id stay separate documents, ordered by text.  Rows without doc_id come
    first.  An empty table gives an index without rows.  ``folder`` must be a new folder that all
    executors reach.
    """
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run = partial(_write_parts, tokenizer_file=tokenizer_file, end_id=end_id, width=2 if vocabulary <= 1 << 16 else 4, folder=f"{folder}/parts")
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, INDEX).write.parquet(f"{folder}/written")
    # One row per part, so one task orders them at any size of the corpus.
    parts = docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/written")
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts.withColumn("base", F.coalesce(before, F.lit(0))).write.parquet(f"{folder}/index")


def _mapped(path: str, kind: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the store allows it, else read."""
    store, place = arrow_fs.FileSystem.from_uri(path)
    if isinstance(store, arrow_fs.LocalFileSystem):
        return np.memmap(place, kind, "r")
    with store.open_input_stream(place) as file:
        return np.frombuffer(file.read(), kind)


def _read_parts(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for part in (row for batch in batches for row in batch.to_pylist()):
        ids = _mapped(f"{part['path']}.ids", f"<u{part['width']}")
        ends = _mapped(f"{part['path']}.ends", "<u8").astype(np.int64)
        docs = _mapped(f"{part['path']}.docs", "<i8")
        starts = np.concatenate([[0], ends[:-1]])
        for cut in range(0, len(docs), 1000):
            rows = range(cut, min(cut + 1000, len(docs)))
            texts = [np.asarray(ids[starts[i] : ends[i]]).astype("<u4") for i in rows]
            at = slice(cut, cut + 1000)
            columns = {
                "doc_id": pa.array(docs[at], mask=docs[at] == NO_ID),
                "start": pa.array(starts[at] + part["base"]),
                "n_tokens": pa.array(ends[at] - starts[at]),
                "ids_crc32": pa.array([zlib.crc32(t) for t in texts], pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array([t.astype(np.int64) for t in texts], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per document of a store: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    start counts the ids of all documents before it; ids_crc32 is the checksum of the
    document's ids as little-endian 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index")
    kind = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    parts = max(1, index.count())
    return index.repartition(parts).mapInArrow(partial(_read_parts, with_ids=with_ids), kind)


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``documents`` as token files, read them back, and give each document's place and checksum."""
    folder = new_work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, folder)
    return read_token_files(spark, folder, with_ids=False)
