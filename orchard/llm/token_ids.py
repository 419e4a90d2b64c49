"""Token-ID files: texts encoded by a public tokenizer, packed with Simple-8b, in a set order.

A file set is a Parquet folder with one row for each run of consecutive
documents: their ids and token counts, and the packed token ids of all of
them.  Rows are numbered by shard (file) and chunk (place in it), in the order
of the documents.  Spark's own writer commits the files, so a lost task leaves
nothing half written.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orchard.llm import simple8b
from orchard.llm.batches import pieces
from orchard.tables import table
from orchard.workspace import fresh_folder

END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

_FILES = (
    "shard int, chunk long, doc_ids array<long>, n_tokens array<long>, n_ids long, "
    "words binary, offsets binary, escapes binary"
)
_DOCUMENTS = "shard int, chunk long, doc_id long, before long, n_tokens long, ids_crc32 long"

_BLANK = "\u0120"  # how the vocabulary writes a blank
_RUN_WORDS = 200


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words it has met.

    Byte-level BPE never joins a blank to the non-blank before it, so a text may
    be cut at each blank that stands alone between two words, and its words
    encoded one by one.  Texts with other white space beside a blank, or with the
    name of a special token, are encoded whole.  At most about ``max_words`` words are remembered; the memory then
    starts afresh, which changes the speed and not the ids.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 600_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._names = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._max_words = max_words
        self._known: dict[str, bytes] = {}  # ids of the word with a blank before it
        vocabulary = self._tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens_word[[i for token, i in vocabulary.items() if token[0] == _BLANK]] = True
        self._marks = {mark: ids.tobytes() for mark, ids in zip(",.", self._ids([",", "."]))}

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; a null text has none."""
        named = [any(name in text for name in self._names) if text else False for text in texts]
        split = [[""] if by_name else (text or "").split(" ") for text, by_name in zip(texts, named)]
        first = [parts[0] for parts in split]
        split = [parts[1:] for parts in split]
        if len(self._known) > self._max_words:
            self._known.clear()
        self._learn(set().union(*split).difference(self._known))
        encoded = [b""] * len(texts)
        whole = [k for k, word in enumerate(first) if word[-1:].isspace() or not word]
        for k in set(range(len(texts))).difference(whole):
            try:
                encoded[k] = b"".join(map(self._known.__getitem__, split[k]))
            except KeyError:
                whole.append(k)
        alone = first.copy()
        for k in whole:
            alone[k], encoded[k] = texts[k] or "", b""
        return [ids.tobytes() + rest for ids, rest in zip(self._ids(alone), encoded)]

    def _learn(self, new: set[str]) -> None:
        """Remember new words.  Parts that are empty or have white space at an end are not words."""
        known, marks = self._known, self._marks
        words, marked = [], []
        new.discard("")
        for word in new:
            if word.strip() != word:
                continue
            if word[-1] in marks and word[-2:-1].isalpha():
                marked.append(word)
                if word[:-1] in known or word[:-1] in new:
                    continue
                word = word[:-1]
            words.append(word)
        runs = [words[i : i + _RUN_WORDS] for i in range(0, len(words), _RUN_WORDS)]
        for run, ids in zip(runs, self._ids([" " + " ".join(run) for run in runs])):
            starts = (4 * np.flatnonzero(self._opens_word[ids])).tolist()
            data = ids.tobytes()
            for word, start, end in zip(run, starts, [*starts[1:], len(data)]):
                known[word] = data[start:end]
        for word in marked:
            known[word] = known[word[:-1]] + marks[word[-1]]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4") for x in encoded]


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker and tokenizer, so that tasks share what it remembers."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def write_token_files(
    docs: DataFrame, order: Sequence[str | Column], tokenizer_file: str, folder: str, end_id: int = END_ID
) -> None:
    """Encode ``docs`` (doc_id, text; more columns may serve ``order``) into a new file set.

    ``end_id`` ends every document.  A null text is an empty document.  Documents
    are range-partitioned and sorted by ``order``, so shards, chunks and the
    documents within follow it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json.value)
        end = np.array([end_id], "<u4").tobytes()
        for chunk, (rows, _, _) in enumerate(pieces(batches)):
            ids = [x + end for x in encoder.encode(rows.column("text").to_pylist())]
            packed = simple8b.pack(np.frombuffer(b"".join(ids), "<u4"))
            row = {
                "shard": rows.column("shard")[0].as_py(),
                "chunk": chunk,
                "doc_ids": rows.column("doc_id").to_pylist(),
                "n_tokens": [len(x) // 4 for x in ids],
                "n_ids": packed.n_values,
                "words": packed.words.astype("<u8").tobytes(),
                "offsets": packed.offsets.astype("<u4").tobytes(),
                "escapes": packed.escapes.astype("<u8").tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], schema=_FILE_SCHEMA)

    (
        docs.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text", F.spark_partition_id().alias("shard"))
        .mapInArrow(encode, _FILES)
        .write.parquet(folder)
    )


_FILE_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("chunk", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())),
        ("n_ids", pa.int64()),
        ("words", pa.binary()),
        ("offsets", pa.binary()),
        ("escapes", pa.binary()),
    ]
)


def chunk_ids(row: dict) -> list[np.ndarray]:
    """The token ids of each document in one row of a file set."""
    packed = simple8b.Packed(
        np.frombuffer(row["words"], "<u8"),
        np.frombuffer(row["offsets"], "<u4"),
        np.frombuffer(row["escapes"], "<u8"),
        row["n_ids"],
    )
    return np.split(simple8b.unpack(packed), np.cumsum(row["n_tokens"])[:-1])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            n = np.array(row["n_tokens"], np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": np.full(len(n), row["shard"], np.int32),
                    "chunk": np.full(len(n), row["chunk"], np.int64),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "before": np.cumsum(n) - n,
                    "n_tokens": n,
                    "ids_crc32": np.array([zlib.crc32(x.astype("<u4").tobytes()) for x in chunk_ids(row)], np.int64),
                }
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a file set and describe each document in it.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 (of the ids as little-endian 32-bit integers).
    """
    files = spark.read.parquet(folder)
    chunks = files.groupBy("shard", "chunk").agg(F.sum("n_ids").alias("n"))
    # One row for each shard: small however many documents there are.
    shards = chunks.groupBy("shard").agg(F.sum("n").alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select(
        "shard", F.coalesce(F.sum("n").over(earlier.orderBy("shard")), F.lit(0)).alias("shard_start")
    )
    in_shard = earlier.partitionBy("shard").orderBy("chunk")
    chunks = chunks.select("shard", "chunk", F.coalesce(F.sum("n").over(in_shard), F.lit(0)).alias("chunk_start"))
    return (
        files.mapInArrow(_describe, _DOCUMENTS)
        .join(chunks.join(shards, "shard"), ["shard", "chunk"])
        .select(
            "doc_id",
            (F.col("shard_start") + F.col("chunk_start") + F.col("before")).alias("start"),
            "n_tokens",
            "ids_crc32",
        )
    )


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document in doc_id order and describe them from the files."""
    out = fresh_folder(spark, "token-ids")
    write_token_files(table(spark, folder, "documents").select("doc_id", "text"), ["doc_id"], default_tokenizer(), out)
    return read_token_files(spark, out)
