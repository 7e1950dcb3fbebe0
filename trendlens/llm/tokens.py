"""Documents as token ids in compressed, searchable shard files.

Documents are dealt out by ranges of ``doc_id`` and encoded where they land.
Each shard is one row of a Parquet table: the wavelet matrix of its ids, and
the ids and lengths of its documents. The table's files come from Spark's
commit protocol, so a lost executor leaves no partial shard behind.
"""

from __future__ import annotations

import itertools
import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.wavelet import WaveletMatrix
from trendlens.session import job_folder
from trendlens.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
ID_BITS = 16
#: A shard ends with the document that brings it to so many tokens.
SHARD_TOKENS = 1 << 22
#: Words whose ids are remembered at once.
REMEMBERED = 3 << 18
TEXTS_AT_ONCE = 1024
#: Bits of the two kinds of places where texts are cut.
BLANK, MARK = 1, 2
#: The bytes of white space beyond ASCII, as numbers.
WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in range(128, 0x3001) if chr(c).isspace()]

SHARD_SCHEMA = "part long, piece long, n_tokens long, doc_ids array<bigint>, doc_tokens array<bigint>, matrix binary"


class Codes(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, key: bytes) -> int:
        self[key] = code = len(self)
        return code


class Encoder:
    """A tokenizer that encodes each different word once.

    Texts are cut only where the vocabulary's own split always cuts: between a
    visible character and a plain space or line break after it, and between an
    ASCII letter or digit and a punctuation mark after it.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()  # one character for each byte
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # A cut is where a byte and the byte before it have a bit in common.
        whole = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.here, self.before = np.zeros(256, np.uint8), np.zeros(256, np.uint8)
        self.here[list(b" \n")] = BLANK
        self.here[[ord(c) for c in string.punctuation if c not in whole]] = MARK
        self.before[[b for b in range(256) if b > 127 or not chr(b).isspace()]] = BLANK
        self.before[list((string.ascii_letters + string.digits).encode())] |= MARK
        self.codes = Codes({b"": 0})
        self.ids, self.begin, self.length = np.array([END_ID], np.uint32), np.zeros(1, np.int32), np.ones(1, np.int32)
        self.uses = np.zeros(1, np.int32)

    def _forget(self) -> None:
        """Keep the half of the words that was met in the most calls, the end of a text (met in all) among them."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: REMEMBERED // 2])
        words = list(self.codes)
        self.codes = Codes(zip(map(words.__getitem__, kept.tolist()), range(len(kept)), strict=True))
        self.ids, self.length = self._of(kept)
        self.begin = np.cumsum(self.length, dtype=np.int32) - self.length
        self.uses = self.uses[kept]

    def _of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all the words with these codes in turn, and the number of each word's ids."""
        lengths = self.length[codes]
        ends = np.cumsum(lengths, dtype=np.int32)
        places = np.repeat(self.begin[codes] - (ends - lengths), lengths) + np.arange(ends[-1], dtype=np.int32)
        return self.ids[places], lengths

    def _cuts(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Where the bytes of texts that begin at these places are cut within a text."""
        here = self.here[data]
        here[begins] = 0
        at = np.flatnonzero(here)
        at = at[(here[at] & self.before[data[at - 1]]) > 0]
        wide = np.flatnonzero(data[at - 1] > 127)
        last = [data[at[wide] - i].astype(np.int32) for i in (1, 2, 3)]
        pair = last[1] << 8 | last[0]
        return np.delete(at, wide[np.isin(pair, WIDE_SPACES) | np.isin(last[2] << 16 | pair, WIDE_SPACES)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_column``, for texts in a list."""
        return self.encode_column(pa.array(texts, pa.string()))

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (null: empty), each with its end, and the number of each text's ids."""
        if len(self.codes) > REMEMBERED:
            self._forget()
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = data.slice(bounds[0], bounds[-1] - bounds[0]) if data else pa.py_buffer(b"")
        bounds = bounds - bounds[0]
        filled = np.diff(bounds) > 0
        cuts = self._cuts(np.frombuffer(data, np.uint8), bounds[:-1][filled])
        # An empty word stands for the end of a text.
        ends = np.sort(np.concatenate([[0], cuts, np.repeat(bounds[1:], filled + 1)]), kind="stable")
        words = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), data]).dictionary_encode()
        known = len(self.codes)
        found = words.dictionary.to_pylist()
        codes = np.fromiter(map(self.codes.__getitem__, found), np.int32, len(found))
        if len(self.codes) > known:
            self._learn(list(itertools.islice(reversed(self.codes), len(self.codes) - known))[::-1])
        self.uses[codes] += 1
        ids, lengths = self._of(codes[words.indices.to_numpy()])
        each = np.diff(np.searchsorted(cuts, bounds)) + filled + 1
        return ids, np.add.reduceat(lengths, np.cumsum(each) - each, dtype=np.int64)

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words.

        Words that begin with a space or line break and end visibly are encoded
        as one text, as their borders hold there too, and the ids are dealt out
        by the number of bytes that each stands for.
        """
        texts = [w.decode() for w in words]
        joined = np.array([t[0] in " \n" and not t[-1].isspace() for t in texts])
        inner, other = np.flatnonzero(joined), np.flatnonzero(~joined)
        first, *rest = (
            np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(
                ["".join(map(texts.__getitem__, inner)), *map(texts.__getitem__, other)], add_special_tokens=False
            )
        )
        ends = np.cumsum(np.fromiter((len(words[i]) for i in inner), np.int64, len(inner)))
        upto = np.searchsorted(np.cumsum(self.token_bytes[first]), ends, "right")
        own = np.concatenate([np.diff(upto, prepend=0), np.array([len(ids) for ids in rest], np.int64)])
        order = np.argsort(np.concatenate([inner, other]))
        begin = len(self.ids) + np.cumsum(own) - own
        self.begin = np.concatenate([self.begin, begin[order].astype(np.int32)])
        self.length = np.concatenate([self.length, own[order].astype(np.int32)])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int32)])
        self.ids = np.concatenate([self.ids, first, *rest])


def _shards(shared: Broadcast):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process keeps its copy of the broadcast value, and so its encoder, from task to task.
        encoder = shared.value.get("encoder") or Encoder(shared.value["definition"])
        shared.value["encoder"] = encoder
        part, piece = TaskContext.get().partitionId(), 0
        names, lengths, ids, size = [], [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(ids), ID_BITS).to_bytes()
            row = {"part": part, "piece": piece, "n_tokens": size, "doc_ids": names, "doc_tokens": lengths, "matrix": matrix}
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], kind) for v, kind in zip(row.values(), kinds, strict=True)], names=list(row)
            )

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                found, each = encoder.encode_column(some.column("text"))
                names += some.column("doc_id").to_pylist()
                lengths += each.tolist()
                ids.append(found)
                size += len(found)
                if size >= SHARD_TOKENS:
                    yield shard()
                    piece += 1
                    names, lengths, ids, size = [], [], [], 0
        if ids:
            yield shard()

    return write


def write_token_shards(docs: DataFrame, folder: str, vocabulary: str) -> None:
    """Encode ``doc_id, text`` in ascending order of ``doc_id`` (null first) into shards under ``folder``.

    ``vocabulary`` is the path of a tokenizer definition with at most 2 to the
    power of ``ID_BITS`` ids. A null text is empty and gets only its end id.
    Rows that repeat an id follow each other, in order of their texts.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_shards(shared), SHARD_SCHEMA).write.parquet(folder)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = WaveletMatrix.from_bytes(row["matrix"]).ids().astype("<u4")
            ends = np.cumsum(row["doc_tokens"])
            begins = ends - row["doc_tokens"]
            checks = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, pa.int64()) for v in (
                    [row["part"]] * n, [row["piece"]] * n, row["doc_ids"], begins, row["doc_tokens"], checks
                )],
                names=["part", "piece", "doc_id", "within", "n_tokens", "ids_crc32"],
            )


def described_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, from the ids decoded out of the shard files."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)
    docs = shards.select("part", "piece", "doc_ids", "doc_tokens", "matrix").mapInArrow(
        _described, "part long, piece long, doc_id long, within long, n_tokens long, ids_crc32 long"
    )
    # One row for each shard of millions of tokens.
    before = F.sum("n_tokens").over(Window.orderBy("part", "piece")) - F.col("n_tokens")
    starts = shards.select("part", "piece", before.alias("before"))
    return docs.join(starts, ["part", "piece"]).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_shards(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write ``docs`` as token shards in the shared folder and describe what the files hold.

    ``vocabulary`` defaults to ``VOCABULARY`` in the folder that ``TOKENIZER_DIR`` names.
    """
    folder = job_folder(docs.sparkSession, "token-shards")
    write_token_shards(docs, folder, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return described_shards(docs.sparkSession, folder)


def document_tokens_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token files written from all documents."""
    return token_shards(read_table(spark, folder, "documents"))
