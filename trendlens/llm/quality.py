"""Quality rules kept as a ledger of failure bits, with policies applied afterwards.

Measuring texts is the costly part and is done once. The ledger holds every
document's measurements and one bit for each rule that it fails. A policy is a
named, versioned set of rules, so changing one needs a bit mask over the
ledger and no new pass over the texts; what each rule contributes to a policy
is a sum over the same bits.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import text as tx
from trendlens.llm.staging import staged
from trendlens.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

#: Each rule's name and the condition, in SQL over the measurements, under which a document fails it. A rule's place is its bit.
RULES = (
    ("few_words", "n_words < 10"),
    ("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > 4 * n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 20 * n_words"),
)

#: The rules that reject a document, by policy and version.
POLICIES = {
    ("base", 1): ("few_words", "repeated_passages"),
    ("web", 1): tuple(name for name, _ in RULES),
}


def _measured(texts: pa.Array) -> pa.Array:
    columns: dict[str, list[np.ndarray]] = {name: [] for name in MEASURES}
    for _, piece in tx.pieces(texts):
        n, found = len(piece.begin), tx.words(piece)
        inside = np.zeros(len(piece.data) + 1, np.int8)
        inside[found.start] = 1
        inside[found.end] = -1
        in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        columns["n_words"].append(np.bincount(found.text, minlength=n))
        columns["word_chars"].append(tx.per_text(in_word & ((piece.data & 0xC0) != 0x80), piece))
        is_symbol = np.zeros(256, bool)
        is_symbol[np.frombuffer(SYMBOLS, np.uint8)] = True
        columns["n_symbols"].append(tx.per_text(is_symbol[piece.data], piece))

        breaks = np.flatnonzero((piece.data == 10) | (piece.data == tx.SEPARATOR))
        lines = np.concatenate([[0], breaks[:-1] + 1])
        filled = np.zeros(len(lines), bool)
        filled[np.searchsorted(lines, found.start, "right") - 1] = True
        line_text = np.searchsorted(piece.begin, lines, "right") - 1
        keys = tx.mixed(tx.span_keys(piece.data, lines, b"\n") + line_text.astype(np.uint64))[filled]
        columns["n_lines"].append(np.bincount(line_text[filled], minlength=n))
        once = line_text[filled][np.unique(keys, return_index=True)[1]]
        columns["n_dup_lines"].append(columns["n_lines"][-1] - np.bincount(once, minlength=n))

        columns["n_repeat_words"].append(np.bincount(found.text[_repeated(found)], minlength=n))
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(v) if v else np.zeros(0), pa.int64()) for v in columns.values()], names=list(columns)
    )


def _repeated(found: tx.Words) -> np.ndarray:
    """Whether each word lies in a window of words that its text holds twice or more."""
    covered = np.zeros(len(found.key) + 1, np.int64)
    keys = tx.shingle_keys(found, WINDOW)
    if len(keys):
        whole = np.flatnonzero(found.text[: len(keys)] == found.text[WINDOW - 1 :])
        keys = tx.mixed(keys[whole] + found.text[whole].astype(np.uint64))
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
            again = whole[twice[at] == keys]
            covered[again] += 1
            covered[again + WINDOW] -= 1
    return np.cumsum(covered[:-1]) > 0


def measurements(text: Column) -> Column:
    """A struct of ``MEASURES`` for a text; a null text counts as empty."""
    return F.arrow_udf(_measured, "struct<" + ",".join(f"{m}: bigint" for m in MEASURES) + ">")(text)


def failure_bits(measured: str) -> Column:
    """The bit mask of failed rules, from a column of measurements."""
    def condition(sql: str) -> Column:
        return F.expr(" ".join(f"{measured}.{word}" if word in MEASURES else word for word in sql.split()))

    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.when(condition(sql), F.lit(1 << i)).otherwise(0).cast("long") for i, (_, sql) in enumerate(RULES)),
    )


def policy_mask(policy: str = "web", version: int = 1) -> int:
    rejecting = POLICIES[policy, version]
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in rejecting)


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, a struct ``measured`` and the bit mask ``failed``, one row for each row of ``docs``.

    Null texts count as empty. Ids may be null or repeated; other columns are
    not read.
    """
    return docs.select("doc_id", measurements(F.col("text")).alias("measured")).withColumn(
        "failed", failure_bits("measured")
    )


def written_ledger(docs: DataFrame) -> DataFrame:
    """``ledger`` written to the shared folder, so that any number of policies and ablations measure texts once."""
    return staged(ledger(docs), "quality-ledger")


def passes(failed: Column, policy: str = "web", version: int = 1) -> Column:
    return failed.bitwiseAND(F.lit(policy_mask(policy, version))) == 0


def ablation(entries: DataFrame, policy: str = "web", version: int = 1) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects."""
    mask = policy_mask(policy, version)
    rejected = F.col("failed").bitwiseAND(F.lit(mask))
    named = [(i, name) for i, (name, _) in enumerate(RULES) if mask >> i & 1]
    totals = entries.groupBy(rejected.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    return totals.select(
        F.explode(
            F.array(*(
                F.struct(
                    F.lit(name).alias("rule"),
                    F.when(F.col("bits").bitwiseAND(F.lit(1 << i)) != 0, F.col("n")).otherwise(0).alias("failed"),
                    F.when(F.col("bits") == (1 << i), F.col("n")).otherwise(0).alias("only_this"),
                )
                for i, name in named
            ))
        ).alias("r")
    ).groupBy("r.rule").agg(F.sum("r.failed").alias("failed"), F.sum("r.only_this").alias("only_this"))


def keep_good(docs: DataFrame, policy: str = "web", version: int = 1) -> DataFrame:
    """The rows of ``docs`` that pass a policy, with their columns as they were."""
    kept = docs.select(F.struct("*").alias("row"), measurements(F.col("text")).alias("measured"))
    return kept.where(passes(failure_bits("measured"), policy, version)).select("row.*")


def quality_verdicts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether the base and web policies keep it."""
    entries = written_ledger(read_table(spark, folder, "documents"))
    return entries.select(
        "doc_id",
        *(f"measured.{m}" for m in MEASURES[:5]),
        (~passes(F.col("failed"), "base")).alias("base_failed"),
        (passes(F.col("failed"), "base") & passes(F.col("failed"), "web")).alias("kept"),
        F.col("failed").alias("failed_rules"),
    )
