"""Token counts of whole texts without materialising token ids.

No piece of the vocabulary continues over a space that follows another character, so a text's pieces are those of its
pre-tokens (a run of spaces with the characters after it). Every distinct pre-token of all texts is encoded once; the number of
its pieces is joined to the frequencies of the pre-tokens in each document and summed.

The commonest pre-tokens are broadcast and added up where the text is read, so only the frequencies of rare ones are shuffled.

Defined results: a null or empty text has no tokens; repeated rows are counted each on their own.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docshift.llm.common import keep_table, read_table

SPACE = "▁"
PRE_TOKEN = re.compile(" +[^ ]+| +$")
#: So many of the commonest pre-tokens are broadcast.
COMMON = 200_000
#: Characters up to which a pre-token is its own join key; a longer one is joined by its digest, so the broadcast stays below 52 MB.
KEY_LENGTH = 64
#: Distinct pre-tokens a task gathers before it passes them on, and texts whose rare pre-tokens it holds at once.
GATHERED, TEXTS_AT_ONCE = 500_000, 500


def check_pieces(model: sentencepiece.SentencePieceProcessor) -> None:
    """Refuse a model for which counting by pre-token would differ from encoding whole texts."""
    if model.normalize(" a  b ") != f"{SPACE * 2}a{SPACE * 2}b{SPACE}":
        raise ValueError("the model rewrites white space, so its texts can't be counted by pre-token")
    if any(re.search(f"[^{SPACE}]{SPACE}", model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError("the model has pieces that run on into the next word")


def pre_tokens(text: pa.StringScalar) -> list[str]:
    """The pre-tokens of a text, repeats included."""
    return PRE_TOKEN.findall(" " + text.as_py().replace(SPACE, " ")) if text.is_valid and len(text.as_buffer()) else []


def gather_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts -> pre-tokens with their frequencies; a pre-token may come again in a later batch."""
    found: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            found.update(pre_tokens(text))
            if len(found) >= GATHERED:
                yield pa.record_batch({"word": pa.array(found.keys(), pa.string()), "count": pa.array(found.values(), pa.int64())})
                found = Counter()
    yield pa.record_batch({"word": pa.array(found.keys(), pa.string()), "count": pa.array(found.values(), pa.int64())})


def add_up_common(common: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the last column, the texts, by the pieces of their common pre-tokens and the frequencies of all others."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = common.value
        for part in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            sums, keys, counts, ends = [], [], [], [0]
            for text in part.column(part.num_columns - 1):
                known = 0
                for word, n in Counter(pre_tokens(text)).items():
                    key = word if len(word) <= KEY_LENGTH else hashlib.sha256(word.encode()).hexdigest()
                    if key in pieces:
                        known += n * pieces[key]
                    else:
                        keys.append(key)
                        counts.append(n)
                sums.append(known)
                ends.append(len(keys))
            rare = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), a) for a in (pa.array(keys, pa.string()), pa.array(counts, pa.int64()))]
            names = [*part.schema.names[:-1], "common", "keys", "counts"]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(sums, pa.int64()), *rare], names)

    return add_up


def piece_count(model_path: str) -> Callable[[Column], Column]:
    """A column function: pre-token -> number of pieces. The model file is read here and sent along with the tasks."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    check_pieces(model)
    content = model.serialized_model_proto()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        dot = len(model.encode("."))
        for words in batches:
            # The model puts one space before what it encodes, so the pre-token's first space is left out. Spaces alone
            # are encoded behind a character, which is not counted.
            blank = words.str.strip(" ") == ""
            encoded = model.encode([("." + w if b else w[1:]) for w, b in zip(words, blank, strict=True)], num_threads=1)
            yield pd.Series([len(e) for e in encoded], words.index, "int64") - dot * blank

    return count


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and whether the text is longer than ``limit`` tokens, one row per document."""
    key = F.when(F.length("word") <= KEY_LENGTH, F.col("word")).otherwise(F.sha2("word", 256)).alias("key")
    distinct = docs.select("text").mapInArrow(gather_pre_tokens, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))
    pieces = keep_table(distinct.select(key, "count", piece_count(model_path)("word").alias("pieces")), "pre-tokens")
    commonest = pieces.orderBy(F.desc("count"), "key").limit(COMMON).select("key", "pieces").toArrow()
    common = docs.sparkSession.sparkContext.broadcast(dict(zip(*(c.to_pylist() for c in commonest.columns), strict=True)))

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    # The row number tells repeated rows apart. It is written, so it stays the same when a task is run again.
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", n_bytes, "text")
    added = StructType.fromDDL("common long, keys array<string>, counts array<long>")
    counted = keep_table(texts.mapInArrow(add_up_common(common), StructType([*texts.schema.fields[:-1], *added.fields])), "token-counts")

    frequencies = counted.select("row", F.inline(F.arrays_zip("keys", "counts"))).toDF("row", "key", "n")
    rare = frequencies.join(pieces, "key").groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("rare"))
    n_tokens = (F.col("common") + F.coalesce("rare", F.lit(0))).alias("n_tokens")
    return counted.join(rare, "row", "left").select("doc_id", "n_bytes", n_tokens).withColumn("over_limit", F.col("n_tokens") > limit)


def count_document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document for ``piece_bpe_32k.model`` in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, sf_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
