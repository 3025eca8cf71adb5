"""Language profiles, toxicity, token counts and unigram encoding against plain re-computation on small texts."""

from __future__ import annotations

import os
import struct

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from docshift.llm import language_id, token_counts, toxicity, unigram

ODD_TEXTS = [None, "", "   ", " a", "a  b \n c", "é\t日本語 😀 <s> x", "▁x", "word " * 3000, "x" * 20_000, "Same.", "Same."]


def test_languages_are_told_apart_and_odd_texts_are_unknown(spark):
    words = {"aa": "banana bandana canal panama", "bb": "sixth sphinx rhythm myrtle", "cc": "οδος λογος μυθος τοπος"}
    rows = [(i, " ".join(np.random.default_rng(i).choice(t.split(), 30)), lang) for i, (lang, t) in enumerate(words.items())]
    rows += [(9, None, "aa"), (10, "no language", None)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(examples)
    assert model.languages == ["aa", "bb", "cc"]
    texts = ["A banana canal!", "rhythm sphinx", "μυθος", None, "", "123 --", "panama " * 20_000]
    names, scores = model.predict(texts)
    assert names == ["aa", "bb", "cc", "und", "und", "und", "aa"]
    assert ((scores >= 0) & (scores <= 1)).all() and (scores[3:6] == 0).all()
    clashing = spark.createDataFrame([("rhythm", "x", 1.0)] * 2, "text string, lang_pred string, score double")
    found = clashing.select("*", language_id.language_of(model)("text").alias("found")).collect()
    assert [r["found"]["lang_pred"] for r in found] == ["bb", "bb"]
    nothing = language_id.learn_languages(examples.limit(0))
    assert nothing.predict(["banana"])[0] == ["und"]


def test_languages_of_held_out_documents(spark, sf_mid):
    truth = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("doc_id", "lang")
    right = language_id.predict_document_languages(spark, sf_mid).join(truth, "doc_id").where("held_out")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98


def test_toxicity_is_learned_from_positives_and_unlabelled_texts(spark):
    # Made-up texts: the invented insult "grumbolt" marks the toxic ones.
    draw = np.random.default_rng(3)
    plain = ["river", "stone", "window", "garden", "letter", "summer", "winter", "bridge"]
    rows = [(i, " ".join(draw.choice(plain, 12)) + (" grumbolts" if i % 5 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 400, 2)] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    scores = dict(docs.select("doc_id", toxicity.toxicity_of(model)("text")).collect())
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 5 == 0) for i in range(400))
    assert scores[900] == scores[901] < toxicity.THRESHOLD
    untaught = toxicity.learn_toxicity(docs, labels.where("toxic = 0"))
    assert docs.select(F.max(toxicity.toxicity_of(untaught)("text"))).first()[0] == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_few_examples_do_not_condemn_clean_documents(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    kept = toxicity.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    shares = {}
    for toxic in (0, 1):
        ids = labels.where(F.col("toxic") == toxic).select("doc_id")
        shares[toxic] = kept.join(ids, "doc_id").count() / docs.join(ids, "doc_id").count()
    assert shares[0] > 0.97 and shares[1] < 0.5


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = toxicity.score_document_toxicity(spark, folder).join(labels, "doc_id").where("held_out")
    both, said, true = found.agg(
        *[F.count_if(F.expr(c)) for c in ("predicted = 1 and toxic = 1", "predicted = 1", "toxic = 1")]
    ).first()
    assert both / said > 0.85 and both / true > 0.75


@pytest.mark.parametrize("common", [token_counts.COMMON, 5, 0])
def test_token_counts_are_those_of_the_library(spark, monkeypatch, common):
    monkeypatch.setattr(token_counts, "COMMON", common)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string, n_tokens string")
    found = {r["doc_id"]: r for r in token_counts.count_tokens(docs, path, limit=100).collect()}
    for i, text in enumerate(ODD_TEXTS):
        n = len(library.encode(text or ""))
        assert (found[i]["n_tokens"], found[i]["over_limit"]) == (n, n > 100), text
        assert found[i]["n_bytes"] == len((text or "").encode())
    assert token_counts.count_tokens(docs.limit(0), path).collect() == []
    repeated = token_counts.count_tokens(docs.unionByName(docs).withColumn("doc_id", F.lit(None).cast("int")), path).collect()
    assert sorted(r["n_tokens"] for r in repeated) == sorted(2 * [r["n_tokens"] for r in found.values()])


def _field(number: int, content: bytes | int | float) -> bytes:
    """A protocol-buffer field: bytes, a whole number, or a 32-bit float."""

    def varint(n: int) -> bytes:
        return varint_tail(n) if n > 127 else bytes([n])

    def varint_tail(n: int) -> bytes:
        return bytes([n & 127 | 128]) + varint(n >> 7)

    if isinstance(content, float):
        return varint(number << 3 | 5) + struct.pack("<f", content)
    if isinstance(content, int):
        return varint(number << 3) + varint(content)
    return varint(number << 3 | 2) + varint(len(content)) + content


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory) -> str:
    """A small unigram model in the library's own format, with scores that leave no ties."""
    draw = np.random.default_rng(11)
    pieces = {"<unk>": 2, "<s>": 3, "</s>": 3} | {f"<0x{b:02X}>": 6 for b in range(256)}
    letters = "▁abcdeé"
    pieces |= dict.fromkeys([*letters, *{"".join(draw.choice(list(letters[1:]), n)) for n in (2, 2, 3, 4, 5) for _ in range(30)}], 1)
    pieces |= dict.fromkeys(["▁" + p for p in list(pieces)[-60:]] + ["▁▁"], 1)
    content = b""
    for piece, kind in pieces.items():
        content += _field(1, _field(1, piece.encode()) + _field(2, float(-draw.uniform(2, 12))) + _field(3, kind))
    content += _field(2, _field(3, 1) + _field(35, 1))
    content += _field(3, _field(1, b"identity") + _field(3, 1) + _field(4, 0) + _field(5, 1))
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(content)
    return str(path)


def test_unigram_pieces_are_those_of_the_library(unigram_file):
    library = sentencepiece.SentencePieceProcessor(model_file=unigram_file)
    model = unigram.UnigramModel.load(unigram_file)
    draw = np.random.default_rng(5)
    texts = ["".join(draw.choice(list("abcdeé  xz\n😀"), n)) for n in draw.integers(1, 60, 500)] + ODD_TEXTS
    for text, ids in zip(texts, model.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text or ""), text
        assert model.decode(ids.tolist()) == (text or "").replace("▁", " ")


def test_long_parts_get_the_pieces_of_the_plain_recursion(unigram_file):
    model = unigram.UnigramModel.load(unigram_file)
    draw = np.random.default_rng(6)
    lengths = [1, 2, 511, 512, 513, 5000, unigram.STRETCH * unigram.SIDE_BY_SIDE, unigram.STRETCH * unigram.SIDE_BY_SIDE + 700]
    parts = ["".join(draw.choice(list("abcdeé😀"), n)) for n in lengths] + ["a" * 9000, "😀" * 5000]
    for part in parts:
        assert model.solve_long(part) == model.solve([part])[0], len(part)
    text = "x " + parts[5] + " y"
    assert model.decode(model.encode([text])[0].tolist()) == text
    assert all(len(p) < unigram.LONG for p in model.known)


def test_unigram_columns_round_trip(spark, unigram_file):
    model = unigram.UnigramModel.load(unigram_file)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string, found string")
    rows = unigram.encode_texts(docs, model).withColumn("decoded", unigram.decode_with(model)("piece_ids")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        text = ODD_TEXTS[r["doc_id"]] or ""
        assert r["decoded"] == text.replace("▁", " ") and r["restored"] == ("▁" not in text)
        assert r["n_pieces"] == len(r["piece_ids"])
    assert unigram.encode_texts(docs.limit(0), model).collect() == []
