"""Text operators against brute force over small and odd rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from wagegrid.llm import (
    mixing, piece_codec, piece_model, quality, repeats, simhash, storage, text, token_counts, token_files,
)

BYTE_PAIRS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, source string, size long"
LONG = " ".join(f"w{i % 7}x{i}" for i in range(60))
# Made up for the test: null, empty, blank, very long, repeated and special texts.
ODD = [
    (1, None, "en", "a", 1), (2, "", "en", None, 1), (3, "  \t\n ", None, "a", 1), (4, "One word", "en", "b", 1),
    (5, LONG, "en", "a", 1), (6, "before " + LONG + " after", "de", "a", 1), (7, LONG, "en", "b", 1),
    (8, "<|endoftext|> a  b \n\n c<s>▁x", "en", "b", 1), (9, "ü日本語😀\x00 " * 30, "fr", "b", 1),
    (10, "x" * 5000, "en", "b", 1), (11, "a b c a b c\nline\nline\n#$ a b c", "en", "b", 1),
    (None, "no id " + LONG, "en", "a", 1),
]
ODD.append(ODD[4])


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_files(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    token_files.write_token_files(odd, BYTE_PAIRS, str(tmp_path / "ids"))
    found = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    library, start = Tokenizer.from_file(BYTE_PAIRS), 0
    ordered = sorted(ODD, key=lambda r: (r[0] is None, r[0]))
    for row, (doc_id, text, *_) in zip(found, ordered, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"]) == (doc_id, start)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_direct_codes_give_any_value():
    values = np.random.default_rng(1).integers(0, 1 << 20, 3000)
    codes = token_files.DirectCodes.from_bytes(token_files.DirectCodes.of(values).to_bytes())
    assert codes.all().tolist() == [codes[i] for i in range(len(codes))] == values.tolist()


def test_encoding_leaves_no_segments_behind(spark, odd):
    """Python processes go on to other work, which needs the memory."""
    piece_codec.encode_documents(odd, PIECES).count()
    piece_codec.encode_documents(odd, PIECES).select(F.sum("n_tokens")).collect()

    def held(batches):
        for batch in batches:
            yield batch.assign(id=len(piece_model.piece_model(PIECES)._encoded))

    assert {r["id"] for r in spark.range(0, 16, 1, 16).mapInPandas(held, "id long").collect()} == {0}


def test_token_counts(odd):
    model = piece_model.PieceModel(PIECES)
    for row in token_counts.count_tokens(odd, PIECES, 20).collect():
        text = next(t for d, t, *_ in ODD if d == row["doc_id"]) or ""
        assert row["n_tokens"] == len(model.processor.encode(text))
        assert (row["n_bytes"], row["over_limit"]) == (len(text.encode()), row["n_tokens"] > 20)
        assert len(model.processor.encode(text[:row["fit_chars"]])) <= 20 or not row["over_limit"]


def test_count_of_every_prefix():
    model = piece_model.PieceModel(PIECES)
    text = "Some  words, and été 日本\nmore▁of them "
    counts = token_counts.PrefixCounts(token_counts.prefix_steps(model, text))
    assert [counts.of_prefix(i) for i in range(len(text) + 1)] == [
        len(model.processor.encode(text[:i])) for i in range(len(text) + 1)]


def test_one_stored_table_answers_all_budgets(odd):
    model = piece_model.PieceModel(PIECES)
    prefixes = storage.written(token_counts.count_prefixes(odd, PIECES), "prefixes")
    texts = {d: t or "" for d, t, *_ in ODD}
    for limit in (1, 3, 50):
        for row in token_counts.apply_budget(prefixes, limit).collect():
            text = texts[row["doc_id"]]
            counts = [len(model.processor.encode(text[:i])) for i in range(min(len(text), 400) + 1)]
            assert row["over_limit"] == (len(model.processor.encode(text)) > limit)
            if len(text) <= 400:
                assert row["fit_chars"] == max(i for i, n in enumerate(counts) if n <= limit)


@pytest.mark.parametrize("chunk_chars", [20, 100_000])
def test_piece_ids(odd, chunk_chars):
    library = piece_model.PieceModel(PIECES).processor
    found = piece_codec.encode_documents(odd, PIECES, chunk_chars).collect()
    assert sorted((str(r["doc_id"]), r["ids"]) for r in found) == sorted(
        (str(d), library.encode(t or "")) for d, t, *_ in ODD)
    assert {r["doc_id"] for r in found if not r["lossless"]} == {8}


def test_near_duplicates(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    ids = np.array(sorted(found))
    prints = np.array([found[i]["fingerprint"] for i in ids]).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    groups = ids.copy()
    for _ in ids:
        smaller = np.where(near, groups[None, :], ids.max()).min(1)
        if (smaller == groups).all():
            break
        groups = smaller
    assert groups.tolist() == [found[i]["component_id"] for i in ids]


def test_filed_fingerprints_are_not_sent_to_all_tasks(spark, capsys):
    simhash.close_pairs(spark.range(100).withColumnRenamed("id", "fingerprint")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprint_bits():
    import xxhash

    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c d", "b c d e")]
    assert simhash.simhash("A b\tC d e", 4) == hashes[0] & hashes[1]
    assert simhash.simhash("A b", 4) == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.simhash(None, 4) == simhash.simhash(" ", 4) == 0


def test_repeats(spark):
    # Another text under a doc_id that is taken, with a word of its own.
    rows = [*ODD, (7, LONG.replace("w2x30", "other"), "en", "b", 1)]
    owner = {}
    with_id = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
    for doc_id, text, *_ in with_id:
        w = words(text)
        for i in range(len(w) - 12):
            owner.setdefault(tuple(w[i:i + 13]), doc_id)
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        w = words(row["text"])
        taken = {i + k for i in range(len(w) - 12) for k in range(13)
                 if row["doc_id"] is not None and owner[tuple(w[i:i + 13])] < row["doc_id"]}
        assert row["kept"] == [x for i, x in enumerate(w) if i not in taken]
        assert (row["n_words"], row["n_removed"]) == (len(w), len(taken))


def test_repeated_runs_stay_whole(spark, monkeypatch):
    """A run of windows finds its source as one row, also if the rows of its anchor come in many batches."""
    monkeypatch.setattr(repeats, "bound_batches", lambda spark, rows: text.bound_batches(spark, 1))
    edges = np.arange(5, dtype=np.int64)
    runs = [(doc_id, 0, 7, 10 * doc_id, edges[doc_id == 4:].tobytes()) for doc_id in (3, 1, 4, 2)]
    found = repeats.with_sources(spark.createDataFrame(
        runs, "doc_id long, digest long, anchor long, start int, edges binary")).collect()
    assert {(r["doc_id"], r["start"], r["end"], r["source"], r["shift"]) for r in found} == {
        (2, 20, 25, 1, -10), (3, 30, 35, 1, -20), (4, 40, 44, 1, -29)}
    assert len(found) == 3


def test_few_shared_anchors_take_little_room(spark, odd):
    slices = repeats.shared_slots(odd)
    assert sum(map(len, slices)) < 1 << 20
    assert 0 < np.bitwise_count(repeats.unpacked(slices)).sum() < 100


def test_passages_carry_the_words_of_their_source(spark, odd):
    """A passage found by hashes alone is taken out only if these digests are those of its own words."""
    claimed = spark.createDataFrame(
        [(6, 0, 1, 13, 5, 0), (7, 0, 0, 20, 5, 3)],
        "doc_id long, digest long, start int, length int, source long, source_start int")
    found = {r["doc_id"]: r["passages"] for r in repeats.with_source_words(claimed, odd).collect()}
    for doc_id, start, length in ((6, 0, 13), (7, 3, 20)):
        source = " ".join(words(LONG)[start:start + length])
        assert found[doc_id][0]["digests"] == [hashlib.sha256(source.encode()).hexdigest()]


def test_text_statistics(odd):
    for row in quality.text_statistics(odd).collect():
        text = row["text"] or ""
        w, lines = words(text), [x for x in text.split("\n") if words(x)]
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if counts[x] > 1 for k in range(3)}
        assert [row[c] for c in quality.STATISTICS] == [
            len(w), sum(map(len, w)), sum(map(text.count, quality.SYMBOLS)), len(lines) - len(set(lines)), len(repeated)]


def test_quality_keeps_good_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    judged = quality.judge_quality(quality.text_statistics(docs)).join(labels, "doc_id").filter("NOT base_failed")
    shares = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.99 and shares[0] < 0.05


def test_mixing(spark):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    rows = mixing.mix_sources(docs)
    sums = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("times")).alias("taken"), F.sum("size").alias("n"),
                                      F.first("target").alias("target"), F.max("size").alias("most")).collect()
    assert math.isclose(sum(r["target"] for r in sums), 1.5 * sum(r["n"] for r in sums))
    assert all(abs(r["taken"] - r["target"]) <= r["most"] and r["target"] <= 2 * r["n"] for r in sums)
    order = ["doc_id", "times"]
    assert rows.select(order).orderBy(order).collect() == mixing.mix_sources(docs.repartition(5)).select(
        order).orderBy(order).collect()


def test_cut_inside_texts_without_spaces(spark):
    model = piece_model.PieceModel(PIECES)
    texts = ["日本語の文章には空白がありません。" * 4, "one\ntwo\tthree\n" * 9, "some words aGVsbG8gd29ybGQ" * 5, "a  b   " * 20]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for row in token_counts.count_tokens(docs, PIECES, 20).collect():
        text = texts[row["doc_id"]]
        assert row["over_limit"] and row["fit_chars"] == max(
            i for i in range(len(text) + 1) if len(model.processor.encode(text[:i])) <= 20)


def test_small_groups_have_their_own_centre(spark):
    """A few documents with long words are usual among themselves; one full of symbols is not."""
    def row(i, lang, source, word_chars, symbols=0):
        return i, lang, source, 100 + i % 7, (100 + i % 7) * (word_chars + i % 3 / 5), symbols, 0, 0

    rows = [row(i, "en", f"s{i % 5}", 5) for i in range(150)] + [row(i, "th", "s0", 30) for i in range(200, 220)]
    rows += [row(300, "th", "s0", 30, 2000)]
    table = spark.createDataFrame(
        [(*r[:4], int(r[4]), *r[5:]) for r in rows],
        "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long")
    assert [r["doc_id"] for r in quality.judge_quality(table).filter("NOT kept").collect()] == [300]


def test_one_row_of_each_group_of_near_duplicates(spark):
    other = " ".join(f"other{i}" for i in range(60))
    third = " ".join(f"third{i}" for i in range(60))
    # Equal rows, rows without an id, and two texts under one id of which one is a copy.
    rows = [(1, LONG), (1, LONG), (2, LONG), (2, other), (None, third), (None, third), (None, LONG)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, LONG), (2, other), (None, third)], key=str)
