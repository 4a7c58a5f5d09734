"""Rows with clashing column names, missing or shared ids, and other tokenizers.

All texts are made up.
"""

import json
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from syllabus.llm import packing, quality, sharding


def prose(seed, count=60):
    draw = random.Random(seed)
    return " ".join(draw.choice("bcdfgh") + draw.choice("aeiou") + str(draw.randrange(900)) for _ in range(count))


def test_shards_of_rows_with_clashing_columns(spark):
    names = ["shard", "slot", "part", "n", "nth", "stays", "row", "within", "before", "a.b"]
    rows = spark.range(40).select("id", *[F.concat(F.lit(c), "id").alias(c) for c in names])
    links = spark.createDataFrame([(1, 2)], "a bigint, b bigint")
    placed = sharding.balanced_shards(rows, links, shards=4)
    assert placed.columns == ["id", *names[2:], "shard", "slot"]
    found = placed.toPandas()
    assert (found.groupby("shard").size() == 10).all()
    assert all((found[c] == c + found["id"].astype(str)).all() for c in names[2:])
    assert sharding.balanced_shards(rows.limit(0), links.limit(0), shards=4).count() == 0


def test_distinct_documents_keep_texts_without_an_id_of_their_own(spark):
    near = prose(1) + " more"
    rows = [(1, prose(1), "x"), (2, near, "x"), (None, prose(2), "x"), (None, prose(3), None), (None, near, "x"),
            (7, prose(4), "x"), (7, prose(5), "x"), (7, prose(5), "x"), (8, None, "x"), (9, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    key = lambda r: (r[0] or 0, r[1] or "")
    assert sorted(map(tuple, kept.collect()), key=key) == sorted(
        [rows[i] for i in (0, 2, 3, 5, 6, 8, 9)], key=key)


def test_repeated_documents_are_one_example(spark):
    docs = spark.createDataFrame([(i, prose(i)) for i in range(20)] + [(3, prose(3))] * 500, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, label int")
    once, often = quality.train(docs.limit(20), labels), quality.train(docs, labels)
    features = quality.text_features(pa.array([prose(i) for i in range(20)]))
    assert once.score(features).tolist() == often.score(features).tolist()


@pytest.mark.parametrize("part", ["normalizer", "pre_tokenizer"])
def test_tokenizers_with_other_rules_are_used_as_they_are(spark, tmp_path, part):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        rules = json.load(file)
    rules[part] = None if part == "normalizer" else {"type": "ByteLevel", "add_prefix_space": False,
                                                     "trim_offsets": True, "use_regex": True}
    path = str(tmp_path / "other.json")
    with open(path, "w") as file:
        json.dump(rules, file)
    texts = ["Some Words, and MORE words", "", "it's 42"]
    found = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    plain = Tokenizer.from_file(path)
    assert {r.doc_id: r.length for r in found} == {
        i: len(plain.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    assert packing.splits_fragments(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
