"""Each operator against a plain calculation on small rows, odd ones among them.

All texts, vectors and captures here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from syllabus.llm import embedding_duplicates, mixing, near_duplicates, packing, quality, repeats, sharding
from syllabus.llm.embedding_duplicates import embedding_groups
from syllabus.llm.licenses import file_licenses
from syllabus.llm.neighbours import nearest_neighbours, search
from syllabus.llm.revisits import canonical_url, resolve_revisits
from syllabus.llm.staging import Staging

DOCS = "doc_id bigint, text string, key string, row int"


def words(seed, count):
    draw = random.Random(seed)
    return [draw.choice("abcdefgh") + draw.choice("aeiou") + str(draw.randrange(90))
            for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    shared, base = words(1, 45), words(2, 120)
    near = base[:60] + ["new"] + base[61:]
    return [" ".join(words(3, 50) + shared), " \n".join(shared + words(4, 30)), " ".join(base),
            " ".join(near), " ".join(base), "", None, "one two", "***", " ".join(words(5, 9000)),
            "A" * 100_000, "x " * 80]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "other", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[7], (None, texts[7], None, None)], DOCS)


def test_repeated_windows_are_cut(docs, texts):
    rows = [*texts, texts[7], texts[7]]
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in rows]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    expected = []
    for w in split:
        gone = {i + j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(35)}
        expected.append((len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    cut = repeats.remove_repeats(docs)
    assert cut.columns == [*docs.columns, "n_words", "n_removed"]
    found = [(r.n_words, r.n_removed, (r.text or "").split()) for r in cut.collect()]
    assert sorted(found) == sorted(expected)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_near_duplicates_share_a_group(docs):
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert groups == {i: {3: 2, 4: 2}.get(i, i) for i in range(12)}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_lines_do_not_part_near_duplicates(spark):
    rows = []
    for i in range(6):
        text, line = " ".join(words(20 + i, 60)), " " + " ".join(words(40 + i, 10))
        rows += [(2 * i, text + line), (2 * i + 1, text + line * 200)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.group_id for r in found.collect()} == {i: i // 2 * 2 for i in range(12)}


def test_families_of_edited_copies_are_grouped_by_their_links(spark):
    draw, base, rows = random.Random(8), words(8, 150), []
    for i in range(90):
        copy = list(base)
        for _ in range(i % 6):
            copy[draw.randrange(150)] = f"edit{draw.randrange(400)}"
        rows.append((i, " ".join(copy)))
    sets = [{tuple(t.split()[j:j + 5]) for j in range(146)} for _, t in rows]
    group = list(range(90))
    for a in range(90):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, kept = max(group[a], group[b]), min(group[a], group[b])
                group = [kept if g == old else g for g in group]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.group_id for r in found.collect()} == dict(enumerate(group))
    assert 1 < len(set(group)) < 60


def test_links_of_all_rounds_are_followed_once(spark, monkeypatch):
    # Neighbours in this chain are linked, others are not, so that groups grow round by round.
    base, rows, followed = words(9, 400), [], []
    for i in range(40):
        rows.append((i, " ".join(f"new{j}" if j < 10 * i else w for j, w in enumerate(base))))
    follow = near_duplicates.connected_components
    monkeypatch.setattr(near_duplicates, "connected_components",
                        lambda links, staging: followed.append(1) or follow(links, staging))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.group_id for r in found.collect()} == {0} and len(followed) == 1


def test_joined_groups_are_connected(spark):
    links = spark.createDataFrame([(5, 9), (9, 7), (7, 3), (20, 21)], "a_group long, b_group long")
    found = {r.group_id: r.joined for r in near_duplicates.joined_groups(links).collect()}
    assert found == {3: 3, 7: 3, 9: 3, 5: 5, 20: 20, 21: 20}


def test_sequences_hold_every_token_once(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["don't!'s CAFÉ, naïve—x 3rd", "<|endoftext|> a", "é b"]
    rows = docs.unionByName(docs.sparkSession.createDataFrame(
        [(20 + i, t, None, None) for i, t in enumerate(odd)], DOCS))
    found = packing.pack(rows).toPandas()
    plain = Tokenizer.from_file(path)
    for doc_id, text in [*enumerate(texts), *((20 + i, t) for i, t in enumerate(odd))]:
        own = found[(found.doc_id == doc_id) & (found.piece >= 0)]
        copies = 2 if doc_id == 7 else 1
        size = len(plain.encode(text or "", add_special_tokens=False).ids) + 1
        assert own.length.sum() == size * copies
    found = found.sort_values(["sequence_id", "offset"])
    runs = found.groupby("sequence_id")["length"]
    assert ((runs.cumsum() - found.length) == found.offset).all()
    assert runs.sum().max() <= packing.SEQUENCE


def test_plan_is_close_to_the_least_number_of_sequences():
    counts = {n: 5000 // n + 1 for n in range(1, 2049)}
    rows = packing.plan(counts)
    assert Counter({n: c for n, c in counts.items()}) == sum(
        (Counter({r[0]: r[2]}) for r in rows), Counter())
    used = max(r[3] + -(-r[2] // r[4]) for r in rows)
    assert used <= 1.03 * max(sum(n * c for n, c in counts.items()) / 2048,
                              sum(c for n, c in counts.items() if n > 1024))


def test_mixture_follows_weights(spark):
    rows = [(i, " ".join(["w"] * 10), "ab"[i % 4 == 0], None) for i in range(4000)]
    rows += [(9000, None, "a", 0), (9001, "", None, 0), (None, "w", None, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = {"key": F.when(F.col("key") == "b", 0.5).when(F.col("key") == "a", 0.5).otherwise(0.0)}
    mixed = mixing.mix_sources(docs, weights, share=0.8, max_epochs=1)
    count = {r[0]: r[1] for r in mixed.groupBy("key").count().collect()}
    # Half of 32,000 words is more than "b" has; "a" takes the rest.
    assert count["b"] == 1000 and 2190 <= count["a"] <= 2200 and set(count) == {"a", "b"}
    twice = mixing.mix_sources(docs, weights, share=0.8, max_epochs=4)
    assert twice.filter("key = 'b'").count() in range(1590, 1601)
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_shards_are_even_and_keep_links(spark):
    rows = spark.createDataFrame([(i,) for i in range(403)] + [(None,), (5,)], "id bigint")
    links = spark.createDataFrame([(i, i // 5 * 5) for i in range(200)], "a bigint, b bigint")
    placed = sharding.balanced_shards(rows, links, shards=4).toPandas()
    sizes = placed.groupby("shard").size()
    assert len(placed) == 405 and sizes.max() - sizes.min() <= 1
    assert all(sorted(x) == list(range(len(x))) for _, x in placed.groupby("shard")["slot"])
    linked = placed[placed.id < 200].drop_duplicates("id")
    assert (linked.groupby(linked.id // 5)["shard"].nunique() == 1).mean() > 0.9


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(0)
    base = draw.standard_normal((300, 16))
    base[200:260] = base[0] + 0.1 * draw.standard_normal((60, 16))
    base[299] = base[298]
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16), (304, [])]
    return base, spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")


def test_embedding_links_are_all_found(vectors):
    base, table = vectors
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    found = {r.vec_id: r for r in embedding_groups(table).collect()}
    assert [found[i].n_links for i in range(300)] == (linked.sum(1) - 1).tolist()
    assert found[250].component_id == 0 and found[299].component_id == 298
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(300, 305))


@pytest.mark.parametrize("signs", [None, 6])
def test_links_inside_a_crowd_are_found(spark, monkeypatch, signs):
    # 6,000 vectors lie close together, mostly without links; 300 of them have a near copy.
    draw = np.random.default_rng(4)
    centre, length = draw.standard_normal(64), np.linalg.norm
    away = draw.standard_normal((6000, 64))
    base = centre / length(centre) + 0.5 * away / length(away, axis=1, keepdims=True)
    base /= length(base, axis=1, keepdims=True)
    noise = draw.standard_normal((300, 64))
    near = base[:300] + 0.43 * noise / length(noise, axis=1, keepdims=True)
    unit = np.concatenate([base, near / length(near, axis=1, keepdims=True)])
    linked = unit @ unit.T >= 0.9
    if signs:
        monkeypatch.setattr(embedding_duplicates, "cheapest_signs", lambda *_: signs)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)],
                                  "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embedding_duplicates.embedding_groups(table).collect()}
    assert [found[i] for i in range(len(unit))] == (linked.sum(1) - 1).tolist()


def test_most_nearest_neighbours_are_found(vectors):
    base, table = vectors
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0).toPandas()
    hits = 0
    for query in range(0, 300, 50):
        close = unit @ unit[query]
        close[query] = -2
        hits += len(set(np.argsort(-close)[:5]) & set(found[found.query_id == query].vec_id))
    assert hits >= 27 and len(found) == 30


def test_a_search_keeps_only_the_closest(spark):
    # Points on an arc, each linked to those beside it; the first one looks for others.
    angles = np.arange(40) / 40
    units = np.stack([np.cos(angles), np.sin(angles)], 1).astype(np.float32)
    base = spark.createDataFrame([(i, u.tobytes()) for i, u in enumerate(units)], "id bigint, unit binary")
    links = [(a, b, float(units[a] @ units[b])) for a in range(40) for b in (a - 2, a - 1, a + 1, a + 2) if 0 <= b < 40]
    found = search(spark.createDataFrame(links, "a bigint, b bigint, score float"), base,
                   spark.createDataFrame([(0,)], "q bigint"), Staging(spark, "arc"), width=6)
    assert sorted(r.b for r in found.collect()) == [1, 2, 3, 4, 5, 6]


def test_vectors_of_each_size_are_compared_among_themselves(spark):
    # The first vector of the only batch has another size than most others.
    short, long = np.random.default_rng(6).standard_normal((2, 8))[:, :5], np.eye(8)[0] + 0.1 * np.eye(8)
    rows = [(i, v.tolist()) for i, v in enumerate([*short[:1], *long, *(short[:1] * 2), *short[1:]])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").coalesce(1)
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_groups(table).collect()}
    assert found == {0: (1, 0), 9: (1, 0), 10: (0, 10)} | {i: (7, 1) for i in range(1, 9)}
    near = nearest_neighbours(table, F.col("vec_id") < 2).toPandas()
    assert set(near[near.query_id == 0].vec_id) == {9, 10}
    assert len(near[near.query_id == 1]) == 5 and near[near.query_id == 1].vec_id.between(2, 8).all()


def test_quality_model_learns_tables():
    draw = np.random.default_rng(0)
    features = draw.random((4000, 3))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)
    model = quality.fit(features[:3000], labels[:3000])
    assert ((model.score(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    assert 0 < quality.fit(features[:0], labels[:0]).score(features[:1])[0] < 1
    assert np.isfinite(quality.text_features(pa.array(["", None, "a b", "!" * 9999]))).all()


def test_licences_come_from_notices_and_folders(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "nothing"),
        ("a/b/d.txt", "Text.\nLicensed under the Apache License, Version 2.0.\nMore."),
        ("e.txt", None), ("a.txt", ""), (None, "x")], "path string, text string")
    found = {r.path: (r.license, r.origin, r.folder) for r in file_licenses(files).collect()}
    assert found == {"a/LICENSE": ("MIT", "notice", None), "a/b/c.txt": ("MIT", "folder", "a"),
                     "a/b/d.txt": ("Apache-2.0", "notice", None),
                     "e.txt": (None, None, None), "a.txt": (None, None, None)}


def test_texts_with_one_path_keep_their_own_notices(spark):
    files = spark.createDataFrame([("LICENSE", "Licensed under CC BY-NC 4.0."), (
        "LICENSE", "Released under the MIT License.")], "path string, text string")
    (row,) = file_licenses(files).collect()
    assert row.license == "MIT" and row.score > 0.99


def test_licences_are_told_from_similar_ones(spark):
    gnu = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the "
           "GNU {} as published by\n# the Free Software Foundation, either version {} of the License, or\n"
           "# (at your option) any later version.\n")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted "
           "provided that the following conditions are met:\n\n")
    isc = ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee "
           "is hereby granted")
    cases = [
        ("MIT", "// SPDX-License-Identifier: MIT"), ("Apache-2.0", "/* SPDX-License-Identifier: Apache-2.0 */"),
        ("GPL-2.0", "# SPDX-License-Identifier: GPL-2.0-or-later\nimport os"),
        ("MIT OR Apache-2.0", "SPDX-License-Identifier: MIT OR Apache-2.0\n"),
        ("GPL-3.0", gnu.format("General Public License", 3)), ("GPL-2.0", gnu.format("General Public License", 2)),
        ("AGPL-3.0", gnu.format("Affero General Public License", 3)),
        ("LGPL-2.1", gnu.format("Lesser General Public License", 2.1)),
        ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
        ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
        (None, "Licensed under the GNU Lesser General Public License, version 9."),
        ("LGPL-2.0", "Licensed under the GNU Library General Public License, version 2."),
        ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n"),
        ("BSD-2-Clause", bsd + "1. Keep the notice."),
        ("BSD-3-Clause", bsd + "3. Neither the name of the copyright holder nor the names of its\n   contributors may be "
         "used to endorse or promote products derived from\n   this software without specific prior written permission."),
        ("ISC", isc + ", provided that the above\ncopyright notice and this permission notice appear in all copies.\n"),
        ("0BSD", isc + ".\n"), ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\n"
                                 "License, v. 2.0. If a copy of the MPL was not distributed"),
        ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."), (None, "You need a driving license.")]
    files = spark.createDataFrame([(str(i), text) for i, (_, text) in enumerate(cases)], "path string, text string")
    found = {int(r.path): r.license for r in file_licenses(files).collect()}
    assert {text: (found[i], name) for i, (name, text) in enumerate(cases) if found[i] != name} == {}


def test_revisits_take_the_latest_earlier_response(spark):
    schema = ("record_id bigint, url string, fetched_at timestamp, kind string, status int, "
              "headers array<struct<name:string,value:string>>")
    rows = [(1, "http://X.org/p/", 10, "response", 200, [("ETag", "a"), ("Age", "1")]),
            (2, "https://x.org/p#top", 20, "response", 200, [("ETag", "b"), ("Date", "d1")]),
            (3, "http://x.org/p?utm_source=f", 30, "revisit", 304, [("etag", "W/b"), ("date", "d2"), ("Age", "9")]),
            (4, "http://x.org/p", 15, "revisit", 304, [("etag", "z")]),
            (5, "http://x.org/p", 5, "revisit", 304, None), (6, None, None, "revisit", 304, None)]
    table = spark.createDataFrame([(*r[:2], None, *r[3:], r[2]) for r in rows], schema + ", s int")
    found = {r.record_id: r for r in resolve_revisits(
        table.withColumn("fetched_at", F.timestamp_seconds("s"))).collect()}
    assert {k: (r.outcome, r.response_id) for k, r in found.items()} == {
        3: ("resolved", 2), 4: ("changed", None), 5: ("unknown", None), 6: ("unknown", None)}
    assert {(h["name"], h["value"]) for h in found[3].headers} == {("etag", "W/b"), ("date", "d2")}
    assert table.select(canonical_url("url")).distinct().count() == 2
