"""Aligned tokens against a plain search for common ends, over awkward texts.

All texts here are made up for the tests.
"""

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from syllabus.llm.alignment import Aligner, align_tokens, common_ends, link_support

SIGNS = [" ", "  ", "\n", "\t", " ", " ", "　", " ", "▁", "'s", "a", "the", "Zürich",
         "ß", "日本", "한글", "😀", ".", "12", "<s>", "<|endoftext|>", "AAAA", "\r\n", "\x00", "\x85", "é", "ing"]


@pytest.fixture(scope="module")
def plain():
    """Counts, groups and links of a text, from both tokenizers' own results for all of it."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    known = Aligner(*paths)

    def align(text):
        if not text:
            return 0, 0, 0, 0, "", {}
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        spelled = [[side.spelled[i] for i in x] for side, x in ((known.a, a), (known.b, b))]
        if any(b"".join(x) != (" " + text).encode() for x in spelled):
            return 0, 0, 0, 0, "", {}
        ends = [list(accumulate(map(len, x))) for x in spelled]
        groups, links, i, j = [], Counter(), 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            own = a[i:ends[0].index(end) + 1], b[j:ends[1].index(end) + 1]
            i, j = i + len(own[0]), j + len(own[1])
            groups.append("|".join(",".join(map(str, x)) for x in own))
            links.update((x, y) for x in own[0] for y in own[1])
        return len(a), len(b), len(groups), sum(links.values()), ";".join(groups), dict(links)
    return align


def test_gallop_finds_every_common_end():
    draw = np.random.default_rng(1)
    for size in (1, 2, 63, 64, 65, 3000):
        a, b = (np.union1d(draw.choice(9000, n), [9000]) for n in (size, 7 * size % 4000 + 1))
        for x, y in ((a, b), (b, a)):
            rank_x, rank_y = common_ends(x, y)
            assert x[rank_x - 1].tolist() == y[rank_y - 1].tolist() == np.intersect1d(x, y).tolist()


def test_documents_equal_whole_texts_and_counts(spark, plain):
    draw = random.Random(3)
    texts = ["".join(draw.choice(SIGNS) for _ in range(draw.randrange(1, 30))) for _ in range(600)]
    texts += [None, "", " ", "  ", "same text", "same text", "AAAA" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_best int, text string")
    found = link_support(align_tokens(docs.withColumnRenamed("n_best", "number"))).collect()
    expected = [plain(t) for t in texts]
    counts, highest = Counter(p for x in expected for p in x[5]), Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    assert len(found) == len(texts)
    for row in found:
        *numbers, links = expected[row.number]
        assert row.text == texts[row.number]
        assert [row.n_a, row.n_b, row.n_groups, row.n_links, row.groups] == numbers
        assert {(x.a, x.b): x.n for x in row.links} == links
        assert row.count_sum == sum(n * counts[p] for p, n in links.items())
        assert row.n_best == sum(n for p, n in links.items() if counts[p] == highest[p[0]])


def test_clashing_names_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 5)], "doc_id int, text string, links string, n_best int")
    found = link_support(align_tokens(docs))
    assert found.columns == ["doc_id", "text", "n_a", "n_b", "n_groups", "n_links", "groups",
                             "links", "n_best", "count_sum"]
    assert found.first().n_best == found.first().n_links == 2
    assert link_support(align_tokens(docs.limit(0))).count() == 0
