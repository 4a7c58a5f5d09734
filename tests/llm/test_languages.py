"""The byte network on made-up languages, and its slopes against small changes."""

import random

import numpy as np
import pytest

from syllabus.llm.languages import (WINDOW, ByteNetwork, _gradients, detect_language, fit, train)

SOUNDS = {"xa": "ka po ti ru mo la".split(), "xb": "sch ein ung ver zt ba".split(),
          "xc": "ção ñe já lhe mo la".split()}


def some_text(draw, lang, words):
    return " ".join("".join(draw.choice(SOUNDS[lang]) for _ in range(draw.randrange(1, 4)))
                    for _ in range(words))


def test_slopes_equal_small_changes():
    net = ByteNetwork.start(["a", "b", "c"])
    draw = np.random.default_rng(3)
    windows, labels = draw.integers(0, 256, (5, WINDOW)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    arrays = [net.vectors, net.filters, net.bias, net.output, net.shift]
    arrays[:] = [x.astype(np.float64) for x in arrays]
    net.vectors, net.filters, net.bias, net.output, net.shift = arrays

    def error():
        shares = net.log_shares(net.responses(windows).max(1))
        return -shares[np.arange(5), labels].mean()

    for x, slope in zip(arrays, _gradients(net, windows, labels)):
        for at in zip(*(draw.integers(0, n, 8) for n in x.shape)):
            if x is net.filters and not net.reach()[at]:
                assert slope[at] == 0
                continue
            old, near = x[at], 1e-6
            x[at] = old + near
            up = error()
            x[at] = old - near
            down = error()
            x[at] = old
            assert slope[at] == pytest.approx((up - down) / (2 * near), abs=1e-4)


def test_held_out_texts_and_odd_rows(spark):
    draw = random.Random(4)
    rows = [(i, some_text(draw, lang, draw.randrange(5, 300)), lang)
            for i, lang in enumerate(draw.choices(list(SOUNDS), [8, 1, 1], k=600))]
    known = spark.createDataFrame(rows + [(None, None, None), (1, "", "xa"), (2, "12 34", "xd")],
                                  "doc_id int, text string, lang string")
    net = train(known)
    assert net.languages == list(SOUNDS)  # a text without letters teaches nothing
    new = [(i, some_text(draw, lang, 40), lang) for i, lang in enumerate(list(SOUNDS) * 40)]
    long = some_text(draw, "xa", 5) + " " + some_text(draw, "xb", 60_000)  # its start says little
    odd = [(-1, None, "und"), (-2, "", "und"), (-3, "12 !", "und"), (-4, long, "xb")]
    docs = spark.createDataFrame(new + odd, "doc_id int, text string, score string")
    found = detect_language(docs, net)
    assert found.columns == ["doc_id", "text", "lang_pred", "score"]
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(new) + len(odd)
    assert all(got[i].lang_pred == lang for i, _, lang in odd)
    assert np.mean([got[i].lang_pred == lang for i, _, lang in new]) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert fit([], []).languages == train(empty).languages == []
    assert detect_language(empty, train(empty)).count() == 0
    texts = spark.createDataFrame([("abc",)], "text string")
    assert tuple(detect_language(texts, train(empty)).first()) == ("abc", "und", 0.0)
