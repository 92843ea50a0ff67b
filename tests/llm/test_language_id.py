"""Language identification: the sum over segmentations, accuracy on unseen texts, and odd rows."""

import os
import random

import numpy as np
import pytest

from tessella.llm.language_id import LONGEST, Pieces, expected_pieces, find_words, held_out_languages, word_scores

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: syllables of two invented languages
SYLLABLES = {"aa": ("ka", "lo", "mi", "tu", "re"), "bb": ("sch", "ung", "ein", "ver", "lo")}


def invented(lang: str, seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))).capitalize() + "," for _ in range(words))


@pytest.fixture(scope="module")
def pieces():
    return Pieces.read(VOCABULARY)


def segmentations(word: str):
    """All ways to cut a word."""
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        yield from ([word[:end], *rest] for rest in segmentations(word[end:]))


def test_scores_sum_over_all_segmentations(pieces):
    table = np.random.default_rng(3).random((len(pieces.hashes) + 1, 2)) / 100
    table[-1] = 0
    words = next(find_words(["Haus, strasse Ünal 3x the\nhaus"]))
    spelled = ["haus", "strasse", "ünal", "x", "the", "haus"]
    scores = word_scores(words, np.arange(len(spelled)), pieces, table)
    for word, score in zip(spelled, scores, strict=True):
        marked = np.frombuffer(("▁" + word).encode("utf-32-le"), np.uint32)[None, 1:]
        known = {cut: at[0] for cut, at in pieces.cuts(marked).items()}
        total = np.zeros(2)
        for cuts in segmentations("▁" + word):
            p, at = np.ones(2), 0
            for piece in cuts:
                row = table[known.get((at, at + len(piece)), -1)]
                p, at = p * (np.maximum(row, 1e-9) if len(piece) == 1 else row), at + len(piece)
            total += p
        assert np.allclose(np.log(total), score)


def test_expected_pieces_cover_each_word(pieces):
    column = np.full(len(pieces.hashes) + 1, 1e-3)
    column[-1] = 0
    found = expected_pieces(["the"], np.array([5]), pieces, column)
    # at most one piece a letter and one for the mark before the word, at least one in all
    assert 5 <= found.sum() <= 20


def test_words_are_runs_of_letters():
    long = "q" * (2 * LONGEST + 3)
    words = next(find_words([None, "Ab-1c_d", "", long]))
    spelled = ["".join(map(chr, words.codes[a:a + n])) for a, n in zip(words.start, words.length)]
    assert spelled == ["ab", "c", "d", "q" * LONGEST, "q" * LONGEST, "qqq"]
    assert words.text.tolist() == [1, 1, 1, 3, 3, 3]


def test_unseen_texts_get_their_language(spark):
    rows = [(k, invented(lang, k), lang if k % 10 else None, "y") for k in range(300) for lang in [("aa", "bb")[k % 2]]]
    rows += [(400, None, "aa", "y"), (401, "12 ?!", "bb", "y"), (402, "", None, "y"), (None, invented("aa", 7, 4000), "aa", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")
    got = {r.doc_id: r for r in held_out_languages(docs, VOCABULARY).collect()}
    assert len(got) == len(rows)
    assert all(got[k].lang_pred == ("aa", "bb")[k % 2] and 0.5 < got[k].score <= 1 for k in range(300))
    assert 60 < sum(got[k].held_out for k in range(300)) < 140
    assert all((got[k].lang_pred, got[k].score) == ("und", 0) for k in (400, 401, 402))
    assert (got[None].held_out, got[None].lang_pred) == (False, "aa")


def test_nothing_to_learn_from(spark):
    schema = "doc_id bigint, text string, lang string"
    assert held_out_languages(spark.createDataFrame([], schema), VOCABULARY).count() == 0
    r = held_out_languages(spark.createDataFrame([(1, "word", None)], schema), VOCABULARY).collect()[0]
    assert (r.lang_pred, r.score) == ("und", 0)
