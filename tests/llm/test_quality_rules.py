"""Quality rules against a plain restatement of the smoothing, and on texts whose quality is known."""

import math
import random
from collections import Counter

import pytest

from tessella.llm import char_model, quality_rules

from corpora import odd_rows, prose


class PlainModel:
    """Modified Kneser-Ney smoothing by its recursive definition, over strings."""

    def __init__(self, texts):
        order = char_model.ORDER
        padded = ["\n" * (order - 1) + t for t in texts]
        self.counts = {order: Counter(t[k:k + order] for t in padded for k in range(len(t) - order + 1))}
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(g[1:] for g in self.counts[n + 1])
        self.off = {n: self.discounts(c) for n, c in self.counts.items()}

    @staticmethod
    def discounts(counts):
        n1, n2, n3, n4 = (sum(c == k for c in counts.values()) for k in (1, 2, 3, 4))
        if not (n1 and n2 and n3):
            return [0, 0.5, 0.5, 0.5]
        y = n1 / (n1 + 2 * n2)
        raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        return [0, *(max(0.05, min(k, d)) for k, d in enumerate(raw, 1))]

    def probability(self, gram):
        if not gram:
            return 1 / char_model.CLASSES
        counts, off = self.counts[len(gram)], self.off[len(gram)]
        after = [c for g, c in counts.items() if g[:-1] == gram[:-1]]
        below = self.probability(gram[1:])
        if not after:
            return below
        left = sum(off[min(c, 3)] for c in after)
        return (counts[gram] - off[min(counts[gram], 3)] + left * below) / sum(after)


@pytest.mark.parametrize("common", [2_000_000, 400, 0])
def test_surprises_follow_the_definition(spark, monkeypatch, common):
    monkeypatch.setattr(quality_rules, "COMMON", common)  # all, some or none of the n-grams are common
    texts = [prose(k, 25) for k in range(10)] + [prose(3, 25), "héé 日本語 🙂 " * 10 + prose(4, 20)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in quality_rules.score_documents(docs, quality_rules.fit_models(docs)).collect()}
    for k, text in enumerate(texts):
        if found[k].base_failed:
            continue
        half = quality_rules._half(text)
        model = PlainModel([t for t in texts if quality_rules._half(t) != half])
        padded = "\n" * (char_model.ORDER - 1) + text
        nats = [-math.log(model.probability(padded[i:i + char_model.ORDER])) for i in range(len(text))]
        mean = sum(nats) / len(nats)
        assert found[k].nats == pytest.approx(mean)
        assert found[k].variance == pytest.approx(sum(x * x for x in nats) / len(nats) - mean ** 2)


def test_probabilities_sum_to_one():
    model = PlainModel([prose(k, 30) for k in range(5)])
    seen = {g[-1] for g in model.counts[1]}
    unseen = (char_model.CLASSES - len(seen)) * model.probability("ambe~")
    assert sum(model.probability("ambe" + c) for c in seen) + unseen == pytest.approx(1)


def test_odd_rows_and_empty_tables(odd, empty):
    found = quality_rules.judge_documents(odd).collect()
    kept = {r.doc_id: r.kept for r in found}
    assert len(found) == len(odd_rows()) and kept[112] and kept[5]
    assert not any(kept[i] for i in (120, 121, 122, 131, 132))
    good = quality_rules.keep_good(odd)
    assert good.columns == odd.columns
    assert sorted(str(r.doc_id) for r in good.collect()) == sorted(str(r.doc_id) for r in found if r.kept)
    assert quality_rules.keep_good(empty).count() == 0


def test_letters_in_no_order_are_rejected(spark):
    rows = [(k, prose(k, 80 + k % 50), "en" if k % 3 else "de") for k in range(300)]
    for k in range(300, 310):  # made up for the test: the same letters, shuffled
        letters = list(prose(k, 80))
        random.Random(k).shuffle(letters)
        rows.append((k, "".join(letters), "en"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(docs).collect()}
    assert not any(kept[k] for k in range(300, 310))
    assert sum(kept[k] for k in range(300)) >= 290
