"""Each corpus operator against a plain restatement, over odd rows and an empty table."""

import base64
import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessella.llm import (
    fingerprints, line_dedup, near_duplicates, repeated_passages, sentence_pieces, site_quality, source_mix,
    token_files, url_rules,
)
from tessella.llm.common import fresh_folder
from tessella.llm.text_stats import text_counts

from corpora import odd_rows, prose


def some(rows, *names):
    return Counter(tuple(r[n] for n in names) for r in rows)


def test_near_duplicates_equal_all_pairs(odd, empty):
    sets = []
    for i, t, *_ in odd_rows():
        w = (t or "").split()
        k = min(5, len(w))
        sets.append((i, {tuple(w[j:j + k]) for j in range(len(w) - k + 1)} if w else set()))
    links = [[j for j, (_, b) in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, (_, a) in enumerate(sets)]
    want = Counter()
    for i, (doc_id, _) in enumerate(sets):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        least = min((sets[j][0] for j in seen), key=lambda x: (x is not None, x))
        want[doc_id, least, len(links[i])] += 1
    assert some(near_duplicates.near_duplicates(odd).collect(), "doc_id", "class_id", "n_links") == want
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_prefixes_shorten_until_the_recall_is_met():
    assert near_duplicates.prefix_depth(0.8, 0.999) == 4
    assert near_duplicates.prefix_depth(0.95, 0.999) == near_duplicates.DEPTH


def test_lower_thresholds_keep_their_links(spark):
    rows = []
    for k in range(40):  # 320 of 520 shingles in common: a similarity of 0.615
        both, own = [f"w{k}x{j}" for j in range(324)], [[f"{side}{k}x{j}" for j in range(100)] for side in "ab"]
        rows += [(2 * k + side, " ".join(both + own[side])) for side in (0, 1)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), threshold=0.6)
    assert {r["doc_id"]: r["n_links"] for r in found.collect()} == dict.fromkeys(range(80), 1)
    assert near_duplicates.sketch_agreement(0.8) == 82


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    words = prose(7, 200).split()
    rows = [(k, " ".join([*words, f"end{k}"])) for k in range(20)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert some(found, "class_id", "n_links") == {(0, 19): 20}


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def test_lines_go_when_an_earlier_one_is_equal_or_one_edit_away(odd, empty):
    rows = sorted({r[:2] for r in odd_rows()}, key=lambda r: (r[0] is not None, r[0]))
    seen, want = [], {}
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            body = line.strip()
            if body and any(body == s or one_edit(body, s) for s in seen):
                continue
            if body:
                seen.append(body)
            kept.append(line)
        want[i] = None if text is None else "\n".join(kept)
    found = line_dedup.dedupe_lines(odd)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == want
    assert found.columns == [*odd.columns, "n_lines", "n_removed"]
    assert want[111].count("\n") < prose(2, 60).count("\n")
    assert line_dedup.dedupe_lines(empty).count() == 0


def test_short_lines_and_lines_without_spaces_are_compared(spark):
    rows = [(1, "All rights reserved.\n\n版权所有，保留一切权利。\nx"), (2, "new here\nAll rights reserved\n\n版权所有，保留一切权力。"),
            (3, "y\nxyz"), (4, "All rights reserved.\n\n版权所有，保留一切权利。\nx")]
    found = line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: rows[0][1], 2: "new here\n", 3: "y\nxyz", 4: ""}


def test_lines_with_other_digits_or_few_letters_stay(spark):
    rows = [(1, "2018\nTotal: 10\nSt.\nSee page 14 of the report"), (2, "2019\nTotal: 11\nDe.\nSee page 15 of the report"),
            (3, "2018\nTotal: 1\nSee page 14 of the repprt\nSee page 14 of the reports")]
    found = line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: rows[0][1], 2: rows[1][1], 3: "Total: 1"}


def test_token_files_hold_what_the_tokenizer_gives(spark, odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    start, want = 0, []
    for i, t, *_ in sorted(odd_rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    for rows, expected in ((odd, want), (empty, [])):
        folder = fresh_folder(spark, "test-tokens")
        found = token_files.read_token_files(token_files.write_token_files(rows, folder, path), folder).collect()
        assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


@pytest.mark.parametrize("text", ["", " ", "a ", " a", "a  b", "a \n b", "a\n \nb", "don't 12 x²", "“a” – b", "日本 x 🙂", "\x1c a",
                                  "a <|endoftext|> b", "<|endoftext|>日本"])
def test_words_encode_like_whole_texts(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = token_files.ByteBpeEncoder(path)
    assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_sentence_pieces_equal_the_original_library(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    original = sentence_pieces.SentencePieceProcessor(model_file=path)
    found = sentence_pieces.encode_documents(odd, path).collect()
    assert some([{"i": r["doc_id"], "p": tuple(r["pieces"])} for r in found], "i", "p") == Counter(
        (i, tuple(original.encode(t or ""))) for i, t, *_ in odd_rows())
    assert all(r["round_trip"] and r["parity"] for r in found)
    assert sentence_pieces.encode_documents(empty, path).count() == 0


def test_unigram_models_are_rebuilt():
    proto = sentence_pieces.model_pb2.ModelProto()
    for piece, score, kind in (("<unk>", 0, 2), ("▁", -3, 1), ("▁ab", -1, 1), ("a", -4, 1), ("b", -4, 1), ("ba", -2, 1)):
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = sentence_pieces.UNIGRAM
    proto.normalizer_spec.remove_extra_whitespaces = False
    data = proto.SerializeToString()
    codec = sentence_pieces.SentencePieceCodec(data)
    for text in ("ab ba", "abba ab", "b  a"):
        assert codec.encode_batch([text])[0][0].tolist() == codec.original.encode(text)
        assert codec.decode(codec.encode_batch([text])[0][0]) == text


def test_text_counts_follow_their_definitions():
    text = "a b c d e f g h\nx y\n\nx y\na b c d e f g h # é"
    assert text_counts(text) == (22, 22, 1, 1, 16)
    assert text_counts(None) == (0, 0, 0, 0, 0)


def test_mix_meets_its_targets(spark, odd, empty):
    rows = [(k, prose(k, 30 + k % 50), ("a", "b", "c", "d", None)[min(k % 9, 4)]) for k in range(900)]
    found = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).toPandas()
    by = found.groupby(found["source"].fillna("~")).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by["taken"] / by["target"] - 1) < 0.02).all() and by["target"].sum() == pytest.approx(by["size"].sum())
    assert (by["target"] <= 3 * by["size"] * 1.000001).all() and (found["taken"] <= 3 * found["size"]).all()
    assert by["target"]["a"] == pytest.approx(3 * by["size"]["a"])
    again = source_mix.mix_sources(odd).collect()
    assert len(again) == len(odd_rows()) and some(again, "doc_id", "taken") == some(source_mix.mix_sources(odd).collect(), "doc_id", "taken")
    assert source_mix.mix_sources(empty).count() == 0


def test_small_sources_meet_their_targets(spark):
    sizes = {"a": 5, "b": 10, "c": 40, "d": 170, "e": 3000}
    rows = [(k, prose(k, min(17, n - at)), name) for name, n in sizes.items() for k, at in enumerate(range(0, n, 17))]
    found = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).toPandas()
    by = found.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by["taken"] - by["target"]) <= 0.5).all() and (found["taken"] <= 3 * found["size"]).all()


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/1?q", "https://example.net/enx", "http://x.example.com/de/", "http://badnet/", "ftp://a.net#/",
            "http://a.org/fr/x", "a.net/", None, "x://y://z.net/", "http://a.net/\n", "http://a.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = spark.createDataFrame(url_rules.RULES, "verdict string, host string, path string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/enx", "net/", "block"),
        2: ("x.example.com", "/de/", "example.com/de/", "block"), 3: ("badnet", "/", None, "allow"), 4: ("a.net", "", None, "allow"),
        5: ("a.org", "/fr/x", "org/fr/", "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("y:", "//z.net/", None, "allow"),
        9: ("a.net", "/\n", "net/", "block"), 10: ("a.net", "/", "net/", "block")}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_fingerprints(odd, empty):
    rows = sorted(((i, t or "") for i, t, *_ in odd_rows()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]), reverse=True)
    want = Counter()
    for k, (i, t) in enumerate(rows):
        third = len(t) // 3
        want[i, len(t), hashlib.sha256((t[:len(t) - third] + rows[(k + 1) % len(rows)][1][:third]).encode()).hexdigest()] += 1
    found = fingerprints.fingerprint_documents(odd).collect()
    assert some(found, "doc_id", "n_chars", "edited_sha256") == want
    by_id = {r["doc_id"]: r for r in found}
    assert 0.8 < fingerprints.compare_fingerprints(by_id[101]["fingerprint"], by_id[102]["fingerprint"]) < 1
    assert by_id[100]["fingerprint"] == by_id[101]["fingerprint"] and by_id[101]["near_next"] == 1
    assert 0.4 < by_id[112]["near_edited"] < 0.9 and by_id[112]["near_next"] < 0.2
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_texts_without_spaces_keep_their_likeness():
    draw = np.random.default_rng(4)
    text = "".join(map(chr, draw.integers(0x4E00, 0x9000, 3000)))
    changed, shorter = text[:1500] + "一" + text[1501:], text[:2000]
    a, b, c = map(fingerprints.passage_digests, (text, changed, shorter))
    close, part = fingerprints.likeness([(a, b), (a, c)])
    assert close > 0.9 and 0.6 < part < 0.95
    stored = [base64.b64encode(x).decode() for x in fingerprints.sketch([a, b, c]).stored()]
    assert fingerprints.compare_fingerprints(stored[0], stored[1]) == close
    assert fingerprints.compare_fingerprints(stored[0], stored[0]) == 1
    assert fingerprints.compare_fingerprints(stored[0], stored[2]) is None


def test_peeling_recovers_every_difference():
    draw = np.random.default_rng(3)
    a = np.unique(draw.integers(0, 1 << 63, 900, np.uint64))
    pairs = [(a, a), (a, a[:890]), (a[:500], a[400:]), (a, a[:0])]
    assert [set(d.tolist()) for d in fingerprints.differences(pairs)] == [set(x.tolist()) ^ set(y.tolist()) for x, y in pairs]


def test_site_quality_on_held_out_documents(spark, odd, empty):
    # made-up labels: "grot" marks toxic text, capitals poor text
    def text(k):
        body = prose(k, 60)
        return body + " grot" * 3 if k % 5 == 0 else body.upper() if k % 5 == 1 else body

    docs = spark.createDataFrame([(k, text(k), "h" + str(k % 7), "p") for k in range(600)], "doc_id bigint, text string, source string, lang string")
    labels = spark.createDataFrame([(k, int(k % 5 != 1), int(k % 5 == 0)) for k in range(400)], "doc_id bigint, quality int, toxic int")
    held_out = [r for r in site_quality.judge_documents(docs, labels).collect() if r["doc_id"] >= 400]
    assert sum(r["kept"] == (r["doc_id"] % 5 > 1) for r in held_out) >= 0.97 * len(held_out)
    assert site_quality.judge_documents(odd, labels).count() == len(odd_rows())
    assert site_quality.judge_documents(empty, labels.limit(0)).count() == 0


def test_site_quality_on_unseen_labels_of_the_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = {r.doc_id: r.kept for r in site_quality.judge_documents(docs, labels.where("doc_id % 2 = 0")).collect()}
    unseen = [r for r in labels.where("doc_id % 2 = 1").collect() if r.doc_id in judged]
    good = [judged[r.doc_id] for r in unseen if r.quality == 1 and r.toxic == 0]
    toxic = [judged[r.doc_id] for r in unseen if r.toxic == 1]
    assert sum(good) >= 0.9 * len(good) and sum(toxic) < 0.5 * len(toxic)


def test_calibration_does_not_overshoot():
    x = np.concatenate([np.linspace(-300, -20, 400), np.linspace(20, 300, 100)])
    slope, offset = site_quality._calibrate(x, (x > 0).astype(float))
    assert 0 < slope < 2 and abs(offset) < 5
    assert site_quality._calibrate(np.zeros(0), np.zeros(0)) == (1.0, 0.0)


def without_repeats(rows):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    windows = Counter(t[k:k + 200] for _, t in texts for k in range(len(t) - 199))
    want = Counter()
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 199):
            if windows[t[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want[i, len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()] += 1
    return want


REPEATS = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def test_repeated_passages_equal_all_windows(odd, empty):
    assert some(repeated_passages.remove_repeats(odd).collect(), *REPEATS) == without_repeats(odd_rows())
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_edges_of_a_common_passage_send_few_rows_each(spark, monkeypatch):
    surroundings, pieces = [], []
    compare, cut = repeated_passages._compare_spread, repeated_passages._common_parts

    def watched_compare(rows, window):
        surroundings.append(rows.count())
        return compare(rows, window)

    def watched_cut(*given):
        pieces.append(cut(*given).count())
        return cut(*given)

    monkeypatch.setattr(repeated_passages, "_compare_spread", watched_compare)
    monkeypatch.setattr(repeated_passages, "_common_parts", watched_cut)
    monkeypatch.setattr(repeated_passages, "STEP_ROWS", 20)
    passage = prose(8, 60)
    rows = [(k, f"{prose(500 + k, 40)} {passage} {prose(900 + k, 40)}") for k in range(120)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert some(found, *REPEATS) == without_repeats(rows)
    assert 0 < sum(pieces) < 16 * sum(surroundings), (pieces, surroundings)


def test_no_task_compares_all_surroundings_of_a_common_passage(spark, odd, monkeypatch):
    most, compare = [], repeated_passages._compare

    def watched(surroundings, window):
        most.append(max((r["count"] for r in surroundings.groupBy("key").count().collect()), default=0))
        return compare(surroundings, window)

    monkeypatch.setattr(repeated_passages, "_compare", watched)
    monkeypatch.setattr(repeated_passages, "STEP_ROWS", 10)
    short, long = prose(8, 15).replace("\n", " "), prose(9, 60)
    rows = [(k, f"{prose(500 + k, 40)} {long if k % 3 else short} {prose(600 + k // 2, 40)}") for k in range(60)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert some(found, *REPEATS) == without_repeats(rows)
    assert max(most) <= 10
    monkeypatch.setattr(repeated_passages, "STEP_ROWS", 1)
    assert some(repeated_passages.remove_repeats(odd).collect(), *REPEATS) == without_repeats(odd_rows())
