"""Small corpora made up for the tests, with the odd rows that real ones have."""

import random

WORDS = ("amber", "brook", "cedar", "delta", "ember", "fjord", "grove", "heath", "inlet", "jetty", "knoll", "ledge",
         "marsh", "notch", "ocean", "pond", "quay", "ridge", "shore", "tarn", "upland", "vale", "weir", "yard")
SCHEMA = "doc_id bigint, text string, lang string, source string, row string, n int, language string"


def prose(seed: int, words: int) -> str:
    """Lines of about twelve words."""
    draw = random.Random(seed)
    out = [draw.choice(WORDS) + draw.choice(("", "s", "ing", "ed", "ly")) for _ in range(words)]
    return "".join(w + ("\n" if k % 12 == 11 else " ") for k, w in enumerate(out)).strip()


def odd_rows() -> list[tuple]:
    """(doc_id, text, lang, source); among them copies, near copies, nulls, repeated rows and a long text."""
    base = prose(1, 150)
    near = base.replace(base.split()[70], "changed", 1)
    line_edit = prose(2, 60).split("\n")
    line_edit[2] = line_edit[2][:-1] + "q"
    rows = [(k, prose(100 + k, 40 + 7 * k), ("en", "de", None)[k % 3], ("a", "b", "c", None)[k % 4]) for k in range(30)]
    rows += [(100, base, "en", "a"), (101, base, "en", "b"), (102, near, "en", "a"), (103, near, "en", "a"), (103, near, "en", "a")]
    rows += [(110, prose(2, 60), "en", "a"), (111, "\n".join(line_edit), "en", "c"), (112, prose(3, 9000), "en", "a")]
    rows += [(120, None, "en", "a"), (121, "", None, None), (122, " \n \n", "en", "a"), (None, prose(5, 30), "en", "b")]
    rows += [(130, "héé 日本語 🙂 " * 80, "ja", "d"), (131, "word", "en", "d"), (132, "same same " * 200, "en", "d")]
    return rows
