"""Patterns against their plain definition, the model against all labellings.  All
personal data here is made up."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from quarry.llm import personal_data as pd_
from quarry.llm.personal_data import KINDS, LABELLED, ShapeTagger, pattern_spans, personal_data, personal_data_report
from tests.llm.corpus import ODD, documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed([int(d) for d in digits])):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def plain_spans(text):
    checks = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m)),
        "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS)
                  for m in re.finditer(PLAIN[kind], text) if checks[kind](m.group()))


@pytest.fixture(scope="module")
def tagger():
    return ShapeTagger()


def test_patterns_match_their_definition():
    rng = random.Random(1)
    pieces = ["a", "b.c", "@", "@x.y", ".", "-", " ", "  ", "7", "12", "255", "256", "0001", "+1", "(", ")", "4111 1111 1111 1111",
              "4000-0000-0000-0002", "é", "1.2.3.4", "%", "\n", "00000000000000000000"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(30_000)]
    found = [pattern_spans(t) for t in texts]
    assert found == [plain_spans(t) for t in texts]
    assert all(sum(k == kind for spans in found for _, k, _ in spans) > 100 for kind in range(4))


def test_long_words_take_no_longer():
    assert pattern_spans("a" * 3_000_000 + "1" * 3_000_000 + "." * 10) == []


def test_labels_are_the_most_likely_ones(tagger):
    rng = random.Random(2)
    texts = ["5 a", "(617) 55", "a @ b.", "1.2", "", "x", *(" ".join(rng.choices(["12", "a", "(", "5550", "@"], k=5)) for _ in range(25))]
    for text in texts:
        shapes = pd_.word_shapes(text)[2]
        scores = tagger._scores(tagger._windows(shapes)) if len(shapes) else np.empty((0, 5))

        def total(labels, scores=scores):
            return sum(scores[i, l] for i, l in enumerate(labels)) + sum(tagger.move[a, b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product(range(5), repeat=len(shapes)), key=total)
        assert np.isclose(total(tagger.labels(shapes)), total(best))


def test_the_model_learned_its_table_and_reads_new_text(tagger):
    def read(text):
        return [(KINDS[k], text[a:b]) for a, k, b in tagger.spans(text)]

    right = sum(read(text) == ([(kind, data)] if data else []) for text, kind, data in LABELLED)
    assert right >= 0.97 * len(LABELLED)
    prose = "They came home late and said little. " * 40
    new = [("Please ring (415) 555-0172 tonight", "phone", "(415) 555-0172"), ("the number 415-555-0134 is hers", "phone", "415-555-0134"),
           ("write joe [at] example.org soon", "email", "joe [at] example.org"), ("card 4000 9999 8888 7777 was lost", "card", "4000 9999 8888 7777"),
           (prose + "Fax (415) 555-0172 too. " + prose, "phone", "(415) 555-0172"), ("In 2003 and 2004, 15 of 20 left.", None, None),
           (prose, None, None)]
    assert [read(text) for text, _, _ in new] == [[(kind, data)] if data else [] for _, kind, data in new]


def test_report(spark):
    text = "é mail a.b@example.com or +1 (617) 555-0143, else (617) 555-0143; host 192.0.2.1"
    texts = {1: text, 2: "nothing", 2**60 + 1: None}
    rows = {r.doc_id: r for r in personal_data_report(personal_data(documents(spark, texts))).collect()}
    assert rows.keys() == texts.keys()
    base = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in plain_spans(text))
    assert rows[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone) == (1, 1, 0, 1)
    added = set(rows[1].spans.split(",")) - set(base.split(","))
    start = text.rindex("(617)")
    assert added == {f"phone:{start}:{start + 14}"}
    assert rows[2].spans == "" and rows[2**60 + 1].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_odd_rows(spark):
    found = personal_data(documents(spark, ODD).withColumnRenamed("lang", "spans")).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _ in ODD)
    assert personal_data(documents(spark, {})).collect() == []
