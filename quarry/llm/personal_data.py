"""Personal data in texts: fixed patterns, and a sequence model for other spellings.

E-mail and IP addresses, card and phone numbers in their usual form are found by
pattern.  Other spellings, such as phone numbers without a country code, are found by a
linear-chain conditional random field.  It sees only the shape of words (letters,
number of digits, punctuation, whether a space stands before) and is trained in a
moment from the small labelled table below.

Data of these kinds has a digit, an at sign or a bracket, so the model reads texts only
around those.  Most words there are so clearly no personal data that no neighbour could
change their label.  The chain falls apart at them, and only the short stretches between
are decoded, all at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import read_corpus

KINDS = ("email", "ip", "card", "phone")
REACH = 3  # words on either side that a label depends on
AROUND = 150  # characters read on either side of a telling one
SLICE_CHARS = 1 << 22  # of text that the model reads at once

# Text, kind and personal data in it.  All of it is made up.
LABELLED = (
    ("Call (617) 555-0143 after six.", "phone", "(617) 555-0143"),
    ("My number is 617-555-0119, ask for Ann.", "phone", "617-555-0119"),
    ("Tel. 617 555 0162", "phone", "617 555 0162"),
    ("phone: 617.555.0107 or come by", "phone", "617.555.0107"),
    ("Fax (212) 555-0188 and mail", "phone", "(212) 555-0188"),
    ("Ruf 030 5550 1234 an, bitte", "phone", "030 5550 1234"),
    ("Appelez le 01 55 50 12 34 demain", "phone", "01 55 50 12 34"),
    ("Llame al 915 550 123 hoy", "phone", "915 550 123"),
    ("reach us at 0049 30 5550123 today", "phone", "0049 30 5550123"),
    ("text 6175550143 now", "phone", "6175550143"),
    ("and the office, (303) 555-0170, is open", "phone", "(303) 555-0170"),
    ("dial 1-800-555-0199 for help", "phone", "1-800-555-0199"),
    ("write to ann [at] example.com please", "email", "ann [at] example.com"),
    ("mail bob.lee (at) example.org for it", "email", "bob.lee (at) example.org"),
    ("ask carla_m [at] mail.example.net first", "email", "carla_m [at] mail.example.net"),
    ("Contact: d.ray {at} example.com.", "email", "d.ray {at} example.com"),
    ("send it to eve @ example.com soon", "email", "eve @ example.com"),
    ("or to frank7 @ mail.example.org, thanks", "email", "frank7 @ mail.example.org"),
    ("the host 192-0-2-17 answered", "ip", "192-0-2-17"),
    ("from 198-51-100-23 on Monday", "ip", "198-51-100-23"),
    ("ping 203[.]0[.]113[.]9 failed", "ip", "203[.]0[.]113[.]9"),
    ("blocked 192[.]0[.]2[.]44 again", "ip", "192[.]0[.]2[.]44"),
    ("Card 4000 1234 5678 9011 was charged", "card", "4000 1234 5678 9011"),
    ("my visa is 4000-1234-5678-9013, thanks", "card", "4000-1234-5678-9013"),
    ("paid with 5100.1234.5678.9012 in May", "card", "5100.1234.5678.9012"),
    ("number 5100123456789012 on file", "card", "5100123456789012"),
    ("the sum, 4000123456789017 and more", "card", "4000123456789017"),
    ("use 4000/1234/5678/9015 here", "card", "4000/1234/5678/9015"),
    ("The meeting was on 12 March 2019 in Rome.", None, None),
    ("It was signed on 2021-04-17 at 10:30:15 sharp.", None, None),
    ("Version 4.0 of the licence, or 3.0.1 at least", None, None),
    ("They sold 1,250,000 copies, up 3.5% from 2018.", None, None),
    ("See pages 112-118 and 230 (chapter 7).", None, None),
    ("Order no. 20194 costs $45.99 or 39,50 euros", None, None),
    ("In 1999, 2004 and 2010 it rained; in 2011 not.", None, None),
    ('token = "9f3ab2417cc05e61d8842ab19e7730cd55" end', None, None),
    ('key "A93FE0012BC45D7781E6F03A9" was reset', None, None),
    ("Copyright (c) 1998-2004, 2007 the authors [1]", None, None),
    ("Section 12 (3) 45 of the act, no. 7/2003", None, None),
    ("Built 8 houses, 12 barns and 150 sheds.", None, None),
    ("scores: 3-1, 2-2, 0-4 and 1-0 (after 90 minutes)", None, None),
    ("Follow @ann or see example.com/about#top now", None, None),
    ("We met at noon, walked home and slept.", None, None),
    ("the cat (a tabby) sat; the dog, too, sat there", None, None),
    ("Der Hund schläft. Die Katze auch, und wie!", None, None),
    ("Il pleut*** encore&&& ici%%% et### là$$$ bas", None, None),
    ("id 1617181920 expires at 1712345678901 ms", None, None),
    ("The room is 12 x 45 m, ISBN 978-0-00-000000-2", None, None),
    ("One two three four five six seven eight nine ten", None, None),
    ("A b c d e f. G h i j! K l m n o p q? R s t", None, None),
    ("He left. Then, at 7, it was on. Of all 12 days he sat in 3. To me it was ok.", None, None),
    ("La casa es de él. En 4 de las 20 que vi no hay luz. Y tú? Es de 2 a 5.", None, None),
    ("Er ist da. Um 8 ging es los. In der 3. Reihe sitzt Ute (sie ist 9). So ist es.", None, None),
    ("On y va. Il est 6 h. De 12 à 15 on mange. Le chat (noir) dort. La vie est belle.", None, None),
    ("x = [1, 2, 3]; y = {4: 5}; z = (6, 7) + 8", None, None),
    ("http://example.com/a/b?c=12&d=345 [at] home", None, None),
)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_TELLING = re.compile(r"[0-9@\[({]+")
_SPANS = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("by_pattern", pa.bool_())])
)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """E-mail and IP addresses, card and phone numbers in their usual form, as start,
    number of the kind and end, in order.  Spans of one kind do not overlap."""
    found, end = [], 0
    for match in _DOMAIN.finditer(text):
        # The local part is looked for backwards, so long words are read once.
        before = text[end : match.start()]
        start = end + len(before.rstrip(_LOCAL))
        if start < match.start():
            found.append((start, 0, match.end()))
            end = match.end()
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in match.group().split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match.group())
        if len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", match.group())) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


# Characters: 0 space, 1 letter, 2 digit, else a mark of its own.  Beyond ASCII all
# count as letters.
_CLASSES = np.ones(129, dtype=np.uint8)
_CLASSES[:128] = [0 if c <= 32 else 1 if chr(c).isalpha() else 2 if chr(c).isdigit() else c for c in range(128)]
_MARKS, _DIGITS, _LETTERS = 0, 128, 152
N_SHAPES = 2 * 160 + 1
_EDGE = N_SHAPES - 1  # beyond either end of a text


def word_shapes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and shape of each word: a run of letters, a run of digits or a single
    other character."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    kind = _CLASSES[np.minimum(codes, 128)]
    begins = np.r_[True, (kind[1:] != kind[:-1]) | (kind[1:] > 2)] if len(kind) else np.empty(0, dtype=bool)
    bounds = np.r_[np.flatnonzero(begins), len(kind)]
    starts, ends = bounds[:-1], bounds[1:]
    words = kind[starts] > 0
    apart = np.r_[True, ~words[:-1]][: len(words)]
    starts, ends, apart = starts[words], ends[words], apart[words]
    of_word, size = kind[starts].astype(np.int64), ends - starts
    capital = (codes[starts] >= 65) & (codes[starts] <= 90)
    shape = np.where(of_word == 2, _DIGITS + np.minimum(size, 20), of_word)
    shape = np.where(of_word == 1, _LETTERS + 4 * capital + np.minimum(size, 4) - 1, shape)
    return starts, ends, 2 * shape + apart


class ShapeTagger:
    """A conditional random field over word shapes.  Label 0 is no personal data, label
    k the (k-1)-th of ``KINDS``."""

    def __init__(self, labelled: Sequence[tuple[str, str | None, str | None]] = LABELLED, rounds: int = 300):
        n = len(KINDS) + 1
        self.near = np.zeros((2 * REACH + 1, N_SHAPES, n))  # weight of a shape so far from a word
        self.move = np.zeros((n, n))  # weight of a label after another
        rows = []
        for text, kind, data in labelled:
            starts, _, shapes = word_shapes(text)
            at = text.index(data) if data else 0
            inside = (starts >= at) & (starts < at + len(data or ""))
            rows.append((self._windows(shapes), inside * (KINDS.index(kind) + 1 if kind else 0)))
        self._train(rows, rounds)
        # The most that neighbours can add for a label over label 0.
        after, before = (self.move - self.move[:, :1]).max(axis=0), (self.move - self.move[:1]).max(axis=1)
        self.pull = np.maximum(after, 0) + np.maximum(before, 0)

    @staticmethod
    def _windows(shapes: np.ndarray) -> np.ndarray:
        """The shapes around each word, itself included."""
        padded = np.r_[[_EDGE] * REACH, shapes, [_EDGE] * REACH].astype(np.int64)
        return np.lib.stride_tricks.sliding_window_view(padded, 2 * REACH + 1)

    def _scores(self, windows: np.ndarray) -> np.ndarray:
        return sum(self.near[place][windows[:, place]] for place in range(2 * REACH + 1))

    def _train(self, rows: list[tuple[np.ndarray, np.ndarray]], rounds: int) -> None:
        """Gradient ascent on the likelihood of the labels, with steps scaled per
        weight.  Texts are padded to one length and handled together."""
        sizes = np.array([len(labels) for _, labels in rows])
        real = np.arange(sizes.max()) < sizes[:, None]
        windows = np.full((*real.shape, 2 * REACH + 1), _EDGE)
        labels = np.zeros(real.shape, dtype=np.int64)
        windows[real], labels[real] = (np.concatenate(x) for x in zip(*rows, strict=True))
        truth = np.eye(self.move.shape[0])[labels] * real[..., None]
        moves = np.einsum("tia,tib->ab", truth[:, :-1], truth[:, 1:])
        seen = [np.zeros_like(self.near), np.zeros_like(self.move)]
        for _ in range(rounds):
            scores = self._scores(windows.reshape(-1, 2 * REACH + 1)).reshape(truth.shape) * real[..., None]
            marginal, expected = self._marginals(scores, real)
            slope = np.zeros_like(self.near)
            for place in range(2 * REACH + 1):
                np.add.at(slope[place], windows[real][:, place], (truth - marginal)[real])
            for weight, step, square in zip((self.near, self.move), (slope, moves - expected), seen, strict=True):
                step -= 0.01 * weight
                square += step**2
                weight += 0.3 * step / np.sqrt(square + 1e-8)

    def _marginals(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label at each word, and expected number of moves."""
        length = scores.shape[1]
        forth, back = np.zeros_like(scores), np.zeros_like(scores)
        forth[:, 0] = scores[:, 0]
        for i in range(1, length):
            forth[:, i] = scores[:, i] + np.logaddexp.reduce(forth[:, i - 1, :, None] + self.move, axis=1)
        for i in range(length - 2, -1, -1):
            onward = np.logaddexp.reduce(self.move + (scores + back)[:, i + 1, None], axis=2)
            back[:, i] = onward * real[:, i + 1, None]
        both = forth + back
        total = np.logaddexp.reduce(both, axis=2, keepdims=True)
        pairs = forth[:, :-1, :, None] + self.move + (scores + back)[:, 1:, None] - total[:, :-1, :, None]
        return np.exp(both - total) * real[..., None], (np.exp(pairs) * real[:, 1:, None, None]).sum(axis=(0, 1))

    def labels(self, shapes: np.ndarray) -> np.ndarray:
        """The most likely labels of the words of a text."""
        if not len(shapes):
            return np.zeros(0, dtype=np.int64)
        scores = self._scores(self._windows(shapes))
        best = np.zeros(len(shapes), dtype=np.int64)
        open_words = np.flatnonzero((scores[:, 1:] + self.pull[1:] >= scores[:, :1]).any(axis=1))
        if not len(open_words):
            return best
        first = np.r_[True, np.diff(open_words) > 1]
        begins = open_words[first]
        sizes = np.diff(np.r_[np.flatnonzero(first), len(open_words)])
        longest_first = np.argsort(-sizes, kind="stable")
        begins, sizes = begins[longest_first], sizes[longest_first]
        # Both neighbours of a stretch have label 0, or are the ends of the text.
        reached = scores[begins] + np.where(begins[:, None] > 0, self.move[0], 0)
        came_from = []
        live = [len(begins)]
        for i in range(1, sizes[0]):
            n = int(np.searchsorted(-sizes, -i))
            ways = reached[:n, :, None] + self.move
            came_from.append(ways.argmax(axis=1))
            reached[:n] = ways.max(axis=1) + scores[begins[:n] + i]
            live.append(n)
        at_end = begins + sizes == len(shapes)
        label = (reached + np.where(at_end[:, None], 0, self.move[:, 0])).argmax(axis=1)
        for i in range(sizes[0] - 1, -1, -1):
            n = live[i]
            best[begins[:n] + i] = label[:n]
            if i:
                label[:n] = came_from[i - 1][np.arange(n), label[:n]]
        return best

    def spans(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Start, number of the kind and end of the personal data in ``text``."""
        for at, after in _passages(text):
            part = text[at:after]
            starts, ends, shapes = word_shapes(part)
            labels = self.labels(shapes)
            bounds = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1], True])
            for first, last in zip(bounds[:-1], bounds[1:] - 1, strict=True):
                kind = int(labels[first]) - 1
                start, end = int(starts[first]), int(ends[last])
                if kind >= 0 and _plausible(KINDS[kind], part[start:end]):
                    yield at + start, kind, at + end


def _passages(text: str) -> Iterator[tuple[int, int]]:
    """The surroundings of telling characters, in whole words where a space is near;
    overlapping ones are joined up to ``SLICE_CHARS``."""
    begin = end = 0
    for match in _TELLING.finditer(text):
        low, high = match.start() - AROUND, match.end() + AROUND
        if low > end or end - begin > SLICE_CHARS:
            if end:
                yield begin, end
            begin = max(end, low, text.find(" ", low, match.start())) if low > end else end
        end = max(match.end(), text.rfind(" ", match.end(), high)) if high < len(text) else len(text)
    if end:
        yield begin, end


def _plausible(kind: str, data: str) -> bool:
    """Whether ``data`` can be of its kind at all, by its digits or signs."""
    numbers = _NOT_DIGIT.sub(" ", data).split()
    n_digits = sum(map(len, numbers))
    if kind == "ip":
        return len(numbers) == 4 and all(len(n) < 4 and int(n) < 256 for n in numbers)
    if kind == "email":
        return bool(re.search(r"\w.*[@\[({].*\w\.\w", data))
    low, high = {"phone": (7, 15), "card": (12, 19)}[kind]
    return low <= n_digits <= high


def personal_data(
    documents: DataFrame, labelled: Sequence[tuple[str, str | None, str | None]] = LABELLED
) -> DataFrame:
    """Personal data in every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns,
    per row: ``doc_id`` and ``spans``, an array of ``start`` and ``end`` (in characters,
    end exclusive), ``kind`` and ``by_pattern``, ordered by start, then kind as in
    ``KINDS``.  What a pattern finds always stays; the model, trained from ``labelled``
    (text, kind, personal data in it), adds spans that overlap none of those.  A null or
    empty text has none.  Repeated rows and a null ``doc_id`` are answered like others.
    """
    tagger = ShapeTagger(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                certain = pattern_spans(text)
                spans = [(*span, True) for span in certain]
                for span in tagger.spans(text):
                    if all(span[2] <= start or end <= span[0] for start, _, end in certain):
                        spans.append((*span, False))
                rows.append([{"start": s, "end": e, "kind": KINDS[k], "by_pattern": p} for s, k, e, p in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, _SPANS)], ["doc_id", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = "array<struct<start: bigint, end: bigint, kind: string, by_pattern: boolean>>"
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans {found}")


def personal_data_report(found: DataFrame) -> DataFrame:
    """Digest of ``personal_data``: how many of each kind the patterns found, the SHA-256
    of their list, and the list of all spans, as ``kind:start:end`` joined by commas."""

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    certain = F.filter("spans", lambda s: s.by_pattern)
    return found.withColumn("certain", certain).select(
        "doc_id", *map(counted, KINDS), F.sha2(listed("certain"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def documents_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every whole text of ``documents``."""
    return personal_data_report(personal_data(read_corpus(spark, root, "documents")))
