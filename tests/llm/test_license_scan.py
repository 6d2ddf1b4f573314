import math
import os
import re

from quarry.llm import license_scan as scan
from tests.llm.corpus import ODD, documents, prose


def plain(text):
    """Every phrase place and every window of words against every notice."""
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(scan.WORD, lower)
    places = [
        (i, label)
        for phrase, label in scan.PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    labels, share = {x for _, x in places}, 0.0
    for notice, label in scan.NOTICES.items():
        row = re.findall(scan.WORD, notice.lower())
        names = [" ".join(["", *re.findall(scan.WORD, x.lower()), ""]) for x in re.findall(r"\[(.*?)\]", notice)]
        if any(name.strip() not in " ".join(words) for name in names):
            continue
        width = math.ceil(len(row) / scan.CONTAINMENT - 1e-9)
        for at in range(len(words)):
            window = words[at : at + width]
            part = len(set(window) & set(row)) / len(set(row))
            if part >= scan.CONTAINMENT and all(name in " ".join(["", *window, ""]) for name in names):
                labels, share = labels | {label}, max(share, part)
    starts = [i for i, _ in places]
    base = ",".join(sorted({x for _, x in places}))
    return len(words), len(places), min(starts, default=None), max(starts, default=None), base, ",".join(sorted(labels)), 1.0 if places else share


TEXTS = [
    "MIT License. mit  license\nCC-BY cc by Cc By",
    "under the GNU (General) PUBLIC license\nand the Apache-License",
    "mitlicense émit license, mit licenses",
    "Permission granted, free of charge, to any person obtaining a copy of this software hereby is",
    "Permission is hereby granted, free",
    "Redistribution and use in source and binary forms, with or without modification, permitted\nmore",
    prose(1, 500) + "\nReleased under the terms of the MIT License.\n" + prose(2, 500),
]


def test_scan_matches_plain_comparison(spark):
    rows = [*ODD, *enumerate(TEXTS, 20)]
    found = scan.scan_licenses(documents(spark, rows)).collect()
    assert sorted((tuple(r) for r in found), key=str) == sorted(((i, *plain(t)) for i, t in rows), key=str)
    assert scan.scan_licenses(documents(spark, [])).count() == 0


def test_scan_of_the_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = {r["doc_id"]: tuple(r)[1:] for r in scan.document_licenses(spark, root).collect()}
    assert found == {i: plain(t) for i, t in texts.items()}
    assert sum(1 for r in found.values() if r[1]) > 5


def test_notices_wrap_and_name_their_licence(spark):
    wanted = {
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
        "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "mpl-2.0",
        "Released under the BSD License.": "bsd",
        "Licensed under CC BY-SA 4.0.": "cc-by,cc-by-sa-4.0",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by",
        "This work is licensed under the GNU General Public License, version 2.": "gpl,gpl-2.0",
        " amber ".join("Released under the MIT".split()) + " amber" * 30 + " License": "",
    }
    found = scan.scan_licenses(documents(spark, dict(enumerate(wanted)))).collect()
    assert {r["doc_id"]: r["labels"] for r in found} == dict(enumerate(wanted.values()))
