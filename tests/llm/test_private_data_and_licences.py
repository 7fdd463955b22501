"""Pseudonyms and licence notices, both made of Spark's own expressions. All personal data here is made up."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F
from rows import TEXTS, documents

from roadlens.llm import licences, pseudonyms

#: Made up for the tests: text, and the pattern that the pseudonymised text must fit.
VALUES = {
    "card 4111111111111111.": r"card 4\d{15}\.",
    "4111 1111 1111 1111": r"4\d{3} \d{4} \d{4} \d{4}",
    "call +1 (017) 555-7713 now": r"call \+1 \(\d{3}\) \d{3}-\d{4} now",
    "(555) 123-4567": r"\(\d{3}\) \d{3}-\d{4}",
    "from 97.51.17.173 on": r"from \d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3} on",
    "born 31/12/1999": r"born \d{2}/\d{2}/\d{4}",
    "on 2001-02-03": r"on \d{4}-\d{2}-\d{2}",
    "123-45-6789": r"123-\d{2}-\d{4}",
    "é.x@mail.example.com!": r"é?\.?\w+@mail\.example\.com!",
    'token = "04dbebab91ab85687d33eeaa"': r'token = "[0-9a-f]{24}"',
    "secret=" + "0a" * 90: r"secret=[0-9a-f]{128}[0-9a-f]{52}",
    "no.4111111111111111": r"no\.4\d{15}",
    "3782 822463 10005": r"3\d{3} \d{6} \d{5}",
    "3782-822463-10005": r"3\d{3}-\d{6}-\d{5}",
    "415-555-0123": r"4\d{2}-5\d{2}-\d{4}",
    "or 415.555.0123.": r"or 4\d{2}\.5\d{2}\.\d{4}\.",
    "to GB82WEST12345698765432": r"to GB\d{2}WEST\d{14}",
    "DE89 3704 0044 0532 0130 00 PLEASE": r"DE\d{2} \d{4} \d{4} \d{4} \d{4} \d{2} PLEASE",
}
#: Made up: looks like personal data, but isn't valid.
UNTOUCHED = ["4111111111111112", "300.1.1.1", "31/02/1999", "000-12-3456", "version 1.2.3", "a @ b", "12345", "2024-13-01", "GB82WEST12345698765433", "115-555-0123", "3782 822463 10006"]


def replaced(spark, texts, key="secret"):
    frame = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "k int, text string")
    return [row.text for row in pseudonyms.with_pseudonyms(frame, key).orderBy("k").collect()]


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_values_change_within_their_format(spark):
    found = replaced(spark, VALUES)
    for text, new, pattern in zip(VALUES, found, VALUES.values()):
        assert new != text and re.fullmatch(pattern, new), (text, new)
    assert luhn(found[0]) and luhn(found[1])
    assert re.sub(r"\D", "", found[0]) == re.sub(r"\D", "", found[1])  # equal values stay linked
    assert replaced(spark, VALUES) == found != replaced(spark, VALUES, "another")


def plain_permutation(digits, key, label):
    """The same Feistel network in plain Python."""
    left = len(digits) // 2
    sizes, halves = (10**left, 10 ** (len(digits) - left)), [int(digits[:left]), int(digits[left:])]
    for number in range(pseudonyms.ROUNDS):
        own, other = number % 2, 1 - number % 2
        digest = hashlib.sha256(f"{key}:{label}{len(digits)}:{number}:{halves[other]}".encode()).hexdigest()
        halves[own] = (halves[own] + int(digest[:15], 16)) % sizes[own]
    return f"{halves[0]:0{left}}{halves[1]:0{len(digits) - left}}"


def plain_remainder(account):
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def test_numbers_equal_a_plain_version(spark):
    card, phone, account = replaced(spark, ["4111111111111111", "415-555-0123", "GB82WEST12345698765432"])
    middle = plain_permutation("11111111111111", "secret", "card")
    assert card[:15] == "4" + middle and luhn(card)
    rest = plain_permutation("15550123"[:2] + "550123", "secret", "plain phone")
    assert phone == f"4{rest[:2]}-5{rest[2:4]}-{rest[4:]}"
    assert account[4:] == "WEST" + plain_permutation("12345698765432", "secret", "account") and plain_remainder(account) == 1


def test_invalid_values_and_other_text_stay(spark):
    texts = [*UNTOUCHED, *(text for _, text in TEXTS)]
    assert replaced(spark, texts) == texts


def test_permutations_never_collide(spark):
    digits = F.lpad(F.col("id").cast("string"), 5, "0")
    numbers = spark.range(100_000).select(pseudonyms.permute_digits(digits, "secret", "test").alias("n"))
    assert numbers.distinct().count() == 100_000 and numbers.filter("n NOT RLIKE '^[0-9]{5}$'").count() == 0
    day = F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).cast("string")
    days = spark.range(75_240).select(pseudonyms.pseudonymise(day, "secret").alias("d"))
    assert days.distinct().count() == 75_240


def test_rows_and_columns_stay(spark):
    docs = documents(spark)
    found = pseudonyms.with_pseudonyms(docs, "secret")
    assert found.schema == docs.schema and found.exceptAll(docs).count() == 0
    assert pseudonyms.with_pseudonyms(docs.limit(0), "secret").count() == 0


NOTICES = {
    20: ("Some words.\nReleased under the MIT License.\nMore words.", "MIT"),
    21: ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    22: ("x LICENSED!! UNDER!! THE!! APACHE!! LICENSE,!! VERSION!! 2.0.!! y", "Apache-2.0"),
    23: ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    24: ("We were licensed to drive under the old law, and the license of the city was free.", None),
    25: (licences.LICENCE_TEXTS["MIT"].replace("free of charge", "at no charge").replace(" ", "\n"), "MIT"),
}


def plain_dice(a, b):
    pairs = []
    for text in (a, b):
        words = re.findall(r"[^\W_]+", text.lower())
        pairs.append(set(zip(words, words[1:])))
    return 2 * len(pairs[0] & pairs[1]) / (len(pairs[0]) + len(pairs[1]))


def test_notices_are_found_anywhere(spark):
    docs = documents(spark, TEXTS + [(i, text) for i, (text, _) in NOTICES.items()])
    templates = licences.licence_templates(spark)
    rows = licences.scan_licences(docs.union(docs), templates).collect()
    assert len(rows) == 2 * docs.count()
    assert {r.doc_id: r.licence for r in rows if r.licence} == {i: name for i, (_, name) in NOTICES.items() if name}
    best = {r.doc_id: r.dice for r in rows}
    for i in (21, 23):  # here the passage is the whole text
        assert best[i] == pytest.approx(max(plain_dice(NOTICES[i][0], t.template) for t in templates.collect()))
    assert licences.scan_licences(docs.limit(0), templates).count() == 0


def test_adjacent_notices_are_told_apart(spark):
    texts = {
        1: ("Licensed under the MIT License. Licensed under the MIT License.", ["MIT"] * 2),
        2: ("Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0.", ["CC-BY-4.0", "CC-BY-SA-4.0"]),
        3: ("Released under the MIT License.\n" * 300, ["MIT"] * 300),
        4: ("Licensed under the MIT License or released under the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
    }
    docs = documents(spark, [(i, text) for i, (text, _) in texts.items()])
    found = licences.licence_passages(docs.union(docs), licences.licence_templates(spark)).orderBy("doc_id", "first_word").collect()
    assert all(row.dice == 1 for row in found)
    assert {i: [row.licence for row in found if row.doc_id == i] for i in texts} == {i: names for i, (_, names) in texts.items()}


GNU = "This {} is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {} as published by\n * the Free Software Foundation; "
BSD = """Copyright (c) 2019, A. Author. All rights reserved.
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
* Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
HEADERS = [
    (GNU.format("program", "General Public License") + "either version 2 of the License, or (at your option) any later version.", "GPL-2.0"),
    (GNU.format("program", "General Public License") + "either version 3 of the License, or (at your option) any later version.", "GPL-3.0"),
    (GNU.format("library", "Lesser General Public License") + "either version 2.1 of the License, or (at your option) any later version.", "LGPL-2.1"),
    (GNU.format("library", "Lesser General Public License") + "either version 3 of the License, or (at your option) any later version.", "LGPL-3.0"),
    (GNU.format("program", "Affero General Public License") + "either version 3 of the License, or (at your option) any later version.", "AGPL-3.0"),
    (BSD.format(""), "BSD-2-Clause"),
    (BSD.format("* Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this "
                "software without specific prior written permission.\n"), "BSD-3-Clause"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that", "ISC"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
     '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
     "distribute, sublicense, and/or sell copies of the Software, and to permit persons", "MIT"),
    ('Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.', "Apache-2.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
     " * file, You can obtain one at https://mozilla.org/MPL/2.0/.", "MPL-2.0"),
    ("To the extent possible under law, Some One has waived all copyright and related or neighboring rights to this work.", "CC0-1.0"),
    ("The text is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "CC-BY-ND-4.0"),
    ("This work is licensed under CC BY-SA 3.0.", "CC-BY-SA-3.0"),
]


def test_usual_file_headers_are_found(spark):
    docs = documents(spark, [(i, text) for i, (text, _) in enumerate(HEADERS)])
    found = {row.doc_id: row.licences for row in licences.scan_licences(docs, licences.licence_templates(spark)).collect()}
    assert found == {i: [licence] for i, (_, licence) in enumerate(HEADERS)}
