"""Licence notices in documents, by the Dice coefficient over word bigrams.

Texts are normalised to lower-case words. Where bigrams of one licence template follow each
other closely, every window from one of them to another is compared with the template: its
coefficient is twice the number of shared bigrams over the bigrams of both. So notices that
follow each other are told apart. Of windows that overlap, the one that shares most is taken.
Size bounds come first: what shares too few bigrams can't reach the threshold whatever it says.
Everything is done by Spark's own expressions, joins and groupings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: How licences are named in notices. Neighbouring versions are listed so that they aren't taken for each other.
LICENCE_NAMES = {
    "Apache-2.0": "the Apache License, Version 2.0",
    "Apache-1.1": "the Apache License, Version 1.1",
    "MIT": "the MIT License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "ISC": "the ISC License",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "MPL-1.1": "the Mozilla Public License, version 1.1",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    "CC0-1.0": "CC0 1.0",
}
NOTICES = ("Licensed under {}", "Released under {}", "This work is licensed under {}", "Distributed under the terms of {}")

_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.0": "Generic"}
_COMMONS_NOTICES = ("Licensed under a {}", "Licensed under the {}", "This work is licensed under a {}", "This work is licensed under the {}")

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission. "
)
_BSD_AUTHOR = (
    "3. The name of the author may not be used to endorse or promote products derived from this software without specific prior "
    "written permission. "
)
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT "
    "NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL "
    "THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
    "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
    "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software"
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_VERBATIM = "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."

#: The licence texts: short ones whole, of long ones the opening, which names the version.
LICENCE_TEXTS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, "
    "AND DISTRIBUTION",
    "MIT": _MIT_GRANT + ", and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS "
    "PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, "
    "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
    "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
    "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "
    "AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND "
    "FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER "
    "RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR "
    "IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc., 51 Franklin Street, "
    "Fifth Floor, Boston, MA 02110-1301 USA " + _VERBATIM,
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. https://fsf.org/ " + _VERBATIM,
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc. 51 Franklin "
    "Street, Fifth Floor, Boston, MA 02110-1301 USA " + _VERBATIM,
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. https://fsf.org/ "
    + _VERBATIM,
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc. https://fsf.org/ "
    + _VERBATIM,
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity that creates, "
    "contributes to the creation of, or owns Covered Software.",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
}

_GNU_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
    "Foundation, either version {} of the License, or (at your option) any later version."
)
_GNU_ONLY = "you can redistribute it and/or modify it under the terms of the GNU General Public License version {} as published by the Free Software Foundation"

#: What stands at the head of files under a licence, and parts of its text that are used alone.
FILE_HEADERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
     "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", _MIT_GRANT),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file"),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NAMES),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_AUTHOR + _BSD_DISCLAIMER),
    ("ISC", _ISC_GRANT),
    ("GPL-2.0", _GNU_HEADER.format("program", "General Public License", "2")),
    ("GPL-3.0", _GNU_HEADER.format("program", "General Public License", "3")),
    ("GPL-2.0", _GNU_ONLY.format("2")),
    ("GPL-3.0", _GNU_ONLY.format("3")),
    ("LGPL-2.1", _GNU_HEADER.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("library", "Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU_HEADER.format("program", "Affero General Public License", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
     "this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"),
]


def licence_templates(spark: SparkSession) -> DataFrame:
    """The built-in templates: columns licence, template (text)."""
    notices = [(licence, notice.format(name)) for licence, name in LICENCE_NAMES.items() for notice in NOTICES]
    for version, scope in _COMMONS_VERSIONS.items():
        for short, kind in _COMMONS.items():
            licence = f"CC-{short}-{version}"
            notices += [(licence, notice.format(f"CC {short} {version}")) for notice in NOTICES]
            notices += [(licence, notice.format(f"Creative Commons {kind} {version} {scope} License")) for notice in _COMMONS_NOTICES]
    return spark.createDataFrame([*notices, *LICENCE_TEXTS.items(), *FILE_HEADERS], "licence string, template string")


def _bigrams(text: str) -> Column:
    """The word bigrams of a text column, in order; every character but letters and digits parts words."""
    words = F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    zipped = F.arrays_zip(F.slice(words, 1, pairs).alias("a"), F.slice(words, 2, pairs).alias("b"))
    return F.transform(zipped, lambda pair: F.concat_ws(" ", pair["a"], pair["b"]))


def licence_passages(
    docs: DataFrame, templates: DataFrame, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Passages that reach the threshold: doc_id, licence, dice, first_word, n_words.

    One row per document and place: the template that fits best. ``templates`` is a
    small table with the columns licence and template.
    """
    share = threshold / (2 - threshold)  # of a template's bigrams, at least, are in a passage that reaches the threshold
    numbered = templates.select("licence", F.xxhash64("licence", "template").alias("template"), F.array_distinct(_bigrams("template")).alias("bigrams"))
    known = numbered.select("licence", "template", F.size("bigrams").alias("size"), F.explode("bigrams").alias("bigram"))
    by_bigram = known.groupBy("bigram").agg(F.collect_list(F.struct("licence", "template", "size")).alias("of"))
    # as no more than the rest may be missing, one more than that can't all be; long bigrams are the rarest
    by_length = F.array_sort(F.transform("bigrams", lambda bigram: F.struct((-F.length(bigram)).alias("length"), bigram.alias("bigram"))))
    rest = F.floor(F.size("bigrams") * (1 - share) + 1e-9).cast("int")
    keys = numbered.select(F.explode(F.slice(by_length, F.lit(1), rest + 1)).alias("key")).agg(F.collect_set("key.bigram").alias("keys"))
    texts = (
        docs.filter(F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
        .select("doc_id", _bigrams("text").alias("bigrams"))
        .join(F.broadcast(keys), F.arrays_overlap("bigrams", "keys"))
        .select("doc_id", F.xxhash64("bigrams").alias("text"), "bigrams")
        .repartition("doc_id")
        .dropDuplicates(["doc_id", "text"])
    )
    bigrams = texts.select("doc_id", "text", F.posexplode("bigrams").alias("at", "bigram")).join(F.broadcast(by_bigram), "bigram")
    before = F.lag("at", 1, -1).over(Window.partitionBy("doc_id", "text", "bigram").orderBy("at"))
    shared = bigrams.withColumn("before", before).select("doc_id", "text", "at", "before", F.inline("of"))
    order = Window.partitionBy("doc_id", "text", "template", "licence").orderBy("at")
    # a passage with a wider gap has too many bigrams of its own to reach the threshold
    starts = (F.col("at") - F.lag("at").over(order) <= F.col("size") * (1 / share - 1) + 1 + 1e-9).cast("int")
    stretch = F.sum(1 - F.coalesce(starts, F.lit(0))).over(order)
    windows = (
        shared.withColumn("stretch", stretch)
        .groupBy("doc_id", "text", "licence", "template", "size", "stretch")
        .agg(F.array_sort(F.collect_list(F.struct("at", "before"))).alias("hits"))
        .filter(F.size(F.filter("hits", lambda hit: hit["before"] < F.col("hits")[0]["at"])) >= share * F.col("size") - 1e-9)
        .select("doc_id", "text", "licence", F.explode(_windows(F.col("hits"), F.col("size"), share)).alias("w"))
        .filter(F.col("w.dice") >= threshold)
    )
    # the smallest comes first: most shared bigrams, weighted by the coefficient
    ranked = F.struct(
        (-F.col("w.n") * F.col("w.dice")).alias("rank"), (-F.col("w.dice")).alias("fit"), F.col("w.first").alias("first"),
        F.col("w.last").alias("last"), F.col("licence").alias("licence"),
    )
    return (
        windows.groupBy("doc_id", "text", "w.first", "w.last")
        .agg(F.min(ranked).alias("best"))
        .groupBy("doc_id", "text")
        .agg(F.array_sort(F.collect_list("best")).alias("ranked"))
        .select("doc_id", F.explode(_apart(F.col("ranked"))).alias("p"))
        .select(
            "doc_id", "p.licence", (-F.col("p.fit")).alias("dice"), F.col("p.first").alias("first_word"),
            (F.col("p.last") - F.col("p.first") + 2).alias("n_words"),
        )
    )


def _windows(hits: Column, size: Column, share: float) -> Column:
    """For every shared bigram, the window starting there that fits best: n, dice, first, last.

    ``hits`` has the places of the shared bigrams, in order, and where each bigram stood before.
    """

    def from_hit(hit: Column, number: Column) -> Column:
        def extend(best: Column, last: Column) -> Column:
            seen = best["seen"] + (last["before"] < hit["at"]).cast("int")
            dice = 2 * seen / (last["at"] - hit["at"] + 1 + size)
            longer = F.struct(seen.alias("seen"), seen.alias("n"), dice.alias("dice"), hit["at"].alias("first"), last["at"].alias("last"))
            same = F.struct(seen.alias("seen"), best["n"].alias("n"), best["dice"].alias("dice"), best["first"].alias("first"), best["last"].alias("last"))
            return F.when(dice >= best["dice"], longer).otherwise(same)

        none = F.struct(
            F.lit(0).alias("seen"), F.lit(0).alias("n"), F.lit(0.0).alias("dice"), hit["at"].alias("first"), hit["at"].alias("last")
        )
        # a longer window can't reach the threshold
        return F.aggregate(F.slice(hits, number + 1, F.ceil(size / share).cast("int") + 1), none, extend)

    return F.transform(hits, from_hit)


def _apart(ranked: Column) -> Column:
    """The passages that overlap none before them in the ranking."""

    def add(kept: Column, new: Column) -> Column:
        overlaps = F.exists(kept, lambda old: (old["first"] <= new["last"]) & (old["last"] >= new["first"]))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(new)))

    return F.aggregate(ranked, F.slice(ranked, 1, 0), add)


def scan_licences(
    docs: DataFrame, templates: DataFrame, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id, licence (of the best passage, or null), dice, licences (all, sorted).

    Null and empty texts have no licence; repeated rows stay; documents with a null id have no
    licence; an empty table gives no rows; other columns are ignored.
    """
    passages = licence_passages(docs, templates, threshold, id_column, text_column)
    best = passages.groupBy("doc_id").agg(
        F.max_by("licence", F.struct("dice", "n_words", "licence")).alias("licence"),
        F.max("dice").alias("dice"),
        F.array_sort(F.collect_set("licence")).alias("licences"),
    )
    return docs.select(F.col(id_column).alias("doc_id")).join(best, "doc_id", "left")
