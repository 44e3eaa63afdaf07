"""Licence texts found by the digest of their canonical form.

Texts are normalised the same way as the known licences: lower case, copyright
lines dropped, punctuation and white space folded, equivalent spellings
unified.  Whole texts, their paragraphs and their lines are then looked up by
digest, so a licence is found only where all of its words are there.
"""

from __future__ import annotations

import re
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.tokens import read_table

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
    "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE."
)

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of {owner} nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission.",
)
_BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT {holder} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

# Titles that may stand above a short licence; each is also known without any.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "BSD License", "New BSD License"),
}

# Licence id and text of short licences, and the usual notices of longer ones, whose full texts are in ``license_texts``.
LICENSES = (
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n"
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software.\n" + _WARRANTY,
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.\n" + _ISC_WARRANTY,
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted.\n" + _ISC_WARRANTY,
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
)

# Spellings that mean the same in a licence, after case and punctuation are folded.
SPELLINGS = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("copyright owner", "copyright holder"),
    ("merchantibility", "merchantability"),
    ("version 2 0", "version 2"),
    ("version 3 0", "version 3"),
    ("https", "http"),
)


def _bsd_texts() -> list[tuple[str, str]]:
    """Both licences with numbered and plain conditions and the usual names of the owner."""
    out = []
    for name, n in (("BSD-2-Clause", 2), ("BSD-3-Clause", 3)):
        for owner in ("the copyright holder", "the copyright holders", "the author", "the organization")[: None if n == 3 else 1]:
            for holder in ("HOLDER", "HOLDERS"):
                for mark in ("{}. ", "* "):
                    conditions = [mark.format(k + 1) + c.format(owner=owner) for k, c in enumerate(_BSD_CONDITIONS[:n])]
                    out.append((name, "\n\n".join([_BSD_START, *conditions, _BSD_WARRANTY.format(holder=holder)])))
    return out


def license_table() -> list[tuple[str, str]]:
    """(licence id, text) of notices and full texts, with their usual titles and with and without an appendix."""
    out = []
    for name, text in [*LICENSES, *_bsd_texts()]:
        out.append((name, text))
        if len(text) > 200:
            out += [(name, f"{title}\n\n{text}") for title in TITLES[name]]
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda x: x.name):
        text, name = file.read_text(encoding="utf-8"), file.name.removesuffix(".txt")
        out.append((name, text))
        if end := re.search(r"\n[ \t]*END OF TERMS AND CONDITIONS[ \t]*\n", text):
            out += [(name, text[: end.start()]), (name, text[: end.end()])]
    return out


def canonical(text: Column) -> Column:
    """``text`` with folded case, punctuation, copyright lines and spellings; line breaks stay."""
    text = F.regexp_replace(F.lower(text), r"(?m)^\W*copyright\b[^\n]*(?:©|\(c\)|\d{4}|[\[{<]yyyy[\]}>])[^\n]*$", "")
    text = F.regexp_replace(text, r"(?m)^\W*all rights reserved\W*$", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for other, usual in SPELLINGS:
        text = F.replace(text, F.lit(other), F.lit(usual))
    return F.regexp_replace(text, r" ?\n ?", "\n")


def _joined(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\n+", " "))


def known_digests(licenses: DataFrame) -> DataFrame:
    """(digest, license_id) of (license_id, text), once each; texts without words are left out."""
    whole = _joined(canonical(F.col("text")))
    return licenses.where(whole != "").select(F.sha2(whole, 256).alias("digest"), "license_id").distinct()


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """(doc_id, license_id, whole_text, n_matches) of every licence found in (doc_id, text).

    ``whole_text`` tells that the document is that licence and nothing else;
    ``n_matches`` counts the equal lines, paragraphs or whole texts, repeats
    included.  Null and empty texts match nothing; repeated rows of a document
    add to its count.
    """
    text = F.col("canonical")
    whole = F.array(F.struct(_joined(text).alias("part"), F.lit(True).alias("whole")))

    def inner(pattern: str) -> Column:
        parts = F.filter(F.split(text, pattern), lambda x: F.length(x) >= 4)
        return F.when(F.size(F.split(text, pattern, 2)) > 1, F.transform(parts, lambda x: F.struct(_joined(x).alias("part"), F.lit(False).alias("whole")))).otherwise(
            F.array().cast("array<struct<part:string,whole:boolean>>")
        )

    parts = (
        docs.select("doc_id", canonical(F.col("text").cast("string")).alias("canonical"))
        .select("doc_id", F.explode(F.concat(whole, inner(r"\n"), inner(r"\n\n+"))).alias("x"))
        .select("doc_id", F.sha2("x.part", 256).alias("digest"), "x.whole")
    )
    return (
        parts.join(known_digests(licenses), "digest")
        .groupBy("doc_id", "license_id")
        .agg(F.max("whole").alias("whole_text"), F.count("*").alias("n_matches"))
    )


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license_id, text) of the built-in licences."""
    names, texts = zip(*license_table())
    return spark.createDataFrame(pa.table({"license_id": names, "text": texts}))


def run_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences in every document."""
    return find_licenses(read_table(spark, data_dir, "documents"), known_licenses(spark))
