"""Find the licence of files with built-in Spark functions only.

A licence file is compared as a whole with the full texts of common licences, a
file's opening comment or paragraph with these and their standard headers, and
every sentence that speaks of a licence with short notices.  The measure is the
cosine of TF-IDF vectors over all terms; how rare a term is comes from what the
files themselves say.  An SPDX identifier needs no comparison.  A file without
any of these takes over the licence of the nearest directory above it that has a
licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsift.functions.columns import with_column_once
from reviewsift.llm.staging import staged

#: What sentences say of a licence; those words after an asterisk must occur.
NOTICES = [
    ("Apache-2.0", "Licensed under the *Apache License, Version 2.0"),
    ("BSD-2-Clause", "Released under the *BSD *2-Clause License"),
    ("BSD-3-Clause", "Released under the *BSD *3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms are permitted under the *BSD *3-Clause License"),
    ("CC0-1.0", "Dedicated to the public domain under *CC0 1.0 Universal"),
    ("GPL-1.0-or-later", "This work is licensed under the GNU *General *Public License"),
    ("GPL-2.0", "This work is licensed under the GNU *General *Public License, version *2"),
    ("GPL-3.0", "This work is licensed under the GNU *General *Public License, version *3"),
    ("ISC", "Released under the *ISC License"),
    ("LGPL-2.1", "This library is licensed under the GNU *Lesser General Public License, version *2.1"),
    ("LGPL-3.0", "This library is licensed under the GNU *Lesser General Public License, version *3"),
    ("MIT", "Released under the *MIT License"),
    ("MPL-2.0", "Subject to the terms of the *Mozilla Public License, v. 2.0"),
]
for _codes, _words in (("", ""), ("-*NC", "-*NonCommercial"), ("-*SA", "-*ShareAlike"), ("-*ND", "-*NoDerivatives"), ("-*NC-*SA", "-*NonCommercial-*ShareAlike"), ("-*NC-*ND", "-*NonCommercial-*NoDerivatives")):
    _name = f"CC-BY{_codes}-4.0".replace("*", "")
    NOTICES += [(_name, f"Licensed under *CC *BY{_codes} 4.0"), (_name, f"Licensed under the Creative Commons *Attribution{_words} 4.0 International License")]

_GNU = "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published by the Free Software Foundation; either version *{2} of the License, or (at your option) any later version. This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License for more details. You should have received a copy of the GNU {1}General Public License along with this {0}; if not, "
_OLD_END = "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."
#: What the licences ask to put at the top of files.
HEADERS = [
    ("Apache-2.0", 'Licensed under the *Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'),
    ("GPL-2.0", _GNU.format("program", "", "2") + _OLD_END),
    ("GPL-3.0", _GNU.format("program", "", "3") + "see <https://www.gnu.org/licenses/>."),
    ("LGPL-2.1", _GNU.format("library", "*Lesser ", "2.1") + _OLD_END),
    ("LGPL-3.0", _GNU.format("library", "*Lesser ", "3") + "see <https://www.gnu.org/licenses/>."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the *Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
LEAST_COSINE = 0.5
#: The same for whole files and headers, which share many everyday words.
LEAST_BLOCK_COSINE = 0.7
_NOTICE = r"(?i)licen[cs]e|copyright|spdx"
_LICENSE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|notice)[^/]*$"
_SENTENCE_END = r"\n|(?<=[.!?;])[\x20\t]+(?=\p{Lu})"
#: The opening comment of a file, or its first paragraph.
_HEADER = r"^\s*+(?:#![^\n]*+\s*+)?(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:[\x20\t]*+(?:#|//|--|;|%)[^\n]*+(?:\n|$))++|(?:[\x20\t]*+[^\s][^\n]*+(?:\n|$))++)"
#: Who holds the rights says nothing about the licence.
_HOLDER = r"(?im)^.*copyright\s+(?:\(c\)|©|<|\[|[0-9]{4}).*$"
_SPDX = r"SPDX-License-Identifier:[\x20\t]*((?:\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*)(?:[\x20\t]+(?:AND|OR|WITH)[\x20\t]+\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*)*)"
_TERM = r"[a-z0-9]+(?:\.[a-z0-9]+)*"


def terms(text: Column) -> Column:
    """Lower-case runs of letters, digits and inner dots."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))


def with_term_counts(notices: DataFrame) -> DataFrame:
    """Replace ``notice`` by ``terms``, its distinct terms with their counts, counted within the row."""
    # Each step is a column of its own: a lambda would work out anything else anew for every term.
    found = with_column_once(notices, "_terms", F.array_sort(terms(F.col("notice"))))
    fresh = lambda at: (at == 0) | (F.get("_terms", at - 1) != F.get("_terms", at))
    numbers = F.filter(F.sequence(F.lit(0), F.size("_terms")), lambda at: at < F.size("_terms"))
    found = with_column_once(found, "_starts", F.filter(numbers, fresh))
    ends = lambda k: F.coalesce(F.get("_starts", k + 1), F.size("_terms"))
    counted = F.transform("_starts", lambda at, k: F.struct(F.get("_terms", at).alias("term"), (ends(k) - at).cast("long").alias("n")))
    return found.withColumn("terms", counted).drop("notice", "_terms", "_starts")


def _templates(like: DataFrame) -> DataFrame:
    """A row per template and term; ``block`` ones are for whole files and headers."""
    full = [(text.name.removesuffix(".txt"), re.sub(_HOLDER, "", text.read_text("utf-8")).replace("*", " ")) for text in resources("reviewsift.llm").joinpath("license_texts").iterdir()]
    rows = []
    for block, templates in ((False, NOTICES), (True, HEADERS + full)):
        for name, text in templates:
            needed = set(re.findall(rf"\*({_TERM})", text.lower()))
            rows += [(len(rows), block, name, term, count, int(term in needed)) for term, count in Counter(re.findall(_TERM, text.lower())).items()]
    return like.sparkSession.createDataFrame(rows, "template long, block boolean, license string, term string, n long, needed long")


def _said(path: Column, text: Column) -> Column:
    """What a file says of its licence, the largest part first: itself, its header, sentences."""
    part = lambda rank, notice: F.struct(F.lit(rank).alias("rank"), notice.alias("notice"))
    nothing = F.array().cast("array<struct<rank: int, notice: string>>")
    header = F.regexp_extract(text, _HEADER, 0)
    sentences = F.filter(F.split(text, _SENTENCE_END), lambda s: s.rlike(_NOTICE))
    return F.concat(
        F.when(path.rlike(_LICENSE_FILE), F.array(part(0, F.regexp_replace(text, _HOLDER, "")))).otherwise(nothing),
        F.when(header.rlike(_NOTICE), F.array(part(1, F.regexp_replace(header, _HOLDER, "")))).otherwise(nothing),
        F.transform(sentences, lambda s: part(2, s)),
    )


def file_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row per distinct path: ``path``, ``license``, ``cosine`` and ``source``.

    ``source`` is ``own`` for what the file itself says, ``inherited`` for that of
    a directory, and null, like the licence, when neither exists.  An SPDX
    identifier decides, then the whole text of a licence file, then the header,
    then the sentences; among equals the best match counts, of equal matches the
    first name.  Null and empty texts say nothing; rows without path are one file
    without directory.
    """
    paths = F.coalesce(F.col(path_col), F.lit(""))
    speaking = files.filter(F.col(text_col).rlike(_NOTICE)).select(paths.alias("path"), F.explode(_said(paths, F.col(text_col))).alias("said"))
    notices = staged(speaking.select("path", "said.*", F.unhex(F.md5("said.notice")).alias("key")), "license-notices")
    identifier = F.regexp_replace(F.regexp_extract("notice", _SPDX, 1), r"-only\b|-or-later\b|\+", "")
    named = notices.filter("rank = 2").select("path", F.lit(-1).alias("rank"), identifier.alias("license"), F.lit(1.0).alias("cosine")).filter("license <> ''")

    # Equal notices are compared once, however many files carry them.
    block = (F.col("rank") < 2).alias("block")
    texts = notices.filter((F.col("rank") < 2) | ~F.col("notice").rlike(_SPDX)).groupBy(block, "notice").agg(F.count("*").alias("files"))
    texts = staged(with_term_counts(texts.withColumn("key", F.unhex(F.md5("notice")))), "license-terms")
    counts = texts.select("key", "block", "files", F.inline("terms"))
    templates = _templates(files)
    total = texts.agg(F.coalesce(F.sum("files"), F.lit(0)).alias("total")).withColumn("joined", F.lit(1))
    rare = counts.select("term", "files").union(templates.select("term", F.lit(0))).groupBy("term").agg(F.sum("files").alias("df"))
    # A row per term, and one total.
    rare = rare.withColumn("joined", F.lit(1)).join(F.broadcast(total), "joined").select("term", (F.log((F.col("total") + 1) / (F.col("df") + 1)) + 1).alias("idf"))

    weight = ((1 + F.log("n")) * F.col("idf")).alias("weight")
    length = F.sqrt(F.sum(F.col("weight") ** 2))
    ours = templates.join(rare, "term").select("template", "block", "license", "term", "needed", weight)
    theirs = counts.join(rare, "term").select("key", "block", "term", weight)
    # A notice's product with itself, under template -1, is its squared length.
    itself = F.array(F.struct(F.lit(-1).cast("long").alias("template"), F.col("weight").alias("other"), F.lit(0).cast("long").alias("needed")))
    against = ours.groupBy("block", "term").agg(F.collect_list(F.struct("template", F.col("weight").alias("other"), "needed")).alias("found"))
    met = theirs.join(F.broadcast(against), ["block", "term"], "left").select("key", "block", "weight", F.inline(F.concat(itself, F.coalesce("found", F.array().cast(against.schema["found"].dataType)))))
    dots = met.groupBy("key", "block", "template").agg(F.sum(F.col("weight") * F.col("other")).alias("dot"), F.sum("needed").alias("met"))
    # One entry per template at most.
    per_notice = dots.groupBy("key", "block").agg(
        F.sqrt(F.max(F.when(F.col("template") < 0, F.col("dot")))).alias("length"), F.collect_list(F.when(F.col("template") >= 0, F.struct("template", "dot", "met"))).alias("dots")
    )
    about = ours.groupBy("template", "license").agg(length.alias("template_length"), F.sum("needed").alias("needed"))
    scored = per_notice.select("key", "block", "length", F.inline("dots")).join(F.broadcast(about), "template").filter("met = needed")
    cosine = F.round(F.col("dot") / (F.col("length") * F.col("template_length")), 6)
    first = lambda *rank: F.min_by("license", F.struct(*rank, -F.col("cosine"), F.col("license")))
    matched = scored.select("key", "block", "license", cosine.alias("cosine")).filter(F.col("cosine") >= F.when(F.col("block"), LEAST_BLOCK_COSINE).otherwise(LEAST_COSINE))
    matched = matched.groupBy("key", "block").agg(first().alias("license"), F.max("cosine").alias("cosine"))
    compared = notices.withColumn("block", F.col("rank") < 2).join(matched, ["key", "block"]).select("path", "rank", "license", "cosine")
    best = F.min_by("cosine", F.struct("rank", -F.col("cosine"), F.col("license")))
    own = named.union(compared).groupBy("path").agg(first("rank").alias("license"), best.alias("cosine"))

    every = files.select(paths.alias("path")).distinct().join(own, "path", "left").withColumn("directory", directory(F.col("path")))
    licensed = every.filter(F.col("license").isNotNull() & F.col("path").rlike(_LICENSE_FILE))
    roots = licensed.groupBy(F.col("directory").alias("above")).agg(first().alias("above_license"), F.max("cosine").alias("above_cosine"))
    above = every.filter("license is null").select("directory").distinct().select("directory", F.explode(ancestors(F.col("directory"))).alias("above"))
    nearest = above.join(roots, "above").groupBy("directory").agg(
        F.max_by("above_license", F.length("above")).alias("above_license"), F.max_by("above_cosine", F.length("above")).alias("above_cosine")
    )
    placed = every.join(nearest, "directory", "left")
    return placed.select(
        "path",
        F.coalesce("license", "above_license").alias("license"),
        F.when(F.col("license").isNotNull(), F.col("cosine")).otherwise(F.col("above_cosine")).alias("cosine"),
        F.when(F.col("license").isNotNull(), "own").when(F.col("above_license").isNotNull(), "inherited").alias("source"),
    )


def directory(path: Column) -> Column:
    """The path up to its last slash; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def ancestors(path: Column) -> Column:
    """A directory and all above it, the top included."""
    parts = F.split(path, "/")
    return F.array_distinct(F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))))
