"""Licences of files, from their own notices or from a directory above them.

An SPDX identifier settles the licence.  Otherwise the header comment of a file,
the whole text and the title of a licence file, and then every paragraph and
line that speaks of a licence, copyright or rights are compared with the full
texts, standard headers and short notices of known licences, by the cosine of
their TF-IDF vectors.  Where none is found, "All rights reserved" makes a file
proprietary.  A file without a notice of its own takes the licence of
the nearest directory above it that holds a licence file.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.staging import staged

#: Short notices of common licences, by SPDX identifier where there is one.
TEMPLATES = {
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "licensed under the BSD 2-Clause License",
    "BSD-3-Clause": "licensed under the BSD 3-Clause License",
    "CC-BY-4.0": "licensed under CC BY 4.0, Creative Commons Attribution",
    "CC-BY-NC-4.0": "licensed under CC BY-NC 4.0, Creative Commons NonCommercial",
    "CC-BY-SA-4.0": "licensed under CC BY-SA 4.0, Creative Commons ShareAlike",
    "CC0-1.0": "released into the public domain under CC0 1.0",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "ISC": "licensed under the ISC License",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "MIT": "released under the MIT License",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, version 2.0",
}

#: Standard headers, each also without the paragraphs that all licences of the
#: family share, since files often carry only the first one.
GNU_GRANT = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}"
             "General Public License as published by the Free Software Foundation, either version {1} of the"
             " License, or (at your option) any later version.")
GNU_REST = (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even"
            " the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General"
            " Public License for more details. You should have received a copy of the GNU {0}General Public License"
            " along with this program. If not, see <https://www.gnu.org/licenses/>.")
GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"),
       "AGPL-3.0": ("Affero ", "3")}
APACHE_GRANT = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
                " compliance with the License. You may obtain a copy of the License at"
                " http://www.apache.org/licenses/LICENSE-2.0")
HEADERS = [
    *[(name, GNU_GRANT.format(*x)) for name, x in GNU.items()],
    *[(name, (GNU_GRANT + GNU_REST).format(*x)) for name, x in GNU.items()],
    ("Apache-2.0", APACHE_GRANT),
    ("Apache-2.0", APACHE_GRANT + " Unless required by applicable law or agreed to in writing, software distributed"
     ' under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either'
     " express or implied. See the License for the specific language governing permissions and limitations under"
     " the License."),
    ("MIT", "This project is licensed under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the"
     " MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *[(name, title) for name, kind in (("CC-BY-4.0", ""), ("CC-BY-SA-4.0", "-ShareAlike"),
                                       ("CC-BY-NC-4.0", "-NonCommercial"))
      for title in (f"Attribution{kind} 4.0 International",
                    f"Creative Commons Attribution{kind} 4.0 International Public License")],
]

NOTICE = r"(?i)licen[cs]|copyright|rights reserved|public domain|spdx|redistribut|permission"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
#: A notice that leaves the terms to the licence file.
REFERS = r"(?i)\b(in|see)\s+(the\s+)?(accompanying\s+)?(file\s+)?(licen[cs]e|copying)\b"
SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*[A-Za-z0-9+]\)*"
SPDX = rf"(?i)SPDX-License-Identifier:[ \t]*({SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_ID})*)"
COMMENT = r"^\s*($|#|//|\*|--|;|%|dnl\b)"
BLANK_LINE = r"\n[^\p{L}\p{N}\n]*(?=\n)"
ABSOLUTE = r"^([A-Za-z][A-Za-z0-9+.-]*:)?/"
TERM = r"[a-z]+[0-9]*|[0-9]+(?:\.[0-9]+)*"
PROPRIETARY = "proprietary"
RESERVED = r"(?i)all\s+rights\s+reserved"
LEAST = 0.6


@cache
def templates() -> list[tuple[str, str]]:
    """Licence and text of every template, by name."""
    full = {x.name.removesuffix(".txt"): x.read_text("utf-8")
            for x in (resources("bourse.llm") / "license_texts").iterdir() if x.name.endswith(".txt")}
    # The two texts differ in little more than the name.
    full["AGPL-3.0"] = re.sub("(?i)GNU General", "GNU Affero General", full["GPL-3.0"])
    return sorted([*TEMPLATES.items(), *HEADERS, *full.items()])


@cache
def _weights() -> list[tuple[str, float, list[float]]]:
    """Each term of the templates, its inverse document frequency and its
    weight in every template's vector of length one."""
    counts = [Counter(re.findall(TERM, text.lower())) for _, text in templates()]
    among = Counter(term for count in counts for term in count)
    idf = {term: math.log((1 + len(counts)) / n) + 1 for term, n in among.items()}
    vectors = [{term: (1 + math.log(n)) * idf[term] for term, n in count.items()} for count in counts]
    norms = [math.hypot(*vector.values()) for vector in vectors]
    return [(term, idf[term], [v.get(term, 0.0) / norm for v, norm in zip(vectors, norms)]) for term in sorted(idf)]


def _known(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(_weights(), "term string, idf double, weights array<double>")


def match_notices(notices: DataFrame) -> DataFrame:
    """``notice``, ``license`` and ``similarity`` of the nearest template for
    each distinct ``notice`` (a key of its ``text``) that reaches the least
    similarity; of equals the first by name."""
    names = [name for name, _ in templates()]
    rare = math.log(1 + len(names)) + 1  # of a term that no template has
    counted = notices.select("notice", "text").distinct().select(
        "notice", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0))).alias("term")).groupBy(
        "notice", "term").agg(F.count("*").alias("tf"))
    # The templates' terms: a few thousand.
    own = counted.join(F.broadcast(_known(notices.sparkSession)), "term", "left").withColumn(
        "w", (1 + F.log("tf")) * F.coalesce("idf", F.lit(rare)))
    dots = own.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"), *[
        F.sum(F.col("w") * F.get("weights", F.lit(k))).alias(f"dot{k}") for k in range(len(names))])
    near = F.filter(F.array(*[F.struct(
        F.round(F.col(f"dot{k}") / F.col("norm"), 9).alias("similarity"),
        F.lit(-k).alias("k"), F.lit(name).alias("license")) for k, name in enumerate(names)]),
        lambda x: x["similarity"] >= LEAST)
    return dots.select("notice", F.array_max(near).alias("best")).where("best is not null").select(
        "notice", "best.license", "best.similarity")


def _header(text: Column) -> Column:
    """The comment that a file begins with."""
    body = F.regexp_replace(text, r"^(#!.*\n)?\s*", "")
    lines = F.split(body, "\n")
    code = F.array_position(F.transform(lines, lambda x: x.rlike(COMMENT)), F.lit(False)).cast("int")
    return (F.when(body.startswith("/*"), F.substring_index(body, "*/", 1))
            .when(body.startswith("<!--"), F.substring_index(body, "-->", 1))
            .when(body.startswith('"""'), F.substring_index(body, '"""', 2))
            .otherwise(F.array_join(F.slice(lines, F.lit(1), F.when(code > 0, code - 1).otherwise(F.size(lines))), "\n")))


def _notices(text: Column, license_file: Column) -> Column:
    """What is compared, as structs of ``level`` and ``text``: those of level 1
    count only where none of level 0 matches."""
    paragraphs = F.split(text, BLANK_LINE)

    def at(level: int, texts: Column) -> Column:
        return F.transform(texts, lambda x: F.struct(F.lit(level).alias("level"), F.trim(x).alias("text")))

    parts = F.filter(F.concat(paragraphs, F.split(text, "\n")), lambda x: x.rlike(NOTICE))
    title = F.get(F.filter(paragraphs, lambda x: x.rlike(r"[\p{L}\p{N}]")), F.lit(0))
    whole = F.when(license_file, F.array(text, F.coalesce(title, F.lit("")))).otherwise(F.array(_header(text)))
    return F.when(license_file | text.rlike(NOTICE), F.array_distinct(F.concat(at(0, whole), at(1, parts))))


def _spdx(text: Column) -> Column:
    """The first SPDX expression in ``text`` or NULL.  A GNU licence has one name,
    with later versions allowed or not."""
    said = F.regexp_replace(F.regexp_extract(text, SPDX, 1), r"^\(([^()]*)\)$", "$1")
    said = F.regexp_replace(said, r"(?i)(GPL-[0-9.]+)(-only|-or-later|\+)", "$1")
    names = F.create_map(*[F.lit(x) for name in sorted({n for n, _ in templates()}) for x in (name.lower(), name)])
    return F.when(said != "", F.array_join(F.transform(
        F.split(said, r"[ \t]+"), lambda x: F.coalesce(F.element_at(names, F.lower(x)), x)), " "))


def scan_licenses(files: DataFrame) -> DataFrame:
    """``doc_id``, ``path``, ``license``, ``similarity`` and ``found_in`` per row of
    ``files``: the path of the file itself, of the directory that the licence
    is taken from, or NULL with a NULL licence where there is none.

    ``files`` needs ``doc_id``, ``path`` and ``text``; other columns are ignored.
    A NULL path lies in no directory.  Of several notices the most similar one
    counts; reserved rights count only where no licence is named, and not
    where the file leaves its terms to a licence file that is there.
    """
    text = F.coalesce("text", F.lit(""))
    license_file = F.coalesce(F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENSE_FILE), F.lit(False))
    rows = staged(files.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "path",
        F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("directory"), license_file.alias("license_file"),
        _spdx(text).alias("spdx"), text.rlike(RESERVED).alias("reserved"), text.rlike(REFERS).alias("refers"),
        _notices(text, license_file).alias("notices")), "licenses")
    said = rows.select("row", F.explode("notices").alias("said")).select(
        "row", "said.level", "said.text", F.md5("said.text").alias("notice"))
    matched = staged(match_notices(said), "licenses")
    best = F.struct("level", (-F.col("similarity")).alias("distance"), "license")
    own = said.drop("text").join(matched, "notice").groupBy("row").agg(F.min(best).alias("own"))
    rows = rows.drop("notices").join(own, "row", "left").select(
        "row", "doc_id", "path", "directory", "license_file", "refers",
        F.coalesce("spdx", "own.license", F.when(F.col("reserved"), F.lit(PROPRIETARY))).alias("license"),
        F.when(F.col("spdx").isNull() & F.col("own").isNotNull(), -F.col("own.distance"))
        .when(F.col("spdx").isNotNull() | F.col("reserved"), 1.0).alias("similarity"))
    reserved = F.col("license") == PROPRIETARY
    granted = rows.where("license_file and license is not null").groupBy(F.col("directory").alias("above")).agg(
        F.min(F.struct(reserved.alias("reserved"), (-F.col("similarity")).alias("distance"), "license")).alias("grant"))
    # A directory and all above it, once for all of its files.
    parts = F.split("directory", "/")
    leaves = F.col("license").isNull() | (reserved & F.col("refers") & ~F.col("license_file"))
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    # Relative paths share the root "", which is no part of their names.
    above = F.when(F.col("directory").rlike(ABSOLUTE), above).otherwise(F.array_union(F.array(F.lit("")), above))
    upwards = rows.where(leaves & F.col("path").isNotNull()).select("directory").distinct().select(
        "directory", F.explode(above).alias("above"))
    nearest = upwards.join(granted, "above").groupBy("directory").agg(
        F.max_by(F.struct("above", "grant"), F.length("above")).alias("nearest"))
    inherits = leaves & F.col("nearest").isNotNull()
    return rows.join(nearest, "directory", "left").select(
        "doc_id", "path", F.when(inherits, F.col("nearest.grant.license")).otherwise(F.col("license")).alias("license"),
        F.when(inherits, -F.col("nearest.grant.distance")).otherwise(F.col("similarity")).alias("similarity"),
        F.when(inherits, F.col("nearest.above")).when(F.col("license").isNotNull(), F.col("path")).alias("found_in"))
