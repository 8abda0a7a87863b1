"""License scans in plain column expressions: passages compared with license templates.

Lines, sentences, paragraphs and whole texts are normalised to lower-case words and compared with each template by
the Dice coefficient of their word bigrams, 2 * shared / (own + template's). A coefficient of t
needs sizes within a factor of (2 - t) / t of each other, so most templates are ruled out by size
alone, and most passages because they hold none of the templates' telling words. Neither changes the
result.

A notice may also stand inside a longer passage, or a license text on one line with other text. So
wherever a text has a landmark word of a template, the template is laid over the text at that word and
compared with the words it covers.

The GNU licenses share most of their wording, so a passage is only taken for one whose name and version it has.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormkit.llm.common import table

MIN_DICE = 0.8
# Templates of more words than this are laid over a text at so many landmark words only.
NOTICE_WORDS, LANDMARKS = 20, 6

# Names that a one-line notice may use, by SPDX identifier.
NAMES = {
    "MIT": ("MIT License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "GPL-1.0": ("GNU General Public License, version 1",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
}
# Common wordings of a one-line notice.
NOTICES = ("Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}",
           "This project is licensed under the terms of the {}")
# The header of files under a GNU license, and its words by license.
GNU_HEADER = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the
    Free Software Foundation, either version {} of the License, or (at your option) any later version."""
GNU = {
    "GPL-1.0": ("program", "General Public License", "1"),
    "GPL-2.0": ("program", "General Public License", "2"),
    "GPL-3.0": ("program", "General Public License", "3"),
    "LGPL-2.1": ("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": ("library", "Lesser General Public License", "3"),
    "AGPL-3.0": ("program", "Affero General Public License", "3"),
}
# Word bigrams that hold a GNU license's name or version.
GNU_MARKS = r"^(gnu (general|lesser|library|affero|gpl)|(version|v|gpl) v?[0-9]+|2 [01])$"
# The paragraph by which a longer license text or file header is recognised.
PARAGRAPHS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met:""",
    "BSD-3-Clause": """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "Unlicense": """This is free and unencumbered software released into the public domain.""",
    **{spdx: GNU_HEADER.format(*words) for spdx, words in GNU.items()},
}

_MIT_REST = """The above copyright notice and this permission notice shall be included in all copies or substantial
    portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
    NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
    AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_REST = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
    CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_CONDITIONS = """1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_REST = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN
    NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
    PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
    (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
    SUCH DAMAGE."""
# Whole license texts, for the short licenses. The long ones hold their paragraph above, by which they are found.
FULL_TEXTS = {
    "MIT": f"{PARAGRAPHS['MIT']} {_MIT_REST}",
    "ISC": f"{PARAGRAPHS['ISC']} {_ISC_REST}",
    "BSD-2-Clause": f"{PARAGRAPHS['BSD-2-Clause']} {_BSD_CONDITIONS} {_BSD_REST}",
    "BSD-3-Clause": f"{PARAGRAPHS['BSD-2-Clause']} {_BSD_CONDITIONS} 3. {PARAGRAPHS['BSD-3-Clause']} {_BSD_REST}",
}

# Words too common in any text to tell a license by; used as anchors last.
EVERYDAY = {"a", "all", "and", "any", "are", "at", "by", "can", "for", "from", "in", "is", "it", "not", "of", "or", "that", "the",
            "this", "to", "under", "with", "work", "you"}


def templates() -> list[tuple[str, str]]:
    """``(license, text)`` of every template."""
    notices = [(spdx, n.format(name)) for spdx, names in NAMES.items() for name in names for n in NOTICES]
    return notices + list(PARAGRAPHS.items()) + list(FULL_TEXTS.items())


def landmarks(text: str) -> dict[str, int]:
    """Words at which a template is laid over a text, with their places in the template.

    Every word of a short notice that is not an everyday one, so that the notices of all licenses meet at
    the same words and the most similar wins. Of longer templates the longest words that occur once.
    """
    words = re.findall(r"[a-z0-9]+", text.lower())
    telling = sorted({w for w in words if w not in EVERYDAY and len(w) > 2 and words.count(w) == 1}, key=lambda w: (-len(w), w))
    return {w: words.index(w) for w in (telling if len(words) <= NOTICE_WORDS else telling[:LANDMARKS])}


def word_bigrams(text: str) -> list[str]:
    """The distinct word bigrams of a template, as the column expression makes them for passages."""
    words = re.findall(r"[a-z0-9]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def gnu_marks(bigrams: list[str]) -> list[str]:
    """The bigrams that tell a GNU template from its relatives; none for other licenses."""
    return sorted(b for b in bigrams if re.match(GNU_MARKS, b)) if any(b.startswith("gnu ") for b in bigrams) else []


def _same_marks(bigrams: Column, marks: Column) -> Column:
    """Whether a passage has the name and version of a GNU template, and no others. True for other templates."""
    return (F.size(marks) == 0) | (F.array_sort(F.array_distinct(F.filter(bigrams, lambda b: b.rlike(GNU_MARKS)))) == marks)


def _strings(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def anchor_words(min_dice: float = MIN_DICE) -> list[str]:
    """Words of which every passage similar enough to some template has at least one.

    A coefficient of t needs a share of t / (2 - t) of the template's bigrams. Words are chosen from
    each template, longest first, until too few of its bigrams are free of them to reach that share.
    """
    chosen: set[str] = set()
    for _, text in templates():
        bigrams = [b.split() for b in word_bigrams(text)]
        words = sorted({w for b in bigrams for w in b}, key=lambda w: (w in EVERYDAY, -len(w), w))
        while sum(not chosen & set(b) for b in bigrams) >= len(bigrams) * min_dice / (2 - min_dice):
            chosen.add(next(w for w in words if w not in chosen))
    return sorted(chosen)


def _passage_bigrams(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0))
    return F.when(F.size(words) > 1, F.array_distinct(F.zip_with(
        F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1),
        lambda a, b: F.concat_ws(" ", a, b)))).otherwise(F.array().cast("array<string>"))


def _laid_over(text: Column, min_dice: float) -> Column:
    """For each landmark word of ``text``, the most similar template laid over it: (minus, license, passage)."""
    known = [(spdx, len(re.findall("[a-z0-9]+", t.lower())), word_bigrams(t), landmarks(t)) for spdx, t in templates()]
    literal = F.array(*[F.struct(
        F.lit(spdx).alias("license"), F.lit(n).alias("words"), F.array(*map(F.lit, bigrams)).alias("bigrams"),
        F.array(*map(F.lit, marks)).alias("marks"), F.array(*map(F.lit, marks.values())).alias("places"),
        _strings(gnu_marks(bigrams)).alias("gnu"))
        for spdx, n, bigrams, marks in known])
    every = sorted({w for *_, marks in known for w in marks})

    def hits(t: Column) -> Column:
        """``t`` has the text's words with what follows each, the same in lower case, and all bigrams."""
        at = F.filter(F.transform(t["words"], lambda w, i: F.struct(w.alias("word"), i.alias("i"))), lambda m: m["word"].isin(every))

        def best(m: Column) -> Column:
            def compare(k: Column) -> Column:
                first = m["i"] - F.get(k["places"], F.array_position(k["marks"], m["word"]).cast("int") - 1)
                start, words = F.greatest(first, F.lit(0)), k["words"] + F.least(first, F.lit(0))
                covered = F.slice(t["bigrams"], start + 1, F.greatest(words - 1, F.lit(0)))
                shared = F.size(F.array_intersect(covered, k["bigrams"]))
                return F.struct((-2.0 * shared / (F.size(F.array_distinct(covered)) + F.size(k["bigrams"]))).alias("minus"),
                                k["license"].alias("license"), start.alias("start"), words.alias("words"), k["gnu"].alias("gnu"))

            laid = F.transform(F.filter(literal, lambda k: F.array_contains(k["marks"], m["word"])), compare)
            return F.array_min(F.filter(laid, lambda h: (h["minus"] <= -min_dice) & _same_marks(
                F.slice(t["bigrams"], h["start"] + 1, F.greatest(h["words"] - 1, F.lit(0))), h["gnu"])))

        return F.transform(F.filter(F.transform(at, best), lambda h: h["minus"] <= -min_dice), lambda h: F.struct(
            h["minus"].alias("minus"), h["license"].alias("license"),
            F.rtrim(F.array_join(F.slice(t["pieces"], h["start"] + 1, h["words"]), "")).alias("passage")))

    # As arguments of lambdas, the words and bigrams are made once, not again for every landmark.
    pieces = F.array(F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+[^A-Za-z0-9]*"), F.lit(0)))
    worded = F.transform(pieces, lambda p: F.struct(
        p.alias("pieces"), F.transform(p, lambda w: F.lower(F.regexp_extract(w, "^[A-Za-z0-9]+", 0))).alias("words")))
    paired = F.transform(worded, lambda t: F.struct(t["pieces"].alias("pieces"), t["words"].alias("words"), F.zip_with(
        t["words"], F.slice(t["words"], F.lit(2), F.size(t["words"])), lambda a, b: F.concat(a, F.lit(" "), b)).alias("bigrams")))
    return F.flatten(F.transform(paired, hits))


def find_licenses(docs: DataFrame, min_dice: float = MIN_DICE) -> DataFrame:
    """``docs`` with ``licenses``: an array of (license, dice, passage), best first, one per license.

    Passages are the lines, the sentences, the paragraphs between blank lines, the whole text, and the words
    that a template covers when laid over the text. Each takes its most similar template, ties by name. A
    BSD-3-Clause text holds the BSD-2-Clause one, so it gives both. Null and empty texts, and texts without a
    passage of ``min_dice`` or more, have an empty array. A column named ``licenses`` is replaced.
    """
    known = [(spdx, word_bigrams(text)) for spdx, text in templates()]
    factor = (2 - min_dice) / min_dice
    least, most = min(len(b) for _, b in known) / factor, max(len(b) for _, b in known) * factor
    literal = F.array(*[F.struct(F.lit(s).alias("license"), F.lit(len(b)).alias("size"),
                                 F.array(*map(F.lit, b)).alias("bigrams"), _strings(gnu_marks(b)).alias("gnu")) for s, b in known])
    anchors = F.array(*map(F.lit, anchor_words(min_dice)))

    def telling(passage: Column) -> Column:
        return F.arrays_overlap(F.split(F.lower(passage), "[^a-z0-9]+"), anchors)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # A passage of n bigrams has at least 2 n + 1 characters, and repeats only make it longer.
    passages = F.array_distinct(F.concat(F.split(text, r"\r?\n"), F.split(text, r"\n\s*\n"), F.split(text, r"(?<=[.!?])\s+"),
                                       F.array(text)))
    passages = F.filter(passages, lambda p: (F.length(p) > 2 * least) & telling(p))
    counted = F.transform(passages, lambda p: F.struct(p.alias("passage"), _passage_bigrams(p).alias("bigrams")))
    counted = F.filter(counted, lambda p: F.size(p["bigrams"]).between(least, most))

    def compare(p: Column) -> Column:
        n = F.size(p["bigrams"])
        near = F.filter(literal, lambda t: (t["size"] <= n * factor) & (n <= t["size"] * factor))
        scored = F.transform(near, lambda t: F.struct(
            (-2.0 * F.size(F.array_intersect(p["bigrams"], t["bigrams"])) / (n + t["size"])).alias("minus"),
            t["license"].alias("license"), p["passage"].alias("passage"), t["gnu"].alias("gnu")))
        alike = F.filter(scored, lambda h: (h["minus"] <= -min_dice) & _same_marks(p["bigrams"], h["gnu"]))
        best = F.array_min(alike)  # the most similar, then the first by name
        return F.struct(best["minus"].alias("minus"), best["license"].alias("license"), best["passage"].alias("passage"))

    hits = F.array_sort(F.filter(F.concat(F.transform(counted, compare), _laid_over(text, min_dice)), lambda h: h["minus"] <= -min_dice))
    first_of_each = F.aggregate(
        hits, F.array().cast("array<struct<license:string,dice:double,passage:string>>"),
        lambda acc, h: F.when(F.exists(acc, lambda a: a["license"] == h["license"]), acc).otherwise(F.concat(
            acc, F.array(F.struct(h["license"].alias("license"), (-h["minus"]).alias("dice"), h["passage"].alias("passage"))))))
    none = F.array().cast("array<struct<license:string,dice:double,passage:string>>")
    return docs.withColumn("licenses", F.when(telling(text), first_of_each).otherwise(none))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its best license match, the coefficient, and all licenses with their passages."""
    found = find_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    best = F.get("licenses", 0)
    return found.select("doc_id", best["license"].alias("license"), best["dice"].alias("dice"), "licenses")
