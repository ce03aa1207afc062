"""Licences found by the digest of their canonical text.

A text is made canonical: lower case, no copyright lines, one spelling for words that have
several, and words alone, without punctuation. Where licences leave room for names, addresses and
numbering, these are made the same too. Its digest is then looked up among those of known
licences. Both a document's whole text and each of its lines are looked up, so that a licence file
is found as well as a notice within other text.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Spellings that make no difference to a licence, and the one used instead.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sub license": "sublicense", "sub licence": "sublicense",
    "non commercial": "noncommercial", "organisation": "organization", "favour": "favor", "behaviour": "behavior",
    "fulfil": "fulfill", "judgement": "judgment", "whilst": "while", "per cent": "percent", "copyright owner": "copyright holder",
    "http": "https", "v2": "version 2", "v3": "version 3",
}

# Parts of whole licences that differ between copies, in canonical form, and what stands for them. They are looked for
# only in texts that hold the word before them.
OPEN_PARTS = {
    "redistributions": [
        (r"^(?: (?:the|new|revised|modified|simplified|bsd|[23]|clause|license|all|rights|reserved))+ redistribution and use ",
         " redistribution and use "),
        (r" (?:[1-3]|[a-c]|i{1,3}) (redistributions|neither) ", " $1 "),
        (r" (?:neither )?the names? of .{1,300}? may (?:not )?be used to endorse ", " neither name may be used to endorse "),
        (r" this software is provided by .{1,300}? as is and any express ", " this software is provided as is and any express "),
        (r" in no event shall .{1,300}? be liable for any direct ", " in no event shall anyone be liable for any direct "),
    ],
    "gnu": [
        (r" (?:51 franklin st(?:reet)? fifth floor boston ma 02110 1301|59 temple place suite 330 boston ma 02111 1307|675 mass ave cambridge ma 02139)"
         r" usa(?= )| https (?:www )?fsf org(?= )", ""),
        (r" if not (?:write to the free software foundation inc|see https www gnu org licenses)(?= )", ""),
        (r" (?:philosophy|licenses) why not lgpl ", " why not lgpl "),
        (r" gnu library general ", " gnu lesser general "),
        (r" moe ghoul ", " ty coon "),
        (r" appendix how to apply ", " how to apply "),
    ],
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# First words of third points in licences, whose (c) is no copyright sign.
LIST_ITEM = "you|under|the|representations"
TITLES = ["", "{}\n", "{} License\n", "The {} License\n", "The {} License ({})\n"]
TERMS_END = "END OF TERMS AND CONDITIONS"  # after it, some licences tell how to apply them; copies often leave that out


def whole_licences() -> list[tuple[str, str]]:
    """(licence, text) of the whole licences, in the forms in which they are handed on."""
    found = [(name, title.format(name, name) + rights + text) for name, text in (("MIT", MIT), ("ISC", ISC))
             for title in TITLES for rights in ("", "All rights reserved.\n")]
    for file in sorted(Path(__file__).with_name("licence_texts").glob("*.txt")):
        text = file.read_text("utf-8")
        found.append((file.stem, text))
        if TERMS_END in text:
            terms = text[:text.index(TERMS_END)]
            found += [(file.stem, terms), (file.stem, terms + TERMS_END)]
            found.append((file.stem, text.replace("Copyright [yyyy] [name of copyright owner]", "")))
    return found


# Known texts: whole licences, then the notices by which texts name one.
KNOWN_TEXTS = [
    *whole_licences(),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("all-rights-reserved", "All rights reserved."),
]


def canonical(text: Column) -> Column:
    """The text's words in one form, each between single spaces."""
    lines = F.regexp_replace(F.lower(text), rf"(?m)^[^\p{{L}}\p{{N}}\n(©]*(?:copyright\s*)?(?:\(c\)(?!\s+(?:{LIST_ITEM})\b)|©|(?<=copyright )\d{{4}})[^\n]*$", " ")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, used in EQUIVALENT.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {used} "))
    return words


def with_digest(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with the ``digest`` of the canonical text, in which open parts are the same."""
    form = F
    for word, parts in OPEN_PARTS.items():
        same = F.col("words")
        for pattern, used in parts:
            same = F.regexp_replace(same, pattern, used)
        form = form.when(F.contains("words", F.lit(f" {word} ")), same)
    digest = F.coalesce(F.sha2(form.otherwise(F.col("words")), 256), F.lit(""))  # never null, so a join need not compute it twice
    return rows.withColumn("words", canonical(F.col(text))).withColumn("digest", digest).drop("words")


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """(licence, digest) of known texts; texts that become equal in canonical form count once."""
    known = spark.createDataFrame(texts or KNOWN_TEXTS, "licence string, text string")
    return with_digest(known, "text").groupBy("digest").agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, licence, whole_text, n_lines) for every licence that a document is or names.

    whole_text tells whether the whole text is the licence, n_lines counts the lines that are or name it. Notices
    within the text of a whole licence belong to it, and aren't reported on their own.
    Null and empty texts name none. Rows that repeat a doc_id count together; columns besides doc_id and
    text are ignored.

    ``known`` is as ``known_digests`` gives it: a row for each text that people entered, whatever the
    size of the corpus, so it is sent to every task.
    """
    whole, line = F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("part"))), F.split("text", "\n")
    parts = F.when(F.contains("text", F.lit("\n")), F.concat(whole, F.transform(line, lambda x: F.struct(F.lit(False).alias("whole"), x.alias("part"))))) \
        .otherwise(whole)
    looked_up = docs.where("text is not null").select("doc_id", F.contains("text", F.lit("\n")).alias("has_lines"), F.inline(parts))
    found = with_digest(looked_up, "part").join(F.broadcast(known), "digest") \
        .groupBy("doc_id", "licence").agg(F.max("whole").alias("whole_text"), F.count_if(~(F.col("whole") & F.col("has_lines"))).alias("n_lines"))
    return found.withColumn("is_licence", F.max("whole_text").over(Window.partitionBy("doc_id"))).where("whole_text or not is_licence").drop("is_licence")
