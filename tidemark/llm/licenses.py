"""Licence texts and notices in a corpus, found by canonical digests.

Full texts are known of MIT, ISC, BSD-2-Clause, BSD-3-Clause, Apache-2.0,
GPL-2.0, GPL-3.0, LGPL-2.1, LGPL-3.0, MPL-2.0, CC0-1.0 and the Unlicense, with
their usual headings, and with or without the appendix on how to apply them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
#: Headings that stand above texts without a title of their own; "The" may precede each.
HEADINGS = {
    "MIT": ("MIT", "MIT License", "MIT License (MIT)", "Expat License"), "ISC": ("ISC", "ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD License", "BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License",
                     'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD License", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License",
                     "Revised BSD License", 'BSD 3-Clause "New" or "Revised" License'),
    "Unlicense": ("Unlicense",),
}
#: Texts in the folder ``license_texts``.
FILES = ("BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "Unlicense")
#: Wordings in use of the same licence: pattern, replaced by. Each may occur with or without the others.
WORDINGS = (
    (r"(?s)(END OF TERMS AND CONDITIONS).*", r"\1"), (r"END OF TERMS AND CONDITIONS\s*$", ""),
    (r"51 Franklin Street, Fifth Floor, Boston, MA\s+02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307"),
    (r"(?m)^\s*[123]\. (?=Redistributions|Neither)", ""), (r"COPYRIGHT(\s+)HOLDERS?", r"\1AUTHOR"),
    (r"Copyright \[yyyy\] \[name of copyright owner\]", ""), (r"(?s)\s*For more information, please refer to\s.*", ""),
)
#: Licence identifiers and one-line notices that stand for them.
NOTICES = (
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
)
#: Spellings that mean the same in licences: found, replaced by.
SPELLINGS = (("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
             ("merchantibility", "merchantability"), ("non infringement", "noninfringement"),
             ("copyright owner", "copyright holder"), ("version 2 0", "version 2"), ("http ", "https "))


def canonical(text: Column) -> Column:
    """Words of a licence text in one form: no case, punctuation, copyright lines or variant spellings."""
    text = F.regexp_replace(F.lower(text), r"(?m)^\W*(?:copyright\b(?=.*(?:\d|©|\(c\)))|©|\(c\)|all rights reserved).*$", " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for found, put in SPELLINGS:
        text = F.replace(text, F.lit(found), F.lit(put))
    # The clause on endorsement names the holder.
    return F.regexp_replace(text, r"neither the names? of .{1,200}? n?or the names of (?:its |the |any |other )*contributors",
                            "neither the holder nor contributors")


def known_texts() -> list[tuple[str, str]]:
    """Licence identifiers with all texts and notices that stand for them."""
    folder = resources.files("tidemark.llm") / "license_texts"
    texts = {"MIT": MIT, "ISC": ISC} | {name: (folder / f"{name}.txt").read_text(encoding="utf-8") for name in FILES}
    known = list(NOTICES)
    for name, text in texts.items():
        forms = {text}
        for pattern, put in WORDINGS:
            forms |= {re.sub(pattern, put, form) for form in forms}
        heads = [""] + [the + head + "\n" for head in HEADINGS.get(name, ()) for the in ("", "The ")]
        known += [(name, head + form) for form in sorted(forms) for head in heads]
    return known


def known_digests(spark: SparkSession, licenses: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Digests of licence texts, by default of ``known_texts``: rows (license, digest), one per digest."""
    rows = spark.createDataFrame(list(known_texts() if licenses is None else licenses), "license string, text string")
    return rows.groupBy(F.sha2(canonical(F.col("text")), 256).alias("digest")).agg(F.min("license").alias("license"))


def find_licenses(docs: DataFrame, digests: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Licences that whole texts or single lines of texts consist of.

    Looks up the canonical digest of every whole text, and of every line that
    isn't blank, among ``digests`` (license, digest) by a hash join.
    Returns a row per document and licence found: ``doc_id``, ``license``,
    ``whole_text`` (the text is nothing but the licence) and ``n_lines``. Null
    and empty texts have none; repeated rows count together, also under a null
    id. Other columns are ignored.
    """
    lines = F.filter(F.split(F.col(text_col), "\n"), lambda x: x.rlike(r"\S"))
    units = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.col(text_col).alias("unit"))),
        F.transform(F.coalesce(lines, F.array().cast("array<string>")),
                    lambda x: F.struct(F.lit(False).alias("whole"), x.alias("unit"))))).alias("u"))
    hashed = units.select("doc_id", "u.whole", F.sha2(canonical(F.col("u.unit")), 256).alias("digest"))
    return (hashed.join(digests, "digest").groupBy("doc_id", "license")
            .agg(F.max("whole").alias("whole_text"), F.count(F.when(~F.col("whole"), 1)).alias("n_lines")))
