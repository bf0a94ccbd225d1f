from importlib import resources

from tidemark.llm.licenses import FILES, MIT, find_licenses, known_digests


def test_spelling_case_and_copyright_lines_do_not_matter(spark):
    texts = [None, "", "Copyright (c) 2020 A. Person\n\n" + MIT.upper().replace("SUBLICENSE", "SUB-LICENSE"),
             "Some prose.\nReleased under the MIT licence!\nMore prose.\nLicensed under CC BY-NC 4.0.",
             "The MIT License is one of many.", MIT + " And more."]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    rows = sorted(tuple(r) for r in find_licenses(df, known_digests(spark)).collect())
    assert rows == [(2, "MIT", True, 0), (3, "CC-BY-NC-4.0", False, 1), (3, "MIT", False, 1)]
    assert find_licenses(df.limit(0), known_digests(spark)).count() == 0


def test_repeated_rows_and_null_ids_count_together(spark):
    line = "Licensed under the Apache License, Version 2.0."
    df = spark.createDataFrame([(None, line), (None, line), (7, f"a\n{line}\n{line}")], "doc_id long, text string")
    rows = {r.doc_id: (r.license, r.whole_text, r.n_lines) for r in find_licenses(df, known_digests(spark)).collect()}
    assert rows == {None: ("Apache-2.0", True, 2), 7: ("Apache-2.0", False, 2)}


def test_full_texts_with_usual_headings(spark):
    full = {name: (resources.files("tidemark.llm") / "license_texts" / f"{name}.txt").read_text() for name in FILES}
    owner = "\n\nCopyright (c) 2020, A. Person\nAll rights reserved.\n\n"
    cases = list(full.items()) + [
        ("MIT", "The MIT License (MIT)" + owner + MIT), ("BSD-3-Clause", "BSD 3-Clause License" + owner + full["BSD-3-Clause"]),
        ("BSD-3-Clause", owner + full["BSD-3-Clause"].replace("the copyright holder nor", "Some Company, Inc. nor")),
        ("BSD-2-Clause", owner + full["BSD-2-Clause"].replace("1. ", "* ").replace("2. ", "* ")),
        ("Apache-2.0", full["Apache-2.0"].split("APPENDIX")[0]),
        ("GPL-2.0", full["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301",
                                            "59 Temple Place, Suite 330, Boston, MA 02111-1307")),
        (None, full["GPL-3.0"][:9000])]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.license for r in find_licenses(df, known_digests(spark)).where("whole_text").collect()}
    assert [got.get(i) for i in range(len(cases))] == [name for name, _ in cases]


def test_lines_without_usual_words_are_looked_up(spark):
    notice = "Released under the GNU GPL, version 3."
    df = spark.createDataFrame([(1, f"first line\n  {notice}\nlast"), (2, notice + " word" * 40)], "doc_id long, text string")
    rows = find_licenses(df, known_digests(spark, [("GPL-3.0", notice)])).collect()
    assert [tuple(r) for r in rows] == [(1, "GPL-3.0", False, 1)]
