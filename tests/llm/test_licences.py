from matchmart.llm.licences import NOTICES, licences


def test_own_notices_and_inheritance(spark):
    files = [(1, "a/LICENSE", "Some words first\nReleased under the MIT License.\nand after"), (2, "a/b/x.txt", "no notice here"),
             (3, "a/b/c/COPYING.txt", NOTICES[2][1]), (4, "a/b/c/d/y", None), (5, "a/b/c/z", "licensed under cc by-nc 4.0"),
             (6, "top", "a licence to print money is what this text speaks of, and no more"), (7, "ab/x", ""), (8, None, "x"),
             (9, "a/LICENSES/q", "w " * 100_000), (9, "a/LICENSES/q", "w " * 100_000)]
    df = spark.createDataFrame([(*f, 1, "t") for f in files], "doc_id long, path string, text string, line int, term string")
    rows = {r.doc_id: (r.licence, r.origin) for r in licences(df).collect()}
    assert rows == {1: ("MIT", "a/LICENSE"), 2: ("MIT", "a/LICENSE"), 3: ("Apache-2.0", "a/b/c/COPYING.txt"),
                    4: ("Apache-2.0", "a/b/c/COPYING.txt"), 5: ("CC-BY-NC-4.0", "a/b/c/z"), 6: (None, None), 7: (None, None),
                    8: (None, None), 9: ("MIT", "a/LICENSE")}
    assert licences(df.limit(0)).count() == 0


def test_each_notice_finds_its_own_licence(spark):
    df = spark.createDataFrame([(i, f"f{i}", text) for i, (_, text) in enumerate(NOTICES)], "doc_id long, path string, text string")
    assert {r.doc_id: r.licence for r in licences(df).collect()} == {i: name for i, (name, _) in enumerate(NOTICES)}
