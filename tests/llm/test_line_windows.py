from pyspark.sql import functions as F

from pitchmart.llm.line_windows import drop_repeated_lines


def expected(rows, width=3):
    """Straightforward version: remember where each window was first seen."""
    first, out, repeated = {}, {}, set()
    for doc, text in sorted((r for r in rows if r[1] is not None), key=lambda r: r[0]):
        lines = [x.strip(" ") for x in text.split("\n")]
        for i in range(len(lines) - width + 1):
            window = tuple(lines[i : i + width])
            if any(window) and first.setdefault(window, (doc, i)) != (doc, i):
                repeated.add(first[window])
    for doc, text in rows:
        if text is None:
            out[doc] = (None, 0)
            continue
        lines = text.split("\n")
        bare = [x.strip(" ") for x in lines]
        gone = set()
        for i in range(len(lines) - width + 1):
            if first.get(tuple(bare[i : i + width]), (doc, i)) != (doc, i):
                gone.update(range(i, i + width))
        # Only the first occurrence of a window that comes again needs its lines.
        gone -= {j for i in range(len(lines)) if (doc, i) in repeated for j in range(i, i + width)}
        out[doc] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    return out


def test_matches_plain_version(documents):
    passage = "one\ntwo\nthree\nfour"
    rows = [
        (1, "a\nb\n" + passage + "\nc"),
        (2, passage),
        (3, "x\n" + passage + "\ny\n" + passage),
        (4, "two\nthree"),
        (5, ""),
        (6, None),
        (7, "\n\n\n\n"),
        (8, "\n\n\n"),
        (9, " one \ntwo\nthree\nnew"),
        (10, "long\n" * 5000),
    ]
    got = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_lines(documents(rows)).collect()}
    assert got == expected(rows)
    assert got[2] == ("", 4) and got[3] == ("x\ny", 8)


def test_the_kept_copy_loses_no_line(documents):
    texts = ["x\nx\nx\nx\nend", "a\nb\na\nb\na\nb", "1\n2\n3\n4", "2\n3\n4\n5", "3\n4\n5"]
    got = {r.doc_id: r.text for r in drop_repeated_lines(documents(list(enumerate(texts)))).collect()}
    assert list(map(got.get, range(5))) == ["x\nx\nx\nend", "a\nb\na\nb", "1\n2\n3\n4", "3\n4\n5", ""]
    windows = lambda ts: {tuple(t.split("\n")[i : i + 3]) for t in ts for i in range(len(t.split("\n")) - 2)}
    assert {tuple(w) for w in ("xxx", "aba", "bab", "234", "345")} <= windows(got.values())


def test_rows_that_share_an_id(documents):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc"), (2, "only\nhere\nnow"), (1, "a\nb\nc")]
    got = drop_repeated_lines(documents(rows).withColumn("row_id", F.lit(1)).withColumn("_id", F.lit(2)))
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, ""), (2, "only\nhere\nnow")]


def test_other_columns_pass_and_own_column_is_replaced(documents):
    docs = documents([(1, "a\nb\nc"), (2, "a\nb\nc")]).withColumn("removed_lines", F.lit("old")).withColumn("count", F.lit(5))
    got = drop_repeated_lines(docs)
    assert sorted(got.columns) == sorted(docs.columns)
    assert sorted((r.doc_id, r.removed_lines, r["count"]) for r in got.collect()) == [(1, 0, 5), (2, 3, 5)]


def test_empty_table(documents):
    assert drop_repeated_lines(documents([])).count() == 0
