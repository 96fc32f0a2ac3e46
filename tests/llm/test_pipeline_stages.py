"""Filtering stages on rows with missing and repeated ids. All texts are made up."""

from collections import Counter

from tenantscope.llm import exact_dedup, mixing, near_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], SCHEMA)


def pairs(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (2, "b"), (3, "b"), (None, "only"), (None, "c"), (None, "C"), (4, "c"), (None, "d"), (None, "D"), (5, None), (6, "")]
    got = pairs(exact_dedup.drop_copies(table(spark, rows)))
    either = [k for k in got if k in ((None, "d"), (None, "D"))]
    assert len(either) == 1 and got.pop(either[0]) == 1
    assert got == Counter([(2, "A"), (3, "b"), (None, "only"), (4, "c"), (6, "")])
    assert exact_dedup.drop_copies(table(spark, rows).limit(0)).count() == 0


def test_near_copies_without_ids_leave_one(spark):
    text = " ".join(f"word{i * i % 97} of{i}" for i in range(600))
    other = " ".join(f"thing{i * 7 % 89} at{i}" for i in range(600))
    rows = [(9, text + " end"), (None, text), (12, text + " stop"), (None, other), (None, other + " too")]
    got = pairs(near_dedup.drop_near_copies(table(spark, rows)))
    assert got.pop((9, text + " end")) == 1 and len(got) == 1 and next(iter(got))[1].startswith(other)


def test_rows_without_ids_are_drawn_one_by_one(spark):
    docs = table(spark, [(None, f"text {i}") for i in range(2_000)])
    counts = Counter(pairs(mixing.mix_sources(docs)).values())
    assert len(counts) > 3 and 500 < 2_000 - sum(counts.values()) < 1_000  # a mean of one: about 37% are drawn no time


def test_the_whole_pipeline_keeps_clean_documents(spark, work_dir):
    import corpus_pipeline

    insult = " you are a stupid idiot and a worthless moron and I will kill you "
    clean = [" ".join(f"tree{j * j % 997}{chr(97 + i)}" for j in range(900)) for i in range(26)]
    rows = list(enumerate(clean)) + [(100 + i, t) for i, t in enumerate(clean[:5])] + [(None, clean[25].upper()), (200, clean[24] + " end"), (300, insult * 3)]
    table(spark, rows).write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([(300, 0, 1), (1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{work_dir}/labels.parquet")
    docs = spark.read.parquet(f"{work_dir}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, work_dir).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(docs.count())
    assert left == [33, 27, 26] and {r.text for r in docs.collect()} == set(clean)
    out = corpus_pipeline.run(spark, work_dir)
    assert {r.doc_id for r in out.collect()} <= {r.doc_id for r in docs.collect()} and out.count() > 10
