"""The corpus pipeline from end to end, on made-up documents with known faults."""

import random

import corpus_pipeline


def test_each_fault_is_handled_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(8)

    def text(n=120):
        return " ".join("".join(rng.choices(["ka", "lo", "mi", "té", "ru", "sen"], k=rng.randint(1, 4))) for _ in range(n))

    rows, labels = [], []
    for i in range(400):
        toxic = i % 8 == 0
        words = text().split()
        if toxic:
            for _ in range(6):
                words.insert(rng.randrange(len(words)), "grumphel")
        rows.append((i, " ".join(words), "en", f"src{i % 3}", 5))
        labels.append((i, 1, int(toxic)))
    clean = {i for i in range(400) if i % 8}
    item = text(30)
    passage = text(60)
    rows += [
        (1001, rows[1][1], "en", "src0", 5),  # exact copy
        (1002, rows[2][1] + " ru", "en", "src0", 5),  # near copy
        (1003, f"{text(40)} {item} {text(40)}", "en", "src0", 5),  # benchmark passage
        (1004, f"{text()} {passage} {text()}", "en", "src0", 5),
        (1005, f"{text()} {passage} {text()}", "en", "src0", 5),  # a passage that 1004 has
        (1006, None, None, None, None),
        (1007, "", "en", "src1", 0),
        (None, text(), "en", "src1", 5),
    ]
    base = str(tmp_path)
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{base}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, base).collect()}
    assert set(out) == clean | {1004, 1005, 1006, 1007, None}
    assert passage in out[1004].text and passage not in out[1005].text
    assert all(out[i].text == rows[i][1] for i in clean)
