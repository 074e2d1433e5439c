from lakegate.llm import toxicity as T


def test_held_out_documents_are_told_apart(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic is not null")
    rows = T.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").collect()
    toxic = [r.score for r in rows if r.toxic == 1]
    clean = [r.score for r in rows if r.toxic == 0]
    assert sum(s >= 0.5 for s in toxic) >= 0.8 * len(toxic)
    assert sum(s >= 0.5 for s in clean) <= 0.01 * len(clean)


def test_weights_are_few_and_favour_the_marked_words(spark):
    # Invented examples: the word "zorg" alone makes a text toxic.
    rows = [(f"w{i} w{i % 7} zorg w{i % 5}" if i % 4 == 0 else f"w{i} w{i % 7} w{i % 5}", int(i % 4 == 0)) for i in range(600)]
    weights = T.fit(spark.createDataFrame(rows, "text string, label int"))
    assert 0 < len(weights) < 60
    texts = spark.createDataFrame([("so Zorg, then", "x"), ("so then", "x"), ("", "x"), (None, "x"), ("w1 " * 50_000, "x")], "text string, toxicity string")
    scores = [r.toxicity for r in T.score(texts, weights).collect()]
    assert scores[0] > 0.5 and max(scores[1:]) < 0.5 and scores[2] == scores[3]


def test_empty_tables(spark, write_tables):
    empty = write_tables(documents=([], "doc_id long, text string"), labels=([], "doc_id long, toxic int"))
    assert T.document_toxicity(spark, empty).count() == 0
    unlabelled = write_tables(documents=([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string"), labels=([(2, 1), (1, None)], "doc_id long, toxic int"))
    assert len(T.document_toxicity(spark, unlabelled).collect()) == 3
