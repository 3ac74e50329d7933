"""Corpus queries over small made-up tables."""

from incidentlab.llm import queries


def test_columns_named_like_labels_do_no_harm(spark, tmp_path):
    texts = [f"good morning {i} from the quiet town by the river where people read long books" for i in range(40)]
    texts += [f"you vile {w} go away number {i} nobody wants such vile {w} here at all today" for i, w in enumerate(["wretch", "wretches"] * 20)]
    rows = [(i, t, "en", "web", "x", 7, 0.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, trusted string, toxic int, quality double")
    labels = spark.createDataFrame([(i, int(i < 40), int(i >= 40)) for i in range(80)], "doc_id long, quality int, toxic int")
    found = []
    for name, table in (("plain", docs.drop("trusted", "toxic", "quality")), ("clashing", docs)):
        folder = str(tmp_path / name)
        table.write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
        found.append([sorted(map(tuple, query(spark, folder).collect()))
                      for query in (queries.document_toxicity, queries.quality_rules)])
    assert found[0] == found[1] and [len(rows) for rows in found[0]] == [80, 80]
