"""Words near a number decide whether it is personal; all numbers are made up for the test."""

import re

from pyspark.sql import functions as F

from slidewise.llm.personal_data import personal_data
from slidewise.llm.spans import match_spans


def test_context_words_decide(documents):
    texts = ["call me at (555) 010-0199 today", "part (555) 010-0199 is sold out", "her SSN is 078-05-1120.", "row 078-05-1120.",
             "passport C01234567 expired", "model C01234567 expired", "telephone: 030 1234 567", "mail a@b.de", "see a@b.de"]
    got = {row.doc_id: [(f.kind, f.value, round(f.score, 1)) for f in row.findings]
           for row in personal_data(documents(*enumerate(texts))).collect()}
    assert got == {0: [("local_phone", "(555) 010-0199", 0.7)], 1: [], 2: [("id_number", "078-05-1120", 0.7)], 3: [],
                   4: [("id_number", "C01234567", 0.7)], 5: [], 6: [("local_phone", "030 1234 567", 0.7)],
                   7: [("email", "a@b.de", 1.0)], 8: [("email", "a@b.de", 0.7)]}


def test_positions_equal_a_plain_search_in_texts_with_many_matches(spark):
    texts = ["", "none", "1", "é1 😀22", *["".join(f"{i}é{'x' * (i % 5)}" for i in range(n)) for n in (127, 128, 129, 400)], None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select(
        "id", match_spans(F.col("text"), "[0-9]+").alias("spans")).collect()
    assert {row.id: row.spans and [tuple(span) for span in row.spans] for row in rows} == {
        i: text and [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+", text)] or (None if text is None else [])
        for i, text in enumerate(texts)}
