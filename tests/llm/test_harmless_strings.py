"""Secrets beside strings that only look like some; all of them are made up for the test."""

import hashlib

from pyspark.sql import functions as F

from slidewise.llm import secret_scan


def test_checksums_and_paths_stay_and_passwords_go(documents):
    digest = hashlib.sha256(b"invented").hexdigest()
    harmless = [f"sha256 of the archive: {digest}", f"checksum={digest}", f"reverted by {digest[:40]} last week",
                "session 3f2b8c1e-9a4d-4c77-b1de-5a6f7e8d9c0b closed", "see docs/guides/2024-06-01-release-notes-for-editors.md",
                "/usr/share/locale/en/messages-and-errors", "password: required"]
    secret = {"postgres://admin:winterharbor@db.local/main": "winterharbor", 'password = "swordfishharbor"': "swordfishharbor",
              f'api_key = "{digest[:40]}"': digest[:40], "https://bot:s3cr3tPass9@example.org": "s3cr3tPass9"}
    rows = documents(*[(i, text) for i, text in enumerate([*harmless, *secret])],
                     *[(100 + i, f'token = "{hashlib.sha256(bytes([i])).hexdigest()[:40]}" here') for i in range(40)])
    rows = rows.withColumn("text_hash", F.lit("a clashing column"))
    scanner = secret_scan.train_scanner(rows)
    clean = {r.doc_id: r.text for r in secret_scan.redact(rows, scanner).where("doc_id < 100").collect()}
    want = [*harmless, *[text.replace(value, "[SECRET]") for text, value in secret.items()]]
    assert [clean[i] for i in range(len(want))] == want

    unseen = secret_scan.score_findings(secret_scan.made_up_findings(rows.sparkSession, 2000, first=1_000_000), scanner)
    right, found, known = unseen.select(
        F.sum(F.when(F.col("score") >= 0.5, F.col("label")).otherwise(0)), F.sum((F.col("score") >= 0.5).cast("int")),
        F.sum("label")).first()
    print("precision", right / found, "recall", right / known)
    assert right / found > 0.95 and right / known > 0.95
