"""Secrets that only the name before them gives away."""

import hashlib

from slidewise.llm import secret_scan


def test_short_passwords_with_any_signs_are_redacted(documents):
    # All passwords and keys here are made up for the test.
    rows = documents(*[(i, f'token = "{hashlib.sha256(bytes([i])).hexdigest()[:40]}" here') for i in range(40)],
                     (70, 'password = "Tr0ub4dor&3" end'), (71, "set db_password=hunter2hunter, then"),
                     (72, "pwd: S3cure!Pass#2024word"), (73, "password: required"), (74, "the token: 4096 bytes"))
    clean = {r.doc_id: r.text for r in secret_scan.redact(rows, secret_scan.train_scanner(rows)).where("doc_id >= 70").collect()}
    assert clean == {70: 'password = "[SECRET]" end', 71: "set db_password=[SECRET], then", 72: "pwd: [SECRET]",
                     73: "password: required", 74: "the token: 4096 bytes"}
