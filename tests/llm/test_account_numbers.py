"""Account numbers end where their country's length says."""

from slidewise.llm.personal_data import personal_data


def test_capitals_and_digits_may_follow_an_account_number(documents):
    # The number is the usual published example, not an account.
    number = "DE89 3704 0044 0532 0130 00"
    rows = documents((1, f"IBAN {number} BIC COBADEFFXXX"), (2, f"IBAN {number} 2024 now"), (3, f"IBAN {number}7"))
    got = {r.doc_id: [f.value for f in r.findings if f.kind == "iban"] for r in personal_data(rows).collect()}
    assert got == {1: [number], 2: [number], 3: []}
