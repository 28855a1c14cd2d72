"""Leaks of test items that share much of their wording."""

from slidewise.llm.decontamination import ItemIndex


def test_cut_copies_are_found_where_items_share_wording():
    # Items made up for the test: 25 words common to all, then 35 of their own.
    common = [f"common{i}" for i in range(25)]
    items = [(n, " ".join(common + [f"own{n}x{i}" for i in range(35)])) for n in range(200)]
    copy = " ".join(items[7][1].split()[:-11])
    assert [item for item, *_ in ItemIndex(items).leaks(f"before {copy} after")] == [7]
