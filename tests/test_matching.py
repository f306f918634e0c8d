"""Test duplicate account matching against a brute-force Python reference implementation."""

from itertools import combinations
from terrace.quality import queries
from tests.support import collect_multiset, read_input_rows, reference_normalize_text


def test_duplicate_customer_groups_match_reference(spark, any_dir):
    accounts = {
        row["customer_id"]: [
            reference_normalize_text(row[column])
            for column in ("email", "name", "city", "state")
        ]
        for row in read_input_rows(any_dir, "shop_customers")
    }
    groups = {customer_id: {customer_id} for customer_id in accounts}
    for (left_id, (email, *profile)), (right_id, right_fields) in combinations(
        accounts.items(), 2
    ):
        if ("@" in email and email == right_fields[0]) or (
            all(profile) and profile == right_fields[1:]
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    assert max(map(len, groups.values())) > 1
    assert collect_multiset(queries.duplicate_customer_groups(spark, any_dir)) == {
        (customer_id, min(group), len(group)): 1
        for customer_id, group in groups.items()
    }
