"""Tests for entity resolution on synthetic customers with known ground truth."""

from datetime import date
from decimal import Decimal
from random import Random
from string import ascii_lowercase

from smeltery.identity import golden_records
from smeltery.identity.golden_records import merge_parties, resolve_parties
from smeltery.identity.queries import customer_golden_records
from smeltery.plans.silver import clean
from smeltery.portable_sql import get_statement
from smeltery.runtime.literals import create_literal_df
from smeltery.sources.feeds import ORDERS
from tests.helpers import (
    assert_same_rows,
    parse_timestamp,
    create_dataset_df,
    run_sql,
    get_sample_dir,
)

LINEAGE_VALUES = ("file", parse_timestamp("03-01"))


def generate_registrations():
    """Yield (party, name, email) tuples covering true duplicates and similar non-matches."""
    rng = Random(1)

    def random_word():
        return "".join(rng.choices(ascii_lowercase, k=7))

    for n in range(120):
        first_name = random_word()
        last_name = random_word()
        email = f"{first_name}.{last_name}@x.example"
        yield n, f"{first_name} {last_name}", email
        yield [
            (n, f"{last_name.upper()}, {first_name}", f" {email.upper()}"),
            (n, f"{first_name} {last_name}", email.replace("@", "q@")),
            (n, f"{first_name} {last_name}x", email),
            (f"colleague {n}", f"{random_word()} {random_word()}", email),
            (
                f"namesake {n}",
                f"{first_name} {last_name}",
                f"{random_word()}@y.example",
            ),
            (f"anonymous {n}", f"{random_word()} {random_word()}", "none@x.example"),
        ][n % 6]
    yield from (("copied", "Ann Lee", "ann@x.example") for _ in range(100))
    yield from ((f"no address {n}", "Bo Ray", "n/a") for n in range(2))
    yield from (
        ("twins at a busy address", "Cy Fox", "none@x.example") for _ in range(2)
    )
    yield from ((f"numbered {n}", "Di Orr", f"di.orr{n}@x.example") for n in (1, 2))
    yield from (
        ("two typos", "Ed Poe", f"{mailbox}@x.example")
        for mailbox in ("ed.poe", "de.poe")
    )
    yield from (
        ("moved", "Flo Ash", email) for email in ("flo@old.example", "ash@new.example")
    )


def test_merges_duplicates_and_keeps_similar_non_matches_separate(spark):
    ground_truth = list(generate_registrations())
    rows = [
        (f"c{n:03}", name, email, "Smb", *LINEAGE_VALUES)
        for n, (_, name, email) in enumerate(ground_truth)
    ]
    min_id_by_party = {
        party: f"c{n:03}"
        for n, (party, _, _) in reversed(list(enumerate(ground_truth)))
    }
    history_df = create_dataset_df(
        spark,
        "raw_customers",
        [(rows[-1][0], None, "flo@old.example", None, *LINEAGE_VALUES)],
    )
    members_df, model = resolve_parties(
        create_dataset_df(spark, "raw_customers", rows), history_df
    )
    assert_same_rows(
        members_df.select("customer_id", "golden_id"),
        [
            (f"c{n:03}", min_id_by_party[party])
            for n, (party, _, _) in enumerate(ground_truth)
        ],
    )
    m_probability, u_probability = model.chances["name_match"]["different"]
    assert m_probability < 0.05 < 0.8 < u_probability


def test_merges_duplicates_that_sort_far_apart_in_large_block(spark):
    ground_truth = list(generate_registrations())[:-1]
    for letter in "fghijklmno":
        ground_truth.append(
            (f"namesake {letter}", "Ed Poe", f"d{letter * 6}@x.example")
        )
        ground_truth.append(
            (f"colleague {letter}", f"D{letter * 6} Zed", "desk@x.example")
        )
    ground_truth += [
        ("misspelt", f"{first_name} Zimmer", "desk@x.example")
        for first_name in ("Carla", "Karla")
    ]
    rows = [
        (f"c{n:03}", name, email, "Smb", *LINEAGE_VALUES)
        for n, (_, name, email) in enumerate(ground_truth)
    ]
    min_id_by_party = {
        party: f"c{n:03}"
        for n, (party, _, _) in reversed(list(enumerate(ground_truth)))
    }
    members_df, _ = resolve_parties(create_dataset_df(spark, "raw_customers", rows))
    assert_same_rows(
        members_df.select("customer_id", "golden_id"),
        [
            (f"c{n:03}", min_id_by_party[party])
            for n, (party, _, _) in enumerate(ground_truth)
        ],
    )


def test_large_block_candidate_pairs_match_brute_force_comparison(spark):
    rng, texts = Random(2), set()
    for length in (4, 6, 9, 14, 22, 45, 66):
        text = "".join(rng.choices("abcé😀", k=length))
        for _ in range(12):
            position = rng.randint(0, len(text))
            replacement = rng.choice(["", "x", "y"])
            texts.add(
                text := text[:position]
                + replacement
                + text[position + rng.randint(0, 1) :]
            )
    rows = [(0, "name_key", text, "same") for text in texts]
    rows += [(1, "address", "same", text) for text in texts]
    schema = "block bigint, shared string, address string, name_key string"
    blocks_df = create_literal_df(spark, rows, schema).selectExpr(
        *("block", "shared", "0 AS side", "0 AS facing", "true AS busy"),
        "struct(address, name_key) AS profile",
        "xxhash64(address, name_key) AS member",
    )
    expected_df = golden_records._generate_all_pairs(blocks_df).filter(
        "levenshtein(a.address, b.address) <= 2 AND levenshtein(a.name_key, b.name_key) "
        "<= least(8, greatest(length(a.name_key), length(b.name_key)) / 5)"
    )
    candidate_pairs = set(golden_records._generate_candidate_pairs(blocks_df).collect())
    assert candidate_pairs == set(expected_df.collect()) and len(candidate_pairs) > 200


def test_golden_record_prefers_non_null_attributes_of_most_active_member(spark):
    customers = [
        ("a", "Ann", "typo@x.example", "Smb"),
        ("b", None, " Ann@x.example", "Startup"),
    ]
    members_df = create_dataset_df(
        spark, "raw_customers", [(*row, *LINEAGE_VALUES) for row in customers]
    )
    orders = [
        (f"o{day}", customer_id, 10.0, "completed", date(2025, 3, day), *LINEAGE_VALUES)
        for day, customer_id in enumerate("bba", 1)
    ]
    orders_df = clean(ORDERS, create_dataset_df(spark, "raw_orders", orders))
    (merged,) = merge_parties(
        members_df.selectExpr("'a' AS golden_id", "*"), orders_df
    ).collect()
    assert merged == (
        "a",
        "Ann",
        "ann@x.example",
        "Startup",
        2,
        30,
        3,
        date(2025, 3, 3),
    )


def test_golden_records_preserve_all_customers_and_total_revenue(spark):
    data_dir = get_sample_dir("sf0.01")
    records = customer_golden_records(spark, data_dir).collect()
    customers = [
        row for row in run_sql(data_dir, get_statement("silver_customers"))[1] if row[0]
    ]
    revenue = sum(
        row[4] for row in run_sql(data_dir, get_statement("customer_sales_summary"))[1]
    )
    assert (
        len(records) < sum(record.member_count for record in records) == len(customers)
    )
    assert sum(record.total_amount for record in records) == revenue > Decimal(0)
