"""Resolve duplicate registrations into one golden record per party.

Customers with the same name who ever shared an email address form one profile, and are one party.
Candidate pairs come from blocking profiles on equal addresses, addresses one edit apart, and equal
names. A fitted model decides which pairs match. Agreement on a value is down-weighted by the
value's frequency, and a name alone never suffices, since different people can share a name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.numbers import TOTAL_TYPE, sum_or_zero
from smeltery.functions.text import normalize_email
from smeltery.identity.matching import MatchModel
from smeltery.operators.graphs import connected_components
from smeltery.operators.joins import lookup_join, union_by_name
from smeltery.operators.near_matches import find_one_edit_pairs
from smeltery.plans.gold import aggregate_completed_orders
from smeltery.runtime.scratch import materialize, materialize_with_metrics
from smeltery.sources.feeds import INGESTED_AT

_PROFILE_COLUMNS = ["address", "name_key"]

# Lower bound on the profile count, so that small tables do not overestimate chance agreement.
_MIN_POPULATION = 1_000

# Blocks with more profiles than this are flagged `busy` and joined on keys, not compared pairwise.
_MAX_SMALL_BLOCK_SIZE = 10

# Edit distance thresholds for similar values. The address limit is fixed, while the name limit
# scales with the length of the longer name, up to a cap.
_MAX_ADDRESS_EDITS = 2
_MAX_NAME_EDITS = 8
_CHARS_PER_NAME_EDIT = 5
_SIMILAR_ADDRESS_CONDITION = (
    f"levenshtein(a.address, b.address, {_MAX_ADDRESS_EDITS}) >= 0"
)
_SIMILAR_NAME_CONDITION = f"""levenshtein(a.name_key, b.name_key, {_MAX_NAME_EDITS}) * {_CHARS_PER_NAME_EDIT}
                  BETWEEN 0 AND greatest(length(a.name_key), length(b.name_key))"""


def build_initial_model(profile_count: int) -> MatchModel:
    """Return the initial model, assuming that a tenth of the profiles have a match.

    A rare name or address agrees by chance about once per table. However, different people with the
    same name often have email addresses that differ only in their digits.
    """
    collision_rate = 1 / profile_count
    return MatchModel(
        match_share=0.2 * collision_rate,
        chances={
            "name_match": {
                "equal": (0.8, collision_rate),
                "close": (0.19, collision_rate),
                "different": (0.01, 1.0),
            },
            "email_match": {
                "alike": (0.9, collision_rate),
                "numbered": (0.05, 0.2),
                "different": (0.05, 0.8),
            },
            "segment_match": {"equal": (0.7, 0.4), "different": (0.3, 0.6)},
        },
    )


def _normalize_name(column: str) -> Column:
    """Return a name's words lowercased and sorted, or an empty string if it has none."""
    words = F.regexp_extract_all(F.lower(column), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.concat_ws(" ", F.sort_array(words))


def _build_profiles(customer_emails: DataFrame) -> DataFrame:
    """Return each profile with the number of profiles sharing its address, and sharing its name."""
    profiles = materialize(
        customer_emails.groupBy(_PROFILE_COLUMNS).agg(
            F.min("customer_id").alias("profile_id"),
            F.expr("min_by(nullif(segment, ''), customer_id) AS segment"),
        )
    )
    profiles_with_counts = profiles
    for column in _PROFILE_COLUMNS:
        value_counts = profiles.groupBy(column).agg(
            F.count_distinct("profile_id").alias(f"{column}_holders")
        )
        profiles_with_counts = lookup_join(profiles_with_counts, value_counts, [column])
    return profiles_with_counts


def _assign_blocks(profiles: DataFrame) -> DataFrame:
    """Return one row per `profile` and `block`, with the blocking column named in `shared`.

    A member is compared with those whose `side` equals its `facing`. Only blocks built from two
    addresses one edit apart have two sides.
    """
    typo_blocks = find_one_edit_pairs(profiles.select("address").distinct()).selectExpr(
        "xxhash64(lesser, greater) AS block",
        "posexplode(array(lesser, greater)) AS (side, address)",
        "'address' AS shared",
    )
    typo_members = lookup_join(typo_blocks, profiles, ["address"]).withColumn(
        "facing", 1 - F.col("side")
    )
    exact_members = [
        profiles.filter(f"{column}_holders > 1").selectExpr(
            "*",
            f"xxhash64({column}) AS block",
            f"'{column}' AS shared",
            "0 AS side",
            "0 AS facing",
        )
        for column in _PROFILE_COLUMNS
    ]
    members = union_by_name([typo_members, *exact_members]).select(
        *("block", "shared", "side", "facing"),
        F.struct(*profiles.columns).alias("profile"),
        F.monotonically_increasing_id().alias("member"),
    )
    members = materialize(members)
    size_flags = members.groupBy("block").agg(
        (F.count("*") > _MAX_SMALL_BLOCK_SIZE).alias("busy")
    )
    return materialize(lookup_join(members, size_flags, ["block"]))


def _generate_all_pairs(members: DataFrame) -> DataFrame:
    left = members.selectExpr("block", "facing AS side", "profile AS a")
    right = members.selectExpr("block", "side", "profile AS b")
    return lookup_join(left, right, ["block", "side"]).filter("a < b").select("a", "b")


def _generate_address_keys(members: DataFrame) -> DataFrame:
    """Generate join keys by deleting up to two characters from each member's address.

    Addresses within two edits share a deletion variant, and so do their 64-character prefixes.
    """
    variants = members.withColumns(
        {"rest": F.left("profile.address", F.lit(64)), "cut": F.lit(1)}
    )
    for _ in range(_MAX_ADDRESS_EDITS):
        variants = variants.withColumn(
            "cut", F.expr("explode(sequence(cut, length(rest) + 1))")
        )
        variants = variants.withColumn("rest", F.expr("overlay(rest, '', cut, 1)"))
    return variants.withColumns({"key": F.xxhash64("rest"), "own": F.lit(True)})


def _generate_name_keys(members: DataFrame) -> DataFrame:
    """Generate join keys for the segments of each member's `own` name and of similar longer names.

    A name that allows t edits has t + 1 segments. A similar name contains one of them unchanged,
    with at most one edit per segment on either side of it (Li et al., "Pass-Join", 2011).
    """
    segments_after = "(edits - segment)"
    shifts = f"sequence(greatest(-segment, -gap - {segments_after}), least(segment, {segments_after} - gap))"
    start, end = (
        f"({bound} * size div (edits + 1))" for bound in ("segment", "(segment + 1)")
    )
    segment_text = F.expr(
        f"substr(profile.name_key, {start} + shift + 1, {end} - {start})"
    )
    return (
        members.withColumn("gap", F.expr(f"explode(sequence(0, {_MAX_NAME_EDITS}))"))
        .withColumn("size", F.length("profile.name_key") + F.col("gap"))
        .withColumn(
            "edits",
            F.expr(f"least(size div {_CHARS_PER_NAME_EDIT}, {_MAX_NAME_EDITS})"),
        )
        .filter("gap <= edits")
        .withColumn("segment", F.expr("explode(sequence(0, edits))"))
        .withColumn("shift", F.explode(F.expr(shifts)))
        .withColumn("key", F.xxhash64("size", "segment", segment_text))
        .withColumn("own", F.expr("gap = 0 AND shift = 0"))
    )


def _generate_keyed_pairs(members: DataFrame) -> DataFrame:
    """Pair block members whose non-blocking column may also match, regardless of their order."""
    keyed_members = (
        _generate_address_keys(members.filter("shared = 'name_key'")),
        _generate_name_keys(members.filter("shared = 'address'")),
    )
    keys = union_by_name(
        df.select("member", "block", "side", "facing", "key", "own")
        for df in keyed_members
    )
    probe_keys = keys.selectExpr("member", "xxhash64(block, facing, key) AS key")
    index_keys = keys.filter("own").selectExpr(
        "member AS other", "xxhash64(block, side, key) AS key"
    )
    # Force a sort-merge join: Spark estimates one key per member and would broadcast the keys.
    key_matches = lookup_join(probe_keys, index_keys.hint("merge"), ["key"])
    pairs = key_matches.filter("member != other").drop("key").distinct()
    pairs = lookup_join(pairs, members.selectExpr("member", "profile AS a"), ["member"])
    pairs = lookup_join(
        pairs, members.selectExpr("member AS other", "profile AS b"), ["other"]
    )
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def _generate_candidate_pairs(blocks: DataFrame) -> DataFrame:
    """Return all pairs in small blocks, and pairs with a similar name and address in large ones."""
    similar_pairs = _generate_keyed_pairs(blocks.filter("busy")).filter(
        f"{_SIMILAR_NAME_CONDITION} AND {_SIMILAR_ADDRESS_CONDITION}"
    )
    return _generate_all_pairs(blocks.filter("NOT busy")).union(similar_pairs)


def _generate_single_field_pairs(blocks: DataFrame, is_match: Column) -> DataFrame:
    """Return all pairs in large blocks where the blocking column alone could satisfy `is_match`."""
    is_name_block = "shared = 'name_key'"
    possible_patterns = (
        blocks.filter("busy")
        .selectExpr(
            "*",
            "profile AS a",
            "profile AS b",
            f"if({is_name_block}, 'equal', 'different') AS name_match",
            f"explode(array('numbered', if({is_name_block}, 'different', 'alike'))) AS email_match",
        )
        .withColumn(
            "segment_match", F.expr("explode(array('equal', 'different', NULL))")
        )
        .withColumn("commonness", _frequency_bucket())
    )
    return _generate_all_pairs(
        possible_patterns.filter(is_match).select(blocks.columns).distinct()
    )


def _frequency_bucket() -> Column:
    def build_frequency_sql(column: str) -> str:
        return f"greatest(a.{column}_holders - 1, b.{column}_holders - 1, 1)"

    frequency_factor = (
        f"if(name_match != 'different', {build_frequency_sql('name_key')}, 1D) "
        f"* if(email_match = 'alike', {build_frequency_sql('address')}, 1D)"
    )
    return F.expr(f"pow(2, round(log2({frequency_factor})))")


def compare_candidates(pairs: DataFrame) -> DataFrame:
    """Return the agreement levels and frequency factor (`commonness`) of each pair `a`, `b`.

    Equal and mistyped addresses share one level. Addresses that differ only in digits get their
    own, because different people with the same name often use numbered addresses.
    """
    pairs = pairs.filter("a.profile_id != b.profile_id").distinct()
    levels = pairs.selectExpr(
        "*",
        f"""CASE WHEN a.name_key = b.name_key THEN 'equal'
                 WHEN {_SIMILAR_NAME_CONDITION} THEN 'close'
                 ELSE 'different' END AS name_match""",
        f"""CASE WHEN a.address = b.address THEN 'alike'
                WHEN translate(a.address, '0123456789', '') = translate(b.address, '0123456789', '')
                THEN 'numbered'
                WHEN {_SIMILAR_ADDRESS_CONDITION} THEN 'alike'
                ELSE 'different' END AS email_match""",
        """CASE WHEN a.segment = b.segment THEN 'equal'
                WHEN a.segment != b.segment THEN 'different' END AS segment_match""",
    )
    return levels.withColumn("commonness", _frequency_bucket()).selectExpr(
        "a.profile_id AS first_id",
        "b.profile_id AS second_id",
        "name_match",
        "email_match",
        "segment_match",
        "commonness",
    )


def resolve_parties(
    customers: DataFrame, history: DataFrame | None = None, min_probability: float = 0.8
) -> tuple[DataFrame, MatchModel]:
    """Assign each clean customer with an id a `golden_id`, the lowest customer id in its party.

    `history` holds the `customer_id` and `email` of earlier versions. A customer with no name or no
    address is never merged. The fitted model is also returned. `min_probability` defaults high
    because a false merge is more costly than a missed one.
    """
    valid_customers = materialize(customers.dropna(subset="customer_id"))
    addresses = union_by_name(
        df.select("customer_id", normalize_email("email").alias("address"))
        for df in ([valid_customers] if history is None else [valid_customers, history])
    )
    names = valid_customers.select(
        "customer_id", "segment", _normalize_name("name").alias("name_key")
    )
    customer_emails = materialize(
        addresses.dropna()
        .distinct()
        .join(names.filter("name_key != ''"), "customer_id")
    )
    profiles, metrics = materialize_with_metrics(
        _build_profiles(customer_emails), profiles=F.count("*")
    )

    population = max(metrics["profiles"], _MIN_POPULATION)
    blocks = _assign_blocks(profiles)
    pairs = materialize(compare_candidates(_generate_candidate_pairs(blocks)))
    model = build_initial_model(population).fit(pairs, all_pairs=population**2 / 2)
    is_match = model.probability() >= min_probability
    pairs = pairs.union(
        compare_candidates(_generate_single_field_pairs(blocks, is_match))
    )
    matches = pairs.filter(is_match).select("first_id", "second_id")
    profile_edges = lookup_join(
        customer_emails.drop("segment"), profiles, _PROFILE_COLUMNS
    ).select("customer_id", "profile_id")
    parties = connected_components(matches.union(profile_edges)).toDF(
        "customer_id", "party"
    )
    golden_id = F.coalesce("party", "customer_id").alias("golden_id")
    return (
        valid_customers.join(parties, "customer_id", "left").select(
            golden_id, *customers.columns
        ),
        model,
    )


def merge_parties(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one golden record per party, with sales aggregated across its customer ids.

    Each attribute takes the non-blank value of the member with the most sales, then the newest.
    """

    def select_surviving_value(column: str) -> Column:
        priority = f"struct(sale_count, {INGESTED_AT}, customer_id)"
        is_non_blank = f"trim({column}) != ''"
        return F.expr(
            f"max_by(trim({column}), {priority}) FILTER (WHERE {is_non_blank}) AS {column}"
        )

    return (
        members.join(aggregate_completed_orders(orders), "customer_id", "left")
        .withColumn("email", F.lower("email"))
        .groupBy("golden_id")
        .agg(
            *map(select_surviving_value, ("name", "email", "segment")),
            F.count("*").alias("member_count"),
            sum_or_zero("total_amount", TOTAL_TYPE).alias("total_amount"),
            sum_or_zero("order_count", "bigint").alias("order_count"),
            F.max("last_order_date").alias("last_order_date"),
        )
    )
