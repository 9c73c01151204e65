"""Detect secrets and related credential components using only Spark SQL.

Strong matches are recognizable as secrets on their own. Weak matches, such as a username, short
password or host, also occur in ordinary text and are reported only when a complementary credential
component appears in the same scope.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.documents import doc_key, sanitize_text
from smeltery.operators.joins import lookup_join
from smeltery.runtime.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that selects the leftmost matches of `pattern` that also match `check`.

    A rule with non-empty `needs` is weak: its matches are reported only alongside one of those kinds.
    """

    kind: str
    pattern: str
    check: str = ""
    needs: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_PASSWORD_KINDS = ("assign", "password")

# Default detection rules: three strong rules, followed by the weak ones.
SECRET_RULES = (
    SecretRule(
        "assign",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        check=rf"{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{8}}",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule(
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|account|(?:client|app|key)_?id)"
        rf"{_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}|(?<=://)[\w.%-]+(?=:[^\s/@]+@)",
        needs=(*_PASSWORD_KINDS, "hex", "key"),
    ),
    SecretRule(
        "password",
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|secret|token){_ASSIGNMENT_PATTERN}"""
        r"""[^\s"',;]{4,}|(?<=:)(?<=://[\w.%-]{1,64}:)[^\s/@]+(?=@)""",
        needs=("access", "identifier", "endpoint"),
    ),
    SecretRule(
        "key",
        r"(?<![\w+/.:-])[A-Za-z0-9+/]{24,}+={0,2}",
        check=r"^(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])(?=[^0-9]*[0-9])",
        needs=("access", "identifier"),
    ),
    SecretRule(
        "endpoint",
        r"(?i)(?<![a-z])(?:[a-z][a-z0-9+]{1,15}+://[\w.-]++(?::\d++)?+(?![^\s/]*@)"
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]++(?::\d+)?+(?!://))"
        r"|(?<=@)(?<=://[^\s/@]{1,160}@)[\w.-]+(?::\d+)?",
        needs=(*_PASSWORD_KINDS, "access"),
    ),
)

# A scope ends at a blank line, or at a section header such as `[default]` on its own line.
_SCOPE_END_RULE = SecretRule(
    "scope_end", r"\n[\x20\t\r]*+(?:\[[^\]\n]{1,80}\][\x20\t\r]*)?(?=\n)"
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES, max_distance: int = 200
) -> DataFrame:
    """Return `doc_id` and `spans` (`kind`, `start`, `end`, `weak`) for each input row.

    Offsets are in code points, and ends are exclusive. Spans are sorted by start, then by the order
    of `rules`. Strong matches are always reported. A weak match is reported if it overlaps no strong
    match and a kind listed in its `needs` occurs in the same scope. A strong supporting match can be
    anywhere in the scope, while a weak one must be within `max_distance` characters.

    Null or empty text has no spans. Null and duplicate IDs are passed through, duplicate rows get
    the same spans, and other columns are ignored. Only matches are shuffled, never document text.
    """
    matches = materialize(_find_scoped_matches(docs, rules))
    required_kinds = F.array(
        *(F.lit(list(rule.needs)).cast("array<string>") for rule in rules)
    )
    kinds = F.lit([rule.kind for rule in rules])
    matches = matches.withColumns(
        {"kind": kinds[F.col("part")], "needs": required_kinds[F.col("part")]}
    )
    matches = matches.withColumn("weak", F.size("needs") > 0)

    strong = matches.filter("NOT weak")
    weak = matches.filter("weak")
    strong_kinds = strong.groupBy("doc", "scope").agg(
        F.collect_set("kind").alias("present")
    )
    candidates = lookup_join(
        weak.filter("NOT under_strong"), strong_kinds, ["doc", "scope"], "left"
    )
    has_strong_support = F.coalesce(F.arrays_overlap("needs", "present"), F.lit(False))
    is_disjoint = (F.col("near.end") <= F.col("start")) | (
        F.col("near.start") >= F.col("end")
    )
    is_supporting = F.array_contains("needs", F.col("near.kind")) & is_disjoint
    paired = _filter_by_proximity(
        candidates.filter(~has_strong_support).drop("present"),
        weak,
        max_distance,
        is_supporting,
    )
    confirmed_weak = (
        candidates.filter(has_strong_support).drop("present").unionByName(paired)
    )

    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "part", "end", "kind", "weak"))
    )
    fields = ("kind", "start", "end", "weak")
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )
    spans_by_doc = (
        strong.unionByName(confirmed_weak).groupBy("doc").agg(spans.alias("spans"))
    )
    return lookup_join(docs.select(doc_key()), spans_by_doc, ["doc"], "left").select(
        "doc.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _extract_matches(rule_index: int, rule: SecretRule) -> Column:
    """Return each match's rule index, gap from the previous match, length and `check` result."""
    matches = F.col(f"matches_{rule_index}")
    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))

    def build_match_struct(match: Column, gap: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("part"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            match.rlike(rule.check).alias("passes"),
        )

    return F.when(
        F.size(matches) > 0, F.zip_with(matches, gaps, build_match_struct)
    ).otherwise(F.array())


def _find_scoped_matches(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return `doc`, `scope`, `part`, `start`, `end` and `under_strong` for matches that pass `check`."""
    indexed_rules = list(enumerate([*rules, _SCOPE_END_RULE]))
    extracted = docs.select(doc_key(), sanitize_text()).withColumns(
        {
            f"matches_{rule_index}": F.regexp_extract_all(
                "text", F.lit(rule.pattern), 0
            )
            for rule_index, rule in indexed_rules
        }
    )
    # With an inner explode, Spark would infer a pre-filter that evaluates every regex a second time.
    matches = F.posexplode_outer(
        F.concat(*(_extract_matches(*entry) for entry in indexed_rules))
    )
    match_rows = (
        extracted.select("doc", matches.alias("place", "match"))
        .filter("place IS NOT NULL")
        .select("doc", "place", "match.*")
        .distinct()
    )
    cumulative_window = Window.partitionBy("doc", "part").orderBy("place")
    spans = (
        match_rows.repartition("doc")
        .withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("passes")
    )

    is_strong = F.col("part").isin(
        [rule_index for rule_index, rule in enumerate(rules) if not rule.needs]
    )
    doc_window = Window.partitionBy("doc")
    asc_window = doc_window.orderBy("start")
    desc_window = doc_window.orderBy(F.desc("start"))
    overlaps_strong = (
        F.max(F.when(is_strong, F.col("end"))).over(asc_window) > F.col("start")
    ) | (F.min(F.when(is_strong, F.col("start"))).over(desc_window) < F.col("end"))
    return spans.select(
        "doc",
        F.count_if(F.col("part") == len(rules)).over(asc_window).alias("scope"),
        "part",
        "start",
        "end",
        F.coalesce(overlaps_strong, F.lit(False)).alias("under_strong"),
    ).filter(F.col("part") < len(rules))


def _filter_by_proximity(
    spans: DataFrame, other_spans: DataFrame, max_distance: int, condition: Column
) -> DataFrame:
    """Keep spans that have a same-scope neighbour within `max_distance` satisfying `condition`.

    Neighbours come from `other_spans` and are exposed to `condition` as the `near` struct. The
    interval join bins the text offsets and compares only spans that share a bin, so its cost is
    linear rather than quadratic in the number of matches per scope.
    """
    bin_width = max(max_distance, 64)

    def explode_bins(margin: int) -> Column:
        low = F.col("start") - margin
        high = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(low / bin_width), F.floor(high / bin_width))
        )

    neighbour = F.struct("doc", "scope", "kind", "start", "end").alias("near")
    binned_neighbours = other_spans.select(
        neighbour, explode_bins(max_distance).alias("near_bin")
    )
    is_nearby = (
        (F.col("near.doc") == F.col("doc"))
        & (F.col("near.scope") == F.col("scope"))
        & (F.col("near_bin") == F.col("bin"))
        & (F.col("near.start") - max_distance <= F.col("end"))
        & (F.col("near.end") + max_distance >= F.col("start"))
    )
    binned_spans = spans.withColumn("bin", explode_bins(0))
    return (
        binned_spans.join(binned_neighbours, is_nearby & condition, "semi")
        .drop("bin")
        .distinct()
    )
