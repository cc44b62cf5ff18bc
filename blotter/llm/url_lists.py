"""Point-in-time matching of captures against a URL blocklist and allowlist, as of each capture's fetch time.

Each entry has a ``pattern``, an ``action``, a ``listed_at`` timestamp and an optional ``expires_at`` timestamp.
A pattern is a host, which also matches its subdomains, with an optional path prefix, which matches on whole
segments. Schemes, user names, ports, query strings and fragments are ignored, and hosts are case-insensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.columns import require_columns, with_columns_once
from blotter.operators.joins import (
    detect_hot_keys,
    join_null_safe,
    join_broadcast_or_salted,
)
from blotter.storage import materialize

# Listed in increasing precedence, which breaks ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Rule histories are bucketed into periods of this length to spread a hot host across many tasks.
PERIOD_SECONDS = 3_600

_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"


def build_validity_intervals(
    entries_df: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Convert list entries to ``(rule, action, valid_from, valid_to)``, where ``rule`` is the normalized pattern.

    An entry is valid from ``listed_at`` until the rule's next entry or its own expiry (exclusive); ``valid_to`` is
    null if neither exists. A ``remove`` entry only closes the previous interval. For equal timestamps, ``block``
    takes precedence over ``allow`` and ``allow`` over ``remove``, with remaining ties going to the later expiry.
    Entries are deduplicated, and those missing a host, a timestamp or a known action are ignored.
    """
    require_columns(entries_df, ["pattern", "action", "listed_at"])
    expires_at = (
        F.col("expires_at") if "expires_at" in entries_df.columns else F.lit(None)
    ).cast("timestamp")
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action").cast("string"))
    parsed_df = entries_df.filter(precedence > 0).select(
        _parse_url(F.col("pattern")).alias("address"),
        F.col("listed_at").cast("timestamp").alias("valid_from"),
        F.struct(
            precedence, expires_at.isNull(), expires_at.alias("expires_at"), "action"
        ).alias("entry"),
    )
    parsed_df = parsed_df.filter(
        F.col("valid_from").isNotNull() & (F.size("address.labels") > 0)
    )
    rule = _format_rule(F.col("address.labels"), F.col("address.segments")).alias(
        "rule"
    )
    changes_df = parsed_df.groupBy(rule, "valid_from").agg(
        F.max("entry").alias("entry")
    )
    changes_df = materialize(
        changes_df.withColumn("period", _period("valid_from", period_seconds)),
        "list-changes",
    )

    # The next change is either in the same period or is the first change in the rule's next non-empty period.
    periods_df = changes_df.groupBy("rule", "period").agg(
        F.min("valid_from").alias("first")
    )
    periods_df = periods_df.withColumn(
        "later", F.lead("first").over(Window.partitionBy("rule").orderBy("period"))
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("rule", "period").orderBy("valid_from")
    )
    valid_to = F.least(F.coalesce(next_valid_from, "later"), "entry.expires_at").alias(
        "valid_to"
    )
    intervals_df = changes_df.join(periods_df, ["rule", "period"]).select(
        "rule", "entry.action", "valid_from", valid_to
    )
    return intervals_df.filter(
        (F.col("action") != "remove") & _is_before_valid_to("valid_from")
    )


def apply_url_rules(
    captures_df: DataFrame,
    entries_df: DataFrame,
    url_col: str = "url",
    fetched_at_col: str = "fetched_at",
    period_seconds: int = PERIOD_SECONDS,
) -> DataFrame:
    """Add or replace ``rule``, ``action``, ``valid_from``, ``valid_to`` and ``kept`` on every capture.

    Among the entries that match a capture's URL and are valid at its fetch time, the most specific applies: longest
    host first, then longest path. ``kept`` is true unless that entry blocks the capture. If nothing matches (e.g. a
    null or unparseable URL, a null timestamp or an empty list), the entry columns are null. Duplicate captures are
    preserved, URLs may be of any length, and empty input returns no rows.
    """
    intervals_df = materialize(
        build_validity_intervals(entries_df, period_seconds), "list-intervals"
    )
    join_keys = ["url", "fetched_at"]
    key_exprs = F.col(url_col).cast("string").alias("url"), F.col(fetched_at_col).cast(
        "timestamp"
    ).alias("fetched_at")
    probes_df = _match_listed_rules(
        captures_df.select(*key_exprs).dropna(), intervals_df
    )
    probes_df = materialize(
        probes_df.withColumn("period", _period("fetched_at", period_seconds)),
        "list-probes",
    )

    period_keys = ["rule", "period"]
    candidates_df = _intervals_by_period(intervals_df, probes_df, period_seconds)
    active_df = join_null_safe(
        probes_df,
        candidates_df,
        period_keys,
        hot=detect_hot_keys(probes_df, period_keys),
    )
    active_df = active_df.filter(
        (F.col("valid_from") <= F.col("fetched_at")) & _is_before_valid_to("fetched_at")
    )
    most_specific_entry = F.max_by(
        F.struct(*intervals_df.columns), F.struct("labels", "segments")
    )
    best_matches_df = materialize(
        active_df.groupBy(*join_keys).agg(most_specific_entry.alias("entry")),
        "list-verdicts",
    )

    keyed_df = captures_df.select(*key_exprs, F.struct("*").alias("capture"))
    joined_df = join_broadcast_or_salted(keyed_df, best_matches_df, join_keys, "left")
    capture = F.col("capture")
    for name in intervals_df.columns:
        capture = capture.withField(name, F.col("entry")[name])
    capture = capture.withField("kept", ~F.col("entry.action").eqNullSafe("block"))
    return joined_df.select(capture.alias("capture")).select("capture.*")


def _match_listed_rules(captures_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Pair each capture with every matching rule, regardless of when the rule was valid.

    Candidate rules are only generated up to the maximum host and path depth in the list.
    """
    parsed_rule = _parse_url(F.col("rule"))
    max_depths = intervals_df.agg(
        F.max(F.size(parsed_rule["labels"])), F.max(F.size(parsed_rule["segments"]))
    ).first()
    labels = F.col("address.labels")
    segments = F.col("address.segments")

    def explode_depths(parts: Column, min_depth: int, max_depth: int | None) -> Column:
        return F.explode(
            F.sequence(
                F.lit(min_depth), F.least(F.size(parts), F.lit(max_depth or min_depth))
            )
        )

    candidates_df = with_columns_once(
        captures_df, address=_parse_url(F.col("url"))
    ).filter(F.size(labels) > 0)
    candidates_df = candidates_df.withColumn(
        "labels", explode_depths(labels, 1, max_depths[0])
    )
    candidates_df = candidates_df.withColumn(
        "segments", explode_depths(segments, 0, max_depths[1])
    )
    rule = _format_rule(
        F.slice(labels, -F.col("labels"), F.col("labels")),
        F.slice(segments, 1, F.col("segments")),
    )
    listed_rules_df = intervals_df.select("rule").distinct()
    return join_broadcast_or_salted(
        candidates_df.withColumn("rule", rule).drop("address"),
        listed_rules_df,
        ["rule"],
        "semi",
    )


def _intervals_by_period(
    intervals_df: DataFrame, probes_df: DataFrame, period_seconds: int
) -> DataFrame:
    """Assign each interval to its start period, and forward-fill the latest earlier interval into each probed period.

    This is the as-of join step. It sorts at most two rows per rule and period, regardless of the number of captures.
    """
    interval = F.struct("valid_from", "valid_to", "action").alias("interval")
    starts_df = intervals_df.select(
        "rule", _period("valid_from", period_seconds).alias("period"), interval
    )
    last_per_period_df = starts_df.groupBy("rule", "period").agg(
        F.max("interval").alias("interval")
    )
    timeline_df = (
        probes_df.select("rule", "period")
        .distinct()
        .unionByName(last_per_period_df, allowMissingColumns=True)
    )

    rule_window = Window.partitionBy("rule").orderBy(
        "period", F.col("interval").isNotNull()
    )
    latest = F.last("interval", ignorenulls=True).over(
        rule_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = timeline_df.withColumn("latest", latest).filter(
        F.col("interval").isNull() & F.col("latest").isNotNull()
    )
    return starts_df.union(filled_df.select("rule", "period", "latest")).select(
        "rule", "period", "interval.*"
    )


def _parse_url(url: Column) -> Column:
    """Parse a URL into a struct of host ``labels`` (wildcards removed) and path ``segments``."""
    labels = F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL, 1)), r"[.*]"), ""
    )
    segments = F.array_remove(F.split(F.regexp_extract(url, _URL, 2), "/"), "")
    return F.struct(labels.alias("labels"), segments.alias("segments"))


def _format_rule(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _period(timestamp_col: str, period_seconds: int) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / period_seconds)


def _is_before_valid_to(timestamp_col: str) -> Column:
    return F.col("valid_to").isNull() | (F.col(timestamp_col) < F.col("valid_to"))
