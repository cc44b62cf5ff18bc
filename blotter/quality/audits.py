"""Read-only data quality audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import REPORT_SHIFT_DAYS, extract_date, parse_timestamp
from blotter.functions.text import empty_to_null
from blotter.operators.counting import count_by, sum_where
from blotter.operators.joins import join_null_safe
from blotter.reports.enrich import filter_dated, enrich
from blotter.session import create_local_dataframe
from blotter.sources.csv_records import REPORT_HEADERS
from blotter.sources.uploads import scan_datasets
from blotter.storage import materialize

# Hash bits used to bucket duplicate IDs. Bounds the bucket count so the set can be broadcast at any export size.
SLOT_BITS = 22


def audit_uploads(datasets: DataFrame) -> DataFrame:
    """Report each usable dataset's missing headers, ragged and undated record counts, and the dataset it duplicates."""
    scan = scan_datasets(datasets, ["Date"])
    dates = F.col("columns")[0]
    invalid_dates = F.filter(dates, lambda text: parse_timestamp(text).isNull())
    counts = (
        scan.blocks.withColumns(
            {"records": F.size(dates), "undated": F.size(invalid_dates)}
        )
        .groupBy("dataset", "header")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("ragged_count").alias("ragged_count"),
            F.sum("undated").alias("undated_count"),
        )
    )
    checksums = materialize(scan.inspected.select("dataset", "sha256"), "digests")
    originals = checksums.groupBy("sha256").agg(F.min("dataset").alias("original"))
    return counts.join(
        join_null_safe(checksums, originals, ["sha256"]), "dataset"
    ).select(
        "dataset",
        F.array_join(F.array_except(F.lit([*REPORT_HEADERS]), "header"), ",").alias(
            "missing_headers"
        ),
        "record_count",
        "ragged_count",
        "undated_count",
        F.nullif("original", "dataset").alias("copy_of"),
    )


def audit_upload_overlaps(records: DataFrame) -> DataFrame:
    """Break down each dataset's record count into missing, duplicate, overlapping and owned IDs.

    An ID is owned by the first dataset, in name order, that contains it, so ``own_count`` sums to the
    distinct ID count. ``first_overlap`` is the first other dataset that owns any of this dataset's IDs.
    """
    id_counts = materialize(
        count_by(records, "dataset", "incident_id", name="copies"), "dataset-ids"
    )
    id_owners = (
        id_counts.dropna()
        .groupBy("incident_id")
        .agg(F.min("dataset").alias("owner"), F.count("*").alias("datasets"))
    )
    shared_ids = id_owners.filter(F.col("datasets") > 1).drop("datasets")
    has_id = F.col("incident_id").isNotNull()
    other_owner = F.nullif("owner", "dataset")
    return (
        join_null_safe(id_counts, shared_ids, ["incident_id"], "left")
        .groupBy("dataset")
        .agg(
            F.sum("copies").alias("record_count"),
            sum_where(~has_id, "copies").alias("no_id_count"),
            (sum_where(has_id, "copies") - F.count("incident_id")).alias(
                "repeat_count"
            ),
            F.count(other_owner).alias("overlap_count"),
            F.count_if(has_id & other_owner.isNull()).alias("own_count"),
            F.min(other_owner).alias("first_overlap"),
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute null, empty and distinct counts, max length and mode of string columns (default: all) in one scan."""
    columns = columns or [name for name, dtype in df.dtypes if dtype == "string"]
    value = F.col("value")
    unpivoted = df.select(F.posexplode(F.array(*columns)).alias("place", "value"))
    value_counts = count_by(unpivoted, "place", "value", name="rows")
    profiles = value_counts.groupBy("place").agg(
        sum_where(value.isNull(), "rows").alias("null_count"),
        sum_where(value == "", "rows").alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        F.min(
            F.when(
                value.isNotNull(),
                F.struct((-F.col("rows")).alias("negated_rows"), value),
            )
        ).alias("top"),
    )
    column_names_df = create_local_dataframe(
        df.sparkSession, list(enumerate(columns)), "place int, column_name string"
    )
    return column_names_df.join(profiles, "place", "left").select(
        "column_name",
        *(
            F.coalesce(metric, F.lit(0)).alias(metric)
            for metric in ("null_count", "empty_count", "distinct_count")
        ),
        "max_length",
        F.col("top.value").alias("top_value"),
        (-F.col("top.negated_rows")).alias("top_count"),
    )


def check_offense_codes(incidents: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Validate each (offense code, category) pair in the export against the offense code lookup table."""
    pair_counts = count_by(incidents, "offense_code", "primary_type", name="row_count")
    code_lookup = offense_codes.select(
        "offense_code", F.col("primary_type").alias("listed_type")
    )
    outcome = (
        F.when(empty_to_null("offense_code").isNull(), "no_code")
        .when(F.col("listed_type").isNull(), "unlisted")
        .when(F.col("primary_type") == F.col("listed_type"), "match")
        .otherwise("mismatch")
    )
    return pair_counts.join(code_lookup, "offense_code", "left").select(
        "offense_code",
        "primary_type",
        "listed_type",
        outcome.alias("outcome"),
        "row_count",
    )


def audit_yearly_overcount(incidents: DataFrame) -> DataFrame:
    """Return each year's row count and exact distinct counts of rows, IDs and case numbers.

    A row can only be a duplicate if its ID repeats within its year, so most rows shuffle only their ID
    and case number.
    """
    keys = enrich(incidents).select(
        "year", "incident_id", empty_to_null("case_number").alias("case_number")
    )
    by_id_or_case = keys.groupingSets(
        [["year", "incident_id"], ["year", "case_number"]], *keys.columns
    )
    counts = by_id_or_case.agg(
        F.when(F.grouping("incident_id") == 0, F.count("*")).alias("id_rows")
    )
    totals = counts.groupBy("year").agg(
        F.sum("id_rows").alias("row_count"),
        F.count("incident_id").alias("distinct_ids"),
        F.count("case_number").alias("distinct_cases"),
    )

    candidates = _prefilter_by_ids(incidents, counts.filter(F.col("id_rows") > 1))
    duplicates = enrich(
        count_by(candidates, *incidents.columns, name="copies").filter(
            F.col("copies") > 1
        )
    )
    duplicate_counts = duplicates.groupBy("year").agg(
        F.sum(F.col("copies") - 1).alias("surplus")
    )
    distinct_rows = (F.col("row_count") - F.coalesce("surplus", F.lit(0))).alias(
        "distinct_rows"
    )
    return join_null_safe(totals, duplicate_counts, ["year"], "left").select(
        "year", "row_count", distinct_rows, "distinct_ids", "distinct_cases"
    )


def _prefilter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter ``df`` to rows in the same hash buckets as ``ids``. Collisions can produce false positives."""
    bucket = F.xxhash64("incident_id").bitwiseAND((1 << SLOT_BITS) - 1)
    buckets = ids.select(bucket.alias("_slot")).distinct()
    return df.join(F.broadcast(buckets), bucket == F.col("_slot"), "left_semi")


def audit_calendar_shift(
    incidents: DataFrame, days: int = REPORT_SHIFT_DAYS, years: int = 3
) -> DataFrame:
    """Count rows per unshifted year where shifting by ``days`` and by ``years`` gives a different day, month or year.

    Also counts rows whose ``source_year`` does not match their date.
    """
    daily_counts = (
        filter_dated(enrich(incidents, shift_days=0))
        .groupBy(extract_date("occurred_at").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("source_year") != F.col("year")).alias("wrong"),
        )
    )
    day_shifted = F.date_add("day", days)
    year_shifted = F.add_months("day", 12 * years)
    return daily_counts.groupBy(F.year("day").alias("year")).agg(
        F.sum("rows").alias("row_count"),
        sum_where(day_shifted != year_shifted, "rows").alias("other_day_count"),
        sum_where(
            F.trunc(day_shifted, "month") != F.trunc(year_shifted, "month"), "rows"
        ).alias("other_month_count"),
        sum_where(F.year(day_shifted) != F.year(year_shifted), "rows").alias(
            "other_year_count"
        ),
        F.sum("wrong").alias("wrong_source_year_count"),
    )
